"""The marketplace dimensions: unknown members and the source rules of each dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.frames import rows_frame
from starmart.functions.ids import id_text
from starmart.functions.parsing import pad_zip, parse_whole, payment_label
from starmart.operators.scd import OPEN_END


# Unknown members (key -1) of the four dimensions; columns not listed are NULL.
UNKNOWN_MEMBERS = {
    "dim_customer": {"customer_key": -1, "customer_unique_id": "UNKNOWN", "city": "Unknown",
                     "effective_from": dt.datetime(1900, 1, 1), "effective_to": OPEN_END,
                     "is_current": "Y", "version": 1},
    "dim_product": {"product_key": -1, "product_id": "UNKNOWN", "category_name_pt": "desconhecido",
                    "category_name_en": "unknown"},
    "dim_seller": {"seller_key": -1, "seller_id": "UNKNOWN", "city": "Unknown"},
    "dim_payment_type": {"payment_type_key": -1, "payment_type_code": "unknown",
                         "payment_type_desc": "Unknown"},
}


def unknown_member(spark: SparkSession, table: str) -> DataFrame:
    schema = S.DIMENSIONS[table][0]
    values = UNKNOWN_MEMBERS[table]
    return rows_frame(spark, [tuple(values.get(f.name) for f in schema.fields)], schema)


def seed_unknown(dim: DataFrame, table: str) -> DataFrame:
    """Add the -1 row unless the dimension already has one."""
    key = S.DIMENSIONS[table][1]
    seed = unknown_member(dim.sparkSession, table)
    return dim.unionByName(seed.join(dim.select(key), key, "left_anti"))


# ------------------------------------------------------------- Type 1 sources
def payment_type_source(payments: DataFrame) -> DataFrame:
    """Every distinct non-NULL payment code with its readable label."""
    codes = payments.select(F.col("payment_type").alias("payment_type_code")).filter(
        F.col("payment_type_code").isNotNull()).distinct()
    return codes.select("payment_type_code",
                        payment_label(F.col("payment_type_code")).alias("payment_type_desc"))


# Product number columns: (source column, dimension column, maximum digits).
PRODUCT_NUMBERS = [
    ("product_weight_g", "weight_g", 8),
    ("product_length_cm", "length_cm", 6),
    ("product_height_cm", "height_cm", 6),
    ("product_width_cm", "width_cm", 6),
    ("product_photos_qty", "photos_qty", 3),
]


def product_source(products: DataFrame, translation: DataFrame) -> tuple[DataFrame, dict]:
    """Product rows with translated category and typed numbers, and their failure flags.

    The translation table is a small lookup; the join is left to the planner, which
    broadcasts it when its measured size allows.
    """
    tr = translation.select(F.col("product_category_name").alias("_cat"),
                            F.col("product_category_name_english").alias("_en"))
    j = products.join(tr, products["product_category_name"] == tr["_cat"], "left")
    cols = [F.col("product_id"),
            F.coalesce(F.col("product_category_name"), F.lit("sem_categoria")).alias("category_name_pt"),
            F.coalesce(F.col("_en"), F.col("product_category_name"), F.lit("unknown")).alias("category_name_en")]
    failures = {}
    for src, dst, digits in PRODUCT_NUMBERS:
        value, failed = parse_whole(F.col(src), digits)
        cols.append(value.alias(dst))
        cols.append(failed.alias(f"_bad_{dst}"))
        failures[dst] = F.col(f"_bad_{dst}")
    return j.select(*cols), failures


def seller_source(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", pad_zip(F.col("seller_zip_code_prefix")).alias("zip_code_prefix"),
                          F.col("seller_city").alias("city"), F.col("seller_state").alias("state"))


# ------------------------------------------------------------ customer rules
def _with_purchase_ts(customers: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """Customer rows of identified people, with their order's purchase timestamp.

    A row without ``customer_unique_id`` names no person and is left out.
    """
    o = orders.select(F.col("customer_id").alias("_oc"), F.col("order_purchase_timestamp").alias("_ts"))
    people = customers.filter(F.col("customer_unique_id").isNotNull())
    return people.join(o, people["customer_id"] == o["_oc"], how).drop("_oc")


def earliest_address(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person with the address of their earliest order.

    Orders are compared by purchase timestamp as text, NULL last, then by customer id;
    a customer row without an order still counts.  ``min_by`` aggregates partially
    before the shuffle, so a person with very many orders stays cheap.  Packed ids stay packed.
    """
    j = _with_purchase_ts(customers, orders, "left")
    order_key = F.struct(F.col("_ts").isNull(), F.col("_ts"), id_text(j, "customer_id"))
    picked = j.groupBy("customer_unique_id").agg(F.min_by(
        F.struct("customer_zip_code_prefix", "customer_city", "customer_state"), order_key).alias("a"))
    return picked.select("customer_unique_id",
                         pad_zip(F.col("a.customer_zip_code_prefix")).alias("zip_code_prefix"),
                         F.col("a.customer_city").alias("city"), F.col("a.customer_state").alias("state"))


def customer_delta(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """People whose latest-order address differs from their earliest-order address.

    Only customer rows with an order count.  Earliest: smallest timestamp text, NULL
    last, then smallest customer id.  Latest: largest timestamp text with NULL counting
    as latest, then largest customer id.  Emits the latest row's five columns unchanged.
    """
    j = _with_purchase_ts(customers, orders, "inner")
    order_key = F.struct(F.col("_ts").isNull(), F.col("_ts"), F.col("customer_id"))
    row = F.struct("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    per = j.groupBy("customer_unique_id").agg(F.min_by(row, order_key).alias("e"),
                                              F.max_by(row, order_key).alias("l"))
    moved = (~pad_zip(F.col("e.customer_zip_code_prefix")).eqNullSafe(pad_zip(F.col("l.customer_zip_code_prefix")))
             | ~F.col("e.customer_city").eqNullSafe(F.col("l.customer_city"))
             | ~F.col("e.customer_state").eqNullSafe(F.col("l.customer_state")))
    return per.filter(moved).select(F.col("l.customer_id").alias("customer_id"), "customer_unique_id",
                                    F.col("l.customer_zip_code_prefix").alias("customer_zip_code_prefix"),
                                    F.col("l.customer_city").alias("customer_city"),
                                    F.col("l.customer_state").alias("customer_state"))
