"""Checks over extracts and loaded warehouse states.

Each check returns a DataFrame of findings or figures; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions.frames import literal, rows_frame
from starmart.functions.ids import id_text, with_packed_ids
from starmart.operators.dimensions import earliest_address
from starmart.operators.facts import FACT_STEP, collapse_grain
from starmart.operators.scd import OPEN_END



def natural_keys(star) -> DataFrame:
    """Seller, product and customer ids the warehouse knows, without unknown members."""
    parts = [
        star.table("dim_seller").filter(F.col("seller_key") != -1).select(
            F.lit("SELLER").alias("key_type"), F.col("seller_id").alias("key_value")),
        star.table("dim_product").filter(F.col("product_key") != -1).select(
            F.lit("PRODUCT").alias("key_type"), F.col("product_id").alias("key_value")),
        star.table("dim_customer").filter(F.col("customer_key") != -1).select(
            F.lit("CUSTOMER").alias("key_type"), F.col("customer_unique_id").alias("key_value")),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def preload_reference_check(order_items: DataFrame, products: DataFrame, sellers: DataFrame,
                            known: DataFrame | None = None) -> DataFrame:
    """Product and seller ids used by lines that neither the warehouse nor the extract knows.

    ``known`` is :func:`natural_keys` of the warehouse (None for an empty one).  One row
    per unknown key with the number of lines using it; NULL ids are not checked.
    """
    out = []
    for key_type, col, ref, ref_col in (("PRODUCT", "product_id", products, "product_id"),
                                        ("SELLER", "seller_id", sellers, "seller_id")):
        used = order_items.select(F.col(col).alias("key_value")).filter(F.col("key_value").isNotNull())
        ref_keys = ref.select(F.col(ref_col).alias("key_value"))
        if known is not None:
            ref_keys = ref_keys.unionByName(known.filter(F.col("key_type") == key_type).select("key_value"))
        unknown = used.join(ref_keys.distinct(), "key_value", "left_anti")
        out.append(unknown.groupBy("key_value").agg(F.count(F.lit(1)).alias("lines")).select(
            F.lit(key_type).alias("key_type"), "key_value", "lines"))
    return out[0].unionByName(out[1])


def _violations(df: DataFrame, check: str, table: str, cond: Column, subject: Column) -> DataFrame:
    return df.filter(cond).select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                                  subject.cast("string").alias("subject"))


def _duplicates(df: DataFrame, cols: list[str], check: str, table: str) -> DataFrame:
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return _violations(g, check, table, F.col("_n") > 1, F.concat_ws("|", *[id_text(g, c).cast("string") for c in cols]))


def _broken_rows(df: DataFrame, table: str, natural: str) -> DataFrame:
    """Missing and over-long values of every row, all found in one scan."""
    rules = [F.when(F.col(c).isNull(), f"required_{c}") for c in REQUIRED[table]]
    rules += [F.when(F.length(c) > width, f"length_{c}") for c, width in MAX_LENGTHS[table].items()]
    return df.select(F.explode(F.array_compact(F.array(*rules))).alias("check_name"), F.lit(table).alias("table_name"),
                     F.col(natural).cast("string").alias("subject"))


REQUIRED = {
    "dim_customer": ["customer_key", "customer_unique_id", "effective_from", "effective_to", "is_current", "version"],
    "dim_product": ["product_key", "product_id", "category_name_pt", "category_name_en"],
    "dim_seller": ["seller_key", "seller_id"],
    "dim_payment_type": ["payment_type_key", "payment_type_code", "payment_type_desc"],
}
MAX_LENGTHS = {
    "dim_customer": {"customer_unique_id": 32, "zip_code_prefix": 5, "city": 60, "state": 2},
    "dim_product": {"product_id": 32, "category_name_pt": 60, "category_name_en": 60},
    "dim_seller": {"seller_id": 32, "zip_code_prefix": 5, "city": 60, "state": 2},
    "dim_payment_type": {"payment_type_code": 20, "payment_type_desc": 40},
}


def dimension_integrity(star, customers: DataFrame | None = None, orders: DataFrame | None = None) -> DataFrame:
    """One row per violated rule of the loaded dimensions; empty on a correct load.

    With the staged ``customers`` and ``orders`` of the last full load, current customer
    rows are also compared with each person's earliest-order address.
    """
    found = []
    for table, (_, key, natural) in S.DIMENSIONS.items():
        d = star.table(table)
        ids = with_packed_ids(d)
        found.append(_duplicates(d, [key], "duplicate_surrogate_key", table))
        nat = [natural, "version"] if table == "dim_customer" else [natural]
        found.append(_duplicates(ids, nat, "duplicate_natural_key", table))
        found.append(_broken_rows(d, table, natural))
    c = with_packed_ids(star.table("dim_customer").filter(F.col("customer_key") != -1))
    person = id_text(c, "customer_unique_id")
    per = c.groupBy("customer_unique_id").agg(
        F.count_if(F.col("is_current") == "Y").alias("cur"), F.count(F.lit(1)).alias("n"),
        F.min("version").alias("lo"), F.max("version").alias("hi"))
    found.append(_violations(per, "one_current_row", "dim_customer", F.col("cur") != 1, person))
    found.append(_violations(per, "versions_without_gaps", "dim_customer",
                             (F.col("lo") != 1) | (F.col("hi") != F.col("n")), person))
    w = Window.partitionBy("customer_unique_id").orderBy("version")
    seq = c.select("customer_unique_id", "version", "effective_from", "effective_to", "is_current",
                   F.lead("effective_from").over(w).alias("_next_from"))
    last = F.col("_next_from").isNull()
    broken = ((~last & (~F.col("effective_to").eqNullSafe(F.col("_next_from")) | (F.col("is_current") == "Y")))
              | (last & ((F.col("effective_to") != literal(OPEN_END, T.TimestampNTZType())) |
                         (F.col("is_current") != "Y")))
              | (F.col("effective_from") > F.col("effective_to")))
    found.append(_violations(seq, "contiguous_validity", "dim_customer", broken,
                             F.concat_ws("|", person, F.col("version").cast("string"))))
    if customers is not None and orders is not None:
        feed = earliest_address(with_packed_ids(customers), with_packed_ids(orders)).select(
            "customer_unique_id", *[F.col(a).alias(f"_f_{a}") for a in ("zip_code_prefix", "city", "state")])
        cur = c.filter(F.col("is_current") == "Y").select("customer_unique_id", "zip_code_prefix", "city", "state")
        j = feed.join(cur, "customer_unique_id", "full")
        differ = (~F.col("zip_code_prefix").eqNullSafe(F.col("_f_zip_code_prefix"))
                  | ~F.col("city").eqNullSafe(F.col("_f_city")) | ~F.col("state").eqNullSafe(F.col("_f_state")))
        found.append(_violations(j, "current_equals_feed", "dim_customer", differ, person))
    return reduce(DataFrame.unionByName, found)


def _content_hash(df: DataFrame) -> Column:
    row = F.to_json(F.struct(*[F.col(c) for c in sorted(df.columns)]))
    h1 = F.sum(F.xxhash64(row).cast("decimal(38,0)"))
    h2 = F.sum(F.xxhash64(F.lit("starmart"), row).cast("decimal(38,0)"))
    return F.concat_ws("-", F.coalesce(h1, F.lit(0)).cast("string"), F.coalesce(h2, F.lit(0)).cast("string"))


def warehouse_fingerprint(star) -> DataFrame:
    """One row per warehouse table: rows, price sum, order-independent content hash, last batch."""
    parts = []
    for table in S.WAREHOUSE_TABLES:
        df = star.table(table)
        if table == "fact_sales":
            df = df.select(*S.FACT_COLUMNS)
        amount = F.sum("price").cast("decimal(22,2)") if table == "fact_sales" else F.lit(None).cast("decimal(22,2)")
        batch = F.max("load_batch_id").cast("bigint") if "load_batch_id" in df.columns else F.lit(None).cast("bigint")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), amount.alias("amount_sum"),
                            _content_hash(df).alias("content_hash"), batch.alias("max_batch_id"))
                     .select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def reject_summary(errors: DataFrame, batch_id: int) -> DataFrame:
    """Rejected lines of a batch by step and reason, with distinct keys."""
    e = errors.filter(F.col("batch_id") == F.lit(batch_id))
    return e.groupBy("step_name", "error_code").agg(F.count(F.lit(1)).alias("rejects"),
                                                    F.count_distinct("source_key").alias("distinct_keys"))


def load_reconciliation(star, errors: DataFrame, classified: DataFrame, batch_id: int,
                        order_items: DataFrame, customers: DataFrame, products: DataFrame,
                        sellers: DataFrame) -> DataFrame:
    """Line counts and price totals compared between extract, warehouse and error log."""
    fact = star.table("fact_sales")
    accepted = classified.filter(F.col("reason").isNull())
    kept = collapse_grain(accepted)
    line_errors = errors.filter((F.col("batch_id") == batch_id) & (F.col("step_name") == FACT_STEP))
    f = fact.agg(F.count_if(F.col("load_batch_id") == batch_id).alias("fact_batch"),
                 F.count(F.lit(1)).alias("fact_rows"), F.sum("price").alias("fact_price"))
    k = kept.agg(F.count(F.lit(1)).alias("keys"), F.sum("price").alias("kept_price"),
                 F.sum(F.col("valid_lines") - 1).alias("collapsed"))
    scalars = {
        "lines_read": order_items.count(),
        "errors": line_errors.count(),
        "people_src": customers.agg(F.count_distinct("customer_unique_id")).first()[0],
        "people_dim": star.table("dim_customer").filter((F.col("customer_key") != -1) &
                                                        (F.col("is_current") == "Y")).count(),
        "products_src": products.count(),
        "products_dim": star.table("dim_product").filter(F.col("product_key") != -1).count(),
        "sellers_src": sellers.count(),
        "sellers_dim": star.table("dim_seller").filter(F.col("seller_key") != -1).count(),
    }
    fr, kr = f.first(), k.first()
    rows = [
        ("lines_accounted", scalars["lines_read"], fr["fact_batch"] + scalars["errors"] + (kr["collapsed"] or 0)),
        ("fact_rows", kr["keys"], fr["fact_rows"]),
        ("price_total", kr["kept_price"], fr["fact_price"]),
        ("people", scalars["people_src"], scalars["people_dim"]),
        ("products", scalars["products_src"], scalars["products_dim"]),
        ("sellers", scalars["sellers_src"], scalars["sellers_dim"]),
    ]
    spark = fact.sparkSession
    data = [(n, None if e is None else str(e), None if a is None else str(a), e == a) for n, e, a in rows]
    return rows_frame(spark, data, "check_name string, expected string, actual string, ok boolean")
