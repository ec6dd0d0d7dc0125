"""Schemas of the source extracts and warehouse tables, plus unknown-member rows."""

from __future__ import annotations

from pyspark.sql import types as T

# Source extracts: every column is text.  The number is the staging width in
# characters; the CSV reader refuses longer values.
EXTRACT_COLUMNS: dict[str, list[tuple[str, int]]] = {
    "customers": [
        ("customer_id", 50), ("customer_unique_id", 50), ("customer_zip_code_prefix", 20),
        ("customer_city", 100), ("customer_state", 20),
    ],
    "orders": [
        ("order_id", 50), ("customer_id", 50), ("order_status", 60),
        ("order_purchase_timestamp", 30), ("order_approved_at", 30),
        ("order_delivered_carrier_date", 30), ("order_delivered_customer_date", 30),
        ("order_estimated_delivery_date", 30),
    ],
    "order_items": [
        ("order_id", 50), ("order_item_id", 20), ("product_id", 50), ("seller_id", 50),
        ("shipping_limit_date", 30), ("price", 30), ("freight_value", 30),
    ],
    "payments": [
        ("order_id", 50), ("payment_sequential", 20), ("payment_type", 30),
        ("payment_installments", 20), ("payment_value", 30),
    ],
    "products": [
        ("product_id", 50), ("product_category_name", 100), ("product_name_lenght", 20),
        ("product_description_lenght", 20), ("product_photos_qty", 20),
        ("product_weight_g", 20), ("product_length_cm", 20), ("product_height_cm", 20),
        ("product_width_cm", 20),
    ],
    "sellers": [
        ("seller_id", 50), ("seller_zip_code_prefix", 20), ("seller_city", 100),
        ("seller_state", 20),
    ],
    "category_translation": [
        ("product_category_name", 100), ("product_category_name_english", 100),
    ],
}
# The customer change feed has the customers file's layout.
EXTRACT_COLUMNS["customer_delta"] = list(EXTRACT_COLUMNS["customers"])
# Later order extracts carry the night they were extracted.
EXTRACT_COLUMNS["order_updates"] = EXTRACT_COLUMNS["orders"] + [("extract_date", 30)]

# The seven extracts a full load stages, in staging order.
FULL_EXTRACTS = ["customers", "orders", "order_items", "payments", "products", "sellers",
                 "category_translation"]

# What the text of an extract column stands for; all other columns are plain text.
DATE_COLUMNS = {"order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                "order_delivered_customer_date", "order_estimated_delivery_date", "shipping_limit_date", "extract_date"}
NUMBER_COLUMNS = {"order_item_id", "price", "freight_value", "payment_sequential", "payment_installments",
                  "payment_value", *[name for name, _ in EXTRACT_COLUMNS["products"][2:]]}


def text_schema(extract: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType(), True)
                         for name, _ in EXTRACT_COLUMNS[extract]])


def widths(extract: str) -> dict[str, int]:
    return dict(EXTRACT_COLUMNS[extract])


D = T.DecimalType(10, 2)

DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType(), False),
    T.StructField("calendar_date", T.DateType(), False),
    T.StructField("day_of_week_num", T.IntegerType(), False),
    T.StructField("day_name", T.StringType(), False),
    T.StructField("day_of_month", T.IntegerType(), False),
    T.StructField("iso_week_num", T.IntegerType(), False),
    T.StructField("month_num", T.IntegerType(), False),
    T.StructField("month_name", T.StringType(), False),
    T.StructField("quarter_num", T.IntegerType(), False),
    T.StructField("year_num", T.IntegerType(), False),
    T.StructField("year_month", T.StringType(), False),
    T.StructField("month_start_date", T.DateType(), False),
    T.StructField("is_weekend", T.StringType(), False),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("zip_code_prefix", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("effective_from", T.TimestampNTZType()),
    T.StructField("effective_to", T.TimestampNTZType()),
    T.StructField("is_current", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("load_batch_id", T.LongType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category_name_pt", T.StringType()),
    T.StructField("category_name_en", T.StringType()),
    T.StructField("weight_g", T.IntegerType()),
    T.StructField("length_cm", T.IntegerType()),
    T.StructField("height_cm", T.IntegerType()),
    T.StructField("width_cm", T.IntegerType()),
    T.StructField("photos_qty", T.IntegerType()),
    T.StructField("load_batch_id", T.LongType()),
])

DIM_SELLER = T.StructType([
    T.StructField("seller_key", T.LongType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("zip_code_prefix", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("load_batch_id", T.LongType()),
])

DIM_PAYMENT_TYPE = T.StructType([
    T.StructField("payment_type_key", T.LongType()),
    T.StructField("payment_type_code", T.StringType()),
    T.StructField("payment_type_desc", T.StringType()),
    T.StructField("load_batch_id", T.LongType()),
])

FACT_SALES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("order_date_key", T.IntegerType()),
    T.StructField("delivered_date_key", T.IntegerType()),
    T.StructField("estimated_delivery_date_key", T.IntegerType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("seller_key", T.LongType()),
    T.StructField("payment_type_key", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("price", D),
    T.StructField("freight_value", D),
    T.StructField("load_batch_id", T.LongType()),
])
FACT_PAYMENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("payment_sequential", T.IntegerType()),
    T.StructField("order_date_key", T.IntegerType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("payment_type_key", T.LongType()),
    T.StructField("payment_installments", T.IntegerType()),
    T.StructField("payment_value", D),
    T.StructField("load_batch_id", T.LongType()),
])
FACT_COLUMNS = [f.name for f in FACT_SALES.fields]

ETL_BATCH = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("feed_name", T.StringType()),
    T.StructField("source_dir", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_count", T.LongType()),
])

ERROR_LOG = T.StructType([
    T.StructField("error_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("step_name", T.StringType()),
    T.StructField("source_key", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

# Dimension tables the warehouse keeps, with their schemas and key columns.
DIMENSIONS = {
    "dim_customer": (DIM_CUSTOMER, "customer_key", "customer_unique_id"),
    "dim_product": (DIM_PRODUCT, "product_key", "product_id"),
    "dim_seller": (DIM_SELLER, "seller_key", "seller_id"),
    "dim_payment_type": (DIM_PAYMENT_TYPE, "payment_type_key", "payment_type_code"),
}
WAREHOUSE_TABLES = ["dim_date", "dim_customer", "dim_product", "dim_seller",
                    "dim_payment_type", "fact_sales"]

# Columns of every warehouse table, for states in which it has no rows yet.
TABLE_SCHEMAS = {"dim_date": DIM_DATE, "dim_customer": DIM_CUSTOMER, "dim_product": DIM_PRODUCT,
                 "dim_seller": DIM_SELLER, "dim_payment_type": DIM_PAYMENT_TYPE, "fact_sales": FACT_SALES}
