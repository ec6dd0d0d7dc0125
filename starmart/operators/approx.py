"""Approximate distinct counts for dashboards over very large facts.

HyperLogLog++ sketches merge map-side, so no group's distinct values ever meet in one
task; a relative standard deviation of 1% keeps months with thousands of people well
inside a 5% error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.reports import REVENUE, _people, _with_state_category, month_of, sales

RSD = 0.01


def approx_monthly_customers(star, rsd: float = RSD) -> DataFrame:
    s = _people(sales(star), star).select(month_of(F.col("order_date_key")).alias("month_start"),
                                          "customer_unique_id")
    return s.groupBy("month_start").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("approx_customers"))


def approx_state_category_orders(star, rsd: float = RSD) -> DataFrame:
    s = _with_state_category(sales(star), star)
    r = s.rollup("customer_state", "category").agg(
        F.approx_count_distinct("order_id", rsd).alias("approx_order_count"),
        F.sum("price").cast(REVENUE).alias("revenue"),
        F.grouping("customer_state").alias("gs"), F.grouping("category").alias("gc"), F.grouping_id().alias("gid"))
    return r.select(
        F.when(F.col("gs") == 1, F.lit("ALL STATES")).otherwise(F.col("customer_state")).alias("customer_state"),
        F.when(F.col("gc") == 1, F.lit("ALL CATEGORIES")).otherwise(F.col("category")).alias("category"),
        F.col("gid").cast("int").alias("grouping_level"), F.col("approx_order_count").cast("bigint"), "revenue")
