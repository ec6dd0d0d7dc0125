"""Why deliveries were late: handed over late by the seller, or delayed on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_date_key
from starmart.functions.rounding import ratio_half_up


def _day(column: str):
    return parse_date_key(F.col(column))[0]


def late_delivery_causes(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered and late orders of each seller, the late ones by cause.

    An order counts once per seller with a line in it.  It is late if delivered after the
    estimated day, and then has one cause: ``late_handover`` if the carrier got it after the
    shipping limit of any of the seller's lines, ``late_unknown`` if the carrier day or all
    those limits are missing, else ``late_transit``.  Unreadable dates count as missing.

    Orders are filtered and reduced to one row per id first (of repeated ids the smallest row),
    which places them for both the join and the grouping of their lines.
    """
    delivered = orders.filter("order_status = 'delivered'").select(
        "order_id", _day("order_delivered_customer_date").alias("delivered"),
        _day("order_estimated_delivery_date").alias("estimated"),
        _day("order_delivered_carrier_date").alias("handed_over")).filter("delivered IS NOT NULL")
    single = delivered.groupBy("order_id").agg(
        F.min(F.struct("delivered", "estimated", "handed_over")).alias("o")).select("order_id", "o.*")
    per_order = lines.filter("seller_id IS NOT NULL").select("order_id", "seller_id", _day("shipping_limit_date").alias("due")).join(
        single, "order_id").groupBy("order_id", "seller_id").agg(
        F.min("due").alias("due"), *[F.first(c).alias(c) for c in ("delivered", "estimated", "handed_over")])
    late = F.coalesce(F.col("delivered") > F.col("estimated"), F.lit(False))
    cause = (F.when(F.col("handed_over").isNull() | F.col("due").isNull(), "late_unknown")
             .when(F.col("handed_over") > F.col("due"), "late_handover").otherwise("late_transit"))
    causes = ["late_handover", "late_transit", "late_unknown"]
    counts = per_order.select("seller_id", late.alias("late"), F.when(late, cause).alias("cause")).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"),
        *[F.count_if(F.col("cause") == c).alias(c) for c in causes])
    share = ratio_half_up(F.col("late_orders"), F.col("delivered_orders"), 2, factor=100, precision=5)
    return counts.select("*", share.alias("late_pct"))
