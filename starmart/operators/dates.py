"""Calendar dimension: generate days, and extend an existing calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2016, 1, 1)
DEFAULT_END = dt.date(2019, 12, 31)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_dimension(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with 13 calendar attributes."""
    start, end = _as_date(start), _as_date(end)
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, max(days, 0)).select(d.alias("calendar_date"))
    c = F.col("calendar_date")
    out = base.select(
        (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int").alias("date_key"),
        c,
        (F.weekday(c) + 1).cast("int").alias("day_of_week_num"),
        F.date_format(c, "EEEE").alias("day_name"),
        F.dayofmonth(c).cast("int").alias("day_of_month"),
        F.weekofyear(c).cast("int").alias("iso_week_num"),
        F.month(c).cast("int").alias("month_num"),
        F.date_format(c, "MMMM").alias("month_name"),
        F.quarter(c).cast("int").alias("quarter_num"),
        F.year(c).cast("int").alias("year_num"),
        F.date_format(c, "yyyy-MM").alias("year_month"),
        F.trunc(c, "MM").alias("month_start_date"),
        F.when(F.weekday(c) >= 5, F.lit("Y")).otherwise(F.lit("N")).alias("is_weekend"),
    )
    return out


def extend_calendar(existing: DataFrame, start, end) -> DataFrame:
    """Add the days from ``start`` to ``end`` that ``existing`` lacks; keep its rows as stored."""
    spark = existing.sparkSession
    fresh = date_dimension(spark, start, end)
    missing = fresh.join(existing.select("date_key"), "date_key", "left_anti")
    return existing.select(*fresh.columns).unionByName(missing)
