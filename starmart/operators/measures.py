"""Dashboard measures over the monthly revenue and cohort retention reports.

Ranges are given as 'YYYY-MM' months, inclusive.  Ratios are computed from summed
numerators and denominators, never as means of per-row ratios.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.rounding import ratio_half_up
from starmart.operators.reports import cohort_retention, monthly_revenue

DEFAULT_FIRST, DEFAULT_LAST = "2017-01", "2018-08"


def _month(value: str) -> dt.date:
    y, m = value.split("-")[:2]
    return dt.date(int(y), int(m), 1)


def _in_range(col: str, first: str, last: str):
    return F.col(col).between(F.lit(_month(first)), F.lit(_month(last)))


def revenue_kpis(star, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST) -> DataFrame:
    """Total revenue, total orders, and their ratio as the average order value."""
    m = monthly_revenue(star).filter(_in_range("month_start", first, last))
    t = m.agg(F.sum("revenue").alias("r"), F.sum("order_count").alias("n"))
    return t.select(F.coalesce("r", F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.when(F.col("n") > 0, ratio_half_up(F.col("r"), F.col("n"), 2, num_scale=2,
                                                         precision=22)).alias("avg_order_value"))


def growth_direction(star, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST) -> DataFrame:
    """Up or Down per month of the range, without the range's first month."""
    m = monthly_revenue(star).filter(_in_range("month_start", first, last) &
                                     (F.col("month_start") > F.lit(_month(first))))
    return m.select("month_start", "mom_growth_pct",
                    F.when(F.col("mom_growth_pct") >= 0, F.lit("Up"))
                    .when(F.col("mom_growth_pct") < 0, F.lit("Down")).alias("direction"))


def ytd_by_year(star, years: tuple[int, ...] = (2016, 2017, 2018)) -> DataFrame:
    """Year-to-date revenue by month number, one column per year."""
    m = monthly_revenue(star).filter(F.col("year_num").isin(*years))
    return m.groupBy("month_num").agg(
        *[F.max(F.when(F.col("year_num") == y, F.col("ytd_revenue"))).cast("decimal(20,2)").alias(f"ytd_{y}")
          for y in years])


def retention_heatmap(star, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST) -> DataFrame:
    r = cohort_retention(star).filter(_in_range("cohort_month", first, last) & (F.col("months_since_first") >= 1))
    return r.select("cohort_month", "months_since_first",
                    ratio_half_up(F.col("active_customers"), F.col("cohort_size"), 4,
                                  precision=10).alias("retention_rate"))


def retention_curve(star, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST,
                    offsets: tuple[int, int] = (1, 12)) -> DataFrame:
    """Retention per offset weighted by cohort size: summed active over summed people."""
    r = cohort_retention(star).filter(_in_range("cohort_month", first, last) &
                                      F.col("months_since_first").between(*offsets))
    g = r.groupBy("months_since_first").agg(F.sum("active_customers").alias("a"), F.sum("cohort_size").alias("p"))
    return g.select("months_since_first", F.col("a").cast("bigint").alias("active_customers"),
                    F.col("p").cast("bigint").alias("cohort_people"),
                    ratio_half_up(F.col("a"), F.col("p"), 4, precision=10).alias("retention_rate"))


def cohort_sizes(star, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST) -> DataFrame:
    r = cohort_retention(star).filter(_in_range("cohort_month", first, last))
    return r.groupBy("cohort_month").agg(F.min("cohort_size").cast("bigint").alias("cohort_size"))
