"""Surrogate keys that depend only on the data and the load order.

New members are spread over a fixed number ``B`` of hash buckets of their natural key
and numbered inside their bucket by natural key; member ``i`` (from 1) of bucket ``b``
gets ``start + (i - 1) * B + b + 1``.  Keys are unique and positive, every new key is
larger than ``start`` (the current maximum), existing keys never change, and nothing
depends on partitioning.  Only new members are shuffled, once, by bucket; no count
pass and no global sort in one task are needed.  Gaps are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def key_bucket(cols: list[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("long")


def assign_keys(new_rows: DataFrame, order_cols: list[str], key_col: str, start_after: Column,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Number ``new_rows`` uniquely with keys larger than ``start_after``.

    ``order_cols`` should identify a row; identical rows still get distinct numbers.
    """
    tagged = new_rows.withColumn("_bucket", key_bucket(order_cols, buckets))
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    index = (F.row_number().over(within) - 1).cast("long")
    key = start_after.cast("long") + index * F.lit(buckets) + F.col("_bucket") + F.lit(1)
    return tagged.withColumn(key_col, key.cast("long")).drop("_bucket")


def max_key(df: DataFrame, key_col: str) -> Column:
    """greatest(max key, 0) as a scalar subquery: evaluated inside the plan that uses it.

    The unknown member is -1, so new keys start at 1.
    """
    return F.greatest(F.coalesce(df.agg(F.max(key_col)).scalar(), F.lit(0)), F.lit(0)).cast("long")


def with_new_keys(rows: DataFrame, existing: DataFrame, order_cols: list[str], key_col: str,
                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Give rows whose ``key_col`` is NULL a new key after the maximum of ``existing``."""
    keep = rows.filter(F.col(key_col).isNotNull())
    new = rows.filter(F.col(key_col).isNull()).drop(key_col)
    numbered = assign_keys(new, order_cols, key_col, max_key(existing, key_col), buckets)
    return keep.unionByName(numbered.select(*rows.columns))
