"""Generic slowly changing dimension maintenance (Type 1 upsert, Type 2 history).

Both work on any dimension given its surrogate key, natural key and attribute names.
Change detection is null-safe: NULL and NULL are equal, NULL and a value differ.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.frames import literal
from starmart.functions.ids import with_readable_ids
from starmart.functions.rounding import differs
from starmart.operators.keys import with_new_keys

OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)


class DimensionLoadError(RuntimeError):
    """The source of a dimension step is invalid; the dimension stays unchanged."""


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def validate_source(source: DataFrame, natural_key: str, failures: dict[str, Column],
                    label: str) -> None:
    """Fail when a natural key repeats or any row has an untypable value.

    One aggregation: rows are counted per key (partial aggregation keeps a hot key
    cheap), then reduced to a single row of maxima.
    """
    flags = [F.max(c.cast("int")).alias(name) for name, c in failures.items()]
    per_key = source.groupBy(natural_key).agg(F.count(F.lit(1)).alias("_n"), *flags)
    stats = per_key.agg(F.max("_n").alias("_n"), *[F.max(n).alias(n) for n in failures]).first()
    if stats is None or stats["_n"] is None:
        return
    if stats["_n"] > 1:
        raise DimensionLoadError(f"{label}: repeated {natural_key} in the source")
    bad = [n for n in failures if stats[n]]
    if bad:
        raise DimensionLoadError(f"{label}: value that cannot be typed in {', '.join(bad)}")


def upsert_type1(target: DataFrame, source: DataFrame, key_col: str, natural_key: str,
                 attrs: list[str], batch_id: int) -> DataFrame:
    """Next snapshot of a Type 1 dimension.

    New natural keys are inserted with new surrogate keys; rows whose attributes changed
    are overwritten and stamped with ``batch_id``; unchanged rows keep their old stamp;
    rows absent from the source stay.  ``source`` must be unique on ``natural_key``.
    """
    t = target.select(key_col, natural_key, *[F.col(a).alias(f"_t_{a}") for a in attrs],
                      "load_batch_id", F.lit(True).alias("_in_t"))
    s = source.select(natural_key, *[F.col(a).alias(f"_s_{a}") for a in attrs],
                      F.lit(True).alias("_in_s"))
    j = t.join(s, natural_key, "full")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    changed = in_t & in_s & _any([differs(F.col(f"_t_{a}"), F.col(f"_s_{a}")) for a in attrs])
    take = in_s & (~in_t | changed)
    out = j.select(
        F.col(key_col), F.col(natural_key),
        *[F.when(take, F.col(f"_s_{a}")).otherwise(F.col(f"_t_{a}")).alias(a) for a in attrs],
        F.when(take, F.lit(batch_id).cast("long")).otherwise(F.col("load_batch_id")).alias("load_batch_id"),
    )
    return with_new_keys(out, target, [natural_key], key_col).select(*target.columns)


def apply_type2(target: DataFrame, source: DataFrame, key_col: str, natural_key: str,
                tracked: list[str], batch_id: int, batch_start: dt.datetime, few: bool = False) -> DataFrame:
    """Next snapshot of a Type 2 dimension.

    ``source`` has one row per natural key.  A current row whose tracked attributes
    differ is closed (``is_current`` 'N', ``effective_to`` = ``batch_start``, new batch);
    a changed or new member gets a version ``max(version) + 1`` valid from ``batch_start``
    to 9999-12-31.  Members absent from the source are untouched.  The unknown member
    (key -1) is never matched.  Packed ids become text, which new keys depend on.  With ``few``,
    ``source`` is small enough to be broadcast, and the dimension is not shuffled.
    """
    start = literal(batch_start, T.TimestampNTZType())
    members = target.filter(F.col(key_col) != F.lit(-1))
    if few:
        members = members.join(F.broadcast(source.select(natural_key)), natural_key, "left_semi")
    current = members.filter(F.col("is_current") == "Y").select(
        natural_key, F.col(key_col).alias("_cur_key"), *[F.col(a).alias(f"_c_{a}") for a in tracked])
    versions = members.groupBy(natural_key).agg(F.max("version").alias("_max_version"))
    cmp = (source.select(natural_key, *tracked)
           .join(current, natural_key, "left")
           .join(versions, natural_key, "left"))
    has_current = F.col("_cur_key").isNotNull()
    changed = has_current & _any([differs(F.col(a), F.col(f"_c_{a}")) for a in tracked])
    cmp = cmp.withColumn("_changed", changed).withColumn("_insert", changed | ~has_current)

    closing = cmp.filter("_changed").select(F.col("_cur_key").alias(key_col), F.lit(True).alias("_close"))
    kept = target.join(F.broadcast(closing) if few else closing, key_col, "left")
    close = F.coalesce(F.col("_close"), F.lit(False))
    kept = kept.select(*[
        F.when(close, F.lit("N")).otherwise(F.col(c)).alias(c) if c == "is_current" else
        F.when(close, start).otherwise(F.col(c)).alias(c) if c == "effective_to" else
        F.when(close, F.lit(batch_id).cast("long")).otherwise(F.col(c)).alias(c) if c == "load_batch_id" else
        F.col(c)
        for c in target.columns])

    inserted = cmp.filter("_insert").select(
        F.lit(None).cast("long").alias(key_col), F.col(natural_key), *tracked,
        start.alias("effective_from"), literal(OPEN_END, T.TimestampNTZType()).alias("effective_to"),
        F.lit("Y").alias("is_current"),
        (F.coalesce(F.col("_max_version"), F.lit(0)) + 1).cast("int").alias("version"),
        F.lit(batch_id).cast("long").alias("load_batch_id"))
    inserted = with_new_keys(with_readable_ids(inserted.select(*target.columns)), target, [natural_key, "version"], key_col)
    return with_readable_ids(kept).unionByName(inserted)
