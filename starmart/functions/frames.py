"""Small literal DataFrames built inside the JVM.

Frames made from Python lists are scanned through Python worker processes; literals
expanded from a one-row range stay in the JVM and in whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal(value, data_type: T.DataType) -> Column:
    """A typed literal; date-times go through ISO text so no time zone shifts them."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(data_type)
    return F.lit(value).cast(data_type)


def rows_frame(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A DataFrame of ``rows`` (tuples or dicts) with ``schema``."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if not rows:
        # limit(0) lets the optimizer see an empty relation and drop joins against it.
        return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).limit(0)
    structs = []
    for row in rows:
        values = [row.get(f.name) for f in schema.fields] if isinstance(row, dict) else list(row)
        structs.append(F.struct(*[literal(v, f.dataType).alias(f.name)
                                  for v, f in zip(values, schema.fields)]))
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields])


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return rows_frame(spark, [], schema)
