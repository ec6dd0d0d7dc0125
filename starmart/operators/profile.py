"""Profile of text extracts: missing, distinct, longest and unreadable values of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.frames import rows_frame
from starmart.functions.parsing import parse_date_key

NUMBER_SHAPE = r"^-?[0-9]+(\.[0-9]+)?\z"


def _unreadable(column: Column, value: Column) -> Column:
    """Whether a value cannot be read as what its column holds; never for plain text."""
    return (F.when(column.isin(*sorted(S.DATE_COLUMNS)), parse_date_key(value)[1])
            .when(column.isin(*sorted(S.NUMBER_COLUMNS)), ~value.rlike(NUMBER_SHAPE)).otherwise(F.lit(False)))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of the given all-text tables, also for tables without rows.

    Values are counted by (table, column, value) first, which combines before the shuffle, so
    a value that fills a third of a column is no hot key, and each different value is read once.
    """
    cells = reduce(DataFrame.union, [
        frame.select(F.explode(F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                                  F.col(c).alias("value")) for c in frame.columns])).alias("cell"))
        .select("cell.*") for name, frame in tables.items()])
    values = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    found = values.groupBy("table_name", "column_name").agg(
        F.sum(n).alias("row_count"), F.sum(F.when(value.isNull(), n)).alias("null_count"),
        F.count(value).alias("distinct_count"), F.max(F.length(value)).alias("max_length"),
        F.sum(F.when(_unreadable(F.col("column_name"), value), n)).alias("unreadable_count"))
    columns = rows_frame(next(iter(tables.values())).sparkSession,
                         [(name, c) for name, frame in tables.items() for c in frame.columns],
                         "table_name string, column_name string")
    counts = ("row_count", "null_count", "distinct_count", "unreadable_count")
    return columns.join(found, ["table_name", "column_name"], "left").fillna(0, list(counts)).select(
        "table_name", "column_name", "row_count", "null_count", "distinct_count", "max_length", "unreadable_count")
