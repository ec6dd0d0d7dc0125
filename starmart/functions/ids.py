"""A compact form of the extract ids, and of times, for joins and shuffles.

The extracts name their members by 32 hexadecimal digits, which shuffle compression cannot
shorten.  As bytes they take half the room.  Any other text is kept as it is with an ending
that no packed id can have, so packed ids are equal exactly where their texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id")
PACKED_BYTES = 16
ENDING = bytes(PACKED_BYTES + 1)


def packed(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(text)).otherwise(
        F.concat(text.cast("binary"), F.lit(ENDING)))


def unpacked(data: Column) -> Column:
    """The text that :func:`packed` was given."""
    return F.when(F.length(data) == PACKED_BYTES, F.lower(F.hex(data))).otherwise(
        F.substring(data, F.lit(1), F.length(data) - len(ENDING)).cast("string"))


TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIME_BYTES = 7


def packed_time(text: Column) -> Column:
    """The 14 digits of a time as bytes; any other text as for ids."""
    return F.when(text.rlike(TIME), F.unhex(F.translate(text, "- :", ""))).otherwise(
        F.concat(text.cast("binary"), F.lit(ENDING)))


def unpacked_time(data: Column) -> Column:
    """The text that :func:`packed_time` was given."""
    digits = F.hex(data)
    parts = [F.substring(digits, first, length) for first, length in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))]
    return F.when(F.length(data) == TIME_BYTES, F.concat(F.concat_ws("-", *parts[:3]), F.lit(" "), F.concat_ws(":", *parts[3:]))
                  ).otherwise(unpacked(data))


def id_text(df: DataFrame, name: str) -> Column:
    """An id column of ``df`` as text, whether it is packed or not."""
    return unpacked(F.col(name)) if isinstance(df.schema[name].dataType, T.BinaryType) else F.col(name)


def _changed(df: DataFrame, kind: type, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f.name)) for f in df.schema.fields
                           if f.name in ID_COLUMNS and isinstance(f.dataType, kind)})


def with_packed_ids(df: DataFrame) -> DataFrame:
    """The frame with the text of every id column packed."""
    return _changed(df, T.StringType, packed)


def with_readable_ids(df: DataFrame) -> DataFrame:
    """The frame with every packed id column as text again."""
    return _changed(df, T.BinaryType, unpacked)
