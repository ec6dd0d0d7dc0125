"""Typing of extract text into warehouse values, as JVM-side column expressions.

Every parser returns ``(value, failed)``: ``value`` is NULL when the text is NULL or
cannot be typed, and ``failed`` is true only for non-NULL text that cannot be typed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough to hold any value the warehouse accepts before range checks.
_NUMBER = "decimal(38,10)"
# Year-month-day with an optional time; one- or two-digit parts are accepted.
DATE_PATTERN = "yyyy-M-d[ H:m:s]"
DATE_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}:\d{1,2})?$"

# Labels of the known payment codes; any other code is title-cased.
PAYMENT_LABELS = {
    "credit_card": "Credit card",
    "debit_card": "Debit card",
    "boleto": "Boleto (bank slip)",
    "voucher": "Voucher",
    "not_defined": "Not defined",
}


def blank_to_null(c: Column) -> Column:
    """Empty text means NULL, as in the CSV extracts."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def parse_number(c: Column) -> Column:
    """Text as an exact decimal, NULL when it is not a number."""
    return c.try_cast(_NUMBER)


def _rounded(c: Column, places: int) -> Column:
    """Text rounded half up to ``places``, NULL when it is not a number.

    Only the first digit after those places decides, so later ones are cut off the text
    instead of being rounded into it when it becomes a decimal.
    """
    cut = F.regexp_replace(c, rf"^(\s*[+-]?\d*\.\d{{{places + 1}}})\d+(\s*)$", "$1$2")
    return F.round(parse_number(cut), places)


def parse_whole(c: Column, digits: int) -> tuple[Column, Column]:
    """Text rounded half up to an integer of at most ``digits`` digits."""
    rounded = _rounded(c, 0)
    ok = rounded.isNotNull() & (F.abs(rounded) < F.lit(10 ** digits))
    value = F.when(ok, rounded.cast("int"))
    return value, c.isNotNull() & ~ok


def parse_money(c: Column, int_digits: int = 8, scale: int = 2) -> tuple[Column, Column]:
    """Dot-decimal text rounded half up to ``scale`` places with at most ``int_digits``."""
    rounded = _rounded(c, scale)
    ok = rounded.isNotNull() & (F.abs(rounded) < F.lit(10 ** int_digits))
    value = F.when(ok, rounded.cast(f"decimal({int_digits + scale},{scale})"))
    return value, c.isNotNull() & ~ok


def parse_date_key(c: Column) -> tuple[Column, Column]:
    """Timestamp or date text as a ``yyyymmdd`` integer key; impossible dates fail."""
    ts = F.when(c.rlike(DATE_SHAPE), F.try_to_timestamp(c, F.lit(DATE_PATTERN)))
    key = F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)
    return key.cast("int"), c.isNotNull() & ts.isNull()


def date_key_to_date(key: Column) -> Column:
    return F.make_date((key / 10000).cast("int"), ((key / 100).cast("int") % 100), key % 100)


def too_long(c: Column, width: int) -> Column:
    return c.isNotNull() & (F.length(c) > F.lit(width))


def pad_zip(c: Column) -> Column:
    """Zip prefix left-padded with zeros to five characters; blank or NULL stays NULL."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string")).otherwise(
        F.lpad(c, 5, "0"))


def payment_label(code: Column) -> Column:
    expr = None
    for known, label in PAYMENT_LABELS.items():
        expr = (F.when(code == known, F.lit(label)) if expr is None
                else expr.when(code == known, F.lit(label)))
    return expr.otherwise(F.initcap(F.regexp_replace(code, "_", " ")))
