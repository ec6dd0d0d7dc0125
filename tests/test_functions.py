import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.parsing import pad_zip, parse_date_key, parse_money, parse_whole, payment_label
from starmart.functions.rounding import ratio_half_up


def test_money_rounds_half_up_and_refuses_bad_text(spark):
    df = spark.createDataFrame([(v,) for v in ["1.005", "12,50", "abc", None, "-3", "123456789.00", "12.345"]],
                               "s string")
    value, failed = parse_money(F.col("s"))
    rows = df.select("s", value.alias("v"), failed.alias("f")).collect()
    got = {r.s: (r.v, r.f) for r in rows}
    assert got["1.005"] == (Decimal("1.01"), False)
    assert got["12,50"] == (None, True)
    assert got["abc"] == (None, True)
    assert got[None] == (None, False)
    assert got["-3"] == (Decimal("-3.00"), False)
    assert got["123456789.00"] == (None, True)
    assert got["12.345"] == (Decimal("12.35"), False)


def test_whole_numbers_round_and_respect_digits(spark):
    df = spark.createDataFrame([(v,) for v in ["1", "1.5", "250.0", "1000", "x"]], "s string")
    value, failed = parse_whole(F.col("s"), 3)
    got = {r.s: (r.v, r.f) for r in df.select("s", value.alias("v"), failed.alias("f")).collect()}
    assert got == {"1": (1, False), "1.5": (2, False), "250.0": (250, False), "1000": (None, True), "x": (None, True)}


def test_date_keys_accept_unpadded_parts_and_refuse_impossible_dates(spark):
    vals = ["2017-03-05 09:05:00", "2017-3-5 9:05:00", "2017-03-05", "2017-02-30 10:00:00", "n/a",
            "31/12/2017 10:00", "2017-13-01 00:00:00", "2016-02-29 12:00:00", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    key, failed = parse_date_key(F.col("s"))
    got = {r.s: (r.k, r.f) for r in df.select("s", key.alias("k"), failed.alias("f")).collect()}
    assert got["2017-03-05 09:05:00"] == (20170305, False)
    assert got["2017-3-5 9:05:00"] == (20170305, False)
    assert got["2017-03-05"] == (20170305, False)
    assert got["2016-02-29 12:00:00"] == (20160229, False)
    for bad in ["2017-02-30 10:00:00", "n/a", "31/12/2017 10:00", "2017-13-01 00:00:00"]:
        assert got[bad] == (None, True)
    assert got[None] == (None, False)


def test_zip_padding_and_payment_labels(spark):
    df = spark.createDataFrame([("123", "gift_card"), ("123456", "credit_card"), ("", "boleto"), (None, "pix_qr")],
                               "z string, code string")
    rows = df.select(pad_zip(F.col("z")).alias("z"), payment_label(F.col("code")).alias("l")).collect()
    assert [(r.z, r.l) for r in rows] == [("00123", "Gift Card"), ("12345", "Credit card"),
                                         (None, "Boleto (bank slip)"), (None, "Pix Qr")]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 9, 10 ** 9), st.integers(-10 ** 6, 10 ** 6)), min_size=1, max_size=20))
def test_ratio_half_up_is_exact(spark, pairs):
    df = spark.createDataFrame([(Decimal(n) / 100, d) for n, d in pairs], "n decimal(20,2), d bigint")
    got = [r.q for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2, num_scale=2, factor=100).alias("q")).collect()]
    for (n, d), q in zip(pairs, got):
        if d == 0:
            assert q is None
        else:
            exact = (Decimal(n) / 100 * 100 / Decimal(d))
            sign = -1 if exact < 0 else 1
            expected = sign * abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert q == expected, (n, d)


def test_calendar_attributes(spark):
    from starmart.operators.dates import date_dimension, extend_calendar
    cal = date_dimension(spark, dt.date(2016, 1, 1), dt.date(2019, 12, 31))
    assert cal.count() == 1461
    leap = cal.filter("date_key = 20160229").first()
    assert leap is not None and leap.day_name == "Monday"
    jan1 = cal.filter("date_key = 20170101").first()
    assert (jan1.day_name, jan1.day_of_week_num, jan1.iso_week_num, jan1.year_num, jan1.is_weekend) == (
        "Sunday", 7, 52, 2017, "Y")
    assert jan1.month_start_date == dt.date(2017, 1, 1) and jan1.year_month == "2017-01"
    marked = cal.withColumn("day_name", F.when(F.col("date_key") == 20160229, F.lit("LEAP")).otherwise(F.col("day_name")))
    ext = extend_calendar(marked, dt.date(2015, 12, 1), dt.date(2020, 6, 30))
    assert ext.count() == (dt.date(2020, 6, 30) - dt.date(2015, 12, 1)).days + 1
    assert ext.filter("date_key = 20160229").first().day_name == "LEAP"
