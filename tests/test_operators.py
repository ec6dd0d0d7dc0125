import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.operators.keys import assign_keys
from starmart.operators.scd import DimensionLoadError, apply_type2, upsert_type1, validate_source

CUSTOMERS = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
ORDERS = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
          "order_delivered_customer_date string, order_estimated_delivery_date string")


def test_primary_payment_ranks_single_payments(spark):
    rows = [
        ("o1", "1", "credit_card", "100.00"), ("o1", "2", "voucher", "100.00"),   # tie: lower sequence wins
        ("o2", "1", "credit_card", "abc"), ("o2", "2", "boleto", "5.00"),         # not a number ranks last
        ("o3", "1", "credit_card", "90.00"), ("o3", "2", "voucher", "50.00"), ("o3", "3", "voucher", "50.00"),
        ("o4", "1", None, "10.00"), ("o4", "1", None, "10.00"),                    # repeated row, NULL type
    ]
    df = spark.createDataFrame(rows, "order_id string, payment_sequential string, payment_type string, payment_value string")
    got = {r.order_id: r.payment_type for r in facts.primary_payment(df).collect()}
    assert got == {"o1": "credit_card", "o2": "boleto", "o3": "credit_card", "o4": None}


def test_earliest_address_and_delta(spark):
    customers = spark.createDataFrame([
        ("c1", "p1", "123", "A", "SP"), ("c2", "p1", "999", "B", "RJ"),           # p1 moved
        ("c3", "p2", "1", "X", "MG"), ("c4", "p2", "2", "Y", "MG"), ("c5", "p2", "1", "X", "MG"),  # A -> B -> A
        ("c6", "p3", "00123", "Z", None), ("c7", "p3", "123", "Z", None),          # same padded zip
        ("c8", "p4", "5", "Q", "BA"),                                                # no order
        ("c9", "p5", "7", "R", "PE"), ("c10", "p5", "8", "S", "PE"),               # equal timestamps
    ], CUSTOMERS)
    orders = spark.createDataFrame([
        ("o1", "c1", "delivered", "2017-01-01 10:00:00", None, None),
        ("o2", "c2", "delivered", "2017-05-01 10:00:00", None, None),
        ("o3", "c3", "delivered", "2017-01-01 10:00:00", None, None),
        ("o4", "c4", "delivered", "2017-02-01 10:00:00", None, None),
        ("o5", "c5", "delivered", "2017-03-01 10:00:00", None, None),
        ("o6", "c6", "delivered", "2017-01-01 10:00:00", None, None),
        ("o7", "c7", "delivered", "2017-02-01 10:00:00", None, None),
        ("o9", "c9", "delivered", "2017-01-01 10:00:00", None, None),
        ("o10", "c10", "delivered", "2017-01-01 10:00:00", None, None),
    ], ORDERS)
    early = {r.customer_unique_id: (r.zip_code_prefix, r.city) for r in dims.earliest_address(customers, orders).collect()}
    # Equal timestamps: the smallest customer id as text wins, and "c10" sorts before "c9".
    assert early == {"p1": ("00123", "A"), "p2": ("00001", "X"), "p3": ("00123", "Z"), "p4": ("00005", "Q"),
                     "p5": ("00008", "S")}
    delta = {r.customer_unique_id: tuple(r) for r in dims.customer_delta(customers, orders).collect()}
    assert set(delta) == {"p1", "p5"}
    assert delta["p1"] == ("c2", "p1", "999", "B", "RJ")
    assert delta["p5"][0] == "c9"


def _dim(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_type1_upsert_keeps_stamps_of_unchanged_rows(spark):
    target = _dim(spark, [(-1, "UNKNOWN", None, "Unknown", None, None), (1, "s1", "00001", "A", "SP", 1),
                          (2, "s2", "00002", "B", None, 1), (3, "s3", "00003", "C", "RJ", 1)], S.DIM_SELLER)
    source = spark.createDataFrame([("s1", "00001", "A", "SP"), ("s2", "00002", "B", "MG"), ("s4", "00004", "D", "BA")],
                                   "seller_id string, zip_code_prefix string, city string, state string")
    out = {r.seller_id: r for r in upsert_type1(target, source, "seller_key", "seller_id",
                                                ["zip_code_prefix", "city", "state"], 2).collect()}
    assert out["s1"].load_batch_id == 1 and out["s1"].seller_key == 1          # unchanged
    assert out["s2"].load_batch_id == 2 and out["s2"].state == "MG" and out["s2"].seller_key == 2  # NULL -> value
    assert out["s3"].load_batch_id == 1                                          # absent from source stays
    assert out["s4"].load_batch_id == 2 and out["s4"].seller_key > 3             # new, new key
    assert out["UNKNOWN"].seller_key == -1


def test_repeated_natural_key_fails_the_step(spark):
    source = spark.createDataFrame([("s1",), ("s1",)], "seller_id string")
    with pytest.raises(DimensionLoadError):
        validate_source(source, "seller_id", {}, "dim_seller")


def test_type2_closes_and_versions(spark):
    t0 = dt.datetime(2019, 1, 1, 2)
    t1 = dt.datetime(2019, 1, 2, 2)
    end = dt.datetime(9999, 12, 31)
    target = _dim(spark, [
        (-1, "UNKNOWN", None, "Unknown", None, dt.datetime(1900, 1, 1), end, "Y", 1, None),
        (1, "p1", "00001", "A", "SP", t0, end, "Y", 1, 1),
        (2, "p2", "00002", "B", None, t0, end, "Y", 1, 1),
    ], S.DIM_CUSTOMER)
    source = spark.createDataFrame([("p1", "00001", "A", "SP"), ("p2", "00002", "B", "MG"), ("p3", "00003", "C", "RJ")],
                                   "customer_unique_id string, zip_code_prefix string, city string, state string")
    out = apply_type2(target, source, "customer_key", "customer_unique_id", ["zip_code_prefix", "city", "state"], 2, t1)
    rows = {(r.customer_unique_id, r.version): r for r in out.collect()}
    assert rows[("p1", 1)].is_current == "Y" and rows[("p1", 1)].load_batch_id == 1
    assert rows[("p2", 1)].is_current == "N" and rows[("p2", 1)].effective_to == t1 and rows[("p2", 1)].load_batch_id == 2
    assert rows[("p2", 2)].is_current == "Y" and rows[("p2", 2)].state == "MG" and rows[("p2", 2)].effective_from == t1
    assert rows[("p3", 1)].is_current == "Y" and rows[("p3", 1)].customer_key > 2
    assert len({r.customer_key for r in rows.values()}) == len(rows)
    again = apply_type2(out, source, "customer_key", "customer_unique_id", ["zip_code_prefix", "city", "state"], 3, t1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_few_changes_do_not_shuffle_the_dimension(spark):
    t0, t1, end = dt.datetime(2019, 1, 1, 2), dt.datetime(2019, 1, 2, 2), dt.datetime(9999, 12, 31)
    target = _dim(spark, [(1, "p1", "00001", "A", "SP", t0, end, "N", 1, 1), (2, "p1", "00002", "A", "SP", t0, end, "Y", 2, 1),
                          (3, "p2", "00002", "B", None, t0, end, "Y", 1, 1), (4, "p3", "00003", "B", "RJ", t0, end, "Y", 1, 1)],
                  S.DIM_CUSTOMER)
    source = spark.createDataFrame([("p1", "00009", "A", "SP"), ("p3", "00003", "B", "RJ"), ("p4", None, "C", "RJ"), (None, "1", "C", "RJ")],
                                   "customer_unique_id string, zip_code_prefix string, city string, state string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        all_rows, few = [apply_type2(target, source, "customer_key", "customer_unique_id", ["zip_code_prefix", "city", "state"], 2, t1, f)
                         for f in (False, True)]
        by_key = [out._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(customer_key") for out in (all_rows, few)]
        assert by_key[0] > 0 and by_key[1] == 0
        assert sorted(map(str, few.collect())) == sorted(map(str, all_rows.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_keys_do_not_depend_on_partitioning(spark):
    ids = [(f"id{i:04d}",) for i in range(500)]
    a = assign_keys(spark.createDataFrame(ids, "k string").repartition(1), ["k"], "key", F.lit(10))
    b = assign_keys(spark.createDataFrame(ids, "k string").repartition(7), ["k"], "key", F.lit(10))
    ka = {r.k: r.key for r in a.collect()}
    assert ka == {r.k: r.key for r in b.collect()}
    assert len(set(ka.values())) == 500 and min(ka.values()) > 10


def _lines(spark, rows):
    return spark.createDataFrame(rows, "order_id string, order_item_id string, product_id string, seller_id string, "
                                       "shipping_limit_date string, price string, freight_value string")


def test_classify_rejects_by_rule_and_existing_state(spark):
    ctx = spark.createDataFrame([
        ("o1", "delivered", "2017-01-05 10:00:00", "2017-01-10 10:00:00", "2017-01-20 00:00:00", 7, 3, "credit_card"),
        ("o2", "delivered", "2017-01-05 10:00:00", "2031-01-10 10:00:00", "2017-01-20 00:00:00", 7, 3, "credit_card"),
        ("o3", "shipped", "2017-01-05 10:00:00", None, "2017-01-20 00:00:00", 7, 3, "credit_card"),
    ], "order_id string, order_status string, order_purchase_timestamp string, order_delivered_customer_date string, "
       "order_estimated_delivery_date string, customer_key bigint, payment_type_key bigint, primary_payment_type string")
    lines = _lines(spark, [
        ("o1", "1", "p", "s", None, "10.00", "1.00"),      # fine
        ("o1", "2", "p", "s", None, "abc", "1.00"),        # conversion
        ("o1", "3", "p", "s", None, "-1.00", "1.00"),      # negative
        ("o2", "1", "p", "s", None, "10.00", "1.00"),      # delivered in 2031
        ("o9", "1", "p", "s", None, "10.00", "1.00"),      # missing order
        ("o3", "1", "p", "s", None, "-5.00", "1.00"),      # existing, unchanged: never rejected
    ])
    dim_product = spark.createDataFrame([(5, "p")], "product_key bigint, product_id string")
    dim_seller = spark.createDataFrame([(6, "s")], "seller_key bigint, seller_id string")
    existing = spark.createDataFrame([("o3", 1, "shipped", None)],
                                     "order_id string, order_item_id int, order_status string, delivered_date_key int")
    cal = spark.range(0, 1461).select(F.date_add(F.lit(dt.date(2016, 1, 1)), F.col("id").cast("int")).alias("d")).select(
        (F.year("d") * 10000 + F.month("d") * 100 + F.dayofmonth("d")).alias("date_key"))
    out = facts.prepare_lines(lines, ctx, dim_product, dim_seller, existing, cal)
    got = {(r.order_id, r.order_item_id_text): r.reason for r in out.collect()}
    assert got == {("o1", "1"): None, ("o1", "2"): "CONVERSION", ("o1", "3"): "CHECK", ("o2", "1"): "FOREIGN_KEY",
                   ("o9", "1"): "NOT_NULL", ("o3", "1"): None}


def test_counted_lines_collapse_to_the_same_rows(spark):
    valid = spark.range(12).selectExpr(
        "concat('o', id div 4) AS order_id", "cast(id % 4 div if(id < 8, 1, 2) AS int) AS order_item_id", "20170105 AS order_date_key",
        "cast(null AS int) AS delivered_date_key", "20170120 AS estimated_delivery_date_key", "1L AS customer_key",
        "id AS product_key", "3L AS seller_key", "cast(null AS long) AS payment_type_key", "'shipped' AS order_status",
        "cast(9 AS decimal(10,2)) AS price", "cast(1 AS decimal(10,2)) AS freight_value", "concat('p', id % 3) AS product_id",
        "'s' AS seller_id")
    plain, counted = facts.collapse_grain(valid), facts.collapse_grain(facts.with_grain_lines(valid))
    assert counted.schema.names == plain.schema.names and plain.count() == 10
    assert sorted(map(repr, counted.collect())) == sorted(map(repr, plain.collect()))


def test_collapse_and_merge(spark):
    cols = ("order_id string, order_item_id int, order_date_key int, delivered_date_key int, estimated_delivery_date_key int, "
            "customer_key bigint, product_key bigint, seller_key bigint, payment_type_key bigint, order_status string, "
            "price decimal(10,2), freight_value decimal(10,2), product_id string, seller_id string")
    valid = spark.createDataFrame([
        ("o1", 1, 20170105, None, 20170120, 1, 2, 3, 4, "shipped", Decimal("9.00"), Decimal("1.00"), "pb", "s"),
        ("o1", 1, 20170105, None, 20170120, 1, 2, 3, 4, "shipped", Decimal("8.00"), Decimal("1.00"), "pa", "s"),
        ("o2", 1, 20170105, 20170110, 20170120, 1, 2, 3, 4, "delivered", Decimal("5.00"), Decimal("1.00"), "p", "s"),
    ], cols)
    kept = facts.collapse_grain(valid)
    k = {r.order_id: r for r in kept.collect()}
    assert k["o1"].valid_lines == 2 and k["o1"].price == Decimal("8.00")
    existing = spark.createDataFrame([
        ("o2", 1, 20170105, None, 20170120, 1, 2, 3, 4, "shipped", Decimal("5.00"), Decimal("1.00"), 1),
        ("o3", 1, 20170105, None, 20170120, 1, 2, 3, 4, "shipped", Decimal("5.00"), Decimal("1.00"), 1),
    ], S.FACT_SALES)
    merged = {r.order_id: r for r in facts.merge_fact(existing, kept, 2).collect()}
    assert merged["o1"]._action == "insert" and merged["o1"].load_batch_id == 2
    assert merged["o2"]._action == "update" and merged["o2"].order_status == "delivered" and merged["o2"].load_batch_id == 2
    assert merged["o3"]._action == "keep" and merged["o3"].load_batch_id == 1


class _Star:
    """A star of given tables, for reports on made-up rows."""

    def __init__(self, **tables):
        self.tables = tables

    def table(self, name):
        return self.tables[name]


def test_repeat_purchases_of_a_very_frequent_buyer_equal_a_window(spark):
    from pyspark.sql import Window

    from starmart.operators import reports
    day = F.date_format(F.date_add(F.lit("2017-01-01").cast("date"), (F.col("id") * 7919 % 700).cast("int")), "yyyyMMdd")
    fact = spark.range(520_000).select(
        F.when(F.col("id") < 500_000, 1).otherwise(2 + F.col("id") % 15_000).alias("customer_key"),
        F.format_string("o%07d", "id").alias("order_id"), day.cast("int").alias("order_date_key"),
        F.lit("delivered").alias("order_status"))
    fact = fact.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in S.FACT_SALES if f.name not in fact.columns])
    people = spark.range(1, 15_010).select(F.col("id").alias("customer_key"), F.col("id").cast("string").alias(
        "customer_unique_id"), F.lit("SP").alias("state"))
    got = reports.repeat_purchase_gap(_Star(fact_sales=fact, dim_customer=people))
    by = Window.partitionBy("customer_key").orderBy("order_date_key", "order_id")
    date = F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd")
    want = fact.withColumn("order_date", date).select(
        F.col("customer_key").cast("string"), F.row_number().over(by).cast("int"),
        F.count("order_id").over(Window.partitionBy("customer_key")).cast("int").alias("n"), "order_id", "order_date",
        F.lag("order_date").over(by).alias("previous"), F.datediff("order_date", F.lag("order_date").over(by)),
        F.lead("order_date").over(by)).filter("n >= 2")
    assert got.count() == want.count() > 500_000
    assert got.exceptAll(want).isEmpty()


def test_unknown_members_are_seeded_once(spark):
    seeded = dims.seed_unknown(dims.unknown_member(spark, "dim_seller"), "dim_seller")
    assert seeded.filter("seller_key = -1").count() == 1
    empty = spark.createDataFrame([], S.DIM_SELLER)
    assert dims.seed_unknown(empty, "dim_seller").filter("seller_key = -1").count() == 1
    row = dims.unknown_member(spark, "dim_customer").first()
    assert (row.customer_unique_id, row.city, row.is_current, row.version) == ("UNKNOWN", "Unknown", "Y", 1)
    assert row.effective_from == dt.datetime(1900, 1, 1) and row.effective_to == dt.datetime(9999, 12, 31)
