"""Rollback, repair of unknown keys, history from order dates, restatements, causes and affinities."""

import datetime as dt
import itertools
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart import schemas as S
from starmart.functions.parsing import parse_date_key, parse_money, parse_whole
from starmart.operators.affinity import shared_buyers
from starmart.operators.deliveries import late_delivery_causes
from starmart.operators.quality import dimension_integrity
from starmart.operators.restatement import compare_lines, revenue_restatement
from starmart.plans.pipeline import delta_load, full_load
from starmart.plans.repair import KEYS, repair_unknown_keys
from starmart.plans.rollback import RollbackError, roll_back
from starmart.plans.warehouse import Warehouse
from starmart.session import new_run_dir


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def test_only_the_first_digit_after_the_last_place_decides(spark):
    texts = ["1.00499999999", "1.005", "1.00500000001", "-1.00499999999", "0.49999999999", "0.5", "2.5e0", "1.", ".4999"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.m, r.w) for r in frame.select("t", parse_money(F.col("t"))[0].alias("m"), parse_whole(F.col("t"), 3)[0].alias("w")).collect()}
    assert got == {"1.00499999999": (Decimal("1.00"), 1), "1.005": (Decimal("1.01"), 1), "1.00500000001": (Decimal("1.01"), 1),
                   "-1.00499999999": (Decimal("-1.00"), -1), "0.49999999999": (Decimal("0.50"), 0), "0.5": (Decimal("0.50"), 1),
                   "2.5e0": (Decimal("2.50"), 3), "1.": (Decimal("1.00"), 1), ".4999": (Decimal("0.50"), 0)}


def test_date_parts_have_one_or_two_digits(spark):
    texts = ["2017-001-05", "2017-01-05 001:02:03", "2017-01-005", "17-01-05", "2017-01-05 1:2:3", "2017-1-5"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.k for r in frame.select(parse_date_key(F.col("t"))[0].alias("k")).collect()] == [None] * 4 + [20170105] * 2


def test_rollback_equals_never_having_loaded(spark, folder):
    source, wh = jobs.source_of(folder), Warehouse(spark, new_run_dir(spark, "rollback"))
    full_load(spark, wh, source, batch_start=jobs.batch_start(1))
    tables = ["stg_orders", *S.WAREHOUSE_TABLES]
    first = {t: rows(wh.table(t)) for t in tables}
    orders = jobs.extract(spark, folder, "orders").withColumn("order_status", F.lit("canceled"))
    full_load(spark, wh, jobs.source_of(folder, orders=orders), batch_start=jobs.batch_start(2))
    delta_load(spark, wh, source, batch_start=jobs.batch_start(3))
    last = {t: rows(wh.table(t)) for t in tables}
    failed = full_load(spark, wh, jobs.source_of(folder, products=orders), batch_start=jobs.batch_start(4))
    assert failed.status == "FAILED"
    before = wh.manifest()[:]
    for refused in (failed.batch_id, 77):
        with pytest.raises(RollbackError):
            roll_back(wh, refused)
    assert wh.manifest() == before
    assert {"dim_customer", "fact_sales", "stg_orders", "stg_customer_delta"} <= set(roll_back(wh, 1))
    reopened = Warehouse(spark, wh.root)
    assert {t: rows(reopened.table(t)) for t in tables} == first and not reopened.has("stg_customer_delta")
    assert roll_back(reopened, 1) == []
    roll_back(reopened, 3)
    assert {t: rows(reopened.table(t)) for t in tables} == last
    roll_back(reopened, 1)
    delta = delta_load(spark, reopened, source, batch_start=jobs.batch_start(3))
    assert delta.batch_id == 5 and len(reopened.ledger_rows()) == 5
    lasting = [c for c in S.DIM_CUSTOMER.fieldNames() if c != "load_batch_id"]
    assert rows(reopened.table("dim_customer").select(*lasting)) != Counter()
    alone = Warehouse(spark, new_run_dir(spark, "alone"))
    full_load(spark, alone, source, batch_start=jobs.batch_start(1))
    delta_load(spark, alone, source, batch_start=jobs.batch_start(3))
    assert rows(reopened.table("dim_customer").select(*lasting)) == rows(alone.table("dim_customer").select(*lasting))


def test_repaired_keys_equal_a_load_from_complete_tables(spark, folder):
    wh = Warehouse(spark, new_run_dir(spark, "repair"))
    late = {name: jobs.extract(spark, folder, name) for name in ("customers", "payments", "products", "sellers")}
    # Half of the products are known from the start, and some sellers never arrive.
    products = late["products"].filter(F.crc32("product_id") % 2 == 0)
    sellers = late["sellers"].filter(F.crc32("seller_id") % 5 > 0)
    empty = {name: frame.limit(0) for name, frame in late.items()}
    full_load(spark, wh, jobs.source_of(folder, **{**empty, "products": products}), batch_start=jobs.batch_start(1))
    full_load(spark, wh, jobs.source_of(folder, sellers=sellers), batch_start=jobs.batch_start(2))
    result = repair_unknown_keys(wh, jobs.batch_start(3))
    complete = Warehouse(spark, new_run_dir(spark, "complete"))
    full_load(spark, complete, jobs.source_of(folder, sellers=sellers), batch_start=jobs.batch_start(1))
    assert rows(jobs.natural_ids(wh)) == rows(jobs.natural_ids(complete))
    fact = wh.table("fact_sales")
    assert result.unknown == {k: fact.filter(F.col(k) == -1).count() for k in KEYS} and result.unknown["seller_key"] > 0
    assert 0 < result.repaired["product_key"] < result.repaired["customer_key"]
    entry, again = wh.current_entry("fact_sales"), repair_unknown_keys(wh, jobs.batch_start(4))
    assert wh.current_entry("fact_sales") == entry
    assert again.unknown == result.unknown and not any(again.repaired.values())


def test_restatement_names_each_change_once(spark):
    shape = "order_id string, order_item_id int, order_status string, delivered_date_key int, order_date_key int, price decimal(10,2)"

    def lines(*items):
        return spark.createDataFrame([(o, 1, s, d, 20170100 + m * 100 + 5, Decimal(p)) for o, s, d, m, p in items], shape)

    before = lines(("a", "shipped", None, 0, 10), ("b", "delivered", 1, 0, 20), ("c", "canceled", None, 0, 40), ("d", "canceled", None, 1, 5))
    after = lines(("a", "delivered", 1, 0, 10), ("b", "canceled", 1, 0, 20), ("c", "delivered", None, 0, 40),
                  ("d", "unavailable", None, 1, 5), ("e", "shipped", None, 0, 80), ("f", "canceled", None, 0, 160), ("g", "shipped", None, 2, 0))
    got = {r.month_start.month: tuple(map(int, r[1:])) for r in compare_lines(before, after).collect()}
    assert got == {1: (30, 80, 20, 40, 130, 5), 2: (0, 0, 0, 0, 0, 1), 3: (0, 0, 0, 0, 0, 1)}


def test_restatement_adds_up_and_agrees_with_both_states(spark, folder):
    wh = jobs._full_then_second_extract(spark, folder)
    found = revenue_restatement(wh, 1, 2).collect()
    for r in found:
        assert r.revenue_before + r.added + r.reinstated - r.removed == r.revenue_after
    assert sum(r.changed_lines for r in found) == wh.table("fact_sales").filter("load_batch_id = 2").count() > 0
    same = revenue_restatement(wh, 2, 2).collect()
    assert len(same) == len(found) and not any(r.changed_lines or r.added for r in same)


def test_each_late_order_has_one_cause(spark):
    days = {None: None} | {n: f"2018-05-{n:02d} 10:00:00" for n in range(1, 29)}
    # order, seller lines' limits, handed over, delivered, estimated, status
    cases = [("on time", [5], 9, 10, 12, "delivered"), ("handover", [None, 5, 20], 9, 20, 12, "delivered"),
             ("transit", [9, None], 9, 20, 12, "delivered"), ("no carrier day", [5], None, 20, 12, "delivered"),
             ("no limits", [None, None], 9, 20, 12, "delivered"), ("no estimate", [5], 9, 20, None, "delivered"),
             ("shipped", [5], 9, 20, 12, "shipped"), ("undelivered", [5], 9, None, 12, "delivered")]
    orders = spark.createDataFrame([(o, s, days[c], days[d], days[e]) for o, _, c, d, e, s in cases + cases[:2]],
                                   "order_id string, order_status string, order_delivered_carrier_date string, "
                                   "order_delivered_customer_date string, order_estimated_delivery_date string")
    lines = spark.createDataFrame([(o, "s", days[due]) for o, limits, *_ in cases for due in limits * 2]
                                  + [("handover", None, None), ("nowhere", "t", None)],
                                  "order_id string, seller_id string, shipping_limit_date string")
    assert [tuple(r) for r in late_delivery_causes(lines, orders).collect()] == [("s", 6, 4, 1, 1, 2, Decimal("66.67"))]


def test_affinity_counts_people_not_orders(spark):
    baskets = {"p": "abc", "q": "ab", "r": "a", "s": "cd", "hot": "ad" * 500}
    frame = spark.createDataFrame([(p, c) for p, basket in baskets.items() for c in basket], "person string, category string")
    found = {(r.category_a, r.category_b): (r.people_a, r.people_b, r.people_both, round(r.lift, 9)) for r in shared_buyers(frame).collect()}
    own = Counter(c for basket in baskets.values() for c in set(basket))
    both = Counter(pair for basket in baskets.values() for pair in itertools.combinations(sorted(set(basket)), 2))
    assert found == {(a, b): (own[a], own[b], n, round(n * 5 / (own[a] * own[b]), 9)) for (a, b), n in both.items()}


def test_every_kind_of_dimension_fault_is_reported(spark):
    first, second, end = dt.datetime(2017, 1, 1), dt.datetime(2018, 1, 1), dt.datetime(9999, 12, 31)

    def customer(key, person, start, stop, current, version, state="SP"):
        return (key, person, "01234", "city", state, start, stop, current, version, 1)

    customers = [
        customer(1, "good", first, second, "N", 1), customer(2, "good", second, end, "Y", 2),
        customer(3, "two current", first, second, "Y", 1), customer(4, "two current", second, end, "Y", 2),
        customer(5, "gap", first, second, "N", 1), customer(6, "gap", second, end, "Y", 3),
        customer(7, "overlap", first, end, "N", 1), customer(8, "overlap", second, end, "Y", 2),
        customer(9, "long", first, end, "Y", 1, state="SPX"), customer(9, "same key", first, end, "Y", 1)]
    frames = {"dim_customer": spark.createDataFrame(customers, S.DIM_CUSTOMER),
              "dim_seller": spark.createDataFrame([(1, "s", "1", None, None, 1), (2, "s", "123456", None, None, 1),
                                                   (None, "t", None, None, None, 1)], S.DIM_SELLER)}

    class Star:
        def table(self, name):
            return frames.get(name, spark.createDataFrame([], S.TABLE_SCHEMAS[name]))

    assert {tuple(r) for r in dimension_integrity(Star()).collect()} == {
        ("one_current_row", "dim_customer", "two current"), ("contiguous_validity", "dim_customer", "two current|1"),
        ("versions_without_gaps", "dim_customer", "gap"), ("contiguous_validity", "dim_customer", "overlap|1"),
        ("length_state", "dim_customer", "long"), ("duplicate_surrogate_key", "dim_customer", "9"),
        ("duplicate_natural_key", "dim_seller", "s"), ("length_zip_code_prefix", "dim_seller", "s"),
        ("required_seller_key", "dim_seller", "t")}
