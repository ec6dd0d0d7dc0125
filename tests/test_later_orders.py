"""Retried lines, replayed nights, the payment fact, the stored sales summary and the extract profile."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart import schemas as S
from starmart.operators import reports
from starmart.operators.profile import profile_columns
from starmart.plans import payment_fact, replay, summary
from starmart.plans.pipeline import full_load
from starmart.plans.retry import rejected_lines, retry_rejected_lines

LINE = ["order_id", "order_item_id", "order_status", "delivered_date_key", "price", "freight_value"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def second_load(spark, folder):
    """A warehouse after two full loads, the second with later orders, summarised after each."""
    written = []
    wh = jobs._full_then_second_extract(spark, folder, lambda w: written.append(summary.refresh_sales_summary(w)))
    return wh, written


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def test_a_retry_adds_what_a_second_full_load_inserts(spark, folder, second_load):
    wh = jobs.fresh_warehouse(spark, "test-retry")
    full_load(spark, wh, jobs.source_of(folder), batch_start=jobs.batch_start(1))
    before, errors, waiting = rows(reports.fact(wh)), wh.errors().count(), rejected_lines(wh).count()
    later = jobs.with_later_orders(spark, folder)
    counts = retry_rejected_lines(wh, later, jobs.batch_start(2))
    after = rows(reports.fact(wh))
    old = second_load[0].table("fact_sales", as_of_batch=1).select("order_id", "order_item_id")
    inserted = reports.fact(second_load[0]).join(old, ["order_id", "order_item_id"], "left_anti")
    added = reports.fact(wh).filter("load_batch_id = 2")
    assert rows(added.select(*LINE)) == rows(inserted.select(*LINE)) and counts["added"] == inserted.count() > 0
    assert before <= after and sum((after - before).values()) == counts["added"]
    assert counts["tried"] == waiting and rejected_lines(wh).count() == counts["rejected"] > 0
    assert wh.errors().count() == errors + counts["rejected"]
    assert wh.ledger_rows()[-1]["line_counts"] == counts
    again = retry_rejected_lines(wh, later, jobs.batch_start(3))
    assert again == {"tried": counts["rejected"], "rejected": counts["rejected"], "added": 0}
    assert rows(reports.fact(wh)) == after


def test_an_interrupted_replay_equals_an_unbroken_one(spark, folder, monkeypatch):
    updates = jobs.extract(spark, folder, "order_updates")
    nights = sorted(r[0] for r in updates.select("extract_date").distinct().collect())
    updates = updates.filter(F.col("extract_date").isin(nights[:2] + nights[-2:]))
    source = jobs.source_of(folder)
    unbroken, broken = jobs.fresh_warehouse(spark, "test-unbroken"), jobs.fresh_warehouse(spark, "test-broken")
    ends = replay.replay_nights(unbroken, source, updates, 2, jobs.batch_start(1))
    assert ends == [nights[1], nights[-1]]
    apply, calls = replay.load_order_updates, []

    def stop_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        return apply(*args)

    monkeypatch.setattr(replay, "load_order_updates", stop_at_second)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        replay.replay_nights(broken, source, updates, 2, jobs.batch_start(1))
    assert replay.replay_nights(broken, source, updates, 2, jobs.batch_start(1)) == ends[1:]
    assert rows(reports.fact(broken).select(*LINE)) == rows(reports.fact(unbroken).select(*LINE))
    assert replay.replay_nights(broken, source, updates, 2, jobs.batch_start(1)) == []


def test_the_stored_summary_equals_a_fresh_one(spark, second_load):
    wh, written = second_load
    stored = summary.sales_summary(wh)
    values = [*summary.GROUP, *summary.VALUES]
    now = rows(summary.summarise(reports.fact(wh), wh).select(*values))
    assert rows(stored.select(*values)) == now
    old = wh.table("fact_sales", as_of_batch=1).select(*S.FACT_COLUMNS)
    before = rows(summary.summarise(old, wh).select(*values))
    assert rows(stored.filter("changed").select(*values)) == now - before
    assert summary.refresh_sales_summary(wh) == []
    first, last = [m["parts"] for m in wh.manifest() if m["table_name"] == summary.SUMMARY]
    assert len(set(last) - set(first)) == len(written[1]) < len(written[0])


def test_a_renamed_category_changes_the_months_that_sold_it(spark, second_load):
    wh, _ = second_load
    product = reports.sales(wh).filter("product_key <> -1").first()
    renamed = wh.table("dim_product").withColumn(
        "category_name_en", F.when(F.col("product_key") == product["product_key"], "renamed").otherwise(F.col("category_name_en")))
    wh.publish("dim_product", renamed, 2)
    assert str(product["order_date_key"] // 100) in summary.refresh_sales_summary(wh)
    values = [*summary.GROUP, *summary.VALUES]
    assert rows(summary.sales_summary(wh).select(*values)) == rows(summary.summarise(reports.fact(wh), wh).select(*values))


def test_payments_load_once_and_take_corrections(spark, second_load):
    wh, _ = second_load
    # Made-up payments: one that is no amount, one below zero, one of an order that does not exist.
    order = reports.fact(wh).first()["order_id"]
    refused = [(order, "8", "voucher", "1", "abc"), (order, "9", "voucher", "1", "-2.00"), ("no order", "1", "voucher", "1", "2.00")]
    staged = wh.table("stg_payments")
    wh.publish("stg_payments", staged.unionByName(spark.createDataFrame(refused, staged.schema)), 3)
    first = payment_fact.load_payments(wh, jobs.batch_start(3))
    reasons = wh.errors().filter("batch_id = 3").select("source_key", "error_code").collect()
    assert {(f"{order}|8", "CONVERSION"), (f"{order}|9", "CHECK"), ("no order|1", "NOT_NULL")} <= set(map(tuple, reasons))
    before = rows(wh.table(payment_fact.TABLE))
    again = payment_fact.load_payments(wh, jobs.batch_start(4))
    assert first["inserted"] == sum(before.values()) > 0 and first["rejected"] >= 3
    assert first["read"] == first["inserted"] + first["rejected"] + first["collapsed"]
    assert again == {**first, "inserted": 0, "updated": 0} and rows(wh.table(payment_fact.TABLE)) == before
    order = wh.table(payment_fact.TABLE).filter("payment_sequential = 1").first()["order_id"]
    first_payment = (F.col("order_id") == order) & (F.col("payment_sequential") == "1")
    corrected = wh.table("stg_payments").withColumn(
        "payment_value", F.when(first_payment, "7.005").otherwise(F.col("payment_value")))
    wh.publish("stg_payments", corrected, 4)
    changed = payment_fact.load_payments(wh, jobs.batch_start(5))
    assert changed["inserted"] == 0 and changed["updated"] == 1
    values = wh.table(payment_fact.TABLE).filter(first_payment).select("payment_value").collect()
    assert [str(r[0]) for r in values] == ["7.01"] and wh.table(payment_fact.TABLE).count() == sum(before.values())


def test_the_profile_counts_each_column(spark):
    # Made-up values, some deliberately unreadable.
    lines = spark.createDataFrame(
        [("a", "1", "2017-01-05"), ("a", "1.5", "2017-02-30"), ("é", "1.", None), (None, "-2\n", "2017-1-5 1:2:3"), ("a", ".5", "n/a")],
        "order_id string, price string, shipping_limit_date string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in profile_columns({"lines": lines, "none": lines.limit(0)}).collect()}
    assert got == {("lines", "order_id"): (5, 1, 2, 1, 0), ("lines", "price"): (5, 0, 5, 3, 3),
                   ("lines", "shipping_limit_date"): (5, 1, 4, 14, 2),
                   **{("none", c): (0, 0, 0, None, 0) for c in lines.columns}}
