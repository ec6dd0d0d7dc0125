"""Load scenarios on the smallest extracts: rerun, delta, failure, abandoned batch."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart import schemas as S
from starmart.operators import quality
from starmart.plans import audit, pipeline
from starmart.plans.pipeline import delta_load, full_load
from starmart.plans.warehouse import Warehouse, WarehouseState
from starmart.session import new_run_dir
from starmart.sources.extracts import MARKETPLACE_FILES, ExtractSource


def start(n):
    return dt.datetime(2019, 1, n, 2)


@pytest.fixture(scope="module")
def source(data_dir):
    return ExtractSource(os.path.join(data_dir, "sf0.001"))


def _fingerprint(state):
    return {r.table_name: (r.row_count, r.content_hash) for r in quality.warehouse_fingerprint(state).collect()}


def test_full_load_accounts_for_every_line_and_reruns_unchanged(spark, source):
    wh = Warehouse(spark, new_run_dir(spark, "test-rerun"))
    first = full_load(spark, wh, source, batch_start=start(1))
    assert first.status in ("SUCCESS", "SUCCESS_WITH_ERRORS")
    assert first.lines_read == first.lines_inserted + first.lines_rejected + first.lines_collapsed
    assert first.error_count == first.lines_rejected
    assert quality.dimension_integrity(wh).count() == 0
    second = full_load(spark, wh, source, batch_start=start(2))
    assert second.lines_inserted == 0 and second.lines_updated == 0
    assert second.lines_rejected == first.lines_rejected and second.status == first.status
    assert _fingerprint(WarehouseState(wh, first.batch_id)) == _fingerprint(wh)


def test_delta_history_rerun_and_full_load_after_delta(spark, source):
    wh = Warehouse(spark, new_run_dir(spark, "test-delta"))
    full_load(spark, wh, source, batch_start=start(1))
    d1 = delta_load(spark, wh, source, batch_start=start(2))
    assert d1.status == "SUCCESS" and d1.feed_name == "CUSTOMER_DELTA"
    after_first = sorted(map(tuple, wh.table("dim_customer").collect()))
    d2 = delta_load(spark, wh, source, batch_start=start(3))
    assert d2.status == "SUCCESS" and d2.error_count == 0
    assert sorted(map(tuple, wh.table("dim_customer").collect())) == after_first
    assert quality.dimension_integrity(wh).count() == 0
    moved = {r.customer_unique_id for r in wh.table("dim_customer").filter("version = 2").collect()}
    full_load(spark, wh, source, batch_start=start(4))
    dim = wh.table("dim_customer")
    assert quality.dimension_integrity(wh).count() == 0
    v = {(r.customer_unique_id, r.version): r for r in dim.filter(F.col("customer_unique_id").isin(list(moved))).collect()}
    for person in moved:
        if (person, 3) in v:
            assert v[(person, 3)].is_current == "Y"
            assert (v[(person, 3)].city, v[(person, 3)].state) == (v[(person, 1)].city, v[(person, 1)].state)


def test_missing_extract_fails_cleanly_then_next_load_succeeds(spark, source):
    wh = Warehouse(spark, new_run_dir(spark, "test-failure"))
    broken = ExtractSource(source.folder, files=dict(MARKETPLACE_FILES, customers="no_such_extract"))
    failed = full_load(spark, wh, broken, batch_start=start(1))
    assert failed.status == "FAILED" and failed.error_count == 1
    msg = wh.errors().filter(F.col("batch_id") == failed.batch_id).first().error_message
    assert "no_such_extract" in msg
    assert not any(wh.has(t) for t in S.WAREHOUSE_TABLES)
    ok = full_load(spark, wh, source, batch_start=start(2))
    assert ok.status in ("SUCCESS", "SUCCESS_WITH_ERRORS") and ok.lines_inserted > 0
    assert all(r["status"] != "RUNNING" for r in wh.ledger_rows())


def test_abandoned_batches_are_failed_once(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-abandoned"))
    wh.append_ledger({"batch_id": 7, "feed_name": "FULL", "source_dir": "RAW", "started_at": start(1),
                      "finished_at": None, "status": "RUNNING", "error_count": 0})
    assert audit.fail_abandoned_batches(wh) == [7]
    row = wh.ledger_rows()[0]
    assert row["status"] == "FAILED" and row["error_count"] == 1
    assert audit.fail_abandoned_batches(wh) == []


def test_failed_dimension_step_commits_earlier_steps_only(spark, source):
    from starmart import jobs
    wh = Warehouse(spark, new_run_dir(spark, "test-dim-failure"))
    products = jobs.extract(spark, source.folder, "products")
    repeated = products.unionByName(products.limit(1))
    broken = ExtractSource(source.folder, overrides={"products": repeated})
    failed = full_load(spark, wh, broken, batch_start=start(1))
    assert failed.status == "FAILED" and failed.failed_step == "load_dim_product"
    assert wh.has("dim_date") and wh.has("dim_payment_type")
    assert not wh.has("dim_product") and not wh.has("dim_seller") and not wh.has("dim_customer")
    assert not wh.has("fact_sales")
    ok = full_load(spark, wh, source, batch_start=start(2))
    assert ok.status in ("SUCCESS", "SUCCESS_WITH_ERRORS") and wh.has("dim_product")


@pytest.fixture(scope="module")
def accepted_lines(spark, source):
    """The raw lines that a load of the whole extracts accepts, and those that it rejects."""
    wh = Warehouse(spark, new_run_dir(spark, "accepted"))
    full_load(spark, wh, source, batch_start=start(1))
    lines = wh.table("work_classified_lines")
    names = [n for n, _ in S.EXTRACT_COLUMNS["order_items"]]
    keys = ["order_id", "order_item_id"]
    raw = wh.table("stg_order_items").select(*names).withColumn("order_id", F.trim("order_id"))
    good = lines.filter("reason IS NULL").select(*[F.trim(F.col(k).cast("string")).alias(k) for k in keys]).distinct()
    bad = lines.filter("reason IS NOT NULL").select(*[F.trim(F.col(k).cast("string")).alias(k) for k in keys]).distinct()
    return raw.join(good.join(bad, keys, "left_anti"), keys, "left_semi"), raw.join(good, keys, "left_anti")


@pytest.mark.parametrize("lines, status", [("valid", "SUCCESS"), ("none", "SUCCESS"), ("invalid", "SUCCESS_WITH_ERRORS")])
def test_loads_of_only_valid_no_and_only_invalid_lines(spark, source, accepted_lines, lines, status):
    from dataclasses import replace

    from starmart.operators.reports import REPORTS
    valid, invalid = accepted_lines
    chosen = {"valid": valid, "none": valid.limit(0), "invalid": invalid}[lines]
    wh = Warehouse(spark, new_run_dir(spark, f"lines-{lines}"))
    result = full_load(spark, wh, replace(source, overrides={**source.overrides, "order_items": chosen}),
                       batch_start=start(1))
    assert (result.status, result.failed_step) == (status, None)
    assert result.lines_read == chosen.count()
    assert (result.lines_rejected == 0) == (lines != "invalid") and result.error_count == result.lines_rejected
    assert (result.lines_inserted > 0) == (lines == "valid")
    if lines != "valid":
        for report, _ in REPORTS.values():
            report(wh).collect()


def test_a_change_feed_gives_the_same_history_whether_short_or_long(spark, data_dir, monkeypatch):
    histories = []
    for few in (pipeline.FEW_CHANGES, 0):
        monkeypatch.setattr(pipeline, "FEW_CHANGES", few)
        histories.append(jobs._full_then_delta(spark, os.path.join(data_dir, "sf0.001")).table("dim_customer"))
    assert sorted(map(str, histories[0].collect())) == sorted(map(str, histories[1].collect()))
    assert histories[0].filter("load_batch_id = 2").count() > 0
