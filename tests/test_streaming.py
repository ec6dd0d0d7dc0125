"""Stream loads give the same warehouse as the nightly batch rules, whatever the micro-batches."""

import os

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import reports
from starmart.plans import pipeline
from starmart.plans.pipeline import full_load
from starmart.session import new_run_dir
from starmart.streaming.loads import stream_address_changes, stream_order_lines, stream_order_updates


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_streamed_lines_in_several_micro_batches_equal_the_batch_load(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    landing = new_run_dir(spark, "test-landing")
    jobs.extract(spark, sf, "order_items").repartition(3).write.parquet(landing)
    wh = jobs.fresh_warehouse(spark, "test-stream")
    result = stream_order_lines(spark, wh, jobs.source_of(sf), landing, "part-", batch_start=jobs.batch_start(1))
    assert result.status in ("SUCCESS", "SUCCESS_WITH_ERRORS")
    assert len(wh.parts(f"stream_classified_lines_b{result.batch_id}")) == 3
    cols = ["order_id", "order_item_id", "order_status", "price", "freight_value", "order_date_key",
            "delivered_date_key"]
    batch_wh = jobs.fresh_warehouse(spark, "test-batch")
    batch = full_load(spark, batch_wh, jobs.source_of(sf), batch_start=jobs.batch_start(1))
    assert _rows(reports.fact(wh).select(*cols)) == _rows(reports.fact(batch_wh).select(*cols))
    errors = wh.errors().filter(F.col("batch_id") == result.batch_id).count()
    assert errors == batch.lines_rejected


def test_order_update_stream_agrees_with_the_next_extract_load(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    streamed = jobs.order_status_stream(spark, sf)
    nightly = jobs.second_extract_load(spark, sf).filter(F.col("load_batch_id").isNotNull())
    cols = ["order_id", "order_item_id", "order_status", "delivered_date_key"]
    keys = streamed.select("order_id", "order_item_id")
    assert _rows(streamed.select(*cols)) == _rows(nightly.join(keys, ["order_id", "order_item_id"]).select(*cols))


def test_order_update_stream_keeps_every_other_line(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    wh = jobs.fresh_warehouse(spark, "test-stream-keep")
    full_load(spark, wh, jobs.source_of(sf), batch_start=jobs.batch_start(1))
    before = reports.fact(wh)
    before_rows = _rows(before)
    stream_order_updates(spark, wh, sf, "purchase_updates", batch_start=jobs.batch_start(2))
    after = reports.fact(wh)
    assert after.count() == len(before_rows)
    updated = jobs.extract(spark, sf, "order_updates").select("order_id").distinct()
    assert _rows(after.join(updated, "order_id", "left_anti")) == _rows(before.join(updated, "order_id", "left_anti"))


def test_a_stopped_line_stream_resumes_where_it_stopped(spark, data_dir, monkeypatch):
    sf = os.path.join(data_dir, "sf0.001")
    landing = new_run_dir(spark, "test-landing")
    jobs.extract(spark, sf, "order_items").repartition(3).write.parquet(landing)
    wh = jobs.fresh_warehouse(spark, "test-stopped")
    publish, published = pipeline.publish_fact, []

    def stop_at_second(*args):
        published.append(1)
        if len(published) == 2:
            raise RuntimeError("stopped for the test")
        publish(*args)

    monkeypatch.setattr(pipeline, "publish_fact", stop_at_second)
    results = [stream_order_lines(spark, wh, jobs.source_of(sf), landing, "part-", batch_start=jobs.batch_start(1))
               for _ in range(2)]
    assert results[0].status == "FAILED" and results[0].batch_id == results[1].batch_id
    assert len(published) == 4
    batch_wh, batch = jobs.loaded(spark, sf)
    cols = ["order_id", "order_item_id", "order_status", "price", "freight_value"]
    assert _rows(reports.fact(wh).select(*cols)) == _rows(reports.fact(batch_wh).select(*cols))
    assert wh.errors().filter("error_code IS NOT NULL").count() == batch.lines_rejected


def test_a_micro_batch_rewrites_only_the_months_of_its_lines(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    landing = new_run_dir(spark, "test-landing")
    years = jobs.extract(spark, sf, "orders").select("order_id", F.substring("order_purchase_timestamp", 1, 4).alias("year"))
    lines = jobs.extract(spark, sf, "order_items").join(years, "order_id", "left")
    for part, chosen in (("a", F.col("year") == "2018"), ("b", ~F.col("year").eqNullSafe("2018"))):
        lines.filter(chosen).drop("year").coalesce(1).write.parquet(f"{landing}/part-{part}.parquet")
    wh = jobs.fresh_warehouse(spark, "test-months")
    for part in "ab":
        source = jobs.source_of(sf)
        stream_order_lines(spark, wh, source, f"{landing}/part-{part}.parquet", "part-", batch_start=jobs.batch_start(1))
    facts = [set(m["parts"]) for m in wh.manifest() if m["table_name"] == "fact_sales" and m["parts"]]
    assert len(facts) == 2 and facts[0] < facts[1]
    batch_wh, _ = jobs.loaded(spark, sf)
    cols = ["order_id", "order_item_id", "order_status", "price", "freight_value"]
    assert _rows(reports.fact(wh).select(*cols)) == _rows(reports.fact(batch_wh).select(*cols))


def test_order_updates_in_any_arrival_give_the_latest_extract(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    landing = new_run_dir(spark, "test-landing")
    jobs.extract(spark, sf, "order_updates").repartition(3, F.rand(7)).write.parquet(landing)
    wh = jobs.fresh_warehouse(spark, "test-arrival")
    full_load(spark, wh, jobs.source_of(sf), batch_start=jobs.batch_start(1))
    stream_order_updates(spark, wh, landing, "part-", batch_start=jobs.batch_start(2))
    cols = ["order_id", "order_item_id", "order_status", "delivered_date_key"]
    at_once = jobs.order_status_stream(spark, sf)
    ids = at_once.select("order_id").distinct()
    assert _rows(reports.fact(wh).join(ids, "order_id", "left_semi").select(*cols)) == _rows(at_once.select(*cols))


def test_targets_are_published_at_doubling_distances(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    landing = new_run_dir(spark, "test-landing")
    for extract in ("order_items", "order_updates", "customer_delta"):
        jobs.extract(spark, sf, extract).repartition(6).write.parquet(f"{landing}/{extract}")
    wh = jobs.fresh_warehouse(spark, "test-doubling")
    batches = [stream_order_lines(spark, wh, jobs.source_of(sf), f"{landing}/order_items", "part-",
                                  batch_start=jobs.batch_start(1)).batch_id,
               stream_order_updates(spark, wh, f"{landing}/order_updates", "part-", batch_start=jobs.batch_start(2)),
               stream_address_changes(spark, wh, f"{landing}/customer_delta", "part-", batch_start=jobs.batch_start(3))]
    # Six micro-batches publish after the first, second, fourth and last.
    published = [(m["batch_id"], m["table_name"]) for m in wh.manifest()]
    assert [published.count((b, t)) for b, t in zip(batches, ("fact_sales", "fact_sales", "dim_customer"))] == [4, 4, 4]
    moved = jobs.delta_load_job(spark, sf)
    assert _rows(wh.table("dim_customer").filter("customer_key <> -1").select(*moved.columns)) == _rows(
        moved.filter("customer_unique_id <> 'UNKNOWN'"))


def test_a_backlog_of_many_files_takes_one_micro_batch(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    landing = new_run_dir(spark, "test-landing")
    wh = jobs.fresh_warehouse(spark, "test-backlog")
    full_load(spark, wh, jobs.source_of(sf), batch_start=jobs.batch_start(1))
    jobs.extract(spark, sf, "customer_delta").repartition(6).write.parquet(landing)
    batch_id = stream_address_changes(spark, wh, landing, "part-", batch_start=jobs.batch_start(2), micro_batch_bytes=1 << 20)
    assert len(wh.parts(f"stream_customer_delta_b{batch_id}")) == 1
    moved = jobs.delta_load_job(spark, sf)
    assert _rows(wh.table("dim_customer").select(*moved.columns)) == _rows(moved)
