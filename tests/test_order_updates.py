"""One night's order updates, and the check of keys before a load."""

import os

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import reports
from starmart.plans.order_updates import WAITING_ORDERS, load_order_updates
from starmart.plans.pipeline import delta_load, full_load

NIGHT = "2019-02-01"


def _values(wh):
    return {(r.order_id, r.order_item_id): (r.order_status, r.delivered_date_key) for r in reports.fact(wh).collect()}


def test_a_night_changes_only_accepted_lines_and_a_refused_load_writes_nothing(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    wh = jobs.fresh_warehouse(spark, "test-night")
    source = jobs.source_of(sf)
    full_load(spark, wh, source, batch_start=jobs.batch_start(1))
    before = _values(wh)
    changed, no_status, bad_date, far_day, other_night = sorted({order for order, _ in before})[:5]
    columns = jobs.extract(spark, sf, "order_updates").columns

    def update(order, status, delivered="2018-03-04 10:00:00", night=NIGHT):
        known = {"order_id": order, "order_status": status, "order_delivered_customer_date": delivered,
                 "extract_date": night}
        return tuple(known.get(c) for c in columns)

    # Made-up updates: one valid, one per reason for refusal, one of another night, one unknown order.
    updates = spark.createDataFrame([
        update(changed, "returned"), update(changed, "returned"), update(no_status, None),
        update(bad_date, "returned", "not a date"), update(far_day, "returned", "1950-01-01 00:00:00"),
        update(other_night, "returned", night="2019-02-02"), update("no such order", "returned")],
        ", ".join(f"{c} string" for c in columns))
    batch = load_order_updates(wh, updates, NIGHT, jobs.batch_start(2))
    expected = {k: ("returned", 20180304) if k[0] == changed else v for k, v in before.items()}
    assert _values(wh) == expected
    reasons = {(r.source_key.split("|")[0], r.error_code) for r in wh.errors().filter(F.col("batch_id") == batch).collect()}
    assert reasons == {(no_status, "NOT_NULL"), (bad_date, "CONVERSION"), (far_day, "FOREIGN_KEY")}
    assert [r.order_id for r in wh.table(WAITING_ORDERS).collect()] == ["no such order"]
    again = load_order_updates(wh, updates, NIGHT, jobs.batch_start(3))
    assert _values(wh) == expected and reports.fact(wh).filter(F.col("load_batch_id") == again).isEmpty()

    feed = jobs.extract(spark, sf, "customer_delta").limit(1).withColumn("customer_unique_id", F.lit("nobody"))
    gated = jobs.source_of(sf, customer_delta=feed)
    ledger = len(wh.ledger_events())
    refused = delta_load(spark, wh, gated, batch_start=jobs.batch_start(4), tolerated_unknown_keys=0)
    assert (refused.batch_id, refused.status, refused.unknown_keys) == (None, None, 1)
    assert len(wh.ledger_events()) == ledger
    assert delta_load(spark, wh, gated, batch_start=jobs.batch_start(4), tolerated_unknown_keys=1).status == "SUCCESS"
