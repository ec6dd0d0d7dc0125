"""Publishing the reports as named views over the last completed warehouse state."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.functions.frames import rows_frame
from starmart.operators.quality import natural_keys
from starmart.operators.reports import REPORTS
from starmart.plans.audit import SUCCESS, SUCCESS_WITH_ERRORS
from starmart.plans.warehouse import Warehouse, WarehouseState

NATURAL_KEYS_QUESTION = "Which seller, product and customer ids does the warehouse know?"
# Batch ids start at 1, so a state pinned here has only empty tables.
NO_BATCH = 0


def last_completed_batch(wh: Warehouse) -> int | None:
    done = [r["batch_id"] for r in wh.ledger_rows() if r["status"] in (SUCCESS, SUCCESS_WITH_ERRORS)]
    return max(done) if done else None


def register_views(wh: Warehouse) -> dict[str, str]:
    """Register every report and the key list as temporary views; returns name → question.

    The views read the snapshots published by the last batch that finished, so a load
    in progress or one that failed half-way is never visible through them.
    """
    state = WarehouseState(wh, last_completed_batch(wh) or NO_BATCH)
    published = {}
    for name, (fn, question) in REPORTS.items():
        fn(state).createOrReplaceTempView(name)
        published[name] = question
    natural_keys(state).createOrReplaceTempView("natural_keys")
    published["natural_keys"] = NATURAL_KEYS_QUESTION
    return published


def view_summary(wh: Warehouse) -> DataFrame:
    """Publish the views and list them with their row counts and questions."""
    spark = wh.spark
    published = register_views(wh)
    rows = [(name, spark.table(name).count(), question) for name, question in published.items()]
    return rows_frame(spark, rows, "view_name string, row_count bigint, description string")
