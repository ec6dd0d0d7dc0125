"""Rebuild a warehouse by replaying the nightly order extracts in the order they were taken."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import blank_to_null
from starmart.operators import facts
from starmart.plans import audit, pipeline
from starmart.plans.order_updates import ORDER_UPDATES, load_order_updates
from starmart.plans.retry import retry_rejected_lines
from starmart.plans.warehouse import Warehouse
from starmart.sources.extracts import ExtractSource

COMPLETE = (audit.SUCCESS, audit.SUCCESS_WITH_ERRORS)


def last_night(wh: Warehouse) -> str | None:
    """The latest ``extract_date`` that the ledger shows as applied."""
    return max((row["source_dir"] for row in wh.ledger_rows()
                if row["feed_name"] == ORDER_UPDATES and row["status"] in COMPLETE), default=None)


def replay_nights(wh: Warehouse, source: ExtractSource, updates: DataFrame, nights_per_load: int = 1,
                  started_at: dt.datetime | None = None) -> list[str]:
    """Load ``source``, then every later night of ``updates``; returns the nights that ended a load.

    A night first brings in the order lines that were rejected for want of its orders, then
    changes the status and delivered day of lines already loaded.  The ledger keeps the
    progress: a replay that was interrupted goes on with the first night that is not complete,
    and doing a half-finished night again changes nothing that it had written.  With more than
    one night per load only the latest row of each order in those nights is applied, so an
    order whose latest row is refused keeps the state from before them.
    """
    if nights_per_load < 1:
        raise ValueError("a load needs at least one night")
    if not any(row["feed_name"] == audit.FULL and row["status"] in COMPLETE for row in wh.ledger_rows()):
        first = pipeline.full_load(wh.spark, wh, source, batch_start=started_at)
        if first.status == audit.FAILED:
            raise RuntimeError(f"the first load failed in step {first.failed_step}")
    updates = updates.select(*[blank_to_null(F.col(c)).alias(c) for c in updates.columns])
    done = last_night(wh)
    nights = sorted(r[0] for r in updates.select("extract_date").distinct().collect() if r[0] and (done is None or r[0] > done))
    ends = []
    for i in range(0, len(nights), nights_per_load):
        chosen = nights[i:i + nights_per_load]
        # Stored, the rows have a known size, so that few updates meet the orders without a shuffle.
        latest = wh.materialize(facts.latest_order_rows(updates.filter(
            F.col("extract_date").between(chosen[0], chosen[-1]))), wh.ledger_rows()[-1]["batch_id"], "latest_updates")
        orders = facts.apply_order_updates(pipeline.staged(wh, "orders"), latest)
        retry_rejected_lines(wh, replace(source, overrides={**source.overrides, "orders": orders}), started_at)
        load_order_updates(wh, latest.withColumn("extract_date", F.lit(chosen[-1])), chosen[-1], started_at)
        ends.append(chosen[-1])
    return ends
