"""Another try for order lines that a load rejected, once their orders have arrived or been corrected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.operators import facts
from starmart.plans import audit, pipeline
from starmart.plans.audit import observed
from starmart.plans.warehouse import Warehouse
from starmart.sources.extracts import ExtractSource

LINE_RETRY = "LINE_RETRY"
RETRY_STEP = "retry_rejected_lines"
CLASSIFIED, WAITING = "work_classified_lines", "rejected_lines"


def rejected_lines(wh: Warehouse) -> DataFrame:
    """The extract lines that the last full load or retry rejected, as they were read."""
    waiting, classified = wh.current_entry(WAITING), wh.current_entry(CLASSIFIED)
    if waiting and (classified is None or waiting["seq"] > classified["seq"]):
        return wh.table(WAITING)
    if classified is None:
        return wh.table(WAITING, S.text_schema("order_items"))
    return _as_read(wh.table(CLASSIFIED).filter(F.col("reason").isNotNull()))


def _as_read(classified: DataFrame) -> DataFrame:
    texts = {"order_item_id": "order_item_id_text", "price": "price_text", "freight_value": "freight_text"}
    return classified.select(*[F.col(texts.get(c, c)).alias(c) for c in S.text_schema("order_items").fieldNames()])


def retry_rejected_lines(wh: Warehouse, source: ExtractSource, batch_start: dt.datetime | None = None) -> dict[str, int]:
    """Stage the orders of ``source`` and load the rejected lines that they make valid.

    Returns how many lines were tried, added and rejected again, as the ledger has it.  Only
    the orders of these lines are looked up.  Fact lines never change, even if a retried line
    has the same order and item.  Lines rejected again are logged with their reason and wait
    for the next retry; the earlier error rows stay.  If a step raises, the batch closes FAILED
    and the same lines can be tried again.
    """
    audit.fail_abandoned_batches(wh)
    lines = rejected_lines(wh)
    batch_id = audit.open_batch(wh, LINE_RETRY, source.folder, batch_start)
    try:
        pipeline.stage(wh.spark, wh, source, ["orders"], batch_id)
        # Stored, these few rows have a known size, so that large tables need no shuffle to meet them.
        ids = wh.materialize(lines.select("order_id").distinct(), batch_id, "retried_orders")
        orders = wh.materialize(pipeline.staged(wh, "orders").join(ids, "order_id", "left_semi"), batch_id, "their_orders")
        customers = wh.materialize(pipeline.staged(wh, "customers").join(
            orders.select("customer_id"), "customer_id", "left_semi"), batch_id, "their_customers")
        context = facts.order_parts(
            orders, customers, wh.table("dim_customer").join(customers, "customer_unique_id", "left_semi"),
            pipeline.staged(wh, "payments").join(ids, "order_id", "left_semi"), wh.table("dim_payment_type"))
        stored = wh.table("fact_sales", pipeline.FACT_STORED)
        tried = Observation(f"retried_{batch_id}")
        classified = wh.materialize(
            facts.prepare_lines(lines, context, wh.table("dim_product"), wh.table("dim_seller"),
                                stored.join(ids, "order_id", "left_semi"),
                                wh.table("dim_date").select("date_key"))
            .observe(tried, F.count(F.lit(1)).alias("n"), F.count("reason").alias("rejected")), batch_id, "retried_lines")
        counts = {"tried": observed(tried, "n"), "rejected": observed(tried, "rejected")}
        added = facts.collapse_grain(classified.filter(F.col("reason").isNull() & ~F.col("is_existing"))).select(
            *[F.lit(batch_id).cast("long").alias(c) if c == "load_batch_id" else F.col(c) for c in S.FACT_COLUMNS])
        per_month = added.groupBy(pipeline.fact_month().alias("month")).count().collect()
        counts["added"] = sum(r["count"] for r in per_month)
        rejects = classified.filter(F.col("reason").isNotNull())
        if counts["rejected"]:
            audit.log_errors(wh, batch_id, 1, facts.error_rows(rejects).withColumn("step_name", F.lit(RETRY_STEP)))
        if per_month:
            months = [r["month"] for r in per_month]
            others = stored.filter(F.col(pipeline.FACT_PARTITION).isin(months)).select(*S.FACT_COLUMNS)
            pipeline.publish_fact(wh, others.unionByName(added), batch_id, months)
        wh.publish(WAITING, _as_read(rejects), batch_id)
    except Exception as exc:
        audit.log_step_failure(wh, batch_id, 2, RETRY_STEP, f"{RETRY_STEP} failed: {exc}")
        audit.close_batch(wh, batch_id, audit.FAILED)
        raise
    audit.close_batch(wh, batch_id, audit.SUCCESS_WITH_ERRORS if counts["rejected"] else audit.SUCCESS, line_counts=counts)
    return counts
