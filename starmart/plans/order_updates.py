"""Order updates: later states of orders applied to the loaded fact, without staging anything else."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.parsing import parse_date_key, too_long
from starmart.functions.rounding import differs
from starmart.operators import facts
from starmart.plans import audit, pipeline
from starmart.plans.warehouse import Warehouse

ORDER_UPDATES = "ORDER_UPDATES"
NIGHT_STEP = "load_order_updates"
WAITING_ORDERS = "orders_without_lines"


def apply_order_update_rows(base_fact: DataFrame, winners: DataFrame, calendar_keys: DataFrame,
                            batch_id: int) -> DataFrame:
    """Fact lines of updated orders with the winning update applied under the fact rules.

    An update changes only status and delivered day, only when one of them differs; it
    is refused (stored values stay) when any of its dates cannot be typed, its status is
    too long, or a change would write a NULL status or a delivered day outside the
    calendar.  Returns the fact columns, ``_reason`` (the code of a refusal) and ``_updated``.
    """
    ddk, ddk_bad = parse_date_key(F.col("order_delivered_customer_date"))
    _, odk_bad = parse_date_key(F.col("order_purchase_timestamp"))
    _, edk_bad = parse_date_key(F.col("order_estimated_delivery_date"))
    w = winners.select(F.col("order_id").alias("_uid"), F.col("order_status").alias("_status"), ddk.alias("_ddk"),
                       (ddk_bad | odk_bad | edk_bad | too_long(F.col("order_status"), 20)).alias("_bad"))
    cal = F.broadcast(calendar_keys.select(F.col("date_key").alias("_cal")))
    j = base_fact.join(w, base_fact["order_id"] == w["_uid"]).join(cal, F.col("_ddk") == F.col("_cal"), "left")
    changes = differs(F.col("_status"), F.col("order_status")) | differs(F.col("_ddk"), F.col("delivered_date_key"))
    reason = (F.when(F.col("_bad"), facts.CONVERSION).when(F.col("_status").isNull(), facts.NOT_NULL)
              .when(F.col("_ddk").isNotNull() & F.col("_cal").isNull(), facts.FOREIGN_KEY))
    apply = changes & reason.isNull()
    cols = []
    for c in S.FACT_COLUMNS:
        if c == "order_status":
            cols.append(F.when(apply, F.col("_status")).otherwise(F.col(c)).alias(c))
        elif c == "delivered_date_key":
            cols.append(F.when(apply, F.col("_ddk")).otherwise(F.col(c)).alias(c))
        elif c == "load_batch_id":
            cols.append(F.when(apply, F.lit(batch_id).cast("long")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols, reason.alias("_reason"), apply.alias("_updated"))


def refusals(updated: DataFrame, step_name: str) -> DataFrame:
    """Error rows of the fact lines whose order update was refused."""
    return updated.filter(F.col("_reason").isNotNull()).select(
        F.lit(step_name).alias("step_name"),
        F.concat_ws("|", "order_id", F.col("order_item_id").cast("string")).alias("source_key"),
        F.col("_reason").alias("error_code"),
        F.lit("order update refused: status or delivered day cannot be written").alias("error_message"))


def publish_order_updates(wh: Warehouse, base: DataFrame, updated: DataFrame, batch_id: int) -> None:
    """Make ``base`` with its ``updated`` lines the current fact.

    Only the months holding lines of updated orders are rewritten; others keep their folders.
    """
    touched = sorted(r[0] for r in updated.select(pipeline.fact_month().alias("m")).distinct().collect())
    others = base.filter(F.col(pipeline.FACT_PARTITION).isin(touched)).join(
        updated.select("order_id", "order_item_id"), ["order_id", "order_item_id"], "left_anti")
    out = others.select(*S.FACT_COLUMNS).unionByName(updated.select(*S.FACT_COLUMNS)).select(
        *S.FACT_COLUMNS, pipeline.fact_month().alias(pipeline.FACT_PARTITION))
    kept_parts = {m: p for m, p in wh.current_parts("fact_sales").items() if int(m) not in set(touched)}
    new_parts = wh.write_partitions("fact_sales", out, batch_id, pipeline.FACT_PARTITION) if touched else {}
    wh.register_parts("fact_sales", {**kept_parts, **new_parts}, batch_id)


def load_order_updates(wh: Warehouse, updates: DataFrame, night: str, batch_start: dt.datetime | None = None) -> int:
    """Apply the order updates of one ``extract_date`` to the fact; returns the batch id.

    Only status and delivered day of lines already in the fact can change.  Refused updates
    are logged with their reason and leave the stored values.  The night's orders without
    fact lines are published as ``orders_without_lines``, for the next full load.  Applying
    a night again changes nothing.  If a step raises, the batch closes FAILED.
    """
    audit.fail_abandoned_batches(wh)
    batch_id = audit.open_batch(wh, ORDER_UPDATES, night, batch_start)
    try:
        rows = updates.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in updates.columns])
        winners = wh.materialize(facts.latest_order_rows(rows.filter(F.col("extract_date") == night)), batch_id, "updates")
        stored = wh.table("fact_sales", pipeline.FACT_STORED)
        updated = wh.materialize(apply_order_update_rows(
            stored, winners, wh.table("dim_date").select("date_key"), batch_id), batch_id, "updated_lines")
        wh.publish(WAITING_ORDERS, winners.select("order_id").join(updated, "order_id", "left_anti"), batch_id)
        refused = refusals(updated, NIGHT_STEP)
        failed = not refused.isEmpty()
        if failed:
            audit.log_errors(wh, batch_id, 1, refused)
        changed = updated.filter("_updated")
        if not changed.isEmpty():
            publish_order_updates(wh, stored, changed, batch_id)
    except Exception as exc:
        audit.log_step_failure(wh, batch_id, 2, NIGHT_STEP, f"{NIGHT_STEP} failed: {exc}")
        audit.close_batch(wh, batch_id, audit.FAILED)
        raise
    audit.close_batch(wh, batch_id, audit.SUCCESS_WITH_ERRORS if failed else audit.SUCCESS)
    return batch_id
