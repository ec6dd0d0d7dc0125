"""Repair of unknown keys on the fact once the missing members have arrived."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_money, parse_whole
from starmart.operators import facts
from starmart.plans import audit, pipeline
from starmart.plans.order_updates import publish_order_updates
from starmart.plans.warehouse import Warehouse

KEY_REPAIR = "KEY_REPAIR"
REPAIR_STEP = "repair_unknown_keys"
KEYS = ("customer_key", "product_key", "seller_key", "payment_type_key")
UNKNOWN = -1


@dataclass(frozen=True)
class RepairResult:
    """Fact lines whose key was found, and those whose key is still unknown, by key column."""

    batch_id: int
    repaired: dict[str, int]
    unknown: dict[str, int]


def source_lines(unknown: DataFrame, lines: DataFrame) -> DataFrame:
    """The product and seller id of the extract line behind each fact line.

    Among the extract lines of a fact line those with its price and freight count, and of
    these the smallest product and seller id, NULL first: the line that a load keeps.
    """
    item, _ = parse_whole(F.col("order_item_id"), 3)
    price, _ = parse_money(F.col("price"))
    freight, _ = parse_money(F.col("freight_value"))
    typed = lines.select("order_id", item.alias("order_item_id"), price.alias("price"), freight.alias("freight_value"),
                         "product_id", "seller_id")
    grain = ["order_id", "order_item_id", "price", "freight_value"]
    kept = typed.join(unknown.select(*grain), grain, "left_semi").groupBy("order_id", "order_item_id").agg(
        F.min(F.struct("product_id", "seller_id")).alias("line"))
    return unknown.join(kept.select("order_id", "order_item_id", "line.*"), ["order_id", "order_item_id"], "left")


def found_keys(unknown: DataFrame, wh: Warehouse) -> DataFrame:
    """Fact lines with unknown keys, each set to the member that the staged extracts name now.

    Only orders of these lines are looked up.  ``_found`` lists the key columns that changed.
    """
    orders = unknown.select("order_id").distinct()
    context = facts.order_context(
        pipeline.staged(wh, "orders").join(orders, "order_id", "left_semi"), pipeline.staged(wh, "customers"),
        wh.table("dim_customer"), pipeline.staged(wh, "payments").join(orders, "order_id", "left_semi"),
        wh.table("dim_payment_type"))
    lines = source_lines(unknown.withColumnsRenamed({k: f"_old_{k}" for k in KEYS}).withColumnRenamed(
        "order_status", "_old_status"), pipeline.staged(wh, "order_items"))
    looked_up = facts.lookup_keys(lines, context, wh.table("dim_product"), wh.table("dim_seller"))
    missing = {k: (F.col(f"_old_{k}") == UNKNOWN) & F.col(k).isNotNull() for k in KEYS}
    return looked_up.select(
        *[F.col("_old_status").alias(c) if c == "order_status" else
          F.when(missing[c], F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) if c in KEYS else F.col(c)
          for c in unknown.columns],
        F.array_compact(F.array(*[F.when(missing[k], F.lit(k)) for k in KEYS])).alias("_found"))


def repair_unknown_keys(wh: Warehouse, batch_start: dt.datetime | None = None) -> RepairResult:
    """Look up every unknown key of the fact again and write the lines whose member is now known.

    Members come from the dimensions and the extracts of the last full load; people count with
    their current version.  Known keys and all other columns stay, and only months with a
    repaired line are rewritten.  Repairing again changes nothing.  If a step raises, the batch
    closes FAILED and the fact is as before.
    """
    audit.fail_abandoned_batches(wh)
    batch_id = audit.open_batch(wh, KEY_REPAIR, None, batch_start)
    try:
        stored = wh.table("fact_sales", pipeline.FACT_STORED)
        unknown = stored.filter(" OR ".join(f"{k} = {UNKNOWN}" for k in KEYS))
        lines = wh.materialize(found_keys(unknown, wh), batch_id, "repaired_lines")
        counts = lines.agg(
            *[F.count_if(F.array_contains("_found", k)).alias(f"found_{k}") for k in KEYS],
            *[F.count_if(F.col(k) == UNKNOWN).alias(f"unknown_{k}") for k in KEYS]).first()
        repaired = {k: counts[f"found_{k}"] for k in KEYS}
        if any(repaired.values()):
            publish_order_updates(wh, stored, lines.filter(F.size("_found") > 0), batch_id)
    except Exception as exc:
        audit.log_step_failure(wh, batch_id, 1, REPAIR_STEP, f"{REPAIR_STEP} failed: {exc}")
        audit.close_batch(wh, batch_id, audit.FAILED)
        raise
    audit.close_batch(wh, batch_id, audit.SUCCESS)
    return RepairResult(batch_id, repaired, {k: counts[f"unknown_{k}"] for k in KEYS})
