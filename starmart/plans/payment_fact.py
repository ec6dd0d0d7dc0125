"""The payment fact: every payment of an order, next to the order-line fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions.parsing import parse_date_key, parse_money, parse_whole, too_long
from starmart.functions.rounding import differs
from starmart.operators import facts
from starmart.plans import audit, pipeline
from starmart.plans.audit import observed
from starmart.plans.warehouse import Warehouse

PAYMENTS = "PAYMENTS"
PAYMENT_STEP = "load_fact_payments"
TABLE = "fact_payments"
GRAIN = ["order_id", "payment_sequential"]
MONTH = pipeline.FACT_PARTITION
STORED = T.StructType(S.FACT_PAYMENTS.fields + [T.StructField(MONTH, T.IntegerType())])
# What a later extract may correct on a stored payment.
CORRECTED = ["payment_type_key", "payment_installments", "payment_value"]


def classify_payments(payments: DataFrame, buyers: DataFrame, dim_payment_type: DataFrame,
                      calendar_keys: DataFrame) -> DataFrame:
    """Every payment typed, with its keys and the reason why it is rejected, if it is.

    ``buyers`` has one row per order: order_id, order_purchase_timestamp and customer_key.
    A payment without an order, or whose order has no purchase day, is rejected.
    """
    orders = buyers.select(F.col("order_id").alias("_oid"), "order_purchase_timestamp", "customer_key")
    types = dim_payment_type.filter("payment_type_key <> -1").select(
        F.col("payment_type_code").alias("_code"), "payment_type_key")
    seq, seq_bad = parse_whole(F.col("payment_sequential"), 3)
    installments, installments_bad = parse_whole(F.col("payment_installments"), 3)
    value, value_bad = parse_money(F.col("payment_value"))
    day, day_bad = parse_date_key(F.col("order_purchase_timestamp"))
    typed = (payments.join(orders, payments["order_id"] == orders["_oid"], "left")
             .join(types, F.col("payment_type") == F.col("_code"), "left")
             .select("order_id", F.col("payment_sequential").alias("sequential_text"), F.col("payment_value").alias("value_text"),
                     F.col("payment_installments").alias("installments_text"), "order_purchase_timestamp", "payment_type",
                     seq.alias("payment_sequential"), day.alias("order_date_key"),
                     *[F.coalesce(k, F.lit(-1).cast("long")).alias(k) for k in ("customer_key", "payment_type_key")],
                     installments.alias("payment_installments"), value.alias("payment_value"),
                     (seq_bad | installments_bad | value_bad | day_bad | too_long(F.col("order_id"), 32)).alias("_bad")))
    days = F.broadcast(calendar_keys.select(F.col("date_key").alias("_day")))
    missing = F.col("payment_sequential").isNull() | F.col("payment_value").isNull() | F.col("order_date_key").isNull()
    reason = (F.when(F.col("_bad"), facts.CONVERSION).when(missing, facts.NOT_NULL)
              .when(F.col("payment_value") < 0, facts.CHECK).when(F.col("_day").isNull(), facts.FOREIGN_KEY))
    return typed.join(days, F.col("order_date_key") == F.col("_day"), "left").withColumn("reason", reason).drop("_bad", "_day")


def kept_payments(valid: DataFrame) -> DataFrame:
    """One payment per (order, sequence): the smallest by type, instalments and value, NULL first."""
    order = ["payment_type", "payment_installments", "payment_value", "order_date_key", "customer_key", "payment_type_key"]
    return valid.groupBy(*GRAIN).agg(F.min(F.struct(*order)).alias("k"), F.count(F.lit(1)).alias("payments")).select(
        *GRAIN, *[f"k.{c}" for c in order[1:]], "payments")


def error_rows(rejects: DataFrame) -> DataFrame:
    """Error-log columns of rejected payments."""
    shown = [F.concat(F.lit(f"{label}="), F.coalesce(F.col(c), F.lit("NULL"))) for label, c in (
        ("payment_sequential", "sequential_text"), ("payment_installments", "installments_text"),
        ("payment_value", "value_text"), ("order_purchase_timestamp", "order_purchase_timestamp"))]
    return rejects.select(
        F.lit(PAYMENT_STEP).alias("step_name"),
        F.concat(F.coalesce("order_id", F.lit("")), F.lit("|"), F.coalesce("sequential_text", F.lit(""))).alias("source_key"),
        F.col("reason").alias("error_code"), F.concat(F.lit("payment refused: "), F.concat_ws(", ", *shown)).alias("error_message"))


def load_payments(wh: Warehouse, batch_start: dt.datetime | None = None) -> dict[str, int]:
    """Load the payments that the last full load staged; returns what became of them.

    New payments are inserted.  A stored one takes a corrected type, number of instalments or
    value, and keeps its day and customer; none is deleted.  Only months with such a change
    are written, so loading again changes nothing.  The counts (read, inserted, updated,
    rejected, collapsed) also go to the ledger.  If a step raises, the batch closes FAILED
    and the fact is as before.
    """
    audit.fail_abandoned_batches(wh)
    batch_id = audit.open_batch(wh, PAYMENTS, None, batch_start)
    try:
        orders = pipeline.staged(wh, "orders").select("order_id", "customer_id", "order_purchase_timestamp")
        buyers = facts.with_customer_key(orders, pipeline.staged(wh, "customers"), wh.table("dim_customer"))
        read = Observation(f"payments_{batch_id}")
        classified = wh.materialize(
            classify_payments(pipeline.staged(wh, "payments"), buyers, wh.table("dim_payment_type"),
                              wh.table("dim_date").select("date_key"))
            .observe(read, F.count(F.lit(1)).alias("n"), F.count("reason").alias("rejected")), batch_id, "classified_payments")
        counts = {"read": observed(read, "n"), "rejected": observed(read, "rejected")}
        if counts["rejected"]:
            audit.log_errors(wh, batch_id, 1, error_rows(classified.filter(F.col("reason").isNotNull())))
        counts |= _merge(wh, kept_payments(classified.filter(F.col("reason").isNull())), batch_id)
    except Exception as exc:
        audit.log_step_failure(wh, batch_id, 2, PAYMENT_STEP, f"{PAYMENT_STEP} failed: {exc}")
        audit.close_batch(wh, batch_id, audit.FAILED)
        raise
    audit.close_batch(wh, batch_id, audit.SUCCESS_WITH_ERRORS if counts["rejected"] else audit.SUCCESS, line_counts=counts)
    return counts


def _merge(wh: Warehouse, kept: DataFrame, batch_id: int) -> dict[str, int]:
    columns = S.FACT_PAYMENTS.fieldNames()
    stored = wh.table(TABLE, STORED)
    old = stored.select(*GRAIN, *[F.col(c).alias(f"_old_{c}") for c in [*CORRECTED, "order_date_key", "customer_key", MONTH]])
    is_new = F.col(f"_old_{MONTH}").isNull()
    corrected = ~is_new & F.greatest(*[differs(F.col(c), F.col(f"_old_{c}")) for c in CORRECTED])
    seen = Observation(f"payment_changes_{batch_id}")
    merged = kept.join(old, GRAIN, "left").select(
        *GRAIN, *[F.coalesce(f"_old_{c}", c).alias(c) for c in ("order_date_key", "customer_key")], *CORRECTED,
        F.lit(batch_id).cast("long").alias("load_batch_id"), "payments", is_new.alias("_new"), corrected.alias("_corrected"))
    merged = wh.materialize(merged.observe(
        seen, F.count_if("_new").alias("inserted"), F.count_if("_corrected").alias("updated"),
        F.sum(F.col("payments") - 1).alias("collapsed")), batch_id, "payment_changes")
    changes = merged.filter("_new OR _corrected").select(*columns, pipeline.fact_month().alias(MONTH))
    months = sorted(r[0] for r in changes.select(MONTH).distinct().collect())
    if months or not wh.has(TABLE):
        same = stored.filter(F.col(MONTH).isin(months)).join(changes.select(*GRAIN), GRAIN, "left_anti")
        written = wh.write_partitions(TABLE, same.select(*columns, MONTH).unionByName(changes), batch_id, MONTH)
        wh.register_parts(TABLE, {**wh.current_parts(TABLE), **written}, batch_id)
    return {what: observed(seen, what) for what in ("inserted", "updated", "collapsed")}
