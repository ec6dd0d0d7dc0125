"""A stored monthly sales summary that each refresh brings up to date, month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.rounding import differs
from starmart.operators.facts import NON_SALES_STATUSES
from starmart.operators.reports import REVENUE, month_of
from starmart.plans.pipeline import FACT_PARTITION as MONTH, FACT_STORED
from starmart.plans.warehouse import Warehouse

SUMMARY = "sales_summary"
GROUP = ["month_start", "customer_state", "category", "payment_type"]
SCHEMA = ("month_start date, customer_state string, category string, payment_type string, order_count bigint, "
          "line_count bigint, revenue decimal(20,2), freight decimal(20,2), load_batch_id bigint")
VALUES = ["order_count", "line_count", "revenue", "freight"]
# Each table behind the summary, the name under which the summarised version stays readable,
# and for dimensions the key and the attribute that the summary groups by.
BEHIND = {"fact_sales": ("summarised_fact_sales", None, None),
          "dim_customer": ("summarised_dim_customer", "customer_key", "state"),
          "dim_product": ("summarised_dim_product", "product_key", "category_name_en"),
          "dim_payment_type": ("summarised_dim_payment_type", "payment_type_key", "payment_type_code")}


def summarise(lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Sales of some fact lines by month, customer state, category and payment type."""
    for name, attribute in (("dim_customer", "customer_state"), ("dim_product", "category"), ("dim_payment_type", "payment_type")):
        _, key, source = BEHIND[name]
        lines = lines.join(wh.table(name).select(key, F.col(source).alias(attribute)), key, "left")
    sales = lines.filter(~F.col("order_status").isin(*NON_SALES_STATUSES))
    return sales.groupBy(month_of(F.col("order_date_key")).alias("month_start"), *GROUP[1:]).agg(
        F.count_distinct("order_id").alias("order_count"), F.count(F.lit(1)).alias("line_count"),
        F.sum("price").cast(REVENUE).alias("revenue"), F.sum("freight_value").cast(REVENUE).alias("freight"))


def changed_months(wh: Warehouse) -> set[str]:
    """Months whose summary may differ from the stored one.

    These are the months whose fact folder was replaced since the last refresh, and those with
    lines of a member that is now in another state, category or payment type.
    """
    now, then = wh.current_parts("fact_sales"), wh.current_parts(BEHIND["fact_sales"][0])
    months = {m for m in now.keys() | then.keys() if now.get(m) != then.get(m)}
    lines = wh.table("fact_sales", FACT_STORED).filter(~F.col(MONTH).isin([int(m) for m in months]))
    moved = []
    for name, (summarised, key, attribute) in BEHIND.items():
        if key and wh.has(summarised) and wh.current_entry(name)["path"] != wh.current_entry(summarised)["path"]:
            old = wh.table(summarised).select(key, F.col(attribute).alias("_old"))
            members = wh.table(name).join(old, key).filter(differs(F.col(attribute), F.col("_old"))).select(key)
            if not members.isEmpty():
                moved.append(lines.join(members, key, "left_semi").select(MONTH))
    if moved:
        months |= {str(r[0]) for r in reduce(DataFrame.union, moved).distinct().collect()}
    return months


def refresh_sales_summary(wh: Warehouse) -> list[str]:
    """Bring the stored summary up to date with the last load; returns the months written.

    All other months stay as stored.  A row keeps the batch that last added it or altered one
    of its values.  The summary and the versions it reflects become current together, so a
    refresh that fails leaves the earlier summary, and one without a new load writes nothing.
    """
    batch_id = max((row["batch_id"] for row in wh.ledger_rows()), default=0)
    months = changed_months(wh)
    parts = {m: p for m, p in wh.current_parts(SUMMARY).items() if m not in months}
    if months:
        chosen = [int(m) for m in months]
        fresh = summarise(wh.table("fact_sales", FACT_STORED).filter(F.col(MONTH).isin(chosen)), wh)
        replaced = [p for m, p in wh.current_parts(SUMMARY).items() if m in months]
        batch = F.lit(batch_id).cast("long")
        if replaced:
            old = wh.folders(replaced).select(*[F.col(c).alias(f"_old_{c}") for c in [*GROUP, *VALUES, "load_batch_id"]])
            same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in GROUP])
            altered = F.greatest(*[differs(F.col(c), F.col(f"_old_{c}")) for c in VALUES])
            fresh = fresh.join(old, same, "left")
            batch = F.when(altered, batch).otherwise(F.col("_old_load_batch_id"))
        month = (F.year("month_start") * 100 + F.month("month_start")).alias(MONTH)
        parts |= wh.write_partitions(SUMMARY, fresh.select(*GROUP, *VALUES, batch.alias("load_batch_id"), month), batch_id, MONTH)
    behind = {summarised: _files(wh, name) for name, (summarised, _, _) in BEHIND.items()}
    if any(files != _files(wh, summarised) for summarised, files in behind.items()):
        wh.register_together({SUMMARY: (f"{wh.root}/tables/{SUMMARY}", [parts[m] for m in sorted(parts)]), **behind}, batch_id)
    return sorted(months)


def _files(wh: Warehouse, name: str) -> tuple[str | None, list[str] | None]:
    entry = wh.current_entry(name)
    return (entry["path"], entry["parts"]) if entry else (None, None)


def sales_summary(wh: Warehouse) -> DataFrame:
    """The stored summary; ``changed`` marks the rows that the load it reflects added or altered."""
    reflected = wh.current_entry(SUMMARY)["batch_id"]
    return wh.table(SUMMARY, SCHEMA).select(*GROUP, *VALUES, (F.col("load_batch_id") == reflected).alias("changed"))
