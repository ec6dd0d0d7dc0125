"""How a later load changed the revenue already reported for each month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.rounding import differs
from starmart.operators.facts import NON_SALES_STATUSES
from starmart.operators.reports import month_of

AMOUNT = "decimal(22,2)"
GRAIN = ["order_id", "order_item_id"]


def _revenue(status: str, price: str):
    """The price of a line that counts as revenue, else 0; a line that is absent has neither."""
    return F.when(F.col(status).isNotNull() & ~F.col(status).isin(*NON_SALES_STATUSES), F.col(price)).otherwise(0)


def compare_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month of ``after``: revenue in both states and what led from one to the other.

    Both are fact lines; a line keeps its month and is never deleted between two loads.
    """
    old = before.select(*GRAIN, F.col("order_status").alias("_status"), F.col("delivered_date_key").alias("_delivered"),
                        F.col("price").alias("_price"), F.lit(True).alias("_present"))
    lines = after.join(old, GRAIN, "left")
    was, now = _revenue("_status", "_price"), _revenue("order_status", "price")
    present = F.col("_present").isNotNull()
    changed = ~present | differs(F.col("order_status"), F.col("_status")) | differs(F.col("delivered_date_key"), F.col("_delivered"))
    return lines.groupBy(month_of(F.col("order_date_key")).alias("month_start")).agg(
        F.sum(was).alias("revenue_before"), F.sum(F.when(~present, now).otherwise(0)).alias("added"),
        F.sum(F.when(present & (now == 0), was).otherwise(0)).alias("removed"),
        F.sum(F.when(present & (was == 0), now).otherwise(0)).alias("reinstated"),
        F.sum(now).alias("revenue_after"), F.count_if(changed).alias("changed_lines"))


def revenue_restatement(wh, before_batch: int, after_batch: int) -> DataFrame:
    """Months of the fact after ``after_batch``, with the revenue changes since ``before_batch``.

    revenue_before + added + reinstated - removed = revenue_after holds for every month.
    Month folders that both states share hold the same lines, so they are only summed; lines
    are compared in the other months alone.
    """
    old, new = (wh.current_parts("fact_sales", batch) for batch in (before_batch, after_batch))
    shared = [folder for month, folder in new.items() if old.get(month) == folder]

    def lines(parts: dict[str, str]) -> DataFrame:
        folders = [folder for folder in parts.values() if folder not in shared]
        frame = wh.folders(folders) if folders else wh.table("fact_sales").limit(0)
        return frame.select(*S.FACT_COLUMNS)

    months = compare_lines(lines(old), lines(new))
    if shared:
        total = F.sum(_revenue("order_status", "price"))
        none = F.lit(0).cast(AMOUNT)
        same = wh.folders(shared).groupBy(month_of(F.col("order_date_key")).alias("month_start")).agg(
            total.alias("revenue_before"), none.alias("added"), none.alias("removed"), none.alias("reinstated"),
            total.alias("revenue_after"), F.lit(0).cast("long").alias("changed_lines"))
        months = months.unionByName(same)
    amounts = ["revenue_before", "added", "removed", "reinstated", "revenue_after"]
    return months.select("month_start", *[F.col(a).cast(AMOUNT).alias(a) for a in amounts], "changed_lines")
