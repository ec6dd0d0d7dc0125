"""Runnable jobs: each takes a Spark session and an extracts folder and returns a DataFrame.

The folder holds one night's extracts (Parquet by default).  Jobs that only read a
loaded warehouse share one full load per folder and session; jobs that change the
warehouse (reruns, deltas, later extracts) build their own in a new folder under the
cluster's shared folder (``spark.checkpoint.dir``).  Batch start times are fixed so
that results are reproducible: batch ``n`` starts at 02:00 on day ``n`` of 2019.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.frames import rows_frame
from starmart.functions.ids import with_packed_ids
from starmart.operators import approx, dimensions as dims, facts, measures, quality, reports
from starmart.operators.affinity import category_affinity as affinity_of
from starmart.operators.deliveries import late_delivery_causes as causes_of
from starmart.operators.profile import profile_columns
from starmart.operators.restatement import revenue_restatement as restatement_of
from starmart.plans import audit, summary
from starmart.plans.backfill import backfill_customer_history
from starmart.plans.order_updates import load_order_updates
from starmart.plans.pipeline import LoadResult, delta_load, full_load, staged
from starmart.plans.delta_file import write_customer_delta_file
from starmart.plans.payment_fact import TABLE as PAYMENT_FACT, load_payments
from starmart.plans.replay import replay_nights
from starmart.plans.retry import retry_rejected_lines
from starmart.plans.rollback import roll_back
from starmart.plans.views import view_summary
from starmart.plans.warehouse import Warehouse, WarehouseState
from starmart.session import new_run_dir
from starmart.sinks.csv_export import export_quoted_csv, export_report_csv, read_back_text
from starmart.sources.extracts import MARKETPLACE_FILES, ExtractSource, read_extract
from starmart.streaming.loads import stream_address_changes, stream_order_lines, stream_order_updates


def batch_start(n: int) -> dt.datetime:
    return dt.datetime(2019, 1, n, 2, 0, 0)


def source_of(extracts_dir: str, **overrides: DataFrame) -> ExtractSource:
    return ExtractSource(extracts_dir, overrides=dict(overrides))


def fresh_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


_LOADED: dict[tuple[str, str], tuple[Warehouse, LoadResult]] = {}


def loaded(spark: SparkSession, extracts_dir: str) -> tuple[Warehouse, LoadResult]:
    """A warehouse after one full load of ``extracts_dir`` (shared within the session)."""
    key = (spark.sparkContext.applicationId, extracts_dir)
    if key in _LOADED and _LOADED[key][0].exists(_LOADED[key][0].root):
        return _LOADED[key]
    wh = fresh_warehouse(spark)
    result = full_load(spark, wh, source_of(extracts_dir), batch_start=batch_start(1))
    _LOADED[key] = (wh, result)
    return wh, result


def extract(spark: SparkSession, extracts_dir: str, name: str) -> DataFrame:
    return read_extract(spark, source_of(extracts_dir), name)[0]


def _full_then_delta(spark: SparkSession, extracts_dir: str, deltas: int = 1) -> Warehouse:
    wh = fresh_warehouse(spark)
    src = source_of(extracts_dir)
    full_load(spark, wh, src, batch_start=batch_start(1))
    for i in range(deltas):
        delta_load(spark, wh, src, batch_start=batch_start(2 + i))
    return wh


# ------------------------------------------------------------------ reports
def monthly_revenue(spark, extracts_dir):
    """Monthly revenue, empty months filled, growth and year to date."""
    return reports.monthly_revenue(loaded(spark, extracts_dir)[0])


def revenue_state_category(spark, extracts_dir):
    return reports.revenue_state_category(loaded(spark, extracts_dir)[0])


def payment_mix_monthly(spark, extracts_dir):
    return reports.payment_mix_monthly(loaded(spark, extracts_dir)[0])


def top_categories_by_state(spark, extracts_dir):
    return reports.top_categories_by_state(loaded(spark, extracts_dir)[0])


def seller_rank_in_state(spark, extracts_dir):
    return reports.seller_rank_in_state(loaded(spark, extracts_dir)[0])


def cohort_retention(spark, extracts_dir):
    return reports.cohort_retention(loaded(spark, extracts_dir)[0])


def late_delivery_cube(spark, extracts_dir):
    return reports.late_delivery_cube(loaded(spark, extracts_dir)[0])


def category_quarter_pivot(spark, extracts_dir):
    return reports.category_quarter_pivot(loaded(spark, extracts_dir)[0])


def repeat_purchase_gap(spark, extracts_dir):
    return reports.repeat_purchase_gap(loaded(spark, extracts_dir)[0])


def revenue_grouping_sets(spark, extracts_dir):
    return reports.revenue_grouping_sets(loaded(spark, extracts_dir)[0])


def weekday_orders_pivot(spark, extracts_dir):
    return reports.weekday_orders_pivot(loaded(spark, extracts_dir)[0])


def customer_moves(spark, extracts_dir):
    """Address changes recorded by a delta load after the full load."""
    return reports.customer_moves(_full_then_delta(spark, extracts_dir))


def category_affinity(spark, extracts_dir):
    return affinity_of(loaded(spark, extracts_dir)[0])


def late_delivery_causes(spark, extracts_dir):
    """Late deliveries of each seller, split by cause, straight from the extracts."""
    return causes_of(extract(spark, extracts_dir, "order_items"), extract(spark, extracts_dir, "orders"))


def revenue_kpis(spark, extracts_dir):
    return measures.revenue_kpis(loaded(spark, extracts_dir)[0])


def growth_direction(spark, extracts_dir):
    return measures.growth_direction(loaded(spark, extracts_dir)[0])


def ytd_by_year(spark, extracts_dir):
    return measures.ytd_by_year(loaded(spark, extracts_dir)[0])


def retention_heatmap(spark, extracts_dir):
    return measures.retention_heatmap(loaded(spark, extracts_dir)[0])


def retention_curve(spark, extracts_dir):
    return measures.retention_curve(loaded(spark, extracts_dir)[0])


def cohort_sizes(spark, extracts_dir):
    return measures.cohort_sizes(loaded(spark, extracts_dir)[0])


def approx_monthly_customers(spark, extracts_dir):
    return approx.approx_monthly_customers(loaded(spark, extracts_dir)[0])


def approx_state_category_orders(spark, extracts_dir):
    return approx.approx_state_category_orders(loaded(spark, extracts_dir)[0])


# ---------------------------------------------------------- load and audit
def full_load_job(spark, extracts_dir):
    """One full load on an empty warehouse: its batch and line counts."""
    return loaded(spark, extracts_dir)[1].to_frame(spark)


def fact_upsert(spark, extracts_dir):
    wh, _ = loaded(spark, extracts_dir)
    return reports.fact(wh)


def error_log(spark, extracts_dir):
    wh, result = loaded(spark, extracts_dir)
    return wh.errors().filter(F.col("batch_id") == result.batch_id).select(*S.ERROR_LOG.fieldNames())


def reject_summary(spark, extracts_dir):
    wh, result = loaded(spark, extracts_dir)
    return quality.reject_summary(wh.errors(), result.batch_id)


def _classified(wh: Warehouse) -> DataFrame:
    return wh.table("work_classified_lines")


def fact_convert(spark, extracts_dir):
    """Each line typed, with CONVERSION for lines whose values cannot be typed."""
    lines = facts.convert_lines(extract(spark, extracts_dir, "order_items"), extract(spark, extracts_dir, "orders"))
    return lines.select("order_id", "order_item_id_text", "converted",
                        F.when(~F.col("converted"), F.lit(facts.CONVERSION)).alias("reason"),
                        "order_item_id", "price", "freight_value", "order_date_key", "delivered_date_key",
                        "estimated_delivery_date_key")


def fact_key_lookup(spark, extracts_dir):
    """Each line with its order's text fields and which dimension keys are unknown."""
    wh, _ = loaded(spark, extracts_dir)
    context = facts.order_context(staged(wh, "orders"), staged(wh, "customers"), wh.table("dim_customer"),
                                  staged(wh, "payments"), wh.table("dim_payment_type"))
    j = facts.lookup_keys(staged(wh, "order_items"), context, wh.table("dim_product"), wh.table("dim_seller"))
    return j.select("order_id", "order_item_id", "order_status", "order_purchase_timestamp",
                    *[F.col(f"{k}_key").isNull().alias(f"{k}_unknown")
                      for k in ("customer", "product", "seller", "payment_type")]).withColumnRenamed(
        "payment_type_unknown", "payment_unknown")


def fact_constraint_rejects(spark, extracts_dir):
    """Converted lines refused by the fact's required, amount or calendar rules."""
    wh, _ = loaded(spark, extracts_dir)
    c = _classified(wh).filter(F.col("reason").isin(facts.NOT_NULL, facts.CHECK, facts.FOREIGN_KEY))
    key = F.concat(F.coalesce("order_id", F.lit("")), F.lit("|"), F.coalesce("order_item_id_text", F.lit("")))
    return c.select(key.alias("source_key"), "order_id", "order_item_id", F.col("reason").alias("error_code"))


def fact_grain_collapse(spark, extracts_dir):
    """Grain keys held by several valid lines, with the kept line's amounts."""
    wh, _ = loaded(spark, extracts_dir)
    g = facts.collapse_grain(_classified(wh).filter(F.col("reason").isNull())).filter(F.col("valid_lines") >= 2)
    return g.select("order_id", "order_item_id", F.col("valid_lines").cast("bigint"),
                    (F.col("valid_lines") - 1).cast("bigint").alias("collapsed"),
                    F.col("price").alias("kept_price"), F.col("freight_value").alias("kept_freight"))


def primary_payment(spark, extracts_dir):
    return facts.primary_payment(extract(spark, extracts_dir, "payments"))


def customer_earliest_address(spark, extracts_dir):
    return dims.earliest_address(extract(spark, extracts_dir, "customers"), extract(spark, extracts_dir, "orders"))


def customer_delta(spark, extracts_dir):
    return dims.customer_delta(extract(spark, extracts_dir, "customers"), extract(spark, extracts_dir, "orders"))


def dim_date(spark, extracts_dir):
    return loaded(spark, extracts_dir)[0].table("dim_date")


def unknown_members(spark, extracts_dir):
    """The -1 member of each dimension as loaded."""
    wh, _ = loaded(spark, extracts_dir)
    parts = [
        wh.table("dim_customer").select(F.lit("customer").alias("dimension_name"), F.col("customer_key").alias("member_key"),
                                        F.col("customer_unique_id").alias("natural_id"), F.col("city").alias("label")),
        wh.table("dim_product").select(F.lit("product"), "product_key", "product_id", "category_name_en"),
        wh.table("dim_seller").select(F.lit("seller"), "seller_key", "seller_id", "city"),
        wh.table("dim_payment_type").select(F.lit("payment_type"), "payment_type_key", "payment_type_code",
                                            "payment_type_desc"),
    ]
    return reduce(DataFrame.union, parts).filter(F.col("member_key") == -1)


def scd1_payment_type(spark, extracts_dir):
    return loaded(spark, extracts_dir)[0].table("dim_payment_type").select(
        "payment_type_code", "payment_type_desc", "load_batch_id")


def scd1_seller(spark, extracts_dir):
    return loaded(spark, extracts_dir)[0].table("dim_seller").select(
        "seller_id", "zip_code_prefix", "city", "state", "load_batch_id")


def natural_keys(spark, extracts_dir):
    return quality.natural_keys(loaded(spark, extracts_dir)[0])


def preload_reference_check(spark, extracts_dir):
    """Unknown product and seller ids of the extract, against an empty warehouse."""
    return quality.preload_reference_check(extract(spark, extracts_dir, "order_items"),
                                           extract(spark, extracts_dir, "products"),
                                           extract(spark, extracts_dir, "sellers"))


def dimension_integrity(spark, extracts_dir):
    wh, _ = loaded(spark, extracts_dir)
    return quality.dimension_integrity(wh, staged(wh, "customers"), staged(wh, "orders"))


def warehouse_fingerprint(spark, extracts_dir):
    return quality.warehouse_fingerprint(loaded(spark, extracts_dir)[0])


def load_reconciliation(spark, extracts_dir):
    wh, result = loaded(spark, extracts_dir)
    return quality.load_reconciliation(wh, wh.errors(), _classified(wh), result.batch_id,
                                       staged(wh, "order_items"), staged(wh, "customers"),
                                       staged(wh, "products"), staged(wh, "sellers"))


def batch_outcomes(spark, extracts_dir):
    """The ledger after a full load and a customer delta load."""
    wh = _full_then_delta(spark, extracts_dir)
    return audit.batch_outcomes(wh).select("batch_seq", "feed_name", "source_dir", "started_at", "finished_at",
                                           "status", "error_count")


def _customer_rows(wh: Warehouse, cols: list[str], with_unknown: bool = True) -> DataFrame:
    c = wh.table("dim_customer")
    if not with_unknown:
        c = c.filter(F.col("customer_key") != -1)
    return c.select(*cols)


def scd2_customer(spark, extracts_dir):
    wh = _full_then_delta(spark, extracts_dir)
    return _customer_rows(wh, ["customer_unique_id", "version", "zip_code_prefix", "city", "state", "effective_from",
                               "effective_to", "is_current", "load_batch_id"], with_unknown=False)


def delta_load_job(spark, extracts_dir):
    wh = _full_then_delta(spark, extracts_dir)
    return _customer_rows(wh, ["customer_unique_id", "version", "zip_code_prefix", "city", "state", "is_current"])


def delta_load_rerun(spark, extracts_dir):
    wh = _full_then_delta(spark, extracts_dir, deltas=2)
    return _customer_rows(wh, ["customer_unique_id", "version", "is_current", "load_batch_id"])


def full_load_after_delta(spark, extracts_dir):
    wh = _full_then_delta(spark, extracts_dir)
    full_load(spark, wh, source_of(extracts_dir), batch_start=batch_start(3))
    return _customer_rows(wh, ["customer_unique_id", "version", "city", "state", "is_current"])


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two snapshots of a table hold the same rows, repeats counted; each is shuffled once."""
    signed = with_packed_ids(a).withColumn("_n", F.lit(1)).union(with_packed_ids(b).withColumn("_n", F.lit(-1)))
    return signed.groupBy(*a.columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0").isEmpty()


def full_load_rerun(spark, extracts_dir):
    """Two full loads of the same extracts; every warehouse table is unchanged by the second."""
    wh = fresh_warehouse(spark)
    src = source_of(extracts_dir)
    first = full_load(spark, wh, src, batch_start=batch_start(1))
    full_load(spark, wh, src, batch_start=batch_start(2))
    before = WarehouseState(wh, first.batch_id)
    rows = []
    for t in S.WAREHOUSE_TABLES:
        a, b = before.table(t), wh.table(t)
        if t == "fact_sales":
            a, b = a.select(*S.FACT_COLUMNS), b.select(*S.FACT_COLUMNS)
        rows.append((t, a.count(), b.count(), _same_rows(a, b)))
    return rows_frame(spark, rows, "table_name string, rows_before bigint, rows_after bigint, same_content boolean")


def with_later_orders(spark: SparkSession, extracts_dir: str) -> ExtractSource:
    """The extracts with all later order rows applied."""
    return source_of(extracts_dir, orders=facts.apply_order_updates(
        extract(spark, extracts_dir, "orders"), extract(spark, extracts_dir, "order_updates")))


def _full_then_second_extract(spark: SparkSession, extracts_dir: str,
                              after_each: Callable[[Warehouse], object] = lambda wh: None) -> Warehouse:
    """Batch 1 loads the extracts, batch 2 the same with all later order rows applied."""
    wh = fresh_warehouse(spark)
    full_load(spark, wh, source_of(extracts_dir), batch_start=batch_start(1))
    after_each(wh)
    full_load(spark, wh, with_later_orders(spark, extracts_dir), batch_start=batch_start(2))
    after_each(wh)
    return wh


def second_extract_load(spark, extracts_dir):
    """A full load, then the next night's orders: late orders inserted, changes updated."""
    wh = _full_then_second_extract(spark, extracts_dir)
    return reports.fact(wh).select("order_id", "order_item_id", "order_status", "delivered_date_key", "load_batch_id")


def revenue_restatement(spark, extracts_dir):
    """Why each month's revenue changed between the first load and the one with later order rows."""
    return restatement_of(_full_then_second_extract(spark, extracts_dir), 1, 2)


def sales_summary_refresh(spark, extracts_dir):
    """The stored sales summary, built after the first load and refreshed after the one with later order rows."""
    return summary.sales_summary(_full_then_second_extract(spark, extracts_dir, summary.refresh_sales_summary))


def rejected_lines_retry(spark, extracts_dir):
    """The fact lines that a retry of the rejected lines adds once the later order rows are known."""
    wh = fresh_warehouse(spark, "retry")
    full_load(spark, wh, source_of(extracts_dir), batch_start=batch_start(1))
    retry_rejected_lines(wh, with_later_orders(spark, extracts_dir), batch_start(2))
    people = wh.table("dim_customer").select("customer_key", "customer_unique_id")
    return reports.fact(wh).filter(F.col("load_batch_id") == wh.ledger_rows()[-1]["batch_id"]).join(
        people, "customer_key", "left").select(
        "order_id", "order_item_id", "customer_unique_id", "order_date_key", "delivered_date_key", "order_status",
        "price", "freight_value")


def payment_fact_load(spark, extracts_dir):
    """Every accepted payment, with its order's day and person."""
    wh = fresh_warehouse(spark, "payments")
    full_load(spark, wh, source_of(extracts_dir), batch_start=batch_start(1))
    load_payments(wh, batch_start(2))
    return (wh.table(PAYMENT_FACT, S.FACT_PAYMENTS)
            .join(wh.table("dim_customer").select("customer_key", "customer_unique_id"), "customer_key", "left")
            .join(wh.table("dim_payment_type").select("payment_type_key", "payment_type_code"), "payment_type_key", "left")
            .select("order_id", "payment_sequential", "order_date_key", "customer_unique_id",
                    F.col("payment_type_code").alias("payment_type"), "payment_installments", "payment_value"))


def replay_extracts(spark, extracts_dir, nights_per_load: int = 30):
    """The fact after replaying all nights of order updates onto the first extracts."""
    wh = fresh_warehouse(spark, "replay")
    replay_nights(wh, source_of(extracts_dir), extract(spark, extracts_dir, "order_updates"), nights_per_load, batch_start(1))
    return reports.fact(wh).select("order_id", "order_item_id", "order_date_key", "delivered_date_key", "order_status",
                                   "price", "freight_value")


def extract_profile(spark, extracts_dir):
    """Missing, distinct, longest and unreadable values of every column of the extracts."""
    return profile_columns({file: extract(spark, extracts_dir, name) for name, file in MARKETPLACE_FILES.items()})


def _customers_with_lines(wh: Warehouse, *columns: str) -> DataFrame:
    """Customer rows, unknown member included, with the number of fact lines that point to each."""
    lines = reports.fact(wh).groupBy("customer_key").agg(F.count(F.lit(1)).alias("fact_lines"))
    return wh.table("dim_customer").join(lines, "customer_key", "left").select(
        *columns, F.coalesce("fact_lines", F.lit(0)).alias("fact_lines"))


def natural_ids(wh: Warehouse) -> DataFrame:
    """Every fact line with the natural ids that its keys point to."""
    members = (("dim_customer", "customer_key", "customer_unique_id"), ("dim_product", "product_key", "product_id"),
               ("dim_seller", "seller_key", "seller_id"), ("dim_payment_type", "payment_type_key", "payment_type_code"))
    lines = reports.fact(wh)
    for table, key, natural in members:
        lines = lines.join(wh.table(table).select(key, natural), key, "left")
    return lines.select("order_id", "order_item_id", "customer_unique_id", "product_id", "seller_id",
                        F.col("payment_type_code").alias("payment_type"))


def load_rollback(spark, extracts_dir, to_batch: int = 1):
    """Two loads and a customer delta, undone back to ``to_batch``, then the delta again."""
    wh = _full_then_second_extract(spark, extracts_dir)
    delta_load(spark, wh, source_of(extracts_dir), batch_start=batch_start(3))
    roll_back(wh, to_batch)
    delta_load(spark, wh, source_of(extracts_dir), batch_start=batch_start(4))
    return _customers_with_lines(wh, "customer_unique_id", "version", "zip_code_prefix", "city", "state", "is_current")


def customer_history_backfill(spark, extracts_dir):
    """Address versions by order date, with the fact lines of each."""
    wh = fresh_warehouse(spark, "history")
    full_load(spark, wh, source_of(extracts_dir), batch_start=batch_start(1))
    backfill_customer_history(wh, batch_start(2))
    return _customers_with_lines(wh, "customer_key", "customer_unique_id", "version", "zip_code_prefix", "city", "state",
                                 "effective_from", "effective_to", "is_current").filter("customer_key <> -1").drop("customer_key")


def order_updates_night_load(spark, extracts_dir, night: str | None = None):
    """One night's order updates applied to the loaded fact: every line, and whether it changed.

    ``night`` is an ``extract_date``; by default the one with most rows, the earliest on ties.
    """
    wh = fresh_warehouse(spark, "night")
    full_load(spark, wh, source_of(extracts_dir), batch_start=batch_start(1))
    updates = extract(spark, extracts_dir, "order_updates")
    if night is None:
        busiest = updates.filter("extract_date <> ''").groupBy("extract_date").count().orderBy(
            F.desc("count"), "extract_date").first()
        night = busiest["extract_date"] if busiest else ""
    batch_id = load_order_updates(wh, updates, night, batch_start(2))
    return reports.fact(wh).select("order_id", "order_item_id", "order_status", "delivered_date_key",
                                   (F.col("load_batch_id") == batch_id).alias("updated"))


def guarded_full_load(spark, extracts_dir, check: bool = True, tolerated: int = 0):
    """Full load behind the optional reference check; a failed check opens no batch."""
    schema = "check_ran boolean, check_passed boolean, unknown_keys bigint, batch_opened boolean, status string"
    unknown = 0
    if check:
        unknown = preload_reference_check(spark, extracts_dir).count()
        if unknown > tolerated:
            return rows_frame(spark, [(True, False, unknown, False, None)], schema)
    wh = fresh_warehouse(spark)
    result = full_load(spark, wh, source_of(extracts_dir), batch_start=batch_start(1))
    return rows_frame(spark, [(check, True if check else None, unknown, True, result.status)], schema)


# ---------------------------------------------------------------- exports
REVENUE_TREND_COLUMNS = ["month_start", "year_num", "month_num", "order_count", "revenue", "avg_order_value",
                         "prev_month_revenue", "mom_growth_pct", "ytd_revenue"]
COHORT_COLUMNS = ["cohort_month", "months_since_first", "cohort_size", "active_customers", "retention_pct"]
CUSTOMER_COLUMNS = [n for n, _ in S.EXTRACT_COLUMNS["customers"]]


def _export_dir(spark) -> str:
    return new_run_dir(spark, "exports")


def export_revenue_trend(spark, extracts_dir):
    wh, _ = loaded(spark, extracts_dir)
    path = export_report_csv(reports.monthly_revenue(wh), f"{_export_dir(spark)}/revenue_trend.csv", ["month_start"])
    return read_back_text(spark, path, REVENUE_TREND_COLUMNS)


def export_cohort_retention(spark, extracts_dir):
    wh, _ = loaded(spark, extracts_dir)
    path = export_report_csv(reports.cohort_retention(wh), f"{_export_dir(spark)}/cohort_retention.csv",
                             ["cohort_month", "months_since_first"])
    return read_back_text(spark, path, COHORT_COLUMNS)


def export_customer_delta(spark, extracts_dir):
    """The customer change rows as a fully quoted file, read back by the staging reader."""
    rows = customer_delta(spark, extracts_dir)
    path = export_quoted_csv(rows, f"{_export_dir(spark)}/customer_delta.csv", ["customer_unique_id"])
    folder = path.rsplit("/", 1)[0]
    return read_extract(spark, ExtractSource(folder, fmt="csv", files={"customer_delta": "customer_delta"}),
                        "customer_delta")[0]


def customer_delta_file(spark, extracts_dir):
    """The change file written from the last full load's staged extracts, read back as staged."""
    wh, _ = loaded(spark, extracts_dir)
    path = write_customer_delta_file(wh, f"{_export_dir(spark)}/customer_delta.csv")
    folder = path.rsplit("/", 1)[0]
    return read_extract(spark, ExtractSource(folder, fmt="csv", files={"customer_delta": "customer_delta"}),
                        "customer_delta")[0]


def dashboard_export(spark, extracts_dir):
    """Write both dashboard files and describe them: header, data rows, revenue total."""
    wh, _ = loaded(spark, extracts_dir)
    out = _export_dir(spark)
    trend = export_report_csv(reports.monthly_revenue(wh), f"{out}/revenue_trend.csv", ["month_start"])
    cohort = export_report_csv(reports.cohort_retention(wh), f"{out}/cohort_retention.csv",
                               ["cohort_month", "months_since_first"])
    rows = []
    for name, path, cols in (("revenue_trend.csv", trend, REVENUE_TREND_COLUMNS),
                             ("cohort_retention.csv", cohort, COHORT_COLUMNS)):
        header = spark.read.text(path).first()["value"]
        data = read_back_text(spark, path, cols)
        total = (data.agg(F.sum(F.col("revenue").cast("decimal(20,2)"))).first()[0]
                 if name == "revenue_trend.csv" else None)
        rows.append((name, header, data.count(), total))
    return rows_frame(spark, rows, "file_name string, header string, data_rows bigint, revenue_total decimal(20,2)")


def report_views_refresh(spark, extracts_dir):
    return view_summary(loaded(spark, extracts_dir)[0])


# --------------------------------------------------------------- streams
# These jobs find a whole feed waiting, in any number of files.
MICRO_BATCH_BYTES = 1 << 30


def order_line_stream_load(spark, extracts_dir):
    """A full load whose order lines arrive as a stream: the resulting fact rows."""
    wh = fresh_warehouse(spark, "stream-lines")
    stream_order_lines(spark, wh, source_of(extracts_dir), extracts_dir, MARKETPLACE_FILES["order_items"],
                       batch_start=batch_start(1), micro_batch_bytes=MICRO_BATCH_BYTES)
    return reports.fact(wh).select("order_id", "order_item_id", "order_status", "price", "freight_value")


def order_status_stream(spark, extracts_dir):
    """Later order extracts streamed onto the loaded fact: lines of the updated orders."""
    wh = fresh_warehouse(spark, "stream-updates")
    full_load(spark, wh, source_of(extracts_dir), batch_start=batch_start(1))
    stream_order_updates(spark, wh, extracts_dir, MARKETPLACE_FILES["order_updates"], batch_start=batch_start(2),
                         micro_batch_bytes=MICRO_BATCH_BYTES)
    updated = extract(spark, extracts_dir, "order_updates").select("order_id").distinct()
    return reports.fact(wh).join(updated, "order_id", "left_semi").select(
        "order_id", "order_item_id", "order_status", "delivered_date_key")


def address_change_stream(spark, extracts_dir):
    """The customer change feed streamed onto the Type 2 customer dimension."""
    wh = fresh_warehouse(spark, "stream-customers")
    full_load(spark, wh, source_of(extracts_dir), batch_start=batch_start(1))
    stream_address_changes(spark, wh, extracts_dir, MARKETPLACE_FILES["customer_delta"], batch_start=batch_start(2),
                           micro_batch_bytes=MICRO_BATCH_BYTES)
    return _customer_rows(wh, ["customer_unique_id", "version", "zip_code_prefix", "city", "state", "is_current"])
