"""The nightly pipelines: full load and customer change (delta) load.

Each step computes the next snapshot of its table and publishes it on success, so a
step that fails leaves its table as it was; earlier steps of the same load stay, later
ones do not run, and the batch is closed FAILED with one error row naming the failure.
Rerunning a load on the same extracts changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions.frames import rows_frame
from starmart.functions.ids import with_packed_ids, with_readable_ids
from starmart.operators import dimensions as dims
from starmart.operators import facts, quality
from starmart.operators.dates import DEFAULT_END, DEFAULT_START, date_dimension, extend_calendar
from starmart.operators.scd import apply_type2, upsert_type1, validate_source
from starmart.plans import audit
from starmart.plans.audit import observed
from starmart.plans.warehouse import Warehouse, now
from starmart.sources.csv_reader import ExtractError
from starmart.sources.extracts import ExtractSource, check_observation, read_extract


log = logging.getLogger("starmart.pipeline")


class UnknownSourceError(ValueError):
    """The named source is not configured; nothing was read."""


@dataclass
class LoadResult:
    batch_id: int | None
    feed_name: str
    status: str | None
    lines_read: int = 0
    lines_inserted: int = 0
    lines_updated: int = 0
    lines_rejected: int = 0
    lines_collapsed: int = 0
    error_count: int = 0
    failed_step: str | None = None
    unknown_keys: int | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        cols = ["batch_id", "feed_name", "status", "lines_read", "lines_inserted", "lines_updated",
                "lines_rejected", "lines_collapsed", "error_count"]
        return rows_frame(
            spark,
            [tuple(asdict(self)[c] for c in cols)],
            "batch_id bigint, feed_name string, status string, lines_read bigint, lines_inserted bigint, "
            "lines_updated bigint, lines_rejected bigint, lines_collapsed bigint, error_count bigint")


@dataclass
class LoadOptions:
    """Parameters of a load; dates bound the calendar the fact's date keys must fall in."""

    calendar_start: dt.date = DEFAULT_START
    calendar_end: dt.date = DEFAULT_END


def _resolve(sources: dict[str, ExtractSource] | ExtractSource, source_name: str) -> ExtractSource:
    if isinstance(sources, ExtractSource):
        sources = {source_name: sources}
    if source_name not in sources:
        raise UnknownSourceError(f"unknown source {source_name!r}; configured: {sorted(sources)}")
    return sources[source_name]


class _Run:
    """State of one batch while its steps run."""

    def __init__(self, wh: Warehouse, batch_id: int):
        self.wh = wh
        self.batch_id = batch_id
        self.step_no = 0

    def next_step(self) -> int:
        self.step_no += 1
        return self.step_no


def _stage_one(spark: SparkSession, wh: Warehouse, source: ExtractSource, extract: str,
               batch_id: int) -> int:
    try:
        df, csv_obs = read_extract(spark, source, extract)
        obs = Observation(f"stage_{extract}_{batch_id}")
        path = wh.work_path(batch_id, f"stg_{extract}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path, compression="zstd")
        check_observation(csv_obs, extract, source.path(extract))
    except ExtractError:
        raise
    except Exception as exc:
        raise ExtractError(f"cannot stage extract {extract} from {source.path(extract)}: {exc}") from exc
    wh.register(f"stg_{extract}", path, batch_id)
    return observed(obs, "rows")


def stage(spark: SparkSession, wh: Warehouse, source: ExtractSource, extracts: list[str],
          batch_id: int) -> dict[str, int]:
    """Replace the staging snapshot of each extract; returns rows staged per extract.

    The extracts are independent, so their copies run as concurrent Spark jobs.  Rows are
    counted while they are written.  A missing or malformed file raises
    :class:`ExtractError` naming it; snapshots replaced before it stay replaced.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(extracts))) as pool:
        futures = {e: pool.submit(_stage_one, spark, wh, source, e, batch_id) for e in extracts}
        counts, failure = {}, None
        for extract, fut in futures.items():
            try:
                counts[extract] = fut.result()
            except Exception as exc:
                failure = failure or exc
    if failure is not None:
        raise failure
    return counts


def staged(wh: Warehouse, extract: str) -> DataFrame:
    return wh.table(f"stg_{extract}", S.text_schema(extract))


class Pending:
    """A snapshot written by a step but not yet made current."""

    def __init__(self, table: str | None = None, path: str | None = None):
        self.table, self.path = table, path

    def commit(self, wh: Warehouse, batch_id: int) -> None:
        if self.table is not None:
            wh.register(self.table, self.path, batch_id)


def load_dim_date(wh: Warehouse, batch_id: int, options: LoadOptions) -> Pending:
    if not wh.has("dim_date"):
        df = date_dimension(wh.spark, options.calendar_start, options.calendar_end)
        return Pending("dim_date", wh.write_snapshot("dim_date", df, batch_id))
    current = wh.table("dim_date")
    extended = extend_calendar(current, options.calendar_start, options.calendar_end)
    if extended.count() == current.count():
        return Pending()
    return Pending("dim_date", wh.write_snapshot("dim_date", extended, batch_id))


def _dimension(wh: Warehouse, table: str) -> DataFrame:
    """The current dimension; a new one starts with just its unknown member."""
    if wh.has(table):
        return wh.table(table)
    return dims.unknown_member(wh.spark, table)


def load_dim_payment_type(wh: Warehouse, batch_id: int) -> Pending:
    src = dims.payment_type_source(staged(wh, "payments"))
    nxt = upsert_type1(_dimension(wh, "dim_payment_type"), src, "payment_type_key", "payment_type_code",
                       ["payment_type_desc"], batch_id)
    return Pending("dim_payment_type", wh.write_snapshot("dim_payment_type", nxt, batch_id))


def load_dim_product(wh: Warehouse, batch_id: int) -> Pending:
    src, failures = dims.product_source(staged(wh, "products"), staged(wh, "category_translation"))
    validate_source(src, "product_id", failures, "dim_product")
    attrs = ["category_name_pt", "category_name_en", "weight_g", "length_cm", "height_cm", "width_cm", "photos_qty"]
    nxt = upsert_type1(_dimension(wh, "dim_product"), src.select("product_id", *attrs), "product_key",
                       "product_id", attrs, batch_id)
    return Pending("dim_product", wh.write_snapshot("dim_product", nxt, batch_id))


def load_dim_seller(wh: Warehouse, batch_id: int) -> Pending:
    src = dims.seller_source(staged(wh, "sellers"))
    validate_source(src, "seller_id", {}, "dim_seller")
    nxt = upsert_type1(_dimension(wh, "dim_seller"), src, "seller_key", "seller_id",
                       ["zip_code_prefix", "city", "state"], batch_id)
    return Pending("dim_seller", wh.write_snapshot("dim_seller", nxt, batch_id))


# A change feed of up to so many rows is sent to the orders and people it names, instead of shuffling these.
FEW_CHANGES = 500_000


def load_dim_customer(wh: Warehouse, batch_id: int, batch_start: dt.datetime, feed: DataFrame,
                      only_changes: bool = False) -> Pending:
    """Apply customer rows to the Type 2 dimension; with ``only_changes`` they are a feed that names few people."""
    feed, orders = with_packed_ids(feed), with_packed_ids(staged(wh, "orders"))
    few = only_changes and feed.count() <= FEW_CHANGES
    if few:
        orders = orders.join(F.broadcast(feed.select("customer_id")), "customer_id", "left_semi")
    reduced = dims.earliest_address(feed, orders)
    if few:
        reduced = wh.materialize(reduced, batch_id, "changed_people")
    nxt = apply_type2(with_packed_ids(_dimension(wh, "dim_customer")), reduced, "customer_key", "customer_unique_id",
                      ["zip_code_prefix", "city", "state"], batch_id, batch_start, few)
    return Pending("dim_customer", wh.write_snapshot("dim_customer", nxt, batch_id))


FACT_PARTITION = "order_month"
FACT_STORED = T.StructType(S.FACT_SALES.fields + [T.StructField(FACT_PARTITION, T.IntegerType())])


def fact_month(col: str = "order_date_key"):
    return (F.col(col) / 100).cast("int")


def current_fact(wh: Warehouse) -> DataFrame:
    return wh.table("fact_sales", FACT_STORED).select(*S.FACT_COLUMNS)


def publish_fact(wh: Warehouse, fact: DataFrame, batch_id: int, months: list[int] | None = None) -> None:
    """Publish a complete fact, or with ``months`` just these; all others keep their folders."""
    out = fact.select(*S.FACT_COLUMNS, fact_month().alias(FACT_PARTITION))
    kept = {} if months is None else {
        m: p for m, p in wh.current_parts("fact_sales").items() if int(m) not in months}
    written = wh.write_partitions("fact_sales", out, batch_id, FACT_PARTITION)
    wh.register_parts("fact_sales", {**kept, **written}, batch_id)


def load_fact(wh: Warehouse, run: _Run, step_no: int) -> dict[str, int]:
    """Type, check, collapse and merge the staged lines; log rejects; publish the fact.

    Only the order months that receive an inserted or updated line are rewritten; the
    next snapshot reuses the folders of every other month.
    """
    batch_id = run.batch_id
    orders, customers, payments, order_items = [
        with_packed_ids(staged(wh, e)) for e in ("orders", "customers", "payments", "order_items")]
    dim_customer, dim_product, dim_seller = [
        with_packed_ids(wh.table(t)) for t in ("dim_customer", "dim_product", "dim_seller")]
    stored = with_packed_ids(wh.table("fact_sales", FACT_STORED))
    context = facts.order_parts(orders, customers, dim_customer, payments, wh.table("dim_payment_type"))
    calendar = wh.table("dim_date").select("date_key")
    lines = with_readable_ids(facts.with_grain_lines(facts.prepare_lines(
        order_items, context, dim_product, dim_seller, stored, calendar)))
    read_obs = Observation(f"lines_{batch_id}")
    t0 = time.time()
    classified = wh.materialize(lines.observe(read_obs, F.count(F.lit(1)).alias("n"),
                                               F.count("reason").alias("rejected")), batch_id,
                                "classified_lines", publish_as="work_classified_lines")
    rejected = observed(read_obs, "rejected")
    log.info("fact: classified lines written in %.2fs", time.time() - t0)
    t0 = time.time()
    rejects = classified.filter(F.col("reason").isNotNull())
    kept = facts.collapse_grain(classified.filter(F.col("reason").isNull()), carry=facts.STORED_COLUMNS)
    changes, counts = facts.plan_changes(kept)
    # Both the counts and the new snapshot are computed from the classified lines, so changes are not stored.
    changed = changes.agg(*counts).first()
    touched = sorted(changed["touched"])
    old_parts = wh.current_parts("fact_sales")
    whole = wh.has("fact_sales") and not old_parts and stored.limit(1).count() > 0
    old_rows = stored if whole else stored.filter(F.col(FACT_PARTITION).isin(touched))
    merged = facts.apply_changes(old_rows, with_packed_ids(changes), batch_id)
    out = merged.select(*S.FACT_COLUMNS, fact_month().alias(FACT_PARTITION))
    # The reject log and the rewritten months both read materialized inputs only, so they
    # are written as two concurrent jobs; the fact becomes current after both.
    with ThreadPoolExecutor(max_workers=2) as pool:
        errors_written = (pool.submit(audit.log_errors, wh, batch_id, step_no, facts.error_rows(rejects))
                          if rejected else None)
        months_written = (pool.submit(wh.write_partitions, "fact_sales", out, batch_id, FACT_PARTITION)
                          if touched or whole else None)
        if errors_written is not None:
            errors_written.result()
        new_parts = months_written.result() if months_written is not None else {}
    parts = {} if whole else {m: p for m, p in old_parts.items() if int(m) not in set(touched)}
    parts.update(new_parts)
    wh.register_parts("fact_sales", parts, batch_id)
    log.info("fact: rejects and %d rewritten months written in %.2fs", len(new_parts), time.time() - t0)
    return {"lines_read": observed(read_obs, "n"), "lines_rejected": rejected,
            **{f"lines_{what}": changed[what] for what in ("inserted", "updated", "collapsed")}}


def _fail(wh: Warehouse, run: _Run, result: LoadResult, name: str, step_no: int, exc: Exception) -> LoadResult:
    audit.log_step_failure(wh, run.batch_id, step_no, name, f"{name} failed: {exc}")
    closed = audit.close_batch(wh, run.batch_id, audit.FAILED)
    result.status, result.failed_step, result.error_count = audit.FAILED, name, closed["error_count"]
    return result


def _run_steps(wh: Warehouse, run: _Run, result: LoadResult, steps, close: bool = True) -> LoadResult:
    """Run the steps in order; a list of steps is computed concurrently.

    Steps of a concurrent group write candidate snapshots at the same time, then commit
    them in the listed order; at the first failure the later ones are not committed, so
    the outcome is the same as running them one after another.
    """
    for group in steps:
        group = group if isinstance(group, list) else [group]
        numbered = [(name, fn, run.next_step()) for name, fn in group]
        started = time.time()
        if len(numbered) == 1:
            outcomes = []
            try:
                outcomes.append((numbered[0], numbered[0][1](numbered[0][2]), None))
            except Exception as exc:
                outcomes.append((numbered[0], None, exc))
        else:
            with ThreadPoolExecutor(max_workers=len(numbered)) as pool:
                futures = [(item, pool.submit(item[1], item[2])) for item in numbered]
                outcomes = []
                for item, fut in futures:
                    try:
                        outcomes.append((item, fut.result(), None))
                    except Exception as exc:
                        outcomes.append((item, None, exc))
        for (name, _, step_no), out, exc in outcomes:
            if exc is not None:
                return _fail(wh, run, result, name, step_no, exc)
            if isinstance(out, Pending):
                out.commit(wh, run.batch_id)
            elif isinstance(out, dict):
                for k, v in out.items():
                    if hasattr(result, k):
                        setattr(result, k, v)
        log.info("batch %s steps %s took %.2fs", run.batch_id, [n for n, _, _ in numbered], time.time() - started)
    if not close:
        return result
    return close_run(wh, run, result)


def close_run(wh: Warehouse, run: _Run, result: LoadResult) -> LoadResult:
    """Close a batch whose steps all succeeded: with errors if any line was rejected."""
    status = audit.SUCCESS_WITH_ERRORS if result.lines_rejected else audit.SUCCESS
    closed = audit.close_batch(wh, run.batch_id, status)
    if closed["error_count"] and status == audit.SUCCESS:
        closed = audit.close_batch(wh, run.batch_id, audit.SUCCESS_WITH_ERRORS)
    result.status, result.error_count = closed["status"], closed["error_count"]
    return result


def unknown_keys(spark: SparkSession, wh: Warehouse, source: ExtractSource, feed_name: str) -> DataFrame:
    """Keys of a feed that neither the warehouse nor, for a full load, the extract's own files hold.

    One row per key (key_type, key_value, lines): products and sellers of the order lines, or
    the people of the customer change feed.  Keys are compared exactly; NULLs are not checked.
    """
    if feed_name == audit.FULL:
        lines, products, sellers = [read_extract(spark, source, e)[0] for e in ("order_items", "products", "sellers")]
        return quality.preload_reference_check(lines, products, sellers, quality.natural_keys(wh))
    people = read_extract(spark, source, "customer_delta")[0].groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("lines")).filter(F.col("customer_unique_id").isNotNull())
    return people.join(_dimension(wh, "dim_customer"), "customer_unique_id", "left_anti").select(
        F.lit("CUSTOMER").alias("key_type"), F.col("customer_unique_id").alias("key_value"), "lines")


def _checked(spark: SparkSession, wh: Warehouse, source: ExtractSource, feed_name: str,
             tolerated: int | None) -> LoadResult:
    """The outcome of the check before a load; its status is None unless the load may run."""
    result = LoadResult(batch_id=None, feed_name=feed_name, status=audit.RUNNING)
    if tolerated is not None:
        result.unknown_keys = unknown_keys(spark, wh, source, feed_name).count()
        if result.unknown_keys > tolerated:
            log.warning("%s load refused: %d unknown keys, %d tolerated", feed_name, result.unknown_keys, tolerated)
            result.status = None
    return result


def full_load(spark: SparkSession, wh: Warehouse, sources: dict[str, ExtractSource] | ExtractSource,
              source_name: str = "RAW", batch_start: dt.datetime | None = None,
              options: LoadOptions | None = None, tolerated_unknown_keys: int | None = None) -> LoadResult:
    """Stage the seven extracts, maintain every dimension, load the fact, close the batch.

    With ``tolerated_unknown_keys`` the load runs only if :func:`unknown_keys` finds no more
    than that; otherwise nothing is written, and the result has neither batch nor status.
    """
    source = _resolve(sources, source_name)
    result = _checked(spark, wh, source, audit.FULL, tolerated_unknown_keys)
    if result.status is None:
        return result
    options = options or LoadOptions()
    audit.fail_abandoned_batches(wh)
    batch_start = batch_start or now()
    batch_id = audit.open_batch(wh, audit.FULL, source_name, batch_start)
    run = _Run(wh, batch_id)
    result.batch_id = batch_id
    steps = [
        ("stage", lambda n: stage(spark, wh, source, S.FULL_EXTRACTS, batch_id) and None),
        [("load_dim_date", lambda n: load_dim_date(wh, batch_id, options)),
         ("load_dim_payment_type", lambda n: load_dim_payment_type(wh, batch_id)),
         ("load_dim_product", lambda n: load_dim_product(wh, batch_id)),
         ("load_dim_seller", lambda n: load_dim_seller(wh, batch_id)),
         ("load_dim_customer", lambda n: load_dim_customer(wh, batch_id, batch_start, staged(wh, "customers")))],
        (facts.FACT_STEP, lambda n: load_fact(wh, run, n)),
    ]
    return _run_steps(wh, run, result, steps)


def delta_load(spark: SparkSession, wh: Warehouse, sources: dict[str, ExtractSource] | ExtractSource,
               source_name: str = "RAW", batch_start: dt.datetime | None = None,
               tolerated_unknown_keys: int | None = None) -> LoadResult:
    """Stage the customer change feed on its own and apply Type 2 history; the fact is untouched.

    The feed is reduced to one row per person with the orders staged by the last full load.
    ``tolerated_unknown_keys`` works as in :func:`full_load`.
    """
    source = _resolve(sources, source_name)
    result = _checked(spark, wh, source, audit.CUSTOMER_DELTA, tolerated_unknown_keys)
    if result.status is None:
        return result
    audit.fail_abandoned_batches(wh)
    batch_start = batch_start or now()
    batch_id = audit.open_batch(wh, audit.CUSTOMER_DELTA, source_name, batch_start)
    run = _Run(wh, batch_id)
    result.batch_id = batch_id
    steps = [
        ("stage_customer_delta", lambda n: stage(spark, wh, source, ["customer_delta"], batch_id) and None),
        ("load_dim_customer", lambda n: load_dim_customer(wh, batch_id, batch_start, staged(wh, "customer_delta"),
                                                          only_changes=True)),
    ]
    return _run_steps(wh, run, result, steps)
