"""Stream loads: the nightly rules applied to rows as they arrive.

Each stream uses ``foreachBatch``.  A micro-batch first appends its rows to a stream table
registered in the warehouse manifest under a folder named after its epoch, so a replayed
epoch after a restart overwrites the same folder and is registered once.

The target is published from everything received so far, after the first, second, fourth,
eighth, ... and the last micro-batch.  Each of these works on twice the rows of the one
before, so the whole stream costs a few times one load, however many micro-batches it has.
A micro-batch has a fixed cost of its own; for a feed of many small files ``micro_batch_bytes``
lets each take as many as are waiting, up to that size.
Neither their boundaries nor a replayed epoch change the result.  Rejects are logged once,
after the last micro-batch.  A stream that stopped resumes under its own batch, from its last
committed position and with the state it started from, unless another batch ran since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.parsing import blank_to_null
from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.operators.scd import apply_type2
from starmart.plans import audit, pipeline
from starmart.plans.order_updates import ORDER_UPDATES, apply_order_update_rows, publish_order_updates, refusals
from starmart.plans.warehouse import Warehouse
from starmart.schemas import text_schema

STREAM_STEP_NO = 30


def _start_of(batch_id: int) -> str:
    """The name under which the state before a stream is pinned."""
    return f"before_stream_b{batch_id}"


def _open_or_resume(wh: Warehouse, feed_name: str, source: str, started_at: dt.datetime | None) -> tuple[int, bool]:
    """The batch to run under, and whether it is the warehouse's newest batch, a stream that stopped."""
    last = (wh.ledger_rows() or [None])[-1]
    if (last and (last["feed_name"], last["source_dir"]) == (feed_name, source)
            and last["status"] in (audit.RUNNING, audit.FAILED) and wh.has(_start_of(last["batch_id"]))):
        wh.append_ledger({**{k: v for k, v in last.items() if k != "event_seq"},
                          "status": audit.RUNNING, "finished_at": None})
        return last["batch_id"], True
    audit.fail_abandoned_batches(wh)
    return audit.open_batch(wh, feed_name, source, started_at), False


def _log_once(wh: Warehouse, batch_id: int, step_no: int, rows: DataFrame) -> None:
    """Log the rejects of a whole stream, unless a run that stopped later has done so."""
    logged = wh.errors().filter((F.col("batch_id") == batch_id) & F.col("error_code").isNotNull())
    if logged.isEmpty() and not rows.isEmpty():
        audit.log_errors(wh, batch_id, step_no, rows)


def _close(wh: Warehouse, batch_id: int, step_name: str, run) -> None:
    """Run a stream and close its batch: FAILED if it raises, with errors if it logged any."""
    try:
        run()
    except Exception as exc:
        audit.log_step_failure(wh, batch_id, STREAM_STEP_NO, step_name, f"{step_name} failed: {exc}")
        audit.close_batch(wh, batch_id, audit.FAILED)
        raise
    errors = audit.error_count(wh, batch_id)
    audit.close_batch(wh, batch_id, audit.SUCCESS_WITH_ERRORS if errors else audit.SUCCESS)


def file_stream(spark: SparkSession, folder: str, file_base: str, extract: str,
                micro_batch_bytes: int | None = None) -> DataFrame:
    """Parquet extract files arriving in ``folder`` whose names start with ``file_base``.

    A micro-batch takes one file, or with ``micro_batch_bytes`` all that wait, up to this size.
    """
    limit = ("maxFilesPerTrigger", 1) if micro_batch_bytes is None else ("maxBytesPerTrigger", micro_batch_bytes)
    return (spark.readStream.schema(text_schema(extract)).option(*limit)
            .parquet(f"{folder.rstrip('/')}/{file_base}*.parquet"))


def _append_part(wh: Warehouse, table: str, df: DataFrame, epoch: int, batch_id: int) -> DataFrame:
    path = f"{wh.root}/stream/{table}/b{batch_id:08d}-e{epoch:08d}"
    df.write.mode("overwrite").parquet(path, compression="zstd")
    if path not in wh.parts(table):
        wh.register(table, path, batch_id)
    return wh.spark.read.parquet(path)


def _epoch(part: str) -> int:
    """The micro-batch whose rows a part of a stream table holds, or ends with."""
    return int(part.rsplit("-e", 1)[1])


def _run_stream(stream: DataFrame, wh: Warehouse, name: str, batch_id: int, received: str, publish) -> None:
    """Keep the rows of every micro-batch in ``received``; call ``publish(epoch)`` at doubling distances and at the end."""
    def due(epoch: int) -> bool:
        return epoch & (epoch + 1) == 0

    def handle(batch_df: DataFrame, epoch: int) -> None:
        _append_part(wh, received, batch_df.select(*[blank_to_null(F.col(c)).alias(c) for c in batch_df.columns]),
                     epoch, batch_id)
        if due(epoch):
            publish(epoch)

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{wh.root}/stream/_checkpoints/{name}-b{batch_id:08d}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    last = max(map(_epoch, wh.parts(received)), default=0)
    if not due(last):
        publish(last)


def stream_order_lines(spark: SparkSession, wh: Warehouse, source, lines_folder: str, lines_file: str,
                       source_name: str = "RAW", batch_start: dt.datetime | None = None,
                       micro_batch_bytes: int | None = None) -> pipeline.LoadResult:
    """A full load whose order lines arrive as a stream instead of a file.

    Staging and dimensions run as in the nightly load; arriving lines are typed and checked
    against the fact as it stood before the load, so every line is judged once.  The months
    that valid lines fall in are written from that fact and the kept line of each grain key.
    """
    src = pipeline._resolve(source, source_name)
    batch_start = batch_start or dt.datetime.now().replace(microsecond=0)
    batch_id, resumed = _open_or_resume(wh, audit.FULL, source_name, batch_start)
    run = pipeline._Run(wh, batch_id)
    result = pipeline.LoadResult(batch_id=batch_id, feed_name=audit.FULL, status=audit.RUNNING)
    extracts = [e for e in S.FULL_EXTRACTS if e != "order_items"]
    steps = [
        ("stage", lambda n: pipeline.stage(spark, wh, src, extracts, batch_id) and None),
        [("load_dim_date", lambda n: pipeline.load_dim_date(wh, batch_id, pipeline.LoadOptions())),
         ("load_dim_payment_type", lambda n: pipeline.load_dim_payment_type(wh, batch_id)),
         ("load_dim_product", lambda n: pipeline.load_dim_product(wh, batch_id)),
         ("load_dim_seller", lambda n: pipeline.load_dim_seller(wh, batch_id)),
         ("load_dim_customer", lambda n: pipeline.load_dim_customer(
             wh, batch_id, batch_start, pipeline.staged(wh, "customers")))],
    ]
    if not resumed:
        result = pipeline._run_steps(wh, run, result, steps, close=False)
        if result.status == audit.FAILED:
            return result
        wh.pin("fact_sales", _start_of(batch_id), batch_id)
    base = wh.table(_start_of(batch_id), pipeline.FACT_STORED)
    context = wh.materialize(facts.order_context(pipeline.staged(wh, "orders"), pipeline.staged(wh, "customers"),
                                  wh.table("dim_customer"), pipeline.staged(wh, "payments"),
                                  wh.table("dim_payment_type")), batch_id, "order_context")
    dim_product, dim_seller = wh.table("dim_product"), wh.table("dim_seller")
    calendar = wh.table("dim_date").select("date_key")
    received, parts_table = f"stream_lines_b{batch_id}", f"stream_classified_lines_b{batch_id}"
    # A line already in the fact stays in its stored month, any other goes to that of its order.
    month = F.coalesce(F.col("_ex_month"), pipeline.fact_month())

    def publish(epoch: int) -> None:
        judged = max((e for e in map(_epoch, wh.parts(parts_table)) if e < epoch), default=-1)
        lines = spark.read.parquet(*[p for p in wh.parts(received) if judged < _epoch(p) <= epoch])
        _append_part(wh, parts_table, facts.prepare_lines(lines, context, dim_product, dim_seller, base, calendar),
                     epoch, batch_id)
        valid = spark.read.parquet(*wh.parts(parts_table)).filter(F.col("reason").isNull())
        touched = sorted(r[0] for r in valid.select(month).distinct().collect())
        if touched:
            stored = base.filter(F.col(pipeline.FACT_PARTITION).isin(touched))
            pipeline.publish_fact(wh, facts.merge_fact(stored, facts.collapse_grain(valid), batch_id), batch_id, touched)

    try:
        _run_stream(file_stream(spark, lines_folder, lines_file, "order_items", micro_batch_bytes), wh, "order_lines",
                    batch_id, received, publish)
        if wh.parts(parts_table):
            classified = wh.spark.read.parquet(*wh.parts(parts_table))
            result.lines_read = classified.count()
            rejects = classified.filter(F.col("reason").isNotNull())
            result.lines_rejected = rejects.count()
            _log_once(wh, batch_id, STREAM_STEP_NO, facts.error_rows(rejects))
            fact_now = pipeline.current_fact(wh)
            result.lines_inserted = fact_now.filter(F.col("load_batch_id") == batch_id).count()
    except Exception as exc:
        return pipeline._fail(wh, run, result, "stream_order_lines", STREAM_STEP_NO, exc)
    return pipeline.close_run(wh, run, result)


def stream_order_updates(spark: SparkSession, wh: Warehouse, updates_folder: str, updates_file: str,
                         batch_start: dt.datetime | None = None, micro_batch_bytes: int | None = None) -> int:
    """Apply later order extracts, arriving as a stream, to the loaded fact.

    For every order the row of the latest extract wins (ties: smallest by all columns),
    whatever the order of arrival.  Winning rows that are refused are logged.  Returns the batch id.
    """
    batch_id, resumed = _open_or_resume(wh, ORDER_UPDATES, updates_folder, batch_start)
    if not resumed:
        wh.pin("fact_sales", _start_of(batch_id), batch_id)
    base = wh.table(_start_of(batch_id), pipeline.FACT_STORED)
    calendar = wh.table("dim_date").select("date_key")
    received, updated_table = f"stream_order_updates_b{batch_id}", f"stream_updated_lines_b{batch_id}"

    def publish(epoch: int) -> None:
        winners = facts.latest_order_rows(spark.read.parquet(*wh.parts(received)))
        updated = wh.materialize(apply_order_update_rows(base, winners, calendar, batch_id), batch_id, "updated_lines",
                                 publish_as=updated_table)
        if not updated.isEmpty():
            publish_order_updates(wh, base, updated, batch_id)

    def run() -> None:
        _run_stream(file_stream(spark, updates_folder, updates_file, "order_updates", micro_batch_bytes), wh, "order_updates",
                    batch_id, received, publish)
        if wh.has(updated_table):
            _log_once(wh, batch_id, STREAM_STEP_NO, refusals(wh.table(updated_table), "stream_order_updates"))

    _close(wh, batch_id, "stream_order_updates", run)
    return batch_id


def stream_address_changes(spark: SparkSession, wh: Warehouse, feed_folder: str, feed_file: str,
                           batch_start: dt.datetime | None = None, micro_batch_bytes: int | None = None) -> int:
    """Apply the customer change feed, arriving as a stream, to the Type 2 customer dimension.

    The dimension then equals a delta load of every feed row received, applied to the
    dimension as it stood when the stream started.
    """
    batch_start = batch_start or dt.datetime.now().replace(microsecond=0)
    batch_id, resumed = _open_or_resume(wh, audit.CUSTOMER_DELTA, feed_folder, batch_start)
    if not resumed:
        wh.pin("dim_customer", _start_of(batch_id), batch_id)
    base = wh.table(_start_of(batch_id), S.TABLE_SCHEMAS["dim_customer"])
    orders = pipeline.staged(wh, "orders")
    received = f"stream_customer_delta_b{batch_id}"

    def publish(epoch: int) -> None:
        reduced = dims.earliest_address(spark.read.parquet(*wh.parts(received)), orders)
        nxt = apply_type2(base, reduced, "customer_key", "customer_unique_id", ["zip_code_prefix", "city", "state"],
                          batch_id, batch_start)
        wh.publish("dim_customer", nxt, batch_id)

    _close(wh, batch_id, "stream_address_changes", lambda: _run_stream(
        file_stream(spark, feed_folder, feed_file, "customer_delta", micro_batch_bytes), wh, "customer_delta", batch_id,
        received, publish))
    return batch_id
