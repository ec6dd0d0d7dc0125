"""Batch ledger and error log operations.

The ledger and the error log are append-only.  A batch is opened as RUNNING, and closed
with a status, an end time and its error count recounted from the log.  Error ids are
``batch_id * 2**41 + step * 2**36 + n``: unique without reading the log, and stable for
a given batch, step and data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions.frames import literal, rows_frame
from starmart.operators.keys import assign_keys
from starmart.plans.warehouse import Warehouse, now

RUNNING, SUCCESS, SUCCESS_WITH_ERRORS, FAILED = "RUNNING", "SUCCESS", "SUCCESS_WITH_ERRORS", "FAILED"
FULL, CUSTOMER_DELTA = "FULL", "CUSTOMER_DELTA"
ABANDON_STEP_NO = 31
ABANDON_STEP = "fail_abandoned_batches"


def observed(obs: Observation, name: str) -> int:
    """A count gathered while a frame was written; a write of no rows may leave no metrics."""
    return int(obs.get.get(name) or 0)


def error_id_base(batch_id: int, step_no: int) -> int:
    return (int(batch_id) << 41) + (int(step_no) << 36)


def open_batch(wh: Warehouse, feed_name: str, source_dir: str | None,
               started_at: dt.datetime | None = None) -> int:
    """Append a RUNNING ledger row under a new id larger than any earlier one."""
    rows = wh.ledger_rows()
    batch_id = 1 + max([r["batch_id"] for r in rows], default=0)
    wh.append_ledger({"batch_id": batch_id, "feed_name": feed_name, "source_dir": source_dir,
                      "started_at": started_at or now(), "finished_at": None, "status": RUNNING,
                      "error_count": 0})
    return batch_id


def error_count(wh: Warehouse, batch_id: int) -> int:
    # The log is partitioned by batch, so this reads one folder.
    return wh.errors().filter(F.col("batch_id") == F.lit(batch_id)).count()


def close_batch(wh: Warehouse, batch_id: int, status: str, finished_at: dt.datetime | None = None,
                line_counts: dict[str, int] | None = None) -> dict:
    row = next(r for r in wh.ledger_rows() if r["batch_id"] == batch_id)
    closed = {k: v for k, v in row.items() if k != "event_seq"}
    finished = finished_at or now()
    if closed["started_at"] is not None and finished < closed["started_at"]:
        finished = closed["started_at"]
    closed.update(finished_at=finished, status=status, error_count=error_count(wh, batch_id), line_counts=line_counts)
    wh.append_ledger(closed)
    return closed


def log_errors(wh: Warehouse, batch_id: int, step_no: int, rows: DataFrame,
               logged_at: dt.datetime | None = None) -> int:
    """Append error rows (step_name, source_key, error_code, error_message) in one write.

    Returns the number of rows, counted while they are written.
    """
    obs = Observation(f"errors_{batch_id}_{step_no}")
    rows = rows.observe(obs, F.count(F.lit(1)).alias("n"))
    numbered = assign_keys(rows, ["source_key", "error_code", "error_message", "step_name"], "error_id",
                           F.lit(error_id_base(batch_id, step_no)))
    wh.append_errors(numbered.select(
        "error_id", F.lit(batch_id).cast("long").alias("batch_id"),
        literal(logged_at or now(), T.TimestampNTZType()).alias("logged_at"),
        "step_name", F.substring("source_key", 1, 200).alias("source_key"), "error_code",
        F.substring("error_message", 1, 4000).alias("error_message")))
    return observed(obs, "n")


def log_step_failure(wh: Warehouse, batch_id: int, step_no: int, step_name: str, message: str,
                     source_key: str | None = None) -> None:
    """One error row for a failed step."""
    row = rows_frame(
        wh.spark,
        [(step_name, source_key, None, message[:4000])],
        "step_name string, source_key string, error_code string, error_message string")
    log_errors(wh, batch_id, step_no, row)


def fail_abandoned_batches(wh: Warehouse) -> list[int]:
    """Mark batches left RUNNING as FAILED, one error row each, with recounted errors.

    Assumes a single writer: any RUNNING batch at the start of a load is abandoned.
    Running it again finds nothing to do.
    """
    abandoned = [r["batch_id"] for r in wh.ledger_rows() if r["status"] == RUNNING]
    for batch_id in abandoned:
        log_step_failure(wh, batch_id, ABANDON_STEP_NO, ABANDON_STEP,
                         f"batch {batch_id} was still RUNNING when the next load started; marked FAILED")
        close_batch(wh, batch_id, FAILED)
    return abandoned


def batch_outcomes(wh: Warehouse) -> DataFrame:
    """The ledger, one row per batch in start order, with ``batch_seq``."""
    ledger = wh.ledger()
    w = Window.orderBy("started_at", "batch_id")
    return ledger.select(F.row_number().over(w).cast("int").alias("batch_seq"), *S.ETL_BATCH.fieldNames())
