"""The customer change file, derived from the staged extracts of the last full load."""

from __future__ import annotations

from starmart.operators.dimensions import customer_delta
from starmart.plans import audit
from starmart.plans.pipeline import staged
from starmart.plans.warehouse import Warehouse
from starmart.sinks.csv_export import export_quoted_csv


class DeltaGuardError(RuntimeError):
    """The latest full load did not succeed from the raw source; nothing was written."""


def latest_full_batch(wh: Warehouse) -> dict | None:
    full = [r for r in wh.ledger_rows() if r["feed_name"] == audit.FULL]
    return full[-1] if full else None


def write_customer_delta_file(wh: Warehouse, path: str, raw_source: str = "RAW") -> str:
    """Write the people whose address moved between their first and last order.

    Runs only when the latest full batch succeeded (with or without rejected lines) from
    ``raw_source``; the guard reads the ledger before any extract.  The file is fully
    quoted with a header, ordered by person, and may span several part files.
    """
    latest = latest_full_batch(wh)
    if latest is None or latest["status"] not in (audit.SUCCESS, audit.SUCCESS_WITH_ERRORS) \
            or latest["source_dir"] != raw_source:
        raise DeltaGuardError("the latest full load did not succeed from the raw source")
    rows = customer_delta(staged(wh, "customers"), staged(wh, "orders"))
    return export_quoted_csv(rows, path, ["customer_unique_id"])
