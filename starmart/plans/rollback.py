"""Return a whole warehouse to the state that an earlier batch left."""

from __future__ import annotations

from starmart.plans import audit
from starmart.plans.retention import OF_ONE_BATCH
from starmart.plans.warehouse import Warehouse


class RollbackError(ValueError):
    """The wanted state cannot be brought back; the warehouse is unchanged."""


def roll_back(wh: Warehouse, batch_id: int) -> list[str]:
    """Make the state after ``batch_id`` current again and return the names of the tables that changed.

    Dimensions, fact and staged extracts go back together, with one commit that copies no data;
    tables that did not exist yet are dropped.  The ledger and the error log keep every batch,
    so ids of later loads stay larger than all earlier ones, and the manifest records which
    state came back.  The states of the batches undone stay readable, so a rollback can itself
    be undone.

    A batch that is unknown, still running or failed is refused, as is one whose files are gone.
    """
    outcomes = {row["batch_id"]: row["status"] for row in wh.ledger_rows()}
    if outcomes.get(batch_id) not in (audit.SUCCESS, audit.SUCCESS_WITH_ERRORS):
        raise RollbackError(f"batch {batch_id} left no complete state: {outcomes.get(batch_id, 'unknown')}")
    names = sorted({m["table_name"] for m in wh.manifest() if not OF_ONE_BATCH.search(m["table_name"])})
    wanted = {}
    for name in names:
        then, now = wh.current_entry(name, batch_id), wh.current_entry(name)
        if (then and (then["path"], then["parts"])) != (now and (now["path"], now["parts"])):
            wanted[name] = (then["path"], then["parts"]) if then else (None, None)
    gone = [folder for path, parts in wanted.values() if path
            for folder in (parts if parts is not None else [path]) if not wh.exists(folder)]
    if gone:
        raise RollbackError(f"the state after batch {batch_id} is gone: {gone[0]} and {len(gone) - 1} more")
    if wanted:
        wh.register_together(wanted, max(outcomes), restored_batch=batch_id)
    return sorted(wanted)
