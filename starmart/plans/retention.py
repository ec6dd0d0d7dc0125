"""Which stored folders of a warehouse no recent state needs any more."""

from __future__ import annotations

import re

from starmart.plans import audit
from starmart.plans.warehouse import Warehouse

OF_ONE_BATCH = re.compile(r"_b\d+$")


def unused_folders(wh: Warehouse, keep_batches: int) -> list[str]:
    """Folders that only states older than the last ``keep_batches`` completed batches read.

    Nothing is removed: the list is for whoever manages the storage.  It holds replaced
    snapshots, staged copies and work results.  A folder that a kept state still names is
    never listed, even if an old batch wrote it.  With fewer completed batches than asked
    for, the list is empty.
    """
    if keep_batches < 1:
        raise ValueError("at least one batch must be kept")
    completed = [row["batch_id"] for row in wh.ledger_rows()
                 if row["status"] in (audit.SUCCESS, audit.SUCCESS_WITH_ERRORS)]
    if len(completed) < keep_batches:
        return []
    oldest = completed[-keep_batches]
    entries = wh.manifest()
    kept = [m for m in entries if m["batch_id"] >= oldest]
    # Tables named after one batch serve only its restart; all others carry over to later states.
    lasting = {m["table_name"] for m in entries if not OF_ONE_BATCH.search(m["table_name"])}
    kept += [m for m in (wh.current_entry(name, oldest) for name in lasting) if m]
    needed = {folder for m in kept for folder in _folders(m)}
    written = {folder for m in entries for folder in _folders(m)}
    for batch in wh.subfolders(f"{wh.root}/work"):
        if int(batch.removeprefix("b")) < oldest:
            written |= {f"{wh.root}/work/{batch}/{name}" for name in wh.subfolders(f"{wh.root}/work/{batch}")}
    return sorted(written - needed)


def _folders(entry: dict) -> list[str]:
    if entry["path"] is None:
        return []
    return [entry["path"]] if entry["parts"] is None else entry["parts"]
