"""Warehouse storage: versioned Parquet snapshots published through a manifest.

Plain Parquet has no MERGE and a table cannot be overwritten while it is read, so each
step computes the next snapshot of a table, writes it to a new folder, and only then
appends one row to the manifest.  Readers take the newest published snapshot, so a step
that fails leaves the previous snapshot current, and a reader never sees half a write.
One writer at a time is the caller's responsibility.

Layout under the warehouse root::

    _manifest/<seq>.json       one commit file per step: a line per published version (table, path, batch)
    tables/<table>/<version>/  one Parquet snapshot per published version
    etl_batch/<seq>.json       ledger events, one file each (latest event per batch wins)
    etl_error_log/             append-only error rows, partitioned by batch_id
    work/<batch>/<name>/       intermediate results of one batch
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions.frames import empty_frame, rows_frame
from starmart.functions.ids import with_packed_ids, with_readable_ids

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("parts", T.ArrayType(T.StringType())),
    # The batch whose state a rollback brought back; NULL for versions that a load wrote.
    T.StructField("restored_batch", T.LongType()),
])
VERSION_COLUMN = "v"

# ``line_counts`` says what became of the rows of a batch, where its load reports it.
LEDGER_EVENT = T.StructType(S.ETL_BATCH.fields + [
    T.StructField("line_counts", T.MapType(T.StringType(), T.LongType())), T.StructField("event_seq", T.LongType())])


def now() -> dt.datetime:
    """Current time in whole seconds, as stored in the ledger and error log."""
    return dt.datetime.now().replace(microsecond=0)


def _encode(row: dict) -> str:
    return json.dumps({k: (v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v) for k, v in row.items()})


def _decode(text: str, schema: T.StructType) -> dict:
    raw = json.loads(text)
    out = {}
    for f in schema.fields:
        v = raw.get(f.name)
        if v is not None and isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            v = dt.datetime.fromisoformat(v)
        out[f.name] = v
    return out


class Warehouse:
    """Handle on one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest: list[dict] | None = None
        self._lock = threading.Lock()

    # ------------------------------------------------------------ file system
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, path: str) -> bool:
        """Whether a file or folder exists, through the cluster's file system client."""
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def subfolders(self, path: str) -> list[str]:
        """Names of the folders directly below ``path``; none if it does not exist."""
        fs, hpath = self._fs(path)
        if not fs.exists(hpath):
            return []
        return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]

    def _write_entry(self, folder: str, name: str, text: str) -> None:
        """Create one small commit file; creation fails rather than overwrite."""
        fs, hpath = self._fs(f"{folder}/{name}")
        out = fs.create(hpath, False)
        out.write(bytearray((text + "\n").encode("utf-8")))
        out.close()

    def _read_entries(self, folder: str) -> list[str]:
        fs, hpath = self._fs(folder)
        if not fs.exists(hpath):
            return []
        jvm = self.spark.sparkContext._jvm
        texts = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if not name.endswith(".json"):
                continue
            stream = fs.open(status.getPath())
            try:
                texts.append(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
        return [t for t in texts if t.strip()]

    # ---------------------------------------------------------------- manifest
    def manifest(self) -> list[dict]:
        """All published versions, one line of a small commit file each."""
        if self._manifest is None:
            self._manifest = [_decode(line, MANIFEST_SCHEMA) for text in self._read_entries(f"{self.root}/_manifest")
                              for line in text.splitlines()]
        return self._manifest

    def current_entry(self, name: str, as_of_batch: int | None = None) -> dict | None:
        """The newest manifest entry of a table, or the newest as of a batch; a dropped table has none."""
        last = float("inf") if as_of_batch is None else max(
            [m["seq"] for m in self.manifest() if m["batch_id"] <= as_of_batch and m["restored_batch"] is None], default=0)
        newest = max([m for m in self.manifest() if m["table_name"] == name and m["seq"] <= last],
                     key=lambda m: m["seq"], default=None)
        return newest if newest and newest["path"] else None

    def has(self, name: str) -> bool:
        return self.current_entry(name) is not None

    def parts(self, name: str) -> list[str]:
        """Paths of every registered part of an append-only table, in commit order."""
        return [m["path"] for m in sorted(self.manifest(), key=lambda m: m["seq"]) if m["table_name"] == name]

    def table(self, name: str, schema: T.StructType | None = None,
              as_of_batch: int | None = None) -> DataFrame:
        """The newest published snapshot of a table.

        Without one the result is empty, with ``schema`` or else the table's own columns.
        """
        schema = schema or S.TABLE_SCHEMAS.get(name)
        entry = self.current_entry(name, as_of_batch)
        if entry is None or entry.get("parts") == []:
            if schema is None:
                raise KeyError(f"table {name} has no published snapshot")
            return empty_frame(self.spark, schema)
        if entry.get("parts"):
            return self.folders(entry["parts"])
        return self.spark.read.parquet(entry["path"])

    def folders(self, parts: list[str]) -> DataFrame:
        """Partition folders of one table, possibly of several versions."""
        # The version level is a discovered column that is dropped; the partition column stays prunable.
        table = parts[0].rstrip("/").rsplit("/", 2)[0]
        return self.spark.read.option("basePath", table).parquet(*parts).drop(VERSION_COLUMN)

    def current_parts(self, name: str, as_of_batch: int | None = None) -> dict[str, str]:
        """Partition value → folder of the current snapshot of a partitioned table, or that as of a batch."""
        entry = self.current_entry(name, as_of_batch)
        if entry is None or not entry.get("parts"):
            return {}
        return {p.rstrip("/").rsplit("=", 1)[1]: p for p in entry["parts"]}

    def write_partitions(self, name: str, df: DataFrame, batch_id: int, column: str) -> dict[str, str]:
        """Write ``df`` partitioned by ``column`` as a new version; returns value → folder."""
        path = f"{self.root}/tables/{name}/{VERSION_COLUMN}=b{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        rows = with_readable_ids(with_packed_ids(df).hint("rebalance", column))
        rows.write.mode("errorifexists").partitionBy(column).parquet(path, compression="zstd")
        return {name.split("=", 1)[1]: f"{path}/{name}"
                for name in self.subfolders(path) if name.startswith(f"{column}=")}

    def register_parts(self, name: str, parts: dict[str, str], batch_id: int) -> None:
        """Make a set of partition folders (possibly of several versions) the current snapshot."""
        self.register(name, f"{self.root}/tables/{name}", batch_id, parts=[parts[k] for k in sorted(parts)])

    def write_snapshot(self, name: str, df: DataFrame, batch_id: int,
                       partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a candidate snapshot of ``name``; it is not current until registered."""
        path = f"{self.root}/tables/{name}/b{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        if partition_by:
            # Adaptive rebalancing groups rows by partition value into advisory-sized
            # files: a large month is split, small months do not scatter into tiny files.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path, compression="zstd")
        return path

    def publish(self, name: str, df: DataFrame, batch_id: int,
                partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next snapshot of ``name`` and make it current."""
        path = self.write_snapshot(name, df, batch_id, partition_by)
        self.register(name, path, batch_id)
        return path

    def register(self, name: str, path: str, batch_id: int, parts: list[str] | None = None) -> None:
        """Make a written snapshot current by adding its commit file to the manifest."""
        self.register_together({name: (path, parts)}, batch_id)

    def register_together(self, snapshots: dict[str, tuple[str | None, list[str] | None]], batch_id: int,
                          restored_batch: int | None = None) -> None:
        """Make the snapshots (path, parts) of several tables current with one commit file.

        Readers see all of them or none.  A table with no path is dropped.
        """
        with self._lock:
            seq = 1 + max([m["seq"] for m in self.manifest()], default=0)
            rows = [{"table_name": name, "path": path, "batch_id": int(batch_id), "seq": seq, "published_at": now(),
                     "parts": parts, "restored_batch": restored_batch} for name, (path, parts) in snapshots.items()]
            self._write_entry(f"{self.root}/_manifest", f"{seq:012d}.json", "\n".join(map(_encode, rows)))
            self.manifest().extend(rows)

    def pin(self, name: str, pinned_as: str, batch_id: int) -> None:
        """Keep the current snapshot of a table readable under a second name, without copying it."""
        entry = self.current_entry(name)
        self.register(pinned_as, entry["path"] if entry else f"{self.root}/tables/{name}", batch_id,
                      parts=entry.get("parts") if entry else [])

    def work_path(self, batch_id: int, name: str) -> str:
        return f"{self.root}/work/b{batch_id:08d}/{name}-{uuid.uuid4().hex[:8]}"

    def materialize(self, df: DataFrame, batch_id: int, name: str,
                    publish_as: str | None = None) -> DataFrame:
        """Write an intermediate result once and read it back, cutting its lineage.

        With ``publish_as`` the result is also registered, so later checks can read it.
        """
        path = self.work_path(batch_id, name)
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        if publish_as:
            self.register(publish_as, path, batch_id)
        return self.spark.read.parquet(path)

    # ----------------------------------------------------------------- ledger
    def ledger_events(self) -> list[dict]:
        return [_decode(t, LEDGER_EVENT) for t in self._read_entries(f"{self.root}/etl_batch")]

    def ledger_rows(self) -> list[dict]:
        """Current state of every batch: its latest event (a small table)."""
        latest: dict[int, dict] = {}
        for ev in self.ledger_events():
            cur = latest.get(ev["batch_id"])
            if cur is None or ev["event_seq"] > cur["event_seq"]:
                latest[ev["batch_id"]] = ev
        return [latest[k] for k in sorted(latest)]

    def ledger(self) -> DataFrame:
        """The ledger as a DataFrame, one row per batch."""
        rows = [{k: r[k] for k in S.ETL_BATCH.fieldNames()} for r in self.ledger_rows()]
        return rows_frame(self.spark, rows, S.ETL_BATCH)

    def append_ledger(self, row: dict) -> None:
        """Append one ledger event (a small JSON file, readable as a table with spark.read.json)."""
        events = self.ledger_events()
        seq = 1 + max([e["event_seq"] for e in events], default=0)
        self._write_entry(f"{self.root}/etl_batch", f"{seq:012d}.json", _encode(dict(row, event_seq=seq)))

    # -------------------------------------------------------------- error log
    def errors(self) -> DataFrame:
        path = f"{self.root}/etl_error_log"
        if not self.exists(path):
            return empty_frame(self.spark, S.ERROR_LOG)
        return self.spark.read.schema(S.ERROR_LOG).parquet(path)

    def append_errors(self, df: DataFrame) -> None:
        df.select(*[F.col(f.name).cast(f.dataType) for f in S.ERROR_LOG.fields]).write.mode(
            "append").partitionBy("batch_id").parquet(f"{self.root}/etl_error_log")


class WarehouseState:
    """A warehouse pinned to the state after a given batch (read-only)."""

    def __init__(self, wh: Warehouse, as_of_batch: int | None):
        self.wh = wh
        self.as_of_batch = as_of_batch

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        return self.wh.table(name, schema, as_of_batch=self.as_of_batch)

    def has(self, name: str) -> bool:
        return self.wh.current_entry(name, self.as_of_batch) is not None
