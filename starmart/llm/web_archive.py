"""WARC archives of captured pages, and one globally ordered index of all captures.

Tasks write archives of separately compressed records into the shared folder.  Reading an
archive back gives a run: its captures sorted by URL key and time.  Runs are merged range by
range with a loser tree, so no task sorts or holds more than its own range of index entries.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.storage import new_file, open_file, saved
from starmart.session import new_run_dir

REVISIT_BYTES = 1000
PAGES_PER_ARCHIVE = 20_000
CAPTURES = ("url_key string, captured_at string, page_id long, archive string, offset long, length long, "
            "payload_bytes long, payload_digest string, record_type string, refers_to long")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top down, then path and query, without scheme or www."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").strip().lower()
    path = parts.path.rstrip("/") or "/"
    return f"{','.join(reversed(host.split('.')))}){path}{'?' + parts.query if parts.query else ''}"


def _record(page: dict, captured_at: str) -> bytes:
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    url = "".join((page["url"] or "about:blank").split())
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{page['page_id']}>", f"WARC-Date: {captured_at}", f"WARC-Target-URI: {url}",
             f"WARC-Payload-Digest: sha1:{page['payload_digest']}"]
    if revisit:
        lines += [f"WARC-Profile: {_REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                  f"X-Payload-Length: {len(payload)}"]
        payload = b""
    lines += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}", "", ""]
    return "\r\n".join(lines).encode() + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, captured_at: str) -> DataFrame:
    """Write one record per page; returns (archive, records) for the archives that were completed.

    Each attempt of a task writes files of its own, and only those of the attempt that Spark
    accepts are listed, so a lost executor leaves at most unlisted files behind.
    """
    size = F.octet_length(F.coalesce("html", F.lit(""))).cast("long")
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    marked = pages.select("page_id", digest.alias("payload_digest"), size.alias("payload_bytes"))
    first = marked.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest", "payload_bytes").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    revisits = marked.join(first, ["payload_digest", "payload_bytes"]).where("page_id <> original").select(
        "page_id", F.col("original").alias("refers_to"))
    records = pages.select("page_id", "url", "html", digest.alias("payload_digest")).join(revisits, "page_id", "left")

    def write(batches):
        for batch in batches:
            for begin in range(0, len(batch), PAGES_PER_ARCHIVE):
                name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                rows = batch.slice(begin, PAGES_PER_ARCHIVE)
                with new_file(name) as out:
                    for row in range(len(rows)):
                        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                        out.write(packer.compress(_record(rows.slice(row, 1).to_pylist()[0], captured_at)))
                        out.write(packer.flush())
                yield pa.record_batch({"archive": [name], "records": pa.array([len(rows)], pa.int64())})

    return saved(records.mapInArrow(write, "archive string, records long"), "archives")


def read_archive(uri: str):
    """Yield (offset, length, headers, payload) of each record, one in memory at a time."""
    with open_file(uri) as file:
        waiting, offset = b"", 0
        while waiting or (waiting := file.read(1 << 20)):
            unpacker, data, length = zlib.decompressobj(31), [], 0
            while not unpacker.eof:
                if not waiting and not (waiting := file.read(1 << 20)):
                    raise EOFError(f"{uri} ends inside a record")
                data.append(unpacker.decompress(waiting))
                length += len(waiting) - len(unpacker.unused_data)
                waiting = unpacker.unused_data
            head, _, body = b"".join(data).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield offset, length, headers, body[:int(headers["Content-Length"])]
            offset += length


def _capture(archive: str, offset: int, length: int, headers: dict, payload: bytes) -> dict:
    revisit = headers["WARC-Type"] == "revisit"
    number = {name: int(headers[name].removeprefix("<urn:page:").rstrip(">"))
              for name in ("WARC-Record-ID", "WARC-Refers-To") if name in headers}
    return {"url_key": url_key(headers["WARC-Target-URI"]), "captured_at": headers["WARC-Date"],
            "page_id": number["WARC-Record-ID"], "archive": archive, "offset": offset, "length": length,
            "payload_bytes": int(headers["X-Payload-Length"]) if revisit else len(payload),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
            else hashlib.sha1(payload).hexdigest(),
            "record_type": headers["WARC-Type"], "refers_to": number.get("WARC-Refers-To")}


def _place(row: dict):
    return row["url_key"], row["captured_at"], row["page_id"]


def merge_runs(runs: list[list], key):
    """Merge sorted lists with a loser tree: each step replays one path of log2(k) matches."""
    count = len(runs)
    if not count:
        return
    places = [0] * count

    def beats(one: int, other: int) -> bool:
        """Whether run ``one`` goes first; exhausted runs go last, equal keys by run number."""
        if places[one] >= len(runs[one]) or places[other] >= len(runs[other]):
            return places[one] < len(runs[one])
        return (key(runs[one][places[one]]), one) < (key(runs[other][places[other]]), other)

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (left, right) if beats(left, right) else (right, left)
    winner = winners[1] if count > 1 else 0
    while places[winner] < len(runs[winner]):
        yield runs[winner][places[winner]]
        places[winner] += 1
        node = (winner + count) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_index(archives: DataFrame) -> DataFrame:
    """Read archives (archive, records) back and return all captures in global order.

    Rows are ordered by URL key, time and page id within and across partitions.
    """
    schema = archives.sparkSession.createDataFrame([], CAPTURES).schema

    def read(batches):
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                run = sorted((_capture(archive, *record) for record in read_archive(archive)), key=_place)
                yield from _batches(run)

    def merge(batches):
        runs, last = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if last is None or _place(row) < last:
                    runs.append([])
                runs[-1].append(row)
                last = _place(row)
        yield from _batches(merge_runs(runs, _place))

    # A stated number of partitions: by size alone, all these short rows would go to one task.
    spread = archives.select("archive").repartition(max(1, archives.count()))
    runs = saved(spread.mapInArrow(read, schema), "capture-runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, schema)


def _batches(rows, size: int = 10_000):
    """Index entries as Arrow batches."""
    types = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                       for name, kind in (field.split() for field in CAPTURES.split(", "))])
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_pylist(part, types)
            part = []
    if part:
        yield pa.RecordBatch.from_pylist(part, types)


def archive_pages(pages: DataFrame, captured_at: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Archive every page (page_id, url, html) and return the index read back from the archives.

    Among pages with equal payloads of REVISIT_BYTES or more, the one with the largest page_id
    is stored as a response and the others as revisits to it; shorter payloads are always
    stored.  Null html is an empty payload, a null url is archived as about:blank.  Page ids
    are unique; other columns are not read.  An empty table gives an empty index.
    """
    return capture_index(write_archives(pages, new_run_dir(pages.sparkSession, "warc"), captured_at))
