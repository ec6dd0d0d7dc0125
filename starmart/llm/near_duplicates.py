"""Near-duplicate documents by tensored MinHash tables, verified on full shingle sets.

A plain banding scheme of T tables with 2m rows needs 2mT MinHashes.  Here two small
collections of t half keys (m MinHashes each) are computed, and table (i, j) is keyed by
half key i of the first collection with half key j of the second: t * t tables from 2mt
MinHashes.  Two documents meet in some table exactly when they share a half key in both
collections, so documents that share none are set aside before any table row is made.

Documents that meet, directly or through others, form a cluster, and every two documents of
one cluster are compared on their full sets.  A cluster is cut into blocks of bounded size, and
each two blocks meet in one task; no pair of documents becomes a row.  Inside a task, documents
already joined to its largest template are compared only with those that are not, and what
leaves it is one link per newly joined component.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.components import connected_components
from starmart.llm.shingles import mix, shingle_sets
from starmart.llm.storage import saved

HALF_ROWS = 4
MISS = 1e-4
BLOCK_SHINGLES = 300_000


def half_keys_needed(percent: int, rows: int = HALF_ROWS, miss: float = MISS) -> int:
    """Half keys per collection so that a pair at the threshold meets nowhere with chance ``miss``."""
    share = (percent / 100) ** rows
    return 1 if share >= 1 else math.ceil(math.log(miss / 2) / math.log(1 - share))


def _signatures(docs: DataFrame, width: int, halves: int) -> DataFrame:
    """Set size, 128-bit set fingerprint and 2 * halves half keys of each document."""
    factors = mix(np.arange(1, 2 * halves * HALF_ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def half_keys(sets):
        """Half keys of non-empty sets, one row each."""
        values = np.concatenate(sets)
        starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
        keys = np.zeros((2 * halves, len(sets)), np.uint64)
        for position, factor in enumerate(factors):
            least = np.minimum.reduceat(values * factor, starts)
            keys[position // HALF_ROWS] = mix(keys[position // HALF_ROWS] ^ least) + factor
        return keys.T.astype(np.int64)

    def sign(batches):
        for batch in batches:
            ids = batch.column(0)
            for first, sets in shingle_sets(batch.column(1), width):
                filled = [s for s in sets if len(s)]
                keys = iter(half_keys(filled)) if filled else iter(())
                yield pa.record_batch({
                    "id": ids.slice(first, len(sets)),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "low": pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    "high": pa.array(np.array([mix(s + np.uint64(7)).sum(dtype=np.uint64) for s in sets],
                                              np.uint64).view(np.int64)),
                    "halves": pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                })

    return docs.mapInArrow(sign, "id long, n_shingles long, low long, high long, halves array<long>")


def _full_sets(placed: DataFrame, width: int) -> DataFrame:
    """(cluster, blocks, id, shingles) from rows of (text, cluster, blocks, id)."""
    def collect(batches):
        for batch in batches:
            for first, sets in shingle_sets(batch.column(0), width):
                yield pa.record_batch({
                    **{name: batch.column(name).slice(first, len(sets)) for name in ("cluster", "blocks", "id")},
                    "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})

    return placed.mapInArrow(collect, "cluster long, blocks int, id long, shingles array<long>")


def _buckets(distinct: DataFrame, halves: int) -> DataFrame:
    """(key, id) rows of every table for documents that share half keys in both collections."""
    keyed = distinct.select("id", F.posexplode("halves").alias("slot", "half"))
    shared = keyed.groupBy("slot", "half").agg(F.count("*").alias("n")).where("n > 1").select("slot", "half")
    live = keyed.join(shared, ["slot", "half"]).groupBy("id").agg(
        F.collect_list(F.when(F.col("slot") < halves, F.xxhash64("slot", "half"))).alias("one"),
        F.collect_list(F.when(F.col("slot") >= halves, F.xxhash64("slot", "half"))).alias("two"))
    return live.select("id", "two", F.explode("one").alias("one")).select(
        "id", "one", F.explode("two").alias("two")).select(F.xxhash64("one", "two").alias("key"), "id")


def _clusters(distinct: DataFrame, halves: int) -> DataFrame:
    """(id, cluster, blocks) of every document that meets another one; blocks follow the cluster's shingles."""
    buckets = _buckets(distinct.select("id", "halves"), halves)
    least = buckets.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    meeting = buckets.join(least, "key").where("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    clusters = saved(connected_components(saved(meeting.distinct(), "near-meetings")).select(
        F.col("node").alias("id"), F.col("component").alias("cluster")), "near-clusters")
    sizes = clusters.join(distinct, "id").groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return clusters.join(sizes, "cluster")


def joining_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between ``sets`` of distinct values that join all whose similarity chains reach.

    The set whose values are held most often is compared first.  Sets joined to it are not
    compared again: a link that leads out of its component is found from the other end.
    """
    sizes = np.array([len(s) for s in sets])
    owners, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    begins = np.flatnonzero(np.append(True, np.diff(values[order]) != 0))
    held = np.diff(np.append(begins, len(values)))
    run = np.empty(len(values), np.int64)
    run[order] = np.repeat(np.arange(len(begins)), held)
    holders, bounds = owners[order], np.append(0, np.cumsum(sizes))
    label, links = np.arange(len(sets)), []
    by_fame = np.argsort(-np.add.reduceat(held[run], bounds[:-1]) / sizes, kind="stable")
    for one in by_fame:
        if one != by_fame[0] and label[one] == label[by_fame[0]]:
            continue
        runs = run[bounds[one]:bounds[one + 1]]
        counts = held[runs]
        shifts = np.repeat(begins[runs] - np.cumsum(counts) + counts, counts)
        common = np.bincount(holders[shifts + np.arange(len(shifts))], minlength=len(sets))
        near = np.flatnonzero(common * (100 + percent) >= (sizes + sizes[one]) * percent)
        joined, first = np.unique(label[near], return_index=True)
        fresh = joined != label[one]
        links += [(int(one), int(other)) for other in near[first[fresh]]]
        label[np.isin(label, joined)] = label[one]
    return links


def _links(texts: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b) links that join all similar documents, from every two blocks of each cluster."""
    def compare(batches):
        for batch in batches:
            found = []
            for members in batch.column("members"):
                ids, shingles = (members.values.field(name) for name in ("id", "shingles"))
                bounds = shingles.offsets.to_numpy()
                values = shingles.values.to_numpy()
                sets = [values[begin:end] for begin, end in zip(bounds[:-1], bounds[1:])]
                found += [(ids[one].as_py(), ids[other].as_py()) for one, other in joining_links(sets, percent)]
            yield pa.record_batch([pa.array([link[side] for link in found], pa.int64()) for side in (0, 1)], ["a", "b"])

    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # A document goes to the meetings of its block with each other one; a single block meets itself.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("own")) | (F.col("blocks") == 1))
    sent = _full_sets(texts.join(clusters, "id").select("text", "cluster", "blocks", "id"), width).withColumn("own", own)
    meetings = sent.select("cluster", "own", "id", "shingles", F.explode(others).alias("other")).groupBy(
        "cluster", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")).agg(
        F.collect_list(F.struct("id", "shingles")).alias("members"))
    return meetings.select("members").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by 100 * |A & B| >= percent * |A | B| over word shingles.

    Returns one row per input row: the id column, ``n_shingles`` (set size), ``component_id``
    (smallest id reachable over links) and ``kept`` (the id is its component's smallest).
    Words are runs without ASCII white space, A-Z as a-z.  A text shorter than ``width``
    words is one shingle; null, empty and blank texts have no shingle, link with nothing
    and are kept.  Rows without an id are kept with a null component.  Ids are long and
    meant to be unique; rows that repeat an id are linked with each other.  Other columns
    are not read.  An empty table gives an empty result.
    """
    halves = half_keys_needed(percent)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = saved(_signatures(texts, width, halves), "near-signatures")
    worded = signed.where("n_shingles > 0 AND id IS NOT NULL")
    print_of = ["n_shingles", "low", "high"]
    distinct = saved(worded.groupBy(*print_of).agg(F.min("id").alias("first_id"), F.first("halves").alias("halves")),
                     "near-distinct")
    clusters = _clusters(distinct.select(F.col("first_id").alias("id"), "n_shingles", "halves"), halves)
    links = saved(_links(texts, clusters, width, percent), "near-links")
    labels = connected_components(links).select(F.col("node").alias("first_id"), F.col("component").alias("label"))
    classes = distinct.select(*print_of, "first_id").join(labels, "first_id", "left").withColumn(
        "label", F.coalesce("label", "first_id"))
    grouped = worded.select("id", *print_of).join(classes.select(*print_of, "label"), print_of).select(
        "id", "n_shingles", F.col("label").alias("component_id"))
    alone = signed.where("n_shingles = 0 OR id IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.unionAll(alone).select(
        F.col("id").alias(id_col), "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
