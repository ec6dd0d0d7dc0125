"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are exact inner products of whole-number vectors.  Matrices are multiplied in a residue
number system: once per small prime in float32, where every sum stays below 2**24 and is
therefore exact.  Chinese remaindering then restores the signed score from its residues.

Anchors meet all rows block by block, twice: first to find their positives, then to select the
negatives inside the score window that each positive sets.  Each block hands on only as many
rows as the result can hold, so the final ranking is small.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from starmart.llm.meetings import highest, meet
from starmart.llm.storage import saved
from starmart.llm.vectors import whole_vectors

SCALE = 256
ROWS_PER_BLOCK = 4096
ANCHORS_PER_BLOCK = 512
LONGEST_SQUARED = 2 ** 48
_COLUMNS_AT_ONCE = 1024
_NEVER = np.iinfo(np.int64).max


def primes_for(width: int, bound: int) -> list[int]:
    """Primes whose residue products over ``width`` columns are exact in float32 and that tell -bound to bound apart."""
    candidate = 2 * isqrt(2 ** 24 // min(width, _COLUMNS_AT_ONCE)) - 1
    found, reach = [], 1
    while reach <= 2 * bound:
        if all(candidate % divisor for divisor in range(2, isqrt(candidate) + 1)):
            found.append(candidate)
            reach *= candidate
        candidate -= 1
    return found


def _residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues nearest to zero, which keep products small."""
    return ((values + prime // 2) % prime - prime // 2).astype(np.float32)


def exact_products(left: np.ndarray, right: np.ndarray, primes: list[int]) -> np.ndarray:
    """left @ right.T for whole numbers, as long as each result stays within the range of ``primes``."""
    total, base = np.zeros((len(left), len(right)), np.int64), 1
    for prime in primes:
        one, two = _residues(left, prime), _residues(right, prime)
        product = np.zeros(total.shape, np.int64)
        for first in range(0, left.shape[1], _COLUMNS_AT_ONCE):
            part = slice(first, first + _COLUMNS_AT_ONCE)
            product += (one[:, part] @ two[:, part].T).astype(np.int64)
        total += base * ((product - total) % prime * pow(base, -1, prime) % prime)
        base *= prime
    return np.where(total > base // 2, total - base, total)


def _packed(rows: DataFrame, size: int, extra: str = "") -> DataFrame:
    """Rows of (id, label, vector, ...) in blocks: one array per column, vectors end to end, ids rising."""
    names = rows.columns

    def pack(batches):
        for batch in batches:
            for first in range(0, len(batch), size):
                part = batch.slice(first, size)
                part = part.take(pa.array(np.argsort(part.column("id").to_numpy(), kind="stable")))
                yield pa.record_batch([pa.ListArray.from_arrays([0, len(values)], values) for values in (
                    c.flatten() if pa.types.is_list(c.type) else c for c in part.columns)], names)

    shape = "id array<long>, label array<int>, vector array<int>" + extra
    return saved(rows.mapInArrow(pack, shape).withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def _meetings(asking: pa.Table, rows: pa.Table, width: int, primes: list[int]):
    """For each two blocks of a cell: the anchors' place, ids of anchors and rows, scores, and where labels agree."""
    def blocks(table):
        for row in range(len(table)):
            ids, labels, vectors = (np.asarray(table.column(c)[row].values) for c in ("id", "label", "vector"))
            yield ids, labels, vectors.reshape(-1, width).astype(np.int64)

    for place, (ids, labels, vectors) in enumerate(blocks(asking)):
        for others, other_labels, other_vectors in blocks(rows):
            yield place, ids, others, exact_products(vectors, other_vectors, primes), labels[:, None] == other_labels


def _ordered(scores: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """One sorted row of keys per anchor: allowed columns by falling score, then by column; the rest is _NEVER."""
    keys = np.where(allowed, -scores * scores.shape[1] + np.arange(scores.shape[1]), _NEVER)
    keys.sort(axis=1)
    return keys


def _first(frame: DataFrame, count: int, *group: str) -> DataFrame:
    """The ``count`` rows of highest score in each group, ties by id, with their rank from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor, label, id_col: str = "vec_id", vector_col: str = "embedding",
                   positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = SCALE) -> DataFrame:
    """The best negatives of each anchor and positive, by exact whole-number inner products.

    Components x count as floor(scale * x).  An anchor's positives are its ``positives`` highest
    scores among other rows of its label; negatives are the first ``negatives`` rows of other
    labels whose score is at most the positive's and at least ``percent`` per cent of it.  Equal
    scores go by smaller id.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; a positive without negatives, as any with a negative
    score, has no row.

    ``is_anchor`` and ``label`` are columns over the input.  Rows without an id or label take no
    part, nor do those that ``whole_vectors`` leaves out or whose squared length passes
    ``LONGEST_SQUARED``.  Ids are meant to be unique: of rows that share one, that with the
    smallest label and then vector counts.  An empty table gives an empty result.
    """
    whole, width = whole_vectors(vectors.where(F.col(id_col).isNotNull()), vector_col, scale, F.col(id_col).cast("long").alias("id"),
                                 label.cast("int").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    single = whole.where("label IS NOT NULL").where(squared < LONGEST_SQUARED).groupBy("id").agg(
        F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
    single = saved(single, "labelled-vectors")
    bound = int(single.agg(F.max(squared)).first()[0] or 0)
    primes = primes_for(max(width, 1), bound)
    rows = _packed(single.select("id", "label", "vector"), ROWS_PER_BLOCK)
    anchors = single.where("asks").select("id", "label", "vector")

    def find_positives(asking, others):
        results = [(np.array([], np.int64),) * 3]
        for _, ids, other_ids, scores, same in _meetings(asking, others, width, primes):
            keys = _ordered(scores, same & (ids[:, None] != other_ids))[:, :positives]
            anchor, place = np.nonzero(keys != _NEVER)
            best = keys[anchor, place]
            results.append((ids[anchor], other_ids[best % len(other_ids)], -(best // len(other_ids))))
        anchor, other, score = map(np.concatenate, zip(*results))
        top = highest(anchor, other, score, positives)
        return pa.table({"anchor_id": anchor[top], "id": other[top], "score": score[top]})

    found = _first(meet(_packed(anchors, ANCHORS_PER_BLOCK), rows, find_positives, "anchor_id long, id long, score long",
                        width, ANCHORS_PER_BLOCK, ROWS_PER_BLOCK), positives, "anchor_id")
    found = saved(found.withColumnRenamed("rank", "place"), "positives")
    # Each anchor carries one limit per positive; -1 stands for a missing one and selects nothing.
    limits = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("limits"))
    padded = F.slice(F.concat(F.col("limits.score"), F.array_repeat(F.lit(-1).cast("long"), positives)), 1, positives)
    asked = anchors.join(limits, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", padded.alias("limit"))

    def find_negatives(asking, others):
        results = [(np.array([], np.int64),) * 4]
        for block, ids, other_ids, scores, same in _meetings(asking, others, width, primes):
            keys, limits = _ordered(scores, ~same), np.asarray(asking.column("limit")[block].values)
            limits = limits.reshape(-1, positives)
            begins = np.array([np.searchsorted(k, -limit * len(other_ids)) for k, limit in zip(keys, limits)])
            padding = np.full((len(keys), negatives), _NEVER)
            picked = np.take_along_axis(np.hstack([keys, padding])[:, None, :],
                                        begins[:, :, None] + np.arange(negatives), axis=2)
            score = -(picked // len(other_ids))
            anchor, place, _ = index = np.nonzero((picked != _NEVER) & (100 * score >= percent * limits[:, :, None]))
            results.append((ids[anchor], place + 1, other_ids[picked[index] % len(other_ids)], score[index]))
        anchor, place, other, score = map(np.concatenate, zip(*results))
        _, groups = np.unique(np.column_stack([anchor, place]), axis=0, return_inverse=True)
        top = highest(groups.ravel(), other, score, negatives)
        return pa.table({"anchor_id": anchor[top], "place": place[top].astype(np.int32), "id": other[top],
                         "score": score[top]})

    mined = _first(meet(_packed(asked, ANCHORS_PER_BLOCK, ", limit array<long>"), rows, find_negatives,
                        "anchor_id long, place int, id long, score long", width, ANCHORS_PER_BLOCK, ROWS_PER_BLOCK),
                   negatives, "anchor_id", "place")
    partners = found.select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return mined.join(partners, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
