"""Exact top-k inner products over norm-sorted blocks with rotated partial sums.

Vectors are packed into blocks by descending length.  All are rotated onto the singular
directions of the candidates, so that the first few coordinates carry most of a product.
By Cauchy-Schwarz the rest of a product is at most the product of the rest lengths; pairs
whose bound stays under a query's k-th score so far are dropped, and candidates that no query
of a block can use are left out of the full product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from starmart.llm.meetings import highest, meet
from starmart.llm.storage import saved

CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 512
LEADING = 16
_CANDIDATES_AT_ONCE = 512


def _matrix(values: pa.ListScalar, rows: int) -> np.ndarray:
    return np.asarray(values.values).reshape(rows, -1)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack (id, vector) rows into blocks of neighbours in descending length."""
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)

    def pack(batches):
        for batch in batches:
            for first in range(0, len(batch), size):
                part = batch.slice(first, size)
                yield pa.record_batch({
                    "longest": pa.array([part.column("length")[0].as_py()]),
                    "ids": pa.array([part.column("id").to_numpy()], pa.list_(pa.int64())),
                    "values": pa.array([np.asarray(part.column("vector").flatten())], pa.list_(pa.float64()))})

    ordered = vectors.withColumn("length", F.sqrt(length))
    ordered = ordered.repartitionByRange(F.desc("length"), F.col("id")).sortWithinPartitions(F.desc("length"), "id")
    return saved(ordered.mapInArrow(pack, "longest double, ids array<long>, values array<double>")
                 .withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all candidates, from their width x width product matrix."""
    def multiply(batches):
        total = np.zeros((width, width))
        for batch in batches:
            rows = np.asarray(batch.column(0).flatten()).reshape(-1, width)
            total += rows.T @ rows
        yield pa.record_batch({"cell": pa.array(np.arange(width * width)), "total": pa.array(total.ravel())})

    cells = vectors.select("vector").mapInArrow(multiply, "cell long, total double").groupBy("cell").agg(
        F.sum("total").alias("total")).toPandas().sort_values("cell")
    return np.linalg.eigh(cells["total"].to_numpy().reshape(width, width))[1][:, ::-1]


def _best(queries, query_ids, floors, candidates, ids, rotation, k):
    """Up to k (query row, id, score) per query among the candidates, none under its floor."""
    turned, others = queries @ rotation, candidates @ rotation
    rest, other_rest = (np.linalg.norm(side[:, LEADING:], axis=1) for side in (turned, others))
    reach = np.linalg.norm(candidates, axis=1).max(initial=0)
    least = (floors - 1e-9 * (1 + np.linalg.norm(queries, axis=1) * reach))[:, None]
    # The rest lengths enter as one more coordinate, so the bound is a single product.
    turned = np.column_stack([turned[:, :LEADING], rest])
    others = np.column_stack([others[:, :LEADING], other_rest])
    rows, columns, scores = [], [], []
    for first in range(0, len(ids), _CANDIDATES_AT_ONCE):
        possible = turned @ others[first:first + _CANDIDATES_AT_ONCE].T >= least
        useful = first + np.flatnonzero(possible.any(0))
        products = queries @ candidates[useful].T
        row, column = np.nonzero((products >= floors[:, None]) & (query_ids[:, None] != ids[useful]))
        rows.append(row)
        columns.append(useful[column])
        scores.append(products[row, column])
    rows, found, scores = np.concatenate(rows), ids[np.concatenate(columns)], np.concatenate(scores)
    top = highest(rows, found, scores, k)
    return rows[top], found[top], scores[top]


def _raised(floors, rows, scores, k):
    """Floors at the k-th score of each query row that has k; ``rows`` and ``scores`` as ``_best`` returns them."""
    last = np.searchsorted(rows, np.arange(len(floors)), "right") - 1
    full = np.bincount(rows, minlength=len(floors)) == k
    floors = floors.copy()
    floors[full] = scores[last[full]]
    return floors


def top_products(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """The k highest inner products of every query row with all other rows.

    Components x count as floor(scale * x), so scores are whole numbers; they are exact while
    below 2**53.  Returns query_id, rank (from 1), the id column and score; equal scores go to
    the smaller id, and a query with fewer than k partners has them all.  Vectors that are
    null, empty or hold a null or non-finite component take no part, nor do those of another
    length than the most common.  ``is_query`` is a condition on the input rows; other columns
    are not read.
    """
    clean = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = saved(clean.select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("asks"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")), "vectors")
    common = whole.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    shape = "query_id long, rank int, id long, score long"
    if common is None:
        return vectors.sparkSession.createDataFrame([], shape).withColumnRenamed("id", id_col)
    width = common["width"]
    whole = whole.where(F.size("vector") == width)
    rotation = _rotation(whole, width)
    candidates = _blocks(whole.select("id", "vector"), CANDIDATES_PER_BLOCK)
    queries = _blocks(whole.where("asks").select("id", "vector"), QUERIES_PER_BLOCK)
    longest = candidates.select("longest", "block").orderBy(F.desc("longest"), "block").first()["block"]
    lead = candidates.where(F.col("block") == longest).select("ids", "values").first()
    lead_ids = np.array(lead["ids"], np.int64)
    lead_values = np.array(lead["values"]).reshape(len(lead_ids), width)

    def first_floors(batches):
        for batch in batches:
            for row in range(len(batch)):
                ids = np.asarray(batch.column("ids")[row].values)
                rows, _, scores = _best(_matrix(batch.column("values")[row], len(ids)), ids,
                                        np.full(len(ids), -np.inf), lead_values, lead_ids, rotation, k)
                floors = _raised(np.full(len(ids), -np.inf), rows, scores, k)
                yield pa.record_batch([*[c.slice(row, 1) for c in batch.columns],
                                       pa.array([floors], pa.list_(pa.float64()))], [*batch.schema.names, "floors"])

    floored = saved(queries.mapInArrow(
        first_floors, "longest double, ids array<long>, values array<double>, block long, floors array<double>"),
        "query-blocks")

    def score(asked, others):
        """The k best partners of each query of a cell, among the candidates of the cell."""
        results = [(np.array([], np.int64),) * 3]
        for row in range(len(asked)):
            ids, floors = (np.asarray(asked.column(c)[row].values) for c in ("ids", "floors"))
            queries, length = _matrix(asked.column("values")[row], len(ids)), asked.column("longest")[row].as_py()
            rows, found, scores = np.array([], np.int64), np.array([], np.int64), np.array([])
            for other in range(len(others)):
                # Blocks whose longest vector cannot reach any floor are skipped.  The product
                # of two rounded lengths may fall just short of an exact score.
                most = length * others.column("longest")[other].as_py()
                if most + 1e-9 * (1 + most) < floors.min():
                    continue
                other_ids = np.asarray(others.column("ids")[other].values)
                more = _best(queries, ids, floors, _matrix(others.column("values")[other], len(other_ids)), other_ids,
                             rotation, k)
                rows, found, scores = (np.concatenate(both) for both in zip((rows, found, scores), more))
                top = highest(rows, found, scores, k)
                rows, found, scores = rows[top], found[top], scores[top]
                floors = _raised(floors, rows, scores, k)
            results.append((ids[rows], found, scores.astype(np.int64)))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*results)))))

    best = meet(floored, candidates, score, "query_id long, id long, score long", width, QUERIES_PER_BLOCK,
                CANDIDATES_PER_BLOCK)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
