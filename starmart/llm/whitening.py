"""Whitening of embeddings by a pivoted Cholesky factor and one-sided Jacobi rotations.

Spark sums the centred scatter matrix over all distinct vectors; only that matrix, whose size
depends on the vector length alone, reaches the driver.  There it is factored as L * L', the
columns of L are rotated until they are orthogonal, and then their squared norms are the
eigenvalues and the normalised columns the components.  Working on L instead of the scatter
itself keeps small eigenvalues accurate.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.storage import saved
from starmart.llm.vectors import whole_vectors

SCALE = 256
_SWEEPS = 60
_EPSILON = np.finfo(np.float64).eps


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, table_of, kind: str = "double") -> np.ndarray:
    """Sum an array over all rows of ``vector``: partial sums per task, then one row per cell."""
    def add(batches):
        total = None
        for batch in batches:
            part = table_of(_rows(batch.column(0), width)).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"cell": pa.array(np.arange(len(total))), "value": pa.array(total)})

    cells = vectors.select("vector").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(
        F.sum("value").alias("value")).toPandas().sort_values("cell")
    return cells["value"].to_numpy()


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """L with L @ L.T equal to ``scatter``, as many columns as its rank.

    The largest remaining diagonal entry is eliminated first.  Rows keep their place, so L is
    triangular once they are put in the order of elimination.
    """
    size = len(scatter)
    order, left, factor = np.arange(size), scatter.diagonal().copy(), np.zeros((size, size))
    least = size * _EPSILON * left.max(initial=0)
    for step in range(size):
        best = step + int(left[order[step:]].argmax())
        order[[step, best]] = order[[best, step]]
        pivot, rest = order[step], order[step:]
        if left[pivot] <= least:
            return factor[:, :step]
        column = (scatter[rest, pivot] - factor[rest, :step] @ factor[pivot, :step]) / np.sqrt(left[pivot])
        factor[rest, step] = column
        left[rest] -= column ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; the longest come first.

    Pairs follow a round-robin schedule, so each step turns half of all columns at once.
    """
    columns = np.zeros((factor.shape[1] + factor.shape[1] % 2, len(factor)))
    columns[:factor.shape[1]] = factor.T
    half, places = len(columns) // 2, np.arange(len(columns))
    for _ in range(_SWEEPS):
        turned = False
        for _ in range(len(columns) - 1):
            one, two = places[:half], places[half:][::-1]
            a, b = columns[one], columns[two]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            skew = np.abs(ab) > _EPSILON * np.sqrt(aa * bb)
            if skew.any():
                turned = True
                ratio = (bb - aa) / np.where(skew, 2 * ab, 1)
                tangent = np.where(skew, np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio)), 0)[:, None]
                cosine = 1 / np.hypot(1, tangent)
                columns[one], columns[two] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            places = np.concatenate([places[:1], places[-1:], places[1:-1]])
        if not turned:
            break
    return columns[np.argsort(-(columns ** 2).sum(1), kind="stable")][:factor.shape[1]].T


@dataclass(frozen=True)
class Whitening:
    """Component directions learnt from ``n`` distinct vectors with per-dimension ``sums``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors on the components, each with unit variance over the fitted vectors."""
        return (vectors - self.sums / self.n) @ (self.directions / np.sqrt(self.eigenvalues))


def learn_whitening(distinct: DataFrame, width: int, components: int) -> Whitening | None:
    """Fit on every row of ``vector``; None without any.  There are at most as many components as the rank."""
    sums = _summed(distinct, width, lambda rows: np.append(rows.sum(0, dtype=np.int64), len(rows)), "long")
    if not len(sums):
        return None
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n

    def scatter(rows):
        centred = rows - mean
        return centred.T @ centred

    total = _summed(distinct, width, scatter).reshape(width, width)
    columns = orthogonal_columns(pivoted_cholesky(total))[:, :components]
    norms = np.linalg.norm(columns, axis=0)
    return Whitening(n, sums, columns / norms, norms ** 2 / n, norms ** 2 / max(np.trace(total), _EPSILON))


def identity_error(distinct: DataFrame, width: int, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened rows and the identity."""
    count = len(fitted.eigenvalues)

    def moments(rows):
        extended = np.column_stack([fitted.apply(rows), np.ones(len(rows))])
        return extended.T @ extended

    total = _summed(distinct, width, moments).reshape(count + 1, count + 1) / fitted.n
    mean = total[-1, :-1]
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(count)).max(initial=0))


def _measured(vector: Column, fitted: Whitening) -> Column:
    """Whitened values of a vector, its sum of squares and its product with the fitted sums."""
    @F.arrow_udf("struct<whitened: array<double>, squares: long, cross: decimal(38,0)>")
    def measure(vectors: pa.Array) -> pa.Array:
        rows = _rows(vectors, len(fitted.sums)).astype(np.int64)
        values = fitted.apply(rows)
        # The product with the sums may pass 64 bits, so it is taken in two halves of the sums.
        high, low = fitted.sums >> 24, fitted.sums & (2 ** 24 - 1)
        cross = [int(h) * 2 ** 24 + int(l) for h, l in zip(rows @ high, rows @ low)]
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1]
        return pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(offsets, values.ravel()), pa.array((rows ** 2).sum(1)),
            pa.array([Decimal(c) for c in cross], pa.decimal128(38, 0))], ["whitened", "squares", "cross"])

    return measure(vector)


def whitened(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding",
             scale: int = SCALE) -> DataFrame:
    """Every vector on the leading components of the table, scaled to unit variance.

    Components x count as floor(scale * x).  The fit takes each distinct vector once, so copies
    do not bend it; the result has rows for all copies.  Returns per input row and component:
    the id column, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (n squared times the squared distance from the mean, exact), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (largest difference between
    the covariance of the result and the identity, over the fit).

    Rows left out by ``whole_vectors`` have no result; null and repeated ids keep theirs.
    Directions without variance are no components, so equal vectors, a single vector or an
    empty table give an empty result.  Other columns are not read.
    """
    whole, width = whole_vectors(vectors, vector_col, scale, F.col(id_col).alias("id"))
    names = (F.col("id").alias(id_col), "component", "n", "deviation", "whitened", "explained", "identity_error")
    distinct = saved(whole.select("vector").distinct(), "distinct-vectors")
    fitted = learn_whitening(distinct, width, components)
    if fitted is None or not len(fitted.eigenvalues):
        return whole.where("false").select(
            "id", F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"),
            F.lit(0).cast("decimal(38,0)").alias("deviation"),
            *[F.lit(0.0).alias(c) for c in ("whitened", "explained", "identity_error")]).select(*names)
    error = identity_error(distinct, width, fitted)
    n, squared_sums = F.lit(Decimal(fitted.n)), F.lit(Decimal(sum(int(s) ** 2 for s in fitted.sums)))
    spread = (n * (n * F.col("m.squares") - 2 * F.col("m.cross")) + squared_sums).cast("decimal(38,0)")
    shares = F.array(*[F.lit(float(e)) for e in fitted.explained])
    return (whole.select("id", _measured(F.col("vector"), fitted).alias("m"))
            .select("id", spread.alias("deviation"), F.posexplode("m.whitened").alias("place", "whitened"))
            .select("id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
            .select(*names))
