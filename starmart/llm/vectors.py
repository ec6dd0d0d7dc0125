"""Embedding vectors as whole numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

LARGEST = 2 ** 25


def whole_vectors(vectors: DataFrame, vector_col: str, scale: int, *kept: Column) -> tuple[DataFrame, int]:
    """The ``kept`` columns and ``vector`` (array<int>, floor(scale * x) for each component x), with the vector length.

    Vectors that are null, empty or hold a null or non-finite component are left out, as are
    those of another length than the most common (the shorter on a tie), and those with a
    component of ``LARGEST`` or more after scaling.  The length is 0 if no vector remains.
    """
    usable = vectors.where((F.size(vector_col) > 0) & F.forall(vector_col, lambda x: F.coalesce(
        F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))))
    common = usable.groupBy(F.size(vector_col).alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 0
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return usable.where(F.size(vector_col) == width).select(*kept, whole.alias("vector")), width
