"""Every block of asking vectors beside every block of rows, as a grid of bounded cells.

Both sides are shuffled to the cells of the grid, so neither has to fit into one process.  A
cell holds a few million components of each side; the larger the cells, the fewer copies of a
block travel.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

COMPONENTS_PER_SIDE = 2 ** 22
FEWEST_PARTS = 4


def _in_parts(blocks: DataFrame, block_size: int, width: int, name: str) -> tuple[DataFrame, int]:
    """Number neighbouring blocks by the part they belong to; also returns the number of parts."""
    count = blocks.count()
    together = max(1, min(COMPONENTS_PER_SIDE // (block_size * max(width, 1)), ceil(count / FEWEST_PARTS)))
    place = F.array_position(blocks.agg(F.array_sort(F.collect_list("block"))).scalar(), F.col("block")) - 1
    return blocks.withColumn(name, F.floor(place / together).cast("int")), ceil(count / together)


def meet(asking: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], shape: str,
         width: int, asking_size: int, rows_size: int) -> DataFrame:
    """What ``compare`` makes of each cell: a table of asking blocks and one of row blocks.

    Both frames have a unique ``block`` number; their blocks hold up to ``asking_size`` and
    ``rows_size`` vectors of ``width`` components.
    """
    asking, across = _in_parts(asking, asking_size, width, "asking_part")
    rows, down = _in_parts(rows, rows_size, width, "rows_part")
    cell, cells = ("asking_part", "rows_part"), max(1, across * down)
    asking = asking.withColumn("rows_part", F.explode(F.sequence(F.lit(0), F.lit(max(down, 1) - 1))))
    rows = rows.withColumn("asking_part", F.explode(F.sequence(F.lit(0), F.lit(max(across, 1) - 1))))
    return asking.repartition(cells, *cell).groupBy(*cell).cogroup(
        rows.repartition(cells, *cell).groupBy(*cell)).applyInArrow(compare, shape)


def highest(groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each group, ties by smaller id, sorted by group."""
    order = np.lexsort((ids, -scores, groups))
    groups = groups[order]
    return order[np.arange(len(groups)) - np.searchsorted(groups, groups) < count]
