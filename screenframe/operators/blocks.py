"""Cell embeddings packed into blocks, so that a model meets each block once and not every cell."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe.operators.ranking import broadcast_if_small

BLOCK_CELLS = 1_000
#: Largest table of model rows that a join may broadcast.
MODEL_BYTES = 64 << 20


def pack_cells(cells: DataFrame, by: list[str]) -> DataFrame:
    """``*by, cells``: arrays of about ``BLOCK_CELLS`` ``(cell_id, embedding)`` of one group, ordered by cell.

    A group of any size is spread over as many blocks as it needs. Keys must not be null.
    """
    sizes = cells.groupBy(*by).agg(F.ceil(F.count("*") / BLOCK_CELLS).alias("_blocks"))
    placed = cells.join(broadcast_if_small(sizes), by).withColumn(
        "_block", F.pmod(F.xxhash64("cell_id"), F.col("_blocks")))
    return placed.groupBy(*by, "_block").agg(
        F.sort_array(F.collect_list(F.struct("cell_id", "embedding"))).alias("cells")).drop("_block")


def with_model(blocks: DataFrame, model: DataFrame, by: list[str], n_bytes: int) -> DataFrame:
    """``blocks`` with the model row of their group; ``model``, of ``n_bytes`` at most, is broadcast only if small."""
    return blocks.join(F.broadcast(model) if n_bytes <= MODEL_BYTES else model, by, "left")


def matrix(rows) -> np.ndarray:
    """A 2-D float array from a list of arrays, the form in which nested arrays reach Pandas."""
    return np.array([np.asarray(r, float) for r in rows])


def embedding_length(cells: DataFrame) -> int:
    """Length of the longest embedding; 0 for an empty table."""
    return cells.agg(F.max(F.size("embedding"))).first()[0] or 0
