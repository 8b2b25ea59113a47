"""Dense gene values of cells, expanded only inside a batch of a task.

Regression and scaling leave no value of a split at zero, but what they do depends only on the gene, the split and the
cell's two scores. ``FittedValues`` therefore keeps the sparse cell rows and sends a small model along; the dense
matrix is never shuffled or stored. ``DenseValues`` gives rows that are dense already the same interface.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

#: Values expanded at a time, 64 MB.
BLOCK_VALUES = 8_000_000
#: Length of the parts in which sums of arrays travel.
PART_LENGTH = 50_000

Expand = Callable[[str, pd.DataFrame], np.ndarray]


@dataclass(frozen=True)
class SplitModel:
    """What turns stored values of a split into those of this step: ``(x - [1, s, g]·fit) / scale``, capped."""

    fit: np.ndarray | None = None    # 3 × genes
    scale: np.ndarray | None = None  # one for each gene


@dataclass(frozen=True)
class FittedValues:
    """Values of the genes ``gene_ids`` (sorted) from sparse ``cells`` and a model for each split."""

    cells: DataFrame  # split, cell_id, counts, both scores, and other columns
    gene_ids: list[int]
    models: dict[str, SplitModel] = field(default_factory=dict)
    cap: float | None = None
    scores: tuple[str, str] = ("S_score", "G2M_score")

    def of_splits(self, splits: list[str]) -> "FittedValues":
        return replace(self, cells=self.cells.where(F.col("split").isin(splits)))

    def rows(self, cells: DataFrame | None = None) -> DataFrame:
        """``cells``, or rows of them with more columns, in the form that ``expand`` reads."""
        return (self.cells if cells is None else cells).withColumn("_genes", F.col("counts.gene_id")).withColumn(
            "_values", F.col("counts.value")).drop("counts")

    def expand(self) -> Expand:
        ids, models, cap, scores = self.gene_ids, self.models, self.cap, list(self.scores)
        place = np.full(max(ids, default=0) + 2, -1)
        place[ids] = np.arange(len(ids))

        def run(split: str, cells: pd.DataFrame) -> np.ndarray:
            x = np.zeros((len(cells), len(ids)))
            sizes = cells["_genes"].map(len).to_numpy()
            if sizes.sum():
                at = place[np.minimum(np.concatenate(cells["_genes"].to_numpy()), len(place) - 1)]
                row, value = np.repeat(np.arange(len(cells)), sizes), np.concatenate(cells["_values"].to_numpy())
                x[row[at >= 0], at[at >= 0]] = value[at >= 0]
            model = models.get(split, SplitModel())
            if model.fit is not None:
                x -= np.column_stack([np.ones(len(cells)), cells[scores].to_numpy(float)]) @ model.fit
            if model.scale is not None:
                x /= model.scale
            return x if cap is None else np.minimum(x, cap, out=x)

        return run

    def dense(self) -> DataFrame:
        """Cell rows with ``dense``, one value for each gene, in place of ``counts``."""
        kept = [f for f in self.cells.schema.fields if f.name != "counts"]
        names, expand, n_genes = [f.name for f in kept], self.expand(), len(self.gene_ids)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for _, cells, x in blocks(batches, expand, n_genes):
                yield cells[names].assign(dense=list(x))

        return self.rows().mapInPandas(run, StructType([*kept, StructField("dense", ArrayType(DoubleType()))]))


@dataclass(frozen=True)
class DenseValues:
    """Values from rows with ``split``, ``cell_id`` and ``dense``, one value for each of ``gene_ids``."""

    cells: DataFrame
    gene_ids: list[int]

    def rows(self, cells: DataFrame | None = None) -> DataFrame:
        return self.cells if cells is None else cells

    def expand(self) -> Expand:
        return lambda split, cells: np.stack(cells["dense"].to_numpy()).astype(float)

    def dense(self) -> DataFrame:
        return self.cells


Values = FittedValues | DenseValues


def blocks(batches: Iterator[pd.DataFrame], expand: Expand, n_genes: int) -> Iterator[tuple[str, pd.DataFrame, np.ndarray]]:
    """Split, cell rows and their dense values, a bounded number of values at a time."""
    step = max(1, BLOCK_VALUES // max(1, n_genes))
    for batch in batches:
        for split, cells in batch.groupby("split"):
            for start in range(0, len(cells), step):
                part = cells.iloc[start:start + step]
                yield split, part, expand(split, part)


def summed_parts(rows: DataFrame, partial: Callable[[Iterator[pd.DataFrame]], dict[str, np.ndarray]]) -> DataFrame:
    """The sum over all tasks of the arrays that ``partial`` gives for each key, flat and in parts: ``key, part, values``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, total in partial(batches).items():
            flat = np.ravel(total)
            starts = range(0, len(flat), PART_LENGTH)
            for first in range(0, len(starts), 64):  # a bounded number of parts at a time
                some = starts[first:first + 64]
                yield pd.DataFrame({"key": key, "part": range(first, first + len(some)),
                                    "values": [flat[i:i + PART_LENGTH] for i in some]})

    parts = rows.mapInPandas(run, "key string, part int, values array<double>")
    added = parts.groupBy("key", "part").agg(Summarizer.sum(array_to_vector("values")).alias("values"))
    return added.select("key", "part", vector_to_array("values").alias("values"))


def joined_parts(parts: DataFrame) -> dict[str, np.ndarray]:
    """The whole flat array of each key of a ``key, part, values`` table, on the driver."""
    found: dict[str, list] = {}
    for row in sorted(parts.collect(), key=lambda r: r["part"]):
        found.setdefault(row["key"], []).append(row["values"])
    return {key: np.concatenate(values) for key, values in found.items()}


def summed_arrays(rows: DataFrame, partial: Callable[[Iterator[pd.DataFrame]], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """The flat sum over all tasks of the arrays that ``partial`` gives for each key.

    The arrays have the size of a model, whatever the number of rows. They are added up part by part in Spark, so the
    driver receives one for each key and not one for each task.
    """
    return joined_parts(summed_parts(rows, partial))


def moments(values: Values) -> dict[str, tuple[int, np.ndarray, np.ndarray]]:
    """Per split the number of cells and, for each gene, the sum and the sum of squares of its values."""
    expand, n_genes = values.expand(), len(values.gene_ids)

    def partial(batches: Iterator[pd.DataFrame]) -> dict[str, np.ndarray]:
        total: dict[str, np.ndarray] = {}
        for split, cells, x in blocks(batches, expand, n_genes):
            found = np.concatenate([[len(cells)], x.sum(axis=0), np.einsum("ij,ij->j", x, x)])
            total[split] = total.get(split, 0) + found
        return total

    return {split: (round(s[0]), s[1:n_genes + 1], s[n_genes + 1:])
            for split, s in summed_arrays(values.rows(), partial).items()}
