"""Uncentred principal components of cells, per split.

The axes are the leading eigenvectors of ``XᵀX``. Up to ``PRODUCT_GENES`` genes, tasks sum ``XᵀX`` in one pass over the
cells, and its eigenvectors are exact however close the eigenvalues lie. With more genes it would not fit into tasks. Then a
block Krylov method finds the axes: every pass over the cells multiplies a few hundred candidate axes by ``XᵀX``, and the best
combinations of all candidates so far are kept. The dense matrix ``X`` is never built, and all splits share the passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe.operators.values import Values, blocks, joined_parts, summed_arrays, summed_parts

#: Most genes for which tasks hold ``XᵀX``, 200 MB for each split.
PRODUCT_GENES = 5_000


def signed(axes: np.ndarray) -> np.ndarray:
    """Each column of ``axes`` with its largest loading positive (the first one, in a tie)."""
    largest = (np.abs(axes) >= np.abs(axes).max(axis=0, initial=0) * (1 - 1e-9)).argmax(axis=0)
    return axes * np.where(axes[largest, np.arange(axes.shape[1])] < 0, -1, 1)


class AxisSearch:
    """Leading eigenvectors of a symmetric matrix that is known only by its products with blocks of vectors.

    ``block`` is to be multiplied next, until ``done``. An axis is good when its residual is at most ``tolerance`` times
    the distance to the next eigenvalue, which bounds its error.
    """

    def __init__(self, size: int, wanted: int, tolerance: float, seed: int = 0):
        self.wanted, self.tolerance = min(wanted, size), tolerance
        self.rng = np.random.default_rng(seed)
        self.width = min(size, 3 * self.wanted)
        self.block = np.linalg.qr(self.rng.normal(size=(size, self.width)))[0]
        self.basis = self.image = np.empty((size, 0))
        self.done = self.wanted == 0

    def learn(self, product: np.ndarray) -> None:
        """Take in the product of the matrix with ``block``."""
        basis, image = np.hstack([self.basis, self.block]), np.hstack([self.image, product])
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        kept = min(len(values), 6 * self.width)  # the memory of the search is bounded
        self.basis, self.image, values = basis @ turn[:, :kept], image @ turn[:, :kept], values[:kept]
        lead = slice(0, self.width)
        residual = self.image[:, lead] - self.basis[:, lead] * values[lead]
        apart = np.abs(np.diff(values, append=0))
        apart = np.maximum(np.minimum(apart, np.append(np.inf, apart[:-1])), 1e-6 * max(values[0], 1e-300))
        error = np.linalg.norm(residual, axis=0)[:self.wanted] / apart[:self.wanted]
        for _ in range(2):  # once more against rounding
            residual -= self.basis @ (self.basis.T @ residual)
        fresh, sizes, _ = np.linalg.svd(residual, full_matrices=False)
        self.block = fresh[:, sizes > 1e-11 * values[0]]
        self.done = bool((error <= self.tolerance).all()) or not self.block.shape[1]

    def axes(self) -> np.ndarray:
        """One axis in each column, the best first."""
        return signed(self.basis[:, :self.wanted])


def _axes_of_product(values: Values, wanted: dict[str, int], n_cells: int) -> dict[str, np.ndarray]:
    """Axes from ``XᵀX`` itself, which tasks sum in one pass over the cells; one task solves each split."""
    expand, n_genes = values.expand(), len(values.gene_ids)

    def partial(batches: Iterator[pd.DataFrame]) -> dict[str, np.ndarray]:
        total: dict[str, np.ndarray] = {}
        for split, _, x in blocks(batches, expand, n_genes):
            if split not in total:
                total[split] = np.zeros((n_genes, n_genes))
            total[split] += x.T @ x
        return total

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        split, ordered = parts["key"].iloc[0], parts.sort_values("part")["values"]
        _, vectors = np.linalg.eigh(np.concatenate(ordered.to_numpy()).reshape(n_genes, n_genes))
        found = signed(vectors[:, ::-1][:, :wanted[split]])
        return pd.DataFrame({"key": split, "part": range(found.shape[1]), "values": list(found.T)})

    # Each task sends a whole XᵀX on, so it takes several cells for each gene.
    rows = values.rows()
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, n_cells // (4 * n_genes))
    product = summed_parts(rows.coalesce(max(1, tasks)), partial)
    found = joined_parts(product.groupBy("key").applyInPandas(solve, product.schema))
    return {split: axes.reshape(-1, n_genes).T for split, axes in found.items()}


def _axes_by_passes(values: Values, wanted: dict[str, int], tolerance: float, max_passes: int) -> dict[str, np.ndarray]:
    """Axes from products of ``XᵀX`` with blocks of candidates, each by a pass over the cells."""
    n_genes, expand, rows = len(values.gene_ids), values.expand(), values.rows()
    searches = {split: AxisSearch(n_genes, n, tolerance) for split, n in wanted.items()}
    for _ in range(max_passes):
        open_blocks = {split: search.block for split, search in searches.items() if not search.done}
        if not open_blocks:
            break
        shared = rows.sparkSession.sparkContext.broadcast(open_blocks)

        def partial(batches: Iterator[pd.DataFrame]) -> dict[str, np.ndarray]:
            total: dict[str, np.ndarray] = {}
            for split, _, x in blocks(batches, expand, n_genes):
                total[split] = total.get(split, 0) + x.T @ (x @ shared.value[split])
            return total

        products = summed_arrays(rows.where(F.col("split").isin(list(open_blocks))), partial)
        for split, block in open_blocks.items():
            searches[split].learn(products[split].reshape(block.shape))
        shared.destroy()
    return {split: search.axes() for split, search in searches.items()}


def pca_axes(values: Values, n_components: int = 50, tolerance: float = 1e-6, max_passes: int = 100,
             product_genes: int = PRODUCT_GENES) -> dict[str, np.ndarray]:
    """Genes × components for each split: at most ``n_components``, and no more than the split has cells or genes.

    ``tolerance`` and ``max_passes`` hold for more than ``product_genes`` genes; up to there the axes are exact.
    """
    n_genes = len(values.gene_ids)
    sizes = {r["split"]: r["count"] for r in values.cells.groupBy("split").count().collect()}
    wanted = {split: min(n_components, n, n_genes) for split, n in sizes.items()}
    if 0 < n_genes <= product_genes and any(wanted.values()):
        return _axes_of_product(values, wanted, sum(sizes.values()))
    return _axes_by_passes(values, wanted, tolerance, max_passes)


def pca_embed(values: Values, axes: dict[str, np.ndarray], keep: tuple[str, ...] = ()) -> DataFrame:
    """``split, cell_id, *keep, embedding``: coordinates of every cell on its split's axes."""
    known, expand, n_genes = values.cells.sparkSession.sparkContext.broadcast(axes), values.expand(), len(values.gene_ids)
    names = ["split", "cell_id", *keep]
    kinds = ", ".join(f"{n} {values.cells.schema[n].dataType.simpleString()}" for n in names)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for split, cells, x in blocks(batches, expand, n_genes):
            yield cells[names].assign(embedding=list(x @ known.value[split]))

    return values.rows().mapInPandas(project, f"{kinds}, embedding array<double>")


def embedding_long(embedded: DataFrame) -> DataFrame:
    """One row per (split, cell, component)."""
    return embedded.select("split", "cell_id", F.posexplode("embedding").alias("component", "coordinate")).select(
        "split", "cell_id", F.col("component").cast("int"), "coordinate"
    )
