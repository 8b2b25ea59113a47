"""Removal of lane effects from cell embeddings by soft clustering and linear correction, in turns.

A round reads the cells once. It moves each cell by the corrections found so far, shares it out over clusters, favouring
those in which its lane is rare, and adds up cells and embeddings per lane and cluster. These sums give the next
cluster centres and one more correction, which subtracts from each lane its offset in each cluster.
Cells stay in blocks of one lane and are not written again: a block repeats the earlier corrections from the few
numbers kept for its lane.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe.operators.blocks import embedding_length, matrix, pack_cells, with_model
from screenframe.operators.metacells import kmeans
from screenframe.operators.values import summed_arrays
from screenframe.session import cut_lineage

LANE = ["split", "lane"]
#: Cells of a split from which the first centres are found; every later step uses all cells.
START_CELLS = 3_000
#: Rounds that only place the clusters, before anything is corrected.
FIRST_ROUNDS = 2
STEP = "struct<lane_cells:array<double>,n:array<double>,totals:array<double>>"


class Clusters(NamedTuple):
    """Clusters of one split: unit centres, cells in each, and the offset-free centre of the lane fit."""

    centers: np.ndarray
    cells: np.ndarray
    base: np.ndarray | None = None


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _memberships(x: np.ndarray, clusters: Clusters, lane_cells: np.ndarray | None, sigma: float,
                 theta: float) -> np.ndarray:
    """Soft cluster memberships of cells of one lane, of which ``lane_cells`` are in each cluster."""
    logits = -2.0 * (1.0 - _unit(x) @ clusters.centers.T) / sigma
    if lane_cells is not None:
        lane_cells = np.asarray(lane_cells, float)
        expected = clusters.cells * lane_cells.sum() / max(clusters.cells.sum(), 1e-12)
        logits += theta * np.log((expected + 1.0) / (lane_cells + 1.0))
    share = np.exp(logits - logits.max(axis=1, keepdims=True))
    return share / share.sum(axis=1, keepdims=True)


class Correction(NamedTuple):
    """The clusters of each correction made so far and how strongly they bind."""

    steps: list[dict[str, Clusters]]
    ridge: float
    sigma: float
    theta: float

    def apply(self, split: str, original: np.ndarray, steps) -> tuple[np.ndarray, np.ndarray]:
        """Embeddings of cells of one lane before and after the last correction."""
        before = current = original
        for model, step in zip(self.steps, steps):
            clusters, n = model[split], np.asarray(step["n"], float)[:, None]
            offsets = (np.reshape(step["totals"], (len(n), -1)) - n * clusters.base) / (n + self.ridge)
            member = _memberships(current, clusters, step["lane_cells"], self.sigma, self.theta)
            before, current = current, original - member @ offsets
        return before, current


def _lane_sums(made: Correction, model: dict[str, Clusters]) -> Callable:
    """Per block and cluster: soft number of cells, their original and unit embeddings, and the last movement."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                original = matrix(row.original)
                before, current = made.apply(row.split, original, row.steps)
                member = _memberships(current, model[row.split], row.lane_cells, made.sigma, made.theta)
                moved = np.zeros((member.shape[1], 2))
                moved[0] = ((current - before) ** 2).sum(), (original ** 2).sum()
                sums = np.hstack([member.sum(axis=0)[:, None], moved, member.T @ original, member.T @ _unit(current)])
                yield pd.DataFrame({"split": row.split, "lane": row.lane, "cluster": np.arange(len(sums)), "sums": list(sums)})

    return run


def _cluster_sums(ridge: float) -> Callable:
    """Lane sums added up per split; for the base each lane counts less the larger it is, as only offsets are penalised."""

    def run(batches: Iterator[pd.DataFrame]) -> dict[str, np.ndarray]:
        total: dict[str, np.ndarray] = {}
        for pdf in batches:
            for split, sums in zip(pdf["split"], pdf["sums"]):
                sums = matrix(sums)
                width = (sums.shape[1] - 3) // 2
                free = ridge / (sums[:, :1] + ridge)
                found = np.hstack([sums[:, :3], sums[:, 3 + width:], free * sums[:, :1], free * sums[:, 3:3 + width]])
                total[split] = total.get(split, 0) + found
        return total

    return run


def _start(cells: DataFrame, splits: dict[str, int], n_clusters: int | None, seed: int) -> dict[str, Clusters]:
    """Centres by k-means on a bounded number of cells of each split."""
    place, model = F.pmod(F.xxhash64("cell_id"), F.lit(1 << 30)), {}
    for split, n in splits.items():
        share = min(1.0, START_CELLS / n)
        drawn = cells.where((F.col("split") == split) & (place < round(share * (1 << 30)))).select("cell_id", "embedding")
        x = _unit(matrix([r["embedding"] for r in sorted(drawn.collect(), key=lambda r: r["cell_id"])]))
        k = min(n_clusters or max(1, min(100, round(n / 30))), len(x))
        labels = kmeans(x, k, seed, n_iter=10)
        centers = np.array([x[labels == c].mean(axis=0) for c in np.unique(labels)])
        model[split] = Clusters(_unit(centers), np.ones(len(centers)))
    return model


def harmony(embedded: DataFrame, batch_col: str = "batch", n_clusters: int | None = None, sigma: float = 0.1,
            theta: float = 2.0, ridge: float = 1.0, max_rounds: int = 10, seed: int = 0,
            tolerance: float = 1e-3) -> DataFrame:
    """``embedded`` with lane effects taken out of ``embedding``, per split.

    After ``max_rounds`` corrections, or once the mean squared change falls below ``tolerance`` squared times the
    mean squared length, the embeddings stand. Cells without a lane keep theirs; an empty table stays empty.
    """
    known = embedded.where(F.col(batch_col).isNotNull()).select(
        "split", F.col(batch_col).cast("string").alias("lane"), "cell_id", "embedding")
    splits = {r["split"]: r["count"] for r in known.groupBy("split").count().collect()}
    width = embedding_length(known)
    if not splits or not width:
        return embedded
    model = _start(known, splits, n_clusters, seed)
    cells = cut_lineage(pack_cells(known, LANE).select(
        *LANE, F.transform("cells", lambda c: c["cell_id"]).alias("cell_ids"),
        F.transform("cells", lambda c: c["embedding"]).alias("original")))
    lanes = cut_lineage(cells.select(*LANE).distinct().select(
        *LANE, F.lit(None).cast("array<double>").alias("lane_cells"), F.array().cast(f"array<{STEP}>").alias("steps")))
    lane_bytes = 8 * (width + 2) * max(len(c.centers) for c in model.values()) * lanes.count() * max_rounds
    made = Correction([], ridge, sigma, theta)
    # All cells move at once; whole steps would swap the lanes of two clusters to and fro.
    pace = 1.0 / (1.0 + theta)
    for turn in range(FIRST_ROUNDS + max_rounds):
        sums = with_model(cells, lanes, LANE, lane_bytes).mapInPandas(
            _lane_sums(made, model), "split string, lane string, cluster int, sums array<double>")
        added = sums.groupBy(*LANE, "cluster").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        listed = F.sort_array(F.collect_list(F.struct("cluster", "sums")))
        added = added.groupBy(*LANE).agg(F.transform(listed, lambda e: e["sums"]).alias("sums"))
        counted = cut_lineage(lanes.join(added, LANE))
        totals = summed_arrays(counted.select("split", "sums"), _cluster_sums(ridge))
        found = {}
        for split, flat in totals.items():
            total = flat.reshape(len(model[split].centers), -1)
            length = (total.shape[1] - 4) // 2
            found[split] = (total[:, 1:3].sum(axis=0), Clusters(
                _unit(total[:, 3:3 + length]), total[:, 0],
                total[:, 4 + length:] / np.maximum(total[:, 3 + length:4 + length], 1e-12)))
        moved, norm = np.sum([f[0] for f in found.values()], axis=0)
        if made.steps and moved <= tolerance ** 2 * norm:
            break
        n = F.transform("sums", lambda s: s[0])
        steps = F.col("steps")
        if turn >= FIRST_ROUNDS:
            made = made._replace(steps=[*made.steps, {s: c._replace(base=found[s][1].base) for s, c in model.items()}])
            originals = F.flatten(F.transform("sums", lambda s: F.slice(s, 4, ((F.size(s) - 3) / 2).cast("int"))))
            steps = F.concat("steps", F.array(F.struct("lane_cells", n.alias("n"), originals.alias("totals")).cast(STEP)))
        lanes = counted.select(*LANE, F.coalesce(
            F.zip_with("lane_cells", n, lambda old, new: old + (new - old) * pace), n).alias("lane_cells"), steps.alias("steps"))
        model = {s: f[1] for s, f in found.items()}

    def correct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                _, current = made.apply(row.split, matrix(row.original), row.steps)
                yield pd.DataFrame({"split": row.split, "cell_id": row.cell_ids, "_corrected": list(current)})

    corrected = with_model(cells, lanes, LANE, lane_bytes).mapInPandas(
        correct, "split string, cell_id long, _corrected array<double>")
    return embedded.join(corrected, ["split", "cell_id"], "left").withColumn(
        "embedding", F.coalesce("_corrected", "embedding")).select(*embedded.columns)
