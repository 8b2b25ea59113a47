"""Phases 5 to 8 over split cells: features, normalisation, confounders, metacells.

``SplitPhases`` takes the clean matrix in cell-row form with a ``split`` column (row key
``(split, cell_id)``; zero-shot controls sit in two splits), the kept genes and the
matched cell-cycle markers, and exposes each phase's table as a lazily built property.
Fits use train cells only where the method says so (variable genes, rescue, centroids);
every other statistic is taken per split. What is costly to make is kept in a table store, so a run that was
stopped goes on from there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe import CONTROL_LABEL
from screenframe.functions.lookup import mask_array
from screenframe.operators import batch as bt
from screenframe.operators import confounders as cf
from screenframe.operators import embedding as emb
from screenframe.operators import features as ft
from screenframe.operators import metacells as mc
from screenframe.operators import normalize as nz
from screenframe.operators.harmony import harmony
from screenframe.operators.matrix import keep_genes, to_long
from screenframe.operators.values import DenseValues, FittedValues, Values
from screenframe.session import new_output_dir
from screenframe.sources.store import TableStore


@dataclass(frozen=True)
class PhaseParams:
    hvg_enabled: bool = True
    hvg_method: str = "seurat_v3"
    n_top_genes: int = 5000
    rescue_targets: bool = True
    target_sum: float | None = None
    log1p: bool = True
    regress_cell_cycle: bool = True
    n_components: int = 50
    batch_enabled: bool = True
    batch_method: str = "harmony"
    metacells_enabled: bool = True
    centroids_enabled: bool = True
    cells_per_metacell: int = 10
    control: str = CONTROL_LABEL
    seed: int = 42


class SplitPhases:
    def __init__(self, split_cells: DataFrame, kept_genes: DataFrame, markers: DataFrame, n_genes: int,
                 params: PhaseParams = PhaseParams(), store: TableStore | None = None):
        self.store = store or TableStore(split_cells.sparkSession, new_output_dir(split_cells.sparkSession, "phases"))
        self.cells = split_cells
        self.kept_genes = kept_genes
        self.markers = markers
        self.n_genes = n_genes
        self.p = params

    # phase 5 ---------------------------------------------------------------
    @cached_property
    def train(self) -> DataFrame:
        return self.cells.filter(F.col("split") == "train")

    @cached_property
    def hvg(self) -> DataFrame:
        """Variable-gene statistics of the train cells (raw counts for Seurat v3)."""
        return self.store.table("variable_genes", self._variable_genes)

    def _variable_genes(self) -> DataFrame:
        genes = self.kept_genes.select("gene_id")
        if self.p.hvg_method == "seurat_v3":
            return ft.hvg_seurat_v3(self.train, genes, self.p.n_top_genes)
        train_norm = self.normalized_all_genes.filter(F.col("split") == "train")
        if self.p.hvg_method == "seurat":
            return ft.hvg_dispersion_seurat(train_norm, genes, self.p.n_top_genes)
        if self.p.hvg_method == "cell_ranger":
            return ft.hvg_dispersion_cell_ranger(train_norm, genes, self.p.n_top_genes)
        raise ValueError(f"unknown variable-gene method {self.p.hvg_method!r}")

    @cached_property
    def normalized_all_genes(self) -> DataFrame:
        out = nz.normalize_total(self.cells, self.p.target_sum)
        return nz.log1p_values(out) if self.p.log1p else out

    @cached_property
    def train_targets(self) -> DataFrame:
        if not self.p.rescue_targets:
            return self.kept_genes.select("gene_id").limit(0)
        return ft.train_targets(self.train, self.kept_genes, self.p.control)

    @cached_property
    def rescue(self) -> DataFrame:
        if not self.p.hvg_enabled:
            return self.kept_genes.select(
                F.col("gene_id").cast("int"), F.lit(True).alias("in_hvg"), F.lit(False).alias("is_target"),
                F.lit(False).alias("rescued"),
            )
        return self.store.table("core_genes", lambda: ft.rescue_train_targets(self.hvg, self.train_targets))

    @cached_property
    def ghosts(self) -> DataFrame:
        return self.store.table("ghost_genes", lambda: ft.ghost_genes(self.rescue, self.markers, self.kept_genes))

    @cached_property
    def features(self) -> ft.FeatureSet:
        return ft.feature_set(self.rescue, self.ghosts)

    @cached_property
    def featured(self) -> DataFrame:
        """Every split restricted to core and ghost genes (raw counts)."""
        return keep_genes(self.cells, self.features.ids, self.n_genes)

    def featured_long(self) -> DataFrame:
        core = F.get(mask_array(self.features.core_ids, self.n_genes), F.col("gene_id"))
        return to_long(self.featured, "split", "cell_id").withColumn("is_core", core)

    # phase 6 ---------------------------------------------------------------
    @cached_property
    def scaled_totals(self) -> DataFrame:
        return nz.normalize_total(self.featured, self.p.target_sum)

    @cached_property
    def normalized(self) -> DataFrame:
        return self.store.table("normalized", lambda: (
            nz.log1p_values(self.scaled_totals) if self.p.log1p else self.scaled_totals))

    # phase 7 ---------------------------------------------------------------
    @cached_property
    def marker_sets(self) -> tuple[list[int], list[int]]:
        rows = self.markers.collect()
        return (sorted({int(r["gene_id"]) for r in rows if r["gene_set"] == "S"}),
                sorted({int(r["gene_id"]) for r in rows if r["gene_set"] == "G2M"}))

    @cached_property
    def scored(self) -> DataFrame:
        s_ids, g_ids = self.marker_sets
        return self.store.table("scored", lambda: cf.score_cell_cycle(
            self.normalized, self.features.ids, s_ids, g_ids, seed=0))

    @cached_property
    def regressed(self) -> FittedValues:
        """Residuals; values stay as they are with regression off and in splits without a known phase."""
        known = []
        if self.p.regress_cell_cycle:
            known = [r[0] for r in self.scored.filter(F.col("phase") != "unknown").select("split").distinct().collect()]
        return cf.regress_covariates(self.scored, self.features.ids, splits=known)

    @cached_property
    def scaled(self) -> FittedValues:
        return cf.scale_clip(self.regressed)

    @cached_property
    def route(self) -> DataFrame:
        return bt.batch_route(self.cells, self.p.batch_enabled, self.p.batch_method)

    @cached_property
    def corrected_values(self) -> list[Values]:
        """Values after batch correction, each part covering the splits that take one way.

        Only splits that go to Harmony are scaled and clipped; ComBat corrects the values themselves, and
        splits without correction keep them.
        """
        splits: dict[str, list[str]] = {}
        for row in self.route.collect():
            splits.setdefault(row["action"], []).append(row["split"])
        parts: list[Values] = []
        if "harmony" in splits:
            parts.append(self.scaled.of_splits(splits["harmony"]))
        if "pass" in splits:
            parts.append(self.regressed.of_splits(splits["pass"]))
        if "combat" in splits:
            values = self.regressed.of_splits(splits["combat"])
            parts.append(DenseValues(self.store.table("combat", lambda: bt.combat(values.dense())), values.gene_ids))
        return parts

    @cached_property
    def corrected_embedding(self) -> DataFrame:
        """Cell embedding after batch correction: Harmony's own, else that of the corrected values."""
        by_harmony = [r["split"] for r in self.route.collect() if r["action"] == "harmony"]

        def build() -> DataFrame:
            parts = [emb.pca_embed(values, emb.pca_axes(values, self.p.n_components), ("perturbation", "batch"))
                     for values in self.corrected_values]
            return reduce(DataFrame.unionByName, parts)

        embedded = self.store.table("embedding", build)
        if not by_harmony:
            return embedded
        return self.store.table("corrected_embedding", lambda: harmony(
            embedded.where(F.col("split").isin(by_harmony))).unionByName(embedded.where(~F.col("split").isin(by_harmony))))

    @cached_property
    def final_long(self) -> DataFrame:
        """``split, cell_id, gene_id, value`` after phase 7, without ghost genes."""
        core = F.get(mask_array(self.features.core_ids, self.n_genes), F.col("gene_id"))
        return reduce(DataFrame.unionByName, [
            cf.dense_to_long(values.dense(), values.gene_ids, "split", "cell_id").where(core)
            for values in self.corrected_values])

    # phase 8 ---------------------------------------------------------------
    @cached_property
    def metacell_assignment(self) -> DataFrame:
        return self.store.table("metacell_assignment", lambda: mc.assign_kmeans(
            self.corrected_embedding.select("split", "perturbation", "cell_id", "embedding"),
            self.p.cells_per_metacell, self.p.seed,
        ))

    @cached_property
    def metacells(self) -> DataFrame:
        return self.store.table("metacells", lambda: reduce(DataFrame.unionByName, [
            mc.aggregate_values(values, self.metacell_assignment, self.features.core_ids)
            for values in self.corrected_values]))
