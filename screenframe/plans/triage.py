"""Phases 1 to 3: raw rows to the clean count matrix of good cells and kept genes.

Every phase decision is a row-local predicate on the cell row plus a small table (labels) or a
gene-indexed constant (genes), so the matrix is scanned, never shuffled; only per-gene and per-label
aggregates cross the network. The accepted cells are stored once; what each phase decides is stored as a small
table beside them, and the matrix of phases 1 and 2 is read from the one copy through these decisions. The clean matrix, which
all later phases scan many times, is stored as well.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe import CONTROL_LABEL
from screenframe.operators import escapers as esc
from screenframe.operators import genes as gn
from screenframe.operators import qc
from screenframe.operators.matrix import GenePanel, keep_genes, to_long
from screenframe.sources.screen_rows import Ingested
from screenframe.sources.store import TableStore


@dataclass(frozen=True)
class TriageParams:
    qc: qc.CellQcParams = field(default_factory=qc.CellQcParams)
    escaper_percentile: float = 0.10
    min_group_cells: int = 50
    genes: gn.GeneFilterParams = field(default_factory=gn.GeneFilterParams)
    control: str = CONTROL_LABEL


class ScreenTriage:
    """Phases 1–3 over one ingest; each property is one table.

    ``ingest`` is called only if ``store`` does not hold the accepted cells yet, so any number of jobs and restarted runs
    over the same store share phases 0 to 3.
    """

    def __init__(self, ingest: Callable[[], Ingested], panel: GenePanel, markers: DataFrame, store: TableStore,
                 params: TriageParams = TriageParams()):
        self.ingest = ingest
        self.panel = panel
        self.markers_raw = markers
        self.store = store
        self.p = params

    # phase 1 ---------------------------------------------------------------
    @cached_property
    def cells_qc(self) -> DataFrame:
        """All accepted cells with their counts and QC metrics: the stored copy of the matrix."""
        if not self.store.has("cells"):
            cells = self.ingest().cells.unpersist()  # read only once, for the stored copy
            self.store.table("cells", lambda: esc.with_own_value(
                qc.with_qc_metrics(cells, self.panel, self.p.qc.mt_mode), self.panel.genes))
        return self.store.table("cells", lambda: self.ingest().cells)

    @cached_property
    def qc_kept(self) -> DataFrame:
        return qc.filter_cells_qc(self.cells_qc, self.p.qc)

    @cached_property
    def cell_waterfall(self) -> DataFrame:
        return qc.cell_waterfall(self.cells_qc, self.p.qc)

    @cached_property
    def remaining_gene_ids(self) -> list[int]:
        return qc.non_ribo_gene_ids(self.panel)

    @cached_property
    def genes_p1(self) -> DataFrame:
        ids = self.panel.genes.sparkSession.createDataFrame([(i,) for i in self.remaining_gene_ids], "gene_id int")
        return self.panel.genes.join(F.broadcast(ids), "gene_id", "left_semi")

    @cached_property
    def cells_p1(self) -> DataFrame:
        return keep_genes(self.qc_kept, self.remaining_gene_ids, self.panel.size)

    # phase 2 ---------------------------------------------------------------
    @cached_property
    def targets_p1(self) -> DataFrame:
        return self.store.table("targets_p1", lambda: esc.perturbation_targets(self.qc_kept, self.genes_p1, self.p.control))

    @cached_property
    def thresholds(self) -> DataFrame:
        return self.store.table("thresholds", lambda: esc.control_percentile(
            self.cells_p1, self.targets_p1, self.genes_p1, self.panel.size,
            self.p.escaper_percentile, self.p.control,
        ))

    @cached_property
    def rules(self) -> DataFrame:
        def build() -> DataFrame:
            if self.qc_kept.filter(F.col("perturbation") == self.p.control).isEmpty():
                raise esc.NoControlCells(f"no cell is labelled {self.p.control!r}; the escaper test needs controls")
            return esc.escaper_rules(self.targets_p1, self.thresholds)

        return self.store.table("escaper_rules", build)

    @cached_property
    def flagged(self) -> DataFrame:
        return esc.flag_escapers(self.cells_p1, self.rules)

    def _of_phase_2(self, flagged: DataFrame) -> DataFrame:
        labels = self.store.table("kept_labels", lambda: esc.kept_labels(
            self.escaper_kept, self.p.min_group_cells, self.p.control))
        return esc.filter_escapers(flagged).join(labels, "perturbation", "left_semi")

    @cached_property
    def escaper_stats(self) -> DataFrame:
        return self.store.table("escaper_stats", lambda: esc.escaper_stats(self.flagged, self.p.control))

    @cached_property
    def escaper_kept(self) -> DataFrame:
        return esc.filter_escapers(self.flagged)

    @cached_property
    def group_sizes(self) -> DataFrame:
        return esc.group_sizes(self.escaper_kept)

    @cached_property
    def cells_p2(self) -> DataFrame:
        return self._of_phase_2(self.flagged)

    # phase 3 ---------------------------------------------------------------
    @cached_property
    def targets_p2(self) -> DataFrame:
        return self.store.table("targets_p2", lambda: esc.perturbation_targets(self.cells_p2, self.genes_p1, self.p.control))

    @cached_property
    def markers(self) -> DataFrame:
        return gn.match_marker_genes(self.markers_raw, self.panel.genes)

    @cached_property
    def gene_triage(self) -> gn.GeneTriage:
        return gn.GeneTriage.of(self.store.table("gene_status", lambda: gn.gene_status(
            self.cells_p2, self.genes_p1, self.targets_p2, self.markers, self.p.genes)))

    @cached_property
    def kept_genes(self) -> DataFrame:
        """``gene_id, gene, status`` of the kept genes."""
        return self.gene_triage.status.filter(F.col("status").isNotNull()).select(
            F.col("gene_id").cast("int"), "gene", "status"
        )

    @cached_property
    def clean_cells(self) -> DataFrame:
        """Cells after phase 2 restricted to kept genes: the clean matrix in cell-row form, stored for all later phases."""
        # Kept genes are never ribosomal, so one filter of the counts is enough.
        return self.store.table("clean_cells", lambda: keep_genes(
            self._of_phase_2(esc.flag_escapers(self.qc_kept, self.rules)), self.gene_triage.kept_ids, self.panel.size))

    def clean_long(self) -> DataFrame:
        return to_long(self.clean_cells, "cell_id")

    def write(self, out_dir: str) -> dict[str, str]:
        """Write the clean matrix, its cell and gene tables and both waterfalls."""
        paths = {k: f"{out_dir}/{k}" for k in ("matrix", "cells", "genes", "cell_waterfall", "gene_waterfall")}
        self.clean_long().write.mode("overwrite").parquet(paths["matrix"])
        self.clean_cells.select("cell_id", "perturbation", "batch").write.mode("overwrite").parquet(paths["cells"])
        self.kept_genes.write.mode("overwrite").parquet(paths["genes"])
        self.cell_waterfall.write.mode("overwrite").parquet(paths["cell_waterfall"])
        self.gene_triage.waterfall.write.mode("overwrite").parquet(paths["gene_waterfall"])
        return paths
