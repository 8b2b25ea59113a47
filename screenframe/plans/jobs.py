"""Jobs over a folder of raw screen tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that persist results write them to a fresh folder below the session's shared work
root (``spark.checkpoint.dir``) and return what was computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.operators import differential
from screenframe.operators import escapers as esc
from screenframe.operators import genes as gn
from screenframe.operators import qc
from screenframe.operators.lanes import lane_quality
from screenframe.operators.matrix import GenePanel
from screenframe.plans.triage import ScreenTriage, TriageParams
from screenframe.session import cut_lineage, new_output_dir, work_root
from screenframe.sources.screen_rows import Ingested, ingest_screen_rows, write_ingest
from screenframe.sources.tables import read_table
from screenframe.functions.histogram import histogram
from screenframe.operators import splits as sp
from screenframe.plans.end_to_end import SplitParams, process_screen
from screenframe.plans.phases import PhaseParams
from screenframe.sources.cache import cached_ingest, file_fingerprint
from screenframe.sources.dense_rows import ingest_dense_rows
from screenframe.sources.sinks import write_manifest, write_split_matrices
from screenframe.sources.store import TableStore
from screenframe.sources.tables import table_path
from screenframe.streaming.screen_stream import latest, run_stream


SCREEN_TABLES = ["screen_cells", "gene_panel", "cycle_markers"]


# --- shared builders ------------------------------------------------------------------

def load_panel(spark: SparkSession, data_dir: str) -> GenePanel:
    return GenePanel.from_table(read_table(spark, data_dir, "gene_panel"))


def load_ingest(spark: SparkSession, data_dir: str) -> Ingested:
    return ingest_screen_rows(read_table(spark, data_dir, "screen_cells"), load_panel(spark, data_dir))


def load_triage(spark: SparkSession, data_dir: str, params: TriageParams = TriageParams()) -> ScreenTriage:
    """Phases 1 to 3 over a folder, from the store that all jobs with the same input files and parameters share."""
    return ScreenTriage(lambda: load_ingest(spark, data_dir), load_panel(spark, data_dir),
                        read_table(spark, data_dir, "cycle_markers"),
                        triage_store(spark, data_dir, params), params)


def triage_store(spark: SparkSession, data_dir: str, params: TriageParams) -> TableStore:
    return shared_store(spark, "triage", data_dir, SCREEN_TABLES, params)


def shared_store(spark: SparkSession, name: str, data_dir: str, tables: list[str], *params) -> TableStore:
    """The store below the work root for these input files, as they are now, and parameters."""
    inputs = [table_path(data_dir, table) for table in tables]
    return TableStore(spark, f"{work_root(spark)}/{name}/{file_fingerprint(spark, inputs, {'params': repr(params), 'version': 2})}")


def _labels_of(cells: DataFrame) -> DataFrame:
    return cells.select(F.col("cell_id").cast("long"), F.col("perturbation").cast("string"))


# --- phase 0 --------------------------------------------------------------------------

def ingest_screen_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw sparse rows; write counts, cells and quarantine; return the counts."""
    ing = load_ingest(spark, data_dir)
    paths = write_ingest(ing, new_output_dir(spark, "ingest_screen_rows"))
    return spark.read.parquet(paths["counts"]).select(
        F.col("cell_id").cast("long"), F.col("gene_id").cast("int"), F.col("value").cast("double")
    )


def accepted_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted cell with label, batch and number of stored counts."""
    return load_ingest(spark, data_dir).cell_table().select(
        F.col("cell_id").cast("long"), "perturbation", F.col("batch").cast("long"), "n_stored"
    )


# --- phase 1 --------------------------------------------------------------------------

def flag_mito_genes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.flag_mito_genes(load_panel(spark, data_dir).genes)


def qc_cell_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_triage(spark, data_dir).cells_qc.select(
        "cell_id", "n_genes", "total_counts", "mt_counts", "pct_counts_mt"
    )


def qc_gene_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_triage(spark, data_dir)
    return gn.gene_metrics(t.cells_qc, t.panel.genes).select("gene_id", "n_cells", "total", "mean", "pct_dropout")


def filter_cells_qc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labels_of(load_triage(spark, data_dir).qc_kept)


def cell_waterfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_triage(spark, data_dir).cell_waterfall


def cell_triage_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 1: write the waterfall and the matrix without ribosomal genes; return kept cells."""
    t = load_triage(spark, data_dir)
    out = new_output_dir(spark, "cell_triage_run")
    t.cell_waterfall.write.parquet(f"{out}/cell_waterfall")
    t.cells_p1.select("cell_id", F.inline("counts")).write.parquet(f"{out}/matrix")
    return t.qc_kept.select("cell_id", "perturbation", "n_genes", "total_counts", "pct_counts_mt")


# --- phase 2 --------------------------------------------------------------------------

def control_percentile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_triage(spark, data_dir).thresholds


def filter_escapers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labels_of(load_triage(spark, data_dir).escaper_kept)


def escaper_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_triage(spark, data_dir).escaper_stats


def group_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_triage(spark, data_dir).group_sizes


def filter_small_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labels_of(load_triage(spark, data_dir).cells_p2)


def top_escapers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return esc.top_escapers(load_triage(spark, data_dir).escaper_stats, 40)


def escaper_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 2: write escaper statistics, label sizes and the matrix; return remaining cells."""
    t = load_triage(spark, data_dir)
    out = new_output_dir(spark, "escaper_run")
    t.escaper_stats.write.parquet(f"{out}/escaper_stats")
    t.group_sizes.write.parquet(f"{out}/group_sizes")
    t.cells_p2.select("cell_id", F.inline("counts")).write.parquet(f"{out}/matrix")
    return _labels_of(t.cells_p2)


# --- phase 3 --------------------------------------------------------------------------

def filter_genes_ambient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_triage(spark, data_dir)
    return t.gene_triage.status.select(F.col("gene_id").cast("int"), "n_cells", F.col("ambient").alias("passes"))


def filter_genes_adaptive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_triage(spark, data_dir)
    return t.gene_triage.status.filter("ambient").select(
        F.col("gene_id").cast("int"), "n_cells", "mean", F.col("adaptive").alias("passes")
    )


def perturbation_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_triage(spark, data_dir)
    return t.targets_p2.select("perturbation", F.col("gene_id").cast("int"))


def match_marker_genes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gn.match_marker_genes(read_table(spark, data_dir, "cycle_markers"), load_panel(spark, data_dir).genes)


def rescue_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gn.rescued_targets_frame(spark, load_triage(spark, data_dir).gene_triage)


def rescue_marker_genes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load_triage(spark, data_dir).gene_triage.rescued_markers
    return spark.createDataFrame(rows, "gene_id int, gene string")


def gene_waterfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_triage(spark, data_dir).gene_triage.waterfall


def gene_triage_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 3: write the gene waterfall, rescued targets and matrix; return kept genes."""
    t = load_triage(spark, data_dir)
    out = new_output_dir(spark, "gene_triage_run")
    t.gene_triage.waterfall.write.parquet(f"{out}/gene_waterfall")
    gn.rescued_targets_frame(spark, t.gene_triage).write.parquet(f"{out}/rescued_targets")
    t.clean_long().write.parquet(f"{out}/matrix")
    return t.kept_genes


def triage_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases 1–3: write matrix, cell and gene tables and waterfalls; return the matrix."""
    t = load_triage(spark, data_dir)
    paths = t.write(new_output_dir(spark, "triage_run"))
    return spark.read.parquet(paths["matrix"]).select(
        F.col("cell_id").cast("long"), F.col("gene_id").cast("int"), F.col("value").cast("double")
    )


def matrix_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_triage(spark, data_dir)
    return matrix_snapshot(t.clean_cells, len(t.gene_triage.kept_ids))


def matrix_snapshot(cells: DataFrame, n_genes: int) -> DataFrame:
    """Cells, genes, stored values and percent zeros of a cell-row matrix."""
    agg = cells.agg(F.count(F.lit(1)).alias("n_cells"), F.sum(F.size("counts")).alias("nnz"))
    return agg.select(
        F.col("n_cells").cast("long"),
        F.lit(n_genes).cast("long").alias("n_genes"),
        F.coalesce("nnz", F.lit(0)).cast("long").alias("nnz"),
        F.when((F.col("n_cells") == 0) | F.lit(n_genes == 0), F.lit(0.0))
        .otherwise(100.0 * (1.0 - F.coalesce("nnz", F.lit(0)) / (F.col("n_cells") * F.lit(float(n_genes)))))
        .alias("pct_zeros"),
    )


def renumber_genes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gn.renumber_genes(load_triage(spark, data_dir).kept_genes)


# --- phase 4 --------------------------------------------------------------------------



def mean_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.mean_shift(load_triage(spark, data_dir).clean_cells)


def quantile_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.quantile_bins(sp.mean_shift(load_triage(spark, data_dir).clean_cells))


def split_test_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bins = sp.quantile_bins(sp.mean_shift(load_triage(spark, data_dir).clean_cells))
    return sp.split_test_labels(bins, 42).select("perturbation", "bin", "pool")


def split_val_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bins = sp.quantile_bins(sp.mean_shift(load_triage(spark, data_dir).clean_cells))
    pool = sp.split_test_labels(bins, 42).filter(F.col("pool") == "train")
    return sp.split_val_labels(pool, 42).select("perturbation", "split")


def zero_shot_splits(spark: SparkSession, data_dir: str, seeds, name: str) -> DataFrame:
    t = load_triage(spark, data_dir)
    cells = t.clean_cells
    label_splits = sp.zero_shot_label_splits(sp.mean_shift(cells), seeds)
    members = sp.zero_shot_membership(cells, label_splits, seeds=seeds)
    out = new_output_dir(spark, name)
    write_split_matrices(members, out)
    write_manifest(label_splits, seeds, out)
    return members.select(F.col("seed").cast("int"), "split", F.col("cell_id").cast("long"))


def zero_shot_split_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified label split with seed 42; writes split matrices and the manifest."""
    return zero_shot_splits(spark, data_dir, (42,), "zero_shot_split_run")


def multi_seed_split_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-shot split for each of five seeds, each written under its own seed."""
    return zero_shot_splits(spark, data_dir, sp.DEFAULT_SEEDS, "multi_seed_split_run")


def cell_wise_split_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label's cells split into exact train / val / test shares; writes the splits."""
    members = sp.split_cell_wise(load_triage(spark, data_dir).clean_cells, 42)
    write_split_matrices(members, new_output_dir(spark, "cell_wise_split_run"))
    return members.select(F.col("seed").cast("int"), "split", F.col("cell_id").cast("long"))


def sample_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.sample_cells(load_triage(spark, data_dir).clean_cells, 100_000, 42)


def sample_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.sample_values(load_triage(spark, data_dir).clean_cells, 100_000, 42).select(
        F.col("cell_id").cast("long"), F.col("gene_id").cast("int"), F.col("value").cast("double")
    )


def report_split_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.split_summary(sp.split_cell_wise(load_triage(spark, data_dir).clean_cells, 42))


def report_shift_hist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = sp.mean_shift(load_triage(spark, data_dir).clean_cells)
    bins = histogram(scores, "score", 50).select(
        F.lit("bin").alias("kind"), F.col("bin").alias("idx"), "lo", "hi", "n"
    )
    edges = sp.bin_edges(scores, 4)
    edge_rows = spark.createDataFrame(
        [("edge", i, e, e, None) for i, e in enumerate(edges)], "kind string, idx int, lo double, hi double, n long"
    )
    return bins.unionByName(edge_rows)


# --- analyses of the clean matrix ------------------------------------------------------------

def differential_expression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every perturbation and kept gene tested against the control cells; stored for the jobs that build on it."""
    t = load_triage(spark, data_dir)
    return t.store.table("differential_expression", lambda: differential.differential_expression(
        t.clean_cells, t.kept_genes, t.p.control))


def deg_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differentially expressed genes of each perturbation and its quartile bin, to stratify splits by."""
    counts = cut_lineage(differential.deg_counts(differential_expression_job(spark, data_dir)))
    return counts.join(sp.quantile_bins(counts), "perturbation").select(
        "perturbation", F.col("score").alias("n_deg"), "bin")


def guide_knockdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each guide silences its gene, to find guides that do not work."""
    t = load_triage(spark, data_dir)
    return esc.guide_knockdown(t.flagged, t.p.control)


def lane_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequencing effort and loaded cells of each lane against the good cells of both exports."""
    t = load_triage(spark, data_dir)
    dense = ingest_dense_rows(read_table(spark, data_dir, "dense_cells"), t.panel)
    cells = [df.select("batch", "total_counts", qc.passes_qc(t.p.qc).alias("good"))
             for df in (t.cells_qc, qc.with_qc_metrics(dense.cells, t.panel, t.p.qc.mt_mode))]
    return lane_quality(cells[0].unionByName(cells[1]), read_table(spark, data_dir, "lane_runs"))


# --- other sources ----------------------------------------------------------------------



def _typed_long(df: DataFrame) -> DataFrame:
    return df.select(F.col("cell_id").cast("long"), F.col("gene_id").cast("int"), F.col("value").cast("double"))


def ingest_dense_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate dense rows; write counts, cells and quarantine; return the counts."""
    ing = ingest_dense_rows(read_table(spark, data_dir, "dense_cells"), load_panel(spark, data_dir))
    paths = write_ingest(ing, new_output_dir(spark, "ingest_dense_rows"))
    return _typed_long(spark.read.parquet(paths["counts"]))


def ingest_cached_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screen-row ingest, stored once and reused while inputs and parameters are unchanged."""
    inputs = [table_path(data_dir, "screen_cells"), table_path(data_dir, "gene_panel")]
    params = {"label_col": "gene", "batch_col": "gem_group", "idx_col": "gene_idx", "value_col": "umi", "version": 1}

    def build():
        ing = load_ingest(spark, data_dir)
        return {"counts": ing.long(), "cells": ing.cell_table(), "quarantine": ing.quarantine}

    tables, _ = cached_ingest(spark, inputs, params, build)
    return _typed_long(tables["counts"])


def screen_rows_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen rows read as a stream of files; returns the latest accepted counts."""
    source = table_path(data_dir, "screen_cells")
    rules = file_fingerprint(spark, [table_path(data_dir, "gene_panel")], {"source": source, "version": 2})
    state = f"{work_root(spark)}/screen_rows_stream_ingest/{rules}"  # a later call goes on from here
    out = run_stream(spark, source, load_panel(spark, data_dir), state)
    return _typed_long(latest(spark, out, "counts_log"))


# --- end to end -------------------------------------------------------------------------



def full_screen(spark: SparkSession, data_dir: str, out_dir: str, params: PhaseParams = PhaseParams(),
                triage: TriageParams = TriageParams(), splits: SplitParams = SplitParams(),
                table: str = "screen_cells") -> dict[str, str]:
    """``process_screen`` over the sparse ``screen_cells`` or the ``dense_cells`` of a folder."""
    shared = triage_store(spark, data_dir, triage) if table == "screen_cells" else None
    return process_screen(read_table(spark, data_dir, table), load_panel(spark, data_dir),
                          read_table(spark, data_dir, "cycle_markers"), out_dir, params, triage, splits, shared)


def full_screen_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end run with default switches; returns the saved final rows.

    The run has a folder of its own for these input files. A call after a stop goes on from the last complete table.
    """
    paths = full_screen(spark, data_dir, shared_store(spark, "full_screen_run", data_dir, SCREEN_TABLES).folder)
    frames = [spark.read.parquet(p) for p in paths.values()]
    if not frames:
        return spark.createDataFrame([], "split string, perturbation string, metacell int, gene_id int, "
                                         "mean double, n_cells_in_metacell long")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
