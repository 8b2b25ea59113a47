"""Phase 1: per-cell quality metrics, the cell filter, its waterfall and ribosomal genes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe.functions.lookup import mask_array
from screenframe.functions.symbols import is_mito, is_ribo
from screenframe.operators.matrix import GenePanel, counts_masked_total, counts_total, keep_genes


@dataclass(frozen=True)
class CellQcParams:
    max_pct_mt: float = 20.0
    min_genes: int = 200
    max_genes: int = 10_000
    min_counts: float = 500.0
    max_counts: float = 80_000.0
    mt_mode: str = "prefix"


def flag_mito_genes(genes: DataFrame) -> DataFrame:
    """Per gene, the mitochondrial flag of each mode."""
    g = F.col("gene")
    return genes.select(
        "gene_id",
        is_mito(g, "prefix").alias("mt_prefix"),
        is_mito(g, "human").alias("mt_human"),
        is_mito(g, "other").alias("mt_other"),
        is_mito(g, "list").alias("mt_list"),
    )


def with_qc_metrics(cells: DataFrame, panel: GenePanel, mt_mode: str = "prefix") -> DataFrame:
    """Add ``n_genes``, ``total_counts``, ``mt_counts``, ``pct_counts_mt`` to each cell row.

    All genes count, ribosomal ones included.  The percentage is null for an empty cell.
    Computed inside the row: no shuffle.
    """
    mt_mask = mask_array(panel.ids_where(is_mito(F.col("gene"), mt_mode)), panel.size)
    return (
        cells.withColumn("n_genes", F.size(F.filter("counts", lambda e: e["value"] > 0)).cast("long"))
        .withColumn("total_counts", counts_total("counts"))
        .withColumn("mt_counts", counts_masked_total(mt_mask))
        .withColumn("pct_counts_mt", F.try_divide(F.col("mt_counts") * 100.0, F.col("total_counts")))
    )


def qc_steps(p: CellQcParams):
    """The cumulative filter steps in order: (name, predicate)."""
    return [
        ("mt", F.coalesce(F.col("pct_counts_mt") <= p.max_pct_mt, F.lit(False))),
        ("min_genes", F.col("n_genes") >= p.min_genes),
        ("max_genes", F.col("n_genes") <= p.max_genes),
        ("min_counts", F.col("total_counts") >= p.min_counts),
        ("max_counts", F.col("total_counts") <= p.max_counts),
    ]


def passes_qc(p: CellQcParams):
    cond = F.lit(True)
    for _, pred in qc_steps(p):
        cond = cond & pred
    return cond


def filter_cells_qc(cells_with_metrics: DataFrame, p: CellQcParams = CellQcParams()) -> DataFrame:
    return cells_with_metrics.filter(passes_qc(p))


def cell_waterfall(cells_with_metrics: DataFrame, p: CellQcParams = CellQcParams()) -> DataFrame:
    """Cells surviving each cumulative step, from one pass over the cells."""
    steps = qc_steps(p)
    aggs = [F.count(F.lit(1)).alias("s0")]
    cond = F.lit(True)
    for i, (_, pred) in enumerate(steps, start=1):
        cond = cond & pred
        aggs.append(F.count_if(cond).alias(f"s{i}"))
    wide = cells_with_metrics.agg(*aggs)
    names = ["start"] + [n for n, _ in steps]
    stacked = wide.select(
        F.inline(
            F.array(*[
                F.struct(F.lit(i).alias("step_no"), F.lit(n).alias("step"), F.col(f"s{i}").alias("remaining"))
                for i, n in enumerate(names)
            ])
        )
    )
    return stacked.select(
        F.col("step_no").cast("int"),
        "step",
        F.col("remaining").cast("long"),
        F.coalesce(
            F.try_divide(F.col("remaining") * 100.0, F.first("remaining").over(_whole_order())),
            F.lit(0.0),
        ).alias("pct_of_start"),
    )


def _whole_order():
    from pyspark.sql import Window

    return Window.orderBy("step_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def non_ribo_gene_ids(panel: GenePanel) -> list[int]:
    return panel.ids_where(~is_ribo(F.col("gene")))


def drop_ribo_genes(cells: DataFrame, panel: GenePanel) -> tuple[DataFrame, list[int]]:
    """Remove ribosomal genes from every cell; returns the cells and the remaining gene ids."""
    keep = non_ribo_gene_ids(panel)
    return keep_genes(cells, keep, panel.size), keep
