"""Phase 3: gene metrics, detection filters, rescues of targets and cell-cycle markers."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenframe.operators.matrix import gene_sums


@dataclass(frozen=True)
class GeneFilterParams:
    min_cells: int = 10
    small_dataset_threshold: int = 50_000
    pct_filter: float = 0.05
    min_mean: float = 0.25
    rescue_targets: bool = True


def gene_metrics(cells: DataFrame, genes: DataFrame, n_cells: int | None = None) -> DataFrame:
    """Per gene of ``genes`` (undetected ones included): n_cells, total, mean, pct_dropout.

    ``mean`` divides by the number of cells, so absent values count as zeros.
    """
    n = cells.count() if n_cells is None else n_cells
    sums = gene_sums(cells)
    return genes.select("gene_id").join(sums, "gene_id", "left").select(
        F.col("gene_id").cast("int"),
        F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
        F.coalesce("total", F.lit(0.0)).cast("double").alias("total"),
        F.coalesce("total_sq", F.lit(0.0)).cast("double").alias("total_sq"),
        F.coalesce(F.try_divide(F.col("total"), F.lit(float(n))), F.lit(0.0)).alias("mean"),
        F.coalesce(
            F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.coalesce("n_cells", F.lit(0)), F.lit(float(n)))),
            F.lit(0.0),
        ).alias("pct_dropout"),
    )


def ambient_pass(p: GeneFilterParams):
    return F.col("n_cells") >= p.min_cells


def adaptive_pass(n_cells_total: int, p: GeneFilterParams):
    if n_cells_total < p.small_dataset_threshold:
        floor_min = math.floor(Fraction(str(p.pct_filter)) * n_cells_total)
        return F.col("n_cells") >= F.lit(floor_min)
    return F.col("mean") >= F.lit(p.min_mean)


def match_marker_genes(markers: DataFrame, genes: DataFrame) -> DataFrame:
    """``gene_set, gene_id``: markers matched to symbols ignoring case, largest id per match."""
    by_upper = genes.groupBy(F.upper("gene").alias("_u")).agg(F.max("gene_id").alias("gene_id"))
    return (
        markers.select("gene_set", F.upper("symbol").alias("_u"))
        .join(F.broadcast(by_upper), "_u")
        .select("gene_set", F.col("gene_id").cast("int"))
        .distinct()
    )


def gene_status(cells: DataFrame, genes: DataFrame, targets: DataFrame, markers: DataFrame,
                p: GeneFilterParams = GeneFilterParams()) -> DataFrame:
    """Per gene of ``genes`` its metrics over ``cells``, both filters and ``status``, null for a dropped gene."""
    n = cells.count()
    flagged = (
        gene_metrics(cells, genes, n).join(genes.select("gene_id", "gene"), "gene_id")
        .withColumn("ambient", ambient_pass(p))
        .withColumn("adaptive", F.col("ambient") & adaptive_pass(n, p))
        .join(targets.select("gene_id").distinct().withColumn("_is_target", F.lit(True)), "gene_id", "left")
        .join(markers.select("gene_id").distinct().withColumn("_is_marker", F.lit(True)), "gene_id", "left")
    )
    rescue_t = F.lit(p.rescue_targets) & F.coalesce("_is_target", F.lit(False))
    return flagged.withColumn(
        "status",
        F.when(F.col("adaptive"), F.lit("pass"))
        .when(rescue_t, F.lit("target"))
        .when(F.coalesce("_is_marker", F.lit(False)), F.lit("marker")),
    ).drop("_is_target", "_is_marker")


@dataclass(frozen=True)
class GeneTriage:
    """The decisions of a ``gene_status`` table, in lists no longer than the gene panel."""

    status: DataFrame
    kept_ids: list[int]
    rescued_targets: list[tuple[int, str]]
    rescued_markers: list[tuple[int, str]]
    waterfall: DataFrame

    @staticmethod
    def of(status: DataFrame) -> "GeneTriage":
        rows = status.select("gene_id", "gene", "ambient", "adaptive", "status").collect()
        kept = sorted(int(r["gene_id"]) for r in rows if r["status"] is not None)
        rescued_t = sorted(((int(r["gene_id"]), r["gene"]) for r in rows if r["status"] == "target"), key=lambda t: t[1].encode())
        rescued_m = sorted((int(r["gene_id"]), r["gene"]) for r in rows if r["status"] == "marker")
        counts = [
            (0, "start", len(rows)),
            (1, "ambient", sum(1 for r in rows if r["ambient"])),
            (2, "adaptive", sum(1 for r in rows if r["adaptive"])),
            (3, "rescued", len(kept)),
        ]
        waterfall = status.sparkSession.createDataFrame(counts, "step_no int, step string, remaining long")
        return GeneTriage(status, kept, rescued_t, rescued_m, waterfall)


def rescued_targets_frame(spark, triage: GeneTriage) -> DataFrame:
    rows = [(g, s, i + 1) for i, (g, s) in enumerate(triage.rescued_targets)]
    return spark.createDataFrame(rows, "gene_id int, gene string, rank int")


def renumber_genes(genes: DataFrame) -> DataFrame:
    """Export positions ``0 .. n-1`` of the kept genes in panel order."""
    w = Window.orderBy("gene_id")
    return genes.select(
        F.col("gene_id").cast("int"), "gene", (F.row_number().over(w) - 1).cast("int").alias("position")
    )
