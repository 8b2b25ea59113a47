"""Phase 2: knock-down check of perturbed cells against control cells, and label sizes.

A label is a *target* when it equals a remaining gene symbol exactly.  Per target gene
the threshold is a percentile of that gene over all control cells, zeros included.  A
cell of a target label whose own target value exceeds the threshold is an *escaper*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenframe import CONTROL_LABEL
from screenframe.operators.matrix import counts_value_of, gene_sums, keep_genes, to_long
from screenframe.session import cut_lineage


class NoControlCells(ValueError):
    """Raised when a step needs control cells and there are none."""


def label_table(cells: DataFrame) -> DataFrame:
    """Distinct labels with their cell counts (map-side aggregated)."""
    return cells.groupBy("perturbation").agg(F.count(F.lit(1)).alias("n_cells"))


def perturbation_targets(cells: DataFrame, genes: DataFrame, control: str = CONTROL_LABEL) -> DataFrame:
    """Labels other than the control that equal a gene symbol exactly: ``perturbation, gene_id``."""
    labels = cells.select("perturbation").distinct().filter(F.col("perturbation") != control)
    return labels.join(
        F.broadcast(genes.select(F.col("gene").alias("perturbation"), "gene_id")), "perturbation", "inner"
    )


def control_percentile(
    cells: DataFrame,
    targets: DataFrame,
    genes: DataFrame,
    n_genes: int,
    percentile: float = 0.10,
    control: str = CONTROL_LABEL,
) -> DataFrame:
    """Per target gene, the linearly interpolated percentile over all control cells.

    Zeros are included as one weighted row per gene, so the exact percentile runs over
    ``(gene, value, frequency)`` triples whose number is bounded by distinct count values,
    not by the number of control cells.
    """
    controls = cells.filter(F.col("perturbation") == control)
    n_ctrl = controls.count()
    target_genes = targets.select("gene_id").distinct()
    if n_ctrl == 0:
        return genes.limit(0).select("gene_id", "gene", F.lit(0.0).alias("threshold"))
    ids = [int(r[0]) for r in target_genes.collect()]
    nonzero = (
        to_long(keep_genes(controls.select("counts"), ids, n_genes))
        .groupBy("gene_id", "value")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    per_gene = nonzero.groupBy("gene_id").agg(F.sum("freq").alias("n_nonzero"))
    zeros = (
        target_genes.join(per_gene, "gene_id", "left")
        .select("gene_id", F.lit(0.0).alias("value"), (F.lit(n_ctrl) - F.coalesce("n_nonzero", F.lit(0))).alias("freq"))
        .filter(F.col("freq") > 0)
    )
    weighted = nonzero.unionByName(zeros)
    thresholds = weighted.groupBy("gene_id").agg(
        F.percentile(F.col("value"), F.lit(percentile), F.col("freq")).alias("threshold")
    )
    return cut_lineage(thresholds.join(F.broadcast(genes.select("gene_id", "gene")), "gene_id").select(
        F.col("gene_id").cast("int"), "gene", F.col("threshold").cast("double")
    ))


def with_own_value(cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Add ``own_value``: the cell's value of the gene that its label names, null where the label is no gene.

    Stored with the cells, it lets later steps find escapers without reading any counts.
    """
    named = genes.select(F.col("gene").alias("perturbation"), F.col("gene_id").alias("_own"))
    return cells.join(F.broadcast(named), "perturbation", "left").withColumn(
        "own_value", F.when(F.col("_own").isNotNull(), counts_value_of(F.col("_own")))).drop("_own")


def escaper_rules(targets: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``perturbation, target_id, threshold`` for every target label (one row per label)."""
    return targets.join(thresholds.select("gene_id", "threshold"), "gene_id", "left").select(
        "perturbation", F.col("gene_id").alias("target_id"), "threshold"
    )


def flag_escapers(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``target_id``, ``target_value`` and ``is_escaper`` to each cell row.

    The rule table has one row per label, so the planner broadcasts it by its size; the target value is
    ``own_value`` where cells have it, else read from the row's own counts, and cells are not shuffled.
    """
    joined = cells.join(rules, "perturbation", "left")
    value = F.col("own_value") if "own_value" in cells.columns else counts_value_of(F.col("target_id"))
    return joined.withColumn(
        "target_value", F.when(F.col("target_id").isNotNull(), value)
    ).withColumn(
        "is_escaper",
        F.coalesce(F.col("target_value") > F.col("threshold"), F.lit(False)),
    )


def filter_escapers(flagged: DataFrame) -> DataFrame:
    return flagged.filter(~F.col("is_escaper")).drop(
        "target_id", "threshold", "target_value", "is_escaper", "own_value")


def escaper_stats(flagged: DataFrame, control: str = CONTROL_LABEL) -> DataFrame:
    """Per non-control label: cells, escapers, kept cells and whether the test applied."""
    return (
        flagged.filter(F.col("perturbation") != control)
        .groupBy("perturbation")
        .agg(
            F.count(F.lit(1)).alias("n_total"),
            F.count_if("is_escaper").alias("n_escaped"),
            F.max(F.col("target_id").isNotNull()).alias("_applied"),
        )
        .select(
            "perturbation",
            F.col("n_total").cast("long"),
            F.col("n_escaped").cast("long"),
            (F.col("n_total") - F.col("n_escaped")).cast("long").alias("n_kept"),
            F.when(F.col("_applied"), F.lit("filtered")).otherwise(F.lit("bypassed")).alias("status"),
        )
    )


def top_escapers(stats: DataFrame, n: int = 40) -> DataFrame:
    """The ``n`` labels with most escapers, ties by label (a small top-k report)."""
    w = Window.orderBy(F.desc("n_escaped"), F.asc("perturbation"))
    top = stats.orderBy(F.desc("n_escaped"), F.asc("perturbation")).limit(n)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "perturbation", "n_escaped", "n_total"
    )


def group_sizes(cells: DataFrame) -> DataFrame:
    """Cells per label present, ranked largest first (ties by label)."""
    w = Window.orderBy(F.desc("n_cells"), F.asc("perturbation"))
    return label_table(cells).select(
        "perturbation", F.col("n_cells").cast("long"), F.row_number().over(w).cast("int").alias("rank")
    )


def kept_labels(cells: DataFrame, min_cells: int = 50, control: str = CONTROL_LABEL) -> DataFrame:
    """``perturbation`` of the control and of every label with at least ``min_cells`` cells."""
    return label_table(cells).filter(
        (F.col("n_cells") >= min_cells) | (F.col("perturbation") == control)
    ).select("perturbation")


def guide_knockdown(flagged: DataFrame, control: str = CONTROL_LABEL) -> DataFrame:
    """Per label that names a gene and guide: its cells, the gene's mean count against that of the controls, and escapers.

    ``flagged`` comes from ``flag_escapers`` and has ``guide_id``. Cells with no guide or, joined by ``;``, several are left out,
    as no single guide explains them; all controls count. The knock-down is null where no control has the gene.
    """
    single = flagged.where(F.col("target_id").isNotNull() & F.col("guide_id").isNotNull() & ~F.contains("guide_id", F.lit(";")))
    guides = single.groupBy("perturbation", "guide_id", "target_id").agg(
        F.count("*").alias("n_cells"), F.avg("target_value").alias("mean_count"), F.count_if("is_escaper").alias("n_escaped"))
    controls = flagged.where(F.col("perturbation") == control)
    n_controls = max(1, controls.count())
    means = gene_sums(controls).select(F.col("gene_id").alias("target_id"), (F.col("total") / n_controls).alias("control_mean"))
    # One row for each gene of the panel.
    compared = guides.join(F.broadcast(means), "target_id", "left").na.fill(0.0, ["control_mean"])
    left = F.try_divide("mean_count", "control_mean")
    return compared.select("perturbation", "guide_id", "n_cells", "mean_count", "control_mean",
                           (100 * (1 - left)).alias("knockdown_pct"), "n_escaped")
