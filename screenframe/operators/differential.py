"""Differential expression: per perturbation and gene, a rank-sum test against the control cells.

All stored values are sorted once, by gene and value, over as many partitions as there are. Each partition counts the
control values below and at every value it holds; with the controls of the partitions before it, this gives the rank sums
of all labels at once. Zeros, which are not stored, come below all other values and are added from the cell counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from screenframe import CONTROL_LABEL
from screenframe.operators.escapers import label_table
from screenframe.operators.matrix import to_long
from screenframe.operators.normalize import normalize_total
from screenframe.session import cut_lineage

SUMS = ["n", "total", "wins", "ties"]


def _rounded(v: Column) -> Column:
    """``round(v, 9)`` of values from 0 to 700. Decimal arithmetic, which is slow, decides only close to a half."""
    units = v * 1e9
    close = F.abs(units - F.floor(units) - 0.5) < 1e-3
    return F.when(close, F.round(v, 9)).otherwise(F.floor(units + 0.5) / 1e9)


def comparable_values(cells: DataFrame, *keep: str) -> DataFrame:
    """``*keep, gene_id, value``: counts scaled to the median total of all cells, as ``ln(1 + v)`` rounded to 9 places.

    Rounding makes equal values tie.
    """
    scaled = normalize_total(cells.withColumn("_all", F.lit(0)), by="_all")
    return to_long(scaled, *keep).withColumn("value", _rounded(F.log1p("value")))


def _count_runs(rows: pd.DataFrame, control: int, below: dict[int, int]) -> pd.DataFrame:
    """Sums per label and gene over complete runs of equal values, sorted; ``below`` has the controls before, per gene."""
    gene, value = rows["gene_id"].to_numpy(), rows["value"].to_numpy()
    starts = np.flatnonzero(np.append(True, (gene[1:] != gene[:-1]) | (value[1:] != value[:-1])))
    run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
    controls = np.bincount(run, rows["label"] == control, len(starts))
    before = np.cumsum(controls) - controls
    firsts = np.flatnonzero(np.append(True, np.diff(gene[starts]) != 0))
    genes_runs = np.diff(np.append(firsts, len(starts)))
    known = rows["below"].to_numpy()[starts[firsts]]
    held = np.array([below.get(int(g), k) for g, k in zip(gene[starts[firsts]], known)])
    before += np.repeat(held - before[firsts], genes_runs)
    last = int(gene[-1])
    below.clear()
    below[last] = before[-1] + controls[-1]

    labels, names = pd.factorize(rows["label"].to_numpy())
    pair, n = np.unique(run * len(names) + labels, return_counts=True)
    run, label = pair // len(names), names[pair % len(names)]
    at, own = controls[run], label == control
    together = np.where(own, n, at + n)
    ties = together ** 3.0 - together - np.where(own, 0, at ** 3.0 - at)
    sums = pd.DataFrame({"label": label, "gene_id": gene[starts[run]], "n": n, "total": n * value[starts[run]],
                         "wins": n * (before[run] + at / 2), "ties": ties})
    return sums.groupby(["label", "gene_id"], as_index=False).sum()


def rank_sums(cells: DataFrame, control: str = CONTROL_LABEL) -> DataFrame:
    """Per label and gene with stored counts, as ``comparable_values``: their number and total, ``wins`` over stored control values, and ``ties``.

    A win counts one for each control value below and a half for each equal one. ``ties`` is what runs of equal values add
    to the sum of ``t³ - t``, for other labels beyond what the controls alone add.
    """
    parts = max(1, int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Values travel with the number of their label, which is shorter than its name.
    labels = cut_lineage(label_table(cells).select(
        "perturbation", F.row_number().over(Window.orderBy("perturbation")).alias("label")))
    own = labels.where(F.col("perturbation") == control).first()
    number = own["label"] if own else 0
    stored = comparable_values(cells.join(F.broadcast(labels), "perturbation"), "label").repartitionByRange(parts, "gene_id", "value")
    # Partition numbers mean something only for one physical layout: fix it.
    stored = cut_lineage(stored.sortWithinPartitions("gene_id", "value").withColumn("_part", F.spark_partition_id()))
    found = stored.groupBy("_part", "gene_id").agg(F.count_if(F.col("label") == number).alias("_n"))
    earlier = Window.partitionBy("gene_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    found = found.select("_part", "gene_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("below"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, below = None, {}
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            # The last run may go on in the next batch.
            open_run = (rows["gene_id"] == rows["gene_id"].iloc[-1]) & (rows["value"] == rows["value"].iloc[-1])
            waiting, rows = rows[open_run], rows[~open_run]
            if len(rows):
                yield _count_runs(rows, number, below)
        if waiting is not None:
            yield _count_runs(waiting, number, below)

    # As many rows as partitions and genes; a broadcast join leaves the order of rows as it is.
    joined = stored.join(F.broadcast(found), ["_part", "gene_id"]).select("label", "gene_id", "value", "below")
    partial = joined.mapInPandas(count, "label int, gene_id int, n long, total double, wins double, ties double")
    sums = partial.groupBy("label", "gene_id").agg(*[F.sum(c).alias(c) for c in SUMS])
    return sums.join(F.broadcast(labels), "label").drop("label")


@F.pandas_udf(DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    """Chance of a standard normal value at least as far from zero."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)))


def differential_expression(cells: DataFrame, genes: DataFrame, control: str = CONTROL_LABEL,
                            level: float = 0.05) -> DataFrame:
    """Two-sided Mann–Whitney test of every label and gene of ``genes`` against the control cells.

    ``cells`` hold raw counts. Equal values share their average rank; the normal approximation has tie-corrected variance
    and no continuity correction. ``z`` is positive where the label ranks higher. ``p_adjusted`` is
    Benjamini–Hochberg's over the genes of the label. Without control cells there is nothing to test and no row.
    """
    sizes = cut_lineage(label_table(cells))
    n_control = sizes.where(F.col("perturbation") == control).agg(F.max("n_cells")).first()[0]
    sums = cut_lineage(rank_sums(cells, control))
    controls = sums.where(F.col("perturbation") == control).select(
        "gene_id", *[F.col(c).alias(f"_{c}") for c in ("n", "total", "ties")])
    grid = sizes.where((F.col("perturbation") != control) & F.lit(bool(n_control))).crossJoin(
        F.broadcast(genes.select(F.col("gene_id").cast("int").alias("gene_id"))))  # labels × genes: the result's own rows
    met = grid.join(sums, ["perturbation", "gene_id"], "left").join(F.broadcast(controls), "gene_id", "left").na.fill(
        0, [*SUMS, "_n", "_total", "_ties"])
    size, others = F.col("n_cells").cast("double"), F.lit(float(n_control or 1))
    zeros, other_zeros, both = size - F.col("n"), others - F.col("_n"), size + others
    same = zeros + other_zeros
    wins = F.col("wins") + F.col("n") * other_zeros + zeros * other_zeros / 2
    ties = F.col("ties") + F.col("_ties") + F.pow(same, 3) - same
    spread = size * others / 12 * (both + 1 - ties / (both * (both - 1)))
    # All values equal leave nothing but rounding.
    z = F.when(spread > 1e-9 * size * others, (wins - size * others / 2) / F.sqrt(spread)).otherwise(F.lit(0.0))
    tested = met.select("perturbation", "gene_id", (F.col("total") / size - F.col("_total") / others).alias("mean_diff"),
                        z.alias("z")).withColumn("p_value", _two_sided("z"))
    rising = Window.partitionBy("perturbation").orderBy("p_value", "gene_id")
    share = F.col("p_value") * F.count("*").over(Window.partitionBy("perturbation")) / F.row_number().over(rising)
    falling = Window.partitionBy("perturbation").orderBy(F.desc("p_value"), F.desc("gene_id"))
    tested = tested.withColumn("_share", share).withColumn(
        "p_adjusted", F.least(F.lit(1.0), F.min("_share").over(falling)))
    return tested.drop("_share").withColumn("is_deg", F.col("p_adjusted") < level)


def deg_counts(tested: DataFrame) -> DataFrame:
    """``perturbation, score``: the number of differentially expressed genes of each tested label."""
    return tested.groupBy("perturbation").agg(F.count_if("is_deg").alias("score"))
