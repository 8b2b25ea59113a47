"""Phase 6: library-size normalisation and the log transform.

Cell totals are row-local.  The per-split median of positive totals is exact: totals
are first counted per ``(split, total)`` (map-side combined), and the percentile runs
over those weighted distinct values, so no task ever holds every cell of a split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe.operators.matrix import COUNTS_TYPE, counts_total, map_values


def split_median_totals(cells: DataFrame, by: str = "split") -> DataFrame:
    """``split, target``: the median of the split's positive cell totals."""
    totals = cells.select(by, counts_total("counts").alias("_t"))
    freq = totals.groupBy(by, "_t").agg(F.count(F.lit(1)).alias("_f"))
    return freq.groupBy(by).agg(F.percentile(F.when(F.col("_t") > 0, F.col("_t")), F.lit(0.5), F.col("_f")).alias("target"))


def normalize_total(cells: DataFrame, target_sum: float | None = None, by: str = "split") -> DataFrame:
    """Scale every cell so its stored values sum to ``T``; cells of total 0 stay, without values.

    ``T`` is ``target_sum`` when given, else the median positive total of the cell's
    split.  Totals cover the genes present in ``counts`` (restrict genes first).
    """
    with_total = cells.withColumn("_total", counts_total("counts"))
    if target_sum is not None:
        with_t = with_total.withColumn("_T", F.lit(float(target_sum)))
    else:
        medians = split_median_totals(cells, by).select(by, F.col("target").alias("_T"))
        with_t = with_total.join(F.broadcast(medians), by, "left")
    filled = with_t.withColumn("counts", F.when(F.col("_total") > 0, F.col("counts")).otherwise(
        F.array().cast(COUNTS_TYPE)))
    scaled = map_values(filled, lambda v, e: v * F.col("_T") / F.col("_total"))
    return scaled.drop("_total", "_T")


def log1p_values(cells: DataFrame) -> DataFrame:
    """``ln(1 + v)`` of every stored value (accurate for small v); zeros stay absent."""
    return map_values(cells, lambda v, e: F.log1p(v))
