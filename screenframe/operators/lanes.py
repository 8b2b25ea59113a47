"""Yield of capture lanes: what was sequenced and loaded against the usable cells that came out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lane_quality(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """One row for each lane of ``runs`` or ``cells``: effort, cells, and how they compare.

    ``cells`` have ``batch``, ``total_counts`` and ``good``; ``runs`` have ``gem_group``, ``sequenced_at``, ``n_reads`` and
    ``expected_cells``. Runs delivered twice count once. Reads add up over the runs of a lane; the latest run says how
    many cells were loaded. Ratios with nothing to divide by are null, and cells without a lane are left out.
    """
    runs = runs.where("gem_group is not null").dropDuplicates(["gem_group", "sequenced_at"]).groupBy("gem_group").agg(
        F.count("*").alias("n_runs"), F.sum("n_reads").alias("n_reads"),
        F.max_by("expected_cells", "sequenced_at").alias("expected_cells"))
    # Totals are counts with few distinct values, so a lane of any size gives a short list of them.
    totals = cells.where("batch is not null").groupBy(F.col("batch").cast("long").alias("gem_group"), "good", "total_counts").count()
    yields = totals.groupBy("gem_group").agg(
        F.sum("count").alias("n_cells"), F.sum(F.when(F.col("good"), F.col("count"))).alias("n_good"),
        F.percentile(F.when(F.col("good"), F.col("total_counts")), F.lit(0.5), F.col("count")).alias("median_counts"))
    both = runs.join(yields, "gem_group", "full").na.fill(0, ["n_runs", "n_cells", "n_good"])
    return both.select(
        F.col("gem_group").cast("long").alias("gem_group"), "n_runs", F.col("n_reads").cast("long").alias("n_reads"),
        F.col("expected_cells").cast("int").alias("expected_cells"), "n_cells", "n_good",
        F.try_divide(F.col("n_reads").cast("double"), "n_cells").alias("reads_per_cell"),
        F.try_divide(F.col("n_good") * F.lit(100.0), "expected_cells").alias("recovered_pct"),
        F.col("median_counts").cast("double").alias("median_counts"))
