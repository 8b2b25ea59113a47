"""Exact, linearly interpolated percentiles per group without gathering a group in one task.

Rows are ranked within their group by the skew-safe range-partitioned ranking; only the
rows at the two order statistics around each requested position are kept and combined.
Position ``q·(n − 1)`` of the ``n`` sorted values, as NumPy's default percentile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe.operators.ranking import broadcast_if_small, rank_within_groups


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str, key_col: str, qs: dict[str, float]) -> DataFrame:
    """``*group_cols, <name>...`` with the percentile ``qs[name]`` of the non-null values.

    ``key_col`` makes the order unique within a group.
    """
    v = df.select(*group_cols, key_col, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ranked = rank_within_groups(v, group_cols, ["_v", key_col], "_r")
    sizes = v.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    wanted = sizes.select(
        *group_cols,
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"), (F.lit(q) * (F.col("_n") - 1)).alias("pos")) for name, q in qs.items()
        ])).alias("_w"),
    ).select(*group_cols, "_w.q", "_w.pos").select(
        *group_cols, "q", "pos", F.floor("pos").cast("long").alias("lo"), F.ceil("pos").cast("long").alias("hi")
    )
    wanted = broadcast_if_small(wanted)
    lo = ranked.join(wanted, [*group_cols], "inner").filter(F.col("_r") == F.col("lo")).select(
        *group_cols, "q", "pos", "lo", F.col("_v").alias("vlo"))
    hi = ranked.join(wanted, [*group_cols], "inner").filter(F.col("_r") == F.col("hi")).select(
        *group_cols, "q", F.col("_v").alias("vhi"))
    both = lo.join(hi, [*group_cols, "q"])
    vals = both.select(
        *group_cols, "q", (F.col("vlo") + (F.col("pos") - F.col("lo")) * (F.col("vhi") - F.col("vlo"))).alias("val")
    )
    out = vals.groupBy(*group_cols).pivot("q", list(qs)).agg(F.first("val"))
    return sizes.select(*group_cols).join(out, group_cols, "left")
