"""Exact ranks within groups that stay balanced when one group holds most rows.

``Window.partitionBy(group)`` sends a whole group to one task, which fails when one label
holds a third of all cells.  Here rows are range-partitioned on ``(group, order)`` so a
large group spans many partitions; each partition numbers its rows in sort order, and a
small table of per-(partition, group) counts turns local numbers into exact group ranks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenframe.session import cut_lineage

BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when a count proves it small; otherwise let the planner shuffle.

    The table is checkpointed first, so the count and the join read it once and plans
    that use it stay short.
    """
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def rank_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row within its group by ``order_cols``.

    ``order_cols`` must be unique within a group (add the key as the last tie-break).
    Group columns must not be null.
    """
    spark = df.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    named = df
    order_names = []
    for i, expr in enumerate(order_exprs):
        name = f"_ord{i}"
        named = named.withColumn(name, expr)
        order_names.append(name)
    keys = [*group_cols, *order_names]
    staged = (
        named.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # Partition ids and positions are only meaningful for one physical layout: fix it.
    staged = cut_lineage(staged)
    blocks = staged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy("_pid")
    else:
        w = Window.orderBy("_pid")
    blocks = blocks.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    # blocks holds at most (#partitions + #groups) rows.
    ranked = staged.join(broadcast_if_small(blocks), ["_pid", *group_cols], "inner")
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long")
    ).drop("_pid", "_pos", "_first", "_offset", *order_names)


def _share(draw: str) -> Column:
    """The place of a 64-bit hash in its range, from 0 to 1."""
    return F.col(draw) / F.lit(2.0 ** 64) + F.lit(0.5)


def sample_by_draw(df: DataFrame, n: int, draw: Column, keys: list[str]) -> DataFrame:
    """``n`` rows of ``df``, or all if fewer: those of the smallest hash ``draw``, ties by ``keys``.

    Hashes are even, so the count tells which share of them holds the sample with eight standard deviations to
    spare. Only that share is sorted.
    """
    enough = (n + 8 * math.sqrt(n) + 8) / max(1, df.count())
    drawn = df.withColumn("_draw", draw)
    return drawn.where(_share("_draw") <= enough).orderBy("_draw", *keys).limit(n).drop("_draw")


def draw_cuts(rows: DataFrame, group: str, key: str, wanted: DataFrame) -> DataFrame:
    """``group, place, cut``: the ``(_draw, key)`` of the first row after the ``n`` smallest of a group.

    ``rows`` have an even hash ``_draw``; ``wanted`` has ``group, place, n, n_rows``, few rows for each group. As in
    ``sample_by_draw``, only rows close to where the cut must lie are sorted. No cut is returned where all rows come before it.
    """
    slack = 4 / F.sqrt("n_rows") + 4 / F.col("n_rows")
    near = broadcast_if_small(wanted.withColumn("_low", F.col("n") / F.col("n_rows") - slack).withColumn(
        "_high", F.col("n") / F.col("n_rows") + slack))
    met = rows.select(group, key, "_draw").join(near, group)
    before = met.groupBy(group, "place").agg(F.count_if(_share("_draw") < F.col("_low")).alias("_before"))
    order = Window.partitionBy(group, "place").orderBy("_draw", key)
    close = met.where(_share("_draw").between(F.col("_low"), F.col("_high"))).withColumn("_r", F.row_number().over(order))
    return close.join(before, [group, "place"]).where(F.col("_before") + F.col("_r") == F.col("n") + 1).select(
        group, "place", F.struct("_draw", key).alias("cut"))
