"""Phase 7, first half: cell-cycle scores and phases, covariate regression, scaling.

Cells arrive in cell-row form with a ``split`` column and log-normalised ``counts``.
Regression makes every value non-zero, so its output stays sparse rows with a model
(``values.FittedValues``) and is expanded only where values are used. Fits are moment aggregates (a 3 × 3
system per split, three sums per split and gene), so neither the sparse nor the dense matrix is ever shuffled.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenframe.functions.hashing import draw_order
from screenframe.functions.lookup import constant_array
from screenframe.operators.matrix import gene_sums, to_long
from screenframe.operators.values import FittedValues, SplitModel, moments
from screenframe.session import cut_lineage

PHASES = ("G1", "S", "G2M", "unknown")


# --- cell-cycle scores ---------------------------------------------------------------

def score_weights(
    cells: DataFrame, gene_ids: list[int], s_ids: list[int], g2m_ids: list[int], n_bins: int = 25, seed: int = 0
) -> DataFrame:
    """Per split and gene, the weights of the S and G2M scores: ``split, gene_id, w_s, w_g2m``.

    Genes are ranked by mean expression in the split (ties take the lowest rank) and cut
    into bins of ``round(G / (n_bins − 1))`` ranks.  From every bin holding a marker of a
    set, up to ``min(|S|, |G2M|)`` genes are drawn reproducibly; the set's own markers are
    then removed.  A marker weighs ``1/|markers|``, a drawn gene ``−1/|background|``.
    """
    n = cells.groupBy("split").agg(F.count(F.lit(1)).alias("_n"))
    grid = n.select("split", F.explode(constant_array(sorted(int(g) for g in gene_ids), "int")).alias("gene_id"))
    sums = gene_sums(cells, by=["split"]).select("split", "gene_id", "total")
    means = (
        grid.join(sums, ["split", "gene_id"], "left")
        .join(F.broadcast(n), "split")
        .select("split", "gene_id", (F.coalesce("total", F.lit(0.0)) / F.col("_n")).alias("mean"))
    )
    n_items = max(1, int(np.round(len(gene_ids) / (n_bins - 1))))
    ranked = means.withColumn(
        "cut", F.floor(F.rank().over(Window.partitionBy("split").orderBy("mean")) / F.lit(n_items)).cast("int")
    )
    s_set, g_set = set(int(g) for g in s_ids) & set(gene_ids), set(int(g) for g in g2m_ids) & set(gene_ids)
    ctrl_size = min(len(s_set), len(g_set))
    ranked = cut_lineage(ranked)
    out = None
    for name, own in (("w_s", s_set), ("w_g2m", g_set)):
        own_arr = constant_array(sorted(own), "int") if own else F.array().cast("array<int>")
        is_own = F.array_contains(own_arr, F.col("gene_id"))
        cuts = ranked.filter(is_own).select("split", "cut").distinct()
        pool = ranked.join(cuts, ["split", "cut"], "left_semi")
        w = Window.partitionBy("split", "cut").orderBy(draw_order(seed, name, F.col("gene_id")), "gene_id")
        drawn = pool.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= ctrl_size).filter(~is_own)
        n_bg = drawn.groupBy("split").agg(F.count(F.lit(1)).alias("_nb"))
        bg = drawn.join(n_bg, "split").select("split", "gene_id", (-1.0 / F.col("_nb")).alias(name))
        mk = ranked.filter(is_own).select("split", "gene_id", F.lit(1.0 / max(1, len(own))).alias(name))
        part = bg.unionByName(mk)
        out = part if out is None else out.join(part, ["split", "gene_id"], "full")
    return out.select(
        "split", "gene_id", F.coalesce("w_s", F.lit(0.0)).alias("w_s"), F.coalesce("w_g2m", F.lit(0.0)).alias("w_g2m")
    )


def score_cell_cycle(
    cells: DataFrame, gene_ids: list[int], s_ids: list[int], g2m_ids: list[int], seed: int = 0
) -> DataFrame:
    """Add ``S_score``, ``G2M_score`` and ``phase`` to each cell row.

    When either marker set has no gene among ``gene_ids`` (or a split has no background
    genes), the split's scores are 0 and every phase is ``unknown``.
    """
    present_s = set(s_ids) & set(gene_ids)
    present_g = set(g2m_ids) & set(gene_ids)
    if not present_s or not present_g:
        return cells.withColumn("S_score", F.lit(0.0)).withColumn("G2M_score", F.lit(0.0)).withColumn(
            "phase", F.lit("unknown")
        )
    weights = cut_lineage(score_weights(cells, gene_ids, s_ids, g2m_ids, seed=seed))
    every_gene = weights.select("split").distinct().withColumn(
        "gene_id", F.explode(F.sequence(F.lit(0), F.lit(max(gene_ids)))))
    by_place = every_gene.join(weights, ["split", "gene_id"], "left").na.fill(0.0, ["w_s", "w_g2m"])
    per_split = per_group_arrays(by_place.withColumnRenamed("gene_id", "pos"), ["split"], ["w_s", "w_g2m"]).select(
        "split", F.col("w_s").alias("_ws"), F.col("w_g2m").alias("_wg"),
        F.exists("w_s", lambda w: w < 0).alias("_bs"), F.exists("w_g2m", lambda w: w < 0).alias("_bg"))
    per_split = cut_lineage(per_split)

    def score(m: str) -> Column:
        return F.aggregate(
            "counts", F.lit(0.0),
            lambda acc, e: acc + F.coalesce(F.get(F.col(m), e["gene_id"]), F.lit(0.0)) * e["value"],
        )

    ok = F.coalesce(F.col("_bs") & F.col("_bg"), F.lit(False))
    scored = (
        cells.join(F.broadcast(per_split), "split", "left")
        .withColumn("S_score", F.when(ok, score("_ws")).otherwise(F.lit(0.0)))
        .withColumn("G2M_score", F.when(ok, score("_wg")).otherwise(F.lit(0.0)))
        .withColumn("phase", F.when(ok, cycle_phase(F.col("S_score"), F.col("G2M_score"))).otherwise(F.lit("unknown")))
    )
    return scored.drop("_ws", "_wg", "_bs", "_bg")


def cycle_phase(s: Column, g2m: Column) -> Column:
    """``G1`` when both scores are negative, else ``G2M`` when it is larger, else ``S``."""
    return F.when((s < 0) & (g2m < 0), F.lit("G1")).when(g2m > s, F.lit("G2M")).otherwise(F.lit("S"))


# --- regression on the two scores ----------------------------------------------------

def _pinv_table(cells: DataFrame, s: str, g: str) -> DataFrame:
    """Per split: the 9 entries of ``pinv(ZᵀZ)`` for ``Z = [1, s, g]`` (a 3 × 3 solve per split)."""
    moments = cells.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.sum(s).alias("s"), F.sum(g).alias("g"),
        F.sum(F.col(s) * F.col(s)).alias("ss"), F.sum(F.col(s) * F.col(g)).alias("sg"),
        F.sum(F.col(g) * F.col(g)).alias("gg"),
    ).collect()
    rows = []
    for r in moments:
        ztz = np.array([[r["n"], r["s"], r["g"]], [r["s"], r["ss"], r["sg"]], [r["g"], r["sg"], r["gg"]]], float)
        p = np.linalg.pinv(ztz)
        rows.append((r["split"], int(r["n"]), *[float(v) for v in p.ravel()]))
    schema = "split string, _n long, " + ", ".join(f"p{i}{j} double" for i in range(3) for j in range(3))
    return cells.sparkSession.createDataFrame(rows, schema)


def regress_covariates(cells: DataFrame, gene_ids: list[int], s: str = "S_score", g: str = "G2M_score",
                       splits: list[str] | None = None) -> FittedValues:
    """Residuals of every feature gene on ``[1, s, g]``, per split.

    A gene constant within a split keeps its values, and so does every split outside ``splits``, if given.
    """
    every, cells = cells, cells if splits is None else cells.where(F.col("split").isin(splits))
    ids = sorted(int(x) for x in gene_ids)
    pinv = F.broadcast(_pinv_table(cells, s, g))
    long = to_long(cells, "split", s, g)
    ztx = long.groupBy("split", "gene_id").agg(
        F.sum("value").alias("x0"), F.sum(F.col(s) * F.col("value")).alias("x1"),
        F.sum(F.col(g) * F.col("value")).alias("x2"), F.count(F.lit(1)).alias("cnt"),
        F.min("value").alias("mn"), F.max("value").alias("mx"),
    )
    grid = pinv.select(
        "split", "_n", *[f"p{i}{j}" for i in range(3) for j in range(3)],
        F.posexplode(constant_array(ids, "int")).alias("pos", "gene_id"),
    )
    coef = grid.join(ztx, ["split", "gene_id"], "left")
    constant = F.coalesce(F.col("cnt"), F.lit(0)).eqNullSafe(0) | (
        (F.col("cnt") == F.col("_n")) & (F.col("mn") == F.col("mx"))
    )
    x = [F.coalesce(F.col(f"x{j}"), F.lit(0.0)) for j in range(3)]
    betas = [
        F.when(constant, F.lit(0.0)).otherwise(sum((F.col(f"p{i}{j}") * x[j] for j in range(3)), F.lit(0.0))).alias(f"b{i}")
        for i in range(3)
    ]
    coef = coef.select("split", "pos", *betas)
    fits = {r["split"]: SplitModel(fit=np.array([r["b0"], r["b1"], r["b2"]]))
            for r in per_group_arrays(coef, ["split"], ["b0", "b1", "b2"]).collect()}
    return FittedValues(every, ids, fits, scores=(s, g))


def dense_moments(dense_cells: DataFrame, by: list[str]) -> DataFrame:
    """Per group of ``by`` and position: ``n``, ``s1`` = Σv, ``s2`` = Σv² (map-side combined)."""
    return dense_cells.select(*by, F.posexplode("dense").alias("pos", "v")).groupBy(*by, "pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("s1"), F.sum(F.col("v") * F.col("v")).alias("s2")
    )


def per_group_arrays(table: DataFrame, by: list[str], cols: list[str]) -> DataFrame:
    """Turn ``(*by, pos, *cols)`` rows into one row per group with a position-aligned array per column."""
    packed = table.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("pos", *cols))).alias("_p"))
    def field(name: str):
        return lambda e: e[name]

    return packed.select(*by, *[F.transform("_p", field(c)).alias(c) for c in cols])


def scale_clip(values: FittedValues, max_value: float = 10.0) -> FittedValues:
    """Divide each gene by its population standard deviation in the split (0 → 1), cap above.

    No centring and no lower cap.
    """
    models = {}
    for split, (n, total, squares) in moments(values).items():
        deviation = np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0))
        # What rounding leaves of a constant gene is no deviation.
        deviation[deviation <= 1e-7 * np.sqrt(squares / n)] = 0
        models[split] = replace(values.models.get(split, SplitModel()), scale=np.where(deviation > 0, deviation, 1.0))
    return replace(values, models=models, cap=max_value)


def dense_to_long(dense_cells: DataFrame, gene_ids: list[int], *keep: str) -> DataFrame:
    """One row per (cell, feature gene) of dense rows: ``*keep, gene_id, value``."""
    ids_arr = constant_array(sorted(int(x) for x in gene_ids), "int")
    return dense_cells.select(*keep, F.posexplode("dense").alias("_pos", "value")).select(
        *keep, F.element_at(ids_arr, F.col("_pos") + 1).alias("gene_id"), "value"
    )
