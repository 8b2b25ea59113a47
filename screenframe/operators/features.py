"""Phase 5: variable-gene selection on train cells, target rescue and ghost marker genes.

Gene statistics are moment aggregates over the stored entries (map-side combined, one
row per gene per task crosses the network) with ``N`` taken from the cell count, so
absent values count as zeros.  The mean–variance trend of the Seurat v3 method is a
local quadratic regression over the gene table; it runs in gene blocks on the executors
(each block sees its own genes plus the neighbours their windows can reach), so no
gene table is fitted on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe import CONTROL_LABEL
from screenframe.operators.matrix import gene_sums, map_values, to_long
from screenframe.operators.ranking import broadcast_if_small, rank_within_groups
from screenframe.session import cut_lineage


def gene_moments(cells: DataFrame, genes: DataFrame, transform=None) -> DataFrame:
    """Per gene of ``genes``: ``n`` cells, ``mu`` and sample ``var`` over all cells, zeros included.

    ``transform(value)`` is applied to stored values first (it must map 0 to 0).
    """
    n = cells.count()
    src = map_values(cells, lambda v, e: transform(v)) if transform is not None else cells
    sums = gene_sums(src)
    nn = F.lit(float(n))
    total = F.coalesce(F.col("total"), F.lit(0.0))
    total_sq = F.coalesce(F.col("total_sq"), F.lit(0.0))
    var = F.when(nn > 1, F.greatest(F.lit(0.0), (total_sq - total * total / nn) / (nn - 1)))
    return genes.select("gene_id").join(sums, "gene_id", "left").select(
        F.col("gene_id").cast("int"),
        F.lit(n).cast("long").alias("n"),
        F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
        F.coalesce(F.try_divide(total, nn), F.lit(0.0)).alias("mu"),
        F.coalesce(var, F.lit(0.0)).alias("var"),
    )


# --- local quadratic regression (LOESS) over the gene table --------------------------

LOESS_SCHEMA = "gene_id int, fit double"


def _loess_block(span: float, n_points: int):
    q = max(1, int(np.floor(n_points * span)))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        x = pdf["x"].to_numpy(float)
        y = pdf["y"].to_numpy(float)
        own = pdf["own"].to_numpy(bool)
        out_ids = pdf["gene_id"].to_numpy()[own]
        xs = x[own]
        fits = np.empty(len(xs))
        k = min(q, len(x))
        for start in range(0, len(xs), 256):
            x0 = xs[start:start + 256][:, None]
            d = np.abs(x[None, :] - x0)
            h = np.partition(d, k - 1, axis=1)[:, k - 1]
            h = np.where(h > 0, h, 1.0)
            u = np.clip(d / h[:, None], 0.0, 1.0)
            w = (1.0 - u ** 3) ** 3
            for j in range(x0.shape[0]):
                wj = w[j]
                sel = wj > 0
                dx = x[sel] - x0[j, 0]
                sw = np.sqrt(wj[sel])
                design = np.column_stack([np.ones_like(dx), dx, dx * dx]) * sw[:, None]
                coef, *_ = np.linalg.lstsq(design, y[sel] * sw, rcond=None)
                fits[start + j] = coef[0]
        return pd.DataFrame({"gene_id": out_ids.astype("int32"), "fit": fits})

    return fit, q


def loess_fit(points: DataFrame, span: float = 0.3) -> DataFrame:
    """Fitted values of ``y`` on ``x`` by degree-2 local regression with tricube weights.

    ``points`` has ``gene_id, x, y``.  Each fit uses the ``floor(span·n)`` nearest points.
    Points are ranked by ``x``; a block of ``q`` consecutive points needs only the
    points within ``q`` positions either side, so every point is sent to at most three
    blocks and each task solves its block's fits with NumPy.
    """
    n = points.count()
    if n == 0:
        return points.sparkSession.createDataFrame([], LOESS_SCHEMA)
    fit_fn, q = _loess_block(span, n)
    ranked = rank_within_groups(points, [], ["x", "gene_id"], "pos")
    block = F.lit(q)
    lo = F.greatest(F.lit(0), F.floor((F.col("pos") - block) / block)).cast("long")
    hi = F.floor((F.col("pos") + block) / block).cast("long")
    copies = ranked.withColumn("blk", F.explode(F.sequence(lo, hi))).withColumn(
        "own", F.floor(F.col("pos") / block).cast("long") == F.col("blk")
    )
    return copies.select("blk", "gene_id", "pos", "x", "y", "own").groupBy("blk").applyInPandas(
        fit_fn, LOESS_SCHEMA
    )


# --- variable-gene flavours ----------------------------------------------------------

def _flag_top(scores: DataFrame, score_col: str, n_top: int) -> DataFrame:
    """Add ``highly_variable``: the ``n_top`` largest non-null scores, ties by gene_id."""
    scored = scores.filter(F.col(score_col).isNotNull())
    ranked = rank_within_groups(scored, [], [-F.col(score_col), "gene_id"], "_r").select(
        "gene_id", (F.col("_r") < n_top).alias("highly_variable")
    )
    return scores.join(ranked, "gene_id", "left").withColumn(
        "highly_variable", F.coalesce(F.col("highly_variable"), F.lit(False))
    )


def hvg_seurat_v3(train_cells: DataFrame, genes: DataFrame, n_top: int = 5000, span: float = 0.3) -> DataFrame:
    """Variance standardised against the fitted mean–variance trend, on raw counts.

    Returns ``gene_id, means, variances, variances_norm, highly_variable`` for every
    gene of ``genes``.  Values are clipped at ``μ + σ√N`` before the standardised
    variance is taken; genes of zero variance score 0.
    """
    mom = cut_lineage(gene_moments(train_cells, genes))
    n = train_cells.count()
    points = mom.filter(F.col("var") > 0).select(
        "gene_id", F.log10("mu").alias("x"), F.log10("var").alias("y")
    )
    trend = cut_lineage(loess_fit(points, span))
    model = mom.join(trend, "gene_id", "left").withColumn(
        "sigma", F.sqrt(F.pow(F.lit(10.0), F.col("fit")))
    ).withColumn("clip", F.col("mu") + F.col("sigma") * F.lit(float(np.sqrt(n))))
    model = cut_lineage(model)
    clips = broadcast_if_small(model.filter(F.col("fit").isNotNull()).select("gene_id", "clip"))
    clipped = (
        to_long(train_cells)
        .join(clips, "gene_id")
        .select("gene_id", F.least(F.col("value"), F.col("clip")).alias("c"))
        .groupBy("gene_id")
        .agg(F.sum("c").alias("sc"), F.sum(F.col("c") * F.col("c")).alias("sc2"))
    )
    nn = F.lit(float(n))
    mu = F.col("mu")
    norm = (nn * mu * mu + F.coalesce("sc2", F.lit(0.0)) - 2 * mu * F.coalesce("sc", F.lit(0.0))) / (
        (nn - 1) * F.col("sigma") * F.col("sigma")
    )
    scores = model.join(clipped, "gene_id", "left").select(
        "gene_id",
        F.col("mu").alias("means"),
        F.col("var").alias("variances"),
        F.when((F.col("var") > 0) & F.col("fit").isNotNull(), norm).otherwise(F.lit(0.0)).alias("variances_norm"),
    )
    return _flag_top(scores, "variances_norm", n_top)


def hvg_dispersion_seurat(train_norm: DataFrame, genes: DataFrame, n_top: int = 5000, n_bins: int = 20) -> DataFrame:
    """Log dispersion z-scored within equal-width bins of ``ln(1 + mean)``.

    Input values are log-normalised; statistics are taken on ``exp(v) − 1``.  Bins are
    right-closed with the lowest edge lowered slightly, so the minimum falls in bin 0.
    A gene alone in its bin scores 1.
    """
    mom = gene_moments(train_norm, genes, transform=F.expm1)
    disp = mom.select(
        "gene_id",
        F.log1p("mu").alias("mean_log"),
        F.when((F.col("mu") > 0) & (F.col("var") > 0), F.log(F.col("var") / F.col("mu"))).alias("dispersion"),
    )
    disp = cut_lineage(disp)
    rng = disp.agg(F.min("mean_log").alias("lo"), F.max("mean_log").alias("hi")).first()
    lo, hi = float(rng["lo"] or 0.0), float(rng["hi"] or 0.0)
    width = (hi - lo) / n_bins
    if hi == lo:
        mbin = F.lit(0)
    else:
        mbin = F.least(F.lit(n_bins - 1), F.greatest(F.lit(0), F.ceil((F.col("mean_log") - F.lit(lo)) / F.lit(width)) - 1))
    binned = disp.withColumn("mbin", mbin.cast("int"))
    stats = binned.groupBy("mbin").agg(
        F.avg("dispersion").alias("bmean"), F.stddev_samp("dispersion").alias("bsd"),
        F.count("dispersion").alias("bn"),
    )
    scores = binned.join(F.broadcast(stats), "mbin", "left").select(
        "gene_id", "mean_log", "dispersion",
        F.when(F.col("dispersion").isNull(), F.lit(None).cast("double"))
        .when(F.col("bn") == 1, F.lit(1.0))
        .otherwise(F.try_divide(F.col("dispersion") - F.col("bmean"), F.col("bsd")))
        .alias("dispersions_norm"),
    )
    return _flag_top(scores, "dispersions_norm", n_top)


def hvg_dispersion_cell_ranger(train_norm: DataFrame, genes: DataFrame, n_top: int = 5000) -> DataFrame:
    """Dispersion ``s²/μ`` normalised by the median and median absolute deviation of its bin.

    Bins are cut at the 10th, 15th, … 100th percentiles of the gene means (on
    ``exp(v) − 1``); the deviation is scaled to a normal standard deviation.
    """
    mom = cut_lineage(gene_moments(train_norm, genes, transform=F.expm1))
    qs = [p / 100.0 for p in range(10, 105, 5)]
    edges = mom.agg(F.percentile("mu", F.array(*[F.lit(q) for q in qs])).alias("e")).first()["e"] or []
    mbin = F.lit(0)
    for e in edges:
        mbin = mbin + F.when(F.col("means") > F.lit(float(e)), 1).otherwise(0)
    disp = mom.select(
        "gene_id", F.col("mu").alias("means"),
        F.when((F.col("mu") > 0) & (F.col("var") > 0), F.col("var") / F.col("mu")).alias("dispersion"),
    ).withColumn("mbin", mbin)
    med = disp.groupBy("mbin").agg(F.median("dispersion").alias("bmed"))
    dev = disp.join(F.broadcast(med), "mbin").groupBy("mbin").agg(
        F.median(F.abs(F.col("dispersion") - F.col("bmed"))).alias("bmad")
    )
    scores = disp.join(F.broadcast(med), "mbin", "left").join(F.broadcast(dev), "mbin", "left").select(
        "gene_id", "means", "dispersion",
        F.try_divide(F.col("dispersion") - F.col("bmed"), F.col("bmad") / F.lit(0.6744897501960817)).alias(
            "dispersions_norm"
        ),
    )
    return _flag_top(scores, "dispersions_norm", n_top)


# --- core and ghost gene sets ----------------------------------------------------------

def train_targets(train_cells: DataFrame, genes: DataFrame, control: str = CONTROL_LABEL) -> DataFrame:
    """``gene_id`` of genes whose symbol equals a non-control label of a train cell."""
    labels = train_cells.select("perturbation").distinct().filter(F.col("perturbation") != control)
    return genes.select("gene_id", F.col("gene").alias("perturbation")).join(
        broadcast_if_small(labels), "perturbation", "left_semi"
    ).select("gene_id")


def rescue_train_targets(hvg: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per gene in HVG or train targets: ``in_hvg, is_target, rescued``."""
    h = hvg.filter("highly_variable").select("gene_id", F.lit(True).alias("in_hvg"))
    t = targets.distinct().select("gene_id", F.lit(True).alias("is_target"))
    return h.join(t, "gene_id", "full").select(
        F.col("gene_id").cast("int"),
        F.coalesce("in_hvg", F.lit(False)).alias("in_hvg"),
        F.coalesce("is_target", F.lit(False)).alias("is_target"),
        (F.coalesce("is_target", F.lit(False)) & ~F.coalesce("in_hvg", F.lit(False))).alias("rescued"),
    )


def ghost_genes(core: DataFrame, markers: DataFrame, kept_genes: DataFrame) -> DataFrame:
    """Marker genes kept by triage that are not core: ``gene_id, gene``."""
    present = kept_genes.select("gene_id", "gene").join(markers.select("gene_id").distinct(), "gene_id", "left_semi")
    return present.join(core.select("gene_id"), "gene_id", "left_anti").select(F.col("gene_id").cast("int"), "gene")


@dataclass(frozen=True)
class FeatureSet:
    table: DataFrame        # gene_id, role ('core' | 'ghost'), reason ('hvg' | 'target' | 'marker')
    ids: list[int]
    core_ids: list[int]


def feature_set(rescue: DataFrame, ghosts: DataFrame) -> FeatureSet:
    core = rescue.select(
        "gene_id", F.lit("core").alias("role"),
        F.when(F.col("in_hvg"), F.lit("hvg")).otherwise(F.lit("target")).alias("reason"),
    )
    table = cut_lineage(core.unionByName(ghosts.select("gene_id", F.lit("ghost").alias("role"), F.lit("marker").alias("reason"))))
    rows = table.select("gene_id", "role").collect()
    return FeatureSet(
        table=table,
        ids=sorted(int(r[0]) for r in rows),
        core_ids=sorted(int(r[0]) for r in rows if r[1] == "core"),
    )
