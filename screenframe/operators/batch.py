"""Phase 7, second half: per-split batch correction by lane.

* ``batch_route`` decides per split whether correction runs and with which method.
* ``combat`` is the empirical-Bayes location/scale adjustment of gene values; its fit
  needs only per (split, batch, gene) moments, and the shrinkage iterates on that small
  table, one grouped task per (split, batch).

The correction of embeddings is in ``harmony``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe.operators.blocks import MODEL_BYTES
from screenframe.operators.confounders import dense_moments, per_group_arrays
from screenframe.operators.ranking import broadcast_if_small
from screenframe.session import cut_lineage

METHODS = ("harmony", "combat")


def batch_route(cells: DataFrame, enabled: bool = True, method: str = "harmony", batch_col: str = "batch") -> DataFrame:
    """``split, n_batches, action``: 'pass' or the method that will run for each split."""
    has_col = batch_col in cells.columns
    n = (
        cells.groupBy("split").agg(F.count_distinct(F.col(batch_col)).alias("n_batches"))
        if has_col
        else cells.select("split").distinct().withColumn("n_batches", F.lit(0))
    )
    runs = enabled and has_col and method in METHODS
    return n.select(
        "split",
        F.col("n_batches").cast("long"),
        F.when(F.lit(runs) & (F.col("n_batches") > 1), F.lit(method)).otherwise(F.lit("pass")).alias("action"),
    )


# --- ComBat ------------------------------------------------------------------------------

FIT_SCHEMA = "split string, batch string, pos int, gamma double, delta2 double"


def _eb_fit(tol: float = 1e-4, max_iter: int = 1000):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        n = pdf["n"].to_numpy(float)
        g_hat = pdf["g_hat"].to_numpy(float)
        d_hat = pdf["d_hat"].to_numpy(float)
        ok = np.isfinite(g_hat) & np.isfinite(d_hat) & (d_hat > 0)
        g_star, d_star = g_hat.copy(), np.ones_like(d_hat)
        if ok.sum() >= 2:
            gb, t2 = g_hat[ok].mean(), g_hat[ok].var(ddof=1)
            m, w = d_hat[ok].mean(), d_hat[ok].var(ddof=1)
            if t2 > 0 and w > 0:
                a = (2 * w + m * m) / w
                b = (m * w + m ** 3) / w
                sz = n * g_hat                      # Σ z over the batch
                sz2 = (n - 1) * d_hat + n * g_hat ** 2   # Σ z² over the batch
                g_old, d_old = g_hat[ok], d_hat[ok]
                nn, gh, s1, s2 = n[ok], g_hat[ok], sz[ok], sz2[ok]
                for _ in range(max_iter):
                    g_new = (nn * t2 * gh + d_old * gb) / (nn * t2 + d_old)
                    sum2 = s2 - 2 * g_new * s1 + nn * g_new ** 2
                    d_new = (b + 0.5 * sum2) / (nn / 2.0 + a - 1.0)
                    change = max(
                        np.max(np.abs(g_new - g_old) / np.maximum(np.abs(g_old), 1e-300)),
                        np.max(np.abs(d_new - d_old) / np.maximum(np.abs(d_old), 1e-300)),
                    )
                    g_old, d_old = g_new, d_new
                    if change < tol:
                        break
                g_star[ok], d_star[ok] = g_old, d_old
            else:
                d_star[ok] = d_hat[ok]
        g_star = np.where(np.isfinite(g_star), g_star, 0.0)
        return pd.DataFrame({
            "split": pdf["split"], "batch": pdf["batch"], "pos": pdf["pos"].astype("int32"),
            "gamma": g_star, "delta2": d_star,
        })

    return fit


def combat(dense_cells: DataFrame, batch_col: str = "batch") -> DataFrame:
    """ComBat-adjusted dense rows; cells without a batch pass through unchanged.

    Genes are standardised by their grand mean and pooled within-batch variance per
    split; per batch the location and scale estimates are shrunk towards the batch's
    across-gene priors; values become ``σ(z − γ*)/δ* + α``.
    """
    cells = dense_cells.withColumn("_b", F.col(batch_col).cast("string"))
    known = cells.filter(F.col("_b").isNotNull())
    mom = cut_lineage(dense_moments(known, ["split", "_b"]))
    gene = mom.groupBy("split", "pos").agg(
        F.sum("n").alias("N"), F.sum("s1").alias("S1"), F.sum("s2").alias("S2"),
        F.sum(F.col("s1") * F.col("s1") / F.col("n")).alias("within"),
    ).select(
        "split", "pos", (F.col("S1") / F.col("N")).alias("alpha"),
        F.sqrt(F.greatest(F.lit(0.0), (F.col("S2") - F.col("within")) / F.col("N"))).alias("sigma"),
    )
    gene = cut_lineage(gene)
    m = F.col("s1") / F.col("n")
    stats = mom.join(gene, ["split", "pos"]).select(
        "split", F.col("_b").alias("batch"), "pos", F.col("n").cast("double").alias("n"),
        F.when(F.col("sigma") > 0, (m - F.col("alpha")) / F.col("sigma")).alias("g_hat"),
        F.when(
            (F.col("sigma") > 0) & (F.col("n") > 1),
            (F.col("s2") - F.col("n") * m * m) / (F.col("n") - 1) / (F.col("sigma") * F.col("sigma")),
        ).alias("d_hat"),
    )
    fitted = stats.groupBy("split", "batch").applyInPandas(_eb_fit(), FIT_SCHEMA)
    batch_arrays = cut_lineage(per_group_arrays(fitted, ["split", "batch"], ["gamma", "delta2"])).withColumnRenamed(
        "batch", "_b"
    )
    gene_arrays = cut_lineage(per_group_arrays(gene, ["split"], ["alpha", "sigma"]))
    width = cells.select(F.size("dense")).first()
    lanes = broadcast_if_small(batch_arrays, MODEL_BYTES // (16 * max(1, width[0] if width else 1)))
    joined = cells.join(F.broadcast(gene_arrays), "split", "left").join(lanes, ["split", "_b"], "left")
    adjust = F.transform(
        "dense",
        lambda v, i: F.when(
            F.col("_b").isNull() | (F.col("sigma")[i] <= 0) | F.col("gamma").isNull(), v
        ).otherwise(
            F.col("sigma")[i] * ((v - F.col("alpha")[i]) / F.col("sigma")[i] - F.col("gamma")[i])
            / F.sqrt(F.col("delta2")[i]) + F.col("alpha")[i]
        ),
    )
    return joined.withColumn("dense", adjust).drop("_b", "alpha", "sigma", "gamma", "delta2")
