"""An embedding fitted on train cells alone, into which all other cells are placed.

Held-out cells then tell nothing about the space in which a model is judged on them, and all splits can be compared.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe.operators.confounders import regress_covariates, scale_clip
from screenframe.operators.embedding import pca_axes, pca_embed
from screenframe.operators.normalize import log1p_values, normalize_total, split_median_totals
from screenframe.session import cut_lineage


def train_fitted_embedding(cells: DataFrame, gene_ids: list[int], n_components: int = 50, train: str = "train") -> DataFrame:
    """``split, cell_id, embedding`` of all cells in the space of the split ``train``.

    ``cells`` hold raw counts of ``gene_ids`` and both cycle scores. The common total, regression coefficients, deviations and
    axes come from train cells and are applied to all splits unchanged. No row without train cells that have counts.
    """
    target = split_median_totals(cells.where(F.col("split") == train)).first()
    if target is None:
        return cells.limit(0).select("split", "cell_id", F.array().cast("array<double>").alias("embedding"))
    normalized = cut_lineage(log1p_values(normalize_total(cells, target["target"])))  # read in every pass
    fitted = scale_clip(regress_covariates(normalized.where(F.col("split") == train), gene_ids))
    axes = pca_axes(fitted, n_components)[train]
    splits = [r[0] for r in cells.select("split").distinct().collect()]
    everywhere = replace(fitted, cells=normalized, models={s: fitted.models[train] for s in splits})
    return pca_embed(everywhere, {s: axes for s in splits})
