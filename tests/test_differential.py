"""The rank-sum test against a plain calculation, on a small screen made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenframe.operators import differential

COUNTS = "array<struct<gene_id:int,value:double>>"


def _ranks(values):
    """Average ranks from 1."""
    _, at, times = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(times) - (times - 1) / 2)[at], times


def _plain(labels, x, control):
    out = {}
    for label in sorted(set(labels) - {control}):
        a, b = x[labels == label], x[labels == control]
        rows = []
        for g in range(x.shape[1]):
            ranks, times = _ranks(np.concatenate([a[:, g], b[:, g]]))
            n, m, both = len(a), len(b), len(a) + len(b)
            u = ranks[:n].sum() - n * (n + 1) / 2
            spread = n * m / 12 * (both + 1 - (times ** 3 - times).sum() / (both * (both - 1)))
            z = 0.0 if len(times) == 1 else (u - n * m / 2) / math.sqrt(spread)
            rows.append((a[:, g].mean() - b[:, g].mean(), z, math.erfc(abs(z) / math.sqrt(2))))
        p = np.array([r[2] for r in rows])
        order = np.argsort(-p, kind="stable")
        adjusted = np.empty(len(p))
        adjusted[order] = np.minimum(1, np.minimum.accumulate(p[order] * len(p) / np.arange(len(p), 0, -1)))
        out |= {(label, g): (*rows[g], adjusted[g]) for g in range(len(rows))}
    return out


@pytest.mark.parametrize("rows_in_batch", [7, 10_000])
def test_rank_sums_with_ties(spark, rows_in_batch):
    rng = np.random.default_rng(4)
    labels = np.array((["control"] * 40 + ["a"] * 25 + ["b"] * 9 + ["c"]))
    counts = rng.poisson(1.0, size=(len(labels), 12)).astype(float)
    counts[labels == "a", 3] += 4
    counts[:, 5], counts[0], counts[:, 11] = 0, 0, 2  # an undetected gene, an empty cell, and one value for most cells
    counts[41] = 0
    cells = spark.createDataFrame(
        [(i, y, [(g, v) for g, v in enumerate(row.tolist()) if v]) for i, (y, row) in enumerate(zip(labels.tolist(), counts))],
        f"cell_id long, perturbation string, counts {COUNTS}")
    totals = counts.sum(axis=1, keepdims=True)
    x = np.round(np.log1p(counts * np.median(totals[totals > 0]) / np.maximum(totals, 1)), 9)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_in_batch)
    genes = spark.range(12).toDF("gene_id")
    tested = differential.differential_expression(cells, genes, "control")
    got = {(r.perturbation, r.gene_id): (r.mean_diff, r.z, r.p_value, r.p_adjusted) for r in tested.collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = _plain(labels, x, "control")
    assert got.keys() == want.keys()
    np.testing.assert_allclose([got[k] for k in want], list(want.values()), atol=1e-7)
    scores = {r.perturbation: r.score for r in differential.deg_counts(tested).collect()}
    assert scores["a"] >= 1 and scores["c"] == 0
    assert differential.differential_expression(cells, genes, "none such").count() == 0


def test_values_are_rounded_like_decimals(spark):
    values = [0.0, 0.1234567885, 1.0000000005, 2.5e-10, 5e-10, 3.9999999995, 12.3456789014999, math.log1p(3), 650.1234567895]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    found = rows.select(differential._rounded(F.col("v")).alias("own"), F.round("v", 9).alias("decimal")).collect()
    assert all(r["own"] == r["decimal"] for r in found)
