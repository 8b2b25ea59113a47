"""Operator checks on small hand-built inputs against brute-force NumPy results."""

import numpy as np
from pyspark.sql import functions as F

from screenframe.functions.quantiles import exact_percentiles
from screenframe.operators import confounders as cf
from screenframe.operators import normalize as nz
from screenframe.operators.ranking import rank_within_groups

COUNTS = "array<struct<gene_id:int,value:double>>"


def _cells(spark, rows):
    return spark.createDataFrame(rows, f"split string, cell_id long, perturbation string, batch long, counts {COUNTS}")


def test_rank_within_groups_is_exact_on_a_hot_group(spark):
    # One label holds most rows: ranks must still run 0..n-1 in order.
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, k long").repartition(5)
    got = rank_within_groups(df, ["g"], ["k"], "r").collect()
    for r in got:
        assert r["r"] == r["k"]


def test_exact_percentiles_match_numpy(spark):
    vals = [3.0, 1.0, 4.0, 1.5, 9.0, 2.6, 5.0, None]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(vals)], "g string, k long, v double")
    got = exact_percentiles(df, ["g"], "v", "k", {"q25": 0.25, "median": 0.5, "q90": 0.9}).first()
    arr = np.array([v for v in vals if v is not None])
    assert np.isclose(got["q25"], np.percentile(arr, 25))
    assert np.isclose(got["median"], np.percentile(arr, 50))
    assert np.isclose(got["q90"], np.percentile(arr, 90))


def test_normalize_total_rows_sum_to_split_median(spark):
    rows = [
        ("train", 1, "a", 1, [(0, 2.0), (3, 2.0)]),
        ("train", 2, "a", 1, [(1, 6.0)]),
        ("train", 3, "b", 2, [(2, 10.0)]),
        ("train", 4, "b", 2, []),  # an empty cell is dropped
        ("val", 5, "a", 1, [(0, 1.0)]),
    ]
    out = nz.normalize_total(_cells(spark, rows)).select("split", "cell_id", F.inline("counts"))
    sums = {(r["split"], r["cell_id"]): r["s"] for r in out.groupBy("split", "cell_id").agg(F.sum("value").alias("s")).collect()}
    assert set(sums) == {("train", 1), ("train", 2), ("train", 3), ("val", 5)}
    for (split, _), s in sums.items():
        assert np.isclose(s, 6.0 if split == "train" else 1.0)


def test_regression_residuals_are_orthogonal(spark):
    rng = np.random.default_rng(0)
    rows = []
    for c in range(40):
        vals = [(g, float(rng.integers(0, 4))) for g in range(3)]
        rows.append(("train", c, "a", 1, [(g, v) for g, v in vals if v != 0], float(c % 7) / 7 - 0.5, float(c % 11) / 11 - 0.5))
    df = spark.createDataFrame(
        rows, f"split string, cell_id long, perturbation string, batch long, counts {COUNTS}, S_score double, G2M_score double"
    )
    dense = cf.regress_covariates(df, [0, 1, 2]).dense().orderBy("cell_id").collect()
    res = np.array([r["dense"] for r in dense])
    z = np.array([[1.0, r["S_score"], r["G2M_score"]] for r in dense])
    assert np.allclose(z.T @ res, 0.0, atol=1e-8)
