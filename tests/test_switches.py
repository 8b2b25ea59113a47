"""Regression and batch correction that are switched off leave the values as they are."""

import pytest
from screenframe.operators.confounders import regress_covariates
from screenframe.sources.screen_rows import resolve_repeats

COUNTS = "array<struct<gene_id:int,value:double>>"


def test_values_without_regression_stay(spark):
    cells = spark.createDataFrame(
        [("train", i, [(3, float(i))], None, None) for i in (1, 2, 3, 4)],
        f"split string, cell_id long, counts {COUNTS}, S_score double, G2M_score double")
    got = {r.cell_id: list(r.dense) for r in regress_covariates(cells, [3, 7], splits=[]).dense().collect()}
    assert got == {i: [float(i), 0.0] for i in (1, 2, 3, 4)}


def test_rows_that_differ_only_in_nulls_conflict(spark):
    rows = spark.createDataFrame(
        [(1, None, "x"), (1, "x", None), (2, "x", None), (2, "x", None), (3, "y", "z")], "cell_id long, a string, b string")
    kept, conflicting = resolve_repeats(rows)
    assert sorted(r.cell_id for r in kept.collect()) == [2, 3]
    assert [r.cell_id for r in conflicting.collect()] == [1, 1]


def test_null_and_empty_arrays_conflict(spark):
    rows = spark.createDataFrame([(1, None), (1, [])], "cell_id long, a array<int>")
    assert resolve_repeats(rows)[1].count() == 2
