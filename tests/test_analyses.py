"""Guides, lanes, shared shifts and the train-fitted embedding on small tables made up here."""

from datetime import datetime

import numpy as np
import pytest

from screenframe.operators import escapers, metacells
from screenframe.operators.lanes import lane_quality
from screenframe.operators.projection import train_fitted_embedding

COUNTS = "array<struct<gene_id:int,value:double>>"


def test_guides(spark):
    cells = [(1, "G0", "g1", [(0, 1.0)]), (2, "G0", "g1", []), (3, "G0", "g2", [(0, 6.0)]), (4, "G0", "g1;g2", [(0, 9.0)]),
             (5, "G0", None, []), (6, "G1", "h", [(1, 2.0)]), (7, "control", None, [(0, 4.0)]), (8, "control", "c;d", [])]
    table = spark.createDataFrame(cells, f"cell_id long, perturbation string, guide_id string, counts {COUNTS}")
    rules = spark.createDataFrame([("G0", 0, 3.0), ("G1", 1, 0.0)], "perturbation string, target_id int, threshold double")
    got = escapers.guide_knockdown(escapers.flag_escapers(table, rules), "control").collect()
    assert sorted(map(tuple, got)) == [("G0", "g1", 2, 0.5, 2.0, 75.0, 0), ("G0", "g2", 1, 6.0, 2.0, -200.0, 1),
                                       ("G1", "h", 1, 2.0, 0.0, None, 1)]


def test_lanes(spark):
    early, late = datetime(2026, 3, 1), datetime(2026, 4, 1)
    runs = spark.createDataFrame(
        [(1, late, 50, 10), (1, early, 100, 20), (1, late, 50, 10), (2, early, 7, 0)],
        "gem_group long, sequenced_at timestamp, n_reads long, expected_cells int")
    cells = spark.createDataFrame(
        [(1, 4.0, True), (1, 8.0, True), (1, 100.0, False), (3, 5.0, False), (None, 9.0, True)],
        "batch long, total_counts double, good boolean")
    assert sorted(map(tuple, lane_quality(cells, runs).collect())) == [
        (1, 2, 150, 10, 3, 2, 50.0, 20.0, 6.0), (2, 1, 7, 0, 0, 0, None, None, None), (3, 0, None, None, 1, 0, None, None, None)]


def test_shared_shift(spark):
    rng = np.random.default_rng(5)
    groups = [("train", "control", 2), ("train", "a", 3), ("train", "b", 1), ("test", "a", 2), ("val", "control", 1)]
    x = {(s, y, m): rng.poisson(1.0, 6) * 1.0 for s, y, n in groups for m in range(n)}
    rows = [(*key, g, v, 10) for key, row in x.items() for g, v in enumerate(row.tolist()) if v]
    meta = spark.createDataFrame(rows, "split string, perturbation string, metacell int, gene_id int, mean double, n_cells_in_metacell long")
    mean = {(s, y): np.mean([x[s, y, m] for m in range(n)], axis=0) for s, y, n in groups}
    c, o = mean["train", "control"], (mean["train", "a"] + mean["train", "b"]) / 2
    got = {tuple(r)[:2]: tuple(r)[2:] for r in metacells.shared_shift(meta, "control").collect()}
    assert got.keys() == {("train", "a"), ("train", "b"), ("test", "a")}
    for key, found in got.items():
        d = mean[key] - c
        want = np.linalg.norm(d), np.linalg.norm(mean[key] - o), d @ (o - c) / np.linalg.norm(d) / np.linalg.norm(o - c)
        assert found == pytest.approx(want)


def test_held_out_cells_do_not_shape_the_space(spark):
    rng = np.random.default_rng(6)
    x = rng.poisson(2.0, size=(50, 7)) * 1.0
    x[3], x[45] = 0, 0
    split, z = np.array(["train"] * 40 + ["val"] * 10), rng.normal(size=(50, 2))

    def embed(x):
        rows = [(str(s), i, [(g, v) for g, v in enumerate(r.tolist()) if v], *map(float, z[i])) for i, (s, r) in enumerate(zip(split, x))]
        cells = spark.createDataFrame(rows, f"split string, cell_id long, counts {COUNTS}, S_score double, G2M_score double")
        return np.array([r.embedding for r in train_fitted_embedding(cells, list(range(7)), 3).orderBy("cell_id").collect()])

    total = x.sum(axis=1, keepdims=True)
    y = np.log1p(x * np.median(total[:40][total[:40] > 0]) / np.maximum(total, 1))
    design = np.column_stack([np.ones(50), z])
    y -= design @ np.linalg.lstsq(design[:40], y[:40], rcond=None)[0]
    y = np.minimum(y / y[:40].std(axis=0), 10)
    v = np.linalg.svd(y[:40], full_matrices=False)[2][:3].T
    v *= np.sign(v[np.abs(v).argmax(axis=0), np.arange(3)])
    np.testing.assert_allclose(embed(x), y @ v, atol=1e-7)
