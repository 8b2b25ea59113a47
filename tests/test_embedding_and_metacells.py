"""Projection, lane correction, regression and metacells against NumPy on small tables made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenframe.operators import batch, blocks, confounders, embedding, metacells
from screenframe.operators.harmony import harmony
from screenframe.operators.values import DenseValues, FittedValues

COUNTS = "array<struct<gene_id:int,value:double>>"


def _embedded(spark, x, split="train", label="a", lanes=None):
    lanes = lanes if lanes is not None else [None] * len(x)
    return spark.createDataFrame(
        [(split, label, i, lane, [float(v) for v in row]) for i, (row, lane) in enumerate(zip(x, lanes))],
        "split string, perturbation string, cell_id long, batch string, embedding array<double>")


def test_coordinates_match_singular_vectors(spark):
    rng = np.random.default_rng(1)
    x = {"train": rng.normal(size=(40, 6)) * np.arange(1, 7), "val": rng.normal(size=(3, 6)) + 2}
    cells = spark.createDataFrame([(s, i, row.tolist()) for s, m in x.items() for i, row in enumerate(m)],
                                  "split string, cell_id long, dense array<double>").repartition(5)
    values = DenseValues(cells, list(range(6)))
    got = embedding.pca_embed(values, embedding.pca_axes(values, 4)).collect()
    for split, m in x.items():
        v = np.linalg.svd(m, full_matrices=False)[2][:4].T
        v = v * np.sign(v[np.abs(v).argmax(axis=0), np.arange(v.shape[1])])
        found = np.array([r.embedding for r in sorted((r for r in got if r.split == split), key=lambda r: r.cell_id)])
        np.testing.assert_allclose(found, m @ v, atol=1e-8)


def test_close_eigenvalues_take_one_pass(spark):
    x = np.random.default_rng(5).normal(size=(300, 60))
    cells = spark.createDataFrame([("train", i, row.tolist()) for i, row in enumerate(x)],
                                  "split string, cell_id long, dense array<double>").repartition(3)
    values = DenseValues(cells, list(range(60)))
    want = embedding.signed(np.linalg.svd(x, full_matrices=False)[2][:4].T)
    np.testing.assert_allclose(embedding.pca_axes(values, 4, max_passes=1)["train"], want, atol=1e-8)
    np.testing.assert_allclose(embedding.pca_axes(values, 4, product_genes=0)["train"], want, atol=1e-5)


def test_lane_offset_shrinks_and_groups_stay_apart(spark):
    rng = np.random.default_rng(2)
    n = 400
    group, lane = np.arange(n) % 2, np.arange(n) // 2 % 2
    x = rng.normal(scale=0.3, size=(n, 4))
    x[:, 0] += np.where(group == 0, 5, -5)
    x[:, 1] += 5
    x[:, 2] += 2.0 * lane
    lanes = [None if i >= n - 4 else f"lane{b}" for i, b in enumerate(lane)]
    out = harmony(_embedded(spark, x, lanes=lanes), n_clusters=4, max_rounds=4)
    assert out.columns == ["split", "perturbation", "cell_id", "batch", "embedding"]
    got = np.array([r.embedding for r in out.orderBy("cell_id").collect()])
    assert got.shape == x.shape
    np.testing.assert_array_equal(got[-4:], x[-4:])  # cells without a lane
    got, group, lane = got[:-4], group[:-4], lane[:-4]
    for g in (0, 1):
        gap = got[(group == g) & (lane == 1)].mean(axis=0) - got[(group == g) & (lane == 0)].mean(axis=0)
        assert np.abs(gap).max() < 0.2
    assert got[group == 0, 0].mean() - got[group == 1, 0].mean() > 9


def test_splits_may_have_embeddings_of_other_lengths(spark):
    x = np.random.default_rng(6).normal(size=(12, 3))
    lanes = ["1", "2"] * 6
    both = _embedded(spark, x, lanes=lanes).union(_embedded(spark, x[:4, :2], split="val", lanes=lanes[:4]))
    sizes = harmony(both, max_rounds=1).groupBy("split", F.size("embedding")).count().collect()
    assert {tuple(r) for r in sizes} == {("train", 3, 12), ("val", 2, 4)}


def test_correction_of_no_cells(spark):
    assert harmony(_embedded(spark, [])).count() == 0
    assert metacells.assign_kmeans(_embedded(spark, [])).count() == 0


def test_residuals_match_least_squares(spark):
    rng = np.random.default_rng(3)
    n, ids = 30, [2, 5, 9]
    x, z = rng.poisson(1.0, size=(n, 3)).astype(float), rng.normal(size=(n, 2))
    x[:, 2] = 4.0  # a constant gene keeps its values
    rows = [("train", i, [(g, float(v)) for g, v in zip(ids, row) if v] + [(7, 1.0)], *map(float, z[i])) for i, row in enumerate(x)]
    cells = spark.createDataFrame(rows, f"split string, cell_id long, counts {COUNTS}, S_score double, G2M_score double")
    got = np.array([r.dense for r in confounders.regress_covariates(cells, ids).dense().orderBy("cell_id").collect()])
    design = np.column_stack([np.ones(n), z])
    want = x - design @ np.linalg.lstsq(design, x, rcond=None)[0]
    want[:, 2] = 4.0
    np.testing.assert_allclose(got, want, atol=1e-8)


def test_scaling_divides_by_deviation_and_caps(spark):
    x = np.array([[0.0, 5.0, -30.0], [0.0, 5.0, 1.0], [200.0, 5.0, 2.0]] + [[0.0, 5.0, 0.0]] * 200)
    rows = [("train", i, list(enumerate(r.tolist())), 0.0, 0.0) for i, r in enumerate(x)]
    cells = spark.createDataFrame(rows, f"split string, cell_id long, counts {COUNTS}, S_score double, G2M_score double")
    scaled = confounders.scale_clip(FittedValues(cells, [0, 1, 2])).dense()
    got = np.array([r.dense for r in scaled.orderBy("cell_id").collect()])
    sd = x.std(axis=0)
    np.testing.assert_allclose(got, np.minimum(x / np.where(sd > 0, sd, 1), 10.0), atol=1e-9)
    assert got.max() == 10.0 and got.min() < -10.0


def test_cycle_scores_and_phases(spark):
    rng = np.random.default_rng(4)
    x = rng.poisson(2.0, size=(25, 60)).astype(float)
    cells = spark.createDataFrame(
        [("train", i, [(g, float(v)) for g, v in enumerate(r) if v]) for i, r in enumerate(x)],
        f"split string, cell_id long, counts {COUNTS}")
    s, g2m = [1, 2, 3], [4, 5, 6, 7]
    weights = {r.gene_id: (r.w_s, r.w_g2m) for r in confounders.score_weights(cells, list(range(60)), s, g2m).collect()}
    assert [weights[g][0] for g in s] == pytest.approx([1 / 3] * 3)
    assert [weights[g][1] for g in g2m] == pytest.approx([1 / 4] * 4)
    for k in (0, 1):
        below = [w[k] for w in weights.values() if w[k] < 0]
        assert below and sum(below) == pytest.approx(-1.0)
    w = np.array([weights.get(g, (0.0, 0.0)) for g in range(60)])
    got = confounders.score_cell_cycle(cells, list(range(60)), s, g2m).orderBy("cell_id").collect()
    want = x @ w
    np.testing.assert_allclose([[r.S_score, r.G2M_score] for r in got], want, atol=1e-9)
    assert [r.phase for r in got] == ["G1" if a < 0 and b < 0 else "G2M" if b > a else "S" for a, b in want]


@pytest.mark.parametrize("n", [1, 9, 10, 25, 640, 3000])
def test_metacells_of_a_label(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 3))
    x[: n // 3] = 1.0  # a third of the cells are alike
    got = metacells.assign_kmeans(_embedded(spark, x)).collect()
    assert sorted(r.cell_id for r in got) == list(range(n))
    k = max(1, n // 10)
    used = {r.metacell for r in got}
    assert used <= set(range(k))
    assert len(used) >= k // 2


def test_metacells_follow_the_embedding(spark):
    centers = np.array([[0, 0], [100, 0], [0, 100], [100, 100]], float)
    x = np.repeat(centers, 10, axis=0) + np.random.default_rng(5).normal(size=(40, 2))
    found = {r.cell_id: r.metacell for r in metacells.assign_kmeans(_embedded(spark, x), 1).collect()}
    assert len(set(found.values())) <= 40
    coarse = metacells.assign_kmeans(_embedded(spark, x), 13).groupBy("metacell").agg(F.count("*")).count()
    assert coarse == 3


def test_metacell_means_and_centroids(spark):
    cells = spark.createDataFrame([
        ("train", 1, "non-targeting", [(0, 2.0), (1, 1.0)]), ("train", 2, "non-targeting", [(0, 4.0)]),
        ("train", 3, "non-targeting", [(2, 8.0)]), ("train", 4, "a", [(0, 6.0)]), ("train", 5, "b", [(0, 1.0), (1, 3.0)]),
        ("train", 6, "b", []), ("val", 1, "non-targeting", [(0, 50.0)]),
    ], f"split string, cell_id long, perturbation string, counts {COUNTS}")
    assignment = spark.createDataFrame([
        ("train", "non-targeting", 1, 0), ("train", "non-targeting", 2, 0), ("train", "non-targeting", 3, 1),
        ("train", "a", 4, 0), ("train", "b", 5, 0), ("train", "b", 6, 0), ("val", "non-targeting", 1, 0),
    ], "split string, perturbation string, cell_id long, metacell int")
    meta = metacells.aggregate(cells, assignment)
    assert {(r[0], r[1], r[2], r[3]): (r[4], r[5]) for r in meta.collect()} == {
        ("train", "non-targeting", 0, 0): (3.0, 2), ("train", "non-targeting", 0, 1): (0.5, 2),
        ("train", "non-targeting", 1, 2): (8.0, 1), ("train", "a", 0, 0): (6.0, 1), ("train", "b", 0, 0): (0.5, 2),
        ("train", "b", 0, 1): (1.5, 2), ("val", "non-targeting", 0, 0): (50.0, 1)}
    assert dict(metacells.control_centroid(meta).collect()) == {0: 1.5, 1: 0.25, 2: 4.0}
    assert dict(metacells.perturbed_centroid(meta).collect()) == {0: 3.25, 1: 0.75}


def test_way_through_lane_correction(spark):
    cells = spark.createDataFrame([("train", 1), ("train", 2), ("val", 1), ("val", None)], "split string, batch long")
    def way(**switches):
        return {r.split: (r.n_batches, r.action) for r in batch.batch_route(cells, **switches).collect()}
    assert way() == {"train": (2, "harmony"), "val": (1, "pass")}
    assert way(method="combat")["train"] == (2, "combat")
    assert way(enabled=False)["train"] == way(method="other")["train"] == (2, "pass")


def test_large_groups_fill_several_blocks(spark):
    packed = blocks.pack_cells(_embedded(spark, np.zeros((5000, 1))), ["split"]).select(F.size("cells")).collect()
    assert sum(r[0] for r in packed) == 5000 and max(r[0] for r in packed) < 1200
