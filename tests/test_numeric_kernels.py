"""The NumPy kernels that run inside grouped tasks, against brute-force versions."""

import numpy as np
import pandas as pd

from screenframe.operators.batch import _eb_fit
from screenframe.operators.features import _loess_block
from screenframe.operators.metacells import kmeans


def _brute_loess(x, y, span):
    n = len(x)
    q = int(np.floor(n * span))
    out = []
    for x0 in x:
        d = np.abs(x - x0)
        h = np.sort(d)[q - 1]
        w = np.clip(1 - (d / h) ** 3, 0, None) ** 3
        design = np.column_stack([np.ones(n), x - x0, (x - x0) ** 2])
        wm = np.diag(w)
        coef = np.linalg.pinv(design.T @ wm @ design) @ design.T @ wm @ y
        out.append(coef[0])
    return np.array(out)


def test_loess_block_matches_brute_force():
    rng = np.random.default_rng(1)
    x = np.sort(rng.uniform(-2, 2, 120))
    y = np.sin(x) + rng.normal(0, 0.1, len(x))
    fit, _ = _loess_block(0.3, len(x))
    pdf = pd.DataFrame({"gene_id": np.arange(len(x)), "pos": np.arange(len(x)), "x": x, "y": y, "own": True})
    got = fit(pdf).sort_values("gene_id")["fit"].to_numpy()
    assert np.allclose(got, _brute_loess(x, y, 0.3), atol=1e-8)


def testkmeans_recovers_separated_clusters():
    rng = np.random.default_rng(2)
    centers = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    x = np.vstack([c + rng.normal(0, 0.3, (30, 2)) for c in centers])
    labels = kmeans(x, 3, seed=42)
    for block in range(3):
        assert len(set(labels[block * 30:(block + 1) * 30])) == 1
    assert len(set(labels)) == 3


def test_eb_fit_shrinks_towards_batch_mean():
    rng = np.random.default_rng(3)
    g_hat = rng.normal(0.5, 0.3, 50)
    d_hat = rng.uniform(0.5, 1.5, 50)
    pdf = pd.DataFrame({"split": "train", "batch": "1", "pos": np.arange(50), "n": 20.0, "g_hat": g_hat, "d_hat": d_hat})
    out = _eb_fit()(pdf)
    assert np.all(np.isfinite(out["gamma"])) and np.all(out["delta2"] > 0)
    assert np.var(out["gamma"]) < np.var(g_hat)
