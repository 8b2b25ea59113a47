"""Document quality from its text and from the site it stands on.

A logistic classifier over surface features gives each document its own evidence. Grouped
aggregation sums that evidence by host and by path. Each host's mean is drawn towards
the global mean and each path's towards its host's, the more so the fewer documents it has; how
much is estimated from the spread between sites. A document's odds are then moved by how
much its path's posterior departs from the global mean.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenframe.session import cut_lineage

from .labelled import small_or_shuffled, text_hash, training_rows
from .texts import utf8

#: Labelled documents to learn from.
TRAINING_ROWS = 20_000
#: Characters whose share in a text tells prose from junk.
CHARACTER_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:", b"|", b"%&*#$@^~<>{}[]\\/=+_", b"\n")


def _features(text: bytes) -> list[float]:
    """Surface features of one text, each between 0 and about 1."""
    n, words = len(text), text.split()
    shares = [(n - len(text.translate(None, group))) / max(n, 1) for group in CHARACTER_GROUPS]
    repeated = sum(map(eq, words, words[1:])) / max(len(words), 1)
    distinct = len(set(words)) / max(len(words), 1)
    return [*np.sqrt(shares), repeated ** 0.5, distinct, np.log1p(len(words)) / 10]


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                max_rows: int = TRAINING_ROWS) -> list[float]:
    """Bias and weights of the classifier, from about ``max_rows`` labelled documents at most.

    Without labelled rows the classifier gives every text even odds.
    """

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([_features(t) for t in utf8(texts)], pa.list_(pa.float64()))

    rows = training_rows(docs, labels, label, max_rows).select("label", features("text")).collect()
    if not rows:
        return [0.0] * (len(_features(b"")) + 1)
    y = np.array([r[0] for r in rows])
    x = np.hstack([np.ones((len(rows), 1)), np.array([r[1] for r in rows])])
    ridge = 0.1 * np.eye(x.shape[1])
    ridge[0, 0] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge @ weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, slope)
        weights -= step / max(1.0, np.abs(step).max() / 5)
    return weights.tolist()


def text_quality(weights: list[float], text: Column) -> Column:
    """Probability that a text is good by its surface alone; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([_features(t) for t in utf8(texts)]).reshape(-1, len(weights) - 1)
        return pa.array(1 / (1 + np.exp(-np.clip(weights[0] + x @ np.array(weights[1:]), -30, 30))))

    return score(text.cast("string"))


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior of these sites weighs, by the method of moments.

    The spread of the sites' means beyond what chance alone gives, against the greatest possible.
    """
    chance = F.lit(mean * (1 - mean)) / F.col("n")
    excess = F.sum(F.col("n") * ((F.col("total") / F.col("n") - mean) ** 2 - chance))
    spread = (groups.agg(excess / F.sum("n")).first()[0]) or 0.0
    return float(np.clip(mean * (1 - mean) / max(spread, 1e-6) - 1, 1, 1e4))


def _site_name(site: Column) -> Column:
    return F.coalesce(site.cast("string"), F.lit(""))


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def score_quality(docs: DataFrame, weights: list[float], host: Column, path: Column, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document its ``evidence``, the ``site`` posterior of its path, and the joint ``score``.

    ``host`` and ``path`` are columns of ``docs``; nulls form a site of their own. A site with few
    documents has a posterior close to that of the level above.
    """
    own = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), text_hash(F.col(text_col)).alias("text_hash"),
                                  _site_name(host).alias("host"), _site_name(path).alias("path"),
                                  text_quality(weights, F.col(text_col)).alias("evidence")))
    paths = cut_lineage(own.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("total")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    n, total = hosts.agg(F.sum("n"), F.sum("total")).first()
    mean = float(np.clip((total or 0.0) / (n or 1), 1e-3, 1 - 1e-3))
    by_host, by_path = _strength(hosts, mean), _strength(paths, mean)
    hosts = hosts.select("host", ((F.col("total") + by_host * mean) / (F.col("n") + by_host)).alias("host_mean"))
    sites = cut_lineage(paths.join(hosts, "host").select(
        "host", "path", ((F.col("total") + by_path * F.col("host_mean")) / (F.col("n") + by_path)).alias("site")))
    joint = _log_odds(F.col("evidence")) + _log_odds(F.col("site")) - _log_odds(F.lit(mean))
    return own.join(small_or_shuffled(sites), ["host", "path"]).select(
        "doc_id", "text_hash", "host", "path", "evidence", "site", (1 / (1 + F.exp(-joint))).alias("score"))
