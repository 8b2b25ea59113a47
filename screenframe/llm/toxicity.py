"""Toxicity of texts by a factorisation machine over hashed terms.

Terms are words and their beginnings, which also catches inflected forms. Besides a weight, each term has a
short vector, and the inner product of two terms' vectors adds to the score when both occur:
an insult next to the mention of a group can weigh more than the two apart.
"""

from __future__ import annotations

import tempfile
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.session import cut_lineage

from .labelled import training_rows
from .texts import utf8

#: Labelled documents to learn from, and hashed terms; the model learns all of them.
TRAINING_ROWS = 20_000
BUCKETS = 1 << 20
_FACTORS = 8
_PREFIXES = (4, 5, 6)
_CACHED_WORDS = 100_000

_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def _terms(word: bytes) -> set[int]:
    """Hashed terms of one word: the word and its first letters."""
    letters = word.decode("utf-8", "replace").lower()
    starts = [letters[:k] + "*" for k in _PREFIXES if len(letters) >= k]
    return {zlib.crc32(t.encode()) % BUCKETS for t in [letters, *starts]}


def hashed_terms(text: Column) -> Column:
    """Distinct hashed terms of each text, as 32-bit integers in one binary value."""

    @F.arrow_udf("binary")
    def terms(texts: pa.Array) -> pa.Array:
        words = (set(t.translate(_LETTERS).split()) for t in utf8(texts))
        return pa.array([np.array(sorted(set().union(*map(_terms, w))), np.int32).tobytes() for w in words], pa.binary())

    return terms(text)


@dataclass(frozen=True)
class FactorizationMachine:
    """Each hashed term's weight, followed by its factors; zero for terms that were never seen."""

    bias: float
    values: np.ndarray

    def score(self, present: list[int]) -> float:
        """Probability of the label for a text with these terms."""
        values = self.values[present].astype(np.float64)
        factors = values[:, 1:]
        pairs = 0.5 * ((factors.sum(axis=0) ** 2).sum() - (factors ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + values[:, 0].sum() + pairs, -30, 30))))


def _fit(terms: np.ndarray, ends: np.ndarray, y: np.ndarray, epochs: int = 16, batch: int = 128, seed: int = 0,
         rates: tuple[float, float] = (1.0, 0.3), penalties: tuple[float, float] = (0.5, 3.0)) -> FactorizationMachine:
    """Minimise the log loss by AdaGrad on mini-batches; row ``i`` has the terms up to ``ends[i]``.

    ``rates`` and ``penalties`` on absolute values are those of weights and of factors. The penalties keep terms
    of few rows from learning these by heart. Factors start to learn at half time, from what the weights leave.
    """
    rng = np.random.default_rng(seed)
    starts = np.concatenate([[0], ends[:-1]])
    values = np.zeros((BUCKETS, 1 + _FACTORS), np.float32)
    squares = np.ones_like(values)
    last, place = np.full(BUCKETS, -1), np.zeros(BUCKETS, np.int64)
    bias, bias_square = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))), 1.0
    n_batches = -(-len(y) // batch)
    penalty = np.array([penalties[0]] + [penalties[1]] * _FACTORS) / n_batches
    for step in range(epochs * n_batches):
        if step % n_batches == 0:
            parts = np.array_split(rng.permutation(len(y)), n_batches)
        rows = parts[step % n_batches]
        found = np.concatenate([terms[starts[i]:ends[i]] for i in rows])
        row = np.repeat(np.arange(len(rows)), ends[rows] - starts[rows])
        present = np.flatnonzero(np.bincount(found, minlength=BUCKETS))
        place[present] = np.arange(len(present))
        at = place[found]
        new = present[last[present] < 0]
        values[new, 1:] = rng.normal(0, 0.01, (len(new), _FACTORS))
        last[new] = step - 1
        own = values[present].astype(np.float64)
        summed = np.stack([np.bincount(row, own[at, k], len(rows)) for k in range(1 + _FACTORS)], axis=1)
        squared = np.bincount(row, (own[:, 1:] ** 2).sum(axis=1)[at], len(rows))
        logit = bias + summed[:, 0] + 0.5 * ((summed[:, 1:] ** 2).sum(axis=1) - squared)
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[rows]
        by_term = np.bincount(at, error[row], len(present))
        slopes = [np.bincount(at, (error * summed[:, k])[row], len(present)) - by_term * own[:, k]
                  for k in range(1, 1 + _FACTORS)]
        gradient = np.stack([by_term, *slopes], axis=1)
        squares[present] += gradient ** 2
        rate = np.array([rates[0]] + [rates[1] * (2 * step >= epochs * n_batches)] * _FACTORS) / np.sqrt(squares[present])
        own -= rate * gradient
        missed = (step - last[present])[:, None]  # a term takes the penalty of all steps since its last one
        values[present] = np.sign(own) * np.maximum(0, np.abs(own) - rate * penalty * missed)
        last[present] = step
        bias_square += error.sum() ** 2
        bias -= rates[0] * error.sum() / np.sqrt(bias_square)
    return FactorizationMachine(float(bias), values)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 max_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Learn from at most about ``max_rows`` labelled documents, and from all their terms.

    The driver keeps the terms in a temporary file, so that long texts don't fill its memory.
    Without labelled rows of both kinds the score is the same for every text.
    """
    rows = cut_lineage(training_rows(docs, labels, label, max_rows).select(
        "label", hashed_terms(F.col("text")).alias("terms")))
    n, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < positive < n:
        share = min(max((positive + 0.5) / (n + 1), 0.01), 0.49)
        return FactorizationMachine(float(np.log(share / (1 - share))), np.zeros((BUCKETS, 1 + _FACTORS), np.float32))
    with tempfile.TemporaryFile() as file:
        y, sizes = np.zeros(n), np.zeros(n, np.int64)
        for i, (truth, terms) in enumerate(rows.toLocalIterator()):
            y[i], sizes[i] = truth, len(terms) // 4
            file.write(terms)
        file.flush()
        terms = np.memmap(file, np.int32, "r") if sizes.any() else np.zeros(0, np.int32)
        return _fit(terms, np.cumsum(sizes), y)


class _KnownWords(dict):
    """Terms of the words met last."""

    def __init__(self, model: FactorizationMachine):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = found = tuple(_terms(word))
        return found


@lru_cache(maxsize=2)
def _known_words(shared) -> _KnownWords:
    return _KnownWords(shared.value)


def toxicity(model: FactorizationMachine, text: Column) -> Column:
    """Score from 0 to 1 of whole texts; a null text scores as one without words."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = _known_words(shared)
        out = []
        for data in utf8(texts):
            words = set(data.translate(_LETTERS).split())
            out.append(known.model.score(sorted(set().union(*map(known.__getitem__, words)))))
        return pa.array(out, pa.float64())

    return score(text.cast("string"))
