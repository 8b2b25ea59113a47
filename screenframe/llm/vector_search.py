"""Nearest vectors by inner product with a forest of sorted hash strings.

Each tree hashes a vector to a string of bits, one for each random direction, and keeps the strings
sorted, so that all strings with a common prefix stand side by side. A query descends to its longest matches
and then ascends in all trees at once, a bit at a time, taking in what shares the shorter
prefix. It stops when a vector as near as the worst one found so far would have met the query in some tree with
the wanted probability. How far it ascends so depends on the data: little where true neighbours are
close, far where they are hardly nearer than others.

Queries and rows meet in blocks of bounded size, so no task holds more than a block of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TREES = 64
#: Chance to meet a vector as near as the last one kept; nearer ones are met more surely.
RECALL = 0.9
ROW_BLOCK = 16_384
QUERY_BLOCK = 1_024
_BITS = 32


def _hash_strings(vectors: np.ndarray, trees: int) -> np.ndarray:
    """A string of bits for each tree and vector, as an integer."""
    directions = np.random.default_rng(0).normal(size=(vectors.shape[1], trees * _BITS)).astype(np.float32)
    weights = (1 << np.arange(_BITS - 1, -1, -1, dtype=np.uint64))
    out = np.empty((trees, len(vectors)), np.uint64)
    for t in range(trees):
        out[t] = (vectors @ directions[:, t * _BITS:(t + 1) * _BITS] > 0) @ weights
    return out


class Forest:
    """Sorted hash strings of a block of vectors."""

    def __init__(self, vectors: np.ndarray, longest: float, trees: int = TREES):
        # One more component gives all vectors the same length, so that the largest inner product
        # is the smallest angle.
        self.vectors, self.longest, self.trees = vectors, longest, trees
        missing = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        self.flat = np.column_stack([vectors, missing]).astype(np.float32)
        strings = _hash_strings(self.flat, trees)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def ranges(self, queries: np.ndarray) -> np.ndarray:
        """Where the rows that share a prefix with each query begin and end: prefix length, tree, query, end."""
        strings = _hash_strings(np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32), self.trees)
        out = np.empty((_BITS + 1, self.trees, len(queries), 2), np.int64)
        for length in range(_BITS + 1):
            shift = np.uint64(_BITS - length)
            low = (strings >> shift) << shift
            high = low + (np.uint64(1) << shift)
            for t in range(self.trees):
                out[length, t, :, 0] = np.searchsorted(self.strings[t], low[t])
                out[length, t, :, 1] = np.searchsorted(self.strings[t], high[t])
        return out

    def _met(self, ranges: np.ndarray) -> np.ndarray:
        seen = np.zeros(len(self.vectors), bool)
        for order, (low, high) in zip(self.order, ranges):
            seen[order[low:high]] = True
        return np.flatnonzero(seen)

    def nearest(self, query: np.ndarray, ranges: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int,
                recall: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``k`` nearest found, without the rows ``own``."""
        counts = (ranges[:, :, 1] - ranges[:, :, 0]).sum(axis=1)
        length = int(np.flatnonzero(counts >= min(4 * k + len(own), counts[0]))[-1])
        flat = np.append(query, 0).astype(np.float32)
        norm = max(float(np.linalg.norm(query)) * self.longest, 1e-300)
        while True:
            rows = np.setdiff1d(self._met(ranges[length]), own, assume_unique=True)
            near = self.flat[rows] @ flat
            if len(rows) > k:
                worst = np.partition(near, -k)[-k]
                cosine = np.clip(worst / norm, -1, 1)
                agree = min(1 - np.arccos(cosine) / np.pi, 1 - 1e-9)
                enough = np.log1p(-(1 - recall) ** (1 / self.trees)) / np.log(agree) if agree > 0 else 0
                if length <= enough or length == 0:
                    rows = rows[near >= worst - 1e-4 * norm]
                    break
                length = min(length - 1, max(int(enough), 0))
            elif length == 0:
                break
            else:
                length -= 1
        exact = (self.vectors[rows] * query).sum(axis=1)
        best = np.lexsort((ids[rows], -exact))[:k]
        return rows[best], exact[best]


def _search_block(block: pd.DataFrame, longest: float, k: int, trees: int, recall: float) -> pd.DataFrame:
    asked = block["is_query"].to_numpy()
    rows, queries = block[~asked], block[asked]
    out = []
    if len(rows) and len(queries):
        ids, forest = rows["vec_id"].to_numpy(), Forest(np.stack(rows["vector"].to_numpy()), longest, trees)
        vectors = np.stack(queries["vector"].to_numpy())
        for start in range(0, len(queries), 128):
            ranges = forest.ranges(vectors[start:start + 128])
            for i, query_id in enumerate(queries["vec_id"].to_numpy()[start:start + 128]):
                found, score = forest.nearest(vectors[start + i], ranges[:, :, i], np.flatnonzero(ids == query_id),
                                              ids, k, recall)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found], "score": score}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` nearest rows of each query.

    Queries are the rows where ``is_query`` holds; a query never finds rows with its own id. Equal scores
    rank by the smaller id. Vectors that are null, zero, or hold nulls or non-finite numbers take no
    part, and only vectors of equal length are compared.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    vectors = rows.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(usable)
    vectors = vectors.withColumn("norm", norm).where("norm > 0")
    n, asked, longest = vectors.agg(F.count("*"), F.count_if("is_query"), F.max("norm")).first()
    row_blocks, query_blocks = -(-n // ROW_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count))

    def all_blocks(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    own = vectors.select("vec_id", "vector", F.lit(False).alias("is_query"), block(row_blocks).alias("a"),
                         all_blocks(query_blocks).alias("b"))
    queries = vectors.where("is_query").select("vec_id", "vector", "is_query", all_blocks(row_blocks).alias("a"),
                                               block(query_blocks).alias("b"))
    length = F.size("vector").alias("length")
    met = own.unionByName(queries).withColumn("length", length).groupBy("a", "b", "length").applyInPandas(
        lambda g: _search_block(g, longest, k, trees, recall), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
