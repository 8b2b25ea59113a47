"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Vectors lie in blocks, and each block is packed into an R-tree: rows are sorted and tiled one coordinate
after the other, and every node knows the least and greatest value of each coordinate below it. With an anchor's
components these give an interval for the inner products of a whole box. A search opens the box of
the highest possible score first and leaves out boxes outside the wanted scores or strictly below the last row kept.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenframe.session import cut_lineage

#: Rows of one tree; a task holds one tree at a time.
BLOCK_ROWS = 16_384
#: Anchors that are sent to all tasks at once; more take turns.
ANCHOR_ROWS = 50_000
LEAF_ROWS = 128
FAN_OUT = 8
#: Components become whole numbers, so that scores are exact (below 2^53).
SCALE = 256


def tile_rows(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """Sort-tile-recursive order of rows: consecutive runs of ``leaf_rows`` are near each other.

    Rows are cut in two at each coordinate in turn, those that vary most first, until a tile fits a leaf.
    """
    coordinates = np.argsort(-vectors.var(axis=0), kind="stable")

    def tile(rows: np.ndarray, turn: int) -> list[np.ndarray]:
        if len(rows) <= leaf_rows:
            return [rows]
        rows = rows[np.argsort(vectors[rows, coordinates[turn % len(coordinates)]], kind="stable")]
        leaves = -(-len(rows) // leaf_rows)
        cut = (leaves + 1) // 2 * leaf_rows  # whole leaves, so that only the last one has room
        return tile(rows[:cut], turn + 1) + tile(rows[cut:], turn + 1)

    return np.concatenate(tile(np.arange(len(vectors)), 0))


class BoxTree:
    """A packed R-tree over labelled vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = tile_rows(vectors)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), LEAF_ROWS)
        #: Least and greatest coordinates of all boxes of a level, leaves first.
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def first(self, anchor_id: int, vector: np.ndarray, label: int, same_label: bool, least: np.ndarray,
              greatest: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, ids and scores of its first ``k`` rows, highest score and smallest id first.

        Only rows of the anchor's label are taken, or only those of others; never rows of the anchor's id.
        """
        positive, negative = np.maximum(vector, 0), np.minimum(vector, 0)
        found = [(np.empty(0, np.int64), np.empty(0)) for _ in least]
        floors = least.astype(float)  # what a row must score to enter a window's result
        queue = [(-np.inf, len(self.levels) - 1, 0)]
        while queue:
            upper, level, node = heapq.heappop(queue)
            if -upper < floors.min():
                break
            if level:
                low, high = self.levels[level - 1]
                children = slice(node * FAN_OUT, (node + 1) * FAN_OUT)
                most = high[children] @ positive + low[children] @ negative
                fewest = low[children] @ positive + high[children] @ negative
                wanted = ((most[:, None] >= floors) & (fewest[:, None] <= greatest)).any(axis=1)
                for i in np.flatnonzero(wanted).tolist():
                    heapq.heappush(queue, (-most[i], level - 1, node * FAN_OUT + i))
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            scores = self.vectors[rows] @ vector
            allowed = ((self.labels[rows] == label) == same_label) & (self.ids[rows] != anchor_id)
            inside = allowed[:, None] & (scores[:, None] >= floors) & (scores[:, None] <= greatest)
            for i in np.flatnonzero(inside.any(axis=0)).tolist():
                ids = np.concatenate([found[i][0], self.ids[rows][inside[:, i]]])
                score = np.concatenate([found[i][1], scores[inside[:, i]]])
                best = np.lexsort((ids, -score))[:k]
                found[i] = ids[best], score[best]
                if len(best) == k:
                    floors[i] = max(floors[i], score[best[-1]])
        return found


def _trees(batches: Iterator[pd.DataFrame]) -> Iterator[BoxTree]:
    """Trees over the rows of a partition, one for each length of vectors and ``BLOCK_ROWS`` rows."""
    waiting: dict[int, list[pd.DataFrame]] = {}
    for pdf in batches:
        for length, part in pdf.groupby(pdf["vector"].map(len)):
            waiting.setdefault(length, []).append(part)
            if sum(map(len, waiting[length])) >= BLOCK_ROWS:
                yield _tree(waiting.pop(length))
    for parts in waiting.values():
        yield _tree(parts)


def _tree(parts: list[pd.DataFrame]) -> BoxTree:
    rows = pd.concat(parts)
    return BoxTree(rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(float))


def _search(anchors, same_label: bool, k: int) -> Callable:
    """Search all trees of a partition for all anchors; a row for each anchor, place of its positive, and partner."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree in _trees(batches):
            out = []
            for anchor in anchors.value:
                if len(anchor["vector"]) != tree.vectors.shape[1]:
                    continue
                found = tree.first(anchor["id"], np.array(anchor["vector"], float), anchor["label"], same_label,
                                   np.array(anchor["least"], float), np.array(anchor["greatest"], float), k)
                for place, (ids, scores) in enumerate(found):
                    of = anchor["id"], place, anchor["positives"][place], anchor["greatest"][place]
                    out += [(*of, i, s) for i, s in zip(ids.tolist(), scores.tolist())]
            yield pd.DataFrame(out, columns=["anchor_id", "place", "positive_id", "positive_score", "id", "score"])

    return run


def _first_partners(blocks: DataFrame, anchors: DataFrame, same_label: bool, k: int, turns: int) -> DataFrame:
    """The first ``k`` partners of each anchor, or of each anchor and positive, over all blocks.

    Anchors take turns, so that no more than about ``ANCHOR_ROWS`` are on the driver and in a task.
    """
    spark, done = blocks.sparkSession, None
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    for turn in range(turns):
        rows = anchors.where(F.pmod(F.xxhash64("id"), F.lit(turns)) == turn).collect()
        shared = spark.sparkContext.broadcast([row.asDict() for row in rows])
        found = blocks.mapInPandas(_search(shared, same_label, k), "anchor_id long, place int, positive_id long, "
                                   "positive_score double, id long, score double")
        found = cut_lineage(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        shared.destroy()
        done = found if done is None else done.unionByName(found)
    return done


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank`` (from 1)``, negative_id, positive_score, negative_score``.

    A score is the inner product of vectors whose components are multiplied by 256 and rounded down. An
    anchor's positives are its first rows of the same label, by score and then smaller id. For each of them come
    the first rows of other labels that score at most as high and at least ``least_percent`` of that;
    a positive below zero has none. Rows without id, label or vector, or with null or non-finite
    components, take no part. Of anchors that repeat an id, the one with the smallest label and vector asks; among
    positives and negatives every row stands for itself. Only vectors of equal length meet. Other columns
    are ignored. An empty table gives an empty one.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    usable = usable.where("id is not null and label is not null and size(vector) > 0").where(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    usable = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE)))
    n, n_anchors = usable.agg(F.count("*"), F.count_if("is_anchor")).first()
    # Slabs of the first coordinate, so that the boxes of a block lie close together; ids part equal vectors.
    blocks = cut_lineage(usable.repartitionByRange(-(-n // BLOCK_ROWS) or 1, F.col("vector")[0], "id"))
    turns = -(-n_anchors // ANCHOR_ROWS) or 1

    anchors = cut_lineage(blocks.where("is_anchor").groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    everything = anchors.select("*", F.array(F.lit(0).cast("long")).alias("positives"),
                                F.array(F.lit(float("-inf"))).alias("least"), F.array(F.lit(float("inf"))).alias("greatest"))
    nearest = _first_partners(blocks, everything, True, positives, turns)
    windows = nearest.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("partner"), "score"))).alias("_found"))
    windows = windows.select("id", F.transform("_found", lambda p: p["partner"]).alias("positives"),
                             F.transform("_found", lambda p: p["score"] * least_percent / 100).alias("least"),
                             F.transform("_found", lambda p: p["score"]).alias("greatest"))
    mined = _first_partners(blocks, anchors.join(windows, "id"), False, negatives, turns)
    return mined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                        F.col("positive_score").cast("long").alias("positive_score"),
                        F.col("score").cast("long").alias("negative_score"))
