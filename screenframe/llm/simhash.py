"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are compared through pivot distance tables: each fingerprint carries its
Hamming distances to a set of reference fingerprints, and a pair whose distances to any
reference differ by more than the allowed bits is dropped unseen; the rest is verified.

To keep the pairs of a large corpus apart, fingerprints meet only where they can be close: of
``max_bits + 1`` bands one must be equal, and so again for the bands of the remaining bits. Equal
fingerprints are merged first, and a group of any size is compared in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from screenframe.session import cut_lineage

from .components import smallest_reachable
from .labelled import text_hash
from .texts import utf8

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints in one tile; a task compares two tiles at a time.
TILE = 1_000
_REFERENCES = 8


def _fingerprint(text: bytes, words_per_shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    step = min(words_per_shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - step + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, ends[step - 1:].tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit fingerprint of a whole text as a signed long; zero for a text without words.

    A-Z are lower-cased and words are what stands between ASCII white space. A bit is set if it
    is set in over half of the shingles' XXH64 hashes, repeats included.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, shingle_words) for t in utf8(texts)], pa.int64())

    return fingerprint(text.cast("string"))


def _references() -> list[int]:
    """Reference fingerprints, spread over the space by hashing their numbers."""
    return [xxhash.xxh64_intdigest(bytes([i]), 42) - (1 << 63) for i in range(_REFERENCES)]


def _distance_table(fingerprint: Column) -> Column:
    """Distances to the references, a byte each, in one long."""
    table = F.lit(0).cast("long")
    for i, reference in enumerate(_references()):
        table = table.bitwiseOR(F.shiftleft(
            F.bit_count(fingerprint.bitwiseXOR(F.lit(reference))).cast("long"), 8 * i))
    return table


def _meeting_keys(fingerprint: Column, max_bits: int) -> Column:
    """Keys of which two fingerprints within ``max_bits`` share at least one.

    A key is a band and, of the bits outside it, a smaller band, with their numbers.
    """
    def take(value: Column, start: int, width: int) -> Column:
        return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))

    def cuts(width: int) -> list[tuple[int, int]]:
        edges = [round(i * width / (max_bits + 1)) for i in range(max_bits + 2)]
        return list(zip(edges, edges[1:]))

    keys = []
    for i, (a, b) in enumerate(cuts(64)):
        band = take(fingerprint, a, b - a)
        high = F.shiftleft(F.shiftrightunsigned(fingerprint, b), a) if b < 64 else F.lit(0).cast("long")
        rest = high.bitwiseOR(take(fingerprint, 0, a)) if a else high
        for j, (c, d) in enumerate(cuts(64 - (b - a))):
            key = F.shiftleft(band, d - c).bitwiseOR(take(rest, c, d - c))
            keys.append(F.shiftleft(key, 8).bitwiseOR(F.lit(i * (max_bits + 1) + j).cast("long")))
    return F.array(*keys)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of sorted batches, cut only where the group changes."""
    held = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(x) for x in zip(held, columns)]
        if not len(columns[0]):
            continue
        same = np.all([c[:-1] == c[-1] for c in columns[:3]], axis=0)
        cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
        if cut:
            yield tuple(c[:cut] for c in columns)
        held = [c[cut:] for c in columns]
    if held is not None:
        yield tuple(held)


def _links(columns: tuple[np.ndarray, ...], max_bits: int) -> np.ndarray:
    """Links that join all close fingerprints of each group: one fewer than they are at most."""
    *group, fingerprint, table = columns
    starts = np.flatnonzero(np.concatenate([[True], np.any([g[1:] != g[:-1] for g in group], axis=0)]))
    sizes = np.diff(np.concatenate([starts, [len(fingerprint)]]))
    last = np.repeat(starts + sizes, sizes)
    distances = table.view(np.uint8).reshape(-1, 8).astype(np.int8)
    root = np.arange(len(fingerprint))
    left, right = [], []
    here = root[:-1]
    for step in range(1, int(sizes.max(initial=1))):
        here = here[here + step < last[here]]
        near = here[np.abs(distances[here] - distances[here + step]).max(axis=1) <= max_bits]
        differing = (fingerprint[near] ^ fingerprint[near + step]).view(np.uint64)
        near = near[np.bitwise_count(differing) <= max_bits]
        left.append(near)
        right.append(near + step)
    if not left:
        return np.empty((0, 2), np.int64)
    left, right = np.concatenate(left), np.concatenate(right)
    while True:  # every fingerprint takes the smallest row that it is linked to
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(len(root)))
    return np.stack([fingerprint[moved], fingerprint[root[moved]]], axis=1)


def close_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_bits``.

    Not every close pair is a row, but every close pair is connected by rows.
    """
    fingerprint = F.col("fingerprint")
    met = fingerprints.select(F.explode(_meeting_keys(fingerprint, max_bits)).alias("key"), "fingerprint")
    met = met.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    tiles = F.ceil(F.col("n") / tile)
    own = F.pmod(F.xxhash64("fingerprint"), tiles)
    tiled = met.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
    tiled = tiled.select("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                         "fingerprint", _distance_table(fingerprint).alias("distances"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _groups(batches):
            found = _links(columns, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    sorted_tiles = tiled.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b")
    return sorted_tiles.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    tile: int = TILE) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach, the document itself included. Texts
    without words share fingerprint zero. Rows that repeat an id are linked by
    their texts only. A null id takes part in links but never names a component of others.
    """
    marked = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), text_hash(F.col(text_col)).alias("text_hash"),
                                     simhash(F.col(text_col), shingle_words).alias("fingerprint")))
    classes = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = close_fingerprints(classes.select("fingerprint"), max_bits, tile)
    reached = smallest_reachable(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    rooted = classes.join(reached, classes["fingerprint"] == reached["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")
