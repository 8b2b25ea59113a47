"""Pack tokenised documents into fixed-length training sequences.

A document longer than a sequence is cut; all other documents stay whole. Full pieces are
sequences by themselves. The rest is packed by best-fit decreasing in many partitions at
once. Dual feasible functions give each partition a lower bound on its bins: a partition that
meets its bound is done but for its emptiest bin, all others give up their documents. What is
left over is dealt out anew and packed again, until one partition holds it or a round
saves nothing.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.session import cut_lineage

from .texts import utf8

SEQUENCE_TOKENS = 4096
#: Pieces that one task packs at a time.
PARTITION_PIECES = 20_000

_PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
_MARKS = b".,!?;:%$&*#|"
_CACHED_WORDS = 250_000


class WordIds(dict):
    """Token ids of words between white space, as little-endian 32-bit integers.

    For a tokenizer that drops white space and parts letters from punctuation, the ids of a
    text are those of its words in order. Letters that no normalisation changes go straight to
    the vocabulary's merges; everything else goes through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        self.symbols = {b: 256 + i for i, b in enumerate(others)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        core = word.rstrip(_MARKS)
        if _PLAIN.fullmatch(word):
            tokens = self.model.tokenize(word.decode("latin-1").translate(self.symbols))
            ids = [t.id for t in tokens]
        elif core != word and _PLAIN.fullmatch(core):
            ids = None
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        found = self[core] + self[word[len(core):]] if ids is None else np.array(ids, "<u4").tobytes()
        self[word] = found
        return found

    def of(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        # Lower case first, so that fewer words differ; not where that could change how
        # special strings or combining accents are read.
        if not any(x in text for x in (b"<|", b"\xcc", b"\xcd")):
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json) -> WordIds:
    return WordIds(tokenizer_json.value)


_PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                    ("ids_crc32", pa.int64())])


def token_pieces(text: Column, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = 1) -> Column:
    """An array of the token pieces of a text: place, length and CRC-32 of the ids, not the ids.

    A text's ids end with ``end_id``, so a null or empty text is one token long.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = SparkSession.getActiveSession().sparkContext.broadcast(f.read())

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:int,ids_crc32:bigint>>")
    def pieces(texts: pa.Array) -> pa.Array:
        word_ids, end, size = _word_ids(shared), np.array([end_id], "<u4").tobytes(), 4 * sequence_tokens
        out = []
        for text in utf8(texts):
            ids = word_ids.of(text) + end
            parts = [ids[i:i + size] for i in range(0, len(ids), size)]
            out.append([(k, k * sequence_tokens, len(part) // 4, zlib.crc32(part))
                        for k, part in enumerate(parts)])
        return pa.array(out, pa.list_(_PIECE))

    return pieces(text.cast("string"))


def lower_bound(lengths: np.ndarray, size: int) -> int:
    """Bins that any packing of ``lengths`` needs at least, by dual feasible functions.

    Two families: lengths over ``size - k`` count as a whole bin while those under ``k`` count
    as nothing, and lengths rounded down to ``n``-ths of a bin.
    """
    count = np.bincount(lengths, minlength=size + 1)[:size + 1].astype(np.int64)
    length = np.arange(size + 1)
    items, volume = np.cumsum(count), np.cumsum(count * length)
    k = np.arange(0, size // 2 + 1)
    whole = items[size] - items[size - k]
    middle = volume[size - k] - np.where(k > 0, volume[np.maximum(k - 1, 0)], 0)
    best = int((whole - (-middle // size)).max())
    for n in range(1, 21):
        scaled = (n + 1) * length
        share = np.where(scaled % size == 0, length * n, scaled // size * size)
        best = max(best, -int(-(share * count).sum() // (n * size)))
    return best


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there; longest first, each to the fullest bin it fits."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    free, n = 0, 0  # bit r of free is set while a bin has r tokens left
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
        else:
            room, b, n = size, n, n + 1
        bins[i], offsets[i] = b, size - room
        if room > length:
            open_bins[room - length].append(b)
            free |= 1 << (room - length)
    return bins, offsets


def _pack_partition(group: pd.DataFrame, size: int) -> pd.DataFrame:
    """Pack one partition and mark the bins it keeps."""
    lengths = group["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, size)
    fill = np.bincount(bins, weights=lengths)
    certified = len(fill) <= lower_bound(lengths, size)
    kept = np.full(len(fill), certified)
    if certified and fill.min() < size:
        kept[fill.argmin()] = False
    return pd.DataFrame({"key": group["key"], "length": lengths, "part": group["part"], "bin": bins,
                         "offset": offsets, "kept": kept[bins]})


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS,
         partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs a ``length`` of 1 to ``sequence_tokens``; other columns stay, but for own ones named
    ``sequence_id`` or ``offset``, which are replaced. Offsets in a sequence leave no gap. An empty table gives an
    empty table.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset").withColumn("_key", F.monotonically_increasing_id()))
    full = F.col("length") >= sequence_tokens
    left = pieces.where(~full).select(F.col("_key").alias("key"), "length")
    n, before, done, turn = left.count(), None, [], 0
    while n:
        parts = -(-n // partition_pieces)
        dealt = left.withColumn("part", F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(parts)).cast("int"))
        packed = cut_lineage(dealt.groupBy("part").applyInPandas(
            lambda g: _pack_partition(g, sequence_tokens),
            "key long, length int, part int, bin long, offset long, kept boolean"))
        packed = packed.withColumn("turn", F.lit(turn))
        loose = packed.where(~F.col("kept"))
        m, bins = loose.agg(F.count("*"), F.count_distinct("part", "bin")).first()
        last = parts == 1 or (before is not None and bins >= before)
        done.append(packed if last else packed.where("kept"))
        if last:
            break
        left, n, before, turn = loose.select("key", "length"), m, bins, turn + 1
    own = pieces.where(full).withColumn("sequence_id", -1 - F.col("_key")).withColumn("offset", F.lit(0).cast("long"))
    if not done:
        return own.drop("_key")
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    number = (F.col("turn").cast("long") * (1 << 56) + F.col("part").cast("long") * (1 << 24) + F.col("bin"))
    placed = placed.select(F.col("key").alias("_key"), number.alias("sequence_id"), "offset")
    return pieces.where(~full).join(placed, "_key").unionByName(own).drop("_key")
