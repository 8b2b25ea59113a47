"""Find passages of benchmark items inside documents with one Aho-Corasick automaton.

Texts are normalised byte for byte (lower case, everything but letters, digits and
non-ASCII characters becomes a space), so a position in the normalised text is the same
position in the original. Every window of ``window`` consecutive item words becomes one
pattern; a document is scanned once, whatever the number of patterns.

Spark makes the patterns and deals them into blocks of bounded size, so that a benchmark of any size passes
through the driver and the workers a block at a time. One block holds about 70,000 item words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.session import cut_lineage

from .texts import utf8

WINDOW = 10
#: Characters of patterns in one automaton, about 30 bytes of memory each.
BLOCK_CHARS = 4_000_000
#: Bytes of texts that a task holds while it scans them with one automaton after the other.
HELD_BYTES = 64_000_000

HITS = ("struct<n_words:bigint,n_hit:bigint,items:array<string>,"
        "spans:array<struct<start:bigint,end:bigint>>>")

_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)


def _patterns(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct ``pattern`` and ``item_id``: each window of item words, or the whole of a shorter item."""
    text = F.translate(F.col(text_col).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(text, F.lit("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = F.transform(starts, lambda i: F.concat(F.lit(" "), F.array_join(F.slice("words", i, window), " "), F.lit(" ")))
    worded = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item_id"), words.alias("words"))
    return worded.where(F.size("words") > 0).select(F.explode(windows).alias("pattern"), "item_id").distinct()


def _blocks(patterns: DataFrame, block_chars: int) -> Iterator[dict[str, set[str]]]:
    """Patterns with ids of items that they come from, in blocks of about ``block_chars`` at most."""
    patterns = cut_lineage(patterns)
    chars = patterns.agg(F.sum(F.octet_length("pattern") + F.octet_length("item_id"))).first()[0] or 0
    n = max(1, -(-chars // block_chars))
    dealt = patterns.withColumn("block", F.pmod(F.xxhash64("pattern", "item_id"), F.lit(n)))
    dealt = dealt.repartition("block").sortWithinPartitions("block") if n > 1 else dealt.coalesce(1)
    for _, rows in groupby(dealt.toLocalIterator(), key=lambda row: row["block"]):
        block: dict[str, set[str]] = {}
        for pattern, item_id, _ in rows:
            block.setdefault(pattern.encode().decode("latin-1"), set()).add(item_id)
        yield block


@lru_cache(maxsize=1)
def _automaton(shared) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, ids in shared.value.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, tuple(ids)))
    automaton.make_automaton()
    return automaton


def _held(batches: Iterator[pa.Array], size: int) -> Iterator[list[pa.Array]]:
    """Neighbouring batches together, up to about ``size`` bytes."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield held
            held = []
    if held:
        yield held


def _spans(text: bytes, normal: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets in the original text of each run of hit words."""
    blank = np.frombuffer(b" " + normal + b" ", np.uint8) == 32
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    run = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    chars = np.cumsum(np.concatenate([[0], (np.frombuffer(text, np.uint8) & 0xC0) != 0x80]))
    return [{"start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])}
            for a, b in zip(run[::2], run[1::2])]


class _Scanned:
    """One text and what of the patterns was found in it so far."""

    def __init__(self, text: bytes):
        self.text, self.items, self.matches = text, set(), []
        words = text.translate(_NORMAL).split()
        self.n_words, self.line = len(words), f" {b' '.join(words).decode('latin-1')} "

    def search(self, automaton: ahocorasick.Automaton) -> None:
        for end, (length, ids) in automaton.iter(self.line):
            self.matches.append((end, length))
            self.items.update(ids)

    def hits(self) -> dict:
        row = {"n_words": self.n_words, "n_hit": 0, "items": sorted(self.items), "spans": []}
        if self.matches:
            ends, lengths = np.array(self.matches).T
            blanks = np.flatnonzero(np.frombuffer(self.line.encode("latin-1"), np.uint8) == 32)
            last = np.searchsorted(blanks, ends)
            change = np.zeros(self.n_words + 1, np.int64)
            np.add.at(change, last - lengths, 1)
            np.add.at(change, last, -1)
            hit = np.cumsum(change[:-1]) > 0
            row |= {"n_hit": int(hit.sum()), "spans": _spans(self.text, self.text.translate(_NORMAL), hit)}
        return row


def find_passages(spark: SparkSession, items: DataFrame, text: Column, id_col: str = "item_id",
                  text_col: str = "text", window: int = WINDOW,
                  block_chars: int = BLOCK_CHARS) -> Column:
    """A column that tells what of ``items`` stands in each ``text``.

    ``n_words`` words of the text, ``n_hit`` words inside a window of an item, ``items`` the
    sorted ids of these items, and ``spans`` the character ranges of the hit passages. An item
    of fewer than ``window`` words is one window; an item or text without words never
    matches; a null text has no words, and repeated item ids count as one item.

    With several blocks, a task scans up to ``HELD_BYTES`` of texts with each automaton in turn, so that building
    automata takes no longer than scanning.
    """
    shared = [spark.sparkContext.broadcast(block)
              for block in _blocks(_patterns(items, id_col, text_col, window), block_chars)]

    @F.arrow_udf(HITS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for held in _held(batches, HELD_BYTES if len(shared) > 1 else 0):
            rows = [_Scanned(text) for batch in held for text in utf8(batch)]
            for block in shared:
                automaton = _automaton(block)
                for row in rows:
                    row.search(automaton)
            for batch in held:
                yield pa.array([row.hits() for row in rows[:len(batch)]], _HITS_ARROW)
                del rows[:len(batch)]

    return scan(text.cast("string"))


_HITS_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def items_digest(items: Column) -> Column:
    """Hex SHA-256 of the comma-joined item ids."""
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)
