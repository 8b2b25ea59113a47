"""Align the tokens of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two are linked, and the bytes
since the last such place form a group. Texts repeat, so rows are first brought together by their full
text, every distinct text is tokenised and aligned once, and its links count once for each copy.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenframe.session import cut_lineage, new_output_dir

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
#: A text with more than this share of all rows is one of fewer than a thousand and is joined by broadcast.
HOT_SHARE = 1000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters known alike to every Unicode version, without long runs of white space.
_SIMPLE = re.compile(r"(?!.*\s{500})[\t\n\r -~¡-ɏ]*", re.DOTALL)
_ALIGNED = pa.schema([
    ("text_key", pa.binary()), ("copies", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
    ("links", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])))])


def _byte_symbols() -> dict[str, int]:
    """The printable character that a byte-level vocabulary writes for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level tokenizer: the ids of a text and the bytes of each id."""

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        symbols, model = _byte_symbols(), json.loads(tokenizer_json)["model"]
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, i in model["vocab"].items():
            if all(c in symbols for c in token):
                self.bytes[i] = bytes(symbols[c] for c in token)
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        places = [model["vocab"][m] for m in merged]
        self.fast = None
        if places == sorted(places):  # ids then rank the merges, which is all that the faster library needs
            ranks = {self.bytes[i]: i for i in [*(model["vocab"][c] for c in symbols), *places]}
            self.fast = tiktoken.Encoding("pairs", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if self.fast is not None and _SIMPLE.fullmatch(text):
            return self.fast.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class Pieces:
    """A SentencePiece tokenizer with byte fallback: the ids of a text and the bytes of each id."""

    def __init__(self, model_proto: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.vocab_size())))]

    def ids(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


class Aligner:
    """Cuts texts with both tokenizers and finds where their tokens end together."""

    def __init__(self, a: BytePairs, b: Pieces):
        self.sides = a, b
        self.lengths = [np.array([len(x) for x in side.bytes]) for side in (a, b)]
        # Ids as text with the sign that follows them: within a group, after its last a, after its last b.
        self.inner = [np.array([f"{i}," for i in range(len(side.bytes))], object) for side in (a, b)]
        self.last = [np.array([f"{i}{sign}" for i in range(len(side.bytes))], object)
                     for side, sign in ((a, "|"), (b, ";"))]

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers and the places of the linked ones; None if their bytes are not the text's.

        No token is without bytes, so every place where both end links one token of each.
        """
        if not text:
            return None
        whole = b" " + text.encode()
        ids = np.array(self.sides[0].ids(" " + text), np.int64), np.array(self.sides[1].ids(text), np.int64)
        for side, found in zip(self.sides, ids):
            if b"".join(map(side.bytes.__getitem__, found.tolist())) != whole:
                return None
        ends = [np.cumsum(lengths[found]) for lengths, found in zip(self.lengths, ids)]
        _, at_a, at_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        return *ids, at_a, at_b

    def groups_text(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> str:
        """All groups as ``a1,a2|b1;a3|b2,b3``."""
        parts = np.empty(len(a) + len(b), object)
        # A token of a group comes after all tokens of earlier groups; those of a come before those of b.
        group_a, group_b = (np.searchsorted(at, np.arange(len(x))) for at, x in ((at_a, a), (at_b, b)))
        before_b = np.concatenate([[0], at_b + 1])
        place_a, place_b = np.arange(len(a)) + before_b[group_a], np.arange(len(b)) + at_a[group_b] + 1
        for side, (ids, place, at) in enumerate(((a, place_a, at_a), (b, place_b, at_b))):
            parts[place] = self.inner[side][ids]
            parts[place[at]] = self.last[side][ids[at]]
        return "".join(parts.tolist())[:-1]


@lru_cache(maxsize=1)
def _aligner(shared) -> Aligner:
    return Aligner(BytePairs(shared.value[0]), Pieces(shared.value[1]))


def _align_texts(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(shared)
        for batch in batches:
            keys, texts, copies = (batch.column(name) for name in ("text_key", "text", "copies"))
            for start in range(0, len(batch), 500):
                out = []
                for i in range(start, min(start + 500, len(batch))):
                    row = {"text_key": keys[i].as_py(), "copies": copies[i].as_py(), "n_a": 0, "n_b": 0, "n_groups": 0,
                           "groups_sha256": "", "links": []}
                    found = aligner.align(texts[i].as_py())
                    if found is not None:
                        a, b, at_a, at_b = found
                        pairs, times = np.unique(a[at_a] << 32 | b[at_b], return_counts=True)
                        row |= {"n_a": len(a), "n_b": len(b), "n_groups": len(at_a),
                                "groups_sha256": hashlib.sha256(aligner.groups_text(*found).encode()).hexdigest(),
                                "links": [{"a": p >> 32, "b": p & 0xFFFFFFFF, "times": t}
                                          for p, t in zip(pairs.tolist(), times.tolist())]}
                    out.append(row)
                yield pa.RecordBatch.from_pylist(out, _ALIGNED)

    return run


def text_key(text: Column) -> Column:
    """Names a text in 32 bytes, so that texts are not shuffled again to find their rows."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def align_texts(docs: DataFrame, byte_pair_path: str, piece_path: str, text_col: str = "text") -> DataFrame:
    """Every distinct text with its ``copies``, counts, digest of its groups and ``links`` (token ids and times).

    The table is stored in the shared work folder, as counting and looking up links both read it.
    """
    spark = docs.sparkSession
    with open(byte_pair_path, encoding="utf-8") as f, open(piece_path, "rb") as g:
        shared = spark.sparkContext.broadcast((f.read(), g.read()))
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text is not null")
    distinct = texts.groupBy("text").agg(F.count("*").alias("copies")).select(text_key(F.col("text")).alias("text_key"),
                                                                              "text", "copies")
    path = new_output_dir(spark, "aligned_texts")
    distinct.mapInArrow(_align_texts(shared), "text_key binary, copies long, n_a long, n_b long, n_groups long, "
                        "groups_sha256 string, links array<struct<a:int,b:int,times:int>>").write.parquet(path)
    return spark.read.parquet(path)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, n, best``: how often two ids are linked in the corpus, and if no id is linked to ``b`` more often.

    Of two linked tokens the longer ends with the shorter, so a token has at most one shorter partner for
    each of its bytes (two where a fallback token stands beside the letter). The vocabularies thus bound this
    table to some hundred thousand rows, whatever the corpus.
    """
    pairs = aligned.select("copies", F.inline("links")).groupBy("a", "b").agg(
        F.sum(F.col("copies") * F.col("times")).alias("n"))
    pairs = cut_lineage(pairs)
    most = pairs.groupBy("b").agg(F.max("n").alias("_most"))
    return pairs.join(F.broadcast(most), "b").select("a", "b", "n", (F.col("n") == F.col("_most")).alias("best"))


def align_documents(docs: DataFrame, byte_pair_path: str, piece_path: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row its id, numbers of tokens, groups and links, and how its links fare in the whole corpus.

    ``n_best`` counts links that are their piece's most frequent ones (ties included), ``count_sum`` adds up the
    corpus-wide counts of all links, and ``groups_sha256`` digests the groups. Null and empty texts, and
    those that a tokenizer changes, have zeros and an empty digest. Every row is returned, repeated ids
    too; other columns are ignored. An empty table gives an empty one.
    """
    aligned = align_texts(docs, byte_pair_path, piece_path, text_col)
    counts = cut_lineage(link_counts(aligned))
    links = aligned.select("text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", F.inline_outer("links"))
    linked = links.join(F.broadcast(counts), ["a", "b"], "left")
    measures = cut_lineage(linked.groupBy("text_key").agg(
        *[F.max(c).alias(c) for c in ("copies", "n_a", "n_b", "n_groups", "groups_sha256")],
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    rows = docs.select(F.col(id_col), text_key(F.col(text_col)).alias("text_key"))
    hot = F.col("copies") * HOT_SHARE > measures.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    few, most = F.broadcast(measures.where(hot)), measures.where(~hot)
    found = rows.join(few, "text_key").unionByName(
        rows.join(few.select("text_key"), "text_key", "left_anti").join(most, "text_key", "left"),
        allowMissingColumns=True)
    return found.select(id_col, *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in MEASURES],
                        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
