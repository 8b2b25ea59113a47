"""Quality rules for texts: plain counts of words and lines, and how a public tokenizer copes with the text.

A tokenizer's vocabulary was learned from ordinary text, so characters per token, the share of
byte-fallback tokens and the entropy of the tokens say how ordinary a text is. What is usual differs
by language and by length. Texts are therefore grouped by both, and one is rejected when a measure lies outside
the band of its group: the quartiles of all texts there, widened by some interquartile ranges. Groups of few
texts take the band of their language.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.session import cut_lineage

from .labelled import small_or_shuffled

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
#: Interquartile ranges that a measure may lie beyond the quartiles of its group.
BAND_RANGES = 2.5
#: Different texts that a group needs for a band of its own.
GROUP_TEXTS = 30
#: The least interquartile range of each measure, for groups in which it hardly varies.
LEAST_RANGE = {"chars_per_token": 0.05, "byte_share": 0.04, "entropy": 0.02}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
_FIELDS = pa.struct([(name, pa.int64()) for name in _COUNTS] + [(name, pa.float64()) for name in LEAST_RANGE])


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that stand in a sequence of ``window`` words found more than once."""
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    if len(ids) < window:
        return 0
    runs = ids
    for size in range(2, window + 1):
        # A run is its beginning and its last word; numbering runs anew keeps the products small.
        _, runs, times = np.unique(runs[:-1] * len(known) + ids[size - 1:], return_inverse=True, return_counts=True)
        if times.max() == 1:
            return 0
    starts = np.flatnonzero(times[runs] > 1)
    edges = np.bincount(starts, minlength=len(ids) + 1) - np.bincount(starts + window, minlength=len(ids) + 1)
    return int((np.cumsum(edges) > 0).sum())


def plain_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words; white space is ASCII's."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(text.count(c) for c in " \t\n\v\f\r"), sum(text.count(c) for c in SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words))


@lru_cache(maxsize=1)
def _piece_model(shared):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def token_measures(ids: np.ndarray, is_byte: np.ndarray, n_chars: int) -> tuple[float, float, float]:
    """Characters per token, share of byte-fallback tokens, and entropy as a share of its possible maximum."""
    if len(ids) < 2:
        return float(n_chars), float(is_byte[ids].sum()), 1.0
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    return (n_chars / len(ids), float(is_byte[ids].mean()),
            float(-(share * np.log2(share)).sum() / np.log2(len(ids))))


def measure_text(text: Column, tokenizer_path: str) -> Column:
    """All counts and measures of a text as a struct; a null text counts as empty.

    ``tokenizer_path`` names a SentencePiece model with byte fallback.
    """
    with open(tokenizer_path, "rb") as f:
        shared = SparkSession.getActiveSession().sparkContext.broadcast(f.read())
    fields = ",".join([f"{name}:bigint" for name in _COUNTS] + [f"{name}:double" for name in LEAST_RANGE])

    @F.arrow_udf(f"struct<{fields}>")
    def measure(texts: pa.Array) -> pa.Array:
        model, is_byte = _piece_model(shared)
        out = []
        for text in texts:
            text = text.as_py() or ""
            ids = np.array(model.encode(text, num_threads=1), np.int64)
            values = (*plain_counts(text), len(ids), *token_measures(ids, is_byte, len(text)))
            out.append(dict(zip((*_COUNTS, *LEAST_RANGE), values)))
        return pa.array(out, _FIELDS)

    return measure(text.cast("string"))


def usual_bands(measured: DataFrame) -> DataFrame:
    """The lowest and highest usual value of each measure, per ``language`` and ``size_class`` of enough texts.

    The band of a whole language has the class -1. Equal measurements count once, so that many copies of one text
    do not narrow the band around it. Quartiles are taken of values rounded to thousandths, of which a
    group has a bounded number.
    """
    group = ["language", "size_class"]
    rounded = measured.select(*group, "n_tokens", *[F.round(name, 3).alias(name) for name in LEAST_RANGE]).distinct()
    both = rounded.withColumn("size_class", F.explode(F.array(F.col("size_class"), F.lit(-1).cast("long"))))
    quartiles = both.groupBy(*group).agg(F.count("*").alias("_n"), *[
        F.percentile(name, F.array(F.lit(0.25), F.lit(0.75))).alias(name) for name in LEAST_RANGE])
    bands = []
    for name, least in LEAST_RANGE.items():
        spread = BAND_RANGES * F.greatest(F.col(name)[1] - F.col(name)[0], F.lit(least))
        bands += [(F.col(name)[0] - spread).alias(f"{name}_low"), (F.col(name)[1] + spread).alias(f"{name}_high")]
    return quartiles.where((F.col("_n") >= GROUP_TEXTS) | (F.col("size_class") < 0)).select(*group, F.struct(*bands).alias("band"))


def apply_rules(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                language: Column | None = None) -> DataFrame:
    """``id_col``, all counts and measures, ``base_failed`` and ``kept`` of every row of ``docs``.

    ``base_failed`` marks texts of fewer than 10 words and those with over a fifth of their words in
    repeated passages. ``kept`` also needs every measure within the band of texts of the same
    language and, by powers of two, length that pass the base rules. ``language`` is the column ``lang`` unless
    given; texts without one form a group. A null or empty text has no words and fails. Repeated rows and ids
    are judged row by row; other columns are ignored. An empty table gives an empty one.
    """
    language = F.col("lang") if language is None else language
    measured = docs.select(F.col(id_col), F.coalesce(language.cast("string"), F.lit("")).alias("language"),
                           measure_text(F.col(text_col), tokenizer_path).alias("_m"))
    measured = measured.select(id_col, "language", "_m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = cut_lineage(measured.withColumn("base_failed", failed).withColumn(
        "size_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1))))))
    bands = cut_lineage(usual_bands(measured.where(~F.col("base_failed"))))
    own = small_or_shuffled(bands.where("size_class >= 0"))
    general = small_or_shuffled(bands.where("size_class < 0").select("language", F.col("band").alias("_general")))
    judged = measured.join(own, ["language", "size_class"], "left").join(general, "language", "left")
    band, usual = F.coalesce("band", "_general"), F.lit(True)
    for name in LEAST_RANGE:
        usual = usual & F.col(name).between(band[f"{name}_low"], band[f"{name}_high"])
    return judged.select(id_col, *_COUNTS, *LEAST_RANGE, "base_failed",
                         (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))
