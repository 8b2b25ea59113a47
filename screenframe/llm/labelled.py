"""Labelled documents to fit classifiers on, and helpers to apply their decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that may be sent to every executor; more are joined by shuffle.
SMALL_ROWS = 500_000

_FOLDS = 5


def held_out(id_column: Column) -> Column:
    """True for the fifth of ids that no classifier may learn from."""
    return F.crc32(id_column.cast("string").cast("binary")) % _FOLDS == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of about ``max_rows`` labelled documents at most, chosen by hashing ids.

    Held-out ids, null labels and labels without a document are left out.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col(id_col)))
    known = known.select(F.col(id_col).alias("_id"), F.col(label).cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < round(share * (1 << 20)))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(known), "_id").select("text", "label")


def small_or_shuffled(df: DataFrame) -> DataFrame:
    """Let a join broadcast ``df``, a table of narrow rows, if it has few of them."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def text_hash(text: Column) -> Column:
    """With the id, tells a document from others that repeat the id or have none."""
    return F.xxhash64(text.cast("string"))


def match_documents(docs: DataFrame, named: DataFrame, how: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, either those that ``named`` lists (``left_semi``) or the rest (``left_anti``).

    ``named`` holds an id and a ``text_hash``; null ids match each other.
    """
    named = named.toDF("_named_id", "_named_hash")
    same = docs[id_col].eqNullSafe(named["_named_id"]) & (text_hash(docs[text_col]) == named["_named_hash"])
    return docs.join(small_or_shuffled(named), same, how)
