"""Jobs that run the text operators over a folder of tables and return a digest of the result."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    alignment, chat_format, decontamination, fertility, labelled, licences, packing, quality, sharding, simhash,
    token_counts, toxicity, vector_search,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words stand in passages of benchmark items, and which items."""
    found = decontamination.find_passages(
        spark, _table(spark, data_dir, "benchmark"), F.col("text"))
    docs = _table(spark, data_dir, "documents").select("doc_id", found.alias("found"))
    return docs.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        decontamination.items_digest(F.col("found.items")).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token piece of the documents, the training sequence that holds it and where."""
    pieces = packing.token_pieces(F.col("text"), _tokenizer("word_bpe_49k.json"))
    docs = _table(spark, data_dir, "documents").select("doc_id", F.inline(pieces))
    return packing.pack(docs).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how likely it is toxic, learned from the labels of the rows not held out."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", labelled.held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how likely it is of good quality, by its text, its source and its language there."""
    docs = _table(spark, data_dir, "documents")
    weights = quality.fit_quality(docs, _table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs, weights, F.col("source"), F.col("lang"))
    return scored.select("doc_id", labelled.held_out(F.col("doc_id")).alias("held_out"), "evidence", "site",
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its shard of 16 and slot there, shards being equal in rows."""
    return sharding.shard_rows(_table(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the licence sentences in its text and the licences that they make up."""
    return licences.scan_licences(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read turns and loss text back from the result, and digest them."""

    @F.arrow_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>")
    def digest(formatted: pa.Array, loss: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(formatted.to_pylist(), loss.to_pylist()):
            read = chat_format.read_turns(text)
            lines = "".join(f"{role}\n{said}\n" for role, said in read)
            learned = chat_format.read_loss_text(text, spans)
            out.append({"n_turns": len(read), "turns_sha256": hashlib.sha256(lines.encode()).hexdigest(),
                        "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                        "formatted_chars": len(text)})
        kinds = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                 "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
        return pa.array(out, pa.struct(list(kinds.items())))

    done = chat_format.format_conversations(turns)
    return done.select("conv_id", digest("formatted", "loss").alias("d")).select("conv_id", "d.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its bytes and tokens, and whether it has more than 1,024 tokens."""
    tokens = token_counts.count_tokens(F.col("text"), _tokenizer("byte_bpe_50k.json"))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > 1024)


def tokeniser_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document plain counts, how a public tokenizer copes with it, and whether it is kept."""
    return fertility.apply_rules(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how the tokens of two public tokenizers line up, in itself and in the corpus."""
    return alignment.align_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                     _tokenizer("piece_bpe_32k.model"))
