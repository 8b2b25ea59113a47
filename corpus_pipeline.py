"""Turn a raw corpus into packed training sequences.

``run`` applies ``STAGES`` to the ``documents`` table of a folder: toxic and poor documents go,
one document of each group of near-duplicates stays, documents that hold passages of the
benchmark go, and the rest is packed. Each stage takes the documents that the one before
kept and writes them as Parquet; all but the last keep the columns of ``documents``. An empty
table passes through, extra columns stay, and a null text counts as empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.llm import decontamination, labelled, packing, quality, simhash, toxicity
from screenframe.session import cut_lineage, new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text and site make good quality at least as likely as not.

    Rows with the same id and text are one document and go together.
    """
    weights = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.score_quality(docs, weights, F.col("source"), F.col("lang"))
    return labelled.match_documents(docs, scored.where("score < 0.5").select("doc_id", "text_hash"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id; of its equal rows, one.

    Documents without an id go if one with an id is near, and else where their texts are equal.
    """
    found = cut_lineage(simhash.near_duplicates(docs))
    others = found.where("not doc_id <=> component_id").select("doc_id", "text_hash")
    rest = labelled.match_documents(docs, others, "left_anti")
    repeated = found.where("doc_id <=> component_id").groupBy("doc_id", "text_hash").count().where("count > 1")
    repeated = repeated.select("doc_id", "text_hash")
    if repeated.isEmpty():
        return rest
    single = labelled.match_documents(rest, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return labelled.match_documents(rest, repeated, "left_anti").unionByName(single)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.find_passages(
        spark, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), F.col("text"))
    return docs.where(found["n_hit"] == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents with their training sequence and place there."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(F.col("text"), tokenizer)
    return packing.pack(docs.select("doc_id", F.inline(pieces)))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass every stage."""
    folder = new_output_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
