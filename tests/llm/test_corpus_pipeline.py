"""The stages of the corpus pipeline on small tables with repeated rows, missing ids and extra columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, score double, text_hash string"


def documents(spark, rows):
    """Documents with extra columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, t, "en", "web", 0.5, "own") for i, t in rows], SCHEMA)


def kept(docs):
    assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


@pytest.fixture(scope="module")
def words():
    rng = np.random.default_rng(5)
    return [" ".join(rng.choice([f"w{i}" for i in range(900)], 80)) for _ in range(6)]


def test_one_document_of_each_group_stays(spark, words):
    a, b, c, d, e, _ = words
    rows = [(1, a), (2, a), (1, a), (None, a),  # copies, one row twice, one without an id
            (3, b), (3, c),                     # two texts under one id
            (None, d), (None, d), (None, e)]    # only rows without an id
    got = kept(pipeline.drop_near_duplicates(spark, documents(spark, rows), ""))
    assert got == sorted([(1, a), (3, b), (3, c), (None, d), (None, e)], key=str)
    assert kept(pipeline.drop_near_duplicates(spark, documents(spark, rows).where("false"), "")) == []


def test_poor_documents_go_and_rows_with_their_id_stay(spark, tmp_path, words):
    poor = "BUY!!! NOW!!! $$$ 999 %%% " * 20
    learned = [(i, poor if i % 2 else " ".join(np.roll(words[0].split(), i))) for i in range(100, 400)]
    spark.createDataFrame([(i, i % 2 == 0) for i, _ in learned], "doc_id long, good boolean").select(
        "doc_id", F.col("good").cast("int").alias("quality"), F.lit(0).alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet")
    rows = [(1, words[1]), (1, poor), (None, words[2]), (None, poor)]
    got = kept(pipeline.drop_poor(spark, documents(spark, learned + rows), str(tmp_path)))
    assert got == sorted([r for r in learned + rows if r[1] != poor], key=str)


def test_benchmark_passages_go(spark, tmp_path, words):
    item = " ".join(words[3].split()[20:40])
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, words[3]), (1, words[4]), (None, None), (2, "")]
    got = kept(pipeline.drop_contaminated(spark, documents(spark, rows), str(tmp_path)))
    assert got == sorted([r for r in rows if r[1] != words[3]], key=str)
