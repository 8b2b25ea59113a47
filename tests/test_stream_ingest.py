"""Ingest of a stream of files against the ingest of the whole table, on rows made up here."""

import glob
import os

import pytest

from screenframe.plans import jobs

SCHEMA = "cell_id long, barcode string, gene string, gem_group long, gene_idx array<int>, umi array<float>"


def _row(cell, *counts, gene="a"):
    return (cell, f"b{cell}", gene, 1, [g for g, _ in counts], [float(v) for _, v in counts])


FIRST = [_row(1, (0, 2), (2, 1)), _row(2, (1, 3)), _row(3, (0, 1)), _row(4, (9, 1)), _row(5, (2, 0))]
#: Repeats cell 2 as it was, contradicts cell 3, and brings a new cell and a null label.
SECOND = [_row(2, (1, 3)), _row(3, (0, 5)), _row(6, (0, 7)), _row(7, (0, 7), gene=None)]


@pytest.fixture
def folder(spark, tmp_path):
    panel = [(i, f"G{i}") for i in range(3)]
    spark.createDataFrame(panel, "gene_id int, gene string").write.parquet(f"{tmp_path}/gene_panel.parquet")
    return str(tmp_path)


def _deliver(spark, folder, rows, mode="append"):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode(mode).parquet(f"{folder}/screen_cells.parquet")


def _both(spark, folder):
    return [sorted(map(tuple, job(spark, folder).collect()))
            for job in (jobs.screen_rows_stream_ingest_job, jobs.ingest_screen_rows_job)]


def test_stop_between_two_files(spark, folder):
    _deliver(spark, folder, FIRST)
    stream, whole = _both(spark, folder)
    assert stream == whole == [(1, 0, 2.0), (1, 2, 1.0), (2, 1, 3.0), (3, 0, 1.0)]
    _deliver(spark, folder, SECOND)
    stream, whole = _both(spark, folder)
    assert stream == whole == [(1, 0, 2.0), (1, 2, 1.0), (2, 1, 3.0), (6, 0, 7.0)]
    assert _both(spark, folder)[0] == whole  # nothing new


def test_small_files_share_a_batch(spark, folder):
    for rows in (FIRST, SECOND):
        _deliver(spark, folder, rows)
    stream, whole = _both(spark, folder)
    assert stream == whole == [(1, 0, 2.0), (1, 2, 1.0), (2, 1, 3.0), (6, 0, 7.0)]
    root = spark.conf.get("spark.checkpoint.dir")
    state = max(glob.glob(f"{root}/screen_rows_stream_ingest/*/0"), key=os.path.getmtime)
    assert os.listdir(f"{state}/decisions") == ["batch_id=0"]


def test_replaced_files_are_read_afresh(spark, folder):
    _deliver(spark, folder, FIRST)
    _both(spark, folder)
    _deliver(spark, folder, SECOND, mode="overwrite")
    stream, whole = _both(spark, folder)
    assert stream == whole == [(2, 1, 3.0), (3, 0, 5.0), (6, 0, 7.0)]


def test_table_of_one_file(spark, odd_dir):
    stream, whole = _both(spark, odd_dir)
    assert stream == whole and len(whole) > 100
