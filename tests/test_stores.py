"""Stored tables are shared and resumed, and cells without counts stay, on small tables made up here."""

import os

import pytest
from pyspark.sql import functions as F

from screenframe.operators import genes, metacells, normalize
from screenframe.operators.confounders import regress_covariates
from screenframe.operators.matrix import GenePanel
from screenframe.operators.qc import CellQcParams
from screenframe.plans.triage import ScreenTriage, TriageParams
from screenframe.sources.screen_rows import ingest_screen_rows
from screenframe.sources.store import TableStore

COUNTS = "array<struct<gene_id:int,value:double>>"


def test_table_whose_writing_was_stopped_is_built_again(spark, tmp_path):
    store, built = TableStore(spark, str(tmp_path)), []

    def build():
        built.append(1)
        return spark.range(3)

    assert store.table("t", build).count() == store.table("t", build).count() == 3 and len(built) == 1
    os.remove(tmp_path / "t/_SUCCESS")
    assert store.table("t", build).count() == 3 and len(built) == 2


def test_second_triage_does_not_read_the_rows(spark, tmp_path, capsys):
    rows = [(i, "a" if i % 2 else "non-targeting", 1, [0, 1], [0.0 if i % 2 else 5.0, 2.0]) for i in range(20)]
    raw = spark.createDataFrame(rows, "cell_id long, gene string, gem_group long, gene_idx array<int>, umi array<float>")
    panel = GenePanel.from_table(spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "gene_id int, gene string"))
    markers = spark.createDataFrame([("S", "C")], "gene_set string, symbol string")
    params = TriageParams(qc=CellQcParams(min_genes=1, min_counts=1), min_group_cells=5)

    def triage(ingest):
        return ScreenTriage(ingest, panel, markers, TableStore(spark, str(tmp_path)), params)

    def no_rows():
        raise AssertionError("the rows were read again")

    first = triage(lambda: ingest_screen_rows(raw, panel))
    want = sorted(map(tuple, first.clean_long().collect()))
    assert len(want) == 30 and sorted(map(tuple, triage(no_rows).clean_long().collect())) == want
    status = {r.gene: r.status for r in triage(no_rows).kept_genes.collect()}
    assert status == {"a": "pass", "b": "pass", "c": "marker"}
    capsys.readouterr()
    triage(no_rows).escaper_kept.groupBy("perturbation").count().explain()
    assert "counts" not in capsys.readouterr().out.replace("total_counts", "").replace("pct_counts_mt", "")  # labels and own values are enough
    assert triage(no_rows).store.has("clean_cells")


def test_failing_target_is_rescued(spark):
    cells = spark.createDataFrame([(i, "x", [(1, 1.0)]) for i in range(12)], f"cell_id long, perturbation string, counts {COUNTS}")
    panel = spark.createDataFrame([(0, "t"), (1, "u"), (2, "v")], "gene_id int, gene string")
    targets = spark.createDataFrame([("t", 0)], "perturbation string, gene_id int")
    none = spark.createDataFrame([], "gene_set string, gene_id int")
    for rescue, kept in ((True, [0, 1]), (False, [1])):
        status = genes.gene_status(cells, panel, targets, none, genes.GeneFilterParams(rescue_targets=rescue))
        found = genes.GeneTriage.of(status)
        assert found.kept_ids == kept and found.rescued_targets == ([(0, "t")] if rescue else [])


def test_cells_without_counts_stay(spark):
    cells = spark.createDataFrame(
        [("train", 1, "a", [(0, 2.0)], 0.1, 0.2), ("train", 2, "a", [(0, 1.0), (1, 1.0)], 0.3, 0.1), ("train", 3, "a", [], 0.2, 0.5),
         ("val", 4, "a", [], 0.0, 0.0)],
        f"split string, cell_id long, perturbation string, counts {COUNTS}, S_score double, G2M_score double")
    scaled = normalize.normalize_total(cells)
    assert {r.cell_id: len(r.counts) for r in scaled.collect()} == {1: 1, 2: 2, 3: 0, 4: 0}
    assert regress_covariates(scaled, [0, 1]).dense().count() == 4
    placed = cells.select("split", "perturbation", "cell_id", F.lit(0).alias("metacell"))
    means = metacells.aggregate(scaled, placed).collect()
    assert {(r.split, r.gene_id): (r["mean"], r.n_cells_in_metacell) for r in means} == {
        ("train", 0): (1.0, 3), ("train", 1): (pytest.approx(1 / 3), 3)}


def test_resumable_aggregation_reads_each_cell_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [("train", f"G{i % 7}", i, [(0, float(i)), (2, 1.0)]) for i in range(42)]
    plain = spark.createDataFrame(rows, f"split string, perturbation string, cell_id long, counts {COUNTS}")
    assignment = metacells.assign_by_rank(plain, 3)
    watched = plain.mapInPandas(counted, plain.schema)
    found = metacells.aggregate_resumable(watched, assignment, str(tmp_path / "store"), n_buckets=4)
    assert sorted(found.collect()) == sorted(metacells.aggregate(plain, assignment).collect())
    assert read.value == len(rows)
    metacells.aggregate_resumable(watched, assignment, str(tmp_path / "store"), n_buckets=4).count()
    assert read.value == len(rows)
    empty = metacells.aggregate_resumable(plain.limit(0), assignment.limit(0), str(tmp_path / "empty"), n_buckets=2)
    assert empty.count() == 0


def test_malformed_rows_are_told_apart(spark):
    """The broken rows are made up for this test."""
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0, 2], [1.0, 0.0], None), (2, [], [], None), (3, None, [1.0], "null_array"), (4, [0], [], "length_mismatch"),
            (5, [0, None], [1.0, 1.0], "position_outside_panel"), (6, [-2], [1.0], "position_outside_panel"),
            (7, [3], [1.0], "position_outside_panel"), (8, [1, 1], [1.0, 1.0], "repeated_position"),
            *[(9 + i, [0, 1], [1.0, x], "invalid_count") for i, x in enumerate((nan, inf, -0.5, -1.0, None))],
            (20, [0, 1], [1.0, None], "conflicting_rows"), (20, [0, 1], [None, 1.0], "conflicting_rows")]
    raw = spark.createDataFrame([(i, "A", 1, genes, values) for i, genes, values, _ in rows],
                                "cell_id long, gene string, gem_group long, gene_idx array<int>, umi array<float>")
    panel = GenePanel(spark.createDataFrame([(i, f"G{i}") for i in range(3)], "gene_id int, gene string"), 3)
    found = ingest_screen_rows(raw, panel)
    assert sorted((r["cell_id"], r["reason"]) for r in found.quarantine.collect()) == [(i, why) for i, *_, why in rows if why]
    assert {r["cell_id"]: [tuple(e) for e in r["counts"]] for r in found.cells.collect()} == {1: [(0, 1.0)], 2: []}


def test_median_total_takes_one_sum_per_cell(spark):
    cells = spark.createDataFrame([(0, [(0, 4.0)]), (0, []), (0, [(1, 8.0)]), (1, [])], f"split int, counts {COUNTS}")
    medians = normalize.split_median_totals(cells)
    assert {r["split"]: r["target"] for r in medians.collect()} == {0: 6.0, 1: None}
    assert medians._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") == 1


def test_metacells_are_averaged_one_at_a_time(spark, capsys):
    cells = spark.createDataFrame([("train", "A", i, [(0, float(i)), (3, 1.0)]) for i in range(4)] + [("val", "A", 9, [])],
                                  "split string, perturbation string, cell_id long, counts array<struct<gene_id:int,value:double>>")
    placed = cells.select("split", "perturbation", "cell_id", (F.col("cell_id") % 2).cast("int").alias("metacell"))
    means = metacells.aggregate(cells, placed, [0, 2, 3])
    means.explain()
    assert "Aggregate" not in capsys.readouterr().out
    want = [("train", "A", 0, 0, 1.0, 2), ("train", "A", 0, 3, 1.0, 2), ("train", "A", 1, 0, 2.0, 2), ("train", "A", 1, 3, 1.0, 2)]
    assert sorted(map(tuple, means.collect())) == sorted(map(tuple, metacells.aggregate(cells, placed).collect())) == want


def test_tasks_share_a_table_that_one_task_stored(spark, tmp_path):
    numbers = spark.range(4_000_000, numPartitions=1).select(F.rand(1).alias("x"))
    stored = TableStore(spark, str(tmp_path)).table("numbers", lambda: numbers)
    read = [r["count"] for r in stored.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(read) == 4_000_000 and max(read) < 2_000_000
