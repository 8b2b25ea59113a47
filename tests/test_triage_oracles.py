"""Ingest and phases 1–3 against their reference SQL, on the sf0.01 tables and the odd copy."""

import pytest

from screenframe.plans import jobs
from screenframe.plans import triage_sql as q
from tests.oracle import assert_same

CASES = [
    (jobs.ingest_screen_rows_job, q.INGEST_SCREEN_ROWS_SQL),
    (jobs.accepted_cells_job, q.ACCEPTED_CELLS_SQL),
    (jobs.flag_mito_genes_job, q.FLAG_MITO_GENES_SQL),
    (jobs.qc_cell_metrics_job, q.QC_CELL_METRICS_SQL),
    (jobs.qc_gene_metrics_job, q.QC_GENE_METRICS_SQL),
    (jobs.cell_waterfall_job, q.CELL_WATERFALL_SQL),
    (jobs.control_percentile_job, q.CONTROL_PERCENTILE_SQL),
    (jobs.escaper_stats_job, q.ESCAPER_STATS_SQL),
    (jobs.filter_small_groups_job, q.FILTER_SMALL_GROUPS_SQL),
    (jobs.gene_triage_run_job, q.GENE_TRIAGE_RUN_SQL),
    (jobs.gene_waterfall_job, q.GENE_WATERFALL_SQL),
    (jobs.triage_run_job, q.TRIAGE_RUN_SQL),
    (jobs.matrix_snapshot_job, q.MATRIX_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, rel=1e-6, abs_=1e-6)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_odd_rows(spark, odd_dir, job, sql):
    # The odd folder holds nulls, repeated rows and repeated keys.
    assert_same(job(spark, odd_dir), odd_dir, sql, rel=1e-6, abs_=1e-6)
