"""Diagnostic and profiling jobs against their reference SQL on the sf0.01 tables."""

import pytest

from screenframe.plans import report_jobs as rj
from screenframe.plans import report_sql as q
from tests.oracle import assert_same

CASES = [
    (rj.label_value_counts_job, q.LABEL_VALUE_COUNTS_SQL),
    (rj.report_mito_pass_fail_job, q.REPORT_MITO_PASS_FAIL_SQL),
    (rj.report_retention_job, q.REPORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, rel=1e-9, abs_=1e-9)


HIST_CASES = [
    (rj.report_group_size_hist_job, q.REPORT_GROUP_SIZE_HIST_SQL),
    (rj.report_gene_mean_hist_job, q.REPORT_GENE_MEAN_HIST_SQL),
]


@pytest.mark.parametrize("job,sql", HIST_CASES, ids=[c[0].__name__ for c in HIST_CASES])
def test_histograms_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, rel=1e-9, abs_=1e-9)
