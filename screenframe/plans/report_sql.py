"""Reference SQL (DuckDB dialect) for some diagnostic and profiling jobs.

Each constant states, over the raw tables registered as views under their own names,
what the matching job returns.
"""

from screenframe.plans.triage_sql import TRIAGE_CTES

LABEL_VALUE_COUNTS_SQL = """
WITH per AS (SELECT cell_id, min(gene) AS label FROM screen_cells WHERE gene IS NOT NULL GROUP BY cell_id),
c AS (SELECT label, count(*) AS n_cells FROM per GROUP BY label)
SELECT label, n_cells, 100.0 * n_cells / (SELECT count(*) FROM per) AS pct,
       lower(replace(replace(label, '-', '_'), ' ', '_')) IN
         ('non_targeting', 'nontargeting', 'non_targeting_control', 'negative_control', 'neg_ctrl',
          'negative_control', 'unperturbed', 'untreated', 'mock') AS is_control
FROM c"""

REPORT_MITO_PASS_FAIL_SQL = TRIAGE_CTES + """,
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE pct_counts_mt <= 20) AS p FROM qc)
SELECT 'pass' AS outcome, p AS n_cells, CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * p / n END AS pct FROM s
UNION ALL
SELECT 'fail', n - p, CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * (n - p) / n END FROM s"""

REPORT_RETENTION_SQL = TRIAGE_CTES + """,
c AS (SELECT 0 AS step_no, 'ingest' AS step, (SELECT count(*) FROM cells) AS n_cells
      UNION ALL SELECT 1, 'cell_qc', (SELECT count(*) FROM kept1)
      UNION ALL SELECT 2, 'escapers', (SELECT count(*) FROM cells2)
      UNION ALL SELECT 3, 'gene_filter', (SELECT count(*) FROM cells2)),
p AS (SELECT *, CASE WHEN (SELECT count(*) FROM cells) = 0 THEN 0.0
                     ELSE 100.0 * n_cells / (SELECT count(*) FROM cells) END AS pct FROM c)
SELECT step_no, step, n_cells, pct,
       CASE WHEN pct > 80 THEN 'high' WHEN pct > 50 THEN 'medium' WHEN pct > 30 THEN 'low' ELSE 'critical' END AS band
FROM p"""


def _histogram_sql(values_cte: str, n_bins: int, extra: str = "") -> str:
    """Equal-width bins over ``v`` from ``vals``: last bin closed, empty bins kept, all in bin 0 when constant."""
    return f""",
vals AS ({values_cte}),
r AS (SELECT min(v) AS mn, max(v) AS mx FROM vals),
b AS (SELECT CASE WHEN r.mx = r.mn THEN 0
                  ELSE least(CAST(floor((v - r.mn) / ((r.mx - r.mn) / {n_bins})) AS INTEGER), {n_bins - 1}) END AS bin
      FROM vals, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range({n_bins}))
SELECT g.bin, r.mn + g.bin * ((r.mx - r.mn) / {n_bins}) AS lo,
       CASE WHEN g.bin = {n_bins - 1} THEN r.mx ELSE r.mn + (g.bin + 1) * ((r.mx - r.mn) / {n_bins}) END AS hi,
       coalesce(c.n, 0) AS n{extra}
FROM g CROSS JOIN r LEFT JOIN c USING (bin)"""


REPORT_GROUP_SIZE_HIST_SQL = TRIAGE_CTES + _histogram_sql(
    "SELECT CAST(n_cells AS DOUBLE) AS v FROM sizes", 80,
    ", (SELECT count(*) FROM sizes WHERE n_cells < 50) AS n_below",
)

REPORT_GENE_MEAN_HIST_SQL = TRIAGE_CTES + _histogram_sql(
    "SELECT ln(1 + coalesce(sum(x3.value), 0) / (SELECT count(*) FROM cells2)) AS v "
    "FROM kept_genes k LEFT JOIN x3 USING (gene_id) GROUP BY k.gene_id", 100,
)
