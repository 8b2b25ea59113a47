"""Reference SQL (DuckDB dialect) for the ingest and phases 1–3.

Each constant states, over the raw tables registered as views under their own names,
what the matching job returns.  The tests run them in DuckDB and compare.
"""

# Accepted cells and non-zero counts, then phases 1 (cells), 2 (escapers), 3 (genes).
TRIAGE_CTES = """
WITH
panel AS (SELECT gene_id, gene FROM gene_panel),
ng AS (SELECT count(*) AS g FROM gene_panel),
raw AS (SELECT DISTINCT cell_id, barcode, gene, gem_group, guide_id, gene_idx, umi
        FROM screen_cells WHERE cell_id IS NOT NULL),
once AS (SELECT cell_id FROM raw GROUP BY cell_id HAVING count(*) = 1),
valid AS (
  SELECT r.* FROM raw r JOIN once USING (cell_id), ng
  WHERE r.gene IS NOT NULL AND r.gene_idx IS NOT NULL AND r.umi IS NOT NULL
    AND len(r.gene_idx) = len(r.umi)
    AND len(list_filter(r.gene_idx, lambda x: x IS NULL OR x < 0 OR x >= ng.g)) = 0
    AND len(list_distinct(r.gene_idx)) = len(r.gene_idx)
    AND len(list_filter(r.umi, lambda v: v IS NULL OR isnan(v) OR isinf(v) OR v < 0)) = 0),
cells AS (SELECT cell_id, gene AS perturbation, gem_group AS batch FROM valid),
x AS (SELECT cell_id, gene_id, value FROM (
        SELECT cell_id, CAST(unnest(gene_idx) AS INTEGER) AS gene_id, CAST(unnest(umi) AS DOUBLE) AS value
        FROM valid) WHERE value <> 0),
mt AS (SELECT gene_id FROM panel WHERE starts_with(gene, 'MT-') OR starts_with(gene, 'mt-')),
qcm AS (SELECT c.cell_id, c.perturbation, c.batch,
               count(x.gene_id) FILTER (WHERE x.value > 0) AS n_genes,
               coalesce(sum(x.value), 0)::DOUBLE AS total_counts,
               coalesce(sum(x.value) FILTER (WHERE x.gene_id IN (SELECT gene_id FROM mt)), 0)::DOUBLE AS mt_counts
        FROM cells c LEFT JOIN x USING (cell_id) GROUP BY ALL),
qc AS (SELECT *, CASE WHEN total_counts = 0 THEN NULL ELSE 100.0 * mt_counts / total_counts END AS pct_counts_mt
       FROM qcm),
kept1 AS (SELECT * FROM qc WHERE pct_counts_mt <= 20 AND n_genes BETWEEN 200 AND 10000
                              AND total_counts BETWEEN 500 AND 80000),
genes1 AS (SELECT * FROM panel WHERE NOT (starts_with(gene, 'RPL') OR starts_with(gene, 'RPS'))),
x1 AS (SELECT x.* FROM x JOIN kept1 USING (cell_id) JOIN genes1 USING (gene_id)),
ctrl AS (SELECT cell_id FROM kept1 WHERE perturbation = 'non-targeting'),
targets1 AS (SELECT DISTINCT k.perturbation, g.gene_id FROM kept1 k JOIN genes1 g ON g.gene = k.perturbation
             WHERE k.perturbation <> 'non-targeting'),
thr AS (SELECT t.gene_id, quantile_cont(coalesce(x1.value, 0), 0.1) AS threshold
        FROM (SELECT DISTINCT gene_id FROM targets1) t CROSS JOIN ctrl
        LEFT JOIN x1 ON x1.cell_id = ctrl.cell_id AND x1.gene_id = t.gene_id
        GROUP BY t.gene_id),
flag AS (SELECT k.cell_id, k.perturbation, t.gene_id AS target_id,
                coalesce(t.gene_id IS NOT NULL AND coalesce(x1.value, 0) > thr.threshold, false) AS is_escaper
         FROM kept1 k LEFT JOIN targets1 t ON t.perturbation = k.perturbation
         LEFT JOIN thr ON thr.gene_id = t.gene_id
         LEFT JOIN x1 ON x1.cell_id = k.cell_id AND x1.gene_id = t.gene_id),
esc_kept AS (SELECT cell_id, perturbation FROM flag WHERE NOT is_escaper),
sizes AS (SELECT perturbation, count(*) AS n_cells FROM esc_kept GROUP BY 1),
cells2 AS (SELECT e.* FROM esc_kept e JOIN sizes s USING (perturbation)
           WHERE s.n_cells >= 50 OR e.perturbation = 'non-targeting'),
x2 AS (SELECT x1.* FROM x1 JOIN cells2 USING (cell_id)),
n2 AS (SELECT count(*) AS n FROM cells2),
gm AS (SELECT g.gene_id, g.gene, count(x2.cell_id) FILTER (WHERE x2.value > 0) AS n_cells,
              coalesce(sum(x2.value), 0)::DOUBLE AS total
       FROM genes1 g LEFT JOIN x2 USING (gene_id) GROUP BY ALL),
gf AS (SELECT gm.*, gm.total / n2.n AS mean, n_cells >= 10 AS ambient,
              n_cells >= 10 AND CASE WHEN n2.n < 50000 THEN n_cells >= floor(n2.n * 0.05)
                                     ELSE gm.total / n2.n >= 0.25 END AS adaptive
       FROM gm, n2),
targets2 AS (SELECT DISTINCT c.perturbation, g.gene_id, g.gene FROM cells2 c JOIN genes1 g ON g.gene = c.perturbation
             WHERE c.perturbation <> 'non-targeting'),
markers AS (SELECT DISTINCT m.gene_set, p.gene_id FROM cycle_markers m
            JOIN (SELECT upper(gene) AS u, max(gene_id) AS gene_id FROM panel GROUP BY 1) p ON p.u = upper(m.symbol)),
gs AS (SELECT gf.*, CASE WHEN adaptive THEN 'pass'
                         WHEN gene_id IN (SELECT gene_id FROM targets2) THEN 'target'
                         WHEN gene_id IN (SELECT gene_id FROM markers) THEN 'marker' END AS status
       FROM gf),
kept_genes AS (SELECT gene_id, gene, status FROM gs WHERE status IS NOT NULL),
x3 AS (SELECT x2.* FROM x2 JOIN kept_genes USING (gene_id))
"""

INGEST_SCREEN_ROWS_SQL = TRIAGE_CTES + "SELECT cell_id, gene_id, value FROM x"

ACCEPTED_CELLS_SQL = TRIAGE_CTES + """
SELECT c.cell_id, c.perturbation, c.batch, count(x.gene_id) AS n_stored
FROM cells c LEFT JOIN x USING (cell_id) GROUP BY ALL"""

FLAG_MITO_GENES_SQL = """
SELECT gene_id,
       starts_with(gene, 'MT-') OR starts_with(gene, 'mt-') AS mt_prefix,
       starts_with(gene, 'MT-') AS mt_human,
       starts_with(gene, 'mt-') AS mt_other,
       gene IN ('MT-ND1', 'MT-ND2', 'MT-ND3', 'MT-ND4', 'MT-ND4L', 'MT-ND5', 'MT-ND6',
                'MT-CO1', 'MT-CO2', 'MT-CO3', 'MT-ATP6', 'MT-ATP8', 'MT-CYB') AS mt_list
FROM gene_panel"""

QC_CELL_METRICS_SQL = TRIAGE_CTES + """
SELECT cell_id, n_genes, total_counts, mt_counts, pct_counts_mt FROM qc"""

QC_GENE_METRICS_SQL = TRIAGE_CTES + """
SELECT p.gene_id, count(x.cell_id) AS n_cells, coalesce(sum(x.value), 0)::DOUBLE AS total,
       coalesce(sum(x.value), 0) / (SELECT count(*) FROM cells) AS mean,
       100.0 * (1 - count(x.cell_id) / (SELECT count(*) FROM cells)) AS pct_dropout
FROM panel p LEFT JOIN x USING (gene_id) GROUP BY ALL"""

FILTER_CELLS_QC_SQL = TRIAGE_CTES + "SELECT cell_id, perturbation FROM kept1"

CELL_WATERFALL_SQL = TRIAGE_CTES + """,
s AS (SELECT count(*) AS s0,
             count(*) FILTER (WHERE pct_counts_mt <= 20) AS s1,
             count(*) FILTER (WHERE pct_counts_mt <= 20 AND n_genes >= 200) AS s2,
             count(*) FILTER (WHERE pct_counts_mt <= 20 AND n_genes BETWEEN 200 AND 10000) AS s3,
             count(*) FILTER (WHERE pct_counts_mt <= 20 AND n_genes BETWEEN 200 AND 10000
                                    AND total_counts >= 500) AS s4,
             count(*) FILTER (WHERE pct_counts_mt <= 20 AND n_genes BETWEEN 200 AND 10000
                                    AND total_counts BETWEEN 500 AND 80000) AS s5
      FROM qc),
u AS (SELECT 0 AS step_no, 'start' AS step, s0 AS remaining, s0 FROM s
      UNION ALL SELECT 1, 'mt', s1, s0 FROM s
      UNION ALL SELECT 2, 'min_genes', s2, s0 FROM s
      UNION ALL SELECT 3, 'max_genes', s3, s0 FROM s
      UNION ALL SELECT 4, 'min_counts', s4, s0 FROM s
      UNION ALL SELECT 5, 'max_counts', s5, s0 FROM s)
SELECT step_no, step, remaining, CASE WHEN s0 = 0 THEN 0.0 ELSE 100.0 * remaining / s0 END AS pct_of_start FROM u"""

CELL_TRIAGE_RUN_SQL = TRIAGE_CTES + """
SELECT cell_id, perturbation, n_genes, total_counts, pct_counts_mt FROM kept1"""

CONTROL_PERCENTILE_SQL = TRIAGE_CTES + """
SELECT thr.gene_id, p.gene, thr.threshold FROM thr JOIN panel p USING (gene_id)"""

FILTER_ESCAPERS_SQL = TRIAGE_CTES + "SELECT cell_id, perturbation FROM esc_kept"

ESCAPER_STATS_SQL = TRIAGE_CTES + """
SELECT perturbation, count(*) AS n_total, count(*) FILTER (WHERE is_escaper) AS n_escaped,
       count(*) FILTER (WHERE NOT is_escaper) AS n_kept,
       CASE WHEN bool_or(target_id IS NOT NULL) THEN 'filtered' ELSE 'bypassed' END AS status
FROM flag WHERE perturbation <> 'non-targeting' GROUP BY perturbation"""

GROUP_SIZES_SQL = TRIAGE_CTES + """
SELECT perturbation, n_cells, row_number() OVER (ORDER BY n_cells DESC, perturbation) AS rank FROM sizes"""

FILTER_SMALL_GROUPS_SQL = TRIAGE_CTES + "SELECT cell_id, perturbation FROM cells2"

ESCAPER_RUN_SQL = FILTER_SMALL_GROUPS_SQL

TOP_ESCAPERS_SQL = TRIAGE_CTES + """,
st AS (SELECT perturbation, count(*) AS n_total, count(*) FILTER (WHERE is_escaper) AS n_escaped
       FROM flag WHERE perturbation <> 'non-targeting' GROUP BY perturbation)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n_escaped DESC, perturbation) AS rank,
                      perturbation, n_escaped, n_total FROM st) WHERE rank <= 40"""

FILTER_GENES_AMBIENT_SQL = TRIAGE_CTES + "SELECT gene_id, n_cells, ambient AS passes FROM gf"

FILTER_GENES_ADAPTIVE_SQL = TRIAGE_CTES + "SELECT gene_id, n_cells, mean, adaptive AS passes FROM gf WHERE ambient"

PERTURBATION_TARGETS_SQL = TRIAGE_CTES + "SELECT perturbation, gene_id FROM targets2"

MATCH_MARKER_GENES_SQL = TRIAGE_CTES + "SELECT gene_set, gene_id FROM markers"

RESCUE_TARGETS_SQL = TRIAGE_CTES + """
SELECT gene_id, gene, row_number() OVER (ORDER BY gene) AS rank FROM gs WHERE status = 'target'"""

RESCUE_MARKER_GENES_SQL = TRIAGE_CTES + "SELECT gene_id, gene FROM gs WHERE status = 'marker'"

GENE_WATERFALL_SQL = TRIAGE_CTES + """
SELECT 0 AS step_no, 'start' AS step, count(*) AS remaining FROM gs
UNION ALL SELECT 1, 'ambient', count(*) FILTER (WHERE ambient) FROM gs
UNION ALL SELECT 2, 'adaptive', count(*) FILTER (WHERE adaptive) FROM gs
UNION ALL SELECT 3, 'rescued', count(*) FILTER (WHERE status IS NOT NULL) FROM gs"""

GENE_TRIAGE_RUN_SQL = TRIAGE_CTES + "SELECT gene_id, gene, status FROM kept_genes"

TRIAGE_RUN_SQL = TRIAGE_CTES + "SELECT cell_id, gene_id, value FROM x3"

MATRIX_SNAPSHOT_SQL = TRIAGE_CTES + """,
s AS (SELECT (SELECT count(*) FROM cells2) AS n_cells, (SELECT count(*) FROM kept_genes) AS n_genes,
             (SELECT count(*) FROM x3) AS nnz)
SELECT n_cells, n_genes, nnz,
       CASE WHEN n_cells = 0 OR n_genes = 0 THEN 0.0 ELSE 100.0 * (1 - nnz / (n_cells * n_genes)) END AS pct_zeros
FROM s"""

RENUMBER_GENES_SQL = TRIAGE_CTES + """
SELECT gene_id, gene, (row_number() OVER (ORDER BY gene_id) - 1) AS position FROM kept_genes"""
