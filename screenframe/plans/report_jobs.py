"""Diagnostic tables and metadata detection over a folder of raw screen tables.

Each job takes ``(spark, data_dir)`` and returns the numbers behind one diagnostic
chart or one detection step, computed over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.functions.histogram import histogram
from screenframe.functions.quantiles import exact_percentiles
from screenframe.operators import genes as gn
from screenframe.operators import profiling as pf
from screenframe.plans.jobs import load_triage
from screenframe.sources.tables import read_table

SCREEN_METADATA = ["barcode", "gene", "gem_group", "guide_id"]
PANEL_METADATA = ["gene", "gene_accession", "feature_type", "chromosome"]
QUARTILES = {"min": 0.0, "q25": 0.25, "median": 0.5, "q75": 0.75, "max": 1.0}


def report_qc_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, min, quartiles and max of the three cell metrics before and after cell filtering."""
    t = load_triage(spark, data_dir)
    metrics = ["n_genes", "total_counts", "pct_counts_mt"]

    def stacked(df, stage):
        return df.select(
            "cell_id", F.lit(stage).alias("stage"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
                                for m in metrics])).alias("_m"),
        ).select("cell_id", "stage", "_m.metric", "_m.v")

    long = stacked(t.cells_qc, "before").unionByName(stacked(t.qc_kept, "after"))
    pct = exact_percentiles(long, ["stage", "metric"], "v", "cell_id", QUARTILES)
    n = long.filter(F.col("v").isNotNull()).groupBy("stage", "metric").agg(F.count(F.lit(1)).alias("n"))
    return n.join(pct, ["stage", "metric"], "left").select(
        "stage", "metric", F.col("n").cast("long"), *[F.col(c).cast("double") for c in QUARTILES]
    )


def report_mito_pass_fail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_triage(spark, data_dir)
    limit = t.p.qc.max_pct_mt
    agg = t.cells_qc.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.coalesce(F.col("pct_counts_mt") <= limit, F.lit(False))).alias("pass"),
    ).first()
    total, ok = int(agg["all"]), int(agg["pass"] or 0)
    rows = [("pass", ok), ("fail", total - ok)]
    return spark.createDataFrame(
        [(o, n, 100.0 * n / total if total else 0.0) for o, n in rows], "outcome string, n_cells long, pct double"
    )


def report_group_size_hist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_triage(spark, data_dir)
    sizes = t.group_sizes
    n_below = sizes.filter(F.col("n_cells") < t.p.min_group_cells).count()
    return histogram(sizes, "n_cells", 80).select("bin", "lo", "hi", "n", F.lit(n_below).cast("long").alias("n_below"))


def report_gene_mean_hist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_triage(spark, data_dir)
    means = gn.gene_metrics(t.clean_cells, t.kept_genes).select(F.log1p("mean").alias("v"))
    return histogram(means, "v", 100)


def report_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_triage(spark, data_dir)
    counts = [
        (0, "ingest", t.cells_qc.count()),
        (1, "cell_qc", t.qc_kept.count()),
        (2, "escapers", t.cells_p2.count()),
        (3, "gene_filter", t.clean_cells.count()),
    ]
    start = counts[0][2]
    rows = []
    for i, step, n in counts:
        pct = 100.0 * n / start if start else 0.0
        band = "high" if pct > 80 else "medium" if pct > 50 else "low" if pct > 30 else "critical"
        rows.append((i, step, n, pct, band))
    return spark.createDataFrame(rows, "step_no int, step string, n_cells long, pct double, band string")


# --- metadata profiling ------------------------------------------------------------------

def profile_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values and first examples of each metadata column of the cells and the gene panel."""
    cells, panel = read_table(spark, data_dir, "screen_cells"), read_table(spark, data_dir, "gene_panel")
    return pf.profile_columns(cells, "cell_id", SCREEN_METADATA, "screen_cells", 4).unionByName(
        pf.profile_columns(panel, "gene_id", PANEL_METADATA, "gene_panel", 3))


def profile_label_likeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each metadata column's first values look like gene symbols."""
    return pf.label_likeness(read_table(spark, data_dir, "screen_cells"), "cell_id", SCREEN_METADATA)


def detect_control_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of each metadata column that names control cells, if any does."""
    return pf.control_label(read_table(spark, data_dir, "screen_cells"), "cell_id", SCREEN_METADATA)


def _text_columns(spark: SparkSession, data_dir: str) -> list[str]:
    schema = read_table(spark, data_dir, "screen_cells").schema
    return [c for c in SCREEN_METADATA if schema[c].dataType.simpleString() == "string"]


def detect_label_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name scores of the metadata columns and the one that holds the perturbation labels."""
    likeness = pf.label_likeness(read_table(spark, data_dir, "screen_cells"), "cell_id", SCREEN_METADATA)
    return pf.label_column(likeness, SCREEN_METADATA, _text_columns(spark, data_dir)).select("column", "score", "chosen")


def detect_batch_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata columns whose names fit a batch best."""
    return pf.batch_columns(read_table(spark, data_dir, "screen_cells"), "cell_id", SCREEN_METADATA)


def label_value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.label_value_counts(read_table(spark, data_dir, "screen_cells"), "cell_id", "gene")


def _haystack(spark: SparkSession, data_dir: str) -> DataFrame:
    lanes = read_table(spark, data_dir, "lane_runs")
    text_cols = [f.name for f in lanes.schema.fields if f.dataType.simpleString() == "string"]
    parts = [lanes.select(F.col(c).alias("value")) for c in text_cols]
    cells = read_table(spark, data_dir, "screen_cells")
    parts += [cells.select(F.col(c).cast("string").alias("value")) for c in ("barcode", "gene", "guide_id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_keyword_evidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.keyword_evidence(_haystack(spark, data_dir), read_table(spark, data_dir, "gene_panel"))


def metadata_detection_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per detected role: label column, control label, batch column, organism, cell line."""
    cells = read_table(spark, data_dir, "screen_cells")
    columns = [c for c in cells.columns if c != "cell_id"
               and not cells.schema[c].dataType.simpleString().startswith("array")]
    text = [c for c in columns if cells.schema[c].dataType.simpleString() == "string"]
    label = pf.label_column(pf.label_likeness(cells, "cell_id", columns), columns, text).filter("chosen").collect()
    rows = []
    if label:
        col, method = label[0]["column"], label[0]["method"]
        rows.append(("label_column", col, method))
        ctrl = pf.control_label(cells, "cell_id", [col]).first()
        rows.append(("control_label", ctrl["control_label"], ctrl["method"]))
    else:
        rows += [("label_column", None, "not_found"), ("control_label", None, "not_found")]
    batch = pf.batch_columns(cells, "cell_id", columns).filter("chosen").collect()
    rows.append(("batch_column", batch[0]["column"], "vocabulary") if batch else ("batch_column", None, "not_found"))
    ev = {r["evidence"]: r for r in pf.keyword_evidence(_haystack(spark, data_dir), read_table(spark, data_dir, "gene_panel")).collect()}
    rows.append(("organism", ev["organism"]["value"], ev["organism"]["method"]))
    cl = ev["cell_line"]
    rows.append(("cell_line", None if cl["method"] == "not_found" else cl["value"], cl["method"]))
    return spark.createDataFrame(rows, "role string, value string, method string")
