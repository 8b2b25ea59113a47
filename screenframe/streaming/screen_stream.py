"""Ingest screen rows arriving as files, restartable, ending with the batch ingest's tables.

Each micro-batch appends its raw rows to a staging table under a folder named by its
batch id (a replayed batch overwrites its own folder, so a restart never duplicates
rows), then decides the cells that it brings. Only for cells that an earlier batch brought too are earlier rows read
again: identical repeats count once, a cell whose rows differ is rejected, and a malformed row is quarantined.
Decisions and count rows are appended under the batch id; readers keep, per cell, the latest decision only, so a
later conflicting row withdraws counts emitted earlier.

Streams know their files by name alone. A state therefore also records length and time of each file, and a source in
which a known file has changed or gone is read afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenframe.operators.matrix import GenePanel
from screenframe.session import cut_lineage
from screenframe.sources.cache import listed_files
from screenframe.sources.screen_rows import ingest_screen_rows
from screenframe.sources.store import path_exists

#: Size of the files that one micro-batch takes. Each batch has a fixed cost, so there must not be one for every small file.
BATCH_BYTES = 1 << 30
#: Staged rows lie in this many folders by cell, so that few are opened to find the earlier rows of some cells.
BUCKETS = 16


def _process_batch(out_dir: str, panel: GenePanel):
    bucket = F.coalesce(F.pmod(F.xxhash64("cell_id"), F.lit(BUCKETS)), F.lit(0)).cast("int")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(
            f"{out_dir}/staged/batch_id={batch_id}")
        staged = spark.read.parquet(f"{out_dir}/staged")
        new, earlier = staged.where(F.col("batch_id") == batch_id), staged.where(F.col("batch_id") < batch_id)
        touched = new.select("cell_id").where("cell_id is not null").distinct()
        repeated = cut_lineage(touched.join(earlier.select("cell_id"), "cell_id", "left_semi"))
        opened = [r[0] for r in repeated.select(bucket).distinct().collect()]
        again = earlier.where(F.col("bucket").isin(opened)).join(repeated, "cell_id", "left_semi")
        ing = ingest_screen_rows(new.unionByName(again).drop("batch_id", "bucket"), panel)
        accepted = ing.cells.select("cell_id", F.lit(True).alias("accepted"))
        decided = touched.join(accepted, "cell_id", "left").select("cell_id", F.coalesce("accepted", F.lit(False)).alias("accepted"))
        for name, table in {"decisions": decided, "counts_log": ing.long(), "cells_log": ing.cell_table(),
                            "quarantine": ing.quarantine}.items():
            table.withColumn("decided_at", F.lit(batch_id)).write.mode("overwrite").parquet(
                f"{out_dir}/{name}/batch_id={batch_id}")
        ing.cells.unpersist()

    return run


def _current_state(spark: SparkSession, source: str, state_dir: str) -> str:
    """The folder of the last state whose files are all unchanged, else a new one; all present files are recorded."""
    files = set(listed_files(spark, [source]))
    turn = 0
    while path_exists(spark, f"{state_dir}/{turn + 1}"):
        turn += 1
    known = set()
    if path_exists(spark, f"{state_dir}/{turn}/files/_SUCCESS"):
        known = {tuple(r) for r in spark.read.parquet(f"{state_dir}/{turn}/files").collect()}
        if not known <= files:
            turn, known = turn + 1, set()
    if files - known:
        spark.createDataFrame(sorted(files - known), "path string, length long, modified long").write.mode(
            "append").parquet(f"{state_dir}/{turn}/files")
    return f"{state_dir}/{turn}"


def run_stream(spark: SparkSession, source: str, panel: GenePanel, state_dir: str,
               max_bytes_per_trigger: int = BATCH_BYTES) -> str:
    """Process all files of the Parquet table ``source`` not processed yet; returns the folder of the resulting tables.

    ``source`` is one file or a folder of part files. ``state_dir`` must belong to this source, gene panel and
    version of the rules; later calls and calls after a stop go on from there.
    """
    out_dir = _current_state(spark, source, state_dir)
    stream = spark.readStream.schema(spark.read.parquet(source).schema).option(
        "maxBytesPerTrigger", max_bytes_per_trigger)
    if listed_files(spark, [source])[0][0].rstrip("/").endswith("/" + source.rstrip("/").rsplit("/", 1)[1]):
        folder, name = source.rstrip("/").rsplit("/", 1)  # a stream reads folders, here for one file
        stream = stream.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = stream.parquet(source)
    query = (
        stream.writeStream.foreachBatch(_process_batch(out_dir, panel))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out_dir


def latest(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Rows of ``table`` from each cell's latest decision, and only for accepted cells."""
    decisions = spark.read.parquet(f"{out_dir}/decisions")
    w = Window.partitionBy("cell_id")
    last = decisions.withColumn("_last", F.max("decided_at").over(w)).filter(
        (F.col("decided_at") == F.col("_last")) & F.col("accepted")
    ).select("cell_id", "decided_at")
    rows = spark.read.parquet(f"{out_dir}/{table}").drop("batch_id")
    return rows.join(last, ["cell_id", "decided_at"], "left_semi").drop("decided_at")
