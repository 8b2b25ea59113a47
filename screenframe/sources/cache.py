"""A stored sparse ingest that is reused only while its inputs and parameters are unchanged.

The store lives below the work root in a folder named by a fingerprint of the input
files (path, length, modification time) and the ingest parameters.  Each table is
written with Spark's commit protocol, which leaves ``_SUCCESS`` only after a complete
write; a store missing any marker is rebuilt from the raw rows, never read.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from screenframe.session import work_root

PARTS = ("cells", "quarantine", "counts")


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def listed_files(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int]]:
    """Name, length and modification time of every data file below ``paths``, sorted."""
    entries = []
    for path in paths:
        p, fs = _fs(spark, path)
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            if not st.getPath().getName().startswith(("_", ".")):
                entries.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(entries)


def file_fingerprint(spark: SparkSession, paths: list[str], params: dict) -> str:
    """Digest of every data file below ``paths`` and of ``params``."""
    blob = json.dumps({"files": listed_files(spark, paths), "params": params}, sort_keys=True)
    return hashlib.sha256(blob.encode()).hexdigest()[:24]


def is_complete(spark: SparkSession, store: str) -> bool:
    for part in PARTS:
        p, fs = _fs(spark, f"{store}/{part}/_SUCCESS")
        if not fs.exists(p):
            return False
    return True


def cached_ingest(
    spark: SparkSession, inputs: list[str], params: dict, build, name: str = "ingest_cache"
) -> tuple[dict[str, DataFrame], bool]:
    """Return the stored tables for this fingerprint, building them with ``build()`` first
    when no complete copy exists.  ``build`` returns a dict of the three DataFrames.
    The second value tells whether the copy was reused."""
    store = f"{work_root(spark)}/{name}/{file_fingerprint(spark, inputs, params)}"
    reused = is_complete(spark, store)
    if not reused:
        tables = build()
        for part in PARTS:
            tables[part].write.mode("overwrite").parquet(f"{store}/{part}")
    return {part: spark.read.parquet(f"{store}/{part}") for part in PARTS}, reused
