"""Tables of a run that are built once and read by every later step and by restarted runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Parquet row groups are the least that a task can read. Small ones let all cores share a table, and bound what one task reads.
ROW_GROUP_BYTES = 8 << 20


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


class TableStore:
    """Named tables below one folder.

    A table counts as stored once Spark has left its ``_SUCCESS`` marker, so one whose writing was stopped is built
    again. The folder must belong to one set of inputs and parameters (``sources.cache.file_fingerprint``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def has(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.folder}/{name}/_SUCCESS")

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table ``name``, which ``build`` gives if there is none yet."""
        path = f"{self.folder}/{name}"
        if not self.has(name):
            build().write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        return self.spark.read.parquet(path)

    def below(self, name: str) -> "TableStore":
        """A store in a folder of its own, for a part of the run."""
        return TableStore(self.spark, f"{self.folder}/{name}")
