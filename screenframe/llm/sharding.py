"""A reproducible shuffle of a table into shards that any row can compute for itself.

Rows are numbered 0 to n - 1 in an order that only their ids decide. A Feistel network, keyed by a
seed, permutes a grid of slightly over n places; a number that lands outside 0 to n - 1 is
permuted again until it is inside (cycle walking). From its place, a row's shard and slot
follow by division: shards differ by one row at most and slots leave no gap.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Groups of ids that are numbered side by side.
BUCKETS = 4_096
_ROUNDS = 4


def permute(number: Column, n: int, seed: int = 0) -> Column:
    """The place from 0 to ``n - 1`` of each ``number`` from 0 to ``n - 1``; no two share one."""
    width = isqrt(max(n - 1, 0)) + 1
    height = max(1, -(-n // width))

    def feistel(x: Column) -> Column:
        left, right = F.floor(x / width), x % width
        for i in range(_ROUNDS):
            if i % 2:
                right = (right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(i)), F.lit(width))) % width
            else:
                left = (left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(i)), F.lit(height))) % height
        return left * width + right

    # At most height * width - n steps in a row can stay outside.
    outside = max(1, height * width - n)
    first = F.transform(F.array(number.cast("long")), feistel)[0]
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(outside)), first,
                         lambda x, _: F.when(x < n, x).otherwise(feistel(x)))
    return F.when(first < n, first).otherwise(walked)


def number_rows(rows: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``rows`` with ``row_number`` from 0 without gaps, the same however the rows are partitioned.

    An own column of that name is replaced and plays no part in the order.
    Ids are dealt to buckets by hash and ordered within. Rows with equal ids are ordered by
    their other columns; entirely equal rows can stand for each other.
    """
    rows = rows.drop("row_number")
    bucket = F.pmod(F.xxhash64(id_col), F.lit(BUCKETS)).cast("int")
    sizes = rows.select(bucket.alias("_bucket")).groupBy("_bucket").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    rest = [c for c in rows.columns if c != id_col]
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(id_col, *rest)) - 1
    return (rows.withColumn("_bucket", bucket).withColumn("_place", place)
            .join(F.broadcast(starts), "_bucket")  # one row for each bucket
            .withColumn("row_number", F.col("_start") + F.col("_place")).drop("_bucket", "_place", "_start"))


def shard_rows(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
               seed: int = 0) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``size`` is the text's UTF-8 bytes plus one; a null text has none. Documents with equal texts
    are dealt like any others.
    """
    data = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(data) + 1).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"))
    place = permute(F.col("row_number"), docs.count(), seed)
    return number_rows(rows).withColumn("_place", place).select(
        "doc_id", "size", "text_crc32", (F.col("_place") % n_shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / n_shards).cast("long").alias("slot"))
