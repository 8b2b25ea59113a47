"""The cell-row count matrix and its gene panel.

``cells`` has one row per cell: ``cell_id``, ``perturbation``, ``batch`` and ``counts``,
an ``array<struct<gene_id:int, value:double>>`` of the non-zero values (absent means 0).
Extra per-cell columns (``split``, scores, metrics) ride along.  A cell can appear once
per split it belongs to, so after splitting the row key is ``(split, cell_id)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenframe.functions.lookup import mask_array

COUNTS_TYPE = "array<struct<gene_id:int,value:double>>"


@dataclass(frozen=True)
class GenePanel:
    """The gene dimension: ``gene_id`` is the position ``0 .. size-1`` in count arrays."""

    genes: DataFrame  # gene_id int, gene string, ...
    size: int

    @staticmethod
    def from_table(panel: DataFrame) -> "GenePanel":
        stats = panel.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("gene_id").alias("n_ids"),
            F.min("gene_id").alias("lo"),
            F.max("gene_id").alias("hi"),
            F.count_distinct("gene").alias("n_symbols"),
            F.count_if(F.col("gene").isNull() | F.col("gene_id").isNull()).alias("n_null"),
        ).first()
        n = int(stats["n"])
        if stats["n_null"]:
            raise ValueError("gene panel has null gene ids or symbols")
        if n and (stats["n_ids"] != n or stats["lo"] != 0 or stats["hi"] != n - 1):
            raise ValueError("gene panel ids must be the positions 0 .. n-1, each once")
        if stats["n_symbols"] != n:
            dup = (
                panel.groupBy("gene").count().filter("count > 1").orderBy("gene").limit(5).collect()
            )
            raise ValueError(f"gene panel repeats symbols exactly: {[r['gene'] for r in dup]}")
        genes = panel.select(F.col("gene_id").cast("int").alias("gene_id"), "gene", *[
            c for c in panel.columns if c not in ("gene_id", "gene")
        ])
        return GenePanel(genes=genes, size=n)

    def ids_where(self, predicate: Column) -> list[int]:
        return [int(r[0]) for r in self.genes.filter(predicate).select("gene_id").collect()]


def counts_total(counts: str | Column = "counts") -> Column:
    c = F.col(counts) if isinstance(counts, str) else counts
    return F.aggregate(c["value"], F.lit(0.0), lambda acc, v: acc + v)


def counts_masked_total(mask: Column, counts: str = "counts") -> Column:
    return F.aggregate(
        F.col(counts), F.lit(0.0),
        lambda acc, e: acc + F.when(F.get(mask, e["gene_id"]), e["value"]).otherwise(F.lit(0.0)),
    )


def counts_value_of(gene_id: Column, counts: str = "counts") -> Column:
    """The stored value of one gene in the row, 0 when absent."""
    place = F.array_position(F.col(counts)["gene_id"], gene_id)
    return F.coalesce(F.get(F.col(counts)["value"], (place - 1).cast("int")), F.lit(0.0))


def keep_genes(cells: DataFrame, gene_ids: list[int], n_genes: int, counts: str = "counts") -> DataFrame:
    """Drop every stored entry whose gene is not in ``gene_ids`` (cells themselves stay)."""
    mask = mask_array(gene_ids, n_genes)
    return cells.withColumn(counts, F.filter(F.col(counts), lambda e: F.get(mask, e["gene_id"])))


def map_values(cells: DataFrame, fn, counts: str = "counts") -> DataFrame:
    """Apply ``fn(value_column, entry)`` to every stored value."""
    return cells.withColumn(
        counts,
        F.transform(
            F.col(counts),
            lambda e: F.struct(e["gene_id"].alias("gene_id"), fn(e["value"], e).alias("value")),
        ),
    )


def to_long(cells: DataFrame, *keep: str, counts: str = "counts") -> DataFrame:
    """One row per stored entry: ``*keep, gene_id, value``; no shuffle."""
    return cells.select(*keep, F.inline(F.col(counts)))


def gene_sums(cells: DataFrame, by: list[str] | None = None, counts: str = "counts") -> DataFrame:
    """Per gene (and ``by`` group): cells detecting it, sum and sum of squares of values.

    Aggregated map-side first, so the shuffle carries at most one row per gene per group
    per task whatever the group sizes.
    """
    keys = list(by or [])
    return (
        to_long(cells, *keys, counts=counts)
        .groupBy(*keys, "gene_id")
        .agg(
            F.count_if(F.col("value") > 0).alias("n_cells"),
            F.sum("value").alias("total"),
            F.sum(F.col("value") * F.col("value")).alias("total_sq"),
        )
    )
