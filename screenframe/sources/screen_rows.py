"""Ingest of raw per-cell sparse count rows.

Input rows carry ``cell_id``, a label, a batch and two aligned arrays: gene positions and
counts.  The ingest

* keeps one copy of rows repeated identically,
* rejects every row of a ``cell_id`` delivered with differing content,
* rejects malformed rows (null arrays, unequal lengths, positions outside the panel or
  repeated in a row, NaN / infinite / negative counts, null label),
* returns the accepted cells in cell-row form with zero counts dropped.

Only the cells that occur more than once are shuffled by ``cell_id``; the check that
finds them shuffles 16 bytes per row.  Everything else is a narrow scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from screenframe.operators.matrix import COUNTS_TYPE, GenePanel, to_long
from screenframe.operators.ranking import broadcast_if_small
from screenframe.session import cut_lineage

INF = float("inf")


@dataclass(frozen=True)
class Ingested:
    cells: DataFrame        # cell rows: cell_id, perturbation, batch, counts, + passthrough
    quarantine: DataFrame   # rejected input rows with ``reason``
    panel: GenePanel

    def long(self) -> DataFrame:
        """The long count table: ``cell_id, gene_id, value``."""
        return to_long(self.cells, "cell_id")

    def cell_table(self) -> DataFrame:
        """``cell_id, perturbation, batch, n_stored`` for every accepted cell."""
        return self.cells.select(
            "cell_id", "perturbation", "batch", F.size("counts").cast("long").alias("n_stored")
        )


def row_fault(idx: str, vals: str, label: str, n_genes: int):
    """Reason a sparse row is malformed, or null when it is well formed.

    Smallest and largest elements tell of most faults; ``array_contains`` is null if it meets a null and no match.
    """
    i, v = F.col(idx), F.col(vals)

    def faulty(elements: Column, too_large: Column) -> Column:
        return F.coalesce(F.array_contains(elements, -1), F.lit(True)) | F.coalesce(
            (F.array_min(elements) < 0) | too_large, F.lit(False))

    return (
        F.when(i.isNull() | v.isNull(), F.lit("null_array"))
        .when(F.size(i) != F.size(v), F.lit("length_mismatch"))
        .when(
            faulty(i, F.array_max(i) >= n_genes),
            F.lit("position_outside_panel"),
        )
        .when(F.size(F.array_distinct(i)) != F.size(i), F.lit("repeated_position"))
        .when(
            faulty(v, F.array_max(v) >= F.lit(INF)),  # NaN is larger still
            F.lit("invalid_count"),
        )
        .when(F.col(label).isNull(), F.lit("null_label"))
    )


def _row_hash(raw: DataFrame) -> Column:
    """Hash of a whole row that also tells where its nulls are, which plain hashing skips."""
    parts = []
    for field in raw.schema.fields:
        c = F.col(field.name)
        parts += [c, c.isNull()]
        if isinstance(field.dataType, ArrayType):
            nulls = F.transform(c, lambda x: x.isNull())
            if isinstance(field.dataType.elementType, NumericType):  # looked for one by one only where there may be some
                nulls = F.when(F.coalesce(F.array_contains(c, -1), F.lit(True)), nulls)
            parts.append(nulls)
    return F.xxhash64(*parts)


def resolve_repeats(raw: DataFrame, key: str = "cell_id") -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (one row per key, conflicting rows).

    Identical repeats collapse to one row; keys delivered with differing rows go to the
    second frame whole.  Only keys seen more than once are shuffled with their content.
    """
    hashed = raw.withColumn("_row_hash", _row_hash(raw))
    repeats = cut_lineage(
        hashed.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n_rows"), F.count_distinct("_row_hash").alias("_n_versions"))
        .filter(F.col("_n_rows") > 1)
    )
    repeats_b = broadcast_if_small(repeats)
    singles = hashed.join(repeats_b, key, "left_anti")
    identical = (
        hashed.join(repeats_b.filter(F.col("_n_versions") == 1).select(key), key, "left_semi")
        .dropDuplicates([key])
    )
    conflicting = hashed.join(repeats_b.filter(F.col("_n_versions") > 1).select(key), key, "left_semi")
    return singles.unionByName(identical).drop("_row_hash"), conflicting.drop("_row_hash")


def ingest_screen_rows(
    raw: DataFrame,
    panel: GenePanel,
    label_col: str = "gene",
    batch_col: str = "gem_group",
    idx_col: str = "gene_idx",
    value_col: str = "umi",
) -> Ingested:
    """Validate raw sparse rows into the cell-row matrix, a quarantine and the panel."""
    null_ids = raw.filter(F.col("cell_id").isNull()).withColumn("reason", F.lit("null_cell_id"))
    unique_rows, conflicting = resolve_repeats(raw.filter(F.col("cell_id").isNotNull()))
    checked = unique_rows.withColumn("reason", row_fault(idx_col, value_col, label_col, panel.size))
    quarantine = (
        checked.filter(F.col("reason").isNotNull())
        .unionByName(conflicting.withColumn("reason", F.lit("conflicting_rows")))
        .unionByName(null_ids)
    )
    passthrough = [c for c in raw.columns if c not in ("cell_id", label_col, batch_col, idx_col, value_col)]
    entries = F.arrays_zip(F.col(idx_col).cast("array<int>").alias("gene_id"),
                           F.col(value_col).cast("array<double>").alias("value"))
    cells = checked.filter(F.col("reason").isNull()).select(
        F.col("cell_id").cast("long").alias("cell_id"),
        F.col(label_col).alias("perturbation"),
        F.col(batch_col).alias("batch"),
        F.when(F.array_contains(value_col, 0), F.filter(entries, lambda e: e["value"] != 0)).otherwise(entries).cast(
            COUNTS_TYPE).alias("counts"),
        *passthrough,
    )
    # Every later phase scans the accepted cells several times: keep them (spilling to
    # disk if needed) rather than re-validating the raw rows for each statistic.
    return Ingested(cells=cells.persist(StorageLevel.MEMORY_AND_DISK), quarantine=quarantine, panel=panel)


def write_ingest(ing: Ingested, out_dir: str) -> dict[str, str]:
    """Write the long count table, the cell table and the quarantine under ``out_dir``."""
    paths = {
        "counts": f"{out_dir}/counts",
        "cells": f"{out_dir}/cells",
        "quarantine": f"{out_dir}/quarantine",
    }
    ing.long().write.mode("overwrite").parquet(paths["counts"])
    ing.cell_table().write.mode("overwrite").parquet(paths["cells"])
    ing.quarantine.write.mode("overwrite").parquet(paths["quarantine"])
    return paths
