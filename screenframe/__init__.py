"""screenframe: Spark-native processing of single-cell perturbation-screen count matrices.

The matrix is held in *cell-row form*: one row per cell carrying its label, batch and an
array of ``struct<gene_id:int, value:double>`` holding the non-zero counts.  Cell filters,
normalisation and per-cell scores are then row-local (no shuffle); per-gene and per-label
statistics are an ``inline`` followed by a partially aggregated ``groupBy``; the long
``(cell_id, gene_id, value)`` table is produced with ``inline`` only when a caller needs it.
"""

CONTROL_LABEL = "non-targeting"

__all__ = ["CONTROL_LABEL"]
