"""Gene-indexed lookup arrays.

Gene ids are positions ``0 .. G-1`` of the panel, so a per-gene parameter (a keep mask,
a weight, a clip value) becomes one constant array that every row indexes with
``get(array, gene_id)``.  The array is a literal, so lookups need no join and no shuffle.  The
panel is a bounded dimension: it does not grow with the number of cells.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: list, element_type: str) -> Column:
    """A foldable constant ``array<element_type>`` holding ``values``.

    The values cross to the JVM as one block of bytes, not one by one.
    """
    if not len(values):
        return F.array().cast(f"array<{element_type}>")
    context = SparkContext._active_spark_context
    jvm, block = context._jvm, np.asarray(values, ">f8").tobytes()
    numbers = context._gateway.new_array(jvm.double, len(values))
    jvm.java.nio.ByteBuffer.wrap(block).asDoubleBuffer().get(numbers)
    return Column(jvm.org.apache.spark.sql.functions.lit(numbers)).cast(f"array<{element_type}>")


def mask_array(gene_ids: Iterable[int], n_genes: int) -> Column:
    """Boolean array with ``True`` at the given gene ids."""
    mask = np.zeros(n_genes)
    mask[[int(g) for g in gene_ids]] = 1
    return constant_array(mask, "boolean")
