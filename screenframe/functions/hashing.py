"""Reproducible pseudo-random orderings.

A draw orders its items by ``xxhash64(seed, tag, key)`` and breaks ties by the key, so
the same seed and input select the same items on any partitioning.  Each draw uses its
own tag, which keeps, for example, the validation draw independent of the test draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_order(seed: int | Column, tag: str, *keys: Column | str) -> Column:
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    return F.xxhash64(seed_col.cast("long"), F.lit(tag), *keys)
