"""Rules on gene symbols and metadata text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 13 mitochondrially encoded human genes accepted by the explicit-list mode.
MITO_GENE_LIST = [
    "MT-ND1", "MT-ND2", "MT-ND3", "MT-ND4", "MT-ND4L", "MT-ND5", "MT-ND6",
    "MT-CO1", "MT-CO2", "MT-CO3", "MT-ATP6", "MT-ATP8", "MT-CYB",
]

MITO_MODES = ("prefix", "human", "other", "list")


def is_mito(symbol: Column, mode: str = "prefix") -> Column:
    """Mitochondrial gene test.

    ``prefix`` accepts ``MT-`` or ``mt-``; ``human`` only ``MT-``; ``other`` only ``mt-``
    (non-human organisms); ``list`` the 13 named genes.
    """
    if mode == "prefix":
        return symbol.startswith("MT-") | symbol.startswith("mt-")
    if mode == "human":
        return symbol.startswith("MT-")
    if mode == "other":
        return symbol.startswith("mt-")
    if mode == "list":
        return symbol.isin(MITO_GENE_LIST)
    raise ValueError(f"unknown mitochondrial mode {mode!r}; expected one of {MITO_MODES}")


def is_ribo(symbol: Column) -> Column:
    """Ribosomal protein genes: symbols starting ``RPL`` or ``RPS`` (case-sensitive)."""
    return symbol.startswith("RPL") | symbol.startswith("RPS")


def norm_text(text: Column) -> Column:
    """Lower-case and turn ``-`` and space into ``_``, for vocabulary matching."""
    return F.translate(F.lower(text), "- ", "__")
