"""Small helpers shared by the text operators."""

from __future__ import annotations

import pyarrow as pa


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; a null text counts as empty."""
    return [b"" if x is None else x for x in column.cast(pa.large_binary()).to_pylist()]
