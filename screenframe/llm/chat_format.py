"""Format conversations as training texts with a loss mask, assembled column by column.

The template writes each turn as ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts a
backslash follows every ``<``, so a control string can't arise there, and dropping it gives the
original back. A whole batch is assembled at once: the lengths of all segments give their places in
one preallocated Arrow buffer, and headers and contents are scattered to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>"
_OPEN, _ESCAPE = ord("<"), ord("\\")


def _segments(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all values of a column and where each begins and ends."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _escaped(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = _segments(column)
    opens = np.concatenate([[0], np.cumsum(data == _OPEN)])
    out = np.full(len(data) + opens[-1], _ESCAPE, np.uint8)
    out[np.arange(len(data)) + opens[:-1]] = data
    return out, offsets + opens[offsets]


def assemble(roles: pa.Array, texts: pa.Array, firsts: np.ndarray, trained_role: str) -> tuple[pa.Array, pa.Array]:
    """Formatted conversations, and the character ranges in them that count for the loss.

    Rows are turns in order; ``firsts`` holds the row at which each conversation begins.
    """
    role, role_at = _escaped(roles)
    text, text_at = _escaped(texts)
    role_n, text_n = np.diff(role_at), np.diff(text_at)
    header = len(TURN) + len(TEXT)
    ends = np.cumsum(role_n + text_n + header + len(END))
    starts = ends - (role_n + text_n + header + len(END))
    buffer = pa.allocate_buffer(int(ends[-1]))
    out = np.frombuffer(buffer, np.uint8)
    role_to = starts + len(TURN)
    text_to = role_to + role_n + len(TEXT)
    for mark, to in ((TURN, starts), (TEXT, role_to + role_n), (END, text_to + text_n)):
        out[to[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    out[np.repeat(role_to - role_at[:-1], role_n) + np.arange(len(role))] = role
    out[np.repeat(text_to - text_at[:-1], text_n) + np.arange(len(text))] = text

    offsets = np.append(starts[firsts], ends[-1])
    formatted = pa.Array.from_buffers(pa.large_string(), len(firsts), [None, pa.py_buffer(offsets), buffer])
    chars = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    conversation = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(starts))))
    trained = np.flatnonzero(np.array([r == trained_role for r in roles.to_pylist()], bool))
    begin = chars[offsets[conversation[trained]]]
    spans = pa.StructArray.from_arrays(
        [pa.array(chars[text_to[trained]] - begin), pa.array(chars[text_to[trained] + text_n[trained]] - begin)],
        ["start", "end"])
    counts = np.bincount(conversation[trained], minlength=len(firsts))
    return formatted, pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), spans)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` text and ``loss`` spans, a row for each conversation.

    ``loss`` holds the character ranges of the texts of ``trained_role``, as they stand in ``formatted``. Turns
    are ordered by ``turn``, nulls first, then role and text; repeated rows are turns of their own. Null
    roles and texts count as empty, and rows without a conversation id form one conversation.
    """
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")

    def form(table: pa.Table) -> pa.RecordBatch:
        ids, roles, texts = (c.combine_chunks() for c in table.columns)
        numbers = ids.fill_null(0).to_numpy()
        nulls = ids.is_null().to_numpy(zero_copy_only=False)
        firsts = np.flatnonzero(np.concatenate(
            [[True], (numbers[1:] != numbers[:-1]) | (nulls[1:] != nulls[:-1])]))
        formatted, loss = assemble(roles, texts, firsts, trained_role)
        return pa.RecordBatch.from_arrays([ids.take(pa.array(firsts)), formatted.cast(pa.string()), loss],
                                          ["conv_id", "formatted", "loss"])

    def form_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last conversation may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table])
            ids = table.column(0).to_pylist()
            cut = next((i + 1 for i in range(len(ids) - 2, -1, -1) if ids[i] != ids[-1]), 0)
            if cut:
                yield form(table.slice(0, cut))
            held = table.slice(cut)
        if held is not None:
            yield form(held)

    return rows.mapInArrow(form_batches, "conv_id long, formatted string, loss array<struct<start:bigint,end:bigint>>")


def _original(escaped: str) -> str:
    return escaped.replace("<\\", "<")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = formatted.split(TURN.decode())[1:]
    parts = (t.removesuffix(END.decode()).split(TEXT.decode()) for t in turns)
    return [(_original(role), _original(text)) for role, text in parts]


def read_loss_text(formatted: str, loss: list) -> str:
    """All text that counts for the loss, as it was before formatting."""
    return "".join(_original(formatted[s["start"]:s["end"]]) for s in loss)
