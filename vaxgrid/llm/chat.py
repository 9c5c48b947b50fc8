"""Format conversations for training, with a mask of the text to learn.

A batch of conversations is put together as bytes: the lengths of all headers and texts
give every segment's place in the output, and numpy copies each kind of segment into one
preallocated Arrow buffer. No string is built per turn.

A turn reads ``<|turn|>role<|says|>text<|end|>``. Inside roles and texts ``<|`` becomes
``<\\|``, and each further backslash between the two characters is kept by adding one, so no
text can contain a marker and every text can be restored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxgrid.llm.text import bound_arrow_batches

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"
FORMATTED = "formatted string, loss array<struct<start: int, end: int>>"


def escape(values: pa.Array) -> pa.Array:
    """Add a backslash to what would otherwise read as the start of a marker."""
    return pc.replace_substring_regex(values, r"<(\\*)\|", r"<\1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All strings' bytes in a row, and each string's length."""
    lengths = pc.binary_length(values).to_numpy(zero_copy_only=False).astype(np.int64)
    _, offsets, data = values.buffers()
    first = np.frombuffer(offsets, np.int32)[values.offset] if len(values) else 0
    joined = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return joined[first:first + lengths.sum()], lengths


def _scatter(out: np.ndarray, at: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> None:
    """Copy strings that lie in a row in ``data`` to the places ``at`` of ``out``."""
    source = np.cumsum(lengths) - lengths
    out[np.arange(len(data)) + np.repeat(at - source, lengths)] = data


def assemble(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Formatted conversations and, in bytes, where their learned texts start and end."""
    counts = turns.value_lengths().to_numpy(zero_copy_only=False)
    flat = turns.flatten()
    role, text = (escape(pc.fill_null(flat.field(name), "")) for name in ("role", "text"))
    (roles, role_len), (texts, text_len) = _bytes(role), _bytes(text)
    marks = [np.frombuffer(mark.encode(), np.uint8) for mark in (TURN, SAYS, END)]
    lengths = np.stack([np.full(len(flat), len(marks[0])), role_len, np.full(len(flat), len(marks[1])), text_len,
                        np.full(len(flat), len(marks[2]))], 1)
    ends = np.cumsum(lengths).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(lengths.sum()), np.uint8)
    for mark, column in zip(marks, (0, 2, 4)):
        out[starts[:, column, None] + np.arange(len(mark))] = mark
    _scatter(out, starts[:, 1], roles, role_len)
    _scatter(out, starts[:, 3], texts, text_len)

    turn_bounds = np.concatenate([[0], np.cumsum(counts)])
    bounds = np.concatenate([starts[:, 0], [len(out)]])[turn_bounds]
    formatted = pa.Array.from_buffers(pa.string(), len(counts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)])
    learned = pc.equal(role, LEARNED_ROLE).to_numpy(zero_copy_only=False).astype(bool)
    base = np.repeat(bounds[:-1], counts)
    spans = pa.StructArray.from_arrays([pa.array((x[:, 3] - base)[learned], pa.int32()) for x in (starts, ends)], ["start", "end"])
    spans_before = np.concatenate([[0], np.cumsum(learned)])[turn_bounds]
    return formatted, pa.ListArray.from_arrays(pa.array(spans_before, pa.int32()), spans)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), *assemble(batch.column(1))], ["conv_id", "formatted", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted``, and ``loss`` (byte spans of what the assistant says).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are in order of
    ``turn``, NULL first, ties by role and text; repeated rows are repeated turns. NULL roles and
    texts are empty. Rows without a conv_id form a conversation of their own. A conversation is
    one string and so has to fit in a task.
    """
    bound_arrow_batches(turns.sparkSession)
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return (conversations.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
            .mapInArrow(_format, f"conv_id {kind}, {FORMATTED}"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made of."""
    def turn(part: Column) -> Column:
        said = F.locate(SAYS, part)
        text = F.substr(part, said + len(SAYS), F.length(part) - said - F.lit(len(SAYS) + len(END) - 1))
        return F.struct(unescape(F.substr(part, F.lit(1), said - 1)).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    raw = formatted.cast("binary")
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substr(raw, s["start"] + 1, s["end"] - s["start"]).cast("string"))), "")
