"""Edits of text values at any depth of a JSON text, all else kept to the letter.

Built-in expressions reach only paths that are known beforehand, so these run in Python on Arrow batches.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# In valid JSON a quotation mark only ever starts or ends a text. A colon after it makes it a key.
TEXT = re.compile(r'"(?:[^"\\]|\\.)*+"(\s*+:)?')


def _unique_keys(members: list[tuple]) -> dict:
    found = dict(members)
    if len(found) < len(members):
        raise ValueError("a key stands twice")
    return found


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def text_values(text: str | None) -> list[str] | None:
    """The different text values of a JSON object or array, keys left out.

    None for any other text, if an object has a key twice, or if it is nested too deeply to be read.
    """
    try:
        value = json.loads(text or "", object_pairs_hook=_unique_keys, parse_int=str, parse_float=str, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, (dict, list)):
        return None
    return sorted({json.loads(m[0]) for m in TEXT.finditer(text) if not m[1]})


def replace_values(text: str, new: dict[str, str]) -> tuple[str, int]:
    """Replace text values that equal a key of ``new``, and count them."""
    replaced = 0

    def one(found: re.Match) -> str:
        nonlocal replaced
        value = None if found[1] else new.get(json.loads(found[0]))
        replaced += value is not None
        return found[0] if value is None else json.dumps(value)

    return TEXT.sub(one, text) if new else text, replaced


@F.arrow_udf(ArrayType(StringType()))
def json_text_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([text_values(text) for text in batch.to_pylist()], pa.list_(pa.string()))


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("replaced", LongType())]))
def json_replace_values(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Takes texts and, for each, a list of (old, new) pairs."""
    kind = pa.struct([("text", pa.string()), ("replaced", pa.int64())])
    for texts, pairs in batches:
        rows = [replace_values(text, {p["old"]: p["new"] for p in new or []}) for text, new in zip(texts.to_pylist(), pairs.to_pylist())]
        yield pa.array([{"text": text, "replaced": n} for text, n in rows], kind)
