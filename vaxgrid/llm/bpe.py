"""Byte-level BPE encoding and decoding with tiktoken rank files.

A long text is cut into overlapping chunks, one row each, that are split into pre-tokens by
different tasks. A chunk may start inside a pre-token, but the boundaries that two chunks see
soon agree in their overlap. Each chunk answers for the text from the cut in its first overlap
to the cut in its last, and the ids of all chunks are put together by text and chunk number.
Ids are packed as little-endian unsigned 32-bit integers, the form training shards store.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from vaxgrid.llm.text import bound_arrow_batches
from vaxgrid.sources.tables import read_table

# How texts are split into pre-tokens before merging, as published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_768
OVERLAP = 1_024


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(hashlib.sha256(ranks).hexdigest(), pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in one buffer, with each token's start and length."""
    tokens = dict((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines()))
    lengths = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)], np.int64)
    joined = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(len(lengths))), np.uint8)
    return joined, np.cumsum(lengths) - lengths, lengths


def _certain(text: str, at: int) -> bool:
    """Whether a pre-token starts at ``at`` whatever precedes the chunk, and in every version of Unicode.

    The pattern looks ahead past white space only, and after an apostrophe its match depends on what came before.
    Characters that Unicode 3.2 knew have kept their class (letter, number, space, other).
    """
    return (not text[at - 1].isspace() and "'" not in text[at - 3:at]
            and all(unicodedata.ucd_3_2_0.category(c) != "Cn" for c in text[at - 1:at + 1]))


def chunks_of(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """A text in chunks, each with the first ``overlap`` characters of the next one at its end."""
    return [text[at:at + chunk + overlap] for at in range(0, len(text), chunk)]


def own_piece(part: str, first: bool, last: bool, chunk: int = CHUNK, overlap: int = OVERLAP) -> tuple[str, bool]:
    """The text that a chunk answers for, and whether it starts and ends at pre-token boundaries.

    Where an overlap holds no certain boundary, as inside a very long word, the piece ends with the chunk.
    """
    starts = [m.start() for m in regex.finditer(PATTERN, part)]

    def cut(low: int) -> int | None:
        return next((at for at in starts if low + 3 <= at < low + overlap and _certain(part, at)), None)

    start = 0 if first else cut(0)
    end = len(part) if last else cut(chunk)
    return part[start or 0:chunk if end is None else end], start is not None and end is not None


def encode_text(text: str | None, ranks: bytes) -> bytes:
    """Packed token ids of a text, encoded at one go; NULL is encoded like the empty text, as no ids."""
    return np.array(_encoding(ranks).encode_ordinary(text or ""), "<u4").tobytes()


def join_pieces(pieces: list[dict], ranks: bytes) -> bytes:
    """Packed ids of a text from its pieces in order; neighbours without a cut between them are encoded together."""
    return b"".join(
        encode_text("".join(p["rest"] for p in run), ranks) if open_ended else b"".join(p["ids"] for p in run)
        for open_ended, run in groupby(pieces, lambda p: p["ids"] is None))


def decode_ids(packed: bytes, ranks: bytes) -> bytes:
    """The bytes that the ids stand for, one after the other."""
    joined, starts, lengths = _token_bytes(ranks)
    ids = np.frombuffer(packed, "<u4")
    size = lengths[ids]
    ends = np.cumsum(size)
    if not len(ids):
        return b""
    # Byte i of the output comes from its token's start plus its place in that token.
    return joined[np.arange(ends[-1]) + np.repeat(starts[ids] - (ends - size), size)].tobytes()


def decoder(spark: SparkSession, ranks_path: str) -> Callable[[str], Column]:
    """A column function from packed token ids to bytes; NULL gives no bytes."""
    with open(ranks_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf(BinaryType())
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([decode_ids(packed.as_py() or b"", shared.value) for packed in batch], pa.binary())

    return convert


def _coded(ids: list[bytes], ranks: bytes) -> pa.StructArray:
    decoded = [decode_ids(packed, ranks) for packed in ids]
    return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])


def encoded(docs: DataFrame, ranks_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with their packed ids (``ids``) and the bytes decoded from them (``decoded``).

    Columns of these names are replaced. NULL and empty texts give no ids and no bytes; repeated rows stay.
    The chunks of texts longer than ``chunk + overlap`` characters are encoded by different tasks, once per
    distinct text.
    """
    bound_arrow_batches(docs.sparkSession)
    with open(ranks_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    coded = StructType([StructField("ids", BinaryType()), StructField("decoded", BinaryType())])

    @F.arrow_udf(coded)
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _coded([encode_text(text.as_py(), shared.value) for text in batch], shared.value)

    @F.arrow_udf("array<string>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([chunks_of(text.as_py(), chunk, overlap) for text in batch], pa.list_(pa.string()))

    @F.arrow_udf("ids binary, rest string")
    def piece(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            ids, rest = [], []
            for part, first, last in zip(*(c.to_pylist() for c in columns)):
                text, closed = own_piece(part, first, last, chunk, overlap)
                ids.append(encode_text(text, shared.value) if closed else None)
                rest.append(None if closed else text)
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(rest, pa.string())], ["ids", "rest"])

    @F.arrow_udf(coded)
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _coded([join_pieces(pieces.as_py(), shared.value) for pieces in batch], shared.value)

    is_long = F.coalesce(F.char_length("text") > chunk + overlap, F.lit(False))
    long = docs.filter(is_long).withColumn("_digest", F.sha2("text", 256))
    pieces = (long.select("_digest", cut("text").alias("_parts"))
              .select("_digest", (F.size("_parts") - 1).alias("_last"), F.posexplode("_parts").alias("_chunk", "_part"))
              .dropDuplicates(["_digest", "_chunk"])
              .select("_digest", "_chunk", piece("_part", F.col("_chunk") == 0, F.col("_chunk") == F.col("_last")).alias("_piece")))
    joined = (pieces.groupBy("_digest")
              .agg(F.array_sort(F.collect_list(F.struct("_chunk", "_piece.ids", "_piece.rest"))).alias("_pieces"))
              .select("_digest", join("_pieces").alias("_coded")))
    return (docs.filter(~is_long).withColumn("_coded", whole("text"))
            .unionByName(long.join(joined, "_digest").drop("_digest"))
            .withColumns({"ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}).drop("_coded"))


def ranks_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoding_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded bytes, per document."""
    return encoded(docs.select("doc_id", "text"), ranks_path or ranks_file()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests that show both are right."""
    return encoding_digests(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
