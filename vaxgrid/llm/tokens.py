"""Token counts by a SentencePiece model.

Python workers get texts as Arrow arrays and return lengths only. Calls to the tokenizer
take texts of about the same number of bytes in total; a long text is first split at spaces
between words, where no piece of the vocabulary can cross.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vaxgrid.llm.text import bound_arrow_batches
from vaxgrid.sources.tables import read_table

SPLIT_CHARS = 20_000
CALL_CHARS = 500_000
BETWEEN_WORDS = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


@lru_cache(maxsize=2)
def _model(proto: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=proto)


def crosses_spaces(proto: bytes) -> bool:
    """True if some piece has a space after another character, so that texts can't be split at spaces."""
    model = _model(proto)
    return any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.vocab_size()))


def split_long(text: str, size: int = SPLIT_CHARS) -> list[str]:
    """Parts of about ``size`` characters whose token counts add up to the text's.

    The space at a cut is left out: the tokenizer puts one before every text. A text without
    such a space stays whole.
    """
    parts, start = [], 0
    while len(text) - start > size:
        cut = BETWEEN_WORDS.search(text, start + size)
        if cut is None:
            break
        parts.append(text[start:cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


def _calls(parts: list[str]) -> Iterator[list[str]]:
    """Runs of parts of about equal total length."""
    call, chars = [], 0
    for part in parts:
        call.append(part)
        chars += len(part)
        if chars >= CALL_CHARS:
            yield call
            call, chars = [], 0
    if call:
        yield call


def count_tokens(texts: list[str | None], proto: bytes, split: bool = True) -> list[int]:
    """Tokens of each text, without begin or end tokens; NULL counts as empty."""
    parts = [split_long(text or "") if split else [text or ""] for text in texts]
    model = _model(proto)
    lengths = iter([len(ids) for call in _calls([p for one in parts for p in one])
                    for ids in model.encode(call, num_threads=1)])
    return [sum(next(lengths) for _ in one) for one in parts]


def token_counter(spark: SparkSession, model_path: str) -> Callable[[str], Column]:
    """A column function that counts tokens. The model file is read once, on the driver, and sent along."""
    with open(model_path, "rb") as f:
        proto = f.read()
    split, shared = not crosses_spaces(proto), spark.sparkContext.broadcast(proto)

    @F.arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(count_tokens(batch.to_pylist(), shared.value, split), pa.int64())

    return count


def token_counts_query(spark: SparkSession, base_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    bound_arrow_batches(spark)
    count = token_counter(spark, model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
