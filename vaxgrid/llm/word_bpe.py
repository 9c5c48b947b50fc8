"""BPE encoding by a table of distinct words, for vocabularies whose tokens never cross white space.

A corpus has far fewer distinct words than words. Documents are split in blocks: each text
becomes the numbers of its words in the block's own word list. All lists together make one
table in which every distinct word of the corpus is encoded once, with its places in the
lists; joined back by block, the numbers put the ids in place. Decoding looks every id up in the table of pieces.

Ids are packed as little-endian unsigned 32-bit integers, the form training shards store.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaxgrid.llm.text import bound_arrow_batches
from vaxgrid.session import checkpoint_root
from vaxgrid.sources.tables import read_table

# Larger blocks repeat fewer words in their lists, smaller ones take less memory.
BLOCK_WORDS = 5_000_000

# Letters that stay letters in lower case; İ becomes an i and a separate dot.
LETTER = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
CUT = re.compile(rf"(?<=[{LETTER}])(?=[!-@\[-`{{-~])|(?<=[!-&(-@\[-`{{-~])(?=[{LETTER}])")


@lru_cache(maxsize=2)
def _tokenizer(spec: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _pieces(spec: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The table of pieces in order of id, each with the space that follows it in a decoded text."""
    vocabulary = {i: piece.encode() + b" " for piece, i in _tokenizer(spec).get_vocab(with_added_tokens=True).items()}
    return _table([vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)], np.uint8)


def _table(values: list[bytes], item: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All values in one array, with each value's start and length."""
    lengths = np.fromiter(map(len, values), np.int64, len(values)) // np.dtype(item).itemsize
    return np.frombuffer(b"".join(values), item), np.cumsum(lengths) - lengths, lengths


def _take(table: tuple[np.ndarray, np.ndarray, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """The values of the given rows, one after the other."""
    joined, starts, lengths = table
    size = lengths[rows]
    before = np.cumsum(size) - size
    return joined[np.arange(size.sum()) + np.repeat(starts[rows] - before, size)]


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers with all lowest bytes first and all highest last, which compresses better."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def word_parts(word: bytes) -> list[bytes]:
    """Cut what stands between white space where letters meet other signs, with A-Z in lower case.

    No token crosses such a cut. Special tokens stay whole, and an apostrophe stays with the letters after it.
    """
    return [word] if b"<|" in word else [part.encode() for part in CUT.split(word.lower().decode())]


def _block(block: int, ids: pa.Array, texts: list[np.ndarray], known: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Rows of a block's documents (block, doc_id, words) and of its word list (block, number, word)."""
    numbers: dict[bytes, int] = {}
    parts = _table([np.array([numbers.setdefault(part, len(numbers)) for part in word_parts(word)], np.uint32).tobytes()
                    for word in known], np.uint32)
    names, rows, n = ["block", "doc_id", "words", "number", "word"], len(texts), len(numbers)
    yield pa.RecordBatch.from_arrays([pa.array(np.full(rows, block)), ids, pa.array([_pack(_take(parts, t)) for t in texts], pa.binary()),
                                      pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())], names)
    yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), pa.nulls(n, ids.type), pa.nulls(n, pa.binary()),
                                      pa.array(np.arange(n, dtype=np.int32)), pa.array(numbers, pa.binary())], names)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, ids, texts, known, size = TaskContext.get().partitionId() << 32, [], [], {}, 0
    for batch in batches:
        ids.append(batch.column(0))
        for text in batch.column(1):
            words = (text.as_py() or b"").split()
            texts.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint32, len(words)))
            size += len(words) + 1
        if size >= BLOCK_WORDS:
            yield from _block(block, pa.concat_arrays(ids), texts, known)
            block, ids, texts, known, size = block + 1, [], [], {}, 0
    if texts:
        yield from _block(block, pa.concat_arrays(ids), texts, known)


def decode_ids(packed: bytes | None, spec: str) -> bytes:
    """The pieces that the ids stand for, with a space between them; NULL gives no text."""
    return _take(_pieces(spec), np.frombuffer(packed or b"", "<u4")).tobytes()[:-1]


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _encode_words(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    """Encode distinct words. Each batch gives one row per block: the numbers of its words there, and their ids."""
    for batch in batches:
        encoded = _tokenizer(spec).encode_batch_fast([word.decode() for word in batch.column(0).to_pylist()], add_special_tokens=False)
        ids = _table([np.array(e.ids, "<u4").tobytes() for e in encoded], np.uint32)
        places = batch.column(1)
        word = np.repeat(np.arange(len(encoded)), places.value_lengths().to_numpy(zero_copy_only=False))
        block, number = (places.flatten().field(i).to_numpy() for i in range(2))
        order = np.argsort(block, kind="stable")
        rows = []
        for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else []:
            rows.append((block[part[0]], *map(_pack, (number[part], ids[2][word[part]], _take(ids, word[part])))))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                                         ["block", "numbers", "sizes", "ids"])


def _put_back(documents: pa.Table, words: pa.Table, spec: str) -> pa.Table:
    """Ids of a block's documents, from the ids of its words, and the text they decode to."""
    number, size, ids = (np.concatenate([np.empty(0, np.uint32), *map(_unpack, words.column(name).to_pylist())])
                         for name in ("numbers", "sizes", "ids"))
    starts, lengths = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
    starts[number], lengths[number] = np.cumsum(size, dtype=np.int64) - size, size
    packed = [_take((ids, starts, lengths), _unpack(text.as_py())).tobytes() for text in documents.column("words")]
    decoded = [decode_ids(ids, spec) for ids in packed]
    return pa.table([documents.column("doc_id"), pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])


def _bucketed(df: DataFrame, name: str, key: str) -> str:
    """Write a table in buckets under the checkpoint folder, so that it can be grouped by ``key`` without a shuffle."""
    spark, name = df.sparkSession, f"{name}_{uuid.uuid4().hex[:12]}"
    (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).option("compression", "zstd")
     .option("path", f"{checkpoint_root(spark)}/staging/{name}").saveAsTable(name))
    return name


def encoded(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids, decoded) of every row, as the tokenizers library encodes the whole text without adding special tokens.

    ``decoded`` is the text that the ids stand for, in UTF-8. NULL, empty and blank texts have no ids. Repeated rows and
    rows without a doc_id are encoded one by one; columns other than doc_id and text are ignored. An empty table gives
    no rows.
    """
    spark = docs.sparkSession
    bound_arrow_batches(spark)
    spec = spark.sparkContext.broadcast(_read(tokenizer_path))
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = _bucketed(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                       .mapInArrow(_split, f"block long, doc_id {kind}, words binary, number int, word binary"), "word_blocks", "block")
    # A word stands once in a block's list, however common it is, so its places stay few.
    distinct = spark.table(blocks).filter("word IS NOT NULL").groupBy("word").agg(F.collect_list(F.struct("block", "number")).alias("places"))
    ids = distinct.mapInArrow(lambda batches: _encode_words(batches, spec.value), "block long, numbers binary, sizes binary, ids binary")
    texts = spark.table(blocks).filter("words IS NOT NULL").select("block", "doc_id", "words")
    return texts.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(
        lambda documents, words: _put_back(documents, words, spec.value), f"doc_id {kind}, ids binary, decoded binary")


def decoder(spark: SparkSession, tokenizer_path: str) -> Callable[[str], Column]:
    """A column function from packed ids to the text they stand for: pieces with a space between them. NULL gives ''.

    The table of pieces has the vocabulary's fixed size, so every task gets a copy of it.
    """
    spec = spark.sparkContext.broadcast(_read(tokenizer_path))

    @F.arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([decode_ids(ids.as_py(), spec.value) for ids in batch], pa.binary()).cast(pa.string())

    return decode


def encode_by_words_query(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests that show both are right."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    done = encoded(read_table(spark, base_dir, "documents", ["doc_id", "text"]), path)
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
