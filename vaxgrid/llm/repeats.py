"""Passages that repeat across documents, found with a sparse suffix array.

A suffix array of a whole corpus would hold a suffix per word. This one keeps the suffixes
that start where the hash of the next ``ANCHOR`` words is the smallest of ``WINDOW`` in a
row. The choice depends on the words alone, so every run of ``MIN_WORDS`` words belongs to
one kept suffix, and equal runs belong to suffixes with equal anchors wherever they stand.

Each kept suffix carries the hashes of its runs. The suffixes are sorted by anchor over all
tasks, and all with the same anchor are compared, however many there are. Sorting by range
splits even an anchor that a third of all documents share; for anchors that may go on in
another batch or task, what a batch can't decide is compared afterwards by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxgrid.llm.text import bound_arrow_batches
from vaxgrid.session import stage
from vaxgrid.sources.tables import read_table

MIN_WORDS = 50
ANCHOR = 20
WINDOW = MIN_WORDS - ANCHOR + 1

FACTOR = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(FACTOR, -1, 2 ** 64)

SUFFIXES = "sig long, doc_id long, at int, runs binary"
MATCHES = "run long, doc_id long, first long, last long"


class _WordHashes(dict):
    """64-bit hash of each word, remembered for the words of one batch."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Runs:
    """Hashes of runs of words in one text; equal runs have equal hashes wherever they stand."""

    def __init__(self, hashes: np.ndarray) -> None:
        n = len(hashes)
        self.sums, self.inverse = np.zeros(n + 1, np.uint64), _powers(INVERSE, n + 1)
        np.cumsum(hashes * _powers(FACTOR, n), out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return (value ^ (value >> np.uint64(31))) * np.uint64(FACTOR)


def kept_suffixes(runs: _Runs) -> tuple[np.ndarray, np.ndarray]:
    """For each kept suffix the first of its runs of ``MIN_WORDS`` words, and the hash of its first ``ANCHOR`` words.

    The runs of a suffix follow each other, up to the first one of the next suffix.
    """
    start = np.arange(len(runs.sums) - ANCHOR)
    anchors = runs.hash(start, start + ANCHOR)
    windows = np.lib.stride_tricks.sliding_window_view(anchors, WINDOW)
    kept = windows.argmin(1) + np.arange(len(windows))
    at = np.flatnonzero(_changes(kept))
    return at, anchors[kept[at]]


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    return np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known, found = _WordHashes(), []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or b"").split()
            if len(words) >= MIN_WORDS:
                runs = _Runs(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
                at, sig = kept_suffixes(runs)
                start = np.arange(len(words) - MIN_WORDS + 1)
                found.append((sig, np.full(len(at), doc_id, np.int64), at.astype(np.int32), np.diff(at, append=len(start)),
                              runs.hash(start, start + MIN_WORDS)))
        if found:
            sig, doc, at, size, hashes = map(np.concatenate, zip(*found))
            offsets = np.concatenate([[0], np.cumsum(size) * hashes.itemsize]).astype(np.int32)
            carried = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(hashes)])
            yield pa.RecordBatch.from_arrays([pa.array(sig.view(np.int64)), pa.array(doc), pa.array(at), carried],
                                             ["sig", "doc_id", "at", "runs"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages shared within each batch of sorted suffixes, without ``run``, and the runs to compare across batches.

    Only the first and the last anchor of a batch may go on in another one. Of their runs, those shared within the
    batch are sent for two documents, which is enough to match the same run elsewhere; so a common run stays rare.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sig = batch.column("sig").to_numpy()
        new = _changes(sig)
        alone = new & np.append(new[1:], True)
        border = (sig == sig[0]) | (sig == sig[-1])
        used = border | ~alone
        border, batch = border[used], batch.filter(pa.array(used))
        doc, carried = batch.column("doc_id").to_numpy(), batch.column("runs").to_pylist()
        runs = np.frombuffer(b"".join(carried), np.int64)
        size = np.fromiter(map(len, carried), np.int64, len(carried)) // runs.itemsize
        row = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(runs)) + (batch.column("at").to_numpy() - (np.cumsum(size) - size))[row]

        # Suffixes with equal anchors come by document, so a stable sort keeps the documents of equal runs in order.
        order = np.argsort(runs, kind="stable")
        starts = _changes(runs[order])
        first = np.flatnonzero(starts)
        last = np.append(first[1:], len(order)) - 1
        by_run = doc[row[order]]
        shared = (by_run[first] != by_run[last])[np.cumsum(starts) - 1]
        ends = np.zeros(len(order), bool)
        ends[first] = ends[last] = True
        sent = order[border[row[order]] & (ends | ~shared)]

        # The runs of one suffix overlap, so its passage reaches from the first shared one to the last.
        hit = np.sort(order[shared])
        opens = _changes(row[hit])
        low, high = hit[opens], hit[np.append(opens[1:], True)[:len(hit)]]
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.nulls(len(low), pa.int64()), pa.array(runs[sent])]),
             pa.array(doc[row[np.concatenate([low, sent])]]), pa.array(at[np.concatenate([low, sent])]),
             pa.array(at[np.concatenate([high, sent])] + MIN_WORDS)], ["run", "doc_id", "first", "last"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least ``MIN_WORDS`` words that also stand in another document.

    Returns doc_id, first_word and end_word (exclusive, counted from 0), n_words; overlapping
    finds are joined. Shorter, empty and NULL texts and rows without a doc_id give nothing, nor do
    passages that repeat within one document only; so repeated rows of one document don't match.
    """
    bound_arrow_batches(docs.sparkSession)
    suffixes = (docs.filter("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
                .mapInArrow(_suffixes, SUFFIXES))
    found = stage(suffixes.orderBy("sig", "doc_id", "at").mapInArrow(_compare, MATCHES), "suffix_matches")
    by_run = Window.partitionBy("run")
    across = (found.filter("run IS NOT NULL").withColumn("_shared", F.min("doc_id").over(by_run) < F.max("doc_id").over(by_run))
              .filter("_shared").drop("_shared"))
    spans = found.filter("run IS NULL").unionByName(across).select("doc_id", "first", "last")
    by_doc = Window.partitionBy("doc_id").orderBy("first", "last")
    reached = F.max("last").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("_new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
            .withColumn("_passage", F.sum("_new").over(by_doc.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "_passage").agg(F.min("first").alias("first_word"), F.max("last").alias("end_word"))
            .select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words")))


def repeated_passages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of 50 words or more that two or more documents share."""
    return repeated_passages(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
