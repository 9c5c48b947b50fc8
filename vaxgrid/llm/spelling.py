"""Group spelling variants: words of the corpus that are one edit away from a far more common word.

Letters are hashed to a few symbols, which turns the vocabulary into far fewer reduced words.
Each reduced word generates all strings one edit away from it in the small alphabet, and an
equality join with the reduced vocabulary finds the candidates; two words one edit apart always
reduce to equal or neighbouring strings. The original words then decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid.llm.text import bound_arrow_batches
from vaxgrid.session import stage

# A-Z, a-z and the letters of Latin-1.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER_CASE = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
MIN_LETTERS = 7
MIN_COUNT = 2
# A word is a variant of one that is at least so many times as common.
DOMINANCE = 10

FACTOR = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(FACTOR, -1, 2 ** 64))
ROWS_PER_BATCH = 200_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch.column(0):
            counts.update(w for w in LETTERS.findall((text.as_py() or b"").lower().decode()) if len(w) >= MIN_LETTERS)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of every run of at least ``MIN_LETTERS`` letters seen ``MIN_COUNT`` times or more, A-Z in lower case.

    Each batch of texts is counted before anything is shuffled, so a common word costs one row per batch.
    """
    bound_arrow_batches(docs.sparkSession)
    return (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT))


def n_symbols(vocabulary: int) -> int:
    """Size of the reduced alphabet: it grows slowly with the vocabulary, so that few words share a reduced form."""
    return max(3, round(vocabulary ** (1 / 8)))


def _neighbourhood(symbols: np.ndarray, alphabet: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of reduced words of one length, with the hash of every string at most one edit away.

    A string's hash is the sum of its symbols times powers of ``FACTOR``, so an edit's hash follows from the sums
    before and after it. Edits that give the same string are made once: in a run of equal symbols only the first is
    deleted, and a symbol is not inserted behind its equal.
    """
    count, length = symbols.shape
    powers = np.full(length + 1, FACTOR, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    before = np.zeros((count, length + 1), np.uint64)
    np.cumsum(symbols * powers[:length], axis=1, out=before[:, 1:])
    whole = before[:, -1]
    yield whole, whole
    for i in range(length + 1):
        last = symbols[:, i - 1] if i else np.zeros(count, np.uint64)
        behind = whole - before[:, i]
        for symbol in np.arange(1, alphabet + 1, dtype=np.uint64):
            new = last != symbol
            yield whole[new], (before[:, i] + symbol * powers[i:i + 1] + behind * np.uint64(FACTOR))[new]
            if i < length:
                new = symbols[:, i] != symbol
                yield whole[new], (whole + (symbol - symbols[:, i]) * powers[i])[new]
        if i < length:
            new = last != symbols[:, i]
            yield whole[new], (before[:, i] + (whole - before[:, i + 1]) * INVERSE)[new]


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their symbols (1, 2, ...) as a matrix."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        joined = "".join(words[i] for i in at).encode()
        yield at, (np.frombuffer(joined, np.uint8) - ord("0")).reshape(len(at), length).astype(np.uint64)


def _generate(alphabet: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], 0
            for _, symbols in _by_length(batch.column(0).to_pylist()):
                for own, other in _neighbourhood(symbols, alphabet):
                    kept = own <= other  # neighbours find each other, so one direction is enough
                    found.append((own[kept], other[kept]))
                    rows += len(found[-1][0])
                    if rows >= ROWS_PER_BATCH:
                        yield _pairs(found)
                        found, rows = [], 0
            if found:
                yield _pairs(found)
    return run


def _pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    own, other = (pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found))
    return pa.RecordBatch.from_arrays([own, other], ["own", "other"])


def _hash_reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = np.zeros(batch.num_rows, np.uint64)
        for at, symbols in _by_length(batch.column("reduced").to_pylist()):
            own[at] = next(_neighbourhood(symbols, 0))[0]
        yield batch.append_column("own", pa.array(own.view(np.int64)))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (word, n, near, near_n) of different words one inserted, deleted or replaced letter apart."""
    alphabet = n_symbols(words.count())
    symbols = "".join(chr(ord("1") + ord(letter) % alphabet) for letter in LOWER_CASE)
    reduced = stage(words.select("word", "n", F.translate("word", LOWER_CASE, symbols).alias("reduced"))
                    .mapInArrow(_hash_reduced, "word string, n long, reduced string, own long"), "reduced_words")
    # A hash that two reduced words share only adds candidates.
    known = reduced.select(F.col("own").alias("other")).distinct()
    links = reduced.select("reduced").distinct().mapInArrow(_generate(alphabet), "own long, other long").join(known, "other")
    left = reduced.select("own", "word", "n")
    right = reduced.select(F.col("own").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_apart = F.levenshtein("word", "near", 1) == 1
    once = (F.col("own") != right["other"]) | (F.col("word") < F.col("near"))
    pairs = links.join(left, "own").join(right, (links["other"] == right["other"]) & once & one_apart)
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(there, back)).alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form: the last word that is reached by following forms.

    Each round doubles the steps taken. A form is ten times as common as its word, so there are few.
    """
    reached = stage(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        reached = stage(reached.join(further, "root", "left")
                        .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "word_roots")
        if reached.filter("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every common enough word of all texts, with the spelling it is probably a variant of.

    Returns word, form, root, n, n_near and form_n. ``form`` is the most common word one edit away (ties: the first in
    code-point order) if it is at least ``DOMINANCE`` times as common, else NULL; ``root`` follows forms to the end and
    is the word itself without one; ``n_near`` counts all words one edit away. NULL and empty texts have no words,
    repeated rows count again, and columns other than ``text`` play no part. An empty table gives no rows.
    """
    words = stage(word_counts(docs), "word_counts")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    is_variant = -F.col("best.minus_n") >= DOMINANCE * F.col("n")
    found = stage(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(is_variant, F.col("best.word")).alias("form"),
                               F.when(is_variant, -F.col("best.minus_n")).alias("form_n")), "word_forms")
    return (found.join(_roots(found.filter("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
