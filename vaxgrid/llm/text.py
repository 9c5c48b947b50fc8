"""Column helpers shared by the corpus operators. A word is a run of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD = r"[^ \t\n\x0B\f\r]+"

# Texts go to Python workers in batches of at most this many bytes, whatever their number.
ARROW_BATCH_BYTES = "4m"


def bound_arrow_batches(spark: SparkSession) -> None:
    """Bound the memory a Python worker needs for one batch of texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def word_windows(tokens: Column, width: int) -> Column:
    """64-bit hash of every run of ``width`` words; a shorter text gives no run."""
    return F.when(
        F.size(tokens) >= width,
        F.transform(F.sequence(F.lit(0), F.size(tokens) - width),
                    lambda i: F.xxhash64(*[F.get(tokens, i + j) for j in range(width)])),
    ).otherwise(F.array().cast("array<bigint>"))
