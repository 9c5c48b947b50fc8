"""Quality rules as a short-circuit cascade.

Each rule is a boolean expression over a document. A small sample tells what each costs
and how many documents it rejects; the rules then run in order of rejections per cost, and
a document that one rule rejects is not looked at by the rest. The order changes how much
work is done, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid.llm.text import bind, n_words, word_windows, words
from vaxgrid.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
BLANKS = r"[ \t\n\x0B\f\r]+"


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` is true for documents to drop. NULL counts as not rejected."""

    name: str
    rejects: Column


def word_chars(text: Column) -> Column:
    """Code points inside words."""
    return F.coalesce(F.length(F.regexp_replace(text, BLANKS, "")), F.lit(0)).cast("long")


def n_symbols(text: Column) -> Column:
    """Markup symbols in the text."""
    return F.coalesce(F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")), F.lit(0)).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, BLANKS, "")) > 0)
    return F.coalesce(bind(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))), F.lit(0)).cast("long")


def n_repeat_words(tokens: Column, width: int = 3) -> Column:
    """Words inside runs of ``width`` words that the text holds twice or more, the first one included.

    Runs are sorted by hash with their positions; those equal to a neighbour are repeated. In
    order of position each adds ``width`` words, or fewer where the next one overlaps it.
    """
    def covered(positions: Column) -> Column:
        added = F.transform(positions, lambda p, i: F.least(F.coalesce(F.get(positions, i + 1) - p, F.lit(width)), F.lit(width)))
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    def repeated(runs: Column) -> Column:
        hits = F.filter(runs, lambda r, i: F.coalesce(F.get(runs, i - 1)["h"] == r["h"], F.lit(False))
                        | F.coalesce(F.get(runs, i + 1)["h"] == r["h"], F.lit(False)))
        return F.array_sort(F.transform(hits, lambda r: r["at"]))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        # Most texts repeat nothing, which a hash set tells without a sort.
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      bind(bind(placed, repeated), covered)).otherwise(F.lit(0))

    return bind(word_windows(tokens, width), count).cast("long")


def is_shouting(text: Column) -> Column:
    """More than half of the letters are capitals (texts without letters are not shouting)."""
    capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    return capitals * 2 > F.length(F.regexp_replace(text, r"\P{L}+", ""))


def measures(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; all are 0 for a NULL text."""
    text = F.col("text")
    counted = bind(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), n_repeat_words(w).alias("r")))
    return (docs.withColumn("_counted", counted)
            .withColumns({"n_words": F.col("_counted.n"), "word_chars": word_chars(text), "n_symbols": n_symbols(text),
                          "n_dup_lines": n_dup_lines(text), "n_repeat_words": F.col("_counted.r")})
            .drop("_counted"))


def length_and_repetition_rules(text: Column) -> list[Rule]:
    """Too short to learn from, or mostly repeated runs of words."""
    return [
        Rule("short", n_words(text) < 50),
        Rule("repetitive", bind(words(text), lambda w: 100 * n_repeat_words(w) > 50 * F.size(w))),
    ]


def style_rules(text: Column) -> list[Rule]:
    """Markup and table remains, shouting, repeated lines and texts of overlong words."""
    return [
        Rule("symbols", n_symbols(text) * 10 > n_words(text)),
        Rule("shouting", is_shouting(text)),
        Rule("repeated_lines", n_dup_lines(text) * 2 > F.size(F.split(text, "\n"))),
        Rule("long_words", word_chars(text) > 20 * n_words(text)),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000) -> list[Rule]:
    """Sort rules by rejections per second, measured on about ``sample_rows`` rows.

    Only the boolean results of the sample come to the driver, from as few partitions as hold
    that many rows. What a job costs by itself is measured too and taken off.
    """
    def timed(expression: Column) -> tuple[float, float]:
        began = time.perf_counter()
        found = docs.select(F.coalesce(expression, F.lit(False)).alias("hit")).take(sample_rows)
        return time.perf_counter() - began, sum(r.hit for r in found) / max(1, len(found))

    timed(F.lit(False))
    overhead, _ = timed(F.length("text") < 0)
    found = [timed(rule.rejects) for rule in rules]
    gain = {rule.name: hits / max(seconds - overhead, 1e-3) for rule, (seconds, hits) in zip(rules, found, strict=True)}
    return sorted(rules, key=lambda rule: -gain[rule.name])


def passes(rules: list[Rule]) -> Column:
    """True if no rule rejects; rules after the first that does are not evaluated."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(False)).otherwise(verdict)
    return verdict


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, unchanged. NULL and empty texts are too short and go."""
    text = F.col("text")
    return docs.filter(passes(order_rules(docs, length_and_repetition_rules(text) + style_rules(text))))


def quality_rules_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts that the quality rules rest on and the verdict, for every document."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    style = order_rules(docs, style_rules(F.col("text")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measures(docs).withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(style)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
