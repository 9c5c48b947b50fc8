"""Fingerprints and neighbouring documents against plain versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vaxgrid.llm import fingerprints
from vaxgrid.llm.neighbours import with_next


def test_merged_sketch_is_the_sketch_of_all_shingles(spark):
    rng = random.Random(6)
    text = lambda: " ".join(rng.choices("abcdefg", k=rng.randint(0, 12)))
    pairs = spark.createDataFrame([(text(), text()) for _ in range(500)] + [("", None), ("a b c d e", "")], "a string, b string")
    hashes = F.array_union(fingerprints.shingle_hashes(F.col("a")), fingerprints.shingle_hashes(F.col("b")))
    rows = pairs.select(fingerprints.merge(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))).alias("merged"),
                        fingerprints.sketch(hashes).alias("whole"), F.array_sort(hashes).alias("all")).collect()
    low = -(2 ** 63) + 2 ** 64 // fingerprints.ONE_IN
    for r in rows:
        assert r.merged == r.whole == sorted({h for h in r.all if h < low} | set(r.all[:1]))


@pytest.mark.parametrize("partitions", [8, 5000])
def test_next_document(spark, partitions):
    rng = random.Random(7)
    ids = [*rng.sample(range(-10 ** 12, 10 ** 12), 300), 5, 5]
    docs = spark.createDataFrame([(i, f"t{n}", n) for n, i in enumerate(ids)] + [(None, "none", 0)], "doc_id long, text string, _part int")
    docs = docs.withColumnRenamed("_part", "part")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = with_next(docs, ["text"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ordered = sorted(((-i, f"t{n}") for n, i in enumerate(ids)))
    follows = {text: ordered[(k + 1) % len(ordered)][1] for k, (_, text) in enumerate(ordered)}
    assert {r.text: r.next_text for r in rows} == follows and len(rows) == len(ids)


def test_one_document_follows_itself(spark):
    one = spark.createDataFrame([(3, "x")], "doc_id long, text string")
    assert [r.next_text for r in with_next(one, ["text"]).collect()] == ["x"]
    assert with_next(one.limit(0), ["text"]).count() == 0
