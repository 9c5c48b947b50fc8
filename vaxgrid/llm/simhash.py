"""SimHash near-duplicates by deletion variants.

A fingerprint sums up a text's word shingles in 64 bits, and near-duplicate texts differ in
few of them. Of two fingerprints that differ in at most two bits, cut into two segments,
one segment differs by at most one bit: leaving that bit out makes the segments equal. So
each fingerprint is indexed under every segment with one bit left out, an equality join
finds the candidates, and a bit count verifies them. Only distinct fingerprints take part,
so copies of a text add nothing.

Joins that grow with the documents are hinted as merge joins. Spark estimates staged tables by
their compressed files, and may otherwise broadcast what takes many times that in its driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vaxgrid.llm.text import bound_arrow_batches
from vaxgrid.operators.graph import connected_components
from vaxgrid.session import stage
from vaxgrid.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
HALF = 32

# Buckets up to this size are compared pair by pair; larger ones go through finer keys.
PAIRWISE = 64


def simhash(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """Bit i is set if more than half of the shingles' hashes have it. Case of A-Z is ignored.

    A text of fewer than ``width`` words is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - width + 1)
    digest = xxhash.xxh64_intdigest
    shingles = (b" ".join(words[i:i + width]) for i in range(count))
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 4096):
        ones += np.unpackbits(hashes[start:start + 4096].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


@F.arrow_udf(LongType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprints of UTF-8 texts, as signed 64-bit integers."""
    for batch in batches:
        bits = np.array([simhash(text.as_py()) for text in batch], np.uint64)
        yield pa.array(bits.view(np.int64))


def _keys(bits: Column) -> Column:
    """The keys a fingerprint is found under, each the segment's value below the number of the variant.

    Variants 0 to 31 are the high segment with that bit left out. They find every pair but those
    with two differing high bits, whose low segments are equal: variant 32 is the low segment.
    """
    one_left_out = [high_segment(bits).bitwiseAND(F.lit(~(1 << i))) + F.lit(i << HALF) for i in range(HALF)]
    return F.array(*one_left_out, low_segment(bits) + F.lit(HALF << HALF))


def high_segment(bits: Column) -> Column:
    return F.shiftrightunsigned(bits, HALF)


def low_segment(bits: Column) -> Column:
    return bits.bitwiseAND(F.lit((1 << HALF) - 1))


def _fine_keys(bits: Column, key: Column) -> Column:
    """Keys that divide a large bucket. At most four fingerprints share one, all within two bits of each other."""
    singles = [1 << a for a in range(HALF)]
    doubles = [1 << a | 1 << b for a in range(HALF) for b in range(a)]

    def left_out(segment: Column, masks: list[int], same: Column) -> Column:
        return F.transform(F.array(*[F.lit(m) for m in masks]).cast("array<bigint>"), lambda m: F.struct(
            m.alias("mask"), same.cast("bigint").alias("same"), segment.bitwiseAND(F.bitwise_not(m)).alias("rest")))

    variant, high, low = F.shiftrightunsigned(key, HALF), high_segment(bits), low_segment(bits)
    one_each = left_out(low, singles, F.lit(-1))
    return (F.when(variant == HALF, left_out(high, doubles, F.lit(0)))
            .when(variant == 0, F.concat(one_each, left_out(low, doubles, high.bitwiseAND(F.lit(1)))))
            .otherwise(one_each))


def close_fingerprints(classes: DataFrame) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within two bits of each other.

    ``classes`` has one row per distinct fingerprint: ``bits`` and a node id ``rep``. In small
    buckets every verified pair is a link. A large bucket, where pairs would grow with the square
    of its size, is divided by finer keys whose members are all close, and each links to the
    smallest; that loses no connection.
    """
    variants = classes.select("rep", "bits", F.explode(_keys(F.col("bits"))).alias("key"))
    sizes = variants.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = stage(variants.hint("merge").join(sizes, "key"), "simhash_buckets")
    small = shared.filter(F.col("members") <= PAIRWISE).select("key", "rep", "bits")
    a, b = small.alias("a").hint("merge"), small.alias("b")
    differ = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    # Equal high segments meet under all 32 variants; the first is enough.
    first_meeting = (high_segment(differ) != 0) | (F.shiftrightunsigned("a.key", HALF).isin(0, HALF))
    pairs = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.rep") < F.col("b.rep")) & first_meeting
                    & (F.bit_count(differ) <= MAX_BITS))
             .select(F.col("a.rep").alias("src"), F.col("b.rep").alias("dst")))
    fine = (shared.filter(F.col("members") > PAIRWISE)
            .select("key", "rep", F.explode(_fine_keys(F.col("bits"), F.col("key"))).alias("fine"))
            .groupBy("key", "fine").agg(F.collect_set("rep").alias("reps")).filter(F.size("reps") > 1)
            .select(F.array_min("reps").alias("src"), F.explode("reps").alias("dst")).filter("src < dst"))
    return pairs.unionByName(fine).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, bits, component_id) of every row: documents linked by fingerprints within two bits.

    ``component_id`` is the smallest doc_id reachable. Texts without words share fingerprint 0 and
    are linked like any others. Rows without a doc_id have their fingerprint's component, or NULL
    if no document of it has an id. Other columns play no part; an empty table gives no rows.
    """
    bound_arrow_batches(docs.sparkSession)
    prints = stage(docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("raw"))
                   .select("doc_id", fingerprint("raw").alias("bits")), "simhash")
    classes = stage(prints.groupBy("bits").agg(F.min("doc_id").alias("rep")), "simhash_classes")
    linked = connected_components(close_fingerprints(classes.filter("rep IS NOT NULL")))
    labels = classes.join(linked, classes.rep == linked.node, "left").select(
        F.col("bits").alias("_bits"), F.coalesce("component", "rep").alias("component_id"))
    return prints.hint("merge").join(labels, F.col("bits") == F.col("_bits")).select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group, the one with the smallest id, and one of its rows if it has several.

    Rows without a doc_id stay, as nothing tells them apart. Texts are only shuffled if the ids
    to drop are too many to send to every task.
    """
    found = stage(near_duplicates(docs).select("doc_id", "component_id"), "simhash_groups").filter("doc_id IS NOT NULL")
    dropped = found.filter("doc_id <> component_id").select("doc_id").distinct()
    repeated = found.filter("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("doc_id")
    once = docs.join(stage(dropped.unionByName(repeated), "simhash_dropped"), "doc_id", "left_anti").select(*docs.columns)
    first = docs.join(stage(repeated, "simhash_repeated"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return once.unionByName(first)


def near_duplicates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
