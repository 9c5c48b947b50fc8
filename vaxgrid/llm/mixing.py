"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a target number of words. A target above the source's size is met by
whole passes over it (epochs) and then a sample: each document draws an exponential key,
divided by its quality weight, and the documents with the smallest keys are taken until
their sizes add up to what is left of the target (Efraimidis and Spirakis, 2006).

The sort runs over narrow rows, split by range, so a source that holds most of the corpus
is spread over many tasks. It yields one cut-off key per source; the documents themselves
are only compared with that cut-off and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxgrid.llm.text import n_words
from vaxgrid.session import stage
from vaxgrid.sources.tables import read_table


def rotating_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """One row per source with a weight: sources in code-point order, NULL last, take ``weights`` in turn."""
    sources = docs.groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.get(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights)).alias("weight"))


def quality_weight(text: Column, size: Column) -> Column:
    """Sampling weight in (0, 1]: 1 for plain prose, less the more markup symbols there are per word."""
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    return F.coalesce(1 / (1 + 10 * symbols / F.greatest(size, F.lit(1))), F.lit(1.0))


def source_targets(sizes: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The targets add up to ``share`` times all sizes and are in proportion to the weights,
    except that none exceeds ``max_epochs`` times its source's size; what that cuts off goes
    to the other sources by weight. All targets are then min(limit, level * weight) for one
    level, which a single pass in order of limit / weight finds. There is one row per source.
    """
    limit = F.col("source_size") * max_epochs
    every = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(every) * share
    level = ((total - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("_level", level)
            .withColumn("target", F.least(limit, F.max("_level").over(every) * F.col("weight")))
            .drop("_level"))


def _draw(seed: int) -> Column:
    """Exponential key of a document: the same on every run, smaller on average for a higher quality weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / float(2 ** 53)
    return -F.log(uniform) / F.greatest(F.coalesce("quality", F.lit(1.0)), F.lit(1e-6))


def _cutoffs(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source with a rest to sample: the last (key, doc_id) taken, or the first one refused.

    ``drawn`` is sorted over all tasks. Each task's share of a source is summed, the sums give
    the task in which the rest runs out, and only that task's rows get a running sum.
    """
    at = F.struct("_key", "doc_id")
    ordered = stage(drawn.orderBy("source", "_key", "doc_id").withColumn("_block", F.spark_partition_id()), "mix_order")
    blocks = ordered.groupBy("source", "_block").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    rest = targets.filter("_rest > 0").select(F.col("source").alias("_source"), "_rest")
    blocks = (blocks.join(rest, F.col("source").eqNullSafe(F.col("_source")))
              .filter((F.col("_offset") < F.col("_rest")) & (F.col("_rest") <= F.col("_offset") + F.col("_words")))
              .select("_source", F.col("_block").alias("_at_block"), "_offset", "_rest"))
    running = Window.partitionBy("source", "_block").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = (ordered.join(blocks, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_at_block")))
            .withColumn("_taken", F.col("_offset") + F.sum("size").over(running) - F.col("size") / 2 <= F.col("_rest")))
    return rows.groupBy(F.col("source").alias("_source")).agg(
        F.max(F.when(F.col("_taken"), at)).alias("_last"), F.min(at).alias("_first"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 20240607) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies) to ``docs``.

    ``docs`` has doc_id, source, ``size`` (words) and ``quality`` (sampling weight); all its
    columns are kept, and those named above are replaced. ``weights`` has one row per source.
    A source without a weight takes no part (0 copies). NULL is a source like any other. A
    NULL size counts as 0, a NULL quality as 1. Repeated rows share a key and are taken or
    left together. Documents of size 0 take no room. An empty table gives an empty result.
    """
    docs = docs.drop("source_size", "target", "copies", "taken", "_key").withColumn("size", F.coalesce("size", F.lit(0)))
    drawn = stage(docs.select("doc_id", "source", "size", _draw(seed).alias("_key")), "mix_keys")
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = weights.select(F.col("source").alias("_source"), "weight")
    sizes = sizes.join(w, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").filter("weight > 0")
    size = F.greatest("source_size", F.lit(1))
    targets = stage(source_targets(sizes, share, max_epochs)
                    .withColumn("_epochs", F.floor(F.col("target") / size).cast("int"))
                    .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")), "mix_targets")
    cut = _cutoffs(drawn, targets)
    plan = stage(targets.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left")
                 .select(F.col("source").alias("_source"), "source_size", "target", "_epochs", "_last", "_first"), "mix_plan")
    at = F.struct("_key", "doc_id")
    sampled = F.coalesce(at <= F.col("_last"), at < F.col("_first"), F.lit(False))
    return (docs.withColumn("_key", _draw(seed))
            .join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("copies", F.coalesce(F.col("_epochs") + sampled.cast("int"), F.lit(0)))
            .withColumn("taken", F.col("size") * F.col("copies"))
            .drop("_key", "_source", "_epochs", "_last", "_first"))


def measured(docs: DataFrame) -> DataFrame:
    """Add the size in words and the quality weight that the mix draws by."""
    sized = docs.withColumn("size", n_words(F.col("text")))
    return sized.withColumn("quality", quality_weight(F.col("text"), F.col("size")))


def draw_documents(docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns unchanged."""
    sized = measured(docs.select("doc_id", "source", "text", F.struct("*").alias("_row")))
    mixed = mix_sources(sized, rotating_weights(docs, weights), share, max_epochs).filter("copies > 0")
    return mixed.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def source_mix_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document is taken when sources weigh 3, 1, 2 in turn and share 150% of all words."""
    docs = measured(read_table(spark, base_dir, "documents", ["doc_id", "source", "text"])).drop("text")
    docs = stage(docs, "mix_docs")
    mixed = mix_sources(docs, rotating_weights(docs, [3, 1, 2]), share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "quality", "copies")
