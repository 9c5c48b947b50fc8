"""Running totals that stay distributed when one key holds a large share of rows.

A running sum partitioned only by its key puts each key in one task. Here every key
is split into blocks (e.g. by day): rows get a running sum inside their block, block
totals (one row per key and block) get a running sum per key, and the two are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: list[str], block: Column, order: list[Column],
                value: Column, out_col: str) -> DataFrame:
    """Add ``out_col`` = sum of ``value`` over rows of the same ``keys`` up to and including this row.

    ``order`` is the total order within a key; ``block`` must be monotone in it (rows of an
    earlier block come first) and NULL-safe comparable. NULL values add nothing.
    """
    v = F.coalesce(value, F.lit(0))
    with_block = df.withColumn("_blk", block).withColumn("_v", v)
    inner = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = with_block.withColumn("_inner", F.sum("_v").over(inner))
    totals = with_block.groupBy(*keys, "_blk").agg(F.sum("_v").alias("_tot"))
    prior = Window.partitionBy(*keys).orderBy(F.col("_blk").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_blk", F.coalesce(F.sum("_tot").over(prior), F.lit(0)).alias("_off"))
    joined = within.join(offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys + ["_blk"]], "_off"),
                         [within[k].eqNullSafe(F.col(f"_o_{k}")) for k in keys + ["_blk"]], "inner")
    return (joined.withColumn(out_col, (F.col("_off") + F.col("_inner")).cast("long"))
            .drop("_blk", "_v", "_inner", "_off", *[f"_o_{k}" for k in keys + ["_blk"]]))
