"""As-of lookups: for each probe row, the best earlier row of the same key.

Probes and history rows are unioned, ordered by time with probes first on ties (so
only strictly earlier history is visible), and a running maximum of a ranking struct
over history rows carries the winner. One shuffle on the key; no inequality join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_best(probes: DataFrame, history: DataFrame, key: str, time: str,
                  rank_cols: list[str], value: str, out_col: str) -> DataFrame:
    """Add ``out_col``: ``value`` of the history row with the highest ``rank_cols`` among
    history rows of the same ``key`` whose ``time`` is strictly earlier than the probe's.

    ``probes`` must have ``key`` and ``time``; ``history`` must have ``key``, ``time``,
    ``rank_cols`` and ``value``. Probe rows keep all their columns.
    """
    probe_cols = probes.columns
    p = probes.select(F.struct(*probe_cols).alias("_probe"), F.col(key).alias("_k"),
                      F.col(time).alias("_t"), F.lit(0).alias("_side"),
                      F.lit(None).cast(history.select(F.struct(*rank_cols, value)).schema[0].dataType).alias("_h"))
    h = history.select(F.lit(None).cast(p.schema["_probe"].dataType).alias("_probe"), F.col(key).alias("_k"),
                       F.col(time).alias("_t"), F.lit(1).alias("_side"),
                       F.struct(*rank_cols, value).alias("_h"))
    w = (Window.partitionBy("_k").orderBy(F.col("_t").asc_nulls_first(), "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = p.unionByName(h).withColumn("_best", F.max("_h").over(w))
    return both.filter(F.col("_side") == 0).select("_probe.*", F.col(f"_best.{value}").alias(out_col))
