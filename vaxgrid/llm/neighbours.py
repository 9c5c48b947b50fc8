"""Give every document columns of the next one in order of id, however many there are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_of(value: Column, bounds: list[int]) -> Column:
    """Number of sorted ``bounds`` below a value, by binary search."""
    if not bounds:
        return F.lit(0)
    table = F.lit(np.array(bounds, np.int64))
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda found, step: F.when(
        (found + step <= len(bounds)) & (F.get(table, found + step - 1) < value), found + step).otherwise(found))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document with the next smaller doc_id; the smallest is followed by the largest.

    Documents with the same id follow each other in order of ``columns``. Rows without an id are left out. Other columns
    are kept. Ids are cut into as many ranges as a shuffle has partitions. Each range also gets the first document of the
    one below, so one shuffle is enough and no task sees all documents. Only one row per range is sent around.
    """
    spark, docs = docs.sparkSession, docs.filter("doc_id IS NOT NULL")
    ranges = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.select("doc_id").approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    part = range_of(F.col("doc_id"), sorted({int(c) for c in cuts}))
    tops = sorted((r.part, r.top) for r in docs.groupBy(part.alias("part")).agg(F.max("doc_id").alias("top")).collect())
    above = [p for p, _ in tops[1:] + tops[:1]]
    borders = spark.createDataFrame([(top, p) for (_, top), p in zip(tops, above)], "_top long, _guest_in int")
    places = F.array(F.struct(part.alias("_part"), F.lit(False).alias("_guest")), F.struct(F.col("_guest_in").alias("_part"), F.lit(True).alias("_guest")))
    placed = (docs.join(F.broadcast(borders), F.col("doc_id") == F.col("_top"), "left")
              .withColumn("_place", F.explode(F.filter(places, lambda p: p["_part"].isNotNull())))
              .select(*docs.columns, "_place.*"))
    order = Window.partitionBy("_part").orderBy("_guest", F.desc("doc_id"), *columns)
    return (placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .filter("NOT _guest").drop("_part", "_guest"))
