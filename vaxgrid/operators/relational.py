"""Relational building blocks the reports are composed of.

Each is a small DataFrame → DataFrame function that states one rule of the registry's
reporting dialect (which rows are active, what a missing key matches, which duplicate
stays) so the reports read as a sequence of such rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_active(df: DataFrame, include: Mapping[str, object] | None = None,
                  exclude: Mapping[str, Iterable] | None = None, voided_col: str | None = "voided") -> DataFrame:
    """Equality filters, ``NOT IN`` lists (NULL never passes) and ``voided = 0``."""
    out = df
    for c, v in (include or {}).items():
        out = out.filter(F.col(c) == F.lit(v))
    for c, values in (exclude or {}).items():
        out = out.filter(~F.col(c).isin(*list(values)))
    if voided_col:
        out = out.filter(F.col(voided_col) == 0)
    return out


def drop_demo_rows(df: DataFrame, col: str, values: Iterable, keep_null: bool = True) -> DataFrame:
    """Drop rows whose ``col`` is one of ``values``; NULL rows stay unless ``keep_null`` is False."""
    hit = F.col(col).isin(*list(values))
    return df.filter(~F.coalesce(hit, F.lit(False))) if keep_null else df.filter(~hit)


def label_columns(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns to display headers."""
    return df.select(*[F.col(c).alias(label) for c, label in labels.items()])


def join_where_known(df: DataFrame, lookup: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join on ``key`` for rows of which many have none.

    Those rows match nothing, but would all be shuffled to one task; here ``spread_by`` spreads them.
    """
    other = lookup.withColumnRenamed(key, "_lookup_key")
    place = F.coalesce(F.col(key), F.xxhash64(spread_by).cast(df.schema[key].dataType))
    return df.join(other, (place == F.col("_lookup_key")) & F.col(key).isNotNull(), "left").drop("_lookup_key")


def keep_matching(df: DataFrame, other: DataFrame, on: str | list[str]) -> DataFrame:
    """``IN (subquery)`` as a semi-join."""
    return df.join(other, on, "left_semi")


def lookup_scalar(df: DataFrame, dim: DataFrame, on: list[str], value: str, order: str, out: str) -> DataFrame:
    """Correlated scalar lookup: the ``value`` of the highest ``order`` row per key, left-joined."""
    one = dim.groupBy(*on).agg(F.max_by(value, order).alias(out))
    return df.join(one, on, "left")


def pivot_observations(obs: DataFrame, key: str, field_col: str, value_col: str, fields: Iterable[str],
                       order: str) -> DataFrame:
    """Long to wide in one grouped pass: per key, each field's value from its lowest ``order`` row."""
    return obs.groupBy(key).agg(*[
        F.min_by(value_col, F.when(F.col(field_col) == f, F.col(order))).alias(f) for f in fields
    ])


def upsert(target: DataFrame, src: DataFrame, key: list[str]) -> DataFrame:
    """Update rows present in ``src`` by key, insert the rest (one row per key from ``src``)."""
    return target.join(src.select(*key), key, "left_anti").unionByName(src, allowMissingColumns=True)


def collapse_duplicates(df: DataFrame, keys: list[str], max_cols: list[str]) -> DataFrame:
    """One row per key with an independent ``max`` of every other column."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in max_cols])


def collect_ids(df: DataFrame, keys: list[str], col: str, out: str = "ids") -> DataFrame:
    """Comma-joined ascending ids per group."""
    return df.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(col)), lambda x: x.cast("string")), ",").alias(out))


def count_matching(df: DataFrame, pred: Column, out: str = "count") -> DataFrame:
    """Filtered global count (one row)."""
    return df.agg(F.count_if(pred).cast("bigint").alias(out))
