"""Scans of the registry's Parquet tables.

Each table lives at ``<base_dir>/<name>.parquet``. Callers name the columns they
need so the scan reads only those (the plan shows them in ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid.operators.ranks import number_sorted


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one table, optionally projecting ``columns`` right at the scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return df


# Largest dimension (in rows) that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000

# Tables that describe the health system rather than its activity; the dimensions derived
# from them are at most a small multiple of their rows.
DIMENSION_TABLES = ("location", "provider", "team_member", "concept_name")


def table_rows(spark: SparkSession, base_dir: str, name: str) -> int:
    """Row count of a stored table as it is now (Parquet footers only)."""
    return spark.read.parquet(table_path(base_dir, name)).count()


def dimensions_fit(spark: SparkSession, base_dir: str, tables=DIMENSION_TABLES,
                   max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when every dimension source table is within the broadcast bound."""
    return all(table_rows(spark, base_dir, t) <= max_rows for t in tables)


def maybe_broadcast(df: DataFrame, fits: bool) -> DataFrame:
    """Broadcast ``df`` only when its source tables were checked to fit; else leave the choice to the planner."""
    return F.broadcast(df) if fits else df


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a frame for broadcast after counting it (for frames with no stored source bound)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def conform_schema(df: DataFrame, schema) -> DataFrame:
    """Give a result its declared column order and types; absent columns become NULL."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def read_name_pool(spark: SparkSession, path: str) -> DataFrame:
    """A one-column CSV of names with a header, numbered 1..n in file order."""
    names = spark.read.option("header", True).csv(path)
    first = names.columns[0]
    tagged = names.select(F.col(first).alias("name"), F.monotonically_increasing_id().alias("_order"))
    return number_sorted(tagged, [F.col("_order")], "id").select("id", "name")


def list_image_files(spark: SparkSession, directory: str) -> DataFrame:
    """Top-level .jpg/.png file names (any case) of a folder, as (path, file_name, base)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{[jJ][pP][gG],[pP][nN][gG]}")
             .option("recursiveFileLookup", False).load(directory).select("path"))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return files.select("path", name.alias("file_name"),
                        F.regexp_replace(name, r"(?i)\.(jpg|png)$", "").alias("base")).filter(
        F.lower("file_name").rlike(r"\.(jpg|png)$"))
