"""Report sinks: full table rebuilds, CSV exports and dated snapshots.

Every writer is distributed: each task writes its own part files, nothing is
gathered into one task or onto the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_table(df: DataFrame, path: str, compression: str = "zstd") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table as read back."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def dated_name(report: str, run_date: _dt.date) -> str:
    """``<report>_dd_MM_yyyy`` for the run date."""
    return f"{report}_{run_date:%d_%m_%Y}"


def export_csv(df: DataFrame, directory: str, name: str, order_by=None) -> str:
    """Write ``df`` as CSV with a header into ``<directory>/<name>`` and return that path.

    NULL is written as an empty field and an empty string as ``""``; fields are quoted
    when needed, so commas in names cannot break rows. With ``order_by`` the part files
    are globally ordered (range-partitioned sort).
    """
    path = f"{directory.rstrip('/')}/{name}"
    out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("overwrite")
        .option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))
    return path


def snapshot_tables(tables: dict[str, DataFrame], directory: str, run_date: _dt.date) -> dict[str, str]:
    """Store each table compressed under ``snapshot_date = run_date``.

    Dynamic partition overwrite replaces only that date's copy; other dates stay.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{directory.rstrip('/')}/{name}"
        (df.withColumn("snapshot_date", F.lit(run_date))
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .option("compression", "zstd")
           .partitionBy("snapshot_date")
           .parquet(path))
        paths[name] = path
    return paths


def read_snapshot(spark: SparkSession, path: str, run_date: _dt.date) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("snapshot_date") == F.lit(run_date))
