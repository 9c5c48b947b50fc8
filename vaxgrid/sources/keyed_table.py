"""Tables that hold the newest row of every key and are updated bucket by bucket.

Keys are hashed to a fixed number of buckets. A merge rewrites only the buckets in which a
changed key lies, into a folder of its own version; a log written last says which version of
each bucket counts and how far the input has been applied. A merge that is interrupted leaves
the table as it was, and one that is repeated changes nothing. Readers get one row per key
without reducing anything.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxgrid.session import stage

NOTHING_APPLIED = -1
VERSION, BUCKET = "table_version", "table_bucket"
LOG_SCHEMA = "bucket int, holds int, applied long, buckets int"


class Log(NamedTuple):
    """What counts at the moment: the version that holds each bucket, how far the input has been applied."""

    version: int
    holds: dict[int, int]
    applied: int
    buckets: int


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``root`` with the columns of ``schema``. The row with the highest ``order`` speaks for its ``key``.

    A bucket has to fit in a task. The first merge settles their number: ``buckets``, or else as many as a shuffle has
    partitions.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    key: str
    order: tuple[str, ...]
    buckets: int | None = None

    def _log(self) -> Log:
        found = read_versions(self.spark, f"{self.root}/log", T.StructType.fromDDL(LOG_SCHEMA))
        version = found.agg(F.max(VERSION)).first()[0]
        if version is None:
            return Log(0, {}, NOTHING_APPLIED, self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        rows = found.filter(F.col(VERSION) == version).collect()  # one row per bucket
        return Log(version, {r.bucket: r.holds for r in rows if r.bucket is not None}, rows[0].applied, rows[0].buckets)

    def applied(self) -> int:
        """The number given with the last merge, or ``NOTHING_APPLIED``."""
        return self._log().applied

    def read(self, part: str = "rows", schema: T.StructType | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of a table derived from it, in all or some buckets."""
        valid = [f"{version}/{bucket}" for bucket, version in self._log().holds.items() if buckets is None or bucket in buckets]
        rows = read_versions(self.spark, f"{self.root}/{part}", T.StructType([*(schema or self.schema).fields, T.StructField(BUCKET, T.IntegerType())]))
        # Only partition columns are compared, so files of other versions are never opened.
        return rows.filter(F.concat_ws("/", VERSION, BUCKET).isin(valid)).select(*(schema or self.schema).fieldNames())

    def merge(self, changes: DataFrame, applied: int,
              derive: Callable[[DataFrame], dict[str, DataFrame]] = lambda rows: {}) -> list[int]:
        """Put ``changes`` in and return the buckets written. Nothing happens if ``applied`` was reached before.

        ``derive`` may name further tables made row by row from the changed buckets, with the key in their first column;
        they are read with ``read(name)``.
        Rows without a key are left out.
        """
        log = self._log()
        if applied <= log.applied:
            return []
        version = log.version + 1
        bucket_of = lambda key: F.pmod(F.xxhash64(key), F.lit(log.buckets)).cast("int")
        keyed = changes.filter(F.col(self.key).isNotNull()).select(*self.schema.fieldNames())
        new = stage(keyed.withColumn(BUCKET, bucket_of(self.key)), "keyed_changes")
        touched = sorted(r[BUCKET] for r in new.select(BUCKET).distinct().collect())  # at most one row per bucket
        if touched:
            old = self.read(buckets=touched).withColumn(BUCKET, bucket_of(self.key))
            newest = Window.partitionBy(BUCKET, self.key).orderBy(*[F.desc_nulls_last(c) for c in self.order])
            rows = (old.unionByName(new).repartition(BUCKET).withColumn("_rank", F.row_number().over(newest))
                    .filter("_rank = 1").drop("_rank"))
            _write(rows, f"{self.root}/rows", version)
            written = self.spark.read.schema(rows.schema).parquet(f"{self.root}/rows/{VERSION}={version}")
            for name, table in derive(written).items():
                _write(table.withColumn(BUCKET, bucket_of(table.columns[0])), f"{self.root}/{name}", version)
        holds = (log.holds | dict.fromkeys(touched, version)).items()
        lines = [(bucket, held, applied, log.buckets) for bucket, held in holds] or [(None, None, applied, log.buckets)]
        self.spark.createDataFrame(lines, LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/log/{VERSION}={version}")
        return touched


def _write(rows: DataFrame, path: str, version: int) -> None:
    rows.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{path}/{VERSION}={version}")


def read_versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All versions below a folder, with their number; no rows if nothing has been written yet."""
    schema = T.StructType([*schema.fields, T.StructField(VERSION, T.IntegerType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
