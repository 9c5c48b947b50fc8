"""Running a micro-batch job restartably.

Sources are Parquet file streams. Each micro-batch is written by ``foreachBatch`` into
its own ``batch_id=N`` folder with overwrite, so a batch replayed after a failure
replaces its earlier output instead of adding to it; the checkpoint records which
files each batch consumed, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vaxgrid.sources.keyed_table import KeyedTable


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, table: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a Parquet table in ``source_dir``, or over all files there if ``table`` is None.

    The braces make the path a pattern, which may match a single file as well as a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{table}.parquet}}" if table else source_dir)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch output."""
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def run_batches(stream: DataFrame, outputs: Callable[[DataFrame], dict[str, DataFrame]], sinks: dict[str, str | KeyedTable],
                checkpoint: str, name: str, output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop.

    ``outputs`` maps one input micro-batch to named output frames; each goes to its sink. A folder keeps all of them,
    a keyed table only the newest row per key.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        for key, out in outputs(batch).items():
            sink = sinks[key]
            if isinstance(sink, KeyedTable):
                sink.merge(out, batch_id)
            else:
                write_batch(out, sink, batch_id)

    query = (stream.writeStream.queryName(name).outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All committed batch outputs of a sink (empty when no batch ran yet)."""
    try:
        return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
