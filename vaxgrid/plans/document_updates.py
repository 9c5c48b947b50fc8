"""Keep the document views current: each run reads only what arrived since the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid.plans.document_views import VIEW_ORDER, all_views
from vaxgrid.session import stage, work_dir
from vaxgrid.sources.documents import parse_documents, read_doc_store
from vaxgrid.sources.keyed_table import KeyedTable


def current_document_table(spark: SparkSession, root: str, buckets: int | None = None) -> KeyedTable:
    """The stored table of current documents: the highest server version of each id, ties to the latest arrival."""
    empty = parse_documents(spark.createDataFrame([], "seq long, doc string"))
    return KeyedTable(spark, f"{root}/documents", empty.schema, "_id", ("sv", "seq"), buckets)


def read_view(table: KeyedTable, name: str) -> DataFrame:
    """One of the fourteen views as of the last update."""
    empty = all_views(table.spark.createDataFrame([], table.schema))[name]
    return table.read(f"view_{name}", empty.schema)


def update_document_views(spark: SparkSession, raw: DataFrame, root: str, buckets: int | None = None) -> DataFrame:
    """Apply the documents that arrived since the last run, and return (view_name, row_count, buckets_written).

    ``raw`` is the store (seq, doc), which only ever grows: rows up to the highest ``seq`` of the last run are not read
    again. Only buckets that hold a changed document are written, in the table of current documents as in all views.
    Documents that can't be parsed are added to ``rejects``.
    """
    table = current_document_table(spark, root, buckets)
    arrived = raw.filter(F.col("seq") > table.applied())
    parsed = stage(parse_documents(arrived, keep_text=True), "arrived_documents")
    last = parsed.agg(F.max("seq")).first()[0]
    written = []
    if last is not None:
        parsed.filter("NOT doc_ok").select("seq", "doc").write.mode("overwrite").parquet(f"{root}/rejects/up_to={last}")
        written = table.merge(parsed.filter("doc_ok").drop("doc"), last,
                              lambda docs: {f"view_{name}": view for name, view in all_views(docs).items()})
    counts = [(name, read_view(table, name).count(), len(written)) for name in VIEW_ORDER]
    return spark.createDataFrame(counts, "view_name string, row_count long, buckets_written int")


def update_document_views_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: bring the stored views up to date with the document store."""
    return update_document_views(spark, read_doc_store(spark, base_dir), work_dir(spark, "document_updates", out_dir))
