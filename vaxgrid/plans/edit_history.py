"""Every change made to a client's record, field by field, for audits and for undoing wrong edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxgrid.plans.document_views import CLIENT_FIELDS, view_client
from vaxgrid.sources.documents import narrow_schema, parse_documents, read_doc_store

CHANGE = ("field", "old_value", "new_value")


def client_edit_history(parsed: DataFrame) -> DataFrame:
    """(client_id, server_version, field, old_value, new_value) for each field that a revision changed.

    ``parsed`` holds all stored revisions. Of those with the same version number the one stored last counts; those without
    a number come first. NULL differs from any text. Both orderings use one shuffle by document id.
    """
    stored = parsed.filter("doc_ok AND _id IS NOT NULL AND type = 'Client'").repartition("_id")
    last = F.row_number().over(Window.partitionBy("_id", "sv").orderBy(F.desc("seq")))
    revisions = view_client(stored.withColumn("_last", last).filter("_last = 1"))
    revisions = revisions.withColumn("server_version", F.col("server_version").try_cast("bigint"))
    fields = [c for c in revisions.columns if c not in ("client_id", "server_version")]
    before = F.lag(F.struct(*fields)).over(Window.partitionBy("client_id").orderBy(F.asc_nulls_first("server_version")))
    changes = F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(c)), F.struct(*[
        v.alias(n) for n, v in zip(CHANGE, (F.lit(c), F.col(f"before.{c}"), F.col(c)))])) for c in fields])
    return (revisions.withColumn("before", before).filter("before IS NOT NULL")
            .select("client_id", "server_version", F.explode(F.array_compact(changes)).alias("change"))
            .select("client_id", "server_version", "change.*"))


def client_edit_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return client_edit_history(parse_documents(read_doc_store(spark, base_dir), schema=narrow_schema(CLIENT_FIELDS, set())))
