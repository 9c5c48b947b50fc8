"""Streaming jobs over the message log and the document store.

Stateless reshaping (contact status, child names) applies the batch functions to each
micro-batch. Revision-sensitive outputs (current documents, the event view, daily dose
counts) follow the same winner rule as the batch jobs, so the result does not depend on
batch sizes, arrival order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxgrid.functions.dates import wall_clock_date
from vaxgrid.plans.document_views import EVENT_FIELDS, EVENT_VIEWS, view_event
from vaxgrid.plans.messages import (
    child_name_failures, child_name_messages, contact_status_failures, contact_status_messages,
    unpack_sync_envelopes, upload_failures,
)
from vaxgrid.session import stage, work_dir
from vaxgrid.sources.documents import current_documents, has_text_id, is_json_value, narrow_schema, parse_documents, read_doc_store
from vaxgrid.sources.keyed_table import KeyedTable
from vaxgrid.streaming.runner import file_stream, read_sink, run_batches

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])
DOC_STORE_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("doc", T.StringType())])


def _stateless_stream(spark: SparkSession, source_dir: str, out_dir: str | None, job: str, table: str | None,
                      max_files: int | None, transform, failures) -> DataFrame:
    root = work_dir(spark, job, out_dir)
    sinks = {"rows": f"{root}/rows", "failures": f"{root}/failures"}
    stream = file_stream(spark, source_dir, MESSAGE_SCHEMA, table, max_files)
    run_batches(stream, lambda b: {"rows": transform(b), "failures": failures(b)}, sinks,
                f"{root}/checkpoint", job)
    empty = spark.createDataFrame([], MESSAGE_SCHEMA)
    return read_sink(spark, sinks["rows"], transform(empty).schema)


def stream_contact_status(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          table: str | None = "messages", max_files: int | None = None) -> DataFrame:
    """Reshape arriving contact-status messages; unparsable ones go to the failure output."""
    return _stateless_stream(spark, source_dir, out_dir, "stream_contact_status", table, max_files,
                             contact_status_messages, contact_status_failures)


def stream_child_names(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       table: str | None = "messages", max_files: int | None = None) -> DataFrame:
    """Produce child full-name rows from arriving messages; unparsable ones go to the failure output."""
    return _stateless_stream(spark, source_dir, out_dir, "stream_child_names", table, max_files,
                             child_name_messages, child_name_failures)


UPSERT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("msg_id", T.LongType()),
    T.StructField("position", T.IntegerType()), T.StructField("doc_type", T.StringType()),
    T.StructField("base_entity_id", T.StringType()), T.StructField("doc", T.StringType()),
])


def _upload_candidates(batch: DataFrame) -> DataFrame:
    env = unpack_sync_envelopes(batch).filter(F.col("kind").isin("client", "event") & F.col("doc_id").isNotNull())
    return env.select(*UPSERT_SCHEMA.fieldNames())


def current_from_uploads(spark: SparkSession, newest: DataFrame, base_dir: str) -> DataFrame:
    """Per document id: the newest upload, of which ``newest`` has one row per id, else the current stored document."""
    uploads = newest.select("doc_id", F.lit("upload").alias("source"), "doc_type", "base_entity_id", "doc")
    parsed = parse_documents(read_doc_store(spark, base_dir), keep_text=True).filter(has_text_id())
    store = current_documents(parsed).select(
        F.col("_id").alias("doc_id"), F.lit("store").alias("source"), F.col("type").alias("doc_type"),
        F.col("baseEntityId").alias("base_entity_id"), "doc")
    return uploads.unionByName(store.join(uploads.select("doc_id"), "doc_id", "left_anti"))


def stream_document_upserts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            table: str | None = "messages", max_files: int | None = None,
                            source_dir: str | None = None) -> DataFrame:
    """Keep the document table current from arriving upload batches and the stored documents.

    Messages stream from ``source_dir`` (default: the table folder); the stored documents
    are read from ``base_dir``. Between batches the stream remembers the newest upload per id in a
    keyed table, so a read never goes through earlier batches.
    """
    root = work_dir(spark, "stream_document_upserts", out_dir)
    uploads = KeyedTable(spark, f"{root}/uploads", UPSERT_SCHEMA, "doc_id", ("msg_id", "position"))
    sinks = {"uploads": uploads, "failures": f"{root}/failures"}
    stream = file_stream(spark, source_dir or base_dir, MESSAGE_SCHEMA, table, max_files)
    run_batches(stream, lambda b: {"uploads": _upload_candidates(b), "failures": upload_failures(b)}, sinks,
                f"{root}/checkpoint", "stream_document_upserts")
    return current_from_uploads(spark, uploads.read(), base_dir)


def _parsed_batch(batch: DataFrame) -> DataFrame:
    return parse_documents(batch, schema=narrow_schema(EVENT_FIELDS, set()))


def stream_event_view(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      table: str | None = "doc_store", max_files: int | None = None) -> DataFrame:
    """Maintain the flattened event view as documents arrive; unparsable documents are set aside.

    Between batches the stream remembers the current revision of each document in a keyed table.
    """
    root = work_dir(spark, "stream_event_view", out_dir)
    schema = _parsed_batch(spark.createDataFrame([], DOC_STORE_SCHEMA)).schema
    docs = KeyedTable(spark, f"{root}/docs", schema, "_id", ("sv", "seq"))

    def parsed(batch: DataFrame) -> dict[str, DataFrame]:
        once = stage(_parsed_batch(batch), "parsed_batch")
        return {"docs": once.filter("doc_ok"), "rejects": batch.join(once.filter("NOT doc_ok").select("seq"), "seq", "left_semi")}

    stream = file_stream(spark, source_dir, DOC_STORE_SCHEMA, table, max_files)
    run_batches(stream, parsed, {"docs": docs, "rejects": f"{root}/rejects"}, f"{root}/checkpoint", "stream_event_view")
    return view_event(docs.read())


DOSE_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("sv", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("doc_ok", T.BooleanType()), T.StructField("is_vaccination", T.BooleanType()),
    T.StructField("location_id", T.StringType()), T.StructField("service_date", T.DateType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])


def _dose_candidates(batch: DataFrame) -> DataFrame:
    p = parse_documents(batch).filter(F.col("doc_ok") & F.col("_id").isNotNull())
    fields = F.filter(F.transform("obs", lambda o: o["formSubmissionField"]), lambda f: ~f.endswith("_dose"))
    return p.select("_id", "sv", "seq", "doc_ok", EVENT_VIEWS["vaccination"].predicate().alias("is_vaccination"),
                    F.col("locationId").alias("location_id"),
                    wall_clock_date(F.col("eventDate")).alias("service_date"),
                    F.coalesce(fields, F.array().cast("array<string>")).alias("fields"))


def daily_dose_counts(candidates: DataFrame) -> DataFrame:
    """Doses per location, service date and field over the winning revision of each document."""
    winners = current_documents(candidates).filter(F.col("is_vaccination"))
    return (winners.select("location_id", "service_date", F.explode("fields").alias("field"))
            .groupBy("location_id", "service_date", "field").agg(F.count(F.lit(1)).alias("doses")))


def stream_daily_dose_counts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             table: str | None = "doc_store", max_files: int | None = None) -> DataFrame:
    """Running dose counts per facility location and day from arriving vaccination documents."""
    root = work_dir(spark, "stream_daily_dose_counts", out_dir)
    sinks = {"docs": f"{root}/docs"}
    stream = file_stream(spark, source_dir, DOC_STORE_SCHEMA, table, max_files)
    run_batches(stream, lambda b: {"docs": _dose_candidates(b)}, sinks, f"{root}/checkpoint",
                "stream_daily_dose_counts")
    return daily_dose_counts(read_sink(spark, sinks["docs"], DOSE_SCHEMA))


INTAKE_SCHEMA = T.StructType([
    T.StructField("message", T.StringType()), T.StructField("channel", T.StringType()), T.StructField("unreadable", T.BooleanType()),
    T.StructField("first_received", T.TimestampNTZType()), T.StructField("deliveries", T.LongType()),
])


def stream_message_intake(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          table: str | None = "messages", max_files: int | None = None) -> DataFrame:
    """Distinct, repeated and unreadable messages per channel and day.

    A message is known by its channel and body, and belongs to the day it first came in. The stream's state holds a digest,
    a time and a count per message, not its body, and never expires, so a delivery counts as a repeat however late it is.
    Each batch puts only the messages it changed into a keyed table; their counts can only grow, so the highest is right.
    """
    root = work_dir(spark, "stream_message_intake", out_dir)
    body = F.col("body")
    readable = is_json_value(body) & F.try_parse_json(body).isNotNull()
    seen = (file_stream(spark, source_dir, MESSAGE_SCHEMA, table, max_files)
            .select("channel", "received_at", (~readable).alias("unreadable"), F.sha2(F.concat_ws("\n", "channel", "body"), 256).alias("message"))
            .groupBy("message", "channel", "unreadable")
            .agg(F.min("received_at").alias("first_received"), F.count(F.lit(1)).alias("deliveries")))
    messages = KeyedTable(spark, f"{root}/messages", INTAKE_SCHEMA, "message", ("deliveries",))
    run_batches(seen, lambda b: {"messages": b}, {"messages": messages}, f"{root}/checkpoint", "stream_message_intake", "update")
    return (messages.read().groupBy("channel", F.to_date("first_received").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.col("deliveries") - 1).alias("repeats"), F.count_if("unreadable").alias("unreadable")))
