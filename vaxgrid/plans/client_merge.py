"""Merge children that were registered more than once into their first registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid.functions.dates import wall_clock_ts
from vaxgrid.functions.json_edit import document_members, edit_object, replace_first, replace_present, text_value, to_json_text
from vaxgrid.operators.relational import join_where_known
from vaxgrid.plans.document_analytics import MATCH_KEY, with_match_key
from vaxgrid.plans.document_views import CLIENT_FIELDS, newest_per_entity, view_client
from vaxgrid.session import stage, work_dir
from vaxgrid.sources.documents import current_documents, narrow_schema, parse_documents, read_doc_store
from vaxgrid.sources.sinks import overwrite_table


def merged_clients(clients: DataFrame) -> DataFrame:
    """(merged_id, kept_id) for every entity id whose child was registered before under another one.

    Records are of the same child if names, birth date, sex and mother agree. The earliest record is
    kept. Of several documents with one entity id the newest version speaks for it.
    """
    fields = ["first_name", "last_name", "birth_date", "gender", "mother", "date_created"]
    speakers = newest_per_entity(clients, fields)
    children = with_match_key(speakers.filter("mother <> ''")).select(
        "base_entity_id", "mother", *MATCH_KEY, wall_clock_ts(F.col("date_created")).alias("created"))
    first = F.struct(F.col("created").isNull(), "created", "base_entity_id")
    kept = children.groupBy("mother", *MATCH_KEY).agg(F.min_by("base_entity_id", first).alias("kept_id"))
    return (children.join(kept, ["mother", *MATCH_KEY]).filter("base_entity_id <> kept_id")
            .select(F.col("base_entity_id").alias("merged_id"), "kept_id"))


def point_to_kept(raw: DataFrame, merged: DataFrame) -> DataFrame:
    """Store rows in which events and mother references name the kept client; all other rows keep their text."""
    members = document_members(F.col("doc"))
    text = lambda value, path="$": F.try_variant_get(value, path, "string")
    rows = raw.select("seq", "doc", members.alias("m")).withColumn("kind", text(F.col("m")["type"]))
    rows = rows.withColumn("merged_id", F.when(F.col("kind") == "Event", text(F.col("m")["baseEntityId"]))
                           .when(F.col("kind") == "Client", text(F.col("m")["relationships"], "$.mother[0]")))
    rows = join_where_known(rows, merged, "merged_id", "seq")
    m, kept = F.col("m"), text_value(F.col("kept_id"))
    mothers = replace_first(F.try_variant_get(m["relationships"], "$.mother", "variant"), kept)
    edited = F.when(F.col("kind") == "Event", replace_present(m, {"baseEntityId": kept})).otherwise(
        replace_present(m, {"relationships": edit_object(m["relationships"], {"mother": mothers})}))
    return rows.select("seq", F.when(F.col("kept_id").isNotNull(), to_json_text(edited)).otherwise(F.col("doc")).alias("doc"))


def merge_duplicate_clients_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: write the store with duplicates merged, and return each merged id with the events that moved.

    All revisions of a merged client's documents go to ``merged_documents`` instead of ``doc_store``.
    """
    root = work_dir(spark, "merge_duplicate_clients", out_dir)
    raw = read_doc_store(spark, sf_dir)
    parsed = parse_documents(raw, schema=narrow_schema(CLIENT_FIELDS, set()))
    current = stage(current_documents(parsed), "clients_and_events")
    merged = stage(merged_clients(view_client(current)), "merged_clients")
    gone = (current.filter("type = 'Client'").join(merged, F.col("baseEntityId") == F.col("merged_id"), "left_semi")
            .select("_id"))
    revisions = stage(parsed.filter("doc_ok AND type = 'Client'").join(gone, "_id", "left_semi").select("seq"), "merged_revisions")
    overwrite_table(raw.join(revisions, "seq", "left_semi"), f"{root}/merged_documents")
    overwrite_table(point_to_kept(raw.join(revisions, "seq", "left_anti"), merged), f"{root}/doc_store")
    moved = (current.filter("type = 'Event'").groupBy(F.col("baseEntityId").alias("merged_id"))
             .agg(F.count(F.lit(1)).alias("events_moved")))
    counted = merged.join(moved, "merged_id", "left").select("merged_id", "kept_id", F.coalesce("events_moved", F.lit(0)).alias("events_moved"))
    return overwrite_table(counted, f"{root}/merged_clients")
