"""Data repairs: duplicate growth encounters, invalid reporting-unit ids, audit columns.

Each repair returns new DataFrames and writes a new table version; inputs are never mutated.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid import codes
from vaxgrid.functions.text import replace_text
from vaxgrid.operators.relational import collect_ids, count_matching
from vaxgrid.plans.clinical import ENCOUNTER_COLUMNS, read_encounters
from vaxgrid.plans.document_views import current_event_documents, view_event
from vaxgrid.sources.sinks import overwrite_table
from vaxgrid.sources.tables import read_table
from vaxgrid.session import stage, work_dir

AS_OF = _dt.datetime(2021, 1, 15)
VOID_REASON = "Duplicate Encounter from sync"
VOIDING_USER = 1


def duplicate_encounter_groups(encounters: DataFrame, obs: DataFrame) -> DataFrame:
    """Distinct sets (two or more) of growth encounters sharing child, place, time and concept."""
    growth = encounters.filter(F.col("encounter_type") == codes.ENC_GROWTH_MONITORING).select(
        "encounter_id", "patient_id", "location_id", "encounter_datetime")
    facts = growth.join(obs.select("encounter_id", "concept_id"), "encounter_id", "inner")
    keys = ["patient_id", "location_id", "encounter_datetime", "concept_id"]
    members = facts.select(*keys, "encounter_id").distinct()
    multi = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    sets = collect_ids(members.join(multi, [members[k].eqNullSafe(multi[k]) for k in keys], "left_semi"),
                       keys, "encounter_id", "encounter_ids")
    return sets.select("encounter_ids", F.size(F.split("encounter_ids", ",")).cast("int").alias("members")).distinct()


def _group_inputs(spark: SparkSession, sf_dir: str):
    return (read_encounters(spark, sf_dir, ["encounter_id", "encounter_type", "patient_id", "location_id",
                                            "encounter_datetime"]),
            read_table(spark, sf_dir, "obs", ["encounter_id", "concept_id"]))


def duplicate_encounter_groups_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return duplicate_encounter_groups(*_group_inputs(spark, sf_dir))


def void_duplicates(encounters: DataFrame, groups: DataFrame, known_uuids: DataFrame,
                    as_of: _dt.datetime = AS_OF, literal: bool = False) -> tuple[DataFrame, DataFrame]:
    """(updated encounter table, voided encounter ids).

    In each duplicate set, members whose uuid the document store does not know are
    voided; if no member is known, the lowest id stays and the others are voided.
    ``literal`` voids every unknown member, so a set with no known member loses them all
    (pass groups that include singletons to reproduce the original clean-up fully).
    """
    members = groups.select("encounter_ids", F.explode(F.split("encounter_ids", ",")).alias("eid")).select(
        "encounter_ids", F.col("eid").cast("bigint").alias("encounter_id"))
    known = known_uuids.select(F.col("uuid")).distinct().withColumn("known", F.lit(True))
    members = (members.join(encounters.select("encounter_id", "uuid"), "encounter_id", "left")
               .join(known, "uuid", "left")
               .withColumn("known", F.coalesce("known", F.lit(False))))
    per_set = members.groupBy("encounter_ids").agg(F.max("known").alias("any_known"),
                                                   F.min("encounter_id").alias("lowest"))
    decided = members.join(per_set, "encounter_ids").withColumn(
        "void", ~F.col("known") if literal else
        F.when(F.col("any_known"), ~F.col("known")).otherwise(F.col("encounter_id") != F.col("lowest")))
    voided = stage(decided.filter("void").select("encounter_id").distinct(), "voided_encounters")
    flagged = voided.withColumn("_void", F.lit(True))
    out = encounters.join(flagged, "encounter_id", "left")
    hit = F.coalesce(F.col("_void"), F.lit(False))
    updated = out.select(
        *[c for c in ["encounter_id", "encounter_type", "patient_id", "location_id", "provider_id",
                      "encounter_datetime", "date_created", "uuid"]],
        F.when(hit, F.lit(1)).otherwise(F.col("voided")).alias("voided"),
        F.when(hit, F.lit(VOIDING_USER).cast("bigint")).otherwise(F.col("voided_by")).alias("voided_by"),
        F.when(hit, F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")).otherwise(F.col("date_voided")).alias("date_voided"),
        F.when(hit, F.lit(VOID_REASON)).otherwise(F.col("void_reason")).alias("void_reason"),
    )
    return updated, voided


def void_duplicate_encounters_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: void unknown duplicates, write the new encounter version and the voided ids."""
    root = work_dir(spark, "void_duplicates", out_dir)
    encounters = read_encounters(spark, sf_dir, ENCOUNTER_COLUMNS)
    groups = duplicate_encounter_groups(encounters, read_table(spark, sf_dir, "obs", ["encounter_id", "concept_id"]))
    known = view_event(current_event_documents(spark, sf_dir)).filter(F.col("uuid").isNotNull()).select("uuid")
    updated, voided = void_duplicates(encounters, groups, known)
    voided.write.mode("overwrite").parquet(f"{root}/voided_encounter_ids")
    return overwrite_table(updated, f"{root}/encounter")


def count_invalid_org_units(locations: DataFrame) -> DataFrame:
    """Number of reporting units whose external id contains '/'."""
    return count_matching(locations, F.coalesce(F.col("external_uid").contains("/"), F.lit(False)), "invalid_count")


def repair_invalid_org_units(locations: DataFrame) -> DataFrame:
    """Replace '/' with '7' in external ids and flag repaired ids that collide with another unit's."""
    units = locations.select("location_id", "external_uid").filter(F.col("external_uid").isNotNull())
    bad = units.filter(F.col("external_uid").contains("/")).select(
        "location_id", F.col("external_uid").alias("old_uid"),
        replace_text(F.col("external_uid"), "/", "7").alias("new_uid"))
    claims = units.select(F.col("external_uid").alias("value"), "location_id").unionByName(
        bad.select(F.col("new_uid").alias("value"), "location_id"))
    holders = claims.groupBy("value").agg(F.min("location_id").alias("lo"), F.max("location_id").alias("hi"))
    out = bad.join(holders, bad.new_uid == holders.value, "left")
    collides = F.coalesce((F.col("lo") != F.col("location_id")) | (F.col("hi") != F.col("location_id")), F.lit(False))
    return out.select("location_id", "old_uid", "new_uid", collides.alias("collides"))


def count_invalid_org_units_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return count_invalid_org_units(read_table(spark, sf_dir, "location", ["external_uid"]))


def repair_invalid_org_units_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repair_invalid_org_units(read_table(spark, sf_dir, "location", ["location_id", "external_uid"]))


def add_audit_columns(df: DataFrame, as_of: _dt.datetime = AS_OF, changed_by: int = 1) -> DataFrame:
    """Add ``changed_by`` and ``date_changed`` as the concept migration does."""
    return df.withColumns({"changed_by": F.lit(changed_by).cast("int"),
                           "date_changed": F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")})


def concept_audit_columns_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return add_audit_columns(read_table(spark, sf_dir, "concept_name", [
        "concept_name_id", "concept_id", "name", "locale", "concept_name_type", "voided"]))
