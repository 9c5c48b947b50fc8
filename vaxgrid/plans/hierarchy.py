"""Location hierarchy exports, the health-worker roster and family groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid import codes
from vaxgrid.operators.graph import ancestor_closure, connected_components
from vaxgrid.sources.tables import read_table


def health_worker_roster(team_members: DataFrame, persons: DataFrame, names: DataFrame,
                         locations: DataFrame) -> DataFrame:
    """One row per membership and name record of its person, with the team's own location."""
    team_loc = locations.select(F.col("location_id").alias("team_location_id"),
                                F.col("name").alias("assigned_location"), F.col("uuid").alias("location_id"))
    return (
        team_members.join(persons.select("person_id", "birthdate", "gender"), "person_id", "inner")
        .join(team_loc, "team_location_id", "inner")
        .join(names.select("person_id", "given_name", "middle_name", "family_name"), "person_id", "inner")
        .select(F.col("uuid").alias("chw_id"), F.col("identifier").alias("chw_username"),
                "given_name", "middle_name", "family_name", "birthdate", "gender",
                F.col("team_name").alias("team"), F.col("team_uuid").alias("team_id"),
                F.col("role_name").alias("team_role"), "assigned_location", "location_id")
    )


def health_worker_roster_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return health_worker_roster(
        read_table(spark, sf_dir, "team_member", ["uuid", "identifier", "person_id", "team_name", "team_uuid",
                                                  "role_name", "team_location_id"]),
        read_table(spark, sf_dir, "person", ["person_id", "birthdate", "gender"]),
        read_table(spark, sf_dir, "person_name", ["person_id", "given_name", "middle_name", "family_name"]),
        read_table(spark, sf_dir, "location", ["location_id", "name", "uuid"]),
    )


def location_hierarchy_export(locations: DataFrame, leaf_tag: int = codes.TAG_VILLAGE) -> DataFrame:
    """Each leaf-tagged location with uuid and name of its parent, grandparent and great-grandparent."""
    def level(prefix: str) -> DataFrame:
        return locations.select(F.col("location_id").alias(f"{prefix}_key"),
                                F.col("parent_location").alias(f"{prefix}_parent"),
                                F.col("uuid").alias(f"{prefix}_id"), F.col("name").alias(f"{prefix}_name"))
    rows = level("village").join(
        locations.filter(F.array_contains("tag_ids", F.lit(leaf_tag))).select(F.col("location_id").alias("village_key")),
        "village_key", "left_semi")
    for child, parent in [("village", "ward"), ("ward", "district"), ("district", "province")]:
        p = level(parent)
        rows = rows.join(p, rows[f"{child}_parent"] == p[f"{parent}_key"], "left")
    return rows.select("village_id", "village_name", "ward_id", "ward_name", "district_id", "district_name",
                       "province_id", "province_name")


def location_hierarchy_export_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return location_hierarchy_export(read_table(spark, sf_dir, "location",
                                                ["location_id", "parent_location", "uuid", "name", "tag_ids"]))


def location_tag_listing(locations: DataFrame) -> DataFrame:
    """One row per (location, tag id); repeated tags repeat rows."""
    return locations.select("uuid", "name", F.explode("tag_ids").alias("location_tag_id"))


def location_tag_listing_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return location_tag_listing(read_table(spark, sf_dir, "location", ["uuid", "name", "tag_ids"]))


def location_ancestry_closure_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ancestor_closure(read_table(spark, sf_dir, "location", ["location_id", "parent_location"]))


def family_groups(persons: DataFrame) -> DataFrame:
    """Connected components of the mother-child graph, labelled by their smallest person id."""
    known = persons.select(F.col("person_id").alias("dst"))
    edges = (persons.select(F.col("person_id").alias("src"), F.explode("relationships").alias("r"))
             .filter(F.col("r.voided") == 0)
             .select("src", F.col("r.person_a").alias("dst"))
             .join(known, "dst", "left_semi"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("person_id"), F.col("component").alias("family_id"), "family_size")


def family_groups_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return family_groups(read_table(spark, sf_dir, "person", ["person_id", "relationships"]))
