"""Small dimensions the reports join to: facilities with their district and province,
and the provider directory that maps login names to staff.

The location, provider and team tables have a fixed size (they describe the health
system, not its activity), so their derived dimensions are broadcast after a row check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid import codes
from vaxgrid.functions.text import full_name, strip_prefix
from vaxgrid.sources.tables import read_table


def _named(locations: DataFrame, prefix: str, ignore_case: bool, prefixes) -> DataFrame:
    return locations.select(
        F.col("location_id").alias(f"{prefix}_id_"),
        F.col("parent_location").alias(f"{prefix}_parent"),
        strip_prefix(F.col("name"), prefixes, ignore_case).alias(f"{prefix}_name"),
    )


def resolve_facility(
    locations: DataFrame,
    *,
    prefer_zone: bool,
    untagged_use_parent: bool,
    prefixes=("so ", "we "),
    ignore_case: bool = False,
) -> DataFrame:
    """Each location with its level, stripped name, district and province.

    A health facility's district is its parent; a zone's district is its grandparent.
    ``prefer_zone`` decides a location tagged both ways; ``untagged_use_parent`` gives an
    untagged location its parent as district (else no district and no province).
    District and province names are NULL when the id is NULL or names no location.
    """
    hf = F.array_contains("tag_ids", F.lit(codes.TAG_HEALTH_FACILITY))
    zone = F.array_contains("tag_ids", F.lit(codes.TAG_ZONE))
    if prefer_zone:
        level = F.when(zone, F.lit("zone")).when(hf, F.lit("health_facility"))
    else:
        level = F.when(hf, F.lit("health_facility")).when(zone, F.lit("zone"))
    base = locations.select(
        "location_id", "parent_location",
        level.alias("level"),
        strip_prefix(F.col("name"), prefixes, ignore_case).alias("facility_name"),
    )
    parent = _named(locations, "p", ignore_case, prefixes)
    with_parent = base.join(parent, base.parent_location == parent.p_id_, "left")
    untagged_district = F.col("parent_location") if untagged_use_parent else F.lit(None).cast("bigint")
    district_id = (
        F.when(F.col("level") == "zone", F.col("p_parent"))
        .when(F.col("level") == "health_facility", F.col("parent_location"))
        .otherwise(untagged_district)
    )
    step = with_parent.select("location_id", "level", "facility_name", district_id.alias("district_id"))
    district = _named(locations, "d", ignore_case, prefixes)
    step = step.join(district, step.district_id == district.d_id_, "left")
    province = _named(locations, "v", ignore_case, prefixes)
    step = step.join(province, step.d_parent == province.v_id_, "left")
    return step.select(
        "location_id", "level", "facility_name", "district_id",
        F.col("d_name").alias("district_name"),
        F.col("d_parent").alias("province_id"),
        F.col("v_name").alias("province_name"),
    )


def facility_dimension(locations: DataFrame, prefer_zone: bool = False) -> DataFrame:
    """Facility names as the document reports use them: health facility wins unless ``prefer_zone``."""
    return resolve_facility(locations, prefer_zone=prefer_zone, untagged_use_parent=True)


def clinical_facility_dimension(locations: DataFrame) -> DataFrame:
    """Facility names as the clinical-record reports use them: zones win, untagged places get no district."""
    return resolve_facility(
        locations, prefer_zone=True, untagged_use_parent=False, prefixes=("so ",), ignore_case=True
    ).drop("level")


def read_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "location", ["location_id", "name", "parent_location", "uuid", "tag_ids"])


def provider_directory(providers: DataFrame, person_names: DataFrame) -> DataFrame:
    """One row per lower-cased login: the person behind it and a display name.

    The person is that of the lowest provider id holding the login. The display name
    is the person's provider name (lowest provider id with a name), else the person's
    name record 'given family' (non-voided first, then preferred, then newest), else NULL.
    """
    logins = (
        providers.filter(F.col("username").isNotNull())
        .groupBy(F.lower("username").alias("username_key"))
        .agg(F.min_by("person_id", "provider_id").alias("person_id"))
    )
    provider_names = (
        providers.filter(F.col("name").isNotNull() & F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.min_by("name", "provider_id").alias("provider_name"))
    )
    staff = providers.filter(F.col("person_id").isNotNull()).select("person_id").distinct()
    names = (
        person_names.join(staff, "person_id", "left_semi")
        .groupBy("person_id")
        .agg(
            F.max_by(
                full_name(F.col("given_name"), F.col("family_name")),
                F.struct(
                    (F.col("voided") == 0).alias("live"),
                    (F.col("preferred") == 1).alias("pref"),
                    F.col("person_name_id"),
                ),
            ).alias("person_name")
        )
    )
    return (
        logins.join(provider_names, "person_id", "left")
        .join(names, "person_id", "left")
        .select("username_key", "person_id",
                F.coalesce("provider_name", "person_name").alias("display_name"))
    )


def read_provider_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    providers = read_table(spark, base_dir, "provider", ["provider_id", "person_id", "name", "username"])
    names = read_table(spark, base_dir, "person_name",
                       ["person_name_id", "person_id", "given_name", "family_name", "preferred", "voided"])
    return provider_directory(providers, names)


def team_locations(team_members: DataFrame, live_only: bool) -> DataFrame:
    """(person_id, location_id) for each assigned location of each membership."""
    tm = team_members.filter(F.col("voided") == 0) if live_only else team_members
    return tm.select("person_id", F.explode("location_ids").alias("location_id"))


def read_team_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "team_member", ["person_id", "voided", "location_ids"])


def facility_dimension_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return facility_dimension(read_locations(spark, sf_dir))


def clinical_facility_dimension_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clinical_facility_dimension(read_locations(spark, sf_dir))


def provider_directory_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_provider_directory(spark, sf_dir)
