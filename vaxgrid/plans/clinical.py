"""Reports from the relational clinical records (persons, encounters, observations).

Observations are entity-attribute-value rows. Instead of one correlated lookup per
field, each report pivots the obs it needs in a single grouped pass keyed by encounter
or person, and joins those pivots to the encounters on the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid import codes
from vaxgrid.functions.text import resolve_other, strip_prefix
from vaxgrid.operators.dimensions import clinical_facility_dimension, read_locations
from vaxgrid.operators.relational import (
    collapse_duplicates, drop_demo_rows, filter_active, join_where_known, lookup_scalar,
)
from vaxgrid.sources.sinks import overwrite_table
from vaxgrid.sources.tables import dimensions_fit, maybe_broadcast, read_table
from vaxgrid.session import work_dir

OBS_COLUMNS = ["obs_id", "obs_group_id", "person_id", "encounter_id", "location_id", "concept_id",
               "obs_datetime", "date_created", "value_numeric", "value_coded", "value_text",
               "value_datetime", "value_boolean", "voided"]
ENCOUNTER_COLUMNS = ["encounter_id", "encounter_type", "patient_id", "location_id", "provider_id",
                     "encounter_datetime", "date_created", "uuid", "voided", "voided_by", "date_voided",
                     "void_reason"]


def read_obs(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    return read_table(spark, base_dir, "obs", columns or OBS_COLUMNS)


def read_encounters(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    return read_table(spark, base_dir, "encounter", columns or ENCOUNTER_COLUMNS)


def latest_value(value: Column, concept_id: int, order: str = "obs_id") -> Column:
    """Aggregate: ``value`` of the row with the highest ``order`` among rows of ``concept_id``."""
    return F.max_by(value, F.when(F.col("concept_id") == F.lit(concept_id), F.col(order)))


def earliest_value(value: Column, concept_id: int, order: str = "obs_id") -> Column:
    """Aggregate: ``value`` of the row with the lowest ``order`` among rows of ``concept_id``."""
    return F.min_by(value, F.when(F.col("concept_id") == F.lit(concept_id), F.col(order)))


def dose_records(obs: DataFrame) -> DataFrame:
    """One row per antigen obs with its date given (1410) and dose number (1418) children.

    Children are matched on ``obs_group_id = obs_id`` and the same person; the lowest
    child obs id wins. One grouped pass over the children, one join on the group id.
    """
    antigen_name = F.create_map(*[F.lit(x) for pair in codes.ANTIGENS.items() for x in pair])
    antigens = obs.filter(F.col("concept_id").isin(*codes.ANTIGENS)).select(
        "obs_id", "encounter_id", "person_id",
        F.try_element_at(antigen_name, F.col("concept_id")).alias("antigen"))
    members = (
        obs.filter(F.col("concept_id").isin(codes.CONCEPT_DATE_GIVEN, codes.CONCEPT_DOSE_NUMBER)
                   & F.col("obs_group_id").isNotNull())
        .groupBy(F.col("obs_group_id").alias("obs_id"), F.col("person_id"))
        .agg(earliest_value(F.col("value_datetime"), codes.CONCEPT_DATE_GIVEN).alias("date_given"),
             earliest_value(F.col("value_numeric"), codes.CONCEPT_DOSE_NUMBER).alias("dose_value"))
    )
    return antigens.join(members, ["obs_id", "person_id"], "left").select(
        "obs_id", "encounter_id", "person_id", "antigen", "date_given",
        F.col("dose_value").cast("int").alias("dose_number"))


def dose_records_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dose_records(read_obs(spark, sf_dir, ["obs_id", "obs_group_id", "person_id", "encounter_id",
                                                 "concept_id", "value_datetime", "value_numeric"]))


def child_register_ids(identifiers: DataFrame, live_only: bool, pick: str = "lowest_id") -> DataFrame:
    """(patient_id, zeir_id) from type-17 identifiers: the lowest identifier id, or the greatest text."""
    ids = identifiers.filter(F.col("identifier_type") == codes.ID_CHILD_REGISTER)
    if live_only:
        ids = ids.filter(F.col("voided") == 0)
    agg = (F.min_by("identifier", "patient_identifier_id") if pick == "lowest_id" else F.max("identifier"))
    return ids.groupBy("patient_id").agg(agg.alias("zeir_id"))


ENCOUNTER_DOSE_COLUMNS = [flag for flag, _, _ in codes.ENCOUNTER_DOSE_FLAGS]
ENCOUNTER_INDICATORS = ["child_weighed", *ENCOUNTER_DOSE_COLUMNS, "vitamin_a", "mebendezol"]
ENCOUNTER_REPORT_COLUMNS = [
    "encounter_id", "encounter_date", "person_id", "zeir_id", "gender", "dob", "mother_id", "child_hiv_expo",
    "fac_id", "fac_name", "district_id", "district_name", "province_id", "province_name",
    "provider_id", "provider_name", "child_weighed", "child_weight", "z_score",
    *ENCOUNTER_DOSE_COLUMNS, "vitamin_a", "mebendezol",
]


def encounter_report(encounters: DataFrame, obs: DataFrame, persons: DataFrame, identifiers: DataFrame,
                     locations: DataFrame, providers: DataFrame, fits: bool = False) -> DataFrame:
    """One row per service encounter with child, mother, facility, provider, growth and dose flags."""
    enc = drop_demo_rows(
        filter_active(encounters, exclude={"encounter_type": [codes.ENC_BIRTH_REGISTRATION, codes.ENC_OTHER]}),
        "provider_id", [codes.DEMO_PROVIDER_ID], keep_null=True)

    # A missing facility: the location of the same provider's lowest encounter that has one.
    provider_home = maybe_broadcast(
        encounters.filter(F.col("location_id").isNotNull() & F.col("provider_id").isNotNull())
        .groupBy("provider_id").agg(F.min_by("location_id", "encounter_id").alias("provider_location")), fits)
    enc = enc.join(provider_home, "provider_id", "left").withColumn(
        "fac_id", F.coalesce("location_id", "provider_location"))

    per_encounter = (
        obs.filter(F.col("concept_id").isin(codes.CONCEPT_WEIGHT, codes.CONCEPT_Z_SCORE,
                                            codes.CONCEPT_VITAMIN_A, codes.CONCEPT_MEBENDAZOLE))
        .groupBy("encounter_id")
        .agg(
            latest_value(F.col("value_numeric"), codes.CONCEPT_WEIGHT).alias("child_weight"),
            latest_value(F.col("value_numeric"), codes.CONCEPT_Z_SCORE).alias("z_score"),
            F.max(F.when((F.col("concept_id") == codes.CONCEPT_VITAMIN_A)
                         & (F.col("value_coded") == codes.ANSWER_YES), 1)).alias("vitamin_a"),
            F.max(F.when((F.col("concept_id") == codes.CONCEPT_MEBENDAZOLE)
                         & (F.col("value_coded") == codes.ANSWER_YES), 1)).alias("mebendezol"),
        )
    )
    doses = (
        dose_records(obs).groupBy("encounter_id").agg(*[
            F.max(F.when((F.col("antigen") == a) & (F.col("dose_number") == n), 1)).alias(flag)
            for flag, a, n in codes.ENCOUNTER_DOSE_FLAGS
        ])
    )
    hiv = (
        lookup_scalar(persons.select(F.col("person_id").alias("patient_id")),
                      obs.filter(F.col("concept_id") == codes.CONCEPT_HIV_EXPOSURE)
                      .select(F.col("person_id").alias("patient_id"), "value_coded", "obs_id"),
                      ["patient_id"], "value_coded", "obs_id", "hiv_answer")
        .select("patient_id",
                F.when(F.col("hiv_answer") == codes.ANSWER_HIV_POSITIVE, F.lit("YES"))
                .when(F.col("hiv_answer") == codes.ANSWER_HIV_NEGATIVE, F.lit("NO")).alias("child_hiv_expo"))
    )
    zeir = child_register_ids(identifiers, live_only=True)
    mother_ids = (identifiers.filter(F.col("identifier").endswith("_mother"))
                  .select(F.col("identifier").alias("mother_id")).distinct())
    people = persons.select(F.col("person_id").alias("patient_id"), "gender",
                            F.col("birthdate").alias("dob"))
    facilities = maybe_broadcast(clinical_facility_dimension(locations).select(
        F.col("location_id").alias("fac_id"), F.col("facility_name").alias("fac_name"),
        "district_id", "district_name", "province_id", "province_name"), fits)

    rows = (
        enc.join(per_encounter, "encounter_id", "left")
        .join(doses, "encounter_id", "left")
        .join(zeir, "patient_id", "left")
        .join(people, "patient_id", "left")
        .join(hiv, "patient_id", "left")
    )
    rows = rows.join(mother_ids, F.concat(rows.zeir_id, F.lit("_mother")) == mother_ids.mother_id, "left")
    rows = rows.join(facilities, "fac_id", "left").join(maybe_broadcast(providers, fits), "provider_id", "left")
    rows = rows.withColumn("child_weighed", F.when(F.col("child_weight").isNotNull(), F.lit(1)))
    keep = F.lit(False)
    for c in ["child_weight", "z_score", *ENCOUNTER_DOSE_COLUMNS, "vitamin_a", "mebendezol"]:
        keep = keep | F.col(c).isNotNull()
    return rows.filter(keep).select(
        "encounter_id", F.col("encounter_datetime").alias("encounter_date"),
        F.col("patient_id").alias("person_id"), *ENCOUNTER_REPORT_COLUMNS[3:])


def _encounter_inputs(spark: SparkSession, sf_dir: str):
    return (
        read_encounters(spark, sf_dir, ["encounter_id", "encounter_type", "patient_id", "location_id",
                                        "provider_id", "encounter_datetime", "voided"]),
        read_obs(spark, sf_dir, ["obs_id", "obs_group_id", "person_id", "encounter_id", "concept_id",
                                 "value_numeric", "value_coded", "value_datetime"]),
        read_table(spark, sf_dir, "person", ["person_id", "gender", "birthdate"]),
        read_table(spark, sf_dir, "patient_identifier",
                   ["patient_identifier_id", "patient_id", "identifier", "identifier_type", "voided"]),
        read_locations(spark, sf_dir),
        read_table(spark, sf_dir, "provider", ["provider_id", "name"]).withColumnRenamed("name", "provider_name"),
        dimensions_fit(spark, sf_dir),
    )


def build_encounter_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return encounter_report(*_encounter_inputs(spark, sf_dir))


def run_encounter_report_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: rebuild the encounter report table."""
    root = work_dir(spark, "encounter_report", out_dir)
    return overwrite_table(build_encounter_report(spark, sf_dir), f"{root}/facility_encounter_report")


UNIQUE_KEYS = ["zeir_id", "person_id", "encounter_date", "child_weight", "gender", "dob", "mother_id",
               "child_hiv_expo", *ENCOUNTER_INDICATORS]
UNIQUE_MAX = ["encounter_id", "fac_id", "fac_name", "district_id", "district_name", "province_id",
              "province_name", "provider_id", "provider_name", "z_score"]


def unique_encounter_report(report: DataFrame) -> DataFrame:
    """Collapse repeated submissions: one row per service key, independent maxima of the rest.

    Every indicator is a grouping key, so one filter on "any indicator set" and one
    grouped pass equal a union of per-indicator passes.
    """
    any_set = F.lit(False)
    for c in ENCOUNTER_INDICATORS:
        any_set = any_set | F.col(c).isNotNull()
    collapsed = collapse_duplicates(report.filter(any_set), UNIQUE_KEYS, UNIQUE_MAX)
    return collapsed.select(*ENCOUNTER_REPORT_COLUMNS)


def build_unique_encounter_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unique_encounter_report(build_encounter_report(spark, sf_dir))


def run_unique_encounter_report_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    root = work_dir(spark, "unique_encounter_report", out_dir)
    return overwrite_table(unique_encounter_report(build_encounter_report(spark, sf_dir)),
                           f"{root}/facility_encounter_report_unique")


REGISTRATION_COLUMNS = [
    "person_id", "zeir_id", "first_name", "last_name", "gender", "dob", "date_first_seen",
    "timestamp_of_registration", "facility_id", "district", "province", "facility_name", "provider_id",
    "provider_name", "place_of_birth", "health_facility", "residential_area", "hiv_exposure",
]


def registration_report(persons: DataFrame, names: DataFrame, identifiers: DataFrame, encounters: DataFrame,
                        obs: DataFrame, locations: DataFrame, providers: DataFrame,
                        concept_names: DataFrame, fits: bool = False, literal: bool = False) -> DataFrame:
    """One row per registered child (type-17 identifier, voided or not) with registration details.

    ``literal`` reproduces the original job's cut of the first three characters of every
    resolved birth-facility name, prefixed or not.
    """
    seed = child_register_ids(identifiers, live_only=False).withColumnRenamed("patient_id", "person_id")

    reg_obs = (
        obs.filter(F.col("concept_id").isin(codes.CONCEPT_FIRST_SEEN, codes.CONCEPT_PLACE_OF_BIRTH,
                                            codes.CONCEPT_HIV_EXPOSURE, codes.CONCEPT_BIRTH_FACILITY,
                                            codes.CONCEPT_OTHER_FACILITY))
        .groupBy("person_id")
        .agg(
            latest_value(F.col("value_datetime"), codes.CONCEPT_FIRST_SEEN).alias("first_seen"),
            latest_value(F.col("date_created"), codes.CONCEPT_FIRST_SEEN).alias("timestamp_of_registration"),
            latest_value(F.col("location_id"), codes.CONCEPT_FIRST_SEEN).alias("obs_location"),
            latest_value(F.col("encounter_id"), codes.CONCEPT_FIRST_SEEN).alias("reg_encounter"),
            latest_value(F.col("value_coded"), codes.CONCEPT_PLACE_OF_BIRTH).alias("birth_place_answer"),
            latest_value(F.col("value_coded"), codes.CONCEPT_HIV_EXPOSURE).alias("hiv_answer"),
            latest_value(F.col("value_text"), codes.CONCEPT_BIRTH_FACILITY).alias("birth_facility_text"),
            latest_value(F.col("value_text"), codes.CONCEPT_OTHER_FACILITY).alias("other_facility_text"),
        )
    )
    reg_provider = encounters.select(F.col("encounter_id").alias("reg_encounter"),
                                     F.col("provider_id").alias("reg_provider"))
    first_location = (encounters.filter(F.col("location_id").isNotNull())
                      .groupBy(F.col("patient_id").alias("person_id"))
                      .agg(F.min_by("location_id", "encounter_id").alias("encounter_location")))
    newest_address = F.array_max(F.filter("addresses", lambda a: a["person_address_id"].isNotNull()))
    people = persons.select(
        "person_id", "gender", F.col("birthdate").alias("dob"),
        newest_address.getField("address3").alias("address3"),
        newest_address.getField("address4").alias("address4"),
        newest_address.getField("address5").alias("address5"),
    )
    newest_name = names.groupBy("person_id").agg(
        F.max_by(F.struct("given_name", "family_name"), "person_name_id").alias("n"))
    loc_by_name = maybe_broadcast(locations.groupBy(F.col("name").alias("address4"))
                                    .agg(F.min("location_id").alias("address_location")), fits)
    english = concept_names.filter(F.col("locale") == "en")
    place_names = maybe_broadcast(english.groupBy(F.col("concept_id").alias("birth_place_answer"))
                                    .agg(F.min_by("name", "concept_name_id").alias("place_of_birth")), fits)
    hiv_names = maybe_broadcast(english.filter(F.col("concept_name_type") == "FULLY_SPECIFIED")
                                  .groupBy(F.col("concept_id").alias("hiv_answer"))
                                  .agg(F.min_by("name", "concept_name_id").alias("hiv_exposure")), fits)
    facility_name = F.substring("name", 4, 1 << 30) if literal else strip_prefix(F.col("name"))
    by_uuid = maybe_broadcast(locations.select(F.col("uuid").alias("birth_facility_text"),
                                               facility_name.alias("birth_facility_name")), fits)
    facilities = maybe_broadcast(clinical_facility_dimension(locations).select(
        F.col("location_id").alias("facility_id"), F.col("district_name").alias("district"),
        F.col("province_name").alias("province")), fits)
    loc_names = maybe_broadcast(locations.select(
        F.col("location_id").alias("facility_id"),
        strip_prefix(F.col("name"), ("so ",), ignore_case=True).alias("facility_name")), fits)

    rows = (
        seed.join(reg_obs, "person_id", "left")
        .transform(join_where_known, reg_provider, "reg_encounter", "person_id")
        .join(first_location, "person_id", "left")
        .join(people, "person_id", "left")
        .join(newest_name, "person_id", "left")
        .join(loc_by_name, "address4", "left")
        .withColumn("facility_id", F.coalesce("obs_location", "encounter_location", "address_location"))
        .filter(~F.coalesce(F.col("reg_provider") == F.lit(codes.DEMO_PROVIDER_ID), F.lit(False)))
        .join(maybe_broadcast(providers.select(F.col("provider_id").alias("reg_provider"),
                                                 F.col("name").alias("provider_name")), fits), "reg_provider", "left")
        .join(place_names, "birth_place_answer", "left")
        .join(hiv_names, "hiv_answer", "left")
        .join(by_uuid, "birth_facility_text", "left")
        .join(facilities, "facility_id", "left")
        .join(loc_names, "facility_id", "left")
    )
    first_seen = F.when(~F.date_format("first_seen", "yyyy").startswith("00"), F.col("first_seen"))
    health_facility = resolve_other(F.col("birth_facility_name"), F.col("birth_facility_text"),
                                    F.col("other_facility_text"))
    residential = F.when(F.col("address3") == F.lit("Other"), F.col("address5")).otherwise(F.col("address3"))
    return rows.select(
        "person_id", "zeir_id", F.col("n.given_name").alias("first_name"),
        F.col("n.family_name").alias("last_name"), "gender", "dob",
        first_seen.alias("date_first_seen"), "timestamp_of_registration", "facility_id", "district", "province",
        "facility_name", F.col("reg_provider").cast("string").alias("provider_id"), "provider_name",
        "place_of_birth", health_facility.alias("health_facility"), residential.alias("residential_area"),
        "hiv_exposure",
    )


def build_registration_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return registration_report(
        read_table(spark, sf_dir, "person", ["person_id", "gender", "birthdate", "addresses"]),
        read_table(spark, sf_dir, "person_name", ["person_name_id", "person_id", "given_name", "family_name"]),
        read_table(spark, sf_dir, "patient_identifier",
                   ["patient_identifier_id", "patient_id", "identifier", "identifier_type", "voided"]),
        read_encounters(spark, sf_dir, ["encounter_id", "patient_id", "location_id", "provider_id"]),
        read_obs(spark, sf_dir, ["obs_id", "person_id", "encounter_id", "location_id", "concept_id",
                                 "date_created", "value_coded", "value_text", "value_datetime"]),
        read_locations(spark, sf_dir),
        read_table(spark, sf_dir, "provider", ["provider_id", "name"]),
        read_table(spark, sf_dir, "concept_name", ["concept_name_id", "concept_id", "name", "locale",
                                                   "concept_name_type"]),
        dimensions_fit(spark, sf_dir),
    )


def run_registration_report_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: rebuild the registration report table."""
    root = work_dir(spark, "registration_report", out_dir)
    return overwrite_table(build_registration_report(spark, sf_dir), f"{root}/facility_registration_report")
