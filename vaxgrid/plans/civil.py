"""Civil registration list: children with register id, names, birth place, address and mother.

Every requirement is an inner condition, so a child lacking a live name, a named
relative, a live register id, a live address or a named birth place is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid import codes
from vaxgrid.operators.relational import keep_matching
from vaxgrid.sources.tables import dimensions_fit, maybe_broadcast, read_table

COLUMNS = [
    "person_id", "zeir_id", "given_name", "middle_name", "family_name", "gender", "birthdate", "birth_location",
    "province", "district", "residential_area", "residential_address", "physical_landmark", "health_facility",
    "date_created", "m_person_id", "m_given_name", "m_family_name", "m_birthdate", "m_gender",
]


def civil_registration_list(persons: DataFrame, names: DataFrame, identifiers: DataFrame, obs: DataFrame,
                            concept_names: DataFrame, fits: bool = False) -> DataFrame:
    patients = identifiers.select(F.col("patient_id").alias("person_id")).distinct()
    zeir = (identifiers.filter((F.col("identifier_type") == codes.ID_CHILD_REGISTER) & (F.col("voided") == 0))
            .groupBy(F.col("patient_id").alias("person_id")).agg(F.max("identifier").alias("zeir_id")))
    live_name = (names.filter(F.col("voided") == 0).groupBy("person_id")
                 .agg(F.min_by(F.struct("given_name", "middle_name", "family_name"), "person_name_id").alias("n")))
    any_name = names.groupBy("person_id").agg(
        F.min_by(F.struct("given_name", "family_name"), "person_name_id").alias("mn"))
    named = any_name.select(F.col("person_id").alias("person_a"))
    mothers = (persons.select("person_id", F.explode("relationships").alias("r"))
               .select("person_id", F.col("r.person_a").alias("person_a"))
               .join(named, "person_a", "left_semi")
               .groupBy("person_id").agg(F.min("person_a").alias("m_person_id")))
    live_addresses = F.filter("addresses", lambda a: a["voided"] == 0)
    first_address = F.array_min(live_addresses)
    english_fs = (concept_names.filter((F.col("locale") == "en") & (F.col("concept_name_type") == "FULLY_SPECIFIED"))
                  .groupBy(F.col("concept_id").alias("value_coded"))
                  .agg(F.min_by("name", "concept_name_id").alias("birth_location")))
    birth_place = (obs.filter(F.col("concept_id") == codes.CONCEPT_PLACE_OF_BIRTH)
                   .join(maybe_broadcast(english_fs, fits), "value_coded", "inner")
                   .groupBy("person_id").agg(F.min_by("birth_location", "obs_id").alias("birth_location")))
    people = persons.select("person_id", "gender", "birthdate", first_address.alias("a"))
    mother_people = persons.select(F.col("person_id").alias("m_person_id"), F.col("birthdate").alias("m_birthdate"),
                                   F.col("gender").alias("m_gender"))
    mother_names = any_name.select(F.col("person_id").alias("m_person_id"), F.col("mn"))
    rows = (
        people.filter(F.col("a").isNotNull())
        .transform(lambda df: keep_matching(df, patients, "person_id"))
        .join(zeir, "person_id", "inner")
        .join(live_name, "person_id", "inner")
        .join(mothers, "person_id", "inner")
        .join(birth_place, "person_id", "inner")
        .join(mother_people, "m_person_id", "left")
        .join(mother_names, "m_person_id", "left")
    )
    return rows.select(
        "person_id", "zeir_id", F.col("n.given_name").alias("given_name"), F.col("n.middle_name").alias("middle_name"),
        F.col("n.family_name").alias("family_name"), "gender", "birthdate", "birth_location",
        F.col("a.state_province").alias("province"), F.col("a.county_district").alias("district"),
        F.col("a.address3").alias("residential_area"), F.col("a.address2").alias("residential_address"),
        F.col("a.address1").alias("physical_landmark"), F.col("a.address4").alias("health_facility"),
        F.col("a.date_created").alias("date_created"), "m_person_id",
        F.col("mn.given_name").alias("m_given_name"), F.col("mn.family_name").alias("m_family_name"),
        "m_birthdate", "m_gender",
    )


def civil_registration_list_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return civil_registration_list(
        read_table(spark, sf_dir, "person", ["person_id", "gender", "birthdate", "addresses", "relationships"]),
        read_table(spark, sf_dir, "person_name",
                   ["person_name_id", "person_id", "given_name", "middle_name", "family_name", "voided"]),
        read_table(spark, sf_dir, "patient_identifier", ["patient_id", "identifier", "identifier_type", "voided"]),
        read_table(spark, sf_dir, "obs", ["obs_id", "person_id", "concept_id", "value_coded"]),
        read_table(spark, sf_dir, "concept_name", ["concept_name_id", "concept_id", "name", "locale",
                                                   "concept_name_type"]),
        dimensions_fit(spark, sf_dir),
    )
