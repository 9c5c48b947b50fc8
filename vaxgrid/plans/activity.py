"""Facility activity report from the clinical records.

Rows are the attendances: birth registrations, then vaccination visits of registered
children at other times, then growth visits at times not yet present, one row per
child and visit time. Each row gets sex and age bands at the run date, dose flags on
the exact visit time, and weighing and no-weight-gain flags.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxgrid import codes
from vaxgrid.functions.dates import completed_months
from vaxgrid.functions.text import is_female, is_male
from vaxgrid.operators.asof import previous_best
from vaxgrid.plans.clinical import child_register_ids, dose_records, read_encounters, read_obs
from vaxgrid.sources.sinks import dated_name, export_csv, overwrite_table
from vaxgrid.sources.tables import dimensions_fit, maybe_broadcast, read_table
from vaxgrid.session import work_dir

AS_OF = _dt.date(2021, 1, 15)

ATTENDANCE_COLUMNS = [
    "encounter_id", "zeir_id", "patient_id", "gender", "birthdate", "location_id", "location_name",
    "encounter_date", "provider_id", "provider_name", "child_register_card_no", "lt_12_months_male",
    "lt_12_months_female", "btwn_12_59_months_male", "btwn_12_59_months_female", "from_outside_catchment_area",
]

# Dose flags of the activity report: (column, antigen, dose number or None for any).
ACTIVITY_DOSES = (
    [("bcg_dose_lt_1yr", "bcg", None)]
    + [(f"opv_dose_{n}", "opv", n) for n in range(5)]
    + [(f"pentavalent_dose_{n}", "penta", n) for n in (1, 2, 3)]
    + [(f"pcv_dose_{n}", "pcv", n) for n in (1, 2, 3)]
    + [(f"rv_dose_{n}", "rota", n) for n in (1, 2)]
    + [(f"measles_mr_dose_{n}", "measles", n) for n in (1, 2)]
)

REPORT_COLUMNS = ATTENDANCE_COLUMNS + [
    "weighed_0_23", "weighed_24_59", "no_gain_0_23", "no_gain_24_59",
    "bcg_dose_lt_1yr", "opv_dose_0", "opv_dose_1", "opv_dose_2", "opv_dose_3", "opv_dose_4",
    "pentavalent_dose_1", "pentavalent_dose_2", "pentavalent_dose_3", "pcv_dose_1", "pcv_dose_2", "pcv_dose_3",
    "rv_dose_1", "rv_dose_2", "measles_mr_dose_1", "immunised_fully", "measles_mr_dose_2",
]


def activity_attendance(encounters: DataFrame, obs: DataFrame, persons: DataFrame, identifiers: DataFrame,
                        locations: DataFrame, providers: DataFrame, as_of: _dt.date = AS_OF,
                        fits: bool = False) -> DataFrame:
    """The attendance rows with sex and age bands at ``as_of``."""
    cards = persons.select("person_id", F.explode("attributes").alias("a")).filter(
        F.col("a.person_attribute_type_id") == codes.ATTR_REGISTER_CARD
    ).groupBy(F.col("person_id").alias("patient_id")).agg(
        F.min_by("a.value", "a.person_attribute_id").alias("child_register_card_no"))
    zeir = child_register_ids(identifiers, live_only=False)
    people = persons.select(F.col("person_id").alias("patient_id"), "gender", "birthdate")
    with_obs = obs.select("encounter_id").distinct()
    outside = (obs.filter(F.col("concept_id") == codes.CONCEPT_OUTSIDE_CATCHMENT)
               .groupBy("encounter_id").agg(F.max("value_boolean").alias("from_outside_catchment_area")))
    locs = maybe_broadcast(locations.select("location_id", F.col("name").alias("location_name")), fits)

    eligible = (
        encounters.filter(F.col("voided") == 0)
        .join(with_obs, "encounter_id", "left_semi")
        .join(locs, "location_id", "inner")
        .join(people, "patient_id", "inner")
        .join(zeir, "patient_id", "inner")
        .join(cards, "patient_id", "inner")
        .withColumn("encounter_date", F.col("encounter_datetime"))
    )
    # One pass per child: every decision below is a window over the child's encounters,
    # so the rows are shuffled once by patient (the (patient, time) windows reuse it).
    t = F.col("encounter_date")
    kind = F.col("encounter_type")
    per_child = Window.partitionBy("patient_id")
    per_slot = Window.partitionBy("patient_id", "encounter_date")
    birth_time = F.when(kind == codes.ENC_BIRTH_REGISTRATION, t)
    first_birth = F.min(birth_time).over(per_child)
    last_birth = F.max(birth_time).over(per_child)
    # A vaccination counts when the child has a registration at some other time.
    other_registration = first_birth.isNotNull() & ((first_birth != last_birth) | (t != first_birth))
    early = (kind == codes.ENC_BIRTH_REGISTRATION) | ((kind == codes.ENC_VACCINATION) & other_registration)
    staged = eligible.withColumn("_early", F.coalesce(early, F.lit(False)))
    staged = staged.withColumn("_slot_taken", F.max("_early").over(per_slot))
    keep = F.col("_early") | ((kind == codes.ENC_GROWTH_MONITORING) & ~F.col("_slot_taken"))
    pick = Window.partitionBy("patient_id", "encounter_date").orderBy("encounter_id")
    rows = (staged.filter(keep)
            .withColumn("_n", F.row_number().over(pick))
            .filter(F.col("_n") == 1)
            .drop("_early", "_slot_taken", "_n"))

    age = completed_months(F.col("birthdate"), F.lit(as_of))
    under_12 = age < 12
    band_12_59 = (age >= 12) & (age <= 59)
    rows = (rows.join(outside, "encounter_id", "left")
            .join(maybe_broadcast(providers, fits), "provider_id", "left"))
    return rows.select(
        "encounter_id", "zeir_id", "patient_id", "gender", "birthdate", "location_id", "location_name",
        "encounter_date", "provider_id", "provider_name", "child_register_card_no",
        F.when(under_12 & is_male(F.col("gender")), 1).alias("lt_12_months_male"),
        F.when(under_12 & is_female(F.col("gender")), 1).alias("lt_12_months_female"),
        F.when(band_12_59 & is_male(F.col("gender")), 1).alias("btwn_12_59_months_male"),
        F.when(band_12_59 & is_female(F.col("gender")), 1).alias("btwn_12_59_months_female"),
        "from_outside_catchment_area",
    )


def growth_flags(encounters: DataFrame, obs: DataFrame, persons: DataFrame, as_of: _dt.date = AS_OF,
                 literal: bool = False) -> DataFrame:
    """Weighed and no-weight-gain flags per child and visit time.

    The previous weight is the strictly earlier weighing with the highest encounter id
    (then obs id), not the latest in time, so back-dated entries are honoured. Bands are
    0-23 and 24-59 months; ``literal`` uses the original job's under-23 and 23-59 coding.
    """
    weights = obs.filter(F.col("concept_id") == codes.CONCEPT_WEIGHT)
    live = encounters.filter(F.col("voided") == 0).select("encounter_id", "encounter_type", "patient_id",
                                                          "encounter_datetime")
    weighed = (
        weights.filter(F.col("value_numeric").isNotNull()).select("encounter_id", "obs_id", "value_numeric")
        .join(live, "encounter_id", "inner")
        .groupBy("patient_id", "encounter_datetime")
        .agg(F.max_by("value_numeric", "obs_id").alias("weight"),
             F.max((F.col("encounter_type") == codes.ENC_GROWTH_MONITORING).cast("int")).alias("is_growth"))
    )
    history = weights.select(F.col("person_id").alias("patient_id"),
                             F.col("obs_datetime").alias("encounter_datetime"),
                             "encounter_id", "obs_id", F.col("value_numeric").alias("hist_weight"))
    rows = previous_best(weighed, history, "patient_id", "encounter_datetime",
                         ["encounter_id", "obs_id"], "hist_weight", "previous_weight")
    rows = rows.join(persons.select(F.col("person_id").alias("patient_id"), "birthdate"), "patient_id", "left")
    age = completed_months(F.col("birthdate"), F.lit(as_of))
    split = 23 if literal else 24
    young = age < split
    older = (age >= split) & (age <= 59)
    no_gain = (F.col("is_growth") == 1) & ((F.col("weight") - F.col("previous_weight")) <= 0)
    return rows.select(
        "patient_id", "encounter_datetime", "weight", "previous_weight",
        F.when(young, 1).alias("weighed_0_23"), F.when(older, 1).alias("weighed_24_59"),
        F.when(no_gain & young, 1).alias("no_gain_0_23"), F.when(no_gain & older, 1).alias("no_gain_24_59"),
    )


def activity_doses(encounters: DataFrame, obs: DataFrame) -> DataFrame:
    """Dose flags per (person, date given) from non-voided vaccination encounters."""
    vacc = encounters.filter((F.col("voided") == 0) & (F.col("encounter_type") == codes.ENC_VACCINATION)).select(
        "encounter_id")
    recs = dose_records(obs).join(vacc, "encounter_id", "left_semi")
    flags = []
    for name, antigen, number in ACTIVITY_DOSES:
        pred = F.col("antigen") == antigen
        if number is not None:
            pred = pred & (F.col("dose_number") == number)
        flags.append(F.max(F.when(pred, 1)).alias(name))
    return recs.filter(F.col("date_given").isNotNull()).groupBy(
        F.col("person_id").alias("patient_id"), F.col("date_given").alias("encounter_date")).agg(*flags)


def facility_activity_report(encounters, obs, persons, identifiers, locations, providers,
                             as_of: _dt.date = AS_OF, fits: bool = False) -> DataFrame:
    """Attendance rows with provider names, growth flags and dose flags on the exact visit time."""
    attendance = activity_attendance(encounters, obs, persons, identifiers, locations, providers, as_of, fits)
    growth = growth_flags(encounters, obs, persons, as_of).select(
        "patient_id", F.col("encounter_datetime").alias("encounter_date"),
        "weighed_0_23", "weighed_24_59", "no_gain_0_23", "no_gain_24_59")
    return (attendance.join(growth, ["patient_id", "encounter_date"], "left")
            .join(activity_doses(encounters, obs), ["patient_id", "encounter_date"], "left")
            .withColumn("immunised_fully", F.lit(None).cast("int"))
            .select(*REPORT_COLUMNS))


def _inputs(spark: SparkSession, sf_dir: str):
    return (
        read_encounters(spark, sf_dir, ["encounter_id", "encounter_type", "patient_id", "location_id",
                                        "provider_id", "encounter_datetime", "voided"]),
        read_obs(spark, sf_dir, ["obs_id", "obs_group_id", "person_id", "encounter_id", "concept_id",
                                 "obs_datetime", "value_numeric", "value_datetime", "value_boolean"]),
        read_table(spark, sf_dir, "person", ["person_id", "gender", "birthdate", "attributes"]),
        read_table(spark, sf_dir, "patient_identifier",
                   ["patient_identifier_id", "patient_id", "identifier", "identifier_type", "voided"]),
        read_table(spark, sf_dir, "location", ["location_id", "name"]),
        read_table(spark, sf_dir, "provider", ["provider_id", "name"]).withColumnRenamed("name", "provider_name"),
    )


def match_doses(doses: DataFrame, attendance: DataFrame) -> DataFrame:
    """Each dose with its child's visit: at the same time if there is one, else the earliest of the same day."""
    visits = attendance.filter("patient_id IS NOT NULL").select(F.col("patient_id").alias("person_id"), "encounter_date")
    exact = visits.distinct().withColumn("date_given", F.col("encounter_date")).withColumnRenamed("encounter_date", "_exact")
    daily = visits.groupBy("person_id", F.col("encounter_date").cast("date").alias("_day")).agg(F.min("encounter_date").alias("_first"))
    rows = (doses.withColumn("_day", F.col("date_given").cast("date"))
            .join(exact, ["person_id", "date_given"], "left").join(daily, ["person_id", "_day"], "left"))
    kind = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_first").isNotNull(), "date").otherwise("none")
    return rows.select("obs_id", "person_id", "antigen", "dose_number", "date_given",
                       F.coalesce("_exact", "_first").alias("encounter_date"), kind.alias("match"))


def activity_dose_matching_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which doses of the activity report an exact match by time would lose."""
    encounters, obs, *_ = _inputs(spark, sf_dir)
    live = encounters.filter((F.col("voided") == 0) & (F.col("encounter_type") == codes.ENC_VACCINATION)).select("encounter_id")
    return match_doses(dose_records(obs).join(live, "encounter_id", "left_semi"), activity_attendance_query(spark, sf_dir))


def activity_attendance_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return activity_attendance(*_inputs(spark, sf_dir), fits=dimensions_fit(spark, sf_dir))


def growth_flags_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    enc, obs, persons, *_ = _inputs(spark, sf_dir)
    return growth_flags(enc, obs, persons)


def build_facility_activity_report(spark: SparkSession, sf_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return facility_activity_report(*_inputs(spark, sf_dir), as_of=as_of, fits=dimensions_fit(spark, sf_dir))


def run_facility_activity_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                              run_date: _dt.date = AS_OF) -> DataFrame:
    """Whole job: rebuild the activity report table and export it as a dated, quoted CSV."""
    root = work_dir(spark, "facility_activity_report", out_dir)
    table = overwrite_table(facility_activity_report(*_inputs(spark, sf_dir), as_of=run_date,
                                                     fits=dimensions_fit(spark, sf_dir)),
                            f"{root}/facility_activity_report")
    export_csv(table, f"{root}/exports", dated_name("facility_activity_report", run_date))
    return table
