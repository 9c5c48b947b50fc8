"""Jobs that act on immunisation status: defaulters to visit, coverage at the first birthday,
the monthly return to the national reporting system, and doses before an adverse event."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxgrid.functions.dates import completed_months, wall_clock_date
from vaxgrid.functions.text import replace_text
from vaxgrid.operators.dimensions import clinical_facility_dimension, read_locations
from vaxgrid.plans.activity import AS_OF, build_facility_activity_report
from vaxgrid.plans.clinical import child_register_ids, read_encounters, read_obs
from vaxgrid.plans.clinical_analytics import live_dose_records
from vaxgrid.plans.document_views import EVENT_VIEWS, documents_with
from vaxgrid.session import stage, work_dir
from vaxgrid.sources.sinks import dated_name, export_csv, overwrite_table
from vaxgrid.sources.tables import dimensions_fit, maybe_broadcast, read_table

# What a child should have received before its first birthday.
BASIC_DOSES = ["bcg 1", "opv 1", "opv 2", "opv 3", "penta 1", "penta 2", "penta 3", "measles 1"]

# Observation fields of vaccination events that stand for a dose.
DOSE_FIELDS = ["bcg", "bcg_2", "opv_0", "opv_1", "opv_2", "opv_3", "opv_4", "pcv_1", "pcv_2", "pcv_3", "penta_1", "penta_2",
               "penta_3", "rota_1", "rota_2", "measles_1", "measles_2", "mr_1", "mr_2"]


def _labelled_doses(encounters: DataFrame, obs: DataFrame) -> DataFrame:
    """Doses of live encounters named like ``opv 1``; measles rubella counts as measles."""
    antigen = F.when(F.col("antigen") == "mr", "measles").otherwise(F.col("antigen"))
    return live_dose_records(encounters, obs).withColumn("dose", F.concat_ws(" ", antigen, "dose_number"))


def visited_location(encounters: DataFrame, latest: bool) -> DataFrame:
    """(person_id, location_id) of each child's latest or earliest live encounter that has a location."""
    pick = F.max_by if latest else F.min_by
    return (encounters.filter("voided = 0 AND location_id IS NOT NULL").groupBy(F.col("patient_id").alias("person_id"))
            .agg(pick("location_id", F.struct("encounter_datetime", "encounter_id")).alias("location_id")))


def defaulter_list(persons: DataFrame, identifiers: DataFrame, encounters: DataFrame, obs: DataFrame, locations: DataFrame,
                   schedule: DataFrame, as_of: _dt.date = AS_OF, fits: bool = False) -> DataFrame:
    """Living registered children whose next dose of an antigen is due or overdue at ``as_of``.

    The next dose is the first of the schedule that the child lacks and is not yet too old for, even if it
    holds a later one. The schedule has a row per recommended dose and becomes a constant of the plan.
    """
    held = _labelled_doses(encounters, obs).groupBy("person_id").agg(F.collect_set("dose").alias("held"))
    rows = schedule.select("antigen", "dose_number", "from_days", "to_days", "last_days", "schedule_id").collect()
    rows.sort(key=lambda r: (r.antigen, r.dose_number, r.schedule_id))
    doses = F.array(*[F.struct(F.lit(r.antigen).alias("antigen"), F.lit(r.dose_number).alias("dose_number"),
                               F.lit(r.from_days).alias("from_days"), F.lit(r.to_days).alias("to_days"),
                               F.lit(r.last_days).cast("int").alias("last_days")) for r in rows])
    children = (persons.filter("voided = 0 AND dead = 0 AND birthdate IS NOT NULL").select("person_id", "birthdate")
                .join(child_register_ids(identifiers, live_only=True).withColumnRenamed("patient_id", "person_id"), "person_id")
                .join(held, "person_id", "left").withColumn("age", F.datediff(F.lit(as_of), "birthdate")))
    lacking = F.filter(doses, lambda d: (d["last_days"].isNull() | (d["last_days"] >= F.col("age")))
                       & ~F.coalesce(F.array_contains("held", F.concat_ws(" ", d["antigen"], d["dose_number"])), F.lit(False)))
    following = F.filter("lacking", lambda d, i: F.coalesce(F.get("lacking", i - 1)["antigen"] != d["antigen"], F.lit(True)))
    due = (children.withColumn("lacking", lacking).withColumn("next", F.explode(following))
           .filter("next.from_days <= age"))
    facilities = clinical_facility_dimension(locations).select("location_id", "facility_name")
    late = F.greatest(F.col("age") - F.col("next.to_days"), F.lit(0))
    return (due.join(visited_location(encounters, latest=True), "person_id", "left")
            .join(maybe_broadcast(facilities, fits), "location_id", "left")
            .select("person_id", "zeir_id", "location_id", "facility_name", "next.antigen", "next.dose_number",
                    F.date_add("birthdate", F.col("next.from_days")).alias("due_date"),
                    F.when(late > 0, "overdue").otherwise("due").alias("status"), late.cast("int").alias("days_overdue")))


def registry_tables(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, ...]:
    return (
        read_table(spark, sf_dir, "person", ["person_id", "birthdate", "gender", "dead", "voided"]),
        read_table(spark, sf_dir, "patient_identifier",
                   ["patient_identifier_id", "patient_id", "identifier", "identifier_type", "voided"]),
        read_encounters(spark, sf_dir, ["encounter_id", "patient_id", "location_id", "encounter_datetime", "voided"]),
        read_obs(spark, sf_dir, ["obs_id", "obs_group_id", "person_id", "encounter_id", "concept_id", "value_datetime",
                                 "value_numeric"]),
        read_locations(spark, sf_dir),
    )


def run_defaulter_list_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None, run_date: _dt.date = AS_OF) -> DataFrame:
    """Whole job: replace the list of children to follow up and export it as a dated CSV."""
    root = work_dir(spark, "defaulter_list", out_dir)
    due = defaulter_list(*registry_tables(spark, sf_dir), read_table(spark, sf_dir, "vaccine_schedule"), run_date,
                         dimensions_fit(spark, sf_dir))
    table = overwrite_table(due, f"{root}/defaulter_list")
    export_csv(table, f"{root}/exports", dated_name("defaulter_list", run_date))
    return table


def basic_vaccination_coverage(persons: DataFrame, identifiers: DataFrame, encounters: DataFrame, obs: DataFrame,
                               locations: DataFrame, as_of: _dt.date = AS_OF, fits: bool = False) -> DataFrame:
    """Share of children aged a year or more that had all basic doses before their first birthday.

    Children count for the district of their first visit and their year of birth.
    """
    registered = child_register_ids(identifiers, live_only=True).select(F.col("patient_id").alias("person_id"))
    children = (persons.filter((F.col("voided") == 0) & (completed_months(F.col("birthdate"), F.lit(as_of)) >= 12))
                .select("person_id", "birthdate").join(registered, "person_id", "left_semi"))
    complete = (_labelled_doses(encounters, obs).filter(F.col("dose").isin(BASIC_DOSES))
                .join(children, "person_id").filter(completed_months(F.col("birthdate"), F.col("date_given")) < 12)
                .groupBy("person_id").agg(F.size(F.collect_set("dose")).alias("n"))
                .filter(F.col("n") == len(BASIC_DOSES)).select("person_id", F.lit(1).alias("complete")))
    districts = clinical_facility_dimension(locations).select("location_id", "district_id", "district_name")
    return (children.join(complete, "person_id", "left").join(visited_location(encounters, latest=False), "person_id", "left")
            .join(maybe_broadcast(districts, fits), "location_id", "left")
            .groupBy("district_id", "district_name", F.year("birthdate").alias("birth_year"))
            .agg(F.count(F.lit(1)).alias("children"), F.count("complete").alias("covered"))
            .withColumn("coverage", F.col("covered") / F.col("children")))


def basic_vaccination_coverage_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return basic_vaccination_coverage(*registry_tables(spark, sf_dir), fits=dimensions_fit(spark, sf_dir))


def reporting_units(locations: DataFrame) -> DataFrame:
    """(location_id, org_unit, reason): the repaired national unit id, or why there is none to report under."""
    unit = replace_text(F.col("external_uid"), "/", "7")
    named = locations.select("location_id", F.when(unit != "", unit).alias("unit"))
    shared = named.groupBy("unit").agg(F.count(F.lit(1)).alias("n")).filter("unit IS NOT NULL AND n > 1").select(
        "unit", F.lit("shared").alias("shared"))
    reason = F.when(F.col("unit").isNull(), "missing").otherwise(F.col("shared"))
    return named.join(shared, "unit", "left").select(
        "location_id", F.when(reason.isNull(), F.col("unit")).alias("org_unit"), reason.alias("reason"))


def national_monthly_return(report: DataFrame, units: DataFrame) -> DataFrame:
    """How many rows of the activity report have each flag set, per reporting unit and month.

    ``units`` is what ``reporting_units`` gives. Rows are summed per location before flags become rows.
    """
    flags = [f.name for f in report.schema.fields if isinstance(f.dataType, T.IntegerType)]
    sums = (report.join(units.filter("org_unit IS NOT NULL"), "location_id")
            .groupBy("org_unit", F.date_format("encounter_date", "yyyyMM").alias("period"))
            .agg(*[F.count_if(F.col(f) == 1).alias(f) for f in flags]))
    return sums.unpivot(["org_unit", "period"], flags, "indicator", "value").filter("value > 0")


def run_national_monthly_return_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                                    run_date: _dt.date = AS_OF) -> DataFrame:
    """Whole job: replace the monthly return and export it; report rows without a unit id are set aside with the reason."""
    root = work_dir(spark, "national_monthly_return", out_dir)
    report = stage(build_facility_activity_report(spark, sf_dir, run_date), "activity_report")
    units = maybe_broadcast(reporting_units(read_table(spark, sf_dir, "location", ["location_id", "external_uid"])),
                            dimensions_fit(spark, sf_dir))
    # A location that the table lacks has no unit id either.
    left_out = (report.join(units, "location_id", "left").filter("org_unit IS NULL").drop("org_unit")
                .withColumn("reason", F.coalesce("reason", F.lit("missing"))))
    overwrite_table(left_out, f"{root}/set_aside")
    table = overwrite_table(national_monthly_return(report, units), f"{root}/national_monthly_return")
    export_csv(table, f"{root}/exports", dated_name("national_monthly_return", run_date))
    return table


def aefi_preceding_doses(docs: DataFrame) -> DataFrame:
    """Each adverse event with the vaccines that the child got on the last vaccination day up to its onset.

    ``docs`` are current documents. They are reduced to doses and adverse events once; doses are
    gathered per child and day before events look them up.
    """
    fields = F.array_intersect(F.transform("obs", lambda o: o["formSubmissionField"]), F.array(*map(F.lit, DOSE_FIELDS)))
    is_aefi, is_vaccination = EVENT_VIEWS["aefi_event"].predicate(), EVENT_VIEWS["vaccination"].predicate()
    events = stage(docs.filter(is_aefi | is_vaccination).select(
        F.when(is_aefi, F.col("_id")).alias("aefi_event_id"), F.col("baseEntityId").alias("base_entity_id"),
        F.col("locationId").alias("location_id"), wall_clock_date(F.col("eventDate")).alias("day"),
        F.when(is_vaccination, fields).alias("fields")), "vaccine_events")
    aefi = events.filter("aefi_event_id IS NOT NULL").drop("fields").withColumnRenamed("day", "onset")
    given = (events.filter("base_entity_id IS NOT NULL AND day IS NOT NULL")
             .select("base_entity_id", "day", F.explode("fields").alias("field"))
             .groupBy("base_entity_id", "day").agg(F.array_sort(F.collect_set("field")).alias("doses")))
    last = (aefi.join(given, "base_entity_id").filter("day <= onset").groupBy("aefi_event_id")
            .agg(F.max(F.struct("day", "doses")).alias("last")))
    return aefi.join(last, "aefi_event_id", "left").select(
        "aefi_event_id", "base_entity_id", "location_id", "onset", F.col("last.day").alias("vaccinated_on"),
        F.datediff("onset", "last.day").alias("days_since"), F.col("last.doses").alias("doses"))


def aefi_preceding_doses_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    fields = {"type", "eventType", "baseEntityId", "eventDate", "locationId", "obs"}
    return aefi_preceding_doses(documents_with(spark, sf_dir, fields, {"formSubmissionField"}))
