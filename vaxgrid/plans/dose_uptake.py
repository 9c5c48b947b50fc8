"""Share of children who have received each vaccine dose by each age.

Counting only children who are old enough would waste what the younger ones show, and counting all would call a dose late
that isn't due yet. The Kaplan-Meier estimate uses each child for as long as it has been watched.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxgrid.plans.activity import AS_OF
from vaxgrid.plans.clinical import child_register_ids, read_encounters, read_obs
from vaxgrid.plans.clinical_analytics import live_dose_records
from vaxgrid.session import stage
from vaxgrid.sources.tables import read_table


def dose_uptake_by_age(persons: DataFrame, identifiers: DataFrame, encounters: DataFrame, obs: DataFrame, schedule: DataFrame,
                       as_of: _dt.date = AS_OF) -> DataFrame:
    """(antigen, dose_number, age_days, at_risk, given, uptake), for each age at which a child got a dose of the schedule.

    Counted are registered children born by ``as_of``, each dose by its earliest date. Measles rubella counts as measles,
    and a dose dated before birth as given on the day of birth. Once children are counted by age in days, the rest
    works on those counts, which don't grow with the registry.
    """
    registered = child_register_ids(identifiers, live_only=True).select(F.col("patient_id").alias("person_id"))
    children = (persons.filter((F.col("voided") == 0) & (F.col("birthdate") <= F.lit(as_of)))
                .select("person_id", "birthdate", F.datediff(F.lit(as_of), "birthdate").alias("watched"))
                .join(registered, "person_id", "left_semi"))
    antigen = F.when(F.col("antigen") == "mr", "measles").otherwise(F.col("antigen"))
    given = F.col("date_given").cast("date")
    first = (live_dose_records(encounters, obs).filter(given <= F.lit(as_of))
             .select("person_id", antigen.alias("antigen"), "dose_number", given.alias("given"))
             .join(schedule.select("antigen", F.col("dose_number").cast("int").alias("dose_number")).distinct(),
                   ["antigen", "dose_number"], "left_semi")
             .groupBy("person_id", "antigen", "dose_number").agg(F.min("given").alias("given")))
    age = F.greatest(F.datediff("given", "birthdate"), F.lit(0))
    # A vaccinated child stands in two counts: at the age of its dose, and at the age up to which it is watched.
    marks = F.array(F.struct(age.alias("age_days"), F.lit(1).alias("given"), F.lit(0).alias("gone")),
                    F.struct(F.col("watched").alias("age_days"), F.lit(0).alias("given"), F.lit(1).alias("gone")))
    counts = stage(first.join(children, "person_id").select("antigen", "dose_number", F.inline(marks))
                   .groupBy("antigen", "dose_number", "age_days").agg(F.sum("given").alias("given"), F.sum("gone").alias("gone")),
                   "dose_ages")

    watched = (children.groupBy(F.col("watched").alias("age_days")).agg(F.count(F.lit(1)).alias("n"))
               .unionByName(counts.select("age_days", F.lit(0).cast("bigint").alias("n")))
               .groupBy("age_days").agg(F.sum("n").alias("n")))
    old_enough = watched.select("age_days", F.sum("n").over(Window.orderBy(F.desc("age_days"))).alias("old_enough"))

    by_age = Window.partitionBy("antigen", "dose_number").orderBy("age_days")
    vaccinated = F.coalesce(F.sum(F.col("given") - F.col("gone")).over(by_age.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    at_risk = (counts.withColumn("vaccinated", vaccinated).filter("given > 0").join(old_enough, "age_days")
               .withColumn("at_risk", F.col("old_enough") - F.col("vaccinated")))
    return at_risk.select("antigen", "dose_number", "age_days", "at_risk", "given",
                          (1 - F.product(1 - F.col("given") / F.col("at_risk")).over(by_age)).alias("uptake"))


def dose_uptake_by_age_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return dose_uptake_by_age(
        read_table(spark, base_dir, "person", ["person_id", "birthdate", "voided"]),
        read_table(spark, base_dir, "patient_identifier",
                   ["patient_identifier_id", "patient_id", "identifier", "identifier_type", "voided"]),
        read_encounters(spark, base_dir, ["encounter_id", "voided"]),
        read_obs(spark, base_dir, ["obs_id", "obs_group_id", "person_id", "encounter_id", "concept_id", "value_datetime",
                                   "value_numeric"]),
        read_table(spark, base_dir, "vaccine_schedule", ["antigen", "dose_number"]))
