"""Give visits recorded without a usable location the facility that the child visited nearest in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxgrid.session import stage, work_dir
from vaxgrid.sources.sinks import overwrite_table
from vaxgrid.sources.tables import read_table


def missing_facilities(encounters: DataFrame, locations: DataFrame) -> DataFrame:
    """(encounter_id, patient_id, filled_location_id, donor_encounter_id, days_apart) of live visits without a known location.

    The donor is the child's visit with a known location that is nearest in time; of two equally near the earlier one, then
    the one with the lowest id. A filled visit never fills another. One pass forward and one backward over a child's visits
    find the donor before and after each, so nothing is compared pair by pair.
    """
    known = locations.select(F.col("location_id").alias("_known")).distinct()
    live = (encounters.filter("voided = 0").select("encounter_id", "patient_id", "location_id", "encounter_datetime")
            .join(known, F.col("location_id") == F.col("_known"), "left"))
    time = F.col("encounter_datetime")
    donors = (live.filter("_known IS NOT NULL").groupBy("patient_id", "encounter_datetime")
              .agg(F.min(F.struct("encounter_id", "location_id")).alias("d"))
              .select("patient_id", "encounter_datetime", F.lit(None).cast("long").alias("encounter_id"),
                      F.struct(time.alias("at"), F.col("d.encounter_id").alias("id"), F.col("d.location_id").alias("place")).alias("donor")))
    gaps = live.filter("_known IS NULL").select("patient_id", "encounter_datetime", "encounter_id")
    child = Window.partitionBy("patient_id")
    until_now = (Window.unboundedPreceding, Window.currentRow)
    seen = F.last("donor", ignorenulls=True)
    around = (donors.unionByName(gaps, allowMissingColumns=True)
              .withColumns({"before": seen.over(child.orderBy(time).rangeBetween(*until_now)),
                            "after": seen.over(child.orderBy(time.desc()).rangeBetween(*until_now))})
              .filter("encounter_id IS NOT NULL"))
    distance = lambda at: F.abs(F.unix_micros(at.cast("timestamp")) - F.unix_micros(time.cast("timestamp")))
    earlier = F.col("after").isNull() | (distance(F.col("before.at")) <= distance(F.col("after.at")))
    return (around.withColumn("donor", F.when(earlier, F.col("before")).otherwise(F.col("after")))
            .select("encounter_id", "patient_id", F.col("donor.place").alias("filled_location_id"), F.col("donor.id").alias("donor_encounter_id"),
                    F.abs(F.datediff("donor.at", time)).alias("days_apart")))


def fill_missing_facilities_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: write the visits with their locations filled in, all else unchanged, and return what was filled from where."""
    root = work_dir(spark, "fill_missing_facilities", out_dir)
    encounters = read_table(spark, base_dir, "encounter")
    filled = stage(missing_facilities(encounters, read_table(spark, base_dir, "location", ["location_id"])), "missing_facilities")
    new = filled.filter("filled_location_id IS NOT NULL").select("encounter_id", "filled_location_id")
    complete = encounters.join(new, "encounter_id", "left").withColumn("location_id", F.coalesce("filled_location_id", "location_id"))
    overwrite_table(complete.select(*encounters.columns), f"{root}/encounter")
    return overwrite_table(filled, f"{root}/filled")
