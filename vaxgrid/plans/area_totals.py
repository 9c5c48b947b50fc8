"""Vaccine doses and children reached for every place at every level, each with all places below it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxgrid.functions.dates import month_start
from vaxgrid.operators.graph import ancestor_closure
from vaxgrid.plans.clinical import dose_records, read_encounters, read_obs
from vaxgrid.sources.tables import read_table


def dose_totals_by_area(encounters: DataFrame, obs: DataFrame, locations: DataFrame) -> DataFrame:
    """(location_id, month, antigen, doses, children) with at least one dose in the place or below it.

    Doses without a date, of voided visits or at unknown locations don't count. Places are added up from monthly sums, not
    from single doses. Only children vaccinated at several places in a month stay apart until an area's children are counted,
    so that an area which holds these places counts them once.
    """
    ids = locations.select("location_id").distinct()
    visits = encounters.filter("voided = 0").select("encounter_id", "location_id").join(ids, "location_id", "left_semi")
    doses = (dose_records(obs).filter("date_given IS NOT NULL").join(visits, "encounter_id")
             .select("location_id", month_start(F.col("date_given").cast("date")).alias("month"), "antigen", "person_id"))
    served = Window.partitionBy("person_id", "month", "antigen")
    by_child = (doses.repartition("person_id", "month", "antigen").groupBy("location_id", "month", "antigen", "person_id")
                .agg(F.count(F.lit(1)).alias("doses")).withColumn("places", F.count(F.lit(1)).over(served)))
    sums = (by_child.groupBy("location_id", "month", "antigen", F.when(F.col("places") > 1, F.col("person_id")).alias("moving_child"))
            .agg(F.sum("doses").alias("doses"), F.count_if(F.col("places") == 1).alias("settled_children")))
    areas = ancestor_closure(locations).select("location_id", "ancestor_id").unionByName(
        ids.select("location_id", F.col("location_id").alias("ancestor_id")))
    return (sums.join(areas, "location_id").groupBy(F.col("ancestor_id").alias("location_id"), "month", "antigen")
            .agg(F.sum("doses").alias("doses"), (F.sum("settled_children") + F.count_distinct("moving_child")).alias("children")))


def dose_totals_by_area_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return dose_totals_by_area(
        read_encounters(spark, base_dir, ["encounter_id", "location_id", "voided"]),
        read_obs(spark, base_dir, ["obs_id", "obs_group_id", "person_id", "encounter_id", "concept_id", "value_datetime", "value_numeric"]),
        read_table(spark, base_dir, "location", ["location_id", "parent_location"]))
