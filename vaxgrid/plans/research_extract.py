"""An extract of children for researchers in which nobody stands out: k-anonymity by generalising features.

Birth date, sex and area can each be given more or less exactly. One choice of levels serves all
children: the one that keeps the most groups, while groups too small to hide in are left out and
hold few children. Choices are compared on counts per group, never on the children themselves.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid.functions.text import normalize_gender
from vaxgrid.operators.dimensions import clinical_facility_dimension
from vaxgrid.plans.clinical import child_register_ids
from vaxgrid.plans.clinical_analytics import child_dose_summary
from vaxgrid.plans.outreach import registry_tables, visited_location
from vaxgrid.session import stage, work_dir
from vaxgrid.sources.sinks import overwrite_table

SMALLEST_GROUP = 5
LARGEST_SHARE_LEFT_OUT = 0.01
HIDDEN = "*"

# Columns of each feature from the most exact to the least; the last level tells nothing.
LEVELS = {"birth": ["birth_month", "birth_year", "hidden"], "sex": ["sex", "hidden"], "area": ["district", "province", "hidden"]}


def child_features(persons: DataFrame, identifiers: DataFrame, encounters: DataFrame, locations: DataFrame) -> DataFrame:
    """Registered children with every level of their features; an unknown sex or area is NULL."""
    registered = child_register_ids(identifiers, live_only=True).select(F.col("patient_id").alias("person_id"))
    areas = clinical_facility_dimension(locations).select("location_id", "district_id", "province_id")
    return (persons.filter("voided = 0 AND birthdate IS NOT NULL").join(registered, "person_id", "left_semi")
            .join(visited_location(encounters, latest=False), "person_id", "left").join(areas, "location_id", "left")
            .select("person_id", F.date_format("birthdate", "yyyy-MM").alias("birth_month"), F.date_format("birthdate", "yyyy").alias("birth_year"),
                    normalize_gender(F.col("gender")).alias("sex"), F.col("district_id").cast("string").alias("district"),
                    F.col("province_id").cast("string").alias("province"), F.lit(HIDDEN).alias("hidden")))


def grouped_by_level(children: DataFrame, k: int = SMALLEST_GROUP) -> DataFrame:
    """For each choice of levels the number of groups of ``k`` or more and the children in them."""
    names = ["birth_month", "birth_year", "sex", "district", "province", "hidden"]
    cells = children.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    choices = F.array(*[
        F.struct(*[F.lit(level).alias(f"{feature}_level") for feature, level in zip(LEVELS, levels)],
                 *[F.col(columns[level]).alias(feature) for (feature, columns), level in zip(LEVELS.items(), levels)])
        for levels in product(*[range(len(columns)) for columns in LEVELS.values()])])
    levels = [f"{feature}_level" for feature in LEVELS]
    groups = cells.select("n", F.explode(choices).alias("c")).groupBy("c").agg(F.sum("n").alias("n")).select("c.*", "n")
    large = F.col("n") >= k
    return groups.groupBy(*levels).agg(F.count_if(large).alias("groups"), F.coalesce(F.sum(F.when(large, F.col("n"))), F.lit(0)).alias("kept"),
                                       F.sum("n").alias("children"))


def anonymous_extract(children: DataFrame, doses: DataFrame, k: int = SMALLEST_GROUP,
                      left_out: float = LARGEST_SHARE_LEFT_OUT) -> tuple[DataFrame, DataFrame]:
    """(birth, sex, area, doses) of the children kept, and the levels taken with the numbers kept and left out.

    Both are empty if every choice of levels leaves out more than the share ``left_out`` of all children.
    """
    levels = [f"{feature}_level" for feature in LEVELS]
    allowed = grouped_by_level(children, k).filter(F.col("children") - F.col("kept") <= F.col("children") * left_out)
    taken = stage(allowed.orderBy(F.desc("groups"), F.desc("kept"), *levels).limit(1), "levels_taken")
    choice = taken.first()  # one of the 18 choices
    exact = {feature: columns[choice[f"{feature}_level"] if choice else -1] for feature, columns in LEVELS.items()}
    shown = children.select("person_id", *[F.col(column).alias(feature) for feature, column in exact.items()])
    large = shown.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k).select(*[F.col(f).alias(f"_{f}") for f in LEVELS])
    same = shown["birth"].eqNullSafe(large["_birth"]) & shown["sex"].eqNullSafe(large["_sex"]) & shown["area"].eqNullSafe(large["_area"])
    kept = shown.join(large, same, "left_semi").filter(F.lit(choice is not None))
    given = doses.select("person_id", "doses_given")
    return (kept.join(given, "person_id", "left").select(*LEVELS, F.coalesce("doses_given", F.array().cast("array<string>")).alias("doses")),
            taken.select(*levels, "groups", "kept", (F.col("children") - F.col("kept")).alias("left_out")))


def anonymous_extract_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: write the extract, and beside it the levels taken and the number of children left out."""
    root = work_dir(spark, "research_extract", out_dir)
    persons, identifiers, encounters, obs, locations = registry_tables(spark, base_dir)
    children = stage(child_features(persons, identifiers, encounters, locations), "child_features")
    extract, levels = anonymous_extract(children, child_dose_summary(encounters, obs))
    overwrite_table(levels, f"{root}/levels")
    # Rows in random order, so that their place says nothing about the child.
    return overwrite_table(extract.orderBy(F.rand()), f"{root}/children")
