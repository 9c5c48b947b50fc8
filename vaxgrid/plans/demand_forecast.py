"""Forecast of the vaccine doses that each district will give in the coming quarter, for ordering vaccines.

A district gives few doses of a vaccine a month, so its own past says little and last year's month mostly noise. Each pair
of district and vaccine starts from what its district's and its vaccine's totals suggest, and moves towards its own count
as far as such pairs are found to differ by more than chance (linear empirical Bayes). The share so found is applied to
the doses of the last year, by season.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxgrid.functions.dates import month_start
from vaxgrid.operators.dimensions import clinical_facility_dimension, read_locations
from vaxgrid.plans.clinical import dose_records, read_encounters, read_obs
from vaxgrid.session import stage

QUARTER = _dt.date(2020, 10, 1)
YEARS = 2  # of past doses that shares and seasons are taken from; whole years, so that each month counts alike


def monthly_doses(encounters: DataFrame, obs: DataFrame, locations: DataFrame) -> DataFrame:
    """(district_id, antigen, month, doses) of live encounters; places without a district count under NULL.

    Doses are summed by place before the places are looked up.
    """
    live = encounters.filter(F.col("voided") == 0).select("encounter_id", "location_id")
    by_place = (dose_records(obs).filter("date_given IS NOT NULL").join(live, "encounter_id")
                .groupBy("location_id", "antigen", month_start(F.col("date_given").cast("date")).alias("month"))
                .agg(F.count(F.lit(1)).alias("doses")))
    districts = clinical_facility_dimension(locations).select("location_id", "district_id")
    return by_place.join(districts, "location_id", "left").groupBy("district_id", "antigen", "month").agg(F.sum("doses").alias("doses"))


def season_factors(by_month: dict[_dt.date, int]) -> dict[int, float]:
    """Doses of each calendar month against the average month, drawn towards 1 by the part of their spread that chance explains."""
    mean = sum(by_month.values()) / 12
    if not mean:
        return dict.fromkeys(range(1, 13), 1.0)
    index = {m: sum(n for month, n in by_month.items() if month.month == m) / mean for m in range(1, 13)}
    spread = sum((s - 1) ** 2 for s in index.values()) / 12
    real = max(0.0, 1 - 1 / (mean * spread)) if spread else 0.0
    return {m: 1 + real * (s - 1) for m, s in index.items()}


def _years_before(start: _dt.date, years: int) -> _dt.date:
    return start.replace(year=start.year - years)


def dose_shares(past: DataFrame, window: Column) -> DataFrame:
    """(district_id, antigen, level): expected doses in the ``window`` of each pair that ever gave a dose.

    Works on one row per pair, a number bounded by the country's districts and vaccines.
    """
    pairs = past.groupBy("district_id", "antigen").agg(F.coalesce(F.sum(F.when(window, F.col("doses"))), F.lit(0)).alias("n"))
    everything = Window.partitionBy()
    expected = (F.sum("n").over(Window.partitionBy("district_id")) * F.sum("n").over(Window.partitionBy("antigen"))
                / F.nullif(F.sum("n").over(everything), F.lit(0)))
    rows = pairs.withColumn("expected", F.coalesce(expected, F.lit(0.0)))
    excess = F.sum((F.col("n") - F.col("expected")) ** 2 - F.col("expected")).over(everything)
    variance = F.greatest(F.lit(0.0), F.coalesce(F.try_divide(excess, F.sum(F.col("expected") ** 2).over(everything)), F.lit(0.0)))
    own = F.col("variance") * F.col("expected") / (F.col("variance") * F.col("expected") + 1)
    return rows.withColumn("variance", variance).select(
        "district_id", "antigen", (F.col("expected") + own * (F.col("n") - F.col("expected"))).alias("level"))


def dose_demand_forecast(doses: DataFrame, quarter: _dt.date = QUARTER) -> DataFrame:
    """(district_id, antigen, month, forecast_doses, actual_doses) for the three months from ``quarter`` on.

    ``doses`` are monthly counts. Only those before the quarter shape the forecast; pairs without any get no row. The
    national count per month, at most 24 numbers, goes through Spark's driver.
    """
    past = doses.filter(F.col("month") < F.lit(quarter))
    recent = F.col("month") >= F.lit(_years_before(quarter, YEARS))
    by_month = {r.month: r.doses for r in past.filter(recent).groupBy("month").agg(F.sum("doses").alias("doses")).collect()}
    average = sum(n for month, n in by_month.items() if month >= _years_before(quarter, 1)) / 12
    seasons, total = season_factors(by_month), sum(by_month.values())
    months = [F.struct(F.add_months(F.lit(quarter), i).alias("month"),
                       F.lit(average * seasons[(quarter.month - 1 + i) % 12 + 1] / total if total else 0.0).alias("factor"))
              for i in range(3)]
    forecast = dose_shares(past, recent).select("district_id", "antigen", "level", F.inline(F.array(*months)))
    actual = doses.select(F.col("district_id").alias("_district"), F.col("antigen").alias("_antigen"), F.col("month").alias("_month"), "doses")
    same = (F.col("district_id").eqNullSafe(F.col("_district")) & (F.col("antigen") == F.col("_antigen")) & (F.col("month") == F.col("_month")))
    return forecast.join(actual, same, "left").select(
        "district_id", "antigen", "month", (F.col("level") * F.col("factor")).alias("forecast_doses"),
        F.coalesce("doses", F.lit(0)).cast("bigint").alias("actual_doses"))


def dose_demand_forecast_query(spark: SparkSession, base_dir: str) -> DataFrame:
    doses = monthly_doses(
        read_encounters(spark, base_dir, ["encounter_id", "location_id", "voided"]),
        read_obs(spark, base_dir, ["obs_id", "obs_group_id", "person_id", "encounter_id", "concept_id", "value_datetime",
                                   "value_numeric"]),
        read_locations(spark, base_dir))
    return dose_demand_forecast(stage(doses, "monthly_doses"))
