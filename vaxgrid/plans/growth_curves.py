"""Growth curves fitted to the registry's own weighings, and recorded z-scores that hide or invent underweight.

A curve describes the weights of one sex and month of age by three numbers (Cole and Green, 1992): the median M, the
coefficient of variation S and the power L that makes the weights normally distributed. For a given L the best M and S
follow from the mean and variance of the transformed weights, so only L is searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid import codes
from vaxgrid.plans.clinical import latest_value, read_encounters, read_obs
from vaxgrid.plans.clinical_analytics import weighings
from vaxgrid.session import stage, work_dir
from vaxgrid.sources.sinks import overwrite_table
from vaxgrid.sources.tables import read_table

MIN_WEIGHINGS = 30
UNDERWEIGHT = -2.0
MAX_POWER = 3.0
GRID = 12  # powers tried on each side of the best one so far
ROUNDS = 7  # each narrows the search to a twelfth


def _transformed(power: Column) -> Column:
    """The centred log-weight ``x`` under a power transformation, which tends to ``x`` itself as the power goes to 0."""
    return F.when(F.abs(power) < 1e-9, F.col("x")).otherwise(F.expm1(power * F.col("x")) / power)


def fit_curves(weights: DataFrame) -> DataFrame:
    """(sex, age_months, l, m, s) of each sex and month of age with enough weighings that aren't all equal.

    ``weights`` has sex, age_months and weight. Equal weights are counted once before the search, which then reads only these
    counts. Its state between rounds is one row per curve: two sexes by sixty months.
    """
    key = ["sex", "age_months"]
    counts = weights.groupBy(*key, "weight").agg(F.count(F.lit(1)).alias("n"))
    log = F.ln("weight")
    groups = counts.groupBy(*key).agg(F.sum("n").alias("weighings"), (F.sum(F.col("n") * log) / F.sum("n")).alias("centre"),
                                      F.count(F.lit(1)).alias("different")).filter((F.col("weighings") >= MIN_WEIGHINGS) & (F.col("different") > 1))
    counts = stage(counts.join(groups, key).select(*key, "n", "centre", (log - F.col("centre")).alias("x")), "weight_counts")
    spark, n = weights.sparkSession, F.col("n")
    best, step = counts.select(*key).distinct().withColumn("l", F.lit(0.0)), MAX_POWER / GRID
    value = _transformed(F.col("power"))
    for _ in range(ROUNDS):
        tried = F.explode(F.array(*[F.greatest(F.lit(-MAX_POWER), F.least(F.lit(MAX_POWER), F.col("l") + i * step)) for i in range(-GRID, GRID + 1)]))
        # The likelihood is highest where the transformed weights vary least.
        spread = F.sum(n * value ** 2) / F.sum(n) - (F.sum(n * value) / F.sum(n)) ** 2
        found = (counts.join(F.broadcast(best.select(*key, tried.alias("power"))), key).groupBy(*key, "power").agg(spread.alias("spread"))
                 .groupBy(*key).agg(F.min_by("power", F.struct("spread", "power")).alias("l")))
        best, step = spark.createDataFrame(found.collect(), "sex string, age_months int, l double"), step / GRID
    value, power = _transformed(F.col("l")), F.col("l")
    fitted = (counts.join(F.broadcast(best), key).groupBy(*key, "l", "centre")
              .agg((F.sum(n * value) / F.sum(n)).alias("mean"), (F.sum(n * value ** 2) / F.sum(n)).alias("square")))
    level = 1 + power * F.col("mean")
    median = F.when(F.abs(power) < 1e-9, F.exp("mean")).otherwise(level ** (1 / power))
    return fitted.select(*key, "l", (F.exp("centre") * median).alias("m"),
                         (F.sqrt(F.col("square") - F.col("mean") ** 2) / level).alias("s"))


def weight_at(z: float) -> Column:
    """The weight with this z-score on the curve (l, m, s); NULL where the curve doesn't reach it."""
    power, base = F.col("l"), 1 + F.col("l") * F.col("s") * z
    return F.when(F.abs(power) < 1e-9, F.col("m") * F.exp(F.col("s") * z)).when(base > 0, F.col("m") * base ** (1 / power))


def wrong_scores(weights: DataFrame, scores: DataFrame, curves: DataFrame) -> DataFrame:
    """Weighings whose recorded score and fitted curve disagree on underweight.

    ``missed``: underweight by the curve, but not by the recorded score. ``false``: the other way round.
    """
    limits = curves.select("sex", "age_months", weight_at(UNDERWEIGHT).alias("limit_weight")).filter("limit_weight IS NOT NULL")
    light, low = F.col("weight") < F.col("limit_weight"), F.col("recorded_z") < UNDERWEIGHT
    return (weights.join(F.broadcast(limits), ["sex", "age_months"]).join(scores, "encounter_id").filter(light != low)
            .select("obs_id", "person_id", "sex", "age_months", "weight", "recorded_z", "limit_weight",
                    F.when(light, "missed").otherwise("false").alias("finding")))


def growth_score_audit_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: fit and write the growth curves, then write and return the weighings with a misleading z-score."""
    root = work_dir(spark, "growth_score_audit", out_dir)
    obs = read_obs(spark, base_dir, ["obs_id", "person_id", "encounter_id", "concept_id", "obs_datetime", "value_numeric", "voided"])
    found = weighings(obs, read_encounters(spark, base_dir, ["encounter_id", "voided"]),
                      read_table(spark, base_dir, "person", ["person_id", "birthdate", "gender"]), ("obs_id", "person_id", "encounter_id"))
    weights = stage(found.withColumnRenamed("value_numeric", "weight")
                    .filter("sex IS NOT NULL AND weight > 0 AND weight < double('Infinity')"), "weighings")
    scores = (obs.filter((F.col("concept_id") == codes.CONCEPT_Z_SCORE) & (F.col("voided") == 0) & F.col("value_numeric").isNotNull())
              .groupBy("encounter_id").agg(latest_value(F.col("value_numeric"), codes.CONCEPT_Z_SCORE).alias("recorded_z")))
    curves = overwrite_table(fit_curves(weights), f"{root}/curves")
    return overwrite_table(wrong_scores(weights, scores, curves), f"{root}/findings")
