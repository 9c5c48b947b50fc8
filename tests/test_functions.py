"""Column helpers on small made-up values, including odd spellings and month ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vaxgrid.functions.dates import completed_months, epoch_ms_to_local, form_date, wall_clock_date, wall_clock_ts
from vaxgrid.functions.text import concept_from_code, full_name, normalize_gender, strip_prefix


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first().y


def test_strip_prefix_is_anchored_and_case_sensitive(spark):
    assert one(spark, strip_prefix(F.col("x")), "so Zone Lala") == "Zone Lala"
    assert one(spark, strip_prefix(F.col("x")), "we Clinic") == "Clinic"
    assert one(spark, strip_prefix(F.col("x")), "So Clinic") == "So Clinic"
    assert one(spark, strip_prefix(F.col("x")), "sow Clinic") == "sow Clinic"
    assert one(spark, strip_prefix(F.col("x"), ("so ",), ignore_case=True), "So Clinic") == "Clinic"
    assert one(spark, strip_prefix(F.col("x")), "Alsо so ") == "Alsо so "


def test_full_name_keeps_the_space(spark):
    df = spark.createDataFrame([("A", None), (None, "B"), (None, None)], "g string, f string")
    assert [r.y for r in df.select(full_name(F.col("g"), F.col("f")).alias("y")).collect()] == ["A ", " B", " "]


def test_concept_from_code(spark):
    assert one(spark, concept_from_code(F.col("x")), "703AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA") == "703"
    assert one(spark, concept_from_code(F.col("x")), "1065") == ""


def test_wall_clock_ignores_offsets(spark):
    assert one(spark, wall_clock_date(F.col("x")), "2020-08-21T00:30:00.000+02:00") == dt.date(2020, 8, 21)
    assert one(spark, wall_clock_date(F.col("x")), "2020-08-21T23:30:00.000-04:00") == dt.date(2020, 8, 21)
    assert one(spark, wall_clock_ts(F.col("x")), "2018-01-02T03:43:17.000Z") == dt.datetime(2018, 1, 2, 3, 43, 17)
    assert one(spark, wall_clock_date(F.col("x")), "not a date") is None


def test_form_date_day_first_iso_and_bad_years(spark):
    assert one(spark, form_date(F.col("x")), "05-03-2019") == dt.date(2019, 3, 5)
    assert one(spark, form_date(F.col("x")), "2019-03-05") == dt.date(2019, 3, 5)
    assert one(spark, form_date(F.col("x")), "05-03-0019") is None
    assert one(spark, form_date(F.col("x")), "garbage") is None


def test_epoch_to_harare_wall_clock(spark):
    got = one(spark, epoch_ms_to_local(F.col("x"), "Africa/Harare"), 1593986400999, "x long")
    assert got == dt.datetime(2020, 7, 6, 0, 0, 0)


def test_completed_months_at_month_ends(spark):
    df = spark.createDataFrame([(dt.date(2019, 1, 31), dt.date(2019, 2, 28)), (dt.date(2019, 1, 15), dt.date(2021, 1, 15)),
                                (dt.date(2019, 1, 16), dt.date(2021, 1, 15))], "b date, a date")
    assert [r.m for r in df.select(completed_months(F.col("b"), F.col("a")).alias("m")).collect()] == [0, 24, 23]


def test_gender_spellings(spark):
    df = spark.createDataFrame([(g,) for g in ["M", "Male", "male", "1", "M ", "F", "Female", "2", "f", None, "x"]],
                               "g string")
    got = [r.s for r in df.select(normalize_gender(F.col("g")).alias("s")).collect()]
    assert got == ["M"] * 5 + ["F"] * 4 + [None, None]
