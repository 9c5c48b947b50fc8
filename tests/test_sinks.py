"""Sinks keep their promises: faithful CSV, dated snapshots replaced per date, reruns that replace."""

from __future__ import annotations

import csv
import datetime as dt
from pathlib import Path
from vaxgrid.sources.sinks import export_csv, read_snapshot, snapshot_tables


def test_csv_keeps_null_empty_commas_and_quotes(spark, scratch):
    # Made-up names with a comma and a quote, and an empty string next to a NULL.
    df = spark.createDataFrame([("Ann, Jr", 'say "hi"', None, ""), ("Bo", "x", "y", "z")], "a string, b string, c string, d string")
    path = export_csv(df.coalesce(1), scratch, "report_15_01_2021")
    (part,) = [p for p in Path(path).glob("part-*.csv")]
    text = part.read_text()
    rows = list(csv.reader(text.splitlines()))
    assert rows[0] == ["a", "b", "c", "d"]
    assert ["Ann, Jr", 'say "hi"', "", ""] in rows
    first = [line for line in text.splitlines() if line.startswith('"Ann')][0]
    assert first.endswith(',,""')


def test_snapshots_replace_only_their_date(spark, scratch):
    day1, day2 = dt.date(2021, 1, 14), dt.date(2021, 1, 15)
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    paths = snapshot_tables({"r": a}, scratch, day1)
    snapshot_tables({"r": a}, scratch, day2)
    snapshot_tables({"r": b}, scratch, day2)
    assert read_snapshot(spark, paths["r"], day1).count() == 2
    assert [r.x for r in read_snapshot(spark, paths["r"], day2).collect()] == [3]
