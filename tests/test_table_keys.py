"""Minimal keys against a test of every set of columns."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from vaxgrid.operators import keys
from vaxgrid.plans.table_keys import discover_table_keys


def every_minimal_key(names: list[str], rows: list[tuple]) -> list[list[str]]:
    found: list[set[str]] = []
    for size in range(len(names) + 1):
        for at in combinations(range(len(names)), size):
            columns = {names[i] for i in at}
            if not any(f <= columns for f in found) and len({tuple(r[i] for i in at) for r in rows}) == len(rows):
                found.append(columns)
    return sorted(map(sorted, found))


@pytest.mark.parametrize("n_rows", [0, 1, 2, 12, 60])
def test_equals_a_test_of_every_set(spark, n_rows, monkeypatch):
    draw = random.Random(n_rows)
    names = ["b", "a", "E", "d", "c"]
    rows = [tuple(draw.choice([None, "", "x", "X", " x", "y"]) for _ in names) for _ in range(n_rows)]
    table = spark.createDataFrame([(*r, [1]) for r in rows], "b string, a string, E string, d string, c string, list array<int>")
    monkeypatch.setattr(keys, "SETS_PER_PASS", 3)
    monkeypatch.setattr(keys, "SAMPLE_ROWS", 20)
    assert keys.minimal_keys(table) == every_minimal_key(names, rows)


def test_few_rows_of_a_large_table_are_compared_whole(spark, monkeypatch):
    rows = [(i, -i, i * 7) for i in range(400)]
    compare, compared = keys._differences, []
    monkeypatch.setattr(keys, "_differences", lambda rows, *args: compared.append(rows.count()) or compare(rows, *args))
    monkeypatch.setattr(keys, "SAMPLE_ROWS", 20)
    found = keys.minimal_keys(spark.createDataFrame(rows, "id int, back int, far int"))
    assert found == every_minimal_key(["id", "back", "far"], rows)
    assert max(compared) < 100


def test_repeats_left_for_later_passes(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(draw.randrange(9), draw.randrange(60), draw.choice([None, "x", "y"]), draw.randrange(200)) for _ in range(150)]
    monkeypatch.setattr(keys, "SAMPLE_ROWS", 5)
    monkeypatch.setattr(keys, "REPEATS_PER_PASS", 1)
    assert keys.minimal_keys(spark.createDataFrame(rows, "a int, b int, c string, d int")) == every_minimal_key(["a", "b", "c", "d"], rows)


def test_repeated_rows_leave_no_key(spark):
    assert keys.minimal_keys(spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, b string")) == []


def test_small_clinical_tables(spark, test_data_root):
    base = str(test_data_root / "odd")
    found = discover_table_keys(spark, base).collect()
    for name in ("team_member", "provider", "concept_name", "patient_identifier"):
        table = spark.read.parquet(f"{base}/{name}.parquet")
        names = [c for c, kind in table.dtypes if not kind.startswith("array")]
        assert sorted(r.key_columns for r in found if r.table_name == name) == every_minimal_key(names, table.select(*names).collect())
