"""The forecast of doses: better than last year's numbers, blind to the quarter that it forecasts, whole on sparse input."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from compare import data_dir
from vaxgrid.operators.dimensions import read_locations
from vaxgrid.plans.clinical import read_encounters, read_obs
from vaxgrid.plans.demand_forecast import dose_demand_forecast, dose_demand_forecast_query, monthly_doses, season_factors

SCHEMA = "district_id long, antigen string, month date, doses long"
QUARTER = dt.date(2020, 10, 1)


def months(first: int, last: int) -> list[dt.date]:
    return [dt.date(y, m, 1) for y in range(first, last + 1) for m in range(1, 13)]


def squared_errors(rows, history: dict) -> tuple[float, float]:
    ours = sum((r.forecast_doses - r.actual_doses) ** 2 for r in rows)
    last_year = sum((history.get((r.district_id, r.antigen, r.month.replace(year=r.month.year - 1)), 0) - r.actual_doses) ** 2 for r in rows)
    return ours, last_year


def test_districts_with_habits_and_seasons(spark):
    """Made-up counts: districts differ by vaccine, and more doses are given late in the year."""
    rng = random.Random(3)
    rate = {(d, a): rng.choice([2, 10, 60]) for d in [None, *range(15)] for a in ("bcg", "opv", "penta")}
    made = [(d, a, m, max(0, round(rng.gauss(r * s, math.sqrt(r * s))))) for (d, a), r in rate.items() for m in months(2018, 2020)
            for s in [1 + 0.4 * math.cos(2 * math.pi * (m.month - 11) / 12)]]
    rows = dose_demand_forecast(spark.createDataFrame(made, SCHEMA)).collect()
    assert len(rows) == 3 * len(rate) and {r.month for r in rows} == {dt.date(2020, m, 1) for m in (10, 11, 12)}
    ours, last_year = squared_errors(rows, {r[:3]: r[3] for r in made})
    assert ours < 0.8 * last_year

    changed = [r if r[2] < QUARTER else (*r[:3], r[3] * 7 + 1) for r in made] + [(99, "opv", QUARTER, 5)]
    again = dose_demand_forecast(spark.createDataFrame(changed, SCHEMA)).collect()
    key = lambda r: (str(r.district_id), r.antigen, r.month)
    assert {key(r): r.forecast_doses for r in again} == pytest.approx({key(r): r.forecast_doses for r in rows})


def test_sparse_input(spark):
    assert dose_demand_forecast(spark.createDataFrame([], SCHEMA)).count() == 0
    old = [(1, "opv", dt.date(2015, 3, 1), 4), (1, "opv", QUARTER, 2)]
    rows = dose_demand_forecast(spark.createDataFrame(old, SCHEMA)).collect()
    assert sorted((r.month.month, r.forecast_doses, r.actual_doses) for r in rows) == [(10, 0.0, 2), (11, 0.0, 0), (12, 0.0, 0)]


def test_seasons():
    assert season_factors({}) == dict.fromkeys(range(1, 13), 1.0)
    assert season_factors({m: 50 for m in months(2018, 2019)}) == dict.fromkeys(range(1, 13), 1.0)
    strong = season_factors({m: 9000 if m.month == 11 else 1000 for m in months(2018, 2019)})
    assert strong[11] == pytest.approx(5.4, rel=0.01) and strong[1] == pytest.approx(0.6, rel=0.01)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_better_than_last_year(spark, folder):
    base = data_dir(folder)
    history = {(r.district_id, r.antigen, r.month): r.doses
               for r in monthly_doses(read_encounters(spark, base), read_obs(spark, base), read_locations(spark, base)).collect()}
    rows = dose_demand_forecast_query(spark, base).collect()
    assert len(rows) == 3 * len({k[:2] for k in history if k[2] < QUARTER}) and all(r.forecast_doses >= 0 for r in rows)
    assert all(r.actual_doses == history.get((r.district_id, r.antigen, r.month), 0) for r in rows)
    ours, last_year = squared_errors(rows, history)
    assert ours <= 0.8 * last_year
