"""Fitted curves against the likelihood they maximise, and the findings against the curves."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from vaxgrid.plans.growth_curves import fit_curves, growth_score_audit_job


def likelihood(w: np.ndarray, power: float, median: float, spread: float) -> float:
    log = np.log(w / median)
    z = log / spread if power == 0 else np.expm1(power * log) / (power * spread)
    return float(np.sum(power * log - math.log(spread) - z ** 2 / 2))


def best_by_power(w: np.ndarray, power: float) -> float:
    """Highest likelihood for a given power: median and spread follow from the transformed weights."""
    if abs(power) < 1e-6:
        return likelihood(w, 0, math.exp(np.log(w).mean()), np.log(w).std())
    t = w ** power
    return likelihood(w, power, t.mean() ** (1 / power), t.std() / (abs(power) * t.mean()))


def test_no_other_curve_is_more_likely(spark):
    draw = random.Random(1)
    weights = {("M", 3): [round(math.exp(draw.gauss(1.7, 0.15)), 1) for _ in range(200)],
               ("F", 3): [round(draw.gauss(6, 0.7), 1) for _ in range(300)],
               ("F", 9): [8.0 + draw.random() ** 4 for _ in range(30)],  # so skewed that the power is at its limit
               ("M", 9): [9.0] * 40, ("M", 10): [9.0 + i / 10 for i in range(29)]}
    rows = [(*key, w) for key, group in weights.items() for w in group]
    curves = {(r.sex, r.age_months): r for r in fit_curves(spark.createDataFrame(rows, "sex string, age_months int, weight double")).collect()}
    assert set(curves) == {("M", 3), ("F", 3), ("F", 9)}
    for key, c in curves.items():
        w = np.array(weights[key])
        reached = likelihood(w, c.l, c.m, c.s)
        assert -3 <= c.l <= 3 and reached >= max(best_by_power(w, p) for p in np.linspace(-3, 3, 601)) - 1e-7
        assert all(likelihood(w, c.l, c.m * a, c.s * b) < reached for a, b in [(1.001, 1), (0.999, 1), (1, 1.01), (1, 0.99)])
    assert curves["F", 9].l == -3


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_findings_follow_from_the_curves(spark, test_data_root, scratch, tables):
    base = str(test_data_root / tables)
    found = {r.obs_id: r for r in growth_score_audit_job(spark, base, scratch).collect()}
    curves = {(r.sex, r.age_months): r for r in spark.read.parquet(f"{scratch}/curves").collect()}
    people = {r.person_id: r for r in spark.read.parquet(f"{base}/person.parquet").select("person_id", "birthdate", "gender").collect()}
    live = {r.encounter_id for r in spark.read.parquet(f"{base}/encounter.parquet").filter("voided = 0").collect()}
    obs = [o for o in spark.read.parquet(f"{base}/obs.parquet").filter("voided = 0 AND value_numeric IS NOT NULL").collect()]
    scores = {o.encounter_id: o.value_numeric for o in sorted(obs, key=lambda o: o.obs_id) if o.concept_id == 162584}
    seen, expected = defaultdict(int), {}
    for o in obs:
        child = people.get(o.person_id)
        if o.concept_id != 5089 or o.encounter_id not in live or not child or not child.birthdate or o.value_numeric <= 0:
            continue
        born, day = child.birthdate, o.obs_datetime.date()
        age = (day.year - born.year) * 12 + day.month - born.month - (day.day < born.day)
        sex = {"m": "M", "male": "M", "1": "M", "f": "F", "female": "F", "2": "F"}.get((child.gender or "").strip().lower())
        if sex and 0 <= age <= 59:
            seen[sex, age] += 1
            c = curves.get((sex, age))
            if c and 1 - 2 * c.l * c.s > 0 and o.encounter_id in scores:
                limit = c.m * (1 - 2 * c.l * c.s) ** (1 / c.l)
                light, low = o.value_numeric < limit, scores[o.encounter_id] < -2
                if light != low:
                    expected[o.obs_id] = (sex, age, o.value_numeric, scores[o.encounter_id], "missed" if light else "false")
    assert {i: (r.sex, r.age_months, r.weight, r.recorded_z, r.finding) for i, r in found.items()} == expected and expected
    assert set(curves) <= {key for key, n in seen.items() if n >= 30}
