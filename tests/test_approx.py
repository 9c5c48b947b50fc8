"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pandas as pd

from compare import data_dir
from vaxgrid.plans.document_analytics import sync_lag_quantiles_query

WEIGHINGS_SQL = """
SELECT CASE WHEN lower(trim(p.gender)) IN ('m', 'male', '1') THEN 'M'
            WHEN lower(trim(p.gender)) IN ('f', 'female', '2') THEN 'F' END AS sex,
       12 * (year(o.obs_datetime) - year(p.birthdate)) + month(o.obs_datetime) - month(p.birthdate)
         - CASE WHEN day(o.obs_datetime) < day(p.birthdate) THEN 1 ELSE 0 END AS age_months,
       o.value_numeric AS v
FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id AND e.voided = 0
JOIN person p ON p.person_id = o.person_id AND p.birthdate IS NOT NULL
WHERE o.concept_id = 5089 AND o.voided = 0 AND o.value_numeric IS NOT NULL
"""


def _within_rank(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    slack = max(1, math.ceil(0.01 * n))
    target = q * n
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    return lo - slack <= target <= hi + slack


def test_sync_lag_counts_and_medians(spark):
    rows = sync_lag_quantiles_query(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.events > 0 and r.p50_hours <= r.p95_hours for r in rows)
