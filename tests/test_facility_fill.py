"""Filled facilities against a comparison of all visits of a child."""

from __future__ import annotations

from collections import defaultdict

import pytest

from vaxgrid.plans.facility_fill import fill_missing_facilities_job


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_nearest_visit_gives_the_facility(spark, test_data_root, scratch, tables):
    base = str(test_data_root / tables)
    places = {r.location_id for r in spark.read.parquet(f"{base}/location.parquet").collect()}
    visits = spark.read.parquet(f"{base}/encounter.parquet").collect()
    donors, expected = defaultdict(list), {}
    for v in visits:
        if v.voided == 0 and v.location_id in places:
            donors[v.patient_id].append(v)
    for v in visits:
        if v.voided == 0 and v.location_id not in places:
            near = min(donors[v.patient_id], default=None, key=lambda d: (
                abs(d.encounter_datetime - v.encounter_datetime), d.encounter_datetime, d.encounter_id))
            expected[v.encounter_id] = (v.patient_id, *((near.location_id, near.encounter_id, abs(
                (near.encounter_datetime.date() - v.encounter_datetime.date()).days)) if near else (None,) * 3))
    rows = fill_missing_facilities_job(spark, base, scratch).collect()
    assert {r.encounter_id: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected) > 0
    written = {r.encounter_id: r for r in spark.read.parquet(f"{scratch}/encounter").collect()}
    assert len(written) == len(visits)
    for v in visits:
        place = (expected.get(v.encounter_id) or (None, None))[1]
        assert written[v.encounter_id].asDict() == v.asDict() | ({"location_id": place} if place is not None else {})
