"""The anonymous extract against a plain search over all choices of levels."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest

from vaxgrid.plans.research_extract import LEVELS, anonymous_extract, anonymous_extract_job, child_features
from vaxgrid.plans.outreach import registry_tables


def expected(children: list, k: int, share: float) -> tuple[Counter, tuple | None]:
    best = None
    for levels in product(*[range(len(c)) for c in LEVELS.values()]):
        rows = [tuple(child[c[level]] for c, level in zip(LEVELS.values(), levels)) for child in children]
        large = {g: n for g, n in Counter(rows).items() if n >= k}
        kept = sum(large.values())
        if len(rows) - kept <= share * len(rows):
            best = min(best or (1,), (-len(large), -kept, levels, Counter({g: n for g, n in large.items()})), key=lambda b: b[:3])
    return (best[3], best[2]) if best and best != (1,) else (Counter(), None)


@pytest.mark.parametrize("k,share", [(5, 0.01), (3, 0.2), (5, 0.0), (10 ** 6, 0.01)])
def test_levels_and_groups_equal_a_plain_search(spark, test_data_root, k, share):
    persons, identifiers, encounters, _, locations = registry_tables(spark, str(test_data_root / "sf0.01"))
    children = child_features(persons, identifiers, encounters, locations)
    rows = children.collect()
    doses = spark.createDataFrame([(rows[0].person_id, ["bcg_1"])], "person_id long, doses_given array<string>")
    extract, levels = anonymous_extract(children, doses, k, share)
    groups, taken = expected(rows, k, share)
    assert Counter((r.birth, r.sex, r.area) for r in extract.collect()) == groups
    assert [tuple(r)[:3] for r in levels.collect()] == ([taken] if taken else [])


def test_every_child_shares_its_features_with_four_others(spark, test_data_root, scratch):
    rows = anonymous_extract_job(spark, str(test_data_root / "odd"), scratch).collect()
    assert min(Counter((r.birth, r.sex, r.area) for r in rows).values()) >= 5 and any(r.doses for r in rows)
    (levels,) = spark.read.parquet(f"{scratch}/levels").collect()
    assert levels.kept == len(rows)
