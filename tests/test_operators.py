"""Operators against brute-force versions on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from vaxgrid.operators.asof import previous_best
from vaxgrid.operators.graph import ancestor_closure, connected_components
from vaxgrid.operators.running import running_sum


def canon(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def _brute_previous(probes, history):
    out = {}
    for key, t in probes:
        earlier = [h for h in history if h[0] == key and h[1] is not None and t is not None and h[1] < t]
        best = max(earlier, key=lambda h: (h[2], h[3]), default=None)
        out[(key, t)] = best[4] if best else None
    return out


def test_previous_best_equals_correlated_lookup(spark):
    t = [dt.datetime(2020, 1, d) for d in (1, 2, 2, 3, 5)]
    # Back-dated entry: a later encounter id at an earlier time wins over a later time.
    history = [(1, t[0], 10, 100, 3.0), (1, t[1], 30, 101, 3.5), (1, t[3], 20, 102, 3.2), (2, t[1], 5, 103, None),
               (1, t[2], 30, 104, 3.6)]
    probes = [(1, t[0]), (1, t[1]), (1, t[3]), (1, t[4]), (2, t[1]), (2, t[4]), (3, t[0])]
    h = spark.createDataFrame(history, "k int, ts timestamp_ntz, enc long, oid long, w double")
    p = spark.createDataFrame(probes, "k int, ts timestamp_ntz")
    got = {(r.k, r.ts): r.prev for r in previous_best(p, h, "k", "ts", ["enc", "oid"], "w", "prev").collect()}
    assert got == _brute_previous(probes, history)


def test_running_sum_equals_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 0, 86_400_000, 2 * 86_400_000 + 5]), i,
             rng.choice([None, 5, -2, 10])) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t long, i long, v long")
    order = [F.col("t").asc_nulls_first(), F.col("i")]
    ours = running_sum(df, ["k"], F.floor(F.col("t") / 86_400_000), order, F.col("v"), "bal")
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("bal", F.sum(F.coalesce("v", F.lit(0))).over(w))
    assert canon(ours.select("k", "t", "i", "v", "bal").collect()) == canon(plain.collect())


def _brute_closure(parent):
    out = {}
    for node in parent:
        seen, cur, depth = {}, parent.get(node), 1
        while cur is not None and cur in parent and cur not in seen and cur != node:
            seen[cur] = depth
            cur, depth = parent.get(cur), depth + 1
        for anc, d in seen.items():
            out[(node, anc)] = d
    return out


def test_ancestor_closure_any_depth_cycles_and_dangling(spark):
    parent = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 99, 9: 10, 10: 11, 11: 9, 12: 12}
    df = spark.createDataFrame(list(parent.items()), "location_id long, parent_location long")
    got = {(r.location_id, r.ancestor_id): r.depth for r in ancestor_closure(df).collect()}
    assert got == _brute_closure(parent)


def test_connected_components_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101), (200, 201)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = {i: 1 for i in range(1, 41)}
    expected.update({100: 100, 101: 100, 102: 100, 200: 200, 201: 200})
    assert got == expected


def test_growth_band_modes(spark):
    import datetime as dt

    from vaxgrid.plans.activity import growth_flags

    # A child of exactly 23 completed months at the run date, weighed twice without gain.
    enc = spark.createDataFrame([(1, 2, 9, dt.datetime(2020, 6, 1), 0), (2, 2, 9, dt.datetime(2020, 7, 1), 0)],
                                "encounter_id long, encounter_type int, patient_id long, "
                                "encounter_datetime timestamp_ntz, voided int")
    obs = spark.createDataFrame([(11, 1, 9, 5089, dt.datetime(2020, 6, 1), 8.0), (12, 2, 9, 5089, dt.datetime(2020, 7, 1), 8.0)],
                                "obs_id long, encounter_id long, person_id long, concept_id long, "
                                "obs_datetime timestamp_ntz, value_numeric double")
    persons = spark.createDataFrame([(9, dt.date(2019, 2, 10))], "person_id long, birthdate date")
    fixed = {r.encounter_datetime.month: r for r in growth_flags(enc, obs, persons).collect()}
    literal = {r.encounter_datetime.month: r for r in growth_flags(enc, obs, persons, literal=True).collect()}
    assert fixed[7].weighed_0_23 == 1 and fixed[7].no_gain_0_23 == 1 and fixed[6].no_gain_0_23 is None
    assert literal[7].weighed_24_59 == 1 and literal[7].no_gain_24_59 == 1 and literal[7].weighed_0_23 is None
