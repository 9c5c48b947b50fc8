"""Links between clients and persons against the ids that they are known to share."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vaxgrid.plans.document_views import view_client_query
from vaxgrid.plans.record_linkage import link_clients_to_persons_job, link_records

RECORD = "given string, family string, birth date, sex string"


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_known_pairs_are_found(spark, test_data_root, scratch, tables):
    base = str(test_data_root / tables)
    links = {r.client_id: r.person_id for r in link_clients_to_persons_job(spark, base, scratch).collect()}
    clients = view_client_query(spark, base).select("client_id", "base_entity_id").collect()
    persons = {r.uuid: r.person_id for r in spark.read.parquet(f"{base}/person.parquet").collect()}
    known = {c.client_id: persons[c.base_entity_id] for c in clients if c.base_entity_id in persons}
    right = sum(links.get(c) == p for c, p in known.items())
    assert right >= 0.95 * sum(c in links for c in known) and right >= 0.9 * len(known) > 0
    unlinked = {r.client_id for r in spark.read.parquet(f"{scratch}/unlinked").collect()}
    assert unlinked == {c.client_id for c in clients} - set(links)


def test_mistyped_records_are_linked_whatever_their_ids(spark):
    # Made-up people. Every fourth client has a mistake in one field, every tenth has no record.
    draw = random.Random(5)
    name = lambda: "".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(4))
    people = [(name(), name(), dt.date(2015, 1, 1) + dt.timedelta(draw.randrange(1500)), draw.choice("MF")) for _ in range(400)]
    clients = []
    for i, (given, family, birth, sex) in enumerate(people):
        mistake = [lambda: (given[:4] + given[5:], family, birth, sex), lambda: (given, name(), birth, sex),
                   lambda: (given, family, None, sex), lambda: (given, family, birth.replace(year=birth.year + 1, day=1), None)]
        clients.append((i, *(mistake[i // 4 % 4]() if i % 4 == 0 else (given, family, birth, sex))))
    persons = spark.createDataFrame([(i, *p) for i, p in enumerate(people) if i % 10] + [(900, None, None, None, None)], "person_id long, " + RECORD)
    told = spark.createDataFrame([*clients, (900, None, None, None, None)], "client_id long, " + RECORD)
    links = {(r.client_id, r.person_id) for r in link_records(told, persons).collect()}
    assert all(c == p for c, p in links) and len(links) >= 0.97 * 360
    other = link_records(told.withColumn("client_id", 7000 - F.col("client_id")), persons.withColumn("person_id", F.col("person_id") * 31 % 1009))
    assert {(7000 - r.client_id, r.person_id) for r in other.collect()} == {(c, p * 31 % 1009) for c, p in links}


def test_equal_candidates_and_empty_tables_give_no_link(spark):
    child = ("tesha", "yarute", dt.date(2016, 1, 29), "F")
    clients = spark.createDataFrame([(1, *child)], "client_id long, " + RECORD)
    twice = spark.createDataFrame([(1, *child), (2, *child)], "person_id long, " + RECORD)
    assert link_records(clients, twice).count() == link_records(clients, twice.limit(0)).count() == link_records(clients.limit(0), twice).count() == 0
