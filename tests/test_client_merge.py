"""Merging duplicate clients rewrites references and sets the merged documents aside."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from vaxgrid.operators.relational import join_where_known
from vaxgrid.plans.client_merge import merge_duplicate_clients_job


def client(doc_id: str, entity: str, created: str, version: int = 1, mother: str | None = "mom", first: str = "Ada") -> dict:
    # Made-up people.
    return {"_id": doc_id, "type": "Client", "baseEntityId": entity, "serverVersion": version, "firstName": first, "lastName": "Obi",
            "birthdate": "2019-02-03T00:00:00.000+02:00", "gender": "Female", "dateCreated": created,
            "relationships": {"mother": [mother]}}


def test_merge_writes_both_parts_of_the_store(spark, tmp_path):
    docs = [client("c1", "kept", "2019-03-01T08:00:00.000Z"),
            client("c2", "again", "2019-05-01T08:00:00.000Z", first="Old name"),
            client("c2", "again", "2019-05-01T08:00:00.000Z", version=2, first="\tADA "),
            client("c3", "cousin", "2019-05-01T08:00:00.000Z", mother="other"),
            client("c4", "orphan", "2019-05-01T08:00:00.000Z", mother=None),
            client("c5", "grandchild", "2019-05-01T08:00:00.000Z", mother="again", first="Eve"),
            {"_id": "e1", "type": "Event", "baseEntityId": "again", "extra": [1, {"a": None}]},
            {"_id": "e2", "type": "Event", "baseEntityId": "kept"}]
    rows = [(i, json.dumps(d)) for i, d in enumerate(docs)] + [(99, "{broken")]
    spark.createDataFrame(rows, "seq long, doc string").write.parquet(str(tmp_path / "doc_store.parquet"))
    out = str(tmp_path / "out")
    merged = merge_duplicate_clients_job(spark, str(tmp_path), out).collect()
    assert [tuple(r) for r in merged] == [("again", "kept", 1)]
    store = {r.seq: r.doc for r in spark.read.parquet(f"{out}/doc_store").collect()}
    aside = {r.seq: r.doc for r in spark.read.parquet(f"{out}/merged_documents").collect()}
    given = dict(rows)
    assert aside == {1: given[1], 2: given[2]}
    assert json.loads(store.pop(6)) == docs[6] | {"baseEntityId": "kept"}
    assert json.loads(store.pop(5)) == docs[5] | {"relationships": {"mother": ["kept"]}}
    assert store == {k: v for k, v in given.items() if k not in (1, 2, 5, 6)}


def test_rows_without_a_key_match_nothing(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, None)], "id long, k string")
    hashed = rows.select(F.xxhash64("id").cast("string").alias("k"), F.lit("wrong").alias("v"))
    lookup = hashed.union(spark.createDataFrame([("a", "x")], "k string, v string"))
    found = join_where_known(rows, lookup, "k", "id")
    assert sorted(tuple(r) for r in found.select("id", "v").collect()) == [(1, "x"), (2, None), (3, None), (4, None)]
