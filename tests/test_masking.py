"""Pseudonymisation laws on made-up client and event documents."""

from __future__ import annotations

import json
import re

from vaxgrid.plans.client_merge import point_to_kept
from vaxgrid.plans.masking import (
    client_id_mapping, mask_client_documents, mask_client_metadata, mask_document_ids,
    pseudonymise_registry, remap_client_references,
)
from vaxgrid.sources.documents import current_documents, parse_documents

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")

# Made-up documents for the test: two children (one with a mother in the store), a mother,
# an event of each child, an unparsable row and an unknown key with a boolean attribute.
DOCS = [
    (1, json.dumps({"_id": "c1", "_rev": "1-a", "type": "Client", "baseEntityId": "child-1", "firstName": "Ana",
                    "lastName": "Beta", "birthdate": "2019-01-01T00:00:00.000+02:00",
                    "identifiers": {"ZEIR_ID": "1-1", "OPENMRS_UUID": "u1"}, "relationships": {"mother": ["mom-1"]},
                    "attributes": {"Child_Register_Card_Number": "123", "inactive": False, "NRC_Number": "keep"},
                    "extra": {"nested": [1, 2]}})),
    (2, json.dumps({"_id": "c2", "type": "Client", "baseEntityId": "child-2", "firstName": "Cleo",
                    "relationships": {"mother": ["nobody"]}})),
    (3, json.dumps({"_id": "m1", "type": "Client", "baseEntityId": "mom-1", "firstName": "Dora", "lastName": "Eps"})),
    (4, json.dumps({"_id": "e1", "_rev": "2-x", "type": "Event", "baseEntityId": "child-1", "obs": []})),
    (5, json.dumps({"_id": "e2", "type": "Event", "baseEntityId": "stranger"})),
    (6, '{"_id": "broken",'),
]
NAMES = [("Fay",), ("Gus",), ("Hal",), ("Ana",), ("  ",), (None,)]


def frames(spark):
    raw = spark.createDataFrame(DOCS, "seq long, doc string")
    names = spark.createDataFrame(NAMES, "given_name string")
    return raw, parse_documents(raw), names


def test_mapping_laws(spark):
    raw, parsed, _ = frames(spark)
    m1 = {r.original_id: r.generated_id for r in client_id_mapping(parsed, "s1").collect()}
    m1b = {r.original_id: r.generated_id for r in client_id_mapping(parsed.repartition(3), "s1").collect()}
    m2 = {r.original_id: r.generated_id for r in client_id_mapping(parsed, "s2").collect()}
    assert set(m1) == {"child-1", "child-2", "mom-1"}
    assert m1 == m1b and m1 != m2
    assert all(UUID4.match(v) for v in m1.values())
    assert len(set(m1.values())) == len(m1) and not set(m1.values()) & set(m1)


def test_metadata_and_documents(spark):
    raw, parsed, names = frames(spark)
    mapping = client_id_mapping(parsed, "s1")
    meta = mask_client_metadata(current_documents(parsed), mapping, names, "s1")
    rows = {r.original_id: r for r in meta.collect()}
    ids = {r.original_id: r.generated_id for r in mapping.collect()}
    assert len(rows) == 3
    assert rows["child-1"].relational_id == ids["mom-1"] and rows["child-2"].relational_id is None
    assert rows["child-1"].first_name in {"Fay", "Gus", "Hal"}
    assert re.match(r"^\d{8}$", rows["child-1"].unique_id)
    assert re.match(r"^20(1[4-8])-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z$", rows["child-1"].birth_date)

    docs = {r.seq: r.doc for r in mask_client_documents(raw, meta, "s1").collect()}
    d1 = json.loads(docs[1])
    assert d1["baseEntityId"] == ids["child-1"] and d1["relationships"]["mother"] == [ids["mom-1"]]
    assert d1["identifiers"]["ZEIR_ID"] == rows["child-1"].unique_id == d1["identifiers"].get("ZEIR_ID")
    assert "M_ZEIR_ID" not in d1["identifiers"]
    assert d1["attributes"]["inactive"] is False and d1["attributes"]["NRC_Number"] == "keep"
    assert re.match(r"^\d{8}$", d1["attributes"]["Child_Register_Card_Number"])
    assert d1["extra"] == {"nested": [1, 2]}
    assert json.loads(docs[2])["relationships"]["mother"] == [None]
    assert "lastName" not in json.loads(docs[2])
    assert docs[4] == DOCS[3][1] and docs[6] == DOCS[5][1]


def test_remap_and_hash_ids(spark):
    raw, parsed, _ = frames(spark)
    mapping = client_id_mapping(parsed, "s1")
    ids = {r.original_id: r.generated_id for r in mapping.collect()}
    docs = {r.seq: r.doc for r in remap_client_references(raw, mapping).collect()}
    assert json.loads(docs[4])["baseEntityId"] == ids["child-1"]
    assert docs[5] == DOCS[4][1] and docs[1] == DOCS[0][1]
    hashed = {r.seq: r.doc for r in mask_document_ids(raw).collect()}
    import hashlib
    e1 = json.loads(hashed[4])
    assert e1["_id"] == hashlib.md5(b"e1").hexdigest() and e1["_rev"] == "1-version"
    assert "_rev" not in json.loads(hashed[2]) and hashed[6] == DOCS[5][1]


def test_one_pass_equals_three_steps(spark):
    from vaxgrid.plans.masking import pseudonymise_documents

    raw, parsed, names = frames(spark)
    mapping = client_id_mapping(parsed, "s1")
    meta = mask_client_metadata(current_documents(parsed), mapping, names, "s1")
    stepwise = mask_document_ids(remap_client_references(mask_client_documents(raw, meta, "s1"), mapping))
    one_pass = pseudonymise_documents(raw, meta, mapping, "s1")
    a = {r.seq: (json.loads(r.doc) if r.seq != 6 else r.doc) for r in stepwise.collect()}
    b = {r.seq: (json.loads(r.doc) if r.seq != 6 else r.doc) for r in one_pass.collect()}
    assert a == b


def test_no_original_survives_the_whole_job(spark, tmp_path):
    # Made-up people: an old revision under another entity id, a client without one, and one whose names are in the pool.
    docs = [
        {"_id": "a", "type": "Client", "serverVersion": 1, "baseEntityId": "id-before", "firstName": "Quintus", "lastName": "Rao"},
        {"_id": "a", "type": "Client", "serverVersion": 2, "baseEntityId": "id-after", "firstName": "Quintus", "lastName": "Rao"},
        {"_id": "b", "type": "Client", "firstName": "Zelda", "lastName": "Zorn"},
        *[{"_id": f"p{i}", "type": "Client", "baseEntityId": f"pool-{i}", "firstName": "fay", "lastName": "Gus "} for i in range(20)],
        {"_id": "e", "type": "Event", "baseEntityId": "id-after"},
    ]
    raw = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(docs)], "seq long, doc string")
    raw.write.parquet(str(tmp_path / "doc_store.parquet"))
    names = [("Fay",), ("FAY",), ("Gus",), ("Hal",)]
    spark.createDataFrame(names, "given_name string").write.parquet(str(tmp_path / "person_name.parquet"))
    out = str(tmp_path / "out")
    store = {r.seq: json.loads(r.doc) for r in pseudonymise_registry(spark, str(tmp_path), "s1", out).collect()}
    metadata = spark.read.parquet(f"{out}/client_metadata")
    text = json.dumps(list(store.values())) + " ".join(map(str, metadata.collect()))
    assert not [w for w in ("Quintus", "Rao", "Zelda", "Zorn", "id-before", "id-after", "pool-") if w in text]
    assert all(store[i][k] == "Hal" for i in range(3, 23) for k in ("firstName", "lastName"))
    assert store[23]["baseEntityId"] == store[1]["baseEntityId"] and "original_id" not in metadata.columns
    assert {i for i, d in store.items() if "baseEntityId" not in d} == {2}


def test_rewrites_leave_unparsable_rows_alone_and_reach_repeated_keys(spark):
    raw, _, _ = frames(spark)
    names = spark.createDataFrame([("Fay",), ("Gus",), ("Hal",), ("Kim",)], "given_name string")
    # Made-up rows: text behind an object, two objects, and a client whose name and id stand twice.
    broken = [(11, '{"_id":"x","type":"Client","baseEntityId":"child-1"} junk'), (12, '{"_id":"e","type":"Event","baseEntityId":"child-1"},{}')]
    twice = (13, '{"_id":"c3","type":"Client","baseEntityId":"old","firstName":"Ana","firstName":"Ida","baseEntityId":"child-3"}')
    raw = raw.unionByName(spark.createDataFrame([*broken, twice], raw.schema))
    parsed = parse_documents(raw)
    mapping = client_id_mapping(parsed, "s1")
    meta = mask_client_metadata(current_documents(parsed), mapping, names, "s1")
    for masked in (mask_client_documents(raw, meta, "s1"), remap_client_references(raw, mapping), mask_document_ids(raw),
                   point_to_kept(raw, spark.createDataFrame([("child-1", "child-2")], "merged_id string, kept_id string"))):
        rows = {r.seq: r.doc for r in masked.collect()}
        assert [(seq, rows[seq]) for seq, _ in broken] == broken
    client = {r.seq: r.doc for r in mask_client_documents(raw, meta, "s1").collect()}[13]
    assert not any(old in client for old in ("Ana", "Ida", "old", "child-3"))
