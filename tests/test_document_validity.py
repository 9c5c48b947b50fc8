"""Which store rows count as documents, and whole jobs on tables stored as folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vaxgrid.operators.graph import connected_components
from vaxgrid.plans.masking import pseudonymise_registry
from vaxgrid.plans.messages import link_photo_files_job, unpack_sync_envelopes_job
from vaxgrid.sources.documents import narrow_schema, parse_documents
from vaxgrid.streaming.jobs import stream_contact_status
from vaxgrid.plans.messages import contact_status_messages_query

# Deliberately broken documents, made up for this test.
DOCUMENTS = [
    ('{"_id":"a","type":"Event"}', True), (' \n{"_id":"a"} ', True), ("", False), ("  ", False), (None, False), ("[1]", False),
    ('{"_id":"a"} tail', False), ('{"_id":"a"}]', False), ('{"_id":"a"}}', False), ('{"_id":"a"},{"_id":"b"}', False),
    ('{"_id":"a",}', False), ('{"_id":"a"', False), ('{"_id":"a"}, "b": 1', False), ("3", False),
    ('{"_id":"a","type":"Event","obs":"x","relationships":{"mother":"m"}}', True),
]


@pytest.mark.parametrize("fields", [None, {"type"}])
def test_validity_does_not_depend_on_the_members_read(spark, fields):
    raw = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(DOCUMENTS)], "seq long, doc string")
    parsed = parse_documents(raw, schema=narrow_schema(fields, set())) if fields else parse_documents(raw)
    rows = {r.seq: r for r in parsed.collect()}
    assert [rows[i].doc_ok for i in range(len(DOCUMENTS))] == [ok for _, ok in DOCUMENTS]
    odd = rows[len(DOCUMENTS) - 1]
    assert odd["_id"] == "a" and odd["type"] == "Event" and (fields or odd["obs"] is None)


def test_long_chain_is_one_component(spark):
    order = [1, *range(300, 1, -1)]
    edges = spark.createDataFrame([*zip(order, order[1:]), (900, 900)], "src long, dst long")
    found = {r.component: r["count"] for r in connected_components(edges).groupBy("component").count().collect()}
    assert found == {1: 300, 900: 1}


@pytest.fixture(scope="module")
def folder_tables(spark, test_data_root, tmp_path_factory):
    """The smallest tables, each written again as a folder of part files."""
    base = str(tmp_path_factory.mktemp("tables"))
    for name in ("messages", "doc_store", "person", "person_name", "patient_identifier"):
        spark.read.parquet(f"{test_data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


def test_stream_reads_a_folder_table(spark, folder_tables, scratch):
    streamed = stream_contact_status(spark, folder_tables, scratch)
    assert streamed.count() == contact_status_messages_query(spark, folder_tables).count() > 0


def test_message_jobs_write_their_side_tables(spark, folder_tables, scratch):
    unpack_sync_envelopes_job(spark, folder_tables, scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert set(r.channel for r in bad.select("channel").distinct().collect()) <= {"sync_upload", "stock_upload"}
    changed = link_photo_files_job(spark, folder_tables, scratch)
    before = spark.read.parquet(f"{folder_tables}/person.parquet").select(F.explode("attributes")).count()
    after = spark.read.parquet(f"{scratch}/person_attribute")
    assert after.count() == before + changed.filter("is_new").count()
    assert after.join(changed, ["person_id", "person_attribute_type_id", "value"], "left_semi").count() >= changed.count()


def test_pseudonymised_store_holds_no_original_name_or_id(spark, folder_tables, scratch):
    masked = pseudonymise_registry(spark, folder_tables, "test", scratch)
    assert "original_id" not in spark.read.parquet(f"{scratch}/client_metadata").columns
    ids = parse_documents(spark.read.parquet(f"{folder_tables}/doc_store.parquet")).filter("doc_ok AND type = 'Client'")
    new = parse_documents(masked)
    assert new.filter("type = 'Client'").count() > 0
    assert new.join(ids.select("baseEntityId").distinct(), "baseEntityId", "left_semi").count() == 0
    assert new.filter("type = 'Event'").join(new.filter("type = 'Client'").select("baseEntityId"), "baseEntityId", "left_semi").count() > 0
