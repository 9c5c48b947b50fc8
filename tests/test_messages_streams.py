"""Message reshaping on made-up messages, and streams that equal the batch result after restarts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from vaxgrid.plans.messages import child_name_messages, contact_status_messages, unpack_sync_envelopes
from vaxgrid.streaming.jobs import stream_contact_status, stream_event_view
from vaxgrid.plans.document_views import view_event
from vaxgrid.sources.documents import load_current_documents
from vaxgrid.sources.tables import read_table

# Made-up messages for the test: a contact page with a missing and a non-boolean flag,
# a child list with and without full names, an upload with both id spellings, bad JSON.
MESSAGES = [
    (1, "contact_status", json.dumps({"results": [{"uuid": "a", "blocked": False, "stopped": True},
                                                  {"uuid": "b", "blocked": "yes"}]})),
    (2, "contact_status", "{broken"),
    (3, "child_names", json.dumps([{"child": {"firstName": "A", "lastName": "B"}},
                                   {"child": {"firstName": "C", "lastName": None, "fullName": "Full C"}},
                                   {"other": 1}, {"child": {"lastName": "D"}}])),
    (4, "sync_upload", json.dumps({"clients": [{"id": "x", "revision": "1", "type": "Client"}],
                                   "events": [{"_id": "y", "_rev": "2", "type": "Event", "eventType": "Vaccination"}]})),
]


def msgs(spark):
    return spark.createDataFrame(MESSAGES, "msg_id long, channel string, body string")


def test_contact_status(spark):
    rows = {(r.msg_id, r.position): r for r in contact_status_messages(msgs(spark)).collect()}
    assert set(rows) == {(1, 0), (1, 1)}
    assert rows[(1, 0)].blocked is False and rows[(1, 0)].stopped is True
    assert rows[(1, 1)].blocked is None and rows[(1, 1)].stopped is None
    assert json.loads(rows[(1, 1)].payload) == {"resonse": {"rapidproid": "b"}}
    assert json.loads(rows[(1, 0)].payload) == {"resonse": {"rapidproid": "a", "blocked": False, "stopped": True}}


def test_child_names(spark):
    (row,) = child_name_messages(msgs(spark)).collect()
    assert row.children == ["A B", "Full C", " D"] and row["count"] == 3


def test_envelopes(spark):
    rows = {(r.kind, r.position): r for r in unpack_sync_envelopes(msgs(spark)).collect()}
    assert rows[("client", 0)].doc_id == "x" and rows[("client", 0)].revision == "1"
    assert rows[("event", 0)].doc_id == "y" and rows[("event", 0)].event_type == "Vaccination"
    assert json.loads(rows[("event", 0)].doc)["_rev"] == "2"


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files ordered by ``key`` so a stream sees several batches."""
    (df.repartitionByRange(parts, key).sortWithinPartitions(key).write.mode("overwrite").parquet(folder))


def test_contact_stream_survives_restart(spark, test_data_root, scratch):
    base = str(test_data_root / "sf0.001")
    messages = read_table(spark, base, "messages")
    src = f"{scratch}/src"
    _split(messages.filter(F.col("msg_id") % 2 == 0), src, 3, "msg_id")
    out = f"{scratch}/out"
    stream_contact_status(spark, src, out, table=None, max_files=1)
    _split(messages.filter(F.col("msg_id") % 2 == 1), f"{src}/more", 2, "msg_id")
    spark.read.parquet(f"{src}/more").write.mode("append").parquet(src)
    got = stream_contact_status(spark, src, out, table=None, max_files=1)
    batch = contact_status_messages(messages)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_event_view_stream_equals_batch(spark, test_data_root, scratch):
    base = str(test_data_root / "sf0.001")
    store = read_table(spark, base, "doc_store")
    src = f"{scratch}/docs"
    # Documents arrive over four batches; revisions of one id may land in different batches.
    _split(store, src, 4, "seq")
    got = stream_event_view(spark, src, f"{scratch}/view", table=None, max_files=1)
    batch = view_event(load_current_documents(spark, base))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_dose_count_stream_equals_batch_across_restarts(spark, test_data_root, scratch):
    from vaxgrid.streaming.jobs import _dose_candidates, daily_dose_counts, stream_daily_dose_counts

    base = str(test_data_root / "sf0.001")
    store = read_table(spark, base, "doc_store")
    src = f"{scratch}/docs"
    _split(store.filter(F.col("seq") % 3 != 0), src, 3, "seq")
    out = f"{scratch}/doses"
    stream_daily_dose_counts(spark, src, out, table=None, max_files=1)
    # The rest arrives after a restart, including later revisions of documents already counted.
    _split(store.filter(F.col("seq") % 3 == 0), f"{scratch}/late", 2, "seq")
    spark.read.parquet(f"{scratch}/late").write.mode("append").parquet(src)
    got = stream_daily_dose_counts(spark, src, out, table=None, max_files=1)
    batch = daily_dose_counts(_dose_candidates(store))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_document_upserts_are_batch_independent(spark, test_data_root, scratch):
    from vaxgrid.streaming.jobs import stream_document_upserts

    base = str(test_data_root / "sf0.001")
    messages = read_table(spark, base, "messages")
    one = stream_document_upserts(spark, base, f"{scratch}/a")
    src = f"{scratch}/msgs"
    _split(messages, src, 4, "msg_id")
    many = stream_document_upserts(spark, base, f"{scratch}/b", table=None, max_files=1, source_dir=src)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)
