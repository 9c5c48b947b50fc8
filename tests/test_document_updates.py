"""Incremental updates against a full evaluation of the document store."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from vaxgrid.plans.document_updates import current_document_table, read_view, update_document_views
from vaxgrid.plans.document_views import VIEW_ORDER, all_views
from vaxgrid.sources.documents import current_documents, parse_documents
from vaxgrid.sources.keyed_table import BUCKET, VERSION, KeyedTable
from vaxgrid.sources.tables import read_table


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_views_equal_a_full_refresh_and_only_changed_buckets_are_written(spark, test_data_root, scratch):
    raw = read_table(spark, str(test_data_root / "sf0.001"), "doc_store", ["seq", "doc"])
    border = raw.agg(F.percentile("seq", F.lit(0.99))).first()[0]
    update_document_views(spark, raw.filter(F.col("seq") <= border), scratch, buckets=32)
    second = update_document_views(spark, raw, scratch, buckets=32)
    changed = raw.filter(F.col("seq") > border).count()
    assert {r.buckets_written for r in second.collect()} <= set(range(1, changed + 1)) and changed < 100
    full = all_views(current_documents(parse_documents(raw)))
    table = current_document_table(spark, scratch, 32)
    for name in ("event", "client", "vaccination_obs", "growth_monitoring"):
        assert rows(read_view(table, name)) == rows(full[name])
    assert {r.view_name: r.row_count for r in second.collect()} == {name: full[name].count() for name in VIEW_ORDER}
    third = update_document_views(spark, raw, scratch, buckets=32).collect()
    assert {(r.view_name, r.row_count) for r in third} == {(r.view_name, r.row_count) for r in second.collect()}
    assert {r.buckets_written for r in third} == {0}


def test_document_that_leaves_a_view_is_gone_from_it(spark, scratch):
    # Made-up documents: a vaccination that turns out to be a death, and a late copy of an old revision.
    doc = lambda seq, version, kind: (seq, json.dumps({"_id": "e1", "type": "Event", "eventType": kind, "serverVersion": version}))
    store = [doc(1, 5, "Vaccination"), (2, "{broken")]
    update_document_views(spark, spark.createDataFrame(store, "seq long, doc string"), scratch)
    table = current_document_table(spark, scratch)
    assert read_view(table, "vaccination").count() == 1
    store += [doc(3, 6, "Death"), doc(4, 4, "Vaccination")]
    update_document_views(spark, spark.createDataFrame(store, "seq long, doc string"), scratch)
    assert read_view(table, "vaccination").count() == 0 and read_view(table, "death_event").count() == 1
    assert [r.seq for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [2]


def test_merges_are_repeatable_and_survive_an_interruption(spark, scratch):
    table = KeyedTable(spark, scratch, spark.createDataFrame([], "id string, n int, x string").schema, "id", ("n",), 4)
    frame = lambda data: spark.createDataFrame(data, "id string, n int, x string")
    assert table.read().count() == 0
    table.merge(frame([("a", 1, "old"), ("b", None, "none"), ("a", 2, "new"), (None, 9, "no key")]), 0)
    before = rows(table.read())
    assert {(r.id, r.x) for r in table.read().collect()} == {("a", "new"), ("b", "none")}
    # What an interrupted merge leaves: rows of the next version, but no log of it.
    frame([("a", 99, "half")]).withColumn(BUCKET, F.lit(0)).write.partitionBy(BUCKET).parquet(f"{scratch}/rows/{VERSION}=2")
    assert rows(table.read()) == before
    assert table.merge(frame([("a", 99, "again")]), 0) == [] and rows(table.read()) == before
    table.merge(frame([("a", 3, "newest"), ("b", 0, "known")]), 1)
    assert {(r.id, r.x) for r in table.read().collect()} == {("a", "newest"), ("b", "known")} and table.applied() == 1
