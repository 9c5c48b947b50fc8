"""Relational building blocks and file sources on tiny made-up inputs."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxgrid.operators import relational as R
from vaxgrid.sources.messages import read_sync_envelopes
from vaxgrid.sources.tables import conform_schema, list_image_files, read_name_pool


def test_demo_rows(spark):
    df = spark.createDataFrame([("biddemo", 1), (None, None), ("x", None)], "u string, f int")
    assert R.drop_demo_rows(df, "u", ["biddemo"]).count() == 2
    assert R.drop_demo_rows(df, "u", ["biddemo"], keep_null=False).count() == 1


def test_upsert(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "id int, v string")
    src = spark.createDataFrame([(1, "new"), (3, "add")], "id int, v string")
    assert sorted(map(tuple, R.upsert(target, src, ["id"]).collect())) == [(1, "new"), (2, "keep"), (3, "add")]


def test_conform_schema(spark):
    df = spark.createDataFrame([("5", "x")], "n string, extra string")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("missing", T.StringType())])
    (row,) = conform_schema(df, schema).collect()
    assert row.n == 5 and row.missing is None and conform_schema(df, schema).columns == ["n", "missing"]


def test_name_pool_is_numbered_from_one(spark, scratch):
    path = Path(scratch) / "names.csv"
    path.write_text("name\nAda\nBo\nCy\n")
    rows = sorted((r.id, r.name) for r in read_name_pool(spark, str(path)).collect())
    assert rows == [(1, "Ada"), (2, "Bo"), (3, "Cy")]


def test_image_listing(spark, scratch):
    for n in ["100001-1.jpg", "100002-2.PNG", "notes.txt"]:
        (Path(scratch) / n).write_bytes(b"x")
    got = sorted(r.base for r in list_image_files(spark, scratch).collect())
    assert got == ["100001-1", "100002-2"]


def test_envelope_files_accept_both_id_spellings(spark, scratch):
    # Made-up upload batch for the test.
    batch = {"clients": [{"id": "a", "revision": "1"}, {"_id": "b", "_rev": "2", "type": "Client"}]}
    (Path(scratch) / "batch.json").write_text(json.dumps(batch))
    rows = sorted((r.position, r.doc_id, r.revision) for r in read_sync_envelopes(spark, scratch, "clients").collect())
    assert rows == [(0, "a", "1"), (1, "b", "2")]


def test_active_rows(spark):
    df = spark.createDataFrame([("Event", "vit_a_1", 1), ("Client", "vitXa", 0), ("Event", "deworming_1", 1)],
                               "type string, f string, voided int")
    assert R.filter_active(df, include={"type": "Event"}).count() == 0
    assert R.filter_active(df, exclude={"f": ["vitXa"]}, voided_col=None).count() == 2


def test_json_field(spark):
    from vaxgrid.functions.json_edit import json_field

    df = spark.createDataFrame([('{"identifiers": {"EPI ID": "e1"}, "a": [1, 2]}',)], "doc string")
    row = df.select(json_field(F.col("doc"), '$.identifiers["EPI ID"]').alias("x"),
                    json_field(F.col("doc"), "$.a[1]", "bigint").alias("y")).first()
    assert row.x == "e1" and row.y == 2
