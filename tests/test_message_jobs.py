"""Message intake and id remapping against plain versions."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import functions as F

from vaxgrid.functions.json_text import replace_values, text_values
from vaxgrid.plans.masking import client_id_mapping_query
from vaxgrid.plans.message_masking import remap_message_references_job
from vaxgrid.streaming.jobs import stream_message_intake


def readable(body: str) -> bool:
    try:
        json.loads(body)
        return True
    except ValueError:
        return False


def test_intake_does_not_depend_on_order_batches_or_restarts(spark, test_data_root, scratch):
    log = spark.read.parquet(f"{test_data_root}/odd/messages.parquet")
    # Every tenth message is delivered once more, days later, and arrives in the first batch.
    late = log.filter("msg_id % 10 = 0").withColumn("received_at", F.expr("received_at + INTERVAL 3 DAYS")).withColumn("msg_id", -F.col("msg_id") - 1)
    rows, groups = late.unionByName(log).collect(), defaultdict(list)
    for r in rows:
        groups[r.channel, r.body].append(r.received_at)
    expected = defaultdict(lambda: [0, 0, 0])
    for (channel, body), times in groups.items():
        day = expected[channel, min(times).date()]
        day[0], day[1], day[2] = day[0] + 1, day[1] + len(times) - 1, day[2] + (not readable(body))
    source = f"{scratch}/in"
    late.coalesce(1).write.parquet(source)
    stream_message_intake(spark, source, f"{scratch}/out", None, 1)
    log.repartition(3).write.mode("append").parquet(source)
    found = stream_message_intake(spark, source, f"{scratch}/out", None, 2).collect()
    assert {(r.channel, r.day): [r.messages, r.repeats, r.unreadable] for r in found} == expected
    assert sum(r.messages + r.repeats for r in found) == len(rows)


def test_text_values_and_replacement():
    # Made-up bodies: an id as value, in lists, as key, in part of a text, escaped, and beside numbers to keep as they are.
    body = '{"id": "a", "a" : ["a", {"b":"xa"}, "\\u0061", 1.50, 1e999], "q": "\\"a\\""}'
    assert text_values(body) == ['"a"', "a", "xa"]
    assert replace_values(body, {"a": "NEW"}) == ('{"id": "NEW", "a" : ["NEW", {"b":"xa"}, "NEW", 1.50, 1e999], "q": "\\"a\\""}', 3)
    for bad in (None, "", "3", '"a"', '{"a":1,"a":2}', '[{"b":{"a":1,"\\u0061":2}}]', '{"a":1} x', '{"a":1', "[NaN]", "[" * 100_000):
        assert text_values(bad) is None


def test_no_client_id_is_left_in_any_message(spark, test_data_root, scratch):
    base = str(test_data_root / "odd")
    ids = {r.original_id: r.generated_id for r in client_id_mapping_query(spark, base).collect()}

    def mapped(value):
        if isinstance(value, dict):
            return {k: mapped(v) for k, v in value.items()}
        return [mapped(v) for v in value] if isinstance(value, list) else ids.get(value, value) if isinstance(value, str) else value

    out = {r.msg_id: r for r in remap_message_references_job(spark, base, out_dir=scratch).collect()}
    left = {r.msg_id for r in spark.read.parquet(f"{scratch}/unmasked/messages_left_out").collect()}
    rows = spark.read.parquet(f"{base}/messages.parquet").collect()
    assert len(out) + len(left) == len(rows) and not left & set(out)
    assert sum(r.replaced for r in out.values()) > 0
    for r in rows:
        if r.msg_id in out:
            assert json.loads(out[r.msg_id].body) == mapped(json.loads(r.body))
            assert not set(text_values(out[r.msg_id].body)) & set(ids)
