"""The inbound message log: raw JSON bodies by channel, parsed into variants.

Bodies are parsed with ``try_parse_json`` so each message keeps its exact JSON types
(a boolean stays a boolean, a missing key stays missing) and unparsable bodies give NULL.
The same functions serve batch reads and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid.sources.tables import read_table

MESSAGE_COLUMNS = ["msg_id", "received_at", "channel", "source", "body"]


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "messages", MESSAGE_COLUMNS)


def body(col: str = "body") -> Column:
    return F.try_parse_json(F.col(col))


def json_kind(v: Column) -> Column:
    """The JSON kind of a variant: OBJECT, ARRAY, STRING, BOOLEAN, ... (NULL for SQL NULL)."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    return F.coalesce(json_kind(v) == F.lit("OBJECT"), F.lit(False))


def bool_field(v: Column, path: str) -> Column:
    """A boolean member, NULL when missing or not a JSON boolean."""
    member = F.try_variant_get(v, path, "variant")
    return F.when(json_kind(member) == F.lit("BOOLEAN"), F.try_variant_get(member, "$", "boolean"))


def channel(messages: DataFrame, *names: str) -> DataFrame:
    return messages.filter(F.col("channel").isin(*names))


def validation_claims(messages: DataFrame) -> DataFrame:
    """(msg_id, kind, id) for each id a device claims in a sync validation request."""
    v = body()
    reqs = channel(messages, "sync_validate").select("msg_id", v.alias("v")).filter(is_object(F.col("v")))
    out = None
    for key, kind in [("clients", "client"), ("events", "event")]:
        ids = reqs.select("msg_id", F.explode(F.try_variant_get("v", f"$.{key}", "array<variant>")).alias("e"))
        part = ids.filter(json_kind(F.col("e")) == "STRING").select(
            "msg_id", F.lit(kind).alias("kind"), F.try_variant_get("e", "$", "string").alias("id"))
        out = part if out is None else out.unionByName(part)
    return out


def read_sync_envelopes(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Unpack upload batch files (one JSON envelope per file) into rows of one kind.

    ``kind`` is 'clients', 'events' or 'stocks'. Each element keeps its JSON text in ``doc``
    and its id under either spelling (``_id``/``id``, ``_rev``/``revision``).
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file"), body("value").alias("v"))
    items = files.select("file", F.posexplode(F.try_variant_get("v", f"$.{kind}", "array<variant>"))
                         .alias("position", "e"))

    def text(p: str) -> Column:
        return F.try_variant_get("e", p, "string")

    return items.select(
        "file", F.col("position").cast("int").alias("position"),
        F.coalesce(text("$._id"), text("$.id")).alias("doc_id"),
        F.coalesce(text("$._rev"), text("$.revision")).alias("revision"),
        text("$.type").alias("doc_type"), F.to_json("e").alias("doc"))
