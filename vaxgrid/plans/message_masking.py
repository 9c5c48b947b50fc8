"""Point the client ids in the message log to the masked clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid.functions.json_text import json_replace_values, json_text_values
from vaxgrid.plans.masking import client_id_mapping_query
from vaxgrid.session import stage, work_dir
from vaxgrid.sources.sinks import overwrite_table
from vaxgrid.sources.tables import read_table


def remap_message_references(messages: DataFrame, mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages (msg_id, body, replaced) with every client id in them replaced, and those left out.

    An id counts wherever it is a whole text value, at any depth. Messages that are not a JSON object or array, or that
    hold a key twice, may hide an id and are left out. The ids of all messages are looked up in one join.
    """
    read = stage(messages.select("msg_id", "body", json_text_values("body").alias("values")), "message_values")
    found = (read.select("msg_id", F.explode("values").alias("original_id")).join(mapping, "original_id")
             .groupBy("msg_id").agg(F.collect_list(F.struct(F.col("original_id").alias("old"), F.col("generated_id").alias("new"))).alias("new_ids")))
    edited = (read.filter("values IS NOT NULL").select("msg_id", "body").join(found, "msg_id", "left")
              .select("msg_id", json_replace_values("body", "new_ids").alias("edited")))
    left_out = read.filter("values IS NULL").select("msg_id", "body")
    return edited.select("msg_id", F.col("edited.text").alias("body"), "edited.replaced"), left_out


def remap_message_references_job(spark: SparkSession, base_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Whole job: write the remapped messages, and apart from them, for staff with access only, those left out."""
    root = work_dir(spark, "remap_messages", out_dir)
    messages = read_table(spark, base_dir, "messages", ["msg_id", "body"])
    remapped, left_out = remap_message_references(messages, client_id_mapping_query(spark, base_dir, secret))
    overwrite_table(left_out, f"{root}/unmasked/messages_left_out")
    return overwrite_table(remapped, f"{root}/masked/messages")
