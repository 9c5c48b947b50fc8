"""Message reshaping: contact-status payloads, child full names, upload envelopes,
stock upload merges and photo file linking. Every function is a plain DataFrame
transformation, so the streaming jobs reuse them unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid import codes
from vaxgrid.sources.messages import body, bool_field, channel, is_object, json_kind, read_messages
from vaxgrid.sources.sinks import overwrite_table
from vaxgrid.sources.tables import read_table
from vaxgrid.session import work_dir

PAYLOAD_KEY = "resonse"


def contact_status_messages(messages: DataFrame, wrapper_key: str = PAYLOAD_KEY) -> DataFrame:
    """One row per contact in each contact-status page, with a JSON payload for the registry."""
    pages = channel(messages, "contact_status").select("msg_id", body().alias("v"))
    results = F.try_variant_get("v", "$.results", "array<variant>")
    rows = pages.filter(is_object(F.col("v"))).select("msg_id", F.posexplode(results).alias("position", "e"))
    rows = rows.select(
        "msg_id", F.col("position").cast("int").alias("position"),
        F.try_variant_get("e", "$.uuid", "string").alias("rapidproid"),
        bool_field(F.col("e"), "$.blocked").alias("blocked"),
        bool_field(F.col("e"), "$.stopped").alias("stopped"),
    )
    payload = F.to_json(F.struct(F.struct("rapidproid", "blocked", "stopped").alias(wrapper_key)))
    return rows.withColumn("payload", payload)


def contact_status_failures(messages: DataFrame) -> DataFrame:
    """Contact-status messages whose body does not parse."""
    return channel(messages, "contact_status").filter(body().isNull())


def child_name_messages(messages: DataFrame) -> DataFrame:
    """Per message, each child's full name (default: first + ' ' + last) in array order."""
    v = body()
    msgs = channel(messages, "child_names").select("msg_id", v.alias("v")).filter(
        json_kind(F.col("v")) == F.lit("ARRAY"))
    items = F.try_variant_get("v", "$", "array<variant>")
    with_child = F.filter(items, lambda e: json_kind(F.try_variant_get(e, "$.child", "variant")) == F.lit("OBJECT"))
    names = F.transform(with_child, lambda e: F.coalesce(
        F.try_variant_get(e, "$.child.fullName", "string"),
        F.concat(F.coalesce(F.try_variant_get(e, "$.child.firstName", "string"), F.lit("")), F.lit(" "),
                 F.coalesce(F.try_variant_get(e, "$.child.lastName", "string"), F.lit("")))))
    return msgs.select("msg_id", names.alias("children")).withColumn("count", F.size("children").cast("int"))


def child_name_failures(messages: DataFrame) -> DataFrame:
    return channel(messages, "child_names").filter(body().isNull())


ENVELOPE_KINDS = [("clients", "client"), ("events", "event"), ("stocks", "stock")]


def unpack_sync_envelopes(messages: DataFrame) -> DataFrame:
    """One row per client, event or stock document inside upload batches."""
    uploads = channel(messages, "sync_upload", "stock_upload").select("msg_id", body().alias("v")).filter(
        is_object(F.col("v")))
    parts = [
        uploads.select("msg_id", F.lit(kind).alias("kind"),
                       F.posexplode(F.try_variant_get("v", f"$.{key}", "array<variant>")).alias("position", "e"))
        for key, kind in ENVELOPE_KINDS
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])

    def text(path: str):
        return F.try_variant_get("e", path, "string")

    return rows.select(
        "msg_id", "kind", F.col("position").cast("int").alias("position"),
        F.coalesce(text("$._id"), text("$.id")).alias("doc_id"),
        F.coalesce(text("$._rev"), text("$.revision")).alias("revision"),
        text("$.type").alias("doc_type"), text("$.baseEntityId").alias("base_entity_id"),
        text("$.eventType").alias("event_type"), F.to_json("e").alias("doc"),
    )


def upload_failures(messages: DataFrame) -> DataFrame:
    """Upload messages whose body does not parse as an object (quarantined)."""
    return channel(messages, "sync_upload", "stock_upload").filter(~is_object(body()))


def unpack_sync_envelopes_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: set aside upload messages that do not parse, and return the documents of the others."""
    messages = read_messages(spark, sf_dir)
    overwrite_table(upload_failures(messages), f"{work_dir(spark, 'uploads', out_dir)}/quarantine")
    return unpack_sync_envelopes(messages)


STOCK_FIELDS = [("type", "string"), ("providerid", "string"), ("vaccine_type_id", "string"),
                ("transaction_type", "string"), ("value", "bigint"), ("date_created", "bigint"),
                ("to_from", "string"), ("date_updated", "bigint"), ("version", "bigint")]
MERGED_STOCK_COLUMNS = ["_id", "_rev"] + [n for n, _ in STOCK_FIELDS]


def ingest_stock_uploads(stock: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Merge uploaded stock documents into the stock table: replace by id, insert new ids."""
    uploads = envelopes.filter((F.col("kind") == "stock") & F.col("doc_id").isNotNull())
    latest = (uploads.groupBy("doc_id")
              .agg(F.max_by(F.struct("revision", "doc"), F.struct("msg_id", "position")).alias("w")))
    v = F.parse_json(F.col("w.doc"))
    new_rows = latest.select(
        F.col("doc_id").alias("_id"), F.col("w.revision").alias("_rev"),
        *[F.try_variant_get(v, f"$.{name}", kind).alias(name) for name, kind in STOCK_FIELDS])
    kept = stock.distinct().select(*MERGED_STOCK_COLUMNS).join(
        latest.select(F.col("doc_id").alias("_id")), "_id", "left_anti")
    return kept.unionByName(new_rows)


def ingest_stock_uploads_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: write the merged stock table as a new version and return it."""
    root = work_dir(spark, "stock_merge", out_dir)
    merged = ingest_stock_uploads(read_table(spark, sf_dir, "stock"),
                                  unpack_sync_envelopes(read_messages(spark, sf_dir)))
    return overwrite_table(merged, f"{root}/stock")


def photo_files(messages: DataFrame) -> DataFrame:
    """(file_name, base) for uploaded photos ending .jpg or .png in any case."""
    name = F.try_variant_get(body(), "$.fileName", "string")
    files = channel(messages, "image_upload").select(name.alias("file_name")).filter(
        F.lower("file_name").rlike(r"\.(jpg|png)$"))
    return files.select("file_name", F.regexp_replace("file_name", r"(?i)\.(jpg|png)$", "").alias("base")).distinct()


def link_photo_files(files: DataFrame, identifiers: DataFrame, persons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(photo attributes after the upsert, unmatched files).

    A file matches the patients whose identifier equals its base name. A person with a
    photo attribute keeps the lowest attribute id and takes the new file name; others
    get a new attribute row. The greatest file name wins per person.
    """
    ids = identifiers.select(F.col("identifier").alias("base"), F.col("patient_id").alias("person_id")).distinct()
    matched = files.join(ids, "base", "inner")
    best = matched.groupBy("person_id").agg(F.max("file_name").alias("value"))
    photos = (persons.select("person_id", F.explode("attributes").alias("a"))
              .filter(F.col("a.person_attribute_type_id") == codes.ATTR_PHOTO)
              .groupBy("person_id").agg(F.min("a.person_attribute_id").alias("person_attribute_id")))
    rows = best.join(photos, "person_id", "left").select(
        "person_id", "person_attribute_id", F.lit(codes.ATTR_PHOTO).cast("bigint").alias("person_attribute_type_id"),
        "value", F.col("person_attribute_id").isNull().alias("is_new"))
    unmatched = files.join(ids, "base", "left_anti").select("file_name")
    return rows, unmatched


def person_attributes_with_photos(persons: DataFrame, rows: DataFrame) -> DataFrame:
    """All person attributes after the upsert of ``rows``: (person_id, the attribute's fields)."""
    flat = persons.select("person_id", F.explode("attributes").alias("a")).select("person_id", "a.*")
    new = rows.select("person_id", F.col("person_attribute_id").alias("_id"), F.col("value").alias("_value"))
    changed = (flat.join(new, (flat.person_id == new.person_id) & (F.col("person_attribute_id") == F.col("_id")), "left")
               .withColumn("value", F.coalesce("_value", "value")).drop(new.person_id).drop("_id", "_value"))
    inserted = rows.filter("is_new").select("person_id", "person_attribute_id", "person_attribute_type_id", "value")
    return changed.unionByName(inserted.withColumn("voided", F.lit(0)), allowMissingColumns=True)


def link_photo_files_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: write all person attributes with the photos updated or added, and the unmatched file names.

    Returns the photo attributes that changed or were added.
    """
    root = work_dir(spark, "photo_links", out_dir)
    persons = read_table(spark, sf_dir, "person", ["person_id", "attributes"])
    rows, unmatched = link_photo_files(
        photo_files(read_messages(spark, sf_dir)),
        read_table(spark, sf_dir, "patient_identifier", ["identifier", "patient_id"]), persons)
    unmatched.write.mode("overwrite").parquet(f"{root}/unmatched_files")
    rows = overwrite_table(rows, f"{root}/photo_attributes")
    overwrite_table(person_attributes_with_photos(persons, rows), f"{root}/person_attribute")
    return rows


def contact_status_messages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return contact_status_messages(read_messages(spark, sf_dir))


def child_name_messages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return child_name_messages(read_messages(spark, sf_dir))
