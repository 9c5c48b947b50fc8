"""Pseudonymisation of the registry: id mapping, masked client metadata and documents,
remapped event references and hashed document ids.

Surrogates come from a secret-keyed hash (same secret, same output on any cluster
layout). Each step is a projection or an equi-join, so no per-client loop is needed.
The masked output keeps references joinable; it is pseudonymous, not anonymous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid.functions.json_edit import (
    document_members, edit_object, json_null, replace_first, replace_present, text_value, to_json_text,
)
from vaxgrid.functions.text import hash_id
from vaxgrid.functions.surrogates import surrogate_int, surrogate_timestamp_text, surrogate_uuid
from vaxgrid.operators.ranks import number_sorted
from vaxgrid.operators.relational import join_where_known
from vaxgrid.plans.document_views import newest_per_entity, view_client
from vaxgrid.sources.documents import current_documents, is_json_object, narrow_schema, parse_documents, read_doc_store
from vaxgrid.sources.sinks import overwrite_table
from vaxgrid.sources.tables import broadcast_checked, read_table
from vaxgrid.session import work_dir

SECRET_KEY = "vaxgrid.masking.secret"
BIRTH_START = "2014-01-10 00:00:00"
BIRTH_DAYS = 1546


def masking_secret(spark: SparkSession, secret: str | None) -> str:
    """``secret``, or else the one that the session's setting ``vaxgrid.masking.secret`` holds. There is no default:
    whoever knows the secret can recompute the id mapping."""
    secret = secret or spark.conf.get(SECRET_KEY, None)
    if not secret:
        raise ValueError(f"pass a secret or set {SECRET_KEY}")
    return secret


def client_id_mapping(parsed: DataFrame, secret: str) -> DataFrame:
    """Every distinct client entity id to a keyed version-4 uuid."""
    ids = (parsed.filter(F.col("doc_ok") & (F.col("type") == "Client") & F.col("baseEntityId").isNotNull())
           .select(F.col("baseEntityId").alias("original_id")).distinct())
    return ids.withColumn("generated_id", surrogate_uuid(secret, "entity", F.col("original_id")))


def client_id_mapping_query(spark: SparkSession, sf_dir: str, secret: str | None = None) -> DataFrame:
    secret = masking_secret(spark, secret)
    fields = narrow_schema({"type", "baseEntityId"}, set())
    return client_id_mapping(parse_documents(read_doc_store(spark, sf_dir), schema=fields), secret)


# A client has a first and a last name, so one of three different names is neither.
NAME_CHOICES = 3


def name_pool(names: DataFrame) -> tuple[DataFrame, int]:
    """Given names, one spelling each, numbered 0..n-1 with the names that follow as further ``choices``; and n."""
    name = F.trim("given_name")
    pool = names.filter(name != "").groupBy(F.lower(name).alias("_key")).agg(F.min(name).alias("pool_name"))
    numbered = number_sorted(pool, [F.col("pool_name")], "pool_idx").drop("_key")
    n = numbered.count()
    steps = F.explode(F.sequence(F.lit(0), F.lit(NAME_CHOICES - 1))).alias("step")
    choices = (numbered.select("pool_name", "pool_idx", steps)
               .groupBy(F.pmod(F.col("pool_idx") - 1 - F.col("step"), F.lit(max(n, 1))).alias("pool_idx"))
               .agg(F.sort_array(F.collect_list(F.struct("step", "pool_name"))).alias("choices")))
    return choices.select("pool_idx", F.col("choices.pool_name").alias("choices")), n


def _draw_name(rows: DataFrame, pool: DataFrame, n: int, secret: str, salt: str, out: str,
               avoid: list[str]) -> DataFrame:
    """Add ``out``: the first pool name from a keyed index on that is none of the client's own; NULL if there is none."""
    idx = F.pmod(surrogate_int(secret, salt, F.col("original_id"), 0, 2**40), F.lit(max(n, 1)))
    own = F.array(*[F.coalesce(F.lower(F.trim(c)), F.lit("")) for c in avoid])
    rows = rows.withColumn("pool_idx", idx).join(pool, "pool_idx", "left")
    allowed = F.filter("choices", lambda name: ~F.array_contains(own, F.lower(name)))
    return rows.withColumn(out, F.get(allowed, F.lit(0))).drop("pool_idx", "choices")


def mask_client_metadata(docs: DataFrame, mapping: DataFrame, names: DataFrame, secret: str) -> DataFrame:
    """Surrogate names, birth date, register id and uuids per current client; mother link remapped.

    If several documents share an entity id, the newest version speaks for it.
    """
    clients = newest_per_entity(view_client(docs), ["first_name", "last_name", "mother"]).withColumnRenamed(
        "base_entity_id", "original_id")
    pool, n = name_pool(names)
    pool = broadcast_checked(pool, max_rows=2_000_000)
    rows = clients.join(mapping.withColumnRenamed("generated_id", "base_entity_id"), "original_id", "left")
    mothers = mapping.select(F.col("original_id").alias("mother"), F.col("generated_id").alias("relational_id"))
    rows = join_where_known(rows, mothers, "mother", "original_id")
    rows = _draw_name(rows, pool, n, secret, "first", "masked_first", ["first_name", "last_name"])
    rows = _draw_name(rows, pool, n, secret, "last", "masked_last", ["first_name", "last_name"])
    key = F.col("original_id")
    return rows.select(
        "original_id", "base_entity_id",
        surrogate_uuid(secret, "clinical-uuid", key).alias("openmrs_uuid"),
        F.col("masked_first").alias("first_name"), F.col("masked_last").alias("last_name"),
        surrogate_timestamp_text(secret, "birth", key, BIRTH_START, BIRTH_DAYS).alias("birth_date"),
        surrogate_int(secret, "unique", key, 10_000_000, 99_999_999).cast("string").alias("unique_id"),
        "relational_id",
    )


def _inputs(spark: SparkSession, sf_dir: str):
    raw = read_doc_store(spark, sf_dir)
    parsed = parse_documents(raw)
    names = read_table(spark, sf_dir, "person_name", ["given_name"])
    return raw, parsed, names


def mask_client_metadata_query(spark: SparkSession, sf_dir: str, secret: str | None = None) -> DataFrame:
    secret = masking_secret(spark, secret)
    raw, parsed, names = _inputs(spark, sf_dir)
    return mask_client_metadata(current_documents(parsed), client_id_mapping(parsed, secret), names, secret)


# Client attributes given fresh random values: (key, kind, low, high) for digits, or uuid.
RANDOM_ATTRIBUTES = [
    ("Child_Register_Card_Number", "digits", 10_000_000, 99_999_999),
    ("Birth_Certificate", "digits", 10_000, 99_999),
    ("Father_NRC_Number", "digits", 100_000_000, 999_099_999),
    ("CHW_Phone_Number", "phone", 10_000_000, 99_999_999),
    ("Patient Image", "uuid", 0, 0),
    ("Home_Facility", "uuid", 0, 0),
    ("CHW_Name", "uuid", 0, 0),
]


def _attribute_values(secret: str, key) -> dict:
    out = {}
    for name, kind, low, high in RANDOM_ATTRIBUTES:
        if kind == "uuid":
            value = surrogate_uuid(secret, f"attr:{name}", key)
        else:
            digits = surrogate_int(secret, f"attr:{name}", key, low, high).cast("string")
            value = F.concat(F.lit("0"), digits) if kind == "phone" else digits
        out[name] = text_value(value)
    return out


def _as_maps(raw: DataFrame) -> DataFrame:
    """Store rows with the document parsed once into a member map, its type and entity id."""
    return raw.select("seq", "doc", document_members(F.col("doc")).alias("m")).select(
        "seq", "doc", "m",
        F.try_variant_get(F.col("m")["type"], "$", "string").alias("_kind"),
        F.try_variant_get(F.col("m")["baseEntityId"], "$", "string").alias("_entity"))


def _masked_client(m, secret: str):
    """Client member map with the masked values (columns of the joined metadata row) at their paths.

    A document without metadata, such as an old revision under another entity id, gets JSON nulls instead of names,
    dates and register ids.
    """
    attr_key = F.coalesce(F.col("original_id"), F.col("seq").cast("string"))
    mother = F.coalesce(F.col("relational_id").cast("variant"), json_null())
    return replace_present(m, {
        "baseEntityId": text_value(surrogate_uuid(secret, "entity", F.col("original_id"))),
        "birthdate": text_value(F.col("birth_date")),
        "firstName": text_value(F.col("first_name")),
        "lastName": text_value(F.col("last_name")),
        "identifiers": edit_object(m["identifiers"], {
            "OPENMRS_UUID": text_value(F.col("openmrs_uuid")),
            "M_ZEIR_ID": text_value(F.col("unique_id")),
            "ZEIR_ID": text_value(F.col("unique_id")),
        }),
        "relationships": edit_object(m["relationships"], {
            "mother": replace_first(F.try_variant_get(m["relationships"], "$.mother", "variant"), mother),
        }),
        "attributes": edit_object(m["attributes"], _attribute_values(secret, attr_key)),
    })


def _hashed_ids(m):
    old_id = F.try_variant_get(m["_id"], "$", "string")
    return replace_present(m, {"_id": text_value(hash_id(old_id)), "_rev": text_value(F.lit("1-version"))})


def mask_client_documents(raw: DataFrame, metadata: DataFrame, secret: str) -> DataFrame:
    """Every store row; parsable client documents carry the masked values at their paths."""
    rows = _as_maps(raw)
    client = F.coalesce(F.col("_kind") == "Client", F.lit(False))
    rows = join_where_known(rows.withColumn("original_id", F.when(client, F.col("_entity"))),
                            metadata.drop("base_entity_id"), "original_id", "seq")
    return rows.select("seq", F.when(client, to_json_text(_masked_client(F.col("m"), secret))).otherwise(F.col("doc"))
                       .alias("doc"))


def mask_client_documents_query(spark: SparkSession, sf_dir: str, secret: str | None = None) -> DataFrame:
    secret = masking_secret(spark, secret)
    raw, parsed, names = _inputs(spark, sf_dir)
    meta = mask_client_metadata(current_documents(parsed), client_id_mapping(parsed, secret), names, secret)
    return mask_client_documents(raw, meta, secret)


def remap_client_references(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every store row; event documents with a mapped ``baseEntityId`` point at the new id."""
    rows = _as_maps(raw)
    event = F.coalesce(F.col("_kind") == "Event", F.lit(False))
    rows = join_where_known(rows.withColumn("original_id", F.when(event, F.col("_entity"))), mapping, "original_id", "seq")
    edited = to_json_text(replace_present(F.col("m"), {"baseEntityId": text_value(F.col("generated_id"))}))
    return rows.select("seq", F.when(F.col("generated_id").isNotNull(), edited).otherwise(F.col("doc")).alias("doc"))


def remap_client_references_query(spark: SparkSession, sf_dir: str, secret: str | None = None) -> DataFrame:
    secret = masking_secret(spark, secret)
    raw, parsed, _ = _inputs(spark, sf_dir)
    return remap_client_references(raw, client_id_mapping(parsed, secret))


def mask_document_ids(raw: DataFrame) -> DataFrame:
    """Every store row; ``_id`` becomes its md5 and ``_rev`` becomes '1-version' where present."""
    rows = _as_maps(raw)
    return rows.select("seq", F.when(F.col("m").isNotNull(), to_json_text(_hashed_ids(F.col("m"))))
                       .otherwise(F.col("doc")).alias("doc"))


def pseudonymise_documents(raw: DataFrame, metadata: DataFrame, mapping: DataFrame, secret: str) -> DataFrame:
    """All three document rewrites in one parse: masked clients, remapped events, hashed ids.

    Client and event documents both look up their ``baseEntityId`` in one combined table
    (mapping plus masked metadata), so the store is shuffled once for the lookup.
    """
    lookup = mapping.join(metadata.drop("base_entity_id"), "original_id", "left").withColumnRenamed(
        "generated_id", "new_entity")
    rows = join_where_known(_as_maps(raw).withColumn("original_id", F.col("_entity")), lookup, "original_id", "seq")
    client = F.coalesce(F.col("_kind") == "Client", F.lit(False))
    event = F.coalesce(F.col("_kind") == "Event", F.lit(False)) & F.col("new_entity").isNotNull()
    m = F.col("m")
    step = (F.when(client, _masked_client(m, secret))
            .when(event, replace_present(m, {"baseEntityId": text_value(F.col("new_entity"))}))
            .otherwise(m))
    return rows.select("seq", F.when(m.isNotNull(), to_json_text(_hashed_ids(step))).otherwise(F.col("doc"))
                       .alias("doc"))


def mask_document_ids_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mask_document_ids(read_doc_store(spark, sf_dir))


def pseudonymise_registry(spark: SparkSession, sf_dir: str, secret: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Whole job: map ids, mask clients, remap events, hash document ids; the mapping is not kept.

    Writes the masked client metadata, without the original ids, and the document store; returns
    the store (seq, doc). Documents that can't be parsed can't be masked either and are left out.
    """
    secret = masking_secret(spark, secret)
    root = work_dir(spark, "pseudonymise", out_dir)
    raw, parsed, names = _inputs(spark, sf_dir)
    mapping = client_id_mapping(parsed, secret)
    meta = mask_client_metadata(current_documents(parsed), mapping, names, secret)
    overwrite_table(meta.drop("original_id"), f"{root}/client_metadata")
    readable = raw.filter(is_json_object(F.col("doc")))
    return overwrite_table(pseudonymise_documents(readable, meta, mapping, secret), f"{root}/doc_store")
