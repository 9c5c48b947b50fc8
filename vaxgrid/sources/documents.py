"""The JSON document store: parse once against a declared schema.

``doc_store(seq, doc)`` holds one raw JSON text per row. Documents are parsed with
``from_json`` against ``DOCUMENT_SCHEMA``; every scalar is read as text, so strings
keep their stored spelling and numbers and booleans keep their JSON spelling.
Rows that are not JSON objects go to a rejects frame.
The store is append-only: the current state keeps, per ``_id``, the highest numeric
``serverVersion`` (missing counts as lowest), ties to the highest ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxgrid.sources.tables import read_table

S = T.StringType()

OBS_SCHEMA = T.StructType([
    T.StructField("fieldType", S),
    T.StructField("fieldDataType", S),
    T.StructField("fieldCode", S),
    T.StructField("parentCode", S),
    T.StructField("formSubmissionField", S),
    T.StructField("values", T.ArrayType(S)),
    T.StructField("set", T.ArrayType(S)),
    T.StructField("humanReadableValues", T.ArrayType(S)),
])

ADDRESS_SCHEMA = T.StructType([
    T.StructField("addressType", S),
    T.StructField("addressFields", T.MapType(S, S)),
])

_SCALARS = [
    "_id", "_rev", "type", "baseEntityId", "serverVersion", "version",
    "firstName", "middleName", "lastName", "gender", "birthdate", "birthdateApprox",
    "deathdate", "deathdateApprox", "dateCreated", "dateEdited",
    "eventType", "entityType", "eventDate", "formSubmissionId", "providerId", "locationId", "duration",
]

DOCUMENT_SCHEMA = T.StructType(
    [T.StructField(n, S) for n in _SCALARS]
    + [
        T.StructField("identifiers", T.MapType(S, S)),
        T.StructField("attributes", T.MapType(S, S)),
        T.StructField("relationships", T.MapType(S, T.ArrayType(S))),
        T.StructField("addresses", T.ArrayType(ADDRESS_SCHEMA)),
        T.StructField("obs", T.ArrayType(OBS_SCHEMA)),
    ]
)

# Put behind each text before parsing. The parser stops at the end of a value, so only if this is read as the second
# of two values was the text one value and nothing else.
END = "~end~"


def is_json_value(text: Column) -> Column:
    """True if the whole text is one JSON value and nothing else; false for NULL.

    The parser stops at the end of a value, so the text is put inside an array and inside an
    object: what follows a first value can close one of them, but not both.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    whole = F.json_object_keys(F.concat(F.lit('{"_":'), text, F.lit("}"))) == F.array(F.lit("_"))
    return F.coalesce(alone & whole, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True if the whole text is one JSON object and nothing else; false for NULL."""
    return F.coalesce(_starts_object(text), F.lit(False)) & is_json_value(text)


def _starts_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def has_text_id() -> Column:
    """True if a parsed document's ``_id`` is a JSON text. Only ids that read like a number or the like need a look at ``doc``."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("doc"), "$._id", "variant"))
    other = F.col("_id").rlike(r"^(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|[\[{].*)$")
    return F.when(other, kind == "STRING").otherwise(F.col("_id").isNotNull())


def read_doc_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw store rows. Parsing JSON is the costly step, so when the files give fewer
    splits than the session has cores, rows are spread round-robin before parsing."""
    raw = read_table(spark, base_dir, "doc_store", ["seq", "doc"])
    cores = spark.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        raw = raw.repartition(cores)
    return raw


def narrow_schema(fields: set[str], obs_fields: set[str]) -> T.StructType:
    """The document schema restricted to ``fields`` (and, inside ``obs``, to ``obs_fields``).

    Parsing against a narrower schema skips the other members; malformed text is still
    rejected because the parser reads through every member it skips.
    """
    keep = set(fields) | {"_id", "serverVersion"}
    out = []
    for f in DOCUMENT_SCHEMA.fields:
        if f.name not in keep:
            continue
        if f.name == "obs":
            obs = T.StructType([e for e in OBS_SCHEMA.fields if e.name in obs_fields])
            out.append(T.StructField("obs", T.ArrayType(obs)))
        else:
            out.append(f)
    return T.StructType(out)


def parse_documents(raw: DataFrame, keep_text: bool = False, schema: T.StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """One row per store row: ``seq``, ``doc_ok`` (the whole text is a JSON object) and the document fields.

    Whether a row counts does not depend on ``schema``; a member of another shape than declared is NULL.

    ``sv`` is the numeric ``serverVersion`` (NULL when missing or not a whole number).
    With ``keep_text`` the raw ``doc`` column is kept as well. ``schema`` may be a
    ``narrow_schema`` when only some members are needed.
    """
    both = T.ArrayType(T.StructType([*schema.fields, T.StructField(END, S)]))
    values = F.from_json(F.concat(F.lit("["), F.col("doc"), F.lit(f',{{"{END}":""}}]')), both)
    alone = (F.size("values") == 2) & F.get("values", F.lit(1))[END].isNotNull() & _starts_object(F.col("doc"))
    ok = F.col("doc_ok")
    out = raw.select("seq", "doc", values.alias("values")).select(
        "seq",
        F.coalesce(alone, F.lit(False)).alias("doc_ok"),
        *[F.get("values", F.lit(0))[f.name].alias(f.name) for f in schema.fields],
        *([F.col("doc")] if keep_text else []),
    )
    return out.withColumn("sv", F.when(ok, F.expr("try_cast(serverVersion AS BIGINT)")))


def current_documents(parsed: DataFrame) -> DataFrame:
    """Reduce parsed store rows to the winning revision per ``_id``.

    One shuffle on ``_id``; the rank-1 filter lets the optimizer insert a partial
    per-group limit before that shuffle.
    """
    w = Window.partitionBy("_id").orderBy(
        F.coalesce(F.col("sv"), F.lit(-(2**63))).desc(), F.col("seq").desc()
    )
    return (
        parsed.filter(F.col("doc_ok") & F.col("_id").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Store rows whose text is not a JSON object."""
    return parsed.filter(~F.col("doc_ok")).select("seq")


def load_current_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_documents(parse_documents(read_doc_store(spark, base_dir)))
