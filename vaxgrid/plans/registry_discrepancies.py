"""Fields in which the document store and the clinical records disagree about the same person, for correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid.functions.dates import wall_clock_date
from vaxgrid.functions.text import normalize_gender
from vaxgrid.plans.clinical import child_register_ids
from vaxgrid.plans.document_views import view_client_query
from vaxgrid.session import work_dir
from vaxgrid.sources.sinks import overwrite_table
from vaxgrid.sources.tables import read_table

FIELDS = ["first_name", "last_name", "birth_date", "gender", "zeir_id"]


def _name(text: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def _comparable(key: str, first: str, last: str, birth: Column, gender: str, register: str) -> list[Column]:
    """``key`` and the compared fields as a struct in one common form; empty text becomes NULL."""
    values = [_name(F.col(first)), _name(F.col(last)), birth.cast("string"), normalize_gender(F.col(gender)), F.trim(register)]
    return [F.col(key), F.struct(*[F.nullif(v, F.lit("")).alias(f) for f, v in zip(FIELDS, values)]).alias("fields")]


def registry_discrepancies(clients: DataFrame, persons: DataFrame, names: DataFrame, identifiers: DataFrame) -> DataFrame:
    """(client_id, person_id, field, client_value, person_value) where both sides have a value and these differ.

    A client document belongs to the person whose uuid is its entity id. A person goes by a valid name before a voided one,
    then by the preferred and the newest. Case and spacing of names don't count, accents do; unreadable dates are missing.
    """
    rank = F.struct((F.col("voided") == 0).alias("valid"), F.coalesce(F.col("preferred") == 1, F.lit(False)).alias("preferred"),
                    "person_name_id")
    current = names.groupBy("person_id").agg(F.max_by(F.struct("given_name", "family_name"), rank).alias("name"))
    known = (persons.join(current, "person_id", "left")
             .join(child_register_ids(identifiers, live_only=True).withColumnRenamed("patient_id", "person_id"), "person_id", "left")
             .select(F.col("uuid").alias("base_entity_id"),
                     *_comparable("person_id", "name.given_name", "name.family_name", F.col("birthdate").cast("date"), "gender", "zeir_id")))
    told = clients.select("base_entity_id", *_comparable(
        "client_id", "first_name", "last_name", wall_clock_date(F.col("birth_date")), "gender", "zeir_id"))
    differences = F.array(*[
        F.when(F.col(f"c.fields.{f}") != F.col(f"p.fields.{f}"),
               F.struct(F.lit(f).alias("field"), F.col(f"c.fields.{f}").alias("client_value"), F.col(f"p.fields.{f}").alias("person_value")))
        for f in FIELDS])
    return (told.alias("c").join(known.alias("p"), "base_entity_id")
            .select("client_id", "person_id", F.inline(F.array_compact(differences))))


def registry_discrepancies_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: replace the list of fields to correct."""
    found = registry_discrepancies(
        view_client_query(spark, base_dir),
        read_table(spark, base_dir, "person", ["person_id", "uuid", "birthdate", "gender"]),
        read_table(spark, base_dir, "person_name", ["person_name_id", "person_id", "given_name", "family_name", "preferred", "voided"]),
        read_table(spark, base_dir, "patient_identifier",
                   ["patient_identifier_id", "patient_id", "identifier", "identifier_type", "voided"]))
    return overwrite_table(found, f"{work_dir(spark, 'registry_discrepancies', out_dir)}/registry_discrepancies")
