"""Which columns identify a row in the clinical tables, to choose keys for joins, upserts and duplicate checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxgrid.operators.keys import minimal_keys
from vaxgrid.sources.tables import read_table

CLINICAL_TABLES = ("location", "provider", "team_member", "concept_name", "person", "person_name", "patient_identifier", "encounter", "obs")


def discover_table_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(table_name, key_columns) of every minimal key of each clinical table."""
    found = [(name, key) for name in CLINICAL_TABLES for key in minimal_keys(read_table(spark, base_dir, name))]
    return spark.createDataFrame(found, "table_name string, key_columns array<string>")
