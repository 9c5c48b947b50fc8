"""Prepare a training corpus: filter, deduplicate, redact, mix and encode documents.

Every stage takes all that its predecessor kept. All but the last return the columns of
``documents``; what a stage returns is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid.llm.bpe import encoded, ranks_file
from vaxgrid.llm.mixing import draw_documents
from vaxgrid.llm.pii import redact_documents
from vaxgrid.llm.quality import keep_good_documents
from vaxgrid.llm.simhash import drop_near_duplicates
from vaxgrid.session import stage
from vaxgrid.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_documents(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source up to its target; a document taken twice stands twice."""
    return draw_documents(docs, [3, 1, 2])


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document as training shards store them, with a digest of the text they decode to."""
    return encoded(docs.select("doc_id", "source", "text"), ranks_file()).select(
        "doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("personal data", redacted_documents),
    ("source mix", mixed_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
