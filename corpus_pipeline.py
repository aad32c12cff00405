"""Prepare a text corpus for training: clean, deduplicate, redact and pack ``documents``.

``run(spark, folder)`` applies ``STAGES`` in order to the table ``documents`` of
a folder. Each stage takes ``(spark, docs, folder)`` and returns a DataFrame,
which is written before the next stage reads it; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.llm import copies, credentials, linerules, queries, simhash
from beatgrid.session import fresh_folder


def counted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that fail the line rules, and documents that are poor or lose too much."""
    return counted(linerules.clean_documents(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of the documents with equal content."""
    return copies.drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return counted(credentials.redact(docs))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into training sequences; one row for each piece."""
    return queries.packed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("simhash near-dedup", near_dedup),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage; the others are written below the session's checkpoint folder."""
    docs = queries.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        done = fresh_folder(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(done)
        docs = spark.read.parquet(done)
    return docs
