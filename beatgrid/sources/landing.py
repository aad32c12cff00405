"""Readers for the landing table and the bronze tables.

Each reader applies the declared schema, so a scan reads only the columns a
plan needs (Parquet column pruning) and filters on endpoint, run or status
reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.sources import schemas


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table_dir(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as it is stored."""
    return spark.read.parquet(_table_path(folder, name))


def read_responses(spark: SparkSession, folder: str, name: str = "responses") -> DataFrame:
    """The landing table of fetched responses, with its declared schema."""
    df = spark.read.schema(schemas.LANDING).parquet(_table_path(folder, name))
    return df.select(*[F.col(f.name) for f in schemas.LANDING.fields])


def read_bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A bronze table (all text columns), read with its declared schema."""
    schema = schemas.BRONZE[name]
    return spark.read.schema(schema).parquet(_table_path(folder, name))
