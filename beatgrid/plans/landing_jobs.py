"""Jobs that fill and maintain the landing table of fetched responses.

``ingest_files`` appends the records of saved response files; ``compact_landing``
keeps a copy of the table without repeated rows, divided by endpoint and day.
Both can be stopped at any point and run again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.functions import is_json_object
from beatgrid.session import fresh_folder, list_names, path_exists
from beatgrid.sources import read_responses
from beatgrid.sources.schemas import LANDING

REQUIRED = ("run_id", "endpoint", "request_key", "fetched_at", "landed_at")
_COMPACTED = T.StructType([*LANDING, T.StructField("copies", T.LongType()), T.StructField("fetch_date", T.DateType()),
                           T.StructField("merge", T.LongType())])
_PART = ["endpoint", "fetch_date"]
#: Folder with the names of merged files; Spark's readers pass over names with this first character.
_NOTED = "_merged_files"


def _digest(columns: list[str]) -> Column:
    """A SHA-256 of whole rows; null and the empty string differ."""
    return F.sha2(F.to_json(F.struct(*columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}), 256)


def append_new(rows: DataFrame, table: str) -> None:
    """Append each distinct row that the Parquet table doesn't hold yet; only digests of held rows are shuffled."""
    spark, new = rows.sparkSession, rows.dropDuplicates()
    if path_exists(spark, table):
        held = spark.read.schema(rows.schema).parquet(table).select(_digest(rows.columns).alias("digest"))
        new = new.withColumn("digest", _digest(rows.columns)).join(held, "digest", "left_anti").drop("digest")
    new.write.mode("append").option("compression", "zstd").parquet(table)


def ingest_files(spark: SparkSession, files: str, table: str, rejects: str) -> DataFrame:
    """Load files with one JSON record on each line into the landing table, and return that table.

    A line that isn't one complete JSON object, or lacks a required field, goes
    to ``rejects`` with its file. Records and rejects that are there already
    aren't added again, so a stopped load can be repeated.
    """
    lines = spark.read.text(files).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    record = F.when(is_json_object("line"), F.from_json("line", LANDING, {"timeZone": "UTC"}))
    # at most one record for each line; a filter on its fields would parse the line for each of them
    readable = F.filter(F.array(record), lambda r: reduce(and_, (r[name].isNotNull() for name in REQUIRED)))
    append_new(lines.select(F.inline(readable)), table)
    append_new(lines.where(F.size(readable) == 0), rejects)
    return spark.read.schema(LANDING).parquet(table)


def _finished_merges(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(n[6:]) for n in list_names(spark, table)
                  if n.startswith("merge=") and "_SUCCESS" in list_names(spark, f"{table}/{n}"))


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    """The compacted landing table, with ``copies`` (how often each row landed) and ``fetch_date``."""
    merges = _finished_merges(spark, table)
    if not merges:
        return spark.createDataFrame([], _COMPACTED).drop("merge")
    rows = spark.read.schema(_COMPACTED).option("basePath", table).parquet(*(f"{table}/merge={n}" for n in merges))
    newest = rows.groupBy(*_PART).agg(F.max("merge").alias("merge"))
    return rows.join(newest, [*_PART, "merge"]).select(*_COMPACTED.names[:-1])


def compact_landing(landing: DataFrame, table: str, files: Sequence[str] = ()) -> None:
    """Merge newly landed rows into the compacted table, one of all that are equal in every column.

    Only parts (endpoint and UTC fetch date) that the new rows fall into are
    written again. Each merge has a folder of its own, which counts once it is
    complete; readers take the newest state of every part. ``files`` are noted as
    merged by then; see ``compact_new_files``.
    """
    spark = landing.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    new = landing.select(*LANDING.names, F.lit(1).cast("bigint").alias("copies"), day.alias("fetch_date"))
    held = read_compacted(spark, table).join(new.select(*_PART).distinct(), _PART, "left_semi")
    merged = new.unionByName(held).groupBy(*LANDING.names, "fetch_date").agg(F.sum("copies").alias("copies"))
    started = [int(n[6:]) for n in list_names(spark, table) if n.startswith("merge=")]
    number = max(started, default=0) + 1
    if files:
        spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.parquet(f"{table}/{_NOTED}/merge={number}")
    # rebalancing gives each part few files and splits a part that is too large for one
    merged.hint("rebalance", *_PART).write.partitionBy(*_PART).parquet(f"{table}/merge={number}")


def compact_new_files(spark: SparkSession, source: str, table: str) -> int:
    """Merge the files of a landing table that no finished merge has read, and return how many there were.

    Files are told apart by their paths and must not change once they have
    landed. A repeated run finds nothing to do; after a stopped one the files count as new.
    """
    noted = [f"{table}/{_NOTED}/merge={n}" for n in _finished_merges(spark, table)
             if f"merge={n}" in list_names(spark, f"{table}/{_NOTED}")]
    merged = {r["file"] for r in spark.read.schema("file string").parquet(*noted).collect()} if noted else set()
    landed = [unquote(f) for f in spark.read.schema(LANDING).parquet(source).inputFiles()]
    new = sorted(set(landed) - merged)
    if new:
        reader = spark.read.schema(LANDING)
        if not any(f.endswith(source.rstrip("/")) for f in landed):  # a folder, which may name columns in its paths
            reader = reader.option("basePath", source)
        compact_landing(reader.parquet(*new), table, new)
    return len(new)


def compaction_summary(compacted: DataFrame) -> DataFrame:
    """For each part, the rows that landed, those kept, and the characters of the kept bodies."""
    return compacted.groupBy(*_PART).agg(
        F.sum("copies").alias("landed_rows"), F.count(F.lit(1)).alias("kept_rows"),
        F.coalesce(F.sum(F.length("body").cast("bigint")), F.lit(0)).alias("body_chars"))


def landing_compaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing table into a new folder and sum up its parts."""
    table = fresh_folder(spark, "landing_compaction")
    compact_landing(read_responses(spark, data_dir), table)
    return compaction_summary(read_compacted(spark, table))
