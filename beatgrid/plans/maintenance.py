"""Incremental maintenance of the keyed artist tables as extraction runs land.

Both tables are versioned folders below a root: each merge adds version
``v=<n+1>`` next to the one it read. The run ids merged so far are part of a
version, so a restarted merge skips exactly the runs that it already applied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.operators import history, reach
from beatgrid.session import list_names, move_folder

CURRENT_SCHEMA = (
    "artist_id string, name string, popularity int, genres array<string>, followers bigint, "
    "url string, run_id bigint, last_fetched_at timestamp, first_seen_at timestamp, fetches bigint"
)
HISTORY_SCHEMA = (
    "artist_id string, name string, popularity int, genres array<string>, followers bigint, "
    "valid_from timestamp, valid_to timestamp, is_current boolean"
)
# when a profile of the artist was last seen, changed or not
STORED_HISTORY_SCHEMA = f"{HISTORY_SCHEMA}, last_seen timestamp"


class VersionedTable:
    """A table stored as numbered versions, each with the ids of the runs merged into it.

    A version is written aside and then renamed to its number, so a stop at any
    point leaves the last one as it was, and rows and run ids always agree.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def version(self) -> int | None:
        found = [int(n[2:]) for n in list_names(self.spark, self.root) if n.startswith("v=")]
        return max(found, default=None)

    def _read(self, part: str, schema: str) -> DataFrame | None:
        v = self.version()
        return None if v is None else self.spark.read.schema(schema).parquet(f"{self.root}/v={v}/{part}")

    def read(self) -> DataFrame | None:
        return self._read("rows", self.schema)

    def merged_runs(self) -> DataFrame | None:
        return self._read("runs", "run_id bigint")

    def commit(self, df: DataFrame, runs: DataFrame) -> int:
        nxt, aside = (self.version() or 0) + 1, f"{self.root}/_new_{uuid.uuid4().hex}"
        done = self.merged_runs()
        runs = runs.select("run_id") if done is None else runs.select("run_id").unionByName(done)
        df.write.parquet(f"{aside}/rows")
        runs.distinct().write.parquet(f"{aside}/runs")
        move_folder(self.spark, aside, f"{self.root}/v={nxt}")
        return nxt


def _new_profiles(profiles: DataFrame, table: VersionedTable) -> DataFrame:
    done = table.merged_runs()
    return profiles if done is None else profiles.join(done.distinct(), "run_id", "left_anti")


def upsert_current_profiles(spark: SparkSession, profiles: DataFrame, root: str) -> DataFrame:
    """Merge profiles of runs not merged yet into the current-artist table.

    New artist ids are inserted; an existing row changes only for a newer
    profile (fetched later, or the same time and a greater run); counts and
    first-seen times accumulate. Merging runs in any order, or a run twice,
    gives the same table.
    """
    table = VersionedTable(spark, root, CURRENT_SCHEMA)
    fresh = _new_profiles(profiles, table)
    merged = history.merge_current_profiles(table.read(), fresh)
    table.commit(merged, fresh)
    return table.read()


def merge_genre_reach(spark: SparkSession, facts: DataFrame, root: str) -> DataFrame:
    """Add the facts of runs not merged yet to the stored artist sketches, and return those.

    Only the stored sketches are read again, not the facts of earlier runs.
    """
    table = VersionedTable(spark, root, reach.REACH_SCHEMA)
    fresh = _new_profiles(facts, table)
    table.commit(reach.merged_reach(table.read(), fresh), fresh)
    return table.read()


def extend_profile_history(spark: SparkSession, profiles: DataFrame, root: str) -> DataFrame:
    """Close open versions and append new ones for profiles of runs not merged yet.

    Per artist, a new profile equal to the open version extends it; a different
    one closes it (``valid_to`` = the new profile's fetch time) and opens a new
    version. Profiles no newer than the last one seen of an artist (late
    landings) can split a version; for those artists the history is rebuilt
    from ``profiles`` (which must then hold all of their profiles).
    """
    table = VersionedTable(spark, root, STORED_HISTORY_SCHEMA)
    fresh = _new_profiles(profiles, table)
    old = table.read()
    if old is None:
        table.commit(_with_last_seen(history.artist_profile_history(fresh), fresh), fresh)
        return table.read().drop("last_seen")
    open_v = old.where("is_current").select("artist_id", "last_seen")
    first_new = fresh.groupBy(F.col("request_id").alias("artist_id")).agg(
        F.min("fetched_at").alias("first_new"))
    late = first_new.join(open_v, "artist_id").where(F.col("first_new") <= F.col("last_seen")) \
        .select("artist_id")
    touched = first_new.select("artist_id")
    # artists with only newer profiles: the open version is the starting point
    ordered = old.join(late, "artist_id", "left_anti").join(touched, "artist_id", "left_semi")
    seed = ordered.where("is_current").select(
        F.col("artist_id").alias("request_id"), F.lit(None).cast("bigint").alias("run_id"),
        F.col("valid_from").alias("fetched_at"), "name", "popularity", "genres", "followers")
    fresh_cols = fresh.select("request_id", "run_id", "fetched_at", "name", "popularity",
                              "genres", "followers")
    appended = history.artist_profile_history(
        seed.unionByName(fresh_cols.join(late.withColumnRenamed("artist_id", "request_id"),
                                         "request_id", "left_anti")))
    closed = ordered.where(~F.col("is_current"))
    # late artists: rebuild from every profile given
    rebuilt = history.artist_profile_history(
        profiles.join(late.withColumnRenamed("artist_id", "request_id"), "request_id", "left_semi"))
    untouched = old.join(touched, "artist_id", "left_anti")
    changed = closed.drop("last_seen").unionByName(appended).unionByName(rebuilt)
    seen = profiles.select("request_id", "fetched_at").unionByName(
        open_v.select(F.col("artist_id").alias("request_id"), F.col("last_seen").alias("fetched_at")))
    table.commit(untouched.unionByName(_with_last_seen(changed, seen)), fresh)
    return table.read().drop("last_seen")


def _with_last_seen(versions: DataFrame, profiles: DataFrame) -> DataFrame:
    last = profiles.groupBy(F.col("request_id").alias("artist_id")).agg(F.max("fetched_at").alias("last_seen"))
    return versions.join(last, "artist_id", "left")
