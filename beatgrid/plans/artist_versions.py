"""The artist table as it stood after any of the latest merged runs.

Every merge adds, for the artists that a run touched, their row as of that
run's version. A version is read as the newest row of each artist up to it, so
storing one costs as much as the run changed, not a copy of the table.

Below the table's root lie folders ``merge=<n>``, with ``rows`` and ``runs``
(the version of each run), and ``base=<v>``, the whole table as of version
``v``. Versions before the greatest base have expired. Expiry only adds a base:
files that readers may still have open stay until the storage's own retention
removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatgrid.operators import history
from beatgrid.plans.maintenance import CURRENT_SCHEMA
from beatgrid.session import list_names, move_folder

KEEP = 5
_ROWS = f"{CURRENT_SCHEMA}, version bigint"
_RUNS = "run_id bigint, version bigint"


class ArtistVersions:
    """A stored artist table with one readable version for each merged run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self, kind: str) -> list[int]:
        names = list_names(self.spark, self.root)
        return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{kind}="))

    def _merged(self, part: str, schema: str) -> DataFrame:
        folders = [f"{self.root}/merge={n}/{part}" for n in self._numbers("merge")]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _oldest(self) -> int:
        return max(self._numbers("base"), default=1)

    def runs(self) -> DataFrame:
        """Every merged run with its version."""
        return self._merged("runs", _RUNS)

    def kept(self) -> DataFrame:
        """The runs whose versions can be read."""
        return self.runs().where(F.col("version") >= self._oldest())

    def _as_of(self, version: int) -> DataFrame:
        rows, base = self._merged("rows", _ROWS), max(self._numbers("base"), default=None)
        if base is not None:
            rows = rows.where(F.col("version") > base).unionByName(
                self.spark.read.schema(_ROWS).parquet(f"{self.root}/base={base}"))
        columns = [c for c in rows.columns if c not in ("artist_id", "version")]
        newest = rows.where(F.col("version") <= version).groupBy("artist_id").agg(
            F.max_by(F.struct(*columns), "version").alias("row"))
        return newest.select("artist_id", "row.*")

    def merge(self, profiles: DataFrame, runs: DataFrame) -> int:
        """Merge the runs that aren't merged yet and return how many there were.

        ``runs`` has ``run_id`` and ``last_at``, the order in which they merge;
        ``profiles`` the rows of ``artist_profiles``. All new versions are made at
        once: an artist's rows are summed up run by run, on top of its current row.
        """
        last = self.runs().agg(F.max("version")).first()[0] or 0
        fresh = runs.join(self.runs(), "run_id", "left_anti").select(
            "run_id", (F.row_number().over(Window.orderBy("last_at", "run_id")) + last).cast("bigint").alias("version"))
        aside = f"{self.root}/_new_{uuid.uuid4().hex}"
        fresh.coalesce(1).write.parquet(f"{aside}/runs")
        fresh = self.spark.read.schema(_RUNS).parquet(f"{aside}/runs")
        count = fresh.count()
        if count:
            found = profiles.join(fresh, "run_id")
            state = history.profile_state(found.withColumn("at", F.col("version")), "at")
            if last:
                held = history.table_as_state(self._as_of(last)).withColumn("at", F.lit(last).cast("bigint"))
                state = state.unionByName(held.join(state.select("artist_id").distinct(), "artist_id", "left_semi"))
            by_run = history.merge_profile_state(state, "at")
            until = Window.partitionBy("artist_id").orderBy("at")
            summed = by_run.select("artist_id", "at", F.max("latest").over(until).alias("latest"),
                                   F.min("first_seen_at").over(until).alias("first_seen_at"),
                                   F.sum("fetches").over(until).alias("fetches")).where(F.col("at") > last)
            history.current_profile_table(summed, "at").withColumnRenamed("at", "version").write.parquet(f"{aside}/rows")
            move_folder(self.spark, aside, f"{self.root}/merge={max(self._numbers('merge'), default=0) + 1}")
        return count

    def expire(self, keep: int = KEEP) -> None:
        """Keep the latest ``keep`` versions; older ones can't be read from then on."""
        if keep < 1:
            raise ValueError("at least one version must be kept")
        oldest = (self.runs().agg(F.max("version")).first()[0] or 0) - keep + 1
        if oldest > self._oldest():
            aside = f"{self.root}/_new_{uuid.uuid4().hex}"
            self._as_of(oldest).withColumn("version", F.lit(oldest).cast("bigint")).write.parquet(aside)
            move_folder(self.spark, aside, f"{self.root}/base={oldest}")

    def read(self, run_id: int | None = None) -> DataFrame:
        """The table as it stood after a run, by default that of the oldest kept version."""
        oldest = self._oldest()
        wanted = F.col("version") == oldest if run_id is None else F.col("run_id") == run_id
        found = self.runs().where(wanted).first()
        if found is None:
            if run_id is None:
                raise LookupError("no run has been merged yet")
            raise LookupError(f"run {run_id} has not been merged")
        if found["version"] < oldest:
            raise LookupError(f"the version of run {run_id} has expired")
        table = self._as_of(found["version"])
        return table.select(F.lit(found["run_id"]).cast("bigint").alias("as_of_run"), *history.CURRENT_PROFILE_COLUMNS)
