"""Streaming jobs that watch requests: unanswered searches, the times of retries, and bursts of fetching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatgrid.functions import json_elements
from beatgrid.operators.responses import FETCH_KEY, MICROS_PER_SECOND, REQUEST_IDENTITY, retryable_flag, usable_flag
from beatgrid.session import path_exists
from beatgrid.sources.schemas import NAMED
from beatgrid.streaming import upsert_log
from beatgrid.streaming.jobs import _folders, _landing, _run, landing_stream

# ------------------------------------------------------- unanswered searches

SEARCH_SCHEMA = "run_id bigint, name string, artist_id string, fetched_at timestamp, landed_at timestamp"
ANSWER_SCHEMA = "run_id bigint, artist_id string, fetched_at timestamp, landed_at timestamp"


def found_searches(landed: DataFrame) -> DataFrame:
    """Every fetched search that found an artist."""
    first = F.get(json_elements("body", "artists.items", NAMED), 0)["id"]
    return landed.where((F.col("endpoint") == "search") & usable_flag()).select(
        "run_id", F.col("request_key").alias("name"), first.alias("artist_id"), "fetched_at", "landed_at").where(
        F.col("artist_id") != "")


def fetched_profiles(landed: DataFrame) -> DataFrame:
    """Every fetched profile, without its content."""
    return landed.where((F.col("endpoint") == "artist") & usable_flag()).select(
        "run_id", F.col("request_key").alias("artist_id"), "fetched_at", "landed_at")


def _limit(landed_at: str, wait_minutes: int):
    return F.timestamp_micros(F.unix_micros(landed_at) + wait_minutes * 60 * MICROS_PER_SECOND)


def unanswered(searches: DataFrame, profiles: DataFrame, wait_minutes: int = 60) -> DataFrame:
    """The searches, once each, whose run fetched no profile of the artist afterwards that landed in time."""
    asked = searches.distinct().withColumn("limit", _limit("landed_at", wait_minutes))
    given = profiles.select("run_id", "artist_id", F.col("fetched_at").alias("given_at"), F.col("landed_at").alias("there_at"))
    late = asked.join(given, (asked["run_id"] == given["run_id"]) & (asked["artist_id"] == given["artist_id"])
                      & (F.col("given_at") >= F.col("fetched_at")) & (F.col("there_at") <= F.col("limit")), "left_anti")
    return late.drop("limit")


def stream_unanswered_searches(spark: SparkSession, source: str, table: str, checkpoint: str, wait_minutes: int = 60,
                               max_files_per_trigger: int | None = None, available_now: bool = True,
                               file_pattern: str | None = None):
    """List each search whose artist's profile did not land within ``wait_minutes``.

    A search is judged once, by the first micro-batch that has rows landed after
    its time is up; landing files must arrive in landing-time order. Searches are kept
    by landing day and profiles by run, so a batch reads only the open days and the
    runs that they belong to. A replayed batch writes the same rows again.
    """
    base = table.rstrip("/")
    logs = {n: f"{base}/{n}" for n in ("searches", "profiles", "latest", "alerts")}

    def sink(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        day = F.to_date("landed_at").alias("day")
        upsert_log.write_batch(found_searches(batch).select("*", day), logs["searches"], batch_id, ["day"])
        upsert_log.write_batch(fetched_profiles(batch), logs["profiles"], batch_id, ["run_id"])
        upsert_log.write_batch(batch.agg(F.max("landed_at").alias("landed_at")), logs["latest"], batch_id)
        latest = upsert_log.read_log(s, logs["latest"], "landed_at timestamp").agg(
            F.max(F.when(F.col("batch_id") < batch_id, F.col("landed_at"))).alias("before"),
            F.max(F.when(F.col("batch_id") <= batch_id, F.col("landed_at"))).alias("now")).first()
        if latest["now"] is None:
            return
        limit, before = _limit("landed_at", wait_minutes), F.lit(latest["before"]).cast("timestamp")
        due = limit < F.lit(latest["now"])
        if latest["before"] is not None:
            open_day = F.date_sub(F.to_date(before), wait_minutes // 1440 + 1)
            due &= (F.col("batch_id") == batch_id) | ((F.col("day") >= open_day) & (limit >= before))
        asked = upsert_log.read_log(s, logs["searches"], f"{SEARCH_SCHEMA}, day date").where(
            (F.col("batch_id") <= batch_id) & due).drop("day", "batch_id")
        runs = [r[0] for r in asked.select("run_id").distinct().collect()]
        given = upsert_log.read_log(s, logs["profiles"], ANSWER_SCHEMA).where(
            (F.col("batch_id") <= batch_id) & F.col("run_id").isin(runs))
        upsert_log.write_batch(unanswered(asked, given, wait_minutes), logs["alerts"], batch_id)

    columns = ["run_id", "endpoint", "request_key", "status", "body", "fetched_at", "landed_at"]
    stream = landing_stream(spark, source, max_files_per_trigger, file_pattern).select(*columns)
    return _run(stream.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_unanswered_searches(spark: SparkSession, table: str) -> DataFrame:
    path = f"{table.rstrip('/')}/alerts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SEARCH_SCHEMA)
    return upsert_log.read_log(spark, path, SEARCH_SCHEMA).drop("batch_id").distinct()


# ------------------------------------------------------------ retry schedule

RETRY_SCHEMA = ("endpoint string, request_key string, market string, page_offset bigint, failures bigint, "
                "last_failed_at timestamp")


def retry_state(landed: DataFrame) -> DataFrame:
    """Per request over all runs, its latest fetch and how many in a row failed in a way that may pass.

    ``failures`` is 0 when the latest fetch did not. The state of a request is
    the set of its fetch times, each with its outcome: a fetch that lands late
    can end or join two series of failures, so none can be forgotten.
    """
    outcome = F.struct("fetched_at", retryable_flag().alias("retryable"))
    state = landed.groupBy(*REQUEST_IDENTITY).agg(F.collect_set(outcome).alias("fetches"))
    failed = F.filter("fetches", lambda f: f["retryable"])["fetched_at"]
    passed = F.array_max(F.array_except(F.col("fetches.fetched_at"), F.array_distinct(failed)))
    return state.select(
        *REQUEST_IDENTITY, F.size(F.filter(failed, lambda t: passed.isNull() | (t > passed))).cast("bigint").alias("failures"),
        F.array_max("fetches.fetched_at").alias("last_failed_at"))


def retry_schedule(state: DataFrame, first_minutes: int = 1, most_minutes: int = 24 * 60) -> DataFrame:
    """When to send each failing request again: the delay doubles with every further failure, up to a limit."""
    doubled = F.lit(first_minutes * 60 * MICROS_PER_SECOND) * F.pow(F.lit(2.0), F.col("failures") - 1)
    delay = F.least(doubled, F.lit(float(most_minutes * 60 * MICROS_PER_SECOND))).cast("bigint")
    return state.where("failures > 0").select(
        *REQUEST_IDENTITY, "failures", "last_failed_at",
        F.timestamp_micros(F.unix_micros("last_failed_at") + delay).alias("next_retry_at"))


def stream_retry_schedule(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          file_pattern: str | None = None):
    """Keep the failures in a row of each request current; ``read_retry_schedule`` turns them into times."""
    updates = retry_state(landing_stream(spark, source, max_files_per_trigger, file_pattern))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_log.write_batch(batch, table, batch_id)

    return _run(updates.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def read_retry_schedule(spark: SparkSession, table: str, first_minutes: int = 1, most_minutes: int = 24 * 60) -> DataFrame:
    return retry_schedule(upsert_log.read_current(spark, table, REQUEST_IDENTITY, RETRY_SCHEMA), first_minutes, most_minutes)


# ------------------------------------------------------------ fetch sessions

MINUTE_KEY = ["endpoint", "run_id", "minute"]
MINUTE_SCHEMA = ("endpoint string, run_id bigint, minute bigint, first_at timestamp, last_at timestamp, "
                 "fetches bigint, rate_limited bigint")


def fetch_minutes(landed: DataFrame) -> DataFrame:
    """Fetches of each endpoint and run by minute, with exact copies counted once."""
    once = landed.select(*FETCH_KEY, "status").dropDuplicates(FETCH_KEY)
    minute = F.floor(F.unix_micros("fetched_at") / (60 * MICROS_PER_SECOND)).alias("minute")
    return once.groupBy("endpoint", "run_id", minute).agg(
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"), F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("status") == 429, 1)).alias("rate_limited"))


def fetch_sessions(minutes: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of fetching per endpoint; more than ``gap_minutes`` without a fetch end one.

    Only minutes are put in order, so the rows of an endpoint there grow with
    the time that passes and not with the fetches. Gaps of less than a minute can't be told.
    """
    if gap_minutes < 1:
        raise ValueError("a gap has at least one minute")
    spans = minutes.groupBy("endpoint", "minute").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    order = Window.partitionBy("endpoint").orderBy("minute")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(order))
    begins = F.coalesce(pause > gap_minutes * 60 * MICROS_PER_SECOND, F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("int")).select(
        "endpoint", "minute", F.sum("begins").over(order).alias("session"))
    return minutes.join(numbered, ["endpoint", "minute"]).groupBy("endpoint", "session").agg(
        F.min("first_at").alias("session_start"), F.max("last_at").alias("session_end"), F.sum("fetches").alias("fetches"),
        F.count_distinct("run_id").alias("runs"), F.sum("rate_limited").alias("rate_limited")).drop("session")


def stream_fetch_minutes(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         file_pattern: str | None = None):
    """Keep the counts by minute current; rows may land as late as they like and merge sessions then."""
    updates = fetch_minutes(landing_stream(spark, source, max_files_per_trigger, file_pattern))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_log.write_batch(batch, table, batch_id)

    return _run(updates.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def read_fetch_sessions(spark: SparkSession, table: str, gap_minutes: int = 30) -> DataFrame:
    return fetch_sessions(upsert_log.read_current(spark, table, MINUTE_KEY, MINUTE_SCHEMA), gap_minutes)


# ------------------------------------------------ (spark, data_dir) reports


def stream_unanswered_searches_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_unanswered_searches")
    stream_unanswered_searches(spark, _landing(data_dir), table, checkpoint)
    return read_unanswered_searches(spark, table)


def stream_retry_schedule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark, "stream_retry_schedule")
    stream_retry_schedule(spark, _landing(data_dir), table, checkpoint)
    return read_retry_schedule(spark, table)


def fetch_sessions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark, "fetch_sessions")
    stream_fetch_minutes(spark, _landing(data_dir), table, checkpoint)
    return read_fetch_sessions(spark, table)


# Reference SQL (DuckDB dialect) over the whole table at once.
_VALID = "status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'"

UNANSWERED_SEARCHES_SQL = f"""
WITH searches AS (
  SELECT DISTINCT run_id, request_key AS name,
         json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.artists.items[0].id') AS artist_id,
         fetched_at, landed_at
  FROM responses WHERE endpoint = 'search' AND {_VALID}
)
SELECT * FROM searches s
WHERE artist_id <> '' AND landed_at + INTERVAL 1 HOUR < (SELECT max(landed_at) FROM responses)
  AND NOT EXISTS (
    SELECT 1 FROM responses r
    WHERE r.endpoint = 'artist' AND {_VALID} AND r.run_id = s.run_id AND r.request_key = s.artist_id
      AND r.fetched_at >= s.fetched_at AND r.landed_at <= s.landed_at + INTERVAL 1 HOUR)
"""

RETRY_SCHEDULE_SQL = f"""
WITH fetches AS (
  SELECT endpoint, request_key, market, page_offset, fetched_at,
         bool_or(status IS NULL OR status = 429 OR status >= 500 OR (status = 200 AND NOT coalesce({_VALID}, false))) AS again
  FROM responses GROUP BY ALL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT again) OVER (
    PARTITION BY endpoint, request_key, market, page_offset ORDER BY fetched_at DESC) AS ended
  FROM fetches
), open AS (
  SELECT endpoint, request_key, market, page_offset, count(*) AS failures, max(fetched_at) AS last_failed_at
  FROM numbered WHERE ended = 0 GROUP BY ALL
)
SELECT *, last_failed_at + to_seconds(least(86400, 60 * pow(2, least(failures, 20) - 1))) AS next_retry_at FROM open
"""

FETCH_SESSIONS_SQL = """
WITH fetches AS (
  SELECT DISTINCT run_id, endpoint, request_key, market, page_offset, fetched_at, status FROM responses
), marked AS (
  SELECT *, coalesce(fetched_at - lag(fetched_at) OVER w > INTERVAL 30 MINUTE, true) AS begins
  FROM fetches WINDOW w AS (PARTITION BY endpoint ORDER BY fetched_at)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY endpoint ORDER BY fetched_at) AS session FROM marked
)
SELECT endpoint, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS fetches,
       count(DISTINCT run_id) AS runs, count(*) FILTER (WHERE status = 429) AS rate_limited
FROM numbered GROUP BY endpoint, session
"""
