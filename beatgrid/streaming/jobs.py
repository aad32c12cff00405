"""Streaming jobs over the landing table.

The landing table is read as a file stream with its declared schema. Every
job keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off and a replayed micro-batch rewrites, never duplicates, its output.
Merges ("latest fetch wins", counts) are Spark streaming aggregations whose
state lives in the checkpoint; per-key results are written through
``upsert_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from beatgrid.functions import json_elements, json_text
from beatgrid.operators.history import PROFILE_VALUES
from beatgrid.operators.responses import (
    FETCH_KEY,
    MICROS_PER_SECOND,
    REQUEST_KEY,
    latest_outcomes,
    usable_flag,
)
from beatgrid.session import fresh_folder, path_exists
from beatgrid.sources.schemas import ARTIST_BODY, LANDING, PLAYLIST_BODY, TRACK_ELEMENT
from beatgrid.streaming import upsert_log

LATE_HOURS = 72


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   file_pattern: str | None = None) -> DataFrame:
    """The landing folder as a stream of newly arrived files, with its declared schema.

    ``file_pattern`` limits the stream to matching file names (for a folder
    that holds other tables too).
    """
    reader = spark.readStream.schema(LANDING)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


# ------------------------------------------------------------ failed lookups

FAILED_SCHEMA = (
    "run_id bigint, endpoint string, request_key string, market string, page_offset bigint, "
    "status int, reason string"
)


def failed_lookup_updates(stream: DataFrame) -> DataFrame:
    """Per request, the latest fetch's status and failure reason (null once it succeeded)."""
    return latest_outcomes(stream).select(*REQUEST_KEY, "status", "reason")


def stream_failed_lookups(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          file_pattern: str | None = None):
    """Keep the report of failed requests current as landings arrive.

    A request reported while its latest fetch had failed is withdrawn once a
    later-fetched success lands; a late-landing older failure never replaces
    a newer success, because the latest ``fetched_at`` wins.
    """
    updates = failed_lookup_updates(landing_stream(spark, source, max_files_per_trigger, file_pattern))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_log.write_batch(batch, table, batch_id)

    return _run(updates.writeStream.outputMode("update").foreachBatch(sink), checkpoint,
                available_now)


def read_failed_lookups(spark: SparkSession, table: str) -> DataFrame:
    cur = upsert_log.read_current(spark, table, REQUEST_KEY, FAILED_SCHEMA)
    return cur.where(F.col("reason").isNotNull())


# ------------------------------------------------------- artist profile upsert

PROFILE_TABLE_SCHEMA = (
    "artist_id string, name string, popularity int, genres array<string>, followers bigint, "
    "url string, run_id bigint, last_fetched_at timestamp, first_seen_at timestamp, fetches bigint"
)


def profile_updates(stream: DataFrame, url_key: str = "web") -> DataFrame:
    """Per artist, the newest profile among arrived usable profile fetches, and counts."""
    p = F.from_json("body", ARTIST_BODY)
    prof = stream.where((F.col("endpoint") == "artist") & usable_flag()).select(
        "run_id",
        F.col("request_key").alias("artist_id"),
        "fetched_at",
        json_text(p["name"]).alias("name"),
        p["popularity"].alias("popularity"),
        F.coalesce(F.transform(p["genres"], json_text), F.array().cast("array<string>")).alias("genres"),
        p["followers"]["total"].alias("followers"),
        json_text(F.try_element_at(p["external_urls"], F.lit(url_key))).alias("url"),
    )
    prof = prof.dropDuplicates(["run_id", "artist_id", "fetched_at"])
    agg = prof.groupBy("artist_id").agg(
        F.max(F.struct("fetched_at", "run_id", *PROFILE_VALUES)).alias("l"),
        F.min("fetched_at").alias("first_seen_at"),
        F.count(F.lit(1)).alias("fetches"),
    )
    return agg.select(
        "artist_id",
        *[F.col("l")[c].alias(c) for c in PROFILE_VALUES],
        F.col("l.run_id").alias("run_id"),
        F.col("l.fetched_at").alias("last_fetched_at"),
        "first_seen_at",
        "fetches",
    )


def stream_artist_profile_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True, file_pattern: str | None = None):
    """Merge each arriving batch of profiles into the current-artist table keyed by artist_id."""
    updates = profile_updates(landing_stream(spark, source, max_files_per_trigger, file_pattern))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_log.write_batch(batch, table, batch_id)

    return _run(updates.writeStream.outputMode("update").foreachBatch(sink), checkpoint,
                available_now)


def read_artist_profiles(spark: SparkSession, table: str) -> DataFrame:
    return upsert_log.read_current(spark, table, ["artist_id"], PROFILE_TABLE_SCHEMA)


# ------------------------------------------------------------ playlist progress

PAGE_PROGRESS_SCHEMA = (
    "run_id bigint, playlist_id string, page_offset bigint, any_ok boolean, "
    "total_at timestamp, total bigint, last_landed_at timestamp"
)


def page_progress_updates(stream: DataFrame) -> DataFrame:
    """Per run, playlist and page offset: whether any fetch was usable, page 0's total."""
    usable = usable_flag()
    total = F.from_json("body", PLAYLIST_BODY)["total"]
    pages = stream.where(F.col("endpoint") == "playlist").select(
        "run_id",
        F.col("request_key").alias("playlist_id"),
        "page_offset",
        "landed_at",
        usable.alias("ok"),
        F.when(usable & (F.col("page_offset") == 0), F.struct("fetched_at", total.alias("total")))
        .alias("t0"),
    )
    agg = pages.groupBy("run_id", "playlist_id", "page_offset").agg(
        F.max("ok").alias("any_ok"),
        F.max("t0").alias("t0"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return agg.select(
        "run_id", "playlist_id", "page_offset", "any_ok",
        F.col("t0.fetched_at").alias("total_at"), F.col("t0.total").alias("total"),
        "last_landed_at",
    )


PROGRESS_SCHEMA = (
    "run_id bigint, playlist_id string, pages_ok bigint, pages_failed bigint, "
    "max_ok_offset bigint, total bigint, last_landed_at timestamp"
)
PROGRESS_KEY = ["run_id", "playlist_id"]
PAGE_KEY = ["run_id", "playlist_id", "page_offset"]


def roll_up_pages(pages: DataFrame) -> DataFrame:
    """One progress row per run and playlist from page-level state."""
    off = F.col("page_offset")
    return pages.groupBy(*PROGRESS_KEY).agg(
        F.count_distinct(F.when(F.col("any_ok"), off)).alias("pages_ok"),
        F.count_distinct(F.when(~F.col("any_ok"), off)).alias("pages_failed"),
        F.max(F.when(F.col("any_ok"), off)).alias("max_ok_offset"),
        F.max(F.when(F.col("total_at").isNotNull(), F.struct("total_at", "total")))["total"]
        .alias("total"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def stream_playlist_progress(spark: SparkSession, source: str, table: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True, file_pattern: str | None = None):
    """Keep a progress table per run and playlist up to date as pages land.

    Page-level state (any usable fetch, page 0's latest total, last landing)
    is a streaming aggregation in the checkpoint; each micro-batch records
    its changed pages, re-rolls only the playlists it touched and upserts
    their progress rows into ``<table>/progress``.
    """
    updates = page_progress_updates(landing_stream(spark, source, max_files_per_trigger,
                                                   file_pattern))
    pages_log, progress_log = f"{table.rstrip('/')}/pages", f"{table.rstrip('/')}/progress"

    def sink(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        # partitioned by run: a batch reads only the pages of the runs it touches; each run gets one file
        upsert_log.write_batch(batch.repartition("run_id"), pages_log, batch_id, partition_by=["run_id"])
        # read back, so that the batch is computed once
        touched = s.read.schema(PAGE_PROGRESS_SCHEMA).parquet(f"{pages_log}/batch_id={batch_id}").select(*PROGRESS_KEY).distinct()
        runs = [r[0] for r in touched.select("run_id").distinct().collect()]
        # state as of this batch, so a replayed batch writes the same rows again
        pages = upsert_log.read_current(s, pages_log, PAGE_KEY, PAGE_PROGRESS_SCHEMA,
                                        max_batch=batch_id, only=F.col("run_id").isin(runs))
        upsert_log.write_batch(roll_up_pages(pages.join(touched, PROGRESS_KEY, "left_semi")),
                               progress_log, batch_id)

    return _run(updates.writeStream.outputMode("update").foreachBatch(sink), checkpoint,
                available_now)


def read_playlist_progress(spark: SparkSession, table: str) -> DataFrame:
    """The progress table: the latest progress row of each run and playlist."""
    return upsert_log.read_current(spark, f"{table.rstrip('/')}/progress", PROGRESS_KEY,
                                   PROGRESS_SCHEMA)


# ------------------------------------------------------------ top-track rows

TOP_TRACK_ROWS_SCHEMA = (
    "run_id bigint, artist_id string, market string, fetched_at timestamp, track_rank int, "
    "track_id string, popularity int, album_name string, release_date string"
)


def top_track_observations(stream: DataFrame) -> DataFrame:
    """One row per track element (with an id) of every usable top-tracks fetch."""
    tt = stream.where((F.col("endpoint") == "top_tracks") & usable_flag())
    tt = tt.dropDuplicates(FETCH_KEY)
    el = tt.select(
        "run_id",
        F.col("request_key").alias("artist_id"),
        "market",
        "fetched_at",
        F.posexplode(json_elements("body", "tracks", TRACK_ELEMENT)).alias("pos", "t"),
    ).where(F.col("t.id").isNotNull())
    return el.select(
        "run_id", "artist_id", "market", "fetched_at",
        (F.col("pos") + 1).cast("int").alias("track_rank"),
        F.col("t.id").alias("track_id"),
        F.col("t.popularity").alias("popularity"),
        F.col("t.album.name").alias("album_name"),
        F.col("t.album.release_date").alias("release_date"),
    )


def stream_top_track_rows(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          file_pattern: str | None = None):
    """Append top-track observations to a Parquet table; the file sink's log makes it exactly once."""
    rows = top_track_observations(landing_stream(spark, source, max_files_per_trigger, file_pattern))
    return _run(rows.writeStream.outputMode("append").format("parquet").option("path", table),
                checkpoint, available_now)


def read_top_track_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(TOP_TRACK_ROWS_SCHEMA).parquet(table)


# ------------------------------------------------------ hourly status counts

HOURLY_SCHEMA = "window_start timestamp, endpoint string, status_class string, fetches bigint"
WINDOW_KEY = ["window_start", "endpoint", "status_class"]
KEPT_SCHEMA = (
    "run_id bigint, endpoint string, request_key string, market string, page_offset bigint, "
    "fetched_at timestamp, landed_day date, window_start timestamp, status_class string"
)


def utc_hour(c: str):
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    hour = 3600 * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(c) / hour).cast("bigint") * hour)


def status_class():
    s = F.col("status")
    return (
        F.when(s.isNull(), F.lit("transport"))
        .when(s == 200, F.lit("ok"))
        .when(s == 429, F.lit("rate_limited"))
        .when((s >= 400) & (s < 500), F.lit("client_error"))
        .when((s >= 500) & (s < 600), F.lit("server_error"))
        .otherwise(F.lit("other"))
    )


def lateness_thresholds(rows: DataFrame, prior_max, bucket_seconds: int = 3600) -> DataFrame:
    """Per distinct ``landed_at``: the greatest ``fetched_at`` among rows that landed strictly earlier.

    ``prior_max`` (a timestamp or None) covers earlier micro-batches. The
    running maximum is computed in two levels -- inside landing-time buckets,
    then across one row per bucket -- so no single task orders the whole batch.
    """
    per_t = rows.groupBy("landed_at").agg(F.max("fetched_at").alias("m"))
    per_t = per_t.withColumn(
        "bucket", F.floor(F.unix_micros("landed_at") / (bucket_seconds * MICROS_PER_SECOND))
    )
    inner_w = Window.partitionBy("bucket").orderBy("landed_at").rowsBetween(
        Window.unboundedPreceding, -1)
    per_t = per_t.withColumn("inner", F.max("m").over(inner_w))
    buckets = per_t.groupBy("bucket").agg(F.max("m").alias("bm"))
    outer_w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("outer", F.max("bm").over(outer_w)).select("bucket", "outer")
    t = per_t.join(buckets, "bucket")
    prior = F.lit(prior_max).cast("timestamp") if prior_max is not None else F.lit(None).cast(
        "timestamp")
    return t.select("landed_at", F.greatest("inner", "outer", prior).alias("threshold"))


def classify_lateness(batch: DataFrame, prior_max, late_hours: int = LATE_HOURS) -> DataFrame:
    """Mark each row of a micro-batch late or not by the landing-order rule."""
    thr = lateness_thresholds(batch, prior_max)
    j = batch.join(thr, "landed_at")
    late = (F.unix_micros("threshold") - F.unix_micros("fetched_at")) > (
        late_hours * 3600 * MICROS_PER_SECOND)
    return j.withColumn("late", F.coalesce(late, F.lit(False)))


def stream_request_status_hourly(spark: SparkSession, source: str, out: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True, late_hours: int = LATE_HOURS,
                                 file_pattern: str | None = None):
    """Hourly fetch counts by endpoint and status class, dropping rows that land too late.

    A row is late when its ``fetched_at`` is more than ``late_hours`` before
    the greatest ``fetched_at`` among rows that landed strictly earlier. The
    landing files must arrive in landing-time order. Per micro-batch the job
    writes the kept rows' identities (to drop copies that arrive in a later
    batch), the late rows to a side table, partial counts, the new totals of
    the windows it touched (the hourly table, under ``<out>/hourly``), and the
    batch's greatest ``fetched_at``, which carries the rule into the next batch.
    """
    base = out.rstrip("/")
    kept_log, late_log = f"{base}/kept", f"{base}/late"
    counts_log, maxima_log = f"{base}/counts", f"{base}/maxima"
    hourly_log = f"{base}/hourly"
    stream = landing_stream(spark, source, max_files_per_trigger, file_pattern).select(
        *REQUEST_KEY, "status", "fetched_at", "landed_at"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        prior = None
        if batch_id > 0 and path_exists(s, maxima_log):
            prior = s.read.schema("m timestamp, batch_id bigint").parquet(maxima_log).where(
                F.col("batch_id") < batch_id).agg(F.max("m")).first()[0]
        rows = batch.dropDuplicates(FETCH_KEY)
        c = classify_lateness(rows, prior, late_hours).withColumn(
            "landed_day", F.to_date("landed_at"))
        c = c.persist()
        kept = c.where(~F.col("late")).select(
            *REQUEST_KEY, "fetched_at", "landed_day",
            utc_hour("fetched_at").alias("window_start"),
            status_class().alias("status_class"),
        )
        if batch_id > 0 and path_exists(s, kept_log):
            # copies that already landed in an earlier batch count once
            days = [r[0] for r in kept.select("landed_day").distinct().collect()]
            earlier = s.read.schema(f"{KEPT_SCHEMA}, batch_id bigint").parquet(kept_log).where(
                (F.col("batch_id") < batch_id) & F.col("landed_day").isin(days))
            e = earlier.select(*[F.col(k).alias("e_" + k) for k in FETCH_KEY])
            cond = [kept[k].eqNullSafe(e["e_" + k]) for k in FETCH_KEY]
            kept = kept.join(e, cond, "left_anti")
        # partitioned by landing day: a later batch reads only the days it lands on
        upsert_log.write_batch(kept, kept_log, batch_id, partition_by=["landed_day"])
        upsert_log.write_batch(c.where("late").drop("late", "threshold"), late_log, batch_id)
        fresh = s.read.schema(KEPT_SCHEMA).parquet(f"{kept_log}/batch_id={batch_id}")
        day = F.to_date("window_start").alias("day")
        upsert_log.write_batch(
            fresh.groupBy(*WINDOW_KEY, day).agg(F.count(F.lit(1)).alias("fetches")), counts_log, batch_id,
            partition_by=["day"])
        # re-total the windows this batch touched, as of this batch, into the hourly table
        touched = fresh.select(*WINDOW_KEY).distinct()
        days = [r[0] for r in touched.select(day).distinct().collect()]
        counts = s.read.schema(f"{HOURLY_SCHEMA}, day date, batch_id bigint").parquet(counts_log).where(
            (F.col("batch_id") <= batch_id) & F.col("day").isin(days)).join(touched, WINDOW_KEY, "left_semi")
        upsert_log.write_batch(
            counts.groupBy(*WINDOW_KEY).agg(F.sum("fetches").cast("bigint").alias("fetches")),
            hourly_log, batch_id)
        upsert_log.write_batch(rows.agg(F.max("fetched_at").alias("m")), maxima_log, batch_id)
        c.unpersist()

    return _run(stream.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_request_status_hourly(spark: SparkSession, out: str) -> DataFrame:
    """The hourly table: the latest total of each window, endpoint and status class."""
    return upsert_log.read_current(spark, f"{out.rstrip('/')}/hourly", WINDOW_KEY, HOURLY_SCHEMA)


# ------------------------------------------------ (spark, data_dir) reports


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    base = fresh_folder(spark, job)
    return f"{base}/table", f"{base}/checkpoint"


def _landing(data_dir: str) -> str:
    """The landing table as a pattern: a stream reads a folder, and a pattern also finds a single file."""
    return f"{data_dir.rstrip('/')}/response[s].parquet"


def stream_failed_lookups_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _folders(spark, "stream_failed_lookups")
    stream_failed_lookups(spark, _landing(data_dir), table, ckpt)
    return read_failed_lookups(spark, table)


def stream_artist_profile_upsert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _folders(spark, "stream_artist_profile_upsert")
    stream_artist_profile_upsert(spark, _landing(data_dir), table, ckpt)
    return read_artist_profiles(spark, table)


def stream_playlist_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _folders(spark, "stream_playlist_progress")
    stream_playlist_progress(spark, _landing(data_dir), table, ckpt)
    return read_playlist_progress(spark, table)


def stream_top_track_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _folders(spark, "stream_top_track_rows")
    stream_top_track_rows(spark, _landing(data_dir), table, ckpt)
    return read_top_track_rows(spark, table)


def stream_request_status_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_request_status_hourly")
    stream_request_status_hourly(spark, _landing(data_dir), out, ckpt)
    return read_request_status_hourly(spark, out)
