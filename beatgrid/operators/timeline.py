"""Joins over time: what was known at a moment, and what was true at the same time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatgrid.operators.history import ARTIST_PROFILE_HISTORY_SQL, _history_sql
from beatgrid.session import stored

_DAY = 86_400 * 1_000_000


def _bucket(time: Column, days: int) -> Column:
    return F.floor(F.unix_micros(time) / (days * _DAY))


def as_of(moments: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, since: str, days: int = 30) -> DataFrame:
    """Each distinct moment (``keys`` and ``time``) with the latest of the ``versions`` that began by then, as struct ``version``.

    Moments and versions are put in order together, in stretches of ``days``,
    so a key with very many of them is spread over several tasks. A moment
    whose stretch has no earlier version gets the last one of the stretches
    before. ``version`` is null where there is none yet. Of versions that begin
    at once the greatest counts.
    """
    whole = F.struct(since, *(c for c in versions.columns if c not in (*keys, since)))
    dated = versions.select(*keys, F.col(since).alias("at"), whole.alias("version"), F.lit(False).alias("asked"))
    both = dated.unionByName(moments.select(*keys, F.col(time).alias("at"), F.lit(True).alias("asked")).distinct(),
                             allowMissingColumns=True).withColumn("stretch", _bucket(F.col("at"), days))
    last = both.groupBy(*keys, "stretch").agg(F.max("version").alias("version"))
    earlier = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select(*keys, "stretch", F.max("version").over(earlier).alias("before"))
    until = Window.partitionBy(*keys, "stretch").orderBy("at")  # includes what begins at that very moment
    found = both.withColumn("version", F.max("version").over(until)).where("asked")
    return found.join(before, [*keys, "stretch"]).select(
        *keys, F.col("at").alias(time), F.coalesce("version", "before").alias("version"))


def track_artist_as_of(observations: DataFrame, fetches: DataFrame, history: DataFrame) -> DataFrame:
    """Top-track observations with the artist's profile as it was known when they were fetched.

    ``fetches`` has ``artist_id`` and ``fetched_at`` of the observations,
    ``history`` the versions of the profiles.
    """
    # a version that another replaced at once was never valid
    lasting = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))).select(
        "artist_id", "valid_from", "name", "popularity", "genres", "followers")
    known = as_of(fetches, lasting, ["artist_id"], "fetched_at", "valid_from")
    return observations.join(known, ["artist_id", "fetched_at"], "left").select(
        "run_id", "artist_id", "market", "fetched_at", "track_rank", "track_id", "popularity",
        F.col("version.valid_from").alias("profile_from"), F.col("version.name").alias("artist_name"),
        F.col("version.popularity").alias("artist_popularity"), F.col("version.genres").alias("artist_genres"),
        F.col("version.followers").alias("artist_followers"))


def playlist_stays(items: DataFrame, walk: DataFrame) -> DataFrame:
    """How long each playlist held each track: ``since`` and ``until``, null while it still does.

    A stay is an unbroken series of the playlist's reads with the track, from
    the first of them to the next read without it. ``items`` are the rows of
    ``playlist_items`` and ``walk`` the pages that time the reads.
    """
    key = ["playlist_id", "run_id"]
    times = walk.groupBy(*key).agg(F.min("fetched_at").alias("read_at")).join(
        items.select(*key).distinct(), key, "left_semi")
    order = Window.partitionBy("playlist_id").orderBy("read_at", "run_id")
    reads = times.withColumn("number", F.row_number().over(order)).withColumn("next_at", F.lead("read_at").over(order))
    held = items.where(F.col("track_id").isNotNull()).select(*key, "track_id").distinct().join(reads, key)
    # within an unbroken series the read's number and the row's grow alike
    place = F.row_number().over(Window.partitionBy("playlist_id", "track_id").orderBy("number"))
    return held.withColumn("series", F.col("number") - place).groupBy("playlist_id", "track_id", "series").agg(
        F.min("read_at").alias("since"), F.max_by("next_at", "number").alias("until")).drop("series")


def overlapping(stays: DataFrame, days: int = 30) -> DataFrame:
    """Pairs of stays of one track on different playlists at the same time.

    An overlap begins where the later stay does. So each stay is looked up at its
    start among those that cover the stretch of ``days`` in which it lies, and
    every pair is met once. An open stay covers all stretches up to the last start.
    """
    stays = stored(stays.where(F.col("until").isNull() | (F.col("until") > F.col("since"))), "stays")
    last = stays.agg(F.max("since").alias("last")).select("last").scalar()
    end = _bucket(F.least(F.coalesce("until", last), last), days)
    covered = stays.select(
        "track_id", F.col("playlist_id").alias("other"), F.col("since").alias("other_since"), F.col("until").alias("other_until"),
        F.explode(F.sequence(_bucket(F.col("since"), days), end)).alias("stretch"))
    begun = stays.withColumn("stretch", _bucket(F.col("since"), days))
    earlier = (F.col("other_since") < F.col("since")) | (
        (F.col("other_since") == F.col("since")) & (F.col("other") < F.col("playlist_id")))
    pairs = begun.join(covered, ["track_id", "stretch"]).where(
        (F.col("other") != F.col("playlist_id")) & earlier
        & (F.col("other_until").isNull() | (F.col("other_until") > F.col("since"))))
    return pairs.select(
        "track_id", F.least("playlist_id", "other").alias("playlist_a"), F.greatest("playlist_id", "other").alias("playlist_b"),
        F.col("since").alias("overlap_from"), F.least("until", "other_until").alias("overlap_to"))


# Reference SQL (DuckDB dialect) with plain range joins.
TRACK_ARTIST_AS_OF_SQL = "WITH versions AS (" + ARTIST_PROFILE_HISTORY_SQL + """)
, seen AS (
  SELECT DISTINCT run_id, request_key, market, fetched_at, body FROM responses
  WHERE endpoint = 'top_tracks' AND status = 200
    AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
), tracks AS (
  SELECT run_id, request_key, market, fetched_at, unnest(json_extract(body, '$.tracks[*]')) AS t,
         unnest(range(1, CAST(json_array_length(body, '$.tracks') AS BIGINT) + 1)) AS track_rank
  FROM seen)
SELECT t.run_id, t.request_key AS artist_id, t.market, t.fetched_at, CAST(t.track_rank AS INTEGER) AS track_rank,
       json_extract_string(t.t, '$.id') AS track_id, TRY_CAST(json_extract(t.t, '$.popularity') AS INTEGER) AS popularity,
       v.valid_from AS profile_from, v.name AS artist_name, v.popularity AS artist_popularity,
       v.genres AS artist_genres, v.followers AS artist_followers
FROM tracks t LEFT JOIN versions v ON v.artist_id = t.request_key AND v.valid_from <= t.fetched_at
  AND (v.valid_to IS NULL OR v.valid_to > t.fetched_at)
WHERE json_extract_string(t.t, '$.id') IS NOT NULL
"""

PLAYLIST_ENTRY_INTERVALS_SQL = _history_sql("""
, items AS (SELECT DISTINCT run_id, playlist_id, json_extract_string(item, '$.track.id') AS track_id FROM entries)
, reads_at AS (
  SELECT playlist_id, run_id, min(fetched_at) AS read_at FROM pages
  WHERE (playlist_id, run_id) IN (SELECT (playlist_id, run_id) FROM items) GROUP BY 1, 2)
, ordered AS (
  SELECT *, row_number() OVER w AS n, lead(read_at) OVER w AS next_at
  FROM reads_at WINDOW w AS (PARTITION BY playlist_id ORDER BY read_at, run_id))
, held AS (SELECT o.*, track_id FROM ordered o JOIN items USING (playlist_id, run_id) WHERE track_id IS NOT NULL)
, begun AS (
  SELECT * FROM held h WHERE NOT EXISTS (
    SELECT 1 FROM held p WHERE p.playlist_id = h.playlist_id AND p.track_id = h.track_id AND p.n = h.n - 1))
, ended AS (
  SELECT * FROM held h WHERE NOT EXISTS (
    SELECT 1 FROM held p WHERE p.playlist_id = h.playlist_id AND p.track_id = h.track_id AND p.n = h.n + 1))
, stays AS (
  SELECT b.playlist_id, b.track_id, b.read_at AS since,
         (SELECT min_by(coalesce(e.next_at, TIMESTAMP '9999-01-01'), e.n) FROM ended e
          WHERE e.playlist_id = b.playlist_id AND e.track_id = b.track_id AND e.n >= b.n) AS until
  FROM begun b)
SELECT a.track_id, a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, greatest(a.since, b.since) AS overlap_from,
       nullif(least(a.until, b.until), TIMESTAMP '9999-01-01') AS overlap_to
FROM stays a JOIN stays b ON a.track_id = b.track_id AND a.playlist_id < b.playlist_id
WHERE greatest(a.since, b.since) < least(a.until, b.until)
""")
