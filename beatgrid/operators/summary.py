"""Per run and playlist: how much of the playlist was read, skipped, credited and profiled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.functions import json_elements
from beatgrid.operators.extract import valid_entries
from beatgrid.sources.schemas import TRACK_ELEMENT

KEY = ["run_id", "playlist_id"]


def playlist_run_summary(walk: DataFrame, entries: DataFrame, credits: DataFrame,
                         playlist_artists: DataFrame, resume: DataFrame) -> DataFrame:
    """One row per run and playlist with any playlist request; counts are 0 when nothing was kept."""
    pages = walk.groupBy(*KEY).agg(
        F.sum(F.col("kept").cast("long")).alias("pages_kept"),
        F.max(F.when(F.col("kept") & (F.col("page_offset") == 0), F.col("total0"))).alias("total"),
        F.sum(F.when(F.col("kept"), F.col("item_count")).otherwise(0)).alias("elements"),
    )
    items = valid_entries(entries).groupBy(*KEY).agg(F.count(F.lit(1)).alias("entries"))
    credited = credits.groupBy(*KEY).agg(F.count_distinct("artist_id").alias("credited_artists"))
    profiled = playlist_artists.groupBy(*KEY).agg(F.count(F.lit(1)).alias("profiled_artists"))
    out = (
        pages.join(items, KEY, "left")
        .join(credited, KEY, "left")
        .join(profiled, KEY, "left")
        .join(resume.select(*KEY, "state"), KEY, "left")
    )
    zero = F.lit(0).cast("bigint")
    entries_c = F.coalesce("entries", zero)
    return out.select(
        *KEY,
        F.coalesce("pages_kept", zero).cast("bigint").alias("pages_kept"),
        F.col("total").cast("bigint").alias("total"),
        entries_c.alias("entries"),
        (F.coalesce("elements", zero) - entries_c).cast("bigint").alias("skipped_entries"),
        F.coalesce("credited_artists", zero).alias("credited_artists"),
        F.coalesce("profiled_artists", zero).alias("profiled_artists"),
        "state",
    )



def track_ids() -> Column:
    """The track ids of a top-tracks body."""
    return json_elements("body", "tracks", TRACK_ELEMENT)["id"]


def market_coverage(fetches: DataFrame) -> DataFrame:
    """Per run and requested artist: markets whose top-tracks fetch worked, and those that failed.

    ``tracks`` counts distinct track ids over the usable markets, so a team
    can refetch exactly the failed (artist, market) requests of a run. ``fetches``
    are the latest ones with their ``track_ids`` as ``ids``.
    """
    tt = fetches.where(F.col("endpoint") == "top_tracks").select(
        "run_id", F.col("request_key").alias("artist_id"), "market", "usable",
        F.when(F.col("usable"), F.col("ids")).alias("ids"),
    )
    per = tt.groupBy("run_id", "artist_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("usable"), F.col("market")))).alias("markets_ok"),
        F.array_sort(F.collect_set(F.when(~F.col("usable"), F.col("market")))).alias(
            "markets_failed"),
    )
    ids = tt.select("run_id", "artist_id", F.explode("ids").alias("track_id")).where(
        F.col("track_id").isNotNull())
    tracks = ids.groupBy("run_id", "artist_id").agg(F.count_distinct("track_id").alias("tracks"))
    out = per.join(tracks, ["run_id", "artist_id"], "left")
    return out.select("run_id", "artist_id", "markets_ok", "markets_failed",
                      F.coalesce("tracks", F.lit(0).cast("bigint")).alias("tracks"))



# Order in which the next run should send planned requests: finish stopped
# playlist reads first, then retry failures, then refresh stale profiles.
REFETCH_PRIORITY = {"resume": 1, "retry": 2, "stale": 3}


def refetch_plan(resume: DataFrame, walk: DataFrame, retries: DataFrame,
                 stale: DataFrame) -> DataFrame:
    """One list of requests for the next extraction run, with reasons and a priority.

    * ``resume``: the page offset where each playlist's most recent read
      (runs ordered by their first page fetch, then run id) should continue,
      when that read stopped early;
    * ``retry``: requests whose latest fetch failed in a way that may pass;
    * ``stale``: credited artists whose profile is missing or too old.

    One row per request identity (endpoint, request_key, market,
    page_offset); ``reasons`` lists every reason, ``priority`` is the most
    urgent one.
    """
    first_fetch = walk.groupBy("run_id", "playlist_id").agg(F.min("fetched_at").alias("ts"))
    last_read = first_fetch.groupBy("playlist_id").agg(
        F.max(F.struct("ts", "run_id")).alias("l")
    ).select("playlist_id", F.col("l.run_id").alias("run_id"))
    resumed = resume.where(F.col("state") == "resume").join(last_read, KEY).select(
        F.lit("playlist").alias("endpoint"), F.col("playlist_id").alias("request_key"),
        F.lit(None).cast("string").alias("market"), F.col("resume_offset").alias("page_offset"),
        F.lit("resume").alias("reason"),
    )
    retried = retries.select("endpoint", "request_key", "market", "page_offset",
                             F.lit("retry").alias("reason"))
    refreshed = stale.select(
        F.lit("artist").alias("endpoint"), F.col("artist_id").alias("request_key"),
        F.lit(None).cast("string").alias("market"), F.lit(None).cast("bigint").alias("page_offset"),
        F.lit("stale").alias("reason"),
    )
    rank = F.create_map(*[x for k, v in REFETCH_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
    allr = resumed.unionByName(retried).unionByName(refreshed).withColumn(
        "rank", rank[F.col("reason")])
    return allr.groupBy("endpoint", "request_key", "market", "page_offset").agg(
        F.array_sort(F.collect_set("reason")).alias("reasons"),
        F.min("rank").cast("int").alias("priority"),
    )


# Reference SQL (DuckDB dialect), used by the tests.
def _summary_sql() -> str:
    from beatgrid.operators.extract import (
        BRONZE_CTE, CREDITS_CTE, ENTRIES_CTE, PAGES_CTE, PROFILES_CTE, RESUME_CTE, _sql,
    )

    return _sql(PAGES_CTE, ENTRIES_CTE, CREDITS_CTE, PROFILES_CTE, BRONZE_CTE, RESUME_CTE) + """
SELECT r.run_id, r.playlist_id,
       (SELECT count(*) FROM kept k WHERE k.run_id = r.run_id AND k.playlist_id = r.playlist_id)
         AS pages_kept,
       (SELECT max(k.total0) FROM kept k WHERE k.run_id = r.run_id AND k.playlist_id = r.playlist_id
          AND k.page_offset = 0) AS total,
       (SELECT count(*) FROM entries e WHERE e.run_id = r.run_id AND e.playlist_id = r.playlist_id)
         AS entries,
       coalesce((SELECT sum(k.item_count) FROM kept k WHERE k.run_id = r.run_id
                   AND k.playlist_id = r.playlist_id), 0)
         - (SELECT count(*) FROM entries e WHERE e.run_id = r.run_id AND e.playlist_id = r.playlist_id)
         AS skipped_entries,
       (SELECT count(DISTINCT c.artist_id) FROM credits c WHERE c.run_id = r.run_id
          AND c.playlist_id = r.playlist_id) AS credited_artists,
       (SELECT count(*) FROM pa WHERE pa.run_id = r.run_id AND pa.playlist_id = r.playlist_id)
         AS profiled_artists,
       s.state
FROM reads r JOIN resume s USING (run_id, playlist_id)
"""


PLAYLIST_RUN_SUMMARY_SQL = _summary_sql()


def _coverage_sql() -> str:
    from beatgrid.operators.extract import _sql

    return _sql() + """
, tt AS (
  SELECT run_id, request_key AS artist_id, market, usable, ok_body FROM latest
  WHERE endpoint = 'top_tracks'
), per AS (
  SELECT run_id, artist_id,
         list_sort(list_distinct(list(market) FILTER (WHERE usable))) AS markets_ok,
         list_sort(list_distinct(list(market) FILTER (WHERE NOT usable))) AS markets_failed
  FROM tt GROUP BY ALL
), ids AS (
  SELECT run_id, artist_id, json_extract_string(t, '$.id') AS track_id
  FROM (SELECT run_id, artist_id, unnest(json_extract(ok_body, '$.tracks[*]')) AS t FROM tt
        WHERE usable)
)
SELECT p.run_id, p.artist_id, coalesce(p.markets_ok, []) AS markets_ok,
       coalesce(p.markets_failed, []) AS markets_failed,
       (SELECT count(DISTINCT i.track_id) FROM ids i WHERE i.run_id = p.run_id
          AND i.artist_id = p.artist_id) AS tracks
FROM per p
"""


MARKET_COVERAGE_SQL = _coverage_sql()
