"""Profiles and charts over time: current state, versions and changes between runs.

Everything here is an aggregate whose partial step runs map-side (``min`` /
``max`` of structs led by the ordering column), or a window over one entity's
runs, which is bounded by the number of runs that saw the entity.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from beatgrid.functions import json_elements
from beatgrid.sources.schemas import TRACK_ELEMENT

# Stands in for a null market inside join keys (a market code is never empty).
NO_MARKET = ""

PROFILE_VALUES = ["name", "popularity", "genres", "followers", "url"]
CURRENT_PROFILE_COLUMNS = [
    "artist_id", "name", "popularity", "genres", "followers", "url", "run_id",
    "last_fetched_at", "first_seen_at", "fetches",
]


def profile_state(profiles: DataFrame, *also: str) -> DataFrame:
    """Turn profile rows into mergeable per-artist state rows (one per input row).

    ``also`` names further columns to keep, here and in the next two functions.
    """
    return profiles.select(
        F.col("request_id").alias("artist_id"), *also,
        F.struct("fetched_at", "run_id", *PROFILE_VALUES).alias("latest"),
        F.col("fetched_at").alias("first_seen_at"),
        F.lit(1).cast("bigint").alias("fetches"),
    )


def merge_profile_state(state: DataFrame, *also: str) -> DataFrame:
    """Reduce state rows per artist: newest profile wins (ties: greater run), counts add.

    The reduction is associative and commutative, so merging runs in any
    order gives the same table, and an older profile never replaces a newer one.
    """
    agg = state.groupBy("artist_id", *also).agg(
        F.max("latest").alias("latest"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.sum("fetches").alias("fetches"),
    )
    return agg


def current_profile_table(state: DataFrame, *also: str) -> DataFrame:
    """Flatten merged state into the current-artist table's columns."""
    return state.select(
        "artist_id",
        *[F.col("latest")[c].alias(c) for c in PROFILE_VALUES],
        F.col("latest.run_id").alias("run_id"),
        F.col("latest.fetched_at").alias("last_fetched_at"),
        "first_seen_at",
        F.col("fetches").cast("bigint").alias("fetches"),
        *also,
    )


def table_as_state(current: DataFrame) -> DataFrame:
    """Read a stored current-artist table back as mergeable state."""
    return current.select(
        "artist_id",
        F.struct(
            F.col("last_fetched_at").alias("fetched_at"), "run_id", *PROFILE_VALUES
        ).alias("latest"),
        "first_seen_at",
        "fetches",
    )


def artist_current_profile(profiles: DataFrame) -> DataFrame:
    """One current profile per artist: the latest fetched over all runs."""
    return current_profile_table(merge_profile_state(profile_state(profiles)))


def merge_current_profiles(current: DataFrame | None, profiles: DataFrame,
                           merged_runs: DataFrame | None = None) -> DataFrame:
    """Upsert new profiles into a current-artist table.

    Runs listed in ``merged_runs`` (a one-column ``run_id`` frame) were merged
    before and are skipped, so re-merging a run after a restart changes nothing.
    """
    if merged_runs is not None:
        profiles = profiles.join(merged_runs.select("run_id").distinct(), "run_id", "left_anti")
    state = profile_state(profiles)
    if current is not None:
        state = table_as_state(current).unionByName(state)
    return current_profile_table(merge_profile_state(state))


def artist_profile_history(profiles: DataFrame) -> DataFrame:
    """Type-2 history: one row per version of each artist's profile with its validity.

    Consecutive profiles (by fetch time, then run) equal in name, popularity,
    genres and followers form one version; a value that returns to an earlier
    state opens a new version.
    """
    tracked = ["name", "popularity", "genres", "followers"]
    p = profiles.select(F.col("request_id").alias("artist_id"), "run_id", "fetched_at", *tracked)
    w = Window.partitionBy("artist_id").orderBy("fetched_at", "run_id")
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    first_row = F.row_number().over(w) == 1
    p = p.withColumn("new_version", F.when(first_row, 1).when(same, 0).otherwise(1))
    p = p.withColumn("version", F.sum("new_version").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    v = p.groupBy("artist_id", "version").agg(
        F.min(F.struct("fetched_at", "run_id", *tracked)).alias("v")
    )
    wv = Window.partitionBy("artist_id").orderBy("version")
    v = v.withColumn("valid_to", F.lead("v.fetched_at").over(wv))
    return v.select(
        "artist_id",
        *[F.col("v")[c].alias(c) for c in tracked],
        F.col("v.fetched_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def artist_follower_growth(profiles: DataFrame) -> DataFrame:
    """Per artist, follower growth between the first and latest profile reporting followers."""
    p = profiles.where(F.col("followers").isNotNull())
    g = p.groupBy(F.col("request_id").alias("artist_id")).agg(
        F.min(F.struct("fetched_at", (-F.col("followers")).alias("neg"))).alias("first"),
        F.max(F.struct("fetched_at", "followers")).alias("last"),
        F.count(F.lit(1)).alias("profiles"),
    )
    first_f = -F.col("first.neg")
    last_f = F.col("last.followers")
    growth = last_f - first_f
    return g.select(
        "artist_id",
        F.col("first.fetched_at").alias("first_at"),
        F.col("last.fetched_at").alias("last_at"),
        first_f.alias("first_followers"),
        last_f.alias("last_followers"),
        growth.alias("growth"),
        F.when(first_f != 0, growth.cast("double") / first_f).alias("growth_ratio"),
        "profiles",
    )


def track_popularity_change(elements: DataFrame) -> DataFrame:
    """Per track and market, popularity at the first and latest top-track observation."""
    o = elements.where(F.col("track_id").isNotNull() & F.col("popularity").isNotNull())
    g = o.groupBy("track_id", "market").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min(F.struct("fetched_at", (-F.col("popularity")).alias("neg"))).alias("first"),
        F.max(F.struct("fetched_at", "popularity")).alias("last"),
    )
    first_p = (-F.col("first.neg")).cast("int")
    last_p = F.col("last.popularity").cast("int")
    return g.select(
        "track_id",
        "market",
        "observations",
        F.col("first.fetched_at").alias("first_seen"),
        F.col("last.fetched_at").alias("last_seen"),
        first_p.alias("first_popularity"),
        last_p.alias("last_popularity"),
        (last_p - first_p).cast("int").alias("popularity_change"),
    )


def stale_artist_refresh(credits_timed: DataFrame, profiles: DataFrame,
                         as_of: _dt.datetime | str | None = None, max_age_days: int = 30) -> DataFrame:
    """Credited artists whose latest usable profile is missing or older than ``max_age_days``."""
    ref = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    cands = credits_timed.groupBy("artist_id").agg(F.max("fetched_at").alias("last_credited_at"))
    last = profiles.groupBy(F.col("request_id").alias("artist_id")).agg(
        F.max("fetched_at").alias("last_profile_at")
    )
    j = cands.join(last, "artist_id", "left")
    stale = F.col("last_profile_at").isNull() | (
        F.col("last_profile_at") < ref - F.make_dt_interval(F.lit(max_age_days))
    )
    return j.where(stale).select("artist_id", "last_profile_at", "last_credited_at")


def _set_changes(members: DataFrame, keys: list[str], order_ts: DataFrame) -> DataFrame:
    """Compare each run's member set with the previous run's, per entity.

    ``members``: (keys..., run_id, member), distinct; ``order_ts``: (keys...,
    run_id, ts), one row per run of the entity. Runs are numbered 1, 2, ...
    per entity by (ts, run_id); then one window per (entity, member) over the
    runs that hold the member tells whether it was held by the previous run
    (kept, else entered) and whether the next run still holds it (else it
    exits there). No set is collected and no anti-join is needed; a window
    holds one member's runs, bounded by the number of runs.
    Returns (keys..., run_id, previous_run_id, size, entered, exited, kept).
    """
    w = Window.partitionBy(*keys).orderBy("ts", "run_id")
    runs = order_ts.select(
        *keys, "run_id",
        F.row_number().over(w).alias("k"),
        F.lag("run_id").over(w).alias("previous_run_id"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n"),
    )
    m = members.join(runs.select(*keys, "run_id", "k", "n"), [*keys, "run_id"])
    wm = Window.partitionBy(*keys, "member").orderBy("k")
    m = m.select(
        *keys, "k", "n",
        (F.lag("k").over(wm) == F.col("k") - 1).alias("was_there"),
        F.coalesce(F.lead("k").over(wm) == F.col("k") + 1, F.lit(False)).alias("stays"),
    )
    held = m.groupBy(*keys, "k").agg(
        F.count(F.lit(1)).alias("size"),
        F.count(F.when(F.col("was_there"), 1)).alias("kept"),
    )
    # a member that does not stay exits in the next run, if there is one
    gone = m.where(~F.col("stays") & (F.col("k") < F.col("n"))).groupBy(
        *keys, (F.col("k") + 1).alias("k")).agg(F.count(F.lit(1)).alias("exited"))
    out = runs.join(held, [*keys, "k"], "left").join(gone, [*keys, "k"], "left")
    zero = F.lit(0).cast("bigint")
    size_c = F.coalesce("size", zero)
    kept_c = F.coalesce("kept", zero)
    return out.select(
        *keys,
        "run_id",
        "previous_run_id",
        size_c.alias("size"),
        (size_c - kept_c).alias("entered"),
        F.coalesce("exited", zero).alias("exited"),
        kept_c.alias("kept"),
    )


def playlist_membership_changes(items: DataFrame, walk: DataFrame) -> DataFrame:
    """Per playlist, tracks added and removed between consecutive runs that read it.

    ``items``: playlist_items rows; ``walk``: the effective playlist pages
    (``page_walk``), used to order a playlist's runs by their first page fetch.
    """
    members = items.where(F.col("track_id").isNotNull()).select(
        "playlist_id", "run_id", F.col("track_id").alias("member")
    ).distinct()
    order = walk.groupBy("playlist_id", "run_id").agg(F.min("fetched_at").alias("ts"))
    order = order.join(items.select("playlist_id", "run_id").distinct(), ["playlist_id", "run_id"],
                       "left_semi")
    ch = _set_changes(members, ["playlist_id"], order)
    return ch.select(
        "playlist_id",
        "run_id",
        "previous_run_id",
        F.col("size").alias("tracks"),
        F.col("entered").alias("added"),
        F.col("exited").alias("removed"),
    )


def playlist_artist_churn(credits: DataFrame, walk: DataFrame) -> DataFrame:
    """Per playlist, credited artists entering and leaving between consecutive runs that read it.

    The artist-level twin of ``playlist_membership_changes``: runs are ordered
    by their first effective page fetch, then run id; a run's set is the
    distinct artist ids credited on its kept pages.
    """
    members = credits.select(
        "playlist_id", "run_id", F.col("artist_id").alias("member")
    ).distinct()
    order = walk.groupBy("playlist_id", "run_id").agg(F.min("fetched_at").alias("ts"))
    order = order.join(members.select("playlist_id", "run_id").distinct(),
                       ["playlist_id", "run_id"], "left_semi")
    ch = _set_changes(members, ["playlist_id"], order)
    return ch.select(
        "playlist_id", "run_id", "previous_run_id", F.col("size").alias("artists"),
        "entered", "exited", "kept",
    )


def artist_genre_drift(history_rows: DataFrame) -> DataFrame:
    """Per artist, genres added and dropped from one profile version to the next.

    One row per version whose genre list differs, as a set, from the version
    before it; ``added`` and ``removed`` are sorted.
    """
    w = Window.partitionBy("artist_id").orderBy("valid_from")
    v = history_rows.select(
        "artist_id", "valid_from", "genres",
        F.lag("valid_from").over(w).alias("previous_valid_from"),
        F.lag("genres").over(w).alias("previous_genres"),
    ).where(F.col("previous_valid_from").isNotNull())
    added = F.array_sort(F.array_except(F.coalesce("genres", F.array().cast("array<string>")),
                                        F.coalesce("previous_genres",
                                                   F.array().cast("array<string>"))))
    removed = F.array_sort(F.array_except(F.coalesce("previous_genres",
                                                     F.array().cast("array<string>")),
                                          F.coalesce("genres", F.array().cast("array<string>"))))
    out = v.select("artist_id", "valid_from", "previous_valid_from", added.alias("added"),
                   removed.alias("removed"))
    return out.where((F.size("added") > 0) | (F.size("removed") > 0))


def top_track_chart_moves(latest: DataFrame) -> DataFrame:
    """Per artist and market, tracks entering, leaving and staying in the top tracks run to run."""
    tt = latest.where((F.col("endpoint") == "top_tracks") & F.col("usable")).select(
        "run_id",
        F.col("request_key").alias("artist_id"),
        F.coalesce("market", F.lit(NO_MARKET)).alias("market"),
        F.col("fetched_at").alias("ts"),
        json_elements("body", "tracks", TRACK_ELEMENT).alias("tracks"),
    )
    charts = tt.select(
        "artist_id", "market", "run_id", "ts",
        F.get("tracks", 0)["id"].alias("leader"),
    )
    members = tt.select(
        "artist_id", "market", "run_id", F.explode("tracks.id").alias("member")
    ).where(F.col("member").isNotNull()).distinct()
    ch = _set_changes(members, ["artist_id", "market"], charts.select(
        "artist_id", "market", "run_id", "ts"))
    out = ch.join(charts.select("artist_id", "market", "run_id", "leader"),
                  ["artist_id", "market", "run_id"], "left")
    market = F.when(F.col("market") != NO_MARKET, F.col("market"))
    return out.select(
        "artist_id", market.alias("market"), "run_id", "previous_run_id", "entered", "exited",
        "kept", "leader",
    )


# Reference SQL (DuckDB dialect), written independently of the DataFrame code
# and used by the tests.
def _history_sql(body: str) -> str:
    from beatgrid.operators.extract import (
        BRONZE_CTE, CREDITS_CTE, ENTRIES_CTE, PAGES_CTE, PROFILES_CTE, _sql,
    )

    return _sql(PAGES_CTE, ENTRIES_CTE, CREDITS_CTE, PROFILES_CTE, BRONZE_CTE) + body


CURRENT_PROFILE_CTE = """
, current_profile AS (
  SELECT request_id AS artist_id, name, popularity, genres, followers, url, run_id,
         fetched_at AS last_fetched_at, first_seen_at, fetches
  FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, run_id DESC) AS rn,
           min(fetched_at) OVER (PARTITION BY request_id) AS first_seen_at,
           count(*) OVER (PARTITION BY request_id) AS fetches
    FROM profiles
  ) WHERE rn = 1
), elements AS (
  SELECT run_id, request_key AS artist_id, market, fetched_at,
         json_extract_string(t, '$.id') AS track_id,
         TRY_CAST(json_extract(t, '$.popularity') AS INTEGER) AS popularity
  FROM (SELECT run_id, request_key, market, fetched_at,
               unnest(json_extract(ok_body, '$.tracks[*]')) AS t
        FROM latest WHERE endpoint = 'top_tracks' AND usable)
  WHERE json_type(t) = 'OBJECT'
)
"""

ARTIST_CURRENT_PROFILE_SQL = _history_sql(CURRENT_PROFILE_CTE + "SELECT * FROM current_profile")

ARTIST_FOLLOWER_GROWTH_SQL = _history_sql("""
, p AS (SELECT * FROM profiles WHERE followers IS NOT NULL)
, g AS (SELECT request_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
               count(*) AS profiles FROM p GROUP BY request_id)
, f AS (
  SELECT g.*,
         (SELECT max(followers) FROM p WHERE p.request_id = g.request_id AND p.fetched_at = g.first_at)
           AS first_followers,
         (SELECT max(followers) FROM p WHERE p.request_id = g.request_id AND p.fetched_at = g.last_at)
           AS last_followers
  FROM g)
SELECT request_id AS artist_id, first_at, last_at, first_followers, last_followers,
       last_followers - first_followers AS growth,
       CASE WHEN first_followers <> 0
            THEN (last_followers - first_followers) / first_followers END AS growth_ratio,
       profiles
FROM f
""")

TRACK_POPULARITY_CHANGE_SQL = _history_sql(CURRENT_PROFILE_CTE + """
, o AS (SELECT * FROM elements WHERE track_id IS NOT NULL AND popularity IS NOT NULL)
, g AS (SELECT track_id, market, count(*) AS observations, min(fetched_at) AS first_seen,
               max(fetched_at) AS last_seen FROM o GROUP BY ALL)
, f AS (
  SELECT g.*,
         (SELECT max(popularity) FROM o WHERE o.track_id = g.track_id AND o.market = g.market
            AND o.fetched_at = g.first_seen) AS first_popularity,
         (SELECT max(popularity) FROM o WHERE o.track_id = g.track_id AND o.market = g.market
            AND o.fetched_at = g.last_seen) AS last_popularity
  FROM g)
SELECT track_id, market, observations, first_seen, last_seen, first_popularity, last_popularity,
       last_popularity - first_popularity AS popularity_change
FROM f
""")

ARTIST_PROFILE_HISTORY_SQL = _history_sql("""
, l AS (
  SELECT request_id AS artist_id, run_id, fetched_at, name, popularity, genres, followers,
         lag(name) OVER w AS ln, lag(popularity) OVER w AS lp, lag(genres) OVER w AS lg,
         lag(followers) OVER w AS lf, row_number() OVER w AS rn
  FROM profiles WINDOW w AS (PARTITION BY request_id ORDER BY fetched_at, run_id)
), v AS (
  SELECT * FROM l
  WHERE rn = 1 OR NOT (name IS NOT DISTINCT FROM ln AND popularity IS NOT DISTINCT FROM lp
                       AND genres IS NOT DISTINCT FROM lg AND followers IS NOT DISTINCT FROM lf)
)
SELECT artist_id, name, popularity, genres, followers, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY artist_id ORDER BY fetched_at, run_id) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY artist_id ORDER BY fetched_at, run_id) IS NULL AS is_current
FROM v
""")

STALE_ARTIST_REFRESH_SQL = _history_sql("""
, cand AS (SELECT artist_id, max(fetched_at) AS last_credited_at FROM credits GROUP BY artist_id)
, lastp AS (SELECT request_id AS artist_id, max(fetched_at) AS last_profile_at FROM profiles
            GROUP BY request_id)
SELECT c.artist_id, l.last_profile_at, c.last_credited_at
FROM cand c LEFT JOIN lastp l USING (artist_id)
WHERE l.last_profile_at IS NULL OR l.last_profile_at < now() - INTERVAL 30 DAY
""")

PLAYLIST_MEMBERSHIP_CHANGES_SQL = _history_sql("""
, items AS (SELECT run_id, playlist_id, json_extract_string(item, '$.track.id') AS track_id
            FROM entries)
, runs AS (
  SELECT i.playlist_id, i.run_id,
         (SELECT min(p.fetched_at) FROM pages p WHERE p.run_id = i.run_id
            AND p.playlist_id = i.playlist_id) AS ts
  FROM (SELECT DISTINCT playlist_id, run_id FROM items) i
), ordered AS (
  SELECT *, lag(run_id) OVER (PARTITION BY playlist_id ORDER BY ts, run_id) AS prev FROM runs
), sets AS (SELECT DISTINCT playlist_id, run_id, track_id FROM items WHERE track_id IS NOT NULL)
SELECT o.playlist_id, o.run_id, o.prev AS previous_run_id,
       (SELECT count(*) FROM sets s WHERE s.playlist_id = o.playlist_id AND s.run_id = o.run_id)
         AS tracks,
       (SELECT count(*) FROM sets s WHERE s.playlist_id = o.playlist_id AND s.run_id = o.run_id
          AND NOT EXISTS (SELECT 1 FROM sets t WHERE t.playlist_id = o.playlist_id
                          AND t.run_id = o.prev AND t.track_id = s.track_id)) AS added,
       CASE WHEN o.prev IS NULL THEN 0 ELSE
         (SELECT count(*) FROM sets t WHERE t.playlist_id = o.playlist_id AND t.run_id = o.prev
            AND NOT EXISTS (SELECT 1 FROM sets s WHERE s.playlist_id = o.playlist_id
                            AND s.run_id = o.run_id AND s.track_id = t.track_id)) END AS removed
FROM ordered o
""")

TOP_TRACK_CHART_MOVES_SQL = _history_sql(CURRENT_PROFILE_CTE + """
, charts AS (
  SELECT run_id, request_key AS artist_id, market, fetched_at AS ts,
         json_extract_string(ok_body, '$.tracks[0].id') AS leader
  FROM latest WHERE endpoint = 'top_tracks' AND usable
), ordered AS (
  SELECT *, lag(run_id) OVER (PARTITION BY artist_id, market ORDER BY ts, run_id) AS prev FROM charts
), sets AS (SELECT DISTINCT artist_id, market, run_id, track_id FROM elements
            WHERE track_id IS NOT NULL)
, counted AS (
  SELECT o.artist_id, o.market, o.run_id, o.prev AS previous_run_id, o.leader,
         (SELECT count(*) FROM sets s WHERE s.artist_id = o.artist_id AND s.market = o.market
            AND s.run_id = o.run_id) AS size,
         (SELECT count(*) FROM sets s WHERE s.artist_id = o.artist_id AND s.market = o.market
            AND s.run_id = o.run_id
            AND EXISTS (SELECT 1 FROM sets t WHERE t.artist_id = o.artist_id AND t.market = o.market
                        AND t.run_id = o.prev AND t.track_id = s.track_id)) AS kept,
         (SELECT count(*) FROM sets t WHERE t.artist_id = o.artist_id AND t.market = o.market
            AND t.run_id = o.prev
            AND NOT EXISTS (SELECT 1 FROM sets s WHERE s.artist_id = o.artist_id
                            AND s.market = o.market AND s.run_id = o.run_id
                            AND s.track_id = t.track_id)) AS exited
  FROM ordered o)
SELECT artist_id, market, run_id, previous_run_id, size - kept AS entered, exited, kept, leader
FROM counted
""")

PLAYLIST_ARTIST_CHURN_SQL = _history_sql("""
, runs AS (
  SELECT i.playlist_id, i.run_id,
         (SELECT min(p.fetched_at) FROM pages p WHERE p.run_id = i.run_id
            AND p.playlist_id = i.playlist_id) AS ts
  FROM (SELECT DISTINCT playlist_id, run_id FROM credits) i
), ordered AS (
  SELECT *, lag(run_id) OVER (PARTITION BY playlist_id ORDER BY ts, run_id) AS prev FROM runs
), sets AS (SELECT DISTINCT playlist_id, run_id, artist_id FROM credits)
, counted AS (
  SELECT o.playlist_id, o.run_id, o.prev AS previous_run_id,
         (SELECT count(*) FROM sets s WHERE s.playlist_id = o.playlist_id AND s.run_id = o.run_id)
           AS artists,
         (SELECT count(*) FROM sets s WHERE s.playlist_id = o.playlist_id AND s.run_id = o.run_id
            AND EXISTS (SELECT 1 FROM sets t WHERE t.playlist_id = o.playlist_id
                        AND t.run_id = o.prev AND t.artist_id = s.artist_id)) AS kept,
         (SELECT count(*) FROM sets t WHERE t.playlist_id = o.playlist_id AND t.run_id = o.prev
            AND NOT EXISTS (SELECT 1 FROM sets s WHERE s.playlist_id = o.playlist_id
                            AND s.run_id = o.run_id AND s.artist_id = t.artist_id)) AS exited
  FROM ordered o)
SELECT playlist_id, run_id, previous_run_id, artists, artists - kept AS entered, exited, kept
FROM counted
""")
