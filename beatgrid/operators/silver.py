"""Silver dimensions: type, rename and default every bronze row.

Each dimension is one projection over the raw bronze table -- no row is
dropped, merged or trimmed, and every output column is non-null. Text that
does not hold a valid number or date gets the documented default, in ANSI
mode or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.functions import (
    default_if_null,
    duration_label,
    int_text,
    parse_release_date,
    thousands_label,
)


def dim_playlist(bronze: DataFrame) -> DataFrame:
    """Playlist dimension: one row per bronze playlist-artist row.

    ``popularity`` is the artist's popularity (the bronze grain is one row per
    artist of a playlist, with the first track that credits it).
    """
    return bronze.select(
        default_if_null("id", "unknown_id").alias("artist_id"),
        default_if_null("name", "unknown_name").alias("artist_name"),
        default_if_null("track_name", "unknown_track").alias("track_name"),
        default_if_null("genres", "unknown_genre").alias("genres"),
        F.coalesce(int_text("popularity"), F.lit(0)).alias("popularity"),
        default_if_null("playlist_id", "unknown_id").alias("playlist_id"),
    )


def dim_artist(bronze: DataFrame) -> DataFrame:
    """Artist dimension with a dotted follower label and a numeric follower count."""
    return bronze.select(
        default_if_null("id", "unknown_id").alias("artist_id"),
        default_if_null("name", "unknown_name").alias("artist_name"),
        default_if_null("genres", "unknown_genre").alias("genres"),
        F.coalesce(int_text("popularity"), F.lit(0)).alias("popularity"),
        thousands_label("followers").alias("followers_label"),
        default_if_null("url", "unknown_url").alias("url"),
        F.coalesce(int_text("followers", bits=64), F.lit(0).cast("bigint")).alias("followers"),
    )


def dim_track(bronze: DataFrame, *also: str) -> DataFrame:
    """Track dimension with a strict release date and an ``m:ss`` duration label.

    The preview URL is not carried; ``url`` is the track page. Columns named
    in ``also`` are kept as they are.
    """
    return bronze.select(
        default_if_null("artist_id", "unknown_id").alias("artist_id"),
        default_if_null("track_id", "unknown_id").alias("track_id"),
        default_if_null("track_name", "unknown_track").alias("track_name"),
        F.coalesce(int_text("popularity"), F.lit(0)).alias("popularity"),
        default_if_null("album_name", "unknown_album").alias("album_name"),
        parse_release_date("release_date").alias("release_date"),
        duration_label("duration_ms").alias("duration_label"),
        default_if_null("external_url", "unknown_url").alias("url"),
        *also,
    )


# Reference SQL (DuckDB dialect) for the cleaning previews and dimensions,
# written independently of the DataFrame code and used by the tests.
INT_TEXT_SQL = (
    "CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+ *') "
    "THEN TRY_CAST(trim({c}, ' ') AS {t}) END"
)


def _int_sql(c: str, t: str = "INTEGER") -> str:
    return INT_TEXT_SQL.format(c=c, t=t)


CLEAN_PLAYLIST_SQL = """
SELECT trim(id, ' ') AS id, trim(track_name, ' ') AS track_name, trim(name, ' ') AS name,
       popularity, trim(genres, ' ') AS genres, playlist_id
FROM (SELECT DISTINCT * FROM bronze_playlist_artists)
WHERE id IS NOT NULL AND track_name IS NOT NULL AND name IS NOT NULL
  AND popularity IS NOT NULL AND genres IS NOT NULL AND playlist_id IS NOT NULL
"""

CLEAN_ARTISTS_SQL = """
SELECT trim(id, ' ') AS id, trim(name, ' ') AS name, trim(genres, ' ') AS genres,
       trim(popularity, ' ') AS popularity, followers, url
FROM (SELECT DISTINCT * FROM bronze_artist_details)
WHERE id IS NOT NULL AND name IS NOT NULL AND genres IS NOT NULL
  AND popularity IS NOT NULL AND followers IS NOT NULL AND url IS NOT NULL
"""

CLEAN_TRACKS_SQL = """
SELECT * FROM (
  SELECT trim(artist_id, ' ') AS artist_id, trim(track_id, ' ') AS track_id,
         trim(track_name, ' ') AS track_name, trim(popularity, ' ') AS popularity,
         trim(album_name, ' ') AS album_name, trim(release_date, ' ') AS release_date,
         coalesce(trim(preview_url, ' '), 'unknown_preview_url') AS preview_url,
         trim(duration_ms, ' ') AS duration_ms, trim(external_url, ' ') AS external_url
  FROM (SELECT DISTINCT * FROM bronze_top_tracks)
) WHERE artist_id IS NOT NULL AND track_id IS NOT NULL AND track_name IS NOT NULL
    AND popularity IS NOT NULL AND album_name IS NOT NULL AND release_date IS NOT NULL
    AND duration_ms IS NOT NULL AND external_url IS NOT NULL
"""

DIM_PLAYLIST_SQL = f"""
SELECT coalesce(id, 'unknown_id') AS artist_id, coalesce(name, 'unknown_name') AS artist_name,
       coalesce(track_name, 'unknown_track') AS track_name,
       coalesce(genres, 'unknown_genre') AS genres,
       coalesce({_int_sql('popularity')}, 0) AS popularity,
       coalesce(playlist_id, 'unknown_id') AS playlist_id
FROM bronze_playlist_artists
"""

_FOLLOWERS_LABEL_SQL = """
CASE WHEN regexp_full_match(followers, ' *[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)? *')
     THEN replace(format('{:,}', CAST(round_even(CAST(trim(followers, ' ') AS DOUBLE), 0)
                                      AS HUGEINT)), ',', '.')
     ELSE '0' END
"""

DIM_ARTIST_SQL = f"""
SELECT coalesce(id, 'unknown_id') AS artist_id, coalesce(name, 'unknown_name') AS artist_name,
       coalesce(genres, 'unknown_genre') AS genres,
       coalesce({_int_sql('popularity')}, 0) AS popularity,
       {_FOLLOWERS_LABEL_SQL} AS followers_label,
       coalesce(url, 'unknown_url') AS url,
       coalesce({_int_sql('followers', 'BIGINT')}, 0) AS followers
FROM bronze_artist_details
"""

DIM_TRACK_SQL = f"""
SELECT coalesce(artist_id, 'unknown_id') AS artist_id, coalesce(track_id, 'unknown_id') AS track_id,
       coalesce(track_name, 'unknown_track') AS track_name,
       coalesce({_int_sql('popularity')}, 0) AS popularity,
       coalesce(album_name, 'unknown_album') AS album_name,
       coalesce(CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN TRY_CAST(release_date AS DATE) END, DATE '1900-01-01') AS release_date,
       CASE WHEN {_int_sql('duration_ms', 'BIGINT')} >= 0
            THEN CAST({_int_sql('duration_ms', 'BIGINT')} // 60000 AS VARCHAR) || ':' ||
                 lpad(CAST(({_int_sql('duration_ms', 'BIGINT')} % 60000) // 1000 AS VARCHAR), 2, '0')
            ELSE '0:00' END AS duration_label,
       coalesce(external_url, 'unknown_url') AS url
FROM bronze_top_tracks
"""
