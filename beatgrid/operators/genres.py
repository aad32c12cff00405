"""Genre views over the extraction: playlist mixes, audio character and estimates.

The ``approx_*`` reports use Spark's HyperLogLog++ sketch
(``approx_count_distinct``) and Greenwald-Khanna quantiles
(``percentile_approx``); both merge map-side, so a popular genre never
gathers its values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 5 standard
# deviations stay inside a 5% error bound, and small counts are exact.
SKETCH_RSD = 0.01
# Rank accuracy of the quantile sketch (relative error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def playlist_genre_mix(playlist_artists: DataFrame) -> DataFrame:
    """Per playlist read, the share of its profiled artists listing each single genre."""
    totals = playlist_artists.groupBy("run_id", "playlist_id").agg(
        F.count(F.lit(1)).alias("artists_total")
    )
    pieces = F.array_distinct(F.filter(F.split(F.coalesce("genres", F.lit("")), ","),
                                       lambda x: x != ""))
    g = playlist_artists.select("run_id", "playlist_id", F.explode(pieces).alias("genre"))
    g = g.groupBy("run_id", "playlist_id", "genre").agg(F.count(F.lit(1)).alias("artists"))
    out = g.join(totals, ["run_id", "playlist_id"])
    return out.select(
        "run_id", "playlist_id", "genre", "artists", "artists_total",
        (F.col("artists") / F.col("artists_total")).cast("double").alias("share"),
    )


def latest_track_measures(features: DataFrame) -> DataFrame:
    """Per track, the measures of its extracted feature row with the greatest run id."""
    from beatgrid.sources.schemas import MEASURE_NAMES

    g = features.groupBy("track_id").agg(
        F.max(F.struct("run_id", *MEASURE_NAMES)).alias("m")
    )
    return g.select("track_id", *[F.col("m")[c].alias(c) for c in MEASURE_NAMES])


def audio_profile_by_genre(measures: DataFrame, top_tracks: DataFrame,
                           current: DataFrame) -> DataFrame:
    """Average audio character of each genre's tracks.

    A track belongs to a genre when any artist it was fetched for lists the
    genre in its current profile; each (genre, track) pair counts once.
    """
    artists = top_tracks.where(F.col("track_id").isNotNull()).select(
        "track_id", "artist_id"
    ).distinct()
    genres = current.select("artist_id", F.explode("genres").alias("genre")).where(
        F.col("genre").isNotNull())
    pairs = artists.join(genres, "artist_id").select("genre", "track_id").distinct()
    p = pairs.join(measures, "track_id")
    return p.groupBy("genre").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.avg("danceability").alias("avg_danceability"),
        F.avg("energy").alias("avg_energy"),
        F.avg("valence").alias("avg_valence"),
        F.avg("tempo").alias("avg_tempo"),
    )


def approx_genre_artist_count(profiles: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct artists listing each genre over all profile fetches."""
    g = profiles.select("request_id", F.explode("genres").alias("genre"))
    return g.where(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.approx_count_distinct("request_id", rsd).cast("double").alias("approx_artists")
    )


def approx_playlist_artist_reach(credits: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per playlist: exact entry count and estimated distinct credited artists.

    An exact distinct count beside a sketch would keep one sketch per entry, so
    the two are separate aggregates that meet as one row each per playlist.
    """
    entries = credits.select("playlist_id", "run_id", "position").distinct().groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("entries"))
    reach = credits.groupBy("playlist_id").agg(
        F.approx_count_distinct("artist_id", rsd).cast("double").alias("approx_artists"))
    return entries.unionByName(reach, allowMissingColumns=True).groupBy("playlist_id").agg(
        F.max("entries").alias("entries"), F.max("approx_artists").alias("approx_artists"))


def approx_popularity_quantiles(current: DataFrame,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of current artist popularity per genre."""
    g = current.where(F.col("popularity").isNotNull()).select(
        F.explode(F.array_distinct("genres")).alias("genre"), "popularity"
    ).where(F.col("genre").isNotNull())
    q = F.percentile_approx("popularity", [0.5, 0.9], accuracy)
    out = g.groupBy("genre").agg(F.count(F.lit(1)).alias("artists"), q.alias("q"))
    return out.select(
        "genre", "artists",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


# Reference SQL (DuckDB dialect), written independently of the DataFrame code
# and used by the tests.
def _genres_sql(body: str) -> str:
    from beatgrid.operators.history import _history_sql, CURRENT_PROFILE_CTE

    return _history_sql(CURRENT_PROFILE_CTE + body)


PLAYLIST_GENRE_MIX_SQL = _genres_sql("""
, tot AS (SELECT run_id, playlist_id, count(*) AS artists_total FROM pa GROUP BY ALL)
, g AS (SELECT DISTINCT run_id, playlist_id, popularity_rank, unnest(string_split(genres, ',')) AS genre
        FROM pa)
SELECT g.run_id, g.playlist_id, g.genre, count(*) AS artists, t.artists_total,
       count(*) / t.artists_total AS share
FROM g JOIN tot t USING (run_id, playlist_id)
WHERE g.genre <> ''
GROUP BY g.run_id, g.playlist_id, g.genre, t.artists_total
""")

AUDIO_PROFILE_BY_GENRE_SQL = _genres_sql("""
, measures AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY run_id DESC) AS rn FROM features
  ) WHERE rn = 1
), pairs AS (
  SELECT DISTINCT g.genre, t.track_id
  FROM (SELECT DISTINCT track_id, artist_id FROM top WHERE track_id IS NOT NULL) t
  JOIN (SELECT artist_id, unnest(genres) AS genre FROM current_profile) g USING (artist_id)
  WHERE g.genre IS NOT NULL
)
SELECT p.genre, count(*) AS tracks, avg(m.danceability) AS avg_danceability,
       avg(m.energy) AS avg_energy, avg(m.valence) AS avg_valence, avg(m.tempo) AS avg_tempo
FROM pairs p JOIN measures m USING (track_id)
GROUP BY p.genre
""")
