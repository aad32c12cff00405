"""How many artists a genre reaches by market and release year, from sketches that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.operators import extract

GROUP = ["genre", "market", "release_year"]
REACH_SCHEMA = "genre string, market string, release_year int, artists binary"
#: Sketches of 2^14 registers miss the exact number by 0.8 % on average.
PRECISION = 14


def reach_facts(latest: DataFrame) -> DataFrame:
    """Each artist's genres with the markets and release years of its top tracks, as one run found them.

    Tracks whose release date doesn't begin with four digits are left out, and
    so are null genres and markets.
    """
    tracks = extract.top_track_elements(latest).where(
        F.col("market").isNotNull() & F.col("release_date").rlike("^[0-9]{4}"))
    years = tracks.groupBy("run_id", "artist_id", "market").agg(
        F.collect_set(F.substring("release_date", 1, 4).cast("int")).alias("years"))
    genres = extract.artist_profiles(latest).select("run_id", F.col("request_id").alias("artist_id"), "genres")
    return genres.join(years, ["run_id", "artist_id"]).select(
        "run_id", "artist_id", "market", "years", F.explode(F.array_distinct("genres")).alias("genre")
    ).where(F.col("genre").isNotNull()).select(
        "run_id", "genre", "market", F.explode("years").alias("release_year"), "artist_id")


def merged_reach(stored: DataFrame | None, facts: DataFrame) -> DataFrame:
    """One sketch of artists for each genre, market and year: those stored, with new facts added."""
    new = facts.groupBy(*GROUP).agg(F.hll_sketch_agg("artist_id", PRECISION).alias("artists"))
    if stored is None:
        return new
    return stored.unionByName(new).groupBy(*GROUP).agg(F.hll_union_agg("artists").alias("artists"))


def reach_cube(stored: DataFrame) -> DataFrame:
    """Estimated artists for each group and all subtotals; a null column means all of its values."""
    count = F.hll_sketch_estimate(F.hll_union_agg("artists")).cast("double")
    return stored.cube(*GROUP).agg(count.alias("approx_artists"))
