"""Checks of the bronze tables before the silver load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.functions import int_text, parse_release_date, trim_spaces


def unreadable(column: str) -> Column:
    """Whether a bronze value is there but silver can't read it and would take its default."""
    read = {
        "popularity": int_text(column),
        "followers": int_text(column, bits=64),
        "duration_ms": F.when(int_text(column, bits=64) >= 0, F.lit(0)),
        "release_date": parse_release_date(column, None),
    }.get(column)
    return F.lit(False) if read is None else F.col(column).isNotNull() & read.isNull()


def column_quality(bronze: DataFrame, name: str) -> DataFrame:
    """One row for each column of a bronze table: missing, blank, padded and unreadable values.

    All columns are counted in one pass; an empty table gives zeros.
    """
    def counts(column: str) -> Column:
        c = F.col(column)
        blank = trim_spaces(c) == ""
        return F.struct(
            F.lit(column).alias("column_name"), F.count_if(c.isNull()).alias("nulls"), F.count_if(blank).alias("blank"),
            F.count_if(~blank & (c.startswith(" ") | c.endswith(" "))).alias("padded"),
            F.count_if(unreadable(column)).alias("unreadable"))

    found = bronze.agg(F.count(F.lit(1)).alias("row_count"), F.array(*map(counts, bronze.columns)).alias("columns"))
    return found.select(F.lit(name).alias("table_name"), "row_count", F.inline("columns")).select(
        "table_name", "column_name", "row_count", "nulls", "blank", "padded", "unreadable")


def unreadable_rows(bronze: DataFrame) -> DataFrame:
    """The rows with at least one unreadable value."""
    found = F.lit(False)
    for column in bronze.columns:
        found |= unreadable(column)
    return bronze.where(found)


def catalog_link_check(dim_playlist: DataFrame, dim_artist: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Artist ids that break the join of tracks with their artists, with their rows in each dimension.

    ``missing`` ids have no artist row; ``repeated`` ones have several, and each
    of their track rows comes out of the join that many times (``gold_rows``).
    """
    tables = {"playlist_rows": dim_playlist, "artist_rows": dim_artist, "track_rows": dim_track}
    ids = reduce(DataFrame.unionByName, (
        rows.select("artist_id", *(F.lit(int(n == name)).alias(n) for n in tables)) for name, rows in tables.items()))
    found = ids.groupBy("artist_id").agg(*(F.sum(n).alias(n) for n in tables)).where(F.col("artist_rows") != 1)
    return found.select("artist_id", F.when(F.col("artist_rows") == 0, "missing").otherwise("repeated").alias("issue"), *tables,
                        (F.col("track_rows") * F.greatest("artist_rows", F.lit(1))).alias("gold_rows"))
