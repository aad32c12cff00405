"""Generic row operators and the cleaning previews of the three bronze tables.

The previews run in a fixed order -- drop exact copies, trim, fill, drop rows
with nulls -- so two rows that differed only by padding both survive the
deduplication and end up identical after trimming. They are previews: the
silver dimensions are built from raw bronze, not from these frames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.functions import trim_spaces


def dedupe(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (nulls compare equal), keeping one.

    Planned as a hash aggregate with a map-side partial step, so a value
    copied millions of times is collapsed before the shuffle.
    """
    return df.dropDuplicates()


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim the space character from both ends of the given text columns."""
    cols = set(cols)
    return df.select(*[trim_spaces(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_nulls(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (default: every column); ``''`` stays."""
    return df.dropna(how="any", subset=list(cols) if cols is not None else None)


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls of the named columns with constants."""
    return df.fillna(dict(values))


def stringify(df: DataFrame) -> DataFrame:
    """Cast every column to text in one projection; nulls stay null."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{output_name: input_column}``."""
    return df.select(*[F.col(src).alias(out) for out, src in mapping.items()])


def clean_playlist(bronze: DataFrame) -> DataFrame:
    """Cleaning preview of bronze playlist artists (id, name, track_name, genres trimmed)."""
    out = trim_columns(dedupe(bronze), ["id", "name", "track_name", "genres"])
    return drop_nulls(out)


def clean_artists(bronze: DataFrame) -> DataFrame:
    """Cleaning preview of bronze artist details (followers and url are not trimmed)."""
    out = trim_columns(dedupe(bronze), ["id", "name", "genres", "popularity"])
    return drop_nulls(out)


def clean_tracks(bronze: DataFrame) -> DataFrame:
    """Cleaning preview of bronze top tracks: trim all, default missing previews, drop nulls."""
    out = trim_columns(dedupe(bronze), bronze.columns)
    out = fill_nulls(out, {"preview_url": "unknown_preview_url"})
    return drop_nulls(out)


def stringify_except(df: DataFrame, keep: Iterable[str]) -> DataFrame:
    """Cast every column to text except those in ``keep``."""
    keep = set(keep)
    return df.select(
        *[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in df.columns]
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column, as a DataFrame (never collected)."""
    return df.select(col).distinct()


def lookup(keys: DataFrame, records: DataFrame, on: list[str]) -> DataFrame:
    """Attach a looked-up record to each key; keys whose lookup failed are dropped."""
    return keys.join(records, on, "inner")


def pending(keys: DataFrame, records: DataFrame, on: list[str]) -> DataFrame:
    """Distinct keys that have no record yet."""
    return keys.select(*on).distinct().join(records.select(*on), on, "left_anti")


def order_report(df: DataFrame, metrics: list[str], tie_breakers: list[str]) -> DataFrame:
    """Sort a report by metrics, highest first, then by tie-breakers ascending."""
    return df.orderBy(*[F.desc(m) for m in metrics], *tie_breakers)
