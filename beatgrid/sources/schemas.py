"""Declared schemas: the landing table, the response bodies and the bronze tables.

Bodies are parsed with these schemas, never with inference, so a missing field
is null, a field of the wrong JSON type is null, and unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One row per landed fetch of the web API.
LANDING = _struct(
    ("run_id", L),
    ("endpoint", S),
    ("request_key", S),
    ("market", S),
    ("page_offset", L),
    ("status", I),
    ("body", S),
    ("fetched_at", T.TimestampType()),
    ("landed_at", T.TimestampType()),
)

# The request identity inside one run; market and page_offset may be null.
REQUEST_KEY = ["run_id", "endpoint", "request_key", "market", "page_offset"]

# Elements stay JSON text at first, so one of a wrong type doesn't void the others.
PLAYLIST_BODY = _struct(("limit", L), ("offset", L), ("total", L), ("items", T.ArrayType(S)))
NAMED = _struct(("id", S), ("name", S))
PLAYLIST_ITEM = _struct(
    ("added_at", S),
    ("track", _struct(("id", S), ("name", S), ("artists", T.ArrayType(NAMED)))),
)
# Whole pages, and their sizes only; an element that is no object leaves ``items`` null.
PLAYLIST_PAGE = _struct(("total", L), ("items", T.ArrayType(PLAYLIST_ITEM)))
PLAYLIST_SIZE = _struct(("total", L), ("items", T.ArrayType(_struct(("added_at", S)))))

# Text fields are read as they are, so that a number or an object isn't taken for text.
V = T.VariantType()
ARTIST_BODY = _struct(
    ("id", V),
    ("name", V),
    ("genres", T.ArrayType(V)),
    ("popularity", I),
    ("followers", _struct(("total", L))),
    ("external_urls", T.MapType(S, V)),
)

TRACK_ELEMENT = _struct(
    ("id", S),
    ("name", S),
    ("popularity", I),
    ("album", _struct(("name", S), ("release_date", S), ("release_date_precision", S))),
    ("preview_url", S),
    ("duration_ms", L),
    ("external_urls", T.MapType(S, S)),
    ("artists", T.ArrayType(_struct(("id", S)))),
)

# The thirteen audio measures, in the order the endpoint documents them.
AUDIO_MEASURES: list[tuple[str, T.DataType]] = [
    ("danceability", D),
    ("energy", D),
    ("key", I),
    ("loudness", D),
    ("mode", I),
    ("speechiness", D),
    ("acousticness", D),
    ("instrumentalness", D),
    ("liveness", D),
    ("valence", D),
    ("tempo", D),
    ("duration_ms", L),
    ("time_signature", I),
]
MEASURE_NAMES = [n for n, _ in AUDIO_MEASURES]

AUDIO_ELEMENT = _struct(("id", S), *AUDIO_MEASURES)

# Bronze tables hold text only.
BRONZE_PLAYLIST_ARTISTS = _struct(
    ("id", S), ("track_name", S), ("name", S), ("popularity", S), ("genres", S), ("playlist_id", S)
)
BRONZE_ARTIST_DETAILS = _struct(
    ("id", S), ("name", S), ("genres", S), ("popularity", S), ("followers", S), ("url", S)
)
BRONZE_TOP_TRACKS = _struct(
    ("artist_id", S),
    ("track_id", S),
    ("track_name", S),
    ("popularity", S),
    ("album_name", S),
    ("release_date", S),
    ("preview_url", S),
    ("duration_ms", S),
    ("external_url", S),
)

BRONZE = {
    "bronze_playlist_artists": BRONZE_PLAYLIST_ARTISTS,
    "bronze_artist_details": BRONZE_ARTIST_DETAILS,
    "bronze_top_tracks": BRONZE_TOP_TRACKS,
}
