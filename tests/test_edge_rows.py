"""Hand-worked edge rows for expressions, cleaning, dimensions and gold reports.

All artists, tracks and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from beatgrid.functions import duration_label, int_text, parse_release_date, thousands_label
from beatgrid.operators import cleaning, silver


def test_integer_text(spark):
    df = spark.createDataFrame([(v,) for v in ["57", " 57 ", "+3", "-4", "", "None", "7.5", None,
                                               "99999999999", "\t5"]], "v string")
    got = [r[0] for r in df.select(int_text("v")).collect()]
    assert got == [57, 57, 3, -4, None, None, None, None, None, None]


def test_followers_label(spark):
    vals = ["1234567", "1500", "999", None, "abc", " 42 ", "2.5", "3.5", "1e3", "-1234"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(thousands_label("v")).collect()]
    assert got == ["1.234.567", "1.500", "999", "0", "0", "42", "2", "4", "1.000", "-1.234"]


def test_release_dates_and_durations(spark):
    rows = [("2025-04-01", "215999"), ("1999", "59999"), ("1999-07", "3600000"),
            ("1999-7-4", None), (" 2020-01-01", "-5"), ("2019-02-30", "7.5")]
    df = spark.createDataFrame(rows, "d string, ms string")
    got = [tuple(r) for r in df.select(parse_release_date("d"), duration_label("ms")).collect()]
    default = dt.date(1900, 1, 1)
    assert got == [(dt.date(2025, 4, 1), "3:35"), (default, "0:59"), (default, "60:00"),
                   (default, "0:00"), (default, "0:00"), (default, "0:00")]


def _artists(spark):
    rows = [("a1", "Ana", "pop, funk", "80", "1234567", "u1"),
            ("a2", "Bia", "pop", "61", "1500", "u2"),
            ("a3", "Caio", "", None, "999", "u3"),
            ("a4", "Duda", None, "40", None, "u4")]
    return spark.createDataFrame(rows, "id string, name string, genres string, popularity string, "
                                       "followers string, url string")


def test_cleaning_order(spark):
    rows = [("a1", "t", "Ana", "1", "pop", "p"), ("a1", "t", "Ana", "1", "pop", "p"),
            ("a1", "t", "Ana ", "1", "pop", "p"), ("a2", "t", None, "1", "pop", "p"),
            ("a3", "t", "", "1", "", "p")]
    bronze = spark.createDataFrame(rows, "id string, track_name string, name string, "
                                         "popularity string, genres string, playlist_id string")
    got = sorted(tuple(r) for r in cleaning.clean_playlist(bronze).collect())
    assert got == [("a1", "t", "Ana", "1", "pop", "p"), ("a1", "t", "Ana", "1", "pop", "p"),
                   ("a3", "t", "", "1", "", "p")]


def test_clean_tracks_fills_previews_only(spark):
    cols = ("artist_id string, track_id string, track_name string, popularity string, "
            "album_name string, release_date string, preview_url string, duration_ms string, "
            "external_url string")
    rows = [("a", "t1", "n", "1", "al", "2020", None, "1", "u"),
            ("a", "t2", "n", "1", None, "2020", "p", "1", "u")]
    got = cleaning.clean_tracks(spark.createDataFrame(rows, cols)).collect()
    assert [(r.track_id, r.preview_url) for r in got] == [("t1", "unknown_preview_url")]


def test_dimensions_keep_every_row(spark):
    rows = [(None, None, None, None, None, None)] * 3
    bronze = spark.createDataFrame(rows, "id string, track_name string, name string, "
                                         "popularity string, genres string, playlist_id string")
    out = silver.dim_playlist(bronze).collect()
    assert len(out) == 3
    assert tuple(out[0]) == ("unknown_id", "unknown_name", "unknown_track", "unknown_genre", 0,
                             "unknown_id")
    assert silver.dim_playlist(bronze).select(
        F.sum(F.col("popularity"))).first()[0] == 0


def test_small_helpers(spark):
    from beatgrid.functions import age_in_days, field, int_or_zero, round_metric
    from beatgrid.operators.cleaning import distinct_values, lookup, order_report, pending

    df = spark.createDataFrame([("7", 2.5, "2025-06-01"), ("x", 3.5, "2025-07-10")],
                               "n string, v double, d string")
    got = df.select(int_or_zero("n"), round_metric("v"), round_metric("v", "ceil"),
                    age_in_days("d", "2025-06-30"),
                    field(F.struct(F.struct(F.lit(1).alias("b")).alias("a")), "a", "b")).collect()
    assert [tuple(r) for r in got] == [(7, 3.0, 3, 29, 1), (0, 4.0, 4, -10, 1)]
    keys = spark.createDataFrame([("a",), ("b",), ("a",)], "id string")
    recs = spark.createDataFrame([("a", 1)], "id string, x int")
    assert sorted(tuple(r) for r in lookup(keys, recs, ["id"]).collect()) == [("a", 1), ("a", 1)]
    assert [r.id for r in pending(keys, recs, ["id"]).collect()] == ["b"]
    assert sorted(r.id for r in distinct_values(keys, "id").collect()) == ["a", "b"]
    rep = spark.createDataFrame([("x", 1), ("y", 2), ("z", 2)], "k string, m int")
    assert [r.k for r in order_report(rep, ["m"], ["k"]).collect()] == ["y", "z", "x"]
