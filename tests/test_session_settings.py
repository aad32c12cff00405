"""Results do not depend on ANSI mode or the session time zone."""

from __future__ import annotations

from collections import Counter

import pytest

from beatgrid.plans import reports
from tests.conftest import _norm, sf_dir

NAMES = ["dim_playlist", "dim_artist", "dim_track", "genre_popularity", "playlist_items",
         "late_landings", "extract_playlist_artists", "run_request_summary"]


def rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.fixture
def settings(spark):
    keys = ["spark.sql.ansi.enabled", "spark.sql.session.timeZone"]
    before = {k: spark.conf.get(k) for k in keys}
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_without_ansi_and_in_another_time_zone(spark, settings, name):
    folder = sf_dir("sf0.01")
    want = rows(getattr(reports, name)(spark, folder))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    assert rows(getattr(reports, name)(spark, folder)) == want
