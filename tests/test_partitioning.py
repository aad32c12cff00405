"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

from collections import Counter

import pytest

from beatgrid.plans import reports
from tests.conftest import _norm, sf_dir

NAMES = ["latest_responses", "playlist_pages", "first_credit", "extract_playlist_artists",
         "extract_artist_details", "pending_lookups", "playlist_resume_offsets",
         "artist_profile_history", "playlist_membership_changes", "collaboration_pairs",
         "playlist_overlap", "top_credited_artists", "genre_popularity", "track_details",
         "run_request_summary"]


def rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.fixture
def restore(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled",
            "spark.sql.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k) for k in keys}
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_for_any_partitioning(spark, restore, name):
    folder = sf_dir("sf0.01")
    want = rows(getattr(reports, name)(spark, folder))
    for parts, adaptive, broadcast in (("1", "false", "-1"), ("17", "false", "10485760")):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        assert rows(getattr(reports, name)(spark, folder)) == want, (parts, adaptive)
