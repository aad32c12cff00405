"""One odd element in a response body costs no other element. All bodies are made up for the tests."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Context, Decimal

import pytest

from beatgrid.functions import thousands_label
from beatgrid.operators import extract, responses
from tests.test_extract_edges import item, landed, page

ODD = ["x", 5, [], [{"id": "no"}], True]


@pytest.mark.parametrize("odd", ODD)
def test_top_tracks_and_measures_keep_their_other_elements(spark, odd):
    latest = responses.latest_responses(landed(spark, [
        (1, "top_tracks", "a1", "BR", None, 200, {"tracks": [odd, {"id": "t1", "popularity": 7}, None, {"id": "t2"}]}, 0),
        (1, "audio_features", "t1", None, None, 200, {"audio_features": [odd, {"id": "t1", "key": 3}, {}, None]}, 0)]))
    tracks = extract.top_track_elements(latest).select("track_rank", "track_id", "popularity").collect()
    assert sorted(map(tuple, tracks)) == [(1, None, None), (2, "t1", 7), (4, "t2", None)]
    assert [(r.track_id, r.key) for r in extract.audio_features(latest).collect()] == [("t1", 3)]
    assert [r.ids for r in extract.audio_feature_requests(latest).collect()] == ["t1,t2"]


@pytest.mark.parametrize("odd", ODD)
def test_only_the_first_search_result_counts(spark, odd):
    latest = responses.latest_responses(landed(spark, [
        (1, "search", "later", None, None, 200, {"artists": {"items": [{"id": "a1", "name": "A"}, odd]}}, 0),
        (1, "search", "first", None, None, 200, {"artists": {"items": [odd, {"id": "a1"}]}}, 0)]))
    assert [tuple(r) for r in extract.search_best_match(latest).collect()] == [(1, "later", "a1", "A")]
    assert [(r.request_key, r.reason) for r in responses.failed_lookups(latest).collect()] == [("first", "no_match")]


@pytest.mark.parametrize("odd", ODD)
def test_an_odd_artist_or_entry_voids_no_other(spark, odd):
    mixed = {"track": {"id": "t2", "name": "n", "artists": [odd, {"id": "a1"}]}}
    latest = responses.latest_responses(landed(spark, [(1, "playlist", "p", None, 0, 200, page([odd, mixed, item("t3", "a2")], 3), 0)]))
    entries = extract.playlist_entries(latest)
    items = extract.playlist_items(entries).select("position", "track_id", "artist_count").collect()
    assert sorted(map(tuple, items)) == [(1, "t2", 2), (2, "t3", 1)]
    credits = extract.track_credits(entries).select("position", "credit_index", "artist_id").collect()
    assert sorted(map(tuple, credits)) == [(1, 1, "a1"), (2, 0, "a2")]


def test_profile_url_of_a_wrong_type_is_null(spark):
    latest = responses.latest_responses(landed(spark, [
        (1, "artist", str(k), None, None, 200, {"id": str(k), "external_urls": urls}, 0)
        for k, urls in enumerate([{"web": 5}, {"web": "https://example.com", "other": 1}, 7, {"web": None}])]))
    found = {r.request_id: r.url for r in extract.artist_profiles(latest).collect()}
    assert found == {"0": None, "1": "https://example.com", "2": None, "3": None}


def test_follower_labels_of_any_size(spark):
    numbers = ["1234567", "0", "-0.4", "0.5", "1.5", "2.5", "2.5000000000000000001", "999.5", "-1999.50", "1e39", "12345e-2", "5e-1",
               "15e-1", "4.9999", "9" * 60, "9" * 45 + ".5", "1E+003", "007", "+12.", "1e-999", "1234.5678e2", "0.00051e4", "99995e-1"]
    words = ["", " ", "None", "1,5", ".5", "1e", "1e1000", "--1", "1 2", "٣", None]
    df = spark.createDataFrame([(v,) for v in [f" {n} " for n in numbers] + words], "v string")
    found = [r[0] for r in df.select(thousands_label("v")).collect()]
    exact = Context(prec=2000, Emax=9999, Emin=-9999)
    want = [int(exact.create_decimal(n).to_integral_value(ROUND_HALF_EVEN, exact)) for n in numbers]
    assert found == [f"{n:,}".replace(",", ".") for n in want] + ["0"] * len(words)
