"""Pagination, credits, lookups and batches over small hand-built landed responses.

All ids, names and bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter


from beatgrid.operators import extract, responses
from beatgrid.sources.schemas import LANDING

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def landed(spark, rows):
    """rows: (run, endpoint, key, market, offset, status, body-or-dict, seconds after T0)."""
    out = []
    for run, ep, key, market, off, status, body, sec in rows:
        text = json.dumps(body) if isinstance(body, (dict, list)) else body
        at = T0 + dt.timedelta(seconds=sec)
        out.append((run, ep, key, market, off, status, text, at, at + dt.timedelta(seconds=5)))
    return spark.createDataFrame(out, LANDING)


def page(items, total=None, offset=0):
    body = {"limit": 100, "offset": offset, "items": items}
    if total is not None:
        body["total"] = total
    return body


def item(track_id, *artist_ids, name=None):
    return {"added_at": "2025-01-02T03:04:05Z",
            "track": {"id": track_id, "name": name or f"song {track_id}",
                      "artists": [{"id": a} for a in artist_ids]}}


def kept_offsets(spark, rows):
    latest = responses.latest_responses(landed(spark, rows))
    return sorted(r.page_offset for r in extract.playlist_pages(latest).collect())


def test_failed_page_stops_the_walk(spark):
    rows = [(1, "playlist", "p", None, 0, 200, page([item("t1", "a")], 300), 0),
            (1, "playlist", "p", None, 100, 500, {"error": {"status": 500}}, 1),
            (1, "playlist", "p", None, 200, 200, page([item("t3", "a")], 300, 200), 2)]
    assert kept_offsets(spark, rows) == [0]


def test_empty_page_stops_the_walk(spark):
    rows = [(1, "playlist", "p", None, 0, 200, page([item("t1", "a")], 300), 0),
            (1, "playlist", "p", None, 100, 200, page([], 300, 100), 1),
            (1, "playlist", "p", None, 200, 200, page([item("t3", "a")], 300, 200), 2)]
    assert kept_offsets(spark, rows) == [0]


def test_first_total_governs(spark):
    rows = [(1, "playlist", "p", None, 0, 200, page([item("t1", "a")], 150), 0),
            (1, "playlist", "p", None, 100, 200, page([item("t2", "a")], 300, 100), 1),
            (1, "playlist", "p", None, 200, 200, page([item("t3", "a")], 300, 200), 2)]
    assert kept_offsets(spark, rows) == [0, 100]


def test_page_zero_without_total(spark):
    rows = [(1, "playlist", "p", None, 0, 200, page([item("t1", "a")]), 0),
            (1, "playlist", "p", None, 100, 200, page([item("t2", "a")], 300, 100), 1)]
    assert kept_offsets(spark, rows) == [0]


def test_retry_success_replaces_failure(spark):
    rows = [(1, "playlist", "p", None, 0, 429, {"error": {"status": 429}}, 0),
            (1, "playlist", "p", None, 0, 200, page([item("t1", "a")], 1), 10),
            (1, "artist", "a", None, None, 200, '{"id": "a", "name": "trunc', 3)]
    raw = landed(spark, rows)
    latest = responses.latest_responses(raw)
    assert kept_offsets(spark, rows) == [0]
    failed = {(r.endpoint, r.reason) for r in responses.failed_lookups(latest).collect()}
    assert failed == {("artist", "malformed")}
    attempts = {r.request_key: r.attempts for r in latest.collect()}
    assert attempts == {"p": 2, "a": 1}


def test_skipped_entries_and_credits(spark):
    items = [None, {"track": None}, item("t2"), item("t3", None, "", "b"), item("t4", "c", "c"),
             item("t5", "b")]
    rows = [(1, "playlist", "p", None, 0, 200, page(items, 6), 0)]
    latest = responses.latest_responses(landed(spark, rows))
    entries = extract.playlist_entries(latest)
    got = sorted((r.position, r.track_id, r.artist_count)
                 for r in extract.playlist_items(entries).collect())
    assert got == [(3, "t3", 3), (4, "t4", 2), (5, "t5", 1)]
    credits = sorted((r.position, r.credit_index, r.artist_id)
                     for r in extract.track_credits(entries).collect())
    assert credits == [(3, 2, "b"), (4, 0, "c"), (4, 1, "c"), (5, 0, "b")]
    first = {r.artist_id: (r.position, r.track_id)
             for r in extract.first_credit(extract.track_credits(entries)).collect()}
    assert first == {"b": (3, "t3"), "c": (4, "t4")}


def profile(aid, pop, genres=None):
    body = {"id": aid, "name": f" {aid.upper()} ", "popularity": pop,
            "followers": {"total": 10}, "external_urls": {"web": f"https://example.com/{aid}"}}
    if genres is not None:
        body["genres"] = genres
    return body


def test_playlist_artists_rank_and_lookup_failures(spark):
    items = [item("t1", "a1"), item("t2", "a2"), item("t3", "a3"), item("t4", "a4"), item("t5", "a2")]
    rows = [(1, "playlist", "p", None, 0, 200, page(items, 5), 0),
            (1, "artist", "a1", None, None, 200, profile("a1", 50, ["pop", "funk"]), 1),
            (1, "artist", "a2", None, None, 200, profile("a2", 70), 2),
            (1, "artist", "a3", None, None, 200, profile("a3", 50, []), 3),
            (1, "artist", "a4", None, None, 404, {"error": {"status": 404}}, 4)]
    latest = responses.latest_responses(landed(spark, rows))
    credits = extract.track_credits(extract.playlist_entries(latest))
    pa = extract.extract_playlist_artists(extract.first_credit(credits),
                                          extract.artist_profiles(latest))
    got = sorted((r.popularity_rank, r.id, r.track_name, r.popularity, r.genres) for r in pa.collect())
    assert got == [("1", "a2", "song t2", "70", ""), ("2", "a1", "song t1", "50", "pop,funk"),
                   ("3", "a3", "song t3", "50", "")]
    pending = [(r.artist_id, r.first_position)
               for r in extract.pending_lookups(credits, extract.artist_profiles(latest)).collect()]
    assert pending == [("a4", 3)]


def test_search_without_items_is_reported(spark):
    rows = [(1, "search", "Ana", None, None, 200, {"artists": {"items": [], "total": 0}}, 0),
            (1, "search", "Bia", None, None, 200, {"artists": {"items": [{"id": "b1", "name": "Bia"},
                                                                         {"id": "b2"}]}}, 1)]
    latest = responses.latest_responses(landed(spark, rows))
    assert [(r.name, r.artist_id) for r in extract.search_best_match(latest).collect()] == [("Bia", "b1")]
    assert [(r.request_key, r.reason) for r in responses.failed_lookups(latest).collect()] == [
        ("Ana", "no_match")]


def test_audio_elements(spark):
    body = {"audio_features": [None, {}, {"id": "t1"}, {"id": "t2", "energy": 0.5}]}
    rows = [(1, "audio_features", "t1,t2", None, None, 200, body, 0),
            (1, "audio_features", "t3", None, None, 403, {"error": {"status": 403}}, 1)]
    latest = responses.latest_responses(landed(spark, rows))
    got = sorted((r.track_id, r.energy) for r in extract.audio_features(latest).collect())
    assert got == [("t1", None), ("t2", 0.5)]


def test_resume_offsets(spark):
    rows = [
        (1, "playlist", "done", None, 0, 200, page([item("t1", "a")], 1), 0),
        (1, "playlist", "cut", None, 0, 200, page([item("t1", "a")], 300), 1),
        (1, "playlist", "cut", None, 100, 503, {"error": {"status": 503}}, 2),
        (1, "playlist", "gone", None, 0, 404, {"error": {"status": 404}}, 3),
        (1, "playlist", "hole", None, 0, 200, page([item("t1", "a")], 300), 4),
        (1, "playlist", "hole", None, 200, 200, page([item("t1", "a")], 300, 200), 5),
        (1, "playlist", "short", None, 0, 200, page([item("t1", "a")], 300), 6),
        (1, "playlist", "short", None, 100, 200, page([], 300, 100), 7),
    ]
    latest = responses.latest_responses(landed(spark, rows))
    got = {r.playlist_id: (r.pages_done, r.state, r.resume_offset)
           for r in extract.playlist_resume_offsets(latest).collect()}
    assert got == {"done": (1, "complete", None), "cut": (1, "resume", 100),
                   "gone": (0, "failed", None), "hole": (1, "resume", 100),
                   "short": (1, "complete", None)}


def _batch_laws(df, ids):
    rows = df.collect()
    got = Counter(i for r in rows for i in r.ids.split(","))
    assert got == Counter(ids)
    assert all(1 <= r.id_count <= 100 and r.id_count == len(r.ids.split(",")) for r in rows)
    assert sum(1 for r in rows if r.id_count < 100) <= 64
    assert len({r.batch_no for r in rows}) == len(rows)


def test_id_batches_laws(spark):
    # repeated ids, a hot id and many input partitions
    ids = [f"t{i % 997}" for i in range(25_000)] + ["hot"] * 9_000
    df = spark.createDataFrame([(i,) for i in ids] + [(None,)], "track_id string").repartition(150)
    _batch_laws(extract.id_batches(df), ids)


def test_id_batches_small_input(spark):
    ids = ["x", "y", "x"]
    _batch_laws(extract.id_batches(spark.createDataFrame([(i,) for i in ids], "track_id string")), ids)
