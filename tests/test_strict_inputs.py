"""Hand-written results for odd text, odd JSON bodies, folder tables and interrupted merges."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest
from pyspark.sql import functions as F

from beatgrid.functions import int_text, is_json_object, thousands_label
from beatgrid.operators import extract, history, responses
from beatgrid.plans import maintenance
from beatgrid.session import fresh_folder
from beatgrid.sources import read_responses
from beatgrid.sources.schemas import LANDING
from beatgrid.streaming import jobs
from tests.conftest import sf_dir, spark_rows

DAY = dt.datetime(2026, 3, 1)


def landing(spark, rows):
    """Made-up responses: run, endpoint, key, market, offset, body."""
    return spark.createDataFrame([(r, e, k, m, o, 200, b, DAY + dt.timedelta(days=r), DAY) for r, e, k, m, o, b in rows], LANDING)


def test_text_rules(spark):
    cases = [("57\n", None, "0"), (" 57 ", 57, "57"), ("2.5000001", None, "3"), ("2.5", None, "2"), ("-0.4", None, "0"),
             ("1234567", 1234567, "1.234.567"), ("123456789012345678901234.6", None, "123.456.789.012.345.678.901.235")]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string").select("t", int_text("t"), thousands_label("t"))
    assert [tuple(r) for r in df.collect()] == cases


def test_only_one_whole_object_is_usable(spark):
    cases = {'{"a":1}': True, ' {"a":{"b":[1]}} \n': True, "{}": True, '{"a":1} tail': False, '{"a":1}{"b":2}': False, '{"a":1}}': False,
             '{"a":1}]': False, "{'a':1}": False, "[1]": False, '{"a":1': False, "": False, '{"a":1},{"b":2}': False}
    df = spark.createDataFrame([(c,) for c in cases], "t string").select("t", is_json_object("t"))
    assert dict(map(tuple, df.collect())) == cases


def test_wrong_types_in_bodies(spark):
    track = {"id": "t", "name": "n", "artists": [{"id": "a"}]}
    rows = [(1, "artist", "x", None, None, json.dumps({"id": 5, "name": {"a": 1}, "genres": ["pop", 3]})),
            (1, "playlist", "p", None, 0, json.dumps({"total": 4, "items": [
                "stray", {"added_at": "2026-01-01T00:00:00Z", "track": track}, {"added_at": "2026-01-01T00:00:00+02", "track": track}]}))]
    latest = responses.latest_responses(landing(spark, rows))
    profile = extract.artist_profiles(latest).first()
    assert (profile.id, profile.name, profile.genres) == (None, None, ["pop", None])
    assert extract.playlist_pages(latest).first().item_count == 3
    items = {r.position: r.added_at for r in extract.playlist_items(extract.playlist_entries(latest)).collect()}
    assert items == {1: dt.datetime(2026, 1, 1), 2: None}


def test_gaps_and_requests_per_run(spark):
    tracks = json.dumps({"tracks": [{"id": f"t{k}"} for k in range(150)] + [{"id": "t1"}, {"id": ""}, {"id": "a,b"}]})
    raw = landing(spark, [(1, "top_tracks", "x", "BR", None, tracks), (2, "top_tracks", "x", "BR", None, "broken"),
                          (2, "top_tracks", "x", "PT", None, "broken"), (2, "artist", "y", None, None, "{}")])
    gaps = responses.artist_market_gaps(responses.latest_outcomes(raw))
    assert spark_rows(gaps) == {("x", "PT", 1): 1, ("y", "PT", 0): 1, ("y", "BR", 0): 1}
    batches = extract.audio_feature_requests(responses.latest_responses(raw)).orderBy("batch_no").collect()
    assert [(r.run_id, r.batch_no, r.id_count) for r in batches] == [(1, 1, 100), (1, 2, 50)]
    assert len({i for r in batches for i in r.ids.split(",")}) == 150


@pytest.mark.parametrize("order", list(itertools.permutations((1, 3, 5))))
def test_history_is_the_same_in_any_order_of_runs(spark, order):
    body = {1: "A", 3: "B", 5: "A"}
    profiles = extract.artist_profiles(responses.latest_responses(landing(
        spark, [(r, "artist", "x", None, None, json.dumps({"id": "x", "name": n})) for r, n in body.items()])))
    root = fresh_folder(spark, "history_test")
    for k in range(1, 4):
        found = maintenance.extend_profile_history(spark, profiles.where(F.col("run_id").isin(*order[:k])), root)
    assert spark_rows(found) == spark_rows(history.artist_profile_history(profiles).select(found.columns))


def test_a_stopped_merge_changes_nothing(spark, monkeypatch):
    profiles = extract.artist_profiles(responses.latest_responses(landing(
        spark, [(r, "artist", "x", None, None, '{"id":"x"}') for r in (1, 2)])))
    root = fresh_folder(spark, "current_test")
    maintenance.upsert_current_profiles(spark, profiles.where("run_id = 1"), root)
    with monkeypatch.context() as m:
        m.setattr(maintenance, "move_folder", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            maintenance.upsert_current_profiles(spark, profiles, root)
    assert maintenance.upsert_current_profiles(spark, profiles, root).first().fetches == 2


def test_streams_read_a_table_of_several_files(spark):
    folder = fresh_folder(spark, "folder_table")
    read_responses(spark, sf_dir("sf0.001")).repartition(3).write.parquet(f"{folder}/responses.parquet")
    found = jobs.stream_failed_lookups_report(spark, folder)
    want = responses.latest_outcomes(read_responses(spark, folder)).where("reason is not null").drop("usable")
    assert spark_rows(found) == spark_rows(want) and found.count()
    assert jobs.stream_playlist_progress_report(spark, folder).count()
