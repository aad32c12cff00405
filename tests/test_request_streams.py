"""The jobs that watch requests: equal to plain SQL over the whole table, however the landings are split."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from beatgrid.sources.schemas import LANDING
from beatgrid.streaming import requests
from tests.conftest import assert_same_rows, data_root, duck, sf_dir, spark_rows

START = dt.datetime(2026, 3, 1)
JOBS = {
    "unanswered": (requests.stream_unanswered_searches, requests.read_unanswered_searches,
                   requests.stream_unanswered_searches_report, requests.UNANSWERED_SEARCHES_SQL),
    "retries": (requests.stream_retry_schedule, requests.read_retry_schedule,
                requests.stream_retry_schedule_report, requests.RETRY_SCHEDULE_SQL),
    "sessions": (requests.stream_fetch_minutes, requests.read_fetch_sessions,
                 requests.fetch_sessions_report, requests.FETCH_SESSIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(JOBS[name][2](spark, path), duck(path), JOBS[name][3])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_split_landings_and_a_restart_change_nothing(spark, name):
    landed = spark.read.parquet(f"{sf_dir('sf0.001')}/responses.parquet")
    source = tempfile.mkdtemp(prefix="beatgrid-landing-")
    table, checkpoint = (tempfile.mkdtemp(prefix="beatgrid-stream-") for _ in range(2))
    edges = landed.select(F.percentile_approx("landed_at", [0.3, 0.6, 1.0], 10000)).first()[0]
    start, read = JOBS[name][:2]
    for k, end in enumerate(edges):  # each wave of landings meets a job that was stopped before
        part = landed.where(F.col("landed_at") <= end)
        part = part.where(F.col("landed_at") > edges[k - 1]) if k else part
        part.coalesce(1).write.mode("append").parquet(source)
        start(spark, source, table, checkpoint)
    assert_same_rows(read(spark, table), duck(sf_dir("sf0.001")), JOBS[name][3])


def landings(spark, rows):
    """Made-up landings: endpoint, request, status, body, and minutes after the start of fetching and landing."""
    full = [(1, e, key, None, None, status, json.dumps(body) if body else None,
             START + dt.timedelta(minutes=fetched), START + dt.timedelta(minutes=there)) for e, key, status, body, fetched, there in rows]
    return spark.createDataFrame(full, LANDING)


def test_a_profile_must_follow_its_search_in_time(spark):
    found = {"artists": {"items": [{"id": "a", "name": "A"}]}}
    rows = landings(spark, [
        ("search", "in time", 200, found, 0, 0), ("artist", "a", 200, {"id": "a"}, 1, 60),
        ("search", "too late", 200, found, 100, 100), ("artist", "a", 200, {"id": "a"}, 101, 161),
        ("search", "failed", 200, found, 300, 300), ("artist", "a", 500, None, 301, 301),
        ("search", "nobody", 200, {"artists": {"items": []}}, 300, 300)])
    late = requests.unanswered(requests.found_searches(rows), requests.fetched_profiles(rows))
    assert {r["name"] for r in late.collect()} == {"too late", "failed"}


def test_delays_double_up_to_a_day_and_a_success_ends_them(spark):
    rows = [("artist", "a", 429, None, n, n) for n in range(14)] + [("artist", "b", s, None, n, n) for n, s in enumerate((500, 404, 502, None))]
    rows += [("artist", "c", 500, None, 0, 0), ("artist", "c", 403, None, 1, 1)]
    got = {r.request_key: (r.failures, r.next_retry_at - r.last_failed_at)
           for r in requests.retry_schedule(requests.retry_state(landings(spark, rows + rows[:3]))).collect()}
    assert got == {"a": (14, dt.timedelta(days=1)), "b": (2, dt.timedelta(minutes=2))}


def test_a_late_row_merges_two_sessions(spark):
    ends = [("artist", "a", 200, None, 0, 0), ("artist", "b", 429, None, 60, 60)]
    apart = requests.fetch_sessions(requests.fetch_minutes(landings(spark, ends)))
    assert sorted(r.fetches for r in apart.collect()) == [1, 1]
    joined = requests.fetch_sessions(requests.fetch_minutes(landings(spark, ends + [("artist", "c", 200, None, 30, 999)])))
    assert spark_rows(joined) == {("artist", START, START + dt.timedelta(minutes=60), 3, 1, 1): 1}
    with pytest.raises(ValueError):
        requests.fetch_sessions(apart, 0)
