"""Streaming jobs equal their batch counterparts, whatever the batch split, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beatgrid.operators import extract, history, responses
from beatgrid.sources import read_responses
from beatgrid.streaming import jobs
from tests.conftest import _norm, sf_dir


def rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def landing(spark):
    return read_responses(spark, sf_dir("sf0.01"))


@pytest.fixture(scope="module")
def split_folder(spark, landing):
    """The landing table cut into files by landing time, written in landing order."""
    folder = tempfile.mkdtemp(prefix="beatgrid-landing-")
    bounds = landing.select(F.percentile_approx(F.unix_micros("landed_at"),
                                                [0.2, 0.4, 0.6, 0.8], 10000)).first()[0]
    edges = [None, *bounds, None]
    for i in range(len(edges) - 1):
        part = landing
        t = F.unix_micros("landed_at")
        if edges[i] is not None:
            part = part.where(t > edges[i])
        if edges[i + 1] is not None:
            part = part.where(t <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"tmp{i}"))
        # move the single part file up so files arrive one per trigger, in landing order
        sub = os.path.join(folder, f"tmp{i}")
        for f in os.listdir(sub):
            if f.endswith(".parquet"):
                os.rename(os.path.join(sub, f), os.path.join(folder, f"landing-{i:03d}.parquet"))
    return folder


def _fresh():
    base = tempfile.mkdtemp(prefix="beatgrid-stream-")
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def test_failed_lookups_stream_equals_batch(spark, landing, split_folder):
    want = rows(responses.failed_lookups(responses.latest_responses(landing)))
    table, ckpt = _fresh()
    jobs.stream_failed_lookups(spark, split_folder, table, ckpt, max_files_per_trigger=1,
                               file_pattern="landing-*.parquet")
    assert rows(jobs.read_failed_lookups(spark, table)) == want


def test_failed_lookups_restart_repeats_nothing(spark, landing, split_folder):
    want = rows(responses.failed_lookups(responses.latest_responses(landing)))
    staged = tempfile.mkdtemp(prefix="beatgrid-staged-")
    files = sorted(f for f in os.listdir(split_folder) if f.endswith(".parquet"))
    table, ckpt = _fresh()
    for n in (2, len(files)):
        # files land in two waves; the job is stopped and restarted in between
        for f in files[:n]:
            dst = os.path.join(staged, f)
            if not os.path.exists(dst):
                os.link(os.path.join(split_folder, f), dst)
        jobs.stream_failed_lookups(spark, staged, table, ckpt, max_files_per_trigger=1,
                                   file_pattern="landing-*.parquet")
    assert rows(jobs.read_failed_lookups(spark, table)) == want


def test_profile_upsert_equals_batch_merge(spark, landing, split_folder):
    latest = responses.latest_responses(landing)
    current = history.artist_current_profile(extract.artist_profiles(latest)).drop(
        "fetches", "first_seen_at")
    table, ckpt = _fresh()
    jobs.stream_artist_profile_upsert(spark, split_folder, table, ckpt, max_files_per_trigger=1,
                                      file_pattern="landing-*.parquet")
    got = jobs.read_artist_profiles(spark, table)
    assert rows(got.drop("fetches", "first_seen_at")) == rows(current)
    # fetches count distinct (run, fetched_at) usable profile rows
    usable = landing.where((F.col("endpoint") == "artist") & responses.usable_flag())
    counts = usable.select("request_key", "run_id", "fetched_at").distinct().groupBy(
        F.col("request_key").alias("artist_id")).agg(F.count(F.lit(1)).alias("fetches"),
                                                     F.min("fetched_at").alias("first_seen_at"))
    assert rows(got.select("artist_id", "fetches", "first_seen_at")) == rows(counts)


def test_top_track_rows_append_once(spark, landing, split_folder):
    table, ckpt = _fresh()
    jobs.stream_top_track_rows(spark, split_folder, table, ckpt, max_files_per_trigger=2,
                               file_pattern="landing-*.parquet")
    jobs.stream_top_track_rows(spark, split_folder, table, ckpt, max_files_per_trigger=2,
                               file_pattern="landing-*.parquet")
    got = jobs.read_top_track_rows(spark, table)
    batch = jobs.top_track_observations(responses.distinct_fetches(landing))
    assert rows(got) == rows(batch)


def test_playlist_progress_writes_one_file_for_each_run_and_batch(spark, split_folder):
    table, ckpt = _fresh()
    jobs.stream_playlist_progress(spark, split_folder, table, ckpt, file_pattern="landing-*.parquet")
    files = [r[0] for r in spark.read.parquet(f"{table}/pages").select(F.input_file_name()).distinct().collect()]
    assert files and len(files) == len({os.path.dirname(f) for f in files})


def test_playlist_progress_equals_brute_force(spark, landing, split_folder):
    table, ckpt = _fresh()
    jobs.stream_playlist_progress(spark, split_folder, table, ckpt, max_files_per_trigger=1,
                                  file_pattern="landing-*.parquet")
    got = {(r.run_id, r.playlist_id): tuple(r)[2:] for r in
           jobs.read_playlist_progress(spark, table).collect()}
    import json

    pages = {}
    for r in landing.where("endpoint = 'playlist'").collect():
        ok = r.status == 200 and r.body is not None
        total = None
        if ok:
            try:
                body = json.loads(r.body)
                ok = isinstance(body, dict)
                total = body.get("total") if ok else None
            except ValueError:
                ok = False
        pages.setdefault((r.run_id, r.request_key), []).append((r.page_offset, ok, total,
                                                                r.fetched_at, r.landed_at))
    want = {}
    for key, ps in pages.items():
        offs_ok = {o for o, ok, *_ in ps if ok}
        offs_all = {o for o, *_ in ps}
        zero = [(f, t) for o, ok, t, f, _ in ps if ok and o == 0]
        want[key] = (len(offs_ok), len(offs_all - offs_ok), max(offs_ok) if offs_ok else None,
                     max(zero)[1] if zero else None, max(p[4] for p in ps))
    assert {k: tuple(_norm(x) for x in v) for k, v in got.items()} == {
        k: tuple(_norm(x) for x in v) for k, v in want.items()}


def _hourly_brute_force(landing):
    data = sorted({(r.run_id, r.endpoint, r.request_key, r.market, r.page_offset, r.fetched_at):
                   (r.status, r.landed_at) for r in landing.collect()}.items(),
                  key=lambda kv: kv[1][1])
    out, late = Counter(), 0
    for (run, ep, key, mk, off, fetched), (status, landed) in data:
        earlier = [f for (_, _, _, _, _, f), (_, l) in data if l < landed]
        if earlier and (max(earlier) - fetched) > dt.timedelta(hours=72):
            late += 1
            continue
        cls = ("transport" if status is None else "ok" if status == 200 else "rate_limited"
               if status == 429 else "client_error" if 400 <= status < 500 else "server_error"
               if 500 <= status < 600 else "other")
        out[(fetched.replace(minute=0, second=0, microsecond=0), ep, cls)] += 1
    return out, late


def test_hourly_status_counts_apply_the_lateness_rule(spark, landing, split_folder):
    out, ckpt = _fresh()
    jobs.stream_request_status_hourly(spark, split_folder, out, ckpt, max_files_per_trigger=1,
                                      file_pattern="landing-*.parquet")
    got = Counter({(r.window_start, r.endpoint, r.status_class): r.fetches for r in
                   jobs.read_request_status_hourly(spark, out).collect()})
    want, late = _hourly_brute_force(landing)
    assert got == want
    dropped = spark.read.parquet(os.path.join(out, "late")).count()
    assert dropped == late
