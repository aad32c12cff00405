"""Laws for results without one exact answer: sketches, components, clusters, models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatgrid.operators import extract, genres, history, models, network, responses
from beatgrid.plans import reports
from beatgrid.sources import read_responses
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def latest(spark):
    return responses.latest_responses(read_responses(spark, sf_dir("sf0.1"))).checkpoint()


def _within(approx, exact):
    return abs(approx - exact) <= 1 if exact < 20 else abs(approx - exact) <= 0.05 * exact


def test_genre_artist_estimates(spark, latest):
    profiles = extract.artist_profiles(latest)
    got = {r.genre: r.approx_artists for r in genres.approx_genre_artist_count(profiles).collect()}
    exact = {r.genre: r.n for r in profiles.select("request_id", F.explode("genres").alias("genre"))
             .groupBy("genre").agg(F.count_distinct("request_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[g], exact[g]) for g in exact)


def test_playlist_reach_estimates(spark, latest):
    credits = extract.track_credits(extract.playlist_entries(latest))
    got = {r.playlist_id: r for r in genres.approx_playlist_artist_reach(credits).collect()}
    exact = {r.playlist_id: r for r in credits.groupBy("playlist_id").agg(
        F.count_distinct("artist_id").alias("n"),
        F.count_distinct("run_id", "position").alias("e")).collect()}
    assert set(got) == set(exact)
    for k, r in exact.items():
        assert got[k].entries == r.e and _within(got[k].approx_artists, r.n)


def test_popularity_quantiles(spark, latest):
    current = history.artist_current_profile(extract.artist_profiles(latest))
    got = genres.approx_popularity_quantiles(current).collect()
    values = {}
    for r in current.where("popularity IS NOT NULL").select(
            "popularity", F.explode(F.array_distinct("genres")).alias("genre")).collect():
        values.setdefault(r.genre, []).append(r.popularity)
    assert {r.genre for r in got} == set(values)
    for r in got:
        vs = values[r.genre]
        assert r.artists == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vs
            n = len(vs)
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x < v for x in vs) <= (q + 0.01) * n


def test_components_equal_union_find(spark, latest):
    entries = extract.playlist_entries(latest)
    credits = extract.track_credits(entries)
    pairs = network.collaboration_pairs(entries)
    got = {r.artist_id: (r.component_id, r.component_size) for r in
           network.collaboration_components(credits, pairs).collect()}
    parent = {r.artist_id: r.artist_id for r in credits.select("artist_id").distinct().collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in pairs.collect():
        a, b = find(r.artist_a), find(r.artist_b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    assert got == want


def test_clusters_are_a_lloyd_fixed_point(spark):
    measures, _, _ = reports._track_measures(spark, sf_dir("sf0.1"))
    clusters = models.audio_feature_clusters(measures, k=8)
    pts = clusters.join(measures, "track_id").select("cluster", *models.CLUSTER_MEASURES).collect()
    by = {}
    for r in pts:
        by.setdefault(r.cluster, []).append([r[c] for c in models.CLUSTER_MEASURES])
    cents = {c: [sum(col) / len(v) for col in zip(*v)] for c, v in by.items()}
    distinct = len({tuple(p) for v in by.values() for p in v})
    assert len(cents) >= min(8, distinct)
    for c, v in by.items():
        for p in v:
            own = sum((a - b) ** 2 for a, b in zip(p, cents[c]))
            assert all(own <= sum((a - b) ** 2 for a, b in zip(p, o)) + 1e-9
                       for o in cents.values())


def test_centres_settle_as_in_single_iterations_with_fewer_passes(spark):
    # made-up points without clear clusters, which take many iterations to settle
    points = np.random.default_rng(3).random((20000, len(models.CLUSTER_MEASURES))).round(3)
    weights = np.arange(len(points)) % 3 + 1.0
    path = [points[:8]]
    while len(path) < 2 or np.abs(path[-1] - path[-2]).max() > 1e-12:
        nearest = ((points[:, None] - path[-1]) ** 2).sum(axis=2).argmin(axis=1)
        path.append(np.array([
            np.average(points[nearest == c], axis=0, weights=weights[nearest == c]) for c in range(8)]))
    after_large_moves = path[20:]
    rows = spark.createDataFrame(np.column_stack([points, weights]).tolist(), [*models.CLUSTER_MEASURES, "weight"])
    got = models.settled_centres(rows.repartition(3).checkpoint(), after_large_moves[0], len(after_large_moves) // 2)
    assert np.abs(got - path[-1]).max() < 1e-9


def test_popularity_model_beats_the_mean(spark):
    pred = reports.track_popularity_model(spark, sf_dir("sf0.1"))
    rows = pred.collect()
    assert all(0 <= r.predicted_popularity <= 100 for r in rows)
    train = [r.label for r in rows if r.label is not None and not r.held_out]
    test = [r for r in rows if r.label is not None and r.held_out]
    mean = sum(train) / len(train)
    model_mae = sum(abs(r.predicted_popularity - r.label) for r in test) / len(test)
    base_mae = sum(abs(mean - r.label) for r in test) / len(test)
    assert model_mae <= 0.9 * base_mae
    frac = sum(r.held_out for r in rows) / len(rows)
    assert 0.1 < frac < 0.3


def test_genre_suggestions_only_for_untagged(spark):
    out = reports.genre_tagging_model(spark, sf_dir("sf0.1")).collect()
    latest = responses.latest_responses(read_responses(spark, sf_dir("sf0.1")))
    current = history.artist_current_profile(extract.artist_profiles(latest))
    untagged = {r.artist_id for r in current.where(F.size("genres") == 0).collect()}
    assert out and {r.artist_id for r in out} <= untagged
    assert all(1 <= r.rank <= 3 and 0 <= r.score <= 1 and not math.isnan(r.score) for r in out)


def test_genre_drift_against_python(spark, latest):
    hist = history.artist_profile_history(extract.artist_profiles(latest))
    got = {(r.artist_id, r.valid_from): (tuple(r.added), tuple(r.removed))
           for r in history.artist_genre_drift(hist).collect()}
    versions = {}
    for r in hist.collect():
        versions.setdefault(r.artist_id, []).append((r.valid_from, r.genres or []))
    want = {}
    for aid, vs in versions.items():
        vs.sort(key=lambda x: x[0])
        for (_, prev), (t, cur) in zip(vs, vs[1:]):
            added = tuple(sorted(set(cur) - set(prev), key=lambda x: (x is None, x)))
            removed = tuple(sorted(set(prev) - set(cur), key=lambda x: (x is None, x)))
            if added or removed:
                want[(aid, t)] = (added, removed)
    assert got == want


def test_playlist_overlap_equals_brute_force_at_several_thresholds(spark):
    import itertools

    # made-up playlists: a few popular artists everywhere, rarer ones in clusters
    rows = []
    for p in range(40):
        arts = {f"pop{i}" for i in range(3)} | {f"c{p % 5}_{j}" for j in range(p % 7 + 1)}
        arts |= {f"solo{p}_{j}" for j in range(p % 3)}
        rows += [(1, f"p{p:02d}", 0, 0, a, "t", "n") for a in sorted(arts)]
    credits = spark.createDataFrame(rows, "run_id bigint, playlist_id string, position bigint, "
                                          "credit_index int, artist_id string, track_id string, "
                                          "track_name string")
    sets = {}
    for r in rows:
        sets.setdefault(r[1], set()).add(r[4])
    for t in (0.1, 0.2, 0.35, 0.5, 0.8, 1.0):
        want = {}
        for a, b in itertools.combinations(sorted(sets), 2):
            sh = len(sets[a] & sets[b])
            un = len(sets[a] | sets[b])
            if sh / un >= t:
                want[(a, b)] = (sh, un)
        got = {(r.playlist_a, r.playlist_b): (r.shared, r.union_size)
               for r in network.playlist_overlap(credits, t).collect()}
        assert got == want, t


def test_refetch_plan_is_the_union_of_its_parts(spark):
    folder = sf_dir("sf0.1")
    plan = {(r.endpoint, r.request_key, r.market, r.page_offset): (tuple(r.reasons), r.priority)
            for r in reports.artist_refetch_plan(spark, folder, as_of="2026-11-01").collect()}
    stale = {("artist", r.artist_id, None, None) for r in
             reports.stale_artist_refresh(spark, folder, as_of="2026-11-01").collect()}
    retry = {(r.endpoint, r.request_key, r.market, r.page_offset)
             for r in reports.retry_requests(spark, folder).collect()}
    resume_rows = reports.playlist_resume_offsets(spark, folder).collect()
    latest = responses.latest_responses(read_responses(spark, folder))
    first = {}
    for r in latest.where("endpoint = 'playlist'").collect():
        k = (r.request_key, r.run_id)
        first[k] = min(first.get(k, r.fetched_at), r.fetched_at)
    last_run = {}
    for (pl, run), ts in first.items():
        if pl not in last_run or (ts, run) > last_run[pl]:
            last_run[pl] = (ts, run)
    resume = {("playlist", r.playlist_id, None, r.resume_offset) for r in resume_rows
              if r.state == "resume" and last_run[r.playlist_id][1] == r.run_id}
    assert set(plan) == stale | retry | resume
    for key, (reasons, prio) in plan.items():
        want = sorted(n for n, s in (("resume", resume), ("retry", retry), ("stale", stale))
                      if key in s)
        assert list(reasons) == want
        assert prio == min({"resume": 1, "retry": 2, "stale": 3}[n] for n in want)
