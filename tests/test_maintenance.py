"""Incremental merges equal a full recompute, in any run order, and repeat nothing."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beatgrid.operators import extract, history, responses
from beatgrid.plans import maintenance
from beatgrid.sources import read_responses
from tests.conftest import _norm, sf_dir


def rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def profiles(spark):
    latest = responses.latest_responses(read_responses(spark, sf_dir("sf0.1")))
    return extract.artist_profiles(latest).checkpoint()


@pytest.fixture(scope="module")
def runs_in_time_order(profiles):
    firsts = profiles.groupBy("run_id").agg(F.min("fetched_at").alias("t")).orderBy("t").collect()
    return [r.run_id for r in firsts]


def test_current_profile_merges_in_any_order(spark, profiles, runs_in_time_order):
    want = rows(history.artist_current_profile(profiles))
    for order in (runs_in_time_order, list(reversed(runs_in_time_order))):
        root = tempfile.mkdtemp(prefix="beatgrid-current-")
        for run in order:
            maintenance.upsert_current_profiles(spark, profiles.where(F.col("run_id") == run), root)
        # a restarted merge of an already merged run changes nothing
        out = maintenance.upsert_current_profiles(spark, profiles.where(F.col("run_id") == order[0]),
                                                  root)
        assert rows(out) == want


def test_history_extends_run_by_run(spark, profiles, runs_in_time_order):
    want = rows(history.artist_profile_history(profiles))
    root = tempfile.mkdtemp(prefix="beatgrid-history-")
    half = len(runs_in_time_order) // 2
    early = profiles.where(F.col("run_id").isin(runs_in_time_order[:half]))
    maintenance.extend_profile_history(spark, early, root)
    out = maintenance.extend_profile_history(spark, profiles, root)
    assert rows(out) == want


def test_history_rebuilds_artists_with_late_profiles(spark, profiles, runs_in_time_order):
    want = rows(history.artist_profile_history(profiles))
    root = tempfile.mkdtemp(prefix="beatgrid-history-")
    late_first = profiles.where(F.col("run_id").isin(runs_in_time_order[-2:]))
    maintenance.extend_profile_history(spark, late_first, root)
    out = maintenance.extend_profile_history(spark, profiles, root)
    assert rows(out) == want
