"""Plan shape: no Python UDFs, no Cartesian products, filters and column pruning at the scan."""

from __future__ import annotations

import re

import pytest

from beatgrid.operators import network
from beatgrid.plans import reports
from tests.conftest import sf_dir

LAZY = [
    "latest_responses", "failed_lookups", "playlist_pages", "playlist_items", "track_credits",
    "first_credit", "artist_profiles", "search_best_match", "extract_playlist_artists",
    "extract_artist_details", "extract_top_tracks", "extract_audio_features", "id_batches",
    "pending_lookups", "playlist_resume_offsets", "playlist_run_summary", "dim_artist",
    "track_details", "recent_releases", "genre_popularity", "playlist_genres",
    "artist_current_profile", "artist_profile_history", "track_popularity_change",
    "playlist_membership_changes", "top_track_chart_moves", "collaboration_pairs",
    "playlist_overlap", "shared_top_tracks", "top_credited_artists", "namesake_conflicts",
    "search_id_mismatch", "playlist_genre_mix", "approx_genre_artist_count",
    "approx_playlist_artist_reach", "approx_popularity_quantiles", "retry_requests",
    "run_request_summary", "late_landings", "malformed_responses", "stale_artist_refresh",
    "market_coverage", "catalog_link_check",
]


@pytest.mark.parametrize("name", ["playlist_pages", "playlist_resume_offsets", "market_coverage"])
def test_bodies_are_not_shuffled(spark, name):
    plan = getattr(reports, name)(spark, sf_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates and not any("body" in line for line in aggregates)


@pytest.mark.parametrize("name", ["playlist_items", "track_credits", "collaboration_pairs"])
def test_a_playlist_element_is_parsed_once(spark, name):
    plan = getattr(reports, name)(spark, sf_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    # the second and third parse serve odd artists only, and the last one is of a single artist
    assert plan.count("from_json(StructField(added_at") == 1
    assert plan.count("from_json(StructField(track") == 2


@pytest.mark.parametrize("name", ["playlist_items", "track_credits", "extract_audio_features"])
def test_playlist_pages_are_parsed_whole(spark, name):
    plan = getattr(reports, name)(spark, sf_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    # the typed elements come with the total, not from a parse of each one's text
    assert len(re.findall(r"from_json\(StructField\(total.{0,110}StructField\(track", plan)) == 1


def test_a_body_is_checked_in_one_parse(spark):
    plan = reports.latest_responses(spark, sf_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1 and "json_array_length" not in plan


def test_follower_labels_read_each_number_once(spark):
    plan = reports.dim_artist(spark, sf_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") < 10


@pytest.mark.parametrize("name", ["playlist_membership_changes", "playlist_run_summary", "playlist_artist_churn", "audio_profile_by_genre", "playlist_overlap"])
def test_stored_playlist_rows_are_not_parsed_again(spark, name):
    plan = getattr(reports, name)(spark, sf_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json(StructField(added_at" not in plan


def test_communities_read_stored_playlist_rows(spark, monkeypatch):
    monkeypatch.setattr(network, "collaboration_components",
                        lambda credits, pairs: credits.select("artist_id").union(pairs.select("artist_a")))
    plan = reports.collaboration_components(spark, sf_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan


def test_refetch_plan_reads_playlist_bodies_for_credits_only(spark):
    plan = reports.artist_refetch_plan(spark, sf_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(limit") == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_udf_or_cartesian(spark, name):
    plan = _plan(getattr(reports, name)(spark, sf_dir("sf0.01")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_endpoint_filter_reaches_the_scan(spark):
    plan = _plan(reports.artist_profiles(spark, sf_dir("sf0.01")))
    assert "EqualTo(endpoint,artist)" in plan


def test_dimension_scan_reads_only_needed_columns(spark):
    df = reports.dim_track(spark, sf_dir("sf0.01")).select("track_id")
    plan = _plan(df)
    assert "ReadSchema: struct<track_id:string>" in plan
