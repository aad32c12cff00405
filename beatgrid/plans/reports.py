"""Ready-made reports: each takes ``(spark, data_dir)`` and returns a lazy DataFrame.

``data_dir`` is a folder holding the landing table ``responses.parquet`` and
the bronze tables ``bronze_*.parquet``. Most reports are lazy plans: nothing
runs until the caller shows, counts or writes the result. Reports that are
jobs by nature -- the incremental upserts and the model fits -- run when
called, store their output below the session's checkpoint folder and return
it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.operators import (
    cleaning,
    current,
    drift,
    extract,
    genres,
    gold,
    history,
    models,
    network,
    reach,
    recommend,
    responses,
    silver,
    similar,
    summary,
    timeline,
    trend,
    validation,
)
from beatgrid.plans import maintenance
from beatgrid.plans.artist_versions import KEEP, ArtistVersions
from beatgrid.session import checkpoint_root, fresh_folder, stored
from beatgrid.sources import read_bronze, read_responses
from beatgrid.streaming import jobs


# ----------------------------------------------------------------- inputs


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.latest_responses(read_responses(spark, data_dir), with_attempts=False)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective playlist pages by their sizes, for reports that need no items."""
    landed = read_responses(spark, data_dir).where(F.col("endpoint") == "playlist")
    return responses.latest_facts(landed, **extract.page_facts())


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.playlist_entries(_latest(spark, data_dir))


def _walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pagination walk over page sizes, for which no body is shuffled."""
    return extract.page_walk(_pages(spark, data_dir))


def _credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.track_credits(_entries(spark, data_dir))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.artist_profiles(_latest(spark, data_dir))


def _dim_playlist(spark, data_dir):
    return silver.dim_playlist(read_bronze(spark, data_dir, "bronze_playlist_artists"))


def _dim_artist(spark, data_dir):
    return silver.dim_artist(read_bronze(spark, data_dir, "bronze_artist_details"))


def _dim_track(spark, data_dir):
    return silver.dim_track(read_bronze(spark, data_dir, "bronze_top_tracks"))


def _track_details(spark, data_dir):
    return gold.track_details(_dim_track(spark, data_dir), _dim_artist(spark, data_dir))


def _extracted(spark: SparkSession, data_dir: str, entries: DataFrame | None = None):
    """The three bronze extractions, sharing one effective-response plan; ``entries`` may be given if they are stored."""
    latest = _latest(spark, data_dir)
    profiles = extract.artist_profiles(latest)
    credits = extract.track_credits(extract.playlist_entries(latest) if entries is None else entries)
    pa = extract.extract_playlist_artists(extract.first_credit(credits), profiles)
    names = extract.distinct_search_names(pa)
    details = extract.extract_artist_details(names, extract.search_best_match(latest), profiles)
    tracks = extract.extract_top_tracks(details, latest)
    return latest, pa, details, tracks


# ------------------------------------------------------ silver and gold


def clean_playlist(spark, data_dir):
    return cleaning.clean_playlist(read_bronze(spark, data_dir, "bronze_playlist_artists"))


def clean_artists(spark, data_dir):
    return cleaning.clean_artists(read_bronze(spark, data_dir, "bronze_artist_details"))


def clean_tracks(spark, data_dir):
    return cleaning.clean_tracks(read_bronze(spark, data_dir, "bronze_top_tracks"))


def dim_playlist(spark, data_dir):
    return _dim_playlist(spark, data_dir)


def dim_artist(spark, data_dir):
    return _dim_artist(spark, data_dir)


def dim_track(spark, data_dir):
    return _dim_track(spark, data_dir)


def track_details(spark, data_dir):
    return _track_details(spark, data_dir)


def recent_releases(spark, data_dir, as_of=None):
    return gold.recent_releases(_track_details(spark, data_dir), as_of)


def genre_popularity(spark, data_dir):
    return gold.genre_popularity(_dim_artist(spark, data_dir))


def playlist_genres(spark, data_dir):
    return gold.playlist_genres(_dim_playlist(spark, data_dir))


def artist_genre_tokens(spark, data_dir):
    return gold.artist_genre_tokens(_dim_artist(spark, data_dir))


def genre_recent_releases(spark, data_dir, as_of=None):
    return gold.genre_recent_releases(_track_details(spark, data_dir), as_of)


def album_popularity(spark, data_dir):
    return gold.album_popularity(_dim_track(spark, data_dir))


def release_year_profile(spark, data_dir, as_of=None):
    return gold.release_year_profile(_dim_track(spark, data_dir), as_of)


def upcoming_releases(spark, data_dir, as_of=None):
    return gold.upcoming_releases(_dim_track(spark, data_dir), as_of)


def catalog_link_check(spark, data_dir):
    return validation.catalog_link_check(
        _dim_playlist(spark, data_dir), _dim_artist(spark, data_dir), _dim_track(spark, data_dir))


def id_batches(spark, data_dir):
    return extract.id_batches(read_bronze(spark, data_dir, "bronze_top_tracks"))


# ----------------------------------------------------------- responses


def latest_responses(spark, data_dir):
    return responses.latest_responses(read_responses(spark, data_dir))


def malformed_responses(spark, data_dir):
    return responses.malformed_responses(read_responses(spark, data_dir))


def failed_lookups(spark, data_dir):
    outcomes = responses.latest_outcomes(read_responses(spark, data_dir))
    return outcomes.where(F.col("reason").isNotNull()).drop("usable")


def artist_market_gaps(spark, data_dir):
    return responses.artist_market_gaps(responses.latest_outcomes(read_responses(spark, data_dir)))


def audio_feature_requests(spark, data_dir):
    return extract.audio_feature_requests(_latest(spark, data_dir))


def retry_requests(spark, data_dir):
    raw = read_responses(spark, data_dir)
    return responses.retry_requests(raw, responses.latest_outcomes(raw))


def run_request_summary(spark, data_dir):
    raw = read_responses(spark, data_dir)
    return responses.run_request_summary(raw, responses.latest_outcomes(raw))


def request_cost_by_run(spark, data_dir):
    return responses.request_cost_by_run(read_responses(spark, data_dir))


def body_shape_drift(spark, data_dir):
    latest = _latest(spark, data_dir)
    return drift.body_shape_drift(latest, stored(drift.body_shapes(latest), "body_shapes"))


def late_landings(spark, data_dir):
    return responses.late_landings(read_responses(spark, data_dir))


# ----------------------------------------------------------- extraction


def playlist_pages(spark, data_dir):
    return extract.playlist_pages(_pages(spark, data_dir))


def playlist_items(spark, data_dir):
    return extract.playlist_items(_entries(spark, data_dir))


def track_credits(spark, data_dir):
    return _credits(spark, data_dir)


def first_credit(spark, data_dir):
    return extract.first_credit(_credits(spark, data_dir))


def artist_profiles(spark, data_dir):
    return _profiles(spark, data_dir)


def search_best_match(spark, data_dir):
    return extract.search_best_match(_latest(spark, data_dir))


def audio_features(spark, data_dir):
    return extract.audio_features(_latest(spark, data_dir))


def extract_playlist_artists(spark, data_dir):
    return _extracted(spark, data_dir)[1]


def distinct_search_names(spark, data_dir):
    return extract.distinct_search_names(_extracted(spark, data_dir)[1])


def extract_artist_details(spark, data_dir):
    return _extracted(spark, data_dir)[2]


def extract_top_tracks(spark, data_dir):
    return _extracted(spark, data_dir)[3]


def extract_audio_features(spark, data_dir):
    latest, _, _, tracks = _extracted(spark, data_dir)
    return extract.extract_audio_features(tracks, latest)


def pending_lookups(spark, data_dir):
    latest = _latest(spark, data_dir)
    credits = extract.track_credits(extract.playlist_entries(latest))
    return extract.pending_lookups(credits, extract.artist_profiles(latest))


def playlist_resume_offsets(spark, data_dir):
    return extract.playlist_resume_offsets(_pages(spark, data_dir))


# -------------------------------------------------------------- history


def _current(spark, data_dir):
    return history.artist_current_profile(_profiles(spark, data_dir))


def artist_current_profile(spark, data_dir, table_root=None):
    """Run the upsert job over every landed run into a current-artist table and return it."""
    return maintenance.upsert_current_profiles(
        spark, _profiles(spark, data_dir), table_root or fresh_folder(spark, "current_artists"))


def artist_table_as_of(spark, data_dir, as_of_run=None, keep=KEEP, table_root=None):
    """Merge every landed run into a table with versions, expire old ones, and read one of the rest."""
    landed = read_responses(spark, data_dir)
    table = ArtistVersions(spark, table_root or fresh_folder(spark, "artist_versions"))
    table.merge(extract.artist_profiles(responses.latest_responses(landed, with_attempts=False)),
                landed.groupBy("run_id").agg(F.max("fetched_at").alias("last_at")))
    table.expire(keep)
    return table.read(as_of_run)


def artist_profile_history(spark, data_dir, table_root=None):
    """Extend a type-2 profile history with every landed run and return it."""
    return maintenance.extend_profile_history(
        spark, _profiles(spark, data_dir), table_root or fresh_folder(spark, "profile_history"))


def artist_follower_growth(spark, data_dir):
    return history.artist_follower_growth(_profiles(spark, data_dir))


def track_popularity_change(spark, data_dir):
    return history.track_popularity_change(extract.top_track_elements(_latest(spark, data_dir)))


def stale_artist_refresh(spark, data_dir, as_of=None):
    latest = _latest(spark, data_dir)
    timed = extract.credits_with_time(extract.playlist_entries(latest))
    return history.stale_artist_refresh(timed, extract.artist_profiles(latest), as_of)


def playlist_membership_changes(spark, data_dir):
    items = extract.playlist_items(_entries(spark, data_dir)).select("playlist_id", "run_id", "track_id").distinct()
    return history.playlist_membership_changes(stored(items, "playlist_tracks"), _walk(spark, data_dir))


def playlist_entry_intervals(spark, data_dir):
    """Pairs of playlists that held a track at the same time, and for how long."""
    latest = _latest(spark, data_dir)
    items = extract.playlist_items(extract.playlist_entries(latest))
    return timeline.overlapping(timeline.playlist_stays(items, extract.page_walk(latest)))


def track_artist_as_of(spark, data_dir):
    """Every top-track observation with the artist's profile as it was known then."""
    landed = read_responses(spark, data_dir)
    fetches = landed.where((F.col("endpoint") == "top_tracks") & (F.col("status") == 200)).select(
        F.col("request_key").alias("artist_id"), "fetched_at")
    return timeline.track_artist_as_of(jobs.top_track_observations(landed), fetches,
                                       history.artist_profile_history(_profiles(spark, data_dir)))


def playlist_recommendations(spark, data_dir, top=10, neighbours=50):
    """For each playlist the artists it lacks that fit those it has best."""
    latest = _latest(spark, data_dir)
    credits = extract.track_credits(extract.playlist_entries(latest))
    members = credits.join(current.current_reads(latest), ["playlist_id", "run_id"], "left_semi")
    return recommend.playlist_recommendations(
        members, history.artist_current_profile(extract.artist_profiles(latest)), top, neighbours)


def playlist_cleanup_plan(spark, data_dir):
    return current.cleanup_plan(_latest(spark, data_dir))


def playlist_artist_churn(spark, data_dir):
    credits = _credits(spark, data_dir).select("playlist_id", "run_id", "artist_id").distinct()
    return history.playlist_artist_churn(stored(credits, "playlist_artists"), _walk(spark, data_dir))


def artist_genre_drift(spark, data_dir):
    return history.artist_genre_drift(history.artist_profile_history(_profiles(spark, data_dir)))


def artist_refetch_plan(spark, data_dir, as_of=None):
    raw = read_responses(spark, data_dir)
    latest = responses.latest_responses(raw, with_attempts=False)
    timed = extract.credits_with_time(extract.playlist_entries(latest))
    return summary.refetch_plan(
        extract.playlist_resume_offsets(_pages(spark, data_dir)),
        _walk(spark, data_dir),
        responses.retry_requests(raw, responses.latest_outcomes(raw)),
        history.stale_artist_refresh(timed, extract.artist_profiles(latest), as_of),
    )


def market_coverage(spark, data_dir):
    asked = read_responses(spark, data_dir).where(F.col("endpoint") == "top_tracks")
    return summary.market_coverage(responses.latest_facts(asked, ids=summary.track_ids()))


def top_track_chart_moves(spark, data_dir):
    return history.top_track_chart_moves(_latest(spark, data_dir))


def playlist_run_summary(spark, data_dir):
    entries = stored(_entries(spark, data_dir), "playlist_entries")
    return summary.playlist_run_summary(
        _walk(spark, data_dir),
        entries,
        extract.track_credits(entries),
        _extracted(spark, data_dir, entries)[1],
        extract.playlist_resume_offsets(_pages(spark, data_dir)),
    )


# -------------------------------------------------------------- network


def collaboration_pairs(spark, data_dir):
    return network.collaboration_pairs(_entries(spark, data_dir))


def collaboration_components(spark, data_dir):
    entries = stored(_entries(spark, data_dir), "playlist_entries")
    return network.collaboration_components(
        extract.track_credits(entries), network.collaboration_pairs(entries)
    )


def playlist_overlap(spark, data_dir, min_jaccard=0.2):
    members = _credits(spark, data_dir).select("playlist_id", "artist_id").distinct()
    return network.playlist_overlap(stored(members, "playlist_members"), min_jaccard)


def shared_top_tracks(spark, data_dir):
    return network.shared_top_tracks(extract.top_track_elements(_latest(spark, data_dir)))


def top_credited_artists(spark, data_dir, k=100):
    return network.top_credited_artists(_credits(spark, data_dir), k)


def namesake_conflicts(spark, data_dir):
    return network.namesake_conflicts(_current(spark, data_dir))


def search_id_mismatch(spark, data_dir):
    latest, pa, _, _ = _extracted(spark, data_dir)
    return network.search_id_mismatch(pa, extract.search_best_match(latest))


# --------------------------------------------------------------- genres


def playlist_genre_mix(spark, data_dir):
    return genres.playlist_genre_mix(_extracted(spark, data_dir)[1])


def _track_measures(spark, data_dir):
    latest, _, _, tracks = _extracted(spark, data_dir)
    tracks = stored(tracks, "top_tracks")
    feats = extract.extract_audio_features(tracks, latest)
    return genres.latest_track_measures(feats), tracks, latest


def audio_profile_by_genre(spark, data_dir):
    measures, tracks, latest = _track_measures(spark, data_dir)
    current = history.artist_current_profile(extract.artist_profiles(latest))
    return genres.audio_profile_by_genre(measures, tracks, current)


def approx_genre_artist_count(spark, data_dir):
    return genres.approx_genre_artist_count(_profiles(spark, data_dir))


def genre_trend(spark, data_dir):
    return trend.genre_trend(_profiles(spark, data_dir))


def genre_reach_cube(spark, data_dir, table_root=None):
    """Store artist sketches of all runs but one, merge that one in, and sum them up in every way."""
    root = table_root or fresh_folder(spark, "genre_reach")
    facts = stored(reach.reach_facts(_latest(spark, data_dir)), "reach_facts")
    late = facts.agg(F.max("run_id")).first()[0]
    maintenance.merge_genre_reach(spark, facts.where(F.col("run_id") != late), root)
    return reach.reach_cube(maintenance.merge_genre_reach(spark, facts, root))


def approx_playlist_artist_reach(spark, data_dir):
    return genres.approx_playlist_artist_reach(_credits(spark, data_dir))


def approx_popularity_quantiles(spark, data_dir):
    return genres.approx_popularity_quantiles(_current(spark, data_dir))


# --------------------------------------------------------------- models


def similar_tracks(spark, data_dir, k=10):
    return similar.similar_tracks(similar.latest_measures(_latest(spark, data_dir)), k)


def audio_feature_clusters(spark, data_dir, k=8):
    measures, _, _ = _track_measures(spark, data_dir)
    return models.audio_feature_clusters(measures, k)


def track_popularity_model(spark, data_dir, model_dir=None):
    """Fit, save (with training date and held-out error) and apply the popularity model."""
    measures, _, latest = _track_measures(spark, data_dir)
    changes = history.track_popularity_change(extract.top_track_elements(latest))
    checkpoint_root(spark)
    training = models.popularity_training_set(measures, changes).checkpoint()
    if models.training_rows(training).isEmpty():
        # nothing to learn from, so there is no model and no prediction
        return training.select("track_id", "label", "held_out",
                               F.lit(None).cast("double").alias("predicted_popularity"))
    model = models.fit_popularity_model(training)
    pred = models.predict_popularity(model, training)
    errors = models.held_out_errors(pred).first()
    models.save_popularity_model(spark, model, errors,
                                 model_dir or fresh_folder(spark, "popularity_model"))
    return pred


def follower_forecast(spark, data_dir, days=30, model_dir=None):
    """Fit and save the follower model, test it on each artist's latest count, and forecast the next."""
    series = stored(trend.follower_series(_profiles(spark, data_dir)), "follower_series")
    features = stored(trend.follower_features(series, days), "follower_features")
    model = trend.fit_follower_model(features)
    forecasts = stored(trend.forecast_followers(series, features, model), "follower_forecast")
    if model is not None:
        trend.save_follower_model(spark, model, forecasts, model_dir or fresh_folder(spark, "follower_model"))
    return forecasts


def genre_tagging_model(spark, data_dir, top_n=3):
    """Suggest genres for untagged artists from the measures of their top tracks (any market)."""
    latest = _latest(spark, data_dir)
    elements = extract.top_track_elements(latest)
    measures = genres.latest_track_measures(extract.audio_features(latest))
    current = history.artist_current_profile(extract.artist_profiles(latest))
    profiles = models.artist_audio_profiles(measures, elements)
    return models.genre_suggestions(profiles, current, top_n)
