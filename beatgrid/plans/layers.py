"""Layer jobs: landed responses to bronze tables, silver dimensions and gold views.

Each job writes whole tables (full replacement), so a rerun gives the same
catalog. ``catalog_refresh`` runs the layers in dependency order and records
a marker per finished step; with ``resume=True`` a restarted run skips the
steps that finished before the stop.

The ``*_report`` functions take ``(spark, data_dir)``, run the job into a
fresh catalog below the session's checkpoint folder and return a summary of
what was written, read back from the written tables.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.operators import cleaning, current, difference, extract, gold, responses, silver, validation
from beatgrid.session import fresh_folder, path_exists
from beatgrid.sources import read_bronze, read_responses
from beatgrid.sources.tables import Layers, export_csv, read_csv

BRONZE_TABLES = ("playlist_artists", "artist_details", "top_tracks")
CURRENT = "current_"  # starts the names of bronze tables that hold the current state beside all runs


def _summary(layers: Layers, written: list[tuple[str, str]]) -> DataFrame:
    parts = [
        layers.read(layer, table).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table"), "rows"
        )
        for layer, table in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_refresh(layers: Layers, landing: DataFrame, market: str = extract.DEFAULT_MARKET,
                   url_key: str = extract.URL_KEY) -> list[tuple[str, str]]:
    """Extract the three bronze tables (and their side tables) from landed responses.

    The effective responses are written first, partitioned by endpoint, and
    read back: the extractions share one reduction of the landing table, each
    reads only its endpoint's partition (the response bodies are read once per
    endpoint, not once per consumer), and later steps restart from stored data.
    """
    latest = layers.write(responses.latest_responses(landing), "bronze", "latest_responses",
                          partition_by=["endpoint"])
    layers.write(responses.malformed_responses(landing), "bronze", "malformed_responses")
    layers.write(responses.failed_lookups(latest), "bronze", "failed_lookups")
    # where each stopped pagination continues: a resumed run fetches only these offsets
    layers.write(extract.playlist_resume_offsets(latest).where(F.col("state") == "resume"),
                 "bronze", "resume_offsets")
    profiles = extract.artist_profiles(latest, url_key)
    credits = extract.track_credits(extract.playlist_entries(latest))
    pa = layers.write(
        cleaning.stringify_except(extract.extract_playlist_artists(extract.first_credit(credits),
                                                                   profiles), ["run_id"]),
        "bronze", "playlist_artists",
    )
    names = extract.distinct_search_names(pa)
    details = layers.write(
        extract.extract_artist_details(names, extract.search_best_match(latest), profiles),
        "bronze", "artist_details",
    )
    tracks = layers.write(
        extract.extract_top_tracks(details, latest, market, url_key), "bronze", "top_tracks"
    )
    layers.write(extract.audio_feature_requests(latest), "bronze", "audio_feature_requests")
    layers.write(extract.extract_audio_features(tracks, latest), "bronze", "audio_features")
    return [
        ("bronze", t)
        for t in ("latest_responses", "malformed_responses", "failed_lookups", "resume_offsets",
                  *BRONZE_TABLES,
                  "audio_feature_requests", "audio_features")
    ]


def write_current_state(layers: Layers, latest: DataFrame, playlist_artists: DataFrame,
                        market: str | None = None, prefix: str = "",
                        url_key: str = extract.URL_KEY) -> dict[str, DataFrame]:
    """Bronze tables of the current state, for one market or all, by their plain names.

    ``playlist_artists`` holds each playlist's latest read only. However many
    runs have landed, each artist has one row in the details.
    """
    artists = layers.write(playlist_artists, "bronze", f"{prefix}playlist_artists")
    details = layers.write(
        current.current_artist_details(artists, extract.search_best_match(latest),
                                       extract.artist_profiles(latest, url_key)),
        "bronze", f"{prefix}artist_details")
    asked = latest if market is None else latest.where(F.col("market") == market)
    tracks = layers.write(extract.top_tracks_by_market(details, asked, url_key), "bronze", f"{prefix}top_tracks")
    return {"playlist_artists": artists, "artist_details": details, "top_tracks": tracks}


def silver_refresh(layers: Layers, bronze: dict[str, DataFrame],
                   clean: bool = False) -> list[tuple[str, str]]:
    """Cleaning previews of the bronze tables, then the three dimensions.

    The previews are written next to the dimensions for inspection. By
    default the dimensions read the raw tables, so no row is lost to cleaning
    and padded or missing values get defaults; with ``clean=True`` they are
    built from the cleaned previews instead (exact copies and rows with any
    null are then gone, and text is trimmed).
    """
    pa, ad, tt = bronze["playlist_artists"], bronze["artist_details"], bronze["top_tracks"]
    pv_pa = layers.write(cleaning.clean_playlist(pa.select(*_cols("bronze_playlist_artists"))),
                         "silver", "preview_playlist")
    pv_ad = layers.write(cleaning.clean_artists(ad.select(*_cols("bronze_artist_details"))),
                         "silver", "preview_artists")
    pv_tt = layers.write(cleaning.clean_tracks(tt.select(*_cols("bronze_top_tracks"))),
                         "silver", "preview_tracks")
    if clean:
        pa, ad, tt = pv_pa, pv_ad, pv_tt
    layers.write(silver.dim_playlist(pa), "silver", "dim_playlist")
    layers.write(silver.dim_artist(ad), "silver", "dim_artist")
    layers.write(silver.dim_track(tt), "silver", "dim_track")
    return [
        ("silver", t)
        for t in ("preview_playlist", "preview_artists", "preview_tracks", "dim_playlist",
                  "dim_artist", "dim_track")
    ]


def _cols(table: str) -> list[str]:
    from beatgrid.sources.schemas import BRONZE

    return [f.name for f in BRONZE[table].fields]


def gold_publish(layers: Layers, stored: tuple[str, ...] = ()) -> list[tuple[str, str]]:
    """Publish the gold views over the silver tables, each after the relations it reads.

    Those named in ``stored`` become tables, which are cheaper to read often and
    stay as they are until the next call. A name can't change from one to the other.
    """
    views = gold.published_views(layers.db("silver"), layers.db("gold"))
    for view, sql in views:
        publish = layers.materialize if view in stored else layers.publish_view
        publish("gold", view, sql)
    return [("gold", v) for v, _ in views]


def _marker_path(layers: Layers, step: str) -> str:
    return f"{layers.root}/_steps/{step}"


def _step_done(layers: Layers, step: str, token: str) -> bool:
    path = _marker_path(layers, step)
    if not path_exists(layers.spark, path):
        return False
    return any(r.value == token for r in layers.spark.read.text(path).collect())


def _mark(layers: Layers, step: str, token: str) -> None:
    layers.spark.createDataFrame([(token,)], "value string").coalesce(1).write.mode(
        "overwrite").text(_marker_path(layers, step))


def catalog_refresh(spark: SparkSession, landing_path: str, root: str, name: str = "catalog",
                    resume: bool = False, token: str | None = None,
                    market: str = extract.DEFAULT_MARKET, clean: bool = False) -> Layers:
    """Landed responses to bronze, silver and gold, in dependency order.

    Every step overwrites its tables, so a rerun is safe. A marker is written
    after each step; with ``resume=True`` and the same ``token`` a restarted
    run skips the steps that already finished. By default the token tells what
    has landed, so new landings start a new refresh.

    The bronze tables keep every run; silver and gold describe the current
    state, so another run with the same content leaves their row counts as they are.
    """
    layers = Layers(spark, root, name)
    if token is None:
        seen = spark.read.schema(_landing_schema()).parquet(landing_path).agg(
            F.count(F.lit(1)).alias("n"), F.unix_micros(F.max("landed_at")).alias("last")).first()
        token = f"{landing_path} {seen['n']} {seen['last']}"
    if not (resume and _step_done(layers, "bronze", token)):
        landing = spark.read.schema(_landing_schema()).parquet(landing_path)
        bronze_refresh(layers, landing, market)
        latest = layers.read("bronze", "latest_responses")
        now = layers.read("bronze", "playlist_artists").join(
            current.current_reads(latest), ["run_id", "playlist_id"], "left_semi")
        write_current_state(layers, latest, now, market, CURRENT)
        _mark(layers, "bronze", token)
    if not (resume and _step_done(layers, "silver", token)):
        silver_refresh(layers, {t: layers.read("bronze", CURRENT + t) for t in BRONZE_TABLES}, clean=clean)
        _mark(layers, "silver", token)
    if not (resume and _step_done(layers, "gold", token)):
        gold_publish(layers)
        _mark(layers, "gold", token)
    return layers


def _landing_schema():
    from beatgrid.sources.schemas import LANDING

    return LANDING


# ------------------------------------------------------------ snapshots

SNAPSHOT_SCHEMA = (
    "playlist_id string, id string, name string, popularity string, genres string, "
    "snapshot_date date"
)


def snapshot_dates(landing_or_latest: DataFrame) -> DataFrame:
    """Per run, its snapshot date: the UTC date of the run's first fetch.

    Computed from epoch microseconds, so the session time zone plays no part.
    """
    first = landing_or_latest.groupBy("run_id").agg(F.min("fetched_at").alias("first_at"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("first_at") / 86_400_000_000).cast("int"))
    return first.select("run_id", "first_at", day.alias("snapshot_date"))


def playlist_snapshot_rows(playlist_artists: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows of the latest-starting run of each snapshot date, without track names."""
    best = runs.groupBy("snapshot_date").agg(F.max(F.struct("first_at", "run_id")).alias("b"))
    chosen = best.select("snapshot_date", F.col("b.run_id").alias("run_id"))
    rows = playlist_artists.join(chosen, "run_id")
    return rows.select("playlist_id", "id", "name", "popularity", "genres", "snapshot_date")


def write_snapshot(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header, one folder per snapshot date; rewriting a date replaces only it."""
    export_csv(rows, path, single_file=single_file, partition_by=["snapshot_date"])


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, SNAPSHOT_SCHEMA).select(
        "snapshot_date", "playlist_id", "id", "name", "popularity", "genres"
    )


# ------------------------------------------------ (spark, data_dir) reports


def _fresh_layers(spark: SparkSession, job: str) -> Layers:
    return Layers(spark, fresh_folder(spark, job), name=f"{job}_{uuid.uuid4().hex[:12]}")


def _bronze_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_bronze(spark, data_dir, f"bronze_{t}") for t in BRONZE_TABLES}


def bronze_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze job on the landing table; rows per written table."""
    layers = _fresh_layers(spark, "bronze_refresh")
    written = bronze_refresh(layers, read_responses(spark, data_dir))
    return _summary(layers, written)


def bronze_validation(tables: dict[str, DataFrame], rejects: str) -> DataFrame:
    """Count faulty values in each column of the named tables, and write rows that silver can't fully read.

    ``rejects`` is a new folder; it gets one Parquet table for each input.
    """
    for name, rows in tables.items():
        validation.unreadable_rows(rows).write.parquet(f"{rejects}/{name}")
    return reduce(DataFrame.unionByName, (validation.column_quality(rows, name) for name, rows in tables.items()))


def bronze_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the given bronze tables."""
    tables = {f"bronze_{t}": rows for t, rows in _bronze_inputs(spark, data_dir).items()}
    return bronze_validation(tables, fresh_folder(spark, "bronze_rejects"))


def silver_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job on the given bronze tables; rows per written table."""
    layers = _fresh_layers(spark, "silver_refresh")
    written = silver_refresh(layers, _bronze_inputs(spark, data_dir))
    return _summary(layers, written)


def gold_publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the given bronze tables and publish gold; rows per view."""
    layers = _fresh_layers(spark, "gold_publish")
    silver_refresh(layers, _bronze_inputs(spark, data_dir))
    return _summary(layers, gold_publish(layers))


def catalog_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole chain from the landing table; rows per table and view of every layer."""
    job = "catalog_refresh"
    layers = catalog_refresh(spark, f"{data_dir.rstrip('/')}/responses.parquet",
                             fresh_folder(spark, job), name=f"{job}_{uuid.uuid4().hex[:12]}")
    written = [("bronze", t) for t in BRONZE_TABLES] + [
        ("silver", t) for t in ("dim_playlist", "dim_artist", "dim_track")
    ] + [("gold", v) for v, _ in gold.published_views("silver", "gold")]
    return _summary(layers, written)


def current_catalog(layers: Layers, landing: DataFrame) -> DataFrame:
    """Replace bronze, silver and gold with the current state; its top tracks of every market, with their artists."""
    return catalog_of(layers, layers.write(responses.latest_responses(landing), "bronze", "latest_responses",
                                           partition_by=["endpoint"]))


def catalog_of(layers: Layers, latest: DataFrame) -> DataFrame:
    """The current catalog from stored effective responses; of each playlist, only the latest read is parsed for entries."""
    credits = extract.track_credits(extract.playlist_entries(current.current_pages(latest)))
    artists = extract.extract_playlist_artists(extract.first_credit(credits), extract.artist_profiles(latest))
    bronze = write_current_state(layers, latest, artists)
    keys = ("run_id", "market", "track_rank")
    layers.write(silver.dim_playlist(bronze["playlist_artists"]), "silver", "dim_playlist")
    dim_artist = layers.write(silver.dim_artist(bronze["artist_details"]), "silver", "dim_artist")
    dim_track = layers.write(silver.dim_track(bronze["top_tracks"], *keys), "silver", "dim_track")
    gold_publish(layers)
    return gold.track_details(dim_track, dim_artist, *keys).select(
        "run_id", "artist_id", "market", "track_rank", "track_id", "track_name", "track_popularity", "album_name",
        "release_date", "duration_label", "artist_name", "artist_genres", "artist_popularity",
        "artist_followers_label")


def current_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of the current state from the landing table."""
    return current_catalog(_fresh_layers(spark, "current_catalog"), read_responses(spark, data_dir))


def without_latest_run(fetched: DataFrame) -> DataFrame:
    """Landed or effective responses without the run that fetched last."""
    last = fetched.agg(F.max(F.struct("fetched_at", "run_id")).alias("l")).first()["l"]
    return fetched if last is None else fetched.where(F.col("run_id") != last["run_id"])


def catalog_difference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the latest run changed in the catalog of the current state.

    Responses are effective within their run, so both catalogs read one stored reduction of the landing table.
    """
    layers = _fresh_layers(spark, "catalog_after")
    after = current_catalog(layers, read_responses(spark, data_dir))
    earlier = without_latest_run(layers.read("bronze", "latest_responses"))
    return difference.catalog_difference(catalog_of(_fresh_layers(spark, "catalog_before"), earlier), after)


def playlist_csv_snapshot_report(spark: SparkSession, data_dir: str,
                                 single_file: bool = False) -> DataFrame:
    """Write one CSV snapshot per run date of the extracted playlist artists and read it back."""
    landing = read_responses(spark, data_dir)
    latest = responses.latest_responses(landing)
    profiles = extract.artist_profiles(latest)
    credits = extract.track_credits(extract.playlist_entries(latest))
    pa = extract.extract_playlist_artists(extract.first_credit(credits), profiles)
    rows = playlist_snapshot_rows(pa, snapshot_dates(landing))
    path = fresh_folder(spark, "playlist_csv_snapshot")
    write_snapshot(rows, path, single_file=single_file)
    return read_snapshot(spark, path)
