"""Layer jobs: reruns give the same catalog, resumed runs skip finished steps, CSV round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from beatgrid.plans import layers
from tests.conftest import _norm, sf_dir
from collections import Counter


def rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def test_catalog_refresh_reruns_to_the_same_tables(spark):
    root = tempfile.mkdtemp(prefix="beatgrid-catalog-")
    name = "t" + uuid.uuid4().hex[:8]
    landing = os.path.join(sf_dir("sf0.001"), "responses.parquet")
    first = layers.catalog_refresh(spark, landing, root, name=name)
    snap = {t: rows(first.read(layer, t)) for layer, t in
            [("bronze", "playlist_artists"), ("silver", "dim_artist"), ("gold", "genre_popularity")]}
    again = layers.catalog_refresh(spark, landing, root, name=name)
    for (layer, t) in [("bronze", "playlist_artists"), ("silver", "dim_artist"),
                       ("gold", "genre_popularity")]:
        assert rows(again.read(layer, t)) == snap[t]


def test_resume_skips_finished_steps(spark):
    root = tempfile.mkdtemp(prefix="beatgrid-catalog-")
    name = "t" + uuid.uuid4().hex[:8]
    landing = os.path.join(sf_dir("sf0.001"), "responses.parquet")
    cat = layers.catalog_refresh(spark, landing, root, name=name, token="run-1")
    marker = os.path.join(root, "_steps", "bronze")
    stamp = os.path.getmtime(marker)
    layers.catalog_refresh(spark, landing, root, name=name, resume=True, token="run-1")
    assert os.path.getmtime(marker) == stamp
    assert cat.read("gold", "track_details").count() > 0


def test_gold_results_can_be_stored_as_tables(spark):
    lay = layers.Layers(spark, tempfile.mkdtemp(prefix="beatgrid-gold-"), name="g" + uuid.uuid4().hex[:8])
    from beatgrid.sources import read_bronze

    layers.silver_refresh(lay, {t: read_bronze(spark, sf_dir("sf0.001"), f"bronze_{t}") for t in layers.BRONZE_TABLES})
    layers.gold_publish(lay)
    views = rows(lay.read("gold", "genre_popularity"))
    other = layers.Layers(spark, tempfile.mkdtemp(prefix="beatgrid-gold-"), name="g" + uuid.uuid4().hex[:8])
    for t in ("dim_playlist", "dim_artist", "dim_track"):
        other.write(lay.read("silver", t), "silver", t)
    for _ in range(2):  # a later call replaces them
        layers.gold_publish(other, stored=("genre_popularity", "track_details"))
    assert rows(other.read("gold", "genre_popularity")) == views
    kinds = {t.name: t.tableType for t in spark.catalog.listTables(other.db("gold"))}
    assert kinds["genre_popularity"] == kinds["track_details"] == "EXTERNAL" and kinds["recent_releases"] == "VIEW"


def test_columns_are_renamed_and_written_as_text(spark):
    from beatgrid.operators.cleaning import project, stringify

    df = spark.createDataFrame([(1, 2.5, None, True)], "a long, b double, c date, d boolean")
    out = stringify(project(df, {"x": "b", "a": "c", "d": "a"}))
    assert out.columns == ["x", "a", "d"] and {t for _, t in out.dtypes} == {"string"}
    assert [tuple(r) for r in out.collect()] == [("2.5", None, "1")]


def test_csv_snapshot_round_trip_and_partition_replacement(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="beatgrid-csv-"), "snap")
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    # padded, empty, null, quoted and multi-line values, made up for the test
    data = [("p1", "a1", " Ana ", "50", "", d1), ("p1", "a2", None, None, 'x"y', d1),
            ("p2", "a3", "line\nbreak", "7", "pop,funk", d2)]
    schema = ("playlist_id string, id string, name string, popularity string, genres string, "
              "snapshot_date date")
    df = spark.createDataFrame(data, schema)
    layers.write_snapshot(df, path)
    assert rows(layers.read_snapshot(spark, path).select(*df.columns)) == rows(df)
    # rewriting one date replaces only that date's folder
    layers.write_snapshot(spark.createDataFrame([("p9", "a9", "Z", "1", "rock", d1)], schema), path,
                          single_file=True)
    back = rows(layers.read_snapshot(spark, path).select(*df.columns))
    assert back == rows(spark.createDataFrame([("p9", "a9", "Z", "1", "rock", d1), data[2]], schema))
    day = os.path.join(path, "snapshot_date=2026-01-01")
    assert len([f for f in os.listdir(day) if f.endswith(".csv")]) == 1


def test_snapshot_picks_the_latest_run_of_a_day(spark):
    runs = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1, 1)), (2, dt.datetime(2026, 1, 1, 9)),
         (3, dt.datetime(2026, 1, 2, 0))], "run_id bigint, fetched_at timestamp")
    pa = spark.createDataFrame([(r, "p", f"a{r}", "n", "1", "g") for r in (1, 2, 3)],
                               "run_id bigint, playlist_id string, id string, name string, "
                               "popularity string, genres string")
    got = sorted((r.snapshot_date, r.id) for r in
                 layers.playlist_snapshot_rows(pa, layers.snapshot_dates(runs)).collect())
    assert got == [(dt.date(2026, 1, 1), "a2"), (dt.date(2026, 1, 2), "a3")]


def test_clean_silver_drops_what_raw_silver_defaults(spark):
    from beatgrid.sources import read_bronze

    folder = sf_dir("sf0.01")
    bronze = {t: read_bronze(spark, folder, f"bronze_{t}") for t in layers.BRONZE_TABLES}
    raw = layers.Layers(spark, tempfile.mkdtemp(prefix="beatgrid-raw-"), name="r" + uuid.uuid4().hex[:8])
    cln = layers.Layers(spark, tempfile.mkdtemp(prefix="beatgrid-cln-"), name="c" + uuid.uuid4().hex[:8])
    layers.silver_refresh(raw, bronze)
    layers.silver_refresh(cln, bronze, clean=True)
    assert raw.read("silver", "dim_artist").count() == bronze["artist_details"].count()
    assert cln.read("silver", "dim_artist").count() == cln.read("silver", "preview_artists").count()
    assert cln.read("silver", "dim_artist").where("artist_id = 'unknown_id'").count() == 0


def test_bronze_job_tables_equal_the_reports(spark):
    from beatgrid.plans import reports
    from beatgrid.sources import read_responses

    folder = sf_dir("sf0.1")
    lay = layers.Layers(spark, tempfile.mkdtemp(prefix="beatgrid-bronze-"),
                        name="b" + uuid.uuid4().hex[:8])
    layers.bronze_refresh(lay, read_responses(spark, folder))
    for table, report in [("playlist_artists", "extract_playlist_artists"),
                          ("artist_details", "extract_artist_details"),
                          ("top_tracks", "extract_top_tracks"),
                          ("audio_features", "extract_audio_features"),
                          ("failed_lookups", "failed_lookups"),
                          ("latest_responses", "latest_responses")]:
        want = getattr(reports, report)(spark, folder)
        got = lay.read("bronze", table).select(*want.columns)
        assert rows(got) == rows(want), table
    resume = lay.read("bronze", "resume_offsets")
    assert resume.where("state <> 'resume'").count() == 0


def test_compacted_upsert_log_equals_current_rows(spark):
    from beatgrid.streaming import upsert_log

    base = tempfile.mkdtemp(prefix="beatgrid-log-")
    table, out = os.path.join(base, "log"), os.path.join(base, "snapshot")
    schema = "k string, m string, v bigint"
    upsert_log.write_batch(spark.createDataFrame([("a", None, 1), ("b", "x", 1)], schema), table, 0)
    upsert_log.write_batch(spark.createDataFrame([("a", None, 2)], schema), table, 1)
    # a replayed batch rewrites its own folder and changes nothing else
    upsert_log.write_batch(spark.createDataFrame([("a", None, 2)], schema), table, 1)
    upsert_log.compact(spark, table, ["k", "m"], schema, out)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("k", "m", "v").collect())
    assert got == [("a", None, 2), ("b", "x", 1)]


def test_landing_the_last_run_again_changes_only_its_run_id(spark):
    from pyspark.sql import functions as F

    from beatgrid.sources import read_responses

    def catalog(landing):
        lay = layers.Layers(spark, tempfile.mkdtemp(prefix="beatgrid-now-"), name="n" + uuid.uuid4().hex[:8])
        return layers.current_catalog(lay, landing), lay

    landing = read_responses(spark, sf_dir("sf0.01"))
    last = landing.agg(F.max(F.struct("fetched_at", "run_id")).alias("r")).first().r.run_id
    one = landing.where(F.col("run_id") == last)
    later = one.withColumns({
        "run_id": F.col("run_id") + 1_000_000,
        "fetched_at": F.col("fetched_at") + F.expr("interval 900 days"),
        "landed_at": F.col("landed_at") + F.expr("interval 900 days")})
    first, lay = catalog(one)
    again, both = catalog(one.unionByName(later))
    assert first.count() == first.select("artist_id", "market", "track_rank").distinct().count() > 0
    assert rows(first.drop("run_id")) == rows(again.drop("run_id"))
    assert {r.run_id for r in again.select("run_id").distinct().collect()} == {last + 1_000_000}
    for view in ("track_details", "genre_popularity", "playlist_genres"):
        assert rows(lay.read("gold", view)) == rows(both.read("gold", view))


def test_both_compared_catalogs_read_one_reduction(spark, monkeypatch):
    calls, reduce_landed = [], layers.responses.latest_responses
    monkeypatch.setattr(layers.responses, "latest_responses", lambda *a, **k: calls.append(1) or reduce_landed(*a, **k))
    layers.catalog_difference_report(spark, sf_dir("sf0.001"))
    assert len(calls) == 1


def test_only_current_reads_are_parsed_for_entries(spark, monkeypatch):
    from beatgrid.sources import read_responses

    seen, entries = [], layers.extract.playlist_entries
    monkeypatch.setattr(layers.extract, "playlist_entries", lambda latest: seen.append(latest) or entries(latest))
    lay = layers.Layers(spark, tempfile.mkdtemp(prefix="beatgrid-reads-"), name="r" + uuid.uuid4().hex[:8])
    layers.current_catalog(lay, read_responses(spark, sf_dir("sf0.01")))
    reads = seen[0].where("endpoint = 'playlist'").select("run_id", "request_key").distinct()
    assert reads.count() == reads.select("request_key").distinct().count() > 0
