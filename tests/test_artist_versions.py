"""Versions of the artist table equal a recompute over the runs merged by then, also after expiry."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from beatgrid.operators import history
from beatgrid.plans.artist_versions import ArtistVersions
from tests.conftest import spark_rows

PROFILES = ("run_id long, request_id string, id string, name string, popularity int, genres array<string>, "
            "followers long, url string, fetched_at timestamp")


def profile(run, artist, day):
    return (run, artist, artist, f"{artist}{run}", run, ["g"], None, None, dt.datetime(2026, 1, 1) + dt.timedelta(days=day))


@pytest.fixture(scope="module")
def landed(spark):
    # run 30 finds nothing; run 20 fetched one profile before run 10 did
    rows = [profile(10, "a", 1), profile(10, "b", 2), profile(20, "a", 0), profile(20, "c", 5), profile(40, "b", 8),
            profile(40, "b", 9), profile(50, "d", 11)]
    runs = [(r, dt.datetime(2026, 1, 1) + dt.timedelta(days=d)) for r, d in ((10, 2), (20, 5), (30, 7), (40, 9), (50, 11))]
    return spark.createDataFrame(rows, PROFILES), spark.createDataFrame(runs, "run_id long, last_at timestamp")


def expected(profiles, runs):
    return spark_rows(history.artist_current_profile(profiles.where(F.col("run_id").isin(runs))))


def test_versions_read_as_merged(spark, landed):
    profiles, runs = landed
    at_once, stepwise = (ArtistVersions(spark, tempfile.mkdtemp(prefix="beatgrid-versions-")) for _ in range(2))
    assert at_once.merge(profiles, runs) == 5 and at_once.merge(profiles, runs) == 0
    order = [10, 20, 30, 40, 50]
    for run in order:
        stepwise.merge(profiles, runs.where(F.col("run_id") == run))
    for table in (at_once, stepwise):
        for n, run in enumerate(order):
            assert spark_rows(table.read(run).drop("as_of_run")) == expected(profiles, order[:n + 1])
    open_reader = at_once.read(20)
    at_once.expire(3)
    assert spark_rows(open_reader.drop("as_of_run")) == expected(profiles, [10, 20])
    assert {r.as_of_run for r in at_once.read().collect()} == {30}
    assert {r.run_id for r in at_once.kept().collect()} == {30, 40, 50}
    for n in (2, 3, 4):
        assert spark_rows(at_once.read(order[n]).drop("as_of_run")) == expected(profiles, order[:n + 1])
    at_once.expire(4)  # what has expired doesn't come back
    for gone in (10, 20, 99):
        with pytest.raises(LookupError):
            at_once.read(gone)


def test_merging_goes_on_after_expiry(spark, landed):
    profiles, runs = landed
    table = ArtistVersions(spark, tempfile.mkdtemp(prefix="beatgrid-versions-"))
    with pytest.raises(LookupError):
        table.read()
    table.merge(profiles, runs.where("run_id < 40"))
    table.expire(1)
    table.merge(profiles, runs)
    assert spark_rows(table.read(50).drop("as_of_run")) == expected(profiles, [10, 20, 30, 40, 50])
    assert spark_rows(table.read(30).drop("as_of_run")) == expected(profiles, [10, 20, 30])
    with pytest.raises(ValueError):
        table.expire(0)
