"""Joins over time on small hand-made rows, with ties, gaps and open ends."""

from __future__ import annotations

import datetime as dt

from beatgrid.operators import timeline

DAY = dt.datetime(2026, 1, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def test_as_of_takes_the_latest_version_that_had_begun(spark):
    versions = spark.createDataFrame(
        [("a", day(0), "first"), ("a", day(100), "second"), ("b", day(5), "only")], "id string, since timestamp, name string")
    moments = spark.createDataFrame(
        [(k, day(n)) for k, n in [("a", -1), ("a", 0), ("a", 99), ("a", 100), ("a", 100), ("a", 400), ("b", 4), ("c", 1)]],
        "id string, at timestamp")
    found = timeline.as_of(moments, versions, ["id"], "at", "since", days=7)
    got = {(r.id, r["at"], r.version and r.version.name) for r in found.collect()}
    assert got == {("a", day(-1), None), ("a", day(0), "first"), ("a", day(99), "first"), ("a", day(100), "second"),
                   ("a", day(400), "second"), ("b", day(4), None), ("c", day(1), None)}
    assert found.count() == 7


def test_as_of_spreads_one_key_over_tasks(spark):
    versions = spark.createDataFrame([("a", day(0), "x")], "id string, since timestamp, name string")
    moments = spark.range(400).selectExpr("'a' AS id", "timestamp'2026-01-01' + make_interval(0, 0, 0, int(id)) AS at")
    plan = timeline.as_of(moments, versions, ["id"], "at", "since", days=10)._jdf.queryExecution().toString()
    assert "RangeJoin" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    assert timeline.as_of(moments, versions, ["id"], "at", "since", days=10).where("version.name = 'x'").count() == 400


def test_stays_and_overlaps(spark):
    # p is read on days 0, 10, 20 and 30; t leaves it and comes back
    reads = [("p", 1, 0), ("p", 2, 10), ("p", 3, 20), ("p", 4, 30), ("q", 5, 5), ("q", 6, 25), ("r", 7, 10)]
    walk = spark.createDataFrame([(p, r, day(n)) for p, r, n in reads], "playlist_id string, run_id long, fetched_at timestamp")
    held = [("p", 1, "t"), ("p", 2, "u"), ("p", 3, "t"), ("p", 4, "t"), ("p", 4, "t"), ("q", 5, "t"), ("q", 6, "u"), ("r", 7, "t"),
            ("p", 1, None), ("q", 5, None)]
    items = spark.createDataFrame(held, "playlist_id string, run_id long, track_id string")
    stays = timeline.playlist_stays(items, walk)
    assert {tuple(r) for r in stays.where("track_id = 't'").collect()} == {
        ("p", "t", day(0), day(10)), ("p", "t", day(20), None), ("q", "t", day(5), day(25)), ("r", "t", day(10), None)}
    for days in (1, 7, 365):
        got = sorted(tuple(r) for r in timeline.overlapping(stays, days).collect())
        assert got == sorted([
            ("t", "p", "q", day(5), day(10)), ("t", "p", "q", day(20), day(25)),
            ("t", "p", "r", day(20), None), ("t", "q", "r", day(10), day(25))])
