"""Differences of two small tables, with nulls in keys and values."""

from __future__ import annotations

from beatgrid.operators import difference

COLUMNS = "run_id long, artist_id string, market string, track_rank int, track_id string, track_name string"


def test_catalog_difference(spark):
    same = [(1, "a", "BR", 1, "t1", None), (1, "a", None, 1, "t1", "x")]
    before = spark.createDataFrame([*same, (1, "b", None, 1, "t2", "old "), (1, "c", "PT", 2, None, "n")], COLUMNS)
    after = spark.createDataFrame([(2, *r[1:]) for r in same] + [(2, "b", None, 1, "t3", "old"), (2, "d", "PT", 2, "t4", None)], COLUMNS)
    got = {tuple(map(str, r)) for r in difference.catalog_difference(before, after).collect()}
    assert got == {("b", "None", "1", "changed", "['track_id', 'track_name']", "t2", "t3"),
                   ("c", "PT", "2", "removed", "[]", "None", "None"), ("d", "PT", "2", "added", "[]", "None", "t4")}
    back = {(r.artist_id, r.change) for r in difference.catalog_difference(after, before).collect()}
    assert back == {("b", "changed"), ("c", "added"), ("d", "removed")}
    assert difference.catalog_difference(after, after).count() == 0
    assert difference.catalog_difference(before.limit(0), after.limit(0)).count() == 0
