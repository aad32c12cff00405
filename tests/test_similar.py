"""Similar tracks against a brute-force search, on tracks made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from beatgrid.operators import responses, similar
from tests.test_extract_edges import landed


def find(spark, values, **options):
    names = similar.CLUSTER_MEASURES
    rows = [(f"t{i}", *map(float, v)) for i, v in enumerate(values)]
    schema = "track_id string, " + ", ".join(f"{n} double" for n in names)
    found = defaultdict(list)
    for r in similar.similar_tracks(spark.createDataFrame(rows, schema), **options).collect():
        found[int(r.track_id[1:])].append((r.neighbour_rank, int(r.neighbour_id[1:]), r.distance))
    return {t: sorted(x) for t, x in found.items()}


def test_neighbours_are_nearly_those_of_brute_force(spark):
    rng = np.random.default_rng(3)
    values = rng.random((4000, 7)) ** 2
    values[:600] = values[0]  # many tracks with equal measures
    found, right = find(spark, values), 0
    assert len(found) == len(values)
    for t, rows in found.items():
        distances = np.sqrt(((values - values[t]) ** 2).sum(axis=1))
        assert [r[0] for r in rows] == list(range(1, 11)) and len({r[1] for r in rows} - {t}) == 10
        assert [r[2] for r in rows] == pytest.approx([distances[r[1]] for r in rows], abs=1e-9)
        assert [r[2] for r in rows] == sorted(r[2] for r in rows)
        limit = np.partition(np.delete(distances, t), 9)[9] + 1e-9
        right += sum(r[2] <= limit for r in rows)
    assert right >= 0.95 * 10 * len(values)


@pytest.mark.parametrize("count", [0, 1, 2, 8])
def test_few_tracks_find_all_others(spark, count):
    found = find(spark, np.arange(7 * count).reshape(count, 7) // 14)
    assert {t: {r[1] for r in rows} for t, rows in found.items()} == (
        {t: set(range(count)) - {t} for t in range(count)} if count > 1 else {})


def test_request_keys_stay_out_of_the_elements(spark):
    key = "t1," * 50  # responses are made up for the test
    rows = [(1, "audio_features", key + last, None, None, 200, {"audio_features": [
        {"id": "t1", **dict.fromkeys(similar.CLUSTER_MEASURES, value)}]}, 0) for last, value in (("b", 0.2), ("a", 0.1), ("c", 0.3))]
    best = similar.latest_measures(responses.latest_responses(landed(spark, rows)))
    assert [(r.track_id, r.energy) for r in best.collect()] == [("t1", 0.1)]
    assert "rank(request_key" in best._jdf.queryExecution().optimizedPlan().toString()
