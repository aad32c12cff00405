"""Estimated reach against exact sets, merged run by run and at once."""

from __future__ import annotations

import random
import tempfile
from itertools import product

from pyspark.sql import functions as F

from beatgrid.operators import reach
from beatgrid.plans import maintenance, reports
from tests.conftest import sf_dir

FACTS = "run_id long, genre string, market string, release_year int, artist_id string"


def exact(facts):
    found = {}
    for _, genre, market, year, artist in facts:
        for g, m, y in product((genre, None), (market, None), (year, None)):
            found.setdefault((g, m, y), set()).add(artist)
    return {k: len(v) for k, v in found.items()}


def assert_close(cube, want):
    got = {(r.genre, r.market, r.release_year): r.approx_artists for r in cube.collect()}
    assert got.keys() == want.keys()
    for key, count in want.items():
        assert abs(got[key] - count) <= (1 if count < 20 else 0.05 * count), key


def test_merged_runs_equal_one_pass(spark):
    rng = random.Random(3)
    facts = [(run, rng.choice(("rock", "pop", "")), rng.choice(("BR", "PT")), rng.choice((1999, 2020)), f"a{rng.randrange(3000)}")
             for run in (1, 2, 3) for _ in range(6000)]
    rows, root = spark.createDataFrame(facts, FACTS), tempfile.mkdtemp(prefix="beatgrid-reach-")
    for run in (2, 1):
        maintenance.merge_genre_reach(spark, rows.where(F.col("run_id") == run), root)
    stored = maintenance.merge_genre_reach(spark, rows, root)  # only the third run is new
    assert_close(reach.reach_cube(stored), exact(facts))
    assert_close(reach.reach_cube(reach.merged_reach(None, rows)), exact(facts))


def test_without_facts(spark):
    assert reach.reach_cube(reach.merged_reach(None, spark.createDataFrame([], FACTS))).count() == 0


def test_reach_of_landed_responses(spark):
    folder = sf_dir("sf0.01")
    facts = [tuple(r) for r in reach.reach_facts(reports._latest(spark, folder)).collect()]
    assert facts
    assert_close(reports.genre_reach_cube(spark, folder), exact(facts))
