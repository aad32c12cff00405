"""The follower forecast beats the last known count, and has defined results for short series."""

from __future__ import annotations

import datetime as dt
import math

from beatgrid.operators import trend
from beatgrid.plans import reports
from tests.conftest import sf_dir

DAY = dt.datetime(2026, 1, 1)


def test_backtest_beats_the_count_before(spark):
    folder = sf_dir("sf0.1")
    found = reports.follower_forecast(spark, folder).collect()
    assert all(r.forecast > 0 and math.isfinite(r.forecast) for r in found)
    series = {}
    for r in trend.follower_series(reports._profiles(spark, folder)).orderBy("at").collect():
        series.setdefault(r.artist_id, []).append(r.followers)
    assert {r.artist_id: r.last_followers for r in found} == {a: f[-1] for a, f in series.items()}
    assert all((r.backtest is None) == (len(series[r.artist_id]) == 1) for r in found)
    tested = [r for r in found if r.held_out and r.backtest]
    assert len(tested) >= 30
    model = sum(abs(math.log(r.backtest / r.last_followers)) for r in tested) / len(tested)
    before = sum(abs(math.log(series[r.artist_id][-2] / r.last_followers)) for r in tested) / len(tested)
    assert model <= max(0.9 * before, 0.01), (model, before)


def test_backtest_does_not_see_the_latest_count(spark):
    rows = [("a", DAY, 100), ("a", DAY + dt.timedelta(10), 110), ("a", DAY + dt.timedelta(20), 9_000_000), ("b", DAY, 5)]
    series = spark.createDataFrame(rows, "artist_id string, at timestamp, followers long")
    features = trend.follower_features(series)
    last = features.where(features.step.isNotNull() & (features["at"] == DAY + dt.timedelta(20))).first()
    assert (last.followers_before, last.ahead) == (110, 10.0)
    assert abs(last.to_mean - (math.log(100) - math.log(110)) / 2) < 1e-9 and last.mean_age == 5.0
    got = {r.artist_id: r for r in trend.forecast_followers(series, features, None).collect()}
    assert (got["a"].backtest, got["a"].forecast) == (110.0, 9_000_000.0)
    assert (got["b"].backtest, got["b"].forecast) == (None, 5.0)
    assert trend.fit_follower_model(features.limit(0)) is None
