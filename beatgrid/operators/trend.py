"""Genres month by month, and a forecast of artists' followers."""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatgrid.operators.history import _history_sql
from beatgrid.operators.models import held_out_flag
from beatgrid.session import stored

_SUMS = ("artists", "rated", "popularity", "followed", "followers")


def _utc_month(time: str) -> Column:
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
    return F.trunc(day, "MM").cast("date")


def monthly_states(profiles: DataFrame) -> DataFrame:
    """Each artist's last profile of every month that has one, with the month of the next and the followers before."""
    last = profiles.groupBy("request_id", _utc_month("fetched_at").alias("month")).agg(
        F.max(F.struct("fetched_at", "run_id", "popularity", "followers", "genres")).alias("state"))
    order = Window.partitionBy("request_id").orderBy("month")
    return last.select("month", F.lead("month").over(order).alias("next_month"), "state.popularity", "state.followers",
                       F.lag("state.followers").over(order).alias("followers_before"), "state.genres")


def genre_trend(profiles: DataFrame) -> DataFrame:
    """Artists, popularity, followers and follower growth of each genre in every month from the first to the last profile.

    An artist counts with its latest profile, however old. Its profile enters a
    genre's sums in its month and leaves them when the next one comes, so the work grows with
    the profiles, not with artists times months. Growth compares artists
    with themselves, so newly found ones add none.
    """
    states = stored(monthly_states(profiles), "monthly_states")
    last = states.agg(F.max("month").alias("last")).select("last").scalar()
    listed = states.withColumn("genre", F.explode(F.array_distinct("genres"))).where(F.col("genre").isNotNull())
    one = {"artists": F.lit(1), "rated": F.col("popularity").isNotNull().cast("int"), "popularity": F.coalesce("popularity", F.lit(0)),
           "followed": F.col("followers").isNotNull().cast("int"), "followers": F.coalesce("followers", F.lit(0))}
    growth = F.coalesce(F.col("followers") - F.col("followers_before"), F.lit(0))
    enters = listed.select("genre", "month", *(c.cast("bigint").alias(n) for n, c in one.items()), growth.alias("growth"))
    leaves = listed.where(F.col("next_month").isNotNull()).select(
        "genre", F.col("next_month").alias("month"), *((-c.cast("bigint")).alias(n) for n, c in one.items()),
        F.lit(0).cast("bigint").alias("growth"))
    steps = enters.unionByName(leaves).groupBy("genre", "month").agg(*(F.sum(c).alias(c) for c in (*_SUMS, "growth")))
    order = Window.partitionBy("genre").orderBy("month")
    level = steps.select("genre", "month", "growth", *(F.sum(c).over(order).alias(c) for c in _SUMS),
                         F.coalesce(F.add_months(F.lead("month").over(order), -1), last).alias("until"))
    months = level.where(F.col("artists") > 0).withColumn("since", F.col("month")).withColumn(
        "month", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))))
    return months.select(
        "month", "genre", "artists", F.when(F.col("rated") > 0, F.col("popularity") / F.col("rated")).alias("avg_popularity"),
        F.when(F.col("followed") > 0, F.col("followers")).alias("followers"),
        F.when(F.col("month") == F.col("since"), F.col("growth")).otherwise(F.lit(0)).alias("growth"))


# ---------------------------------------------------------------- followers

_FEATURES = ["ahead", "to_mean", "mean_age", "trend"]
#: Added to the squared days that a trend is measured over, so that a short series says little.
_STEADY = 900.0
_MAX_STEP = 20.0  # a forecast stays within e^20 of the last count, so it is finite and above 0


def follower_series(profiles: DataFrame) -> DataFrame:
    """One row per artist and fetch time with followers above 0; of several at once the greatest."""
    return profiles.where(F.col("followers") > 0).groupBy(F.col("request_id").alias("artist_id"), F.col("fetched_at").alias("at")).agg(
        F.max("followers").alias("followers"))


def follower_features(series: DataFrame, days: float = 30.0) -> DataFrame:
    """For each observation (``step`` null: ``days`` after the last one) what the earlier ones say about it.

    ``step`` is the change of ln(followers) since the observation before, the
    number to learn. The features are the days ahead, how far the mean of the earlier
    values lies from the last and how old it is, and the change that their trend gives.
    """
    by_time = Window.partitionBy("artist_id").orderBy("at")
    earlier, first = by_time.rowsBetween(Window.unboundedPreceding, -1), F.first("at").over(by_time)
    last = series.groupBy("artist_id").agg(F.max("at").alias("at"))
    ahead = last.withColumn("at", F.timestamp_micros(F.unix_micros("at") + int(days * 86_400_000_000)))
    points = series.withColumn("value", F.log(F.col("followers").cast("double"))).unionByName(ahead, allowMissingColumns=True)
    points = points.withColumn("day", (F.unix_micros("at") - F.unix_micros(first)) / 86_400e6)
    means = {"n": F.count("value"), "t": F.avg("day"), "v": F.avg("value"), "tt": F.avg(F.col("day") * F.col("day")),
             "tv": F.avg(F.col("day") * F.col("value"))}
    seen = points.select("artist_id", "at", "followers", "value", "day", F.lag("value").over(by_time).alias("before"),
                         F.lag("day").over(by_time).alias("day_before"), F.lag("followers").over(by_time).alias("followers_before"),
                         *(c.over(earlier).alias(n) for n, c in means.items()))
    slope = F.col("n") * (F.col("tv") - F.col("t") * F.col("v")) / (F.col("n") * (F.col("tt") - F.col("t") * F.col("t")) + _STEADY)
    gap = F.col("day") - F.col("day_before")
    return seen.where(F.col("before").isNotNull()).select(
        "artist_id", "at", "followers", "followers_before", (F.col("value") - F.col("before")).alias("step"), gap.alias("ahead"),
        (F.col("v") - F.col("before")).alias("to_mean"), (F.col("day_before") - F.col("t")).alias("mean_age"),
        (slope * (F.col("day") - F.col("t"))).alias("trend"), held_out_flag("artist_id").alias("held_out"))


def fit_follower_model(features: DataFrame) -> PipelineModel | None:
    """Learn the next step from artists that aren't held out; none if they have no two observations."""
    train = features.where(F.col("step").isNotNull() & ~F.col("held_out"))
    if train.isEmpty():
        return None
    steps = LinearRegression(featuresCol="features", labelCol="step", predictionCol="predicted", fitIntercept=False, regParam=1e-6)
    return Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), steps]).fit(train)


def forecast_followers(series: DataFrame, features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Each artist's latest count, the model's prediction of it from earlier ones, and the forecast.

    Without a model the count before is the prediction.
    """
    steps = features.withColumn("predicted", F.lit(0.0)) if model is None else model.transform(features)
    bounded = F.greatest(F.least("predicted", F.lit(_MAX_STEP)), F.lit(-_MAX_STEP))
    told = steps.select("artist_id", "at", "step", (F.col("followers_before") * F.exp(bounded)).alias("told"))
    last = series.groupBy("artist_id").agg(F.max(F.struct("at", "followers")).alias("last"))
    found = told.groupBy("artist_id").agg(F.max_by("told", F.when(F.col("step").isNotNull(), F.col("at"))).alias("backtest"),
                                          F.max(F.when(F.col("step").isNull(), F.col("told"))).alias("forecast"))
    return last.join(found, "artist_id").select(
        "artist_id", F.col("last.at").alias("last_at"), F.col("last.followers").alias("last_followers"),
        held_out_flag("artist_id").alias("held_out"), "backtest", "forecast")


def save_follower_model(spark: SparkSession, model: PipelineModel, forecasts: DataFrame, path: str) -> float | None:
    """Save the model with its training date and its mean error of ln(followers) on held-out artists; return that error."""
    error = forecasts.where("held_out").agg(F.avg(F.abs(F.log(F.col("backtest") / F.col("last_followers"))))).first()[0]
    model.save(f"{path}/model")
    noted = json.dumps({"trained_on": _dt.date.today().isoformat(), "held_out_error": error})
    spark.createDataFrame([(noted,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return error


# Reference SQL (DuckDB dialect): every artist's state in every month, looked up one by one.
GENRE_TREND_SQL = _history_sql("""
, months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(fetched_at)), date_trunc('month', max(fetched_at)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month FROM profiles)
, states AS (
  SELECT month, request_id, arg_max({'p': popularity, 'f': followers, 'g': genres}, (fetched_at, run_id)) AS s
  FROM months JOIN profiles ON fetched_at < month + INTERVAL 1 MONTH GROUP BY ALL)
, listed AS (
  SELECT n.month, n.s.p AS p, n.s.f AS f, n.s.f - b.s.f AS more, unnest(list_distinct(n.s.g)) AS genre
  FROM states n LEFT JOIN states b ON b.request_id = n.request_id AND b.month = n.month - INTERVAL 1 MONTH)
SELECT month, genre, count(*) AS artists, avg(p) AS avg_popularity, CAST(sum(f) AS BIGINT) AS followers,
       CAST(coalesce(sum(more), 0) AS BIGINT) AS growth
FROM listed WHERE genre IS NOT NULL GROUP BY month, genre
""")
