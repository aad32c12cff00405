"""Models over audio measures, trained and applied with Spark ML.

All three models run as distributed Spark ML estimators on DataFrames:
k-means for clusters of similar audio character, a gradient-boosted tree
regressor for track popularity, and a multinomial logistic regression that
suggests genres for artists whose profiles list none.
"""

from __future__ import annotations

import datetime as _dt
import json
import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.session import checkpoint_root
from beatgrid.sources.schemas import MEASURE_NAMES

# The seven measures on a 0-1 scale used to cluster audio character.
CLUSTER_MEASURES = [
    "danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness",
    "valence",
]
BORDER_POINTS = 400_000  # at most about so many points near a border between clusters are assigned apart
HELD_OUT_BUCKETS = 5  # one bucket in five (about 20%) is held out


def held_out_flag(track_id: str = "track_id"):
    """A fixed function of the track id alone: about one track in five."""
    return F.pmod(F.xxhash64(F.col(track_id)), F.lit(HELD_OUT_BUCKETS)) == 0


def _assign_and_sum(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each centre, the weighted sums of its nearest points' values and, last, of their weights."""
    nearest = ((centres ** 2).sum(axis=1) - 2 * (points @ centres.T)).argmin(axis=1)
    return (np.eye(len(centres))[nearest] * weights[:, None]).T @ np.column_stack([points, np.ones(len(points))])


def _border_points(centres: np.ndarray, share: float):
    """A task that sums up its points by nearest centre, but for the share closest to a border between two.

    Those come out as they are, with a null centre. Each centre's sums carry the
    least gap of the points in them: by how much their second centre is farther.
    """
    def condense(frames):
        k, least, totals = len(centres), math.inf, 0
        for frame in frames:
            rows = frame.to_numpy(dtype=float)
            distances = np.column_stack([np.sqrt(((rows[:, :-1] - c) ** 2).sum(axis=1)) for c in centres])
            nearest, own = distances.argmin(axis=1), distances.min(axis=1)
            distances[np.arange(len(rows)), nearest] = math.inf
            gaps = distances.min(axis=1) - own
            border, rest = np.split(np.argsort(gaps), [math.ceil(share * len(rows))])
            least = min([least, *gaps[rest[:1]]])
            weighed = np.column_stack([rows[rest, :-1] * rows[rest, -1:], rows[rest, -1]])
            totals += np.eye(k)[nearest[rest]].T @ weighed
            yield frame.iloc[border].assign(centre=math.nan, gap=math.nan)
        if least < math.inf:
            yield pd.DataFrame(totals, columns=frame.columns).assign(centre=np.arange(k, dtype=float), gap=least)

    return condense


def settled_centres(weighted: DataFrame, centres: np.ndarray, max_passes: int, tol: float = 1e-11) -> np.ndarray:
    """Move centres to the mean of their points until none moves by more than ``tol`` (Lloyd's iterations).

    A point can only change its centre once centres have moved by half its gap.
    So one pass over all points serves many iterations: it sums up the points
    far from any border, and only those near one are assigned again, until the
    centres have moved so far that the sums may no longer hold. Every iteration
    counts every point, as if each had made a pass of its own.
    """
    share = min(0.1, BORDER_POINTS / weighted.count())
    schema = ", ".join(f"{c} double" for c in [*weighted.columns, "centre", "gap"])
    for _ in range(max_passes):
        found = weighted.mapInPandas(_border_points(centres, share), schema).toArrow().to_pandas()
        border = found.loc[found["centre"].isna(), weighted.columns].to_numpy()
        far = np.zeros((len(centres), border.shape[1]))
        sums = found[found["centre"].notna()]
        np.add.at(far, sums["centre"].to_numpy(dtype=int), sums[weighted.columns].to_numpy())
        reach = sums["gap"].min() / 2 - 1e-9 if len(sums) else math.inf  # less the rounding of distances
        start = centres
        for _ in range(max_passes):
            totals = far + _assign_and_sum(border[:, :-1], border[:, -1], centres)
            used = totals[:, -1:] > 0
            moved = np.where(used, totals[:, :-1] / np.where(used, totals[:, -1:], 1), centres)
            settled = np.sqrt(((moved - centres) ** 2).sum(axis=1)).max() <= tol
            centres = moved
            if settled:
                return centres
            if np.sqrt(((centres - start) ** 2).sum(axis=1)).max() >= reach:
                break
    raise RuntimeError(f"k-means did not settle within {max_passes} passes over the points")


def audio_feature_clusters(measures: DataFrame, k: int = 8, seed: int = 7,
                           max_iter: int = 2000) -> DataFrame:
    """Cluster tracks into ``k`` groups of similar audio character (k-means, unscaled).

    Spark ML makes the first, large moves of the centres. Larger tables need many
    more, ever smaller moves after that, so ``settled_centres`` makes those in
    few passes, until no centre moves by more than 1e-11, which is above the
    rounding of sums that arrive in changing order. Every used centre is then the mean of its points
    and every point is nearest its own centre, but for less than 1e-9 of
    squared distance. If ``max_iter`` passes over the points run out first the
    job fails rather than return clusters that have not settled. Equal points
    are fitted as one with a weight. The points are checkpointed first, so the
    passes read them from storage instead of re-deriving them.
    """
    pts = measures.where(
        F.greatest(*[F.col(c).isNull() for c in CLUSTER_MEASURES]) == F.lit(False)
    ).select("track_id", *CLUSTER_MEASURES)
    checkpoint_root(measures.sparkSession)
    pts = pts.checkpoint()
    # never ask for more centres than there are distinct points
    weighted = pts.groupBy(*CLUSTER_MEASURES).agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    distinct_points = weighted.limit(k).count()
    if distinct_points == 0:
        return pts.sparkSession.createDataFrame([], "track_id string, cluster int")
    vec = VectorAssembler(inputCols=CLUSTER_MEASURES, outputCol="features")
    # Spark ML needs k >= 2; a single distinct point still ends in one used cluster
    km = KMeans(k=max(distinct_points, 2), seed=seed, weightCol="weight", featuresCol="features")
    model = Pipeline(stages=[vec, km]).fit(weighted)
    centres = settled_centres(weighted, np.array(model.stages[-1].clusterCenters()), max_iter)
    distances = [
        F.struct(sum((F.col(c) - float(x)) ** 2 for c, x in zip(CLUSTER_MEASURES, centre)).alias("distance"),
                 F.lit(i).alias("cluster"))
        for i, centre in enumerate(centres)
    ]
    return pts.select("track_id", F.array_min(F.array(*distances))["cluster"].alias("cluster"))


def popularity_training_set(measures: DataFrame, changes: DataFrame,
                            market: str = "BR") -> DataFrame:
    """Tracks with all thirteen measures, their label and the held-out flag."""
    full = measures.where(
        F.greatest(*[F.col(c).isNull() for c in MEASURE_NAMES]) == F.lit(False)
    )
    labels = changes.where(F.col("market") == market).select(
        "track_id", F.col("last_popularity").cast("int").alias("label")
    )
    return full.join(labels, "track_id", "left").withColumn("held_out", held_out_flag())


def training_rows(training: DataFrame) -> DataFrame:
    """Labelled tracks that are not held out."""
    return training.where(F.col("label").isNotNull() & ~F.col("held_out"))


def fit_popularity_model(training: DataFrame, seed: int = 11):
    """Fit the popularity regressor on labelled tracks that are not held out."""
    train = training_rows(training)
    vec = VectorAssembler(inputCols=MEASURE_NAMES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", predictionCol="raw",
                       maxDepth=4, maxIter=30, stepSize=0.2, seed=seed)
    return Pipeline(stages=[vec, gbt]).fit(train.withColumn("label", F.col("label").cast("double")))


def predict_popularity(model, training: DataFrame) -> DataFrame:
    """Predicted popularity within [0, 100] for every featured track."""
    pred = model.transform(training)
    clipped = F.least(F.greatest(F.col("raw"), F.lit(0.0)), F.lit(100.0))
    return pred.select("track_id", "label", "held_out",
                       clipped.cast("double").alias("predicted_popularity"))


def held_out_errors(predictions: DataFrame) -> DataFrame:
    """Mean absolute error on held-out labelled tracks, for the model and the mean baseline."""
    train_mean = predictions.where(F.col("label").isNotNull() & ~F.col("held_out")).agg(
        F.avg("label").alias("m"))
    test = predictions.where(F.col("label").isNotNull() & F.col("held_out")).crossJoin(train_mean)
    return test.agg(
        F.avg(F.abs(F.col("predicted_popularity") - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(F.col("m") - F.col("label"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("held_out_tracks"),
    )


def save_popularity_model(spark, model, errors_row, path: str) -> None:
    """Save the fitted model with its training date and held-out error."""
    model.write().overwrite().save(f"{path}/model")
    meta = {
        "trained_on": _dt.date.today().isoformat(),
        "model_mae": errors_row["model_mae"],
        "baseline_mae": errors_row["baseline_mae"],
        "held_out_tracks": errors_row["held_out_tracks"],
    }
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
        "overwrite").text(f"{path}/metadata")


def artist_audio_profiles(measures: DataFrame, top_tracks: DataFrame) -> DataFrame:
    """Per artist, the mean of the measures of the tracks fetched as its top tracks."""
    t = top_tracks.where(F.col("track_id").isNotNull()).select("artist_id", "track_id").distinct()
    j = t.join(measures, "track_id")
    return j.groupBy("artist_id").agg(*[F.avg(c).alias(c) for c in MEASURE_NAMES])


SUGGESTION_SCHEMA = "artist_id string, rank int, genre string, score double"


def genre_suggestions(artist_profiles: DataFrame, current: DataFrame, top_n: int = 3) -> DataFrame:
    """Suggest up to ``top_n`` genres for artists whose current profile lists none.

    Training rows are (artist, genre) pairs of tagged artists; a multinomial
    logistic regression on standardised mean audio measures learns the genre
    distribution, and each untagged artist gets its most likely genres.
    """
    feats = artist_profiles.na.fill(0.0, subset=MEASURE_NAMES)
    tagged = current.where(F.size("genres") > 0).select(
        "artist_id", F.explode(F.array_distinct("genres")).alias("genre")
    ).where(F.col("genre").isNotNull())
    untagged = current.where(F.size("genres") == 0).select("artist_id")
    train = tagged.join(feats, "artist_id")
    checkpoint_root(train.sparkSession)
    train = train.checkpoint()
    if train.isEmpty():
        return train.sparkSession.createDataFrame([], SUGGESTION_SCHEMA)
    indexer = StringIndexer(inputCol="genre", outputCol="label", handleInvalid="skip")
    vec = VectorAssembler(inputCols=MEASURE_NAMES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    lr = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[indexer, vec, scaler, lr]).fit(train)
    labels = model.stages[0].labels
    target = untagged.join(feats, "artist_id").withColumn("genre", F.lit(labels[0]))
    pred = model.transform(target).select(
        "artist_id", vector_to_array("probability").alias("scores"))
    # the best genres are picked inside each artist's row
    scored = F.transform("scores", lambda p, i: F.struct((-p).alias("loss"), F.get(F.lit(labels), i).alias("genre")))
    best = pred.select("artist_id", F.posexplode(F.slice(F.array_sort(scored), 1, top_n)).alias("place", "best"))
    return best.select("artist_id", (F.col("place") + 1).alias("rank"), F.col("best.genre").alias("genre"),
                       (-F.col("best.loss")).alias("score"))
