"""Tracks that sound alike: nearest neighbours by audio measures, searched in cells.

Tracks with equal measures are one point. Each point belongs to the cell of its
nearest pivot, and is looked up in the few cells whose pivots are nearest to
it. There are about as many cells as points in a cell, so work for one track
grows with the square root of the catalog.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatgrid.operators.extract import audio_feature_elements
from beatgrid.operators.models import CLUSTER_MEASURES
from beatgrid.session import fresh_folder

_BLOCK = 1 << 21  # distances held at a time


def latest_measures(latest: DataFrame, measures: list[str] = CLUSTER_MEASURES) -> DataFrame:
    """Per track, the measures fetched last, of elements that have them all; then of the greater run.

    A request key lists up to a hundred ids, and each element would carry it
    through the shuffle. So its rank among responses of the same moment stands in for it.
    """
    same = Window.partitionBy("run_id", "fetched_at").orderBy("request_key")
    latest = latest.where(F.col("endpoint") == "audio_features").withColumn("request_key", F.rank().over(same))
    whole = F.col("track_id").isNotNull()
    for name in measures:
        whole &= F.col(name).isNotNull()
    order = F.struct((-F.unix_micros("fetched_at")).alias("age"), (-F.col("run_id")).alias("run"), "request_key",
                     "element_index", *measures)
    best = audio_feature_elements(latest).where(whole).groupBy("track_id").agg(F.min(order).alias("best"))
    return best.select("track_id", *(F.col("best")[m].alias(m) for m in measures))


def nearest(queries: np.ndarray, points: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of queries: the first one's place, the places of the ``k`` nearest points, and their distances."""
    k, size = min(k, len(points)), max(1, _BLOCK // max(len(points), 1))
    for first in range(0, len(queries) if k else 0, size):
        block = queries[first:first + size]
        squares = np.zeros((len(block), len(points)))
        for own, other in zip(block.T, points.T):
            squares += (own[:, None] - other) ** 2
        found = np.argpartition(squares, k - 1, axis=1)[:, :k]
        yield first, found, np.sqrt(np.take_along_axis(squares, found, axis=1))


def similar_tracks(tracks: DataFrame, k: int = 10, probes: int = 24, measures: list[str] = CLUSTER_MEASURES) -> DataFrame:
    """The ``k`` tracks most like each track, by Euclidean distance of the measures.

    ``tracks`` has one row for each ``track_id`` and no null measures. Distances
    are exact; a near track can be missed when its cell isn't one of the
    ``probes`` that are searched, of which there must be more than ``k``. A
    track has fewer than ``k`` rows only if there are fewer others.
    """
    if probes <= k:
        raise ValueError("search more cells than there are neighbours to find")
    spark = tracks.sparkSession

    def store(frame: DataFrame, name: str) -> DataFrame:
        folder = fresh_folder(spark, "similar_tracks", name)
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    tracks = store(tracks.select("track_id", F.array(*(F.col(m) + 0.0 for m in measures)).alias("at")), "tracks")
    # k + 1 tracks of a point are enough for every neighbour list that it can be in
    first = tracks.withColumn("n", F.row_number().over(Window.partitionBy("at").orderBy("track_id"))).where(F.col("n") <= k + 1)
    points = store(first.groupBy("at").agg(F.collect_list("track_id").alias("tracks")).withColumn(
        "point", F.monotonically_increasing_id()), "points")
    cells = math.isqrt(points.count()) + 1
    pivots = np.array([r.at for r in points.orderBy(F.xxhash64("at"), "point").limit(cells).select("at").collect()])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, found, distances in nearest(np.array(batch["at"].tolist()), pivots, probes):
                order = np.argsort(distances, axis=1, kind="stable")
                part = batch.iloc[start:start + len(found)]
                yield part.assign(cells=list(np.take_along_axis(found, order, axis=1)))

    placed = store(points.select("point", "at").mapInPandas(place, "point long, at array<double>, cells array<long>"), "cells")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame({"point": [], "near": [], "distance": []})
        own, names = asked["point"].to_numpy(), held["point"].to_numpy()
        parts = [(np.repeat(own[start:start + len(found)], found.shape[1]), names[found].ravel(), distances.ravel())
                 for start, found, distances in nearest(np.array(asked["at"].tolist()), np.array(held["at"].tolist()), k + 1)]
        return pd.DataFrame(dict(zip(("point", "near", "distance"), map(np.concatenate, zip(*parts)))))

    asked = placed.select("point", "at", F.explode("cells").alias("cell"))
    held = placed.select("point", "at", F.get("cells", F.lit(0)).alias("cell"))
    found = asked.groupBy("cell").cogroup(held.groupBy("cell")).applyInPandas(search, "point long, near long, distance double")
    place_of = F.row_number().over(Window.partitionBy("point").orderBy("distance", "near"))
    near = found.withColumn("n", place_of).where(F.col("n") <= k + 1).join(
        points.select(F.col("point").alias("near"), "tracks"), "near")
    lists = near.groupBy("point").agg(F.array_sort(F.collect_list(F.struct("distance", "tracks"))).alias("near"))
    names = F.flatten(F.transform("near", lambda p: F.transform(p["tracks"], lambda t: F.struct(
        t.alias("neighbour_id"), p["distance"].alias("distance")))))
    # a track's own entry takes one place at most
    lists = lists.select("point", F.slice(names, 1, k + 1).alias("near")).join(points.select("point", "at"), "point")
    others = F.slice(F.filter("near", lambda x: x["neighbour_id"] != F.col("track_id")), 1, k)
    return tracks.join(lists, "at").select("track_id", F.posexplode(others).alias("place", "other")).select(
        "track_id", "other.neighbour_id", (F.col("place") + 1).alias("neighbour_rank"), "other.distance")
