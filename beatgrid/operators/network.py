"""Who appears with whom: collaborations, shared tracks, namesakes and similar playlists.

No operator here emits all pairs of a group. Collaboration pairs come from
one track's credit list (a handful of artists, generated inside the row);
similar playlists are found by prefix filtering, which only pairs playlists
that share one of their rarest artists and then verifies each candidate
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from beatgrid.functions import trim_spaces
from beatgrid.session import checkpoint_root


def entry_artist_sets(entries: DataFrame) -> DataFrame:
    """Per playlist entry: the distinct non-empty artist ids credited on it."""
    from beatgrid.operators.extract import valid_entries

    ids = F.array_distinct(
        F.filter(F.col("item.track.artists.id"), lambda x: x.isNotNull() & (x != ""))
    )
    return valid_entries(entries).select(
        "run_id", "playlist_id", "position",
        F.col("item.track.id").alias("track_id"),
        ids.alias("artists"),
    )


def collaboration_pairs(entries: DataFrame) -> DataFrame:
    """Pairs of artists credited together on playlist entries, with counts.

    Each entry's pairs are generated from its own credit list inside the row
    (no shuffle, no self-join), then counted per pair.
    """
    sets = entry_artist_sets(entries).where(F.size("artists") >= 2)
    pairs = F.flatten(
        F.transform(
            "artists",
            lambda a, i: F.transform(
                F.filter("artists", lambda b, j: j > i),
                lambda b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")),
            ),
        )
    )
    p = sets.select("run_id", "playlist_id", "track_id", F.explode(pairs).alias("p"))
    return p.groupBy(F.col("p.a").alias("artist_a"), F.col("p.b").alias("artist_b")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("playlist_id").alias("playlists"),
    )


def connected_components(vertices: DataFrame, edges: DataFrame, checkpoint: bool = True,
                         max_rounds: int | None = None) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of its
    label. The loop runs until no label changes (one small count per round);
    lineage is cut with a reliable checkpoint to the session's checkpoint
    folder every round so long chains stay cheap to plan and survive lost
    executors. There is no round limit unless ``max_rounds`` is given, and then
    running out raises instead of returning labels that have not settled.
    ``vertices``: column ``id``; ``edges``: columns ``src``, ``dst``.
    """
    if checkpoint:
        checkpoint_root(vertices.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).where(F.col("src") != F.col("dst")).distinct()
    labels = vertices.select("id").distinct().withColumn("label", F.col("id"))
    if checkpoint:
        both = both.checkpoint()
        labels = labels.checkpoint()
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"labels did not settle within {max_rounds} rounds")
        offers = both.join(labels.select(F.col("id").alias("src"), "label"), "src").select(
            F.col("dst").alias("id"), "label"
        )
        best = offers.unionByName(labels).groupBy("id").agg(F.min("label").alias("label"))
        jump = best.join(
            best.select(F.col("id").alias("label"), F.col("label").alias("label2")), "label", "left"
        ).select("id", F.least("label", F.coalesce("label2", "label")).alias("label"))
        if checkpoint:
            jump = jump.checkpoint()
        changed = jump.join(labels.select("id", F.col("label").alias("old")), "id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jump
        if changed == 0:
            break
    return labels


def collaboration_components(credits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Connected communities of collaborating artists, named by their smallest artist id."""
    vertices = credits.select(F.col("artist_id").alias("id")).distinct()
    edges = pairs.select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"))
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    out = labels.join(sizes, "label")
    return out.select(
        F.col("id").alias("artist_id"),
        F.col("label").alias("component_id"),
        F.col("component_size").cast("bigint").alias("component_size"),
    )


def playlist_overlap(credits: DataFrame, min_jaccard: float = 0.2) -> DataFrame:
    """Every pair of playlists whose artist sets reach ``min_jaccard``, found exactly.

    Prefix filtering: artists are ordered globally from rarest to most common.
    For a pair with ``|x| <= |y|`` and Jaccard index at least ``t`` the overlap
    is at least ``ceil(2t / (1 + t) * |x|)`` and at least ``ceil(t * |y|)``, so
    the first ``|x| - ceil(2t/(1+t) |x|) + 1`` artists of ``x`` (its index
    prefix) and the first ``|y| - ceil(t |y|) + 1`` of ``y`` (its probe
    prefix) always share an artist. Candidates therefore come only from
    prefix artists -- common artists sit at the end of every order and rarely
    make a candidate -- and only pair a smaller set with a larger one. A size
    filter (``|x| >= t |y|``) prunes more. So does the place of the shared
    artist: if it is the first that both have, at ranks ``i`` and ``j``, they
    share at most ``1 + min(|x| - i, |y| - j)``, which must reach
    ``t / (1 + t) * (|x| + |y|)``. Every candidate's overlap is then counted
    exactly.
    """
    t = float(min_jaccard)
    members = credits.select("playlist_id", "artist_id").distinct()
    freq = members.groupBy("artist_id").agg(F.count(F.lit(1)).alias("freq"))
    m = members.join(freq, "artist_id")
    w = Window.partitionBy("playlist_id").orderBy("freq", "artist_id")
    m = m.withColumn("rank", F.row_number().over(w)).withColumn(
        "size", F.count(F.lit(1)).over(Window.partitionBy("playlist_id"))
    )
    # slightly longer prefixes guard the bounds against floating-point rounding
    size = F.col("size")
    probe_len = size - F.ceil(size * t - 1e-9) + 1
    index_len = size - F.ceil(size * (2 * t / (1 + t)) - 1e-9) + 1
    prefix = m.where(F.col("rank") <= probe_len).select(
        "playlist_id", "artist_id", "size", "rank", (F.col("rank") <= index_len).alias("indexed"))
    small = prefix.where("indexed").select(
        F.col("playlist_id").alias("x"), "artist_id", F.col("size").alias("size_x"),
        (size - F.col("rank")).alias("left_x"))
    large = prefix.select(
        F.col("playlist_id").alias("y"), "artist_id", F.col("size").alias("size_y"),
        (size - F.col("rank")).alias("left_y"))
    cand = small.join(large, "artist_id").where(
        (F.col("x") != F.col("y"))
        # equal sizes: the bound holds either way round, so one orientation is enough
        & ((F.col("size_x") < F.col("size_y"))
           | ((F.col("size_x") == F.col("size_y")) & (F.col("x") < F.col("y"))))
        & (F.col("size_x") >= F.col("size_y") * t)
        & (1 + F.least("left_x", "left_y") >= (F.col("size_x") + F.col("size_y")) * (t / (1 + t)) - 1e-9)
    )
    swap = F.col("x") > F.col("y")
    cand = cand.select(
        F.when(swap, F.col("y")).otherwise(F.col("x")).alias("playlist_a"),
        F.when(swap, F.col("x")).otherwise(F.col("y")).alias("playlist_b"),
        F.when(swap, F.col("size_y")).otherwise(F.col("size_x")).alias("size_a"),
        F.when(swap, F.col("size_x")).otherwise(F.col("size_y")).alias("size_b"),
    ).distinct()
    # exact overlap of each candidate pair
    ma = members.select(F.col("playlist_id").alias("playlist_a"), "artist_id")
    mb = members.select(F.col("playlist_id").alias("playlist_b"), "artist_id")
    shared = cand.join(ma, "playlist_a").join(mb, ["playlist_b", "artist_id"]).groupBy(
        "playlist_a", "playlist_b", "size_a", "size_b"
    ).agg(F.count(F.lit(1)).alias("shared"))
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    out = shared.select(
        "playlist_a", "playlist_b", "shared", union.cast("bigint").alias("union_size"),
        (F.col("shared") / union).cast("double").alias("jaccard"),
    )
    return out.where(F.col("jaccard") >= t)


def shared_top_tracks(elements: DataFrame) -> DataFrame:
    """Tracks returned among the top tracks of two or more requested artists."""
    e = elements.where(F.col("track_id").isNotNull()).select("track_id", "artist_id", "market")
    g = e.groupBy("track_id").agg(
        F.count_distinct("artist_id").alias("artist_count"),
        F.array_sort(F.collect_set("artist_id")).alias("artist_ids"),
        F.array_sort(F.collect_set("market")).alias("markets"),
    )
    return g.where(F.col("artist_count") >= 2)


def top_credited_artists(credits: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` artists credited on the most playlist entries, over all runs.

    The top-k is a ``TakeOrderedAndProject``: each partition keeps its best
    ``k`` and only those meet in one task.
    """
    g = credits.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_distinct("playlist_id").alias("playlists"),
        F.count_distinct("run_id").alias("runs"),
    )
    top = g.orderBy(F.desc("credits"), "artist_id").limit(k)
    w = Window.orderBy(F.desc("credits"), "artist_id")
    return top.select(
        F.row_number().over(w).alias("credit_rank"), "artist_id", "credits", "playlists", "runs"
    )


def namesake_conflicts(current: DataFrame) -> DataFrame:
    """Names (trimmed of spaces) held by more than one artist id."""
    n = current.where(F.col("name").isNotNull()).select(
        trim_spaces("name").alias("name_key"), "artist_id"
    )
    g = n.groupBy("name_key").agg(
        F.count_distinct("artist_id").alias("artist_count"),
        F.array_sort(F.collect_set("artist_id")).alias("artist_ids"),
    )
    return g.where(F.col("artist_count") >= 2)


def search_id_mismatch(playlist_artists: DataFrame, matches: DataFrame) -> DataFrame:
    """Playlist artists whose name search resolves to a different artist id."""
    pa = playlist_artists.where(F.col("id").isNotNull() & F.col("name").isNotNull()).select(
        "run_id", "name", F.col("id").alias("credited_id"), "playlist_id"
    )
    j = pa.join(matches.select("run_id", "name", F.col("artist_id").alias("matched_id")),
                ["run_id", "name"])
    j = j.where(F.col("matched_id") != F.col("credited_id"))
    return j.groupBy("run_id", "name", "credited_id", "matched_id").agg(
        F.count_distinct("playlist_id").alias("playlists")
    )


# Reference SQL (DuckDB dialect), written independently of the DataFrame code
# and used by the tests. The overlap SQL is the brute-force pair count.
def _network_sql(body: str) -> str:
    from beatgrid.operators.history import _history_sql, CURRENT_PROFILE_CTE

    return _history_sql(CURRENT_PROFILE_CTE + body)


COLLABORATION_PAIRS_SQL = _network_sql("""
, ea AS (SELECT DISTINCT run_id, playlist_id, position, artist_id, track_id FROM credits)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS entries,
       count(DISTINCT a.track_id) AS tracks, count(DISTINCT a.playlist_id) AS playlists
FROM ea a JOIN ea b ON a.run_id = b.run_id AND a.playlist_id = b.playlist_id
  AND a.position = b.position AND a.artist_id < b.artist_id
GROUP BY 1, 2
""")

PLAYLIST_OVERLAP_SQL = _network_sql("""
, m AS (SELECT DISTINCT playlist_id, artist_id FROM credits)
, sz AS (SELECT playlist_id, count(*) AS n FROM m GROUP BY playlist_id)
, sh AS (SELECT a.playlist_id AS pa, b.playlist_id AS pb, count(*) AS shared
         FROM m a JOIN m b ON a.artist_id = b.artist_id AND a.playlist_id < b.playlist_id
         GROUP BY 1, 2)
SELECT pa AS playlist_a, pb AS playlist_b, shared, sa.n + sb.n - shared AS union_size,
       shared / (sa.n + sb.n - shared) AS jaccard
FROM sh JOIN sz sa ON sa.playlist_id = pa JOIN sz sb ON sb.playlist_id = pb
WHERE shared / (sa.n + sb.n - shared) >= 0.2
""")

SHARED_TOP_TRACKS_SQL = _network_sql("""
SELECT track_id, count(DISTINCT artist_id) AS artist_count,
       list_sort(list_distinct(list(artist_id))) AS artist_ids,
       list_sort(list_distinct(list(market))) AS markets
FROM elements WHERE track_id IS NOT NULL
GROUP BY track_id HAVING count(DISTINCT artist_id) >= 2
""")

TOP_CREDITED_ARTISTS_SQL = _network_sql("""
SELECT CAST(row_number() OVER (ORDER BY credits DESC, artist_id) AS INTEGER) AS credit_rank,
       artist_id, credits, playlists, runs
FROM (SELECT artist_id, count(*) AS credits, count(DISTINCT playlist_id) AS playlists,
             count(DISTINCT run_id) AS runs FROM credits GROUP BY artist_id)
ORDER BY credits DESC, artist_id LIMIT 100
""")

NAMESAKE_CONFLICTS_SQL = _network_sql("""
SELECT trim(name, ' ') AS name_key, count(DISTINCT artist_id) AS artist_count,
       list_sort(list_distinct(list(artist_id))) AS artist_ids
FROM current_profile WHERE name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT artist_id) >= 2
""")

SEARCH_ID_MISMATCH_SQL = _network_sql("""
SELECT pa.run_id, pa.name, pa.id AS credited_id, m.artist_id AS matched_id,
       count(DISTINCT pa.playlist_id) AS playlists
FROM pa JOIN matches m ON m.run_id = pa.run_id AND m.name = pa.name
WHERE pa.id IS NOT NULL AND pa.name IS NOT NULL AND m.artist_id <> pa.id
GROUP BY 1, 2, 3, 4
""")
