"""Extraction, as Spark jobs over effective responses.

The original extraction walked one playlist page by page, looked every new
artist up, searched every name and fetched every artist's top tracks in a
driver-side loop. Here each of those loops is a join or a window over the
effective responses of all runs at once: pages are kept by the same
pagination rule, lookups become joins on ``(run_id, key)``, and "first seen"
and "most popular first" become aggregates and per-playlist ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from beatgrid.functions import join_tokens, json_elements, json_text, text
from beatgrid.operators.responses import usable_flag
from beatgrid.sources.schemas import (
    ARTIST_BODY,
    AUDIO_ELEMENT,
    MEASURE_NAMES,
    NAMED,
    PLAYLIST_BODY,
    PLAYLIST_ITEM,
    PLAYLIST_PAGE,
    PLAYLIST_SIZE,
    TRACK_ELEMENT,
)

PAGE_SIZE = 100
BATCH_SIZE = 100
BATCH_BUCKETS = 64
DEFAULT_MARKET = "BR"
URL_KEY = "web"
# Spark's default, but stated options keep it from splitting a parse into one for each field.
PARSED_WHOLE = {"mode": "PERMISSIVE"}


def _endpoint(latest: DataFrame, endpoint: str, usable_only: bool = True) -> DataFrame:
    df = latest.where(F.col("endpoint") == endpoint)
    return df.where(F.col("usable")) if usable_only else df


# ---------------------------------------------------------------- playlists


def page_facts() -> dict[str, Column]:
    """What the pagination walk needs of a usable page's body: the stated total and the number of its items."""
    return _page_sizes(usable_flag())


def _page_sizes(usable: Column) -> dict[str, Column]:
    page = F.when(usable, F.from_json("body", PLAYLIST_SIZE, PARSED_WHOLE))
    # elements of any type count, but only pages with an odd one are read for them
    texts = F.when(usable, F.from_json("body", PLAYLIST_BODY)["items"])
    return {"total": page["total"],
            "item_count": F.coalesce(F.array_size(page["items"]), F.array_size(texts), F.lit(0))}


def page_walk(latest: DataFrame, page_size: int = PAGE_SIZE, with_body: bool = False) -> DataFrame:
    """Every effective playlist page, marked with the outcome of the pagination walk.

    Per ``(run_id, playlist_id)`` the walk reads offset 0, then ``page_size``,
    ``2 * page_size``, ... while the offset is below page 0's ``total``; it
    keeps a page while the page is usable and holds at least one item and
    stops at the first page that is missing, unusable or empty. Columns:
    ``total0`` (page 0's total, 0 when absent), ``item_count``, ``kept`` and
    ``pages_kept`` (kept pages of the read). With ``with_body`` the
    pages' bodies are carried along. Without, ``latest`` may have the columns of
    ``page_facts`` in place of bodies.

    One shuffle on ``(run_id, playlist_id)``; a partition holds the pages of
    one playlist read, which is bounded by the playlist's length.
    """
    pages = _endpoint(latest, "playlist", usable_only=False)
    cols = [
        "run_id",
        F.col("request_key").alias("playlist_id"),
        "page_offset",
        "status",
        "usable",
        "fetched_at",
    ]
    if with_body:
        cols.append("body")
    if "body" in latest.columns:
        cols += [size.alias(name) for name, size in _page_sizes(F.col("usable")).items()]
    else:
        cols += ["total", "item_count"]
    pages = pages.select(*cols)

    w_all = Window.partitionBy("run_id", "playlist_id")
    w_run = w_all.orderBy("page_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset = F.col("page_offset")
    total0 = F.max(F.when((offset == 0) & F.col("usable"), F.coalesce("total", F.lit(0)))).over(w_all)
    pages = pages.withColumn("total0", F.coalesce(total0, F.lit(0).cast("bigint")))
    on_grid = (offset >= 0) & (offset % page_size == 0)
    visited = (offset == 0) | (offset < F.col("total0"))
    good = F.col("usable") & (F.col("item_count") >= 1) & on_grid & visited
    pages = pages.withColumn("good", good)
    run_count = F.sum(F.col("good").cast("int")).over(w_run)
    kept = F.col("good") & ((run_count - 1) * page_size == offset)
    pages = pages.withColumn("kept", kept)
    pages = pages.withColumn("pages_kept", F.sum(F.col("kept").cast("long")).over(w_all))
    return pages.drop("good")


def playlist_pages(latest: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The pages a paginated read would consume, per run and playlist."""
    walk = page_walk(latest, page_size).where("kept")
    return walk.select(
        "run_id",
        "playlist_id",
        "page_offset",
        F.col("total0").alias("total"),
        F.col("item_count").cast("int").alias("item_count"),
    )


def playlist_entries(latest: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every element of every kept page, with its position; nothing skipped yet.

    Columns: run_id, playlist_id, position, item (the element struct),
    fetched_at (of the page's effective response), page_offset.
    """
    kept = page_walk(latest, page_size, with_body=True).where("kept")
    # a column of its own, so that all uses share one parse of each body
    kept = kept.withColumn("parsed", F.from_json("body", PLAYLIST_PAGE, PARSED_WHOLE))
    return kept.select(
        "run_id",
        "playlist_id",
        "page_offset",
        "fetched_at",
        F.posexplode(page_items("parsed.items")).alias("idx", "item"),
    ).select(
        "run_id",
        "playlist_id",
        (F.col("page_offset") + F.col("idx")).alias("position"),
        "item",
        "fetched_at",
        "page_offset",
    )


def page_items(whole: str) -> Column:
    """The elements of a page with a ``body``: those of ``whole``, its parse in one go, unless a wrong type left any of them out.

    Such a page is read once more, each element on its own.
    """
    items = F.col(whole)
    missing = F.exists(items, lambda e: e["track"].isNotNull() & e["track"]["artists"].isNull())
    texts = F.from_json("body", PLAYLIST_BODY, PARSED_WHOLE)["items"]
    return F.when(items.isNull() | missing, parsed_items(texts)).otherwise(items)


def parsed_items(c: Column | str) -> Column:
    """Playlist elements from their JSON texts; an artist of a wrong type has a null id and voids no other."""
    def with_artists(read: Column) -> Column:
        item = read["item"]
        artists = F.coalesce(item["track"]["artists"], json_elements(read["text"], "track.artists", NAMED))
        return item.withField("track", item["track"].withField("artists", artists))

    both = F.transform(c, lambda e: F.struct(e.alias("text"), F.from_json(e, PLAYLIST_ITEM, PARSED_WHOLE).alias("item")))
    return F.transform(both, with_artists)


def has_track(item: Column) -> Column:
    """Whether a playlist element holds a track with at least one credited artist."""
    artists = item["track"]["artists"]
    return item.isNotNull() & item["track"].isNotNull() & artists.isNotNull() & (F.size(artists) > 0)


def valid_entries(entries: DataFrame) -> DataFrame:
    """Entries with a track and at least one credited artist (null or empty ids included)."""
    return entries.where(has_track(F.col("item")))


ADDED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def playlist_items(entries: DataFrame) -> DataFrame:
    """One row per playlist entry of the kept pages, with its position."""
    item = F.col("item")
    return valid_entries(entries).select(
        "run_id",
        "playlist_id",
        "position",
        item["track"]["id"].alias("track_id"),
        item["track"]["name"].alias("track_name"),
        F.when(item["added_at"].endswith("Z"), F.try_to_timestamp(item["added_at"], F.lit(ADDED_AT_FORMAT)))
        .alias("added_at"),
        F.size(item["track"]["artists"]).alias("artist_count"),
    )


def credits_with_time(entries: DataFrame) -> DataFrame:
    """Track credits plus the fetch time of the page they came from."""
    e = valid_entries(entries).select(
        "run_id",
        "playlist_id",
        "position",
        "fetched_at",
        F.col("item.track.id").alias("track_id"),
        F.col("item.track.name").alias("track_name"),
        F.posexplode("item.track.artists").alias("credit_index", "artist"),
    )
    e = e.where(F.col("artist.id").isNotNull() & (F.col("artist.id") != ""))
    return e.select(
        "run_id",
        "playlist_id",
        "position",
        F.col("credit_index").cast("int").alias("credit_index"),
        F.col("artist.id").alias("artist_id"),
        "track_id",
        "track_name",
        "fetched_at",
    )


def track_credits(entries: DataFrame) -> DataFrame:
    """One row per playlist entry and credited artist; null and empty ids are skipped."""
    return credits_with_time(entries).drop("fetched_at")


def first_credit(credits: DataFrame) -> DataFrame:
    """Each artist's first appearance in a playlist read: least position, then credit index.

    An aggregate of the least ``(position, credit_index, ...)`` struct, with a
    map-side partial step, so an artist credited everywhere is no hot spot.
    """
    agg = credits.groupBy("run_id", "playlist_id", "artist_id").agg(
        F.min(F.struct("position", "credit_index", "track_id", "track_name")).alias("f")
    )
    return agg.select(
        "run_id",
        "playlist_id",
        "artist_id",
        F.col("f.position").alias("position"),
        F.col("f.credit_index").alias("credit_index"),
        F.col("f.track_id").alias("track_id"),
        F.col("f.track_name").alias("track_name"),
    )


# ------------------------------------------------------------------ artists


def artist_profiles(latest: DataFrame, url_key: str = URL_KEY) -> DataFrame:
    """Every usable effective artist profile, flattened into typed columns.

    ``request_id`` is the id that was asked for (later joins use it); ``id``
    is the one in the body, kept even when the two differ.
    """
    p = F.from_json("body", ARTIST_BODY)
    return _endpoint(latest, "artist").select(
        "run_id",
        F.col("request_key").alias("request_id"),
        json_text(p["id"]).alias("id"),
        json_text(p["name"]).alias("name"),
        p["popularity"].alias("popularity"),
        F.coalesce(F.transform(p["genres"], json_text), F.array().cast("array<string>")).alias("genres"),
        p["followers"]["total"].alias("followers"),
        json_text(F.try_element_at(p["external_urls"], F.lit(url_key))).alias("url"),
        "fetched_at",
    )


def search_best_match(latest: DataFrame) -> DataFrame:
    """Each searched name resolved to the id of its first search result."""
    first = F.get(json_elements("body", "artists.items", NAMED), 0)
    s = _endpoint(latest, "search").select(
        "run_id", F.col("request_key").alias("name"), first.alias("first")
    )
    s = s.where(F.col("first.id").isNotNull() & (F.col("first.id") != ""))
    return s.select(
        "run_id",
        "name",
        F.col("first.id").alias("artist_id"),
        F.col("first.name").alias("matched_name"),
    )


def profiled_playlist_artists(first: DataFrame, profiles: DataFrame) -> DataFrame:
    """First credits that have a usable profile in the same run, ranked per playlist read.

    ``popularity_rank``: higher popularity first, null popularity last, ties
    by first position and credit index. The rank window holds one playlist
    read's distinct artists, bounded by the playlist's length.
    """
    prof = profiles.select(
        "run_id",
        F.col("request_id").alias("artist_id"),
        F.col("id").alias("p_id"),
        F.col("name").alias("p_name"),
        F.col("popularity").alias("p_popularity"),
        F.col("genres").alias("p_genres"),
    )
    j = first.join(prof, ["run_id", "artist_id"], "inner")
    return popularity_order(j, "p_popularity")


def popularity_order(artists: DataFrame, popularity: str = "popularity") -> DataFrame:
    """Rank each playlist read's artists: most popular first, nulls last, ties by first seen.

    Adds ``popularity_rank`` (1, 2, ...) per (run_id, playlist_id), breaking
    ties by first position and credit index, so equal popularity keeps the
    order in which the playlist first credited the artists.
    """
    w = Window.partitionBy("run_id", "playlist_id").orderBy(
        F.desc_nulls_last(popularity), "position", "credit_index"
    )
    return artists.withColumn("popularity_rank", F.row_number().over(w))


def extract_playlist_artists(first: DataFrame, profiles: DataFrame) -> DataFrame:
    """Bronze playlist artists: distinct profiled artists of each playlist read, as text."""
    r = profiled_playlist_artists(first, profiles)
    return r.select(
        "run_id",
        F.col("p_id").alias("id"),
        "track_name",
        F.col("p_name").alias("name"),
        text("p_popularity").alias("popularity"),
        join_tokens("p_genres", ",").alias("genres"),
        "playlist_id",
        text("popularity_rank").alias("popularity_rank"),
    )


def distinct_search_names(playlist_artists: DataFrame) -> DataFrame:
    """The distinct artist names each run searches for, with how many ids carry each."""
    named = playlist_artists.where(F.col("name").isNotNull())
    return named.groupBy("run_id", "name").agg(F.count_distinct("id").alias("artists"))


def resolved_profiles(names: DataFrame, matches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each searched name with the profile, in its run, of the artist that the search found."""
    m = names.select("run_id", F.col("name").alias("search_name")).join(
        matches.select("run_id", F.col("name").alias("search_name"), "artist_id"),
        ["run_id", "search_name"],
    )
    prof = profiles.select("run_id", F.col("request_id").alias("artist_id"), "id", "name",
                           "genres", "popularity", "followers", "url", "fetched_at")
    return m.join(prof, ["run_id", "artist_id"])


def details_text(resolved: DataFrame, *also: str) -> DataFrame:
    """Resolved profiles as bronze text columns, with the columns named in ``also`` as they are."""
    return resolved.select(
        "run_id",
        "search_name",
        "id",
        "name",
        join_tokens("genres", ", ").alias("genres"),
        text("popularity").alias("popularity"),
        text("followers").alias("followers"),
        "url",
        *also,
    )


def extract_artist_details(
    names: DataFrame, matches: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Bronze artist details: each searched name resolved by search, then its full profile.

    Names without a match or without a usable profile are dropped; two names
    resolving to one id give two rows.
    """
    return details_text(resolved_profiles(names, matches, profiles))


def top_track_elements(latest: DataFrame, url_key: str = URL_KEY) -> DataFrame:
    """Every element of every usable effective top-tracks response, with its 1-based rank."""
    t = _endpoint(latest, "top_tracks").select(
        "run_id",
        F.col("request_key").alias("artist_id"),
        "market",
        "fetched_at",
        F.posexplode(json_elements("body", "tracks", TRACK_ELEMENT)).alias("pos", "t"),
    )
    t = t.where(F.col("t").isNotNull())
    return t.select(
        "run_id",
        "artist_id",
        "market",
        "fetched_at",
        (F.col("pos") + 1).cast("int").alias("track_rank"),
        F.col("t.id").alias("track_id"),
        F.col("t.name").alias("track_name"),
        F.col("t.popularity").alias("popularity"),
        F.col("t.album.name").alias("album_name"),
        F.col("t.album.release_date").alias("release_date"),
        F.col("t.preview_url").alias("preview_url"),
        F.col("t.duration_ms").alias("duration_ms"),
        F.try_element_at(F.col("t.external_urls"), F.lit(url_key)).alias("external_url"),
    )


def extract_top_tracks(
    details: DataFrame, latest: DataFrame, market: str = DEFAULT_MARKET, url_key: str = URL_KEY
) -> DataFrame:
    """Bronze top tracks of each resolved artist in one market, tagged with the requested id."""
    chosen = latest.where(F.col("market") == market)
    return top_tracks_by_market(details, chosen, url_key).drop("market")


def top_tracks_by_market(details: DataFrame, latest: DataFrame, url_key: str = URL_KEY) -> DataFrame:
    """Top tracks of each resolved artist in every market that its run asked for.

    Responses are matched to the resolved artists first and only the matched
    bodies are parsed and exploded, so unrequested responses cost a scan, not
    a parse, and the join moves one row per response instead of one per track.
    """
    resp = _endpoint(latest, "top_tracks").select(
        "run_id", F.col("request_key").alias("artist_id"), "market", "body"
    )
    d = details.select("run_id", "search_name", F.col("id").alias("artist_id"))
    j = d.join(resp, ["run_id", "artist_id"])
    el = j.select(
        "run_id", "search_name", "artist_id", "market",
        F.posexplode(json_elements("body", "tracks", TRACK_ELEMENT)).alias("pos", "t"),
    ).where(F.col("t").isNotNull())
    return el.select(
        "run_id",
        "search_name",
        (F.col("pos") + 1).cast("int").alias("track_rank"),
        "artist_id",
        F.col("t.id").alias("track_id"),
        F.col("t.name").alias("track_name"),
        text(F.col("t.popularity")).alias("popularity"),
        F.col("t.album.name").alias("album_name"),
        F.col("t.album.release_date").alias("release_date"),
        F.col("t.preview_url").alias("preview_url"),
        text(F.col("t.duration_ms")).alias("duration_ms"),
        F.try_element_at(F.col("t.external_urls"), F.lit(url_key)).alias("external_url"),
        "market",
    )


# ----------------------------------------------------------- audio features


def audio_feature_elements(latest: DataFrame) -> DataFrame:
    """Elements of usable audio-feature responses that carry at least one value.

    Adds ``request_key`` and ``fetched_at`` of the response and the zero-based
    ``element_index`` of the element.
    """
    a = _endpoint(latest, "audio_features").select(
        "run_id",
        "request_key",
        "fetched_at",
        F.posexplode(json_elements("body", "audio_features", AUDIO_ELEMENT)).alias("element_index", "a"),
    )
    fields = ["id", *MEASURE_NAMES]
    any_value = F.greatest(*[F.col("a")[f].isNotNull() for f in fields])
    a = a.where(F.col("a").isNotNull() & any_value)
    return a.select(
        "run_id",
        "request_key",
        "fetched_at",
        "element_index",
        F.col("a.id").alias("track_id"),
        *[F.col("a")[m].alias(m) for m in MEASURE_NAMES],
    )


def audio_features(latest: DataFrame) -> DataFrame:
    """One row of the thirteen audio measures per element; no deduplication."""
    return audio_feature_elements(latest).drop("request_key", "fetched_at", "element_index")


def extract_audio_features(top_tracks: DataFrame, latest: DataFrame) -> DataFrame:
    """One row of measures per (run, top track) that a feature response of the run answered.

    Among several answers, the response fetched last wins, and within it the
    first element for the id.
    """
    wanted = top_tracks.where(F.col("track_id").isNotNull()).select("run_id", "track_id")
    el = audio_feature_elements(latest).where(F.col("track_id").isNotNull())
    # keep only the run's top tracks before choosing among answers
    el = el.join(wanted, ["run_id", "track_id"], "left_semi")
    best = el.groupBy("run_id", "track_id").agg(
        F.max(
            F.struct(
                F.col("fetched_at"),
                (-F.col("element_index")).alias("neg_index"),
                *[F.col(m) for m in MEASURE_NAMES],
            )
        ).alias("b")
    )
    return best.select("run_id", "track_id", *[F.col("b")[m].alias(m) for m in MEASURE_NAMES])


def audio_feature_requests(latest: DataFrame, batch_size: int = 100) -> DataFrame:
    """Each run's request list for the audio-feature endpoint: its distinct top-track ids in full batches.

    Ids that are empty or hold a comma can't be requested. A run's ids are
    numbered within parts, to which the sizes of the parts before are added.
    """
    ids = _endpoint(latest, "top_tracks").select(
        "run_id", F.explode(json_elements("body", "tracks", TRACK_ELEMENT)["id"]).alias("id")
    ).where((F.col("id") != "") & ~F.col("id").contains(",")).distinct()
    parted = ids.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(BATCH_BUCKETS)))
    sizes = parted.groupBy("run_id", "part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("run_id", "part", (F.sum("n").over(Window.partitionBy("run_id").orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("run_id", "part").orderBy("id")) - 1
    return parted.join(before, ["run_id", "part"]).withColumn("batch_no", (F.floor(place / batch_size) + 1).cast("int")).groupBy("run_id", "batch_no").agg(
        F.array_join(F.array_sort(F.collect_list("id")), ",").alias("ids"), F.count(F.lit(1)).cast("int").alias("id_count"))


def id_batches(df: DataFrame, id_col: str = "track_id", size: int = BATCH_SIZE,
               buckets: int = BATCH_BUCKETS) -> DataFrame:
    """Pack ids into comma-joined request batches of at most ``size`` ids.

    Every occurrence is kept (no deduplication). Ids are numbered inside each
    input partition (a deterministic scan order) and cut into full batches
    where they lie, so no id, however often repeated, lands in one task. The
    short remainder of each input partition is regrouped into ``buckets``
    groups and cut again, leaving at most ``buckets`` short batches.
    """
    ids = df.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("mid")
    )
    low_bits = (1 << 33) - 1
    ids = ids.select(
        "id",
        F.shiftright("mid", 33).alias("part"),
        F.col("mid").bitwiseAND(F.lit(low_bits)).alias("seq"),
    )
    first = ids.groupBy("part", F.floor(F.col("seq") / size).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("seq", "id"))).alias("members")
    )
    first = first.withColumn("n", F.size("members"))
    full = first.where(F.col("n") == size).select(
        (F.col("part") * F.lit(1 << 31) + F.col("chunk")).alias("batch_no"),
        F.col("members.id").alias("ids"),
    )
    rest = first.where(F.col("n") < size).select(
        "part", F.explode("members").alias("m")
    ).select(
        (F.col("part") % buckets).alias("bucket"), "part", F.col("m.seq").alias("seq"),
        F.col("m.id").alias("id"),
    )
    w = Window.partitionBy("bucket").orderBy("part", "seq")
    rest = rest.withColumn("k", F.row_number().over(w) - 1)
    second = rest.groupBy("bucket", F.floor(F.col("k") / size).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("k", "id"))).alias("members")
    ).select(
        (-(F.col("bucket") * F.lit(1 << 31) + F.col("chunk")) - 1).alias("batch_no"),
        F.col("members.id").alias("ids"),
    )
    out = full.unionByName(second)
    return out.select(
        F.col("batch_no").cast("bigint").alias("batch_no"),
        F.array_join("ids", ",").alias("ids"),
        F.size("ids").cast("int").alias("id_count"),
    )


# --------------------------------------------------------- run bookkeeping


def pending_lookups(credits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Credited artist ids of each run that have no usable profile in that run yet."""
    first = credits.groupBy("run_id", "artist_id").agg(
        F.min(F.struct("position", "playlist_id")).alias("f")
    )
    done = profiles.select("run_id", F.col("request_id").alias("artist_id"))
    pending = first.join(done, ["run_id", "artist_id"], "left_anti")
    return pending.select(
        "run_id",
        "artist_id",
        F.col("f.playlist_id").alias("playlist_id"),
        F.col("f.position").alias("first_position"),
    )


def playlist_resume_offsets(latest: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Where a stopped pagination should continue, per run and playlist.

    State ``complete`` when the walk ran past page 0's total or met a usable
    empty page; ``resume`` (with the offset) when the next page is missing,
    rate-limited, a server or transport failure, or a broken 200 body;
    ``failed`` for any other status, which a retry will not fix.
    """
    walk = page_walk(latest, page_size)
    nxt = F.col("page_offset") == F.col("pages_kept") * page_size
    g = walk.groupBy("run_id", "playlist_id").agg(
        F.max("pages_kept").alias("pages_done"),
        F.max("total0").alias("total0"),
        F.max(F.when(nxt, F.struct("status", "usable", "item_count"))).alias("n"),
    )
    next_offset = F.col("pages_done") * page_size
    s = F.col("n.status")
    past_end = (next_offset > 0) & (next_offset >= F.col("total0"))
    resume = (
        F.col("n").isNull()
        | s.isNull()
        | (s == 429)
        | (s >= 500)
        | ((s == 200) & ~F.col("n.usable"))
    )
    state = (
        F.when(past_end, F.lit("complete"))
        .when(resume, F.lit("resume"))
        .when(s != 200, F.lit("failed"))
        .otherwise(F.lit("complete"))
    )
    out = g.withColumn("state", state)
    return out.select(
        "run_id",
        "playlist_id",
        F.col("pages_done").cast("bigint").alias("pages_done"),
        "state",
        F.when(F.col("state") == "resume", next_offset).cast("bigint").alias("resume_offset"),
    )


# Reference SQL (DuckDB dialect), written independently of the DataFrame code
# and used by the tests. The fragments extend ``responses.LATEST_CTE``.
PAGES_CTE = """
, pages AS (
  SELECT run_id, request_key AS playlist_id, page_offset, status, usable, fetched_at, ok_body,
         CASE WHEN usable THEN coalesce(json_array_length(ok_body, '$.items'), 0) ELSE 0 END AS item_count,
         CASE WHEN usable THEN TRY_CAST(json_extract(ok_body, '$.total') AS BIGINT) END AS total
  FROM latest WHERE endpoint = 'playlist'
), reads AS (
  SELECT run_id, playlist_id,
         coalesce(max(CASE WHEN page_offset = 0 AND usable THEN coalesce(total, 0) END), 0) AS total0
  FROM pages GROUP BY run_id, playlist_id
), good AS (
  SELECT p.*, r.total0 FROM pages p JOIN reads r USING (run_id, playlist_id)
  WHERE p.usable AND p.item_count >= 1 AND p.page_offset >= 0 AND p.page_offset % 100 = 0
    AND (p.page_offset = 0 OR p.page_offset < r.total0)
), kept AS (
  SELECT g.* FROM good g
  WHERE (SELECT count(*) FROM good h WHERE h.run_id = g.run_id AND h.playlist_id = g.playlist_id
           AND h.page_offset < g.page_offset) * 100 = g.page_offset
)
"""

ENTRIES_CTE = """
, elems AS (
  SELECT run_id, playlist_id, page_offset, fetched_at,
         unnest(json_extract(ok_body, '$.items[*]')) AS item, unnest(range(CAST(item_count AS BIGINT))) AS idx
  FROM kept
), entries AS (
  SELECT run_id, playlist_id, page_offset + idx AS position, item, fetched_at
  FROM elems
  WHERE json_type(item) = 'OBJECT' AND json_type(item, '$.track') = 'OBJECT'
    AND json_type(item, '$.track.artists') = 'ARRAY'
    AND json_array_length(item, '$.track.artists') > 0
)
"""

CREDITS_CTE = """
, credit_elems AS (
  SELECT run_id, playlist_id, position, fetched_at,
         json_extract_string(item, '$.track.id') AS track_id,
         json_extract_string(item, '$.track.name') AS track_name,
         unnest(json_extract(item, '$.track.artists[*]')) AS a,
         unnest(range(CAST(json_array_length(item, '$.track.artists') AS BIGINT))) AS ci
  FROM entries
), credits AS (
  SELECT run_id, playlist_id, position, CAST(ci AS INTEGER) AS credit_index,
         json_extract_string(a, '$.id') AS artist_id, track_id, track_name, fetched_at
  FROM credit_elems
  WHERE json_extract_string(a, '$.id') IS NOT NULL AND json_extract_string(a, '$.id') <> ''
), first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, playlist_id, artist_id
                                 ORDER BY position, credit_index) AS rn FROM credits
  ) WHERE rn = 1
)
"""

PROFILES_CTE = """
, profiles AS (
  SELECT run_id, request_key AS request_id, json_extract_string(ok_body, '$.id') AS id,
         json_extract_string(ok_body, '$.name') AS name,
         TRY_CAST(json_extract(ok_body, '$.popularity') AS INTEGER) AS popularity,
         CASE WHEN json_type(ok_body, '$.genres') = 'ARRAY'
              THEN json_extract_string(ok_body, '$.genres[*]') ELSE []::VARCHAR[] END AS genres,
         TRY_CAST(json_extract(ok_body, '$.followers.total') AS BIGINT) AS followers,
         json_extract_string(ok_body, '$.external_urls.web') AS url, fetched_at
  FROM latest WHERE endpoint = 'artist' AND usable
)
"""

BRONZE_CTE = """
, pa AS (
  SELECT f.run_id, p.id, f.track_name, p.name, CAST(p.popularity AS VARCHAR) AS popularity,
         array_to_string(p.genres, ',') AS genres, f.playlist_id,
         CAST(row_number() OVER (PARTITION BY f.run_id, f.playlist_id
              ORDER BY p.popularity DESC NULLS LAST, f.position, f.credit_index) AS VARCHAR)
           AS popularity_rank,
         f.position, f.credit_index
  FROM first f JOIN profiles p ON p.run_id = f.run_id AND p.request_id = f.artist_id
), names AS (
  SELECT run_id, name, count(DISTINCT id) AS artists FROM pa WHERE name IS NOT NULL GROUP BY ALL
), matches AS (
  SELECT run_id, request_key AS name, json_extract_string(ok_body, '$.artists.items[0].id') AS artist_id,
         json_extract_string(ok_body, '$.artists.items[0].name') AS matched_name
  FROM latest
  WHERE endpoint = 'search' AND usable
    AND coalesce(json_extract_string(ok_body, '$.artists.items[0].id'), '') <> ''
), details AS (
  SELECT n.run_id, n.name AS search_name, p.id, p.name, array_to_string(p.genres, ', ') AS genres,
         CAST(p.popularity AS VARCHAR) AS popularity, CAST(p.followers AS VARCHAR) AS followers, p.url
  FROM names n JOIN matches m ON m.run_id = n.run_id AND m.name = n.name
  JOIN profiles p ON p.run_id = n.run_id AND p.request_id = m.artist_id
), tt AS (
  SELECT run_id, request_key AS artist_id, market, fetched_at,
         unnest(json_extract(ok_body, '$.tracks[*]')) AS t,
         unnest(range(CAST(json_array_length(ok_body, '$.tracks') AS BIGINT))) AS pos
  FROM latest WHERE endpoint = 'top_tracks' AND usable
), top AS (
  SELECT d.run_id, d.search_name, CAST(tt.pos + 1 AS INTEGER) AS track_rank, d.id AS artist_id,
         json_extract_string(t, '$.id') AS track_id, json_extract_string(t, '$.name') AS track_name,
         CAST(TRY_CAST(json_extract(t, '$.popularity') AS INTEGER) AS VARCHAR) AS popularity,
         json_extract_string(t, '$.album.name') AS album_name,
         json_extract_string(t, '$.album.release_date') AS release_date,
         json_extract_string(t, '$.preview_url') AS preview_url,
         CAST(TRY_CAST(json_extract(t, '$.duration_ms') AS BIGINT) AS VARCHAR) AS duration_ms,
         json_extract_string(t, '$.external_urls.web') AS external_url
  FROM details d JOIN tt ON tt.run_id = d.run_id AND tt.artist_id = d.id AND tt.market = 'BR'
  WHERE json_type(t) = 'OBJECT'
), audio AS (
  SELECT run_id, fetched_at, unnest(json_extract(ok_body, '$.audio_features[*]')) AS a,
         unnest(range(CAST(json_array_length(ok_body, '$.audio_features') AS BIGINT))) AS idx
  FROM latest WHERE endpoint = 'audio_features' AND usable
), audio_rows AS (
  SELECT * FROM (
    SELECT run_id, fetched_at, idx, json_extract_string(a, '$.id') AS track_id,
           TRY_CAST(json_extract(a, '$.danceability') AS DOUBLE) AS danceability,
           TRY_CAST(json_extract(a, '$.energy') AS DOUBLE) AS energy,
           TRY_CAST(json_extract(a, '$.key') AS INTEGER) AS key,
           TRY_CAST(json_extract(a, '$.loudness') AS DOUBLE) AS loudness,
           TRY_CAST(json_extract(a, '$.mode') AS INTEGER) AS mode,
           TRY_CAST(json_extract(a, '$.speechiness') AS DOUBLE) AS speechiness,
           TRY_CAST(json_extract(a, '$.acousticness') AS DOUBLE) AS acousticness,
           TRY_CAST(json_extract(a, '$.instrumentalness') AS DOUBLE) AS instrumentalness,
           TRY_CAST(json_extract(a, '$.liveness') AS DOUBLE) AS liveness,
           TRY_CAST(json_extract(a, '$.valence') AS DOUBLE) AS valence,
           TRY_CAST(json_extract(a, '$.tempo') AS DOUBLE) AS tempo,
           TRY_CAST(json_extract(a, '$.duration_ms') AS BIGINT) AS duration_ms,
           TRY_CAST(json_extract(a, '$.time_signature') AS INTEGER) AS time_signature
    FROM audio WHERE json_type(a) = 'OBJECT'
  ) WHERE NOT (track_id IS NULL AND danceability IS NULL AND energy IS NULL AND key IS NULL
               AND loudness IS NULL AND mode IS NULL AND speechiness IS NULL
               AND acousticness IS NULL AND instrumentalness IS NULL AND liveness IS NULL
               AND valence IS NULL AND tempo IS NULL AND duration_ms IS NULL
               AND time_signature IS NULL)
), features AS (
  SELECT * EXCLUDE (rn, fetched_at, idx) FROM (
    SELECT ar.*, row_number() OVER (PARTITION BY ar.run_id, ar.track_id
                                    ORDER BY ar.fetched_at DESC, ar.idx) AS rn
    FROM audio_rows ar
    WHERE (ar.run_id, ar.track_id) IN (SELECT run_id, track_id FROM top WHERE track_id IS NOT NULL)
  ) WHERE rn = 1
)
"""

RESUME_CTE = """
, done AS (
  SELECT r.run_id, r.playlist_id, r.total0,
         (SELECT count(*) FROM kept k WHERE k.run_id = r.run_id AND k.playlist_id = r.playlist_id)
           AS pages_done
  FROM reads r
), resume AS (
  SELECT d.run_id, d.playlist_id, d.pages_done,
         CASE WHEN d.pages_done > 0 AND d.pages_done * 100 >= d.total0 THEN 'complete'
              WHEN p.playlist_id IS NULL THEN 'resume'
              WHEN p.status IS NULL OR p.status = 429 OR p.status >= 500
                   OR (p.status = 200 AND NOT p.usable) THEN 'resume'
              WHEN p.status <> 200 THEN 'failed'
              ELSE 'complete' END AS state
  FROM done d LEFT JOIN pages p
    ON p.run_id = d.run_id AND p.playlist_id = d.playlist_id AND p.page_offset = d.pages_done * 100
)
"""


def _sql(*fragments: str) -> str:
    from beatgrid.operators.responses import LATEST_CTE

    return LATEST_CTE + "".join(fragments)


_ALL = (PAGES_CTE, ENTRIES_CTE, CREDITS_CTE, PROFILES_CTE, BRONZE_CTE)

PLAYLIST_PAGES_SQL = _sql(PAGES_CTE) + """
SELECT run_id, playlist_id, page_offset, total0 AS total, CAST(item_count AS INTEGER) AS item_count
FROM kept
"""

PLAYLIST_ITEMS_SQL = _sql(PAGES_CTE, ENTRIES_CTE) + """
SELECT run_id, playlist_id, position, json_extract_string(item, '$.track.id') AS track_id,
       json_extract_string(item, '$.track.name') AS track_name,
       timezone('UTC', try_strptime(json_extract_string(item, '$.added_at'), '%Y-%m-%dT%H:%M:%SZ'))
         AS added_at,
       CAST(json_array_length(item, '$.track.artists') AS INTEGER) AS artist_count
FROM entries
"""

TRACK_CREDITS_SQL = _sql(PAGES_CTE, ENTRIES_CTE, CREDITS_CTE) + """
SELECT run_id, playlist_id, position, credit_index, artist_id, track_id, track_name FROM credits
"""

FIRST_CREDIT_SQL = _sql(PAGES_CTE, ENTRIES_CTE, CREDITS_CTE) + """
SELECT run_id, playlist_id, artist_id, position, credit_index, track_id, track_name FROM first
"""

ARTIST_PROFILES_SQL = _sql(PROFILES_CTE) + """
SELECT run_id, request_id, id, name, popularity, genres, followers, url, fetched_at FROM profiles
"""

SEARCH_BEST_MATCH_SQL = _sql(*_ALL) + "SELECT run_id, name, artist_id, matched_name FROM matches"

AUDIO_FEATURES_SQL = _sql(*_ALL) + "SELECT * EXCLUDE (fetched_at, idx) FROM audio_rows"

EXTRACT_PLAYLIST_ARTISTS_SQL = _sql(*_ALL) + """
SELECT run_id, id, track_name, name, popularity, genres, playlist_id, popularity_rank FROM pa
"""

DISTINCT_SEARCH_NAMES_SQL = _sql(*_ALL) + "SELECT run_id, name, artists FROM names"

EXTRACT_ARTIST_DETAILS_SQL = _sql(*_ALL) + "SELECT * FROM details"

EXTRACT_TOP_TRACKS_SQL = _sql(*_ALL) + "SELECT * FROM top"

EXTRACT_AUDIO_FEATURES_SQL = _sql(*_ALL) + "SELECT * FROM features"

PENDING_LOOKUPS_SQL = _sql(*_ALL) + """
SELECT run_id, artist_id, playlist_id, first_position FROM (
  SELECT run_id, artist_id, playlist_id, position AS first_position,
         row_number() OVER (PARTITION BY run_id, artist_id ORDER BY position, playlist_id) AS rn
  FROM credits c
  WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.run_id = c.run_id AND p.request_id = c.artist_id)
) WHERE rn = 1
"""

PLAYLIST_RESUME_OFFSETS_SQL = _sql(PAGES_CTE, RESUME_CTE) + """
SELECT run_id, playlist_id, pages_done, state,
       CASE WHEN state = 'resume' THEN pages_done * 100 END AS resume_offset
FROM resume
"""
