"""Landed responses: one effective response per request, and reports on fetching.

A *request* is ``(run_id, endpoint, request_key, market, page_offset)``; null
market and offset compare equal. The *effective* response is the request's
latest fetch; it is *usable* when its status is 200 and its body is a complete
JSON object. Everything later reads effective responses, so arrival order,
retries and exact copies never change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from beatgrid.functions import is_json_object, json_elements
from beatgrid.sources.schemas import NAMED, REQUEST_KEY

# A landed row is identified by its request and fetch time; equal rows are copies.
FETCH_KEY = REQUEST_KEY + ["fetched_at"]
# The same request across runs.
REQUEST_IDENTITY = ["endpoint", "request_key", "market", "page_offset"]

MICROS_PER_SECOND = 1_000_000


def usable_flag(status: str = "status", body: str = "body"):
    """Status 200 with a body that parses as a complete JSON object."""
    return F.coalesce(F.col(status) == 200, F.lit(False)) & is_json_object(body)


def distinct_fetches(responses: DataFrame) -> DataFrame:
    """Landed rows with exact copies counted once."""
    return responses.dropDuplicates(FETCH_KEY)


# Stand-ins for null market and page offset inside grouping and join keys, so
# the two halves of ``latest_responses`` join on plain columns and stay
# co-partitioned (a market code is never NUL; an offset is never negative).
_NO_MARKET = "\u0000"
_NO_OFFSET = -(2**63)
_KEYED = ["run_id", "endpoint", "request_key", "market_k", "offset_k"]


def _keyed(responses: DataFrame, *cols: str) -> DataFrame:
    return responses.select(
        "run_id", "endpoint", "request_key",
        F.coalesce("market", F.lit(_NO_MARKET)).alias("market_k"),
        F.coalesce("page_offset", F.lit(_NO_OFFSET).cast("bigint")).alias("offset_k"),
        *cols,
    )


def latest_responses(responses: DataFrame, with_attempts: bool = True) -> DataFrame:
    """One effective response per request: the fetch with the greatest ``fetched_at``.

    The effective row is a ``max`` of a struct led by ``fetched_at``, with
    map-side partial steps, so a request fetched or copied many times never
    collects its rows in one place and each body crosses the network once.
    ``attempts`` (distinct fetch times) is a separate, slim aggregation over
    keys and times only, joined back on the same partitioning; pass
    ``with_attempts=False`` when it is not needed and it is not computed.
    """
    eff = _keyed(responses, "fetched_at", "status", "body").groupBy(*_KEYED).agg(
        F.max(F.struct("fetched_at", "status", "body")).alias("e")
    )
    if with_attempts:
        tries = _keyed(responses, "fetched_at").groupBy(*_KEYED).agg(
            F.count_distinct("fetched_at").alias("attempts")
        )
        eff = eff.join(tries, _KEYED, "left")
    else:
        eff = eff.withColumn("attempts", F.lit(None).cast("bigint"))
    out = eff.select(
        "run_id", "endpoint", "request_key",
        F.when(F.col("market_k") != _NO_MARKET, F.col("market_k")).alias("market"),
        F.when(F.col("offset_k") != _NO_OFFSET, F.col("offset_k")).alias("page_offset"),
        F.col("e.status").alias("status"),
        F.col("e.body").alias("body"),
        F.col("e.fetched_at").alias("fetched_at"),
        "attempts",
    )
    return out.select(
        *REQUEST_KEY, "status", "body", "fetched_at", usable_flag().alias("usable"), "attempts"
    )


def malformed_responses(responses: DataFrame) -> DataFrame:
    """Landed rows that claim success (200) but whose body is missing or not a JSON object."""
    bad = responses.where((F.col("status") == 200) & ~is_json_object("body"))
    bad = bad.dropDuplicates(FETCH_KEY)
    return bad.select(
        *REQUEST_KEY,
        "fetched_at",
        "landed_at",
        F.length("body").cast("int").alias("body_length"),
    )


def failure_reason():
    """Why an effective response is not usable."""
    return (
        F.when(F.col("status").isNull(), F.lit("transport"))
        .when(F.col("status") == 200, F.lit("malformed"))
        .otherwise(F.concat(F.lit("http_"), F.col("status").cast("string")))
    )


def no_match_flag(body: str = "body"):
    """A usable search whose first item is missing or has a null or empty id."""
    first = F.get(json_elements(body, "artists.items", NAMED), 0)
    return first.isNull() | F.coalesce(first["id"], F.lit("")).__eq__("")


def failed_lookups(latest: DataFrame) -> DataFrame:
    """Requests whose effective response failed, and searches that found no artist."""
    cols = REQUEST_KEY + ["status"]
    failed = latest.where(~F.col("usable")).select(*cols, failure_reason().alias("reason"))
    searches = latest.where((F.col("endpoint") == "search") & F.col("usable"))
    no_match = searches.where(no_match_flag()).select(*cols, F.lit("no_match").alias("reason"))
    return failed.unionByName(no_match)


def latest_facts(responses: DataFrame, **facts: Column) -> DataFrame:
    """Per request, its latest fetch as ``fetched_at``, ``status``, ``usable`` and the named ``facts`` about it.

    Facts are taken from the bodies where those are read; only the facts are
    shuffled, not the bodies.
    """
    told = {"fetched_at": F.col("fetched_at"), "status": F.col("status"), "usable": usable_flag(), **facts}
    slim = responses.select(*REQUEST_KEY, F.struct(*(c.alias(name) for name, c in told.items())).alias("told"))
    last = slim.groupBy(*REQUEST_KEY).agg(F.max("told").alias("l"))
    return last.select(*REQUEST_KEY, "l.*")


def latest_outcomes(responses: DataFrame) -> DataFrame:
    """Per request, what its latest fetch came to: ``status``, ``usable`` and the ``reason`` of a failure."""
    reason = F.when(~usable_flag(), failure_reason()).when(
        (F.col("endpoint") == "search") & no_match_flag(), F.lit("no_match"))
    return latest_facts(responses, reason=reason).drop("fetched_at")


def artist_market_gaps(outcomes: DataFrame, markets: list[str] | None = None) -> DataFrame:
    """Per artist, the markets whose top tracks no run ever fetched successfully.

    ``outcomes`` comes from ``latest_outcomes``. Artists are those with a usable
    profile or any top-track request; markets are by default all that were
    requested, a short list of codes. ``failed_runs`` counts the runs that tried.
    """
    asked = outcomes.where((F.col("endpoint") == "top_tracks") & F.col("market").isNotNull())
    if markets is None:
        markets = [r.market for r in asked.select("market").distinct().collect()]
    artists = outcomes.where(
        (F.col("endpoint") == "top_tracks") | ((F.col("endpoint") == "artist") & F.col("usable"))
    ).select(F.col("request_key").alias("artist_id")).distinct()
    tried = asked.groupBy(F.col("request_key").alias("artist_id"), "market").agg(
        F.max("usable").alias("covered"), F.count_distinct("run_id").alias("failed_runs"))
    wanted = artists.withColumn("market", F.explode(F.lit(markets).cast("array<string>")))
    return wanted.join(tried, ["artist_id", "market"], "left").where(~F.coalesce("covered", F.lit(False))).select(
        "artist_id", "market", F.coalesce("failed_runs", F.lit(0).cast("bigint")).alias("failed_runs"))


def retryable_flag():
    """A fetch worth repeating: transport failure, 429, 5xx, or a broken 200 body."""
    s = F.col("status")
    return F.coalesce(
        s.isNull() | (s == 429) | (s >= 500) | ((s == 200) & ~is_json_object("body")),
        F.lit(False),
    )


def retry_requests(responses: DataFrame, latest: DataFrame) -> DataFrame:
    """Requests whose latest fetch over all runs failed in a way that may pass on retry.

    404 and 403 answers are final and never listed. ``failed_runs`` counts the
    runs whose effective response for the request is not usable.
    """
    last = responses.groupBy(*REQUEST_IDENTITY).agg(
        F.max(F.struct("fetched_at", retryable_flag().alias("retryable"), "status")).alias("l")
    )
    last = last.where(F.col("l.retryable")).select(
        *REQUEST_IDENTITY,
        F.col("l.status").alias("last_status"),
        F.col("l.fetched_at").alias("last_fetched_at"),
    )
    runs = (
        latest.where(~F.col("usable"))
        .groupBy(*REQUEST_IDENTITY)
        .agg(F.count_distinct("run_id").alias("failed_runs"))
    )
    runs = runs.select(*[F.col(k).alias("r_" + k) for k in REQUEST_IDENTITY], "failed_runs")
    cond = None
    for k in REQUEST_IDENTITY:
        c = last[k].eqNullSafe(runs["r_" + k])
        cond = c if cond is None else cond & c
    out = last.join(runs, cond, "left")
    return out.select(
        *REQUEST_IDENTITY,
        "last_status",
        "last_fetched_at",
        F.coalesce("failed_runs", F.lit(0).cast("bigint")).alias("failed_runs"),
    )


def max_gap_micros(times: DataFrame, group_cols: list[str], ts: str, bucket_seconds: int = 3600) -> DataFrame:
    """Longest gap between consecutive distinct ``ts`` values per group, in microseconds.

    The ordering is split by time bucket so a group with very many values is
    spread over many tasks: gaps inside a bucket come from a window per
    (group, bucket), gaps across buckets from a window over one row per
    non-empty bucket. Groups with a single value get 0.
    """
    micros = F.unix_micros(F.col(ts))
    vals = times.select(*group_cols, micros.alias("t")).distinct()
    vals = vals.withColumn("bucket", F.floor(F.col("t") / (bucket_seconds * MICROS_PER_SECOND)))
    inner_w = Window.partitionBy(*group_cols, "bucket").orderBy("t")
    inner = vals.withColumn("gap", F.col("t") - F.lag("t").over(inner_w))
    inner = inner.groupBy(*group_cols, "bucket").agg(
        F.min("t").alias("lo"), F.max("t").alias("hi"), F.max("gap").alias("gap")
    )
    outer_w = Window.partitionBy(*group_cols).orderBy("bucket")
    outer = inner.withColumn("cross", F.col("lo") - F.lag("hi").over(outer_w))
    return outer.groupBy(*group_cols).agg(
        F.coalesce(F.greatest(F.max("gap"), F.max("cross")), F.lit(0)).cast("bigint").alias("max_gap")
    )


def run_request_summary(responses: DataFrame, latest: DataFrame) -> DataFrame:
    """Per run and endpoint: requests, fetches, successes, failures and fetch time span.

    ``gap_hours`` is the longest pause between consecutive fetch times of the
    whole run (all endpoints), in whole hours.
    """
    req = latest.groupBy("run_id", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("usable"), 1)).alias("ok"),
    )
    fetch = responses.select(*FETCH_KEY).distinct().groupBy("run_id", "endpoint").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    gaps = max_gap_micros(responses, ["run_id"], "fetched_at")
    out = req.join(fetch, ["run_id", "endpoint"]).join(gaps, "run_id")
    return out.select(
        "run_id",
        "endpoint",
        "requests",
        "fetches",
        "ok",
        (F.col("requests") - F.col("ok")).alias("failed"),
        "first_fetched_at",
        "last_fetched_at",
        F.floor(F.col("max_gap") / (3600 * MICROS_PER_SECOND)).cast("bigint").alias("gap_hours"),
    )


def request_cost_by_run(responses: DataFrame) -> DataFrame:
    """Per run and endpoint: requests, distinct fetches and response-body volume.

    ``body_chars`` sums the body length of every distinct fetch (exact copies
    once), ``retry_chars`` the part spent on fetches that were not a
    request's latest, to size extraction quotas and the cost of retries.
    """
    fetches = distinct_fetches(responses.select(
        *FETCH_KEY, F.coalesce(F.length("body"), F.lit(0)).cast("bigint").alias("n")))
    w = Window.partitionBy(*REQUEST_KEY)
    f = fetches.withColumn("latest", F.col("fetched_at") == F.max("fetched_at").over(w))
    return f.groupBy("run_id", "endpoint").agg(
        F.count_distinct(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in
                           ["request_key", "market", "page_offset"]]).alias("requests"),
        F.count(F.lit(1)).alias("fetches"),
        F.sum("n").alias("body_chars"),
        F.sum(F.when(~F.col("latest"), F.col("n")).otherwise(0)).cast("bigint").alias("retry_chars"),
    )


def late_landings(responses: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Landed rows that arrived more than ``max_delay_seconds`` after they were fetched."""
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    late = responses.where(delay > max_delay_seconds * MICROS_PER_SECOND)
    late = late.dropDuplicates(FETCH_KEY)
    return late.select(
        *REQUEST_KEY,
        "fetched_at",
        "landed_at",
        F.floor(delay / MICROS_PER_SECOND).cast("bigint").alias("delay_seconds"),
    )


# Reference SQL (DuckDB dialect), written independently of the DataFrame code
# and used by the tests. LATEST_CTE defines ``latest`` over ``responses``.
LATEST_CTE = """
WITH fetches AS (
  SELECT DISTINCT run_id, endpoint, request_key, market, page_offset, status, body, fetched_at
  FROM responses
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, endpoint, request_key, market, page_offset
                               ORDER BY fetched_at DESC) AS rn,
         count(*) OVER (PARTITION BY run_id, endpoint, request_key, market, page_offset) AS attempts
  FROM fetches
), checked AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS valid_body FROM ranked WHERE rn = 1
), latest AS (
  SELECT run_id, endpoint, request_key, market, page_offset, status, body, fetched_at,
         coalesce(status = 200 AND json_type(valid_body) = 'OBJECT', false) AS usable,
         attempts,
         CASE WHEN status = 200 AND json_type(valid_body) = 'OBJECT' THEN valid_body END AS ok_body
  FROM checked
)
"""

LATEST_RESPONSES_SQL = LATEST_CTE + """
SELECT run_id, endpoint, request_key, market, page_offset, status, body, fetched_at, usable, attempts
FROM latest
"""

MALFORMED_RESPONSES_SQL = """
SELECT DISTINCT run_id, endpoint, request_key, market, page_offset, fetched_at, landed_at,
       CAST(length(body) AS INTEGER) AS body_length
FROM responses
WHERE status = 200
  AND NOT coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
"""

FAILED_LOOKUPS_SQL = LATEST_CTE + """
SELECT run_id, endpoint, request_key, market, page_offset, status,
       CASE WHEN status IS NULL THEN 'transport' WHEN status = 200 THEN 'malformed'
            ELSE 'http_' || CAST(status AS VARCHAR) END AS reason
FROM latest WHERE NOT usable
UNION ALL
SELECT run_id, endpoint, request_key, market, page_offset, status, 'no_match'
FROM latest
WHERE endpoint = 'search' AND usable
  AND coalesce(json_extract_string(ok_body, '$.artists.items[0].id'), '') = ''
"""

LATE_LANDINGS_SQL = """
SELECT DISTINCT run_id, endpoint, request_key, market, page_offset, fetched_at, landed_at,
       CAST(floor(epoch_us(landed_at) / 1e6 - epoch_us(fetched_at) / 1e6) AS BIGINT) AS delay_seconds
FROM responses
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000
"""

RETRY_REQUESTS_SQL = LATEST_CTE + """
, retry AS (
  SELECT endpoint, request_key, market, page_offset, status, fetched_at,
         coalesce(status IS NULL OR status = 429 OR status >= 500
                  OR (status = 200 AND NOT coalesce(
                      json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)),
                  false) AS retryable,
         max(fetched_at) OVER (PARTITION BY endpoint, request_key, market, page_offset) AS last_at
  FROM (SELECT DISTINCT * FROM responses)
), last AS (
  SELECT endpoint, request_key, market, page_offset, max(status) AS last_status,
         max(fetched_at) AS last_fetched_at
  FROM retry WHERE fetched_at = last_at AND retryable
  GROUP BY endpoint, request_key, market, page_offset
)
SELECT l.endpoint, l.request_key, l.market, l.page_offset, l.last_status, l.last_fetched_at,
       (SELECT count(DISTINCT run_id) FROM latest x
        WHERE NOT x.usable AND x.endpoint = l.endpoint AND x.request_key = l.request_key
          AND x.market IS NOT DISTINCT FROM l.market
          AND x.page_offset IS NOT DISTINCT FROM l.page_offset) AS failed_runs
FROM last l
"""

RUN_REQUEST_SUMMARY_SQL = LATEST_CTE + """
, req AS (
  SELECT run_id, endpoint, count(*) AS requests, count(*) FILTER (WHERE usable) AS ok
  FROM latest GROUP BY ALL
), fetch_counts AS (
  SELECT run_id, endpoint, count(*) AS fetches, min(fetched_at) AS first_fetched_at,
         max(fetched_at) AS last_fetched_at
  FROM (SELECT DISTINCT run_id, endpoint, request_key, market, page_offset, fetched_at FROM responses)
  GROUP BY ALL
), times AS (SELECT DISTINCT run_id, fetched_at FROM responses
), gaps AS (
  SELECT run_id, coalesce(max(epoch_us(fetched_at) - epoch_us(prev)), 0) AS gap
  FROM (SELECT run_id, fetched_at, lag(fetched_at) OVER (PARTITION BY run_id ORDER BY fetched_at) AS prev
        FROM times)
  GROUP BY run_id
)
SELECT r.run_id, r.endpoint, r.requests, f.fetches, r.ok, r.requests - r.ok AS failed,
       f.first_fetched_at, f.last_fetched_at, CAST(g.gap // 3600000000 AS BIGINT) AS gap_hours
FROM req r JOIN fetch_counts f USING (run_id, endpoint) JOIN gaps g USING (run_id)
"""

REQUEST_COST_BY_RUN_SQL = """
WITH f AS (
  SELECT DISTINCT run_id, endpoint, request_key, market, page_offset, fetched_at,
         coalesce(length(body), 0) AS n
  FROM responses
), m AS (
  SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY run_id, endpoint, request_key, market,
                                               page_offset) AS latest
  FROM f
)
SELECT run_id, endpoint,
       count(DISTINCT (request_key, coalesce(market, chr(0)),
                       coalesce(CAST(page_offset AS VARCHAR), chr(0)))) AS requests,
       count(*) AS fetches, CAST(sum(n) AS BIGINT) AS body_chars,
       CAST(coalesce(sum(n) FILTER (WHERE NOT latest), 0) AS BIGINT) AS retry_chars
FROM m GROUP BY run_id, endpoint
"""
