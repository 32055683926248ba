"""The landing zone as tables: the requests a run must issue and the response
that counts for each issued request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICKER_ENDPOINTS = (
    ("TIME_SERIES_DAILY", "compact"),
    ("OVERVIEW", None),
    ("INCOME_STATEMENT", None),
)


def tracked_requests(tracked_entities: DataFrame) -> DataFrame:
    """The requests that each active tracked row asks for, with the row's ``added_at``.

    Each ticker fans out to its three endpoints with an ``inline`` of a literal
    array (a narrow projection, not a join); each indicator is one request to
    its function with its interval.
    """
    active = tracked_entities.where(F.col("is_active"))
    per_ticker = F.array(*[
        F.struct(F.lit(ep).alias("endpoint"), F.lit(size).cast("string").alias("output_size"))
        for ep, size in TICKER_ENDPOINTS
    ])
    tickers = (active.where(F.col("entity_kind") == "TICKER")
               .select("entity", "added_at", F.inline(per_ticker))
               .select("entity", "endpoint", F.lit(None).cast("string").alias("interval"), "output_size", "added_at"))
    indicators = (active.where(F.col("entity_kind") == "INDICATOR")
                  .select("entity", F.col("function_name").alias("endpoint"),
                          F.col("interval_label").alias("interval"),
                          F.lit(None).cast("string").alias("output_size"), "added_at"))
    return tickers.unionByName(indicators)


def request_manifest(tracked_entities: DataFrame) -> DataFrame:
    """The requests a loader run issues. Repeated tracked rows collapse to one request."""
    return tracked_requests(tracked_entities).drop("added_at").dropDuplicates(["entity", "endpoint", "interval"])


def counted_responses(api_responses: DataFrame, *request_columns: str) -> DataFrame:
    """One row per seq: the response that counts (latest ``received_at``, ties
    the greatest ``source_file``) and the number of distinct attempts.

    Responses are hash-partitioned on ``seq`` once; collapsing exact copies
    (same seq and source file) and picking the winner then both run on that
    partitioning, and the join to the requests reuses it, so the bodies cross
    the network a single time.

    The partition count is given explicitly: parsing costs far more CPU per byte
    than the shuffle, so adaptive execution must not merge these partitions by
    size into a few long parse tasks. ``request_columns`` are kept as well,
    where responses carry fields of their request.
    """
    by_seq = api_responses.repartition(parse_partitions(api_responses), "seq")
    kept = F.struct("http_status", "body", "received_at", *request_columns)
    attempts = by_seq.groupBy("seq", "source_file").agg(F.max_by(kept, "received_at").alias("r"))
    return (attempts.groupBy("seq")
            .agg(F.count("*").alias("attempts"),
                 F.max_by("r", F.struct(F.col("r.received_at"), F.col("source_file"))).alias("r"))
            .select("seq", "attempts", "r.*"))


#: Stored bytes of responses that one task parses at most; the text takes several times as much.
PARSE_BYTES = 64 << 20


def parse_partitions(responses: DataFrame) -> int:
    """Partitions for the response parse: the session's shuffle partitions, or more where these would be too large."""
    stored = responses._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    usual = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A source of unknown size reports the largest possible one.
    return max(usual, stored // PARSE_BYTES) if stored < 1 << 60 else usual


def landed_responses(api_requests: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Each request with the response that counts for it; requests with no
    response keep null response columns and zero attempts. Responses whose seq
    no request has are dropped by the left join.
    """
    counted = counted_responses(api_responses)
    # The response side carries the bodies and grows with the data: it is never
    # broadcast. A sort-merge join on seq reuses its hash partitioning, so only
    # the (narrow) requests are shuffled to meet it.
    return (api_requests.join(counted.hint("merge"), "seq", "left")
            .select("seq", "run_id", "endpoint", "entity", "interval", "output_size", "requested_at",
                    "http_status", "body", "received_at",
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")))


# Reference SQL (DuckDB) for the two landing-zone queries, used by the tests.
REQUEST_MANIFEST_SQL = """
SELECT DISTINCT entity, endpoint, "interval", output_size FROM (
  SELECT t.entity, e.endpoint, CAST(NULL AS VARCHAR) AS "interval", e.output_size
  FROM tracked_entities t,
       (VALUES ('TIME_SERIES_DAILY', 'compact'), ('OVERVIEW', NULL), ('INCOME_STATEMENT', NULL)) e(endpoint, output_size)
  WHERE t.is_active AND t.entity_kind = 'TICKER'
  UNION ALL
  SELECT entity, function_name, interval_label, CAST(NULL AS VARCHAR)
  FROM tracked_entities WHERE is_active AND entity_kind = 'INDICATOR')
"""

LANDED_RESPONSES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at DESC, source_file DESC) AS rn,
         count(DISTINCT source_file) OVER (PARTITION BY seq) AS n_files
  FROM api_responses)
SELECT q.seq, q.run_id, q.endpoint, q.entity, q.requested_at, r.http_status, r.body, r.received_at,
       coalesce(r.n_files, 0) AS attempts
FROM api_requests q LEFT JOIN ranked r ON r.seq = q.seq AND r.rn = 1
"""
