"""Operational views of the landing zone: failure streaks, throttling per
hour, stale entities, late arrivals, unmapped payload fields and indicator
interval conflicts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.parsing import utc_day
from lakeledger.operators.market import normalize_symbol

LATE_SECONDS = 3600
STALE_DAYS = 7


ROWS_PER_CHUNK = 1_000_000


def seq_chunks(statuses: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``_chunk``: the request's position among seq-range chunks of about ``rows_per_chunk`` rows.

    Chunk bounds are approximate quantiles of seq over all requests, so one
    entity holding a large share of the requests is still spread over many
    chunks.
    """
    n = statuses.count()
    k = max(1, -(-n // rows_per_chunk))
    if k == 1:
        return statuses.withColumn("_chunk", F.lit(0))
    probs = [i / k for i in range(1, k)]
    bounds = sorted(set(statuses.approxQuantile("seq", probs, 1.0 / (4 * k))))
    arr = F.array(*[F.lit(int(b)).cast("bigint") for b in bounds])
    return statuses.withColumn("_chunk", F.size(F.filter(arr, lambda b: b < F.col("seq"))))


def failure_streaks(statuses: DataFrame, min_length: int = 3, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Maximal runs of consecutive non-ok requests per endpoint and exact entity.

    A failed request's streak is named by the seq of the last ok request
    before it. To keep a hot entity from becoming one window partition, its
    requests are split into seq-range chunks: the last ok seq is taken with
    a running max inside the (endpoint, entity, chunk) window, and when a
    chunk has none yet, carried over from earlier chunks by a running max over
    per-chunk summaries (one row per chunk). Streaks are then a partially
    aggregated group-by on that name.
    """
    x = seq_chunks(statuses.select("endpoint", "entity", "seq", "status"), rows_per_chunk)
    ok = F.col("status") == "ok"
    part = ["endpoint", "entity", "_chunk"]
    w = Window.partitionBy(*part).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("_last_ok", F.max(F.when(ok, F.col("seq"))).over(w))
    chunks = x.groupBy(*part).agg(F.max(F.when(ok, F.col("seq"))).alias("_chunk_ok"))
    carried = Window.partitionBy("endpoint", "entity").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(*part, F.max("_chunk_ok").over(carried).alias("_before"))
    failed = x.where(~ok).join(chunks, part)
    island = F.coalesce("_last_ok", "_before", F.lit(None).cast("bigint"))
    return (failed.groupBy("endpoint", "entity", island.alias("_island"))
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count("*").alias("n_failed"), F.array_sort(F.collect_set("status")).alias("statuses"))
            .where(F.col("n_failed") >= min_length)
            .drop("_island"))


def throttle_rate_hourly(parsed: DataFrame) -> DataFrame:
    st = F.col("status")
    return (parsed.groupBy(F.date_trunc("hour", "requested_at").alias("hour_start"))
            .agg(F.count("*").alias("requests"),
                 F.count_if(st.isin("information", "note")).alias("throttled"),
                 F.count_if(st == "http_error").alias("http_errors"),
                 F.count_if(st == "no_response").alias("missing"))
            .withColumn("throttled_share", F.col("throttled") / F.col("requests")))


def stale_entities(manifest: DataFrame, parsed: DataFrame, as_of) -> DataFrame:
    """Expected (entity, endpoint) pairs with no successful load in the last seven days."""
    a = F.lit(as_of).cast("timestamp")
    last_ok = (parsed.where(F.col("status") == "ok")
               .groupBy(normalize_symbol("entity").alias("_norm"), "endpoint")
               .agg(F.max("requested_at").alias("last_ok_at")))
    pairs = manifest.select("entity", "endpoint", normalize_symbol("entity").alias("_norm")).distinct()
    j = pairs.join(last_ok, ["_norm", "endpoint"], "left")
    seconds = F.unix_micros(a) - F.unix_micros(F.col("last_ok_at"))
    days = F.floor(seconds / F.lit(86_400_000_000)).cast("int")
    return (j.where(F.col("last_ok_at").isNull() | (F.col("last_ok_at") < a - F.expr(f"interval {STALE_DAYS} days")))
            .select("entity", "endpoint", "last_ok_at", days.alias("days_since")))


def late_arrivals(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per endpoint and request day, responses that landed more than an hour late."""
    distinct = responses.dropDuplicates(["seq", "source_file"]).select("seq", "received_at")
    j = distinct.join(requests.select("seq", "endpoint", "requested_at"), "seq")
    delay = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1_000_000)
    x = j.select("endpoint", utc_day(F.col("requested_at")).alias("request_day"), delay.alias("_d"))
    return (x.groupBy("endpoint", "request_day")
            .agg(F.count_if(F.col("_d") > LATE_SECONDS).alias("n_late"), F.count("*").alias("n_responses"),
                 F.floor(F.max("_d")).cast("bigint").alias("max_delay_seconds"))
            .where(F.col("n_late") > 0))


def entity_coverage_daily(asked: DataFrame, requests: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per UTC day and endpoint, the share of tracked entities with an ok response that landed that day.

    ``asked`` are the requests of the active tracked rows, each with its ``added_at``. An entity counts from
    the day it was first added. Counts run over the calendar, so no row is made for each entity and day.
    """
    pairs = (asked.where(F.col("endpoint").isNotNull())
             .groupBy(normalize_symbol("entity").alias("entity"), "endpoint")
             .agg(utc_day(F.min("added_at")).alias("since")))
    span = requests.agg(utc_day(F.min("requested_at")).alias("a"), utc_day(F.max("requested_at")).alias("b")).first()
    first, last = F.lit(span.a).cast("date"), F.lit(span.b).cast("date")
    added = (pairs.groupBy("endpoint", F.greatest("since", first).alias("day")).agg(F.count("*").alias("n_added")))
    days = pairs.select("endpoint").distinct().select("endpoint", F.explode(F.sequence(first, last)).alias("day"))
    upto = Window.partitionBy("endpoint").orderBy("day")
    tracked = days.join(added, ["endpoint", "day"], "left").withColumn("n_tracked", F.sum("n_added").over(upto))

    ok = (parsed.where(F.col("status") == "ok")
          .select(normalize_symbol("entity").alias("entity"), "endpoint", utc_day(F.col("received_at")).alias("day"))
          .distinct().join(pairs, ["entity", "endpoint"]).where(F.col("since") <= F.col("day"))
          .groupBy("endpoint", "day").agg(F.count("*").alias("n_ok")))
    n_ok = F.coalesce("n_ok", F.lit(0)).cast("bigint")
    return (tracked.where(F.col("n_tracked") > 0).join(ok, ["endpoint", "day"], "left")
            .select("day", "endpoint", "n_tracked", n_ok.alias("n_ok"), (n_ok / F.col("n_tracked")).alias("coverage")))


def exact_percentiles(values: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float], coarse: int) -> DataFrame:
    """Exact, linearly interpolated percentiles of a whole-number column per group, however large the group.

    Equal values are counted first. The counts of steps of ``coarse`` give the step in which each wanted
    rank lies, and only values in these steps are numbered one by one. So a task orders at most the distinct
    steps of a group, or the ``coarse`` values of a step. Columns: keys, ``n`` and ``percentiles`` (an array).
    """
    keys = list(keys)
    counts = (values.groupBy(*keys, F.col(value).alias("v")).agg(F.count("*").alias("c"))
              .withColumn("step", F.floor(F.col("v") / coarse)))
    upto = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1])
    position = lambda p: F.lit(p) * (F.col("n") - 1)
    ranks = F.array_distinct(F.array(*[f(position(p)).cast("bigint") for p in shares for f in (F.floor, F.ceil)]))
    within = lambda: F.filter("ranks", lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("c")))

    steps = counts.groupBy(*keys, "step").agg(F.sum("c").alias("c"))
    steps = (steps.withColumn("before", F.sum("c").over(upto(*keys, "step")) - F.col("c"))
             .withColumn("n", F.sum("c").over(Window.partitionBy(*keys))).withColumn("ranks", ranks)
             .withColumn("ranks", within()).where(F.size("ranks") > 0)
             .select(*keys, "step", "n", "ranks", F.col("before").alias("step_before")))
    hits = (counts.join(steps, [*keys, "step"])
            .withColumn("before", F.col("step_before") + F.sum("c").over(upto(*keys, "step", "v")) - F.col("c"))
            .select(*keys, "n", "v", F.explode(within()).alias("rank")))
    found = hits.groupBy(*keys, "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))

    def between(p: float):
        low, high = (F.col("at")[f(position(p)).cast("bigint")] for f in (F.floor, F.ceil))
        return low + (high - low) * (position(p) - F.floor(position(p)))

    return found.select(*keys, "n", F.array(*map(between, shares)).alias("percentiles"))


def response_latency_percentiles(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Landing delay of the responses that count, per endpoint and request day: 50th, 95th and 99th percentile."""
    counted = responses.groupBy("seq").agg(F.max("received_at").alias("received_at"))
    delays = requests.join(counted, "seq").select(
        "endpoint", utc_day(F.col("requested_at")).alias("request_day"),
        (F.unix_micros("received_at") - F.unix_micros("requested_at")).alias("delay"))
    found = exact_percentiles(delays, ["endpoint", "request_day"], "delay", (0.5, 0.95, 0.99), 1_000_000)
    seconds = lambda i: F.col("percentiles")[i] / 1_000_000
    return found.select("endpoint", "request_day", F.col("n").alias("n_responses"), seconds(0).alias("p50_seconds"),
                        seconds(1).alias("p95_seconds"), seconds(2).alias("p99_seconds"))


def payload_field_drift(parsed: DataFrame) -> DataFrame:
    """Unmapped field names per endpoint: responses holding each, and the first seq."""
    return (parsed.where((F.col("status") == "ok") & (F.size("unmapped") > 0))
            .select("endpoint", "seq", F.explode("unmapped").alias("field_name"))
            .groupBy("endpoint", "field_name")
            .agg(F.count("*").alias("n_responses"), F.min("seq").alias("first_seq")))


def interval_conflicts(landed: DataFrame, prior: DataFrame) -> DataFrame:
    """Indicator observations stored under more than one interval, with the interval that wins."""
    keys = ["indicator_name", "observation_date"]
    a = landed.where(F.col("observation_date").isNotNull()).select(
        *keys, "interval", "seq", F.lit(True).alias("_landed"))
    b = prior.where(F.col("observation_date").isNotNull()).select(
        *keys, "interval", F.lit(None).cast("bigint").alias("seq"), F.lit(False).alias("_landed"))
    u = a.unionByName(b)
    g = (u.groupBy(*keys)
         .agg(F.array_sort(F.collect_set("interval")).alias("intervals"),
              F.max_by("interval", F.when(F.col("_landed"), F.col("seq"))).alias("_won"),
              F.max(F.when(~F.col("_landed"), F.col("interval"))).alias("_prior")))
    return (g.where(F.size("intervals") > 1)
            .select(*keys, "intervals", F.coalesce("_won", "_prior").alias("winning_interval")))


# Reference SQL (DuckDB) for late arrivals, used by the tests.
LATE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT seq, source_file, received_at FROM api_responses),
j AS (SELECT q.endpoint, CAST(timezone('UTC', q.requested_at) AS DATE) AS request_day,
             (epoch_us(r.received_at) - epoch_us(q.requested_at)) / 1e6 AS d
      FROM r JOIN api_requests q USING (seq))
SELECT endpoint, request_day, count(*) FILTER (WHERE d > 3600) AS n_late, count(*) AS n_responses,
       CAST(floor(max(d)) AS BIGINT) AS max_delay_seconds
FROM j GROUP BY endpoint, request_day HAVING count(*) FILTER (WHERE d > 3600) > 0
"""
