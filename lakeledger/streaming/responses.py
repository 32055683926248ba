"""Structured Streaming over landed responses.

Responses land as Parquet files in a landing folder; each query reads them
with ``readStream`` and the declared response schema, keeps its progress in a
checkpoint folder and can be stopped and restarted without losing or
repeating a response. ``drain`` runs a query until everything landed so far
is processed (``availableNow``).

* ``response_counts_stream``: hourly event-time windows per endpoint with a
  seven-day watermark; exact copies are dropped within the watermark.
* ``latest_close_stream``: each ticker's latest trading day and the close of
  the highest seq holding it, kept in a per-ticker state table.
* ``ingest_stream``: each micro-batch advances the per-seq counted-attempt
  state, parses only the seqs whose counted attempt changed and re-resolves
  only the keys their rows touch, so the final tables equal one batch load of
  everything landed, whatever the arrival order and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger import schemas
from lakeledger.operators import responses as R
from lakeledger.operators.upsert import last_wins
from lakeledger.plans.store import TableStore
from lakeledger.sources.landing import landed_responses

LATE_SECONDS = 3600
WATERMARK = "7 days"


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.API_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def drain(query) -> None:
    query.awaitTermination()


def response_counts_stream(spark: SparkSession, landing: str, requests: DataFrame, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None):
    """Start the hourly response-count stream writing finished windows to Parquet at ``out``.

    Event time is the request time, so the stream joins the (static) request
    table by seq first. Append mode emits a window once the watermark, seven
    days behind the largest event time seen, has passed its end.
    """
    r = read_landing(spark, landing, max_files_per_trigger)
    j = r.join(requests.select("seq", "endpoint", "requested_at"), "seq")
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")) > F.lit(LATE_SECONDS * 1_000_000)
    counted = (j.withWatermark("requested_at", WATERMARK)
               .dropDuplicatesWithinWatermark(["seq", "source_file"])
               .groupBy("endpoint", F.window("requested_at", "1 hour").alias("w"))
               .agg(F.count("*").alias("n_responses"),
                    F.count_if(F.col("http_status") >= 400).alias("n_failed"),
                    F.count_if(late).alias("n_late"))
               .select("endpoint", F.col("w.start").alias("window_start"), "n_responses", "n_failed", "n_late"))
    return (counted.writeStream.outputMode("append").format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def open_window_counts(spark: SparkSession, landing: str, requests: DataFrame) -> DataFrame:
    """Counts of the windows the watermark has not closed yet (read as a batch).

    Together with the finished windows of ``response_counts_stream`` this gives
    the full count once the stream is drained.
    """
    r = spark.read.schema(schemas.API_RESPONSES).parquet(landing).dropDuplicates(["seq", "source_file"])
    j = r.join(requests.select("seq", "endpoint", "requested_at"), "seq")
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")) > F.lit(LATE_SECONDS * 1_000_000)
    return (j.groupBy("endpoint", F.date_trunc("hour", "requested_at").alias("window_start"))
            .agg(F.count("*").alias("n_responses"), F.count_if(F.col("http_status") >= 400).alias("n_failed"),
                 F.count_if(late).alias("n_late")))


def advance_counted(batch: DataFrame, requests: DataFrame, counted_before: DataFrame | None):
    """Fold a micro-batch of responses into the per-seq counted-attempt state.

    Returns ``(changed, counted)``: the responses (with bodies) that became
    the counted attempt of their seq in this batch, staged, and the new state
    (seq, received_at, source_file). Responses of unknown seqs are ignored.
    """
    from lakeledger.plans.store import stage
    known = batch.join(requests.select("seq"), "seq", "left_semi")
    best = (known.groupBy("seq")
            .agg(F.max_by(F.struct("http_status", "body", "received_at", "source_file"),
                          F.struct("received_at", "source_file")).alias("r"))
            .select("seq", "r.*"))
    if counted_before is not None:
        old = counted_before.select("seq", F.struct("received_at", "source_file").alias("_old"))
        best = (best.join(old, "seq", "left")
                .where(F.col("_old").isNull() | (F.struct("received_at", "source_file") > F.col("_old")))
                .drop("_old"))
    changed = stage(best, "stream_changed")
    counted = changed.select("seq", "received_at", "source_file")
    if counted_before is not None:
        counted = counted_before.join(changed.select("seq"), "seq", "left_anti").unionByName(counted)
    return changed, counted


def _snapshot(store: TableStore, table: str, tag: str | None) -> DataFrame | None:
    return store.published(table, tag) if tag and store.is_published(table, tag) else None


def latest_close_stream(spark: SparkSession, landing: str, requests: DataFrame, store: TableStore,
                        checkpoint: str, max_files_per_trigger: int | None = None):
    """Maintain ``latest_close`` (ticker, last_trade_date, last_close, seq) from the response stream.

    Each micro-batch folds its responses into the per-seq counted-attempt
    state, parses only the seqs whose counted attempt changed, swaps their bar
    candidates (ticker, trade_date, seq, close) and recomputes the tickers
    those candidates touch: per day the highest seq wins, per ticker the
    latest day. A superseded attempt therefore also retracts its bars.
    Snapshot N is derived from snapshot N-1, so a replayed batch is applied once.
    """
    req = requests.select("seq", "run_id", "endpoint", "entity", "interval", "output_size", "requested_at")

    def merge(batch: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        if store.is_published("latest_close_batches", tag):
            return
        prev = store.latest_run("latest_close_batches")
        changed, counted = advance_counted(batch, req, _snapshot(store, "latest_close_counted", prev))
        landed = req.join(changed, "seq").withColumn("attempts", F.lit(1).cast("bigint"))
        fresh = (R.flatten_daily_prices(_materialize(R.parse_responses(landed)))
                 .where(F.col("trade_date").isNotNull()).select("seq", "ticker", "trade_date", "close_price"))
        before = _snapshot(store, "latest_close_candidates", prev)
        seqs = changed.select("seq")
        dropped = before.join(seqs, "seq", "left_semi") if before is not None else fresh.limit(0)
        cands = fresh if before is None else before.join(seqs, "seq", "left_anti").unionByName(fresh)
        cands = store.publish("latest_close_candidates", tag, cands)
        touched = fresh.select("ticker").unionByName(dropped.select("ticker")).distinct()
        days = last_wins(cands.join(touched, "ticker", "left_semi"), ["ticker", "trade_date"])
        latest = (days.groupBy("ticker")
                  .agg(F.max_by(F.struct("trade_date", "close_price", "seq"), "trade_date").alias("b"))
                  .select("ticker", F.col("b.trade_date").alias("last_trade_date"),
                          F.col("b.close_price").alias("last_close"), F.col("b.seq").alias("seq")))
        state_before = _snapshot(store, "latest_close", prev)
        state = latest if state_before is None else \
            state_before.join(touched, "ticker", "left_anti").unionByName(latest)
        store.publish("latest_close", tag, state)
        store.publish("latest_close_counted", tag, counted)
        store.publish("latest_close_batches", tag, spark.createDataFrame([(batch_id,)], "batch_id bigint"))

    return (read_landing(spark, landing, max_files_per_trigger).writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_close(store: TableStore) -> DataFrame | None:
    """The per-ticker latest-close table after the latest completed micro-batch."""
    tag = store.latest_run("latest_close_batches")
    return store.published("latest_close", tag) if tag else None


def _materialize(df: DataFrame) -> DataFrame:
    from lakeledger.plans.store import stage
    return stage(df, "stream_parsed")


def ingest_stream(spark: SparkSession, landing: str, tables, store: TableStore, checkpoint: str,
                  run_id: str, loaded_at, max_files_per_trigger: int | None = None):
    """Continuously and incrementally ingest landed responses into the four raw tables.

    State, versioned per micro-batch in ``store`` (snapshot N is derived from
    snapshot N-1 only, so a batch replayed after a restart recomputes exactly
    the tables it had not yet published and is applied once):

    * ``stream_counted``: per seq, the attempt that counts so far (seq,
      received_at, source_file) -- small, no bodies;
    * ``candidates_<table>``: typed rows of ok counted responses with their seq;
    * the four output tables.

    A batch parses only the seqs whose counted attempt changed (a later
    attempt supersedes an earlier one), swaps their candidate rows, and
    re-resolves only the keys those rows touch: untouched output rows are
    carried over, touched keys are rebuilt from the prior table and the
    winning candidates (highest seq), so a late lower seq never overwrites a
    key won by a higher one. Statuses and rejects of the parsed seqs are
    published per batch, and the duplicate-key guard runs on the touched keys.
    """
    from lakeledger.operators.quality import duplicate_keys
    from lakeledger.operators.upsert import upsert
    from lakeledger.plans.ingest import candidate_rows, stamp
    from lakeledger.plans.store import stage

    requests = tables.api_requests.select("seq", "run_id", "endpoint", "entity", "interval", "output_size",
                                          "requested_at")

    def snapshot(table: str, tag: str | None) -> DataFrame | None:
        return store.published(table, tag) if tag and store.is_published(table, tag) else None

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        if store.is_published("stream_batches", tag):
            return
        prev = store.latest_run("stream_batches")
        changed, counted = advance_counted(batch, requests, snapshot("stream_counted", prev))
        landed = requests.join(changed, "seq").withColumn("attempts", F.lit(1).cast("bigint"))
        parsed = stage(R.parse_responses(landed), "stream_parsed")
        changed_seqs = changed.select("seq")
        for table, keys in schemas.TARGET_KEYS.items():
            keys = list(keys)
            fresh = candidate_rows(parsed, table)
            before = snapshot(f"candidates_{table}", prev)
            if before is None:
                cands, dropped = fresh, fresh.limit(0)
            else:
                dropped = before.join(changed_seqs, "seq", "left_semi")
                cands = before.join(changed_seqs, "seq", "left_anti").unionByName(fresh)
            cands = store.publish(f"candidates_{table}", tag, cands)
            touched = stage(fresh.select(*keys).unionByName(dropped.select(*keys)).distinct(), f"touched-{table}")
            winners = last_wins(cands.join(touched, keys, "left_semi"), keys)
            prior = tables.get(table)
            out_before = snapshot(table, prev)
            if out_before is None:
                out_before = prior
            rebuilt = upsert(prior.join(touched, keys, "left_semi"), stamp(winners, table, run_id, loaded_at), keys)
            carried = out_before.join(touched, keys, "left_anti")
            out = store.publish(table, tag, carried.unionByName(rebuilt).select(*prior.columns))
            store.publish(f"guard_{table}", tag,
                          duplicate_keys(out.join(touched, keys, "left_semi"), keys, table))
        store.publish("stream_counted", tag, counted)
        store.publish("response_status", tag, R.response_status(parsed))
        store.publish("rejected_rows", tag, R.rejected_rows(parsed))
        store.publish("stream_batches", tag, spark.createDataFrame([(batch_id,)], "batch_id bigint"))

    return (read_landing(spark, landing, max_files_per_trigger).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_table(spark: SparkSession, store: TableStore, table: str) -> DataFrame | None:
    """The version of ``table`` published by the latest completed micro-batch of ``ingest_stream``."""
    tag = store.latest_run("stream_batches")
    return store.published(table, tag) if tag else None
