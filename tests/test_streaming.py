"""Streams over responses landing in several files equal the batch results, across a restart."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeledger.operators import market
from lakeledger.operators import responses as R
from lakeledger.plans import jobs
from lakeledger.plans.ingest import IngestRun
from lakeledger.plans.store import TableStore
from lakeledger.sources.tables import Tables
from lakeledger.streaming import responses as S


@pytest.fixture(scope="module")
def landing(spark, sf001):
    """The sf0.01 responses written as four files in arrival (received_at) order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    r = Tables(spark, sf001).api_responses.withColumn(
        "_part", F.ntile(4).over(Window.orderBy("received_at")))
    for i in range(1, 5):
        r.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def test_latest_close_stream_equals_batch(spark, sf001, landing):
    t = Tables(spark, sf001)
    store = TableStore(spark)
    ckpt = f"{store.root}/_checkpoint"
    first = S.latest_close_stream(spark, f"{landing}/part[12]", t.api_requests, store, ckpt, 1)
    S.drain(first)
    S.drain(S.latest_close_stream(spark, f"{landing}/part*", t.api_requests, store, ckpt, 1))
    got = {(r.ticker, r.last_trade_date, r.last_close, r.seq) for r in S.latest_close(store).collect()}
    lrw = market.last_response_wins(R.flatten_daily_prices(jobs._parsed(spark, sf001)))
    best = lrw.groupBy("ticker").agg(F.max_by(F.struct("trade_date", "close_price", "seq"), "trade_date").alias("b"))
    exp = {(r.ticker, r.b.trade_date, r.b.close_price, r.b.seq) for r in best.collect()}
    assert got == exp


def test_response_counts_stream_equals_batch(spark, sf001, landing):
    t = Tables(spark, sf001)
    root = TableStore(spark).root
    S.drain(S.response_counts_stream(spark, f"{landing}/part*", t.api_requests, f"{root}/w", f"{root}/c", 1))
    finished = spark.read.parquet(f"{root}/w")
    still_open = S.open_window_counts(spark, f"{landing}/part*", t.api_requests).join(
        finished.select("endpoint", "window_start"), ["endpoint", "window_start"], "left_anti")
    got = {tuple(r) for r in finished.unionByName(still_open).collect()}
    exp = {tuple(r) for r in S.open_window_counts(spark, f"{landing}/part*", t.api_requests).collect()}
    assert got == exp


def test_ingest_stream_equals_batch_load(spark, sf001, landing):
    t = Tables(spark, sf001)
    store = TableStore(spark)
    loaded_at = dt.datetime(2025, 7, 1)
    S.drain(S.ingest_stream(spark, f"{landing}/part*", t, store, f"{store.root}/_c", "r1", loaded_at, 2))
    streamed = S.stream_table(spark, store, "stock_prices_raw")
    batch = IngestRun(spark, t, "r1", loaded_at).load("stock_prices_raw").result
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_ingest_stream_out_of_order_with_restart_equals_batch(spark, sf001):
    """Files land newest first, and the stream stops after two of them and restarts."""
    t = Tables(spark, sf001)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    r = t.api_responses.withColumn("_part", F.ntile(4).over(Window.orderBy("received_at")))
    for i in range(4, 0, -1):
        r.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    store = TableStore(spark)
    loaded_at = dt.datetime(2025, 7, 1)
    S.drain(S.ingest_stream(spark, f"{folder}/part[34]", t, store, f"{store.root}/_c", "r1", loaded_at, 1))
    S.drain(S.ingest_stream(spark, f"{folder}/part*", t, store, f"{store.root}/_c", "r1", loaded_at, 1))
    run = IngestRun(spark, t, "r1", loaded_at)
    for table in ("stock_prices_raw", "company_overview_raw", "income_statement_raw", "economic_indicators_raw"):
        streamed = S.stream_table(spark, store, table)
        batch = run.load(table).result
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0, table


def test_latest_close_retracts_a_superseded_attempt(spark):
    """Seq 2 first lands ok with a newer bar, then a later failed attempt supersedes it."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2024, 1, 5, 12)
    req = spark.createDataFrame(
        [(1, "r", "TIME_SERIES_DAILY", "AAA", None, "compact", t0), (2, "r", "TIME_SERIES_DAILY", "AAA", None,
                                                                   "compact", t0 + dt.timedelta(hours=1))],
        "seq bigint, run_id string, endpoint string, entity string, interval string, output_size string, "
        "requested_at timestamp")
    bar = '{"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "%s", "5. volume": "10"}'
    body1 = '{"Time Series (Daily)": {"2024-01-04": %s}}' % (bar % "1.5")
    body2 = '{"Time Series (Daily)": {"2024-01-05": %s, "2024-01-04": %s}}' % (bar % "1.8", bar % "1.6")
    schema = "seq bigint, http_status int, body string, received_at timestamp, source_file string"
    spark.createDataFrame([(1, 200, body1, t0, "a1"), (2, 200, body2, t0 + dt.timedelta(hours=1), "b1")],
                          schema).coalesce(1).write.parquet(f"{folder}/part1")
    spark.createDataFrame([(2, 503, "", t0 + dt.timedelta(hours=2), "b2")], schema).coalesce(1) \
        .write.parquet(f"{folder}/part2")
    store = TableStore(spark)
    S.drain(S.latest_close_stream(spark, f"{folder}/part1", req, store, f"{store.root}/_c", 1))
    assert [tuple(r) for r in S.latest_close(store).collect()] == [("AAA", dt.date(2024, 1, 5), 1.8, 2)]
    S.drain(S.latest_close_stream(spark, f"{folder}/part*", req, store, f"{store.root}/_c", 1))
    assert [tuple(r) for r in S.latest_close(store).collect()] == [("AAA", dt.date(2024, 1, 4), 1.5, 1)]
