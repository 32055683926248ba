"""Error bounds, sampling rules and table laws of the approximate, sampling and refresh jobs."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeledger.operators import approx, market
from lakeledger.operators import responses as R
from lakeledger.plans import ingest, jobs
from lakeledger.plans.warehouse import Warehouse
from lakeledger.sources.tables import Tables


@pytest.fixture(scope="module")
def clean(spark, sf001):
    run = ingest.IngestRun(spark, Tables(spark, sf001))
    return market.clean_market_data(run.load("stock_prices_raw").result).cache()


def test_approx_distinct_within_five_percent(spark, sf001):
    req = Tables(spark, sf001).api_requests
    exact = {(r.endpoint, r.d): r.n for r in req.groupBy(
        "endpoint", F.to_date("requested_at").alias("d")).agg(
        F.countDistinct(F.upper(F.trim("entity"))).alias("n")).collect()}
    got = {(r.endpoint, r.request_day): r.approx_entities for r in approx.approx_distinct_entities_daily(req).collect()}
    assert got.keys() == exact.keys()
    assert all(v >= 1 and abs(v - exact[k]) <= 0.05 * exact[k] for k, v in got.items())


def test_quantiles_within_rank_error(clean):
    r = market.daily_returns(clean)
    vals = {}
    for row in r.where("daily_return is not null").collect():
        vals.setdefault(row.ticker, []).append(row.daily_return)
    for row in approx.approx_return_quantiles(r).collect():
        xs = sorted(vals[row.ticker])
        n = len(xs)
        assert row.n == n
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_sampled_bars_are_whole_and_seeded(clean):
    counts = Counter(r.ticker for r in clean.collect())
    a = approx.sampled_bar_audit(clean, 7)
    b = approx.sampled_bar_audit(clean, 7)
    rows = a.collect()
    assert Counter(r.ticker for r in rows) == {t: min(20, n) for t, n in counts.items()}
    assert a.exceptAll(clean).count() == 0
    assert {tuple(r) for r in rows} == {tuple(r) for r in b.collect()}
    assert {tuple(r) for r in rows} != {tuple(r) for r in approx.sampled_bar_audit(clean, 8).collect()}


def test_refresh_equals_full_recompute(spark, sf001):
    refreshed = jobs.refresh_changed_entities(spark, sf001)
    after = ingest.IngestRun(spark, Tables(spark, sf001)).load("stock_prices_raw").result
    full = market.monthly_bars(market.clean_market_data(after))
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


def test_history_append_law(spark, sf001):
    warehouse = Warehouse(spark, "history_law")
    t = Tables(spark, sf001)
    flat = R.flatten_daily_prices(ingest.parsed_responses(t)).count()
    prior = t.stock_prices_raw.count()
    first = jobs.append_load_history(spark, sf001, warehouse=warehouse).count()
    second = jobs.append_load_history(spark, sf001, warehouse=warehouse).count()
    assert first == prior + flat and second == prior + 2 * flat


def test_top_movers_and_beta(clean):
    r = market.daily_returns(clean)
    p = r.toPandas().dropna(subset=["daily_return"])
    exp = set()
    for d, g in p.groupby("trade_date"):
        g = g.assign(a=g.daily_return.abs()).sort_values(["a", "ticker"], ascending=[False, True]).head(5)
        exp |= {(d, i + 1, t) for i, t in enumerate(g.ticker)}
    assert {(x.trade_date, x.rank, x.ticker) for x in market.top_movers_per_day(r).collect()} == exp
    m = p.groupby("trade_date").daily_return.mean().rename("m")
    j = p.join(m, on="trade_date")
    betas = {}
    for t, g in j.groupby("ticker"):
        if len(g) >= 60:
            betas[t] = np.cov(g.daily_return, g.m, ddof=0)[0, 1] / np.var(g.m)
    got = {x.ticker: x.beta for x in market.market_beta(r).collect()}
    assert got.keys() == betas.keys() and all(math.isclose(got[t], betas[t], rel_tol=1e-9) for t in got)
