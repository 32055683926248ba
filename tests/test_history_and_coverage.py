"""Overview versions, coverage, delays, adjusted returns and payload ratios against plain Python."""

import datetime as dt
import json
import math
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from lakeledger.operators import fundamentals, history, monitoring
from lakeledger.plans import jobs

from test_status_bruteforce import NUMBER, Obj, date_ok, expected, last_per_key, load, text


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def clean(name):
    return None if name is None else name.strip().upper()


def counted_responses(responses):
    best = {}
    for r in responses:
        key = (r["received_at"], r["source_file"])
        if r["seq"] not in best or key > best[r["seq"]][0]:
            best[r["seq"]] = (key, r)
    return {seq: r for seq, (_, r) in best.items()}


# Versions --------------------------------------------------------------------

@pytest.mark.parametrize("rows_per_chunk", [7, 1000])
def test_overview_versions(spark, rows_per_chunk):
    rng = random.Random(rows_per_chunk)
    start = dt.datetime(2025, 1, 1)
    values = [("Bank", None), (" bank ", None), ("Bank", "1"), (None, None)]
    rows = [(rng.choice(["A", "A", "a", "B"]), seq, *rng.choice(values)) for seq in rng.sample(range(1000), 90)]
    overviews = spark.createDataFrame([(*r, None, None, None, dt.date(2024, 1, 1)) for r in rows],
                                      "symbol string, seq bigint, company_name string, cik string, exchange string, "
                                      "sector string, industry string, latest_quarter date")
    requests = spark.createDataFrame([(r[1], start + dt.timedelta(hours=r[1])) for r in rows], "seq bigint, requested_at timestamp")
    versions = []
    for symbol in {r[0] for r in rows}:
        own = []
        for _, seq, *value in sorted(r for r in rows if r[0] == symbol):
            if not own or [clean(v) for v in own[-1][-1]] != [clean(v) for v in value]:
                own.append([symbol, seq, 0, value])
            own[-1][2:] = [own[-1][2] + 1, value]
        ends = [start + dt.timedelta(hours=v[1]) for v in own[1:]] + [None]
        versions += [(s, q, start + dt.timedelta(hours=q), end, n, *v) for (s, q, n, v), end in zip(own, ends)]
    found = history.company_overview_history(overviews, requests, rows_per_chunk).collect()
    assert sorted((tuple(r)[:7] for r in found), key=repr) == sorted(versions, key=repr)


# Coverage and delays -----------------------------------------------------------

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coverage(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    requests, statuses = rows_of(folder, "api_requests"), expected(folder)
    responses = counted_responses(rows_of(folder, "api_responses"))
    since = {}
    for e in rows_of(folder, "tracked_entities"):
        if e["is_active"]:
            endpoints = ["TIME_SERIES_DAILY", "OVERVIEW", "INCOME_STATEMENT"] if e["entity_kind"] == "TICKER" else [e["function_name"]]
            for endpoint in filter(None, endpoints):
                key = (clean(e["entity"]), endpoint)
                since[key] = min(since.get(key, e["added_at"].date()), e["added_at"].date())
    ok = {(clean(q["entity"]), q["endpoint"], responses[q["seq"]]["received_at"].date())
          for q in requests if statuses[q["seq"]][0] == "ok"}
    day, last = (f(q["requested_at"] for q in requests).date() for f in (min, max))
    want = {}
    while day <= last:
        for endpoint in {e for _, e in since}:
            tracked = [k for k, added in since.items() if k[1] == endpoint and added <= day]
            if tracked:
                n_ok = sum((*k, day) in ok for k in tracked)
                want[day, endpoint] = (len(tracked), n_ok, n_ok / len(tracked))
        day += dt.timedelta(1)
    assert {(r.day, r.endpoint): tuple(r)[2:] for r in jobs.entity_coverage_daily(spark, folder).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_delay_percentiles(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    responses = counted_responses(rows_of(folder, "api_responses"))
    delays = defaultdict(list)
    for q in rows_of(folder, "api_requests"):
        if q["seq"] in responses:
            delay = responses[q["seq"]]["received_at"] - q["requested_at"]
            delays[q["endpoint"], q["requested_at"].date()].append(delay.total_seconds())
    found = {(r.endpoint, r.request_day): tuple(r)[2:] for r in jobs.response_latency_percentiles(spark, folder).collect()}
    assert found.keys() == delays.keys()
    for key, values in delays.items():
        values.sort()
        want = [len(values)]
        for p in (.5, .95, .99):
            at = p * (len(values) - 1)
            low, high = values[math.floor(at)], values[math.ceil(at)]
            want.append(low + (high - low) * (at - math.floor(at)))
        assert found[key] == pytest.approx(want)


def test_percentiles_of_crowded_values(spark):
    rng = random.Random(1)
    values = [rng.choice([-5, 3, 3, 3, 1004, 1005, 9999]) for _ in range(501)]
    made = spark.createDataFrame([("g", v) for v in values], "g string, v bigint")
    row = monitoring.exact_percentiles(made, ["g"], "v", (0.0, .25, .5, 1.0), 1000).first()
    ranked = sorted(values)
    assert (row.n, row.percentiles) == (501, [ranked[i] for i in (0, 125, 250, 500)])


# Returns and ratios ---------------------------------------------------------------

ADJUSTED = ("4. close", "7. dividend amount", "8. split coefficient")


def adjusted_bars(body):
    """The bars of a response by day, or none when it can't be loaded."""
    try:
        series = load(body).get("Time Series (Daily)")
    except (ValueError, TypeError, AttributeError):
        return {}
    obj, bars = load(body), {}
    if obj.has("Information") or obj.has("Note") or not isinstance(series, Obj):
        return {}
    for day, bar in last_per_key(series):
        if not isinstance(bar, Obj) or not all(map(bar.has, ADJUSTED)) or (day and date_ok(day) is None):
            return {}
        values = [text(bar.get(f)) for f in ADJUSTED]
        if any(v is not None and not NUMBER.match(v) for v in values):
            return {}
        bars[date_ok(day)] = [None if v is None else float(v) for v in values]
    return bars


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_adjusted_returns(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    bars = {}
    for _, r in sorted(counted_responses(rows_of(folder, "adjusted_price_responses")).items()):
        if r["http_status"] < 400:
            bars |= {(clean(r["entity"]), day): bar for day, bar in adjusted_bars(r["body"]).items() if day}
    want, before = {}, {}
    for (ticker, day), bar in sorted(bars.items()):
        close, dividend, split = bar
        prev = before.get(ticker)
        value = None if None in (*bar, prev) or prev == 0 else split * (close + dividend) / prev - 1
        want[ticker, day] = (*bar, prev, value)
        before[ticker] = close
    found = {(r.ticker, r.trade_date): tuple(r)[2:] for r in jobs.adjusted_daily_returns(spark, folder).collect()}
    assert found.keys() == want.keys() and len(want) > 100
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_a_split_returns_nothing(spark):
    from lakeledger.operators.market import adjusted_daily_returns
    day = dt.date(2025, 1, 2)
    bars = [(1, "a ", day, 10.0, 0.0, 1.0), (1, "A", day + dt.timedelta(5), 5.0, 0.0, 2.0)]
    made = spark.createDataFrame(bars, "seq bigint, ticker string, trade_date date, close_price double, "
                                       "dividend_amount double, split_coefficient double")
    assert [r.adjusted_return for r in adjusted_daily_returns(made).orderBy("trade_date").collect()] == [None, 0.0]


def test_payload_ratios(spark):
    """Payloads made up for the test: text and number values, a repeated name, other case, no object."""
    payloads = {
        "A": '{"BookValue": "4", "DividendPerShare": 0.5, "SharesOutstanding": "10"}',
        "B": '{"BookValue": "9", "BookValue": "-2", "DividendPerShare": "None", "sharesoutstanding": "10"}',
        "C": '["BookValue"]', " d": json.dumps({"BookValue": "2", "SharesOutstanding": "-"})}
    now = dt.datetime(2025, 1, 1)
    overview = spark.createDataFrame([(s, p, now) for s, p in payloads.items()], "symbol string, raw_payload string, loaded_at timestamp")
    close = spark.createDataFrame([(t, now.date(), 8.0) for t in "ABC"], "ticker string, trade_date date, close_price double")
    found = {r.symbol: tuple(r)[1:] for r in fundamentals.payload_valuation_ratios(overview, close).collect()}
    assert found == {"A": (8.0, 4.0, 0.5, 10.0, 2.0, 0.0625, 80.0), "B": (8.0, -2.0, None, None, None, None, None),
                     "C": (8.0, *[None] * 6), "D": (None, 2.0, *[None] * 5)}
