"""Daily-bar analytics against brute-force pandas versions on small built bars."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from lakeledger.operators import market

D0 = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def bars(spark):
    rng = np.random.default_rng(7)
    rows = []
    for t, n in (("AAA", 70), ("BBB", 45), ("CCC", 3)):
        price = 100.0
        for i in range(n):
            if t == "BBB" and i % 9 == 4:
                continue
            price *= 1 + rng.normal(0, 0.02)
            vol = int(rng.integers(1000, 2000)) * (50 if i == 40 else 1)
            c = round(price, 2)
            rows.append((t, D0 + dt.timedelta(days=i), c, c + 1, c - 1, c, vol))
    return spark.createDataFrame(rows, "ticker string, trade_date date, open_price double, high_price double, "
                                       "low_price double, close_price double, volume bigint")


def _pdf(df):
    return df.toPandas().sort_values(["ticker", "trade_date"]).reset_index(drop=True)


def test_returns_and_moving_averages(bars):
    p = _pdf(bars)
    p["prev"] = p.groupby("ticker")["close_price"].shift(1)
    p["ret"] = p["close_price"] / p["prev"] - 1
    p["sma20"] = p.groupby("ticker")["close_price"].transform(lambda s: s.rolling(20).mean())
    got_r = _pdf(market.daily_returns(bars))
    got_m = _pdf(market.moving_averages(bars))
    assert np.allclose(got_r["daily_return"].fillna(-9), p["ret"].fillna(-9))
    assert np.allclose(got_m["sma_20"].astype(float).fillna(-9), p["sma20"].fillna(-9))


def test_rolling_volatility(bars):
    r = market.daily_returns(bars)
    p = _pdf(r)
    exp = p.groupby("ticker")["daily_return"].transform(lambda s: s.rolling(20, min_periods=20).std(ddof=1))
    got = _pdf(market.rolling_volatility(r))
    assert np.allclose(got["vol_20"].astype(float).fillna(-9), exp.fillna(-9))
    assert np.allclose(got["annualized_vol"].astype(float).fillna(-9),
                       (exp * math.sqrt(252)).fillna(-9))


def test_monthly_bars(bars):
    p = _pdf(bars)
    p["month_start"] = p["trade_date"].map(lambda d: d.replace(day=1))
    exp = p.groupby(["ticker", "month_start"]).agg(open_price=("open_price", "first"), high_price=("high_price", "max"),
                                                   low_price=("low_price", "min"), close_price=("close_price", "last"),
                                                   volume=("volume", "sum"), n_days=("volume", "size")).reset_index()
    got = market.monthly_bars(bars).toPandas().sort_values(["ticker", "month_start"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got[exp.columns].astype(exp.dtypes.to_dict()), exp, check_dtype=False)


def test_max_drawdown(bars):
    p = _pdf(bars)
    out = {}
    for t, g in p.groupby("ticker"):
        peak = g["close_price"].cummax()
        dd = 1 - g["close_price"] / peak
        m = dd.max()
        trough_i = dd[dd == m].index[0]
        pk = peak[trough_i]
        peak_date = g.loc[(g.index <= trough_i) & (g["close_price"] == pk), "trade_date"].min()
        out[t] = (m, peak_date, g.loc[trough_i, "trade_date"])
    got = {r.ticker: (r.max_drawdown, r.peak_date, r.trough_date) for r in market.max_drawdown(bars).collect()}
    assert got.keys() == out.keys()
    for t in out:
        assert got[t][0] == pytest.approx(out[t][0]) and got[t][1:] == out[t][1:]


def test_trading_day_gaps(bars):
    p = _pdf(bars)
    days = sorted(set(p["trade_date"]))
    exp = set()
    for t, g in p.groupby("ticker"):
        have = set(g["trade_date"])
        for d in days:
            if g["trade_date"].min() < d < g["trade_date"].max() and d not in have:
                exp.add((t, d))
    got = {(r.ticker, r.missing_date) for r in market.trading_day_gaps(bars).collect()}
    assert got == exp and len(exp) > 0


def test_volume_anomalies_flag_the_spike(bars):
    got = market.volume_anomalies(bars).collect()
    assert ("AAA", D0 + dt.timedelta(days=40)) in {(r.ticker, r.trade_date) for r in got}
    assert all(r.z_score > 3 for r in got)


def test_clean_market_data_rules(spark):
    rows = [(" aaa", D0, 1.0, 2.0, 0.5, 1.5, 10, dt.datetime(2024, 1, 2)),
            ("AAA", D0, 1.0, 2.0, 0.5, 1.7, 10, dt.datetime(2024, 1, 1)),
            ("BBB", D0, 1.0, 2.0, 0.5, 3.0, 10, dt.datetime(2024, 1, 1)),
            ("CCC", D0, None, None, None, 5.0, None, dt.datetime(2024, 1, 1)),
            ("DDD", D0, 1.0, 2.0, 0.5, None, 1, dt.datetime(2024, 1, 1)),
            ("EEE", None, 1.0, 2.0, 0.5, 1.0, 1, dt.datetime(2024, 1, 1)),
            ("FFF", D0, 1.0, 2.0, 0.5, 1.0, -1, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, open_price double, high_price double, "
                                     "low_price double, close_price double, volume bigint, loaded_at timestamp")
    got = {r.ticker: r.close_price for r in market.clean_market_data(df).collect()}
    assert got == {"AAA": 1.5, "CCC": 5.0}
