"""Fundamentals and macro queries against DuckDB SQL over the same loaded tables."""

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from lakeledger.operators import fundamentals, macro, market
from lakeledger.plans.ingest import IngestRun
from lakeledger.sources.tables import Tables

STATEMENTS = """
WITH s AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, fiscal_date_ending, report_type
                               ORDER BY loaded_at DESC, raw_payload DESC) AS rn
  FROM income_statement_raw WHERE ticker IS NOT NULL AND fiscal_date_ending IS NOT NULL) WHERE rn = 1)
"""
KEPT = """
WITH k AS (SELECT indicator_name, observation_date, observation_value FROM (
  SELECT *, row_number() OVER (PARTITION BY indicator_name, observation_date
                               ORDER BY loaded_at DESC, observation_value DESC) AS rn
  FROM economic_indicators_raw WHERE observation_date IS NOT NULL AND observation_value IS NOT NULL) WHERE rn = 1)
"""

SQL = {
    "income_margins": STATEMENTS + """
SELECT ticker, fiscal_date_ending, report_type, reported_currency, total_revenue,
  CASE WHEN total_revenue <> 0 THEN CAST(gross_profit AS DOUBLE) / CAST(total_revenue AS DOUBLE) END,
  CASE WHEN total_revenue <> 0 THEN CAST(operating_income AS DOUBLE) / CAST(total_revenue AS DOUBLE) END,
  CASE WHEN total_revenue <> 0 THEN CAST(net_income AS DOUBLE) / CAST(total_revenue AS DOUBLE) END
FROM s""",
    "revenue_growth_yoy": STATEMENTS + """
SELECT c.ticker, c.fiscal_date_ending, c.report_type, c.total_revenue, p.total_revenue,
  CASE WHEN p.total_revenue <> 0 THEN CAST(c.total_revenue AS DOUBLE) / CAST(p.total_revenue AS DOUBLE) - 1 END
FROM s c LEFT JOIN s p ON p.ticker = c.ticker AND p.report_type = c.report_type
  AND p.fiscal_date_ending = last_day(CAST(c.fiscal_date_ending - INTERVAL 12 MONTH AS DATE))""",
    "trailing_twelve_months": STATEMENTS + """
SELECT q.ticker, q.fiscal_date_ending, CAST(count(w.ticker) AS INTEGER),
  CASE WHEN count(w.ticker) = 4 AND count(w.total_revenue) = 4 THEN sum(w.total_revenue) END,
  CASE WHEN count(w.ticker) = 4 AND count(w.net_income) = 4 THEN sum(w.net_income) END
FROM s q CROSS JOIN (VALUES (0), (3), (6), (9)) o(m)
LEFT JOIN s w ON w.report_type = 'QUARTERLY' AND w.ticker = q.ticker
  AND w.fiscal_date_ending = last_day(CAST(q.fiscal_date_ending - to_months(o.m) AS DATE))
WHERE q.report_type = 'QUARTERLY' GROUP BY q.ticker, q.fiscal_date_ending""",
    "quarterly_annual_reconciliation": STATEMENTS + """
, r AS (
SELECT a.ticker, a.fiscal_date_ending, a.total_revenue AS annual_revenue, CAST(count(w.ticker) AS INTEGER) AS n,
  CASE WHEN count(w.ticker) = 4 AND count(w.total_revenue) = 4 THEN sum(w.total_revenue) END AS qs
FROM s a CROSS JOIN (VALUES (0), (3), (6), (9)) o(m)
LEFT JOIN s w ON w.report_type = 'QUARTERLY' AND w.ticker = a.ticker
  AND w.fiscal_date_ending = last_day(CAST(a.fiscal_date_ending - to_months(o.m) AS DATE))
WHERE a.report_type = 'ANNUAL' GROUP BY a.ticker, a.fiscal_date_ending, a.total_revenue)
SELECT ticker, fiscal_date_ending, n, annual_revenue, qs, annual_revenue - qs, annual_revenue - qs = 0 FROM r""",
    "indicator_yoy_change": KEPT + """
SELECT c.indicator_name, c.observation_date, c.observation_value, p.observation_value,
  CASE WHEN p.observation_value <> 0 THEN c.observation_value / p.observation_value - 1 END,
  c.observation_value - p.observation_value
FROM k c LEFT JOIN k p ON p.indicator_name = c.indicator_name
  AND day(CAST(c.observation_date - INTERVAL 12 MONTH AS DATE)) = day(c.observation_date)
  AND p.observation_date = CAST(c.observation_date - INTERVAL 12 MONTH AS DATE)""",
    "prices_with_macro_asof": KEPT + """
SELECT b.ticker, b.trade_date, b.close_price, c.observation_date, c.observation_value,
       u.observation_date, u.observation_value
FROM clean b
ASOF LEFT JOIN (SELECT * FROM k WHERE indicator_name = 'CPI') c ON b.trade_date >= c.observation_date
ASOF LEFT JOIN (SELECT * FROM k WHERE indicator_name = 'UNEMPLOYMENT_RATE') u ON b.trade_date >= u.observation_date""",
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loaded(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    run = IngestRun(spark, Tables(spark, folder), "r1", dt.datetime(2025, 7, 1))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {t: run.load(t).result for t in ("stock_prices_raw", "income_statement_raw", "economic_indicators_raw")}
    tables["clean"] = market.clean_market_data(tables["stock_prices_raw"])
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}")
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{out}/{name}/*.parquet')")
    return spark, out, con


def _spark_result(spark, out, name):
    read = lambda n: spark.read.parquet(f"{out}/{n}")
    st = fundamentals.statement_rows(read("income_statement_raw"))
    kept = macro.kept_observations(read("economic_indicators_raw"))
    return {
        "income_margins": lambda: fundamentals.income_margins(st),
        "revenue_growth_yoy": lambda: fundamentals.revenue_growth_yoy(st),
        "trailing_twelve_months": lambda: fundamentals.trailing_twelve_months(st),
        "quarterly_annual_reconciliation": lambda: fundamentals.quarterly_annual_reconciliation(st),
        "indicator_yoy_change": lambda: macro.indicator_yoy_change(kept),
        "prices_with_macro_asof": lambda: macro.prices_with_macro_asof(read("clean"), kept),
    }[name]()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(loaded, name):
    spark, out, con = loaded
    expected = con.execute(SQL[name]).fetchall()
    got = [tuple(r) for r in _spark_result(spark, out, name).collect()]
    assert len(got) > 0
    assert _rows(got) == _rows(expected)
