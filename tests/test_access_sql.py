"""Masking, share classes, orphans and entitlements against DuckDB SQL over the same loaded tables."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from lakeledger.operators import access, fundamentals, market, quality
from lakeledger.plans.ingest import IngestRun
from lakeledger.sources.tables import Tables

AS_OF = dt.datetime(2025, 3, 1)
NORM = "upper(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

SQL = {
    "masked_company_view": """
SELECT symbol, company_name, sector, industry, market_capitalization,
  CASE WHEN length(cik) <= 4 THEN cik ELSE repeat('X', length(cik) - 4) || right(cik, 4) END, sha256(cik)
FROM company_overview_raw""",
    "share_class_groups": """
WITH r AS (SELECT * FROM company_overview_raw WHERE cik IS NOT NULL AND cik <> ''),
g AS (SELECT cik, count(DISTINCT symbol) AS n, list_sort(list(DISTINCT symbol)) AS syms FROM r GROUP BY cik
      HAVING count(DISTINCT symbol) >= 2)
SELECT g.cik, g.n, g.syms,
  coalesce((SELECT list_sort(list(DISTINCT company_name)) FROM r WHERE r.cik = g.cik AND company_name IS NOT NULL),
           [])
FROM g""",
    "orphan_references": f"""
WITH ks AS (SELECT DISTINCT {NORM.format('symbol')} AS v FROM company_overview_raw),
kc AS (SELECT DISTINCT cik AS v FROM company_overview_raw WHERE cik IS NOT NULL),
p AS (SELECT {NORM.format('ticker')} AS v FROM stock_prices_raw),
i AS (SELECT {NORM.format('ticker')} AS v FROM income_statement_raw),
f AS (SELECT cik AS v FROM sec_filings)
SELECT 'stock_prices_raw', v, count(*) FROM p WHERE v IS NOT NULL AND v <> '' AND v NOT IN (SELECT v FROM ks WHERE v IS NOT NULL) GROUP BY v
UNION ALL
SELECT 'income_statement_raw', v, count(*) FROM i WHERE v IS NOT NULL AND v <> '' AND v NOT IN (SELECT v FROM ks WHERE v IS NOT NULL) GROUP BY v
UNION ALL
SELECT 'sec_filings', v, count(*) FROM f WHERE v IS NOT NULL AND v <> '' AND v NOT IN (SELECT v FROM kc) GROUP BY v""",
    "entitled_tickers": f"""
WITH g AS (SELECT * FROM access_grants WHERE granted_at <= TIMESTAMPTZ '{AS_OF.isoformat()}+00:00'
           AND (revoked_at IS NULL OR revoked_at > TIMESTAMPTZ '{AS_OF.isoformat()}+00:00'))
SELECT g.grantee, t.symbol, list_sort(list(DISTINCT g.scope_kind))
FROM g JOIN profiles t ON g.scope_kind = 'ALL'
  OR (g.scope_kind = 'TICKER' AND {NORM.format('g.scope_value')} = t.symbol)
  OR (g.scope_kind = 'SECTOR' AND {NORM.format('g.scope_value')} = upper(t.sector))
GROUP BY g.grantee, t.symbol""",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loaded(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    t = Tables(spark, folder)
    run = IngestRun(spark, t, "r1", dt.datetime(2025, 7, 1))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {n: run.load(n).result for n in ("stock_prices_raw", "income_statement_raw", "company_overview_raw")}
    tables["sec_filings"] = t.sec_filings
    tables["access_grants"] = t.access_grants
    st = fundamentals.statement_rows(tables["income_statement_raw"])
    tables["profiles"] = fundamentals.company_profiles(tables["company_overview_raw"], st,
                                                       market.clean_market_data(tables["stock_prices_raw"]))
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{out}/{name}/*.parquet')")
    return spark, out, con


def _spark(spark, out, name):
    read = lambda n: spark.read.parquet(f"{out}/{n}")
    return {
        "masked_company_view": lambda: access.masked_company_view(read("company_overview_raw")),
        "share_class_groups": lambda: fundamentals.share_class_groups(read("company_overview_raw")),
        "orphan_references": lambda: quality.orphan_references(read("stock_prices_raw"), read("income_statement_raw"),
                                                               read("company_overview_raw"), read("sec_filings")),
        "entitled_tickers": lambda: access.entitled_tickers(read("access_grants"), read("profiles"), AS_OF),
    }[name]()


def _rows(rows):
    return sorted((tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(loaded, name):
    spark, out, con = loaded
    assert _rows(_spark(spark, out, name).collect()) == _rows(con.execute(SQL[name]).fetchall())
