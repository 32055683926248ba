"""Spark queries against their DuckDB reference SQL over the same Parquet tables."""

import os

import duckdb
import pytest

from lakeledger.operators import filings, monitoring, quality
from lakeledger.plans import jobs
from lakeledger.sources import landing

TABLES = ["api_requests", "api_responses", "tracked_entities", "stock_prices_raw", "company_overview_raw",
          "income_statement_raw", "economic_indicators_raw", "sec_filings", "access_grants"]

PAIRS = {
    "request_manifest": (jobs.request_manifest, landing.REQUEST_MANIFEST_SQL),
    "landed_responses": (jobs.landed_responses, landing.LANDED_RESPONSES_SQL),
    "duplicate_key_guard": (jobs.duplicate_key_guard, quality.DUPLICATE_KEY_GUARD_SQL),
    "duplicate_sample": (jobs.duplicate_sample, quality.DUPLICATE_SAMPLE_SQL),
    "late_arrivals": (jobs.late_arrivals, monitoring.LATE_ARRIVALS_SQL),
    "ingest_filings": (jobs.ingest_filings, filings.INGEST_FILINGS_SQL),
    "filing_refetch_changes": (jobs.filing_refetch_changes, filings.FILING_REFETCH_CHANGES_SQL),
}


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    job, sql = PAIRS[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert _rows(got) == _rows(expected)
