"""Loads, repairs and refreshes of lasting tables. All landed responses and rows are made up for the test."""

import datetime as dt
import json
import os

import pytest
from pyspark.errors import AnalysisException

from lakeledger import schemas
from lakeledger.operators import quality
from lakeledger.plans import jobs, refresh
from lakeledger.plans.ingest import IngestRun, ingest_table
from lakeledger.plans.warehouse import Warehouse
from lakeledger.sources.tables import Tables

from test_repeated_loads import _write

NOW = dt.datetime(2025, 3, 1, 12)
PRICES = "stock_prices_raw"


def bar(close):
    return {"1. open": "1", "2. high": "9", "3. low": "1", "4. close": str(close), "5. volume": "10"}


def land(folder, seq, days, ticker="AAA", at=NOW, keep=True):
    """Add a request and its response with closes by day."""
    _write(folder, "api_requests", [dict(seq=seq, run_id="r", endpoint="TIME_SERIES_DAILY", entity=ticker,
                                         output_size="compact", requested_at=at)], keep)
    body = json.dumps({"Time Series (Daily)": {day: bar(close) for day, close in days.items()}})
    _write(folder, "api_responses", [dict(seq=seq, http_status=200, body=body, received_at=at, source_file=f"f{seq}")], keep)


@pytest.fixture
def folder(tmp_path):
    stored = dict(source_system="S", endpoint_name="E", ingestion_id="old", loaded_at=NOW - dt.timedelta(300), volume=1)
    day = dt.date(2024, 1, 5)
    rows = [stored | dict(ticker="AAA", trade_date=day, close_price=1.0), stored | dict(ticker="AAA", trade_date=None),
            stored | dict(ticker="TWO", trade_date=day, close_price=2.0),
            stored | dict(ticker="TWO", trade_date=day, close_price=3.0, loaded_at=NOW)]
    _write(str(tmp_path), PRICES, rows)
    for name in ("company_overview_raw", "income_statement_raw", "economic_indicators_raw", "sec_filings"):
        _write(str(tmp_path), name, [])
    return str(tmp_path)


def closes(df):
    return sorted((r.ticker, str(r.trade_date), r.close_price) for r in df.collect() if r.trade_date)


def files(warehouse, table):
    root = f"{warehouse.root}/{table}".removeprefix("file:")
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_a_load_keeps_earlier_rows_and_untouched_files(spark, folder):
    land(folder, 1, {"2025-02-27": 4, "2025-03-03": 5})
    assert len(closes(jobs.ingest_stock_prices(spark, folder))) == 5
    warehouse = Warehouse.for_folder(spark, folder)
    before = files(warehouse, PRICES)
    land(folder, 2, {"2025-03-03": 6, "2025-03-04": 7}, keep=False)  # the first response is no longer in the folder
    assert closes(jobs.ingest_stock_prices(spark, folder)) == [
        ("AAA", "2024-01-05", 1.0), ("AAA", "2025-02-27", 4.0), ("AAA", "2025-03-03", 6.0), ("AAA", "2025-03-04", 7.0),
        ("TWO", "2024-01-05", 2.0), ("TWO", "2024-01-05", 3.0)]
    kept = {f: t for f, t in before.items() if "part=2025-03" not in f}
    assert len(kept) == 3 and kept.items() <= files(warehouse, PRICES).items()


def test_a_response_that_lands_late_is_loaded(spark, folder):
    land(folder, 1, {"2025-03-03": 5})
    jobs.ingest_stock_prices(spark, folder)
    land(folder, 2, {"2025-03-04": 6}, at=NOW - dt.timedelta(1))
    assert ("AAA", "2025-03-04", 6.0) in closes(jobs.ingest_stock_prices(spark, folder))


def test_new_duplicate_keys_are_reported_and_not_published(spark, folder):
    land(folder, 1, {"2025-03-03": 5})
    run = IngestRun(spark, Tables(spark, folder), warehouse=Warehouse(spark, "guarded"))
    before = closes(run.current(PRICES))
    row = run.current(PRICES).where("ticker = 'AAA' AND trade_date IS NOT NULL").withColumn("ticker", run.current(PRICES).ticker.substr(1, 1))
    load = run.apply(PRICES, row.union(row))
    assert not load.published and load.new_duplicate_keys == 1
    assert load.duplicates == [{"key_json": '["A","2024-01-05"]', "n": 2}]
    assert closes(run.warehouse.read(PRICES)) == before
    load = run.load(PRICES)
    assert load.published and load.duplicates == [{"key_json": '["TWO","2024-01-05"]', "n": 2}]


def test_tables_are_found_without_their_catalog_entry(spark, folder):
    land(folder, 1, {"2025-03-03": 5})
    warehouse = Warehouse(spark, "forgotten")
    expected = closes(ingest_table(spark, folder, PRICES, warehouse=warehouse))
    spark.sql(f"DROP TABLE forgotten.{PRICES}")
    assert closes(warehouse.read(PRICES)) == expected
    spark.sql(f"DROP TABLE forgotten.{PRICES}")
    land(folder, 2, {"2025-04-03": 6})
    assert closes(ingest_table(spark, folder, PRICES, warehouse=warehouse)) == sorted([*expected, ("AAA", "2025-04-03", 6.0)])


def test_append_adds_rows_again(spark):
    warehouse = Warehouse(spark, "appended")
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id int, name string")
    assert [warehouse.append("anything", rows), warehouse.append("anything", rows.select("name", "id"))] == [3, 3]
    assert sorted(map(repr, warehouse.read("anything").collect())) == sorted(map(repr, rows.union(rows).collect()))
    with pytest.raises(AnalysisException):
        warehouse.append("anything", rows.withColumn("more", rows.id))
    assert warehouse.read("anything").count() == 6


def test_statements_change_the_warehouse_only(spark, folder):
    count = "SELECT count(*) n FROM stock_prices_raw"
    out = jobs.ad_hoc_statement(spark, folder, [
        "CREATE TABLE copy USING parquet AS SELECT * FROM stock_prices_raw", "INSERT INTO stock_prices_raw SELECT * FROM copy",
        "DROP TABLE copy", count])
    assert out.first().n == 8 and jobs.ad_hoc_sql(spark, folder, count).first().n == 8
    assert Tables(spark, folder).stock_prices_raw.count() == 4


def test_repair_leaves_complete_single_keys(spark, folder):
    warehouse = Warehouse.for_folder(spark, folder)
    jobs.append_raw_tables(spark, folder, "", warehouse)
    jobs.append_raw_tables(spark, folder, "", warehouse)  # every row is there twice
    before = warehouse.read(PRICES).count()
    report = {r.key_json: tuple(r)[2:] for r in jobs.repair_raw_tables(spark, folder, warehouse).collect()}
    old = NOW - dt.timedelta(300)
    assert report == {'["AAA",null]': ("null_key", 2, None), '["AAA","2024-01-05"]': ("duplicate_key", 1, old),
                      '["TWO","2024-01-05"]': ("duplicate_key", 3, NOW)}
    assert closes(warehouse.read(PRICES)) == [("AAA", "2024-01-05", 1.0), ("TWO", "2024-01-05", 3.0)]
    assert warehouse.read(PRICES).count() + warehouse.read(f"{PRICES}_quarantine").count() == before == 8
    assert quality.duplicate_key_guard({t: warehouse.read(t) for t in schemas.TARGET_KEYS}).isEmpty()
    assert jobs.repair_raw_tables(spark, folder, warehouse).isEmpty()


def test_a_stopped_refresh_goes_on(spark, sf001, monkeypatch):
    warehouse = Warehouse(spark, "refreshed")
    built = []

    def watched(stop_at):
        def wrap(step):
            def build(w):
                built.append(step.table)
                if step.table == stop_at:
                    raise RuntimeError("stopped")
                return step.build(w)
            return step._replace(build=build)
        return lambda embed: [wrap(s) for s in steps(embed)]

    steps = refresh.derived_tables
    embed = lambda texts: [[len(t), 1.0] for t in texts]
    monkeypatch.setattr(refresh, "derived_tables", watched("company_profiles"))
    with pytest.raises(RuntimeError):
        refresh.refresh_warehouse(spark, sf001, embed=embed, warehouse=warehouse)
    monkeypatch.setattr(refresh, "derived_tables", watched(None))
    first = refresh.refresh_warehouse(spark, sf001, embed=embed, warehouse=warehouse).collect()
    assert built == ["market_data", "sec_filings", "financial_metrics", "company_profiles", "company_profiles", "document_embeddings"]
    assert refresh.refresh_warehouse(spark, sf001, embed=embed, warehouse=warehouse).collect() == first
    assert len(built) == 6 and len(first) == 10
    rows = {r.table_name: r.n_rows for r in first}
    assert rows[PRICES] == ingest_table(spark, sf001, PRICES, warehouse=Warehouse(spark, "alone")).count()
    assert rows["company_profiles"] == jobs.company_profiles(spark, sf001).count()
    vectors = warehouse.read("document_embeddings").collect()
    assert len(vectors) == rows["document_embeddings"] and all(r.embedding == [len(r.chunk_text), 1.0] for r in vectors)
