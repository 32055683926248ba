"""The price load against a plain-Python replay: responses applied in seq order onto the prior table."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from lakeledger.plans.ingest import IngestRun, ingest_all_endpoints
from lakeledger.plans.warehouse import Warehouse
from lakeledger.schemas import TARGET_KEYS
from lakeledger.sources.tables import Tables

from test_status_bruteforce import FIELDS, classify, date_ok, last_per_key, load, text

T = dt.datetime(2025, 7, 1)


def replay(folder):
    req = {q["seq"]: q for q in pq.read_table(os.path.join(folder, "api_requests.parquet")).to_pylist()}
    counted = {}
    for r in pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist():
        k = (r["received_at"], r["source_file"])
        if r["seq"] in req and (r["seq"] not in counted or k > counted[r["seq"]][0]):
            counted[r["seq"]] = (k, r)
    winners = {}
    for seq in sorted(counted):
        q, r = req[seq], counted[seq][1]
        if q["endpoint"] != "TIME_SERIES_DAILY":
            continue
        if classify(q["endpoint"], q["entity"], r["http_status"], r["body"], True)[0] != "ok":
            continue
        for k, bar in last_per_key(load(r["body"]).get("Time Series (Daily)")):
            if k == "":
                continue
            num = [None if bar.get(f) is None else float(text(bar.get(f))) for f in FIELDS[:4]]
            winners[(q["entity"], date_ok(k))] = (*num, int(text(bar.get("5. volume"))))
    out = []
    prior = pq.read_table(os.path.join(folder, "stock_prices_raw.parquet")).to_pylist()
    for p in prior:
        key = (p["ticker"], p["trade_date"])
        if key in winners:
            out.append((*key, *winners[key], "r1", "ALPHA_VANTAGE", "TIME_SERIES_DAILY"))
        else:
            out.append((*key, p["open_price"], p["high_price"], p["low_price"], p["close_price"], p["volume"],
                        p["ingestion_id"], p["source_system"], p["endpoint_name"]))
    stored = {(p["ticker"], p["trade_date"]) for p in prior}
    for key, v in winners.items():
        if key not in stored:
            out.append((*key, *v, "r1", "ALPHA_VANTAGE", "TIME_SERIES_DAILY"))
    return out


def _key(r):
    return tuple((x is None, x if x is not None else 0) if not isinstance(x, str) else (False, x) for x in r)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_load_equals_replay(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = IngestRun(spark, Tables(spark, folder), "r1", T).load("stock_prices_raw").result
    rows = [(r.ticker, r.trade_date, r.open_price, r.high_price, r.low_price, r.close_price, r.volume,
             r.ingestion_id, r.source_system, r.endpoint_name) for r in got.collect()]
    assert sorted(rows, key=_key) == sorted(replay(folder), key=_key)


def test_rerun_changes_only_lineage(spark, sf001):
    warehouse = Warehouse(spark, "rerun")
    first = ingest_all_endpoints(spark, sf001, "r1", T, warehouse).collect()
    assert all(r.succeeded + r.failed == r.requests for r in first)
    lineage = ["ingestion_id", "loaded_at"]
    before = {t: sorted(map(repr, warehouse.read(t).drop(*lineage).collect())) for t in TARGET_KEYS}
    ingest_all_endpoints(spark, sf001, "r2", T + dt.timedelta(days=1), warehouse)
    assert {t: sorted(map(repr, warehouse.read(t).drop(*lineage).collect())) for t in TARGET_KEYS} == before
    assert not warehouse.read("stock_prices_raw").where("ingestion_id = 'r2'").isEmpty()
