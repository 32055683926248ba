"""Payload field drift and rejected rows against plain-Python parsing of the counted responses."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lakeledger.plans import jobs

from test_status_bruteforce import INDICATORS, Obj, classify, date_ok, last_per_key, load

BAR = {"1. open", "2. high", "3. low", "4. close", "5. volume"}
OVERVIEW = {"Symbol", "AssetType", "Name", "CIK", "Exchange", "Currency", "Country", "Sector", "Industry",
            "LatestQuarter", "MarketCapitalization", "PERatio", "EPS", "Beta", "52WeekHigh", "52WeekLow"}
REPORT = {"fiscalDateEnding", "reportedCurrency", "totalRevenue", "grossProfit", "costOfRevenue", "operatingIncome",
          "operatingExpenses", "ebitda", "ebit", "netIncome", "researchAndDevelopment",
          "sellingGeneralAndAdministrative", "interestExpense", "incomeTaxExpense"}
INDICATOR = {"unit", "data", "date", "value"}


def ok_responses(folder):
    req = {q["seq"]: q for q in pq.read_table(os.path.join(folder, "api_requests.parquet")).to_pylist()}
    counted = {}
    for r in pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist():
        k = (r["received_at"], r["source_file"])
        if r["seq"] in req and (r["seq"] not in counted or k > counted[r["seq"]][0]):
            counted[r["seq"]] = (k, r)
    for seq, (_, r) in counted.items():
        q = req[seq]
        if classify(q["endpoint"], q["entity"], r["http_status"], r["body"], True)[0] == "ok":
            yield q, load(r["body"])


def keys(o):
    return {k for k, _ in o} if isinstance(o, Obj) else set()


def plain(v):
    if isinstance(v, Obj):
        return {k: plain(x) for k, x in last_per_key(v)}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_field_drift(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    n, first = Counter(), {}
    for q, body in ok_responses(folder):
        ep = q["endpoint"]
        if ep == "TIME_SERIES_DAILY":
            names = set().union(*[keys(b) for _, b in body.get("Time Series (Daily)")]) - BAR
        elif ep == "OVERVIEW":
            names = keys(body) - OVERVIEW
        elif ep == "INCOME_STATEMENT":
            reps = list(body.get("annualReports")) + list(body.get("quarterlyReports"))
            names = set().union(set(), *[keys(r) for r in reps]) - REPORT
        else:
            names = (keys(body) | set().union(set(), *[keys(e) for e in body.get("data")])) - INDICATOR
        for f in names:
            n[(ep, f)] += 1
            first[(ep, f)] = min(first.get((ep, f), q["seq"]), q["seq"])
    got = {(r.endpoint, r.field_name): (r.n_responses, r.first_seq) for r in jobs.payload_field_drift(spark, folder).collect()}
    assert got == {k: (n[k], first[k]) for k in n}
    assert len(got) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejected_rows(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exp = Counter()
    for q, body in ok_responses(folder):
        ep, seq, ent = q["endpoint"], q["seq"], q["entity"]
        if ep == "TIME_SERIES_DAILY":
            for k, bar in last_per_key(body.get("Time Series (Daily)")):
                if k == "":
                    exp[(seq, ep, ent, "null_key", json.dumps(plain(bar), sort_keys=True))] += 1
        elif ep == "INCOME_STATEMENT":
            ticker = body.get("symbol") if body.has("symbol") else ent
            for r in list(body.get("annualReports")) + list(body.get("quarterlyReports")):
                if ticker is None or date_ok(r.get("fiscalDateEnding")) is None:
                    exp[(seq, ep, ent, "null_key", json.dumps(plain(r), sort_keys=True))] += 1
        elif ep in INDICATORS:
            for e in body.get("data"):
                if date_ok(e.get("date")) is None:
                    exp[(seq, ep, ent, "null_key", json.dumps(plain(e), sort_keys=True))] += 1
    got = Counter((r.seq, r.endpoint, r.entity, r.reason, json.dumps(json.loads(r.element), sort_keys=True))
                  for r in jobs.rejected_rows(spark, folder).collect())
    assert got == exp
