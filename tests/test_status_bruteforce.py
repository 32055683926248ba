"""Response statuses and row counts against a plain-Python classifier of the same rules."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from lakeledger.plans import jobs

NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
INTEGER = re.compile(r"^\s*[+-]?\d+\s*$")
DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
INDICATORS = ("REAL_GDP", "CPI", "UNEMPLOYMENT")


class Obj(list):
    """A JSON object kept as its (key, value) pairs in document order."""

    def get(self, key, default=None):
        hits = [v for k, v in self if k == key]
        return hits[-1] if hits else default

    def has(self, key):
        return any(k == key for k, _ in self)


def load(body):
    return json.loads(body, object_pairs_hook=Obj)


def text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else (None if v is None else json.dumps(v))


def date_ok(s):
    if not isinstance(s, str) or not DATE.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def last_per_key(pairs):
    out = {}
    for k, v in pairs:
        out.pop(k, None)
        out[k] = v
    return list(out.items())


def classify(endpoint, entity, status, body, landed):
    if not landed:
        return "no_response", None, 0
    if status >= 400:
        return "http_error", None, 0
    try:
        obj = load(body) if body else None
    except ValueError:
        obj = None
    if not isinstance(obj, Obj):
        return "malformed", None, 0
    if obj.has("Information"):
        return "information", text(obj.get("Information")), 0
    if obj.has("Note"):
        return "note", text(obj.get("Note")), 0
    if endpoint == "TIME_SERIES_DAILY":
        ts = obj.get("Time Series (Daily)")
        if not isinstance(ts, Obj):
            return "bad_shape", None, 0
        if len(ts) == 0:
            return "empty", None, 0
        n = 0
        for k, bar in last_per_key(ts):
            if not isinstance(bar, Obj) or not all(bar.has(f) for f in FIELDS):
                return "bad_value", None, 0
            if k != "" and date_ok(k) is None:
                return "bad_value", None, 0
            for f in FIELDS[:4]:
                v = bar.get(f)
                if v is not None and not NUMBER.match(text(v)):
                    return "bad_value", None, 0
            vol = text(bar.get("5. volume"))
            if vol is None or not INTEGER.match(vol) or not -2**63 <= int(vol) < 2**63:
                return "bad_value", None, 0
            n += k != ""
        return "ok", None, n
    if endpoint == "OVERVIEW":
        sym = obj.get("Symbol")
        return ("ok", None, 1) if isinstance(sym, str) and sym != "" else ("bad_shape", None, 0)
    if endpoint == "INCOME_STATEMENT":
        a, q = obj.get("annualReports"), obj.get("quarterlyReports")
        if not isinstance(a, list) or isinstance(a, Obj) or not isinstance(q, list) or isinstance(q, Obj):
            return "bad_shape", None, 0
        ticker = text(obj.get("symbol")) if obj.has("symbol") else entity
        n = 0
        for reports in (a, q):
            dates = [date_ok(r.get("fiscalDateEnding")) if isinstance(r, Obj) else None for r in reports]
            present = [d for d in dates if d is not None]
            if ticker is not None and len(set(present)) < len(present):
                return "duplicate_key", None, 0
            n += len(present)
        return "ok", None, (n if ticker is not None else 0)
    if endpoint in INDICATORS:
        data = obj.get("data")
        if not isinstance(data, list) or isinstance(data, Obj):
            return "bad_shape", None, 0
        if len(data) == 0:
            return "empty", None, 0
        present = [d for d in (date_ok(e.get("date")) if isinstance(e, Obj) else None for e in data) if d]
        if len(set(present)) < len(present):
            return "duplicate_key", None, 0
        return "ok", None, len(present)
    return "bad_shape", None, 0


def expected(folder):
    req = pq.read_table(os.path.join(folder, "api_requests.parquet")).to_pylist()
    counted = {}
    for r in pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist():
        k = (r["received_at"], r["source_file"])
        if r["seq"] not in counted or k > counted[r["seq"]][0]:
            counted[r["seq"]] = (k, r)
    out = {}
    for q in req:
        hit = counted.get(q["seq"])
        r = hit[1] if hit else {}
        out[q["seq"]] = classify(q["endpoint"], q["entity"], r.get("http_status"), r.get("body"), hit is not None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_status_message_and_rows_match_plain_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exp = expected(folder)
    got = {r.seq: (r.status, r.message, r.n_rows) for r in jobs.response_status(spark, folder).collect()}
    assert got.keys() == exp.keys()
    diffs = {s: (got[s], exp[s]) for s in exp if got[s] != exp[s]}
    assert not diffs, list(diffs.items())[:5]
    assert len({v[0] for v in exp.values()}) >= 6
