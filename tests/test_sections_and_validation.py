"""Filing sections, their changes and declared data tests, against plain Python. Texts and rows are made up for the test."""

import datetime as dt
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lakeledger.operators import sections, validation
from lakeledger.plans import jobs
from lakeledger.plans.warehouse import Warehouse
from lakeledger.schemas import TARGET_KEYS

HEADING = re.compile(r"(?:(?<= )|^)item ([0-9]+[a-z]?)\.(?= |$)", re.I | re.A)
TEXTS = {
    "a": "Cover page Item 1. Business we sell ITEM 1a. Risks item 12. item 7. Item 7.x Item 1. more",
    "b": "Item 8. Figures", "c": "no headings at all, see Item 3", "d": "", "e": "item 1. a b b c", "f": "Item 1. B a c b",
    "g": "subitem 1. x Item 22B. y Item 1AB. z",
}


def cut(text):
    starts = [m.start() for m in HEADING.finditer(text)]
    edges = sorted({0, *starts, len(text)})
    parts = [text[a:b] for a, b in zip(edges, edges[1:])]
    heads = [HEADING.match(p) for p in parts]
    return [(i, h and h[1].upper(), p.strip()) for i, (p, h) in enumerate(zip(parts, heads))]


def test_sections(spark):
    clean = spark.createDataFrame(list(TEXTS.items()), "accession_no string, text string")
    found = sorted(tuple(r) for r in sections.filing_sections(clean).collect())
    assert [f[:2] + (f[2] or "",) + f[3:] for f in found] == sorted((a, i, item or "", t) for a, text in TEXTS.items() for i, item, t in cut(text))
    for accession, text in TEXTS.items():
        assert " ".join(f[3] for f in found if f[0] == accession) == text


def test_changes_of_items(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    at = lambda n: dt.datetime(2024, 6, 1) + dt.timedelta(n)
    filings = [("e", "1", "10-K", day(1), at(1)), ("f", "1", "10-K", day(9), at(1)), ("b", "1", "10-K", day(20), at(1)),
               ("a", "1", "10-K", day(9), at(0)), ("g", "1", "10-Q", day(30), at(1)), ("c", "1", "10-K", None, at(1))]
    made = spark.createDataFrame(filings, "accession_no string, cik string, form_type string, period_of_report date, fetched_at timestamp")
    clean = spark.createDataFrame(list(TEXTS.items()), "accession_no string, text string")
    found = {(r.accession_no, r.item): tuple(r)[2:] for r in
             sections.filing_section_changes(sections.filing_sections(clean), made).collect()}

    def terms(accession, item):
        return Counter(t.lower() for _, i, text in cut(TEXTS[accession]) if i == item for t in re.findall(r"[^\W_]+", text))

    previous = {"e": None, "a": "e", "f": "e", "b": "f", "g": None}
    expected = {}
    for accession, before in previous.items():
        for item in {i for _, i, _ in cut(TEXTS[accession]) if i}:
            own, other = terms(accession, item), terms(before, item) if before else None
            norm = lambda c: math.sqrt(sum(n * n for n in c.values()))
            alike = sum(own[t] * other[t] for t in own) / (norm(own) * norm(other)) if other else None
            expected[accession, item] = (before, alike and pytest.approx(alike))
    assert found == expected and found["f", "1"] == ("e", 1.0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_default_data_tests(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = {t: pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist() for t in TARGET_KEYS}
    symbols = {r["symbol"] for r in rows["company_overview_raw"]}
    expected = {
        "accepted_values:income_statement_raw": sum(r["report_type"] not in (None, "ANNUAL", "QUARTERLY") for r in rows["income_statement_raw"]),
        "between:stock_prices_raw": sum(r["volume"] is not None and r["volume"] < 0 for r in rows["stock_prices_raw"]),
        "relationships:stock_prices_raw": sum(r["ticker"] is not None and r["ticker"] not in symbols for r in rows["stock_prices_raw"])}
    for table, keys in TARGET_KEYS.items():
        stored = Counter(tuple(r[k] for k in keys) for r in rows[table])
        expected[f"not_null:{table}"] = sum(n for key, n in stored.items() if None in key)
        expected[f"unique:{table}"] = sum(n for n in stored.values() if n > 1)
    warehouse = Warehouse(spark, f"validated_{scale.replace('.', '_')}")
    report = {r.test_id: r for r in jobs.validate_tables(spark, folder, warehouse=warehouse).collect()}
    assert {i: r.n_failed for i, r in report.items()} == expected
    assert all(r.passed == (r.n_failed == 0) and r.n_rows == len(rows[r.table_name]) for r in report.values())
    kept = Counter(r.test_id for t in TARGET_KEYS for r in warehouse.read(f"{t}_failures").collect())
    assert kept == +Counter(expected)
    with pytest.raises(validation.TablesNotValid):
        jobs.validate_tables(spark, folder, warehouse=warehouse, stop_on_failure=True)


def test_bounds_and_an_empty_table(spark):
    tables = {"t": spark.createDataFrame([(1,), (5,), (9,), (None,)], "x int"), "none": spark.createDataFrame([], "x int")}
    tests = [validation.DataTest("in", "t", "between", ("x",), low=2, high=8), validation.DataTest("free", "t", "between", ("x",)),
             validation.DataTest("empty", "none", "unique", ("x",))]
    failures = validation.failures_by_table(tests, tables.get)
    report = {r.test_id: (r.n_rows, r.n_failed, r.passed) for r in validation.test_report(tests, failures, tables.get).collect()}
    assert report == {"in": (4, 2, False), "free": (4, 0, True), "empty": (0, 0, True)}
