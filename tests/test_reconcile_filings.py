"""Statements against filings, in plain Python. Companies, filings and amounts are made up for the test."""

import datetime as dt
import os
from decimal import Decimal

from lakeledger.operators import filings
from lakeledger.plans import jobs

DAY = dt.date
AT = lambda n: dt.datetime(2025, 1, n)
STATEMENTS = [("ACME", DAY(2024, 12, 31), "ANNUAL", 100, 10), (" acme", DAY(2024, 12, 1), "ANNUAL", None, 11),
              ("ACME", DAY(2024, 12, 31), "QUARTERLY", 30, 3), ("ACME", DAY(2023, 12, 31), "ANNUAL", 90, 9),
              ("BOLT", DAY(2024, 6, 30), "QUARTERLY", 5, -1)]
#: (accession_no, ticker, form_type, period, fetched_at, table rows)
FILINGS = [("1", "acme ", "10-K", DAY(2024, 12, 28), AT(1), [("Total revenue", "1")]),
           ("2", "ACME", "10-K/A", DAY(2024, 12, 31), AT(2), [("Net income", "n/a"), ("TOTAL REVENUE", "98.5"), ("net income", "(2)"),
                                                             ("Total revenue", "7"), ("Costs", "4")]),
           ("0", "ACME", "10-K", DAY(2024, 12, 31), AT(2), [("Total revenue", "2")]),
           ("3", "ACME", "8-K", DAY(2023, 12, 31), AT(3), [("Total revenue", "3")]),
           ("4", "BOLT", "10-Q", DAY(2024, 6, 1), AT(1), []), ("5", None, "10-K", DAY(2024, 12, 31), AT(9), []),
           ("6", "ACME", "10-K", None, AT(9), [])]
EXPECTED = {(" acme", "2024-12-01", "ANNUAL"): ("2", "98.5", None, "-2", "13"),
            ("ACME", "2024-12-31", "ANNUAL"): ("2", "98.5", "1.5", "-2", "12"),
            ("ACME", "2024-12-31", "QUARTERLY"): (None,) * 5, ("ACME", "2023-12-31", "ANNUAL"): (None,) * 5,
            ("BOLT", "2024-06-30", "QUARTERLY"): ("4", None, None, None, None)}


def test_pairs_and_gaps(spark):
    page = lambda rows: "<table>" + "".join(f"<tr><td>{a}</td><td>{b}</td></tr>" for a, b in rows) + "</table>"
    money = lambda n: None if n is None else Decimal(n)
    statements = spark.createDataFrame([(*s[:3], money(s[3]), money(s[4])) for s in STATEMENTS],
                                       "ticker string, fiscal_date_ending date, report_type string, "
                                       "total_revenue decimal(38,6), net_income decimal(38,6)")
    made = spark.createDataFrame([(*f[:5], page(f[5])) for f in FILINGS],
                                 "accession_no string, ticker string, form_type string, period_of_report date, "
                                 "fetched_at timestamp, html string")
    rows = filings.reconcile_filings(statements, made).collect()
    found = {(r.ticker, str(r.fiscal_date_ending), r.report_type):
             (r.accession_no, r.filing_revenue, r.revenue_gap, r.filing_net_income, r.net_income_gap) for r in rows}
    assert len(rows) == len(STATEMENTS)
    assert found == {k: (v[0], *map(money, v[1:])) for k, v in EXPECTED.items()}


def test_every_statement_stays(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    key = ["ticker", "fiscal_date_ending", "report_type"]
    rows = lambda df: sorted(map(tuple, df.select(*key).collect()))
    assert rows(jobs.reconcile_filings(spark, folder)) == rows(jobs.income_margins(spark, folder))
