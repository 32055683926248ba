"""Status, message and rows of hand-written landed responses."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeledger.operators import responses as R

T0 = dt.datetime(2024, 1, 5, 12, 0, 0)


def _landed(spark, rows):
    """rows: (endpoint, entity, interval, http_status, body); None status means no response."""
    data = []
    for i, (ep, entity, interval, status, body) in enumerate(rows, start=1):
        data.append((i, "run", ep, entity, interval, None, T0, status, body,
                     None if status is None else T0, 0 if status is None else 1))
    schema = ("seq bigint, run_id string, endpoint string, entity string, interval string, output_size string, "
              "requested_at timestamp, http_status int, body string, received_at timestamp, attempts bigint")
    return spark.createDataFrame(data, schema)


def _parse(spark, rows):
    return R.parse_responses(_landed(spark, rows)).orderBy("seq").collect()


def bars(*items):
    return json.dumps({"Meta Data": {"2. Symbol": "X"}, "Time Series (Daily)": dict(items)})


GOOD_BAR = {"1. open": "10.00", "2. high": "10.75", "3. low": "9.50", "4. close": "10.50", "5. volume": "1200"}

STATUS_CASES = [
    (("TIME_SERIES_DAILY", "AAA", None, None, None), "no_response"),
    (("TIME_SERIES_DAILY", "AAA", None, 500, bars(("2024-01-02", GOOD_BAR))), "http_error"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, "oops"), "malformed"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, "{'a': 1}"), "malformed"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, "[]"), "malformed"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, "null"), "malformed"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, "﻿{}"), "malformed"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, ""), "malformed"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, '{"Information": "slow down", "Note": "x", '
                                            '"Time Series (Daily)": {}}'), "information"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, '{"Note": null}'), "note"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, '{"Error Message": "x"}'), "bad_shape"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, '{"Time Series (Daily)": null}'), "bad_shape"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, '{"Time Series (Daily)": {}}'), "empty"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, bars(("2024-01-02", {**GOOD_BAR, "4. close": "x"}))), "bad_value"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, bars(("2024-01-02", {**GOOD_BAR, "5. volume": "1.5"}))), "bad_value"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, bars(("2024-01-02", {**GOOD_BAR, "5. volume": None}))), "bad_value"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, bars(("2024-01-02", {k: v for k, v in GOOD_BAR.items()
                                                                  if k != "4. close"}))), "bad_value"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, bars(("2024-13-02", GOOD_BAR))), "bad_value"),
    (("TIME_SERIES_DAILY", "AAA", None, 200, bars(("2024-01-02", {**GOOD_BAR, "4. close": None}))), "ok"),
    (("OVERVIEW", "AAA", None, 200, '{"Symbol": ""}'), "bad_shape"),
    (("OVERVIEW", "AAA", None, 200, '{"symbol": "AAA"}'), "bad_shape"),
    (("OVERVIEW", "AAA", None, 200, '{"Symbol": "AAA"}'), "ok"),
    (("INCOME_STATEMENT", "AAA", None, 200, '{"symbol": "AAA", "annualReports": []}'), "bad_shape"),
    (("INCOME_STATEMENT", "AAA", None, 200, '{"symbol": "AAA", "annualReports": [], "quarterlyReports": []}'), "ok"),
    (("INCOME_STATEMENT", "AAA", None, 200, json.dumps({"symbol": "AAA", "quarterlyReports": [], "annualReports": [
        {"fiscalDateEnding": "2023-12-31"}, {"fiscalDateEnding": "2023-12-31"}]})), "duplicate_key"),
    (("CPI", "CPI", "monthly", 200, '{"data": null}'), "bad_shape"),
    (("CPI", "CPI", "monthly", 200, '{"data": []}'), "empty"),
    (("CPI", "CPI", "monthly", 200, '{"data": [{"date": "2024-01-01", "value": "1"}, '
                                    '{"date": "2024-01-01", "value": "2"}]}'), "duplicate_key"),
]


def test_statuses_follow_the_first_rule_that_applies(spark):
    got = [r["status"] for r in _parse(spark, [c for c, _ in STATUS_CASES])]
    assert got == [s for _, s in STATUS_CASES]


def test_notice_message_is_kept(spark):
    rows = _parse(spark, [("CPI", "CPI", "monthly", 200, '{"Information": "quota used"}'),
                          ("CPI", "CPI", "monthly", 200, '{"Note": null}')])
    assert [(r["status"], r["message"]) for r in rows] == [("information", "quota used"), ("note", None)]


def test_price_rows_repeated_date_keeps_last_and_volume_is_64_bit(spark):
    body = ('{"Time Series (Daily)": {"2024-01-03": {"1. open": "10.50", "2. high": "11.25", "3. low": "10.00", '
            '"4. close": "11.00", "5. volume": "3000000000"}, "2024-01-02": {"1. open": "1", "2. high": "1", '
            '"3. low": "1", "4. close": "1", "5. volume": "1"}, "2024-01-02": {"1. open": "10.00", '
            '"2. high": "10.75", "3. low": "9.50", "4. close": "10.50", "5. volume": "1200"}}}')
    parsed = R.parse_responses(_landed(spark, [("TIME_SERIES_DAILY", "aaa ", None, 200, body)]))
    rows = R.flatten_daily_prices(parsed).orderBy("trade_date").collect()
    assert [(r.ticker, str(r.trade_date), r.close_price, r.volume) for r in rows] == [
        ("aaa ", "2024-01-02", 10.5, 1200), ("aaa ", "2024-01-03", 11.0, 3000000000)]
    assert parsed.first()["n_rows"] == 2


def test_empty_date_key_is_a_reject_not_a_failure(spark):
    parsed = R.parse_responses(_landed(spark, [("TIME_SERIES_DAILY", "AAA", None, 200,
                                                bars(("", GOOD_BAR), ("2024-01-02", GOOD_BAR)))]))
    assert parsed.first()["status"] == "ok" and parsed.first()["n_rows"] == 1
    rejects = R.rejected_rows(parsed).collect()
    assert len(rejects) == 1 and json.loads(rejects[0]["element"]) == GOOD_BAR


def test_overview_projection(spark):
    body = json.dumps({"Symbol": "AAA", "AssetType": "Common Stock", "Name": "Example Bank", "CIK": "0000123",
                       "Exchange": "NYSE", "Currency": "USD", "Country": "USA", "Sector": "FINANCE",
                       "Industry": "BANKS", "LatestQuarter": "2023-12-31",
                       "MarketCapitalization": "12345678901234567890", "PERatio": "None", "EPS": "-1.25",
                       "Beta": "-", "52WeekHigh": " 12.5 ", "52WeekLow": "1e1", "Unmapped": "kept"})
    parsed = R.parse_responses(_landed(spark, [("OVERVIEW", "AAA", None, 200, body)]))
    r = R.project_company_overview(parsed).first()
    assert r.cik == "0000123" and r.peratio is None and r.beta is None and r.eps == -1.25
    assert str(r.market_capitalization) == "12345678901234567890.000000"
    assert r.fifty_two_week_high == 12.5 and r.fifty_two_week_low == 10.0
    assert json.loads(r.raw_payload)["Unmapped"] == "kept"


def test_income_ticker_origin_and_lenient_amounts(spark):
    rows = [
        ("INCOME_STATEMENT", "REQ", None, 200, json.dumps({"annualReports": [
            {"fiscalDateEnding": "2023-12-31", "totalRevenue": "1,000", "netIncome": "None"}],
            "quarterlyReports": [{"fiscalDateEnding": "2023-12-31", "totalRevenue": "260"}]})),
        ("INCOME_STATEMENT", "REQ", None, 200, json.dumps({"symbol": None, "annualReports": [
            {"fiscalDateEnding": "2023-12-31"}], "quarterlyReports": []})),
    ]
    parsed = R.parse_responses(_landed(spark, rows))
    flat = R.flatten_income_statements(parsed).orderBy("seq", "report_type").collect()
    assert [(r.seq, r.ticker, r.report_type) for r in flat] == [
        (1, "REQ", "ANNUAL"), (1, "REQ", "QUARTERLY"), (2, None, "ANNUAL")]
    assert flat[0].total_revenue is None and flat[1].total_revenue == 260
    assert [r["n_rows"] for r in parsed.orderBy("seq").collect()] == [2, 0]
    assert R.rejected_rows(parsed).count() == 1


def test_indicator_rows_carry_request_name_and_unknown_unit(spark):
    body = '{"unit": "", "data": [{"date": "2024-02-01", "value": "3.9"}, {"date": "2024-02-30", "value": "."}]}'
    parsed = R.parse_responses(_landed(spark, [("UNEMPLOYMENT", "UNEMPLOYMENT_RATE", "monthly", 200, body)]))
    rows = R.flatten_indicator_series(parsed).orderBy(F.col("observation_date").asc_nulls_last()).collect()
    assert [(r.indicator_name, r.unit, r.interval, r.observation_value) for r in rows] == [
        ("UNEMPLOYMENT_RATE", "UNKNOWN", "monthly", 3.9), ("UNEMPLOYMENT_RATE", "UNKNOWN", "monthly", None)]
    assert rows[1].observation_date is None


@pytest.mark.parametrize("text,expected", [("1e3", 1000.0), (" 2 ", 2.0), ("NaN", None), ("12d", None),
                                           ("inf", None), (".", None), ("-", None), ("1.", 1.0)])
def test_lenient_numbers(spark, text, expected):
    from lakeledger.functions.parsing import lenient_double
    got = spark.createDataFrame([(text,)], "s string").select(lenient_double(F.col("s"))).first()[0]
    assert got == expected


def test_stored_payload_is_queryable(spark):
    from lakeledger.functions.parsing import with_payload_fields
    body = '{"Symbol": "AAA", "Description": "Café & co", "Own": {"a": [1, 2]}, "Own": {"a": [3, 4]}}'
    parsed = R.parse_responses(_landed(spark, [("OVERVIEW", "AAA", None, 200, body)]))
    with_payload_fields(R.project_company_overview(parsed)).createOrReplaceTempView("overviews")
    v = spark.sql("SELECT variant_get(payload['Own'], '$.a[1]', 'int') a1, string(payload['Description']) d FROM overviews")
    assert [tuple(r) for r in v.collect()] == [(4, "Café & co")]


def test_json_types_are_told_apart(spark):
    """Values of another JSON type than the field's: made up for the test."""
    rows = _parse(spark, [
        ("OVERVIEW", "A", None, 200, '{"Symbol": 5}'),
        ("INCOME_STATEMENT", "A", None, 200, '{"annualReports": "[]", "quarterlyReports": []}'),
        ("TIME_SERIES_DAILY", "A", None, 200, '{"Time Series (Daily)": "{}"}'),
        ("CPI", "CPI", "monthly", 200, '{"data": {"date": "2024-01-01"}}'),
        ("OVERVIEW", "A", None, 200, '{"Symbol": "A"} trailing'),
        ("OVERVIEW", "A", None, 200, '{"Symbol": "A"}, {"Symbol": "B"}')])
    assert [r["status"] for r in rows] == ["bad_shape"] * 4 + ["malformed"] * 2


def test_unquoted_amounts_keep_their_digits(spark):
    body = '{"Symbol": "A", "MarketCapitalization": 12345678901234567890.123456, "EPS": -1.5}'
    r = R.project_company_overview(R.parse_responses(_landed(spark, [("OVERVIEW", "A", None, 200, body)]))).first()
    assert (str(r.market_capitalization), r.eps) == ("12345678901234567890.123456", -1.5)


def test_rejected_bar_keeps_its_json_types(spark):
    bar = {"1. open": 10.5, "2. high": "11", "3. low": 9, "4. close": None, "5. volume": 1200, "note": {"x": [1, "1"]}}
    parsed = R.parse_responses(_landed(spark, [("TIME_SERIES_DAILY", "A", None, 200, bars(("", bar)))]))
    assert [json.loads(r.element) for r in R.rejected_rows(parsed).collect()] == [bar]
