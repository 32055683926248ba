"""Validate, classify and flatten landed API responses.

``parse_responses`` turns each landed response into one row holding its load
status, notice message, loadable row count and its typed rows as an array. The
body is parsed once, into VARIANT values that keep their JSON types, and the
checks over its bars or reports need no shuffle. The flatteners then ``inline``
the arrays of the responses whose status is ``ok``.

Status rules, the first that applies wins:
no_response, http_error, malformed, information, note, bad_shape, empty,
bad_value, duplicate_key, ok.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.parsing import (
    as_array, as_object, field, field_text, has_key, integer_value, is_string, iso_date, json_object,
    lenient_decimal, lenient_double,
)
from lakeledger.schemas import INCOME_AMOUNTS
from lakeledger.session import prepare

PRICES = "TIME_SERIES_DAILY"
OVERVIEW = "OVERVIEW"
INCOME = "INCOME_STATEMENT"
INDICATOR_ENDPOINTS = ("REAL_GDP", "CPI", "UNEMPLOYMENT")

SERIES_KEY = "Time Series (Daily)"
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


class BarShape(NamedTuple):
    """The fields that each bar of a price series must have, by the column they become.

    Prices may be null; a volume may not.
    """

    prices: dict[str, str]
    volumes: dict[str, str]

    @property
    def fields(self) -> tuple[str, ...]:
        return (*self.prices.values(), *self.volumes.values())


DAILY_BARS = BarShape(dict(zip(PRICE_COLUMNS, ("1. open", "2. high", "3. low", "4. close"))), {"volume": "5. volume"})
#: Bars of the endpoint that also reports dividends and splits.
ADJUSTED_BARS = BarShape({"close_price": "4. close", "dividend_amount": "7. dividend amount",
                          "split_coefficient": "8. split coefficient"}, {})

# Overview response fields and the columns they map to, in column order.
OVERVIEW_TEXT = (
    ("Symbol", "symbol"), ("AssetType", "asset_type"), ("Name", "company_name"), ("CIK", "cik"),
    ("Exchange", "exchange"), ("Currency", "currency"), ("Country", "country"),
    ("Sector", "sector"), ("Industry", "industry"),
)
OVERVIEW_DOUBLES = (
    ("PERatio", "peratio"), ("EPS", "eps"), ("Beta", "beta"),
    ("52WeekHigh", "fifty_two_week_high"), ("52WeekLow", "fifty_two_week_low"),
)
# Income report fields feeding the twelve amount columns, in column order.
INCOME_FIELDS = (
    "totalRevenue", "grossProfit", "costOfRevenue", "operatingIncome", "operatingExpenses",
    "ebitda", "ebit", "netIncome", "researchAndDevelopment", "sellingGeneralAndAdministrative",
    "interestExpense", "incomeTaxExpense",
)

# Field names the loaders map, per inspected object; everything else is drift.
MAPPED_OVERVIEW_FIELDS = tuple(k for k, _ in OVERVIEW_TEXT) + ("LatestQuarter", "MarketCapitalization") + tuple(
    k for k, _ in OVERVIEW_DOUBLES)
MAPPED_REPORT_FIELDS = ("fiscalDateEnding", "reportedCurrency") + INCOME_FIELDS
MAPPED_INDICATOR_FIELDS = ("unit", "data", "date", "value")

# What each parsed response keeps of its request and of how it landed.
REQUEST_COLUMNS = ("seq", "run_id", "endpoint", "entity", "interval", "output_size", "requested_at",
                   "http_status", "received_at", "attempts")

STATUSES = ("no_response", "http_error", "malformed", "information", "note", "bad_shape",
            "empty", "bad_value", "duplicate_key", "ok")


def _is(endpoint: Column, *names: str) -> Column:
    return endpoint.isin(*names) if len(names) > 1 else endpoint == names[0]


def _has_exactly(obj: Column, names: tuple[str, ...]) -> Column:
    """True when the object has these fields and no others. Names of VARIANT fields are in order, so it is one comparison."""
    return F.map_keys(obj) == F.array(*map(F.lit, sorted(names)))


def _bar_texts(shape: BarShape):
    """Reads a map entry: its date, each field's text, and the names of all fields unless they are just the usual ones."""
    def read(entry: Column) -> Column:
        bar = entry["value"]
        return F.struct(
            entry["key"].alias("key"), F.when(entry["key"] == "", F.col("_undated")).alias("element"),
            F.when(~F.coalesce(_has_exactly(bar, shape.fields), F.lit(False)), _keys(bar)).alias("names"),
            *[field(bar, name).alias(column) for column, name in {**shape.prices, **shape.volumes}.items()])
    return read


def _bar(shape: BarShape):
    """Types the texts of a bar; what isn't a date or number becomes null."""
    def read(x: Column) -> Column:
        return F.struct(iso_date(x["key"]).alias("trade_date"), *[lenient_double(x[c]).alias(c) for c in shape.prices],
                        *[integer_value(x[c]).alias(c) for c in shape.volumes], x["element"].alias("element"))
    return read


def _is_valid(shape: BarShape):
    """Compares a bar's texts with the typed bar: false when a field is missing or a value is not a number."""
    names = F.array(*map(F.lit, shape.fields))

    def check(x: Column, bar: Column) -> Column:
        valid = x["names"].isNull() | (F.size(F.array_except(names, x["names"])) == 0)
        valid = valid & (bar["trade_date"].isNotNull() | (x["key"] == ""))
        for c in shape.prices:
            valid = valid & (bar[c].isNotNull() | x[c].isNull())
        for c in shape.volumes:
            valid = valid & bar[c].isNotNull()
        return valid
    return check


def _report(x: Column) -> Column:
    obj = x["obj"]
    return F.struct(
        x["report_type"].alias("report_type"),
        iso_date(field_text(obj, "fiscalDateEnding")).alias("fiscal_date_ending"),
        field_text(obj, "reportedCurrency").alias("reported_currency"),
        *[lenient_decimal(field_text(obj, f)).alias(c) for f, c in zip(INCOME_FIELDS, INCOME_AMOUNTS)],
        x["element"].alias("raw_payload"),
    )


def _observation(x: Column) -> Column:
    return F.struct(
        iso_date(field_text(x["obj"], "date")).alias("observation_date"),
        lenient_double(field_text(x["obj"], "value")).alias("observation_value"),
        x["element"].alias("raw_payload"),
    )


def _tag(kind: str):
    return lambda e: F.struct(F.lit(kind).alias("report_type"), F.to_json(e).alias("element"), as_object(e).alias("obj"))


def _keys(m: Column) -> Column:
    return F.coalesce(F.map_keys(m), F.array().cast("array<string>"))


def _except(names: Column, mapped: tuple[str, ...]) -> Column:
    return F.array_except(names, F.array(*[F.lit(n) for n in mapped]))


def _unmapped(shape: BarShape, is_prices: Column, is_overview: Column, is_income: Column, is_indicator: Column) -> Column:
    """Distinct field names of the inspected objects that no column maps."""
    odd_bars = F.filter("_bar_texts", lambda x: x["names"].isNotNull())
    return (F.when(is_prices, _except(F.flatten(F.transform(odd_bars, lambda x: x["names"])), shape.fields))
            .when(is_overview, _except(F.col("_names"), MAPPED_OVERVIEW_FIELDS))
            .when(is_income, _except(F.flatten(F.transform("_tagged", lambda x: _keys(x["obj"]))),
                                     MAPPED_REPORT_FIELDS))
            .when(is_indicator, _except(F.concat("_names", F.flatten(F.transform("_data", lambda x: _keys(x["obj"])))),
                                        MAPPED_INDICATOR_FIELDS)))


def _repeats(keys: Column) -> Column:
    """True when a non-null key occurs twice in an array of keys."""
    present = F.filter(keys, lambda k: k.isNotNull())
    return F.size(F.array_distinct(present)) < F.size(present)


def parse_responses(landed: DataFrame, shape: BarShape = DAILY_BARS) -> DataFrame:
    """Classify and flatten every landed response (see module doc).

    Input: ``landed_responses`` rows. Output, one row per request: request
    columns, ``status``, ``message``, ``n_rows`` and per-endpoint payload
    columns ``bars``, ``overview``, ``ticker``, ``reports``, ``unit``,
    ``observations`` (null for other endpoints). ``shape`` names the fields
    that bars must have. Of a repeated JSON name the last value counts.

    Intermediate values are staged as columns of successive projections:
    inside a lambda, an outer expression would be evaluated again for every
    array element, and common subexpressions are not shared there. Each projection copies its
    columns, so all that is needed of the parsed body is taken from it at once, and it goes no further. Bars are
    most of what lands; their fields are read as text in one step, since each VARIANT taken out of another is a copy.
    """
    prepare(landed.sparkSession)
    ep = F.col("endpoint")
    is_prices, is_overview = _is(ep, PRICES), _is(ep, OVERVIEW)
    is_income, is_indicator = _is(ep, INCOME), _is(ep, *INDICATOR_ENDPOINTS)

    s1 = json_object(landed, "body", "_obj")
    o = F.col("_obj")
    overview = F.struct(
        *[field_text(o, k).alias(c) for k, c in OVERVIEW_TEXT],
        iso_date(field_text(o, "LatestQuarter")).alias("latest_quarter"),
        lenient_decimal(field_text(o, "MarketCapitalization")).alias("market_capitalization"),
        *[lenient_double(field_text(o, k)).alias(c) for k, c in OVERVIEW_DOUBLES],
        F.col("body").alias("raw_payload"),
    )
    # An empty name is written as two quotes, so only bodies with those are searched for a bar without a date.
    undated = F.when(is_prices & F.col("body").contains('""'), F.to_json(field(as_object(field(o, SERIES_KEY)), "")))
    s2 = s1.select(
        *REQUEST_COLUMNS,
        F.when(o.isNull(), "malformed").when(has_key(o, "Information"), "information").when(has_key(o, "Note"), "note")
        .alias("_notice"),
        F.when(has_key(o, "Information"), field_text(o, "Information")).otherwise(field_text(o, "Note")).alias("_message"),
        F.when(is_prices, field(o, SERIES_KEY).try_cast("map<string,map<string,string>>")).alias("_series"),
        undated.alias("_undated"),
        F.when(is_income, F.concat(F.transform(as_array(field(o, "annualReports")), _tag("ANNUAL")),
                                   F.transform(as_array(field(o, "quarterlyReports")), _tag("QUARTERLY"))))
        .alias("_tagged"),
        F.when(is_indicator, F.transform(as_array(field(o, "data")), _tag("OBSERVATION"))).alias("_data"),
        F.when(is_overview | is_indicator, _keys(o)).alias("_names"),
        F.when(is_overview, is_string(field(o, "Symbol"))).alias("_has_symbol"),
        F.when(is_overview, overview).alias("overview"),
        F.when(is_income, F.when(has_key(o, "symbol"), field_text(o, "symbol")).otherwise(F.col("entity")))
        .alias("ticker"),
        F.when(is_indicator, F.coalesce(F.nullif(field_text(o, "unit"), F.lit("")), F.lit("UNKNOWN"))).alias("unit"),
    )
    s3 = s2.select("*", F.transform(F.map_entries("_series"), _bar_texts(shape)).alias("_bar_texts")).drop("_series")
    s4 = s3.select(
        *REQUEST_COLUMNS, "_notice", "_message", "_has_symbol", "overview", "ticker", "unit", "_bar_texts",
        F.transform("_bar_texts", _bar(shape)).alias("bars"),
        F.transform("_tagged", _report).alias("reports"),
        F.transform("_data", _observation).alias("observations"),
        _unmapped(shape, is_prices, is_overview, is_income, is_indicator).alias("unmapped"),
    )
    b, r, obs = F.col("bars"), F.col("reports"), F.col("observations")

    shape_ok = (
        F.when(is_prices, b.isNotNull())
        .when(is_overview, F.col("_has_symbol") & (F.col("overview.symbol") != ""))
        .when(is_income, r.isNotNull())
        .when(is_indicator, obs.isNotNull())
        .otherwise(F.lit(False))
    )
    empty = (F.when(is_prices, F.coalesce(F.size(b) == 0, F.lit(False)))
             .when(is_indicator, F.coalesce(F.size(obs) == 0, F.lit(False)))
             .otherwise(F.lit(False)))
    bad_value = F.when(is_prices, F.array_contains(F.zip_with("_bar_texts", b, _is_valid(shape)), False)).otherwise(F.lit(False))
    income_keys = F.transform(r, lambda x: F.when(x["fiscal_date_ending"].isNotNull(),
                                                  F.struct(x["report_type"], x["fiscal_date_ending"])))
    duplicate = (F.when(is_income, F.col("ticker").isNotNull() & _repeats(income_keys))
                 .when(is_indicator, _repeats(F.transform(obs, lambda x: x["observation_date"])))
                 .otherwise(F.lit(False)))

    status = (F.when(F.col("attempts") == 0, "no_response")
              .when(F.col("http_status") >= 400, "http_error")
              .when(F.col("_notice").isNotNull(), F.col("_notice"))
              .when(~shape_ok, "bad_shape")
              .when(empty, "empty")
              .when(bad_value, "bad_value")
              .when(duplicate, "duplicate_key")
              .otherwise("ok"))
    loadable = (F.when(is_prices, F.size(F.filter(b, lambda x: x["trade_date"].isNotNull())))
                .when(is_overview, F.lit(1))
                .when(is_income, F.when(F.col("ticker").isNull(), F.lit(0)).otherwise(
                    F.size(F.filter(r, lambda x: x["fiscal_date_ending"].isNotNull()))))
                .when(is_indicator, F.size(F.filter(obs, lambda x: x["observation_date"].isNotNull())))
                .otherwise(F.lit(0)))

    classified = s4.select("*", status.alias("status"))
    st = F.col("status")
    return classified.select(
        *REQUEST_COLUMNS, "status",
        F.when(st.isin("information", "note"), F.col("_message")).alias("message"),
        F.when(st == "ok", loadable).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
        "bars", "overview", "ticker", "reports", "unit", "observations", "unmapped",
    )


def response_status(parsed: DataFrame) -> DataFrame:
    return parsed.select("seq", "endpoint", "entity", "status", "message", "n_rows")


def _ok(parsed: DataFrame, *endpoints: str) -> DataFrame:
    return parsed.where(F.col("endpoint").isin(*endpoints) & (F.col("status") == "ok"))


def flatten_bars(parsed: DataFrame) -> DataFrame:
    """One typed row per distinct date key of every ok price response, with the columns of its shape."""
    return (_ok(parsed, PRICES).select("seq", F.col("entity").alias("ticker"), F.inline("bars"))
            .drop("element"))


def flatten_daily_prices(parsed: DataFrame) -> DataFrame:
    """One typed OHLCV row per distinct date key of every ok price response."""
    return flatten_bars(parsed).select("seq", "ticker", "trade_date", *PRICE_COLUMNS, "volume")


def project_company_overview(parsed: DataFrame) -> DataFrame:
    """The sixteen mapped overview fields, typed, plus the whole payload."""
    return _ok(parsed, OVERVIEW).select("seq", "overview.*")


def flatten_income_statements(parsed: DataFrame) -> DataFrame:
    """One typed row per annual or quarterly report of every ok income response."""
    return (_ok(parsed, INCOME)
            .select("seq", "ticker", F.inline("reports"))
            .select("seq", "ticker", "report_type", "fiscal_date_ending", "reported_currency",
                    *INCOME_AMOUNTS, "raw_payload"))


def flatten_indicator_series(parsed: DataFrame, with_endpoint: bool = False) -> DataFrame:
    """One typed row per observation of every ok indicator response.

    The indicator name and interval are the request's; ``with_endpoint`` also
    keeps the endpoint the series came from.
    """
    extra = ["endpoint"] if with_endpoint else []
    return (_ok(parsed, *INDICATOR_ENDPOINTS)
            .select("seq", F.col("entity").alias("indicator_name"), "unit", "interval", *extra,
                    F.inline("observations"))
            .select("seq", "indicator_name", "observation_date", "observation_value", "unit",
                    "interval", "raw_payload", *extra))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rows of ok responses that cannot be stored because a key part is null."""
    cols = ["seq", "endpoint", "entity", F.lit("null_key").alias("reason")]
    prices = (_ok(parsed, PRICES).select(*cols, F.explode("bars").alias("x"))
              .where(F.col("x.trade_date").isNull()).select(*cols[:3], "reason", F.col("x.element").alias("element")))
    income = (_ok(parsed, INCOME).select(*cols, "ticker", F.explode("reports").alias("x"))
              .where(F.col("ticker").isNull() | F.col("x.fiscal_date_ending").isNull())
              .select(*cols[:3], "reason", F.col("x.raw_payload").alias("element")))
    indicators = (_ok(parsed, *INDICATOR_ENDPOINTS).select(*cols, F.explode("observations").alias("x"))
                  .where(F.col("x.observation_date").isNull())
                  .select(*cols[:3], "reason", F.col("x.raw_payload").alias("element")))
    return prices.unionByName(income).unionByName(indicators)
