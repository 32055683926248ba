"""Declared schemas of the landing tables and the four raw target tables.

Landed data is always read with these schemas instead of inferring them, so a
changed source file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
DATE, TS, BOOL = T.DateType(), T.TimestampType(), T.BooleanType()
AMOUNT = T.DecimalType(38, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


API_REQUESTS = _struct(
    ("seq", L), ("run_id", S), ("endpoint", S), ("entity", S), ("interval", S),
    ("output_size", S), ("requested_at", TS),
)

API_RESPONSES = _struct(
    ("seq", L), ("http_status", I), ("body", S), ("received_at", TS), ("source_file", S),
)

ADJUSTED_PRICE_RESPONSES = _struct(
    ("seq", L), ("entity", S), ("output_size", S), ("requested_at", TS), ("http_status", I), ("body", S),
    ("received_at", TS), ("source_file", S),
)

TRACKED_ENTITIES = _struct(
    ("entity", S), ("entity_kind", S), ("function_name", S), ("interval_label", S),
    ("is_active", BOOL), ("added_at", TS),
)

LINEAGE = (("ingestion_id", S), ("source_system", S), ("endpoint_name", S))

STOCK_PRICES_RAW = _struct(
    ("ticker", S), ("trade_date", DATE), ("open_price", D), ("high_price", D),
    ("low_price", D), ("close_price", D), ("volume", L), ("loaded_at", TS), *LINEAGE,
)

COMPANY_OVERVIEW_RAW = _struct(
    ("symbol", S), ("asset_type", S), ("company_name", S), ("cik", S), ("exchange", S),
    ("currency", S), ("country", S), ("sector", S), ("industry", S),
    ("latest_quarter", DATE), ("market_capitalization", AMOUNT), ("peratio", D),
    ("eps", D), ("beta", D), ("fifty_two_week_high", D), ("fifty_two_week_low", D),
    ("raw_payload", S), *LINEAGE, ("loaded_at", TS),
)

INCOME_AMOUNTS = (
    "total_revenue", "gross_profit", "cost_of_revenue", "operating_income",
    "operating_expenses", "ebitda", "ebit", "net_income", "research_and_development",
    "selling_general_and_admin", "interest_expense", "income_tax_expense",
)

INCOME_STATEMENT_RAW = _struct(
    ("ticker", S), ("report_type", S), ("fiscal_date_ending", DATE), ("reported_currency", S),
    *[(a, AMOUNT) for a in INCOME_AMOUNTS],
    ("raw_payload", S), *LINEAGE, ("loaded_at", TS),
)

ECONOMIC_INDICATORS_RAW = _struct(
    ("indicator_name", S), ("observation_date", DATE), ("observation_value", D),
    ("unit", S), ("interval", S), ("raw_payload", S), *LINEAGE, ("loaded_at", TS),
)

SEC_FILINGS = _struct(
    ("filing_id", L), ("accession_no", S), ("cik", S), ("ticker", S), ("form_type", S),
    ("fetched_at", TS), ("period_of_report", DATE), ("source_url", S), ("html", S),
)

ACCESS_GRANTS = _struct(
    ("grant_id", L), ("grantee", S), ("scope_kind", S), ("scope_value", S),
    ("granted_at", TS), ("revoked_at", TS),
)

# Natural keys of the four raw target tables, in key order.
TARGET_KEYS: dict[str, tuple[str, ...]] = {
    "stock_prices_raw": ("ticker", "trade_date"),
    "company_overview_raw": ("symbol",),
    "income_statement_raw": ("ticker", "fiscal_date_ending", "report_type"),
    "economic_indicators_raw": ("indicator_name", "observation_date"),
}

TARGET_SCHEMAS: dict[str, T.StructType] = {
    "stock_prices_raw": STOCK_PRICES_RAW,
    "company_overview_raw": COMPANY_OVERVIEW_RAW,
    "income_statement_raw": INCOME_STATEMENT_RAW,
    "economic_indicators_raw": ECONOMIC_INDICATORS_RAW,
}

# Endpoint each target table is loaded from (indicators come from three endpoints).
TARGET_ENDPOINTS: dict[str, tuple[str, ...]] = {
    "stock_prices_raw": ("TIME_SERIES_DAILY",),
    "company_overview_raw": ("OVERVIEW",),
    "income_statement_raw": ("INCOME_STATEMENT",),
    "economic_indicators_raw": ("REAL_GDP", "CPI", "UNEMPLOYMENT"),
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "api_requests": API_REQUESTS,
    "api_responses": API_RESPONSES,
    "adjusted_price_responses": ADJUSTED_PRICE_RESPONSES,
    "tracked_entities": TRACKED_ENTITIES,
    "sec_filings": SEC_FILINGS,
    "access_grants": ACCESS_GRANTS,
    **TARGET_SCHEMAS,
}

SOURCE_SYSTEM = "ALPHA_VANTAGE"
