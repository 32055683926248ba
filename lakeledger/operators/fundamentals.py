"""Company fundamentals from the raw statement and overview tables: margins,
growth, trailing sums, reconciliation, profiles, sector rollups, P/E and
share-class groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.parsing import field_text, lenient_double, with_payload_fields
from lakeledger.operators.market import normalize_symbol

STATEMENT_KEYS = ("ticker", "fiscal_date_ending", "report_type")
QUARTER_OFFSETS = (0, 3, 6, 9)


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def _month_end_before(date: Column, months: int) -> Column:
    """Last day of the month ``months`` months before ``date``'s month."""
    return F.last_day(F.add_months(F.trunc(date, "month"), -months))


def statement_rows(income: DataFrame) -> DataFrame:
    """One stored statement per key with non-null ticker and date: the latest
    ``loaded_at`` wins, ties the greatest ``raw_payload`` text."""
    rows = income.where(F.col("ticker").isNotNull() & F.col("fiscal_date_ending").isNotNull())
    others = [c for c in rows.columns if c not in STATEMENT_KEYS]
    return (rows.groupBy(*STATEMENT_KEYS)
            .agg(F.max_by(F.struct(*others), F.struct("loaded_at", "raw_payload")).alias("s"))
            .select(*STATEMENT_KEYS, "s.*"))


def income_margins(statements: DataFrame) -> DataFrame:
    return statements.select(
        "ticker", "fiscal_date_ending", "report_type", "reported_currency", "total_revenue",
        _ratio("gross_profit", "total_revenue").alias("gross_margin"),
        _ratio("operating_income", "total_revenue").alias("operating_margin"),
        _ratio("net_income", "total_revenue").alias("net_margin"))


def revenue_growth_yoy(statements: DataFrame) -> DataFrame:
    """Growth against the same report type dated at the month end one year earlier."""
    cur = statements.select("ticker", "report_type", "fiscal_date_ending", "total_revenue",
                            _month_end_before(F.col("fiscal_date_ending"), 12).alias("_prior_date"))
    prior = statements.select("ticker", "report_type", F.col("fiscal_date_ending").alias("_prior_date"),
                              F.col("total_revenue").alias("prior_revenue"))
    j = cur.join(prior, ["ticker", "report_type", "_prior_date"], "left")
    return j.select("ticker", "fiscal_date_ending", "report_type", "total_revenue", "prior_revenue",
                    F.when(F.col("prior_revenue") != 0,
                           F.col("total_revenue").cast("double") / F.col("prior_revenue").cast("double") - 1)
                    .alias("revenue_growth"))


def _quarter_window(anchors: DataFrame, quarters: DataFrame) -> DataFrame:
    """Anchor rows joined to the quarterly rows at month ends 0, 3, 6 and 9 months earlier."""
    offsets = F.array(*[F.lit(m) for m in QUARTER_OFFSETS])
    want = anchors.select("*", F.explode(offsets).alias("_off")).withColumn(
        "_qdate", F.last_day(F.add_months(F.col("fiscal_date_ending"), -F.col("_off"))))
    q = quarters.select("ticker", F.col("fiscal_date_ending").alias("_qdate"),
                        F.col("total_revenue").alias("_q_rev"), F.col("net_income").alias("_q_ni"),
                        F.lit(True).alias("_found"))
    return want.join(q, ["ticker", "_qdate"], "left")


def _exact_sum_of_four(c: str) -> Column:
    complete = (F.count("_found") == 4) & (F.count(c) == 4)
    return F.when(complete, F.sum(c)).cast("decimal(38,6)")


def trailing_twelve_months(statements: DataFrame) -> DataFrame:
    quarters = statements.where(F.col("report_type") == "QUARTERLY")
    j = _quarter_window(quarters.select("ticker", "fiscal_date_ending"), quarters)
    return (j.groupBy("ticker", "fiscal_date_ending")
            .agg(F.count("_found").cast("int").alias("n_quarters"),
                 _exact_sum_of_four("_q_rev").alias("ttm_revenue"),
                 _exact_sum_of_four("_q_ni").alias("ttm_net_income")))


def quarterly_annual_reconciliation(statements: DataFrame) -> DataFrame:
    quarters = statements.where(F.col("report_type") == "QUARTERLY")
    annual = statements.where(F.col("report_type") == "ANNUAL").select(
        "ticker", "fiscal_date_ending", F.col("total_revenue").alias("annual_revenue"))
    j = _quarter_window(annual, quarters)
    agg = (j.groupBy("ticker", "fiscal_date_ending", "annual_revenue")
           .agg(F.count("_found").cast("int").alias("n_quarters"),
                _exact_sum_of_four("_q_rev").alias("quarter_sum")))
    diff = (F.col("annual_revenue") - F.col("quarter_sum")).cast("decimal(38,6)")
    return agg.select("ticker", "fiscal_date_ending", "n_quarters", "annual_revenue", "quarter_sum",
                      diff.alias("difference")).withColumn("matches", F.col("difference") == 0)


def current_overviews(overview: DataFrame) -> DataFrame:
    """One overview per normalized non-empty symbol: latest ``loaded_at``, ties greatest payload."""
    rows = overview.withColumn("symbol", normalize_symbol("symbol")).where(F.col("symbol") != "")
    others = [c for c in rows.columns if c != "symbol"]
    return (rows.groupBy("symbol")
            .agg(F.max_by(F.struct(*others), F.struct("loaded_at", "raw_payload")).alias("o"))
            .select("symbol", "o.*"))


def latest_close(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("ticker")
            .agg(F.max("trade_date").alias("last_trade_date"),
                 F.max_by("close_price", "trade_date").alias("last_close")))


def company_profiles(overview: DataFrame, statements: DataFrame, clean: DataFrame,
                     with_ratios: bool = False) -> DataFrame:
    """One profile per company: overview fields, latest annual statement, latest clean close."""
    ov = current_overviews(overview)
    annual = (statements.where(F.col("report_type") == "ANNUAL")
              .withColumn("symbol", normalize_symbol("ticker"))
              .groupBy("symbol")
              .agg(F.max_by(F.struct("fiscal_date_ending", "total_revenue", "net_income"),
                            "fiscal_date_ending").alias("a"))
              .select("symbol", F.col("a.fiscal_date_ending").alias("latest_annual_date"),
                      F.col("a.total_revenue").alias("annual_revenue"),
                      F.col("a.net_income").alias("annual_net_income")))
    close = latest_close(clean).withColumnRenamed("ticker", "symbol")
    extra = ["eps", "peratio"] if with_ratios else []
    return (ov.select("symbol", "company_name", "sector", "industry", "market_capitalization", *extra)
            .join(annual, "symbol", "left").join(close, "symbol", "left")
            .select("symbol", "company_name", "sector", "industry", "market_capitalization",
                    "latest_annual_date", "annual_revenue", "annual_net_income", "last_trade_date",
                    "last_close", *extra))


def payload_valuation_ratios(overview: DataFrame, clean: DataFrame) -> DataFrame:
    """Price-to-book, dividend yield and implied market value of each profiled company.

    Book value, dividend and shares outstanding have no column of their own; they are read from
    the stored payload, where they are JSON text or numbers.
    """
    number = lambda name: lenient_double(field_text(F.col("payload"), name))
    rows = with_payload_fields(current_overviews(overview).select("symbol", "raw_payload")).select(
        "symbol", number("BookValue").alias("book_value"), number("DividendPerShare").alias("dividend_per_share"),
        number("SharesOutstanding").alias("shares_outstanding"))
    close = latest_close(clean).select(F.col("ticker").alias("symbol"), "last_close")
    price = F.col("last_close")
    return rows.join(close, "symbol", "left").select(
        "symbol", "last_close", "book_value", "dividend_per_share", "shares_outstanding",
        F.when(F.col("book_value") > 0, price / F.col("book_value")).alias("price_to_book"),
        F.when(price != 0, F.col("dividend_per_share") / price).alias("dividend_yield"),
        (price * F.col("shares_outstanding")).alias("implied_market_cap"))


def sector_rollup(profiles: DataFrame) -> DataFrame:
    """Counts and exact sums by sector and industry, with sector subtotals and a grand total."""
    g = F.grouping_id("sector", "industry")
    agg = (profiles.rollup("sector", "industry")
           .agg(g.alias("_g"), F.count("*").alias("n_companies"),
                F.sum("market_capitalization").cast("decimal(38,6)").alias("total_market_cap"),
                F.sum("annual_revenue").cast("decimal(38,6)").alias("total_annual_revenue")))
    level = F.when(F.col("_g") == 0, "industry").when(F.col("_g") == 1, "sector").otherwise("total")
    return agg.select(level.alias("level"), "sector", "industry", "n_companies", "total_market_cap",
                      "total_annual_revenue")


def pe_from_latest_close(profiles_with_ratios: DataFrame) -> DataFrame:
    p = profiles_with_ratios
    pe = F.when(F.col("eps") > 0, F.col("last_close") / F.col("eps"))
    return p.select("symbol", "last_close", "eps", F.col("peratio").alias("pe_reported"),
                    pe.alias("pe_recomputed")).withColumn(
        "pe_gap", F.col("pe_recomputed") - F.col("pe_reported"))


def share_class_groups(overview: DataFrame) -> DataFrame:
    """Registrants (CIK as stored) held by two or more distinct symbols."""
    rows = overview.where(F.col("cik").isNotNull() & (F.col("cik") != ""))
    pairs = rows.select("cik", "symbol").distinct()
    names = rows.where(F.col("company_name").isNotNull()).select("cik", "company_name").distinct()
    groups = (pairs.groupBy("cik")
              .agg(F.count("*").alias("n_symbols"), F.array_sort(F.collect_list("symbol")).alias("symbols"))
              .where(F.col("n_symbols") >= 2))
    named = names.join(groups.select("cik"), "cik", "left_semi").groupBy("cik").agg(
        F.array_sort(F.collect_list("company_name")).alias("company_names"))
    return groups.join(named, "cik", "left").select(
        "cik", "n_symbols", "symbols",
        F.coalesce("company_names", F.array().cast("array<string>")).alias("company_names"))
