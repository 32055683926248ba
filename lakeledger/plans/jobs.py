"""Runnable jobs over one folder of landing-zone and raw tables.

Each job takes a ``SparkSession`` and the folder holding the tables and
returns a DataFrame. Jobs that derive from the landed responses parse them
once into a staging table; jobs that depend on the tables "after a load" run
the loader first and work on the tables it publishes.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger import schemas
from lakeledger.operators import (access, approx, filings, fundamentals, history, macro, market, monitoring, quality,
                                  sections, validation, vector_store)
from lakeledger.operators import responses as R
from lakeledger.plans.ingest import DEFAULT_RUN_ID, IngestRun, ingest_all_endpoints, parsed_responses, stamp
from lakeledger.plans.store import TableStore, input_version, stage
from lakeledger.plans.warehouse import Warehouse
from lakeledger.session import prepare
from lakeledger.sources import landing
from lakeledger.sources.tables import Tables

log = logging.getLogger(__name__)

DEFAULT_SEED = 42
# Questions retrieval runs when the caller gives none.
DEFAULT_QUESTIONS = (
    ("q1", "total revenue and net income for the fiscal year"),
    ("q2", "risk factors affecting the business"),
    ("q3", "interest expense on deposits and debt"),
    ("q4", "operating segment margin"),
)


def _tables(spark: SparkSession, folder: str) -> Tables:
    prepare(spark)
    return Tables(spark, folder)


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_responses(_tables(spark, folder))


# Landing zone -----------------------------------------------------------------

def request_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return landing.request_manifest(_tables(spark, folder).tracked_entities)


def landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return landing.landed_responses(t.api_requests, t.api_responses).drop("output_size", "interval")


def response_status(spark: SparkSession, folder: str) -> DataFrame:
    return R.response_status(_parsed(spark, folder))


def flatten_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    return R.flatten_daily_prices(_parsed(spark, folder))


def project_company_overview(spark: SparkSession, folder: str) -> DataFrame:
    return R.project_company_overview(_parsed(spark, folder))


def flatten_income_statements(spark: SparkSession, folder: str) -> DataFrame:
    return R.flatten_income_statements(_parsed(spark, folder))


def flatten_indicator_series(spark: SparkSession, folder: str) -> DataFrame:
    return R.flatten_indicator_series(_parsed(spark, folder))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.rejected_rows(_parsed(spark, folder))


def last_response_wins(spark: SparkSession, folder: str) -> DataFrame:
    return market.last_response_wins(flatten_daily_prices(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    from lakeledger.plans.ingest import run_summary as summarize
    return summarize(_parsed(spark, folder))


# Guard and raw-table SQL --------------------------------------------------------

def _raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = _tables(spark, folder)
    return {name: t.get(name) for name in schemas.TARGET_KEYS}


def duplicate_key_guard(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_guard(_raw_tables(spark, folder))


def duplicate_sample(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_sample(_raw_tables(spark, folder))


# An example of caller-supplied SQL: bars and distinct trading days per ticker.
EXAMPLE_QUERY = """
SELECT ticker, count(*) AS n_rows, count(DISTINCT trade_date) AS n_days,
       min(trade_date) AS first_day, max(trade_date) AS last_day
FROM stock_prices_raw GROUP BY ticker
"""

# An example of caller-supplied statements: a table of each series' latest value.
EXAMPLE_STATEMENTS = (
    "CREATE OR REPLACE TEMPORARY VIEW priced AS SELECT * FROM stock_prices_raw WHERE trade_date IS NOT NULL",
    "CREATE TABLE latest_values USING parquet AS SELECT ticker AS name, max_by(close_price, trade_date) AS value, "
    "max(trade_date) AS on_day FROM priced GROUP BY ticker",
    "INSERT INTO latest_values SELECT indicator_name, max_by(observation_value, observation_date), "
    "max(observation_date) FROM economic_indicators_raw WHERE observation_date IS NOT NULL GROUP BY indicator_name",
    "SELECT * FROM latest_values",
    "DROP TABLE latest_values",
)


def run_statements(warehouse: Warehouse, statements: Sequence[str]) -> DataFrame:
    """Run SQL statements one after another, the warehouse's tables by their plain names; returns the last rows that
    a statement gave."""
    spark = warehouse.spark
    before = spark.catalog.currentDatabase()
    warehouse.attach_all()
    spark.catalog.setCurrentDatabase(warehouse.name)
    try:
        result = None
        for number, statement in enumerate(statements, start=1):
            out = spark.sql(statement)
            if out.columns:  # rows that later statements could change are written out first
                result = out if number == len(statements) else stage(out, "statement-result")
        return result or out
    finally:
        spark.catalog.setCurrentDatabase(before)


def _with_raw_tables(spark: SparkSession, folder: str, warehouse: Warehouse | None) -> Warehouse:
    """The warehouse with the four raw tables in it; those never loaded start as the folder's own."""
    warehouse = warehouse or Warehouse.for_folder(spark, folder)
    for name, df in _raw_tables(spark, folder).items():
        warehouse.start(name, df)
    return warehouse


def ad_hoc_sql(spark: SparkSession, folder: str, query: str = EXAMPLE_QUERY,
               warehouse: Warehouse | None = None) -> DataFrame:
    """Run caller-supplied SQL over the four raw tables as the last load left them."""
    return run_statements(_with_raw_tables(spark, folder, warehouse), [query])


def ad_hoc_statement(spark: SparkSession, folder: str, statements: Sequence[str] = EXAMPLE_STATEMENTS,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Run caller-supplied DDL or DML against the raw tables; returns the last rows that a statement gave.

    Statements change the tables of the warehouse, never the files in ``folder``.
    """
    return run_statements(_with_raw_tables(spark, folder, warehouse), statements)


def append_raw_tables(spark: SparkSession, folder: str, suffix: str = "_archive",
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Append each raw table to its archive table, whatever its keys, and report the rows written."""
    warehouse = warehouse or Warehouse.for_folder(spark, folder)
    written = [(name + suffix, True, warehouse.append(name + suffix, df))
               for name, df in _raw_tables(spark, folder).items()]
    return spark.createDataFrame(written, "table_name string, success boolean, n_rows bigint")


def validate_tables(spark: SparkSession, folder: str, tests: Sequence[validation.DataTest] = validation.RAW_TABLE_TESTS,
                    warehouse: Warehouse | None = None, stop_on_failure: bool = False) -> DataFrame:
    """Run data tests over the raw tables of ``folder``; returns one row for each test.

    Failing rows are kept whole in ``<table>_failures``. With ``stop_on_failure`` a failed test
    raises ``TablesNotValid``, so that a job that publishes the tables ends there.
    """
    read = _tables(spark, folder).get
    warehouse = warehouse or Warehouse.for_folder(spark, folder)
    failures = {table: warehouse.overwrite(f"{table}_failures", rows)
                for table, rows in validation.failures_by_table(tests, read).items()}
    report = warehouse.overwrite("test_report", validation.test_report(tests, failures, read))
    failed = [row.test_id for row in report.where(~F.col("passed")).select("test_id").collect()]
    log.warning("data tests: %s", f"failed {failed}" if failed else "all passed")
    if failed and stop_on_failure:
        raise validation.TablesNotValid(", ".join(failed))
    return report


def repair_raw_tables(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clear duplicate and null keys out of the four raw tables; returns the keys that lost rows.

    Given the ``warehouse`` that loads use, its tables are repaired in place. Without one, the folder's
    own tables are repaired into a database of their own. Removed rows are kept whole, with
    the reason, in ``<table>_quarantine``.
    """
    if warehouse is None:
        warehouse = Warehouse.for_folder(spark, folder, "repaired")
        for name, df in _raw_tables(spark, folder).items():
            warehouse.overwrite(name, df)
    reports = []
    for name, keys in schemas.TARGET_KEYS.items():
        numbered = stage(warehouse.read(name).withColumn("row_id", F.monotonically_increasing_id()), f"numbered-{name}")
        removed = stage(quality.surplus_rows(numbered, keys), f"removed-{name}")
        if not removed.isEmpty():
            warehouse.append(f"{name}_quarantine", removed.drop("row_id"))
            warehouse.overwrite(name, numbered.join(removed.select("row_id"), "row_id", "left_anti").drop("row_id"))
        reports.append(quality.removal_report(removed, keys, name))
    return reduce(DataFrame.unionByName, reports)


def append_load_history(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN_ID,
                        loaded_at: dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Append every parsed price row of a run to an append-only history; returns the history.

    The history starts as ``stock_prices_raw``. Rows are appended in place with no key handling,
    null dates included, so a second call adds them again.
    """
    run = IngestRun(spark, _tables(spark, folder), run_id, loaded_at, warehouse)
    run.warehouse.start("load_history", run.tables.stock_prices_raw)
    rows = stamp(R.flatten_daily_prices(run.parsed), "stock_prices_raw", run_id, run.loaded_at)
    log.info("appended %d rows to the load history", run.warehouse.append("load_history", rows))
    return run.warehouse.read("load_history")


# Loads --------------------------------------------------------------------------

def _load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    from lakeledger.plans.ingest import ingest_table
    return ingest_table(spark, folder, table)


def ingest_stock_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "stock_prices_raw")


def ingest_company_overview(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "company_overview_raw")


def ingest_income_statements(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "income_statement_raw")


def ingest_economic_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "economic_indicators_raw")


def ingest_all(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_all_endpoints(spark, _tables(spark, folder).folder)


class LoadedTables:
    """The four raw tables after one loader run, loaded on first use.

    Another session's load replaces files of these tables at any time, also between a job's call and the
    reading of its result. So jobs get copies, or what they derive from a table, written while no other session can change it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.run = IngestRun(spark, _tables(spark, folder))
        self._loaded: set[str] = set()
        self._copies: dict[str, DataFrame] = {}

    def _load(self, table: str) -> None:
        if table not in self._loaded:
            self.run.load(table)
            self._loaded.add(table)

    def derive(self, table: str, name: str, build: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """What ``build`` makes of the loaded table, written once under ``name``."""
        if name not in self._copies:
            with self.run.warehouse.changing(table):
                self._load(table)
                self._copies[name] = stage(build(self.run.warehouse.read(table)), name)
        return self._copies[name]

    def get(self, table: str) -> DataFrame:
        return self.derive(table, table)

    def need(self, *tables: str) -> "LoadedTables":
        """Load several tables at once, as concurrent jobs over the shared parse."""
        from concurrent.futures import ThreadPoolExecutor
        self.run.parsed
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(self._load, tables))
        return self

    @property
    def clean(self) -> DataFrame:
        return self.derive("stock_prices_raw", "clean_bars", market.clean_market_data)

    @property
    def statements(self) -> DataFrame:
        return fundamentals.statement_rows(self.get("income_statement_raw"))


# Market analytics -----------------------------------------------------------------

def clean_market_data(spark: SparkSession, folder: str) -> DataFrame:
    lt = LoadedTables(spark, folder)
    return lt.run.warehouse.overwrite("market_data", lt.clean)


def _returns(spark: SparkSession, folder: str) -> DataFrame:
    return market.daily_returns(LoadedTables(spark, folder).clean)


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return _returns(spark, folder)


def adjusted_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Returns of the tickers that are tracked through the endpoint with dividends and splits."""
    responses = _tables(spark, folder).adjusted_price_responses
    landed = landing.counted_responses(responses, "entity", "output_size", "requested_at").select(
        "*", F.lit(R.PRICES).alias("endpoint"), *[F.lit(None).cast("string").alias(c) for c in ("run_id", "interval")])
    parsed = stage(R.parse_responses(landed, R.ADJUSTED_BARS), "parsed-adjusted")
    return market.adjusted_daily_returns(R.flatten_bars(parsed))


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    return market.moving_averages(LoadedTables(spark, folder).clean)


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return market.rolling_volatility(_returns(spark, folder))


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    return market.monthly_bars(LoadedTables(spark, folder).clean)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return market.max_drawdown(LoadedTables(spark, folder).clean)


def top_movers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return market.top_movers_per_day(_returns(spark, folder))


def trading_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return market.trading_day_gaps(LoadedTables(spark, folder).clean)


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return market.volume_anomalies(LoadedTables(spark, folder).clean)


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    return market.market_beta(_returns(spark, folder))


def sector_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    lt = LoadedTables(spark, folder).need("stock_prices_raw", "company_overview_raw")
    return market.sector_return_correlation(market.daily_returns(lt.clean), lt.get("company_overview_raw"))


def late_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return market.late_revisions(flatten_daily_prices(spark, folder))


def price_change_capture(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    incoming = market.last_response_wins(R.flatten_daily_prices(parsed_responses(t)))
    return market.price_change_capture(t.stock_prices_raw, incoming)


def refresh_changed_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh monthly bars after a price load, recomputing only the ticker-months that changed."""
    t = _tables(spark, folder)
    run = IngestRun(spark, t)
    before = t.stock_prices_raw
    previous = stage(market.monthly_bars(market.clean_market_data(before)), "monthly_before")
    changes = market.price_change_capture(before, market.last_response_wins(R.flatten_daily_prices(run.parsed)))
    after = run.load("stock_prices_raw").result
    refreshed = market.refresh_monthly_bars(previous, changes, market.clean_market_data(after))
    return run.warehouse.overwrite("monthly_bars", refreshed)


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_return_quantiles(_returns(spark, folder))


def sampled_bar_audit(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return approx.sampled_bar_audit(LoadedTables(spark, folder).clean, seed)


def approx_distinct_entities_daily(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_entities_daily(_tables(spark, folder).api_requests)


# Fundamentals and macro -----------------------------------------------------------

def income_margins(spark: SparkSession, folder: str) -> DataFrame:
    return fundamentals.income_margins(LoadedTables(spark, folder).statements)


def revenue_growth_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return fundamentals.revenue_growth_yoy(LoadedTables(spark, folder).statements)


def trailing_twelve_months(spark: SparkSession, folder: str) -> DataFrame:
    return fundamentals.trailing_twelve_months(LoadedTables(spark, folder).statements)


def quarterly_annual_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return fundamentals.quarterly_annual_reconciliation(LoadedTables(spark, folder).statements)


def _profiles(lt: LoadedTables, with_ratios: bool = False) -> DataFrame:
    lt.need("company_overview_raw", "income_statement_raw", "stock_prices_raw")
    return fundamentals.company_profiles(lt.get("company_overview_raw"), lt.statements, lt.clean, with_ratios)


def company_profiles(spark: SparkSession, folder: str) -> DataFrame:
    lt = LoadedTables(spark, folder)
    return lt.run.warehouse.overwrite("company_profiles", _profiles(lt))


def payload_valuation_ratios(spark: SparkSession, folder: str) -> DataFrame:
    lt = LoadedTables(spark, folder).need("company_overview_raw", "stock_prices_raw")
    return fundamentals.payload_valuation_ratios(lt.get("company_overview_raw"), lt.clean)


def company_overview_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return history.company_overview_history(R.project_company_overview(parsed_responses(t)), t.api_requests)


def sector_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return fundamentals.sector_rollup(_profiles(LoadedTables(spark, folder)))


def pe_from_latest_close(spark: SparkSession, folder: str) -> DataFrame:
    return fundamentals.pe_from_latest_close(_profiles(LoadedTables(spark, folder), with_ratios=True))


def share_class_groups(spark: SparkSession, folder: str) -> DataFrame:
    return fundamentals.share_class_groups(LoadedTables(spark, folder).get("company_overview_raw"))


def _kept_indicators(lt: LoadedTables) -> DataFrame:
    return lt.derive("economic_indicators_raw", "kept_indicators", macro.kept_observations)


def indicator_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    return macro.indicator_yoy_change(_kept_indicators(LoadedTables(spark, folder)))


def prices_with_macro_asof(spark: SparkSession, folder: str) -> DataFrame:
    lt = LoadedTables(spark, folder)
    return macro.prices_with_macro_asof(lt.clean, _kept_indicators(lt))


def interval_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return monitoring.interval_conflicts(R.flatten_indicator_series(parsed_responses(t)),
                                         t.economic_indicators_raw)


# Quality, monitoring, access ----------------------------------------------------------

def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    lt = LoadedTables(spark, folder).need(*schemas.TARGET_KEYS)
    return reduce(DataFrame.unionByName, [
        lt.derive(name, f"profile-{name}", lambda rows, name=name: quality.column_profiles({name: rows}))
        for name in schemas.TARGET_KEYS])


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    lt = LoadedTables(spark, folder).need("stock_prices_raw", "income_statement_raw", "company_overview_raw")
    return quality.orphan_references(lt.get("stock_prices_raw"), lt.get("income_statement_raw"),
                                     lt.get("company_overview_raw"), _tables(spark, folder).sec_filings)


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.failure_streaks(_parsed(spark, folder))


def throttle_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.throttle_rate_hourly(_parsed(spark, folder))


def _latest_request(t: Tables):
    return t.api_requests.agg(F.max("requested_at")).first()[0]


def stale_entities(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return monitoring.stale_entities(landing.request_manifest(t.tracked_entities), parsed_responses(t),
                                     _latest_request(t))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return monitoring.late_arrivals(t.api_requests, t.api_responses)


def entity_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return monitoring.entity_coverage_daily(landing.tracked_requests(t.tracked_entities), t.api_requests,
                                            parsed_responses(t))


def response_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return monitoring.response_latency_percentiles(t.api_requests, t.api_responses)


def payload_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.payload_field_drift(_parsed(spark, folder))


def masked_company_view(spark: SparkSession, folder: str) -> DataFrame:
    return access.masked_company_view(LoadedTables(spark, folder).get("company_overview_raw"))


def _entitled(lt: LoadedTables, as_of) -> DataFrame:
    grants = _tables(lt.spark, lt.run.tables.folder).access_grants
    return access.entitled_tickers(grants, _profiles(lt), as_of)


def entitled_tickers(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    lt = LoadedTables(spark, folder)
    return _entitled(lt, as_of or _latest_request(lt.run.tables))


def entitled_prices(spark: SparkSession, folder: str, grantee: str | None = None, as_of=None) -> DataFrame:
    lt = LoadedTables(spark, folder)
    as_of = as_of or _latest_request(lt.run.tables)
    if grantee is None:
        grantee = lt.run.tables.access_grants.agg(F.min("grantee")).first()[0]
    return access.entitled_prices(lt.clean, _entitled(lt, as_of), grantee)


# Filings ------------------------------------------------------------------------------

def ingest_filings(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load fetched filings into the raw filings table, one row per accession; returns the table.

    Every fetch is remembered by its id, so fetches are counted over all loads and a repeated load
    changes nothing. Only the partitions that the fetches fall into are written.
    """
    t = _tables(spark, folder)
    warehouse = warehouse or Warehouse.for_folder(spark, folder)
    fetches = t.sec_filings
    work = input_version(fetches)
    with warehouse.changing("sec_filings_raw"):
        if warehouse.is_done("sec_filings_raw", work):
            return warehouse.read("sec_filings_raw")
        ids = fetches.select("accession_no", "filing_id").distinct()
        if warehouse.exists("filing_fetches"):
            known = warehouse.read("filing_fetches")
            ids = stage(ids.join(known, ["accession_no", "filing_id"], "left_anti"), "new-fetches")
        warehouse.append("filing_fetches", ids)
        if warehouse.exists("sec_filings_raw"):
            merged = filings.upsert_filings(warehouse.affected("sec_filings_raw", fetches), fetches,
                                            warehouse.read("filing_fetches"))
            table = warehouse.publish("sec_filings_raw", stage(merged, "merged-filings"))
        else:
            table = warehouse.overwrite("sec_filings_raw", filings.current_filings(fetches))
        warehouse.mark_done("sec_filings_raw", work)
        return table


def _current_filings(spark: SparkSession, folder: str) -> DataFrame:
    return filings.current_filings(_tables(spark, folder).sec_filings)


def filing_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    return filings.filing_text_clean(_current_filings(spark, folder))


def filing_sections(spark: SparkSession, folder: str) -> DataFrame:
    return sections.filing_sections(filing_text_clean(spark, folder))


def filing_section_changes(spark: SparkSession, folder: str) -> DataFrame:
    return sections.filing_section_changes(stage(filing_sections(spark, folder), "filing-sections"),
                                           _current_filings(spark, folder))


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    return stage(filings.filing_chunks(filing_text_clean(spark, folder)), "filing_chunks")


def filing_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return _chunks(spark, folder)


def filing_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    return filings.filing_term_stats(_chunks(spark, folder))


def _questions(spark: SparkSession, questions=None) -> DataFrame:
    return spark.createDataFrame(list(questions or DEFAULT_QUESTIONS), "query_id string, query_text string")


def filing_retrieval_topk(spark: SparkSession, folder: str, questions=None) -> DataFrame:
    return filings.filing_retrieval_topk(_chunks(spark, folder), _questions(spark, questions))


def approx_filing_retrieval(spark: SparkSession, folder: str, questions=None) -> DataFrame:
    return filings.approx_filing_retrieval(_chunks(spark, folder), _questions(spark, questions))


def filing_chunk_embeddings(spark: SparkSession, folder: str, embed: filings.Embed | None = None) -> DataFrame:
    """A vector for each filing chunk, by the model ``embed`` or, without one, by hashing its terms."""
    return filings.embed_chunks(_chunks(spark, folder), embed)


def question_context(spark: SparkSession, folder: str, questions=None) -> DataFrame:
    """For each question its best filing passages, with the company's figures beside them."""
    chunks = _chunks(spark, folder)
    found = stage(filings.filing_retrieval_topk(chunks, _questions(spark, questions)), "found-passages")
    return filings.passages_with_figures(found, chunks, _current_filings(spark, folder),
                                         _profiles(LoadedTables(spark, folder)))


def refresh_vector_store(spark: SparkSession, folder: str, embed: filings.Embed | None = None,
                         stored_until: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Bring the table ``filing_vectors`` up to date with the fetched filings; returns the chunks that differed.

    Given a ``warehouse``, its store is refreshed, and one never written starts with the filings fetched before
    ``stored_until``. Without one, a store in a database of its own starts there on every call. A
    refresh that was stopped is completed by the next one.
    """
    fetches = _tables(spark, folder).sec_filings
    chunks_of = lambda rows: filings.filing_chunks(filings.filing_text_clean(filings.current_filings(rows)))
    first = vector_store.new_store(stage(chunks_of(fetches.where(F.col("fetched_at") < F.lit(stored_until))), "stored-chunks"),
                                   embed)
    if warehouse:
        store = warehouse.start("filing_vectors", first)
    else:
        warehouse = Warehouse.for_folder(spark, folder, "vectors")
        store = warehouse.overwrite("filing_vectors", first)
    changes = stage(vector_store.store_changes(store, chunks_of(fetches)), "vector-changes")
    if not changes.isEmpty():
        affected = warehouse.affected("filing_vectors", changes)
        rows = stage(vector_store.apply_changes(affected, store, changes, embed), "changed-vectors")
        warehouse.replace("filing_vectors", changes, rows)
    return changes


def filing_financial_tables(spark: SparkSession, folder: str) -> DataFrame:
    return filings.filing_financial_tables(_current_filings(spark, folder))


def reconcile_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored income statements against the figures in the companies' own filings."""
    return filings.reconcile_filings(stage(LoadedTables(spark, folder).statements, "statements"), _current_filings(spark, folder))


def filing_refetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    return filings.filing_refetch_changes(_tables(spark, folder).sec_filings)


# Streams ------------------------------------------------------------------------------

def _landing_glob(folder: str) -> str:
    """The responses table as a stream source: a glob matching only its file or folder."""
    return f"{folder.rstrip('/')}/api_responses.parque[t]"


def _stream_root(spark: SparkSession) -> str:
    return TableStore(spark).root


def stream_ingest_responses(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN_ID,
                            loaded_at: dt.datetime | None = None) -> DataFrame:
    """Stream the landed responses into the four raw tables; returns the final stock_prices_raw."""
    from lakeledger.plans.ingest import default_loaded_at
    from lakeledger.streaming import responses as S
    t = _tables(spark, folder)
    store = TableStore(spark)
    loaded_at = loaded_at or default_loaded_at(t.api_responses)
    S.drain(S.ingest_stream(spark, _landing_glob(folder), t, store, f"{store.root}/_checkpoint",
                            run_id, loaded_at))
    final = S.stream_table(spark, store, "stock_prices_raw")
    return final if final is not None else t.stock_prices_raw


def stream_latest_close(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed responses into the per-ticker latest-close table and return it."""
    from lakeledger.streaming import responses as S
    t = _tables(spark, folder)
    store = TableStore(spark)
    S.drain(S.latest_close_stream(spark, _landing_glob(folder), t.api_requests, store,
                                  f"{store.root}/_checkpoint"))
    state = S.latest_close(store)
    return state if state is not None else spark.createDataFrame(
        [], "ticker string, last_trade_date date, last_close double, seq bigint")


def stream_response_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream hourly response counts per endpoint; returns finished windows plus, once drained,
    the windows the watermark still holds open."""
    from lakeledger.streaming import responses as S
    t = _tables(spark, folder)
    root = _stream_root(spark)
    landing = _landing_glob(folder)
    S.drain(S.response_counts_stream(spark, landing, t.api_requests, f"{root}/windows", f"{root}/_checkpoint"))
    finished = spark.read.parquet(f"{root}/windows")
    still_open = S.open_window_counts(spark, landing, t.api_requests).join(
        finished.select("endpoint", "window_start"), ["endpoint", "window_start"], "left_anti")
    return finished.unionByName(still_open)
