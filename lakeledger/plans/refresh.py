"""The nightly refresh: from landed responses and filings to the tables that people use.

Ten tables are written in order, each from those before it: the raw tables, the cleaned ones
(silver) and the business-ready ones (gold). Each table is marked when it is complete, so a run that was stopped goes
on with the first table that isn't.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger import schemas
from lakeledger.operators import filings, fundamentals, market, quality
from lakeledger.plans.ingest import DEFAULT_RUN_ID, IngestRun
from lakeledger.plans.jobs import ingest_filings
from lakeledger.plans.store import input_version
from lakeledger.plans.warehouse import Warehouse
from lakeledger.sources.tables import Tables


class Derived(NamedTuple):
    """A table made from others of the warehouse."""

    layer: str
    table: str
    keys: tuple[str, ...]
    build: Callable[[Warehouse], DataFrame]


def financial_metrics(warehouse: Warehouse) -> DataFrame:
    """Margins of every statement with the revenue of a year before and its growth."""
    statements = fundamentals.statement_rows(warehouse.read("income_statement_raw"))
    growth = fundamentals.revenue_growth_yoy(statements).drop("total_revenue")
    return fundamentals.income_margins(statements).join(growth, list(fundamentals.STATEMENT_KEYS))


def company_profiles(warehouse: Warehouse) -> DataFrame:
    return fundamentals.company_profiles(
        warehouse.read("company_overview_raw"), fundamentals.statement_rows(warehouse.read("income_statement_raw")),
        warehouse.read("market_data"))


def derived_tables(embed: filings.Embed | None) -> list[Derived]:
    """The silver and gold tables in the order in which they are built."""
    return [
        Derived("silver", "market_data", ("ticker", "trade_date"),
                lambda w: market.clean_market_data(w.read("stock_prices_raw"))),
        Derived("silver", "sec_filings", ("accession_no",),
                lambda w: filings.filing_text_clean(w.read("sec_filings_raw"))),
        Derived("gold", "financial_metrics", fundamentals.STATEMENT_KEYS, financial_metrics),
        Derived("gold", "company_profiles", ("symbol",), company_profiles),
        Derived("gold", "document_embeddings", ("accession_no", "chunk_index"),
                lambda w: filings.embed_chunks(filings.filing_chunks(w.read("sec_filings")), embed)),
    ]


def table_state(warehouse: Warehouse, layer: str, table: str, keys: tuple[str, ...]) -> DataFrame:
    """One row: how many rows the table has and how many keys it stores more than once."""
    counted = warehouse.read(table).groupBy(*keys).agg(F.count("*").alias("n"))
    return counted.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                       F.count_if(F.col("n") > 1).alias("n_duplicate_keys")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "n_rows", "n_duplicate_keys")


def refresh_warehouse(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN_ID,
                      loaded_at: dt.datetime | None = None, embed: filings.Embed | None = None,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Bring all ten tables up to date with what has landed in ``folder``; returns what each now holds.

    ``embed`` is the text-embedding model for filing passages (see ``filings.embed_chunks``).
    The first duplicate keys of the raw tables are kept in ``duplicate_keys``.
    """
    run = IngestRun(spark, Tables(spark, folder), run_id, loaded_at, warehouse)
    warehouse = run.warehouse
    for table in schemas.TARGET_KEYS:
        run.load(table)
    run.statuses()
    run.rejects()
    ingest_filings(spark, folder, warehouse)

    work = f"{run.key} {input_version(run.tables.sec_filings)}"
    derived = derived_tables(embed)
    for _, table, _, build in derived:
        with warehouse.changing(table):
            if not warehouse.is_done(table, work):
                warehouse.overwrite(table, build(warehouse))
                warehouse.mark_done(table, work)
    warehouse.overwrite("duplicate_keys", quality.duplicate_sample({t: warehouse.read(t) for t in schemas.TARGET_KEYS}))

    raw = [("raw", table, keys) for table, keys in schemas.TARGET_KEYS.items()]
    states = [*raw, ("raw", "sec_filings_raw", ("accession_no",)), *(step[:3] for step in derived)]
    return reduce(DataFrame.unionByName, (table_state(warehouse, *state) for state in states))
