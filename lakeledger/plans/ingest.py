"""Loader runs: landed responses into the four raw target tables.

The landing tables are parsed once for each state they are in, split by endpoint. A run
then, for each target: keeps the rows of ok responses, resolves overlapping responses by
the highest ``seq``, stamps lineage, conforms to the target schema, and merges the rows into
the partitions of the table that they fall into, after a check for new duplicate keys. Per
request statuses, rejected rows and the run summary are written beside it.

A failed entity never stops the others: failures are rows with a status.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import inspect
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger import schemas
from lakeledger.functions import parsing
from lakeledger.operators import responses as R
from lakeledger.operators.quality import SAMPLE_SIZE, duplicate_keys, duplicate_sample
from lakeledger.operators.upsert import last_wins
from lakeledger.plans.store import input_version, list_folders, path_exists, stage
from lakeledger.plans.warehouse import Warehouse
from lakeledger.session import prepare, warehouse_dir
from lakeledger.sources.landing import landed_responses
from lakeledger.sources.tables import Tables

log = logging.getLogger(__name__)

DEFAULT_RUN_ID = "batch-load"


class SchemaMismatch(ValueError):
    """Rows handed to a target table do not have exactly its columns."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder and cast ``df`` to ``schema``; a missing or extra column fails the batch."""
    have, want = set(df.columns), set(schema.fieldNames())
    if have != want:
        raise SchemaMismatch(f"columns differ: missing {sorted(want - have)}, extra {sorted(have - want)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def default_loaded_at(api_responses: DataFrame) -> dt.datetime:
    """Deterministic load time for a batch: the latest landing time of its responses."""
    ts = api_responses.agg(F.max("received_at")).first()[0]
    return ts or dt.datetime(1970, 1, 1)


def landing_version(tables: Tables) -> str:
    """A text that changes with every change to the landing tables' files."""
    return input_version(tables.api_requests, tables.api_responses)


def parsed_responses(tables: Tables, version: str | None = None) -> DataFrame:
    """Every request with its counted response classified and flattened (see ``parse_responses``).

    The result is written once for each state of the landing tables, and for each version of
    the parser, in one folder an endpoint. Later jobs read it, and of that only the endpoints and columns
    that they use. ``version`` is the landing tables' state, where it is known already.
    """
    spark = prepare(tables.spark)
    parser = hashlib.md5((inspect.getsource(R) + inspect.getsource(parsing)).encode()).hexdigest()[:8]
    folder = f"{warehouse_dir(spark)}/parsed_responses/{version or landing_version(tables)}-{parser}"
    parsed = R.parse_responses(landed_responses(tables.api_requests, tables.api_responses))
    whole = [name for name in list_folders(spark, folder) if path_exists(spark, f"{folder}/{name}/_SUCCESS")]
    if not whole:
        whole = [uuid.uuid4().hex]
        parsed.write.partitionBy("endpoint").parquet(f"{folder}/{whole[0]}")
    return spark.read.schema(parsed.schema).parquet(f"{folder}/{whole[0]}").select(*parsed.columns)


def _lineage(df: DataFrame, run_id: str, loaded_at: dt.datetime, endpoint: F.Column | str) -> DataFrame:
    ep = F.lit(endpoint) if isinstance(endpoint, str) else endpoint
    return df.select("*",
                     F.lit(run_id).alias("ingestion_id"),
                     F.lit(schemas.SOURCE_SYSTEM).alias("source_system"),
                     ep.alias("endpoint_name"),
                     F.lit(loaded_at).cast("timestamp").alias("loaded_at"))


def candidate_rows(parsed: DataFrame, table: str) -> DataFrame:
    """Typed rows of ok responses for ``table`` with a complete key, tagged with their seq
    (and, for indicators, the endpoint they came from)."""
    if table == "stock_prices_raw":
        return R.flatten_daily_prices(parsed).where(F.col("trade_date").isNotNull())
    if table == "company_overview_raw":
        return R.project_company_overview(parsed)
    if table == "income_statement_raw":
        return R.flatten_income_statements(parsed).where(
            F.col("ticker").isNotNull() & F.col("fiscal_date_ending").isNotNull())
    return R.flatten_indicator_series(parsed, with_endpoint=True).where(F.col("observation_date").isNotNull())


def stamp(winners: DataFrame, table: str, run_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Winning rows with lineage stamped, conformed to the target schema."""
    endpoint = {"stock_prices_raw": R.PRICES, "company_overview_raw": R.OVERVIEW,
                "income_statement_raw": R.INCOME}.get(table)
    rows = winners.drop("seq")
    if endpoint is None:
        rows = _lineage(rows, run_id, loaded_at, F.col("endpoint")).drop("endpoint")
    else:
        rows = _lineage(rows, run_id, loaded_at, endpoint)
    return conform(rows, schemas.TARGET_SCHEMAS[table])


def batch_rows(parsed: DataFrame, table: str, run_id: str, loaded_at: dt.datetime) -> DataFrame:
    """The rows a run applies to ``table``: one winner per key, lineage stamped, conformed."""
    winners = last_wins(candidate_rows(parsed, table), schemas.TARGET_KEYS[table])
    return stamp(winners, table, run_id, loaded_at)


@dataclass
class TableLoad:
    """Outcome of loading one target table.

    ``duplicates`` has the first keys that the table stores more than once. When the run itself would
    have stored ``new_duplicate_keys`` twice, the table stays as it was and ``published`` is false.
    """

    table: str
    result: DataFrame
    duplicates: list[dict]
    published: bool
    new_duplicate_keys: int = 0


@dataclass
class IngestRun:
    """One loader run over the landed responses of ``tables``.

    The target tables are those of ``warehouse``, by default the one that all loads from this
    folder share. Where a table isn't there yet, it starts as the folder's own.
    """

    spark: SparkSession
    tables: Tables
    run_id: str = DEFAULT_RUN_ID
    loaded_at: dt.datetime | None = None
    warehouse: Warehouse | None = None

    def __post_init__(self):
        prepare(self.spark)
        if self.loaded_at is None:
            self.loaded_at = default_loaded_at(self.tables.api_responses)
        if self.warehouse is None:
            self.warehouse = Warehouse.for_folder(self.spark, self.tables.folder)

    @cached_property
    def version(self) -> str:
        return landing_version(self.tables)

    @property
    def key(self) -> str:
        """Names this run with this input: a file that landed since, however late its responses, makes another key."""
        return f"{self.run_id} {self.loaded_at} {self.version}"

    @cached_property
    def parsed(self) -> DataFrame:
        return parsed_responses(self.tables, self.version)

    def _report(self, table: str, rows: DataFrame) -> DataFrame:
        with self.warehouse.changing(table):
            if not self.warehouse.is_done(table, self.version):
                self.warehouse.overwrite(table, rows)
                self.warehouse.mark_done(table, self.version)
            return self.warehouse.read(table)

    def statuses(self) -> DataFrame:
        return self._report("response_status", R.response_status(self.parsed))

    def rejects(self) -> DataFrame:
        return self._report("rejected_rows", R.rejected_rows(self.parsed))

    def summary(self) -> DataFrame:
        return self._report("run_summary", endpoint_summary(self.parsed))

    def current(self, table: str) -> DataFrame:
        return self.warehouse.start(table, self.tables.get(table))

    def load(self, table: str) -> TableLoad:
        """Merge this run's rows into ``table`` and check its keys.

        A key that the table already stored twice is reported but does not stop the load. A key
        that this run would store twice does: the table stays as it was. Work that is
        done already, here or in another session, is not repeated.
        """
        with self.warehouse.changing(table):
            current = self.current(table)
            if self.warehouse.is_done(table, self.key):
                return TableLoad(table, current, [], True)
            batch = stage(batch_rows(self.parsed, table, self.run_id, self.loaded_at), f"batch-{table}")
            return self.apply(table, batch)

    def apply(self, table: str, batch: DataFrame) -> TableLoad:
        """Merge ``batch``, rows of the target's schema, into ``table``."""
        keys = schemas.TARGET_KEYS[table]
        merged = self.warehouse.merge(table, batch, keys)
        before = duplicate_keys(self.warehouse.affected(table, batch), keys, table)
        new = duplicate_keys(merged, keys, table).join(before.select("key_json"), "key_json", "left_anti")
        n_new = new.count()
        if n_new:
            sample = [r.asDict() for r in new.orderBy("key_json").limit(SAMPLE_SIZE).select("key_json", "n").collect()]
            log.error("%s is not published: this run would store %d keys more than once, such as %s", table, n_new, sample)
            return TableLoad(table, self.warehouse.read(table), sample, False, n_new)
        result = self.warehouse.publish(table, merged)
        self.warehouse.mark_done(table, self.key)
        sample = [r.asDict() for r in duplicate_sample({table: result}).select("key_json", "n").collect()]
        if sample:
            log.warning("%s stores keys more than once, such as %s", table, sample)
        return TableLoad(table, result, sample, True)


def endpoint_summary(parsed: DataFrame) -> DataFrame:
    """Requests, successes, failures and loaded rows per endpoint."""
    ok = F.col("status") == "ok"
    return (parsed.groupBy("endpoint")
            .agg(F.count("*").alias("requests"), F.count_if(ok).alias("succeeded"),
                 F.count_if(~ok).alias("failed"), F.sum("n_rows").cast("bigint").alias("rows_loaded")))


def run_summary(parsed: DataFrame) -> DataFrame:
    """Requests, successes, failures, throttled requests and loaded rows per run and endpoint."""
    ok = F.col("status") == "ok"
    return (parsed.groupBy("run_id", "endpoint")
            .agg(F.count("*").alias("requests"), F.count_if(ok).alias("succeeded"),
                 F.count_if(~ok).alias("failed"),
                 F.count_if(F.col("status").isin("information", "note")).alias("throttled"),
                 F.sum("n_rows").cast("bigint").alias("rows_loaded")))


def ingest_table(spark: SparkSession, folder: str, table: str, run_id: str = DEFAULT_RUN_ID,
                 loaded_at: dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Load one target table from the landed responses in ``folder``; returns the new table."""
    run = IngestRun(spark, Tables(spark, folder), run_id, loaded_at, warehouse)
    load = run.load(table)
    run.statuses()
    run.rejects()
    run.summary()
    return load.result


def ingest_all_endpoints(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN_ID,
                         loaded_at: dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """One loader run over all landed responses: the four tables share one run id
    and load time. Returns requests, successes, failures and loaded rows per endpoint.

    Tables that this run has already loaded (a rerun after a stop) are not written again.
    """
    run = IngestRun(spark, Tables(spark, folder), run_id, loaded_at, warehouse)
    run.parsed  # parse once before the loads share it
    # The four loads are independent jobs over the shared staged parse; they are
    # submitted concurrently so the cluster's slots are shared between them.
    with ThreadPoolExecutor(max_workers=len(schemas.TARGET_KEYS) + 2) as pool:
        futures = [pool.submit(run.load, table) for table in schemas.TARGET_KEYS]
        futures += [pool.submit(run.statuses), pool.submit(run.rejects)]
        for f in futures:
            f.result()
    return run.summary()
