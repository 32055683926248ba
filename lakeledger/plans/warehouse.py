"""The tables that jobs write: ordinary Spark tables in one database for each landing folder.

Every table has a fixed name and keeps its rows from one run to the next. Tables are Parquet in a
folder of the warehouse directory, so a later session without a shared catalog finds them again.
The raw tables are split into partitions by a column derived from their key. A merge then
reads and replaces only the partitions that its rows fall into; the files of all others
stay as they are.

Several sessions can work on one warehouse. Each table is changed by one of them at a time, and a
read looks up the files anew when they have changed. A DataFrame read from a table shows its files as they were; read the table again
after a later run has changed it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators.upsert import upsert
from lakeledger.plans.store import changed_at, list_folders, locked, path_exists, stage
from lakeledger.session import prepare, warehouse_dir

#: The column that partitions a table, as SQL over the table's key.
PARTITION_COLUMN = "part"
PARTITIONS: dict[str, str] = {
    "stock_prices_raw": "date_format(trade_date, 'yyyy-MM')",
    "company_overview_raw": "cast(pmod(xxhash64(symbol), 16) as string)",
    "income_statement_raw": "date_format(fiscal_date_ending, 'yyyy')",
    "economic_indicators_raw": "date_format(observation_date, 'yyyy')",
    "sec_filings_raw": "cast(pmod(xxhash64(accession_no), 16) as string)",
    "filing_vectors": "cast(pmod(xxhash64(accession_no), 64) as string)",
}


def append_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), path: str | None = None) -> int:
    """Add the rows of ``df`` to the table ``name``, which is created when it isn't there; returns how many.

    Columns are matched by name and must be the table's, or Spark's analysis fails and nothing is
    written. Keys aren't looked at, and the files already there stay untouched. The
    rows are counted by the write itself.
    """
    counted = Observation()
    writer = df.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("append").format("parquet")
    writer = writer.partitionBy(*partition_by) if partition_by else writer
    (writer.option("path", path) if path else writer).saveAsTable(name)
    return int(counted.get["n"])


class Warehouse:
    """The tables of one database. ``for_folder`` derives its name from a landing folder, so that all
    loads from there share their tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = prepare(spark)
        self.name = name
        self.root = f"{warehouse_dir(spark)}/{name}"
        self._changing: set[str] = set()
        self._seen: dict[str, int] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{self.root}'")

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str, purpose: str = "market") -> Warehouse:
        """The database of everything loaded from ``folder``. Jobs with another purpose keep their own."""
        return cls(spark, f"{purpose}_{hashlib.md5(folder.rstrip('/').encode()).hexdigest()[:12]}")

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def qualified(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    @contextmanager
    def changing(self, table: str) -> Iterator[None]:
        """Keep other sessions from changing the table and its log until the block ends. Blocks can be nested."""
        table = table.removesuffix("_log")
        if table in self._changing:
            yield
            return
        with locked(self.spark, f"{warehouse_dir(self.spark)}/_locks/{self.name}.{table}"):
            self._changing.add(table)
            try:
                yield
            finally:
                self._changing.remove(table)

    def exists(self, table: str) -> bool:
        """True when the table has been written whole. The catalog then knows the files that other sessions wrote."""
        if not path_exists(self.spark, f"{self._path(table)}/_SUCCESS"):
            return False
        if self.spark.catalog.tableExists(f"{self.name}.{table}"):
            changed = changed_at(self.spark, self._path(table))
            if self._seen.get(table) != changed:
                self._refresh(table)
                self._seen[table] = changed
            return True
        if table in PARTITIONS and not list_folders(self.spark, self._path(table)):
            return False  # written without rows, so no file tells its columns
        self._attach(table)
        return True

    def attach_all(self) -> None:
        """Make all tables of earlier sessions known to the catalog."""
        for table in list_folders(self.spark, self.root):
            try:
                self.exists(table)
            except AnalysisException:
                if path_exists(self.spark, self._path(table)):
                    raise  # otherwise another session has just dropped it

    def _attach(self, table: str) -> None:
        fields = self.spark.read.parquet(self._path(table)).schema.fields
        types = [f"`{f.name}` {'string' if f.name == PARTITION_COLUMN else f.dataType.simpleString()}" for f in fields]
        split = f"PARTITIONED BY (`{PARTITION_COLUMN}`)" if table in PARTITIONS else ""
        self.spark.sql(f"CREATE TABLE {self.qualified(table)} ({', '.join(types)}) USING parquet {split} "
                       f"LOCATION '{self._path(table)}'")
        self._refresh(table)

    def _refresh(self, table: str) -> None:
        """Let the catalog see folders and files written beside it, and forget folders that are gone."""
        if table in PARTITIONS:
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(table)} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """The table's rows, without the partition column."""
        if not self.exists(table):
            raise LookupError(f"no table {table} in {self.root}")
        return self.spark.table(self.qualified(table)).drop(PARTITION_COLUMN)

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Make ``df`` the whole of the table and return it. What is derived from the table itself must be staged first."""
        writer = _split(table, df).write.mode("overwrite").format("parquet").option("path", self._path(table))
        with self.changing(table):
            _partitioned(table, writer).saveAsTable(self.qualified(table))
        return self.read(table)

    def start(self, table: str, rows: DataFrame) -> DataFrame:
        """The table as it is; ``rows`` become its first content when it has never been written."""
        with self.changing(table):
            return self.read(table) if self.exists(table) else self.overwrite(table, rows)

    def append(self, table: str, df: DataFrame) -> int:
        """Add the rows of ``df``; returns how many (see ``append_table``)."""
        with self.changing(table):
            self.exists(table)
            return append_table(_split(table, df), self.qualified(table),
                                [PARTITION_COLUMN] if table in PARTITIONS else [], self._path(table))

    def affected(self, table: str, batch: DataFrame) -> DataFrame:
        """The rows of the table in the partitions that ``batch`` falls into.

        The driver sees the distinct partition values of the batch, no more than the table has folders.
        """
        self.exists(table)
        current = self.spark.table(self.qualified(table))
        parts = [row[0] for row in _split(table, batch).select(PARTITION_COLUMN).distinct().collect()]
        return current.where(F.col(PARTITION_COLUMN).isin([p for p in parts if p is not None])).drop(PARTITION_COLUMN)

    def merge(self, table: str, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
        """What an upsert of ``batch`` makes of the affected partitions. Written apart; ``publish`` puts it in place."""
        return stage(upsert(self.affected(table, batch), batch, keys), f"merged-{table}")

    def publish(self, table: str, merged: DataFrame) -> DataFrame:
        """Put the partitions of ``merged`` in the place of the table's own and return the table."""
        writer = _split(table, merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with self.changing(table):
            _partitioned(table, writer).parquet(self._path(table))
        return self.read(table)

    def replace(self, table: str, touched: DataFrame, rows: DataFrame) -> DataFrame:
        """Put ``rows`` in the place of all partitions that ``touched`` falls into, also where no row is left."""
        parts = lambda df: {row[0] for row in _split(table, df).select(PARTITION_COLUMN).distinct().collect()}
        for part in parts(touched) - parts(rows):
            rows.limit(0).write.mode("overwrite").parquet(f"{self._path(table)}/{PARTITION_COLUMN}={part}")
        return self.publish(table, rows)

    def is_done(self, table: str, work: str) -> bool:
        """True when ``work`` is the last that was completed on the table, so that a run that was stopped can go on."""
        log = f"{table}_log"
        if not (self.exists(table) and self.exists(log)):
            return False
        return self.read(log).agg(F.max_by("work", "done_at")).first()[0] == work

    def mark_done(self, table: str, work: str) -> None:
        self.append(f"{table}_log", self.spark.range(1).select(
            F.lit(work).alias("work"), F.current_timestamp().alias("done_at")))


def _split(table: str, df: DataFrame) -> DataFrame:
    """``df`` with the partition column last, where the table has one."""
    return df.withColumn(PARTITION_COLUMN, F.expr(PARTITIONS[table])) if table in PARTITIONS else df


def _partitioned(table: str, writer: DataFrameWriter) -> DataFrameWriter:
    return writer.partitionBy(PARTITION_COLUMN) if table in PARTITIONS else writer
