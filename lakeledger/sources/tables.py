"""Readers for the landing-zone and raw tables stored as Parquet in one folder.

Every table is read with its declared schema when one exists, so column pruning
and filter pushdown reach the Parquet scan and a drifting file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    reader = spark.read
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).api_requests``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
