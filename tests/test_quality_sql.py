"""Column profiles of the loaded raw tables against per-column DuckDB aggregates."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import types as T

from lakeledger.operators.quality import column_profiles
from lakeledger.plans.ingest import IngestRun
from lakeledger.schemas import TARGET_KEYS
from lakeledger.sources.tables import Tables

NUMERIC = (T.DoubleType, T.LongType, T.IntegerType, T.DecimalType)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profiles(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    run = IngestRun(spark, Tables(spark, folder), "r1", dt.datetime(2025, 7, 1))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duckdb.connect()
    loaded = {}
    for name in TARGET_KEYS:
        loaded[name] = run.load(name).result
        loaded[name].write.parquet(f"{out}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{out}/{name}/*.parquet')")
    exp = set()
    for name, df in loaded.items():
        for f in df.schema.fields:
            neg = f"count(*) FILTER (WHERE \"{f.name}\" < 0)" if isinstance(f.dataType, NUMERIC) else "NULL"
            row = con.execute(f'SELECT count(*), count(*) - count("{f.name}"), count(DISTINCT "{f.name}"), {neg} '
                              f"FROM {name}").fetchone()
            exp.add((name, f.name, *row))
    got = {tuple(r) for r in column_profiles(loaded).collect()}
    assert got == exp
