"""Filing loads that build on each other, and column profiles of odd tables. All rows are made up for the test."""

import datetime as dt
import pathlib
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakeledger import schemas
from lakeledger.operators.quality import column_profiles
from lakeledger.plans import jobs
from lakeledger.sources.tables import table_path

DAY = dt.datetime(2025, 3, 1, 12)


def _write(folder, name, rows, keep=True):
    """Add a file with ``rows`` to a table; without ``keep``, in place of the files it had."""
    path = pathlib.Path(table_path(folder, name))
    path.mkdir(exist_ok=True)
    if not keep:
        for old in path.iterdir():
            old.unlink()
    table = pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLE_SCHEMAS[name]))
    pq.write_table(table, path / f"{uuid.uuid4().hex}.parquet")


def test_profile_of_an_empty_table_and_of_negative_zero(spark):
    empty = spark.createDataFrame([], "a int, b string")
    zeros = spark.createDataFrame([(0.0,), (-0.0,), (None,)], "x double")
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in column_profiles({"e": empty, "z": zeros}).collect()}
    assert got == {("e", "a"): (0, 0, 0, 0), ("e", "b"): (0, 0, 0, None), ("z", "x"): (3, 1, 1, 0)}


def test_fetches_in_separate_loads_are_counted(spark, tmp_path):
    folder = str(tmp_path)
    fetch = dict(accession_no="a", cik="1", form_type="10-K", source_url="u", html="<p>x</p>")
    _write(folder, "sec_filings", [fetch | dict(filing_id=1, fetched_at=DAY)])
    assert [r.n_fetches for r in jobs.ingest_filings(spark, folder).collect()] == [1]
    _write(folder, "sec_filings", [fetch | dict(filing_id=2, fetched_at=DAY - dt.timedelta(1))], keep=False)
    assert [(r.filing_id, r.n_fetches) for r in jobs.ingest_filings(spark, folder).collect()] == [(1, 2)]
