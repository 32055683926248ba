"""Data tests that are declared as data: which rows of which table fail, and whether a table may be published.

A ``DataTest`` names a table, its columns and one of five kinds:

* ``not_null``: a row fails when any of the columns is null;
* ``unique``: when another row has the same values, null equal to null;
* ``accepted_values``: when the value is not among ``values``;
* ``between``: when the value lies outside ``low`` and ``high``, both included, where given;
* ``relationships``: when column ``to_column`` of table ``to_table`` lacks the value.

Nulls pass the last three.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.schemas import TARGET_KEYS


class DataTest(NamedTuple):
    test_id: str
    table: str
    kind: str
    columns: tuple[str, ...]
    values: tuple[Any, ...] = ()
    low: Any = None
    high: Any = None
    to_table: str = ""
    to_column: str = ""


RAW_TABLE_TESTS = (
    *(DataTest(f"{kind}:{table}", table, kind, keys) for table, keys in TARGET_KEYS.items() for kind in ("not_null", "unique")),
    DataTest("accepted_values:income_statement_raw", "income_statement_raw", "accepted_values", ("report_type",),
             values=("ANNUAL", "QUARTERLY")),
    DataTest("between:stock_prices_raw", "stock_prices_raw", "between", ("volume",), low=0),
    DataTest("relationships:stock_prices_raw", "stock_prices_raw", "relationships", ("ticker",),
             to_table="company_overview_raw", to_column="symbol"),
)


class TablesNotValid(Exception):
    """At least one data test failed, so the tables may not be published."""


def failing_rows(test: DataTest, read: Callable[[str], DataFrame]) -> DataFrame:
    """The rows of the test's table that fail it. ``read`` gives a table by its name."""
    rows, first = read(test.table), F.col(test.columns[0])
    if test.kind == "not_null":
        return rows.where(reduce(or_, (F.col(c).isNull() for c in test.columns)))
    if test.kind == "unique":
        again = rows.groupBy(*[F.col(c).alias(f"again_{c}") for c in test.columns]).count().where("count > 1")
        same = [F.col(c).eqNullSafe(F.col(f"again_{c}")) for c in test.columns]
        return rows.join(again, same, "left_semi")
    if test.kind == "accepted_values":
        return rows.where(~first.isin(*test.values))
    if test.kind == "between":
        outside = [first < test.low] * (test.low is not None) + [first > test.high] * (test.high is not None)
        return rows.where(reduce(or_, outside, F.lit(False)))
    if test.kind == "relationships":
        known = read(test.to_table).select(F.col(test.to_column).alias("known_value")).distinct()
        return rows.where(first.isNotNull()).join(known, first == F.col("known_value"), "left_anti")
    raise ValueError(f"no kind of data test: {test.kind}")


def failures_by_table(tests: Sequence[DataTest], read: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """For each tested table its failing rows, whole, with ``test_id``; a row that fails two tests is there twice."""
    tables = dict.fromkeys(test.table for test in tests)
    return {table: reduce(DataFrame.unionByName, (
        failing_rows(test, read).withColumn("test_id", F.lit(test.test_id)) for test in tests if test.table == table))
        for table in tables}


def test_report(tests: Sequence[DataTest], failures: dict[str, DataFrame], read: Callable[[str], DataFrame]) -> DataFrame:
    """One row for each test: rows of its table, rows that fail, and whether it passed."""
    parts = []
    for table, failed in failures.items():
        total = read(table).agg(F.count("*").alias("n_rows"))
        ids = F.array(*[F.lit(test.test_id) for test in tests if test.table == table])
        counts = failed.groupBy("test_id").agg(F.count("*").alias("n"))
        parts.append(total.select(F.explode(ids).alias("test_id"), F.lit(table).alias("table_name"), "n_rows")
                     .join(counts, "test_id", "left"))
    n_failed = F.coalesce("n", F.lit(0)).cast("bigint")
    return reduce(DataFrame.unionByName, parts).select(
        "test_id", "table_name", "n_rows", n_failed.alias("n_failed"), (n_failed == 0).alias("passed"))
