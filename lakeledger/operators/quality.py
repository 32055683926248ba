"""Data-quality checks over the raw target tables: the duplicate-key guard,
its ordered sample, column profiles and references without an overview.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.schemas import TARGET_KEYS

SAMPLE_SIZE = 10


def _key_json(df: DataFrame, keys: Sequence[str]) -> F.Column:
    """The key as a compact JSON array: text as given, dates as YYYY-MM-DD, null as null."""
    parts = [F.date_format(k, "yyyy-MM-dd") if isinstance(df.schema[k].dataType, T.DateType)
             else F.col(k).cast("string") for k in keys]
    return F.to_json(F.array(*parts))


def duplicate_keys(table: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Key values stored more than once in ``table``; null key parts group together.

    A plain ``GROUP BY`` with ``HAVING count(*) > 1``: partial counts are taken
    map-side, so only one row per key and partition crosses the shuffle.
    """
    keys = list(keys)
    counted = (table.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > 1))
    return counted.select(F.lit(table_name).alias("table_name"), *keys,
                          _key_json(counted, keys).alias("key_json"), "n")


def duplicate_key_guard(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Duplicate keys of every given raw table (all four by default)."""
    parts = [duplicate_keys(df, TARGET_KEYS[name], name).select("table_name", "key_json", "n")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_sample(tables: Mapping[str, DataFrame], size: int = SAMPLE_SIZE) -> DataFrame:
    """The first ``size`` duplicate keys per table, ordered by the key columns.

    Ordering is ascending per key part, nulls first, text by code point. Each
    table's duplicates go through an ordered ``limit`` (a per-partition top-k
    merged on the driver side of the plan), so no task ever holds more than
    ``size`` rows per partition; ranks are then numbered over those few rows.
    """
    parts = []
    for name, df in tables.items():
        keys = list(TARGET_KEYS[name])
        order = [F.col(k).asc_nulls_first() for k in keys]
        top = duplicate_keys(df, keys, name).orderBy(*order).limit(size)
        ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy("table_name").orderBy(*order)))
        parts.append(ranked.select("table_name", F.col("rank").cast("int"), "key_json", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def surplus_rows(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that must leave ``table`` so that every key is complete and stored once.

    Those are rows with a null key part, and of several rows with one key all but one with the latest
    ``loaded_at``. ``table`` has a column ``row_id``, different in each row; the result has the table's
    columns, ``reason`` and ``kept_loaded_at``. Only row ids are compared, so a key with very many rows
    is never gathered in one place.
    """
    keys = list(keys)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    staying = (table.where(complete).groupBy(*keys)
               .agg(F.count("*").alias("n"), F.max("loaded_at").alias("kept_loaded_at"),
                    F.max_by("row_id", F.struct("loaded_at", "row_id")).alias("kept_id"))
               .where(F.col("n") > 1).drop("n"))
    repeated = table.join(staying, keys).where(F.col("row_id") != F.col("kept_id"))
    incomplete = table.where(~complete).withColumn("kept_loaded_at", F.lit(None).cast("timestamp"))
    return (repeated.select(*table.columns, F.lit("duplicate_key").alias("reason"), "kept_loaded_at")
            .unionByName(incomplete.withColumn("reason", F.lit("null_key"))))


def removal_report(removed: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Per key that lost rows: why, how many, and when the staying row was loaded."""
    counted = removed.groupBy(*keys, "reason").agg(F.count("*").alias("n_removed"),
                                                   F.first("kept_loaded_at").alias("kept_loaded_at"))
    return counted.select(F.lit(table_name).alias("table_name"), _key_json(counted, keys).alias("key_json"),
                          "reason", "n_removed", "kept_loaded_at")


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values and negative numbers of every column of every table.

    Each table is scanned once: every row is unpivoted into (column, value)
    pairs, which a first aggregation reduces to distinct pairs with their
    counts (map-side partial aggregation collapses repeats early), and a
    second per-column aggregation counts the distinct values. Values compare
    as their text form, long texts by their hash, and -0.0 equals 0.0; numeric
    columns also count values below zero. A table without rows has all its
    columns, with zeros.
    """
    numeric = (T.DoubleType, T.LongType, T.IntegerType, T.DecimalType, T.FloatType, T.ShortType)
    parts = []
    for name, df in tables.items():
        cells, none = [], []
        for f in df.schema.fields:
            is_num = isinstance(f.dataType, numeric)
            neg = (F.col(f.name) < 0) if is_num else F.lit(None).cast("boolean")
            value = F.when(F.col(f.name) == 0, F.abs(f.name)).otherwise(F.col(f.name)) if is_num else F.col(f.name)
            text = value.cast("string")
            cells.append(F.struct(F.lit(f.name).alias("column_name"),
                                  F.when(F.length(text) > 32, F.md5(text)).otherwise(text).alias("v"),
                                  neg.alias("neg"), F.lit(is_num).alias("is_num"), F.lit(1).alias("n")))
            none.append(F.struct(F.lit(f.name), F.lit(None).cast("string"), F.lit(None).cast("boolean"),
                                 F.lit(is_num), F.lit(0)))
        pairs = (df.select(F.inline(F.array(*cells))).union(df.sparkSession.range(1).select(F.inline(F.array(*none))))
                 .groupBy("column_name", "v")
                 .agg(F.sum("n").alias("cnt"), F.max("neg").alias("neg"), F.first("is_num").alias("is_num")))
        per_column = (pairs.groupBy("column_name")
                      .agg(F.sum("cnt").alias("n_rows"),
                           F.sum(F.when(F.col("v").isNull(), F.col("cnt")).otherwise(0)).alias("n_null"),
                           F.count("v").alias("n_distinct"),
                           F.sum(F.when(F.col("neg"), F.col("cnt")).otherwise(0)).alias("_neg"),
                           F.first("is_num").alias("is_num")))
        parts.append(per_column.select(
            F.lit(name).alias("table_name"), "column_name", F.col("n_rows").cast("bigint"),
            F.col("n_null").cast("bigint"), F.col("n_distinct").cast("bigint"),
            F.when(F.col("is_num"), F.col("_neg")).cast("bigint").alias("n_negative")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(prices: DataFrame, statements: DataFrame, overview: DataFrame,
                      sec_filings: DataFrame) -> DataFrame:
    """Tickers and CIKs referenced by prices, statements or filings with no overview."""
    from lakeledger.operators.market import normalize_symbol
    known_symbols = overview.select(normalize_symbol("symbol").alias("ref_value")).distinct()
    known_ciks = overview.select(F.col("cik").alias("ref_value")).where(F.col("ref_value").isNotNull()).distinct()

    def refs(df: DataFrame, name: str, value, known: DataFrame) -> DataFrame:
        r = df.select(value.alias("ref_value")).where(F.col("ref_value").isNotNull() & (F.col("ref_value") != ""))
        return (r.groupBy("ref_value").agg(F.count("*").alias("n_rows"))
                .join(known, "ref_value", "left_anti")
                .select(F.lit(name).alias("table_name"), "ref_value", "n_rows"))

    return (refs(prices, "stock_prices_raw", normalize_symbol("ticker"), known_symbols)
            .unionByName(refs(statements, "income_statement_raw", normalize_symbol("ticker"), known_symbols))
            .unionByName(refs(sec_filings, "sec_filings", F.col("cik"), known_ciks)))


# Reference SQL (DuckDB) for the guard and its sample, used by the tests.
_GUARD_PARTS = """
  SELECT 'stock_prices_raw' AS table_name, to_json([ticker, strftime(trade_date, '%Y-%m-%d')]) AS key_json,
         count(*) AS n, ticker AS k1, CAST(trade_date AS VARCHAR) AS k2, NULL AS k3
  FROM stock_prices_raw GROUP BY ticker, trade_date HAVING count(*) > 1
  UNION ALL
  SELECT 'company_overview_raw', to_json([symbol]), count(*), symbol, NULL, NULL
  FROM company_overview_raw GROUP BY symbol HAVING count(*) > 1
  UNION ALL
  SELECT 'income_statement_raw', to_json([ticker, strftime(fiscal_date_ending, '%Y-%m-%d'), report_type]),
         count(*), ticker, CAST(fiscal_date_ending AS VARCHAR), report_type
  FROM income_statement_raw GROUP BY ticker, fiscal_date_ending, report_type HAVING count(*) > 1
  UNION ALL
  SELECT 'economic_indicators_raw', to_json([indicator_name, strftime(observation_date, '%Y-%m-%d')]),
         count(*), indicator_name, CAST(observation_date AS VARCHAR), NULL
  FROM economic_indicators_raw GROUP BY indicator_name, observation_date HAVING count(*) > 1
"""

DUPLICATE_KEY_GUARD_SQL = f"SELECT table_name, key_json, n FROM ({_GUARD_PARTS})"

DUPLICATE_SAMPLE_SQL = f"""
SELECT table_name, rank, key_json, n FROM (
  SELECT table_name, key_json, n,
         CAST(row_number() OVER (PARTITION BY table_name
                                 ORDER BY k1 COLLATE "binary" NULLS FIRST, k2 NULLS FIRST,
                                          k3 COLLATE "binary" NULLS FIRST) AS INTEGER) AS rank
  FROM ({_GUARD_PARTS}))
WHERE rank <= 10
"""
