"""Versions of a company's overview: runs of equal values turned into validity periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.operators.market import normalize_symbol
from lakeledger.operators.monitoring import ROWS_PER_CHUNK, seq_chunks
from lakeledger.plans.store import stage

COMPARED = ("company_name", "cik", "exchange", "sector", "industry", "latest_quarter")


def value_runs(rows: DataFrame, key: str, compared: Sequence[str], rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``first_seq``: where the run of equal ``compared`` values began that the row is in.

    Rows of a key are taken in order of seq. Null equals null, and texts that differ only in case or outer
    white space are equal. Rows are split into chunks by seq, so that a key with most of the rows isn't one
    task; only the last value and the last start of each chunk pass over to the next.
    """
    texts = [normalize_symbol(F.col(c).cast("string")) for c in compared]
    x = stage(seq_chunks(rows, rows_per_chunk).withColumn("_value", F.sha2(F.to_json(F.array(*texts)), 256)), "value-runs")
    chunk = Window.partitionBy(key, "_chunk").orderBy("seq")
    earlier_chunks = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)

    last = x.groupBy(key, "_chunk").agg(F.max_by("_value", "seq").alias("_last"))
    last = last.select(key, "_chunk", F.last("_last").over(earlier_chunks).alias("_before"))
    x = x.join(last, [key, "_chunk"])
    before = F.coalesce(F.lag("_value").over(chunk), "_before")
    x = x.withColumn("_start", F.when(before.isNull() | (before != F.col("_value")), F.col("seq")))

    starts = x.groupBy(key, "_chunk").agg(F.max("_start").alias("_chunk_start"))
    starts = starts.select(key, "_chunk", F.max("_chunk_start").over(earlier_chunks).alias("_carried"))
    upto = chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (x.join(starts, [key, "_chunk"])
            .withColumn("first_seq", F.coalesce(F.max("_start").over(upto), "_carried"))
            .select(*rows.columns, "first_seq"))


def company_overview_history(overviews: DataFrame, requests: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """One row for each version of a symbol's overview, valid from its first request until the next version's.

    ``overviews`` are the loaded overview responses, ``requests`` give the time of each. A value that
    returns later starts a new version. The values shown are those of the version's last response.
    """
    rows = (overviews.select("symbol", "seq", *COMPARED)
            .join(requests.select("seq", "requested_at"), "seq"))
    versions = (value_runs(rows, "symbol", COMPARED, rows_per_chunk).groupBy("symbol", "first_seq")
                .agg(F.min_by("requested_at", "seq").alias("valid_from"), F.count("*").alias("n_responses"),
                     F.max_by(F.struct(*COMPARED), "seq").alias("v")))
    following = Window.partitionBy("symbol").orderBy("first_seq")
    return versions.select("symbol", "first_seq", "valid_from", F.lead("valid_from").over(following).alias("valid_to"),
                           "n_responses", "v.*")
