"""Serving restricted users: masked company views and grant-based row filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.market import normalize_symbol


def masked_company_view(overview: DataFrame) -> DataFrame:
    """Overviews with the CIK masked (all but its last four characters) and hashed."""
    cik = F.col("cik")
    n = F.length(cik)
    masked = F.when(n <= 4, cik).otherwise(F.concat(F.repeat(F.lit("X"), n - 4), F.substring(cik, -4, 4)))
    return overview.select("symbol", "company_name", "sector", "industry", "market_capitalization",
                           masked.alias("cik_masked"), F.sha2(cik, 256).alias("cik_hash"))


def active_grants(grants: DataFrame, as_of) -> DataFrame:
    a = F.lit(as_of).cast("timestamp")
    return grants.where((F.col("granted_at") <= a) & (F.col("revoked_at").isNull() | (F.col("revoked_at") > a)))


def entitled_tickers(grants: DataFrame, tickers: DataFrame, as_of) -> DataFrame:
    """Which tickers each grantee's active grants let it see.

    Grants and tickers both become (scope kind, scope value) match keys and
    meet in one equi-join: a ticker offers its symbol, its sector and the
    catch-all key, a grant asks for one of them. The catch-all key joins every
    ticker, so it is one hot key; adaptive execution splits such skewed join
    partitions.
    """
    g = active_grants(grants, as_of).select(
        "grantee", "scope_kind",
        F.when(F.col("scope_kind") == "ALL", F.lit("")).otherwise(normalize_symbol("scope_value")).alias("_v"))
    offers = F.array(
        F.struct(F.lit("TICKER").alias("scope_kind"), F.col("symbol").alias("_v")),
        F.struct(F.lit("SECTOR").alias("scope_kind"), F.upper(F.col("sector")).alias("_v")),
        F.struct(F.lit("ALL").alias("scope_kind"), F.lit("").alias("_v")))
    t = tickers.select(F.col("symbol").alias("ticker"), F.inline(offers)).where(F.col("_v").isNotNull())
    return (g.join(t, ["scope_kind", "_v"])
            .groupBy("grantee", "ticker")
            .agg(F.array_sort(F.collect_set("scope_kind")).alias("via")))


def entitled_prices(clean: DataFrame, entitled: DataFrame, grantee: str) -> DataFrame:
    """The clean bars of the tickers ``grantee`` may see (a semi join on ticker)."""
    visible = entitled.where(F.col("grantee") == F.lit(grantee)).select("ticker")
    return clean.join(visible, "ticker", "left_semi")
