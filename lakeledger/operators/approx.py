"""Approximate and sampled summaries for long histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.parsing import utc_day
from lakeledger.operators.market import normalize_symbol

# Relative standard deviation of the HyperLogLog++ sketch behind the distinct
# estimate; 1% keeps estimates well inside a 5% error band.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
SAMPLE_PER_TICKER = 20


def approx_distinct_entities_daily(requests: DataFrame) -> DataFrame:
    """Estimated distinct normalized entities per endpoint and UTC request day."""
    est = F.approx_count_distinct(normalize_symbol("entity"), rsd=DISTINCT_RSD)
    return (requests.groupBy("endpoint", utc_day(F.col("requested_at")).alias("request_day"))
            .agg(F.greatest(est, F.lit(1)).cast("bigint").alias("approx_entities")))


def approx_return_quantiles(returns: DataFrame) -> DataFrame:
    """5th, 50th and 95th percentile daily return per ticker from a mergeable quantile sketch."""
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (returns.where(F.col("daily_return").isNotNull())
            .groupBy("ticker").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("ticker", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def sampled_bar_audit(clean: DataFrame, seed: int, k: int = SAMPLE_PER_TICKER) -> DataFrame:
    """Up to ``k`` bars per ticker, drawn without replacement in a seeded pseudo-random order.

    Each bar's rank is a seeded 64-bit hash of its key, so the same seed and
    input give the same sample on any cluster layout; ``row_number() <= k``
    lets Spark keep only the first ``k`` per ticker before the final sort.
    """
    order = F.xxhash64(F.lit(seed), "ticker", "trade_date")
    w = Window.partitionBy("ticker").orderBy(order, "trade_date")
    return (clean.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r"))
