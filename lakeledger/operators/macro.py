"""Economic-indicator analytics: year-over-year change and the as-of join of
daily bars to the latest macro observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INDICATOR_KEYS = ("indicator_name", "observation_date")


def kept_observations(indicators: DataFrame) -> DataFrame:
    """Rows with a date and a value, one per key: latest ``loaded_at``, ties the greatest value."""
    rows = indicators.where(F.col("observation_date").isNotNull() & F.col("observation_value").isNotNull())
    return (rows.groupBy(*INDICATOR_KEYS)
            .agg(F.max_by("observation_value", F.struct("loaded_at", "observation_value"))
                 .alias("observation_value")))


def indicator_yoy_change(kept: DataFrame) -> DataFrame:
    """Change against the same indicator on the same day of month twelve months earlier."""
    d = F.col("observation_date")
    back = F.add_months(d, -12)
    cur = kept.withColumn("_prior", F.when(F.dayofmonth(back) == F.dayofmonth(d), back))
    prior = kept.select("indicator_name", F.col("observation_date").alias("_prior"),
                        F.col("observation_value").alias("value_12m_ago"))
    j = cur.join(prior, ["indicator_name", "_prior"], "left")
    v, p = F.col("observation_value"), F.col("value_12m_ago")
    return j.select("indicator_name", "observation_date", "observation_value", "value_12m_ago",
                    F.when(p != 0, v / p - 1).alias("yoy_change"), (v - p).alias("yoy_diff"))


def _asof_for_days(days: DataFrame, series: DataFrame, prefix: str, last_day) -> DataFrame:
    """For every date in ``days``, the latest observation of ``series`` on or before it.

    Each observation is valid from its date until the next one (the last until
    ``last_day``); validity intervals are cut into the calendar months they
    cover (a bucketed range join), so days meet their candidate intervals
    through an equi-join on the month plus a range filter, never a cross
    product. An indicator series has one row per period, bounded by the
    calendar, so ordering it in one window is cheap.
    """
    until = F.coalesce(F.lead("observation_date").over(Window.orderBy("observation_date")),
                       F.date_add(F.lit(last_day), 1))
    spans = (series.where(F.col("observation_date") <= F.lit(last_day))
             .select("observation_date", "observation_value", until.alias("_until")))
    months = spans.select(
        "observation_date", "observation_value", "_until",
        F.explode(F.sequence(F.trunc("observation_date", "month"),
                             F.trunc(F.date_sub("_until", 1), "month"),
                             F.expr("interval 1 month"))).alias("_month"))
    d = days.select("trade_date", F.trunc("trade_date", "month").alias("_month"))
    hit = (d.join(months, "_month")
           .where((F.col("trade_date") >= F.col("observation_date")) & (F.col("trade_date") < F.col("_until"))))
    best = hit.groupBy("trade_date").agg(
        F.max_by(F.struct("observation_date", "observation_value"), "observation_date").alias("o"))
    return best.select("trade_date", F.col("o.observation_date").alias(f"{prefix}_date"),
                       F.col("o.observation_value").alias(f"{prefix}_value"))


def prices_with_macro_asof(clean: DataFrame, kept: DataFrame) -> DataFrame:
    """Each clean bar with the latest CPI and unemployment observation dated on or before it.

    The as-of lookup runs over the distinct trade dates (bounded by the
    calendar) and is then joined back to the bars by date.
    """
    days = clean.select("trade_date").distinct()
    last = days.agg(F.max("trade_date")).first()[0]
    if last is None:
        return clean.select("ticker", "trade_date", "close_price",
                            *[F.lit(None).cast(t).alias(c) for c, t in (
                                ("cpi_date", "date"), ("cpi_value", "double"),
                                ("unemployment_date", "date"), ("unemployment_value", "double"))])
    cpi = _asof_for_days(days, kept.where(F.col("indicator_name") == "CPI"), "cpi", last)
    unemp = _asof_for_days(days, kept.where(F.col("indicator_name") == "UNEMPLOYMENT_RATE"),
                           "unemployment", last)
    lookup = days.join(cpi, "trade_date", "left").join(unemp, "trade_date", "left")
    return clean.select("ticker", "trade_date", "close_price").join(lookup, "trade_date", "left").select(
        "ticker", "trade_date", "close_price", "cpi_date", "cpi_value", "unemployment_date", "unemployment_value")
