"""Daily-bar analytics: cleaning, returns, rolling statistics, resampling,
drawdowns, movers, gaps, anomalies, beta and sector correlation.

Scale note: after ``clean_market_data`` there is one bar per ticker and
trading day, so a window partitioned by ticker holds at most one row per
trading day of that ticker's history (a few thousand per decade) even when one
ticker dominates the raw responses. Rolling frames are bounded ``rowsBetween``
frames that stream through the sorted partition. Raw-row skew (many responses
repeating the same bars) is absorbed earlier by the map-side partial
aggregation of the key de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.operators.upsert import last_wins

BAR_COLUMNS = ("ticker", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
TRADING_DAYS_PER_YEAR = 252


def normalize_symbol(c: Column | str) -> Column:
    """Ticker or symbol trimmed of surrounding white space and upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("trade_date")


def last_response_wins(flat_prices: DataFrame) -> DataFrame:
    """One bar per exact (ticker, trade_date): the row of the highest seq."""
    rows = flat_prices.where(F.col("trade_date").isNotNull())
    return last_wins(rows, ["ticker", "trade_date"]).select(
        "ticker", "trade_date", "seq", *PRICE_COLUMNS, "volume")


def clean_market_data(prices: DataFrame) -> DataFrame:
    """Normalized tickers, impossible bars removed, one bar per ticker and day.

    Among rows sharing a key the latest ``loaded_at`` wins; ties go to the
    greatest close, volume, open, high, then the least low.
    """
    o, h, l, c, v = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price", "volume"))
    bounded = h.isNotNull() & l.isNotNull()
    keep = (F.col("trade_date").isNotNull() & c.isNotNull()
            & ~F.coalesce(o <= 0, F.lit(False)) & ~F.coalesce(h <= 0, F.lit(False))
            & ~F.coalesce(l <= 0, F.lit(False)) & (c > 0)
            & ~F.coalesce(v < 0, F.lit(False))
            & ~F.coalesce(l > h, F.lit(False))
            & ~(bounded & o.isNotNull() & ((o < l) | (o > h)))
            & ~(bounded & ((c < l) | (c > h))))
    valid = prices.where(keep).select(normalize_symbol("ticker").alias("ticker"), "trade_date",
                                      *PRICE_COLUMNS, "volume", "loaded_at")
    rank = F.struct(F.col("loaded_at"), c, v, o, h, -l)
    return (valid.groupBy("ticker", "trade_date")
            .agg(F.max_by(F.struct(*PRICE_COLUMNS, "volume"), rank).alias("b"))
            .select("ticker", "trade_date", "b.*"))


def daily_returns(clean: DataFrame) -> DataFrame:
    """Close-to-close return from each ticker's previous bar."""
    prev = F.lag("close_price").over(_by_ticker())
    return clean.select("ticker", "trade_date", "close_price", prev.alias("prev_close")).withColumn(
        "daily_return", F.col("close_price") / F.col("prev_close") - 1)


def adjusted_daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close returns as a holder had them, through splits and dividends.

    ``bars`` are those of the endpoint that reports both: seq, ticker, trade_date, close_price,
    dividend_amount and split_coefficient. The highest seq wins a ticker's day.
    """
    rows = bars.where(F.col("trade_date").isNotNull()).withColumn("ticker", normalize_symbol("ticker"))
    rows = last_wins(rows, ["ticker", "trade_date"]).drop("seq").withColumn(
        "prev_close", F.lag("close_price").over(_by_ticker()))
    worth = F.col("split_coefficient") * (F.col("close_price") + F.col("dividend_amount"))
    return rows.select("ticker", "trade_date", "close_price", "dividend_amount", "split_coefficient", "prev_close",
                       F.when(F.col("prev_close") != 0, worth / F.col("prev_close") - 1).alias("adjusted_return"))


def moving_averages(clean: DataFrame) -> DataFrame:
    """20- and 50-bar simple moving averages of the close (null until enough bars)."""
    def sma(n: int) -> Column:
        w = _by_ticker().rowsBetween(-(n - 1), 0)
        return F.when(F.count("*").over(w) == n, F.avg("close_price").over(w))
    return clean.select("ticker", "trade_date", "close_price", sma(20).alias("sma_20"), sma(50).alias("sma_50"))


def rolling_volatility(returns: DataFrame, n: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``n`` daily returns, raw and annualized."""
    w = _by_ticker().rowsBetween(-(n - 1), 0)
    full = (F.count("*").over(w) == n) & (F.count("daily_return").over(w) == n)
    vol = F.when(full, F.stddev_samp("daily_return").over(w))
    return (returns.select("ticker", "trade_date", vol.alias("vol_20"))
            .withColumn("annualized_vol", F.col("vol_20") * F.sqrt(F.lit(float(TRADING_DAYS_PER_YEAR)))))


def monthly_bars(clean: DataFrame) -> DataFrame:
    """Calendar-month bars: first open, highest high, lowest low, last close, summed volume."""
    return (clean.groupBy("ticker", F.trunc("trade_date", "month").alias("month_start"))
            .agg(F.min_by("open_price", "trade_date").alias("open_price"),
                 F.max("high_price").alias("high_price"),
                 F.min("low_price").alias("low_price"),
                 F.max_by("close_price", "trade_date").alias("close_price"),
                 F.sum("volume").cast("bigint").alias("volume"),
                 F.count("*").cast("int").alias("n_days")))


def max_drawdown(clean: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the close per ticker, with its peak and trough dates."""
    running = _by_ticker().rowsBetween(Window.unboundedPreceding, 0)
    x = (clean.select("ticker", "trade_date", "close_price",
                      F.max("close_price").over(running).alias("peak"))
         .withColumn("drawdown", 1 - F.col("close_price") / F.col("peak")))
    x = x.withColumn("max_dd", F.max("drawdown").over(Window.partitionBy("ticker")))
    trough = (x.where(F.col("drawdown") == F.col("max_dd"))
              .groupBy("ticker")
              .agg(F.first("max_dd").alias("max_drawdown"),
                   F.min("trade_date").alias("trough_date"),
                   F.min_by("peak", "trade_date").alias("peak_at_trough")))
    peak = (x.join(trough, "ticker")
            .where((F.col("trade_date") <= F.col("trough_date")) & (F.col("close_price") == F.col("peak_at_trough")))
            .groupBy("ticker", "max_drawdown", "trough_date")
            .agg(F.min("trade_date").alias("peak_date")))
    return peak.select("ticker", "max_drawdown", "peak_date", "trough_date")


def top_movers_per_day(returns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` tickers with the largest absolute daily return per trading day.

    ``row_number() <= k`` over a window lets Spark apply its window group
    limit, keeping only the top ``k`` rows per day before the final sort.
    """
    w = Window.partitionBy("trade_date").orderBy(F.abs("daily_return").desc(), F.col("ticker").asc())
    return (returns.where(F.col("daily_return").isNotNull())
            .select("trade_date", "ticker", "daily_return", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("trade_date", F.col("rank").cast("int"), "ticker", "daily_return"))


def trading_day_gaps(clean: DataFrame) -> DataFrame:
    """Market days missing from each ticker's history between its first and last bar.

    Market days (the distinct trade dates, bounded by the calendar) are
    numbered once; each ticker's span becomes the day numbers strictly inside
    it, joined back to dates by equality, and its own bars are removed with an
    anti join. No range join or cross product is needed.
    """
    days = clean.select("trade_date").distinct()
    numbered = days.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("day_no"))
    spans = (clean.join(F.broadcast(numbered), "trade_date")
             .groupBy("ticker").agg(F.min("day_no").alias("first_no"), F.max("day_no").alias("last_no")))
    inside = spans.select("ticker", F.explode(
        F.when(F.col("last_no") - F.col("first_no") >= 2,
               F.sequence(F.col("first_no") + 1, F.col("last_no") - 1))
        .otherwise(F.array().cast("array<int>"))).alias("day_no"))
    candidates = inside.join(F.broadcast(numbered), "day_no").select("ticker", "trade_date")
    return (candidates.join(clean.select("ticker", "trade_date"), ["ticker", "trade_date"], "left_anti")
            .select("ticker", F.col("trade_date").alias("missing_date")))


def volume_anomalies(clean: DataFrame, n: int = 20, threshold: float = 3.0) -> DataFrame:
    """Bars whose volume is more than ``threshold`` deviations above the previous ``n`` bars."""
    w = _by_ticker().rowsBetween(-n, -1)
    x = clean.where(F.col("volume").isNotNull()).select(
        "ticker", "trade_date", "volume",
        F.count("*").over(w).alias("_n"), F.avg("volume").over(w).alias("mean_20"),
        F.stddev_samp("volume").over(w).alias("_sd"))
    z = (F.col("volume") - F.col("mean_20")) / F.col("_sd")
    return (x.where((F.col("_n") == n) & (F.col("_sd") > 0))
            .select("ticker", "trade_date", "volume", "mean_20", z.alias("z_score"))
            .where(F.col("z_score") > threshold))


def market_beta(returns: DataFrame, min_days: int = 60) -> DataFrame:
    """Beta of each ticker's returns against the equal-weighted market return.

    The market return has one row per trading day (bounded by the calendar),
    so it is broadcast to the ticker rows.
    """
    r = returns.where(F.col("daily_return").isNotNull())
    market = r.groupBy("trade_date").agg(F.avg("daily_return").alias("market_return"))
    j = r.join(F.broadcast(market), "trade_date")
    var = F.var_pop("market_return")
    return (j.groupBy("ticker")
            .agg(F.count("*").alias("n_days"), F.covar_pop("daily_return", "market_return").alias("_cov"),
                 var.alias("_var"))
            .where(F.col("n_days") >= min_days)
            .select("ticker", "n_days", F.when(F.col("_var") != 0, F.col("_cov") / F.col("_var")).alias("beta")))


def ticker_sectors(overview: DataFrame) -> DataFrame:
    """Each normalized symbol's normalized sector: latest ``loaded_at``, ties the greatest sector."""
    rows = overview.select(normalize_symbol("symbol").alias("ticker"),
                           normalize_symbol("sector").alias("sector"), "loaded_at")
    return (rows.groupBy("ticker")
            .agg(F.max_by("sector", F.struct("loaded_at", "sector")).alias("sector"))
            .where(F.col("sector").isNotNull() & (F.col("sector") != "")))


def sector_return_correlation(returns: DataFrame, overview: DataFrame, min_days: int = 20) -> DataFrame:
    """Pearson correlation of equal-weighted sector daily returns for every sector pair.

    Sector returns are pivoted to one row per trading day with one column per
    sector; every pair's correlation is then one column of a single global
    aggregate, so the day rows are scanned once and no self join is needed.
    The pivot values are the distinct sectors (a short list).
    """
    sectors = ticker_sectors(overview)
    daily = (returns.where(F.col("daily_return").isNotNull())
             .join(sectors, "ticker")
             .groupBy("trade_date", "sector").agg(F.avg("daily_return").alias("r")))
    names = sorted(r[0] for r in daily.select("sector").distinct().collect())
    spark = returns.sparkSession
    empty = spark.createDataFrame([], "sector_a string, sector_b string, n_days bigint, correlation double")
    if len(names) < 2:
        return empty
    wide = daily.groupBy("trade_date").pivot("sector", names).agg(F.first("r"))
    aggs, pairs = [], []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            ca, cb = F.col(f"`{a}`"), F.col(f"`{b}`")
            both = ca.isNotNull() & cb.isNotNull()
            j = len(pairs)
            aggs += [F.count_if(both).alias(f"n{j}"), F.corr(ca, cb).alias(f"c{j}"),
                     F.stddev_pop(F.when(both, ca)).alias(f"sa{j}"), F.stddev_pop(F.when(both, cb)).alias(f"sb{j}")]
            pairs.append((a, b))
    stats = wide.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("sector_a"), F.lit(b).alias("sector_b"),
                              F.col(f"n{j}").alias("n_days"),
                              F.when((F.col(f"sa{j}") > 0) & (F.col(f"sb{j}") > 0), F.col(f"c{j}"))
                              .alias("correlation"))
                     for j, (a, b) in enumerate(pairs)])
    return stats.select(F.inline(rows)).where(F.col("n_days") >= min_days)


def late_revisions(flat_prices: DataFrame) -> DataFrame:
    """Bars whose close changed between successive responses for the same ticker and day."""
    w = Window.partitionBy("ticker", "trade_date").orderBy("seq")
    x = (flat_prices.where(F.col("trade_date").isNotNull())
         .select("ticker", "trade_date", "seq", "close_price", F.lag("close_price").over(w).alias("_prev"),
                 F.row_number().over(w).alias("_pos")))
    changed = (F.col("_pos") > 1) & ~F.col("close_price").eqNullSafe(F.col("_prev"))
    return (x.groupBy("ticker", "trade_date")
            .agg(F.count("*").alias("n_responses"), F.count_if(changed).alias("n_revisions"),
                 F.min("seq").alias("first_seq"), F.min_by("close_price", "seq").alias("first_close"),
                 F.max("seq").alias("final_seq"), F.max_by("close_price", "seq").alias("final_close"))
            .where(F.col("n_revisions") > 0))


def price_change_capture(before: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert or update change set of an incoming bar set against the stored bars.

    Keys compare exactly. An incoming key is an insert when no stored row has
    it, an update when some stored row with it differs in a price or the
    volume (null-safe), and omitted when every stored row equals it.
    """
    keys = ["ticker", "trade_date"]
    b = before.select(*keys, *[F.col(c).alias(f"b_{c}") for c in (*PRICE_COLUMNS, "volume")],
                      F.lit(True).alias("_stored"))
    j = incoming.select(*keys, *PRICE_COLUMNS, "volume").join(b, keys, "left")
    differs = F.lit(False)
    for c in (*PRICE_COLUMNS, "volume"):
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"b_{c}"))
    agg = (j.groupBy(*keys)
           .agg(F.count("_stored").alias("_n"), F.count_if(F.col("_stored") & differs).alias("_diff"),
                F.min("b_close_price").alias("old_close"), F.first("close_price").alias("new_close")))
    change = F.when(F.col("_n") == 0, "insert").when(F.col("_diff") > 0, "update")
    return (agg.select(*keys, change.alias("change_type"), "old_close", "new_close")
            .where(F.col("change_type").isNotNull()))


def touched_months(changes: DataFrame) -> DataFrame:
    """Normalized ticker-months named by a change set."""
    return changes.select(normalize_symbol("ticker").alias("ticker"),
                          F.trunc("trade_date", "month").alias("month_start")).distinct()


def refresh_monthly_bars(previous: DataFrame, changes: DataFrame, clean_after: DataFrame) -> DataFrame:
    """Monthly bars refreshed after a load by recomputing only the touched ticker-months."""
    touched = touched_months(changes)
    kept = previous.join(touched, ["ticker", "month_start"], "left_anti")
    redo = (clean_after.withColumn("month_start", F.trunc("trade_date", "month"))
            .join(touched, ["ticker", "month_start"], "left_semi").drop("month_start"))
    return kept.unionByName(monthly_bars(redo))
