"""Exchange data: candle decoding and landing, daily prices, resampling,
latest quotes, slices, trade landing and price quantiles."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeconv import (
    as_date, epoch_seconds, floor_timestamp, timeframe_seconds, utc_date,
)

OHLCV = ["open", "high", "low", "close", "volume"]


#: A string that as a whole is a finite number.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


#: Epoch milliseconds from the first to the last day that a date can hold (years 1 to 9999).
CALENDAR_MS = (-62_135_596_800_000, 253_402_300_799_999)


def _finite(c: Column) -> Column:
    """A double, or null when it is NaN or infinite."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


def _number(text: Column) -> Column:
    """The double that a string is as a whole, else null."""
    return F.when(text.rlike(NUMBER), _finite(text.try_cast("double")))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that others build on.  As the one element of an
    exploded array it is worked out once a row, not again for each of them."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def symbol_base(symbol="symbol") -> Column:
    """Base asset: the pair symbol up to its first '/'."""
    return F.substring_index(F.col(symbol) if isinstance(symbol, str) else symbol, "/", 1)


def exchange_symbol(symbol="symbol") -> Column:
    """Exchange form: the pair symbol with every '/' removed."""
    return F.replace(F.col(symbol) if isinstance(symbol, str) else symbol, F.lit("/"), F.lit(""))


def symbol_forms(coins: DataFrame) -> DataFrame:
    return coins.select("symbol", symbol_base().alias("base"), exchange_symbol().alias("exchange_symbol"))


def candle_decode(raw: DataFrame) -> DataFrame:
    """Decode each ``[open_ms, open, high, low, close, volume]`` payload.

    Elements may be JSON numbers or numeric strings.  A payload that is not as a
    whole a six-element array, or whose open_ms is not an integer or lies outside
    the calendar (such as nanoseconds), is invalid
    (all values null, ``reason`` says why).  Other values that are not finite
    numbers ('NaN', 'n/a', '12d', null) become null.
    """
    # In brackets of its own, a payload with text after its end is no single array.
    outer = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<array<string>>")
    arr = F.when(F.size(outer) == 1, F.get(outer, F.lit(0)))
    ms = _number(F.get(F.col("_a"), 0))
    decoded = _once(_once(raw, "_a", arr), "_ms", ms)
    reason = (F.when(F.col("_a").isNull(), F.lit("not a JSON array"))
              .when(F.size("_a") != 6, F.lit("not six elements"))
              .when(F.col("_ms").isNull() | (F.col("_ms") != F.floor("_ms")), F.lit("open_ms not an integer"))
              .when(~F.col("_ms").between(*CALENDAR_MS), F.lit("open_ms out of range")))
    decoded = _once(decoded, "reason", reason).withColumn("valid", F.col("reason").isNull())
    ok = F.col("valid")
    ts = F.when(ok, F.col("_ms").cast("bigint"))
    values = [F.when(ok, _number(F.get(F.col("_a"), i + 1))).alias(n) for i, n in enumerate(OHLCV)]
    return decoded.select("symbol", "timeframe", "fetched_at", "payload", "valid", "reason",
                          ts.alias("timestamp"), F.timestamp_millis(ts).alias("datetime"), *values)


def candle_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid candles, one per (symbol, timeframe, open time) with the latest
    fetch winning (exact ties: the greatest payload), and the quarantined
    undecodable rows with their reason."""
    dec = candle_decode(raw)
    bad = dec.filter(~F.col("valid")).select("symbol", "timeframe", "fetched_at", "payload", "reason")
    good = dec.filter(F.col("valid"))
    latest = good.groupBy("symbol", "timeframe", "timestamp").agg(
        F.max_by(F.struct("datetime", *OHLCV, "fetched_at", "payload"), F.struct("fetched_at", "payload")).alias("r"))
    return latest.select("symbol", "timeframe", "timestamp", "r.*"), bad


def upsert_candles(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a new fetch into stored candles: per key the later fetch wins, of equal ones the greatest payload."""
    both = existing.unionByName(batch, allowMissingColumns=True)
    latest = both.groupBy("symbol", "timeframe", "timestamp").agg(
        F.max_by(F.struct("datetime", *OHLCV, "fetched_at", "payload"), F.struct("fetched_at", "payload")).alias("r"))
    return latest.select("symbol", "timeframe", "timestamp", "r.*")


def daily_prices(candles: DataFrame) -> DataFrame:
    """(symbol, date, price, volume) from daily candles: price is the close;
    candles without a close or volume are dropped."""
    return (candles.filter((F.col("timeframe") == "1d") & F.col("close").isNotNull() & F.col("volume").isNotNull())
            .select("symbol", utc_date("datetime").alias("date"), F.col("close").alias("price"), "volume"))


def daily_price_fill(candles: DataFrame) -> DataFrame:
    """(symbol, date, price, volume, timeframe, n_candles): daily prices that fall
    back on the day's 4-hour candles where it has no usable daily candle.

    A candle is usable if it has a close and a volume.  From 4-hour candles the
    price is the latest close and the volume their sum; ``n_candles`` shows days
    that lack some of the six."""
    fit = candles.filter(F.col("timeframe").isin("1d", "4h") & F.col("close").isNotNull() & F.col("volume").isNotNull())
    daily, when = F.col("timeframe") == "1d", F.col("datetime")
    days = fit.groupBy("symbol", utc_date("datetime").alias("date")).agg(
        F.max_by(F.when(daily, F.struct("close", "volume")), F.when(daily, when)).alias("day"),
        F.max_by("close", F.when(~daily, when)).alias("close"),
        F.sum(F.when(~daily, F.col("volume"))).alias("volume"), F.count_if(~daily).alias("n"))
    whole = F.col("day").isNotNull()
    return days.select("symbol", "date", F.when(whole, F.col("day.close")).otherwise(F.col("close")).alias("price"),
                       F.when(whole, F.col("day.volume")).otherwise(F.col("volume")).alias("volume"),
                       F.when(whole, "1d").otherwise("4h").alias("timeframe"),
                       F.when(whole, 1).otherwise(F.col("n")).cast("int").alias("n_candles"))


def candle_refetch_list(candles: DataFrame, timeframes=("1d", "4h")) -> DataFrame:
    """(symbol, timeframe, since, until, n_candles, n_absent): unbroken ranges of
    open times, in epoch milliseconds, whose candles should be fetched again.

    Between a coin's first and last stored candle of a timeframe, that is every
    time without a candle, without a close or volume, or fetched before the
    candle had closed."""
    step = F.create_map(*[F.lit(x) for t in timeframes for x in (t, timeframe_seconds(t) * 1000)])[F.col("timeframe")]
    stored = candles.filter(F.col("timeframe").isin(*timeframes)).withColumn("step", step.cast("long"))
    spans = stored.groupBy("symbol", "timeframe", "step").agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    grid = spans.withColumn("lo", F.ceil(F.col("lo") / F.col("step")) * F.col("step")).filter("lo <= hi").select(
        "symbol", "timeframe", "step", F.explode(F.sequence("lo", "hi", "step")).alias("timestamp"))
    good = (F.col("close").isNotNull() & F.col("volume").isNotNull()
            & (F.unix_millis("fetched_at") >= F.col("timestamp") + F.col("step")))
    state = stored.select("symbol", "timeframe", "timestamp", F.coalesce(good, F.lit(False)).alias("good"))
    again = grid.join(state, ["symbol", "timeframe", "timestamp"], "left").filter(~F.coalesce("good", F.lit(False)))
    place = F.row_number().over(Window.partitionBy("symbol", "timeframe").orderBy("timestamp"))
    runs = again.withColumn("run", F.col("timestamp") - place * F.col("step"))
    return runs.groupBy("symbol", "timeframe", "run").agg(
        F.min("timestamp").alias("since"), F.max("timestamp").alias("until"), F.count("*").alias("n_candles"),
        F.count_if(F.col("good").isNull()).alias("n_absent")).drop("run")


def _opened(candles: DataFrame, since=None, before=None, until=None) -> DataFrame:
    """Candles by open time.  The stored milliseconds identify a candle, so the
    filter applies before its fetches are compared."""
    ms = F.col("timestamp")
    if since is not None:
        candles = candles.filter(ms >= math.ceil(epoch_seconds(since) * 1000))
    if before is not None:
        candles = candles.filter(ms < math.ceil(epoch_seconds(before) * 1000))
    if until is not None:
        candles = candles.filter(ms <= math.floor(epoch_seconds(until) * 1000))
    return candles


def price_volume(candles: DataFrame, start, end) -> DataFrame:
    """Daily prices for ``start <= date <= end`` (inclusive dates)."""
    return daily_prices(_opened(candles, as_date(start), as_date(end) + dt.timedelta(days=1)))


def ohlcv_resample(rows: DataFrame, timeframe: str = "1h", ts: str = "ts", price: str = "price",
                   qty: str = "qty", order_id: str = "trade_id") -> DataFrame:
    """Candles per (symbol, bucket) from trades: open and close are the prices
    of the earliest and latest trade (ties by the id), high/low the extremes,
    volume the summed quantity.  Buckets align with the epoch (UTC); empty
    buckets give no row.  Partial aggregation runs before the shuffle, so a
    busy symbol is combined map-side."""
    secs = timeframe_seconds(timeframe)
    bucket = floor_timestamp(ts, secs)
    order = F.struct(F.col(ts), F.col(order_id))
    agg = rows.groupBy("symbol", bucket.alias("datetime")).agg(
        F.min_by(price, order).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.max_by(price, order).alias("close"), F.sum(qty).alias("volume"), F.count(F.lit(1)).alias("n_trades"))
    return agg.select("symbol", F.unix_millis("datetime").alias("timestamp"), "datetime",
                      "open", "high", "low", "close", "volume", "n_trades")


def resample_candles(candles: DataFrame, timeframe: str = "1d", source_timeframe: str | None = None) -> DataFrame:
    """Coarser candles from finer ones, per (symbol, bucket): open of the
    earliest candle, close of the latest, highest high, lowest low, summed
    volume and the number of finer candles.  Buckets align with the epoch
    (UTC), so hourly candles roll up into exact days.  A finer candle with a
    null value leaves that value to the others (null-ignoring aggregates)."""
    secs = timeframe_seconds(timeframe)
    c = candles if source_timeframe is None else candles.filter(F.col("timeframe") == source_timeframe)
    bucket = floor_timestamp("datetime", secs)
    agg = c.groupBy("symbol", bucket.alias("datetime")).agg(
        F.min_by("open", "datetime").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "datetime").alias("close"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_candles"))
    return agg.select("symbol", F.lit(timeframe).alias("timeframe"), F.unix_millis("datetime").alias("timestamp"),
                      "datetime", "open", "high", "low", "close", "volume", "n_candles")


def daily_returns(prices: DataFrame, window: int = 7) -> DataFrame:
    """Per coin and day: the close-to-close return against the coin's
    previous daily close, and the realized volatility (sample standard
    deviation) of the last ``window`` returns, null until that many exist.

    The ordering window is per coin over its daily closes, which grow with
    the calendar, not with the volume of trades behind them."""
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("price").over(w)
    ret = prices.select("symbol", "date", "price",
                        F.when(prev > 0, F.col("price") / prev - 1).alias("daily_return"))
    span = w.rowsBetween(-(int(window) - 1), 0)
    vol = F.when(F.count("daily_return").over(span) == int(window), F.stddev_samp("daily_return").over(span))
    return ret.withColumn(f"volatility_{int(window)}d", vol)


def sentiment_price_lag(sentiment: DataFrame, prices: DataFrame, days: int = 30, min_pairs: int = 10) -> DataFrame:
    """Per coin and day, how the day's tweet sentiment has been tracking the
    next day's move: the Pearson correlation of ``signed_score`` with the
    next-day return over the trailing ``days`` calendar days.

    The next-day return of day d is ``price(d+1) / price(d) - 1`` and needs
    both daily closes; a missing close leaves no pair for that day.  The
    correlation is reported once at least ``min_pairs`` pairs fall in the
    window and both series vary in it, else null.

    Both inputs are already one row per (symbol, day), so the joins are
    equality joins on (symbol, date) and the trailing window is ordered per
    coin over days; the work per coin grows with the calendar, not with the
    number of tweets behind a day.
    """
    # One pass over each coin's closes (the candle table is read once); the
    # following close counts only when it is the very next calendar day.
    by_day = Window.partitionBy("symbol").orderBy("date")
    nxt = (prices.select("symbol", "date", F.col("price").alias("p0"),
                         F.lead("date").over(by_day).alias("d1"), F.lead("price").over(by_day).alias("p1"))
           .where((F.col("d1") == F.date_add("date", 1)) & (F.col("p0") > 0))
           .select("symbol", "date", (F.col("p1") / F.col("p0") - 1).alias("next_day_return")))
    pairs = sentiment.select("symbol", "date", "signed_score", "n_tweets").join(nxt, ["symbol", "date"])
    w = (Window.partitionBy("symbol").orderBy(F.unix_date("date"))
         .rangeBetween(-(int(days) - 1), 0))
    n = F.count(F.lit(1)).over(w)
    # Pearson's r as covariance over the product of standard deviations; a
    # window where either series is constant has no correlation (null).
    spread = F.stddev_samp("signed_score").over(w) * F.stddev_samp("next_day_return").over(w)
    r = F.try_divide(F.covar_samp("signed_score", "next_day_return").over(w), spread)
    corr = F.when((n >= int(min_pairs)) & (spread > 0), r)
    return pairs.select("symbol", "date", "signed_score", "n_tweets", "next_day_return",
                        n.alias("n_pairs"), corr.alias("correlation"))


def bias_forward_returns(daily_bias: DataFrame, prices: DataFrame, horizons=(1, 3)) -> DataFrame:
    """Per crowd bias and coin, how the coin moved after days showing that
    bias: the number of coin-days, and for each horizon h the number of days
    with a close h calendar days later, the mean return to it and the share
    of those returns that were rises.

    The closes h days ahead come from one window pass over each coin's
    closes (a range frame of exactly h days, so a gap in the calendar gives
    no return rather than a later one); the day's bias (one row per day) is
    joined on the date, and the result is a grouped aggregate that combines
    map-side, so a coin or a bias holding most days is no hot spot.
    """
    hs = [int(h) for h in horizons]
    by_day = Window.partitionBy("symbol").orderBy(F.unix_date("date"))
    ahead = [F.max("price").over(by_day.rangeBetween(h, h)).alias(f"p{h}") for h in hs]
    px = prices.select("symbol", "date", "price", *ahead)
    for h in hs:
        px = px.withColumn(f"r{h}", F.when(F.col("price") > 0, F.col(f"p{h}") / F.col("price") - 1))
    days = daily_bias.where(F.col("bias").isNotNull()).select("date", "bias")
    joined = px.join(days, "date")
    aggs = [F.count(F.lit(1)).alias("n_days")]
    for h in hs:
        r = F.col(f"r{h}")
        aggs += [F.count(r).alias(f"n_{h}d"), F.avg(r).alias(f"mean_return_{h}d"),
                 F.avg(F.when(r.isNotNull(), (r > 0).cast("double"))).alias(f"up_share_{h}d")]
    return joined.groupBy("bias", "symbol").agg(*aggs)


def latest_ticker(candles: DataFrame, as_of, timeframe: str = "1d") -> DataFrame:
    """Per symbol, the newest candle at or before ``as_of`` (nulls in it stay)."""
    c = _opened(candles.filter(F.col("timeframe") == timeframe), until=as_of)
    best = c.groupBy("symbol").agg(F.max_by(F.struct("datetime", *OHLCV), F.col("datetime")).alias("r"))
    return best.select("symbol", "r.datetime", *[f"r.{x}" for x in OHLCV])


def candle_slice(candles: DataFrame, limit: int = 100, since=None, timeframe: str | None = None) -> DataFrame:
    """The first ``limit`` candles of each symbol from ``since``, or the latest
    ``limit`` without it."""
    c = candles if timeframe is None else candles.filter(F.col("timeframe") == timeframe)
    if since is not None:
        c = _opened(c, since)
        order = F.col("datetime").asc()
    else:
        order = F.col("datetime").desc()
    w = Window.partitionBy("symbol").orderBy(order)
    return (c.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= int(limit))
            .select("symbol", "datetime", *OHLCV))


def _valid_trade(price: Column, qty: Column) -> Column:
    good_price = price.isNotNull() & ~F.isnan(price) & (price > 0) & (price < float("inf"))
    good_qty = qty.isNotNull() & ~F.isnan(qty) & (qty > 0) & (qty < float("inf"))
    return F.coalesce(good_price & good_qty, F.lit(False))


def _one_per_trade(trades: DataFrame) -> DataFrame:
    """One row per trade id; partial aggregation collapses replays map-side,
    so even an id replayed a great many times never lands in one task whole."""
    one = trades.groupBy("trade_id").agg(
        F.min_by(F.struct("symbol", "ts", "price", "qty", "side", "received_at"),
                 F.struct("received_at", "price")).alias("r"))
    return one.select("trade_id", "r.symbol", "r.ts", "r.price", "r.qty", "r.side", "r.received_at",
                      utc_date(F.col("r.ts")).alias("date"))


def trade_ingest(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per trade id (earliest arrival, then smallest price, if replays
    ever differ), split into valid trades (price and quantity finite and
    positive) and quarantined ones, both with the trade's UTC date.

    The quarantine is de-duplicated on its own (a small filtered subset), so
    it never costs a second pass over all trades."""
    good = _one_per_trade(trades).filter(_valid_trade(F.col("price"), F.col("qty")))
    bad = _one_per_trade(trades.filter(~_valid_trade(F.col("price"), F.col("qty"))))
    return good, bad


def trade_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (symbol, UTC day): exact trade count and approximate median and 99th
    percentile price (rank error about n/accuracy), from mergeable sketches."""
    q = F.percentile_approx("price", [0.5, 0.99], accuracy)
    agg = trades.groupBy("symbol", utc_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("n_trades"), q.alias("q"))
    return agg.select("symbol", "date", "n_trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))
