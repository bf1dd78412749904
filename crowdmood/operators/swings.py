"""Great rallies and crashes of each coin, and what an account that traded on advice was worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import BUY_ADVICE, SELL_ADVICE
from ..functions.timeconv import utc_date_of_seconds
from .posts import window_days

SWING = "symbol string, start_date date, end_date date, move string, change double"


def turning_points(prices, factor: float = 2.0) -> list[tuple[int, bool]]:
    """(position, whether it is a high) of the turning points of a list of positive prices.

    A high is settled once a later price is at most its ``factor``-th part, a low
    once one is at least ``factor`` times it; highs and lows alternate.  Of equal
    prices the first counts.  The last, unsettled extreme is left out."""
    found, high, low = [], 0, 0
    for i, price in enumerate(prices):
        falling = found and found[-1][1]
        if not falling and price * factor <= prices[high]:
            found.append((high, True))
            low = i
        elif (falling or not found) and price >= factor * prices[low]:
            found.append((low, False))
            high = i
        else:
            high = i if price > prices[high] else high
            low = i if price < prices[low] else low
    return found


def price_swings(prices: DataFrame, factor: float = 2.0) -> DataFrame:
    """(symbol, start_date, end_date, move, change) between consecutive turning points of each coin.

    Prices that are not above 0 are left out.  A task holds one coin's daily
    prices, which grow with the calendar alone."""
    def swings(days):
        import pandas as pd

        days = days.sort_values("date", ignore_index=True)
        price, date = days["price"].tolist(), days["date"].tolist()
        turns = turning_points(price, factor)
        rows = [(days["symbol"][0], date[a], date[b], "crash" if high else "rally", price[b] / price[a] - 1)
                for (a, high), (b, _) in zip(turns, turns[1:])]
        return pd.DataFrame(rows, columns=["symbol", "start_date", "end_date", "move", "change"])

    return prices.where("price > 0").select("symbol", "date", "price").groupBy("symbol").applyInPandas(swings, SWING)


def swing_coverage(swings: DataFrame, windows: DataFrame, posts: DataFrame) -> DataFrame:
    """Add to each swing ``n_days``, ``n_covered`` (days inside any event window) and
    ``n_posts`` (distinct ids of ``posts`` created then), first and last day included.

    A post id counts on the first of its days within the swing: the one whose
    previous day lies before the start.  So posts are counted by day once, and
    never copied for each coin."""
    in_order = Window.partitionBy("post_id").orderBy("date")
    by_day = posts.select("post_id", utc_date_of_seconds("created_utc").alias("date")).distinct().withColumn(
        "previous", F.lag("date").over(in_order)).groupBy("date", "previous").agg(F.count("*").alias("n"))
    talk = by_day.groupBy("date").agg(F.collect_list(F.struct("previous", "n")).alias("talk"))
    covered = window_days(windows.where("start_date <= end_date")).select("date", F.lit(1).alias("covered")).distinct()
    days = swings.select("*", F.explode(F.sequence("start_date", "end_date")).alias("date")).join(covered, "date", "left").join(talk, "date", "left")
    new = F.filter("talk", lambda x: x["previous"].isNull() | (x["previous"] < F.col("start_date")))
    n_new = F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x["n"])
    return days.groupBy(*swings.columns).agg(
        F.count("*").cast("int").alias("n_days"), F.count("covered").cast("int").alias("n_covered"),
        F.coalesce(F.sum(n_new), F.lit(0)).alias("n_posts"))


def advice_account(advice: DataFrame, prices: DataFrame) -> DataFrame:
    """(run_id, date, value, peak, n_held): what following the advice was worth on each
    calendar day from a run's first to its last advice.

    Each coin that a run advises on starts with 1 in cash.  Advice to buy turns
    all of it into coin at that day's price, advice to sell turns it back;
    repeated advice changes nothing.  ``value`` is the mean over the run's coins,
    each at its latest price, and ``peak`` the highest value so far.  Rows whose
    price is not above 0 are left out."""
    by_date = Window.partitionBy("run_id", "symbol").orderBy("date")
    rows = advice.where("price > 0")
    acts = rows.where(F.col("contrarian_suggestion").isin(BUY_ADVICE, SELL_ADVICE)).select(
        "run_id", "symbol", "date", "price", (F.col("contrarian_suggestion") == BUY_ADVICE).alias("held"))
    trades = acts.withColumn("before", F.lag("held", 1, False).over(by_date)).where("held != before")
    # Purchases and sales alternate, so a sale earns its price over that of the row before.
    gain = F.when(F.col("held"), F.lit(1.0)).otherwise(F.col("price") / F.lag("price").over(by_date))
    cash = trades.withColumn("gain", gain).withColumn("worth", F.product("gain").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    states = cash.select("run_id", "symbol", "date", F.struct("held", "worth", F.col("price").alias("paid")).alias("state"))

    spans = rows.groupBy("run_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    grid = rows.select("run_id", "symbol").distinct().join(spans, "run_id").select(
        "run_id", "symbol", F.explode(F.sequence("first", "last")).alias("date"))
    quotes = prices.where("price > 0").select("symbol", "date", "price")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    days = grid.join(states, ["run_id", "symbol", "date"], "left").join(quotes, ["symbol", "date"], "left").select(
        "run_id", "date", F.last("state", ignorenulls=True).over(so_far).alias("state"),
        F.last("price", ignorenulls=True).over(so_far).alias("price"))
    value = F.when(F.col("state").isNull(), F.lit(1.0)).when(
        F.col("state.held"), F.col("state.worth") * F.col("price") / F.col("state.paid")).otherwise(F.col("state.worth"))
    daily = days.groupBy("run_id", "date").agg(F.avg(value).alias("value"), F.count_if("state.held").alias("n_held"))
    return daily.select("run_id", "date", "value", F.max("value").over(
        Window.partitionBy("run_id").orderBy("date")).alias("peak"), "n_held")
