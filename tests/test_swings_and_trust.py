"""Swings, accounts, robustness and candle checks against direct computations.

Rows built here are made up for the tests.
"""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from crowdmood.functions.rules import BUY_ADVICE, NO_ADVICE, SELL_ADVICE
from crowdmood.operators import posts as P, swings as Sw, trust
from crowdmood.plans import feature_jobs, market_jobs
from crowdmood.plans.inputs import Inputs
from support import norm_rows, scale_dir

DAY0 = dt.date(2024, 1, 1)


def day(n):
    return DAY0 + dt.timedelta(days=n)


def direct_turns(prices):
    """Turning points by their definition: after each one, look for the first later price that settles the next."""
    def settled(start, high):
        for i in range(start, len(prices)):
            seen = prices[start:i]
            if seen and (prices[i] <= max(seen) / 2 if high else prices[i] >= 2 * min(seen)):
                return i, start + seen.index(max(seen) if high else min(seen))
        return None

    firsts = [(*found, high) for high in (True, False) if (found := settled(0, high))]
    if not firsts:
        return []
    _, at, high = min(firsts)
    turns = [(at, high)]
    while found := settled(turns[-1][0], not turns[-1][1]):
        turns.append((found[1], not turns[-1][1]))
    return turns


def test_turning_points_equal_their_definition():
    rng = random.Random(5)
    for _ in range(3000):
        prices = [float(rng.choice([1, 2, 3, 4, 6, 8, 12])) for _ in range(rng.randrange(0, 14))]
        assert Sw.turning_points(prices) == direct_turns(prices), prices


def test_swings_and_their_coverage(spark):
    prices = spark.createDataFrame(
        [("A", day(n), p, 1.0) for n, p in enumerate([4.0, 2.0, 2.0, 5.0, 5.0, 1.0, 3.0])] + [("A", day(9), 0.0, 1.0), ("B", day(0), 1.0, 1.0)],
        "symbol string, date date, price double, volume double")
    windows = spark.createDataFrame([("w", day(2), day(3)), ("v", day(3), day(3)), ("backwards", day(5), day(4))],
                                    "window_name string, start_date date, end_date date")
    start = 1704067200.0
    posts = spark.createDataFrame([("p", start), ("p", start + 86400), ("p", start + 3 * 86400), ("q", start + 3 * 86400),
                                   ("r", start + 6 * 86400)], "post_id string, created_utc double")
    got = Sw.swing_coverage(Sw.price_swings(prices), windows, posts).orderBy("start_date").collect()
    assert [tuple(r) for r in got] == [
        ("A", day(0), day(1), "crash", -0.5, 2, 0, 1), ("A", day(1), day(3), "rally", 1.5, 3, 2, 2),
        ("A", day(3), day(5), "crash", -0.8, 3, 1, 2)]
    assert Sw.swing_coverage(Sw.price_swings(prices.limit(0)), windows, posts).count() == 0


def test_swings_of_stored_prices(spark):
    data_dir = scale_dir("0.001")
    inp = Inputs(spark, data_dir)
    series = defaultdict(list)
    for r in inp.daily_prices().where("price > 0").orderBy("date").collect():
        series[r.symbol].append((r.date, r.price))
    windows = [(r.start_date, r.end_date) for r in inp.windows().collect()]
    posts = [(r.post_id, dt.date(1970, 1, 1) + dt.timedelta(days=int(r.created_utc // 86400)))
             for r in P.post_keyword_search(inp.posts()).collect()]
    want = []
    for symbol, rows in series.items():
        turns = direct_turns([p for _, p in rows])
        for (a, high), (b, _) in zip(turns, turns[1:]):
            lo, hi = rows[a][0], rows[b][0]
            days = [lo + dt.timedelta(days=n) for n in range((hi - lo).days + 1)]
            want.append((symbol, lo, hi, "crash" if high else "rally", rows[b][1] / rows[a][1] - 1, len(days),
                         sum(any(s <= d <= e for s, e in windows) for d in days), len({i for i, d in posts if lo <= d <= hi})))
    got = market_jobs.event_window_finder(spark, data_dir).collect()
    assert want and norm_rows(got) == norm_rows(want)


def walk_account(advice, prices):
    """The account day by day: {(run, date): (value, peak, n_held)}."""
    by_run = defaultdict(lambda: defaultdict(dict))
    for run, symbol, date, price, what in advice:
        if price > 0:
            by_run[run][date][symbol] = (price, what)
    out = {}
    for run, dates in by_run.items():
        purse = {s: (1.0, 0.0) for rows in dates.values() for s in rows}
        latest, peak, date = {}, 0.0, min(dates)
        while date <= max(dates):
            for s in purse:
                if prices.get((s, date), 0) > 0:
                    latest[s] = prices[s, date]
                price, what = dates.get(date, {}).get(s, (None, NO_ADVICE))
                cash, coin = purse[s]
                if what == BUY_ADVICE and cash:
                    purse[s] = (0.0, cash / price)
                elif what == SELL_ADVICE and coin:
                    purse[s] = (coin * price, 0.0)
            value = sum(cash + (coin * latest[s] if coin else 0) for s, (cash, coin) in purse.items()) / len(purse)
            peak = max(peak, value)
            out[run, date] = (value, peak, sum(coin > 0 for _, coin in purse.values()))
            date += dt.timedelta(days=1)
    return out


def account_rows(df):
    return norm_rows((r.run_id, r.date, r.value, r.peak, r.n_held) for r in df.collect())


def test_account_equals_a_day_by_day_walk(spark):
    rng = random.Random(3)
    prices = {(s, day(n)): float(rng.choice([0, 1, 2, 3, 5])) for s in "ABC" for n in range(40) if rng.random() < 0.8}
    advice = [(run, s, d, p, rng.choice([BUY_ADVICE, SELL_ADVICE, NO_ADVICE])) for run in (1, 2)
              for (s, d), p in prices.items() if rng.random() < 0.4]
    rows = spark.createDataFrame(advice, "run_id long, symbol string, date date, price double, contrarian_suggestion string")
    quotes = spark.createDataFrame([(*k, p) for k, p in prices.items()], "symbol string, date date, price double")
    want = walk_account(advice, prices)
    assert account_rows(Sw.advice_account(rows, quotes)) == norm_rows((*k, *v) for k, v in want.items())
    alone = account_rows(Sw.advice_account(rows.where("run_id = 2"), quotes))
    assert alone == norm_rows((*k, *v) for k, v in want.items() if k[0] == 2)


def test_account_of_stored_replies(spark):
    data_dir = scale_dir("0.01")
    advice = [(r.run_id, r.symbol, r.date, r.price, r.contrarian_suggestion) for r in feature_jobs.reply_advice(spark, data_dir).collect()]
    prices = {(r.symbol, r.date): r.price for r in Inputs(spark, data_dir).daily_prices().collect()}
    got = account_rows(feature_jobs.advice_account(spark, data_dir))
    assert got and got == norm_rows((*k, *v) for k, v in walk_account(advice, prices).items())


def test_days_that_hang_on_single_chunks(spark):
    def reply(**scores):
        return json.dumps([[{"label": k, "score": v} for k, v in scores.items()]])

    at = dt.datetime(2024, 1, 2)
    rows = [
        (1, 1, day(0), 0, reply(joy=0.9)),                                              # alone: decides
        (2, 1, day(1), 0, reply(joy=0.9, fear=0.1)), (3, 1, day(1), 1, reply(joy=0.1, fear=0.2)), (4, 1, day(1), 2, reply(fear=0.3)),
        (5, 1, day(2), 0, reply(joy=0.1)), (6, 1, day(2), 1, reply(joy=0.2)),           # no rival
        (7, 1, day(3), 0, reply(fear=0.3, joy=0.3)), (8, 1, day(3), 1, reply(fear=0.6, joy=0.1)),  # a tie is left: 'fear' comes first
        (9, 1, day(4), 0, reply(unheard=0.5)), (10, 1, day(5), 0, "busy")]
    replies = spark.createDataFrame([(i, run, d, c, at, 200, text) for i, run, d, c, text in rows],
                                    "request_id long, run_id long, day date, chunk_no int, requested_at timestamp, status int, reply string")
    got = {r.day: (r.bias, r.scored_chunks, r.n_deciding, r.lead and round(r.lead, 9)) for r in trust.bias_robustness(replies).collect()}
    assert got == {
        day(0): ("Overconfidence Bias", 1, 1, None), day(1): ("Overconfidence Bias", 3, 1, round(0.4 / 3, 9)),
        day(2): ("Overconfidence Bias", 2, 0, None), day(3): ("Panic Selling", 2, 0, 0.25), day(4): ("None", 1, 0, None)}


@pytest.mark.parametrize("price, qty, agrees, n_outside", [(5.0, 1.0, True, 0), (11.0, 1.0, False, 1), (5.0, 99.0, False, 0)])
def test_candles_against_trades(spark, price, qty, agrees, n_outside):
    noon = dt.datetime(2024, 1, 1, 12)
    candles = spark.createDataFrame(
        [("A", "1d", noon, 1.0, 10.0, 50.0), ("A", "1d", dt.datetime(2024, 1, 1), 7.0, 7.0, 0.0), ("A", "4h", noon, 6.0, 6.0, 0.0),
         ("B", "1d", noon, None, 10.0, 50.0)], "symbol string, timeframe string, datetime timestamp, low double, high double, volume double")
    trades = spark.createDataFrame([(s, noon, price, qty) for s in "ABC"], "symbol string, ts timestamp, price double, qty double")
    got = {r.symbol: (r.n_outside, r.agrees) for r in trust.candle_trade_check(candles, trades).collect()}
    assert got == {"A": (n_outside, agrees), "B": (None, False if qty > 50 else None), "C": (None, None)}
