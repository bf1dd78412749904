"""Advice from stored replies, its calibration, price fill and refetch ranges, and the model jobs.

Rows built here are made up for the tests.
"""

import datetime as dt
from collections import defaultdict

import pytest

from crowdmood.operators import features as Fe, market as M
from crowdmood.plans import feature_jobs, model_jobs
from crowdmood.plans.inputs import Inputs
from support import norm_rows, scale_dir

HOUR = 3_600_000


def candles(spark, rows):
    stamped = [(s, t, ms, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms), close, volume,
                dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=seen)) for s, t, ms, close, volume, seen in rows]
    return spark.createDataFrame(stamped, "symbol string, timeframe string, timestamp long, datetime timestamp, "
                                          "close double, volume double, fetched_at timestamp")


def test_finer_candles_fill_only_days_without_a_usable_daily_one(spark):
    late = 100 * HOUR
    rows = candles(spark, [
        ("A", "1d", 0, 5.0, 50.0, late), ("A", "4h", 4 * HOUR, 1.0, 1.0, late),
        ("A", "1d", 24 * HOUR, None, 50.0, late), ("A", "4h", 24 * HOUR, 2.0, 3.0, late), ("A", "4h", 28 * HOUR, 4.0, 5.0, late),
        ("B", "4h", 0, 7.0, None, late), ("B", "1h", 0, 7.0, 7.0, late)])
    got = sorted(tuple(r) for r in M.daily_price_fill(rows).collect())
    assert got == [("A", dt.date(1970, 1, 1), 5.0, 50.0, "1d", 1), ("A", dt.date(1970, 1, 2), 4.0, 8.0, "4h", 2)]


def test_refetch_ranges_hold_gaps_nulls_and_open_candles(spark):
    late, step = 900 * HOUR, 4 * HOUR
    rows = candles(spark, [
        ("A", "4h", 0, 1.0, 1.0, late), ("A", "4h", 3 * step, None, 1.0, late), ("A", "4h", 4 * step, 1.0, 1.0, late),
        ("A", "4h", 5 * step, 1.0, 1.0, 5 * step + HOUR), ("B", "1d", 0, 1.0, 1.0, late)])
    got = sorted((r.since, r.until, r.n_candles, r.n_absent) for r in M.candle_refetch_list(rows).collect())
    assert got == [(step, 3 * step, 3, 2), (5 * step, 5 * step, 1, 0)]


def test_calibration_equals_counting_each_threshold(spark):
    days = [dt.date(2025, 6, 1) + dt.timedelta(days=k) for k in range(20)]
    prices = [("S", d, 10.0 + (k * 7) % 5) for k, d in enumerate(days)]
    biases = ["FOMO", "Herding", "Loss Aversion", "Revenge Trading", "Neutral"]
    advice = [(1 + k % 2, "S", d, biases[k % 5], dict((x, p) for _, x, p in prices)[d], (k * 13 % 21) / 20 - 0.05) for k, d in enumerate(days)]
    got = Fe.advice_calibration(
        spark.createDataFrame(advice, "run_id long, symbol string, date date, bias string, price double, emotional_pulse_score double"),
        spark.createDataFrame(prices, "symbol string, date date, price double")).collect()
    later, want = {d: p for _, d, p in prices}, {}
    for run in (1, 2):
        for side, own in (("SELL", biases[:2]), ("BUY", biases[2:4])):
            for t in range(0, 101, 5):
                r = [later[d + dt.timedelta(days=7)] / p - 1 for n, _, d, b, p, pulse in advice
                     if n == run and b in own and 100 * pulse >= t and d + dt.timedelta(days=7) in later]
                hits = sum(x > 0 if side == "BUY" else x < 0 for x in r)
                want[run, side, t] = (len(r), pytest.approx(sum(r) / len(r)) if r else None, pytest.approx(hits / len(r)) if r else None)
    assert {(r.run_id, r.side, r.threshold_pct): (r.n_advices, r.mean_return, r.hit_share) for r in got} == want


def test_reply_advice_of_a_run_does_not_depend_on_other_runs(spark):
    from crowdmood.operators import replies as R

    inp = Inputs(spark, scale_dir("0.01"))
    whole = feature_jobs.reply_advice(spark, scale_dir("0.01")).collect()
    run = min(r.run_id for r in whole)
    alone = Fe.reply_advice(R.daily_bias_from_replies(inp.replies().filter(f"run_id = {run}")), inp.bias_archive(), inp.daily_prices())
    assert norm_rows(alone.select(*whole[0].__fields__).collect()) == norm_rows([r for r in whole if r.run_id == run])


def test_replies_are_parsed_once_for_all_parts_of_a_daily_bias(spark):
    from crowdmood.operators import replies as R

    # Made-up replies: a repeated label, whose last score counts, a failed request, and rows without a run or day.
    day, at = dt.date(2025, 6, 2), dt.datetime(2025, 6, 2)
    twice = '[[{"label": "joy", "score": 0.9}, {"label": "fear", "score": 0.5}, {"label": "joy", "score": 0.1}]]'
    rows = spark.createDataFrame(
        [(1, 1, day, 1, at, 200, twice), (2, 1, day, 2, at, 503, twice), (3, 2, day, 1, at, 503, twice),
         (4, None, day, 1, at, 200, twice), (5, 3, None, 1, at, 200, twice)],
        "request_id long, run_id long, day date, chunk_no int, requested_at timestamp, status int, reply string")
    daily = R.daily_bias_from_replies(rows)
    assert {(r.run_id, r.day): tuple(r)[2:] for r in daily.collect()} == {
        (1, day): ("Panic Selling", "fear", 0.5, 1), (2, day): ("None", None, None, 0),
        (None, day): ("None", None, None, 1), (3, None): ("None", None, None, 1)}
    assert {(r.run_id, r.label): r.score for r in R.daily_emotion_mean(rows).collect()} == {(1, "joy"): 0.1, (1, "fear"): 0.5}
    assert "variant" not in daily._jdf.queryExecution().optimizedPlan().toString().lower()


def test_model_jobs_agree_with_each_other(spark):
    data_dir = scale_dir("0.01")
    info = model_jobs.train_models(spark, data_dir).first()
    assert (info.n_classes, info.n_trees) == (3, 200)
    forest = model_jobs.forest_probabilities(spark, data_dir).collect()
    assert all(abs(r.p0 + r.p1 + r.p2 - 1) < 1e-9 for r in forest)
    assert sum(max(range(3), key=lambda k: r[f"p{k}"]) == r.cluster for r in forest) > 0.95 * len(forest)
    first, last = dt.date(2025, 6, 21), dt.date(2025, 6, 30)
    signals = model_jobs.signal_backfill(spark, data_dir, first, last).collect()
    by_day = defaultdict(set)
    for r in signals:
        assert r.signal in ("BUY", "SELL", "HOLD") and 0 <= r.confidence <= 1 and first <= r.date <= last
        by_day[r.date].add(r.symbol)
    assert len(signals) == sum(map(len, by_day.values())) > 0
    some = model_jobs.signal_backfill(spark, data_dir, last, last).collect()
    assert norm_rows(some) == norm_rows([r for r in signals if r.date == last])
