"""Runs after a stop, a change of data or files out of order give current and whole results.

All rows are made up for the tests.
"""

import datetime as dt
import os
from dataclasses import replace

from pyspark.sql import functions as F

from crowdmood import schemas
from crowdmood.functions.scorers import BatchScorer
from crowdmood.operators import chunks as C, market as M, models as Mo, replies as R, tweets as T
from crowdmood.plans import model_jobs, post_jobs, tweet_jobs
from crowdmood.plans.inputs import Inputs, Settings
from crowdmood.session import Scratch, checkpoint_root
from crowdmood.sources import archive as A
from crowdmood.streaming.candles_stream import latest_revisions, trade_candles_stream
from support import norm_rows, scale_dir

DAY = dt.date(2025, 6, 1)


def test_leftovers_of_a_broken_append_lose_no_landed_row(spark, scratch_dir):
    landed = spark.createDataFrame([(DAY, "FOMO"), (DAY, "Neutral"), (dt.date(2025, 6, 2), None)], "date date, bias string")
    batch = spark.createDataFrame([(DAY, "Herding"), (dt.date(2025, 6, 3), "None")], "date date, bias string")
    path = os.path.join(scratch_dir, "added")
    os.makedirs(os.path.join(path, "_temporary", "0"))  # what a write leaves behind when it is stopped
    for _ in range(2):
        A.append_bias_archive(spark, batch, path, landed=landed)
        got = A.archive_with_added(spark, landed, path)
        assert norm_rows(got.collect()) == norm_rows(landed.collect() + [(dt.date(2025, 6, 3), "None")])


def test_changed_rows_get_their_own_models(spark):
    rows = spark.createDataFrame([("S", DAY, *[float(k + c) for c in range(6)]) for k in range(3)],
                                 "symbol string, date date, " + ", ".join(f"{c} double" for c in Mo.FEATURE_COLUMNS))
    assert Mo.fingerprint(rows) == Mo.fingerprint(rows.orderBy(F.desc("price")).repartition(3))
    assert Mo.fingerprint(rows) != Mo.fingerprint(rows.withColumn("price", F.col("price") + 1))
    assert Mo.fingerprint(rows) != Mo.fingerprint(rows.limit(2))


def test_a_bundle_saved_in_part_is_fitted_again(spark, monkeypatch):
    inp = Inputs(spark, scale_dir("0.01"))
    rows = spark.createDataFrame([("S", dt.date(2025, 6, 1 + k), *[float((k * (c + 1)) % 7) for c in range(6)]) for k in range(20)],
                                 "symbol string, date date, " + ", ".join(f"{c} double" for c in Mo.FEATURE_COLUMNS))
    fits = []
    fit = Mo.train_bundle
    monkeypatch.setattr(Mo, "train_bundle", lambda rows: fits.append(1) or fit(rows, n_init=1, n_trees=3))
    path = model_jobs.fitted_bundle(inp, rows)
    assert model_jobs.fitted_bundle(inp, rows) == path and len(fits) == 1
    os.rename(os.path.join(path, "published"), os.path.join(path, "stopped"))
    model_jobs.fitted_bundle(inp, rows)
    assert len(fits) == 2


def test_trade_files_in_any_order_give_the_same_candles(spark, scratch_dir):
    start = dt.datetime(2025, 1, 1, 23, 50)
    rows = [(k, "S", start + dt.timedelta(seconds=17 * k), 10.0 + k % 5, 1.0, "buy", start + dt.timedelta(seconds=17 * k + 1)) for k in range(180)]

    def run(name, parts):
        folder = os.path.join(scratch_dir, name)
        for number, part in enumerate(parts):
            spark.createDataFrame(part, schemas.TRADES).coalesce(1).write.parquet(f"{folder}/source/part={number}")
            got = trade_candles_stream(spark, f"{folder}/source", f"{folder}/candles", f"{folder}/late", f"{folder}/checkpoint",
                                       max_files=1, finished_table=f"{folder}/finished")
        finished = latest_revisions(spark.read.parquet(f"{folder}/finished")).drop("revision", "day")
        return norm_rows(got.collect()), norm_rows(finished.collect())

    whole = run("whole", [rows])
    assert run("mixed", [rows[120:], rows[::2], rows[:120]]) == whole
    assert sum(whole[0].values()) > sum(whole[1].values()) > 0


def test_days_without_input_leave_the_landed_table(spark, scratch_dir):
    def land(days):
        rows = [(str(d), "c", 86400.0 * d, "title", None) for d in days]
        spark.createDataFrame(rows, schemas.RAW_POSTS).write.mode("overwrite").parquet(f"{scratch_dir}/forum_posts.parquet")
        return {r.post_id for r in post_jobs.post_ingest(spark, scratch_dir).collect()}

    assert land([1, 2, 3]) == {"1", "2", "3"}
    assert land([1, 3]) == {"1", "3"}


def test_chunks_of_posts_within_one_second_keep_their_order(spark):
    at = dt.datetime(2025, 6, 1, 12)
    rows = [(DAY, at + dt.timedelta(microseconds=100 * (9 - k)), f"p{k}", f"w{k} x{k} y{k}") for k in range(10)]
    posts = spark.createDataFrame(rows, "date date, created_at timestamp, post_id string, post string")
    words = " ".join(r[3] for r in sorted(rows, key=lambda r: r[1])).split()
    got = sorted(C.post_chunks(posts, max_tokens=4).collect(), key=lambda r: r.chunk_no)
    assert [r.chunk for r in got] == [" ".join(words[k:k + 4]) for k in range(0, 30, 4)]


def test_payloads_count_as_a_whole_or_not_at_all(spark):
    cases = {
        '[1000, 1, "2", 3.5, "4e0", 5]': (True, 1.0, 2.0), '["1000", "12d", "NaN", null, {"a": 1}, 5]': (True, None, None),
        "[1000, 1, 2, 3, 4, 5] junk": (False, None, None), "[1000, 1, 2, 3, 4, 5], [6]": (False, None, None),
        "[1000, 1, 2, 3, 4]": (False, None, None), "[1000.5, 1, 2, 3, 4, 5]": (False, None, None), "null": (False, None, None), "[1000, 1": (False, None, None),
    }
    raw = spark.createDataFrame([("S", "1d", dt.datetime(2025, 1, 1), p) for p in cases], schemas.RAW_CANDLES)
    assert {r.payload: (r.valid, r.open, r.high) for r in M.candle_decode(raw).collect()} == cases


def test_equal_fetch_times_keep_the_greatest_payload_in_any_order(spark):
    at = dt.datetime(2025, 1, 2)
    low, high = ([("S", "1d", at, f"[0, {n}, 1, 1, 1, 1]")] for n in (3, 7))
    first, second = (M.candle_ingest(spark.createDataFrame(rows, schemas.RAW_CANDLES))[0] for rows in (low, high))
    assert [r.open for r in M.upsert_candles(first, second).collect()] == [7.0]
    assert [r.open for r in M.upsert_candles(second, first).collect()] == [7.0]


def test_replies_are_judged_by_their_first_list(spark):
    good = '{"label": "joy", "score": 0.5}'
    replies = [f"[[{good}]]", f"[[{good}], 5]", f"[[{good}]] end", f"[[{good}, 7]]", '[[{"label": 7, "score": 0.5}]]',
               '[[{"label": "joy", "score": "NaN"}]]', "[[]]", "[]", None]
    at = dt.datetime(2025, 6, 2)
    rows = spark.createDataFrame([(k, 1, DAY, k, at, 200, r) for k, r in enumerate(replies)],
                                 "request_id long, run_id long, day date, chunk_no int, requested_at timestamp, status int, reply string")
    assert [tuple(r)[0] for r in R.emotion_reply_parse(rows).orderBy("request_id").collect()] == [0, 1]


def test_each_tweet_is_scored_once_and_searched_within_its_time(spark):
    at = dt.datetime(2025, 6, 1, 12)
    tweets = spark.createDataFrame([(k, "moon soon", at + dt.timedelta(days=k), "en", False) for k in range(6)] * 2, schemas.RAW_TWEETS)
    coins = spark.createDataFrame([(f"C{k}/USDT", f"Coin{k}", f"C{k}") for k in range(5)], schemas.COINS)
    asked = spark.sparkContext.accumulator(0)

    def model():
        def score(texts):
            asked.add(len(texts))
            return [{"label": "BULLISH", "score": 0.75}] * len(texts)
        return score

    found = T.tweet_search(tweets, coins, since=DAY, before=dt.date(2025, 6, 4))
    rows = T.tweet_sentiment(found, BatchScorer(model)).collect()
    assert len(rows) == 15 and asked.value == 3 and {r.score for r in rows} == {0.75}
    plan = tweet_jobs.scored_range(Inputs(spark, scale_dir("0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at" in plan


def test_settings_follow_the_day_of_the_run():
    assert Settings.until(dt.datetime(2025, 6, 30)) == Settings()
    august = Settings.until("2025-08-17", max_tweets=None)
    assert (august.start, august.end, august.tweets_end, august.max_tweets) == (dt.date(2025, 7, 19), dt.date(2025, 8, 17), dt.date(2025, 7, 26), None)
    assert replace(august, max_tweets=3).start == august.start


def test_scratch_tables_go_when_their_job_ends(spark):
    with Scratch(spark) as scratch:
        kept = scratch.keep(spark.range(5))
        folder = kept.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
        assert kept.count() == 5 and folder.startswith(checkpoint_root(spark)) and os.path.isdir(folder)
    assert not os.path.exists(folder)
