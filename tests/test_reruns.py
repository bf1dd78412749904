"""Jobs that write tables give the same result when run again on the same
input: landing replaces, archive appends skip stored dates, upserts keep the
latest fetch."""

import os

import pytest

from crowdmood.plans import bias_jobs, market_jobs, model_jobs, post_jobs, tweet_jobs
from support import data_folder, data_root, norm_rows

JOBS = [post_jobs.post_ingest, tweet_jobs.tweet_ingest, market_jobs.trade_ingest, market_jobs.candle_ingest,
        bias_jobs.bias_archive_append, bias_jobs.event_history_build, post_jobs.daily_bias,
        tweet_jobs.analyzed_tweets]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_second_run_gives_the_same_rows(spark, job):
    data_dir = os.path.join(data_root(), "sf0.001")
    first = norm_rows(job(spark, data_dir).collect())
    second = norm_rows(job(spark, data_dir).collect())
    assert first == second


def test_daily_signal_run_is_idempotent(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    first = model_jobs.daily_signal_run(spark, data_dir).collect()
    second = model_jobs.daily_signal_run(spark, data_dir).collect()

    def key(rows):
        return sorted((r.symbol, r.date, r.source, r.timestamp, r.signal) for r in rows)

    assert key(first) == key(second)
    assert len({r.symbol for r in first}) == len(first) > 0


def test_too_few_training_rows_fail_the_job(spark):
    with pytest.raises(ValueError, match="distinct training rows"):
        model_jobs.daily_signal_run(spark, os.path.join(data_root(), "sf0.001"))


def test_results_do_not_depend_on_row_order_or_partitioning(spark):
    from pyspark.sql import functions as F

    from crowdmood.operators import market as M, tweets as T
    from crowdmood.plans.inputs import Inputs, daily_bias_of_posts

    inp = Inputs(spark, data_folder("odd"))

    def shuffled(df):
        return df.orderBy(F.rand(seed=5)).repartition(7)

    posts = inp.posts()
    assert norm_rows(daily_bias_of_posts(posts).collect()) == \
        norm_rows(daily_bias_of_posts(shuffled(posts)).collect())
    tweets, coins = inp.tweets(), inp.coins()
    assert norm_rows(T.tweet_search(tweets, coins).collect()) == \
        norm_rows(T.tweet_search(shuffled(tweets), coins).collect())
    trades = inp.trades()
    assert norm_rows(M.ohlcv_resample(M.trade_ingest(trades)[0]).collect()) == \
        norm_rows(M.ohlcv_resample(M.trade_ingest(shuffled(trades))[0]).collect())


def test_review_jobs_run_side_by_side_over_one_input(spark):
    """The bias-based review jobs keep no shared tables, so running them at
    the same time over one input gives what running them one by one gives."""
    from concurrent.futures import ThreadPoolExecutor

    data_dir = os.path.join(data_root(), "sf0.001")
    jobs = [post_jobs.bias_streaks, post_jobs.bias_forward_returns, post_jobs.community_daily_bias]
    alone = [norm_rows(job(spark, data_dir).collect()) for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        together = list(pool.map(lambda job: norm_rows(job(spark, data_dir).collect()), jobs))
    assert together == alone
    assert all(sum(rows.values()) > 0 for rows in alone)
