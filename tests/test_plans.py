"""Physical plans: no Python in the hot path, no pair explosion, filters and
column pruning reach the Parquet scan."""

import os

import pytest

from crowdmood.plans import feature_jobs, market_jobs, post_jobs, tweet_jobs
from crowdmood.plans.inputs import Inputs
from support import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job", [feature_jobs.history_similarity, feature_jobs.sentiment_left_join,
                                 post_jobs.emotion_scores, tweet_jobs.tweet_search, market_jobs.ohlcv_resample])
def test_no_python_evaluation_or_cartesian_product(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_time_filter_and_pruning_reach_the_post_scan(spark, data_dir):
    plan = _plan(post_jobs.posts_in_range(spark, data_dir))
    assert "PushedFilters: [IsNotNull(created_utc), GreaterThanOrEqual(created_utc" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = Inputs(spark, data_dir).posts().select("post_id", "created_utc")
    plan = _plan(df)
    assert "ReadSchema: struct<post_id:string,created_utc:double>" in plan
