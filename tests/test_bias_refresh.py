"""Stored daily biases follow each fetch of posts.  Posts here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from crowdmood.functions.scorers import ColumnScorer, hash_scorer
from crowdmood.plans.inputs import daily_bias_of_posts
from crowdmood.plans.refresh_jobs import BIASES, SCORES, daily_bias_refresh
from crowdmood.sources.tables import read_written

POST = "post_id string, community string, created_utc double, title string, selftext string"
NEVER = ColumnScorer(lambda text, label: F.raise_error(F.concat(F.lit("scored again: "), text)).cast("double"))


def posts(spark, rows):
    start = dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc).timestamp()
    return spark.createDataFrame([(i, "x", start + 86400 * n, title, text) for i, n, title, text in rows], POST)


def stored(spark, path):
    return sorted(tuple(r) for r in read_written(spark, f"{path}/daily_bias", BIASES).select("date", "bias", "top_emotion", "top_score").collect())


def refreshed(df):
    return {r.date.day: (r.bias_before, r.bias_after, r.n_chunks, r.n_reused) for r in df.collect()}


def biases(df):
    return {r.date.day: r.bias for r in daily_bias_of_posts(df).collect()}


def test_only_new_texts_are_scored_and_only_changed_days_replaced(spark, scratch_dir):
    words = " ".join(["whale"] * 510)
    first = posts(spark, [("a", 0, "coins rising", None), ("b", 1, "quiet market", ""), ("c", 2, words, "sold everything")])
    old = biases(first)
    assert refreshed(daily_bias_refresh(first, scratch_dir, hash_scorer())) == {
        30: (None, old[30], 1, 0), 31: (None, old[31], 1, 0), 1: (None, old[1], 2, 0)}

    assert daily_bias_refresh(first, scratch_dir, NEVER).count() == 0
    second = posts(spark, [("a", 0, "coins rising", None), ("c", 2, words, "bought everything"), ("d", 3, "coins rising", None)])
    new = biases(second)
    unseen = ColumnScorer(lambda text, label: F.when(text == "bought everything", hash_scorer().score(text, label)).otherwise(NEVER.score(text, label)))
    assert refreshed(daily_bias_refresh(second, scratch_dir, unseen)) == {
        31: (old[31], None, 0, 0), 1: (old[1], new[1], 2, 1), 2: (None, new[2], 1, 1)}
    assert stored(spark, scratch_dir) == sorted(tuple(r) for r in daily_bias_of_posts(second).select("date", "bias", "top_emotion", "top_score").collect())
    texts = read_written(spark, f"{scratch_dir}/scores", SCORES)
    assert texts.count() == texts.select("digest").distinct().count() == 5


def test_no_posts(spark, scratch_dir):
    assert daily_bias_refresh(posts(spark, []), scratch_dir, NEVER).count() == 0
