"""Keep daily coin sentiment current as tweets arrive.

Each micro-batch searches and scores its tweets, drops (symbol, tweet_id)
pairs already landed (a repeated id repeats the whole row, so the same day),
appends the new ones to the scored-tweet table, and recomputes every day the
batch touches in the daily table from the scored table (dynamic partition
overwrite).  Re-running a batch appends nothing and rewrites the same days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.scorers import hash_scorer
from ..functions.timeconv import utc_date
from ..operators import tweets as T
from ..session import Scratch, cut_lineage
from ..sources.tables import read_written
from .common import read_stream, run_until_caught_up


SCORED = "symbol string, tweet_id bigint, text string, label string, score double, created_at timestamp, date date"
DAILY = "symbol string, twitter_sentiment_score double, n_tweets bigint, date date"


def sentiment_batch(batch: DataFrame, coins: DataFrame, scored_table: str, daily_table: str, scorer) -> None:
    spark = batch.sparkSession
    with Scratch(spark) as scratch:
        found = scratch.keep(T.tweet_search(batch, coins).withColumn("date", utc_date("created_at")))
        # Every day the batch touches is recomputed, also when a re-run finds
        # its tweets already landed, so a stop between the two writes heals.
        touched = found.select("date").distinct()
        stored = read_written(spark, scored_table, SCORED).select("symbol", "tweet_id", "date").join(touched, "date", "left_semi")
        found = found.join(stored, ["symbol", "tweet_id", "date"], "left_anti")
        scored = T.tweet_sentiment(found.drop("date"), scorer).withColumn("date", utc_date("created_at"))
        scored = scratch.keep(scored)
        scored.write.mode("append").partitionBy("date").parquet(scored_table)
        current = read_written(spark, scored_table, SCORED).join(touched, "date", "left_semi")
        daily = (current.groupBy("symbol", "date")
                 .agg(F.avg("score").alias("twitter_sentiment_score"), F.count(F.lit(1)).alias("n_tweets")))
        (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(daily_table))


def tweet_sentiment_stream(spark: SparkSession, source: str, coins: DataFrame, scored_table: str, daily_table: str,
                           checkpoint: str, scorer=None, max_files: int | None = None) -> DataFrame:
    scorer = hash_scorer() if scorer is None else scorer
    coins = cut_lineage(coins)
    stream = read_stream(spark, source, schemas.RAW_TWEETS, max_files)
    q = (stream.writeStream
         .foreachBatch(lambda df, _id: sentiment_batch(df, coins, scored_table, daily_table, scorer))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(q)
    return read_written(spark, daily_table, DAILY).select("symbol", "date", "twitter_sentiment_score", "n_tweets")
