"""Land forum posts continuously, once per distinct post version.

Each micro-batch keeps its distinct rows, drops the versions already landed
(compared on all five raw columns, null-safe, within the same days), cleans
the rest and appends them to the posts table partitioned by date.  A re-run
batch finds its rows already landed and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import clean_text, post_text
from ..functions.timeconv import seconds_to_timestamp, utc_date_of_seconds
from ..session import Scratch
from ..sources.tables import read_written
from .common import read_stream, run_until_caught_up

RAW = ["post_id", "community", "created_utc", "title", "selftext"]
LANDED = ("post_id string, community string, created_utc double, title string, selftext string, post string, "
          "created_at timestamp, date date")


def land_post_batch(batch: DataFrame, table: str, stop_words=None) -> None:
    spark = batch.sparkSession
    rows = batch.select(*RAW).distinct().withColumn("date", utc_date_of_seconds("created_utc"))
    stored = read_written(spark, table, LANDED).select(*RAW, "date")
    stored = stored.join(rows.select("date").distinct(), "date", "left_semi")
    cond = [rows["date"] == stored["date"], rows["post_id"] == stored["post_id"],
            rows["created_utc"] == stored["created_utc"]] + \
           [rows[c].eqNullSafe(stored[c]) for c in ("community", "title", "selftext")]
    rows = rows.join(stored, cond, "left_anti")
    landed = rows.select(*RAW, "date", clean_text(post_text(), stop_words).alias("post"),
                         seconds_to_timestamp(F.col("created_utc")).alias("created_at"))
    with Scratch(spark) as scratch:
        scratch.keep(landed).write.mode("append").partitionBy("date").parquet(table)


def post_ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str, stop_words=None,
                       max_files: int | None = None) -> DataFrame:
    """Run the landing stream until it has caught up; returns the cleaned
    posts (post_id, date, post, created_at) landed so far."""
    stream = read_stream(spark, source, schemas.RAW_POSTS, max_files)
    q = (stream.writeStream.foreachBatch(lambda df, _id: land_post_batch(df, table, stop_words))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(q)
    return (read_written(spark, table, LANDED).filter(F.col("post") != "")
            .select("post_id", "date", "post", "created_at"))
