"""One-minute candles from a live trade feed.

A trade counts when its price and quantity are positive and it arrived at
most 10 minutes after it happened (``received_at - ts``); later trades go to
a side table.  Files may land in any order: each batch stores its on-time
trades once per trade id, then works out the minutes that they touch again from
all stored trades of those minutes.  So one batch or many, in whatever order,
give the same candles, and a batch that runs twice changes nothing.

A minute counts as finished once a trade 10 minutes past its end has been
seen.  Finished minutes are appended to a table of their own.  If an older file
brings more trades for one afterwards, its corrected candle is appended with
the next revision; ``latest_revisions`` gives the candles that count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.timeconv import floor_timestamp, utc_date
from ..operators.market import ohlcv_resample
from ..session import Scratch
from ..sources.tables import read_written
from .common import read_stream, run_until_caught_up

CANDLE_COLUMNS = ["symbol", "datetime", "open", "high", "low", "close", "volume", "n_trades"]
CANDLES = ("symbol string, datetime timestamp, open double, high double, low double, "
           "close double, volume double, n_trades bigint, day date")
FINISHED = f"{CANDLES}, revision int"
TRADES = ("trade_id bigint, symbol string, ts timestamp, price double, qty double, side string, "
          "received_at timestamp, day date")


def _valid(df: DataFrame) -> DataFrame:
    ok = (F.col("price").isNotNull() & (F.col("price") > 0) & ~F.isnan("price")
          & F.col("qty").isNotNull() & (F.col("qty") > 0) & ~F.isnan("qty"))
    return df.filter(ok)


def _lateness_ok(max_late_seconds: int):
    return (F.unix_micros("received_at") - F.unix_micros("ts")) <= max_late_seconds * 1_000_000


def _stored(spark: SparkSession, table: str, schema: str, days: list) -> DataFrame:
    """Rows of the given days of a table partitioned by day; only their files are read."""
    return read_written(spark, table, schema).where(F.col("day").isin(days))


def _by_day(rows: DataFrame) -> DataFrame:
    """Rows of one day together, so that a table partitioned by day gets few files; a large day is split."""
    return rows.hint("rebalance", F.col("day"))


def candle_batch(trades: DataFrame, trade_table: str, candle_table: str, finished_table: str | None = None,
                 max_late_seconds: int = 600) -> None:
    """Store a batch of on-time trades and bring the minutes they touch up to date."""
    spark = trades.sparkSession
    with Scratch(spark) as scratch:
        batch = scratch.keep(trades.dropDuplicates(["trade_id"]).withColumn("day", utc_date("ts")))
        days = [r.day for r in batch.select("day").distinct().collect()]
        if not days:
            return
        known = _stored(spark, trade_table, TRADES, days)
        first = known.isEmpty()
        new = batch.join(known.select("day", "trade_id"), ["day", "trade_id"], "left_anti")
        _by_day(new).write.mode("append").partitionBy("day").parquet(trade_table)
        rows = _stored(spark, trade_table, TRADES, days).where(F.col("symbol").isNotNull())
        if not first:
            minute = floor_timestamp("ts", 60)
            # Also minutes whose trades were stored before: a run may have stopped between the two tables.
            touched = batch.select("day", "symbol", minute.alias("minute")).distinct()
            rows = rows.withColumn("minute", minute).join(touched, ["day", "symbol", "minute"], "left_semi")
        keys, values = ["day", "symbol", "datetime"], F.struct(*CANDLE_COLUMNS[2:])
        minutes = ohlcv_resample(rows, "1m").withColumn("day", utc_date("datetime")).select(*keys, values.alias("now"))
        stored = _stored(spark, candle_table, CANDLES, days).select(*keys, values.alias("was"))
        changed = F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.col("was"))
        candles = scratch.keep(minutes.join(stored, keys, "full").select(
            *keys, F.coalesce("now", "was").alias("candle"), changed.alias("changed")))
        # Days without a changed candle keep their files.
        changed_days = [r.day for r in candles.where("changed").select("day").distinct().collect()]
        if changed_days:
            (_by_day(candles.where(F.col("day").isin(changed_days)).select("symbol", "datetime", "candle.*", "day"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(candle_table))
        if finished_table is not None:
            append_finished_minutes(spark, candle_table, finished_table, max_late_seconds, days)


def latest_revisions(finished: DataFrame) -> DataFrame:
    """The candle that counts for each finished minute."""
    newest = Window.partitionBy("symbol", "datetime").orderBy(F.desc("revision"))
    return finished.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")


def append_finished_minutes(spark: SparkSession, candle_table: str, finished_table: str, max_late_seconds: int, days: list) -> None:
    """Append minutes that are finished now and those whose finished candle has changed.

    ``days`` are those with changed candles.  Of the others, only days from the
    last finished minute on can have minutes that finish now, so older ones
    aren't read."""
    candles, finished = read_written(spark, candle_table, CANDLES), read_written(spark, finished_table, FINISHED)
    last_finished = finished.agg(F.max("day")).first()[0]
    latest = F.max(F.unix_micros("datetime"))
    # The newest candle is on the last of these days or later, unless that day has none.
    newest = candles.where(F.col("day") >= F.lit(max(days))).agg(latest).first()[0] or candles.agg(latest).first()[0]
    if newest is None:
        return
    open_days = F.col("day").isin(days) | (F.col("day") >= F.lit(last_finished) if last_finished else F.lit(True))
    done = candles.where(open_days & (F.unix_micros("datetime") <= newest - (max_late_seconds + 60) * 1_000_000))
    values = F.struct(*CANDLE_COLUMNS[2:])
    last = latest_revisions(finished.where(open_days)).select("symbol", "datetime", values.alias("was"), (F.col("revision") + 1).alias("next"))
    done = done.join(last, ["symbol", "datetime"], "left").where(~values.eqNullSafe(F.col("was"))).select(
        *CANDLE_COLUMNS, "day", F.coalesce("next", F.lit(0)).alias("revision"))
    with Scratch(spark) as scratch:
        done = scratch.keep(done)
        if not done.isEmpty():
            done.write.mode("append").partitionBy("day").parquet(finished_table)


def trade_candles_stream(spark: SparkSession, source: str, candle_table: str, late_table: str, checkpoint: str,
                         max_late_seconds: int = 600, max_files: int | None = None,
                         finished_table: str | None = None, trade_table: str | None = None) -> DataFrame:
    """Run the candle stream until it has caught up and return the candle table.

    On-time trades are kept in ``trade_table`` (default: beside the candles).
    With ``finished_table``, finished minutes are also appended there."""
    trades = _valid(read_stream(spark, source, schemas.TRADES, max_files))
    late = trades.filter(~_lateness_ok(max_late_seconds))
    q_late = (late.writeStream.format("parquet").option("path", late_table)
              .option("checkpointLocation", f"{checkpoint}/late").trigger(availableNow=True).start())
    kept = trade_table or f"{candle_table}_trades"
    q = (trades.filter(_lateness_ok(max_late_seconds)).writeStream.foreachBatch(
        lambda df, _id: candle_batch(df, kept, candle_table, finished_table, max_late_seconds))
         .option("checkpointLocation", f"{checkpoint}/candles").trigger(availableNow=True).start())
    run_until_caught_up(q)
    run_until_caught_up(q_late)
    return read_written(spark, candle_table, CANDLES).select(*CANDLE_COLUMNS)
