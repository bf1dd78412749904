"""Model jobs: pseudo-labels, classifiers, the saved bundle and signals."""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.timeconv import as_date
from ..operators import features as Fe, models as Mo, signals as Si
from ..sources.tables import empty, read_written, replace_partitions, union_batches, write_table
from .bias_jobs import build_event_history
from .feature_jobs import feature_rows
from .inputs import Inputs, Settings
from ..session import cut_lineage

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 6, 30, tzinfo=UTC)
BACKFILLED = "symbol string, date date, signal string, confidence double, predicted_cluster int, source string"


def training_rows(inp: Inputs) -> DataFrame:
    """Feature rows of the settings' training days."""
    return feature_rows(replace(inp, settings=replace(inp.settings, end=inp.settings.train_end)))


def _standardised(feats: DataFrame) -> DataFrame:
    """Pooled training rows z-scored with their own per-coin statistics; the
    feature rows are materialised once and read for both steps."""
    rows = cut_lineage(feats.select("symbol", "date", *Fe.FEATURE_COLUMNS))
    stats = cut_lineage(Fe.scaler_fit(rows))
    return Fe.scaler_apply(rows, stats).select("symbol", "date", "features")


def kmeans_labels(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Three k-means pseudo-labels for the pooled standardised training rows."""
    return _labelled(spark, data_dir, settings).select("symbol", "date", "cluster")


def _labelled(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    train = cut_lineage(_standardised(training_rows(Inputs(spark, data_dir, settings))))
    centres, _ = Mo.fit_kmeans(train)
    return cut_lineage(Mo.kmeans_labels(train, centres))


def _probability_columns(scored: DataFrame) -> DataFrame:
    return scored.select("symbol", "date", "cluster", *[F.col("p")[i].alias(f"p{i}") for i in range(Mo.K)])


def logistic_probabilities(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    labelled = _labelled(spark, data_dir, settings)
    model = Mo.fit_logistic(labelled)
    return _probability_columns(Mo.class_probabilities(model, labelled, prob_col="_p_lr"))


def forest_probabilities(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    labelled = _labelled(spark, data_dir, settings)
    model = Mo.fit_forest(labelled)
    return _probability_columns(Mo.class_probabilities(model, labelled, prob_col="_p_rf"))


def fitted_bundle(inp: Inputs, rows: DataFrame, again: bool = False) -> str:
    """Folder of the models that these feature rows give, fitted and saved if
    they aren't there yet or ``again`` is set.

    The folder is named after the rows' content, so changed data or history
    never meets older models, and a bundle that was saved in part is fitted anew."""
    rows = cut_lineage(rows)
    path = inp.work("model_bundle", Mo.fingerprint(rows))
    if again or not Mo.ModelBundle.is_complete(inp.spark, path):
        bundle, labelled = Mo.train_bundle(rows)
        bundle.save(path)
        labelled.unpersist()
    return path


def _days(rows: DataFrame, start, end) -> DataFrame:
    return rows.filter((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))


def _scored_month(inp: Inputs, history: DataFrame | None = None, again: bool = False) -> tuple[DataFrame, Mo.ModelBundle]:
    """The settings' feature rows and the models that their training days give.
    A coin-day's feature row does not depend on the range it is built in, so
    the month's rows are built once and the training rows taken from them."""
    month = cut_lineage(feature_rows(inp, history))
    path = fitted_bundle(inp, _days(month, inp.settings.start, inp.settings.train_end), again)
    return month, Mo.ModelBundle.load(inp.spark, path)


def train_models(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Fit and save the bundle; returns one row describing it."""
    inp = Inputs(spark, data_dir, settings)
    path = fitted_bundle(inp, training_rows(inp), again=True)
    b = Mo.ModelBundle.load(spark, path)
    info = [(path, json.dumps(b.centres), float(b.cost), b.logistic.numClasses, b.forest.getNumTrees)]
    return spark.createDataFrame(info, "bundle_path string, centres string, kmeans_cost double, "
                                       "n_classes int, n_trees int")


def predict_trade_signal(spark: SparkSession, data_dir: str, as_of=AS_OF, pick: str = "earliest",
                         settings: Settings | None = None) -> DataFrame:
    """One signal per coin for the 30 days up to ``as_of`` (or the settings'
    days), from the saved bundle; written to the signals table.

    By default it reports on each coin's earliest day.  With ``pick="latest"`` it
    reports on the latest one, which the models have not learned from."""
    inp = Inputs(spark, data_dir, settings or Settings.until(as_of))
    month, bundle = _scored_month(inp)
    out = inp.work("signals")
    write_table(Si.predict_trade_signal(month, bundle, as_of, pick), out)
    return read_written(spark, out, schemas.SIGNALS)


def signal_backfill(spark: SparkSession, data_dir: str, first=dt.date(2025, 6, 21), last=dt.date(2025, 6, 30),
                    settings: Settings | None = None) -> DataFrame:
    """Signals for each day of ``[first, last]`` from that day's own feature row,
    as a run on that day could have reported them.

    The range is worked off in steps of up to ten days, the latest first.  Each
    has its own features and models: those of the 30 days up to the step's end,
    of which only the 20 before the step train.  So nothing later than a day has a
    part in its signal.  Steps without enough earlier rows to learn from give no
    signals.  The table is partitioned by date; each step replaces its own days,
    also those without rows now, and leaves all others alone."""
    inp = Inputs(spark, data_dir, settings or Settings())
    out, first, end = inp.work("signal_backfill"), as_date(first), as_date(last)
    while end >= first:
        step = replace(inp, settings=inp.settings.ending(end))
        since = max(first, step.settings.train_end + dt.timedelta(days=1))
        try:
            month, bundle = _scored_month(step)
            decided = Si.score_rows(_days(month, since, end), bundle).select(
                "symbol", "date", "signal", "confidence", "predicted_cluster", F.lit(Si.SIGNAL_SOURCE).alias("source"))
        except Mo.TooFewRows:
            decided = empty(spark, BACKFILLED)
        replace_partitions(decided, out, "date", [since + dt.timedelta(days=k) for k in range((end - since).days + 1)])
        end = since - dt.timedelta(days=1)
    return _days(read_written(spark, out, BACKFILLED), first, as_date(last))


def quarters_after(start: dt.date, end: dt.date) -> list[dt.date]:
    """The first days of the quarters that begin in the months after ``start``, up to ``end``."""
    months = range(12 * start.year + start.month, 12 * end.year + end.month)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months if m % 3 == 0]


def walk_forward_backtest(spark: SparkSession, data_dir: str, start=dt.date(2024, 1, 1), end=dt.date(2025, 6, 30),
                          settings: Settings | None = None, parallel: int = 6) -> DataFrame:
    """Would following the signals have paid?  One row per coin and month, from the
    second quarter of the range on.

    Each quarter's models learn from all feature rows before it, and from nothing
    later.  They decide on the coin's first day of each month, if the coin is among
    the rows they learned from.  The signal is set against the move from that day's
    price to the month's last; a SELL gains what the price loses.

    The quarters don't depend on each other, so up to ``parallel`` of them are
    learned at the same time."""
    start, end = as_date(start), as_date(end)
    inp = Inputs(spark, data_dir, replace(settings or Settings(), start=start, end=end, tweets_start=start,
                                          tweets_end=end + dt.timedelta(days=1), max_tweets=None))
    rows = cut_lineage(feature_rows(inp).withColumn("month", F.trunc("date", "month")))
    first = rows.groupBy("symbol", "month").agg(F.min("date").alias("date"))
    asked = cut_lineage(rows.join(first, ["symbol", "month", "date"]))

    def decide(quarter: dt.date) -> DataFrame | None:
        try:
            bundle, labelled = Mo.train_bundle(rows.where(F.col("date") < F.lit(quarter)))
        except Mo.TooFewRows:
            return None
        now = asked.where(F.trunc("date", "quarter") == F.lit(quarter))
        decided = Si.score_rows(now.join(bundle.stats.select("symbol"), "symbol", "left_semi"), bundle)
        signals = cut_lineage(decided.select("symbol", "month", "date", "signal", "confidence", F.col("price").alias("entry_price")))
        labelled.unpersist()
        return signals

    # The last quarters have the most rows to learn from, so they start first.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        signals = [s for s in pool.map(decide, reversed(quarters_after(start, end))) if s is not None]
    last = inp.daily_prices().groupBy("symbol", F.trunc("date", "month").alias("month")).agg(F.max_by("price", "date").alias("exit_price"))
    kept = union_batches(*signals) if signals else empty(spark, "symbol string, month date, date date, signal string, confidence double, entry_price double")
    move = F.when(F.col("entry_price") != 0, F.col("exit_price") / F.col("entry_price") - 1)
    side = F.when(F.col("signal") == "BUY", 1.0).when(F.col("signal") == "SELL", -1.0).otherwise(0.0)
    return kept.join(last, ["symbol", "month"]).withColumn("month_return", move).select(
        "symbol", "month", "date", "signal", "confidence", "entry_price", "exit_price", "month_return",
        F.when(F.col("signal") == "HOLD", 0.0).otherwise(side * F.col("month_return")).alias("strategy_return"))


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backfilled daily signals next to the coin's close 1, 3 and 7 days
    later: forward returns and whether each BUY or SELL call was followed by
    the expected move, for reviewing the signals against the market."""
    inp = Inputs(spark, data_dir)
    signals = signal_backfill(spark, data_dir).select("symbol", "date", "signal")
    return Si.signal_outcomes(signals, inp.daily_prices())


def daily_signal_run(spark: SparkSession, data_dir: str, as_of=AS_OF, settings: Settings | None = None) -> DataFrame:
    """Build or resume the event history, train on it, and write today's
    signals for every coin.  Reruns append nothing to the archive and give
    the same signals."""
    inp = Inputs(spark, data_dir, settings or Settings.until(as_of))
    history = read_written(spark, build_event_history(inp), schemas.HISTORY)
    month, bundle = _scored_month(inp, history, again=True)
    out = inp.work("daily_signals")
    write_table(Si.predict_trade_signal(month, bundle, as_of), out)
    return read_written(spark, out, schemas.SIGNALS)
