"""Feature jobs: current coin-days, similarity to past events, rules,
sentiment and standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import NO_ADVICE
from ..operators import features as Fe, replies as R, similarity as S, tweets as T
from ..operators.signals import signal_day as pick_day
from ..operators.swings import advice_account as follow_advice
from ..session import cut_lineage
from ..sources.tables import read_written, write_table
from .inputs import Inputs, Settings, posts_between_dates
from .tweet_jobs import scored_range


def current_days(inp: Inputs) -> DataFrame:
    """Daily prices of the settings' days with the day's crowd bias; only posts
    of those days are scored."""
    start, end = inp.settings.start, inp.settings.end
    return Fe.current_days(inp.candles(), inp.daily_bias(posts_between_dates(inp.posts(), start, end)), start, end)


def one_hot_bias(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    inp = Inputs(spark, data_dir, settings)
    return S.one_hot_bias(inp.history(), current_days(inp))


def min_max_scale(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    inp = Inputs(spark, data_dir, settings)
    return S.min_max_scale(inp.history(), current_days(inp))


def similar_days(inp: Inputs, history: DataFrame | None = None) -> DataFrame:
    return S.history_similarity(inp.history() if history is None else history, current_days(inp))


def history_similarity(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    return similar_days(Inputs(spark, data_dir, settings))


def event_analogs(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    """The past event days that each current coin-day resembles most, and the moves that followed them."""
    inp = Inputs(spark, data_dir, settings)
    prices = cut_lineage(inp.daily_prices())
    return S.event_analogs(Fe.price_bias_join(inp.bias_archive(), prices), current_days(inp), prices, inp.windows())


def bias_rules(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    ruled = Fe.bias_rules(similar_days(Inputs(spark, data_dir, settings)))
    return ruled.select("symbol", "date", "bias", "similarity_score", "irrationality_index",
                        "emotional_pulse_score", "contrarian_suggestion", "risk_adjustment_level")


def contrarian_days(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Coin-days whose crowd mood, against past events, calls for a contrarian buy or sell."""
    ruled = Fe.bias_rules(similar_days(Inputs(spark, data_dir, settings)))
    return ruled.filter(F.col("contrarian_suggestion") != NO_ADVICE).select(
        "symbol", "date", "bias", "similarity_score", "emotional_pulse_score",
        "contrarian_suggestion", "risk_adjustment_level")


def sentiment_left_join(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    inp = Inputs(spark, data_dir, settings)
    return Fe.sentiment_left_join(current_days(inp), T.daily_tweet_sentiment(scored_range(inp))) \
        .select("symbol", "date", "bias", "price", "volume", "twitter_sentiment_score")


def feature_rows(inp: Inputs, history: DataFrame | None = None) -> DataFrame:
    """One feature row per coin and day of the settings, from its scorers."""
    return Fe.behavior_features(similar_days(inp, history), T.daily_tweet_sentiment(scored_range(inp)))


def behavior_features(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    """The feature table of the settings' days, written partitioned by date."""
    inp = Inputs(spark, data_dir, settings)
    out = inp.work("features")
    rows = feature_rows(inp)
    write_table(rows, out, partition_by=["date"], whole=True)
    return read_written(spark, out, rows.schema).select(*Fe.FEATURE_TABLE_COLUMNS)


def standardize(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Per-coin z-scores of the six features; the statistics are stored.  The
    feature rows are materialised once and read for both the fit and the
    scaling."""
    inp = Inputs(spark, data_dir, settings)
    feats = cut_lineage(feature_rows(inp).select("symbol", "date", *Fe.FEATURE_COLUMNS))
    stats_path = inp.work("scaler_stats")
    stats = Fe.scaler_fit(feats)
    write_table(stats, stats_path)
    return Fe.scaler_apply(feats, read_written(spark, stats_path, stats.schema)).select("symbol", "date", "features")


def signal_day(spark: SparkSession, data_dir: str, pick: str = "earliest", settings: Settings = Settings()) -> DataFrame:
    return pick_day(feature_rows(Inputs(spark, data_dir, settings)), pick).select("symbol", "date", "bias", "contrarian_suggestion")


def reply_advice(spark: SparkSession, data_dir: str, prices: DataFrame | None = None) -> DataFrame:
    """Contrarian advice from the emotion model's stored replies, for every run and day they cover.

    ``prices`` are the folder's daily prices, where a job already has them."""
    inp = Inputs(spark, data_dir)
    prices = cut_lineage(inp.daily_prices()) if prices is None else prices
    advice = Fe.reply_advice(R.daily_bias_from_replies(inp.replies()), inp.bias_archive(), prices)
    return advice.select("run_id", "symbol", "date", "bias", "price", "volume", "similarity_score", "irrationality_index",
                         "emotional_pulse_score", "contrarian_suggestion", "risk_adjustment_level")


def advice_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the price moved in the week after advice, for each pulse threshold, to choose thresholds by evidence."""
    prices = cut_lineage(Inputs(spark, data_dir).daily_prices())
    return Fe.advice_calibration(cut_lineage(reply_advice(spark, data_dir, prices)), prices)


def advice_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily worth of an account that follows the advice from stored replies, and its peak so far."""
    prices = cut_lineage(Inputs(spark, data_dir).daily_prices())
    return follow_advice(cut_lineage(reply_advice(spark, data_dir, prices)), prices)
