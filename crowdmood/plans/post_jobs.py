"""Forum-post jobs: search, time filters, cleaning, chunking, scoring and daily bias.

The emotion scorer defaults to the deterministic hash scorer of
:mod:`crowdmood.functions.scorers`; pass a model-backed scorer for real runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import chunks, emotions, market, posts as P
from ..session import cut_lineage
from ..sources.tables import read_written, write_table
from .inputs import Inputs, day_chunks


def clean_text(spark: SparkSession, data_dir: str, stop_words=None) -> DataFrame:
    """Every post row with its cleaned title and body."""
    return P.cleaned_posts(Inputs(spark, data_dir).posts(), stop_words)


def post_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of the four default communities matching any crypto keyword."""
    return P.post_keyword_search(Inputs(spark, data_dir).posts())


def posts_in_range(spark: SparkSession, data_dir: str, start=dt.date(2024, 3, 1), end=dt.date(2024, 3, 31)) -> DataFrame:
    return P.posts_in_range(Inputs(spark, data_dir).posts(), start, end)


def posts_last_month(spark: SparkSession, data_dir: str, as_of=dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc),
                     days: int = 30) -> DataFrame:
    return P.posts_last_month(Inputs(spark, data_dir).posts(), as_of, days)


def prepare_posts(spark: SparkSession, data_dir: str, stop_words=None) -> DataFrame:
    return P.prepare_posts(Inputs(spark, data_dir).posts(), stop_words)


def event_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword-matching posts assigned to the named event windows."""
    inp = Inputs(spark, data_dir)
    return P.event_posts(inp.posts(), inp.windows())


def event_vocabulary(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The words that set each market event's posts apart, to see what moved the
    crowd and to extend the search keywords."""
    inp = Inputs(spark, data_dir)
    return P.event_vocabulary(inp.posts(), inp.windows(), top)


def daily_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_text(P.prepare_posts(Inputs(spark, data_dir).posts()))


def token_chunks(spark: SparkSession, data_dir: str, max_tokens: int = chunks.MAX_TOKENS, tokenizer=None) -> DataFrame:
    """Chunks of each day's text, computed from the posts without building the
    day string: whitespace tokens, or subword tokens of ``tokenizer`` (a
    factory such as :func:`crowdmood.operators.chunks.file_tokenizer`)."""
    prepared = P.prepare_posts(Inputs(spark, data_dir).posts())
    if tokenizer is None:
        return chunks.post_chunks(prepared, max_tokens)
    return chunks.subword_chunks(prepared, tokenizer, max_tokens)


def emotion_scores(spark: SparkSession, data_dir: str, scorer=None, tokenizer=None) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return inp.chunk_scores(day_chunks(P.prepare_posts(inp.posts()), tokenizer), scorer)


def daily_bias(spark: SparkSession, data_dir: str, scorer=None, tokenizer=None) -> DataFrame:
    """Daily bias of all posts.  The chunks are materialised once; their
    scores are written, by month, then the bias table, whose days come from the
    chunks.  A scorer with a name is asked only for texts that it never scored."""
    inp = Inputs(spark, data_dir)
    ch = cut_lineage(day_chunks(P.prepare_posts(inp.posts()), tokenizer))
    scores_path, bias_path = inp.work("chunk_scores"), inp.work("daily_bias")
    scores = inp.chunk_scores(ch, scorer).repartitionByRange("date", "chunk_no").withColumn("month", F.trunc("date", "month"))
    write_table(scores, scores_path, partition_by=["month"], whole=True)
    stored = read_written(spark, scores_path, scores.schema).drop("month")
    bias = emotions.bias_of_days(ch, emotions.top_emotion(emotions.emotion_means(stored)))
    write_table(bias, bias_path)
    return read_written(spark, bias_path, schemas.DAILY_BIAS)


def private_daily_bias(inp: Inputs, scorer=None, tokenizer=None) -> DataFrame:
    """The daily bias of all posts, as ``daily_bias`` computes it, for jobs
    that only read it.  The chunks and their scores are cut with reliable
    checkpoints (each under its own name in the checkpoint folder), so the
    posts are chunked and scored once and no shared table is rewritten: such
    jobs can run at the same time over the same input."""
    ch = cut_lineage(day_chunks(P.prepare_posts(inp.posts()), tokenizer))
    scores = cut_lineage(inp.chunk_scores(ch, scorer))
    return emotions.bias_of_days(ch, emotions.top_emotion(emotions.emotion_means(scores)))


def bias_streaks(spark: SparkSession, data_dir: str, scorer=None, tokenizer=None) -> DataFrame:
    """Runs of the same daily crowd bias over the posts' days, to spot moods
    that persist across several days."""
    return emotions.bias_streaks(private_daily_bias(Inputs(spark, data_dir), scorer, tokenizer))


def bias_forward_returns(spark: SparkSession, data_dir: str, horizons=(1, 3), scorer=None,
                         tokenizer=None) -> DataFrame:
    """Per crowd bias and coin, the mean return and share of rises 1 and 3
    days after days showing that bias, to check the contrarian reading of
    each bias against the market."""
    inp = Inputs(spark, data_dir)
    return market.bias_forward_returns(private_daily_bias(inp, scorer, tokenizer), inp.daily_prices(), horizons)


def community_daily_bias(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Per community and day, the crowd bias of that community's posts alone
    (the daily bias rules applied to each forum's own text), to see which
    forum leads the overall mood.  Whitespace chunks keyed by (community,
    day); chunks and scores are cut with reliable checkpoints, so each is
    computed once and no shared table is rewritten."""
    inp, keys = Inputs(spark, data_dir), ("community", "date")
    prepared = P.prepare_posts(inp.posts(), keep=("community",))
    ch = cut_lineage(chunks.post_chunks(prepared, keys=keys))
    scores = cut_lineage(inp.chunk_scores(ch, scorer, (*keys, "chunk_no")))
    top = emotions.top_emotion(emotions.emotion_means(scores, keys=keys), keys=keys)
    return emotions.bias_of_days(ch, top, keys=keys)


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_words_approx(P.prepare_posts(Inputs(spark, data_dir).posts()))


def community_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.community_daily_activity(Inputs(spark, data_dir).posts())


def post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land posts: typed, deduplicated versions partitioned by date; invalid
    rows to a quarantine table.  A rerun replaces the table.
    Repeated rows collapse map-side before the de-duplication shuffle; the
    unique versions are range-partitioned by (date, id) for the write."""
    inp = Inputs(spark, data_dir)
    good, bad = P.ingest_posts(inp.posts())
    out, quarantine = inp.work("posts"), inp.work("posts_quarantine")
    write_table(good.repartitionByRange("date", "post_id"), out, partition_by=["date"], whole=True)
    write_table(bad, quarantine)
    return read_written(spark, out, good.schema).select("post_id", "community", "created_at", "date", "title", "selftext")
