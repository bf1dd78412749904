"""Forum posts: search, time filters, cleaning, event windows and daily text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import (
    DEFAULT_COMMUNITIES, DEFAULT_KEYWORDS, WHITESPACE_CLASS, clean_text, matches_keywords, post_text, whitespace_tokens,
)
from ..functions.timeconv import SECONDS_PER_DAY, epoch_seconds, seconds_to_timestamp, utc_date_of_seconds
from ..session import cut_lineage, small_side

RAW_COLUMNS = ["post_id", "community", "created_utc", "title", "selftext"]


def post_keyword_search(raw_posts: DataFrame, keywords=DEFAULT_KEYWORDS, communities=DEFAULT_COMMUNITIES,
                        match: str = "any", keep=()) -> DataFrame:
    """Posts of the chosen communities (exact names) whose title or body holds a
    keyword as a whole word, ignoring case.  Repeated rows stay.  Columns named
    in ``keep`` are carried along."""
    df = raw_posts
    if communities is not None:
        df = df.filter(F.col("community").isin(list(communities)))
    return df.filter(matches_keywords(post_text(), keywords, match)).select(*RAW_COLUMNS, *keep)


def posts_in_range(raw_posts: DataFrame, start, end) -> DataFrame:
    """Posts with ``start <= created <= end``; a date bound means its 00:00:00 UTC,
    so almost all of the end day is excluded.  The bounds are epoch-second
    literals, so the filter reaches the Parquet scan."""
    lo, hi = epoch_seconds(start), epoch_seconds(end)
    return raw_posts.filter((F.col("created_utc") >= lo) & (F.col("created_utc") <= hi)).select(*RAW_COLUMNS)


def posts_last_month(raw_posts: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Posts of the trailing window ``(as_of - days, as_of]``."""
    hi = epoch_seconds(as_of)
    lo = hi - days * SECONDS_PER_DAY
    return raw_posts.filter((F.col("created_utc") > lo) & (F.col("created_utc") <= hi)).select(*RAW_COLUMNS)


def cleaned_posts(raw_posts: DataFrame, stop_words=None) -> DataFrame:
    """Every post row with its cleaned text (repeats kept, empty results kept)."""
    return raw_posts.select("post_id", "created_utc",
                            clean_text(post_text(), stop_words).alias("cleaned"))


def prepare_posts(raw_posts: DataFrame, stop_words=None, keep=()) -> DataFrame:
    """Cleaned posts with UTC time and date; empty results are dropped, nothing
    is deduplicated.  Columns named in ``keep`` (such as ``community``) are
    carried along."""
    keep = list(keep)
    # As the one element of an exploded array, the text is cleaned once, not again for the filter.
    return (raw_posts
            .select("post_id", "created_utc", *keep, F.explode(F.array(clean_text(post_text(), stop_words))).alias("post"))
            .filter(F.col("post") != "")
            .select("post_id",
                    utc_date_of_seconds("created_utc").alias("date"),
                    "post",
                    seconds_to_timestamp(F.col("created_utc")).alias("created_at"),
                    *keep))


def window_days(windows: DataFrame) -> DataFrame:
    """One row per (window, calendar day) of each named window, ends inclusive."""
    return windows.select("window_name", "start_date", "end_date",
                          F.explode(F.sequence("start_date", "end_date")).alias("date"))


def in_windows(posts: DataFrame, windows: DataFrame) -> DataFrame:
    """Posts (created_utc, ...) with the name of each event window they fall in:
    start 00:00:00 UTC to end 00:00:00 UTC, both inclusive.  A post in two
    overlapping windows gives two rows.  Windows are expanded to days, so this is
    an equi-join on the day (the expanded window table is small and checked
    before it is broadcast).  The first and last moment of all windows bound the
    scan."""
    days = small_side(window_days(windows))
    first, last = windows.agg(F.min(F.unix_date("start_date")), F.max(F.unix_date("end_date"))).first()
    if first is not None and last is not None:
        posts = posts.filter(F.col("created_utc").between(float(first * SECONDS_PER_DAY), float(last * SECONDS_PER_DAY)))
    p = posts.withColumn("_day", utc_date_of_seconds("created_utc"))
    joined = p.join(days, p["_day"] == days["date"], "inner")
    end_s = F.unix_date("end_date").cast("double") * SECONDS_PER_DAY
    return joined.filter(F.col("created_utc") <= end_s).select("window_name", *posts.columns)


def event_window_join(posts: DataFrame, windows: DataFrame, keep=()) -> DataFrame:
    """Posts assigned to the event windows of :func:`in_windows`.  Columns named
    in ``keep`` are carried along."""
    return in_windows(posts, windows).select("window_name", "post_id", "created_utc", "title", "selftext", *keep)


def event_vocabulary(raw_posts: DataFrame, windows: DataFrame, top: int = 20, stop_words=None) -> DataFrame:
    """(window_name, rank, word, n_inside, n_outside, score): the words that most set each window's posts apart.

    Every distinct version of a post counts, and a word once for each.  The score
    is the log-likelihood ratio of the four counts of posts: with or without the
    word, inside or outside the window.  Only words with a higher share inside
    qualify; equal scores are ranked by word."""
    words = F.array_distinct(whitespace_tokens(clean_text(post_text(), stop_words)))
    posts = cut_lineage(raw_posts.select(*RAW_COLUMNS).distinct().select("created_utc", words.alias("words")).where(F.size("words") > 0))
    inside = in_windows(posts, windows)
    n_posts = posts.count()
    sizes = inside.groupBy("window_name").agg(F.count("*").alias("n_window"))
    used = posts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))
    counts = inside.select("window_name", F.explode("words").alias("word")).groupBy("window_name", "word").agg(
        F.count("*").alias("n_inside")).join(used, "word").join(small_side(sizes), "window_name")
    n, of_word, of_window, both = F.lit(n_posts).cast("double"), F.col("n_word"), F.col("n_window"), F.col("n_inside")

    def cell(observed, row, column):
        return F.when(observed > 0, observed * F.ln(observed * n / (row.cast("double") * column))).otherwise(0.0)

    score = 2 * (cell(both, of_word, of_window) + cell(of_word - both, of_word, n - of_window)
                 + cell(of_window - both, n - of_word, of_window) + cell(n - of_word - of_window + both, n - of_word, n - of_window))
    best = Window.partitionBy("window_name").orderBy(F.desc("score"), "word")
    more = (n_posts > of_window) & (both * (n - of_window) > (of_word - both) * of_window.cast("double"))
    return counts.where(more).withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "window_name", "rank", "word", "n_inside", (of_word - both).alias("n_outside"), "score")


def event_posts(raw_posts: DataFrame, windows: DataFrame, **search) -> DataFrame:
    """Posts of the event windows that match the keyword search.  The windows
    apply first, so only their posts are searched."""
    found = event_window_join(raw_posts, windows, keep=("community",))
    return post_keyword_search(found, keep=("window_name",), **search).select(
        "window_name", "post_id", "created_utc", "title", "selftext")


def withdrawn_posts(raw_posts: DataFrame) -> DataFrame:
    """Ids of posts that their authors or moderators took down, at least in one of their rows."""
    text = F.regexp_replace("selftext", rf"(?U)^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")
    return raw_posts.where(text.isin("[removed]", "[deleted]")).select("post_id").distinct()


def purged_days(flagged: DataFrame) -> DataFrame:
    """(date, n_purged, n_left) of each day with a post that is ``gone``, from rows marked so."""
    per_post = flagged.select(utc_date_of_seconds("created_utc").alias("date"), "post_id", "gone").distinct()
    return per_post.groupBy("date").agg(F.count_if("gone").alias("n_purged"), F.count_if(~F.col("gone")).alias("n_left")).where("n_purged > 0")


def daily_text(posts: DataFrame) -> DataFrame:
    """Each day's cleaned posts joined by single spaces, in (created_at,
    post_id, post) order, and the number of posts joined.

    The whole day becomes one value, so it is built in two steps: posts are
    joined per (day, second) first (the second leads the sort order, so
    each piece is a contiguous run), then each day joins its at most 86,400
    pieces in order.  No task sorts a whole day's posts.  The scoring path
    uses :func:`crowdmood.operators.chunks.post_chunks` and never builds the
    day string at all."""
    second = F.floor(F.unix_micros("created_at") / 1_000_000)
    ordered = F.array_sort(F.collect_list(F.struct("created_at", "post_id", "post")))
    pieces = (posts.groupBy("date", second.alias("_sec"))
              .agg(F.array_join(F.transform(ordered, lambda s: s["post"]), " ").alias("_piece"),
                   F.count(F.lit(1)).alias("_n")))
    in_order = F.array_sort(F.collect_list(F.struct("_sec", "_piece")))
    return (pieces.groupBy("date")
            .agg(F.array_join(F.transform(in_order, lambda s: s["_piece"]), " ").alias("text"),
                 F.sum("_n").alias("n_posts")))


def distinct_words_approx(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: posts, words and an estimate of distinct words (HyperLogLog++,
    relative standard deviation ``rsd``).  Words are exploded and sketched with
    partial aggregation, so a busy day never sits in one task."""
    words = posts.select("date", F.explode(whitespace_tokens("post")).alias("word"))
    counts = posts.groupBy("date").agg(F.count(F.lit(1)).alias("n_posts"),
                                       F.sum(F.size(whitespace_tokens("post"))).cast("long").alias("n_words"))
    approx = words.groupBy("date").agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))
    return (counts.join(approx, "date", "left")
            .select("date", "n_posts", "n_words",
                    F.coalesce(F.col("distinct_words"), F.lit(0)).cast("long").alias("distinct_words")))


def community_daily_activity(raw_posts: DataFrame, keywords=DEFAULT_KEYWORDS, stop_words=None) -> DataFrame:
    """Per (community, UTC day): distinct posts, distinct posts matching the
    keyword rule, and distinct posts whose every version cleans to empty text.

    The flags are computed row by row and reduced with max / min, which
    repeated rows cannot change, so the raw text is never shuffled: only
    (community, date, post_id, two flags) cross the network, combined
    map-side first."""
    versions = (raw_posts
                .select("community", "post_id",
                        utc_date_of_seconds("created_utc").alias("date"),
                        matches_keywords(post_text(), keywords).alias("matching"),
                        (clean_text(post_text(), stop_words) == "").alias("empty")))
    per_post = (versions.groupBy("community", "date", "post_id")
                .agg(F.max(F.col("matching").cast("int")).alias("matching"),
                     F.min(F.col("empty").cast("int")).alias("all_empty")))
    return (per_post.groupBy("community", "date")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.sum("matching").cast("long").alias("n_matching"),
                 F.sum("all_empty").cast("long").alias("n_empty_after_clean")))


def ingest_posts(raw_posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, deduplicated posts and the rows set aside.

    Rows equal in all five columns collapse to one (map-side first, in the
    partial aggregation); edits (same id, other text) are separate versions.
    A row is invalid if its id is null or empty, its time null, NaN or
    infinite, or its title null.  Returns ``(posts, quarantine)``; the
    quarantine keeps the raw columns and a reason and is a plain filter of
    the input.
    """
    c = F.col("created_utc")
    reason = (F.when(F.col("post_id").isNull() | (F.col("post_id") == ""), F.lit("missing post_id"))
              .when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit("bad created_utc"))
              .when(F.col("title").isNull(), F.lit("missing title")))
    tagged = raw_posts.select(*RAW_COLUMNS).withColumn("reason", reason)
    good = (tagged.filter(F.col("reason").isNull()).drop("reason").distinct()
            .select("post_id", "community", seconds_to_timestamp(c).alias("created_at"),
                    utc_date_of_seconds("created_utc").alias("date"), "title", "selftext"))
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad
