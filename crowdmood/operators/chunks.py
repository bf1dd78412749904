"""Cutting each day's post text into model-sized chunks of whitespace tokens.

A day's text is its cleaned posts joined by single spaces in (created_at,
post_id, post) order; chunk k holds tokens ``k*m .. k*m + m - 1``.  Building
that string per day puts a whole day in one task, so :func:`post_chunks`
computes the same chunks from the posts directly: a two-level running sum of
token counts gives every post its token offset within the day, each post is
cut where it crosses a multiple of ``m``, and the pieces are grouped by
(date, chunk_no).  No group ever holds more than ``m`` tokens, and repeated
posts are counted, not carried, through the ordering steps.
"""

from __future__ import annotations

from typing import Iterator, Tuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import whitespace_tokens

MAX_TOKENS = 510


def whole_second():
    """The second a post was made in; a day has at most 86,400 of them."""
    return F.floor(F.unix_micros("created_at") / 1_000_000)


def post_chunks(posts: DataFrame, max_tokens: int = MAX_TOKENS, keys=("date",)) -> DataFrame:
    """(keys, chunk_no, chunk, n_tokens) from posts (keys, created_at, post_id, post).

    Each key (by default the day) is one text: its posts joined in order of
    time, then id, then text, cut into runs of ``max_tokens`` tokens."""
    keys = list(keys)
    m = int(max_tokens)
    if m <= 0:
        raise ValueError("max_tokens must be positive")
    rows = posts.filter(F.col("post").isNotNull() & (F.col("post") != ""))
    # Repeated posts collapse map-side to one row with a copy count, so a
    # huge group of copies never reaches the ordering windows below.
    versions = (rows.groupBy(*keys, "created_at", "post_id", "post").agg(F.count(F.lit(1)).alias("copies"))
                .withColumn("n", F.size(whitespace_tokens("post"))).withColumn("second", whole_second()))
    span = F.col("n") * F.col("copies")
    before = Window.unboundedPreceding
    # Level 1: token totals per (key, second) and their running offset within the key.
    per_second = versions.groupBy(*keys, "second").agg(F.sum(span).alias("sec_n"))
    w_day = Window.partitionBy(*keys).orderBy("second").rowsBetween(before, -1)
    per_second = per_second.select(*keys, "second",
                                   F.coalesce(F.sum("sec_n").over(w_day), F.lit(0)).alias("sec_off"))
    # Level 2: offset of each distinct post version within its second.
    w_sec = Window.partitionBy(*keys, "second").orderBy("created_at", "post_id", "post").rowsBetween(before, -1)
    v = versions.withColumn("in_off", F.coalesce(F.sum(span).over(w_sec), F.lit(0)))
    v = v.join(per_second, [*keys, "second"], "inner")
    # Each copy follows the previous one.
    p = v.select(*keys, "post", "n", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("k"),
                 (F.col("sec_off") + F.col("in_off")).alias("base"))
    p = p.withColumn("off", F.col("base") + F.col("k") * F.col("n"))
    first = F.floor(F.col("off") / m)
    last = F.floor((F.col("off") + F.col("n") - 1) / m)
    pieces = p.select(*keys, "post", "off", "n", F.explode(F.sequence(first, last)).alias("chunk_no"))
    lo = F.greatest(F.col("chunk_no") * m - F.col("off"), F.lit(0))
    hi = F.least((F.col("chunk_no") + 1) * m - F.col("off"), F.col("n"))
    pieces = pieces.select(
        *keys, F.col("chunk_no").cast("int").alias("chunk_no"),
        (F.col("off") + lo).alias("pos"),
        (hi - lo).alias("len"),
        F.array_join(F.slice(whitespace_tokens("post"), (lo + 1).cast("int"), (hi - lo).cast("int")), " ").alias("piece"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("pos", "piece")))
    return (pieces.groupBy(*keys, "chunk_no")
            .agg(F.array_join(F.transform(ordered, lambda s: s["piece"]), " ").alias("chunk"),
                 F.sum("len").cast("int").alias("n_tokens")))


def text_chunks(daily: DataFrame, max_tokens: int = MAX_TOKENS, key: str = "date", text: str = "text") -> DataFrame:
    """Chunks of whole texts (one row per text); empty text gives no rows.
    Use it when the texts are already bounded in size."""
    m = int(max_tokens)
    toks = whitespace_tokens(F.col(text))
    d = daily.select(key, toks.alias("toks")).filter(F.size("toks") > 0)
    d = d.select(key, "toks", F.explode(F.sequence(F.lit(0), F.floor((F.size("toks") - 1) / m).cast("int"))).alias("chunk_no"))
    piece = F.slice("toks", F.col("chunk_no") * m + 1, F.lit(m))
    return d.select(key, F.col("chunk_no").cast("int").alias("chunk_no"),
                    F.array_join(piece, " ").alias("chunk"), F.size(piece).cast("int").alias("n_tokens"))


def file_tokenizer(path: str):
    """A tokenizer factory for a ``tokenizers`` JSON file on a path every
    executor can read.  The factory is called once per task."""
    def load():
        from tokenizers import Tokenizer

        return Tokenizer.from_file(path)
    return load


def subword_chunks(posts: DataFrame, tokenizer, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """(date, chunk_no, chunk, n_tokens) with subword tokens instead of words.

    ``tokenizer`` is a factory (see :func:`file_tokenizer`) returning an
    object with ``encode_batch(texts, add_special_tokens=False)`` and
    ``decode_batch(ids)``, for a byte-level tokenizer where encoding a day's
    text equals encoding its first post and then every later post with a
    leading space.  So each post is encoded on its own (the day's first post
    without the space), a running sum of token counts places it in the day
    as in :func:`post_chunks`, and each chunk's ids are gathered and decoded.
    Only the encode and decode steps run in Python, in Arrow batches with
    the tokenizer loaded once per task; no day is ever held in one task.  A
    cut can split a multi-byte character, as cutting the day's ids would.
    """
    from pyspark.sql.functions import pandas_udf
    from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

    m = int(max_tokens)
    if m <= 0:
        raise ValueError("max_tokens must be positive")
    pair = StructType([StructField("first", ArrayType(IntegerType())), StructField("lead", ArrayType(IntegerType()))])

    @pandas_udf(pair)
    def encode(batches: Iterator[Tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tok = tokenizer()
        for post, is_first in batches:
            lead = [e.ids for e in tok.encode_batch([" " + p for p in post], add_special_tokens=False)]
            first = [None] * len(post)
            picked = [i for i, f in enumerate(is_first) if f]
            if picked:
                done = tok.encode_batch([post.iloc[i] for i in picked], add_special_tokens=False)
                for i, e in zip(picked, done):
                    first[i] = e.ids
            yield pd.DataFrame({"first": first, "lead": lead})

    @pandas_udf(StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok = tokenizer()
        for ids in batches:
            yield pd.Series(tok.decode_batch([list(map(int, x)) for x in ids], skip_special_tokens=False))

    rows = posts.filter(F.col("post").isNotNull() & (F.col("post") != ""))
    versions = rows.groupBy("date", "created_at", "post_id", "post").agg(F.count(F.lit(1)).alias("copies"))
    order = F.struct("created_at", "post_id", "post")
    firsts = versions.groupBy("date").agg(F.min(order).alias("_first"))
    versions = (versions.join(firsts, "date", "inner")
                .withColumn("is_first", order == F.col("_first")).drop("_first")
                .withColumn("enc", encode("post", "is_first")))
    n_first, n_lead = F.size("enc.first"), F.size("enc.lead")
    span = F.when(F.col("is_first"), n_first + (F.col("copies") - 1) * n_lead).otherwise(F.col("copies") * n_lead)
    versions = versions.withColumn("span", span).withColumn("second", whole_second())
    before = Window.unboundedPreceding
    per_second = versions.groupBy("date", "second").agg(F.sum("span").alias("sec_n"))
    w_day = Window.partitionBy("date").orderBy("second").rowsBetween(before, -1)
    per_second = per_second.select("date", "second",
                                   F.coalesce(F.sum("sec_n").over(w_day), F.lit(0)).alias("sec_off"))
    w_sec = Window.partitionBy("date", "second").orderBy("created_at", "post_id", "post").rowsBetween(before, -1)
    v = versions.withColumn("in_off", F.coalesce(F.sum("span").over(w_sec), F.lit(0)))
    v = v.join(per_second, ["date", "second"], "inner")
    k = F.col("k")
    p = v.select("date", "is_first", "enc", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("k"),
                 (F.col("sec_off") + F.col("in_off")).alias("base"))
    head = F.col("is_first") & (k == 0)
    p = p.select("date",
                 F.when(head, F.col("enc.first")).otherwise(F.col("enc.lead")).alias("ids"),
                 (F.col("base") + F.when(F.col("is_first"),
                                         F.when(k == 0, F.lit(0)).otherwise(F.size("enc.first") + (k - 1) * F.size("enc.lead")))
                  .otherwise(k * F.size("enc.lead"))).alias("off"))
    p = p.withColumn("n", F.size("ids")).filter(F.col("n") > 0)
    first_c = F.floor(F.col("off") / m)
    last_c = F.floor((F.col("off") + F.col("n") - 1) / m)
    pieces = p.select("date", "ids", "off", "n", F.explode(F.sequence(first_c, last_c)).alias("chunk_no"))
    lo = F.greatest(F.col("chunk_no") * m - F.col("off"), F.lit(0))
    hi = F.least((F.col("chunk_no") + 1) * m - F.col("off"), F.col("n"))
    pieces = pieces.select("date", F.col("chunk_no").cast("int").alias("chunk_no"), (F.col("off") + lo).alias("pos"),
                           F.slice("ids", (lo + 1).cast("int"), (hi - lo).cast("int")).alias("piece"))
    ordered = F.array_sort(F.collect_list(F.struct("pos", "piece")))
    ids = (pieces.groupBy("date", "chunk_no")
           .agg(F.flatten(F.transform(ordered, lambda s: s["piece"])).alias("ids")))
    return ids.select("date", "chunk_no", decode("ids").alias("chunk"), F.size("ids").cast("int").alias("n_tokens"))
