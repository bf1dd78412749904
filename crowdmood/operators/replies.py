"""Stored emotion-model replies: parsing, retry resolution and daily bias.

A reply counts when its status is 200 and it is a JSON list whose first
element is a non-empty list of objects with a string label and a numeric
score; what follows that element doesn't matter.  Each scored
chunk (run, day, chunk) is decided by its latest usable request; failed
chunks are left out of the daily divisor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import NO_BIAS, emotion_to_bias
from ..session import cut_lineage
from .emotions import top_emotion

#: JSON types of a numeric score.
NUMERIC = "^(BIGINT|DECIMAL|DOUBLE)"
CHUNK_KEYS = ["run_id", "day", "chunk_no"]


def _reply_items() -> Column:
    """The elements of a reply's first list, or null when there is no such list."""
    # In brackets of its own, a reply with text after its end is no single list.
    outer = F.from_json(F.concat(F.lit("["), "reply", F.lit("]")), "array<array<string>>")
    return F.try_parse_json(F.when(F.size(outer) == 1, F.get(F.get(outer, F.lit(0)), F.lit(0)))).try_cast("array<variant>")


def _labelled(items: Column) -> Column:
    """The (label, score) of each element; null where there is no string label or no numeric score."""
    def kind(x: Column, path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(x, path, "variant"))

    return F.transform(items, lambda x: F.struct(
        F.when(kind(x, "$.label") == "STRING", F.try_variant_get(x, "$.label", "string")).alias("label"),
        F.when(kind(x, "$.score").rlike(NUMERIC), F.try_variant_get(x, "$.score", "double")).alias("score")))


def _parsed_scores(labelled: Column) -> Column:
    """Label scores of a usable reply (last occurrence of a repeated label
    wins), or null when the reply is unusable."""
    well_formed = (F.col("status") == 200) & (F.size(labelled) > 0) & F.forall(
        labelled, lambda x: x["label"].isNotNull() & x["score"].isNotNull())
    last_only = F.filter(labelled, lambda x, i: ~F.exists(
        F.slice(labelled, i + 2, F.size(labelled)), lambda later: later["label"] == x["label"]))
    return F.when(F.coalesce(well_formed, F.lit(False)), last_only)


def with_scores(replies: DataFrame) -> DataFrame:
    # Exploding an array of one value parses each reply once, reads its labels once and works out its scores once.
    # Without that, every comparison of two labels would read all of them again.
    items = replies.select("*", F.explode(F.array(_reply_items())).alias("_items"))
    labelled = items.select(*replies.columns, F.explode(F.array(_labelled(F.col("_items")))).alias("_labelled"))
    return labelled.select(*replies.columns, F.explode(F.array(_parsed_scores(F.col("_labelled")))).alias("scores"))


def emotion_reply_parse(replies: DataFrame) -> DataFrame:
    """One row per usable request and label: request_id, run_id, day, chunk_no, label, score."""
    return (with_scores(replies).filter(F.col("scores").isNotNull())
            .select("request_id", "run_id", "day", "chunk_no", F.inline("scores")))


def latest_replies(replies: DataFrame) -> DataFrame:
    """Per (run_id, day, chunk_no): request count, latest request overall and
    latest usable request (by requested_at, then request_id), carrying that
    reply's scores so no join back to the replies is needed."""
    s = with_scores(replies)
    usable = F.when(F.col("scores").isNotNull(), F.struct("requested_at", "request_id", "scores"))
    return s.groupBy(*CHUNK_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("requested_at", "request_id", "status")).alias("last"),
        F.max(usable).alias("win"))


def emotion_reply_latest(replies: DataFrame) -> DataFrame:
    lat = latest_replies(replies)
    return lat.select(*CHUNK_KEYS, F.col("win.request_id").alias("request_id"),
                      F.col("win").isNotNull().alias("scored"), "attempts",
                      F.col("last.status").alias("last_status"))


def counted_chunk_scores(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(label sums of counting replies, scored-chunk count), both per run and day."""
    chunks = latest_replies(replies).select("run_id", "day", F.posexplode_outer("win.scores").alias("place", "of"))
    # Set down once, since both results and those who join them would parse all replies again.
    days = cut_lineage(chunks.groupBy("run_id", "day", F.col("of.label").alias("label")).agg(
        F.sum("of.score").alias("total"), F.count_if(F.col("place") == 0).alias("chunks")))
    return (days.filter(F.col("label").isNotNull()).select("run_id", "day", "label", "total"),
            days.groupBy("run_id", "day").agg(F.sum("chunks").alias("scored_chunks")))


def daily_emotion_mean(replies: DataFrame) -> DataFrame:
    """Per (run_id, day, label): label sum over the day's scored chunks divided
    by their number (a label missing from a chunk counts 0)."""
    sums, counts = counted_chunk_scores(replies)
    return (sums.join(counts, ["run_id", "day"], "inner")
            .select("run_id", "day", "label", (F.col("total") / F.col("scored_chunks")).alias("score")))


def reply_top_emotion(replies: DataFrame) -> DataFrame:
    return top_emotion(daily_emotion_mean(replies), keys=("run_id", "day"))


def reply_emotion_to_bias(top: DataFrame, mapping=None) -> DataFrame:
    return top.select("run_id", "day", "top_emotion", emotion_to_bias("top_emotion", mapping).alias("bias"))


def daily_bias_from_replies(replies: DataFrame, mapping=None) -> DataFrame:
    """Per (run_id, day): bias, top emotion and score, and scored chunk count;
    a day without a scored chunk gives 'None' and null top fields."""
    sums, counts = counted_chunk_scores(replies)
    means = sums.join(counts, ["run_id", "day"], "inner").select(
        "run_id", "day", "label", (F.col("total") / F.col("scored_chunks")).alias("score"))
    top = top_emotion(means, keys=("run_id", "day"))
    out = counts.join(top, ["run_id", "day"], "left")
    bias = F.when(F.col("top_emotion").isNull(), F.lit(NO_BIAS)).otherwise(emotion_to_bias("top_emotion", mapping))
    return out.select("run_id", "day", bias.alias("bias"), "top_emotion", "top_score", "scored_chunks")
