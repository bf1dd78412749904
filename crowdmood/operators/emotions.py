"""Emotion scores of chunks and the daily bias they reduce to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ..functions.rules import EMOTION_LABELS, NO_BIAS, emotion_to_bias
from ..functions.scorers import BatchScorer, ColumnScorer
from ..functions.text import WHITESPACE_CLASS


def has_text(c):
    """Whether a column holds more than white space."""
    return ~F.coalesce(F.col(c), F.lit("")).rlike(rf"^(?U)[{WHITESPACE_CLASS}]*$")


def emotion_scores(chunks: DataFrame, scorer, labels=EMOTION_LABELS, keys=("date", "chunk_no"),
                   text: str = "chunk") -> DataFrame:
    """One row per (keys, label) with the scorer's score for each non-blank chunk.

    A :class:`ColumnScorer` is evaluated as native expressions; a
    :class:`BatchScorer` runs its model through Arrow batches, the model built
    once per task.  A batch scorer may return an empty dict for a text it
    rejects; such a chunk gets no rows."""
    keys = list(keys)
    base = chunks.filter(has_text(text)).select(*keys, text)
    if isinstance(scorer, ColumnScorer):
        pairs = F.array(*[F.struct(F.lit(lab).alias("label"), scorer.score(F.col(text), lab).cast("double").alias("score"))
                          for lab in labels])
        return base.select(*keys, F.inline(pairs))
    if isinstance(scorer, BatchScorer):
        key_fields = [f for f in base.schema.fields if f.name in keys]
        out_schema = StructType(key_fields + [StructField("label", StringType()), StructField("score", DoubleType())])
        factory, size, wanted = scorer.factory, scorer.batch_size, set(labels)

        def run(batches):
            import pandas as pd

            model = factory()
            for pdf in batches:
                for start in range(0, len(pdf), size):
                    part = pdf.iloc[start:start + size]
                    replies = model(part[text].tolist())
                    wide = pd.DataFrame([r or {} for r in replies], index=part.index)
                    wide = wide[[c for c in wide.columns if c in wanted]]
                    if wide.empty:
                        continue
                    long = part[keys].join(wide).melt(id_vars=keys, var_name="label", value_name="score")
                    yield long.dropna(subset=["score"]).astype({"score": "float64"})

        return base.mapInPandas(run, out_schema)
    raise TypeError("scorer must be a ColumnScorer or a BatchScorer")


def emotion_means(scores: DataFrame, keys=("date",), chunk: str = "chunk_no") -> DataFrame:
    """Mean of each label over the scored chunks of each key: the label's sum
    divided by the number of scored chunks, so a label missing from a chunk
    counts 0 (a plain average over present values would be wrong)."""
    keys = list(keys)
    sums = scores.groupBy(*keys, "label").agg(F.sum("score").alias("_total"))
    counts = scores.select(*keys, chunk).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return sums.join(counts, keys, "inner").select(*keys, "label", (F.col("_total") / F.col("_n")).alias("score"))


def top_emotion(means: DataFrame, keys=("date",)) -> DataFrame:
    """The label with the highest mean per key; ties go to the alphabetically first."""
    keys = list(keys)
    return means.groupBy(*keys).agg(
        F.min_by("label", F.struct((-F.col("score")).alias("neg"), F.col("label"))).alias("top_emotion"),
        F.max("score").alias("top_score"),
    )


def bias_of_days(days: DataFrame, top: DataFrame, keys=("date",), mapping=None) -> DataFrame:
    """Bias for every day in ``days``; a day without scored chunks gets 'None'
    and null top fields."""
    keys = list(keys)
    return (days.select(*keys).distinct().join(top, keys, "left")
            .select(*keys,
                    F.when(F.col("top_emotion").isNull(), F.lit(NO_BIAS))
                    .otherwise(emotion_to_bias("top_emotion", mapping)).alias("bias"),
                    "top_emotion", "top_score"))


def bias_streaks(daily: DataFrame) -> DataFrame:
    """Per day, how long the crowd has held the day's bias: the run of
    calendar-consecutive days with the same bias that the day belongs to.

    ``streak_days`` counts the run up to and including the day,
    ``run_days`` the whole run, ``run_start`` its first day.  A missing day
    or a day with another bias ends a run; days with a null bias are left out.
    One row per date is expected (the daily bias table).

    Runs are found without ordering the whole calendar in one task: within
    each bias, ``date - row_number`` is constant exactly along a run of
    consecutive days, so that pair names the run.  The second window is
    clustered on (bias, run), which the partitioning by bias already
    satisfies, so there is one shuffle.
    """
    within = Window.partitionBy("bias").orderBy("date")
    keyed = (daily.where(F.col("bias").isNotNull())
             .withColumn("_run", F.date_sub("date", F.row_number().over(within))))
    run = Window.partitionBy("bias", "_run")
    start = F.min("date").over(run)
    return keyed.select("date", "bias", start.alias("run_start"),
                        (F.datediff("date", start) + 1).alias("streak_days"),
                        F.count(F.lit(1)).over(run).alias("run_days"))
