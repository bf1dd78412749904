"""Behavioural rules: emotion to bias, irrationality, pulse, contrarian advice, risk."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 28 emotion labels scored for each chunk of post text.
EMOTION_LABELS = (
    "admiration", "amusement", "anger", "annoyance", "approval", "caring", "confusion", "curiosity",
    "desire", "disappointment", "disapproval", "disgust", "embarrassment", "excitement", "fear",
    "gratitude", "grief", "joy", "love", "nervousness", "optimism", "pride", "realization", "relief",
    "remorse", "sadness", "surprise", "neutral",
)

# Which behavioural bias each emotion points to.
BIAS_EMOTIONS = {
    "FOMO": ("excitement", "optimism", "desire", "amusement", "curiosity", "surprise"),
    "Herding": ("approval", "admiration", "gratitude", "love", "caring", "pride"),
    "Panic Selling": ("fear", "nervousness", "disappointment", "confusion", "realization", "embarrassment"),
    "Loss Aversion": ("sadness", "remorse", "grief", "relief", "disapproval"),
    "Revenge Trading": ("anger", "annoyance", "disgust"),
    "Overconfidence Bias": ("joy",),
    "Neutral": ("neutral",),
}
NO_BIAS = "None"

# Irrationality weight of each bias; any other bias weighs 0.
IRRATIONALITY_WEIGHTS = {"FOMO": 0.9, "Herding": 0.85, "Revenge Trading": 0.8, "Loss Aversion": 0.7}

SELL_ADVICE = "SELL / Take Profit"
BUY_ADVICE = "BUY / Accumulate"
NO_ADVICE = "No action"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(pairs) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))


def emotion_to_bias(emotion, mapping=None) -> Column:
    """Bias for an emotion label, exact and case-sensitive; unknown or null gives 'None'."""
    mapping = BIAS_EMOTIONS if mapping is None else mapping
    pairs = [(e, b) for b, es in mapping.items() for e in es]
    return F.coalesce(F.try_element_at(_literal_map(pairs), _col(emotion)), F.lit(NO_BIAS))


def irrationality_index(bias, weights=None) -> Column:
    weights = IRRATIONALITY_WEIGHTS if weights is None else weights
    pairs = [(b, float(w)) for b, w in weights.items()]
    return F.coalesce(F.try_element_at(_literal_map(pairs), _col(bias)), F.lit(0.0)).cast("double")


def emotional_pulse(similarity, irrationality) -> Column:
    return _col(similarity) * _col(irrationality)


def contrarian_suggestion(bias, irrationality, pulse) -> Column:
    b, irr, p = _col(bias), _col(irrationality), _col(pulse)
    return (F.when((irr >= 0.75) & (p >= 0.6) & b.isin("FOMO", "Herding"), F.lit(SELL_ADVICE))
            .when((irr >= 0.65) & (p >= 0.5) & b.isin("Loss Aversion", "Revenge Trading"), F.lit(BUY_ADVICE))
            .otherwise(F.lit(NO_ADVICE)))


def risk_level(irrationality) -> Column:
    irr = _col(irrationality)
    return F.when(irr >= 0.8, F.lit("High")).when(irr >= 0.5, F.lit("Medium")).otherwise(F.lit("Low"))
