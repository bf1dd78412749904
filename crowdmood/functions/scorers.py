"""Scorers for chunk emotions and tweet sentiment.

A scorer is supplied by the caller.  Two kinds are supported:

* a :class:`ColumnScorer`, whose score is a native Column expression of the
  text and a label (stays inside whole-stage code generation);
* a :class:`BatchScorer`, wrapping a factory that is called once per task and
  returns a function from a list of texts to a list of ``{label: score}``
  dicts (for ONNX or other in-process models, run through Arrow batches).

Jobs keep the emotion scores of a scorer that has a ``name`` and never ask it for
the same text again.  Give a model that was trained anew a new name.

:func:`hash_scorer` is a deterministic stand-in that needs no model: the score
of a (text, label) pair is the first four hex digits of the MD5 of
``text|label`` divided by 65536.  Sums of such values are exact in a double,
so results never depend on row order.  It is useful for dry runs and tests of
the dataflow; it says nothing about real emotions or sentiment.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTIMENT_LABELS = ("BEARISH", "BULLISH", "NEUTRAL")


@dataclass(frozen=True)
class ColumnScorer:
    score: Callable[[Column, str], Column]
    name: str | None = None


@dataclass(frozen=True)
class BatchScorer:
    factory: Callable[[], Callable[[list], list]]
    batch_size: int = 64
    name: str | None = None


def md5_unit(text: Column, label: str) -> Column:
    digest = F.md5(F.concat(text, F.lit("|"), F.lit(label)))
    return F.conv(F.substring(digest, 1, 4), 16, 10).cast("int") / F.lit(65536.0)


def hash_scorer() -> ColumnScorer:
    return ColumnScorer(md5_unit)
