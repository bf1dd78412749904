"""Coin search terms and tweet tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITESPACE_CLASS

# Crypto slang shared by every coin: a tweet using one matches all coins.
SLANG_TERMS = ("HODL", "FOMO", "DYOR", "WAGMI", "moon", "rugpull", "rekt")


def coin_name(coin_name="coin_name", ticker="ticker") -> Column:
    """The coin's display name as given, or its ticker when the name is missing."""
    return F.coalesce(F.col(coin_name), F.col(ticker))


def own_terms(name: Column, ticker: Column) -> Column:
    """Terms built from a coin's own name and ticker (slang excluded), with repeats:
    the ticker; the name as given, lower- and upper-cased; ``#name``, ``#ticker``
    and ``#namePrice``; the lower-cased name with any one character deleted;
    and the name with capital O, I, E written as 0, 1, 3."""
    lname = F.lower(name)
    n = F.length(lname)
    deletions = F.when(
        n > 1,
        F.transform(F.sequence(F.lit(1), n),
                    lambda i: F.concat(F.substr(lname, F.lit(1), i - 1), F.substr(lname, i + 1))),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(
        F.array(ticker, name, lname, F.upper(name),
                F.concat(F.lit("#"), name), F.concat(F.lit("#"), ticker), F.concat(F.lit("#"), name, F.lit("Price"))),
        deletions,
        F.array(F.translate(name, "OIE", "013")),
    )


def match_key(term) -> Column:
    """Normal form used to compare terms and tokens: trimmed, one leading '#'
    removed, lower-cased."""
    t = F.col(term) if isinstance(term, str) else term
    t = F.regexp_replace(t, rf"(?U)^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")
    return F.lower(F.regexp_replace(t, "^#", ""))


def tweet_tokens(text) -> Column:
    """Maximal runs of Unicode letters, digits and '#'."""
    t = F.col(text) if isinstance(text, str) else text
    return F.split(F.coalesce(t, F.lit("")), r"[^\p{L}\p{Nd}#]+")
