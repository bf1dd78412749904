"""Post text cleaning and keyword matching as native Column expressions."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
WHITESPACE_CLASS = r"\s\x1c-\x1f"
SPLIT_WHITESPACE = rf"(?U)[{WHITESPACE_CLASS}]+"

# The 32 ASCII punctuation characters, deleted one by one.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Search keywords for crypto posts (the misspelling "crpto" is deliberate: it
# is a common typo in post titles).
DEFAULT_KEYWORDS = ("crpto", "bitcoin", "moon", "hodl", "pump", "dump", "rekt", "whale",
                    "ATH", "FOMO", "BULL", "BEAR", "ATL")

# Forum sections searched by default.
DEFAULT_COMMUNITIES = ("CryptoCurrency", "CryptoMarkets", "BitcoinBeginners", "CryptoMoonShots")

_CLEAN_STEPS = (
    rf"(?U)http[^{WHITESPACE_CLASS}]+",            # links, case-sensitive, also inside words
    r"\$[A-Za-z0-9]+",                              # cashtags such as $BTC or $100k
    r"(?<![\p{L}\p{N}_])[A-Za-z]{2,5}-USD(?![\p{L}\p{N}_])",  # pairs such as BTC-USD
    r"\p{Nd}+",                                     # every Unicode decimal digit
)


@lru_cache(maxsize=1)
def default_stop_words() -> tuple[str, ...]:
    """Spark's built-in English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text, stop_words=None) -> Column:
    """Clean post text: delete links, cashtags, ``XXX-USD`` pairs, digits and
    ASCII punctuation (each deleted, not replaced, so ``buy-the-dip`` becomes
    ``buythedip``), lower-case, and drop stop words while keeping word order and
    repeats.  The result may be empty."""
    words = list(default_stop_words() if stop_words is None else stop_words)
    s = _col(text)
    for pattern in _CLEAN_STEPS:
        s = F.regexp_replace(s, pattern, "")
    s = F.lower(F.translate(s, ASCII_PUNCTUATION, ""))
    tokens = F.split(s, SPLIT_WHITESPACE)
    if words:
        kept = F.filter(tokens, lambda w: (w != F.lit("")) & ~w.isin(words))
    else:
        kept = F.filter(tokens, lambda w: w != F.lit(""))
    return F.array_join(kept, " ")


def post_text(title="title", selftext="selftext") -> Column:
    """Title and body joined by one space; a missing body reads as empty."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(selftext), F.lit("")))


def word_tokens(text) -> Column:
    """Maximal runs of Unicode letters and digits."""
    return F.split(F.coalesce(_col(text), F.lit("")), r"[^\p{L}\p{Nd}]+")


def matches_keywords(text, keywords=DEFAULT_KEYWORDS, match: str = "any") -> Column:
    """True when a word of ``text`` equals a keyword, ignoring case.

    ``match='any'`` needs one keyword; ``match='all'`` needs every keyword.
    """
    kws = sorted({k.lower() for k in keywords})
    toks = word_tokens(text)
    if match == "any":
        return F.exists(toks, lambda t: F.lower(t).isin(kws))
    if match == "all":
        lowered = F.transform(toks, lambda t: F.lower(t))
        return F.forall(F.array(*[F.lit(k) for k in kws]), lambda k: F.array_contains(lowered, k))
    raise ValueError("match must be 'any' or 'all'")


def whitespace_tokens(text) -> Column:
    """Words of already cleaned text (single-space separated); empty text gives []."""
    t = _col(text)
    return F.when((t.isNull()) | (t == ""), F.array().cast("array<string>")).otherwise(F.split(t, " "))
