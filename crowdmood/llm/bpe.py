"""Byte-pair encoding and decoding of whole texts.

The distinct words of a batch are put in the order of a trie's leaves and
encoded together, one letter further at a time.  A prefix is described by the
last token of its encoding alone, and words that begin alike share the tokens
found for their common prefix.  The ids are those of the ``tokenizers``
library, whose own normalizer and pre-tokenizer split what is not plain text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Tokenizer

from .batches import with_column

#: Stretches of text that are not plain, of which a Python worker remembers the words; beyond it, it starts afresh.
REMEMBERED = 200_000
#: Pairs of tokens of which a Python worker remembers whether they stay apart.
PAIRS = 1_000_000
#: Text of these characters alone is split here, by the pattern that the library's pre-tokenizer
#: would use.  Their case and word borders are the same for both, and so are those of their small letters.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ȹȻ-Ƚȿ-ʯ"
PLAIN = rf"\A[\t\n\r -~{LETTERS}‐-‧]*\z"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_WORDS = PATTERN.replace(r"\p{L}", LETTERS).replace(r"\p{N}", "0-9")
#: Letters after which a word is long: the last few long words of a batch are encoded one by one.
LONG, FEW = 64, 8
#: Stands after the last key of a sorted array, so that a search always ends at a key.
LAST = np.iinfo("i8").max


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte: itself if it prints, else one from 256 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printed]
    return {b: chr(256 + k) for k, b in enumerate(others)}


def _joined(ids: np.ndarray, counts: np.ndarray, rows: pa.ListArray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each row's items, joined, and how many each row has.

    ``ids`` has those of all distinct items, ``counts`` for each; ``which`` tells the rows' items.
    """
    first, sizes = (np.cumsum(counts) - counts)[which], counts[which]
    ends = np.append(0, np.cumsum(sizes))
    return ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])], np.diff(ends[rows.offsets.to_numpy()])


class WordBpe:
    """A byte-level BPE vocabulary whose pre-tokenizer drops white space.

    ``definition`` is the text of a ``tokenizers`` JSON file.
    """

    def __init__(self, definition: str):
        library, data = Tokenizer.from_str(definition), json.loads(definition)
        self._normalize = library.normalizer.normalize_str if library.normalizer else str
        self._split = library.pre_tokenizer.pre_tokenize_str
        model = data["model"]
        if model["type"] != "BPE" or self._split(self._normalize("a b"))[1][0] != "b":
            raise ValueError("the tokenizer must be a BPE model that drops white space")
        self._usual = json.dumps(PATTERN) in json.dumps(data["pre_tokenizer"]) and self._normalize("AbÉ") == "abé"
        vocabulary, end = model["vocab"], model.get("end_of_word_suffix") or ""
        added = library.get_added_tokens_decoder()
        self.tokens = {i: t for t, i in vocabulary.items()} | {i: t.content for i, t in added.items()}
        # An added token becomes a word of its own, which no text has.
        self._added = {t.content: f"\0a{i}" for i, t in added.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")")
        self._spaced = any(re.search(r"\s", t) for t in self._added)
        # Of each token: bytes, rank of the merge that made it (none: -1), and what that merge joined.
        self._size, self._rank, self._left, self._right = ([-1] * (1 + max(self.tokens)) for _ in range(4))
        for token, i in vocabulary.items():
            self._size[i] = len(token.removesuffix(end))
        self._merges = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            whole, left, right = vocabulary[left + right], vocabulary[left], vocabulary[right]
            self._rank[whole], self._left[whole], self._right[whole] = rank, left, right
            self._merges[(left << 32) + right] = rank
        self._letters = {ord(letter): byte for byte, letter in _byte_letters().items()}
        last = {self._plain(t.removesuffix(end)): i for t, i in vocabulary.items() if t.endswith(end) and i not in added}
        inner = {self._plain(t): i for t, i in vocabulary.items() if not (end and t.endswith(end)) and i not in added}
        for i, t in added.items():
            last[self._added[t.content].encode()] = i
            self._size[i] = len(self._added[t.content])
        self._size = np.array(self._size)
        self._find_places(inner, last)
        self._known: dict[str, str] = {}
        self._pairs, self._kept = np.array([LAST]), np.array([False])

    def _plain(self, word: str) -> bytes:
        """The bytes that a word of the byte alphabet stands for."""
        return word.translate(self._letters).encode("latin-1")

    def _find_places(self, inner: dict[bytes, int], last: dict[bytes, int]) -> None:
        """Number all beginnings of tokens, the places that a walk along a word can be at.

        Of each place: the place to fall back to, and the longest tokens that it
        ends with, within a word and at its end.  Of each token: the next shorter
        one at the same end.
        """
        starts = sorted({t[:k] for t in chain(inner, last) for k in range(len(t) + 1)}, key=len)
        places = {start: k for k, start in enumerate(starts)}
        self._back, self._shorter = np.zeros(len(places), "i8"), np.full(len(self._size), -1)
        self._inner, self._last = ends = np.full((2, len(places)), -1)
        steps = [(LAST, 0)]
        for start, place in places.items():
            if not start:
                continue
            steps.append(((places[start[:-1]] << 8) + start[-1], place))
            rest = start[1:]
            while rest not in places:
                rest = rest[1:]
            self._back[place] = places[rest]
            for tokens, own in zip((inner, last), ends):
                own[place] = shorter = own[places[rest]]
                if (token := tokens.get(start)) is not None:
                    own[place], self._shorter[token] = token, shorter
        self._steps, self._next = np.array(sorted(steps)).T.copy()

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two tokens that touch apart.

        To tell, the merges of both are undone from the last to the first: if
        the tokens that then touch could have merged sooner, they would have.
        """
        merges, ranks, before = self._merges.get, self._rank, inf
        while merges((left << 32) + right, inf) >= before:
            a, b = ranks[left], ranks[right]
            if a > b:
                before, left = a, self._right[left]
            elif b >= 0:
                before, right = b + 1, self._left[right]  # of equal merges the left one comes first
            else:
                return True
        return False

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each left token and its right one apart, remembered for each pair."""
        pairs = (left << 32) + right
        at = np.searchsorted(self._pairs, pairs)
        apart, new = self._kept[at], self._pairs[at] != pairs
        if new.any():
            unknown, which = np.unique(pairs[new], return_inverse=True)
            judged = np.array([self._apart(pair >> 32, pair & 0xFFFFFFFF) for pair in unknown.tolist()])
            apart[new] = judged[which]
            if len(self._pairs) + len(unknown) > PAIRS:
                self._pairs, self._kept = self._pairs[-1:], self._kept[-1:]
            at = np.searchsorted(self._pairs, unknown)
            self._pairs, self._kept = np.insert(self._pairs, at, unknown), np.insert(self._kept, at, judged)
        return apart

    def _step(self, places: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The places one letter further: the longest ends of what was read that a token begins with."""
        found, todo = np.zeros(len(places), "i8"), np.arange(len(places))
        while len(todo):
            steps = (places << 8) + letters
            at = np.searchsorted(self._steps, steps)
            hit = self._steps[at] == steps
            found[todo[hit]] = self._next[at[hit]]
            left = ~hit & (places > 0)
            todo, places, letters = todo[left], self._back[places[left]], letters[left]
        return found

    def _endings(self, tokens: np.ndarray, sizes: np.ndarray, at: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The last tokens of prefixes of these sizes that end ``at`` a letter; ``tokens`` are the longest candidates.

        Each is the one token that merging leaves apart from the token before it.
        ``endings`` has the last tokens of all shorter prefixes, by their last letter.
        """
        tokens, todo = tokens.copy(), np.arange(len(tokens))
        while len(todo):
            token = tokens[todo]
            if token.min() < 0:
                raise ValueError("the vocabulary has no token for a letter")
            inside = self._size[token] < sizes[todo]
            todo, token = todo[inside], token[inside]
            todo = todo[~self._all_apart(endings[at[todo] - self._size[token]], token)]
            tokens[todo] = self._shorter[tokens[todo]]
        return tokens

    def _finish(self, word: np.ndarray, place: int, known: int, endings: np.ndarray) -> int:
        """Find the last tokens of the prefixes beyond the ``known`` ones of a single word, and its place."""
        steps, sizes = self._steps, self._size
        for at, letter in enumerate(word[known:].tolist(), known):
            while steps[k := steps.searchsorted((place << 8) + letter)] != (place << 8) + letter and place:
                place = int(self._back[place])
            place = int(self._next[k]) if steps[k] == (place << 8) + letter else 0
            token = int(self._inner[place])
            while 0 <= token and sizes[token] <= at and not self._apart(int(endings[at - sizes[token]]), token):
                token = int(self._shorter[token])
            if token < 0:
                raise ValueError("the vocabulary has no token for a letter")
            endings[at] = token
        return place

    def encode_words(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words in ascending order, one word after another, and how many each has."""
        first, letters = np.frombuffer(words.buffers()[1], "i8")[words.offset:][:len(words) + 1], np.frombuffer(words.buffers()[2] or b"", "u1")
        first, sizes = first[:-1], np.diff(first)
        endings, places = np.zeros(len(letters), "i8"), np.zeros(len(words), "i8")
        some, shared, size = np.flatnonzero(sizes), np.arange(len(words)) > 0, 1
        while len(some) > (FEW if size > LONG else 0):
            at, before = first[some] + size - 1, some - 1
            same = shared[some] & (sizes[before] >= size) & (letters[at] == letters.take(first[before] + size - 1, mode="clip"))
            shared[some] = same
            new = at[~same]
            place = self._step(places[some[~same]], letters[new])
            token = self._endings(self._inner[place], np.full(len(new), size), new, endings)
            source = np.cumsum(~same) - 1  # the first word with this prefix
            places[some], endings[at] = place[source], token[source]
            size += 1
            some = some[sizes[some] >= size]
        for word in some.tolist():
            start, end = int(first[word]), int(first[word] + sizes[word])
            places[word] = self._finish(letters[start:end], int(places[word]), size - 1, endings[start:end])
        todo = np.flatnonzero(sizes)
        left, found = sizes[todo], []
        token = self._endings(self._last[places[todo]], left, first[todo] + left - 1, endings)
        while len(todo):
            found.append((todo, token))
            left = left - self._size[token]
            todo, left = todo[left > 0], left[left > 0]
            token = endings[first[todo] + left - 1]
        counts = np.zeros(len(words), "i8")
        for todo, _ in found:
            counts[todo] += 1
        ends, ids = np.cumsum(counts), np.zeros(counts.sum(), "<u4")
        for k, (todo, token) in enumerate(found, 1):
            ids[ends[todo] - k] = token
        return ids, counts

    def _split_by_library(self, text: str) -> str:
        """The text's words, with spaces between."""
        if (words := self._known.get(text)) is None:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            parts = self._cut.split(text) if self._added else [text]
            words = self._known[text] = " ".join(
                self._added[p] if k % 2 else " ".join([self._plain(w).decode() for w, _ in self._split(self._normalize(p))])
                for k, p in enumerate(parts))
        return words

    def _words(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """The words of each text."""
        plain = pc.match_substring_regex(texts, PLAIN if self._usual else r"\A\z")
        for token in self._added:
            plain = pc.and_not(plain, pc.match_substring(texts, token))
        words, others = pc.utf8_lower(texts), pc.invert(plain)
        mixed = pc.and_not(plain, pc.utf8_is_alpha(words))  # letters alone are one word already
        words = pc.replace_with_mask(words, mixed, pc.replace_substring_regex(words.filter(mixed), PLAIN_WORDS, r"\0 "))
        split = pa.array([*map(self._split_by_library, texts.filter(others).to_pylist())], pa.large_string())
        return pc.ascii_split_whitespace(pc.replace_with_mask(words, others, split))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        whole = pa.array([t or "" for t in texts], pa.large_string())
        # White space always parts words, so what lies between is split and encoded once, unless an added token holds some.
        cut = pa.ListArray.from_arrays(np.arange(len(whole) + 1, dtype="i4"), whole) if self._spaced else pc.ascii_split_whitespace(whole)
        stretches = cut.flatten().dictionary_encode()
        words = self._words(stretches.dictionary)
        distinct = words.flatten().dictionary_encode()
        order = pc.sort_indices(distinct.dictionary).to_numpy()
        ids, counts = self.encode_words(distinct.dictionary.take(pa.array(order)))
        ids, counts = _joined(ids, counts, words, np.argsort(order)[distinct.indices.to_numpy()])
        ids, counts = _joined(ids, counts, cut, stretches.indices.to_numpy())
        data, ends = ids.tobytes(), [0, *(4 * np.cumsum(counts)).tolist()]
        return [data[start:end] for start, end in zip(ends, ends[1:])]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' strings joined by spaces, as a tokenizer without a decoder gives them."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> WordBpe:
    """The vocabulary of a definition, built once per Python process."""
    return WordBpe(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(df: DataFrame, definition: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array of integers.

    A null text counts as empty and gets an empty array.  ``definition`` is
    sent to the tasks, so the file need not be on every machine.
    """
    sent = df.sparkSession.sparkContext.broadcast(definition)

    def start():
        bpe = vocabulary(sent.value)
        return lambda texts: [np.frombuffer(x, "<u4").astype("i4") for x in bpe.encode(texts)]

    return with_column(df, into, ArrayType(IntegerType()), text, start)


def decode(df: DataFrame, definition: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for; null ids give null."""
    sent = df.sparkSession.sparkContext.broadcast(definition)

    def start():
        bpe = vocabulary(sent.value)
        return lambda rows: [None if row is None else bpe.decode(row) for row in rows]

    return with_column(df, into, StringType(), ids, start)
