"""Toxic spans and document scores from a linear-chain conditional random field.

Labels are given for documents, so words are labelled first: in a toxic
document, those are toxic that, by their spelling or their first letters,
occur far more often in toxic documents than in others.  The field learns from
these words which spellings are toxic and how toxic words follow one another.
Its marginals mark the offending places of a text, and their sum gives the
document's score.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from sys import intern
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from .batches import with_column

#: Documents of each label that a model learns from at most.
LEARNED = 1500
#: Weights, one for each hashed spelling feature.
WEIGHTS = 1 << 18
#: Words remembered by a task, and words of a sentence that are worked off in one go.
REMEMBERED, PART = 400_000, 100
#: Words with a lower marginal don't count towards a document's score.
SUSPECT = 0.3
#: The feature that tells how likely any word is toxic.
EVERY = "*"
EDGES = re.compile(r"^\W+|\W+$")


def features(word: str) -> list[str]:
    """What every word has, the word itself without outer signs, and its first letters."""
    core = EDGES.sub("", word.lower())
    return [EVERY, f"={core}", *(f"{n}{core[:n]}" for n in (4, 5, 6, 7) if len(core) > n)]


def _slots(word: str) -> list[int]:
    return [crc32(f.encode()) % WEIGHTS for f in features(word)]


class _Words(dict):
    """Numbers for distinct words, with each word's score and whether it ends a sentence."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self._weights = weights
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.scores, self.ends = array("d"), array("b")

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.scores.append(float(self._weights[_slots(word)].sum()))
        self.ends.append(word.rstrip("\"')»”’")[-1:] in (".", "!", "?", "…"))
        return number


def _sentences(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Starts of the sentences in texts of the given lengths that stand one after another."""
    new = np.zeros(len(ends) + 1, bool)
    new[1:] = ends
    new[np.concatenate([[0], np.cumsum(lengths)])] = True
    return np.flatnonzero(new[:-1])


def _carried(here: np.ndarray, move: np.ndarray, first: np.ndarray, after: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each part of a sentence takes over from the words before it, and from those after it.

    The words of a part are multiplied to one matrix, for all parts at once.  These
    matrices then carry the chain's state from part to part."""
    before, later = np.ones((2, len(first), 2))
    long = np.flatnonzero(joined | np.append(joined[1:], False))
    product = np.eye(2)[None] * here[first[long]][:, None, :]
    product[joined[long]] = move @ product[joined[long]]
    for t in range(1, PART):
        inner = np.flatnonzero(first[long] + t < after[long])
        product[inner] = product[inner] @ move * here[first[long][inner] + t][:, None, :]
        product[inner] /= product[inner].sum((1, 2), keepdims=True)
    for k in range(1, len(long)):
        if joined[long[k]]:
            state = before[long[k - 1]] @ product[k - 1]
            before[long[k]] = state / state.sum()
    for k in range(len(long) - 1, 0, -1):
        if joined[long[k]]:
            state = product[k] @ later[long[k]]
            later[long[k - 1]] = state / state.sum()
    return before, later


def marginals(scores: np.ndarray, starts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, how likely it is toxic; and how often each step between labels is expected.

    ``scores`` favour label 1 over 0 at each word, ``steps[a, b]`` favours b
    after a.  All sentences move forward and backward together.  Long ones do so
    in parts, each of which takes over the chain's state from its neighbours, so
    the result is that of the whole sentence.
    """
    sizes = np.diff(np.append(starts, len(scores)))
    parts = -(-sizes // PART)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, joined = np.repeat(starts, parts) + PART * number, number > 0
    after = np.append(starts, len(scores))[1:]
    here, move = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], 1), np.exp(steps)
    before, later = _carried(here, move, starts, after, joined)
    forward, backward, expected = here.copy(), np.ones_like(here), np.zeros((2, 2))
    forward[starts[joined]] *= before[joined] @ move
    forward[starts] /= forward[starts].sum(1, keepdims=True)
    backward[after - 1] = later
    order = np.argsort(starts - after, kind="stable")
    ordered, lengths = starts[order], (after - starts)[order]
    active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(1, int(lengths.max(initial=0)))]
    for t, n in enumerate(active, 1):
        at = ordered[:n] + t
        now = (forward[at - 1] @ move) * here[at]
        forward[at] = now / now.sum(1, keepdims=True)

    def step(at: np.ndarray) -> np.ndarray:
        """How often each step to these words is expected."""
        pair = forward[at - 1][:, :, None] * move * (here[at] * backward[at])[:, None, :]
        return (pair / pair.sum((1, 2), keepdims=True)).sum(0)

    for t, n in reversed([*enumerate(active, 1)]):
        at = ordered[:n] + t
        expected += step(at)
        earlier = (here[at] * backward[at]) @ move.T
        backward[at - 1] = earlier / earlier.sum(1, keepdims=True)
    expected += step(starts[joined])
    both = forward * backward
    return both[:, 1] / both.sum(1), expected


@dataclass
class Model:
    """What the field and the document score have learned."""

    weights: np.ndarray
    steps: np.ndarray
    scale: np.ndarray

    def read(self, words: _Words, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each document, the toxicity of all their words, and how many words each has."""
        if len(words) > REMEMBERED:
            words.forget()
        split = [(t or "").split() for t in texts]
        lengths = np.array([len(s) for s in split], "i8")
        numbers = np.fromiter((n for s in split for n in map(words.__getitem__, s)), "i8", lengths.sum())
        starts = _sentences(np.array(words.ends, bool)[numbers], lengths)
        toxic, _ = marginals(np.array(words.scores)[numbers], starts, self.steps)
        return _likely(_summary(toxic, lengths) @ self.scale), toxic, lengths


def _likely(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _summary(toxic: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Of each document: one, and the logarithm of its suspect words' summed marginals."""
    sums = np.concatenate([[0], np.cumsum(np.where(toxic >= SUSPECT, toxic, 0))])
    return np.stack([np.ones(len(lengths)), np.log(0.05 + np.diff(sums[np.concatenate([[0], np.cumsum(lengths)])]).clip(0))], 1)


def _toxic_features(texts: Iterable[set[str]], toxic: np.ndarray, share: float = 0.03, times: float = 12) -> set[str]:
    counts = Counter(), Counter()
    for found, label in zip(texts, toxic):
        counts[label].update(found)
    sizes = [1 + np.sum(toxic == k) for k in (0, 1)]
    return {f for f, n in counts[1].items() if n >= max(3, share * sizes[1]) and (n + 0.5) / sizes[1] >= times * (counts[0][f] + 0.5) / sizes[0]}


def learn(rows: list[tuple[str, int]], share: float | None = None, passes: int = 8, rate: float = 0.5, seed: int = 0) -> Model:
    """Fit the field on half of the (text, label) rows and the document score on the other half.

    ``share`` is how many documents are toxic in truth, if the rows have another share.
    """
    random = np.random.default_rng(seed)
    rows = [([*map(intern, (t or "").split())], int(y)) for t, y in sorted(rows, key=lambda r: crc32((r[0] or "").encode()))]
    model = Model(np.zeros(WEIGHTS), np.zeros((2, 2)), np.array([0.0, 1.0]))
    if not any(y for _, y in rows):
        model.weights[crc32(EVERY.encode()) % WEIGHTS] = -10  # no word is toxic
        return model
    own, others = rows[::2], rows[1::2]
    vocabulary = {w: features(w) for s, _ in own for w in s}
    known = _toxic_features(({f for w in {*s} for f in vocabulary[w]} for s, _ in own), np.array([y for _, y in own], int))
    marked = {w for w, found in vocabulary.items() if known.intersection(found)}
    words = _Words(model.weights)
    numbers = np.array([words[w] for s, _ in own for w in s], "i8")
    truth = np.array([y and w in marked for s, y in own for w in s], float)
    lengths = np.array([len(s) for s, _ in own], "i8")
    starts = _sentences(np.array(words.ends, bool)[numbers], lengths)
    bounds = np.append(starts, len(numbers))
    slots = [_slots(w) for w in words]
    owner, slot = np.repeat(np.arange(len(slots)), [len(s) for s in slots]), np.array([x for s in slots for x in s], "i8")
    seen, seen_steps = np.full(WEIGHTS, 1e-2), np.full((2, 2), 1e-2)
    for _ in range(passes):
        for part in np.array_split(random.permutation(len(starts)), max(1, len(starts) // 2000)):
            if not len(part):
                continue
            sizes = bounds[part + 1] - bounds[part]
            first = np.cumsum(sizes) - sizes
            at = np.repeat(bounds[part] - first, sizes) + np.arange(sizes.sum())
            scores = np.bincount(owner, model.weights[slot], len(slots))
            likely, expected = marginals(scores[numbers[at]], first, model.steps)
            wrong = np.bincount(numbers[at], truth[at] - likely, len(slots))
            slope = np.bincount(slot, wrong[owner], WEIGHTS) - 1e-3 * model.weights
            seen += slope ** 2
            model.weights += rate * slope / np.sqrt(seen)
            inner = np.setdiff1d(np.arange(len(at)), first)
            actual = np.bincount((2 * truth[at[inner - 1]] + truth[at[inner]]).astype(int), minlength=4).reshape(2, 2)
            slope = actual - expected - 1e-3 * model.steps
            seen_steps += slope ** 2
            model.steps += rate * slope / np.sqrt(seen_steps)
    _scale(model, others)
    if share is not None:
        own = sum(y for _, y in others) / max(1, len(others))
        model.scale[0] += np.diff([np.log((x + 1e-3) / (1 - x + 1e-3)) for x in (own, share)])[0]
    return model


def _scale(model: Model, rows: list[tuple[list[str], int]]) -> None:
    """Logistic regression of the label on what the marginals add up to, by Newton's method."""
    _, toxic, lengths = model.read(_Words(model.weights), [" ".join(s) for s, _ in rows])
    given, truth = _summary(toxic, lengths), np.array([y for _, y in rows], float)
    for _ in range(100):
        likely = _likely(given @ model.scale)
        slope = given.T @ (truth - likely) - (model.scale - [0, 1])
        curve = (given * (likely * (1 - likely))[:, None]).T @ given + np.eye(2)
        model.scale = model.scale + np.clip(np.linalg.solve(curve, slope), -0.5, 0.5)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", learned: int = LEARNED) -> Model:
    """Learn from labelled documents, ``learned`` (chosen by their keys' hashes) of each label at most.

    Rows of ``labels`` with another label than 0 or 1 are left out.  Without
    toxic examples every document gets a low score.
    """
    labels = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
    counts = {r["_label"]: r["count"] for r in labels.groupBy("_label").count().collect()}
    some = [labels.where(F.col("_label") == y).orderBy(F.xxhash64(key), key).limit(learned) for y in (0, 1)]
    rows = docs.select(key, text).join(F.broadcast(some[0].unionByName(some[1])), key).select(text, "_label").collect()
    return learn([tuple(r) for r in rows], counts.get(1, 0) / max(1, sum(counts.values())))


def _places(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the words likelier toxic than not; neighbours make one range."""
    found: list[dict[str, int]] = []
    if (toxic >= 0.5).any():
        before = -2
        for k, word in enumerate(re.finditer(r"\S+", text)):
            if toxic[k] >= 0.5:
                if before == k - 1:
                    found[-1]["end"] = word.end()
                else:
                    found.append({"start": word.start(), "end": word.end()})
                before = k
    return found


def tag(df: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a struct of each whole text's ``score`` (0 to 1) and the ``places`` of its toxic words.

    Places are character offsets.  A null text counts as empty.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)
    place = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])

    def start() -> Callable[[list], list]:
        model, words = sent.value, _Words(sent.value.weights)

        def compute(texts: list[str | None]) -> list[dict]:
            scores, toxic, lengths = model.read(words, texts)
            own = np.split(toxic, np.cumsum(lengths)[:-1])
            return [{"score": float(s), "places": _places(t or "", o)} for s, t, o in zip(scores, texts, own)]

        return compute

    return with_column(df, into, StructType([StructField("score", DoubleType()), StructField("places", ArrayType(place))]), text, start)
