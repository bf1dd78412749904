"""Chat transcripts and toxicity scores.

All turns and texts, insults included, are made up for the tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdmood.llm import chat, toxicity

MESSAGES = "tree long, node long, parent long, score double, role string, text string"


def test_control_strings_are_taken_apart_and_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>", "<<SYS>> <<</SYS>>", chat.TURN + chat.SAYS + chat.END, "<<s>", "\\", "", "plain $1 \\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", chat.escape(F.col("text")).alias("safe"))
    for r in rows.select("*", chat.unescape(F.col("safe")).alias("back")).collect():
        assert r.back == r.text
        assert not any(c in r.safe for c in chat.CONTROLS)


def test_best_branches_become_conversations(spark):
    rows = [
        (1, 1, None, 1.0, "user", "question"), (1, 2, 1, 0.1, "assistant", "poor"), (1, 3, 1, 0.9, "assistant", "good"),
        (1, 4, 3, 0.8, "user", "thanks"), (1, 5, 2, None, None, None),
        (2, 1, None, None, "user", "alone"), (2, 1, None, None, "user", "alone"),
        (3, 1, 2, 1.0, "user", "loop"), (3, 2, 1, 1.0, "user", "loop"), (4, 9, 8, 1.0, "user", "lost parent"),
        (None, 1, None, 1.0, "user", "no tree"),
    ]
    rows += [(5, k, k - 1 if k else None, 0.0, "user" if k % 2 == 0 else "assistant", f"turn {k}") for k in range(70)]
    done = chat.transcripts(spark.createDataFrame(rows, MESSAGES), best=2)
    done = done.select("tree", "leaf", "n_turns", chat.read_turns(F.col("transcript")).alias("turns"),
                       chat.read_loss(F.col("transcript"), F.col("loss")).alias("learned")).collect()
    found = {(r.tree, r.leaf): ([t.text for t in r.turns], r.learned) for r in done}
    assert found[1, 4] == (["question", "good", "thanks"], ["good"])
    assert found[1, 5] == (["question", "poor", ""], ["poor"])
    assert found[2, 1] == (["alone"], [])
    assert found[5, 69] == ([f"turn {k}" for k in range(70)], [f"turn {k}" for k in range(1, 70, 2)])
    assert set(found) == {(1, 4), (1, 5), (2, 1), (5, 69)}
    assert chat.transcripts(spark.createDataFrame([], MESSAGES)).count() == 0


def test_long_sentences_are_one_chain(monkeypatch):
    rng = np.random.default_rng(4)
    scores, steps, starts = 3 * rng.normal(size=2500), rng.normal(size=(2, 2)), np.array([0, 4, 104, 105, 1300, 1500])
    parts, moves = toxicity.marginals(scores, starts, steps)
    monkeypatch.setattr(toxicity, "PART", 5000)
    whole, all_moves = toxicity.marginals(scores, starts, steps)
    assert np.allclose(parts, whole) and np.allclose(moves, all_moves)


@pytest.mark.parametrize("part", [1, 2, 3, 100])
def test_marginals_equal_summing_over_all_labellings(part, monkeypatch):
    monkeypatch.setattr(toxicity, "PART", part)
    rng = np.random.default_rng(1)
    scores, steps, starts = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([0, 4, 5])
    got, expected = toxicity.marginals(scores, starts, steps)
    want, moves = np.zeros(9), np.zeros((2, 2))
    for a, b in zip(starts, [4, 5, 9]):
        total, own, own_moves = 0.0, np.zeros(b - a), np.zeros((2, 2))
        for code in range(1 << (b - a)):
            labels = [code >> k & 1 for k in range(b - a)]
            pairs = list(zip(labels, labels[1:]))
            weight = np.exp(sum(scores[a + k] for k, y in enumerate(labels) if y) + sum(steps[p] for p in pairs))
            total += weight
            own += weight * np.array(labels)
            for p in pairs:
                own_moves[p] += weight
        want[a:b], moves = own / total, moves + own_moves / total
    assert np.allclose(got, want) and np.allclose(expected, moves)


def corpus(count, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdegiklmnorstu", k=rng.randint(2, 8))) for _ in range(3000)]
    for key in range(count):
        toxic = int(rng.random() < 0.2)
        text = [rng.choice(words) + rng.choice(["", "", "", "."]) for _ in range(rng.randint(20, 200))]
        for _ in range(3 * toxic):
            text[rng.randrange(len(text))] = rng.choice(["zounder", "zounderly", "Quagmirk!", "quagmirks"])
        yield key, " ".join(text), toxic


def test_unseen_documents_and_places_are_told_apart(spark):
    rows = list(corpus(1500, 2))
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k % 3] + [(None, 1), (5, None), (-1, 7)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    tagged = {r.doc_id: r.toxicity for r in toxicity.tag(docs, model).collect()}
    unseen = [(k, t, y) for k, t, y in rows if k % 3 == 0]
    assert np.mean([(tagged[k].score >= 0.5) == y for k, _, y in unseen]) > 0.98
    places = [t[p.start:p.end].lower() for k, t, _ in unseen for p in tagged[k].places]
    assert np.mean(["zounder" in p or "quagmirk" in p for p in places]) > 0.95
    assert tagged[-1].score < 0.5 and tagged[-2].places == []


def test_a_model_without_examples_finds_nothing_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.toxicity.score < 0.5 for r in toxicity.tag(docs, toxicity.train(docs, none)).collect())
    assert toxicity.tag(docs.limit(0), toxicity.train(docs.limit(0), none)).count() == 0
