"""Byte-level encoding, word counts of sources, and clusters in exact integers.

All texts and vectors are made up for the tests.
"""

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from support import data_folder, diff_rows, duck_connect, scale_dir

from crowdmood.llm import byte_bpe, centroids, jobs, reference_sql, term_counts

ODD = [None, "", " ", " \t\n", "  two  spaces ", "it's <|endoftext|> 12 o'clock", "naïve Straße ² ½ ǅ", "漢字 👩‍👩‍👧 é́", "a\x1cb\x85c　d \x1c",
       "ha" * 3000, "漢" * 3000, " " * 3000, "word " * 5000]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=tokens, special_tokens={})


def test_ids_equal_those_of_the_library(ranks, library, monkeypatch):
    rng = random.Random(7)
    alphabets = ["ab", "aA ", "ab \n\t'sre", "éü漢字ー👩‍", "\x1c\x85  a1²!\xa0　", "=-_*.# "]
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(0, 60))) for letters in alphabets for _ in range(2000)]
    texts += [f"a{c}1{c}!{c} {c}" for c in map(chr, range(0x3400)) if not 0xD800 <= ord(c) < 0xE000]
    want = [library.encode_ordinary(text or "") for text in texts]
    bpe = byte_bpe.ByteBpe(ranks)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in bpe.encode(texts)] == want
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 3)
    assert [np.frombuffer(bpe.encode([text])[0], "<u4").tolist() for text in texts[:500]] == want[:500]


def test_ranks_that_no_merges_give_are_refused():
    tokens = [bytes([b]) for b in range(256)] + [b"abc"]
    with pytest.raises(ValueError, match="no merge"):
        byte_bpe.ByteBpe(b"\n".join(b"%s %d" % (base64.b64encode(t), i) for i, t in enumerate(tokens)))


def test_texts_come_back_and_rows_stay(spark, ranks, library):
    rows = spark.createDataFrame([(i, text, "old") for i, text in enumerate([*ODD, ODD[5]])], "doc_id long, text string, ids string")
    done = byte_bpe.decode(byte_bpe.encode(rows, ranks), ranks).orderBy("doc_id").collect()
    assert [bytes(r.decoded).decode() for r in done] == [text or "" for text in [*ODD, ODD[5]]]
    assert [list(r.ids) for r in done] == [library.encode_ordinary(text or "") for text in [*ODD, ODD[5]]]
    assert byte_bpe.encode(rows.limit(0), ranks).count() == 0
    some = spark.createDataFrame([(1, [72, 73]), (2, None), (3, []), (4, [74])], "ids long, tokens array<int>")
    words = byte_bpe.ByteBpe(ranks).tokens
    done = byte_bpe.decode(some, ranks, "tokens", into="ids").collect()
    assert [(r.tokens, r.ids) for r in done] == [([72, 73], words[72] + words[73]), (None, None), ([], b""), ([74], words[74])]


@pytest.mark.parametrize("folder", [lambda: scale_dir("0.001"), lambda: scale_dir("0.01"), lambda: data_folder("odd")])
def test_divergence_equals_its_sql(spark, folder):
    want = duck_connect(folder()).execute(reference_sql.SOURCE_DIVERGENCE).fetchall()
    assert not diff_rows(jobs.source_divergence(spark, folder()).collect(), want)


def test_terms_of_every_length_are_counted(spark, monkeypatch):
    monkeypatch.setattr(term_counts, "CHUNK", 2000)
    rng = random.Random(4)
    words = ["Ab" * n for n in (1, 3, 4, 5, 8, 9, 16, 17, 400)] + ["É", "漢字" * 3, "漢字" * 40, "abcdefgh", "abcdefghi", "x"]
    rows = [(rng.choice(["en", None, ""]), rng.choice(["web", "Web", None]), rng.choice(" .1\n@[`{\x7f").join(rng.choices(words, k=rng.randint(0, 12))), 0)
            for _ in range(400)] + [("en", "web", None, 0), ("en", "web", "joined", 0), ("en", "web", "joined", 0)]
    count, docs = Counter(), Counter()
    for lang, source, text, _ in rows:
        for c in " .1\n@[`{\x7f":
            text = (text or "").replace(c, " ")
        own = Counter("".join(c.lower() if c.isascii() else c for c in word) for word in text.split(" ") if word)
        count.update({(lang or "", source or "", term): n for term, n in own.items()})
        docs.update((lang or "", source or "", term) for term in own)
    table = spark.createDataFrame(rows, "lang string, source string, text string, count int")
    got = term_counts.term_counts(table).collect()
    assert {(r.lang, r.source, r.term): (r["count"], r.docs) for r in got} == {key: (n, docs[key]) for key, n in count.items()}


def test_sources_are_compared_alike_in_blocks_of_any_size(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(rng.choice("ab"), str(rng.randint(0, 5)), " ".join(rng.choices("pqrstuvw", k=9))) for _ in range(300)] + [("c", "1", "rare"), ("c", "2", None)]
    table = spark.createDataFrame(rows, "lang string, source string, text string")
    whole = sorted(term_counts.divergence(table, least_docs=5).collect())
    assert [tuple(r)[1:] for r in whole if r.lang == "c"] == [("1", "pair", "2", 0, 1), ("2", "pair", "1", 0, 1)]
    monkeypatch.setattr(term_counts, "CELLS", 10)
    monkeypatch.setattr(term_counts, "PAIRS", 10)
    assert sorted(term_counts.divergence(table, least_docs=5).collect()) == whole
    assert term_counts.divergence(table.limit(0)).count() == 0


def clusters(rows, k, rounds, size):
    """The same clusters by comparing every vector with every centroid, in Python's own integers."""
    points = [(key, [int(np.floor(1024 * float(x))) for x in vector]) for key, vector in rows
              if vector is not None and len(vector) == size and all(x is not None and np.isfinite(x) for x in vector)]
    digest = lambda key: hashlib.sha256(f"3:{key}".encode()).hexdigest() if key is not None else "~"
    centres = [point for _, point in sorted(points, key=lambda p: (digest(p[0]), p[1]))[:k]]

    def nearest():
        return [min((sum((a - b) ** 2 for a, b in zip(point, centre)), c) for c, centre in enumerate(centres)) for _, point in points]

    for _ in range(rounds):
        found = nearest()
        for c in range(len(centres)):
            own = [point for (_, point), (_, cluster) in zip(points, found) if cluster == c]
            centres[c] = [sum(x) // len(own) for x in zip(*own)] if own else centres[c]
    found, inertia = nearest(), Counter()
    for distance, c in found:
        inertia[c] += distance
    return [(key, c, distance, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
            for (key, _), (distance, c) in zip(points, found)]


def test_clusters_equal_those_of_full_comparison(spark):
    rng = np.random.default_rng(9)
    rows = [(i, (rng.normal(size=4) / 3 + i % 3).tolist()) for i in range(300)]
    rows += [(i % 4, [float(i % 2)] * 4) for i in range(40)]  # repeated rows and equal distances
    rows += [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [1.0, float("nan"), 1.0, 1.0]),
             (905, [float("inf")] * 4), (None, [0.5] * 4)]
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<float>, cluster int").repartition(5)
    rows = [(key, None if vector is None else [None if x is None else float(np.float32(x)) for x in vector]) for key, vector in rows]
    got = centroids.k_means(table, k=8, rounds=6, size=4).collect()
    assert Counter(map(tuple, got)) == Counter(clusters(rows, 8, 6, 4))
    few = centroids.k_means(table.where("vec_id = 2"), k=8, rounds=2, size=4).collect()
    assert Counter(map(tuple, few)) == Counter(clusters([row for row in rows if row[0] == 2], 8, 2, 4))
    assert centroids.k_means(table.limit(0), size=4).count() == 0


def test_pivots_rule_out_centroids_without_changing_the_result():
    rng = np.random.default_rng(2)
    centres = rng.integers(-9000, 9000, (8, 16))
    points = np.concatenate([centre + rng.integers(-300, 300, (200, 16)) for centre in centres])
    to_pivots = np.sqrt(np.stack([((points - p) ** 2).sum(axis=1) for p in centres], axis=1).astype("f8"))
    cluster, distance, compared = centroids.nearest(points, to_pivots, centres + 5, centres)
    every = ((points[:, None] - centres - 5) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert compared < 2 * len(points)
