"""Near-duplicate texts and vectors, repeated passages, components and search, against brute force.

All texts and vectors are made up for the tests.
"""

import random
import time

import numpy as np
import xxhash

from crowdmood.llm import embedding_dedup, simhash, substring_dedup, topk
from crowdmood.llm.components import components


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (3, 4), (4, 3), (3, 4)]
    links += [(rng.randint(300, 360), rng.randint(300, 360)) for _ in range(40)]
    rng.shuffle(links)
    rows = spark.createDataFrame(links + [(None, 1), (2, None)], "a long, b long")
    real = [link for link in links if link[0] != link[1]]
    want = roots({n for link in real for n in link}, real)
    assert {r.node: r.root for r in components(rows).collect()} == want
    assert components(rows.limit(0)).count() == 0


def plain_fingerprint(text, words=3):
    found = (text or "").lower().split()
    shingles = [" ".join(found[k:k + words]) for k in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    rng = random.Random(2)
    base = [rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randint(0, 50)) for _ in range(150)]
    texts = [None, "", " ", "one", "One", "two words"]
    for _ in range(60):
        own = list(base)
        own[rng.randrange(150)] = "changed"
        texts += [" ".join(own)] * rng.choice((1, 1, 3))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == roots(prints, links)
    assert len({r.component_id for r in got}) < len(got) / 2


def test_fingerprints_three_bits_apart_are_always_linked(spark):
    rng = random.Random(3)
    pairs = []
    for k in range(200):
        first = rng.getrandbits(63)
        second = first
        for bit in rng.sample(range(63), 3):
            second ^= 1 << bit
        pairs += [(first, 2 * k), (second, 2 * k + 1)]
    links = simhash.near_links(spark.createDataFrame(pairs, "fingerprint long, node long")).collect()
    assert {tuple(sorted(r)) for r in links} == {(2 * k, 2 * k + 1) for k in range(200)}


def plain_removal(docs, window):
    """Kept words by looking up every window in all documents with a smaller key."""
    seen, kept = {}, []
    for key, text in docs:
        words = (text or "").split()
        for k in range(len(words) - window + 1):
            if key is not None:
                own = tuple(words[k:k + window])
                seen[own] = min(seen.get(own, key), key)
    for key, text in docs:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - window + 1):
            if key is not None and seen[tuple(words[k:k + window])] < key:
                gone.update(range(k, k + window))
        kept.append((key, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return kept


def test_repeated_passages_equal_a_lookup_of_every_window(spark):
    rng = random.Random(4)
    passages = [[rng.choice("abcdefgh") + str(rng.randint(0, 30)) for _ in range(rng.randint(5, 60))] for _ in range(8)]
    docs = [(None, " ".join(passages[0])), (3, None), (4, ""), (5, "a " * 40), (6, "a " * 55), (7, "a b " * 30), (8, "b a " * 30)]
    for key in range(10, 90):
        parts = [rng.choice(passages) if rng.random() < 0.6 else [str(rng.random()) for _ in range(rng.randint(0, 12))] for _ in range(6)]
        words = [w for p in parts for w in p[rng.randint(0, 3):]]
        docs.append((key if key % 10 else key + 1, " ".join(words)))  # some keys occur twice
    for window in (10, 11, 2):
        rows = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, n_words int").repartition(5)
        got = substring_dedup.remove_repeats(rows, window).select("doc_id", "n_words", "n_removed", "kept").collect()

        def order(r):
            return r[0] or -1, r[1:]

        assert sorted(map(tuple, got), key=order) == sorted(plain_removal(docs, window), key=order)
    assert substring_dedup.remove_repeats(rows.limit(0), 10).count() == 0


def vectors(rng, count, dims=8):
    centres = rng.normal(size=(12, dims))
    rows = [(i, (centres[rng.integers(12)] + 0.15 * rng.normal(size=dims)).astype("f4").tolist(), int(rng.integers(2))) for i in range(count)]
    rows += [(count + i, rows[i][1], rows[i][2]) for i in range(0, 40, 2)]
    odd = [None, [], [0.0] * dims, [float("nan")] + [1.0] * (dims - 1), [None] + [1.0] * (dims - 1), [float("inf")] * dims]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (3001, [1.0, 2.0], 0)]
    return rows


SCHEMA = "vec_id long, embedding array<float>, label int"


def test_near_vectors_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 60)
    rows = vectors(np.random.default_rng(5), 300)
    fit = [(k, np.array(v, "f8"), y) for k, v, y in rows if v and y is not None and None not in v and np.isfinite(np.array(v, "f8")).all() and any(v)]
    links = [(a, b) for a, x, y in fit for b, z, w in fit
             if a < b and y == w and len(x) == len(z) and x @ z / np.linalg.norm(x) / np.linalg.norm(z) >= 0.93]
    root = roots([k for k, *_ in rows], links)
    number = {k: sum(k in link for link in links) for k in root}
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {k: (number[k], root[k], root[k] == k) for k in root}
    assert 0 < len(links) and len(set(root.values())) < len(root)


def test_a_near_vector_is_found_behind_a_centre_that_is_almost_equal():
    angle = np.arccos(0.93 - 2e-9)
    own, other = np.array([[1, 0], [1, 1e-8]]), np.array([[np.cos(angle), np.sin(angle)]])
    trees = [embedding_dedup.cover_tree(x, np.arange(len(x))) for x in (own, other)]
    a, b = embedding_dedup.near_pairs(*trees, own, other, 0.93)
    assert (a.tolist(), b.tolist()) == ([1], [0])


def test_trees_find_every_near_pair_in_few_steps(monkeypatch):
    rng, steps, plain = np.random.default_rng(21), [], embedding_dedup.distances
    monkeypatch.setattr(embedding_dedup, "distances", lambda cosines: steps.append(1) or plain(cosines))
    centres = rng.normal(size=(5, 32))
    for spread in (0.02, 0.15, 0.4, 3):
        own, other = (centres[rng.integers(5, size=600)] + spread * rng.normal(size=(600, 32)) for _ in range(2))
        own[::50] = own[0]
        own, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (own, other))
        trees = [embedding_dedup.cover_tree(x, np.arange(len(x))) for x in (own, other)]
        for a, b, x, y in ((*trees, own, other), (trees[0], trees[0], own, own)):
            found = sorted(zip(*(part.tolist() for part in embedding_dedup.near_pairs(a, b, x, y, 0.93))))
            assert found == sorted(zip(*(part.tolist() for part in np.nonzero(x @ y.T >= 0.93))))
    assert len(steps) < 2000  # one for each vector and pair of small nodes would make far more


def test_clustered_vectors_visit_few_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(50, 32))
    rows = [(1, 100 * c + i, 1, (centres[c] + 0.02 * rng.normal(size=32)).tolist()) for c in range(50) for i in range(100)]
    cells = embedding_dedup.in_cells(spark.createDataFrame(rows, "group long, node long, copies long, vector array<double>"), 0.93).collect()
    assert sorted(r.node for r in cells) == [r[1] for r in rows]
    # Without pruning, each would visit half of the cells.
    assert 10 * sum(len(r.visits) for r in cells) / len(cells) < len({r.home for r in cells}) / 2


def test_search_equals_ranking_all_rows(spark, monkeypatch):
    monkeypatch.setattr(topk, "SENT", 200)
    monkeypatch.setattr(topk, "HELD", 700)
    rows = vectors(np.random.default_rng(6), 300)
    fit = {k: np.floor(256 * np.array(v, "f8")) for k, v, _ in rows if v and None not in v and np.isfinite(np.array(v, "f8")).all()}
    want = []
    for q in (k for k in fit if k % 10 == 0 or k == 3001):
        best = sorted((-int(fit[q] @ x), k) for k, x in fit.items() if k != q and len(x) == len(fit[q]))[:5]
        want += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = topk.top_k(table, table.where("vec_id % 10 = 0 or vec_id = 3001"), 5)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert topk.top_k(table.limit(0), table, 5).count() == 0


def test_rows_that_share_a_key_are_found_once(spark, monkeypatch):
    monkeypatch.setattr(topk, "SENT", 200)
    monkeypatch.setattr(topk, "HELD", 700)
    rng = np.random.default_rng(9)
    rows = [(k, rng.normal(size=8).astype("f4").tolist(), 0) for k in range(100)]
    rows += rows + [(k, rng.normal(size=size).astype("f4").tolist(), 0) for k in range(0, 100, 5) for size in (8, 8, 3)]
    best = {}
    for q, x, _ in rows:
        for k, y, _ in rows:
            if q % 10 == 0 and k != q and len(x) == len(y):
                score = int(np.floor(256 * np.array(x, "f8")) @ np.floor(256 * np.array(y, "f8")))
                best.setdefault(q, {})[k] = max(score, best.get(q, {}).get(k, score))
    want = [(q, rank, k, score) for q, found in best.items()
            for rank, (k, score) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:5], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, topk.top_k(table, table.where("vec_id % 10 = 0"), 5).collect())) == sorted(want)


def test_many_copies_of_a_row_cost_no_more_than_their_number(spark):
    rng = random.Random(11)
    shared = [str(rng.random()) for _ in range(70)]
    texts = {1: " ".join(shared), 2: " ".join(["other", *shared[5:], "end"])}
    docs = spark.createDataFrame([(k, t) for k, t in texts.items() for _ in range(1000)], "doc_id long, text string")
    began = time.monotonic()
    got = {(r.doc_id, r.n_removed) for r in substring_dedup.remove_repeats(docs, 50).collect()}
    assert got == {(1, 0), (2, 65)} and time.monotonic() - began < 60
