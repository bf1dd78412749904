"""Encoding, token files, packing and token counts against the tokenizers library.

All texts are made up for the tests.
"""

import io
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crowdmood.llm import bpe, packing, token_files
from crowdmood.llm.token_counts import TokenCounts
from crowdmood.llm.workspace import new_folder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \t\n", "Hello <|endoftext|> it's 12 o'clock", "naïve Straße ΑΣ İ ﬁ K", "漢字 👩‍👩‍👧 é́", "a\x1cb\x85c　d",
       "ha" * 3000, "word " * 5000]


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition(PATH)


def expected(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_library(definition):
    rng = random.Random(7)
    letters = "abSsTtlLvVeE'''   .,!?01½²µ×éÉßİσς\n\t\r\x0b“”—-_`Å漢<|>"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(3000)]
    library = Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = bpe.WordBpe(definition).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [e.ids for e in library]


def test_each_letter_and_long_words_get_the_ids_of_the_library(definition):
    letters = [chr(c) for c in [*range(0x3100), *range(0xfb00, 0xfb10)]]
    many = ["".join(random.Random(k).choices("aetionshrd", k=90 + k)) for k in range(40)]  # made-up words
    texts = [f"x{c}y {c} A{c}'s" for c in letters] + ["\0a49407 <|ENDOFTEXT|><|endoftext|>a"] + many
    library = Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)
    encoder = bpe.WordBpe(definition)
    assert [np.frombuffer(g, "<u4").tolist() for g in encoder.encode(texts)] == [e.ids for e in library]
    assert encoder.encode([]) == []


def test_an_added_token_may_hold_white_space(definition):
    changed = definition.replace('"<|startoftext|>"', '"<| start |>"')
    text = "one <| start |>two <| start"
    assert np.frombuffer(bpe.WordBpe(changed).encode([text])[0], "<u4").tolist() == Tokenizer.from_str(changed).encode(text, add_special_tokens=False).ids


def test_a_batch_repeats_no_work_for_words_that_begin_alike(definition, monkeypatch):
    steps, step = [], bpe.WordBpe._step
    monkeypatch.setattr(bpe.WordBpe, "_step", lambda self, places, letters: steps.append(len(places)) or step(self, places, letters))
    bpe.WordBpe(definition).encode(["begin beginner, beginning", "Begin beginner"] * 50)
    assert sum(steps) == len("," + "beginn" + "er" + "ing")


def test_a_full_memory_of_words_changes_no_ids(definition, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    encoder = bpe.WordBpe(definition)
    for text in ("some words here", "here are others", "some more words"):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == expected(text)


def test_a_pair_of_tokens_is_judged_once(definition, monkeypatch):
    judged, judge = [], bpe.WordBpe._apart
    monkeypatch.setattr(bpe.WordBpe, "_apart", lambda self, *pair: judged.append(pair) or judge(self, *pair))
    texts = [f"zqxv{a}{b}wkj" for a in "abcdefgh" for b in "qxzj"]  # made-up words with endings in common
    encoder = bpe.WordBpe(definition)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [expected(t) for t in texts]
    assert judged and len(judged) == len(set(judged))
    monkeypatch.setattr(bpe, "PAIRS", 3)
    assert bpe.WordBpe(definition).encode(texts) == encoder.encode(texts)


def test_encode_and_decode_keep_rows_and_replace_a_clashing_column(spark, definition):
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    done = bpe.decode(bpe.encode(rows, definition), definition).orderBy("doc_id").collect()
    library = Tokenizer.from_file(PATH)
    assert [list(r.ids) for r in done] == [expected(t) for t in ODD]
    assert [r.decoded for r in done] == [library.decode(expected(t), skip_special_tokens=False) for t in ODD]
    assert bpe.encode(rows.limit(0), definition).count() == 0


def test_token_files_round_trip_and_open_single_documents(spark, definition):
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(ODD)] + [(4, "twice"), (None, "no key")], "doc_id long, text string")
    path = new_folder(spark, "test-tokens")
    token_files.write(docs, definition, path, end=2, file_limit=5_000)
    found = token_files.read(spark, path, docs.schema["doc_id"]).join(token_files.starts(spark, path), ["part", "place"])
    rows = sorted(found.collect(), key=lambda r: r.file_start + r.before)
    want = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r.doc_id for r in rows] == [k for k, _ in want]
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in rows] == [expected(t) + [2] for _, t in want]
    at = 0
    for r in rows:
        assert r.file_start + r.before == at
        at += len(r.tokens) // 4
    assert len({(r.part, r.place) for r in rows}) > 1
    only = token_files.read(spark, path, docs.schema["doc_id"], wanted={9}).collect()
    assert [r.doc_id for r in only] == [9]


def test_an_empty_table_gives_no_documents(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = new_folder(spark, "test-tokens")
    token_files.write(docs, definition, path)
    assert token_files.read(spark, path, docs.schema["doc_id"]).count() == 0
    assert token_files.starts(spark, path).count() == 0


def test_frames_stand_alone_and_damage_is_noticed():
    import pyarrow as pa
    import zstandard

    tokens = [np.arange(n, dtype="<u4").tobytes() for n in (5, 0, 900, 3)]
    data = token_files.file_bytes(pa.array([1, 2, 3, 4]), tokens, frame_bytes=1000)
    file = token_files.TokenFile(io.BytesIO(data))
    assert [ids for _, _, ids in file.read()] == tokens
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert plain == b"".join(tokens)
    broken = bytearray(data)
    broken[data.index(tokens[0][:4]) + 4 if tokens[0][:4] in data else 12] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.TokenFile(io.BytesIO(bytes(broken))).read())


def fewest(pieces, capacity):
    """The least number of sequences, by trying every way."""
    best = len(pieces)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(pieces):
            best = len(rooms)
            return
        for i in {r: i for i, r in enumerate(rooms) if r >= pieces[k]}.values():
            rooms[i] -= pieces[k]
            place(k + 1, rooms)
            rooms[i] += pieces[k]
        place(k + 1, rooms + [capacity - pieces[k]])

    place(0, [])
    return best


def test_plans_hold_every_piece_and_are_close_to_the_fewest_sequences():
    rng, extra = random.Random(3), 0
    for _ in range(150):
        pieces = sorted((rng.randint(1, 20) for _ in range(rng.randint(0, 9))), reverse=True)
        patterns = packing.plan({n: pieces.count(n) for n in set(pieces)}, 20)
        assert all(sum(own) <= 20 for _, own in patterns)
        assert sorted((n for times, own in patterns for n in own * times), reverse=True) == pieces
        extra += sum(times for times, _ in patterns) - fewest(pieces, 20)
    assert 0 <= extra <= 2


def test_fixing_dominating_sets_loses_no_sequence():
    rng = random.Random(5)
    for _ in range(150):
        pieces = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 8))), reverse=True)
        left = {n: pieces.count(n) for n in set(pieces)}
        fixed = sum(times for times, _ in packing._reduce(left, 20))
        rest = sorted((n for n, c in left.items() for _ in range(c)), reverse=True)
        assert fixed + fewest(rest, 20) == fewest(pieces, 20)


def test_packed_pieces_fill_sequences_without_gaps(spark, definition, monkeypatch):
    monkeypatch.setattr(packing, "RANKED", 5)
    docs = spark.createDataFrame([(i % 30, t) for i, t in enumerate(ODD * 4)], "doc_id long, text string")
    rows = packing.pack(packing.pieces(docs, definition, 64, end=0), 64).collect()
    assert sum(r.length for r in rows) == 4 * sum(len(expected(t)) + 1 for t in ODD)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack(packing.pieces(docs.limit(0), definition, 64, end=0), 64).count() == 0


def test_totals_follow_inserts_revisions_and_deletions_once(spark, definition):
    def batch(*rows):
        return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, deleted boolean")

    def totals():
        return {(r.source, r.lang, r.version): (r.documents, r.tokens) for r in counts.totals().collect()}

    counts = TokenCounts(spark, new_folder(spark, "test-counts"))
    assert totals() == {}
    first = batch((1, "one two", "a", "en", None), (2, None, None, "en", False), (3, "x", "b", None, False), (None, "lost", "a", "en", False))
    assert counts.commit("1", first, definition, "v1") and not counts.commit("1", first, definition, "v1")
    assert totals() == {("a", "en", "v1"): (2, 3), (None, "en", "v1"): (1, 0), ("b", None, "v1"): (1, 1)}
    counts.commit("2", batch((1, "one two three", "a", "en", False), (3, None, None, None, True), (8, None, "a", "en", True)), definition, "v2")
    assert totals() == {("a", "en", "v2"): (1, 3), ("a", "en", "v1"): (1, 1), (None, "en", "v1"): (1, 0)}
    counts.commit("3", batch((3, "back again", "b", "en", False)), definition, "v2")
    assert totals()["b", "en", "v2"] == (1, 2)


def test_totals_cover_documents_without_a_key_and_with_a_shared_one(spark, definition):
    def commit(name, *rows):
        counts.commit(name, spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, deleted boolean"), definition, "v")
        return {r.source: (r.documents, r.tokens) for r in counts.totals().collect()}

    counts = TokenCounts(spark, new_folder(spark, "test-counts"))
    first = [(None, "one", "a", "en", False), (None, "one two", "a", "en", False), (None, "x", "a", "en", True),
             (5, "one", "b", "en", False), (5, "one", "b", "en", False), (5, "one two", "c", "en", False)]
    assert commit("1", *first) == {"a": (2, 3), "b": (2, 2), "c": (1, 2)}
    assert commit("2", (5, "one two three", "b", "en", False), (None, "one", "a", "en", False)) == {"a": (3, 4), "b": (1, 3)}
    assert commit("3", (5, None, None, None, True)) == {"a": (3, 4)}
