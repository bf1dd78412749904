"""Stages of the corpus pipeline on documents whose ids are missing or repeated.

All texts are made up for the tests.
"""

import random

import corpus_pipeline


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(8)
    a, b, c, d, e = (" ".join(str(rng.random()) for _ in range(60)) for _ in range(5))
    rows = [
        (1, a), (2, a), (2, b), (3, b),  # 2 stands on a copy and on the first of another group
        (4, c), (4, c),  # a row that is repeated exactly
        (None, d), (None, d), (None, a),  # copies without an id
        (None, e), (9, e), (7, e),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = corpus_pipeline.distinct(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, a), (2, b), (4, c), (None, d), (7, e)], key=str)


def test_the_whole_run_keeps_clean_text_once(spark, scratch_dir):
    rng = random.Random(3)

    def text(words):
        return " ".join("".join(rng.choices("abdegiklmnorstu", k=rng.randint(3, 8))) for _ in range(words))

    toxic = ["zounder", "quagmirk"]
    shared, rows, labels = text(60), [], []
    for k in range(400):
        bad = k % 4 == 0
        words = text(40).split()
        for _ in range(3 * bad):
            words[rng.randrange(40)] = rng.choice(toxic)
        rows.append((k, " ".join(words)))
        labels.append((k, int(bad)))
    rows += [(1000, shared), (1001, f"{text(20)} {shared}"), (1002, rows[1][1]), (1003, None), (1004, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    clean = {k for k in range(400) if k % 4} | set(range(1000, 1005))
    assert len(clean ^ kept[0].keys()) < 10
    assert kept[0].keys() - kept[1].keys() <= {1002, 1004} and 1002 not in kept[1]
    assert kept[2][1001] == " ".join(kept[1][1001].split()[:20]) and kept[2][1000] == shared
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == kept[2].keys()


def test_a_passage_can_be_all_that_a_document_has(spark):
    rng = random.Random(5)
    passage = " ".join(str(rng.random()) for _ in range(55))
    docs = spark.createDataFrame([(1, passage, 9), (2, passage, 9), (None, passage, 9), (1, passage, 9)], "doc_id long, text string, n_chars long")
    got = corpus_pipeline.without_repeats(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, passage, len(passage))] * 2 + [(2, "", 0), (None, passage, len(passage))], key=str)
    packed = corpus_pipeline.packed(spark, spark.createDataFrame([(2, "")], "doc_id long, text string"), "").collect()
    assert [(r.doc_id, r.length) for r in packed] == [(2, 1)]
