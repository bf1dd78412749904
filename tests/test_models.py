"""Properties of the fitted models: k-means labels, probabilities and the saved bundle.

The feature rows below are made up for the tests.
"""

import datetime as dt
import os
import random

import pytest

from crowdmood.operators import features as Fe, models as Mo, signals as Si


def _blobs(spark, n=30, seed=3):
    rnd = random.Random(seed)
    centres = [(-5.0, 0.0), (5.0, 1.0), (0.0, 8.0)]
    rows = []
    for k, (a, b) in enumerate(centres):
        for i in range(n):
            rows.append((f"S{k}", dt.date(2025, 6, 1) + dt.timedelta(days=i),
                         [a + rnd.gauss(0, 0.3), b + rnd.gauss(0, 0.3), 0.0, 0.0, 0.0, 0.0], k))
    return spark.createDataFrame(rows, "symbol string, date date, features array<double>, blob int")


def test_kmeans_recovers_blobs_and_numbers_by_price(spark):
    df = _blobs(spark)
    centres, cost = Mo.fit_kmeans(df, n_init=3)
    labelled = Mo.kmeans_labels(df, centres).collect()
    # lowest price centre is 0, highest 1, the middle one 2
    want = {0: 0, 1: 1, 2: 2}
    assert {r.blob: r.cluster for r in labelled} == {b: want[b] for b in (0, 1, 2)}
    assert centres[0][0] < centres[2][0] < centres[1][0]
    # each row's own centre is its nearest one
    for r in labelled:
        d = [sum((a - b) ** 2 for a, b in zip(r.features, c)) for c in centres]
        assert d[r.cluster] == min(d)


def test_kmeans_numbering_does_not_depend_on_the_seed(spark):
    df = _blobs(spark)
    a, _ = Mo.fit_kmeans(df, seed=1, n_init=2)
    b, _ = Mo.fit_kmeans(df, seed=99, n_init=2)
    assert [round(x, 6) for c in a for x in c] == [round(x, 6) for c in b for x in c]


def test_fewer_than_three_distinct_rows_are_rejected(spark):
    df = spark.createDataFrame([("S", [1.0] * 6), ("S", [1.0] * 6), ("T", [2.0] * 6)],
                               "symbol string, features array<double>")
    with pytest.raises(ValueError):
        Mo.fit_kmeans(df)


def test_probabilities_sum_to_one_and_bundle_round_trips(spark, scratch_dir):
    rnd = random.Random(5)
    rows = []
    for s in ("A", "B"):
        for i in range(25):
            price = 100.0 + 10 * (i % 3) + rnd.random()
            rows.append((s, dt.date(2025, 6, 1) + dt.timedelta(days=i), "FOMO", price, 1000.0 + rnd.random() * 50,
                         0.5, rnd.random(), 0.9 if i % 2 else 0.0, rnd.random() * 0.9, "No action", "High"))
    feats = spark.createDataFrame(rows, "symbol string, date date, bias string, price double, volume double, "
                                        "twitter_sentiment_score double, similarity_score double, "
                                        "irrationality_index double, emotional_pulse_score double, "
                                        "contrarian_suggestion string, risk_adjustment_level string")
    bundle, labelled = Mo.train_bundle(feats, n_init=2, n_trees=20)
    lr = Mo.class_probabilities(bundle.logistic, labelled, prob_col="_p_lr").collect()
    assert all(abs(sum(r.p) - 1) < 1e-9 for r in lr)
    path = os.path.join(scratch_dir, "bundle")
    bundle.save(path)
    loaded = Mo.ModelBundle.load(spark, path)
    before = Si.predict_trade_signal(feats, bundle, dt.datetime(2025, 6, 30)).orderBy("symbol").collect()
    after = Si.predict_trade_signal(feats, loaded, dt.datetime(2025, 6, 30)).orderBy("symbol").collect()
    assert [tuple(r) for r in before] == [tuple(r) for r in after]
    assert {r.signal for r in after} <= {"BUY", "SELL", "HOLD"}
    assert all(abs(sum(r.probabilities) - 1) < 1e-9 for r in after)
    assert all(r.source == "behavioral_analysis" and r.timestamp == dt.datetime(2025, 6, 30) for r in after)
    labelled.unpersist()


def test_standardize_uses_population_deviation_and_guards_constants(spark):
    rows = [("S", dt.date(2025, 6, d), float(d), 5.0, 0.0, 0.9, 0.0, 0.5) for d in (1, 2, 3)]
    df = spark.createDataFrame(rows, "symbol string, date date, price double, volume double, "
                                     "similarity_score double, irrationality_index double, "
                                     "emotional_pulse_score double, twitter_sentiment_score double")
    z = Fe.scaler_apply(df, Fe.scaler_fit(df)).orderBy("date").collect()
    sd = (2 / 3) ** 0.5
    assert [r.features[0] for r in z] == pytest.approx([-1 / sd, 0.0, 1 / sd])
    assert all(r.features[1:] == [0.0] * 5 for r in z)
