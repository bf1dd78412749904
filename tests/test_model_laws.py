"""The logistic model reaches the optimum of its stated objective: summed
cross-entropy plus half the squared weight norm, intercepts unpenalised.
The optimum is found independently with Newton's method on the (small)
collected training rows and compared with the fitted probabilities."""

import os

import numpy as np

from crowdmood.plans import model_jobs
from crowdmood.plans.inputs import Inputs
from support import data_root


def _optimum(x: np.ndarray, y: np.ndarray, k: int = 3, steps: int = 100) -> np.ndarray:
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros((k, d + 1))
    onehot = np.eye(k)[y]
    penal = np.ones(d + 1)
    penal[-1] = 0.0
    for _ in range(steps):
        z = xb @ w.T
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z)
        p /= p.sum(axis=1, keepdims=True)
        grad = ((p - onehot).T @ xb + w * penal).ravel()
        hess = np.zeros((k * (d + 1), k * (d + 1)))
        for a in range(k):
            for b in range(k):
                wgt = p[:, a] * ((a == b) - p[:, b])
                block = (xb * wgt[:, None]).T @ xb
                if a == b:
                    block += np.diag(penal)
                hess[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = block
        # intercepts are only defined up to a shared shift; a tiny ridge fixes it
        hess += 1e-9 * np.eye(k * (d + 1))
        step = np.linalg.solve(hess, grad)
        w -= step.reshape(k, d + 1)
        if np.abs(step).max() < 1e-12:
            break
    z = xb @ w.T
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    return p / p.sum(axis=1, keepdims=True)


def test_logistic_probabilities_match_the_optimum(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    fitted = model_jobs.logistic_probabilities(spark, data_dir)
    train = model_jobs._standardised(model_jobs.training_rows(Inputs(spark, data_dir)))
    rows = fitted.join(train, ["symbol", "date"]).orderBy("symbol", "date").collect()
    assert len(rows) == fitted.count() > 0
    x = np.array([r.features for r in rows])
    y = np.array([r.cluster for r in rows])
    want = _optimum(x, y)
    got = np.array([[r.p0, r.p1, r.p2] for r in rows])
    assert np.abs(got - want).max() < 1e-3
    assert np.allclose(got.sum(axis=1), 1.0)


def test_kmeans_labels_follow_their_laws(spark):
    """Each row's own cluster mean is its nearest centre (ties to the lower
    number), and clusters are numbered by centre price: lowest 0, highest 1,
    middle 2."""
    data_dir = os.path.join(data_root(), "sf0.01")
    labels = model_jobs.kmeans_labels(spark, data_dir)
    train = model_jobs._standardised(model_jobs.training_rows(Inputs(spark, data_dir)))
    rows = labels.join(train, ["symbol", "date"]).collect()
    assert len(rows) == labels.count() > 0
    x = np.array([r.features for r in rows])
    c = np.array([r.cluster for r in rows])
    assert set(c) == {0, 1, 2}
    centres = np.array([x[c == i].mean(axis=0) for i in range(3)])
    dist = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (dist[np.arange(len(c)), c] <= dist.min(axis=1) + 1e-9).all()
    assert centres[0, 0] <= centres[2, 0] <= centres[1, 0]


def test_distinct_word_estimates_are_within_bounds(spark):
    from pyspark.sql import functions as F

    from crowdmood.operators import posts as P
    from crowdmood.plans import post_jobs

    data_dir = os.path.join(data_root(), "sf0.01")
    approx = post_jobs.distinct_words_approx(spark, data_dir)
    words = P.prepare_posts(Inputs(spark, data_dir).posts()).select("date", F.explode(F.split("post", " ")).alias("w"))
    exact = words.groupBy("date").agg(F.countDistinct("w").alias("exact"), F.count("w").alias("n"))
    rows = approx.join(exact, "date").collect()
    assert len(rows) == approx.count() > 0
    assert all(abs(r.distinct_words - r.exact) <= 0.08 * r.exact for r in rows)
    assert all(r.n_words == r.n for r in rows)
