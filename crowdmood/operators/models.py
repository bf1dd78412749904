"""Pseudo-labels and classifiers on standardised coin-days (MLlib).

k-means gives three pseudo-labels, numbered by centre price (lowest 0,
highest 1, middle 2; ties by later features) so the numbering never depends
on the seed.  A multinomial logistic regression and a random forest learn
those labels; their averaged class probabilities vote for BUY, SELL or HOLD.
This numbering is a convention, not a forecast of returns.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression, LogisticRegressionModel, RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_written
from .features import FEATURE_COLUMNS, scaler_apply, scaler_fit

K = 3
#: One row for each saved bundle: its folder, when it was complete, and its description.
PUBLISHED = "version string, at long, meta string"


class TooFewRows(ValueError):
    """There are not enough different rows to learn from."""


def _vectors(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.col(col)))


def require_distinct_rows(df: DataFrame, k: int = K, col: str = "features") -> None:
    n = df.select(col).distinct().limit(k).count()
    if n < k:
        raise TooFewRows(f"need at least {k} distinct training rows, got {n}")


def ordered_centres(centres) -> list[list[float]]:
    """Centres renumbered: lowest by (price, later features) first, highest
    second, the middle one third."""
    cs = [list(map(float, c)) for c in centres]
    order = sorted(range(len(cs)), key=lambda i: tuple(cs[i]))
    if len(cs) == 3:
        order = [order[0], order[2], order[1]]
    return [cs[i] for i in order]


def nearest_centre(col: str, centres) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the lower index,
    as a native expression over an array column."""
    best_i, best_d = None, None
    for i, c in enumerate(centres):
        sq = F.zip_with(F.col(col), F.array(*[F.lit(float(v)) for v in c]), lambda a, b: (a - b) * (a - b))
        d = F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x)
        if best_i is None:
            best_i, best_d = F.lit(i), d
        else:
            best_i = F.when(d < best_d, F.lit(i)).otherwise(best_i)
            best_d = F.least(best_d, d)
    return best_i.cast("int")


def fit_kmeans(train: DataFrame, k: int = K, seed: int = 42, n_init: int = 10, max_iter: int = 300,
               col: str = "features", parallel: int = 10) -> tuple[list[list[float]], float]:
    """Best of ``n_init`` k-means fits (seeds ``seed..seed+n_init-1``) by total
    within-cluster squared distance; returns renumbered centres and the cost.

    The starts are independent, so up to ``parallel`` of them run as
    concurrent Spark jobs over the same cached vectors.  The winner is the
    lowest cost, ties to the earliest seed, so the result does not depend on
    which job finishes first."""
    from concurrent.futures import ThreadPoolExecutor

    require_distinct_rows(train, k, col)
    data = _vectors(train.select(col), col).select("_vec").persist()
    try:
        data.count()

        def fit(s):
            model = KMeans(k=k, seed=s, maxIter=max_iter, tol=0.0, featuresCol="_vec").fit(data)
            return model.summary.trainingCost, s, model.clusterCenters()

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, n_init))) as pool:
            fits = list(pool.map(fit, range(seed, seed + n_init)))
    finally:
        data.unpersist()
    cost, _, centres = min(fits, key=lambda f: (f[0], f[1]))
    return ordered_centres(centres), float(cost)


def kmeans_labels(train: DataFrame, centres, col: str = "features", out: str = "cluster") -> DataFrame:
    return train.withColumn(out, nearest_centre(col, centres))


def fit_logistic(labelled: DataFrame, col: str = "features", label: str = "cluster", max_iter: int = 1000):
    """Multinomial logistic regression minimising summed cross-entropy plus half
    the squared weight norm (intercepts unpenalised): MLlib's mean loss with
    ``regParam = 1/n`` on the unstandardised features."""
    n = labelled.count()
    lr = LogisticRegression(featuresCol="_vec", labelCol=label, family="multinomial", regParam=1.0 / max(n, 1),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=1e-12, probabilityCol="_p_lr", rawPredictionCol="_raw_lr",
                            predictionCol="_pred_lr")
    return lr.fit(_vectors(labelled, col))


def fit_forest(labelled: DataFrame, col: str = "features", label: str = "cluster", n_trees: int = 200,
               seed: int = 42, max_depth: int = 30):
    rf = RandomForestClassifier(featuresCol="_vec", labelCol=label, numTrees=n_trees, seed=seed,
                                featureSubsetStrategy="sqrt", maxDepth=max_depth, impurity="gini",
                                probabilityCol="_p_rf", rawPredictionCol="_raw_rf", predictionCol="_pred_rf")
    return rf.fit(_vectors(labelled, col))


def class_probabilities(model, df: DataFrame, col: str = "features", prob_col: str = "_p_lr",
                        out: str = "p") -> DataFrame:
    """Append ``out``: the model's class probabilities as an array of doubles."""
    scored = model.transform(_vectors(df, col))
    drop = [c for c in scored.columns if c.startswith("_") and c != prob_col]
    return scored.withColumn(out, vector_to_array(F.col(prob_col))).drop(prob_col, *drop)


def fingerprint(features: DataFrame) -> str:
    """A name for the content of feature rows, whatever their order."""
    values = [F.round(c, 9) for c in FEATURE_COLUMNS]
    n, total = features.agg(F.count("*"), F.sum(F.xxhash64("symbol", "date", *values).cast("decimal(38,0)"))).first()
    return f"{n}-{int(total or 0) % 2 ** 64:016x}"


@dataclass
class ModelBundle:
    """Scaler statistics, renumbered k-means centres and both classifiers."""
    stats: DataFrame
    centres: list
    logistic: LogisticRegressionModel
    forest: RandomForestClassificationModel
    cost: float = float("nan")

    def save(self, path: str) -> None:
        """Write all parts to a new folder under ``path`` and then publish it.

        Until then the bundle published before stays in use, so a save that is
        stopped does no harm."""
        version, spark = uuid.uuid4().hex, self.stats.sparkSession
        self.stats.write.parquet(f"{path}/{version}/scaler")
        self.logistic.save(f"{path}/{version}/logistic")
        self.forest.save(f"{path}/{version}/forest")
        meta = json.dumps({"centres": self.centres, "cost": self.cost, "features": list(FEATURE_COLUMNS)})
        spark.createDataFrame([(version, time.time_ns(), meta)], PUBLISHED).coalesce(1).write.mode("append").json(f"{path}/published")

    @staticmethod
    def _published(spark: SparkSession, path: str):
        """The bundle published last, if any."""
        return read_written(spark, f"{path}/published", PUBLISHED, "json").orderBy(F.desc("at"), "version").first()

    @staticmethod
    def is_complete(spark: SparkSession, path: str) -> bool:
        return ModelBundle._published(spark, path) is not None

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ModelBundle":
        last = ModelBundle._published(spark, path)
        meta, parts = json.loads(last.meta), f"{path}/{last.version}"
        return ModelBundle(stats=spark.read.parquet(f"{parts}/scaler"), centres=meta["centres"],
                           logistic=LogisticRegressionModel.load(f"{parts}/logistic"),
                           forest=RandomForestClassificationModel.load(f"{parts}/forest"),
                           cost=meta.get("cost", float("nan")))


def train_bundle(features: DataFrame, seed: int = 42, n_init: int = 10, n_trees: int = 200) -> tuple[ModelBundle, DataFrame]:
    """Fit the scaler per symbol, k-means, logistic regression and forest on
    the pooled standardised rows.  The feature rows are materialised once in
    the checkpoint folder and both the statistics and the scaled rows are
    read from there.  Returns the bundle and the labelled rows (persisted;
    the caller may unpersist them)."""
    from ..session import cut_lineage

    rows = cut_lineage(features.select("symbol", "date", *FEATURE_COLUMNS))
    stats = cut_lineage(scaler_fit(rows))
    train = cut_lineage(scaler_apply(rows, stats).select("symbol", "date", "features"))
    centres, cost = fit_kmeans(train, seed=seed, n_init=n_init)
    labelled = kmeans_labels(train, centres).persist()
    lr = fit_logistic(labelled)
    rf = fit_forest(labelled, n_trees=n_trees, seed=seed)
    return ModelBundle(stats, centres, lr, rf, cost), labelled
