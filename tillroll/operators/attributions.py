"""Exact Shapley attributions of a boosted-tree churn model (path-dependent Tree SHAP).

For one tree and a set S of known features, the expected output E[f | x_S]
follows the tree: at a split on a known feature take the branch of x, at a
split on an unknown feature average both branches weighted by their training
cover.  A feature's Shapley value is the weighted sum over subsets S of the
other features of E[f | x_{S+i}] − E[f | x_S].  That sum is taken leaf by leaf
(see ``tree_shap``), vectorised over a batch of customers.

The model's node table (split, children, prediction, cover) is read from its
saved Parquet form and broadcast; it grows with the number of trees, not with
the data.  Attributions run on executors with ``mapInPandas``; every customer
is attributed, none is sampled.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import ship_package


class Tree:
    """One regression tree as flat arrays indexed by node id."""

    def __init__(self, feature, threshold, left, right, value, cover):
        self.feature = np.asarray(feature, dtype=int)
        self.threshold = np.asarray(threshold, dtype=float)
        self.left = np.asarray(left, dtype=int)
        self.right = np.asarray(right, dtype=int)
        self.value = np.asarray(value, dtype=float)
        self.cover = np.asarray(cover, dtype=float)

    def used_features(self) -> list[int]:
        return sorted({int(f) for f, l in zip(self.feature, self.left) if l >= 0})

    def expected(self, x: np.ndarray, known: frozenset) -> np.ndarray:
        """E[f(x) | features in ``known``] for every row of ``x`` (path-dependent)."""

        def walk(node):
            if self.left[node] < 0:
                return np.full(len(x), self.value[node])
            lo, hi = self.left[node], self.right[node]
            f = self.feature[node]
            if f in known:
                go_left = x[:, f] <= self.threshold[node]
                return np.where(go_left, walk(lo), walk(hi))
            cl, cr = self.cover[lo], self.cover[hi]
            total = cl + cr
            if total <= 0:
                return 0.5 * (walk(lo) + walk(hi))
            return (cl * walk(lo) + cr * walk(hi)) / total

        return walk(0)


def leaf_paths(tree: Tree) -> list[tuple[float, dict[int, tuple[float, float, float]]]]:
    """Each leaf's value and, for every feature on the way to it: the range that leads there
    (above the first value, up to the second) and the share of training rows that did."""
    found, open_ = [], [(0, {})]
    while open_:
        node, path = open_.pop()
        if tree.left[node] < 0:
            found.append((tree.value[node], path))
            continue
        feature, threshold = int(tree.feature[node]), tree.threshold[node]
        above, upto, share = path.get(feature, (-np.inf, np.inf, 1.0))
        low, high = tree.left[node], tree.right[node]
        total = tree.cover[low] + tree.cover[high]
        left = tree.cover[low] / total if total > 0 else 0.5
        open_.append((low, path | {feature: (above, min(upto, threshold), share * left)}))
        open_.append((high, path | {feature: (max(above, threshold), upto, share * (1 - left))}))
    return found


def tree_shap(tree: Tree, x: np.ndarray, n_features: int) -> np.ndarray:
    """Exact Shapley values (rows × n_features) of one tree's output.

    A leaf adds its value times one factor per feature on its path: whether the row
    takes that way if the feature is known, the training share if not.  Summed over all
    sets of known features by their size, such a product is a polynomial, so the work
    grows with the leaves and the square of the depth, not with the number of sets.
    """
    phi = np.zeros((len(x), n_features))
    for value, path in leaf_paths(tree):
        size = len(path)
        known = {f: (x[:, f] <= upto) | (upto == np.inf) for f, (_, upto, _) in path.items()}
        known = {f: ok & ~(x[:, f] <= path[f][0]) for f, ok in known.items()}
        for feature, (_, _, share) in path.items():
            # By number of known features: the sum over all sets of the other features.
            sums = [np.ones(len(x))]
            for other, (_, _, unknown) in path.items():
                if other != feature:
                    longer = [unknown * s for s in sums] + [np.zeros(len(x))]
                    for i, s in enumerate(sums):
                        longer[i + 1] = longer[i + 1] + known[other] * s
                    sums = longer
            weights = (math.factorial(k) * math.factorial(size - k - 1) / math.factorial(size) for k in range(size))
            phi[:, feature] += value * (known[feature] - share) * sum(w * s for w, s in zip(weights, sums))
    return phi


def load_trees(spark: SparkSession, model_path: str) -> tuple[list[Tree], list[float]]:
    """Node tables and tree weights of a saved boosted-tree model (bounded by model size)."""
    nodes = (
        spark.read.parquet(os.path.join(model_path, "data"))
        .select(
            "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
            F.try_element_at("nodeData.impurityStats", F.lit(1)).alias("cover"),
        )
        .toPandas()
    )
    model = GBTClassificationModel.load(model_path)
    trees = []
    for tid in range(len(model.treeWeights)):
        t = nodes[nodes.treeID == tid].sort_values("id")
        trees.append(
            Tree(t.feature.fillna(-1), t.threshold.fillna(0.0), t.leftChild, t.rightChild, t.prediction, t.cover)
        )
    return trees, list(model.treeWeights)


def attributions(
    rows: DataFrame, features: list[str], trees: list[Tree], weights: list[float], key: str = "CustomerID"
) -> DataFrame:
    """One row per input row and feature: Shapley value of the log-odds margin, and the base.

    MLlib's logistic boosted trees output probability sigmoid(2 · Σ wₜ fₜ(x)),
    so the log-odds margin is 2 · Σ wₜ fₜ(x); values and base are on that scale
    and add up to it exactly.
    """
    spark = rows.sparkSession
    ship_package(spark)
    base = 2.0 * sum(w * float(t.expected(np.zeros((1, len(features))), frozenset())[0])
                     for t, w in zip(trees, weights))
    shared = spark.sparkContext.broadcast((trees, weights, base))
    names = list(features)

    def explain(batches):
        ts, ws, b = shared.value
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float)
            phi = np.zeros((len(pdf), len(names)))
            for t, w in zip(ts, ws):
                phi += 2.0 * w * tree_shap(t, x, len(names))
            yield pd.DataFrame(
                {
                    key: np.repeat(pdf[key].to_numpy(), len(names)),
                    "feature": np.tile(np.array(names, dtype=object), len(pdf)),
                    "value": phi.reshape(-1),
                    "base": b,
                }
            )

    schema = T.StructType(
        [
            T.StructField(key, T.StringType()),
            T.StructField("feature", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("base", T.DoubleType()),
        ]
    )
    src = rows.select(key, *[F.col(c).cast("double").alias(c) for c in names])
    return src.mapInPandas(explain, schema)


def feature_importance(attr: DataFrame) -> DataFrame:
    """Mean absolute attribution per feature, rank 1 for the largest (ties by name)."""
    from pyspark.sql import Window

    imp = attr.groupBy("feature").agg(F.avg(F.abs("value")).alias("importance"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return imp.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))
