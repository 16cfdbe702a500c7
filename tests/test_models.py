"""Model and attribution properties on small tables built by the tests."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import attributions, churn, clustering, metrics


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(7)
    centres = [(-5.0, 0.0, 0.0), (5.0, 0.0, 0.0), (0.0, 6.0, 3.0)]
    rows = []
    for k, c in enumerate(centres):
        for i in range(60):
            x = np.asarray(c) + rng.normal(0, 0.3, 3)
            rows.append((f"c{k}-{i}", float(x[0]), float(x[1]), float(x[2]), k))
    df = spark.createDataFrame(rows, "CustomerID string, z_recency double, z_log_frequency double, "
                                     "z_log_monetary double, truth int")
    out, _ = clustering.kmeans_clusters(df, k=3, starts=3)
    pairs = out.groupBy("truth").agg(F.countDistinct("Cluster").alias("n"), F.first("Cluster").alias("c"))
    got = pairs.collect()
    assert all(r.n == 1 for r in got)
    assert len({r.c for r in got}) == 3


def test_stratified_split_quotas(spark):
    rows = [(f"id{i}", float(i), 1 if i % 3 == 0 else 0) for i in range(101)]
    df = spark.createDataFrame(rows, "CustomerID string, Recency double, label int")
    split = churn.stratified_split(df, "label", 0.2, 42).cache()
    n_test = split.filter("split = 'test'").count()
    assert n_test == math.ceil(0.2 * 101)
    for cls, size in ((1, 34), (0, 67)):
        t = split.filter(f"split = 'test' AND label = {cls}").count()
        assert abs(t - 0.2 * size) <= 1
    again = churn.stratified_split(df, "label", 0.2, 42)
    assert sorted(split.collect()) == sorted(again.collect())


def test_training_partitions_read_stored_rows(spark):
    """Few partitions must not repeat the sorts and joins of all those they take in."""
    rows = spark.range(400).select(F.col("id").alias("CustomerID"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    train = churn._training_rows(churn.stratified_split(rows), "balanced")
    plan = train._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
    assert train.rdd.getNumPartitions() == 1 and train.count() == 320
    train.unpersist()


def test_roc_auc_ties_count_half(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)]
    df = spark.createDataFrame(rows, "Churned int, ChurnProb double")
    # pairs (pos, neg): (0.9 > 0.5), (0.9 > 0.1), (0.5 = 0.5 half), (0.5 > 0.1) -> 3.5 / 4
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(0.875)
    one_class = spark.createDataFrame([(1, 0.3)], "Churned int, ChurnProb double")
    assert metrics.roc_auc(one_class).first()["auc"] is None


def _brute_force_shapley(tree, x, n_features):
    used = tree.used_features()
    m = len(used)
    phi = np.zeros(n_features)
    for i in used:
        others = [f for f in used if f != i]
        for size in range(len(others) + 1):
            for s in itertools.combinations(others, size):
                w = math.factorial(len(s)) * math.factorial(m - len(s) - 1) / math.factorial(m)
                with_i = tree.expected(x[None, :], frozenset(s) | {i})[0]
                without = tree.expected(x[None, :], frozenset(s))[0]
                phi[i] += w * (with_i - without)
    return phi


def test_tree_shap_on_a_small_tree():
    # node 0 splits feature 0 at 1.0; node 1 splits feature 1 at 0.0
    tree = attributions.Tree(
        feature=[0, 1, -1, -1, -1], threshold=[1.0, 0.0, 0.0, 0.0, 0.0], left=[1, 3, -1, -1, -1],
        right=[2, 4, -1, -1, -1], value=[0.0, 0.0, 5.0, 1.0, -2.0], cover=[10.0, 6.0, 4.0, 2.0, 4.0],
    )
    x = np.array([[0.5, 1.0, 9.0], [2.0, -1.0, 9.0]])
    phi = attributions.tree_shap(tree, x, 3)
    for row in range(2):
        assert np.allclose(phi[row], _brute_force_shapley(tree, x[row], 3))
        base = tree.expected(x[row:row + 1], frozenset())[0]
        full = tree.expected(x[row:row + 1], frozenset({0, 1}))[0]
        assert phi[row].sum() + base == pytest.approx(full)
        assert phi[row][2] == 0.0


def _random_tree(rng, depth, n_features):
    columns = {c: [] for c in ("feature", "threshold", "left", "right", "value", "cover")}

    def grow(level):
        node = len(columns["value"])
        leaf = level == depth or (level and rng.random() < 0.2)
        for name, v in (("feature", -1 if leaf else rng.integers(n_features)), ("threshold", rng.normal()), ("left", -1),
                        ("right", -1), ("value", rng.normal()), ("cover", float(rng.integers(0, 20)))):
            columns[name].append(v)
        if not leaf:
            columns["left"][node], columns["right"][node] = grow(level + 1), grow(level + 1)
        return node

    grow(0)
    return attributions.Tree(**columns)


def test_tree_shap_equals_all_subsets_on_random_trees():
    rng = np.random.default_rng(8)
    for _ in range(15):
        tree = _random_tree(rng, 4, 5)
        x = rng.normal(size=(4, 5))
        x[0, 2] = np.nan
        phi = attributions.tree_shap(tree, x, 5)
        for row in range(4):
            assert np.allclose(phi[row], _brute_force_shapley(tree, x[row], 5))


def test_attributions_add_up_to_the_margin(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        r = float(rng.integers(0, 365))
        rows.append((f"c{i}", r, float(rng.normal()), float(rng.normal()), 1 if r > 180 else 0))
    df = spark.createDataFrame(rows, "CustomerID string, Recency double, a double, b double, label int")
    feats = ["Recency", "a", "b"]
    split = churn.stratified_split(df, "label")
    scored, model = churn.train_boosted_trees(split, features=feats, trees=15)
    path = spark.conf.get("spark.checkpoint.dir") + "/test-shap-model"
    model.write().overwrite().save(path)
    trees, weights = attributions.load_trees(spark, path)
    attr = attributions.attributions(split, feats, trees, weights)
    total = attr.groupBy("CustomerID").agg((F.sum("value") + F.first("base")).alias("t"))
    margin = scored.select("CustomerID", F.log(F.col("prob") / (1 - F.col("prob"))).alias("m"))
    worst = total.join(margin, "CustomerID").agg(F.max(F.abs(F.col("t") - F.col("m")))).first()[0]
    assert worst < 1e-6
    assert churn.test_auc(scored).first()["auc"] > 0.9
