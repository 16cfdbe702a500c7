"""Customer clustering with MLlib k-means on standardised RFM features.

Features are z-scores of Recency, ln(1+Frequency) and ln(1+Monetary) (see
``metrics.cluster_features``).  k-means runs several seeded starts and keeps
the lowest within-cluster sum of squares; each start is a distributed MLlib
fit over the cached feature table, so the customer count is not limited by
one machine.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import metrics
from tillroll.operators.metrics import Z_COLUMNS, cluster_summary, label_clusters, silhouette

log = logging.getLogger(__name__)

K = 6
STARTS = 10
SEED = 42


def feature_vectors(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=Z_COLUMNS, outputCol="features").transform(features)


def _fit_one(vectors: DataFrame, k: int, seed: int) -> tuple[float, int, KMeansModel]:
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="features").fit(vectors)
    return model.summary.trainingCost, seed, model


def fit_kmeans(
    vectors: DataFrame, k: int = K, starts: int = STARTS, seed: int = SEED, parallelism: int = 8
) -> KMeansModel:
    """Best of ``starts`` seeded k-means fits by within-cluster sum of squares.

    The starts are independent, so they are submitted as concurrent Spark jobs
    (as MLlib's tuning estimators do with their ``parallelism``); ties in cost
    go to the lower seed, so the result does not depend on finishing order.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, starts))) as pool:
        fits = list(pool.map(lambda i: _fit_one(vectors, k, seed + i), range(starts)))
    return min(fits, key=lambda f: (f[0], f[1]))[2]


def kmeans_clusters(
    features: DataFrame, k: int = K, starts: int = STARTS, seed: int = SEED
) -> tuple[DataFrame, KMeansModel]:
    """Assign every row its nearest centroid of the best fit; returns (rows with Cluster, model)."""
    vectors = feature_vectors(features).persist()
    model = fit_kmeans(vectors, k, starts, seed)
    vectors.unpersist()
    out = model.transform(feature_vectors(features)).withColumn("Cluster", F.col("prediction").cast("int")).drop(
        "prediction", "features"
    )
    return out, model


def kmeans_sweep(
    features: DataFrame, ks=range(2, 11), starts: int = STARTS, seed: int = SEED, sample_size: int = 3000
) -> DataFrame:
    """Inertia and sampled silhouette per k; ``best`` marks the highest silhouette (ties: smaller k)."""
    spark = features.sparkSession
    vectors = feature_vectors(features).persist()
    rows = []
    for k in ks:
        model = fit_kmeans(vectors, k, starts, seed)
        labelled = model.transform(vectors).withColumn("Cluster", F.col("prediction").cast("int"))
        sil = silhouette(labelled.drop("features", "prediction"), "Cluster", sample_size, seed).first()[0]
        rows.append((int(k), float(model.summary.trainingCost), sil))
    vectors.unpersist()
    best = max(
        (r for r in rows if r[2] is not None), key=lambda r: (r[2], -r[0]), default=(None, None, None)
    )[0]
    return spark.createDataFrame(
        [(k, inertia, s, 1 if k == best else 0) for k, inertia, s in rows],
        "k int, inertia double, silhouette double, best int",
    )


@dataclass
class CustomerClusters:
    """Fitted clusters, ready to place any customer: scaler, centroids and their names.

    ``names`` has a row per cluster: Cluster, ClusterLabel and center.
    """

    scaler: DataFrame
    model: KMeansModel
    names: DataFrame

    @classmethod
    def fit(cls, customers: DataFrame, k: int = K, starts: int = STARTS, seed: int = SEED) -> CustomerClusters:
        """Cluster ``customers`` (a stored table) and name the clusters by mean spend."""
        scaler = metrics.feature_scaler(customers)
        clustered, model = kmeans_clusters(metrics.cluster_features(customers, scaler), k, starts, seed)
        centers = F.array(*[F.array(*map(F.lit, map(float, c))) for c in model.clusterCenters()])
        names = label_clusters(clustered).select("Cluster", "ClusterLabel", F.get(centers, F.col("Cluster")).alias("center"))
        return cls(scaler, model, names)

    def save(self, folder: str) -> None:
        """Write the scaler, the model and the names into a new folder."""
        self.scaler.write.parquet(os.path.join(folder, "scaler"))
        self.model.write().save(os.path.join(folder, "kmeans"))
        self.names.write.parquet(os.path.join(folder, "names"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CustomerClusters:
        return cls(
            spark.read.parquet(os.path.join(folder, "scaler")),
            KMeansModel.load(os.path.join(folder, "kmeans")),
            spark.read.parquet(os.path.join(folder, "names")),
        )

    def place(self, customers: DataFrame) -> DataFrame:
        """``customers`` with their z-scores, nearest cluster, its name and center; nothing is fitted."""
        placed = self.model.transform(feature_vectors(metrics.cluster_features(customers, self.scaler)))
        placed = placed.withColumn("Cluster", F.col("prediction").cast("int")).drop("prediction", "features")
        # One row per cluster.
        return placed.join(F.broadcast(self.names), "Cluster", "left")


def log_cluster_profile(clustered: DataFrame) -> None:
    for row in cluster_summary(clustered).collect():
        log.info("cluster %s: %s customers, R %.1f F %.1f M %.1f", row.ClusterLabel, row.Count,
                 row.Avg_Recency, row.Avg_Frequency, row.Avg_Monetary)
