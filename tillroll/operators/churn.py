"""Churn labelling, features, a stratified split and two MLlib classifiers.

The label is a threshold on Recency (Recency is also a feature, so the default
feature list makes the task easy; the list is a parameter).  The split is an
exact per-class quota from a seeded hash order, computed with a range-
partitioned global rank.  Both learners are MLlib estimators trained on the
cached training rows; scoring is a distributed ``transform``.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import round_half_even, scalar_row
from tillroll.functions.ranking import global_row_number
from tillroll.operators.metrics import classification_report, roc_auc
from tillroll.sources.tables import cut_lineage

log = logging.getLogger(__name__)

CHURN_THRESHOLD_DAYS = 90
FEATURES = ["Recency", "log_frequency", "log_monetary", "R_Score", "F_Score", "M_Score", "RFM_Total"]
TEST_FRACTION = 0.2
SEED = 42

# Boosted-tree settings: trees, depth, learning rate, row and feature sampling.
TREES = 300
DEPTH = 4
LEARNING_RATE = 0.05
ROW_SAMPLING = 0.8
FEATURE_SAMPLING = 0.8
MAX_BINS = 128


def churn_labels(customers: DataFrame, threshold: int = CHURN_THRESHOLD_DAYS) -> DataFrame:
    return customers.withColumn("churned", (F.col("Recency") >= threshold).cast("int"))


def churn_rate(labelled: DataFrame, label: str = "churned") -> DataFrame:
    return labelled.agg(F.avg(F.col(label).cast("double")).alias("churn_rate"))


def churn_features(customers: DataFrame, label: str = "Churned", features: list[str] | None = None) -> DataFrame:
    """Recency, ln(1+Frequency), ln(1+Monetary), the scores and RFM_Total, with the label."""
    derived = {
        "Recency": F.col("Recency").cast("double"),
        "log_frequency": F.log1p(F.col("Frequency").cast("double")),
        "log_monetary": F.log1p(F.col("Monetary").cast("double")),
        "R_Score": F.col("R_Score").cast("int"),
        "F_Score": F.col("F_Score").cast("int"),
        "M_Score": F.col("M_Score").cast("int"),
        "RFM_Total": F.col("RFM_Total").cast("int"),
    }
    names = features or FEATURES
    cols = [derived[n].alias(n) if n in derived else F.col(n) for n in names]
    return customers.select("CustomerID", *cols, F.col(label).cast("int").alias("label"))


def stratified_split(
    df: DataFrame, label: str = "label", test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ceil(fraction × n) test rows, each class within one of its share.

    Rows are ordered within class by a seeded hash of their cells (ranked
    globally by range partitioning).  Class quotas are floor(fraction × size),
    with the remaining test rows going to the classes with the largest
    remainders, so the total is exactly ceil(fraction × n).
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    keyed = df.withColumn("_h", h)
    ranked = global_row_number(keyed, [F.col(label), F.col("_h"), *[F.col(c) for c in df.columns]], "_g")
    sizes = df.groupBy(F.col(label).alias("_cls")).agg(F.count(F.lit(1)).alias("_size"))
    w_all = Window.orderBy("_cls")
    quotas = sizes.select(
        "_cls", "_size",
        F.coalesce(F.sum("_size").over(w_all.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.floor(F.col("_size") * test_fraction).alias("_base"),
        (F.col("_size") * test_fraction - F.floor(F.col("_size") * test_fraction)).alias("_rem"),
        F.ceil(F.sum("_size").over(Window.partitionBy(F.lit(1))) * test_fraction).alias("_total_test"),
    )
    extra_rank = Window.orderBy(F.col("_rem").desc(), F.col("_cls"))
    quotas = quotas.withColumn(
        "_quota",
        F.col("_base")
        + F.when(
            F.row_number().over(extra_rank)
            <= F.col("_total_test") - F.sum("_base").over(Window.partitionBy(F.lit(1))),
            1,
        ).otherwise(0),
    )
    joined = ranked.join(F.broadcast(quotas), ranked[label].eqNullSafe(quotas["_cls"]))
    return joined.withColumn(
        "split", F.when(F.col("_g") - F.col("_start") <= F.col("_quota"), "test").otherwise("train")
    ).select(*df.columns, "split")


def class_weights(train: DataFrame, label: str = "label", scheme: str = "balanced") -> DataFrame:
    """One row of weights: balanced n/(2·class) or positive = negatives / max(positives, 1)."""
    counts = train.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) != 1).alias("_neg"),
    )
    if scheme == "balanced":
        return counts.select(
            (F.col("_n") / (2.0 * F.col("_neg"))).alias("_w0"),
            (F.col("_n") / (2.0 * F.col("_pos"))).alias("_w1"),
        )
    return counts.select(
        F.lit(1.0).alias("_w0"), (F.col("_neg") / F.greatest(F.col("_pos"), F.lit(1))).alias("_w1")
    )


def _weighted(train: DataFrame, scheme: str) -> DataFrame:
    w = class_weights(train, scheme=scheme)
    return train.withColumns(scalar_row(w)).withColumn(
        "weight", F.when(F.col("label") == 1, F.col("_w1")).otherwise(F.col("_w0"))
    ).drop("_w0", "_w1")


def training_partitions(rows: int, current: int, rows_per_partition: int = 200_000) -> int:
    """Partitions for a training set: about 200,000 rows each, never more than it has.

    Iterative learners run several small jobs per round; on a small training
    set, fewer partitions mean less scheduling per round, while a large one
    keeps its parallelism.
    """
    return max(1, min(current, -(-rows // rows_per_partition)))


def _training_rows(data: DataFrame, scheme: str) -> DataFrame:
    # Fewer partitions read stored rows: otherwise each would also sort and join for all those it takes in.
    train = cut_lineage(_weighted(data.filter(F.col("split") == "train"), scheme))
    n = train.count()
    return train.coalesce(training_partitions(n, train.rdd.getNumPartitions())).persist()


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    """Add the ``features`` vector column the learners read."""
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(df)


def train_logistic(split_rows: DataFrame, features: list[str] | None = None):
    """Class-balanced logistic regression on features standardised with training rows only."""
    feats = features or FEATURES
    data = assemble(split_rows, feats)
    train = _training_rows(data, "balanced")
    n_train = train.count()
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(train)
    model = LogisticRegression(
        featuresCol="scaled", labelCol="label", weightCol="weight", maxIter=1000,
        regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False,
    ).fit(scaler.transform(train))
    scored = model.transform(scaler.transform(data)).withColumn(
        "prob", vector_to_array("probability")[1]
    )
    train.unpersist()
    return scored.select("CustomerID", "split", "prob", "label"), scaler, model


def train_boosted_trees(
    split_rows: DataFrame, features: list[str] | None = None, trees: int = TREES, seed: int = SEED
) -> tuple[DataFrame, GBTClassificationModel]:
    """Class-weighted boosted trees; returns (every row with prob, model)."""
    feats = features or FEATURES
    data = assemble(split_rows, feats)
    train = _training_rows(data, "positive")
    model = GBTClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=trees, maxDepth=DEPTH,
        stepSize=LEARNING_RATE, subsamplingRate=ROW_SAMPLING, featureSubsetStrategy=str(FEATURE_SAMPLING),
        lossType="logistic", maxBins=MAX_BINS, seed=seed,
    ).fit(train)
    scored = model.transform(data).withColumn("prob", vector_to_array("probability")[1])
    train.unpersist()
    return scored.select("CustomerID", "split", "prob", "label", *feats), model


def next_period_features(customers: DataFrame) -> DataFrame:
    """The values of one moment that the model of the next period reads."""
    return VectorAssembler(inputCols=["_recency", "_log_recency", "_log_frequency", "_log_monetary"], outputCol="features").transform(
        customers.withColumns({
            "_recency": F.col("Recency").cast("double"),
            "_log_recency": F.log1p(F.greatest(F.col("Recency"), F.lit(0)).cast("double")),
            "_log_frequency": F.log1p(F.col("Frequency").cast("double")),
            "_log_monetary": F.log1p("Monetary"),
        })
    )


def train_next_period(then: DataFrame, now: DataFrame) -> tuple[DataFrame, LogisticRegressionModel]:
    """Learn from each customer's values at a cutoff whether it stays away afterwards.

    ``then`` holds the metrics at the cutoff, ``now`` every customer with
    ``invoices_since`` (see ``rfm.metrics_then_and_now``).  Returns the known customers
    with churned, split and CutoffProb, and the model.  Test rows don't train it.
    """
    known = then.join(now.select("CustomerID", "invoices_since"), "CustomerID")
    labelled = known.select(*then.columns, (F.col("invoices_since") == 0).cast("int").alias("churned"))
    rows = next_period_features(cut_lineage(stratified_split(labelled, label="churned")))
    model = LogisticRegression(labelCol="churned", regParam=1e-3).fit(rows.filter(F.col("split") == "train"))
    return with_probability(model, rows, "CutoffProb").select("CustomerID", "churned", "split", "CutoffProb"), model


def with_probability(model: LogisticRegressionModel, rows: DataFrame, name: str) -> DataFrame:
    return model.transform(rows).withColumn(name, round_half_even(vector_to_array(F.col("probability"))[1], 4))


def test_auc(scored: DataFrame) -> DataFrame:
    return roc_auc(scored.filter(F.col("split") == "test"), "label", "prob")


def tree_scores(model: GBTClassificationModel, split_rows: DataFrame) -> DataFrame:
    """``split_rows`` with the trees' probability as ``prob``."""
    return model.transform(assemble(split_rows, FEATURES)).withColumn("prob", vector_to_array("probability")[1])


def log_quality(name: str, scored: DataFrame) -> None:
    """Log the AUC and the class report on the test rows."""
    log.info("%s: test AUC %s", name, test_auc(scored).first()[0])
    for row in classification_report(scored.filter(F.col("split") == "test"), "label", "prob").collect():
        log.info("%s, %s: precision %s, recall %s, f1 %s, %s rows", name, *row)


def feature_columns(customers: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Add the model's feature columns (prefixed ``_f_``) to any customer table."""
    derived = {
        "Recency": F.col("Recency").cast("double"),
        "log_frequency": F.log1p(F.col("Frequency").cast("double")),
        "log_monetary": F.log1p(F.col("Monetary").cast("double")),
        "R_Score": F.col("R_Score").cast("double"),
        "F_Score": F.col("F_Score").cast("double"),
        "M_Score": F.col("M_Score").cast("double"),
        "RFM_Total": F.col("RFM_Total").cast("double"),
    }
    feats = features or FEATURES
    return customers.withColumns({f"_f_{c}": derived.get(c, F.col(c).cast("double")) for c in feats})


def score_customers(
    customers: DataFrame, model: GBTClassificationModel, features: list[str] | None = None
) -> DataFrame:
    """Every input row with ChurnProb (model probability, 4 places) and ChurnLabel."""
    feats = features or FEATURES
    keep = list(customers.columns)
    assembled = VectorAssembler(
        inputCols=[f"_f_{c}" for c in feats], outputCol="features", handleInvalid="keep"
    ).transform(feature_columns(customers, feats))
    prob = round_half_even(vector_to_array(F.col("probability"))[1], 4)
    out = model.transform(assembled).withColumn("ChurnProb", prob).withColumn(
        "ChurnLabel", (F.col("ChurnProb") >= 0.5).cast("int")
    )
    for c in ("ChurnProb", "ChurnLabel"):
        if c not in keep:
            keep.append(c)
    return out.select(*keep)
