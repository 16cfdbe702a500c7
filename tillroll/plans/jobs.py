"""Ready-to-run jobs: each takes a Spark session and a folder of input tables.

The folder holds the raw sources (``invoice_lines``, ``archive_lines``) and
the saved tables that reports, lookups and monitoring read
(``customer_scores``, ``forecast_rows``, ``sku_inventory``, ``metric_runs``),
one Parquet table each.  Jobs that make a table for others to use write it and
return what was written; models are trained when their job is called; other
jobs return a lazy DataFrame.
"""

from __future__ import annotations

import logging
import os

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.exprs import round_half_even, scalar_row
from tillroll.operators import (
    attributions,
    baskets,
    churn,
    cleaning,
    clustering,
    forecasting,
    inventory,
    ledger,
    lookups,
    metrics,
    monitoring,
    reports,
    rfm,
    timeseries,
    tracking,
)
from tillroll.plans import pipeline
from tillroll.sources import models, saved
from tillroll.sources.tables import (
    cut_lineage,
    fresh_folder,
    input_signature,
    materialized,
    plan_fingerprint,
    published,
    read_table,
    spread_if_narrow,
    table_path,
)
from tillroll.schemas import CLEAN_COLUMNS
from tillroll.sources.workbooks import stack_sources
from tillroll.sources.xlsx import workbook_lines

log = logging.getLogger(__name__)

RAW_SOURCES = ("invoice_lines", "archive_lines")


# --- ingest and cleaning -------------------------------------------------


def _source_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in RAW_SOURCES]


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current and legacy sheets as one raw line table, not written."""
    return stack_sources({name: read_table(spark, data_dir, name) for name in RAW_SOURCES})


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the current and legacy sheets into one raw line table, written once per version of the sheets."""
    return materialized(spark, "raw_lines", _source_paths(data_dir), lambda: raw_lines(spark, data_dir))


def ingest_exported_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of the exported workbooks in ``workbook_files`` as one raw line table, written for later jobs."""
    return published(workbook_lines(read_table(spark, data_dir, "workbook_files")), "workbook_lines")


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current sheets alone, in the raw layout."""
    return stack_sources({"invoice_lines": read_table(spark, data_dir, "invoice_lines")})


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales lines; logs how many rows each rule removed and left."""
    cleaning.log_audit(cleaning_audit(spark, data_dir))
    return clean_lines(spark, data_dir)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales lines, written once per version of the raw sources and reused.

    The table is partitioned by Year, so year filters of the sales reports
    read only the chosen years' folders.
    """
    table = materialized(
        spark, "clean_lines", _source_paths(data_dir),
        lambda: cleaning.clean_transactions(spread_if_narrow(raw_lines(spark, data_dir))),
        partition_by=["Year"],
    )
    return table.select(*CLEAN_COLUMNS)


def drop_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing_customer(current_lines(spark, data_dir))


def remove_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.remove_cancellations(current_lines(spark, data_dir))


def fix_dtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fix_dtypes(current_lines(spark, data_dir))


def remove_invalid_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.remove_invalid_quantities(fix_dtypes(spark, data_dir))


def remove_test_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.remove_test_skus(fix_dtypes(spark, data_dir))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_duplicates(current_lines(spark, data_dir))


def drop_remaining_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_remaining_nulls(fix_dtypes(spark, data_dir))


def add_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.add_derived_columns(drop_remaining_nulls(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and left by each rule, counted once per version of the raw sources."""
    return materialized(
        spark, "cleaning_audit", _source_paths(data_dir), lambda: cleaning.cleaning_audit(raw_lines(spark, data_dir))
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.data_quality_report(clean_lines(spark, data_dir))


# --- customer value ------------------------------------------------------


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(clean_lines(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm_metrics(spark, data_dir)).select(
        "CustomerID", "R_Score", "F_Score", "M_Score", "RFM_Score", "RFM_Total"
    )


def rfm_scores_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores_by_value(rfm_metrics(spark, data_dir)).select(
        "CustomerID", "R_Score", "F_Score", "M_Score", "RFM_Score", "RFM_Total"
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(rfm.rfm_scores(rfm_metrics(spark, data_dir))).select(
        "CustomerID", "R_Score", "F_Score", "Segment"
    )


def rfm_segments_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments_compact(rfm.rfm_scores_by_value(rfm_metrics(spark, data_dir))).select(
        "CustomerID", "R_Score", "F_Score", "M_Score", "Segment"
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.customer_features(clean_lines(spark, data_dir))


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table = published(rfm.rfm_table(clean_lines(spark, data_dir)), "rfm_table")
    rfm.log_segments(table)
    return table


def rfm_table_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    table = published(rfm.rfm_table_by_value(clean_lines(spark, data_dir)), "rfm_table_by_value")
    rfm.log_segments(table)
    log.info("customers by value: %s", rfm.rfm_summary(table).first())
    return table


def country_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_lines(spark, data_dir)
    return rfm.country_segments(rfm.rfm_table(clean), rfm.customer_features(clean))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_migration(clean_lines(spark, data_dir), days=90)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_distribution(read_table(spark, data_dir, "customer_scores"))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_summary(read_table(spark, data_dir, "customer_scores"))


def segment_churn_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_churn_matrix(read_table(spark, data_dir, "customer_scores"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.cohort_retention(clean_lines(spark, data_dir))


# --- baskets and returns -------------------------------------------------------


def product_affinities(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_affinities(clean_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each customer; the pairs behind them are written for other jobs, too."""
    pairs = published(product_affinities(spark, data_dir), "product_affinities")
    return baskets.product_recommendations(clean_lines(spark, data_dir), pairs)


def returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.returns_report(ledger.sales_and_returns(raw_lines(spark, data_dir)))


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.net_sales(ledger.sales_and_returns(raw_lines(spark, data_dir)))


# --- time series -------------------------------------------------------------


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_sales(clean_lines(spark, data_dir))


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.weekly_sales(clean_lines(spark, data_dir))


def sku_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.sku_daily_sales(clean_lines(spark, data_dir), top_n=50)


def country_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_sales(clean_lines(spark, data_dir), by=["Country"])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.calendar_features(daily_sales(spark, data_dir).select("ds"))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched daily series; the daily, weekly and top-product series are written, too."""
    tables = timeseries.time_feature_tables(clean_lines(spark, data_dir))
    return {name: published(table, name) for name, table in tables.items()}["daily_enriched"]


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_sales_summary(daily_sales(spark, data_dir))


def _saved_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.saved_actuals(read_table(spark, data_dir, "forecast_rows"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _saved_actuals(spark, data_dir).select("series", "ds", "y_actual")
    return timeseries.lag_features(rows, target="y_actual", keys=["series"])


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _saved_actuals(spark, data_dir).select("series", "ds", "y_actual")
    return timeseries.rolling_features(rows, target="y_actual", keys=["series"]).drop("y_actual")


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.fill_daily_gaps(_saved_actuals(spark, data_dir), keys=["series"])


# --- inventory -----------------------------------------------------------------


def sku_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.sku_demand_stats(clean_lines(spark, data_dir))


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.reorder_points(sku_demand_stats(spark, data_dir)).select(
        "StockCode", "safety_stock", "lead_time_demand", "reorder_point"
    )


def inventory_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_risk_tiers(sku_demand_stats(spark, data_dir)).select(
        "StockCode", "avg_daily_demand", "risk_tier"
    )


def approx_demand_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.approx_demand_tiers(sku_demand_stats(spark, data_dir))


def sku_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.sku_metadata(clean_lines(spark, data_dir))


def inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = inventory.inventory_table(clean_lines(spark, data_dir))
    report = published(inventory.sorted_for_publishing(report), "inventory_report")
    inventory.log_tiers(report)
    return report


def reorder_point_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.reorder_point_backtest(clean_lines(spark, data_dir), reorder_points(spark, data_dir))


def _inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sku_inventory")


def inventory_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_tier_summary(_inventory(spark, data_dir))


# --- reports -------------------------------------------------------------------


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_scores")


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overview_kpis(clean_lines(spark, data_dir))


def approx_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_overview_kpis(clean_lines(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_options(
        clean_lines(spark, data_dir), _customers(spark, data_dir), _inventory(spark, data_dir)
    )


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_kpis(reports.filter_sales(clean_lines(spark, data_dir)))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue(reports.filter_sales(clean_lines(spark, data_dir)))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(reports.filter_sales(clean_lines(spark, data_dir)))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_countries(reports.filter_sales(clean_lines(spark, data_dir)))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_weekday(reports.filter_sales(clean_lines(spark, data_dir)))


def seasonality_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seasonality_pivot(reports.filter_sales(clean_lines(spark, data_dir)))


def sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_preview(clean_lines(spark, data_dir))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the cleaned lines and of every saved table."""
    tables = {"clean_transactions": clean_lines(spark, data_dir)}
    for name in ("customer_scores", "forecast_rows", "sku_inventory", "metric_runs"):
        tables[name] = read_table(spark, data_dir, name)
    return reports.table_shapes(tables)


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_kpis(_customers(spark, data_dir))


def customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_sample(_customers(spark, data_dir))


def churn_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_histogram(_customers(spark, data_dir))


def rfm_total_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rfm_total_histogram(_customers(spark, data_dir))


def top_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_churn_risk(_customers(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_summary(_customers(spark, data_dir))


def forecast_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.forecast_kpis(read_table(spark, data_dir, "forecast_rows"))


def weekly_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_actuals(read_table(spark, data_dir, "forecast_rows"))


def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inventory_kpis(_inventory(spark, data_dir))


def demand_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demand_without_outliers(_inventory(spark, data_dir))


def top_high_risk_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_high_risk_skus(_inventory(spark, data_dir))


def inventory_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inventory_listing(_inventory(spark, data_dir))


# --- lookups -------------------------------------------------------------------


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.forecast_horizon(read_table(spark, data_dir, "forecast_rows"), days=30)


def list_segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.list_segment_customers(_customers(spark, data_dir))


def inventory_risk_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.inventory_risk_query(_inventory(spark, data_dir))


def load_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The richest saved customer table of the folder (scored, clustered or plain)."""
    return saved.load_customer_table(
        spark,
        [
            os.path.join(data_dir, "customer_scores.parquet"),
            os.path.join(data_dir, "rfm_clustered.parquet"),
            os.path.join(data_dir, "rfm.parquet"),
        ],
    )


# --- model quality and monitoring ------------------------------------------------


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_customers(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_customers(spark, data_dir))


def mape(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "forecast_rows")
    actual = timeseries.saved_actuals(rows)
    per = metrics.mape(actual, "y_actual", "yhat", by=["series"])
    every = rows.select("series").distinct()
    return every.join(per, "series", "left").select(
        "series", "mape", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cluster_features(_customers(spark, data_dir)).select("CustomerID", *metrics.Z_COLUMNS)


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = metrics.cluster_features(_customers(spark, data_dir))
    return metrics.silhouette(feats, "Cluster", sample_size=3000).select(
        round_half_even("silhouette", 4).alias("silhouette")
    )


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.label_clusters(_customers(spark, data_dir))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cluster_summary(_customers(spark, data_dir))


def reference_current_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.reference_current_split(_customers(spark, data_dir)).select(
        "CustomerID", "Recency", "Frequency", "Monetary", "Churned", "ChurnProb", "side"
    )


def monitored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns that drift checks watch, from the schema of the stored table itself."""
    return monitoring.monitored_columns_table(spark.read.parquet(table_path(data_dir, "customer_scores")))


def _split(spark: SparkSession, data_dir: str):
    customers = _customers(spark, data_dir)
    cols = [c for c, _ in monitoring.monitored_columns(customers)]
    return monitoring.reference_current_split(customers), cols


def data_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    split, cols = _split(spark, data_dir)
    return monitoring.data_drift(split, cols)


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    split, cols = _split(spark, data_dir)
    return monitoring.data_quality_profile(split, cols)


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    split, cols = _split(spark, data_dir)
    return monitoring.target_drift(split, cols)


def classification_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    split, _ = _split(spark, data_dir)
    return monitoring.classification_performance(split)


def drift_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """All monitoring tables stacked as (table, column, side, statistic, flag) rows."""
    tables = monitoring.drift_report(_customers(spark, data_dir))
    drift = tables["data_drift"].select(
        F.lit("data_drift").alias("table"), "column", F.lit(None).cast("string").alias("side"),
        F.col("method").alias("measure"), F.col("statistic").alias("value"), F.col("drifted").alias("flag"),
    )
    quality = tables["data_quality"].select(
        F.lit("data_quality").alias("table"), "column", "side", F.lit("mean").alias("measure"),
        F.col("mean").alias("value"), F.lit(None).cast("boolean").alias("flag"),
    )
    target = tables["target_drift"].select(
        F.lit("target_drift").alias("table"), "column", "side",
        F.when(F.col("side").isNull(), "drift").otherwise("corr").alias("measure"),
        F.coalesce("statistic", "corr").alias("value"), F.col("drifted").alias("flag"),
    )
    perf = tables["classification_performance"].select(
        F.lit("classification_performance").alias("table"), F.lit("ChurnProb").alias("column"), "side",
        F.lit("f1").alias("measure"), F.col("f1").alias("value"), F.lit(None).cast("boolean").alias("flag"),
    )
    return drift.unionByName(quality).unionByName(target).unionByName(perf)


def tracked_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.tracked_auc(_customers(spark, data_dir))


def tracked_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.tracked_mape(read_table(spark, data_dir, "forecast_rows"))


def tracked_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.tracked_silhouette(_customers(spark, data_dir))


def metric_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.metric_targets(saved.flatten_metric_runs(read_table(spark, data_dir, "metric_runs")))


# Run label of the metrics computed by the ready-made tracking jobs.
TRACKING_RUN = "2024-07-01T00:00:00"


def metrics_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric history with this run's computed metrics.

    The run is added as a file beside the stored history, which stays as it is.
    """
    new = tracking.current_metrics(_customers(spark, data_dir), read_table(spark, data_dir, "forecast_rows"))
    added = fresh_folder(spark, "metric-history")
    saved.append_metric_run(saved.metric_run(spark, TRACKING_RUN, new), added)
    return saved.read_metric_history(spark, table_path(data_dir, "metric_runs"), added)


def performance_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric of the history and of this run, which is added to it, against its target."""
    return monitoring.metric_targets(saved.flatten_metric_runs(metrics_log_append(spark, data_dir)))


# --- clustering and churn models -------------------------------------------------


def _scores_signature(spark: SparkSession, data_dir: str) -> tuple:
    return input_signature(spark, [table_path(data_dir, "customer_scores")])


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of six cluster centers for each customer (fitted once, then reused)."""
    vectors = clustering.feature_vectors(metrics.cluster_features(_customers(spark, data_dir)))
    path = models.model_path(spark, "kmeans", _scores_signature(spark, data_dir), plan_fingerprint(vectors),
                             clustering.K, clustering.STARTS, clustering.SEED)

    def fit():
        vectors.persist()
        model = clustering.fit_kmeans(vectors)
        vectors.unpersist()
        return model

    model = models.load_or_fit(spark, path, fit, KMeansModel.load)
    return model.transform(vectors).select("CustomerID", F.col("prediction").cast("int").alias("Cluster"))


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.kmeans_sweep(metrics.cluster_features(_customers(spark, data_dir)))


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six named clusters of the customers; writes the table, the clusters and the sweep over k."""
    customers = cut_lineage(rfm.rfm_table(clean_lines(spark, data_dir)))
    sweep = published(clustering.kmeans_sweep(metrics.cluster_features(customers)), "kmeans_sweep")
    for row in sweep.orderBy("k").collect():
        log.info("%s clusters: inertia %.1f, silhouette %s", row.k, row.inertia, row.silhouette)
    clusters = _saved_clusters(spark, customers)
    columns = [*customers.columns, "Cluster", "ClusterLabel"]
    table = published(clusters.place(customers).select(*columns), "customer_segments")
    clustering.log_cluster_profile(table)
    return table


def _saved_clusters(spark: SparkSession, customers: DataFrame) -> clustering.CustomerClusters:
    """Clusters of ``customers``, saved and read back."""
    folder = fresh_folder(spark, "customer-clusters")
    clustering.CustomerClusters.fit(customers).save(folder)
    log.info("customer clusters saved in %s", folder)
    return clustering.CustomerClusters.load(spark, folder)


def score_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's place among the clusters of 90 days ago, by the scaler and model saved then."""
    then, now = rfm.metrics_then_and_now(clean_lines(spark, data_dir), days=90)
    return _saved_clusters(spark, then).place(now).select(
        "CustomerID", (~F.col("known")).cast("int").alias("is_new"), "z_recency",
        F.col("z_log_frequency").alias("z_frequency"), F.col("z_log_monetary").alias("z_monetary"),
        "Cluster", "ClusterLabel", "center",
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = churn.churn_labels(_customers(spark, data_dir)).select("CustomerID", "Recency", "churned")
    log.info("churn rate %s", churn.churn_rate(labelled).first()[0])
    return labelled


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_features(_customers(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = churn.stratified_split(churn.churn_features(_customers(spark, data_dir)))
    return rows.select("CustomerID", F.col("label").alias("Churned"), "split")


def _split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.stratified_split(churn.churn_features(_customers(spark, data_dir)))


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baseline(spark, _split_features(spark, data_dir)).select("CustomerID", "split", "prob")


def _baseline(spark: SparkSession, split_rows: DataFrame) -> DataFrame:
    """Rows scored by the logistic baseline, whose scaler and model are saved."""
    scored, scaler, model = churn.train_logistic(split_rows)
    folder = fresh_folder(spark, "churn-logistic")
    scaler.write().save(os.path.join(folder, "scaler"))
    model.write().save(os.path.join(folder, "model"))
    log.info("logistic churn model saved in %s", folder)
    churn.log_quality("logistic", scored)
    return scored


def _churn_trees(spark: SparkSession, data_dir: str):
    """The boosted-tree churn model of the saved customer table (trained once, then reused)."""
    rows = _split_features(spark, data_dir)
    path = models.model_path(spark, "churn-trees", _scores_signature(spark, data_dir), plan_fingerprint(rows),
                             churn.TREES, churn.DEPTH, churn.SEED)

    def fit():
        return churn.train_boosted_trees(rows)[1]

    model = models.load_or_fit(spark, path, fit, GBTClassificationModel.load)
    return rows, model, path


def churn_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model, _ = _churn_trees(spark, data_dir)
    scored = churn.tree_scores(model, rows)
    churn.log_quality("boosted trees", scored)
    return scored.select("CustomerID", "split", "prob")


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model, _ = _churn_trees(spark, data_dir)
    return published(churn.score_customers(_customers(spark, data_dir), model), "churn_scores")


def churn_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, path = _churn_trees(spark, data_dir)
    trees, weights = attributions.load_trees(spark, path)
    return attributions.attributions(rows, churn.FEATURES, trees, weights)


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return attributions.feature_importance(churn_attributions(spark, data_dir))


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers of the line tables, train both learners, score every customer.

    Both models are saved and their quality on the test rows is logged; the mean
    attribution of each feature is written beside the scored customers.
    """
    table = rfm.rfm_table(clean_lines(spark, data_dir))
    table = cut_lineage(table.withColumn("Churned", (F.col("Recency") >= churn.CHURN_THRESHOLD_DAYS).cast("int")))
    log.info("churn rate %s", churn.churn_rate(table, "Churned").first()[0])
    split_rows = cut_lineage(churn.stratified_split(churn.churn_features(table)))
    _baseline(spark, split_rows)
    # The same customers and settings give the same trees.
    content = split_rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*split_rows.columns))).first()
    path = models.model_path(spark, "churn-model-trees", tuple(content), churn.FEATURES, churn.TREES, churn.DEPTH, churn.SEED)
    model = models.load_or_fit(
        spark, path, lambda: churn.train_boosted_trees(split_rows)[1], GBTClassificationModel.load
    )
    churn.log_quality("boosted trees", churn.tree_scores(model, split_rows))
    effects = attributions.attributions(split_rows, churn.FEATURES, *attributions.load_trees(spark, path))
    published(attributions.feature_importance(effects), "churn_feature_importance")
    scored = churn.score_customers(table, model)
    return published(scored.select(*rfm.RFM_TABLE_COLUMNS, "Churned", "ChurnProb", "ChurnLabel"), "churn_model")


def churn_next_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each customer buys nothing in the next 90 days, learned from the last 90."""
    then, now = rfm.metrics_then_and_now(clean_lines(spark, data_dir), days=90)
    known, model = churn.train_next_period(then, now)
    known = cut_lineage(known)
    folder = fresh_folder(spark, "next-period-churn")
    model.write().save(folder)
    auc = metrics.roc_auc(known.filter(F.col("split") == "test"), "churned", "CutoffProb").first()[0]
    rate = churn.churn_rate(known).first()[0]
    log.info("%s of the customers stayed away, test AUC %s, model saved in %s", rate, auc, folder)
    scored = churn.with_probability(model, churn.next_period_features(now), "ChurnProb").join(known, "CustomerID", "left")
    columns = ["CustomerID", "Recency", "Frequency", "Monetary", "churned", "split", "CutoffProb", "ChurnProb"]
    return published(scored.select(*columns), "churn_next_90_days")


# --- forecasting -------------------------------------------------------------------


def _filled_saved_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.fill_daily_gaps(_saved_actuals(spark, data_dir), keys=["series"])


def _model_rows(fits: DataFrame) -> DataFrame:
    failed = (F.col("kind") == "model") & (F.col("model_type") == "failed")
    return fits.filter(F.col("kind").isin("fitted", "forecast") | failed).select(
        "series", "ds", "yhat", "yhat_lower", "yhat_upper", F.when(failed, "failed").otherwise(F.col("kind")).alias("kind")
    )


def forecast_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_rows(forecasting.forecast_series(_filled_saved_series(spark, data_dir), mode="seasonal"))


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_rows(forecasting.forecast_series(_filled_saved_series(spark, data_dir), mode="arima"))


def forecast_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.model_summary(_saved_fits(_filled_saved_series(spark, data_dir), "forecast_models"))


def _saved_fits(filled: DataFrame, name: str) -> DataFrame:
    """Forecasts of every series; they are written with the fitted coefficients and the quality of each model."""
    fits = published(forecasting.forecast_series(filled, mode="fallback"), name)
    quality = forecasting.model_summary(fits).groupBy("model_type").agg(
        F.count(F.lit(1)).alias("series"), F.avg("mape").alias("mape"), F.max("training_days").alias("days")
    )
    for row in quality.collect():
        log.info("%s: %s series by %s, %s days at most, mean error %s %%", name, row.series, row.model_type, row.days, row.mape)
    return fits


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the daily forecasts on three past quarters that the models hadn't seen."""
    return forecasting.forecast_backtest(_filled_saved_series(spark, data_dir))


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(forecasting.forecast_table(read_table(spark, data_dir, "forecast_rows")), "forecast_table")


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total daily revenue: actual days, then 90 forecast days (seasonal model, else ARIMA)."""
    daily = timeseries.daily_sales(clean_lines(spark, data_dir)).withColumn("series", F.lit("TOTAL"))
    daily = cut_lineage(daily.select("series", "ds", "y"))
    filled = timeseries.fill_daily_gaps(daily, keys=["series"], target="y")
    fits = _saved_fits(filled, "revenue_models")
    return published(forecasting.published_forecast(daily, fits).drop("series"), "revenue_forecast")


def country_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue 90 days ahead for every customer country, one model per country."""
    daily = timeseries.daily_sales(clean_lines(spark, data_dir), by=["Country"])
    daily = cut_lineage(daily.select(F.col("Country").alias("series"), "ds", "y"))
    filled = timeseries.fill_daily_gaps(daily, keys=["series"], target="y")
    fits = _saved_fits(filled, "country_models")
    return forecasting.published_forecast(daily, fits).withColumnRenamed("series", "Country")


def sku_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 top-revenue products, one model each, spread across the cluster."""
    daily = timeseries.sku_daily_sales(clean_lines(spark, data_dir), top_n=50)
    daily = cut_lineage(daily.select(F.col("StockCode").alias("series"), "ds", "y"))
    filled = timeseries.fill_daily_gaps(daily, keys=["series"], target="y")
    fits = _saved_fits(filled, "sku_models")
    return forecasting.published_forecast(daily, fits).withColumnRenamed("series", "StockCode")


# --- saved tables, models and the full refresh ---------------------------------------


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved customer table as headed CSV and read it back with its schema."""
    folder = fresh_folder(spark, "customer-csv")
    return saved.csv_round_trip(_customers(spark, data_dir), folder)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the scaler, clustering, churn and forecast models, then score with them."""
    customers = _customers(spark, data_dir)
    folder = fresh_folder(spark, "models")
    clustering.CustomerClusters.fit(customers).save(os.path.join(folder, "clusters"))
    rows, trees, _ = _churn_trees(spark, data_dir)
    trees.write().overwrite().save(os.path.join(folder, "churn_trees"))
    _, scaler, logistic = churn.train_logistic(rows)
    scaler.write().overwrite().save(os.path.join(folder, "churn_scaler"))
    logistic.write().overwrite().save(os.path.join(folder, "churn_logistic"))
    fits = forecasting.forecast_series(_filled_saved_series(spark, data_dir), mode="fallback")
    fits.filter(F.col("kind") == "model").write.mode("overwrite").parquet(os.path.join(folder, "forecast_models"))

    clusters = clustering.CustomerClusters.load(spark, os.path.join(folder, "clusters"))
    loaded_trees = GBTClassificationModel.load(os.path.join(folder, "churn_trees"))
    loaded_scaler = StandardScalerModel.load(os.path.join(folder, "churn_scaler"))
    loaded_lr = LogisticRegressionModel.load(os.path.join(folder, "churn_logistic"))
    assembled = churn.assemble(rows, churn.FEATURES)
    tree_prob = loaded_trees.transform(assembled).select(
        "CustomerID", vector_to_array("probability")[1].alias("ChurnProb")
    )
    lr_prob = loaded_lr.transform(loaded_scaler.transform(assembled)).select(
        "CustomerID", vector_to_array("probability")[1].alias("BaselineProb")
    )
    scores = tree_prob.groupBy("CustomerID").agg(F.max("ChurnProb").alias("ChurnProb")).join(
        lr_prob.groupBy("CustomerID").agg(F.max("BaselineProb").alias("BaselineProb")), "CustomerID"
    )
    models_used = spark.read.parquet(os.path.join(folder, "forecast_models")).agg(
        F.count(F.lit(1)).alias("forecast_models")
    )
    return (
        clusters.place(customers.select("CustomerID", "Recency", "Frequency", "Monetary")).groupBy("CustomerID").agg(F.min("Cluster").alias("Cluster"))
        .join(scores, "CustomerID", "left")
        .withColumns(scalar_row(models_used))
    )


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from ingest to inventory into a fresh output folder."""
    return pipeline.nightly_refresh(spark, data_dir, fresh_folder(spark, "refresh"))
