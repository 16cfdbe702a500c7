"""The nightly refresh: every stage in order, from ingest to inventory.

Each stage reads the tables written by the stages before it and writes its own
outputs under one output folder, replacing earlier copies, so every stage
starts from a short lineage and a rerun after a stop resumes cleanly.  Run all
stages, resume from a named stage, or run a single stage.
"""

from __future__ import annotations

import logging
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    churn,
    cleaning,
    clustering,
    forecasting,
    inventory,
    metrics,
    rfm,
    timeseries,
)
from tillroll.sources.tables import read_table
from tillroll.sources.workbooks import stack_sources, write_raw
from tillroll.sources.xlsx import read_workbooks

log = logging.getLogger(__name__)

STAGES = ["ingest", "clean", "rfm", "time_features", "segmentation", "forecast", "churn", "inventory"]


class Refresh:
    """Paths of every stage's outputs under ``out_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str, workbook_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.out = out_dir
        self.workbook_dir = workbook_dir

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str) -> int:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name).count()

    # -- stages -------------------------------------------------------------

    def ingest(self) -> dict[str, int]:
        if self.workbook_dir is not None:
            raw = read_workbooks(self.spark, self.workbook_dir)
        else:
            raw = stack_sources(
                {n: read_table(self.spark, self.data_dir, n) for n in ("invoice_lines", "archive_lines")}
            )
        write_raw(raw, self.path("raw_lines"))
        return {"raw_lines": self.read("raw_lines").count()}

    def clean(self) -> dict[str, int]:
        raw = self.read("raw_lines")
        cleaning.log_audit(cleaning.cleaning_audit(raw))
        return {"clean_lines": self.write(cleaning.clean_transactions(raw), "clean_lines")}

    def rfm(self) -> dict[str, int]:
        table = rfm.rfm_table(self.read("clean_lines"))
        n = self.write(table, "rfm")
        rfm.log_segments(self.read("rfm"))
        return {"rfm": n}

    def time_features(self) -> dict[str, int]:
        tables = timeseries.time_feature_tables(self.read("clean_lines"))
        return {name: self.write(df, name) for name, df in tables.items()}

    def segmentation(self) -> dict[str, int]:
        table = self.read("rfm")
        feats = metrics.cluster_features(table)
        sweep = clustering.kmeans_sweep(feats)
        n_sweep = self.write(sweep, "kmeans_sweep")
        clusters = clustering.CustomerClusters.fit(table)
        # Every run keeps its clusters, so that a table can be traced to the ones it was placed by.
        clusters.save(self.path(f"models/clusters-{time.strftime('%Y%m%dT%H%M%S')}"))
        placed = clusters.place(table).select(*table.columns, "Cluster", "ClusterLabel")
        n = self.write(placed, "rfm_clustered")
        clustering.log_cluster_profile(self.read("rfm_clustered"))
        return {"kmeans_sweep": n_sweep, "rfm_clustered": n}

    def forecast(self) -> dict[str, int]:
        daily = self.read("daily_sales").withColumn("series", F.lit("TOTAL")).select("series", "ds", "y")
        filled = timeseries.fill_daily_gaps(daily, keys=["series"], target="y")
        fits = forecasting.forecast_series(filled, mode="fallback")
        n_fits = self.write(fits, "forecast_fits")
        fits = self.read("forecast_fits")
        published = forecasting.published_forecast(daily, fits).drop("series")
        return {"forecast_fits": n_fits, "forecast": self.write(published, "forecast")}

    def churn(self) -> dict[str, int]:
        table = self.read("rfm").withColumn(
            "Churned", (F.col("Recency") >= churn.CHURN_THRESHOLD_DAYS).cast("int")
        )
        split_rows = churn.stratified_split(churn.churn_features(table))
        n_split = self.write(split_rows, "churn_split")
        split_rows = self.read("churn_split")
        lr_scored, scaler, lr = churn.train_logistic(split_rows)
        scored, model = churn.train_boosted_trees(split_rows)
        model.write().overwrite().save(self.path("models/churn_trees"))
        lr.write().overwrite().save(self.path("models/churn_logistic"))
        scaler.write().overwrite().save(self.path("models/churn_scaler"))
        churn.log_quality("boosted trees", scored)
        churn.log_quality("logistic", lr_scored)
        customers = churn.score_customers(table, model)
        return {"churn_split": n_split, "rfm_with_churn": self.write(customers, "rfm_with_churn")}

    def inventory(self) -> dict[str, int]:
        table = inventory.inventory_table(self.read("clean_lines"))
        n = self.write(inventory.sorted_for_publishing(table), "inventory_metrics")
        inventory.log_tiers(self.read("inventory_metrics"))
        return {"inventory_metrics": n}


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    start: str | None = None,
    only: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Run the stages (all, from ``start``, or ``only`` one); returns one row per table written.

    With ``workbook_dir`` the ingest stage reads the exported workbooks
    themselves instead of sheet rows already stored as Parquet.
    """
    run = Refresh(spark, data_dir, out_dir, workbook_dir)
    if only is not None:
        chosen = [only]
    else:
        first = STAGES.index(start) if start else 0
        chosen = STAGES[first:]
    rows = []
    for stage in chosen:
        t0 = time.time()
        written = getattr(run, stage)()
        seconds = time.time() - t0
        for table, count in written.items():
            rows.append((stage, table, int(count), float(seconds)))
        log.info("stage %s done in %.1fs", stage, seconds)
    return spark.createDataFrame(rows, "stage string, table string, rows bigint, seconds double")

