"""Jobs leave the tables, models and log lines that later jobs and readers need."""

import glob
import logging
import os

import pytest

from tillroll.operators import churn
from tillroll.plans import jobs
from tillroll.sources.tables import work_root


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def small_trees(monkeypatch):
    monkeypatch.setattr(churn, "TREES", 5)
    monkeypatch.setattr(churn.train_boosted_trees, "__defaults__", (None, 5, churn.SEED))


def last_written(spark, name):
    return spark.read.parquet(max(glob.glob(os.path.join(work_root(spark), "published", name, "*"))))


def test_cleaning_logs_every_rule_and_keeps_the_counts(spark, folder, caplog):
    caplog.set_level(logging.INFO, "tillroll")
    jobs.clean_transactions(spark, folder)
    lines = [r.getMessage() for r in caplog.records if "cleaning step" in r.getMessage()]
    audit = jobs.cleaning_audit(spark, folder).orderBy("step").collect()
    assert len(lines) == len(audit) == 8
    assert all(f"removed {r.rows_removed}, left {r.rows_left}" in line for r, line in zip(audit, lines))


def test_series_tables_are_written(spark, folder):
    rows = jobs.time_features(spark, folder).count()
    assert last_written(spark, "daily_sales").count() == last_written(spark, "daily_enriched").count() == rows
    assert sorted(last_written(spark, "weekly_sales").collect()) == sorted(jobs.weekly_sales(spark, folder).collect())
    assert last_written(spark, "sku_daily_sales").count() == jobs.sku_daily_sales(spark, folder).count()


def test_segments_and_tiers_are_logged(spark, folder, caplog):
    caplog.set_level(logging.INFO, "tillroll")
    jobs.rfm_table_by_value(spark, folder)
    jobs.inventory_report(spark, folder)
    text = caplog.text
    assert "segment Champions" in text and "mean_recency" in text and "tier High" in text


def test_customer_segmentation_writes_the_sweep_and_the_table(spark, folder, caplog):
    caplog.set_level(logging.INFO, "tillroll")
    table = jobs.customer_segmentation(spark, folder)
    assert [r.k for r in last_written(spark, "kmeans_sweep").orderBy("k").collect()] == list(range(2, 11))
    assert last_written(spark, "customer_segments").count() == table.count() == jobs.rfm_metrics(spark, folder).count()
    assert "cluster Champions" in caplog.text and "10 clusters: inertia" in caplog.text


def test_churn_model_reports_both_learners(spark, folder, small_trees, caplog):
    caplog.set_level(logging.INFO, "tillroll")
    rows = jobs.churn_model(spark, folder).collect()
    assert {r.Churned for r in rows} == {0, 1}
    assert all(r.Churned == (r.Recency >= 90) and r.ChurnLabel == (r.ChurnProb >= 0.5) for r in rows)
    for name in ("logistic", "boosted trees"):
        assert f"{name}: test AUC" in caplog.text and f"{name}, macro avg: precision" in caplog.text
    assert "churn rate" in caplog.text
    importance = last_written(spark, "churn_feature_importance").orderBy("rank").collect()
    assert len(importance) == 7 and importance[0].importance >= importance[-1].importance >= 0


def test_saved_score_jobs(spark, folder, small_trees, caplog):
    caplog.set_level(logging.INFO, "tillroll")
    customers = spark.read.parquet(os.path.join(folder, "customer_scores.parquet"))
    scored = jobs.churn_scores(spark, folder)
    assert scored.count() == customers.count() and set(customers.columns) <= set(scored.columns)
    assert scored.filter("ChurnProb NOT BETWEEN 0 AND 1 OR ChurnLabel != CAST(ChurnProb >= 0.5 AS INT)").count() == 0
    assert jobs.churn_logistic(spark, folder).count() == customers.count()
    assert jobs.churn_labels(spark, folder).filter("churned != CAST(Recency >= 90 AS INT)").count() == 0
    assert jobs.churn_feature_importance(spark, folder).count() == 7
    assert "logistic: test AUC" in caplog.text and "churn rate" in caplog.text


def test_forecast_coefficients_are_saved(spark, folder):
    summary = {r.series: r.model_type for r in jobs.forecast_with_fallback(spark, folder).collect()}
    fits = {r.series: r for r in last_written(spark, "forecast_models").filter("kind = 'model'").collect()}
    assert fits.keys() == summary.keys()
    assert all(len(fits[s].params) == {"SARIMA": 4, "ARIMA": 2}[m] for s, m in summary.items() if m != "failed")


def test_metric_history_keeps_its_files(spark, folder):
    before = spark.read.parquet(os.path.join(folder, "metric_runs.parquet"))
    after = jobs.metrics_log_append(spark, folder)
    assert after.count() == before.count() + 1
    assert before.exceptAll(after.select(before.columns)).count() == 0
    assert after.filter(f"timestamp = '{jobs.TRACKING_RUN}'").count() == 1
