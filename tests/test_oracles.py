"""Every job with an exact definition is compared with its DuckDB statement.

The statements live beside the jobs in the library; they read the same
Parquet tables registered as views under their table names.
"""

import os

import pytest

from tests.oracle import assert_same, duck
from tillroll.operators import baskets_sql, cleaning_sql, inventory_sql, metrics_sql, reports_sql, rfm_sql, timeseries_sql
from tillroll.plans import jobs

PAIRS = {
    "ingest_workbooks": cleaning_sql.INGEST_WORKBOOKS_SQL,
    "drop_missing_customer": cleaning_sql.DROP_MISSING_CUSTOMER_SQL,
    "remove_cancellations": cleaning_sql.REMOVE_CANCELLATIONS_SQL,
    "fix_dtypes": cleaning_sql.FIX_DTYPES_SQL,
    "remove_invalid_quantities": cleaning_sql.REMOVE_INVALID_QUANTITIES_SQL,
    "remove_test_skus": cleaning_sql.REMOVE_TEST_SKUS_SQL,
    "drop_duplicates": cleaning_sql.DROP_DUPLICATES_SQL,
    "drop_remaining_nulls": cleaning_sql.DROP_REMAINING_NULLS_SQL,
    "add_derived_columns": cleaning_sql.ADD_DERIVED_COLUMNS_SQL,
    "clean_transactions": cleaning_sql.CLEAN_TRANSACTIONS_SQL,
    "cleaning_audit": cleaning_sql.CLEANING_AUDIT_SQL,
    "data_quality_report": cleaning_sql.DATA_QUALITY_REPORT_SQL,
    "rfm_metrics": rfm_sql.RFM_METRICS_SQL,
    "rfm_scores": rfm_sql.RFM_SCORES_SQL,
    "rfm_scores_by_value": rfm_sql.RFM_SCORES_BY_VALUE_SQL,
    "rfm_segments": rfm_sql.RFM_SEGMENTS_SQL,
    "rfm_segments_compact": rfm_sql.RFM_SEGMENTS_COMPACT_SQL,
    "customer_features": rfm_sql.CUSTOMER_FEATURES_SQL,
    "rfm_table": rfm_sql.RFM_TABLE_SQL,
    "rfm_table_by_value": rfm_sql.RFM_TABLE_BY_VALUE_SQL,
    "country_segments": rfm_sql.COUNTRY_SEGMENTS_SQL,
    "segment_distribution": rfm_sql.SEGMENT_DISTRIBUTION_SQL,
    "rfm_summary": rfm_sql.RFM_SUMMARY_SQL,
    "segment_churn_matrix": rfm_sql.SEGMENT_CHURN_MATRIX_SQL,
    "daily_sales": timeseries_sql.DAILY_SALES_SQL,
    "weekly_sales": timeseries_sql.WEEKLY_SALES_SQL,
    "sku_daily_sales": timeseries_sql.SKU_DAILY_SALES_SQL,
    "country_daily_sales": timeseries_sql.COUNTRY_DAILY_SALES_SQL,
    "calendar_features": timeseries_sql.CALENDAR_FEATURES_SQL,
    "time_features": timeseries_sql.TIME_FEATURES_SQL,
    "daily_sales_summary": timeseries_sql.DAILY_SALES_SUMMARY_SQL,
    "lag_features": timeseries_sql.LAG_FEATURES_SQL,
    "rolling_features": timeseries_sql.ROLLING_FEATURES_SQL,
    "fill_daily_gaps": timeseries_sql.FILL_DAILY_GAPS_SQL,
    "sku_demand_stats": inventory_sql.SKU_DEMAND_STATS_SQL,
    "reorder_points": inventory_sql.REORDER_POINTS_SQL,
    "inventory_risk_tiers": inventory_sql.INVENTORY_RISK_TIERS_SQL,
    "sku_metadata": inventory_sql.SKU_METADATA_SQL,
    "inventory_report": inventory_sql.INVENTORY_REPORT_SQL,
    "inventory_tier_summary": inventory_sql.INVENTORY_TIER_SUMMARY_SQL,
    "overview_kpis": reports_sql.OVERVIEW_KPIS_SQL,
    "filter_options": reports_sql.FILTER_OPTIONS_SQL,
    "sales_kpis": reports_sql.SALES_KPIS_SQL,
    "monthly_revenue": reports_sql.MONTHLY_REVENUE_SQL,
    "top_products": reports_sql.TOP_PRODUCTS_SQL,
    "top_countries": reports_sql.TOP_COUNTRIES_SQL,
    "revenue_by_weekday": reports_sql.REVENUE_BY_WEEKDAY_SQL,
    "seasonality_pivot": reports_sql.SEASONALITY_PIVOT_SQL,
    "sales_preview": reports_sql.SALES_PREVIEW_SQL,
    "customer_kpis": reports_sql.CUSTOMER_KPIS_SQL,
    "churn_histogram": reports_sql.CHURN_HISTOGRAM_SQL,
    "rfm_total_histogram": reports_sql.RFM_TOTAL_HISTOGRAM_SQL,
    "top_churn_risk": reports_sql.TOP_CHURN_RISK_SQL,
    "segment_summary": reports_sql.SEGMENT_SUMMARY_SQL,
    "forecast_kpis": reports_sql.FORECAST_KPIS_SQL,
    "weekly_actuals": reports_sql.WEEKLY_ACTUALS_SQL,
    "inventory_kpis": reports_sql.INVENTORY_KPIS_SQL,
    "demand_without_outliers": reports_sql.DEMAND_WITHOUT_OUTLIERS_SQL,
    "top_high_risk_skus": reports_sql.TOP_HIGH_RISK_SKUS_SQL,
    "inventory_listing": reports_sql.INVENTORY_LISTING_SQL,
    "forecast_horizon": reports_sql.FORECAST_HORIZON_SQL,
    "list_segment_customers": reports_sql.LIST_SEGMENT_CUSTOMERS_SQL,
    "inventory_risk_query": reports_sql.INVENTORY_RISK_QUERY_SQL,
    "load_customer_table": reports_sql.LOAD_CUSTOMER_TABLE_SQL,
    "csv_export": reports_sql.LOAD_CUSTOMER_TABLE_SQL,
    "roc_auc": metrics_sql.ROC_AUC_SQL,
    "classification_report": metrics_sql.CLASSIFICATION_REPORT_SQL,
    "mape": metrics_sql.MAPE_SQL,
    "cluster_features": metrics_sql.CLUSTER_FEATURES_SQL,
    "silhouette": metrics_sql.SILHOUETTE_SQL,
    "label_clusters": metrics_sql.LABEL_CLUSTERS_SQL,
    "cluster_summary": metrics_sql.CLUSTER_SUMMARY_SQL,
    "reference_current_split": metrics_sql.REFERENCE_CURRENT_SPLIT_SQL,
    "monitored_columns": metrics_sql.MONITORED_COLUMNS_SQL,
    "data_quality_profile": metrics_sql.DATA_QUALITY_PROFILE_SQL,
    "classification_performance": metrics_sql.CLASSIFICATION_PERFORMANCE_SQL,
    "tracked_auc": metrics_sql.TRACKED_AUC_SQL,
    "tracked_mape": metrics_sql.TRACKED_MAPE_SQL,
    "tracked_silhouette": metrics_sql.TRACKED_SILHOUETTE_SQL,
    "metric_targets": metrics_sql.METRIC_TARGETS_SQL,
    "forecast_table": reports_sql.FORECAST_TABLE_SQL,
    "table_shapes": reports_sql.TABLE_SHAPES_SQL,
    "product_affinities": baskets_sql.PRODUCT_AFFINITIES_SQL,
    "product_recommendations": baskets_sql.PRODUCT_RECOMMENDATIONS_SQL,
    "returns_report": cleaning_sql.RETURNS_REPORT_SQL,
    "reorder_point_backtest": inventory_sql.REORDER_POINT_BACKTEST_SQL,
    "cohort_retention": rfm_sql.COHORT_RETENTION_SQL,
    "churn_labels": metrics_sql.CHURN_LABELS_SQL,
    "churn_features": metrics_sql.CHURN_FEATURES_SQL,
    "performance_tracking": metrics_sql.PERFORMANCE_TRACKING_SQL,
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    out = {}
    for f in FOLDERS:
        path = os.path.join(data_root, f)
        if os.path.isdir(path):
            out[f] = (path, duck(path))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_statement(spark, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    path, con = connections[folder]
    assert_same(getattr(jobs, name)(spark, path), con, PAIRS[name])
