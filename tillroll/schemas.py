"""Declared schemas of the tables the jobs read and write.

Saved tables are always read with these schemas, never inferred, so that
customer ids and score codes keep their text form across every hop.
"""

from __future__ import annotations

from pyspark.sql import types as T

BUSINESS_COLUMNS = [
    "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
    "CustomerID", "Country",
]
SOURCE_COLUMNS = ["source_file", "sheet_name", "row_num", "loaded_at"]

RAW_LINES = T.StructType(
    [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CLEAN_COLUMNS = BUSINESS_COLUMNS + ["TotalPrice", "Year", "Month", "DayOfWeek", "Hour", "Date"]

CUSTOMER_SCORES = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Recency", T.LongType()),
        T.StructField("Frequency", T.LongType()),
        T.StructField("Monetary", T.DoubleType()),
        T.StructField("R_Score", T.IntegerType()),
        T.StructField("F_Score", T.IntegerType()),
        T.StructField("M_Score", T.IntegerType()),
        T.StructField("RFM_Score", T.StringType()),
        T.StructField("RFM_Total", T.IntegerType()),
        T.StructField("Segment", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Churned", T.IntegerType()),
        T.StructField("ChurnProb", T.DoubleType()),
        T.StructField("ChurnLabel", T.IntegerType()),
        T.StructField("Cluster", T.IntegerType()),
        T.StructField("ClusterLabel", T.StringType()),
    ]
)

FORECAST_ROWS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("ds", T.StringType()),
        T.StructField("y_actual", T.DoubleType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()),
        T.StructField("type", T.StringType()),
    ]
)

SKU_INVENTORY = T.StructType(
    [
        T.StructField("StockCode", T.StringType()),
        T.StructField("avg_daily_demand", T.DoubleType()),
        T.StructField("std_daily_demand", T.DoubleType()),
        T.StructField("max_daily_demand", T.DoubleType()),
        T.StructField("total_sold", T.LongType()),
        T.StructField("days_with_sales", T.LongType()),
        T.StructField("safety_stock", T.LongType()),
        T.StructField("lead_time_demand", T.LongType()),
        T.StructField("reorder_point", T.LongType()),
        T.StructField("risk_tier", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("primary_country", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)

METRIC = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

METRIC_RUNS = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("metrics", T.ArrayType(METRIC)),
    ]
)
