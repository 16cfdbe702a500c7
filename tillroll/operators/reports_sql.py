"""DuckDB statements that state what the report and lookup jobs return."""

from tillroll.operators.cleaning_sql import with_clean

_REV = "round_even(sum(CAST(TotalPrice AS DECIMAL(18,2)))::DOUBLE * 100, 0) / 100"

# Headline sales figures.
OVERVIEW_KPIS_SQL = with_clean(f"""
SELECT coalesce({_REV}, 0.0) AS revenue, count(DISTINCT Invoice) AS orders,
       count(DISTINCT CustomerID) AS customers, count(DISTINCT StockCode) AS skus,
       count(DISTINCT Country) AS countries
FROM clean
""")

# Sorted filter choices.
FILTER_OPTIONS_SQL = with_clean("""
, o AS (
  SELECT DISTINCT 'year' AS option, CAST(Year AS VARCHAR) AS value, Year::DOUBLE AS num FROM clean
  UNION SELECT DISTINCT 'country', Country, NULL FROM clean WHERE Country IS NOT NULL
  UNION SELECT DISTINCT 'segment', Segment, NULL FROM customer_scores WHERE Segment IS NOT NULL
  UNION SELECT DISTINCT 'tier', risk_tier, NULL FROM sku_inventory WHERE risk_tier IS NOT NULL
)
SELECT option, value, CAST(row_number() OVER (PARTITION BY option ORDER BY num NULLS LAST, value) AS INTEGER)
       AS position
FROM o
""")

# Sales figures over all years and countries.
SALES_KPIS_SQL = with_clean(f"""
SELECT coalesce({_REV}, 0.0) AS revenue, count(DISTINCT Invoice) AS orders,
       (SELECT round_even(avg(t)::DOUBLE * 100, 0) / 100 FROM (
          SELECT sum(CAST(TotalPrice AS DECIMAL(18,2))) AS t FROM clean GROUP BY Invoice)) AS avg_order_value,
       CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS items
FROM clean
""")

# Revenue per calendar month.
MONTHLY_REVENUE_SQL = with_clean(f"SELECT strftime(InvoiceDate, '%Y-%m') AS YearMonth, {_REV} AS revenue FROM clean GROUP BY 1")


def _top(key: str, n: int) -> str:
    return with_clean(f"""
SELECT CAST(row_number() OVER (ORDER BY r DESC, {key}) AS INTEGER) AS rank, {key},
       round_even(r::DOUBLE * 100, 0) / 100 AS revenue
FROM (SELECT {key}, sum(CAST(TotalPrice AS DECIMAL(18,2))) AS r FROM clean WHERE {key} IS NOT NULL
      GROUP BY {key} ORDER BY r DESC, {key} LIMIT {n})
""")


# Ten descriptions with most revenue.
TOP_PRODUCTS_SQL = _top("Description", 10)

# Fifteen countries with most revenue.
TOP_COUNTRIES_SQL = _top("Country", 15)

# Revenue per weekday.
REVENUE_BY_WEEKDAY_SQL = with_clean(f"""
SELECT DayOfWeek, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][DayOfWeek + 1] AS day_name, {_REV} AS revenue
FROM clean GROUP BY DayOfWeek
""")

# Year by month revenue matrix.
SEASONALITY_PIVOT_SQL = with_clean(
    "SELECT Year, "
    + ", ".join(
        f"coalesce(round_even(sum(CAST(TotalPrice AS DECIMAL(18,2))) FILTER (WHERE Month = {m})::DOUBLE * 100, 0)"
        f" / 100, 0.0) AS m{m:02d}"
        for m in range(1, 13)
    )
    + " FROM clean GROUP BY Year"
)

# First 500 lines in time order.
SALES_PREVIEW_SQL = with_clean("""
SELECT * FROM clean
ORDER BY InvoiceDate NULLS LAST, Invoice NULLS LAST, StockCode NULLS LAST, Description NULLS FIRST,
         Quantity NULLS LAST, Price NULLS LAST, CustomerID NULLS LAST, Country NULLS LAST
LIMIT 500
""")

# Customer figures over all segments.
CUSTOMER_KPIS_SQL = """
SELECT count(*) AS customers, avg(Monetary) AS avg_monetary, avg(Recency)::DOUBLE AS avg_recency,
       count(*) FILTER (WHERE ChurnProb >= 0.7) AS high_churn
FROM customer_scores
"""

# Churn scores in thirty bins.
CHURN_HISTOGRAM_SQL = """
SELECT CAST(b AS INTEGER) AS bin, (b - 1) / 30.0 AS lower, b / 30.0 AS upper, count(p) AS customers
FROM range(1, 31) r(b)
LEFT JOIN (SELECT least(floor(ChurnProb * 30) + 1, 30) AS k, ChurnProb AS p
           FROM customer_scores WHERE ChurnProb IS NOT NULL) s ON s.k = r.b
GROUP BY b
"""

# Customers per RFM total.
RFM_TOTAL_HISTOGRAM_SQL = "SELECT RFM_Total, count(*) AS customers FROM customer_scores GROUP BY RFM_Total"

# Twenty highest churn scores, formatted.
TOP_CHURN_RISK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ChurnProb DESC NULLS LAST, CustomerID, Recency) AS INTEGER) AS rank,
       CustomerID, Recency, Frequency, Segment, '£' || format('{:,.2f}', Monetary) AS Monetary,
       format('{:.1f}', ChurnProb * 100) || '%' AS ChurnProb
FROM (SELECT * FROM customer_scores ORDER BY ChurnProb DESC NULLS LAST, CustomerID, Recency LIMIT 20)
"""

# Customers and mean values per segment.
SEGMENT_SUMMARY_SQL = """
SELECT Segment, count(*) AS Customers, round_even(avg(Recency) * 10, 0) / 10 AS Avg_Recency,
       round_even(avg(Frequency) * 10, 0) / 10 AS Avg_Frequency, round_even(avg(Monetary) * 10, 0) / 10 AS Avg_Monetary
FROM customer_scores WHERE Segment IS NOT NULL GROUP BY Segment
"""

_VALID_ROWS = """
SELECT DISTINCT series, try_strptime(ds, '%Y-%m-%d')::DATE AS ds, y_actual, yhat, yhat_lower, yhat_upper, type
FROM forecast_rows
WHERE regexp_matches(ds, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(ds, '%Y-%m-%d') IS NOT NULL
"""

# Per series history length and forecast over 30 days.
FORECAST_KPIS_SQL = f"""
WITH v AS ({_VALID_ROWS}),
k AS (SELECT *, row_number() OVER (PARTITION BY series, type ORDER BY ds, yhat, yhat_lower, yhat_upper, y_actual) AS n FROM v)
SELECT series, count(*) FILTER (WHERE type = 'actual') AS historical_days,
       avg(yhat) FILTER (WHERE type = 'forecast' AND n <= 30) AS avg_forecast,
       max(yhat) FILTER (WHERE type = 'forecast' AND n <= 30) AS peak_forecast,
       count(*) FILTER (WHERE type = 'forecast' AND n <= 30) AS horizon_rows
FROM k GROUP BY series
"""

# Observed revenue per Monday week per series.
WEEKLY_ACTUALS_SQL = f"""
SELECT series, CAST(ds - (isodow(ds) - 1) * INTERVAL 1 DAY AS DATE) AS week, sum(y_actual) AS y_actual
FROM ({_VALID_ROWS}) WHERE type = 'actual' GROUP BY 1, 2
"""

# Inventory headline figures.
INVENTORY_KPIS_SQL = """
SELECT count(*) AS skus, count(*) FILTER (WHERE risk_tier = 'High') AS high_risk,
       avg(reorder_point)::DOUBLE AS avg_reorder_point, avg(safety_stock)::DOUBLE AS avg_safety_stock
FROM sku_inventory
"""

# Products below the 95th percentile of mean demand.
DEMAND_WITHOUT_OUTLIERS_SQL = """
SELECT * FROM sku_inventory
WHERE avg_daily_demand < (SELECT quantile_cont(avg_daily_demand, 0.95) FROM sku_inventory)
"""

# Twenty high-risk products with most demand.
TOP_HIGH_RISK_SKUS_SQL = """
SELECT StockCode, Description, avg_daily_demand, reorder_point FROM sku_inventory WHERE risk_tier = 'High'
ORDER BY avg_daily_demand DESC, StockCode LIMIT 20
"""

# Top 200 products by mean demand, seven columns.
INVENTORY_LISTING_SQL = """
SELECT StockCode, Description, avg_daily_demand, safety_stock, reorder_point, total_sold, risk_tier
FROM sku_inventory ORDER BY avg_daily_demand DESC, StockCode LIMIT 200
"""


def _floor0(c: str) -> str:
    return f"CASE WHEN {c} < 0 THEN 0.0 ELSE {c} END"


# First 30 forecast days per series, floored at zero.
FORECAST_HORIZON_SQL = f"""
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY ds, yhat, yhat_lower, yhat_upper) AS n
  FROM ({_VALID_ROWS}) WHERE type = 'forecast'
)
SELECT series, ds, round_even({_floor0('yhat')} * 100, 0) / 100 AS forecast,
       round_even({_floor0('yhat_lower')} * 100, 0) / 100 AS lower_ci,
       round_even({_floor0('yhat_upper')} * 100, 0) / 100 AS upper_ci,
       round_even(avg({_floor0('yhat')}) OVER (PARTITION BY series) * 100, 0) / 100 AS avg_daily,
       round_even(sum({_floor0('yhat')}) OVER (PARTITION BY series) * 100, 0) / 100 AS total,
       30 AS horizon_days
FROM k WHERE n <= 30
"""

# First 100 customers by id with their key values.
LIST_SEGMENT_CUSTOMERS_SQL = """
WITH top AS (
  SELECT * FROM customer_scores
  ORDER BY CustomerID, Recency, Frequency, Monetary, ChurnProb NULLS FIRST LIMIT 100
)
SELECT CustomerID AS customer_id, coalesce(Segment, 'Unknown') AS segment, Recency AS recency,
       Frequency AS frequency, round_even(Monetary * 100, 0) / 100 AS monetary, RFM_Total AS rfm_total,
       round_even(ChurnProb * 10000, 0) / 10000 AS churn_prob, (SELECT count(*) FROM top) AS total,
       (SELECT list_sort(list(DISTINCT Segment)) FROM customer_scores WHERE Segment IS NOT NULL) AS segments
FROM top
"""

# Fifty products with most demand, with overall counts.
INVENTORY_RISK_QUERY_SQL = """
WITH top AS (SELECT * FROM sku_inventory ORDER BY avg_daily_demand DESC NULLS LAST, StockCode LIMIT 50)
SELECT StockCode AS sku, Description AS description, round_even(avg_daily_demand * 100, 0) / 100 AS avg_daily_demand,
       safety_stock, reorder_point, total_sold::DOUBLE AS total_sold, risk_tier,
       round_even(total_revenue * 100, 0) / 100 AS total_revenue,
       (SELECT count(*) FROM sku_inventory) AS total_skus,
       (SELECT count(*) FILTER (WHERE risk_tier = 'High') FROM sku_inventory) AS high_risk_count,
       (SELECT count(*) FROM top) AS filtered_count
FROM top
"""

# The saved customer table as it is.
LOAD_CUSTOMER_TABLE_SQL = "SELECT * FROM customer_scores"

# The published forecast table: actual rows without predictions, forecast rows floored and rounded.
FORECAST_TABLE_SQL = f"""
SELECT series, ds, CASE WHEN type = 'forecast' THEN NULL ELSE y_actual END AS y_actual,
       CASE WHEN type = 'forecast' THEN round_even({_floor0('yhat')} * 100, 0) / 100 END AS yhat,
       CASE WHEN type = 'forecast' THEN round_even({_floor0('yhat_lower')} * 100, 0) / 100 END AS yhat_lower,
       CASE WHEN type = 'forecast' THEN round_even({_floor0('yhat_upper')} * 100, 0) / 100 END AS yhat_upper,
       type
FROM ({_VALID_ROWS})
"""

# Rows and columns of the cleaned lines and the saved tables.
TABLE_SHAPES_SQL = with_clean("""
SELECT 'clean_transactions' AS "table", count(*) AS rows, 14 AS columns FROM clean
UNION ALL SELECT 'customer_scores', count(*), 16 FROM customer_scores
UNION ALL SELECT 'forecast_rows', count(*), 7 FROM forecast_rows
UNION ALL SELECT 'sku_inventory', count(*), 13 FROM sku_inventory
UNION ALL SELECT 'metric_runs', count(*), 2 FROM metric_runs
""")
