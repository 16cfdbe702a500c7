"""DuckDB statements that state what the inventory jobs return."""

from tillroll.operators.cleaning_sql import with_clean

# Standard normal quantile at the default 95% service level.
Z_95 = 1.6448536269514722

_STATS = """
stats AS (
  SELECT StockCode,
         round_even(avg(q::DOUBLE) * 100, 0) / 100 AS avg_daily_demand,
         round_even(coalesce(stddev_samp(q::DOUBLE), 0.0) * 100, 0) / 100 AS std_daily_demand,
         round_even(max(q)::DOUBLE * 100, 0) / 100 AS max_daily_demand,
         CAST(sum(q) AS BIGINT) AS total_sold, count(*) AS days_with_sales
  FROM (SELECT StockCode, Date, sum(Quantity) AS q FROM clean GROUP BY StockCode, Date)
  GROUP BY StockCode
)
"""

_REORDER = f"""
reorder AS (
  SELECT *, CAST(round_even({Z_95} * std_daily_demand * sqrt(7), 0) AS BIGINT) AS safety_stock,
         CAST(round_even(avg_daily_demand * 7.0, 0) AS BIGINT) AS lead_time_demand
  FROM stats
)
"""

_TIERS = """
tiers AS (
  SELECT r.*, safety_stock + lead_time_demand AS reorder_point,
         CASE WHEN avg_daily_demand >= p75 THEN 'High' WHEN avg_daily_demand >= p50 THEN 'Medium'
              ELSE 'Low' END AS risk_tier
  FROM reorder r, (SELECT quantile_cont(avg_daily_demand, 0.75) AS p75,
                          quantile_cont(avg_daily_demand, 0.5) AS p50 FROM stats)
)
"""

_META = """
meta AS (
  SELECT m.StockCode, m.Description, c.primary_country, m.total_revenue FROM (
    SELECT StockCode,
           arg_min(Description, (InvoiceDate, Invoice, Description)) FILTER (WHERE Description IS NOT NULL)
             AS Description,
           round_even(sum(CAST(TotalPrice AS DECIMAL(18,2)))::DOUBLE * 100, 0) / 100 AS total_revenue
    FROM clean GROUP BY StockCode) m
  LEFT JOIN (
    SELECT StockCode, Country AS primary_country FROM (
      SELECT StockCode, Country,
             row_number() OVER (PARTITION BY StockCode ORDER BY count(*) DESC, Country) AS k
      FROM clean WHERE Country IS NOT NULL GROUP BY StockCode, Country) WHERE k = 1
  ) c ON m.StockCode IS NOT DISTINCT FROM c.StockCode
)
"""

# Daily demand statistics per product.
SKU_DEMAND_STATS_SQL = with_clean(f", {_STATS} SELECT * FROM stats")

# Safety stock, lead-time demand and reorder point per product.
REORDER_POINTS_SQL = with_clean(f""", {_STATS}, {_REORDER}
SELECT StockCode, safety_stock, lead_time_demand, safety_stock + lead_time_demand AS reorder_point FROM reorder
""")

# Demand tier per product.
INVENTORY_RISK_TIERS_SQL = with_clean(f", {_STATS}, {_REORDER}, {_TIERS} SELECT StockCode, avg_daily_demand, risk_tier FROM tiers")

# First description, main country and revenue per product.
SKU_METADATA_SQL = with_clean(f", {_META} SELECT * FROM meta")

# The full inventory table.
INVENTORY_REPORT_SQL = with_clean(f""", {_STATS}, {_REORDER}, {_TIERS}, {_META}
SELECT t.StockCode, avg_daily_demand, std_daily_demand, max_daily_demand, total_sold, days_with_sales,
       safety_stock, lead_time_demand, reorder_point, risk_tier, Description, primary_country, total_revenue
FROM tiers t LEFT JOIN meta m ON t.StockCode IS NOT DISTINCT FROM m.StockCode
""")

# Products per tier of the saved inventory, with an all-tiers row.
INVENTORY_TIER_SUMMARY_SQL = """
SELECT risk_tier, count(*) AS skus, avg(reorder_point)::DOUBLE AS avg_reorder_point,
       max(reorder_point) AS max_reorder_point
FROM sku_inventory GROUP BY ROLLUP (risk_tier)
"""

# How often the reorder point covers seven days of demand.
REORDER_POINT_BACKTEST_SQL = with_clean(f""", {_STATS}, {_REORDER},
daily AS (SELECT StockCode, Date, sum(Quantity) AS q FROM clean GROUP BY StockCode, Date),
calendar AS (
  SELECT StockCode, unnest(generate_series(min(Date), max(Date), INTERVAL 1 DAY))::DATE AS Date
  FROM daily GROUP BY StockCode
), runs AS (
  SELECT c.StockCode, sum(coalesce(q, 0)) OVER w AS units, count(*) OVER w AS days
  FROM calendar c LEFT JOIN daily d ON c.Date = d.Date AND c.StockCode IS NOT DISTINCT FROM d.StockCode
  WINDOW w AS (PARTITION BY c.StockCode ORDER BY c.Date ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)
), counted AS (
  SELECT r.StockCode, safety_stock + lead_time_demand AS reorder_point, count_if(days = 7) AS windows,
         count_if(days = 7 AND units <= safety_stock + lead_time_demand) AS covered_windows,
         CAST(max(CASE WHEN days = 7 THEN units END) AS BIGINT) AS max_window_units
  FROM reorder r JOIN runs ON r.StockCode IS NOT DISTINCT FROM runs.StockCode GROUP BY ALL
)
SELECT StockCode, reorder_point, CAST(windows AS BIGINT) AS windows, CAST(covered_windows AS BIGINT) AS covered_windows,
       max_window_units, covered_windows / nullif(windows, 0) AS service_level,
       CAST(covered_windows / nullif(windows, 0) >= 0.95 AS INTEGER) AS meets_target
FROM counted
""")
