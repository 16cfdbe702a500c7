"""DuckDB statements that state what the sales series jobs return."""

from tillroll.operators.cleaning_sql import with_clean

_SALES = """round_even(sum(CAST(TotalPrice AS DECIMAL(18,2)))::DOUBLE * 100, 0) / 100 AS y,
       count(DISTINCT Invoice) AS orders, CAST(sum(Quantity) AS BIGINT) AS items"""

# Revenue, invoices and units per day with sales.
DAILY_SALES_SQL = with_clean(f"SELECT Date AS ds, {_SALES} FROM clean GROUP BY Date")

# The same per Monday week.
WEEKLY_SALES_SQL = with_clean(
    f"SELECT CAST(Date - (isodow(Date) - 1) * INTERVAL 1 DAY AS DATE) AS ds, {_SALES} FROM clean GROUP BY 1"
)

# Per country and day.
COUNTRY_DAILY_SALES_SQL = with_clean(
    f"SELECT Country, Date AS ds, {_SALES} FROM clean WHERE Country IS NOT NULL GROUP BY Country, Date"
)

# Daily revenue and units of the 50 products with most revenue.
SKU_DAILY_SALES_SQL = with_clean("""
, top AS (
  SELECT StockCode FROM clean WHERE StockCode IS NOT NULL GROUP BY StockCode
  ORDER BY sum(CAST(TotalPrice AS DECIMAL(18,2))) DESC, StockCode LIMIT 50
)
SELECT StockCode, Date AS ds, sum(CAST(TotalPrice AS DECIMAL(18,2)))::DOUBLE AS y,
       CAST(sum(Quantity) AS BIGINT) AS qty
FROM clean WHERE StockCode IN (SELECT StockCode FROM top) GROUP BY StockCode, Date
""")


def calendar_sql(source: str) -> str:
    return f"""
SELECT *, CAST(isodow(ds) - 1 AS INTEGER) AS day_of_week, CAST(day(ds) AS INTEGER) AS day_of_month,
       CAST(weekofyear(ds) AS INTEGER) AS week_of_year, CAST(month(ds) AS INTEGER) AS month,
       CAST(quarter(ds) AS INTEGER) AS quarter, CAST(year(ds) AS INTEGER) AS year,
       CAST(isodow(ds) >= 6 AS INTEGER) AS is_weekend, CAST(ds = last_day(ds) AS INTEGER) AS is_month_end,
       CAST(month(ds) >= 10 AS INTEGER) AS is_q4
FROM ({source})
"""


# Calendar columns of each sales day.
CALENDAR_FEATURES_SQL = with_clean(calendar_sql("SELECT DISTINCT Date AS ds FROM clean"))


def _rolling(target: str, part: str) -> str:
    cols = []
    for w in (7, 14, 28):
        frame = f"OVER ({part} ORDER BY ds ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
        cols.append(f"round_even((sum(CAST({target} AS DECIMAL(18,2))) {frame})::DOUBLE"
                    f" / count({target}) {frame} * 100, 0) / 100 AS roll_mean_{w}d")
        cols.append(f"round_even(stddev_samp({target}) {frame} * 100, 0) / 100 AS roll_std_{w}d")
        cols.append(f"round_even(max({target}) {frame} * 100, 0) / 100 AS roll_max_{w}d")
    return ",\n       ".join(cols)


def _lags(target: str, part: str) -> str:
    return ", ".join(f"lag({target}, {k}) OVER ({part} ORDER BY ds) AS lag_{k}d" for k in (1, 7, 14, 28))


# The enriched daily table: lags, trailing statistics and calendar columns.
TIME_FEATURES_SQL = with_clean(calendar_sql(f"""
SELECT *, {_lags('y', '')},
       {_rolling('y', '')}
FROM (SELECT Date AS ds, {_SALES} FROM clean GROUP BY Date)
"""))

# Headline figures of the daily series.
DAILY_SALES_SUMMARY_SQL = with_clean(f"""
SELECT avg(y) AS avg_daily_revenue, max(y) AS max_daily_revenue, avg(orders)::DOUBLE AS avg_daily_orders,
       count(*) AS days, min(ds) AS first_day, max(ds) AS last_day
FROM (SELECT Date AS ds, {_SALES} FROM clean GROUP BY Date)
""")

# Observed days of the saved forecast table, valid days only, copies once.
SAVED_ACTUALS_SQL = """
SELECT DISTINCT series, try_strptime(ds, '%Y-%m-%d')::DATE AS ds, y_actual, yhat, yhat_lower, yhat_upper, type
FROM forecast_rows
WHERE type = 'actual' AND regexp_matches(ds, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND try_strptime(ds, '%Y-%m-%d') IS NOT NULL
"""

# Row-counted lags of observed values per series.
LAG_FEATURES_SQL = f"""
SELECT series, ds, y_actual, {_lags('y_actual', 'PARTITION BY series')}
FROM ({SAVED_ACTUALS_SQL})
"""

# Trailing statistics of observed values per series.
ROLLING_FEATURES_SQL = f"""
SELECT series, ds, {_rolling('y_actual', 'PARTITION BY series')}
FROM ({SAVED_ACTUALS_SQL})
"""

# Gap-free daily calendar per series.
FILL_DAILY_GAPS_SQL = f"""
WITH a AS ({SAVED_ACTUALS_SQL}),
cal AS (
  SELECT series, CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds
  FROM a GROUP BY series
)
SELECT c.series, c.ds, coalesce(a.y_actual, 0.0) AS y, CAST(a.y_actual IS NULL AS INTEGER) AS filled
FROM cal c LEFT JOIN a ON c.series = a.series AND c.ds = a.ds
"""
