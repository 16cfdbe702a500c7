"""DuckDB statements that state what the customer value jobs return."""

from tillroll.operators.cleaning_sql import CLEAN_TRANSACTIONS_SQL, with_clean

_METRICS = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
per AS (
  SELECT CustomerID, max(InvoiceDate) AS last, count(DISTINCT Invoice) AS Frequency,
         sum(CAST(TotalPrice AS DECIMAL(18,2)))::DOUBLE AS Monetary
  FROM clean GROUP BY CustomerID
),
snap AS (SELECT max(last) + INTERVAL 1 DAY AS s FROM per),
metrics AS (
  SELECT CustomerID,
         CAST(floor((epoch_us(s) - epoch_us(last)) / 86400000000.0) AS BIGINT) AS Recency,
         CAST(Frequency AS BIGINT) AS Frequency, Monetary
  FROM per, snap
)
"""


def _bin(rank: str) -> str:
    return (f"CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * ({rank} - 1) + n - 2) // (n - 1)) END"
            " AS INTEGER)")


_RANKED = """
ranked AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY Recency, CustomerID) AS rr,
         row_number() OVER (ORDER BY Frequency, CustomerID) AS rf,
         row_number() OVER (ORDER BY Monetary, CustomerID) AS rm
  FROM metrics
)
"""

_SCORES = f"""
{_METRICS}, {_RANKED},
scores AS (
  SELECT CustomerID, Recency, Frequency, Monetary,
         CAST(6 - {_bin('rr')} AS INTEGER) AS R_Score, {_bin('rf')} AS F_Score, {_bin('rm')} AS M_Score
  FROM ranked
)
"""

_GRID = """
CASE WHEN R_Score NOT BETWEEN 1 AND 5 OR F_Score NOT BETWEEN 1 AND 5 THEN NULL
     WHEN R_Score >= 4 THEN CASE WHEN F_Score >= 4 THEN 'Champions' WHEN F_Score = 3 THEN 'Loyal Customers'
                                 ELSE 'Recent Customers' END
     WHEN R_Score = 3 THEN CASE WHEN F_Score >= 3 THEN 'Loyal Customers' ELSE 'Potential Loyalists' END
     WHEN R_Score = 2 THEN CASE WHEN F_Score = 1 THEN 'About to Sleep' ELSE 'Customers Needing Attention' END
     ELSE CASE WHEN F_Score >= 4 THEN 'Cant Lose Them' WHEN F_Score = 3 THEN 'At Risk' ELSE 'Hibernating' END
END
"""

_CODE = ("CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Score, "
         "CAST(R_Score + F_Score + M_Score AS INTEGER) AS RFM_Total")

# Recency, frequency and spend per customer.
RFM_METRICS_SQL = _METRICS + "SELECT * FROM metrics"

# Rank-based quintile scores per customer.
RFM_SCORES_SQL = _SCORES + f"SELECT CustomerID, R_Score, F_Score, M_Score, {_CODE} FROM scores"

# Nine-segment names per customer.
RFM_SEGMENTS_SQL = _SCORES + f"SELECT CustomerID, R_Score, F_Score, {_GRID} AS Segment FROM scores"

# The rank-scheme customer table.
RFM_TABLE_SQL = _SCORES + f"""
SELECT CustomerID, Recency, Frequency, Monetary, R_Score, F_Score, M_Score, {_CODE}, {_GRID} AS Segment
FROM scores
"""

_VALUE_SCORES = f"""
{_METRICS}, {_RANKED},
edges AS (
  SELECT quantile_cont(Recency, 0.2) AS e1, quantile_cont(Recency, 0.4) AS e2,
         quantile_cont(Recency, 0.6) AS e3, quantile_cont(Recency, 0.8) AS e4 FROM metrics
),
vscores AS (
  SELECT CustomerID, Recency, Frequency, round_even(Monetary * 100, 0) / 100 AS Monetary,
         CAST(5 - (CASE WHEN e1 < Recency THEN 1 ELSE 0 END + CASE WHEN e2 < Recency THEN 1 ELSE 0 END
                 + CASE WHEN e3 < Recency THEN 1 ELSE 0 END + CASE WHEN e4 < Recency THEN 1 ELSE 0 END)
              AS INTEGER) AS R_Score,
         {_bin('rf')} AS F_Score, {_bin('rm')} AS M_Score
  FROM ranked, edges
)
"""

_COMPACT = """
CASE WHEN R_Score >= 4 AND F_Score >= 4 AND M_Score >= 4 THEN 'Champions'
     WHEN R_Score >= 3 AND F_Score >= 3 THEN 'Loyal'
     WHEN R_Score >= 3 AND F_Score <= 2 THEN 'Potential Loyal'
     WHEN R_Score <= 2 AND F_Score >= 3 THEN 'At-Risk'
     WHEN R_Score <= 2 AND F_Score <= 2 THEN 'Lost'
     ELSE 'Other' END
"""

# Value-based recency scores per customer.
RFM_SCORES_BY_VALUE_SQL = _VALUE_SCORES + f"SELECT CustomerID, R_Score, F_Score, M_Score, {_CODE} FROM vscores"

# Compact segment names per customer.
RFM_SEGMENTS_COMPACT_SQL = _VALUE_SCORES + f"""
SELECT CustomerID, R_Score, F_Score, M_Score, {_COMPACT} AS Segment FROM vscores
"""

_FEATURES = """
features AS (
  SELECT i.CustomerID, round_even(avg(t)::DOUBLE * 100, 0) / 100 AS AvgOrderValue,
         round_even(avg(q::DOUBLE) * 10, 0) / 10 AS AvgItemsPerOrder, any_value(c.Country) AS Country
  FROM (SELECT CustomerID, Invoice, sum(CAST(TotalPrice AS DECIMAL(18,2))) AS t, sum(Quantity) AS q
        FROM clean GROUP BY CustomerID, Invoice) i
  LEFT JOIN (
    SELECT CustomerID, Country FROM (
      SELECT CustomerID, Country, row_number() OVER (PARTITION BY CustomerID ORDER BY count(*) DESC, Country) AS k
      FROM clean WHERE Country IS NOT NULL GROUP BY CustomerID, Country) WHERE k = 1
  ) c ON i.CustomerID = c.CustomerID
  GROUP BY i.CustomerID
)
"""

# Average invoice value, items per invoice and main country per customer.
CUSTOMER_FEATURES_SQL = f"WITH clean AS ({CLEAN_TRANSACTIONS_SQL}), {_FEATURES} SELECT * FROM features"

# The value-scheme customer table.
RFM_TABLE_BY_VALUE_SQL = _VALUE_SCORES + f", {_FEATURES}" + f"""
SELECT v.CustomerID, Recency, Frequency, Monetary, R_Score, F_Score, M_Score, {_CODE},
       {_COMPACT} AS Segment, AvgOrderValue, AvgItemsPerOrder, Country
FROM vscores v LEFT JOIN features f ON v.CustomerID = f.CustomerID
"""

# Customers, share and revenue per main country and segment.
COUNTRY_SEGMENTS_SQL = _SCORES + f", {_FEATURES}" + f"""
, t AS (
  SELECT f.Country, {_GRID} AS Segment, s.Monetary
  FROM scores s LEFT JOIN features f ON s.CustomerID = f.CustomerID
)
SELECT Country, Segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY Country) AS share,
       round_even(sum(CAST(Monetary AS DECIMAL(18,2)))::DOUBLE * 100, 0) / 100 AS revenue
FROM t GROUP BY Country, Segment
"""

# Customers and share per segment of the saved customer table.
SEGMENT_DISTRIBUTION_SQL = """
SELECT Segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM customer_scores WHERE Segment IS NOT NULL GROUP BY Segment
"""

# Headline statistics of the saved customer table.
RFM_SUMMARY_SQL = """
SELECT avg(Recency)::DOUBLE AS mean_recency, quantile_cont(Recency, 0.5)::DOUBLE AS median_recency,
       avg(Frequency)::DOUBLE AS mean_frequency, max(Frequency) AS max_frequency,
       avg(Monetary) AS mean_monetary, max(Monetary) AS max_monetary
FROM customer_scores
"""

# Segment by cluster label churn figures of the saved customer table.
SEGMENT_CHURN_MATRIX_SQL = """
SELECT Segment, ClusterLabel, count(*) AS customers, avg(ChurnProb) AS avg_churn_prob,
       avg(Churned::DOUBLE) AS churn_rate, count(*) FILTER (WHERE ChurnProb >= 0.7) AS high_risk
FROM customer_scores GROUP BY Segment, ClusterLabel
"""

# Active customers and revenue per first month and month since.
COHORT_RETENTION_SQL = with_clean("""
, m AS (
  SELECT CustomerID, date_trunc('month', InvoiceDate)::DATE AS month,
         date_trunc('month', min(InvoiceDate) OVER (PARTITION BY CustomerID))::DATE AS first, TotalPrice FROM clean
), size AS (SELECT first, count(DISTINCT CustomerID) AS n FROM m GROUP BY first),
grid AS (SELECT first, n, unnest(generate_series(first, (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE AS month FROM size)
SELECT strftime(g.first, '%Y-%m') AS cohort, CAST(datediff('month', g.first, g.month) AS INTEGER) AS months_since,
       n AS cohort_size, count(DISTINCT CustomerID) AS active_customers, count(DISTINCT CustomerID) / n AS retention,
       coalesce(sum(CAST(TotalPrice AS DECIMAL(18,2))), 0)::DOUBLE AS revenue
FROM grid g LEFT JOIN m ON m.first = g.first AND m.month = g.month GROUP BY g.first, g.month, n
""")
