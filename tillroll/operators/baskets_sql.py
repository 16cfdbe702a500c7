"""DuckDB statements that state what the basket jobs return."""

from tillroll.operators.cleaning_sql import with_clean

_PAIRS = """
, item AS (SELECT DISTINCT Invoice, StockCode FROM clean WHERE StockCode IS NOT NULL),
n AS (SELECT StockCode, count(*) AS n FROM item GROUP BY StockCode),
total AS (SELECT count(DISTINCT Invoice) AS t FROM item),
pair AS (
  SELECT x.StockCode AS a, y.StockCode AS b, count(*) AS shared
  FROM item x JOIN item y ON x.Invoice = y.Invoice AND x.StockCode < y.StockCode
  GROUP BY ALL HAVING count(*) >= 5
), full_pair AS (
  SELECT a, b, shared, na.n AS na, nb.n AS nb, t
  FROM pair JOIN n na ON na.StockCode = a JOIN n nb ON nb.StockCode = b, total
)
"""

# Pairs of products in five baskets or more.
PRODUCT_AFFINITIES_SQL = with_clean(f"""{_PAIRS}
SELECT a AS product_a, b AS product_b, shared AS baskets, shared / t AS support, shared / na AS confidence_ab,
       shared / nb AS confidence_ba, (shared / t) / ((na / t) * (nb / t)) AS lift
FROM full_pair
""")

# Ten products for each customer that go with those it has bought.
PRODUCT_RECOMMENDATIONS_SQL = with_clean(f"""{_PAIRS}
, directed AS (
  SELECT a AS had, b AS other, shared / na AS share FROM full_pair WHERE shared * t > na * nb
  UNION ALL SELECT b, a, shared / nb FROM full_pair WHERE shared * t > na * nb
), bought AS (SELECT DISTINCT CustomerID, StockCode FROM clean WHERE StockCode IS NOT NULL),
reason AS (
  SELECT CustomerID, other, had, share,
         row_number() OVER (PARTITION BY CustomerID, other ORDER BY share DESC, had) AS r
  FROM bought JOIN directed ON had = StockCode
)
SELECT CustomerID, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY share DESC, other) AS INTEGER) AS rank,
       other AS StockCode, had AS because_of, share AS confidence
FROM reason WHERE r = 1 AND (CustomerID, other) NOT IN (SELECT (CustomerID, StockCode) FROM bought)
QUALIFY rank <= 10
""")
