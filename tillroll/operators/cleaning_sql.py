"""DuckDB statements that state what the cleaning jobs return.

They read the raw sources registered as views under their table names and are
used by the tests as an independent statement of the rules.
"""

# Raw lines of both sources with normalised header names.
RAW_LINES_SQL = """
SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, CustomerID, Country,
       source_file, sheet_name, row_num, loaded_at
FROM invoice_lines
UNION ALL
SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, UnitPrice AS Price,
       Customer_ID AS CustomerID, Country, source_file, sheet_name, row_num, loaded_at
FROM archive_lines
"""


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


_DEC = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
_WHOLE = "'^[+-]?[0-9]+([.]0*)?$'"
_ISO = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
_US = "'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$'"


def parsed_lines_sql(source: str, extra: str = "") -> str:
    """Rows of ``source`` with the parsing and tidying rule applied."""
    q = strip_sql("Quantity")
    p = strip_sql("Price")
    return f"""
SELECT {strip_sql('Invoice')} AS Invoice,
       upper({strip_sql('StockCode')}) AS StockCode,
       Description,
       CASE WHEN regexp_matches({q}, {_WHOLE}) THEN TRY_CAST(split_part({q}, '.', 1) AS BIGINT) END AS Quantity,
       CASE WHEN regexp_matches(InvoiceDate, {_ISO}) THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_matches(InvoiceDate, {_US}) THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')
       END::TIMESTAMP AS InvoiceDate,
       CASE WHEN regexp_matches({p}, {_DEC}) THEN TRY_CAST({p} AS DOUBLE) END AS Price,
       regexp_replace({strip_sql('CustomerID')}, '\\.0$', '') AS CustomerID,
       {strip_sql('Country')} AS Country,
       source_file, sheet_name, row_num, loaded_at{extra}
FROM ({source})
"""


def _kept_customer(col: str = "CustomerID") -> str:
    return f"({col} IS NOT NULL AND {strip_sql(col)} NOT IN ('', 'nan', 'None'))"


_NOT_CANCELLED = "NOT coalesce(starts_with(Invoice, 'C'), false)"
_VALID_QP = "coalesce(Quantity > 0 AND Price > 0, false)"
_NOT_TEST = "NOT coalesce(StockCode IN ('POST', 'D', 'M', 'BANK CHARGES', 'PADS', 'DOT', 'CRUK'), false)"

_DERIVED = """
SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, CustomerID, Country,
       round_even(CAST(Quantity AS DOUBLE) * Price * 100, 0) / 100 AS TotalPrice,
       CAST(year(InvoiceDate) AS INTEGER) AS Year,
       CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(isodow(InvoiceDate) - 1 AS INTEGER) AS DayOfWeek,
       CAST(hour(InvoiceDate) AS INTEGER) AS Hour,
       CAST(InvoiceDate AS DATE) AS Date
"""

# The cleaned sales lines of both sources.
CLEAN_TRANSACTIONS_SQL = f"""
{_DERIVED}
FROM (
  SELECT DISTINCT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, CustomerID, Country
  FROM ({parsed_lines_sql(f"SELECT * FROM ({RAW_LINES_SQL}) WHERE {_kept_customer()} AND {_NOT_CANCELLED}")})
  WHERE {_VALID_QP} AND {_NOT_TEST}
)
WHERE InvoiceDate IS NOT NULL
"""

# Lines of invoice_lines with a usable customer number.
DROP_MISSING_CUSTOMER_SQL = f"SELECT * FROM invoice_lines WHERE {_kept_customer()}"

# Lines of invoice_lines that are not cancellations.
REMOVE_CANCELLATIONS_SQL = f"SELECT * FROM invoice_lines WHERE {_NOT_CANCELLED}"

# Parsed and tidied invoice_lines.
FIX_DTYPES_SQL = parsed_lines_sql("SELECT * FROM invoice_lines")

# Parsed lines with positive quantity and price.
REMOVE_INVALID_QUANTITIES_SQL = f"SELECT * FROM ({FIX_DTYPES_SQL}) WHERE {_VALID_QP}"

# Parsed lines without non-product codes.
REMOVE_TEST_SKUS_SQL = f"SELECT * FROM ({FIX_DTYPES_SQL}) WHERE {_NOT_TEST}"

# Distinct business rows of invoice_lines, as text.
DROP_DUPLICATES_SQL = """
SELECT DISTINCT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, CustomerID, Country
FROM invoice_lines
"""

# Parsed lines with a date, quantity and price.
DROP_REMAINING_NULLS_SQL = f"""
SELECT * FROM ({FIX_DTYPES_SQL})
WHERE InvoiceDate IS NOT NULL AND Quantity IS NOT NULL AND Price IS NOT NULL
"""

# Parsed complete lines with totals and calendar parts.
ADD_DERIVED_COLUMNS_SQL = f"""
SELECT *, round_even(CAST(Quantity AS DOUBLE) * Price * 100, 0) / 100 AS TotalPrice,
       CAST(year(InvoiceDate) AS INTEGER) AS Year,
       CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(isodow(InvoiceDate) - 1 AS INTEGER) AS DayOfWeek,
       CAST(hour(InvoiceDate) AS INTEGER) AS Hour,
       CAST(InvoiceDate AS DATE) AS Date
FROM ({DROP_REMAINING_NULLS_SQL})
"""

# Stacked raw lines of both sources.
INGEST_WORKBOOKS_SQL = RAW_LINES_SQL

_TAGGED = f"""
SELECT *, CASE WHEN NOT {_kept_customer()} THEN 1 WHEN NOT {_NOT_CANCELLED} THEN 2 END AS f12
FROM ({RAW_LINES_SQL})
"""

# Rows removed and left by each cleaning rule.
CLEANING_AUDIT_SQL = f"""
WITH t AS (
  SELECT *, coalesce(f12, CASE WHEN NOT {_VALID_QP} THEN 4 WHEN NOT {_NOT_TEST} THEN 5 END) AS f
  FROM ({parsed_lines_sql(_TAGGED, ', f12')})
), c AS (
  SELECT count(*) AS n0, count_if(f = 1) AS r1, count_if(f = 2) AS r2, count_if(f = 4) AS r4,
         count_if(f = 5) AS r5 FROM t
), d AS (
  SELECT count(*) AS n6, count_if(InvoiceDate IS NULL) AS r7 FROM (
    SELECT DISTINCT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, CustomerID, Country
    FROM t WHERE f IS NULL)
), l AS (
  SELECT n0 AS l0, n0 - r1 AS l1, n0 - r1 - r2 AS l2, n0 - r1 - r2 - r4 AS l4,
         n0 - r1 - r2 - r4 - r5 AS l5, n6 AS l6, n6 - r7 AS l7 FROM c, d
)
SELECT * FROM (
  SELECT 0 AS step, 'input' AS rule, 0 AS rows_removed, l0 AS rows_left FROM l
  UNION ALL SELECT 1, 'drop_missing_customer', l0 - l1, l1 FROM l
  UNION ALL SELECT 2, 'remove_cancellations', l1 - l2, l2 FROM l
  UNION ALL SELECT 3, 'fix_dtypes', 0, l2 FROM l
  UNION ALL SELECT 4, 'remove_invalid_quantities', l2 - l4, l4 FROM l
  UNION ALL SELECT 5, 'remove_test_skus', l4 - l5, l5 FROM l
  UNION ALL SELECT 6, 'drop_duplicates', l5 - l6, l6 FROM l
  UNION ALL SELECT 7, 'drop_remaining_nulls', l6 - l7, l7 FROM l
)
"""


def with_clean(body: str) -> str:
    """Prefix a statement over ``clean`` with the cleaned lines as a common table."""
    return f"WITH clean AS ({CLEAN_TRANSACTIONS_SQL})\n{body}"


# One-row summary of the cleaned lines.
DATA_QUALITY_REPORT_SQL = with_clean("""
SELECT count(*) AS total_rows,
       count(DISTINCT CustomerID) AS unique_customers,
       count(DISTINCT Invoice) AS unique_invoices,
       count(DISTINCT StockCode) AS unique_skus,
       count(DISTINCT Country) AS unique_countries,
       min(InvoiceDate) AS first_date, max(InvoiceDate) AS last_date,
       round_even(sum(CAST(TotalPrice AS DECIMAL(18,2)))::DOUBLE * 100, 0) / 100 AS total_revenue,
       (SELECT round_even(avg(t)::DOUBLE * 100, 0) / 100 FROM (
          SELECT sum(CAST(TotalPrice AS DECIMAL(18,2))) AS t FROM clean GROUP BY Invoice)) AS avg_order_value,
       CAST(count_if(Invoice IS NULL) + count_if(StockCode IS NULL) + count_if(Description IS NULL)
          + count_if(Quantity IS NULL) + count_if(InvoiceDate IS NULL) + count_if(Price IS NULL)
          + count_if(CustomerID IS NULL) + count_if(Country IS NULL) + count_if(TotalPrice IS NULL)
          + count_if(Year IS NULL) + count_if(Month IS NULL) + count_if(DayOfWeek IS NULL)
          + count_if(Hour IS NULL) + count_if(Date IS NULL) AS BIGINT) AS null_cells
FROM clean
""")


# Distinct returns: lines of cancelled invoices with a negative quantity.
RETURNS_SQL = f"""
{_DERIVED}
FROM (
  SELECT DISTINCT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, CustomerID, Country
  FROM ({parsed_lines_sql(f"SELECT * FROM ({RAW_LINES_SQL}) WHERE {_kept_customer()}")})
  WHERE starts_with(Invoice, 'C') AND Quantity < 0 AND Price > 0 AND {_NOT_TEST} AND InvoiceDate IS NOT NULL
)
"""

# Units and revenue sold, returned and left over per product.
RETURNS_REPORT_SQL = with_clean(f"""
, back AS ({RETURNS_SQL}), s AS (
  SELECT StockCode, sum(Quantity) AS q, sum(CAST(TotalPrice AS DECIMAL(18,2))) AS v FROM clean GROUP BY StockCode
), r AS (
  SELECT StockCode, -sum(Quantity) AS q, -sum(CAST(TotalPrice AS DECIMAL(18,2))) AS v,
         count(DISTINCT CustomerID) AS c FROM back GROUP BY StockCode
)
SELECT coalesce(s.StockCode, r.StockCode) AS StockCode, CAST(coalesce(s.q, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(r.q, 0) AS BIGINT) AS units_returned, CAST(coalesce(r.q, 0) AS BIGINT) / CAST(s.q AS BIGINT) AS return_rate,
       coalesce(s.v, 0)::DOUBLE AS gross_revenue, coalesce(r.v, 0)::DOUBLE AS returned_value,
       (coalesce(s.v, 0) - coalesce(r.v, 0))::DOUBLE AS net_revenue, coalesce(r.c, 0) AS returning_customers
FROM s FULL JOIN r ON s.StockCode IS NOT DISTINCT FROM r.StockCode
""")
