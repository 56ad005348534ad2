"""The jobs' results stated as plain SQL (DuckDB dialect) over the input
tables ``invoice_lines``, ``invoice_lines_next``, ``known_customers`` and
``known_products``.  The tests run these in DuckDB and compare them with the
DataFrame plans; nothing in the library executes them.

``CHAIN`` holds the common steps as CTEs, each named for the table it
builds; every query below starts with it.
"""

from __future__ import annotations

_KEY_ORDER = (
    "invoicedate NULLS LAST, invoiceno NULLS LAST, stockcode NULLS LAST, quantity NULLS LAST, "
    "unitprice NULLS LAST, description NULLS LAST, customerid NULLS LAST, country NULLS LAST"
)


def _keyed(source: str, start: str) -> str:
    return f"""
SELECT CAST({start} - 1 + row_number() OVER (ORDER BY {_KEY_ORDER}) AS BIGINT) AS transaction_id, *
FROM (
  SELECT InvoiceNo AS invoiceno, StockCode AS stockcode, Description AS description,
         Quantity AS quantity,
         CAST(strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS invoicedate,
         UnitPrice AS unitprice, CAST(trunc(CustomerID) AS INTEGER) AS customerid,
         Country AS country
  FROM {source}
  WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID)
)"""


def chain(source: str = "invoice_lines", start: str = "5000", p: str = "", with_clause: bool = True) -> str:
    """The common steps as CTEs; ``p`` prefixes every CTE name."""
    head = "WITH" if with_clause else ","
    return head + f"""
{p}keyed AS ({_keyed(source, start)}),
{p}clean AS (SELECT * FROM {p}keyed WHERE quantity > 0 AND unitprice > 0),
{p}returns AS (SELECT * FROM {p}keyed WHERE quantity < 0),
{p}customers AS (
  SELECT customerid, country FROM (
    SELECT customerid, country,
           row_number() OVER (PARTITION BY customerid ORDER BY transaction_id) AS rn
    FROM {p}clean WHERE customerid IS NOT NULL) WHERE rn = 1),
{p}products AS (
  SELECT stockcode, description, unitprice FROM (
    SELECT stockcode, description, unitprice,
           row_number() OVER (PARTITION BY stockcode
                              ORDER BY invoicedate DESC NULLS FIRST, transaction_id DESC) AS rn
    FROM {p}clean WHERE stockcode IS NOT NULL) WHERE rn = 1),
{p}orders AS (
  SELECT invoiceno, invoicedate, customerid FROM (
    SELECT invoiceno, invoicedate, customerid,
           row_number() OVER (PARTITION BY invoiceno ORDER BY transaction_id) AS rn
    FROM {p}clean) WHERE rn = 1),
{p}order_items AS (SELECT transaction_id, invoiceno, stockcode, quantity FROM {p}clean),
{p}orders_by_time AS (
  SELECT invoiceno, invoicedate, customerid,
         CASE WHEN invoicedate >= TIMESTAMP '2010-12-01' AND invoicedate < TIMESTAMP '2011-01-01' THEN '2010_12'
              WHEN invoicedate >= TIMESTAMP '2011-01-01' AND invoicedate < TIMESTAMP '2011-07-01' THEN '2011_h1'
              WHEN invoicedate >= TIMESTAMP '2011-07-01' AND invoicedate < TIMESTAMP '2012-01-01' THEN '2011_h2'
         END AS period
  FROM (
    SELECT invoiceno, invoicedate, customerid,
           row_number() OVER (PARTITION BY invoiceno, invoicedate ORDER BY transaction_id) AS rn
    FROM {p}clean) WHERE rn = 1),
{p}order_items_dated AS (
  SELECT transaction_id, invoiceno, invoicedate, stockcode, quantity FROM {p}clean WHERE quantity <> 0),
{p}dim_customer AS (SELECT customerid, country FROM {p}customers),
{p}dim_product AS (SELECT stockcode, description, unitprice FROM {p}products),
{p}dim_date AS (
  SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
         CAST(quarter(date_id) AS INTEGER) AS quarter, rpad(dayname(date_id), 9, ' ') AS day_of_week
  FROM (SELECT DISTINCT CAST(invoicedate AS DATE) AS date_id FROM {p}orders))
"""


CHAIN = chain()

_RAW = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"
_KEYED = "transaction_id, invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country"


KEYED_ROWS_SQL = CHAIN + f"SELECT {_KEYED} FROM keyed"
CLEAN_ROWS_SQL = CHAIN + f"SELECT {_KEYED} FROM clean"
RETURN_ROWS_SQL = CHAIN + f"SELECT {_KEYED} FROM returns"
DISCARDED_ROWS_SQL = CHAIN + f"""
SELECT {_KEYED} FROM keyed WHERE NOT coalesce(quantity > 0 AND unitprice > 0, false)
  AND NOT coalesce(quantity < 0, false)"""
NONZERO_QUANTITY_SQL = CHAIN + f"SELECT {_KEYED} FROM keyed WHERE quantity <> 0"
PREVIEW_ROWS_SQL = CHAIN + f"SELECT {_KEYED} FROM keyed ORDER BY transaction_id LIMIT 10"
MAX_KEY_SQL = CHAIN + "SELECT CAST(max(transaction_id) AS BIGINT) AS max_transaction_id FROM clean"

REJECTED_ROWS_SQL = f"SELECT {_RAW} FROM invoice_lines WHERE CustomerID IS NULL OR isnan(CustomerID)"
ROWS_WITH_CUSTOMER_SQL = f"SELECT {_RAW} FROM invoice_lines WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID)"
LOWERCASE_COLUMNS_SQL = """
SELECT InvoiceNo AS invoiceno, StockCode AS stockcode, Description AS description, Quantity AS quantity,
       InvoiceDate AS invoicedate, UnitPrice AS unitprice, CustomerID AS customerid, Country AS country
FROM invoice_lines"""
INVOICE_LINES_SQL = f"SELECT {_RAW} FROM invoice_lines"
REJECTED_BOTH_EXPORTS_SQL = f"""
SELECT {_RAW} FROM invoice_lines WHERE CustomerID IS NULL OR isnan(CustomerID)
UNION ALL
SELECT {_RAW} FROM invoice_lines_next WHERE CustomerID IS NULL OR isnan(CustomerID)"""

CAST_CUSTOMER_ID_SQL = """
SELECT DISTINCT CustomerID AS customer_id_raw, CAST(trunc(CustomerID) AS INTEGER) AS customerid
FROM invoice_lines WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID)"""

PARSE_TIMESTAMP_SQL = """
SELECT DISTINCT InvoiceDate AS invoice_date_text,
       CAST(strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS invoicedate
FROM invoice_lines WHERE InvoiceDate IS NOT NULL"""

LOAD_CUSTOMERS_SQL = CHAIN + "SELECT customerid, country FROM customers"
LOAD_PRODUCTS_SQL = CHAIN + "SELECT stockcode, description, unitprice FROM products"
LOAD_ORDERS_SQL = CHAIN + "SELECT invoiceno, invoicedate, customerid FROM orders"
LOAD_ORDER_ITEMS_SQL = CHAIN + "SELECT transaction_id, invoiceno, stockcode, quantity FROM order_items"
LOAD_ORDERS_PARTITIONED_SQL = CHAIN + "SELECT invoiceno, invoicedate, customerid, period FROM orders_by_time"
LOAD_ORDER_ITEMS_DATED_SQL = CHAIN + (
    "SELECT transaction_id, invoiceno, invoicedate, stockcode, quantity FROM order_items_dated"
)
DIM_CUSTOMER_SQL = CHAIN + "SELECT customerid, country FROM dim_customer"
DIM_PRODUCT_SQL = CHAIN + "SELECT stockcode, description, unitprice FROM dim_product"
DIM_DATE_SQL = CHAIN + "SELECT date_id, year, month, quarter, day_of_week FROM dim_date"
SORTED_DATES_SQL = CHAIN + (
    "SELECT date_id, year, month, quarter, day_of_week FROM dim_date "
    "ORDER BY year NULLS LAST, month NULLS LAST, date_id NULLS LAST"
)

DISTINCT_ORDER_HEADERS_SQL = CHAIN + "SELECT DISTINCT invoiceno, invoicedate, customerid FROM clean"

CHECK_PRIMARY_KEY_SQL = CHAIN + """
SELECT invoiceno, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT DISTINCT invoiceno, invoicedate, customerid FROM clean)
GROUP BY invoiceno HAVING invoiceno IS NULL OR count(*) > 1"""

CHECK_FOREIGN_KEY_SQL = CHAIN + """
SELECT c.transaction_id, c.stockcode FROM clean c
WHERE c.stockcode IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known_products p WHERE p.stockcode = c.stockcode)"""

CHECK_PREDICATE_SQL = CHAIN + """
SELECT transaction_id, 'unitprice >= 0' AS rule FROM keyed WHERE unitprice < 0
UNION ALL
SELECT transaction_id, 'quantity >= 0' AS rule FROM keyed WHERE quantity < 0"""

CHECK_COLUMN_TYPES_SQL = """
SELECT 'InvoiceNo' AS column_name, InvoiceNo AS bad_value FROM invoice_lines WHERE length(InvoiceNo) > 50
UNION ALL
SELECT 'StockCode', StockCode FROM invoice_lines WHERE length(StockCode) > 50
UNION ALL
SELECT 'Country', Country FROM invoice_lines WHERE length(Country) > 100
UNION ALL
SELECT 'CustomerID', CAST(CustomerID AS VARCHAR) FROM invoice_lines
WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID) AND (CustomerID <> trunc(CustomerID)
      OR CustomerID < -2147483648 OR CustomerID > 2147483647)"""

CUSTOMERS_WITH_TWO_COUNTRIES_SQL = CHAIN + """
SELECT g.customerid, g.countries, c.country AS kept_country
FROM (SELECT customerid,
             CAST(count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS countries
      FROM clean WHERE customerid IS NOT NULL GROUP BY customerid) g
JOIN customers c ON g.customerid = c.customerid
WHERE g.countries > 1"""

PRODUCTS_WITH_CONFLICTING_LATEST_SQL = CHAIN + """
, latest AS (
  SELECT stockcode, description, unitprice, transaction_id FROM (
    SELECT *, rank() OVER (PARTITION BY stockcode ORDER BY invoicedate DESC NULLS FIRST) AS rk
    FROM clean WHERE stockcode IS NOT NULL) WHERE rk = 1)
SELECT l.stockcode, CAST(count(*) AS BIGINT) AS rows_at_latest,
       p.description AS kept_description, p.unitprice AS kept_unitprice
FROM latest l JOIN products p ON l.stockcode = p.stockcode
GROUP BY l.stockcode, p.description, p.unitprice
HAVING count(DISTINCT l.description) + max(CASE WHEN l.description IS NULL THEN 1 ELSE 0 END) > 1
    OR count(DISTINCT l.unitprice) + max(CASE WHEN l.unitprice IS NULL THEN 1 ELSE 0 END) > 1"""

LATEST_PER_KEY_SQL = CHAIN + f"""
SELECT {_KEYED} FROM (
  SELECT *, row_number() OVER (PARTITION BY stockcode
                               ORDER BY invoicedate DESC NULLS FIRST, transaction_id DESC) AS rn
  FROM clean WHERE stockcode IS NOT NULL) WHERE rn = 1"""

JOIN_ITEMS_ORDERS_SQL = CHAIN + """
SELECT oi.transaction_id, oi.invoiceno, oi.stockcode, oi.quantity, o.invoicedate, o.customerid
FROM order_items oi JOIN orders o ON oi.invoiceno = o.invoiceno"""

JOIN_ITEMS_ORDERS_COMPOSITE_SQL = CHAIN + """
SELECT oi.transaction_id, oi.invoiceno, oi.invoicedate, oi.stockcode, oi.quantity, o.customerid
FROM order_items_dated oi JOIN orders_by_time o
  ON oi.invoiceno = o.invoiceno AND oi.invoicedate = o.invoicedate"""

JOIN_ITEMS_PRODUCTS_SQL = CHAIN + """
SELECT oi.transaction_id, oi.invoiceno, oi.stockcode, oi.quantity, p.description, p.unitprice
FROM order_items oi JOIN products p ON oi.stockcode = p.stockcode"""


LINE_REVENUE_SQL = CHAIN + """
SELECT oi.transaction_id, oi.quantity, p.unitprice,
       CAST(oi.quantity * p.unitprice AS DECIMAL(29,4)) AS revenue
FROM order_items oi JOIN products p ON oi.stockcode = p.stockcode"""


ROW_COUNT_SQL = """
SELECT 'invoice_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM invoice_lines
UNION ALL SELECT 'invoice_lines_next', count(*) FROM invoice_lines_next
UNION ALL SELECT 'known_customers', count(*) FROM known_customers
UNION ALL SELECT 'known_products', count(*) FROM known_products"""

RECONCILE_SPLIT_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS staged,
       CAST(count(*) FILTER (WHERE CustomerID IS NULL OR isnan(CustomerID)) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE NOT (CustomerID IS NULL OR isnan(CustomerID)) AND Quantity < 0) AS BIGINT) AS returns,
       CAST(count(*) FILTER (WHERE NOT (CustomerID IS NULL OR isnan(CustomerID)) AND Quantity > 0 AND UnitPrice > 0) AS BIGINT) AS clean,
       CAST(count(*) FILTER (WHERE NOT (CustomerID IS NULL OR isnan(CustomerID))
             AND NOT coalesce(Quantity > 0 AND UnitPrice > 0, false) AND NOT coalesce(Quantity < 0, false)) AS BIGINT) AS discarded,
       true AS balanced
FROM invoice_lines"""

TIMESTAMP_TO_DATE_SQL = CHAIN + (
    "SELECT DISTINCT invoicedate, CAST(invoicedate AS DATE) AS date_id FROM orders"
)
EXTRACT_DATE_PARTS_SQL = CHAIN + """
SELECT DISTINCT invoicedate, CAST(year(invoicedate) AS INTEGER) AS year,
       CAST(month(invoicedate) AS INTEGER) AS month, CAST(quarter(invoicedate) AS INTEGER) AS quarter
FROM orders"""
WEEKDAY_NAME_SQL = CHAIN + "SELECT date_id, day_of_week FROM dim_date"

ORDERS_BY_CUSTOMER_SQL = CHAIN + "SELECT invoiceno, invoicedate FROM orders WHERE customerid = 50000"

ITEMS_BY_INVOICE_PRODUCT_SQL = CHAIN + """
SELECT transaction_id, quantity FROM order_items
WHERE (invoiceno, stockcode) = (SELECT (invoiceno, stockcode) FROM order_items ORDER BY transaction_id LIMIT 1)"""

ORDERS_IN_DATE_RANGE_SQL = CHAIN + """
SELECT invoiceno, invoicedate, customerid FROM orders_by_time
WHERE invoicedate >= TIMESTAMP '2011-07-01 00:00:00' AND invoicedate < TIMESTAMP '2011-10-01 00:00:00'"""

RANGE_PARTITION_COUNTS_SQL = CHAIN + (
    "SELECT period, CAST(count(*) AS BIGINT) AS order_rows FROM orders_by_time GROUP BY period"
)

INSERT_IF_ABSENT_SQL = CHAIN + """
SELECT customerid, country FROM known_customers
UNION ALL
SELECT CAST(c.customerid AS BIGINT), c.country FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM known_customers k WHERE k.customerid = c.customerid)"""

MERGE_NEW_PRODUCTS_SQL = CHAIN + """
SELECT stockcode, description, unitprice FROM known_products
UNION ALL
SELECT p.stockcode, p.description, p.unitprice FROM products p
WHERE NOT EXISTS (SELECT 1 FROM known_products k WHERE k.stockcode = p.stockcode)"""

SURROGATE_KEY_CONTINUE_SQL = CHAIN + f""", next_keyed AS (
{_keyed("invoice_lines_next", "(SELECT coalesce(max(transaction_id) + 1, 5000) FROM clean)")})
SELECT {_KEYED} FROM next_keyed"""

JDBC_ROUNDTRIP_SQL = "SELECT customerid, country FROM known_customers"

REBUILD_TABLE_SQL = LOAD_PRODUCTS_SQL

# -- stage summaries ------------------------------------------------------------


RUN_EXTRACT_SQL = """
SELECT 'retail_data_staging' AS staging_table, CAST(count(*) AS BIGINT) AS row_count, 8 AS column_count
FROM invoice_lines"""

EMPTY_INPUT_GUARD_SQL = "SELECT 'ready' AS status, CAST(count(*) AS BIGINT) AS rows_processed FROM invoice_lines"

REQUIRE_COLUMNS_SQL = "SELECT CAST(NULL AS VARCHAR) AS missing_column WHERE false"

PROFILE_COLUMNS_SQL = """
SELECT 1 AS position, 'InvoiceNo' AS column_name, 'string' AS data_type, CAST(count(InvoiceNo) AS BIGINT) AS non_null FROM invoice_lines
UNION ALL SELECT 2, 'StockCode', 'string', count(StockCode) FROM invoice_lines
UNION ALL SELECT 3, 'Description', 'string', count(Description) FROM invoice_lines
UNION ALL SELECT 4, 'Quantity', 'int', count(Quantity) FROM invoice_lines
UNION ALL SELECT 5, 'InvoiceDate', 'string', count(InvoiceDate) FROM invoice_lines
UNION ALL SELECT 6, 'UnitPrice', 'decimal(18,4)', count(UnitPrice) FROM invoice_lines
UNION ALL SELECT 7, 'CustomerID', 'double', count(*) FILTER (WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID)) FROM invoice_lines
UNION ALL SELECT 8, 'Country', 'string', count(Country) FROM invoice_lines"""

VALIDATE_NORMALISED_SQL = """
SELECT * FROM (VALUES
  ('pk_customerid', 'customers', 0), ('pk_stockcode', 'products', 0), ('pk_invoiceno', 'orders', 0),
  ('pk_transaction_id', 'order_items', 0), ('fk_customerid', 'orders', 0), ('fk_invoiceno', 'order_items', 0),
  ('fk_stockcode', 'order_items', 0), ('ck_unitprice', 'products', 0), ('ck_quantity', 'order_items', 0),
  ('len_stockcode', 'products', 0), ('len_invoiceno', 'orders', 0), ('len_country', 'customers', 0)
) AS t(check_name, table_name, violations)"""


RESTART_AFTER_FAILURE_SQL = CHAIN + """
SELECT 'customers' AS table_name, CAST((SELECT count(*) FROM customers) AS BIGINT) AS rows, true AS equal_to_uninterrupted
UNION ALL SELECT 'products', (SELECT count(*) FROM products), true
UNION ALL SELECT 'orders', (SELECT count(*) FROM orders), true
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), true"""


# Two refreshes in a row: the second numbers its lines after the first's
# highest clean id, inserts only unseen customers, products and orders, and
# adds every clean line as an item.
INCREMENTAL_REFRESH_SQL = chain() + chain(
    "invoice_lines_next", "(SELECT coalesce(max(transaction_id) + 1, 5000) FROM clean)", p="next_", with_clause=False
) + """
, all_orders AS (
  SELECT * FROM orders
  UNION ALL SELECT * FROM next_orders n WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.invoiceno = n.invoiceno)),
all_products AS (
  SELECT * FROM products
  UNION ALL SELECT * FROM next_products n WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.stockcode = n.stockcode)),
all_items AS (SELECT * FROM order_items UNION ALL SELECT * FROM next_order_items)
SELECT oi.transaction_id, oi.invoiceno, CAST(o.invoicedate AS DATE) AS date_id, o.customerid,
       oi.stockcode, oi.quantity, CAST(oi.quantity * p.unitprice AS DECIMAL(29,4)) AS revenue
FROM all_items oi JOIN all_orders o ON oi.invoiceno = o.invoiceno
JOIN all_products p ON oi.stockcode = p.stockcode"""

RETURNS_BY_PRODUCT_SQL = CHAIN + """
SELECT stockcode, CAST(sum(-quantity) AS BIGINT) AS returned_units, CAST(count(*) AS BIGINT) AS return_lines,
       CAST(sum(CAST(-quantity * unitprice AS DECIMAL(29,4))) AS DECIMAL(38,4)) AS returned_value
FROM returns GROUP BY stockcode"""


REFRESH_WITHOUT_RESENDS_SQL = INCREMENTAL_REFRESH_SQL.replace(
    "FROM invoice_lines_next", "FROM (SELECT * FROM invoice_lines_next EXCEPT ALL SELECT * FROM invoice_lines)"
)

CUSTOMER_RFM_SCORES_SQL = CHAIN + """
, fact AS (
  SELECT o.customerid, CAST(o.invoicedate AS DATE) AS date_id, oi.invoiceno, CAST(oi.quantity * p.unitprice AS DECIMAL(29,4)) AS revenue
  FROM order_items oi JOIN orders o ON oi.invoiceno = o.invoiceno JOIN products p ON oi.stockcode = p.stockcode),
bought AS (
  SELECT customerid, max(date_id) AS latest, count(DISTINCT invoiceno) AS orders, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue
  FROM fact GROUP BY customerid)
SELECT customerid, CAST((SELECT max(latest) FROM bought) - latest AS INTEGER) AS recency_days, orders, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY latest) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS orders_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM bought"""

_OFFERS = """
  SELECT stockcode, description, unitprice, invoicedate FROM (
    SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY invoicedate DESC, transaction_id DESC) AS rn FROM {clean}) WHERE rn = 1"""

PRODUCT_VERSIONS_SQL = chain() + chain("invoice_lines_next", "1", p="next_", with_clause=False) + f"""
, offers AS (
  SELECT 1 AS load, stockcode, description, unitprice, CAST(NULL AS TIMESTAMP) AS offered FROM known_products
  UNION ALL SELECT 2, * FROM ({_OFFERS.format(clean="clean")})
  UNION ALL SELECT 3, * FROM ({_OFFERS.format(clean="next_clean")})),
timely AS (
  SELECT * FROM (SELECT *, max(offered) OVER (PARTITION BY stockcode ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM offers)
  WHERE before IS NULL OR offered > before),
opened AS (
  SELECT * FROM (
    SELECT *, lag(load) OVER w AS earlier, lag(description) OVER w AS old_description, lag(unitprice) OVER w AS old_price
    FROM timely WINDOW w AS (PARTITION BY stockcode ORDER BY load))
  WHERE earlier IS NULL OR description IS DISTINCT FROM old_description OR unitprice IS DISTINCT FROM old_price)
SELECT stockcode, CAST(row_number() OVER w AS INTEGER) AS version, description, unitprice, offered AS valid_from, lead(offered) OVER w AS valid_to,
       lead(load) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY stockcode ORDER BY load)"""

INCREMENTAL_STAR_SQL = "SELECT year(date_id) AS year, month(date_id) AS month, count(*) FILTER (WHERE early), count(*) FILTER (WHERE NOT early), " + (
    "CAST(sum(revenue) AS DECIMAL(38,4)) FROM ("
    + INCREMENTAL_REFRESH_SQL.replace("SELECT oi.transaction_id,", "SELECT oi.transaction_id <= (SELECT max(transaction_id) FROM clean) AS early,")
    + ") GROUP BY ALL"
)

_PRICED_ITEMS = """
SELECT transaction_id, invoiceno, CAST(invoicedate AS DATE) AS date_id, {customer} AS customerid, stockcode, quantity,
       CAST(quantity * unitprice AS DECIMAL(29,4)) AS revenue
FROM order_items JOIN orders USING (invoiceno) JOIN products USING (stockcode)"""

RESTATE_PERIOD_SQL = chain("""(
    SELECT * FROM invoice_lines WHERE InvoiceDate < '2011-12-06 00:00:00'
    UNION ALL SELECT * FROM invoice_lines_next WHERE InvoiceDate >= '2011-12-06 00:00:00')""") + _PRICED_ITEMS.format(customer="customerid")

FORGET_CUSTOMERS_SQL = CHAIN + _PRICED_ITEMS.format(
    customer="""CASE WHEN customerid IN (
         SELECT customerid FROM keyed GROUP BY customerid HAVING max(invoicedate) >= TIMESTAMP '2011-06-01') THEN customerid END"""
)

SALES_CUBE_SQL = CHAIN + f"""
SELECT grouping(country) = 1 AS all_countries, country, stockcode, year, quarter, month, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS revenue, count(DISTINCT invoiceno) AS orders, count(DISTINCT customerid) AS customers
FROM ({_PRICED_ITEMS.format(customer="customerid")}) JOIN customers USING (customerid) JOIN dim_date USING (date_id)
GROUP BY CUBE (country, stockcode), ROLLUP (year, quarter, month)"""

DEMAND_FORECAST_SQL = CHAIN + f"""
, sold AS (SELECT stockcode, date_id, quantity, (SELECT CAST(max(invoicedate) AS DATE) - 28 FROM orders) AS cut_off
  FROM ({_PRICED_ITEMS.format(customer="customerid")})),
periods AS (SELECT stockcode, CAST(floor((cut_off - date_id) / 28.0) AS INTEGER) AS period, quantity FROM sold),
per_period AS (
  SELECT stockcode, n, coalesce(sum(quantity) FILTER (WHERE period = n), 0) AS units, max(period) AS first_period
  FROM periods, range(-1, 6) AS r(n) GROUP BY stockcode, n)
SELECT stockcode, CAST(sum(units) FILTER (WHERE n = -1) AS BIGINT) AS units, CAST(sum(units) FILTER (WHERE n = 0) AS BIGINT) AS last_units,
       CAST(median(units) FILTER (WHERE n BETWEEN 0 AND first_period) AS DOUBLE) AS forecast
FROM per_period WHERE first_period >= 0 GROUP BY stockcode"""
