"""Declared schemas, keys and rules of every table the jobs read or write.

Schemas are declared rather than inferred: inference costs an extra scan
and can type an all-digit invoice column as a number.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Money columns: the product catalogue keeps four decimals.
PRICE = T.DecimalType(18, 4)

# The raw invoice-line export, in file order.  The staging, rejected and
# source tables all carry these eight columns.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", PRICE),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Columns the transform cannot run without (compared case-sensitively).
REQUIRED_COLUMNS = ("CustomerID", "InvoiceDate", "Quantity", "UnitPrice")

# Lines with a customer, after casting and lower-casing, with their key.
KEYED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("invoiceno", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("unitprice", PRICE),
        T.StructField("customerid", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]
)
KEYED_COLUMNS = [f.name for f in KEYED_SCHEMA.fields]

# The total order that numbers keyed lines: time first, then every other
# column, ascending with nulls last.  Identical lines are interchangeable.
KEY_ORDER = (
    "invoicedate",
    "invoiceno",
    "stockcode",
    "quantity",
    "unitprice",
    "description",
    "customerid",
    "country",
)

# First transaction id of the scheduled refresh and of the notebook build.
KEY_START = 5000
NOTEBOOK_KEY_START = 1000

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customerid", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]
)
PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("unitprice", PRICE),
    ]
)
# Entries of the product history: a version, and when it was offered.
PRODUCT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("stockcode", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("unitprice", PRICE),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("offered_at", T.TimestampNTZType()),
    ]
)
ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("invoiceno", T.StringType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("customerid", T.IntegerType()),
    ]
)
ORDERS_PERIOD_SCHEMA = T.StructType(
    ORDERS_SCHEMA.fields + [T.StructField("period", T.StringType())]
)
ORDER_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("invoiceno", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)
ORDER_ITEMS_DATED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("invoiceno", T.StringType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)
DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
    ]
)
FACT_SALES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("invoiceno", T.StringType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("customerid", T.IntegerType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("revenue", T.DecimalType(29, 4)),
    ]
)

# Primary keys of the normalised and star tables.
KEYS = {
    "customers": ("customerid",),
    "products": ("stockcode",),
    "orders": ("invoiceno",),
    "orders_by_time": ("invoiceno", "invoicedate"),
    "order_items": ("transaction_id",),
    "dim_customer": ("customerid",),
    "dim_product": ("stockcode",),
    "dim_date": ("date_id",),
    "fact_sales": ("transaction_id",),
}

# Text length limits of the stored tables (characters, not bytes).
MAX_CODE_LENGTH = 50
MAX_COUNTRY_LENGTH = 100

# Half-open order periods of the range-partitioned order table, in time
# order: (name, inclusive lower bound, exclusive upper bound).
ORDER_PERIODS = (
    ("2010_12", "2010-12-01 00:00:00", "2011-01-01 00:00:00"),
    ("2011_h1", "2011-01-01 00:00:00", "2011-07-01 00:00:00"),
    ("2011_h2", "2011-07-01 00:00:00", "2012-01-01 00:00:00"),
)

# Text pattern of InvoiceDate in the export.
INVOICE_DATE_PATTERN = "yyyy-MM-dd HH:mm:ss"
