"""The star schema over the normalised tables: customer, product and date
dimensions and the sales fact.

Revenue is priced at each product's stored (latest clean) price, not the
line's own price, because order items keep no price.  Returns never reach
the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.scalars import date_parts, line_revenue, timestamp_to_date, weekday_name
from salesmart.operators.joins import join_small


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select("customerid", "country")


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("stockcode", "description", "unitprice")


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per calendar date that has an order (not a full calendar).

    The order times are reduced to distinct dates before the date parts
    are computed, so the shuffle carries one row per date and task.
    """
    dates = orders.select(timestamp_to_date("invoicedate").alias("date_id")).distinct()
    parts = date_parts("date_id")
    return dates.select(
        "date_id",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["quarter"].alias("quarter"),
        weekday_name("date_id").alias("day_of_week"),
    )


def fact_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame, keys=("invoiceno",), product_rows: int | None = None
) -> DataFrame:
    """One row per item that has an order and a product.

    ``keys`` is ``("invoiceno",)`` for the invoice-keyed orders, or
    ``("invoiceno", "invoicedate")`` for the dated items and the orders
    keyed by invoice and time.  Items without ids (ranked lines, for
    reports) give a fact without ids.  Items and orders are both large and join by
    shuffle (or without one when co-bucketed); the product table is small
    and joins by a size-checked broadcast.
    """
    keys = list(keys)
    # A popular product can hold several percent of all lines, so this join
    # must not shuffle on stock code: the catalogue is broadcast when its
    # counted size allows, else adaptive execution splits skewed partitions.
    priced = join_small(
        items, products.select("stockcode", F.col("unitprice").alias("_price")), ["stockcode"], small_rows=product_rows
    )
    # Orders come last, so that the lines of an order lie together in the fact.
    with_order = priced.join(orders.select(*keys, F.col("invoicedate").alias("_order_time"), "customerid"), keys)
    ids = ["transaction_id"] if "transaction_id" in items.columns else []
    return with_order.select(
        *ids,
        "invoiceno",
        timestamp_to_date("_order_time").alias("date_id"),
        "customerid",
        "stockcode",
        "quantity",
        line_revenue("quantity", "_price").alias("revenue"),
    )


def join_items_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item with its order's time and customer, joined on invoice number."""
    return items.join(orders.select("invoiceno", "invoicedate", "customerid"), "invoiceno").select(
        "transaction_id", "invoiceno", "stockcode", "quantity", "invoicedate", "customerid"
    )


def join_items_orders_composite(items_dated: DataFrame, orders_by_time: DataFrame) -> DataFrame:
    """Dated items with the customer of the order of the same invoice and time."""
    return items_dated.join(
        orders_by_time.select("invoiceno", "invoicedate", "customerid"), ["invoiceno", "invoicedate"]
    ).select("transaction_id", "invoiceno", "invoicedate", "stockcode", "quantity", "customerid")


def join_items_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each item with the catalogue description and price of its product."""
    return join_small(items, products.select("stockcode", "description", "unitprice"), ["stockcode"]).select(
        "transaction_id", "invoiceno", "stockcode", "quantity", "description", "unitprice"
    )


def line_revenues(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each item's exact revenue at its product's catalogue price."""
    return join_small(items, products.select("stockcode", "unitprice"), ["stockcode"]).select(
        "transaction_id", "quantity", "unitprice", line_revenue("quantity", "unitprice").alias("revenue")
    )


def join_fact_dimension(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows with the customer's stored country (not the line's)."""
    return join_small(fact, customers.select("customerid", "country"), ["customerid"]).select(
        "transaction_id", "invoiceno", "customerid", "stockcode", "quantity", "revenue", "country"
    )
