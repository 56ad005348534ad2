"""Normalised tables built from the clean lines: customers, products,
orders and order items, plus the notebook's period-partitioned orders and
dated items.

Where the source leaves the winner open (a customer with two countries, an
invoice with two times, products whose latest lines disagree) the lowest or
highest transaction id decides, so results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_small
from salesmart.operators.keys import first_per_key, latest_per_key
from salesmart.operators.layout import period_of
from salesmart.plans.transform import RANK, key_rank, nonzero_quantity
from salesmart.schemas import ORDER_PERIODS
from salesmart.session import shared_dir


def customers_batch(clean: DataFrame, order_col: str = "transaction_id") -> DataFrame:
    """One row per non-null customer; the country of its first line wins."""
    known = clean.where(F.col("customerid").isNotNull())
    if order_col != RANK:
        # The lowest id of each country needs no sorting and leaves few rows to pick the text from.
        known = known.groupBy("customerid", "country").agg(F.min(order_col).alias(order_col))
    return first_per_key(known, ["customerid"], ["country"], order_col)


#: What orders a product's lines of one time, up to lines of equal description
#: and price.  It is narrower than the whole rank; with the customer, an id out of
#: range still fails the job.
PRODUCT_TIES = ("invoiceno", "quantity", "unitprice", "description", "customerid")


def latest_offers(clean: DataFrame, order_col: str = "transaction_id") -> DataFrame:
    """Description, price and time of the latest line of each non-null stock code.

    The latest line is the one with the newest invoice time (a null time
    counts as newest), ties going to the highest transaction id.
    """
    tie = key_rank(PRODUCT_TIES) if order_col == RANK else order_col
    return latest_per_key(clean, "stockcode", "invoicedate", tie, ["stockcode", "description", "unitprice", "invoicedate"])


def products_batch(clean: DataFrame, order_col: str = "transaction_id") -> DataFrame:
    """One row per non-null stock code with its latest description and price."""
    return latest_offers(clean, order_col).select("stockcode", "description", "unitprice")


def orders_batch(clean: DataFrame, order_col: str = "transaction_id") -> DataFrame:
    """One row per invoice with the time and customer of its first line."""
    return first_per_key(clean, ["invoiceno"], ["invoicedate", "customerid"], order_col)


def order_items_batch(clean: DataFrame) -> DataFrame:
    """One item per clean line; the line's own price is dropped."""
    return clean.select("transaction_id", "invoiceno", "stockcode", "quantity")


def order_headers(clean: DataFrame) -> DataFrame:
    """Distinct (invoiceno, invoicedate, customerid) of the clean lines."""
    return clean.select("invoiceno", "invoicedate", "customerid").distinct()


def orders_by_time_batch(clean: DataFrame, periods=ORDER_PERIODS) -> DataFrame:
    """One row per (invoice, time) with the customer of its first line and its period."""
    orders = first_per_key(clean, ["invoiceno", "invoicedate"], ["customerid"])
    return orders.withColumn("period", period_of("invoicedate", periods))


def order_items_dated_batch(clean: DataFrame) -> DataFrame:
    """Items carrying their own line's time, without zero quantities."""
    return nonzero_quantity(clean).select(
        "transaction_id", "invoiceno", "invoicedate", "stockcode", "quantity"
    )


def customers_with_two_countries(clean: DataFrame, order_col: str = "transaction_id") -> DataFrame:
    """Customers whose clean lines show more than one country (null counts
    as a value), with the country the customer load keeps.

    The first line of a customer is sought only for those: finding it sorts
    lines in memory, while distinct countries need one row for each.
    """
    shared_dir(clean.sparkSession)  # checkpoints go there
    known = clean.where(F.col("customerid").isNotNull()).select("customerid", "country", order_col)
    several = (
        known.select("customerid", "country").distinct().groupBy("customerid").agg(F.count("*").alias("countries"))
        .where("countries > 1").checkpoint()
    )
    lines = join_small(known, several.select("customerid"), ["customerid"], "left_semi", several.count())
    first = first_per_key(lines, ["customerid"], ["country"], order_col).withColumnRenamed("country", "kept_country")
    return several.join(first, "customerid").select("customerid", "countries", "kept_country")


def products_with_conflicting_latest(clean: DataFrame, order_col: str = "transaction_id") -> DataFrame:
    """Stock codes whose lines at the latest time disagree on description or
    price, with the values the product load keeps.

    Lines are first reduced to one row per code and time, then to the latest
    time per code; both aggregates combine before their shuffle.
    """
    time = F.col("invoicedate")
    differs = lambda c: (F.min(c) != F.max(c)) | (F.max(F.col(c).isNull()) & F.max(F.col(c).isNotNull()))
    by_time = clean.where(F.col("stockcode").isNotNull()).groupBy("stockcode", "invoicedate").agg(
        F.count(F.lit(1)).alias("rows_at_latest"),
        (F.coalesce(differs("description"), F.lit(False)) | F.coalesce(differs("unitprice"), F.lit(False))).alias("_differs"),
        F.max_by(F.struct("description", "unitprice"), order_col).alias("_kept"),
    )
    latest = by_time.groupBy("stockcode").agg(
        F.max_by(F.struct("rows_at_latest", "_differs", "_kept"), F.struct(time.isNull(), time)).alias("_latest")
    )
    return latest.where("_latest._differs").select(
        "stockcode",
        F.col("_latest.rows_at_latest").alias("rows_at_latest"),
        F.col("_latest._kept.description").alias("kept_description"),
        F.col("_latest._kept.unitprice").alias("kept_unitprice"),
    )
