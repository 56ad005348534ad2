"""Management reports over the star schema, and the aggregates and lookups
they are made of.

Each report first reduces the fact on the join key (map-side combined) and
only then joins the dimension, so the join and the final grouping see one
row per key instead of one per sale.  Decimal sums are exact, so summing
partial sums gives the same totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.scalars import round_money
from salesmart.operators.joins import join_small

REPORTS = ("top_countries_by_revenue", "top_products_by_revenue", "monthly_revenue_trend")


def top_k(df: DataFrame, measure: str, key: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest ``measure``; ties go to the lower
    ``key`` by code point with nulls last.  Planned as a single top-k step."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def _revenue_sum(c: str = "revenue") -> Column:
    return F.sum(c).cast(T.DecimalType(38, 4))


def grouped_sum(fact: DataFrame, key: str = "stockcode") -> DataFrame:
    """Units and exact revenue per ``key`` (a null key is its own group)."""
    return fact.groupBy(key).agg(
        F.sum("quantity").cast("bigint").alias("total_units"),
        _revenue_sum().alias("total_revenue"),
    )


def _revenue_by_invoice_customer(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customerid", "invoiceno").agg(_revenue_sum().alias("revenue"))


def count_distinct_orders(fact: DataFrame, dim_customer: DataFrame, customer_rows: int | None = None) -> DataFrame:
    """Exact distinct invoices per customer country."""
    per_invoice = _revenue_by_invoice_customer(fact)
    joined = join_small(per_invoice, dim_customer.select("customerid", "country"), ["customerid"], small_rows=customer_rows)
    return joined.groupBy("country").agg(F.count_distinct("invoiceno").alias("orders"))


def approx_orders_by_country(
    fact: DataFrame, dim_customer: DataFrame, lg_config_k: int = 14, customer_rows: int | None = None
) -> DataFrame:
    """Estimated distinct invoices per customer country, from HLL sketches.

    The fact is reduced to one mergeable sketch per customer (combined
    map-side), the sketches are joined to the customer dimension, and the
    sketches of a country are unioned.  No invoice list is ever shuffled
    and the big fact never meets the dimension.  With ``lg_config_k`` = 14
    the relative standard error is under 1%, and small counts are kept
    nearly exactly in the sketch's list mode.
    """
    sketches = fact.groupBy("customerid").agg(F.hll_sketch_agg("invoiceno", lg_config_k).alias("_sketch"))
    joined = join_small(sketches, dim_customer.select("customerid", "country"), ["customerid"], small_rows=customer_rows)
    return joined.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("bigint").alias("approx_orders")
    )


def country_revenue(fact: DataFrame, dim_customer: DataFrame, customer_rows: int | None = None) -> DataFrame:
    """Rounded revenue and distinct orders per customer country, all groups."""
    per_invoice = _revenue_by_invoice_customer(fact)
    joined = join_small(per_invoice, dim_customer.select("customerid", "country"), ["customerid"], small_rows=customer_rows)
    return joined.groupBy("country").agg(
        round_money(F.sum("revenue")).alias("total_revenue"),
        F.count_distinct("invoiceno").cast("bigint").alias("total_orders"),
    )


def top_countries_by_revenue(fact: DataFrame, dim_customer: DataFrame, k: int = 5, customer_rows: int | None = None) -> DataFrame:
    """The five customer countries (stored country, not the line's) with the
    highest rounded revenue, with their distinct order counts."""
    return top_k(country_revenue(fact, dim_customer, customer_rows), "total_revenue", "country", k)


def top_products_by_revenue(fact: DataFrame, dim_product: DataFrame, k: int = 5, product_rows: int | None = None) -> DataFrame:
    """The five product descriptions with the highest rounded revenue;
    stock codes sharing a description are merged."""
    per_code = fact.groupBy("stockcode").agg(
        F.sum("quantity").cast("bigint").alias("units"), _revenue_sum().alias("revenue")
    )
    joined = join_small(per_code, dim_product.select("stockcode", "description"), ["stockcode"], small_rows=product_rows)
    grouped = joined.groupBy("description").agg(
        F.sum("units").cast("bigint").alias("total_units_sold"),
        round_money(F.sum("revenue")).alias("total_revenue"),
    )
    return top_k(grouped, "total_revenue", "description", k)


def monthly_revenue_trend(fact: DataFrame, dim_date: DataFrame, date_rows: int | None = None) -> DataFrame:
    """Rounded revenue per calendar month in date order; months without sales are absent."""
    per_date = fact.groupBy("date_id").agg(_revenue_sum().alias("revenue"))
    joined = join_small(per_date, dim_date.select("date_id", "year", "month"), ["date_id"], small_rows=date_rows)
    grouped = joined.groupBy("year", "month").agg(round_money(F.sum("revenue")).alias("monthly_revenue"))
    return grouped.orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


def revenue_by_customer(fact: DataFrame) -> DataFrame:
    """Each customer's exact revenue sum, rounded to cents, halves away from zero."""
    return fact.groupBy("customerid").agg(round_money(F.sum("revenue")).alias("revenue"))


def top_codes_by_revenue(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stock codes with the highest rounded revenue."""
    grouped = fact.groupBy("stockcode").agg(round_money(F.sum("revenue")).alias("total_revenue"))
    return top_k(grouped, "total_revenue", "stockcode", k)


def sort_dates(dim_date: DataFrame) -> DataFrame:
    """The date dimension sorted by year, month and date, nulls last."""
    return dim_date.orderBy(
        F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(), F.col("date_id").asc_nulls_last()
    )


def orders_by_customer(orders: DataFrame, customerid: int) -> DataFrame:
    """Invoice numbers and times of one customer's orders (pushed to the scan)."""
    return orders.where(F.col("customerid") == F.lit(customerid)).select("invoiceno", "invoicedate")


def items_by_invoice_product(items: DataFrame, invoiceno: str, stockcode: str) -> DataFrame:
    """Ids and quantities of the items of one invoice and product."""
    return items.where((F.col("invoiceno") == F.lit(invoiceno)) & (F.col("stockcode") == F.lit(stockcode))).select(
        "transaction_id", "quantity"
    )


def preview_rows(df: DataFrame, n: int = 10, key: str = "transaction_id") -> DataFrame:
    """The ``n`` rows with the lowest ``key``."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def returns_by_product(returns: DataFrame) -> DataFrame:
    """Returned units, lines and value (at each line's own price) per stock
    code, from the returns the transform stores."""
    units = -F.col("quantity")
    value = (units.cast(T.DecimalType(10, 0)) * F.col("unitprice")).cast(T.DecimalType(29, 4))
    return returns.groupBy("stockcode").agg(
        F.sum(units).cast("bigint").alias("returned_units"),
        F.count(F.lit(1)).alias("return_lines"),
        F.sum(value).cast(T.DecimalType(38, 4)).alias("returned_value"),
    )


def revenue_by_country_month(
    fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, customer_rows: int | None = None, date_rows: int | None = None
) -> DataFrame:
    """Rounded revenue and distinct orders per customer country and calendar
    month.  The fact is first reduced to one row per customer, date and
    invoice, so both dimension joins see far fewer rows than sales."""
    per_invoice = fact.groupBy("customerid", "date_id", "invoiceno").agg(_revenue_sum().alias("revenue"))
    joined = join_small(per_invoice, dim_customer.select("customerid", "country"), ["customerid"], small_rows=customer_rows)
    joined = join_small(joined, dim_date.select("date_id", "year", "month"), ["date_id"], small_rows=date_rows)
    return joined.groupBy("country", "year", "month").agg(
        round_money(F.sum("revenue")).alias("revenue"),
        F.count_distinct("invoiceno").cast("bigint").alias("orders"),
    )
