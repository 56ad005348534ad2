"""Products that belong together: often on the same order, or sold under the
same wording."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import connected_groups

#: Pairs on at least one order in so many are reported.
ONE_ORDER_IN = 100
#: Frequent products of an order that one task pairs with all others of it.
PAIRED_TOGETHER = 256


def products_bought_together(items: DataFrame, one_order_in: int = ONE_ORDER_IN, paired_together: int = PAIRED_TOGETHER) -> DataFrame:
    """Both directions of every pair of products on at least one order in
    ``one_order_in``, with the share of the first product's orders that hold
    the other (``confidence``) and how many times more often that is than by
    chance (``lift``).

    A product counts once per order; items without an order or a code count
    for nothing.  A pair is no more frequent than its products, so rare
    products go before any pair is made.  The pairs of an order with very many
    products are made in several tasks.
    """
    held = items.where("invoiceno is not null and stockcode is not null").select("invoiceno", "stockcode").distinct()
    all_orders = held.agg(F.count_distinct("invoiceno")).first()[0]
    counts = held.groupBy("stockcode").agg(F.count("*").alias("orders"))
    # At most one_order_in times the mean number of products of an order are frequent.
    frequent = counts.where(F.col("orders") * one_order_in >= all_orders).checkpoint()
    baskets = held.join(frequent, "stockcode")
    parts = baskets.groupBy("invoiceno").agg(F.ceil(F.count("*") / paired_together).cast("int").alias("parts"))
    baskets = baskets.join(parts, "invoiceno")

    one = baskets.select("invoiceno", F.pmod(F.hash("stockcode"), "parts").alias("part"), F.struct("stockcode", "orders").alias("one"))
    other = baskets.select("invoiceno", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.struct("stockcode", "orders").alias("other"))
    pairs = (
        one.join(other, ["invoiceno", "part"]).where("one.stockcode < other.stockcode")
        .groupBy("one", "other").agg(F.count("*").alias("orders_with_both"))
        .where(F.col("orders_with_both") * one_order_in >= all_orders)
    )
    lift = F.col("orders_with_both") * all_orders / (F.col("one.orders").cast("double") * F.col("other.orders"))
    both_ways = F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other"))))
    return pairs.select(both_ways.alias("pair"), "orders_with_both", lift.alias("lift")).select(
        F.col("pair.one.stockcode").alias("stockcode"),
        F.col("pair.other.stockcode").alias("other_stockcode"),
        "orders_with_both",
        (F.col("orders_with_both") / F.col("pair.one.orders")).alias("confidence"),
        "lift",
    )


def product_families(sales: DataFrame) -> DataFrame:
    """The ``family`` of every stock code and its size: codes sold under the
    same description, at any time, directly or through other codes.  A family
    is named by its lowest code.  Null and empty descriptions join nothing."""
    sold = sales.where("stockcode is not null").select("stockcode", "description").distinct().checkpoint()
    worded = sold.where("description <> ''")
    first = worded.groupBy("description").agg(F.min("stockcode").alias("b")).checkpoint()
    links = worded.join(first, "description").select(F.col("stockcode").alias("a"), "b")
    codes = sold.select("stockcode").distinct().join(connected_groups(links).toDF("stockcode", "group"), "stockcode", "left")
    placed = codes.select("stockcode", F.coalesce("group", "stockcode").alias("family")).checkpoint()
    return placed.join(placed.groupBy("family").agg(F.count("*").alias("family_size")), "family").select("stockcode", "family", "family_size")
