"""Sales with subtotals at every level of country, product and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.scalars import date_parts, round_money
from salesmart.operators.joins import join_small


def sales_cube(fact: DataFrame, dim_customer: DataFrame, customer_rows: int | None = None) -> DataFrame:
    """Units, revenue, orders and customers of each country or all, each stock
    code or all, and each month, quarter, year or all time.

    A column that a level sums over is null; as a country can be null itself,
    ``all_countries`` tells the two apart.  An order has one customer and one
    date, and a customer one country.  So the fact is reduced first to orders,
    then to the months of each customer, and counting rows replaces every
    distinct count: a customer counts in the first of their months in a quarter,
    in a year and in all.  Longer periods and all countries are summed last, from
    one row per country, code and month.
    """
    amounts = [F.sum("units").alias("units"), F.sum("revenue").cast(T.DecimalType(38, 4)).alias("revenue")]
    # Code null stands for all products.
    lines = fact.select(
        "customerid", "invoiceno", "date_id", F.col("quantity").alias("units"), "revenue", F.explode(F.array("stockcode", F.lit(None))).alias("code")
    )
    per_order = lines.groupBy("customerid", "invoiceno", "date_id", "code").agg(*amounts)
    customer = ["customerid", "code"]
    monthly = (
        per_order.select(*customer, F.trunc("date_id", "month").alias("first_day"), "units", "revenue")
        .repartition(*customer).groupBy(*customer, "first_day").agg(*amounts, F.count("*").alias("orders"))
    )
    in_order = Window.partitionBy(*customer).orderBy("first_day")
    first = F.row_number().over(in_order) == 1
    new_in = lambda unit: first | ~F.trunc(F.lag("first_day").over(in_order), unit).eqNullSafe(F.trunc("first_day", unit))
    marked = monthly.select("*", first.alias("new"), new_in("year").alias("new_in_year"), new_in("quarter").alias("new_in_quarter"))
    # A left join: sales whose customer is no longer known still count.
    placed = join_small(marked, dim_customer.select("customerid", "country"), ["customerid"], "left", customer_rows)
    known = F.col("customerid").isNotNull()
    customers = [F.count_if(known & F.col(c)) for c in ("new", "new_in_year", "new_in_quarter")] + [F.count("customerid")]
    per_month = placed.groupBy("country", "code", "first_day").agg(
        *amounts, F.sum("orders").alias("orders"), F.array(*customers).alias("customers")
    )

    time = ["year", "quarter", "month"]
    parts = date_parts("first_day")
    levels = [
        F.struct(
            F.lit(everywhere).alias("all_countries"),
            (F.lit(None).cast("string") if everywhere else F.col("country")).alias("country"),
            *[(parts[t] if i < depth else F.lit(None).cast("int")).alias(t) for i, t in enumerate(time)],
            F.col("customers")[depth].alias("customers"),
        )
        for everywhere in (False, True) for depth in range(4)
    ]
    # All rows of a code lie together, so their subtotals move no more rows.
    exploded = per_month.repartition("code").select("code", "units", "revenue", "orders", F.explode(F.array(*levels)).alias("level"))
    return exploded.select("code", "units", "revenue", "orders", "level.*").groupBy("all_countries", "country", "code", *time).agg(
        F.sum("units").alias("units"),
        round_money(F.sum("revenue")).alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("customers").alias("customers"),
    ).select("all_countries", "country", F.col("code").alias("stockcode"), *time, "units", "revenue", "orders", "customers")
