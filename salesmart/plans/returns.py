"""Returned units set against the units sold, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocate_returns(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """For every return the sales that it takes units back from.

    A return takes from sales of the same customer and product at or before
    its own time, the oldest first, and passes over units that earlier returns
    took.  There is one row per return and sale that share units, with the
    refund at the sale's own price, and one for the units of a return that
    find no sale, where sale and refund are null.

    The units that a customer bought of a product are numbered in order of
    sale.  Returns take them from the front, so each takes one stretch of
    numbers, and one pass over the beginnings of all stretches finds which
    sale and return meet.
    """
    of = ["customerid", "stockcode"]
    sold = sales.select(*of, "transaction_id", "invoicedate", F.col("quantity").cast("long").alias("sold"), "unitprice")
    back = returns.select(*of, "transaction_id", "invoicedate", (-F.col("quantity").cast("long")).alias("returned"))
    lines = sold.unionByName(back, allowMissingColumns=True)

    # A sale of the same minute can be returned, whichever line comes first.
    so_far = Window.partitionBy(*of).orderBy("invoicedate", F.col("returned").isNotNull(), "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    counted = lines.select(
        "*", F.coalesce(F.sum("sold").over(so_far), F.lit(0)).alias("all_sold"), F.coalesce(F.sum("returned").over(so_far), F.lit(0)).alias("all_returned")
    )
    # Returned units beyond those sold by then find no sale, now or later.
    short = F.least(F.lit(0), F.min(F.when(F.col("returned").isNotNull(), F.col("all_sold") - F.col("all_returned"))).over(so_far))
    ends = F.when(F.col("returned").isNull(), F.col("all_sold")).otherwise(F.col("all_returned") + short)
    ended = counted.select("*", ends.alias("end"))
    same_kind = Window.partitionBy(*of, F.col("returned").isNull()).orderBy("end", "transaction_id")
    stretches = ended.select("*", F.coalesce(F.lag("end").over(same_kind), F.lit(0)).alias("start"))

    line = F.struct(F.col("transaction_id").alias("id"), "end", "unitprice")
    along = Window.partitionBy(*of).orderBy("start", "end", "transaction_id")
    until_here = along.rowsBetween(Window.unboundedPreceding, 0)
    met = stretches.where("start < end").select(
        *of, "start",
        F.last(F.when(F.col("returned").isNull(), line), ignorenulls=True).over(until_here).alias("sale"),
        F.last(F.when(F.col("returned").isNotNull(), line), ignorenulls=True).over(until_here).alias("back"),
        F.lead("start").over(along).alias("next"),
    )
    units = F.least("sale.end", "back.end", "next") - F.col("start")
    taken = met.where(F.col("sale").isNotNull() & F.col("back").isNotNull()).select(
        F.col("back.id").alias("transaction_id"), F.col("sale.id").alias("sale_transaction_id"), *of, units.alias("units"),
        (units.cast("decimal(19,0)") * F.col("sale.unitprice")).cast("decimal(38,4)").alias("refund"),
    ).where("units > 0")
    left = F.col("returned") - (F.col("end") - F.col("start"))
    without = stretches.where(F.col("returned").isNotNull() & (left > 0)).select(
        "transaction_id", F.lit(None).cast("long").alias("sale_transaction_id"), *of, left.alias("units"), F.lit(None).cast("decimal(38,4)").alias("refund")
    )
    return taken.unionByName(without)
