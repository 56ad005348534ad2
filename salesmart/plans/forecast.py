"""How many units of each product will sell next, for reordering."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days that a forecast covers, and how many such periods it looks back on.
PERIOD_DAYS = 28
PERIODS = 6


def demand_forecast(fact: DataFrame, cut_off: date | None = None) -> DataFrame:
    """The units expected of each product in the 28 days after ``cut_off``,
    beside those sold in them and in the 28 days before.

    The forecast is the median of the last six periods of 28 days, or of those
    since the product's first sale.  Unlike a mean or the last period alone, it
    is not moved by one bulk order.  Without ``cut_off``, it is 28 days before
    the latest sale, so that the outcome is known.  Products first sold after
    it have no row.
    """
    daily = fact.where("date_id is not null").groupBy("stockcode", "date_id").agg(F.sum("quantity").alias("units"))
    if cut_off is None:
        daily = daily.checkpoint()
        # Any date will do for a table without sales.
        latest = daily.agg(F.max("date_id")).first()[0] or date(2000, 1, 1)
        cut_off = latest - timedelta(PERIOD_DAYS)

    # 0 is the period that ends with the cut-off, -1 the one to forecast.
    period = F.floor(F.date_diff(F.lit(cut_off), "date_id") / PERIOD_DAYS)
    sold = lambda n: F.coalesce(F.sum(F.when(F.col("period") == n, F.col("units"))), F.lit(0))
    products = daily.withColumn("period", period).groupBy("stockcode").agg(
        F.max("period").alias("first_period"),
        sold(-1).alias("units"),
        sold(0).alias("last_units"),
        F.array(*[sold(n) for n in range(PERIODS)]).alias("history"),
    ).where("first_period >= 0")
    seen = F.least(F.col("first_period") + 1, F.lit(PERIODS)).cast("int")
    ordered = F.sort_array(F.slice("history", 1, seen))
    middle = (F.element_at(ordered, F.floor((seen + 1) / 2).cast("int")) + F.element_at(ordered, F.floor(seen / 2).cast("int") + 1)) / 2
    return products.select("stockcode", "units", "last_units", middle.cast("double").alias("forecast"))
