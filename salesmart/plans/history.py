"""Product history: every description and price that a product has had.

The product table keeps what a product's first load brought.  The history is
an append-only table beside it.  An entry either opens a version or says that
the current one was offered again later, so a load never rewrites a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans.normalise import latest_offers
from salesmart.plans.transform import RANK


def product_offers(sales: DataFrame, order_col: str = RANK) -> DataFrame:
    """What an export offers: the description, price and time of each
    product's latest clean line."""
    return latest_offers(sales, order_col).withColumnRenamed("invoicedate", "offered_at")


def catalogue_offers(products: DataFrame) -> DataFrame:
    """A product table as offers without a time, older than all others."""
    return products.where("stockcode is not null").select("stockcode", "description", "unitprice", F.lit(None).cast("timestamp_ntz").alias("offered_at"))


def history_entries(history: DataFrame, offers: DataFrame) -> DataFrame:
    """The entries that ``offers``, one per product, add to ``history``.

    An offer counts only if it is later than all earlier ones of its product;
    one without a time counts for new products alone.  Equal description and
    price (null equals null) keep the version.
    """
    last = history.groupBy("stockcode").agg(
        F.max(F.struct("version", "offered_at", "description", "unitprice", "valid_from")).alias("last")
    )
    known = F.col("last").isNotNull()
    later = F.col("offered_at").isNotNull() & (F.col("last.offered_at").isNull() | (F.col("offered_at") > F.col("last.offered_at")))
    same = known & F.col("description").eqNullSafe(F.col("last.description")) & F.col("unitprice").eqNullSafe(F.col("last.unitprice"))
    return offers.join(last, "stockcode", "left").where(~known | later).select(
        "stockcode",
        F.when(same, F.col("last.version")).otherwise(F.coalesce("last.version", F.lit(0)) + 1).cast("int").alias("version"),
        "description",
        "unitprice",
        F.when(same, F.col("last.valid_from")).otherwise(F.col("offered_at")).alias("valid_from"),
        "offered_at",
    )


def product_versions(history: DataFrame) -> DataFrame:
    """One row per version of each product, with the time that it held."""
    versions = history.select("stockcode", "version", "description", "unitprice", "valid_from").distinct()
    following = Window.partitionBy("stockcode").orderBy("version")
    return versions.select(
        "*", F.lead("valid_from").over(following).alias("valid_to"), F.lead("version").over(following).isNull().alias("is_current")
    )
