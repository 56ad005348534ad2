"""Cleaning the staged export: reject lines without a customer, cast and
key the rest, and split them into clean sales, returns and discarded lines.

Every function maps DataFrames to DataFrames; writing is left to the jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.scalars import (
    cast_customer_id,
    missing_customer,
    parse_invoice_time,
)
from salesmart.operators.keys import number_rows
from salesmart.schemas import KEY_ORDER, KEY_START, KEYED_COLUMNS, REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """The staged export lacks columns the transform needs."""


def missing_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``df``, compared case-sensitively."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Raise naming every required column that ``df`` lacks."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")


def guard_input(staged: DataFrame) -> dict:
    """``no_data`` with 0 rows for an empty export, else ``ready``.

    It runs before the column check, so an empty export lacking columns
    still stops cleanly.  Only the first row is ever read here.
    """
    if staged.isEmpty():
        return {"status": "no_data", "rows_processed": 0}
    return {"status": "ready"}


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; values are untouched."""
    return df.toDF(*[c.lower() for c in df.columns])


def rejected_rows(staged: DataFrame) -> DataFrame:
    """Staged lines with a null or NaN customer id, unchanged."""
    return staged.where(missing_customer("CustomerID"))


def with_customer(staged: DataFrame) -> DataFrame:
    """Staged lines that carry a customer id, unchanged."""
    return staged.where(~missing_customer("CustomerID"))


def cast_lines(staged: DataFrame) -> DataFrame:
    """Lines with a customer, lower-cased, with an int customer id and a
    parsed invoice time, in the keyed column order (without the key)."""
    lowered = lowercase_columns(
        with_customer(staged)
        .withColumn("CustomerID", cast_customer_id("CustomerID"))
        .withColumn("InvoiceDate", parse_invoice_time("InvoiceDate"))
    )
    return lowered.select(*KEYED_COLUMNS[1:])


RANK = "_rank"


def key_rank(columns: Sequence[str] = KEY_ORDER) -> Column:
    """A line's place in the keying order as one comparable value: each
    ordering column as (is null, value), so nulls sort last as the ids do.

    The lowest id of a group is the lowest rank, so jobs that only need a
    group's first or last line, not the ids themselves, can rank lines
    without numbering them.  Lines equal in rank are identical.
    """
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def ranked_sales(staged: DataFrame) -> DataFrame:
    """Clean sales without ids, carrying their rank in the keying order."""
    return valid_sales(cast_lines(staged)).withColumn(RANK, key_rank())


def key_lines(staged: DataFrame, start: int = KEY_START, num_partitions: int | None = None, folder: str | None = None) -> DataFrame:
    """Keyed lines: every line with a customer, numbered gap-free from
    ``start`` in time order, before the sale and return split."""
    return number_rows(cast_lines(staged), KEY_ORDER, start, num_partitions=num_partitions, folder=folder)


def is_clean(quantity: Column | None = None, unitprice: Column | None = None) -> Column:
    """A clean sale: positive quantity and positive price (null fails)."""
    q = F.col("quantity") if quantity is None else quantity
    p = F.col("unitprice") if unitprice is None else unitprice
    return F.coalesce((q > 0) & (p > 0), F.lit(False))


def is_return(quantity: Column | None = None) -> Column:
    """A return: negative quantity, whatever the price or invoice prefix."""
    q = F.col("quantity") if quantity is None else quantity
    return F.coalesce(q < 0, F.lit(False))


def valid_sales(keyed: DataFrame) -> DataFrame:
    return keyed.where(is_clean())


def sales_returns(keyed: DataFrame) -> DataFrame:
    return keyed.where(is_return())


def discarded_lines(keyed: DataFrame) -> DataFrame:
    """Keyed lines that are neither clean nor returns: the transform stores them nowhere."""
    return keyed.where(~is_clean() & ~is_return())


def nonzero_quantity(keyed: DataFrame) -> DataFrame:
    """Drop lines with quantity 0 (or null); negative quantities stay."""
    return keyed.where(F.coalesce(F.col("quantity") != 0, F.lit(False)))


def split_counts(staged: DataFrame) -> DataFrame:
    """One row counting staged, rejected, returns, clean and discarded lines.

    The classes depend only on each row's values, so one pass with
    conditional counts suffices, whatever the partitioning or row order.
    """
    missing = missing_customer("CustomerID")
    q, p = F.col("Quantity"), F.col("UnitPrice")
    clean = ~missing & is_clean(q, p)
    ret = ~missing & is_return(q)
    counts = staged.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(missing).alias("rejected"),
        F.count_if(ret).alias("returns"),
        F.count_if(clean).alias("clean"),
        F.count_if(~missing & ~clean & ~ret).alias("discarded"),
    )
    return counts.withColumn(
        "balanced",
        F.col("staged") == F.col("rejected") + F.col("returns") + F.col("clean") + F.col("discarded"),
    )
