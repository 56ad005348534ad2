"""Joins against small tables.

A side is broadcast only when its row count is known and its columns have a
length limit, so that its bytes have a proven bound.  Otherwise the plain join is left to adaptive execution, which measures the
side at runtime and broadcasts it only under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, falling back to a
sort-merge join (with skewed partitions split) beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import MAX_CODE_LENGTH, MAX_COUNTRY_LENGTH

# Largest side broadcast, and the text columns whose length the loads check.
BROADCAST_MAX_BYTES = 64 << 20
TEXT_LIMITS = {"stockcode": MAX_CODE_LENGTH, "invoiceno": MAX_CODE_LENGTH, "country": MAX_COUNTRY_LENGTH}


def most_bytes(df: DataFrame, rows: int) -> float:
    """Upper bound of ``rows`` rows in memory; infinite with unlimited text."""
    width = 16.0
    for field in df.schema.fields:
        text = isinstance(field.dataType, T.StringType)
        width += 8 + (4 * TEXT_LIMITS.get(field.name, float("inf")) if text else 16)
    return rows * width if rows else 0.0


def join_small(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    small_rows: int | None = None,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join ``big`` to a side expected to be small.

    ``small_rows`` is the side's row count when the caller already knows it
    (for instance from the write that produced it).
    """
    if small_rows is not None and most_bytes(small, small_rows) <= max_bytes:
        small = F.broadcast(small)
    return big.join(small, list(keys), how)


def anti_join(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``child`` whose ``keys`` have no row in ``parent``."""
    return child.join(parent.select(*keys), list(keys), "left_anti")
