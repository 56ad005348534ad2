"""Surrogate keys and first/latest row per key.

``number_rows`` gives gap-free ids in a total order without a global
single-partition window: rows are range-partitioned and sorted on the
order, each partition's local positions are frozen in a written table,
and each partition's offset comes from the per-partition counts: one row
per partition, so the broadcast offsets table is bounded by the partition
count, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import fresh_folder, shuffle_partitions

# monotonically_increasing_id puts the partition index above bit 33.
_POSITION_BITS = 33
# Data that one range of the numbering holds, by the planner's estimate.
RANGE_BYTES = 1 << 30


def _ordering(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def estimated_bytes(df: DataFrame) -> int:
    """The planner's size estimate, from file sizes; it starts no job.  An
    input of unknown size counts as empty."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size if size < 1 << 60 else 0


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    start: int,
    id_col: str = "transaction_id",
    num_partitions: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Prepend ``id_col`` = start, start+1, ... following ``order``.

    Rows equal on every ordering column take consecutive ids in an
    arbitrary order.  An internal tie-break spreads such rows over range
    partitions, so even one value held by a third of all rows does not
    land in a single task.  The positions are written once to the shared
    folder because range bounds are sampled and may differ if recomputed.
    A caller that names ``folder`` can remove them once it has read the result.
    """
    spark = df.sparkSession
    n = num_partitions or max(shuffle_partitions(spark), -(-estimated_bytes(df) // RANGE_BYTES))
    columns = df.columns
    ordering = _ordering(order) + [F.col("_tie").asc()]
    positioned = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_pos", F.monotonically_increasing_id())
        .drop("_tie")
    )
    folder = folder or fresh_folder(spark, "keyed")
    positioned.write.option("compression", "zstd").parquet(folder)
    frozen = spark.read.parquet(folder)

    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    # One row per range partition: bounded by the partition count, not the data.
    counts = sorted(
        (r["_part"], r["_n"])
        for r in frozen.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, running = [], 0
    for p, rows in counts:
        offsets.append((p, running))
        running += rows
    table = spark.createDataFrame(offsets, "_part bigint, _offset bigint")
    local = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return frozen.withColumn("_part", part).join(F.broadcast(table), "_part").select(
        (F.lit(start).cast("bigint") + F.col("_offset") + local).cast(T.LongType()).alias(id_col),
        *columns,
    )


def max_key(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row holding the highest ``key``; null when ``df`` has no rows."""
    return df.agg(F.max(key).cast(T.LongType()).alias(f"max_{key}"))


def next_key(df: DataFrame | None, key: str = "transaction_id", default: int = 5000) -> int:
    """The id after the highest stored one, or ``default`` for no rows."""
    if df is None:
        return default
    top = max_key(df, key).first()[0]
    return default if top is None else int(top) + 1


def latest_per_key(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak: str | Column = "transaction_id",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The newest row for each non-null ``key``: the whole row, or ``columns`` of it.

    A null time counts as the newest; equal times go to the highest
    ``tiebreak``.  One aggregate finds it, combined before the shuffle, so a
    popular key moves one row per task.  A task sorts its rows for it, so its
    memory follows the width of the columns used here.
    """
    time = F.col(time_col)
    tie = F.col(tiebreak) if isinstance(tiebreak, str) else tiebreak
    newest = F.max_by(F.struct(*(columns or df.columns)), F.struct(time.isNull(), time, tie))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(newest.alias("_row")).select("_row.*")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order_col: str = "transaction_id",
) -> DataFrame:
    """For each ``keys`` group, ``values`` from its row with the lowest ``order_col``.

    ``order_col`` must be unique (a transaction id), or equal only on
    identical rows (a rank in the keying order), so each value's ``min_by``
    picks from the same row or an identical one.  Picking column by column, rather
    than one struct, keeps fixed-width values (times, ids) in a hash
    aggregate instead of a sort-based one.
    """
    return df.groupBy(*keys).agg(*[F.min_by(F.col(v), F.col(order_col)).alias(v) for v in values])
