"""Table layouts that let readers skip data: named date ranges stored as
separate partitions, range-clustered files, and co-bucketed tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import estimated_bytes
from salesmart.schemas import ORDER_PERIODS
from salesmart.session import shuffle_partitions

# Data of one clustered file, by the planner's estimate.
FILE_BYTES = 256 << 20


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def period_of(c: Column | str, periods=ORDER_PERIODS) -> Column:
    """Name of the half-open range holding the timestamp ``c``.

    A null time or one outside every range fails the job, so nothing is
    stored for a load that holds such a row.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for name, low, high in periods:
        hit = (c >= _ts(low)) & (c < _ts(high))
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr.otherwise(
        F.raise_error(F.concat(F.lit("date outside every period: "), F.coalesce(c.cast("string"), F.lit("null"))))
    )


def periods_for_range(low: str | None, high: str | None, periods=ORDER_PERIODS) -> list[str]:
    """Periods that can hold a time in [low, high); None leaves a side open.

    A filter on the derived partition column is what lets Spark prune
    partitions, since a filter on the timestamp alone does not.
    """
    names = []
    for name, p_low, p_high in periods:
        if low is not None and p_high <= low:
            continue
        if high is not None and p_low >= high:
            continue
        names.append(name)
    return names


def in_time_range(df: DataFrame, col: str, low: str | None, high: str | None, periods=ORDER_PERIODS) -> DataFrame:
    """Rows with ``low <= col < high`` from a period-partitioned table,
    with the period filter added so only matching partitions are read."""
    cond = F.col("period").isin(periods_for_range(low, high, periods))
    if low is not None:
        cond = cond & (F.col(col) >= _ts(low))
    if high is not None:
        cond = cond & (F.col(col) < _ts(high))
    return df.where(cond)


def cluster_by(df: DataFrame, columns: Sequence[str], num_files: int | None = None) -> DataFrame:
    """Range-partition on ``columns`` and sort each partition, so every
    written file and row group covers a narrow range of the first column
    and min/max statistics let lookups skip the rest."""
    n = num_files or max(shuffle_partitions(df.sparkSession), -(-estimated_bytes(df) // FILE_BYTES))
    return df.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in columns]).sortWithinPartitions(
        *columns
    )


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` over at least ``min_partitions`` partitions (default:
    the session's default parallelism) when it has fewer.

    An export of many files already has enough partitions and is left
    alone; a single large file with one row group would otherwise keep
    every narrow stage after the scan in one task.  So is the result of a
    shuffle, which is spread already: asking for its partitions would run it.
    """
    spark = df.sparkSession
    if re.search(r"(?<!Broadcast)Exchange", df._jdf.queryExecution().executedPlan().toString()):
        return df
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    # Hashing each row's scan position balances like round-robin, even when
    # many rows are identical, without the sort a round-robin shuffle makes
    # to stay deterministic; the position is itself stable under retries.
    return (
        df.withColumn("_spread", F.monotonically_increasing_id())
        .repartition(target, "_spread")
        .drop("_spread")
    )
