"""Staging and splitting invoice lines as export files arrive.

Both streams read new files under the declared schema and keep their
progress in a checkpoint folder, so a stopped job restarts where it left
off.  Staging uses the file sink, whose commit log makes each file's rows
appear exactly once.  Splitting writes three tables per micro-batch, so
each batch overwrites only its own ``batch_id`` partition: a batch replayed
after a failure replaces its earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.plans import transform
from salesmart.schemas import KEY_START, RAW_SCHEMA
from salesmart.sources.csv import CSV_OPTIONS, empty_text_to_null

# Ids of micro-batch b start at KEY_START + b * BATCH_ID_STRIDE, leaving
# room for 2**36 keyed lines per batch.
BATCH_ID_STRIDE = 1 << 36


def read_exports(
    spark: SparkSession, path: str, fmt: str = "parquet", files_per_batch: int | None = None, pattern: str | None = None
) -> DataFrame:
    """A stream of the rows of new export files in the folder ``path``
    (only file names matching ``pattern``, when given), read as the batch
    reader does."""
    reader = spark.readStream.schema(RAW_SCHEMA).format(fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    rows = reader.load(path)
    return empty_text_to_null(rows, RAW_SCHEMA) if fmt == "csv" else rows


def stage_exports(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
    pattern: str | None = None,
) -> StreamingQuery:
    """Append arriving export rows, unchanged, to the staging folder ``target``."""
    stream = read_exports(spark, source, fmt, files_per_batch, pattern)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def read_staged(spark: SparkSession, target: str) -> DataFrame:
    """The staged rows committed so far (the sink's log hides partial files)."""
    return spark.read.schema(RAW_SCHEMA).parquet(target)


def _write_batch_partition(df: DataFrame, folder: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(folder))


def split_batch(batch: DataFrame, batch_id: int, folders: dict[str, str], key_start: int = KEY_START) -> None:
    """Split one micro-batch as the transform does and store each part
    under its ``batch_id``; parts without rows are stored empty.  Ids are gap-free within the batch and unique
    across batches."""
    _write_batch_partition(transform.rejected_rows(batch), folders["rejected"], batch_id)
    keyed = transform.key_lines(batch, key_start + batch_id * BATCH_ID_STRIDE)
    _write_batch_partition(transform.valid_sales(keyed), folders["clean"], batch_id)
    _write_batch_partition(transform.sales_returns(keyed), folders["returns"], batch_id)


def split_lines(
    spark: SparkSession,
    source: str,
    folders: dict[str, str],
    checkpoint: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
    pattern: str | None = None,
) -> StreamingQuery:
    """Split arriving lines into the rejected, clean and returns folders."""
    stream = read_exports(spark, source, fmt, files_per_batch, pattern)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: split_batch(df, batch_id, folders)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_split(spark: SparkSession, folder: str, schema) -> DataFrame:
    """One split table (``schema`` without the batch column), batch column dropped."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(folder).drop("batch_id")
