"""The monthly revenue report while invoice lines arrive.

A later line can change what was reported: an earlier line of an invoice moves
all its sales to another month, and a newer line of a product changes its price
everywhere.  So each micro-batch stores what it adds to the units per invoice
and product, to the first time of each invoice and to the latest price of each
product, and the report is made from the sums of all batches.  Batches store
their parts under their number, so one that is replayed after a failure
replaces what it had stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.scalars import round_money
from salesmart.plans import transform
from salesmart.streaming.staging import _write_batch_partition, read_exports, read_split

SOLD = T.StructType(
    [
        T.StructField("invoiceno", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("first_time", T.TimestampNTZType()),
    ]
)
REPORT = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("monthly_revenue", T.DecimalType(38, 2)),
    ]
)


def _latest() -> Column:
    """What decides which line of a product is the latest."""
    return F.struct(F.col("invoicedate").isNull(), "invoicedate", transform.key_rank())


def add_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Store what one micro-batch adds, and the report as of this batch."""
    spark = batch.sparkSession
    sales = transform.valid_sales(transform.cast_lines(batch))
    sold = sales.groupBy("invoiceno", "stockcode").agg(F.sum("quantity").alias("units"), F.min("invoicedate").alias("first_time"))
    lines = sales.groupBy("stockcode").agg(F.max_by(F.struct(*sales.columns), _latest()).alias("line")).select("line.*")
    _write_batch_partition(sold, f"{folder}/sold", batch_id)
    _write_batch_partition(lines, f"{folder}/latest", batch_id)
    report = monthly_revenue(read_split(spark, f"{folder}/sold", SOLD), read_split(spark, f"{folder}/latest", lines.schema))
    _write_batch_partition(report, f"{folder}/report", batch_id)


def monthly_revenue(sold: DataFrame, latest: DataFrame) -> DataFrame:
    """Revenue per month from the parts of all batches."""
    prices = latest.groupBy("stockcode").agg(F.max_by("unitprice", _latest()).alias("unitprice"))
    months = sold.groupBy("invoiceno").agg(F.trunc(F.min("first_time").cast("date"), "month").alias("first"))
    units = sold.join(months, "invoiceno").groupBy("first", "stockcode").agg(F.sum("units").alias("units"))
    revenue = F.col("units").cast("decimal(19,0)") * F.col("unitprice")
    return units.join(prices, "stockcode").groupBy(F.year("first").alias("year"), F.month("first").alias("month")).agg(
        round_money(F.sum(revenue)).alias("monthly_revenue")
    )


def keep_monthly_revenue(
    spark: SparkSession,
    source: str,
    folder: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
    pattern: str | None = None,
) -> StreamingQuery:
    """Keep the report of ``folder`` current while exports arrive in ``source``.
    Stopped and started again, it goes on with the files it has not read."""
    stream = read_exports(spark, source, fmt, files_per_batch, pattern)
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/progress").foreachBatch(
        lambda df, batch_id: add_batch(df, batch_id, folder)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report as of the last complete batch; no lines so far give no rows."""
    stored = spark.read.schema(T.StructType([*REPORT.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{folder}/report")
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
