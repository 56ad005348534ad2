"""The streamed report equals the batch report, however the lines arrive."""

from __future__ import annotations

import random

from salesmart import runs
from salesmart.streaming import revenue


def report(df):
    return sorted(map(tuple, df.collect()))


def test_any_order_and_a_restart(spark, small_dir, tmp_path):
    expected = report(runs.monthly_revenue_trend(spark, small_dir))
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet").collect()
    random.Random(5).shuffle(lines)
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "out")
    table = spark.createDataFrame(lines, spark.read.parquet(f"{small_dir}/invoice_lines.parquet").schema)
    first, second = table.where("Quantity % 2 = 0"), table.where("Quantity % 2 <> 0")
    first.coalesce(1).write.parquet(landing)
    revenue.keep_monthly_revenue(spark, landing, folder, files_per_batch=1).awaitTermination()
    assert report(revenue.read_report(spark, folder)) != expected
    second.repartition(2).write.mode("append").parquet(landing)
    revenue.keep_monthly_revenue(spark, landing, folder, files_per_batch=1).awaitTermination()
    assert report(revenue.read_report(spark, folder)) == expected
    # A batch that is replayed after a failure adds nothing.
    sold = lambda: revenue.read_split(spark, f"{folder}/sold", revenue.SOLD).agg({"units": "sum", "*": "count"}).first()
    before = sold()
    revenue.add_batch(first, 0, folder)
    assert sold() == before


def test_registered_job(spark, small_dir):
    assert report(runs.stream_monthly_revenue(spark, small_dir)) == report(runs.monthly_revenue_trend(spark, small_dir))
