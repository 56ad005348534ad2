"""Physical plans: period pruning, exchange-free bucketed joins, keys that
never funnel rows through one partition and do not depend on it."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import keys, layout
from salesmart.plans import star, transform
from salesmart.schemas import KEY_ORDER, RAW_SCHEMA
from salesmart.sources.tables import Store


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture()
def loaded(spark, data_root):
    store = Store(spark, prefix=f"plan{os.urandom(4).hex()}_")
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "invoice_lines.parquet"))
    jobs.run_extract(spark, store, source)
    jobs.run_transform(spark, store)
    jobs.run_normalise(spark, store)
    return store


def test_date_range_reads_only_matching_period(spark, loaded):
    jobs.load_orders_by_period(spark, loaded)
    orders = loaded.read("orders")
    found = layout.in_time_range(orders, "invoicedate", "2011-07-01 00:00:00", "2011-10-01 00:00:00")
    text = plan_text(found)
    assert "PartitionFilters: [isnotnull(period" in text and "2011_h2" in text
    assert "2010_12" not in text.split("PartitionFilters")[1].split("\n")[0]
    assert layout.periods_for_range("2011-07-01 00:00:00", "2011-10-01 00:00:00") == ["2011_h2"]
    assert layout.periods_for_range("2010-12-15 00:00:00", "2011-01-02 00:00:00") == ["2010_12", "2011_h1"]


def test_bucketed_tables_join_without_exchange(spark, loaded):
    jobs.bucket_orders_and_items(spark, loaded)
    joined = star.join_items_orders(loaded.read("order_items"), loaded.read("orders"))
    # Large tables: no side small enough to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
    assert "Exchange" not in text
    assert "Bucketed: true" in text


def test_bucketed_lookup_prunes_buckets(spark, loaded):
    jobs.bucket_orders_and_items(spark, loaded)
    items = loaded.read("order_items")
    first = items.orderBy("transaction_id").first()
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        lookup = items.where((F.col("invoiceno") == first["invoiceno"]) & (F.col("stockcode") == first["stockcode"]))
        assert "SelectedBucketsCount: 1 out of" in plan_text(lookup)
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


def test_clustered_orders_push_customer_filter(spark, loaded):
    jobs.cluster_orders(spark, loaded)
    text = plan_text(loaded.read("orders").where(F.col("customerid") == 50000))
    assert "PushedFilters: [IsNotNull(customerid), EqualTo(customerid,50000)]" in text


def test_keys_use_no_single_partition_window(spark, small_dir):
    keyed = transform.key_lines(spark.read.parquet(f"{small_dir}/invoice_lines.parquet"))
    text = plan_text(keyed)
    assert "Window" not in text and "SinglePartition" not in text


def test_keys_do_not_depend_on_partition_count(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    cast = transform.cast_lines(lines)
    a = keys.number_rows(cast, KEY_ORDER, 5000, num_partitions=3)
    b = keys.number_rows(cast.repartition(5), KEY_ORDER, 5000, num_partitions=16)
    cols = [c for c in a.columns if c != "transaction_id"]
    left = sorted((r["transaction_id"], tuple(r[c] for c in cols)) for r in a.collect())
    right = sorted((r["transaction_id"], tuple(r[c] for c in cols)) for r in b.collect())
    assert [i for i, _ in left] == list(range(5000, 5000 + len(left)))
    assert left == right


def test_hot_identical_rows_spread_over_partitions(spark):
    # A third of the rows are one identical line (invented for the test).
    hot = [("1", "A", "Same", 1, "2011-01-01 00:00:00", Decimal("1.00"), 7.0, "X")] * 300
    rest = [(str(i), "B", "Other", 1, f"2011-02-{1 + i % 27:02d} 00:00:00", Decimal("1.00"), 8.0, "Y") for i in range(600)]
    lines = spark.createDataFrame(hot + rest, RAW_SCHEMA)
    keyed = transform.key_lines(lines, num_partitions=6)
    per_part = keyed.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_part) < 300
    got = sorted(r["transaction_id"] for r in keyed.collect())
    assert got == list(range(5000, 5900))
    first = keyed.where("transaction_id < 5300").select("invoiceno").distinct().collect()
    assert [r["invoiceno"] for r in first] == ["1"]


def test_item_load_reads_only_the_batch_id_range(spark, loaded):
    batches = jobs.normalised_batches(loaded.read(jobs.CLEAN))
    pending = jobs.pending_rows(loaded, batches)
    text = plan_text(pending["order_items"])
    assert "GreaterThanOrEqual(transaction_id," in text and "LessThanOrEqual(transaction_id," in text


def test_staging_runs_the_shuffles_of_its_source_once(spark):
    # Made up for the test.
    lines = [(str(i), "A", "cup", 1, "2011-03-07 09:05:00", None, 1.0, "France") for i in range(20)]
    store, read = Store(spark, prefix="once_"), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    export = spark.createDataFrame(lines, RAW_SCHEMA)
    jobs.run_extract(spark, store, export)
    more = export.withColumn("Country", seen("Country"))
    assert jobs.run_extract(spark, store, more.exceptAll(export.limit(5)))["row_count"] == 15
    assert read.value == 20
