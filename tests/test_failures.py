"""Loads refuse rows that break a key, reference, value, length or period
rule, before anything is written.  Inputs are invented for the test."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.checks import IntegrityError
from salesmart.plans.transform import MissingColumnsError
from salesmart.schemas import RAW_SCHEMA
from salesmart.sources.tables import Store

ROWS = [
    ("100", "A1", "Mug", 2, "2010-12-01 08:00:00", Decimal("2.50"), 1.0, "France"),
    ("101", "B2", "Frame", 1, "2011-02-01 09:00:00", Decimal("1.00"), 2.0, "Spain"),
]


def export(spark, rows=ROWS):
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture()
def store(spark):
    return Store(spark, prefix=f"fail{os.urandom(4).hex()}_")


def staged(spark, store, rows):
    jobs.run_extract(spark, store, export(spark, rows))
    jobs.run_transform(spark, store)


def test_missing_column_is_named(spark, store):
    jobs.run_extract(spark, store, export(spark).drop("UnitPrice"))
    with pytest.raises(MissingColumnsError, match="UnitPrice"):
        jobs.run_transform(spark, store)
    assert not store.exists(jobs.CLEAN)


def test_unreadable_date_fails_the_transform(spark, store):
    rows = ROWS + [("102", "A1", "Mug", 1, "12/1/2010 8:26", Decimal("2.50"), 3.0, "Italy")]
    jobs.run_extract(spark, store, export(spark, rows))
    with pytest.raises(Exception, match="(?i)unreadable|parse|CANNOT_PARSE"):
        jobs.run_transform(spark, store)


def test_customer_id_outside_int_range_fails(spark, store):
    rows = ROWS + [("103", "A1", "Mug", 1, "2011-01-01 00:00:00", Decimal("2.50"), 3.0e10, "Italy")]
    jobs.run_extract(spark, store, export(spark, rows))
    with pytest.raises(Exception, match="(?i)overflow|cast|outside the int range"):
        jobs.run_transform(spark, store)


def test_long_stock_code_is_a_length_violation(spark, store):
    rows = ROWS + [("104", "X" * 51, "Long", 1, "2011-03-01 00:00:00", Decimal("1.00"), 1.0, "France")]
    staged(spark, store, rows)
    with pytest.raises(IntegrityError, match="len_stockcode"):
        jobs.run_normalise(spark, store)
    for table in ("customers", "products", "orders", "order_items"):
        assert store.read(table).count() == 0


def test_item_without_order_is_a_reference_violation(spark, store):
    staged(spark, store, ROWS)
    # An item whose invoice has no order, planted in the clean table.
    clean = store.read(jobs.CLEAN)
    planted = clean.limit(1).withColumn("transaction_id", F.lit(9999).cast("bigint")).withColumn("invoiceno", F.lit(None).cast("string"))
    store.append(planted, jobs.CLEAN)
    with pytest.raises(IntegrityError, match="pk_invoiceno"):
        jobs.run_normalise(spark, store)


def test_negative_price_is_a_check_violation_and_null_passes(spark, store):
    rows = ROWS
    staged(spark, store, rows)
    clean = store.read(jobs.CLEAN)
    store.append(clean.limit(1).withColumn("transaction_id", F.lit(9000).cast("bigint"))
                 .withColumn("stockcode", F.lit("NULLPRICE")).withColumn("unitprice", F.lit(None).cast("decimal(18,4)"))
                 .withColumn("invoicedate", F.lit("2012-01-01 00:00:00").cast("timestamp_ntz")), jobs.CLEAN)
    assert jobs.run_normalise(spark, store)["insert_products"] == 3
    store.append(clean.limit(1).withColumn("transaction_id", F.lit(9001).cast("bigint"))
                 .withColumn("stockcode", F.lit("NEG")).withColumn("unitprice", F.lit(-1).cast("decimal(18,4)")), jobs.CLEAN)
    with pytest.raises(IntegrityError, match="ck_unitprice"):
        jobs.run_normalise(spark, store)


def test_order_outside_every_period_fails_the_partitioned_load(spark, store):
    rows = ROWS + [("105", "A1", "Mug", 1, "2012-01-01 00:00:00", Decimal("2.50"), 1.0, "France")]
    staged(spark, store, rows)
    jobs.run_normalise(spark, store)
    with pytest.raises(Exception, match="outside every period"):
        jobs.load_orders_by_period(spark, store)


def test_failed_report_is_isolated(spark, store):
    staged(spark, store, ROWS)
    jobs.run_normalise(spark, store)
    jobs.build_star(spark, store)
    store.drop("dim_product")
    results = {r["report"]: r for r in jobs.run_reports(spark, store)}
    assert results["top_products_by_revenue"]["failed"] and results["top_products_by_revenue"]["rows"] == 0
    assert not results["top_countries_by_revenue"]["failed"] and results["top_countries_by_revenue"]["rows"] == 2
    assert not results["monthly_revenue_trend"]["failed"]


def test_truncate_load_refuses_non_table_input(spark, store):
    store.replace(export(spark), jobs.STAGING)
    with pytest.raises(TypeError):
        store.truncate_load([("100",)], jobs.STAGING)
    assert store.read(jobs.STAGING).count() == 2
