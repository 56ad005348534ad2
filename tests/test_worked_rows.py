"""Joins, sums, reports and checks over a few invented lines whose results
are worked out by hand, and loads that must leave stored rows alone."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart import jobs, runs
from salesmart.operators.checks import IntegrityError, check_missing_references
from salesmart.plans import normalise, transform
from salesmart.schemas import RAW_SCHEMA
from salesmart.sources.tables import Store

D = Decimal
LINES = [
    ("100", "A1", "Mug", 2, "2010-12-01 08:00:00", D("2.50"), 1.0, "France"),
    ("100", "A1", "Mug", 2, "2010-12-01 08:00:00", D("2.50"), 1.0, "France"),
    ("101", "B2", "Frame", 1, "2010-12-31 23:59:00", D("1.005"), 2.0, "Spain"),
    ("101", "A1", "Mug", 1, "2011-01-01 00:00:00", D("2.50"), 2.0, "Spain"),
    ("C103", "A1", "Mug", -1, "2011-02-02 10:00:00", D("2.50"), 1.0, "France"),
    ("106", "A1", "Mug", 0, "2011-03-02 09:00:00", D("2.50"), 2.0, "Spain"),
    ("107", "A1", "Large mug", 1, "2011-07-01 00:00:00", D("2.75"), 1.0, "Belgium"),
    ("107", "A1", "Large mug", 1, "2011-07-01 00:00:00", D("3.00"), 1.0, "Belgium"),
    ("108", "C3", "Large mug", 4, "2011-07-04 12:00:00", D("1.00"), 3.0, "Italy"),
    ("109", "D4", None, 1, "2011-07-04 13:00:00", D("0.001"), 3.0, "Italy"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lines"))
    spark.createDataFrame(LINES, RAW_SCHEMA).write.parquet(f"{path}/invoice_lines.parquet")
    return path


@pytest.fixture()
def store(spark):
    return Store(spark, prefix=f"worked{os.urandom(4).hex()}_")


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


# The latest price of A1 is 3.00, so its 7 units are worth 21.00.
WORKED = {
    "customer_first_order": [(1, date(2010, 12, 1), "France"), (2, date(2010, 12, 31), "Spain"), (3, date(2011, 7, 4), "Italy")],
    "cohort_retention": [
        (date(2010, 12, 1), 0, 2, 2, 1.0, D("16.01")),
        (date(2010, 12, 1), 7, 2, 1, 0.5, D("6.00")),
        (date(2011, 7, 1), 0, 1, 1, 1.0, D("4.00")),
    ],
    "revenue_price_audit": [(2010, 12, D("16.01"), D("13.51"), D("2.50")), (2011, 7, D("10.00"), D("9.75"), D("0.25"))],
    "match_returns_to_sales": [(5004, 1, "A1", -1, 5001, D("2.5000"))],
    "grouped_sum": [("A1", 7, D("21.0000")), ("B2", 1, D("1.0050")), ("C3", 4, D("4.0000")), ("D4", 1, D("0.0010"))],
    "count_distinct": [("France", 2), ("Italy", 2), ("Spain", 1)],
    "round_money": [(1, D("18.00")), (2, D("4.01")), (3, D("4.00"))],
    "top_k": [("A1", D("21.00")), ("B2", D("1.01")), ("C3", D("4.00")), ("D4", D("0.00"))],
    "monthly_revenue_trend": [(2010, 12, D("16.01")), (2011, 7, D("10.00"))],
    "top_countries_by_revenue": [("France", D("18.00"), 2), ("Italy", D("4.00"), 2), ("Spain", D("4.01"), 1)],
    "products_with_conflicting_latest": [("A1", 2, "Large mug", D("3.0000"))],
    "customers_with_two_countries": [(1, 2, "France")],
}


@pytest.mark.parametrize("name", WORKED)
def test_worked_result(spark, folder, name):
    assert rows(getattr(runs, name)(spark, folder)) == WORKED[name]


def test_fact_dates_and_countries(spark, folder):
    fact = runs.fact_sales(spark, folder).select("invoiceno", F.col("date_id").cast("string"), "customerid", "stockcode", "revenue")
    assert ("101", "2010-12-31", 2, "A1", D("3.0000")) in rows(fact)
    assert fact.count() == 8
    joined = runs.join_fact_dimension(spark, folder)
    assert joined.groupBy("country").count().orderBy("country").collect() == [("France", 4), ("Italy", 2), ("Spain", 2)]


def test_latest_product_combines_before_its_only_shuffle(spark, folder):
    clean = transform.cast_lines(spark.read.parquet(f"{folder}/invoice_lines.parquet")).withColumn("transaction_id", F.lit(1))
    plan = normalise.products_batch(clean)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_max_by" in plan and "Join" not in plan


def test_missing_parents_are_found(spark):
    items = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None)], "id int, code string")
    parents = spark.createDataFrame([("a",)], "code string")
    assert {r["code"] for r in check_missing_references(items, parents, ["code"]).collect()} >= {"b"}


def test_a_broken_report_leaves_the_others(spark, store):
    jobs.run_refresh(spark, store, spark.createDataFrame(LINES, RAW_SCHEMA))
    path = store.read("dim_product").inputFiles()[0].removeprefix("file://").removeprefix("file:")
    with open(path, "wb") as file:  # deliberately unreadable, made up for the test
        file.write(b"not a table")
    crc = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    done = {r["report"]: r for r in jobs.run_reports(spark, store)}
    assert done["top_products_by_revenue"]["failed"] and done["top_products_by_revenue"]["rows"] == 0
    assert [done[n]["rows"] for n in ("top_countries_by_revenue", "monthly_revenue_trend")] == [3, 2]


def test_notebook_refresh_refuses_long_codes_and_keeps_orders(spark, store):
    jobs.run_notebook_refresh(spark, store, spark.createDataFrame(LINES, RAW_SCHEMA), show=False)
    before = store.read("orders").count()
    for bad in (
        ("110", "X" * 51, "Long", 1, "2011-08-01 00:00:00", D("1.00"), 1.0, "France"),
        ("110", "A1", "Late", 1, "2031-08-01 00:00:00", D("1.00"), 1.0, "France"),
    ):
        with pytest.raises((IntegrityError, Exception), match="len_stockcode|outside every period"):
            jobs.run_notebook_refresh(spark, store, spark.createDataFrame([*LINES, bad], RAW_SCHEMA), show=False)
        assert store.read("orders").count() == before


def test_clustered_orders_have_narrow_times_and_a_customer_filter(spark, store):
    many = [(str(i), "A1", "Mug", 1, f"2011-{1 + i % 12:02d}-{1 + i % 28:02d} 00:00:00", D("1.00"), float(i % 97), "France") for i in range(4000)]
    jobs.run_refresh(spark, store, spark.createDataFrame(many, RAW_SCHEMA))
    jobs.cluster_orders(spark, store)
    spans = []
    for path in store.read("orders").inputFiles():
        footer = pq.ParquetFile(path.removeprefix("file://").removeprefix("file:")).metadata
        names = [footer.schema.column(i).name for i in range(footer.num_columns)]
        stats = footer.row_group(0).column(names.index("invoicedate")).statistics
        spans.append((stats.max - stats.min).days)
    assert len(spans) > 3 and max(spans) < 120
