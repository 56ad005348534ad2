"""The extended star schema equals a full rebuild, and months without new
sales keep their files."""

from __future__ import annotations

from decimal import Decimal

from salesmart import jobs, runs
from salesmart.schemas import RAW_SCHEMA

TABLES = ("dim_customer", "dim_product", "dim_date", "fact_sales")


def line(invoice, code, time, price="2.5", customer=7.0, quantity=2):
    return invoice, code, code.lower(), quantity, f"{time} 10:00:00", Decimal(price), customer, "UK"


def rows(store):
    return {t: sorted(map(str, store.read(t).drop(jobs.FACT_MONTH).collect())) for t in TABLES}


def test_extended_star_equals_a_rebuild(spark):
    first = [line("1", "A", "2011-01-05"), line("2", "B", "2011-02-05"), line("2", "B", "2011-02-05"), line("3", "A", "2011-03-05")]
    # A late line of invoice 1 with a time in April, a new product at a new date, and a new price that the stored product keeps out.
    second = [line("1", "A", "2011-04-01", "9"), line("4", "C", "2011-05-05", customer=8.0), line("5", "B", "2011-05-06", quantity=-1)]
    store = runs.new_store(spark)
    assert jobs.run_incremental_refresh(spark, store, spark.createDataFrame(first, RAW_SCHEMA)) == {
        "dim_customer": 1, "dim_product": 2, "dim_date": 3, "fact_sales": 4,
    }
    files = {f for f in store.read("fact_sales").inputFiles()}
    assert jobs.run_incremental_refresh(spark, store, spark.createDataFrame(second, RAW_SCHEMA)) == {
        "dim_customer": 1, "dim_product": 1, "dim_date": 1, "fact_sales": 2,
    }
    spark.catalog.refreshTable(store.name("fact_sales"))
    new = set(store.read("fact_sales").inputFiles()) - files
    assert files <= set(store.read("fact_sales").inputFiles())
    assert {f.split(f"{jobs.FACT_MONTH}=")[1][:7] for f in new} == {"2011-01", "2011-05"}
    assert jobs.update_star(spark, store) == dict.fromkeys(TABLES, 0)

    extended = rows(store)
    jobs.build_star(spark, store)
    assert extended == rows(store)
