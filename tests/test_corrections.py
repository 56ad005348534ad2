"""Restating a period, forgetting customers and replacing tables, on rows
worked out by hand."""

from __future__ import annotations

import glob
import os
from datetime import date
from decimal import Decimal

import pytest

from salesmart import jobs, runs
from salesmart.schemas import RAW_SCHEMA
from salesmart.session import shared_dir

TABLES = (jobs.STAGING, *jobs.BUILT)


def line(invoice, code, day, customer=7.0, quantity=2, price="2.5", country="UK"):
    return invoice, code, code.lower(), quantity, day and f"{day} 10:00:00", Decimal(price), customer, country


def frame(spark, lines):
    return spark.createDataFrame(lines, RAW_SCHEMA)


def contents(store, tables=TABLES):
    return {t: sorted(map(str, store.read(t).collect())) for t in tables}


def test_restated_store_equals_a_first_load_of_the_lines_in_force(spark):
    kept = [line("1", "A", "2011-01-05"), line("2", "B", "2011-01-31", None), line("3", "A", "2011-03-01", 8.0)]
    withdrawn = [line("4", "C", "2011-02-01"), line("4", "C", "2011-02-01"), line("1", "A", "2011-02-28", 7.0, 9)]
    corrected = [line("4", "A", "2011-02-01", 9.0, 1, "7", "FR"), line("5", "D", "2011-02-02", quantity=-1)]
    outside = [line("6", "E", "2011-03-01"), line("6", "E", "2011-03-01"), line("7", "E", None, None)]
    store = runs.new_store(spark)
    jobs.run_refresh(spark, store, frame(spark, kept + withdrawn))
    record = frame(spark, corrected + outside)
    assert jobs.restate_period(spark, store, record, "2011-02-01", "2011-03-01") == {"set_aside": 3, "fact_sales": 3}

    fresh = runs.new_store(spark)
    jobs.run_refresh(spark, fresh, frame(spark, kept + corrected))
    assert contents(store) == contents(fresh)
    aside = contents(store, [jobs.SET_ASIDE])
    assert jobs.restate_period(spark, store, record, "2011-02-01", "2011-03-01") == {"set_aside": 0, "fact_sales": 3}
    assert contents(store) == contents(fresh) and contents(store, [jobs.SET_ASIDE]) == aside


def test_restating_needs_all_lines(spark):
    first, second = frame(spark, [line("1", "A", "2011-01-05")]), frame(spark, [line("2", "A", "2011-02-05"), line("3", "A", "2011-02-06")])
    store = runs.new_store(spark)
    jobs.run_refresh(spark, store, first)
    jobs.run_refresh(spark, store, second)
    before = contents(store)
    with pytest.raises(ValueError, match="do not account"):
        jobs.restate_period(spark, store, first, "2011-02-01")
    assert contents(store) == before

    store = runs.new_store(spark)
    jobs.run_refresh_new_lines(spark, store, first)
    jobs.run_refresh_new_lines(spark, store, second)
    assert jobs.restate_period(spark, store, second.limit(0), "2011-02-06")["fact_sales"] == 2
    assert store.read(jobs.RECEIVED).count() == 2


def files_naming(spark, folder, customer):
    """Parquet files under ``folder`` with ``customer`` in a customer column."""
    found = []
    for path in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        rows = spark.read.parquet(path)
        columns = [c for c in rows.columns if c.lower() == "customerid"]
        if columns and rows.where(rows[columns[0]] == customer).count():
            found.append(path)
    return found


def test_forgotten_customers_leave_no_trace(spark, tmp_path):
    lines = [
        line("1", "A", "2011-01-05", 1.0), line("1", "B", "2011-01-05", 1.0), line("2", "A", "2011-01-06", 2.0),
        # Customer 2 only gave something back since, and customer 3 has a line of no value.
        line("C2", "A", "2011-08-01", 2.0, -1), line("3", "A", "2011-01-07", 3.0), line("4", "A", "2011-06-01", 3.0, 1, "0"),
        line("5", "A", "2011-01-08", None),
    ]
    store = runs.new_store(spark)
    jobs.run_refresh(spark, store, frame(spark, lines))
    before = store.read("fact_sales").drop("customerid").orderBy("transaction_id").collect()
    assert jobs.forget_customers(spark, store, "2011-06-01") == 1
    assert store.read("fact_sales").drop("customerid").orderBy("transaction_id").collect() == before
    assert sorted(r[0] or 0 for r in store.read("fact_sales").select("customerid").collect()) == [0, 0, 2, 3]
    for table in ("customers", "dim_customer"):
        assert {r["customerid"] for r in store.read(table).collect()} == {2, 3}
    assert store.read(jobs.STAGING).where("CustomerID is null").count() == 3
    root = store.root.removeprefix("file:")
    assert files_naming(spark, root, 2) and not files_naming(spark, root, 1)

    after = contents(store)
    assert jobs.forget_customers(spark, store, "2011-06-01") == 0
    assert contents(store) == after


def test_refresh_leaves_no_copies_in_the_shared_folder(spark):
    store = runs.new_store(spark)
    before = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    jobs.run_refresh(spark, store, frame(spark, [line("1", "A", "2011-01-05")]))
    assert set(os.listdir(shared_dir(spark).removeprefix("file:"))) - before <= {os.path.basename(store.root)}


def test_equal_tables_hold_the_same_rows_equally_often(spark):
    from salesmart.operators.checks import same_rows

    table = lambda *rows: spark.createDataFrame(rows, "a int, b string")
    twice = table((1, None), (1, None), (2, "x"))
    assert same_rows(twice, table((2, "x"), (1, None), (1, None)))
    assert not same_rows(twice, table((1, None), (2, "x")))
    assert not same_rows(table((1, None)), twice)


def test_repeated_load_leaves_no_copies_in_the_shared_folder(spark, small_dir):
    before = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    assert all(r["same_rows"] for r in runs.rerun_no_op(spark, small_dir).collect())
    assert not [name for name in set(os.listdir(shared_dir(spark).removeprefix("file:"))) - before if name.startswith("first-run")]


def test_forgetting_keeps_a_fact_stored_by_month(spark):
    store = runs.new_store(spark)
    jobs.run_incremental_refresh(spark, store, frame(spark, [line("1", "A", "2011-01-05", 1.0), line("2", "A", "2011-07-05", 2.0)]))
    assert jobs.forget_customers(spark, store, "2011-06-01") == 1
    added = jobs.run_incremental_refresh(spark, store, frame(spark, [line("3", "A", "2011-08-05", 2.0)]))
    assert added["fact_sales"] == 1
    got = {(r["invoiceno"], r["customerid"], r[jobs.FACT_MONTH]) for r in store.read("fact_sales").collect()}
    assert got == {("1", None, "2011-01"), ("2", 2, "2011-07"), ("3", 2, "2011-08")}
    assert any(f"{jobs.FACT_MONTH}=2011-01" in f for f in store.read("fact_sales").inputFiles())


def test_interrupted_swap_is_finished(spark):
    store = runs.new_store(spark)
    store.replace(spark.range(3), "orders")

    def fail(name):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        store.swap("orders", fail)
    assert store.read("orders").count() == 3
    # As if the job had ended between dropping the old version and naming the new one.
    spark.range(5).write.format("parquet").saveAsTable(store._next_version("orders"))
    store.drop("orders")
    store.finish_swap("orders")
    assert store.read("orders").count() == 5


FACT = "invoiceno string, date_id date, customerid int, stockcode string, quantity int, revenue decimal(29,4)"


def test_cube_counts_each_order_and_customer_once(spark):
    from salesmart.plans.cube import sales_cube

    rows = [
        ("1", date(2011, 1, 5), 1, "A", 2, Decimal("1.005")), ("1", date(2011, 1, 5), 1, "B", 1, Decimal("1")),
        ("2", date(2011, 2, 5), 1, "A", 1, Decimal("1")), ("3", date(2011, 4, 1), 2, "A", 4, Decimal("1")),
    ]
    customers = spark.createDataFrame([(1, None), (2, "UK")], "customerid int, country string")
    found = {tuple(r)[:6]: tuple(r)[6:] for r in sales_cube(spark.createDataFrame(rows, FACT), customers).collect()}
    assert found[True, None, None, None, None, None] == (8, Decimal("4.01"), 3, 2)
    assert found[False, None, None, None, None, None] == (4, Decimal("3.01"), 2, 1)
    assert found[False, None, "A", 2011, 1, None] == (3, Decimal("2.01"), 2, 1)
    assert found[False, "UK", "A", 2011, 2, 4] == (4, Decimal("1.00"), 1, 1)
    assert (False, "UK", "B", None, None, None) not in found
    assert sales_cube(spark.createDataFrame([], FACT), customers).count() == 0


def test_cube_adds_subtotals_after_the_lines_are_summed(spark):
    from salesmart.plans.cube import sales_cube

    # Grouping sets would send every line through the shuffle once for each level.
    customers = spark.createDataFrame([(1, "France")], "customerid int, country string")
    cube = sales_cube(spark.createDataFrame([], FACT), customers)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()


def test_forecast_is_the_median_of_known_periods(spark):
    from salesmart.plans.forecast import demand_forecast

    sold = [
        # One bulk order in the last period, and sales of the period to forecast.
        ("old", "2011-06-30", 900), ("old", "2011-06-02", 10), ("old", "2011-05-05", 20), ("old", "2011-07-01", 5), ("old", "2011-07-28", 6),
        ("new", "2011-06-03", 8), ("later", "2011-07-01", 50), ("gone", "2010-12-01", 40),
    ]
    fact = spark.createDataFrame([("1", date.fromisoformat(d), 1, c, q, Decimal(1)) for c, d, q in sold], FACT)
    want = {("old", 11, 900, 20.0), ("new", 0, 8, 8.0), ("gone", 0, 0, 0.0)}
    assert {tuple(r) for r in demand_forecast(fact).collect()} == want
    changed = fact.where("date_id <= '2011-06-30'")
    assert {r[0]: r[3] for r in demand_forecast(changed, date(2011, 6, 30)).collect()} == {r[0]: r[3] for r in want}
    assert demand_forecast(fact.limit(0)).count() == 0
