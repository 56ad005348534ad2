"""Runnable jobs over a folder of input tables.

Every function here takes a session and ``data_dir``, the folder holding
the Parquet tables ``invoice_lines``, ``invoice_lines_next``,
``known_customers`` and ``known_products``, runs one job of the library
on them and returns its result as a DataFrame.  Jobs that store tables
write them into a fresh ``Store`` under the session's shared folder and
return what they stored, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import checks, keys, layout
from salesmart.plans import cube, customers, forecast, history, normalise, products, reports, returns, star, transform
from salesmart.plans.chain import Chain
from salesmart.schemas import KEY_START, KEYED_SCHEMA, RAW_SCHEMA
from salesmart.sources import csv as csv_source
from salesmart.sources import jdbc
from salesmart.sources.tables import Store
from salesmart.session import fresh_folder, shuffles_removed, working_folder

INPUT_TABLES = ("invoice_lines", "invoice_lines_next", "known_customers", "known_products")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_store(spark: SparkSession) -> Store:
    """A store of its own, so concurrent runs never share tables."""
    return Store(spark, prefix=f"s{uuid.uuid4().hex[:10]}_")


def _summary_frame(spark: SparkSession, row: dict, ddl: str) -> DataFrame:
    """A one-row summary (a handful of counts) as a DataFrame."""
    names = [part.strip().split(" ")[0] for part in ddl.split(",")]
    return spark.createDataFrame([tuple(row[n] for n in names)], ddl)


def _chain(spark: SparkSession, data_dir: str, key_start: int = KEY_START) -> Chain:
    return Chain(read_input(spark, data_dir, "invoice_lines"), key_start)


def staged_store(spark: SparkSession, data_dir: str, source: str = "invoice_lines") -> Store:
    store = new_store(spark)
    jobs.run_extract(spark, store, read_input(spark, data_dir, source))
    return store


def transformed_store(spark: SparkSession, data_dir: str) -> tuple[Store, dict]:
    store = staged_store(spark, data_dir)
    return store, jobs.run_transform(spark, store)


def normalised_store(spark: SparkSession, data_dir: str) -> tuple[Store, dict]:
    store, _ = transformed_store(spark, data_dir)
    return store, jobs.run_normalise(spark, store)


def star_store(spark: SparkSession, data_dir: str) -> tuple[Store, dict]:
    store, _ = normalised_store(spark, data_dir)
    return store, jobs.build_star(spark, store)


# -- guards, filters and keys -----------------------------------------------
def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns missing from the staged export (raises if any)."""
    staged = read_input(spark, data_dir, "invoice_lines")
    missing = transform.missing_columns(staged)
    transform.require_columns(staged)
    return spark.createDataFrame([(m,) for m in missing], "missing_column string")


def empty_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """'no_data' for an empty export (the transform then writes nothing),
    else 'ready' with its row count, repeated rows counted each time."""
    store = staged_store(spark, data_dir)
    staged = store.read(jobs.STAGING)
    guard = transform.guard_input(staged)
    if guard["status"] == "no_data":
        jobs.run_transform(spark, store)
    else:
        guard["rows_processed"] = staged.count()
    return _summary_frame(spark, guard, "status string, rows_processed bigint")


def reject_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without a customer, written unchanged to the rejected audit table."""
    store = new_store(spark)
    store.append(transform.rejected_rows(read_input(spark, data_dir, "invoice_lines")), jobs.REJECTED)
    return store.read(jobs.REJECTED)


def keep_non_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.with_customer(read_input(spark, data_dir, "invoice_lines"))


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.lowercase_columns(read_input(spark, data_dir, "invoice_lines"))


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).clean


def sales_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, as the transform writes them to the returns table."""
    store, _ = transformed_store(spark, data_dir)
    return store.read(jobs.RETURNS)


def nonzero_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.nonzero_quantity(_chain(spark, data_dir).keyed)


def discarded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).discarded


def reconcile_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.split_counts(read_input(spark, data_dir, "invoice_lines"))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).keyed


def surrogate_key_continue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the next export from the stored clean table's highest id plus one."""
    store, _ = transformed_store(spark, data_dir)
    start = keys.next_key(store.read_if_exists(jobs.CLEAN), default=KEY_START)
    return transform.key_lines(read_input(spark, data_dir, "invoice_lines_next"), start)


def max_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.max_key(_chain(spark, data_dir).clean)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.latest_per_key(_chain(spark, data_dir).clean, "stockcode", "invoicedate")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview_rows(_chain(spark, data_dir).keyed, 10)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected, computed and renamed columns of the clean lines: the invoice,
    the sale date, the units and the line amount at the line's own price."""
    clean = _chain(spark, data_dir).clean
    return clean.select(
        "transaction_id",
        F.col("invoiceno").alias("invoice"),
        F.to_date("invoicedate").alias("sale_date"),
        F.col("quantity").alias("units"),
        (F.col("quantity") * F.col("unitprice")).alias("line_amount"),
    )


# -- scalar functions -------------------------------------------------------
def cast_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.functions.scalars import cast_customer_id as cast_id, missing_customer

    lines = read_input(spark, data_dir, "invoice_lines")
    ids = lines.where(~missing_customer("CustomerID")).select(F.col("CustomerID").alias("customer_id_raw")).distinct()
    return ids.select("customer_id_raw", cast_id("customer_id_raw").alias("customerid"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.functions.scalars import parse_invoice_time

    lines = read_input(spark, data_dir, "invoice_lines")
    texts = lines.where(F.col("InvoiceDate").isNotNull()).select(F.col("InvoiceDate").alias("invoice_date_text")).distinct()
    return texts.select("invoice_date_text", parse_invoice_time("invoice_date_text").alias("invoicedate"))


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    times = _chain(spark, data_dir).sales_orders.select("invoicedate").distinct()
    return times.select("invoicedate", F.to_date("invoicedate").alias("date_id"))


def extract_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.functions.scalars import date_parts

    times = _chain(spark, data_dir).sales_orders.select("invoicedate").distinct()
    parts = date_parts("invoicedate")
    return times.select("invoicedate", *[parts[p].alias(p) for p in ("year", "month", "quarter")])


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).sales_dim_date.select("date_id", "day_of_week")


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return star.line_revenues(c.order_items, c.products)


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_customer(_chain(spark, data_dir).sales_fact)


# -- integrity checks -------------------------------------------------------
def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = normalise.order_headers(_chain(spark, data_dir).ranked_clean)
    return checks.check_primary_key(headers, ["invoiceno"]).select("invoiceno", F.col("n_rows").cast("bigint"))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _chain(spark, data_dir).clean
    parent = read_input(spark, data_dir, "known_products")
    return checks.check_foreign_key(clean, parent, ["stockcode"]).select("transaction_id", "stockcode")


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = _chain(spark, data_dir).keyed
    rules = {"unitprice >= 0": F.col("unitprice") >= 0, "quantity >= 0": F.col("quantity") >= 0}
    return checks.check_predicate(keyed, rules)


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_column_types(read_input(spark, data_dir, "invoice_lines"))


def validate_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = normalised_store(spark, data_dir)
    return checks.validate_tables(
        store.read("customers"), store.read("products"), store.read("orders"), store.read("order_items")
    )


# -- normalised tables --------------------------------------------------------
def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = normalised_store(spark, data_dir)
    return store.read("customers")


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = normalised_store(spark, data_dir)
    return store.read("products")


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = normalised_store(spark, data_dir)
    return store.read("orders")


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = normalised_store(spark, data_dir)
    return store.read("order_items")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise.order_headers(_chain(spark, data_dir).ranked_clean)


def customers_with_two_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise.customers_with_two_countries(_chain(spark, data_dir).ranked_clean, transform.RANK)


def products_with_conflicting_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise.products_with_conflicting_latest(_chain(spark, data_dir).ranked_clean, transform.RANK)


def merge_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unseen stock codes to the stored product table (known_products);
    a second merge of the same batch inserts nothing."""
    store = new_store(spark)
    store.replace(read_input(spark, data_dir, "known_products"), "products")
    batch = _chain(spark, data_dir).products
    store.insert_if_absent(batch, "products", ["stockcode"])
    again = store.insert_if_absent(batch, "products", ["stockcode"])
    if again:
        raise RuntimeError(f"a repeated merge inserted {again} rows")
    return store.read("products")


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unseen customers to the stored customer table (known_customers);
    a second merge of the same batch inserts nothing."""
    store = new_store(spark)
    store.replace(read_input(spark, data_dir, "known_customers"), "customers")
    batch = _chain(spark, data_dir).customers.select(F.col("customerid").cast("bigint"), "country")
    store.insert_if_absent(batch, "customers", ["customerid"])
    again = store.insert_if_absent(batch, "customers", ["customerid"])
    if again:
        raise RuntimeError(f"a repeated merge inserted {again} rows")
    return store.read("customers")


# -- star schema --------------------------------------------------------------
def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = star_store(spark, data_dir)
    return store.read("dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = star_store(spark, data_dir)
    return store.read("dim_product")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = star_store(spark, data_dir)
    return store.read("dim_date")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = star_store(spark, data_dir)
    return store.read("fact_sales")


def join_items_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return star.join_items_orders(c.order_items, c.orders)


def join_items_products(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return star.join_items_products(c.order_items, c.products)


def join_items_orders_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return star.join_items_orders_composite(c.order_items_dated, c.orders_by_time)


def join_fact_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return star.join_fact_dimension(c.fact_sales, c.dim_customer)


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grouped_sum(_chain(spark, data_dir).sales_fact, "stockcode")


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return reports.count_distinct_orders(c.sales_fact, c.sales_customers)


def approx_orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return reports.approx_orders_by_country(c.sales_fact, c.sales_customers)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_codes_by_revenue(_chain(spark, data_dir).sales_fact, 5)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sort_dates(_chain(spark, data_dir).sales_dim_date)


def top_countries_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).top_countries_by_revenue()


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).top_products_by_revenue()


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).monthly_revenue_trend()


def orders_by_customer(spark: SparkSession, data_dir: str, customerid: int = 50000) -> DataFrame:
    """One customer's orders, from the order table clustered on customer."""
    store, _ = normalised_store(spark, data_dir)
    jobs.cluster_orders(spark, store)
    return reports.orders_by_customer(store.read("orders"), customerid)


def items_by_invoice_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the invoice and product of the lowest-id item, from the
    bucketed item table (the lookup reads one bucket)."""
    store, _ = normalised_store(spark, data_dir)
    first = store.read("order_items").orderBy("transaction_id").select("invoiceno", "stockcode").first()
    jobs.bucket_orders_and_items(spark, store)
    return reports.items_by_invoice_product(store.read("order_items"), first["invoiceno"], first["stockcode"])


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.count_rows({name: read_input(spark, data_dir, name) for name in INPUT_TABLES})


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    store = staged_store(spark, data_dir)
    return checks.profile_columns(store.read(jobs.STAGING))


# -- stage jobs ---------------------------------------------------------------
def run_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    store = staged_store(spark, data_dir)
    result = jobs.run_transform(spark, store)
    return _summary_frame(
        spark, result,
        "status string, valid_transactions bigint, returns bigint, total_processed bigint, rejected bigint, discarded bigint",
    )


NORMALISE_SUMMARY = (
    "status string, source_table string, schema_ready boolean, total_inserted bigint, insert_customers bigint, "
    "insert_products bigint, insert_orders bigint, insert_order_items bigint"
)


def run_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    _, result = normalised_store(spark, data_dir)
    return _summary_frame(spark, result, NORMALISE_SUMMARY)


STAR_SUMMARY = (
    "status string, dim_customer bigint, dim_product bigint, dim_date bigint, fact_table_rows bigint, "
    "top_countries_by_revenue bigint, top_products_by_revenue bigint, monthly_revenue_trend bigint, failed_queries int"
)


def star_summary_row(result: dict) -> dict:
    return {"status": result["status"], **result["dimension_tables"], "fact_table_rows": result["fact_table_rows"],
            **result["analytics_queries"], "failed_queries": result["failed_queries"]}


def run_star(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = normalised_store(spark, data_dir)
    return _summary_frame(spark, star_summary_row(jobs.run_star(spark, store)), STAR_SUMMARY)


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    store, sizes = star_store(spark, data_dir)
    results = jobs.run_reports(spark, store, sizes=sizes)
    return spark.createDataFrame([(r["report"], r["rows"], r["failed"]) for r in results], "report string, rows bigint, failed boolean")


def stages_frame(spark: SparkSession, stages: list[dict]) -> DataFrame:
    return spark.createDataFrame([(s["stage"], s["status"], s["rows"]) for s in stages], "stage string, status string, rows bigint")


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two daily refreshes in a row on kept stores; the final fact table."""
    store = new_store(spark)
    jobs.run_refresh(spark, store, read_input(spark, data_dir, "invoice_lines"))
    jobs.run_refresh(spark, store, read_input(spark, data_dir, "invoice_lines_next"))
    return store.read("fact_sales")


RERUN_TABLES = ("retail_data_rejected", "retail_data_clean", "retail_data_returns", "customers", "products",
                "orders", "order_items", "dim_customer", "dim_product", "dim_date", "fact_sales")


def rerun_no_op(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the same export with keys restarting: the second run changes
    nothing and its normalise reports no_op."""
    store = new_store(spark)
    source = read_input(spark, data_dir, "invoice_lines")
    jobs.run_refresh(spark, store, source, continue_keys=False, rejected_mode="replace")
    with working_folder(spark, "first-run") as folder, shuffles_removed(spark):
        first_counts = {}
        for table in RERUN_TABLES:
            store.read(table).write.parquet(f"{folder}/{table}")
            first_counts[table] = spark.read.parquet(f"{folder}/{table}").count()
        stages = jobs.run_refresh(spark, store, source, continue_keys=False, rejected_mode="replace")
        normalised = next(s for s in stages if s["stage"] == "normalise")
        if normalised["status"] != "no_op":
            raise RuntimeError(f"second load inserted rows: {normalised['summary']}")
        out = []
        for table in RERUN_TABLES:
            before, after = spark.read.parquet(f"{folder}/{table}"), store.read(table)
            out.append((table, first_counts[table], after.count(), checks.same_rows(before, after)))
    return spark.createDataFrame(out, "table_name string, rows_after_first bigint, rows_after_second bigint, same_rows boolean")


def rerun_same_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the same export with continued keys: items and revenue double."""
    store = new_store(spark)
    source = read_input(spark, data_dir, "invoice_lines")
    jobs.run_refresh(spark, store, source)
    stages = jobs.run_refresh(spark, store, source)
    loaded = next(s for s in stages if s["stage"] == "normalise")["summary"]
    if loaded["status"] != "success" or loaded["insert_order_items"] == 0 or any(
        loaded[f"insert_{t}"] for t in ("customers", "products", "orders")
    ):
        raise RuntimeError(f"the second load should add order items only: {loaded}")
    return reports.top_countries_by_revenue(store.read("fact_sales"), store.read("dim_customer"))


def notebook_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_store(spark)
    jobs.run_notebook_refresh(spark, store, read_input(spark, data_dir, "invoice_lines"))
    return store.read("fact_sales")


def monthly_revenue_trend_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_store(spark)
    jobs.run_notebook_refresh(spark, store, read_input(spark, data_dir, "invoice_lines"), show=False)
    return reports.monthly_revenue_trend(store.read("fact_sales"), store.read("dim_date"))


def load_orders_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = normalised_store(spark, data_dir)
    jobs.load_orders_by_period(spark, store)
    return store.read("orders")


def load_order_items_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = normalised_store(spark, data_dir)
    jobs.load_orders_by_period(spark, store)
    jobs.load_dated_items(spark, store)
    return store.read("order_items")


def range_partition_write(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = normalised_store(spark, data_dir)
    jobs.load_orders_by_period(spark, store)
    return store.read("orders").groupBy("period").agg(F.count(F.lit(1)).alias("order_rows"))


def orders_in_date_range(spark: SparkSession, data_dir: str, low: str = "2011-07-01 00:00:00", high: str = "2011-10-01 00:00:00") -> DataFrame:
    """Orders in [low, high) from the period-partitioned table, reading only matching periods."""
    store, _ = normalised_store(spark, data_dir)
    jobs.load_orders_by_period(spark, store)
    return layout.in_time_range(store.read("orders"), "invoicedate", low, high).select("invoiceno", "invoicedate", "customerid")


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = normalised_store(spark, data_dir)
    jobs.cluster_orders(spark, store)
    return store.read("orders")


def bucketed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-bucket orders and items on invoice number, join them without an
    exchange (every item has its order), and return the items read back."""
    store, _ = normalised_store(spark, data_dir)
    jobs.bucket_orders_and_items(spark, store)
    items = store.read("order_items")
    joined, total = jobs.bucketed_items_with_orders(store).count(), items.count()
    if joined != total:
        raise RuntimeError(f"{total - joined} items lack their order")
    return items


# -- sources, sinks and table operations ---------------------------------------
def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as CSV files and read the folder back."""
    folder = fresh_folder(spark, "csv-export")
    csv_source.write_csv(read_input(spark, data_dir, "invoice_lines"), folder)
    return csv_source.read_csv(spark, folder)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_store(spark)
    store.replace(read_input(spark, data_dir, "invoice_lines"), "invoice_lines")
    return store.read("invoice_lines")


QUARTERLY_SALES_SQL = """
SELECT d.year, d.quarter, count(DISTINCT f.invoiceno) AS orders,
       CAST(round(sum(f.revenue), 2) AS DECIMAL(38,2)) AS revenue
FROM {olap}.fact_sales f JOIN {olap}.dim_date d ON f.date_id = d.date_id
WHERE d.year = :year
GROUP BY d.year, d.quarter"""


def sql_query(spark: SparkSession, data_dir: str, year: int = 2011) -> DataFrame:
    """A parameterised SQL query over the stored star tables: orders and
    revenue per quarter of one year."""
    store, _ = star_store(spark, data_dir)
    return store.sql(QUARTERLY_SALES_SQL, {"year": year})


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a stored clean table holding raw rows with the clean rows."""
    store = new_store(spark)
    store.replace(read_input(spark, data_dir, "invoice_lines_next"), jobs.CLEAN)
    clean = _chain(spark, data_dir).clean
    store.replace(clean, jobs.CLEAN)
    return store.read(jobs.CLEAN)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both exports' rejected lines to an audit table created on first use."""
    store = new_store(spark)
    for source in ("invoice_lines", "invoice_lines_next"):
        store.append(transform.rejected_rows(read_input(spark, data_dir, source)), jobs.REJECTED)
    return store.read(jobs.REJECTED)


def stage_truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload an existing staging table (other column order) with the export."""
    store = new_store(spark)
    previous = read_input(spark, data_dir, "invoice_lines_next")
    store.replace(previous.select(*reversed(previous.columns)), jobs.STAGING)
    store.truncate_load(read_input(spark, data_dir, "invoice_lines"), jobs.STAGING)
    return store.read(jobs.STAGING).select(*RAW_SCHEMA.fieldNames())


def rebuild_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the product dimension (holding the catalogue) and recreate it
    from the products loaded from the export."""
    store, _ = normalised_store(spark, data_dir)
    store.replace(read_input(spark, data_dir, "known_products"), "dim_product")
    store.rebuild(star.dim_product(store.read("products")), "dim_product")
    jobs.check_key(store, "dim_product")
    return store.read("dim_product")


def jdbc_roundtrip(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Move the customer table to an embedded in-memory SQL database over
    JDBC and read it back in parallel customer-id ranges."""
    customers = read_input(spark, data_dir, "known_customers")
    url = f"jdbc:derby:memory:salesmart_{uuid.uuid4().hex[:8]};create=true"
    jdbc.write_table(customers, url, "KNOWN_CUSTOMERS")
    lo, hi = jdbc.column_bounds(customers, "customerid")
    back = jdbc.read_table_ranges(spark, url, "KNOWN_CUSTOMERS", "customerid", lo, hi + 1, partitions)
    return back.select(F.col("customerid").cast("bigint"), F.col("country").cast("string"))


# -- streams -------------------------------------------------------------------


def arriving(data_dir: str, table: str) -> str:
    """The path that streams a table's files.  Written as a pattern it may be
    one file or a folder of part files; a plain path must be a folder."""
    return f"{data_dir}/{{{table}.parquet}}"


def stream_stage_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.streaming import staging

    target, checkpoint = fresh_folder(spark, "staged-stream"), fresh_folder(spark, "staged-stream-progress")
    staging.stage_exports(spark, arriving(data_dir, "invoice_lines"), target, checkpoint).awaitTermination()
    return staging.read_staged(spark, target)


def stream_split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.streaming import staging

    root = fresh_folder(spark, "split-stream")
    folders = {name: f"{root}/{name}" for name in ("rejected", "clean", "returns")}
    staging.split_lines(spark, arriving(data_dir, "invoice_lines"), folders, f"{root}/_progress").awaitTermination()
    return staging.read_split(spark, folders["clean"], KEYED_SCHEMA)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly revenue report, kept current while the lines arrive."""
    from salesmart.streaming import revenue

    folder = fresh_folder(spark, "revenue-stream")
    revenue.keep_monthly_revenue(spark, arriving(data_dir, "invoice_lines"), folder).awaitTermination()
    return revenue.read_report(spark, folder)


# -- further reports -------------------------------------------------------------
def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units and value per stock code, from the stored returns table."""
    store, _ = transformed_store(spark, data_dir)
    return reports.returns_by_product(store.read(jobs.RETURNS))


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return reports.revenue_by_country_month(c.sales_fact, c.sales_customers, c.sales_dim_date)


def customer_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return customers.first_orders(c.sales_orders, c.sales_customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(_chain(spark, data_dir).sales_fact)


def revenue_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return customers.revenue_price_audit(c.sales_fact, c.ranked_clean, c.sales_orders)


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return customers.match_returns(c.returns, c.clean)


def refresh_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two refreshes from overlapping exports; the final fact table holds
    each line that was sent again only once."""
    store = new_store(spark)
    for name in ("invoice_lines", "invoice_lines_next"):
        jobs.run_refresh_new_lines(spark, store, read_input(spark, data_dir, name))
    return store.read("fact_sales")


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every description and price of each product over three loads: the first
    catalogue and two exports."""
    store = new_store(spark)
    jobs.record_products(store, history.catalogue_offers(read_input(spark, data_dir, "known_products")))
    for name in ("invoice_lines", "invoice_lines_next"):
        jobs.record_products(store, history.product_offers(Chain(read_input(spark, data_dir, name)).ranked_clean))
    return history.product_versions(store.read("product_history"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.products_bought_together(_chain(spark, data_dir).ranked_clean.select("invoiceno", "stockcode"))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_families(_chain(spark, data_dir).ranked_clean)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(_chain(spark, data_dir).sales_fact)


def allocate_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sale every returned unit is taken back from."""
    store, _ = transformed_store(spark, data_dir)
    return returns.allocate_returns(store.read(jobs.RETURNS), store.read(jobs.CLEAN))


def incremental_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two refreshes that extend the star schema: the sales of each month
    before the second, those it added, and the revenue after it."""
    store = new_store(spark)
    month = [F.year("date_id").alias("year"), F.month("date_id").alias("month")]
    jobs.run_incremental_refresh(spark, store, read_input(spark, data_dir, "invoice_lines"))
    before = store.read("fact_sales").groupBy(*month).agg(F.count("*").alias("rows_before")).checkpoint()
    jobs.run_incremental_refresh(spark, store, read_input(spark, data_dir, "invoice_lines_next"))
    after = store.read("fact_sales").groupBy(*month).agg(F.count("*").alias("rows"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    earlier = F.coalesce("rows_before", F.lit(0))
    return after.join(before, ["year", "month"], "left").select(
        "year", "month", earlier.alias("rows_before"), (F.col("rows") - earlier).alias("rows_added"), "revenue"
    )


def restate_period(spark: SparkSession, data_dir: str, start: str = "2011-12-06 00:00:00") -> DataFrame:
    """The fact table after the sales from ``start`` on were replaced by their
    corrected export."""
    store = new_store(spark)
    jobs.run_refresh(spark, store, read_input(spark, data_dir, "invoice_lines"))
    jobs.restate_period(spark, store, read_input(spark, data_dir, "invoice_lines_next"), start)
    return store.read("fact_sales")


def forget_customers(spark: SparkSession, data_dir: str, before: str = "2011-06-01 00:00:00") -> DataFrame:
    """The fact table after customers without a line since ``before`` were erased."""
    store = new_store(spark)
    jobs.run_refresh(spark, store, read_input(spark, data_dir, "invoice_lines"))
    jobs.forget_customers(spark, store, before)
    return store.read("fact_sales")


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with subtotals at every level of country, product and time."""
    c = _chain(spark, data_dir)
    return cube.sales_cube(c.sales_fact, c.sales_customers)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units expected of each product in the last four weeks, beside those sold."""
    return forecast.demand_forecast(_chain(spark, data_dir).sales_fact)
