"""The stage jobs of a daily refresh: extract, transform, normalise, star
and reports, and the refresh that runs them in order on one session.

Each job reads and writes the tables of a ``Store`` and returns a small
summary dictionary; the data itself never passes through the driver.
Counts come from ``DataFrame.observe`` during the writes, so they cost no
extra scan.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.scalars import cast_customer_id
from salesmart.operators import checks
from salesmart.operators.joins import join_small
from salesmart.operators.keys import estimated_bytes, next_key
from salesmart.plans import history, normalise, reports, star, times, transform
from salesmart.schemas import (
    CUSTOMERS_SCHEMA,
    INVOICE_DATE_PATTERN,
    KEY_START,
    KEYS,
    MAX_CODE_LENGTH,
    MAX_COUNTRY_LENGTH,
    ORDER_ITEMS_DATED_SCHEMA,
    ORDER_ITEMS_SCHEMA,
    ORDERS_PERIOD_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCT_HISTORY_SCHEMA,
    PRODUCTS_SCHEMA,
    RAW_COLUMNS,
)
from salesmart.session import fresh_folder, run_concurrently, shuffles_removed, working_folder
from salesmart.sources.tables import Store

log = logging.getLogger(__name__)

STAGING = "retail_data_staging"
RECEIVED = "retail_data_received"
REJECTED = "retail_data_rejected"
CLEAN = "retail_data_clean"
RETURNS = "retail_data_returns"
SET_ASIDE = "retail_data_set_aside"


# -- extract ---------------------------------------------------------------
def run_extract(spark: SparkSession, store: Store, source: DataFrame) -> dict:
    """Load the export into the staging table (truncate and reload, keeping
    an existing schema) and profile its columns during the same write."""
    from salesmart.operators.layout import spread

    observed = Observation()
    profiled = spread(source).observe(observed, F.count(F.lit(1)).alias("rows"), *checks.profile_metrics(source))
    store.truncate_load(profiled, STAGING)
    metrics = observed.get
    profile = {f.name: (f.dataType.simpleString(), int(metrics[f"non_null_{f.name}"])) for f in source.schema.fields}
    log.info("staged %s rows; profile %s", metrics["rows"], profile)
    return {
        "status": "success",
        "staging_table": STAGING,
        "row_count": int(metrics["rows"]),
        "column_count": len(source.columns),
        "profile": profile,
    }


def run_extract_files(
    spark: SparkSession,
    store: Store,
    csv_dir: str | None = None,
    workbook_dir: str | None = None,
    copies_dir: str | None = None,
    refresh: bool = False,
    time_pattern: str = INVOICE_DATE_PATTERN,
) -> dict:
    """Extract from export files: CSV files under ``csv_dir``, whose times are
    in ``time_pattern``, workbooks under ``workbook_dir``, or both together.
    Workbooks go through a CSV copy under ``copies_dir`` that is converted only
    when no complete copy exists (or ``refresh`` is set).  Files are always
    read with the declared schema."""
    from salesmart.sources import csv as csv_source
    from salesmart.sources import workbook

    sources = []
    if workbook_dir is not None:
        if copies_dir is None:
            raise ValueError("workbooks need a folder for their CSV copies")
        sources.append(workbook.convert_if_missing(spark, workbook_dir, copies_dir, refresh=refresh))
    if csv_dir is not None:
        sources.append(csv_source.read_csv(spark, csv_dir, time_pattern=time_pattern))
    if not sources:
        raise ValueError("no export files given")
    return run_extract(spark, store, reduce(DataFrame.unionByName, sources))


def run_extract_unknown_times(spark: SparkSession, store: Store, exports: DataFrame, patterns: Sequence[str] = times.KNOWN_PATTERNS) -> DataFrame:
    """Stage exports whose way of writing times is not known.

    ``exports`` holds their lines with the column ``export``.  An export whose
    times fit exactly one of ``patterns`` is staged with its times in the usual
    one.  Nothing of any other is staged, and an error names it with the
    patterns that it could have.  Returns what was found for each export.
    """
    formats = times.time_formats(exports, patterns).checkpoint()
    run_extract(spark, store, times.with_plain_times(exports, formats, patterns))
    for refused in formats.where("status <> 'ok'").toLocalIterator():
        log.error("export %s is %s and was not staged; its times fit: %s", refused["export"], refused["status"], refused["candidates"] or "no known pattern")
    return formats


# -- transform -------------------------------------------------------------
def run_transform(
    spark: SparkSession,
    store: Store,
    continue_keys: bool = True,
    key_start: int = KEY_START,
    rejected_mode: str = "append",
) -> dict:
    """Audit lines without a customer, key the rest and split them into the
    clean and returns tables.

    With ``continue_keys`` ids start after the stored clean table's highest
    id (or at ``key_start`` when it is absent or empty), as a daily run of
    new batches needs.  Without it ids always start at ``key_start`` and the
    rejected table is replaced, so reloading the same export is a no-op.
    """
    staged = store.read(STAGING)
    guard = transform.guard_input(staged)
    if guard["status"] == "no_data":
        return {**guard, "valid_transactions": 0, "returns": 0, "total_processed": 0, "rejected": 0, "discarded": 0}
    transform.require_columns(staged)

    start = next_key(store.read_if_exists(CLEAN), default=key_start) if continue_keys else key_start

    # Rejected rows are appended only once keying has succeeded, so a failed
    # attempt leaves none behind.
    rejected_obs = Observation()
    rejected = transform.rejected_rows(staged).observe(rejected_obs, F.count(F.lit(1)).alias("rows"))
    write_rejected = store.replace if rejected_mode == "replace" else store.append
    keyed_obs = Observation()
    with working_folder(spark, "keyed") as folder:
        keyed = transform.key_lines(staged, start, folder=folder)
        observed = keyed.observe(
            keyed_obs,
            F.count(F.lit(1)).alias("keyed"),
            F.count_if(transform.is_clean()).alias("clean"),
            F.count_if(transform.is_return()).alias("returns"),
        )
        run_concurrently({
            "clean": lambda: store.replace(transform.valid_sales(observed), CLEAN),
            "returns": lambda: store.replace(transform.sales_returns(keyed), RETURNS),
            "rejected": lambda: write_rejected(rejected, REJECTED),
        })
    counts = keyed_obs.get
    clean, returns = int(counts["clean"]), int(counts["returns"])
    return {
        "status": "success",
        "valid_transactions": clean,
        "returns": returns,
        "total_processed": clean + returns,
        "rejected": int(rejected_obs.get["rows"]),
        "discarded": int(counts["keyed"]) - clean - returns,
        "first_id": start,
    }


# -- normalise -------------------------------------------------------------
NORMALISED = (
    ("customers", CUSTOMERS_SCHEMA, KEYS["customers"]),
    ("products", PRODUCTS_SCHEMA, KEYS["products"]),
    ("orders", ORDERS_SCHEMA, KEYS["orders"]),
    ("order_items", ORDER_ITEMS_SCHEMA, KEYS["order_items"]),
)


def ensure_normalised_tables(store: Store) -> bool:
    """Create the normalised namespace and its typed empty tables if absent."""
    store.ensure_databases()
    for table, schema, _ in NORMALISED:
        store.ensure_table(table, schema)
    return True


def normalised_batches(clean: DataFrame) -> dict[str, DataFrame]:
    """One row per key of each normalised table, from the clean lines."""
    return {
        "customers": normalise.customers_batch(clean),
        "products": normalise.products_batch(clean),
        "orders": normalise.orders_batch(clean),
        "order_items": normalise.order_items_batch(clean),
    }


def id_range(df: DataFrame, key: str = "transaction_id") -> tuple[int | None, int | None]:
    """Lowest and highest id of ``df`` (one row to the driver)."""
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return row["lo"], row["hi"]


def stored_in_range(target: DataFrame, lo: int | None, hi: int | None, key: str = "transaction_id") -> DataFrame:
    """Stored rows whose ``key`` lies in [lo, hi]: the only ones a batch with
    those ids can collide with.  The range reaches the Parquet scan, and
    items are appended in id order, so row-group statistics skip the rest
    of an ever-growing table instead of shuffling it for every load."""
    if lo is None:
        return target.where(F.lit(False))
    return target.where(F.col(key).between(lo, hi))


def pending_rows(store: Store, batches: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of each batch whose key is not stored yet."""
    lo, hi = id_range(batches["order_items"])
    out = {}
    for table, _, keys in NORMALISED:
        target = store.read(table)
        stored = stored_in_range(target, lo, hi) if table == "order_items" else target
        out[table] = batches[table].join(stored.select(*keys), list(keys), "left_anti").select(*target.columns)
    return out


def materialise_pending(spark: SparkSession, pending: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each pending delta once to ``folder`` and read it back.

    The checks and the appends then read the same frozen rows: what is
    validated is exactly what is written, and the batches (aggregations
    over all clean lines) are computed once instead of once per check.
    """
    run_concurrently({table: (lambda df=df, table=table: df.write.option("compression", "zstd").parquet(f"{folder}/{table}")) for table, df in pending.items()})
    return {table: spark.read.schema(df.schema).parquet(f"{folder}/{table}") for table, df in pending.items()}


def validate_pending(store: Store, pending: dict[str, DataFrame]) -> dict[str, int]:
    """Count every key, reference, value and length violation the pending
    rows would cause, before anything is written.

    All checks run as one query: each contributes one row per violation,
    and identical sub-plans (the batches built from the clean lines) are
    computed once and reused.  Key checks group the pending rows on their
    key; reference checks reduce the children to distinct keys before
    joining the parents (stored rows plus pending rows); value and length
    checks are filters.
    """
    names: list[str] = []
    parts: list[DataFrame] = []

    def add(name: str, rows: DataFrame) -> None:
        names.append(name)
        parts.append(rows.select(F.lit(name).alias("check_name")))

    for table, _, keys in NORMALISED:
        add(f"pk_{'_'.join(keys)}", checks.check_primary_key(pending[table], keys))
    add("len_country", pending["customers"].where(F.char_length("country") > MAX_COUNTRY_LENGTH))
    add("len_stockcode", pending["products"].where(F.char_length("stockcode") > MAX_CODE_LENGTH))
    add("ck_unitprice", pending["products"].where(F.col("unitprice") < 0))
    add("len_invoiceno", pending["orders"].where(F.char_length("invoiceno") > MAX_CODE_LENGTH))
    add("ck_quantity", pending["order_items"].where(F.col("quantity") < 0))

    def parents(table: str, keys: list[str]) -> DataFrame:
        return store.read(table).select(*keys).unionByName(pending[table].select(*keys))

    add("fk_customerid", checks.check_missing_references(pending["orders"], parents("customers", ["customerid"]), ["customerid"]))
    add("fk_invoiceno", checks.check_missing_references(pending["order_items"], parents("orders", ["invoiceno"]), ["invoiceno"]))
    add("fk_stockcode", checks.check_missing_references(pending["order_items"], parents("products", ["stockcode"]), ["stockcode"]))

    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = {r["check_name"]: int(r["n"]) for r in union.groupBy("check_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: found.get(name, 0) for name in names}


def conflicting_items(store: Store, items: DataFrame) -> int:
    """Stored items that share an id with a batch item but not its values."""
    lo, hi = id_range(items)
    stored = stored_in_range(store.read("order_items"), lo, hi).select(
        "transaction_id",
        F.col("invoiceno").alias("_inv"), F.col("stockcode").alias("_code"), F.col("quantity").alias("_qty"),
    )
    joined = items.join(stored, "transaction_id")
    differs = ~(
        F.col("invoiceno").eqNullSafe(F.col("_inv"))
        & F.col("stockcode").eqNullSafe(F.col("_code"))
        & F.col("quantity").eqNullSafe(F.col("_qty"))
    )
    return joined.where(differs).count()


def run_normalise(
    spark: SparkSession,
    store: Store,
    check_reused_ids: bool = False,
    tables: tuple[str, ...] = ("customers", "products", "orders", "order_items"),
) -> dict:
    """Insert the clean lines' customers, products, orders and items whose
    keys are not stored yet, after validating all of them.

    Parents are written before children.  Stored rows are never updated.
    ``check_reused_ids`` refuses a batch whose ids are already stored for
    different lines (a rerun that restarted keys on another export).
    ``tables`` limits the write to some tables, as a load interrupted part
    way leaves them; a later full run completes it.
    """
    schema_ready = ensure_normalised_tables(store)
    clean = store.read(CLEAN)
    batches = normalised_batches(clean)
    with working_folder(spark, "pending") as folder:
        pending = materialise_pending(spark, pending_rows(store, batches), folder)

        violations = validate_pending(store, pending)
        checks.raise_on_violations(violations)
        if check_reused_ids:
            reused = conflicting_items(store, batches["order_items"])
            if reused:
                raise checks.IntegrityError(f"{reused} stored transaction ids belong to different lines")

        def append(table: str) -> int:
            return store.append_counted(pending[table], table) if table in tables else 0

        # Parents before children: customers and products, then orders, then items.
        inserted = {f"insert_{t}": n for t, n in run_concurrently({t: (lambda t=t: append(t)) for t in ("customers", "products")}).items()}
        inserted["insert_orders"] = append("orders")
        inserted["insert_order_items"] = append("order_items")
    total = sum(inserted.values())
    return {
        "status": "no_op" if total == 0 else "success",
        "source_table": CLEAN,
        "schema_ready": schema_ready,
        "total_inserted": total,
        **inserted,
    }


# -- star and reports ------------------------------------------------------
def check_key(store: Store, table: str) -> None:
    check_keys(store, [table])


def check_keys(store: Store, tables) -> None:
    """Fail unless every table's key is unique and non-null; one query for all."""
    parts = [
        checks.check_primary_key(store.read(t), KEYS[t]).select(F.lit(t).alias("table_name"))
        for t in tables
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    bad = {r["table_name"]: r["n"] for r in union.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    if bad:
        raise checks.IntegrityError(f"null or repeated keys: {bad}")


def build_star(spark: SparkSession, store: Store, dated: bool = False) -> dict:
    """Drop and rebuild the three dimensions and the sales fact, checking
    each rebuilt table's key.  ``dated`` builds the fact from the dated
    items and the orders keyed by invoice and time."""
    customers, products = store.read("customers"), store.read("products")
    orders = store.read("orders")
    counts = run_concurrently({
        "dim_customer": lambda: store.rebuild(star.dim_customer(customers), "dim_customer"),
        "dim_product": lambda: store.rebuild(star.dim_product(products), "dim_product"),
        "dim_date": lambda: store.rebuild(star.dim_date(orders), "dim_date"),
    })
    items = store.read("order_items")
    keys = ("invoiceno", "invoicedate") if dated else ("invoiceno",)
    fact = star.fact_sales(items, orders, products, keys=keys, product_rows=counts["dim_product"])
    counts["fact_sales"] = store.rebuild(fact, "fact_sales")
    check_keys(store, ("dim_customer", "dim_product", "dim_date", "fact_sales"))
    return counts


#: Partition column of a fact table that is stored by month.
FACT_MONTH = "sale_month"


def _by_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(FACT_MONTH, F.date_format("date_id", "yyyy-MM"))


def update_star(spark: SparkSession, store: Store) -> dict:
    """Bring the star schema up to date from what was loaded since the last
    time; returns the number of rows added to each table.

    The fact is stored by calendar month of its orders.  New items are those
    above its highest id, priced and dated as a full build does it, and each
    month without new sales keeps its files.  The first call builds all tables.
    """
    customers, products, orders, items = (store.read(t) for t in ("customers", "products", "orders", "order_items"))
    built = store.read_if_exists("fact_sales")
    if built is not None and FACT_MONTH not in built.columns:
        raise ValueError("fact_sales is not stored by month; drop it to build it anew")
    if built is None:
        added = {
            "dim_customer": store.rebuild(star.dim_customer(customers), "dim_customer"),
            "dim_product": store.rebuild(star.dim_product(products), "dim_product"),
            "dim_date": store.rebuild(star.dim_date(orders), "dim_date"),
        }
        fact = _by_month(star.fact_sales(items, orders, products, product_rows=added["dim_product"]))
        # Sorted by month, so that a task writes few files.
        return added | {"fact_sales": store.rebuild(fact.repartitionByRange(FACT_MONTH, "transaction_id"), "fact_sales", [FACT_MONTH])}

    last = built.agg(F.max("transaction_id")).first()[0]
    new_items = items if last is None else items.where(F.col("transaction_id") > last)
    with working_folder(spark, "new-sales") as folder:
        _by_month(star.fact_sales(new_items, orders, products)).write.parquet(folder)
        fact = spark.read.parquet(folder)
        dates = star.dim_date(fact.select(F.col("date_id").cast("timestamp_ntz").alias("invoicedate")))
        added = {
            "dim_customer": store.insert_if_absent(star.dim_customer(customers), "dim_customer", ["customerid"]),
            "dim_product": store.insert_if_absent(star.dim_product(products), "dim_product", ["stockcode"]),
            "dim_date": store.insert_if_absent(dates, "dim_date", ["date_id"]),
        }
        # The fact comes last: after a failure its highest id still asks for these items.
        return added | {"fact_sales": store.append_counted(fact.select(*built.columns), "fact_sales")}


def run_incremental_refresh(spark: SparkSession, store: Store, source: DataFrame) -> dict:
    """A daily refresh whose star schema is extended instead of rebuilt."""
    run_extract(spark, store, source)
    if run_transform(spark, store)["status"] != "no_data":
        run_normalise(spark, store)
    return update_star(spark, store)


def run_reports(spark: SparkSession, store: Store, sizes: dict[str, int] | None = None, show: bool = False) -> list[dict]:
    """Run each report with failures isolated: a failed report is logged,
    counts 0 rows and is flagged, and the others still run.  Only the
    report rows (at most one per month or five per top list) reach the
    driver."""
    def one(name: str) -> dict:
        try:
            rows = report_frames_one(store, name, sizes).collect()
            if show:
                log.info("%s:\n%s", name, "\n".join(str(r) for r in rows))
            return {"report": name, "rows": len(rows), "failed": False, "result": rows}
        except Exception as err:  # whatever a report fails with, the others still run
            log.error("report %s failed: %s", name, err)
            return {"report": name, "rows": 0, "failed": True, "result": []}

    done = run_concurrently({name: (lambda name=name: one(name)) for name in reports.REPORTS})
    return [done[name] for name in reports.REPORTS]


def report_frames_one(store: Store, name: str, sizes: dict[str, int] | None = None) -> DataFrame:
    sizes = sizes or {}
    fact = store.read("fact_sales")
    if name == "top_countries_by_revenue":
        return reports.top_countries_by_revenue(fact, store.read("dim_customer"), customer_rows=sizes.get("dim_customer"))
    if name == "top_products_by_revenue":
        return reports.top_products_by_revenue(fact, store.read("dim_product"), product_rows=sizes.get("dim_product"))
    if name == "monthly_revenue_trend":
        return reports.monthly_revenue_trend(fact, store.read("dim_date"), date_rows=sizes.get("dim_date"))
    raise ValueError(f"unknown report {name}")


def run_star(spark: SparkSession, store: Store, dated: bool = False) -> dict:
    """Rebuild the star schema, then run the reports with failures isolated."""
    counts = build_star(spark, store, dated=dated)
    results = run_reports(spark, store, sizes=counts)
    return {
        "status": "success",
        "dimension_tables": {k: counts[k] for k in ("dim_customer", "dim_product", "dim_date")},
        "fact_table_rows": counts["fact_sales"],
        "analytics_queries": {r["report"]: r["rows"] for r in results},
        "failed_queries": sum(1 for r in results if r["failed"]),
    }


# -- one refresh -----------------------------------------------------------
def run_refresh(
    spark: SparkSession,
    store: Store,
    source: DataFrame,
    continue_keys: bool = True,
    key_start: int = KEY_START,
    rejected_mode: str = "append",
) -> list[dict]:
    """One daily refresh on one session: extract, transform, normalise and
    star in order.  Stops after transform when the export has no rows."""
    with shuffles_removed(spark):
        stages = []
        extract = run_extract(spark, store, source)
        stages.append({"stage": "extract", "status": extract["status"], "rows": extract["row_count"], "summary": extract})
        result = run_transform(spark, store, continue_keys=continue_keys, key_start=key_start, rejected_mode=rejected_mode)
        stages.append({"stage": "transform", "status": result["status"], "rows": result["total_processed"], "summary": result})
        if result["status"] == "no_data":
            return stages
        loaded = run_normalise(spark, store, check_reused_ids=not continue_keys)
        stages.append({"stage": "normalise", "status": loaded["status"], "rows": loaded["total_inserted"], "summary": loaded})
        built = run_star(spark, store)
        stages.append({"stage": "star", "status": built["status"], "rows": built["fact_table_rows"], "summary": built})
        return stages


def run_refresh_new_lines(spark: SparkSession, store: Store, source: DataFrame) -> list[dict]:
    """A daily refresh from an export that may repeat lines of earlier ones.

    Lines are the same if all their values are (null equals null).  A line
    that came n times so far and is now in the export m times is taken in
    m - n more times, so genuine repeats survive and a repeated export adds
    nothing.  Lines count as received once the refresh has stored them.
    """
    received = store.read_if_exists(RECEIVED)
    lines = source.select(*RAW_COLUMNS)
    stages = run_refresh(spark, store, lines if received is None else lines.exceptAll(received.select(*RAW_COLUMNS)))
    store.append(store.read(STAGING), RECEIVED)
    return stages


def record_products(store: Store, offers: DataFrame) -> int:
    """Add one load's product offers to the product history; returns the
    number of entries written, 0 when the load is repeated."""
    store.ensure_table("product_history", PRODUCT_HISTORY_SCHEMA)
    return store.append_counted(history.history_entries(store.read("product_history"), offers), "product_history")


# -- corrections -----------------------------------------------------------
BUILT = (REJECTED, CLEAN, RETURNS, "order_items", "orders", "products", "customers", "dim_customer", "dim_product", "dim_date", "fact_sales")


def restate_period(spark: SparkSession, store: Store, record: DataFrame, start: str, end: str | None = None) -> dict:
    """Replace the lines of a period, from ``start`` to before ``end``, by its
    corrected record, and build every table anew from the lines now in force.

    A line belongs by its own time; without a readable one it is in no period.
    Lines of ``record`` outside the period are not loaded but kept in the
    set-aside table, those already there only once.  The lines in force are the
    received ones where the store keeps them, else the staged ones.  They must
    account for every stored item: a store that took several exports without
    keeping them, or that has forgotten customers, is refused unchanged.

    Repeating a restatement changes nothing, and completes one that failed.
    """
    for table in (STAGING, RECEIVED):
        store.finish_swap(table)
    kept = [t for t in (RECEIVED, STAGING) if store.exists(t)]
    lines, record = store.read(kept[0]).select(*RAW_COLUMNS), record.select(*RAW_COLUMNS)
    items = store.read_if_exists("order_items")
    stored = items.count() if items is not None else 0
    if stored and stored != transform.split_counts(lines).first()["clean"]:
        raise ValueError("the lines at hand do not account for the stored order items")

    inside = times.in_period("InvoiceDate", start, end)
    store.ensure_table(SET_ASIDE, record.schema)
    set_aside = store.append_counted(record.where(~inside).exceptAll(store.read(SET_ASIDE)), SET_ASIDE)
    in_force = lines.where(~inside).unionByName(record.where(inside))
    # Without items a repeated call accepts whichever lines it finds.
    for table in BUILT[::-1]:
        store.drop(table)
    # Received lines last: until then a repeated call starts from the old ones.
    for table in kept[::-1]:
        store.rewrite(in_force if table == kept[-1] else store.read(STAGING), table)
    if run_transform(spark, store)["status"] == "no_data":
        return {"set_aside": set_aside, "fact_sales": 0}
    run_normalise(spark, store)
    return {"set_aside": set_aside, "fact_sales": build_star(spark, store)["fact_sales"]}


def forget_customers(spark: SparkSession, store: Store, before: str) -> int:
    """Erase the customers whose latest line is older than ``before`` from every
    table; returns their number.

    They leave the customer tables.  Elsewhere their rows stay without a
    customer id, so units and revenue do not change.  Sales, returns and
    discarded lines all count as activity, as far as the store holds them: of
    earlier exports, these are the orders.  An export that sends old lines again
    brings their customers back.

    Each table is complete at any time, and a repeated call finishes a failed one.
    """
    # Lines come last, since they tell whom to forget.
    ids = {"dim_customer": "customerid", "customers": "customerid", "fact_sales": "customerid", RETURNS: "customerid",
           CLEAN: "customerid", "orders": "customerid", RECEIVED: "CustomerID", STAGING: "CustomerID"}
    for table in ids:
        store.finish_swap(table)
    present = {table: column for table, column in ids.items() if store.exists(table)}
    seen = [
        transform.cast_lines(store.read(t)) if t in (RECEIVED, STAGING) else store.read(t)
        for t in (RETURNS, CLEAN, "orders", RECEIVED, STAGING) if t in present
    ]
    activity = reduce(DataFrame.unionByName, [rows.select("customerid", "invoicedate") for rows in seen])
    latest = activity.where("customerid is not null").groupBy("customerid").agg(F.max("invoicedate").alias("latest"))
    with working_folder(spark, "inactive") as folder:
        latest.where(F.col("latest") < F.lit(before).cast("timestamp_ntz")).select("customerid").write.parquet(folder)
        inactive = spark.read.parquet(folder)
        number = inactive.count()
        if number:
            for table, column in present.items():
                rows = store.read(table)
                if table in ("customers", "dim_customer"):
                    left = join_small(rows, inactive, ["customerid"], "left_anti", number).select(*rows.columns)
                else:
                    left = without_ids(rows, inactive, column, number)
                store.rewrite(left, table)
    return number


def without_ids(rows: DataFrame, customers: DataFrame, column: str, number: int) -> DataFrame:
    """``rows`` with null in ``column`` where it names one of ``customers``."""
    known = F.col(column) if column == "customerid" else cast_customer_id(column)
    named = customers.select(F.col("customerid").alias("_id"), F.lit(True).alias("_named"))
    marked = join_small(rows.withColumn("_id", known), named, ["_id"], "left", number)
    return marked.select(*[F.when(F.col("_named").isNull(), F.col(c)).alias(c) if c == column else c for c in rows.columns])


# -- layouts ---------------------------------------------------------------
ORDER_BUCKETS = 16
# Spark refuses more than 100,000 buckets; this is the power of two below.
MAX_BUCKETS = 1 << 16
# Data of one bucket, by the planner's estimate.
BUCKET_BYTES = 256 << 20


def bucket_count(df: DataFrame, minimum: int = ORDER_BUCKETS) -> int:
    """Buckets for a table: a power of two that follows its size, within
    Spark's limit."""
    n = max(minimum, -(-estimated_bytes(df) // BUCKET_BYTES))
    return min(1 << (n - 1).bit_length(), MAX_BUCKETS)


def cluster_orders(spark: SparkSession, store: Store, columns=("invoicedate", "customerid")) -> None:
    """Rewrite the orders table range-clustered on time, with a Bloom filter
    on the customer column: a time range skips files by their statistics, one
    customer skips row groups by the filter.  Rows do not change."""
    from salesmart.operators.layout import cluster_by

    options = {"parquet.bloom.filter.enabled#customerid": "true", "parquet.block.size": str(8 * 1024 * 1024)}
    clustered = cluster_by(store.read("orders"), list(columns))
    store.swap("orders", lambda name: clustered.write.format("parquet").options(**options).saveAsTable(name))


def bucketed_items_with_orders(store: Store) -> DataFrame:
    """Items with their order's time and customer, joined on the co-bucketed
    tables: matching buckets meet directly, so neither side is exchanged."""
    return star.join_items_orders(store.read("order_items"), store.read("orders"))


def bucket_orders_and_items(spark: SparkSession, store: Store, buckets: int | None = None) -> None:
    """Store orders and order items bucketed alike on invoice number, items
    sorted by invoice and product within each bucket, so their join moves no
    data and an invoice-and-product lookup reads one bucket.  Both tables
    get the same bucket count, sized from the larger (items)."""
    buckets = buckets or bucket_count(store.read("order_items"))
    for table, sort_cols in (("orders", ("invoiceno",)), ("order_items", ("invoiceno", "stockcode"))):
        # Each bucket is written by one task.
        writer = store.read(table).repartition(buckets, "invoiceno").write.format("parquet")
        store.swap(table, writer.bucketBy(buckets, "invoiceno").sortBy(*sort_cols).saveAsTable)


# -- the notebook build: orders by invoice and time, stored by period --------
def load_orders_by_period(spark: SparkSession, store: Store, periods=None) -> int:
    """Drop orders and items, then rebuild orders with one row per invoice
    and time, stored split by period.  A time outside every period fails
    before anything is dropped."""
    from salesmart.schemas import ORDER_PERIODS

    batch = normalise.orders_by_time_batch(store.read(CLEAN), periods or ORDER_PERIODS)
    folder = fresh_folder(spark, "orders-by-period")
    batch.select(*ORDERS_PERIOD_SCHEMA.fieldNames()).write.parquet(folder)
    store.drop("order_items")
    store.drop("orders")
    return store.rebuild(spark.read.parquet(folder), "orders", partition_by=["period"])


def load_dated_items(spark: SparkSession, store: Store) -> int:
    """Rebuild order items carrying their line's time, after checking that
    each refers to an order by invoice and time and to a product."""
    batch = normalise.order_items_dated_batch(store.read(CLEAN)).select(*ORDER_ITEMS_DATED_SCHEMA.fieldNames())
    violations = {
        "fk_invoiceno_invoicedate": checks.check_missing_references(
            batch, store.read("orders"), ["invoiceno", "invoicedate"]).count(),
        "fk_stockcode": checks.check_missing_references(batch, store.read("products"), ["stockcode"]).count(),
        "ck_quantity": batch.where(F.col("quantity") == 0).count(),
    }
    checks.raise_on_violations(violations)
    store.drop("order_items")
    return store.rebuild(batch, "order_items")


def run_notebook_refresh(spark: SparkSession, store: Store, source: DataFrame, show: bool = True) -> dict:
    """The notebook version end to end: staging replaced, keys from 1000,
    rejected replaced, customers and products inserted if absent, orders
    rebuilt by invoice and time into periods, dated items, and a fact joined
    on invoice and time together; the three reports are printed."""
    from salesmart.schemas import NOTEBOOK_KEY_START

    store.replace(source, STAGING)
    transformed = run_transform(spark, store, continue_keys=False, key_start=NOTEBOOK_KEY_START, rejected_mode="replace")
    if transformed["status"] == "no_data":
        return {"status": "no_data"}
    ensure_normalised_tables(store)
    clean = store.read(CLEAN)
    batches = normalised_batches(clean)
    checks.raise_on_violations({
        "len_country": batches["customers"].where(F.char_length("country") > MAX_COUNTRY_LENGTH).count(),
        "len_stockcode": batches["products"].where(F.char_length("stockcode") > MAX_CODE_LENGTH).count(),
        "ck_unitprice": batches["products"].where(F.col("unitprice") < 0).count(),
    })
    inserted = {
        "customers": store.insert_if_absent(batches["customers"], "customers", KEYS["customers"]),
        "products": store.insert_if_absent(batches["products"], "products", KEYS["products"]),
    }
    orders = load_orders_by_period(spark, store)
    items = load_dated_items(spark, store)
    built = build_star(spark, store, dated=True)
    results = run_reports(spark, store, sizes=built, show=show)
    if show:
        for r in results:
            print(r["report"])
            for row in r["result"]:
                print("  ", tuple(row))
    return {"status": "success", "inserted": inserted, "orders": orders, "order_items": items, **built,
            "reports": {r["report"]: r["rows"] for r in results}}
