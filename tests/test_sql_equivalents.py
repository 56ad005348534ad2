"""Each job's result equals its plain-SQL statement, run in DuckDB over the
same input tables."""

from __future__ import annotations

import pytest

from salesmart import runs
from salesmart.plans import sql_equivalents as sql

from row_sets import duckdb_rows, rows_of, same_multiset

# (job, SQL, whether row order is part of the result)
CASES = [
    (runs.surrogate_key, sql.KEYED_ROWS_SQL, False),
    (runs.valid_sales, sql.CLEAN_ROWS_SQL, False),
    (runs.sales_returns, sql.RETURN_ROWS_SQL, False),
    (runs.discarded_lines, sql.DISCARDED_ROWS_SQL, False),
    (runs.nonzero_quantity, sql.NONZERO_QUANTITY_SQL, False),
    (runs.preview_rows, sql.PREVIEW_ROWS_SQL, True),
    (runs.max_key, sql.MAX_KEY_SQL, False),
    (runs.reject_null_keys, sql.REJECTED_ROWS_SQL, False),
    (runs.keep_non_null_keys, sql.ROWS_WITH_CUSTOMER_SQL, False),
    (runs.lowercase_columns, sql.LOWERCASE_COLUMNS_SQL, False),
    (runs.cast_customer_id, sql.CAST_CUSTOMER_ID_SQL, False),
    (runs.parse_timestamp, sql.PARSE_TIMESTAMP_SQL, False),
    (runs.load_customers, sql.LOAD_CUSTOMERS_SQL, False),
    (runs.load_products, sql.LOAD_PRODUCTS_SQL, False),
    (runs.load_orders, sql.LOAD_ORDERS_SQL, False),
    (runs.load_order_items, sql.LOAD_ORDER_ITEMS_SQL, False),
    (runs.dim_customer, sql.DIM_CUSTOMER_SQL, False),
    (runs.dim_product, sql.DIM_PRODUCT_SQL, False),
    (runs.dim_date, sql.DIM_DATE_SQL, False),
    (runs.sort_rows, sql.SORTED_DATES_SQL, True),
    (runs.distinct_rows, sql.DISTINCT_ORDER_HEADERS_SQL, False),
    (runs.check_primary_key, sql.CHECK_PRIMARY_KEY_SQL, False),
    (runs.check_foreign_key, sql.CHECK_FOREIGN_KEY_SQL, False),
    (runs.check_predicate, sql.CHECK_PREDICATE_SQL, False),
    (runs.check_column_types, sql.CHECK_COLUMN_TYPES_SQL, False),
    (runs.customers_with_two_countries, sql.CUSTOMERS_WITH_TWO_COUNTRIES_SQL, False),
    (runs.products_with_conflicting_latest, sql.PRODUCTS_WITH_CONFLICTING_LATEST_SQL, False),
    (runs.latest_per_key, sql.LATEST_PER_KEY_SQL, False),
    (runs.join_items_orders, sql.JOIN_ITEMS_ORDERS_SQL, False),
    (runs.join_items_orders_composite, sql.JOIN_ITEMS_ORDERS_COMPOSITE_SQL, False),
    (runs.join_items_products, sql.JOIN_ITEMS_PRODUCTS_SQL, False),
    (runs.line_revenue, sql.LINE_REVENUE_SQL, False),
    (runs.row_count, sql.ROW_COUNT_SQL, False),
    (runs.reconcile_split_counts, sql.RECONCILE_SPLIT_COUNTS_SQL, False),
    (runs.timestamp_to_date, sql.TIMESTAMP_TO_DATE_SQL, False),
    (runs.extract_date_parts, sql.EXTRACT_DATE_PARTS_SQL, False),
    (runs.weekday_name, sql.WEEKDAY_NAME_SQL, False),
    (runs.orders_by_customer, sql.ORDERS_BY_CUSTOMER_SQL, False),
    (runs.items_by_invoice_product, sql.ITEMS_BY_INVOICE_PRODUCT_SQL, False),
    (runs.insert_if_absent, sql.INSERT_IF_ABSENT_SQL, False),
    (runs.merge_new_products, sql.MERGE_NEW_PRODUCTS_SQL, False),
    (runs.surrogate_key_continue, sql.SURROGATE_KEY_CONTINUE_SQL, False),
    (runs.returns_by_product, sql.RETURNS_BY_PRODUCT_SQL, False),
    (runs.incremental_refresh, sql.INCREMENTAL_REFRESH_SQL, False),
    (runs.load_orders_partitioned, sql.LOAD_ORDERS_PARTITIONED_SQL, False),
    (runs.load_order_items_dated, sql.LOAD_ORDER_ITEMS_DATED_SQL, False),
    (runs.orders_in_date_range, sql.ORDERS_IN_DATE_RANGE_SQL, False),
    (runs.range_partition_write, sql.RANGE_PARTITION_COUNTS_SQL, False),
    (runs.csv_sink, sql.INVOICE_LINES_SQL, False),
    (runs.table_append, sql.REJECTED_BOTH_EXPORTS_SQL, False),
    (runs.stage_truncate_load, sql.INVOICE_LINES_SQL, False),
    (runs.refresh_without_resends, sql.REFRESH_WITHOUT_RESENDS_SQL, False),
    (runs.incremental_star, sql.INCREMENTAL_STAR_SQL, False),
    (runs.product_versions, sql.PRODUCT_VERSIONS_SQL, False),
    (runs.customer_rfm_scores, sql.CUSTOMER_RFM_SCORES_SQL, False),
    (runs.restate_period, sql.RESTATE_PERIOD_SQL, False),
    (runs.forget_customers, sql.FORGET_CUSTOMERS_SQL, False),
    (runs.sales_cube, sql.SALES_CUBE_SQL, False),
    (runs.demand_forecast, sql.DEMAND_FORECAST_SQL, False),
    (runs.jdbc_roundtrip, sql.JDBC_ROUNDTRIP_SQL, False),
]


@pytest.mark.parametrize("job,text,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, text, ordered):
    got = job(spark, small_dir).collect()
    want = duckdb_rows(small_dir, text)
    assert len(got) == len(want)
    if ordered:
        assert rows_of(got) == rows_of(want)
    else:
        assert same_multiset(got, want)
