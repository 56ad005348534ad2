"""The whole batch chain as lazy DataFrames, without writing any table.

``Chain`` derives every intermediate of one refresh from the staged export:
keyed, clean, returns and discarded lines, the normalised tables, the star
tables and the reports.  Each attribute is built once and reused, so a
caller asking for several of them shares the keyed lines.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from salesmart.operators.layout import spread
from salesmart.plans import normalise, reports, star, transform
from salesmart.schemas import KEY_START


class Chain:
    def __init__(self, staged: DataFrame, key_start: int = KEY_START):
        self.staged = spread(staged)
        self.key_start = key_start

    @cached_property
    def rejected(self) -> DataFrame:
        return transform.rejected_rows(self.staged)

    @cached_property
    def keyed(self) -> DataFrame:
        return transform.key_lines(self.staged, self.key_start)

    @cached_property
    def clean(self) -> DataFrame:
        return transform.valid_sales(self.keyed)

    @cached_property
    def returns(self) -> DataFrame:
        return transform.sales_returns(self.keyed)

    @cached_property
    def discarded(self) -> DataFrame:
        return transform.discarded_lines(self.keyed)

    @cached_property
    def customers(self) -> DataFrame:
        return normalise.customers_batch(self.clean)

    @cached_property
    def products(self) -> DataFrame:
        return normalise.products_batch(self.clean)

    @cached_property
    def orders(self) -> DataFrame:
        return normalise.orders_batch(self.clean)

    @cached_property
    def order_items(self) -> DataFrame:
        return normalise.order_items_batch(self.clean)

    @cached_property
    def orders_by_time(self) -> DataFrame:
        return normalise.orders_by_time_batch(self.clean)

    @cached_property
    def order_items_dated(self) -> DataFrame:
        return normalise.order_items_dated_batch(self.clean)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.orders)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.order_items, self.orders, self.products)

    @cached_property
    def fact_sales_dated(self) -> DataFrame:
        return star.fact_sales(
            self.order_items_dated, self.orders_by_time, self.products, keys=("invoiceno", "invoicedate")
        )

    @cached_property
    def dim_date_dated(self) -> DataFrame:
        return star.dim_date(self.orders_by_time)

    # -- the same tables without ids, for results that hold no id ------------
    # Winners by lowest or highest id are winners by rank in the keying
    # order, so these skip the numbering shuffle and its write.
    @cached_property
    def ranked_clean(self) -> DataFrame:
        return transform.ranked_sales(self.staged)

    @cached_property
    def sales_customers(self) -> DataFrame:
        return normalise.customers_batch(self.ranked_clean, transform.RANK)

    @cached_property
    def sales_products(self) -> DataFrame:
        return normalise.products_batch(self.ranked_clean, transform.RANK)

    @cached_property
    def sales_orders(self) -> DataFrame:
        return normalise.orders_batch(self.ranked_clean, transform.RANK)

    @cached_property
    def sales_fact(self) -> DataFrame:
        """The sales fact without transaction ids."""
        items = self.ranked_clean.select("invoiceno", "stockcode", "quantity")
        return star.fact_sales(items, self.sales_orders, self.sales_products)

    @cached_property
    def sales_dim_date(self) -> DataFrame:
        return star.dim_date(self.sales_orders)

    def top_countries_by_revenue(self, k: int = 5) -> DataFrame:
        return reports.top_countries_by_revenue(self.sales_fact, self.sales_customers, k)

    def top_products_by_revenue(self, k: int = 5) -> DataFrame:
        return reports.top_products_by_revenue(self.sales_fact, self.sales_products, k)

    def monthly_revenue_trend(self) -> DataFrame:
        return reports.monthly_revenue_trend(self.sales_fact, self.sales_dim_date)
