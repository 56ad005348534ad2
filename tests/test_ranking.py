"""Ranking lines by their place in the keying order picks the same
first and latest lines as the transaction ids do, on tables with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import os
from decimal import Decimal

from salesmart.plans import history, normalise, transform
from salesmart.plans.chain import Chain
from salesmart.schemas import RAW_SCHEMA

from row_sets import same_multiset


def test_rank_and_ids_pick_the_same_winners(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "invoice_lines.parquet"))
    chain = Chain(lines)
    ranked = chain.ranked_clean
    assert same_multiset(normalise.customers_batch(ranked, transform.RANK).collect(), chain.customers.collect())
    assert same_multiset(normalise.orders_batch(ranked, transform.RANK).collect(), chain.orders.collect())
    assert same_multiset(normalise.products_batch(ranked, transform.RANK).collect(), chain.products.collect())


def test_finding_the_latest_product_sorts_only_what_decides_it(spark, tmp_path):
    # One line invented for the test.
    line = ("1", "A", "Cup", 1, "2011-01-01 00:00:00", Decimal("1.00"), 7.0, "Italy")
    spark.createDataFrame([line], RAW_SCHEMA).write.parquet(f"{tmp_path}/lines")
    offers = history.product_offers(Chain(spark.read.parquet(f"{tmp_path}/lines")).ranked_clean)
    assert "Country" not in offers._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[:3] for r in offers.collect()] == [("A", "Cup", Decimal("1.0000"))]


def test_first_country_of_a_customer_is_found_without_sorting_all_lines(spark):
    clean = spark.createDataFrame([(3, 1, "Spain"), (1, 1, None), (2, 1, "Italy"), (4, 2, "Italy"), (5, None, "Italy")],
                                  "transaction_id long, customerid int, country string")
    batch = normalise.customers_batch(clean)
    assert sorted(map(tuple, batch.collect())) == [(1, None), (2, "Italy")]
    assert "HashAggregate(keys=[customerid" in batch._jdf.queryExecution().executedPlan().toString()
