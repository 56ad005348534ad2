"""Product history, families and pairs, customer scores and refreshes from
overlapping exports: rows worked out by hand, and plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from salesmart import jobs, runs
from salesmart.operators.components import connected_groups
from salesmart.plans import history, normalise, products
from salesmart.schemas import RAW_SCHEMA

OFFER = "stockcode string, description string, unitprice decimal(18,4), offered_at timestamp_ntz"


def at(day: int) -> datetime:
    return datetime(2011, 3, day)


def test_history_over_loads(spark):
    store = runs.new_store(spark)

    def load(*offers) -> int:
        rows = [(code, text, Decimal(price), day and at(day)) for code, text, price, day in offers]
        return jobs.record_products(store, spark.createDataFrame(rows, OFFER))

    assert load(("A", "CUP", 1, None), ("B", None, 2, None)) == 2
    assert load(("A", "CUP", 1, 5), ("B", None, 3, 5), ("C", "MUG", 4, 5)) == 3
    # A changes; B comes late; C's offer on the 4th is older than its first one.
    changes = [("A", "RED CUP", 1, 9), ("B", "BOWL", 9, 5), ("C", "MUG", 5, 4), ("D", "D", 1, 1)]
    assert load(*changes) == 2
    assert load(*changes) == 0
    # An offer that changes nothing still makes older ones late.
    assert load(("D", "D", 1, 8)) == 1 and load(("D", "E", 1, 7)) == 0
    found = {(r["stockcode"], r["version"]): tuple(r)[2:] for r in history.product_versions(store.read("product_history")).collect()}
    assert found == {
        ("A", 1): ("CUP", 1, None, at(9), False), ("A", 2): ("RED CUP", 1, at(9), None, True),
        ("B", 1): (None, 2, None, at(5), False), ("B", 2): (None, 3, at(5), None, True),
        ("C", 1): ("MUG", 4, at(5), None, True), ("D", 1): ("D", 1, at(1), None, True),
    }


def test_lines_sent_again(spark):
    """A line sent n, then m times is taken max(0, m - n) more times."""
    line = lambda no, quantity=1, customer=7.0: (no, "P", None, quantity, "2011-03-01 10:00:00", Decimal("2.5"), customer, None)
    first = [line("1")] * 2 + [line("2")] * 3 + [line("3", customer=None)]
    second = [line("1")] * 5 + [line("2")] + [line("3", customer=None)] * 2 + [line("4", quantity=6)]
    store = runs.new_store(spark)
    for lines in (first, second, second):
        jobs.run_refresh_new_lines(spark, store, spark.createDataFrame(lines, RAW_SCHEMA))
    fact = store.read("fact_sales").collect()
    assert Counter(r["invoiceno"] for r in fact) == {"1": 5, "2": 3, "4": 1}
    assert sorted(r["transaction_id"] for r in fact) == list(range(5000, 5009))
    assert store.read(jobs.REJECTED).count() == 2


@pytest.mark.parametrize("together", [3, 256])
def test_pairs_equal_a_plain_count(spark, together):
    r = random.Random(2)
    orders = {f"o{n}": {f"p{int(r.expovariate(0.3))}" for _ in range(r.randint(1, 9))} for n in range(150)}
    orders["all"] = {f"p{n}" for n in range(60)}
    rows = [(o, p) for o, held in orders.items() for p in held] * 2 + [(None, "p1"), ("o1", None)]
    found = products.products_bought_together(spark.createDataFrame(rows, "invoiceno string, stockcode string"), 10, together).collect()
    held = Counter(p for x in orders.values() for p in x)
    both = Counter((a, b) for x in orders.values() for a in x for b in x if a != b)
    n = len(orders)
    expected = {p: (k, k / held[p[0]], k * n / (held[p[0]] * held[p[1]])) for p, k in both.items() if 10 * k >= n}
    assert len(found) == len(expected) > 10
    for row in found:
        assert tuple(row)[2:] == pytest.approx(expected[row["stockcode"], row["other_stockcode"]])


def test_families_through_long_chains(spark):
    """Neighbours in a chain share a wording; one wording is on very many codes."""
    chain = [(f"c{n:03}", f"words {n + d}") for n in range(200) for d in (0, 1)]
    hot = [(f"h{n}", "POSTAGE") for n in range(500)]
    alone = [("x", None), ("y", ""), ("z", " "), ("Z", "postage"), ("x", None), ("y", None)]
    rows = [*chain, *hot, *alone]
    random.Random(1).shuffle(rows)
    found = {r["stockcode"]: (r["family"], r["family_size"]) for r in products.product_families(spark.createDataFrame(rows, "stockcode string, description string")).collect()}
    expected = {c: ("c000", 200) for c, _ in chain} | {c: ("h0", 500) for c, _ in hot} | {c: (c, 1) for c, _ in alone}
    assert found == expected


def test_groups_of_random_links(spark):
    r = random.Random(8)
    links = [(r.randrange(400), r.randrange(400)) for _ in range(230)] + [(None, 3), (5, 5)]
    group = {n: n for n in range(400)}
    for a, b in links:
        if a is not None and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    linked = {n for a, b in links if a is not None and a != b for n in (a, b)}
    found = connected_groups(spark.createDataFrame(links, "a int, b int")).collect()
    assert {tuple(x) for x in found} == {(n, group[n]) for n in linked} and len(found) == len(linked)


def test_families_of_the_export(spark, small_dir):
    """The families of a real table equal those found link by link."""
    sold = runs.valid_sales(spark, small_dir).select("stockcode", "description").distinct().collect()
    family = {r["stockcode"]: r["stockcode"] for r in sold}
    by_words = defaultdict(set)
    for r in sold:
        if r["description"]:
            by_words[r["description"]].add(r["stockcode"])
    for codes in by_words.values():
        roots = {family[c] for c in codes}
        if len(roots) > 1:
            family = {c: min(roots) if f in roots else f for c, f in family.items()}
    sizes = Counter(family.values())
    found = {tuple(r) for r in runs.product_families(spark, small_dir).collect()}
    assert found == {(c, f, sizes[f]) for c, f in family.items()}


def test_only_customers_with_two_countries_have_their_first_line_sought(spark):
    rows = [(1, None, 2), (1, "UK", 1), (2, "UK", 3), (2, "UK", 4), (None, "UK", 5), (None, "France", 6)]
    found = normalise.customers_with_two_countries(spark.createDataFrame(rows, "customerid int, country string, transaction_id long"))
    assert [tuple(r) for r in found.collect()] == [(1, 2, "UK")]
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
