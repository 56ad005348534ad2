"""The sketch-based distinct order count stays within its stated error of
the exact count, over the same countries."""

from __future__ import annotations

from salesmart import runs


def test_approx_orders_within_error(spark, mid_dir):
    approx = {r["country"]: r["approx_orders"] for r in runs.approx_orders_by_country(spark, mid_dir).collect()}
    exact = {r["country"]: r["orders"] for r in runs.count_distinct(spark, mid_dir).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        allowed = 2 if n < 100 else 0.06 * n
        assert abs(approx[country] - n) <= allowed, (country, n, approx[country])
