"""Comparison of result rows whatever their order."""

from __future__ import annotations

from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, float) and v != v:
        return "NaN"
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0) for v in row)


def rows_of(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def same_multiset(left, right) -> bool:
    a, b = rows_of(left), rows_of(right)
    return sorted(a, key=_key) == sorted(b, key=_key)


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for name in ("invoice_lines", "invoice_lines_next", "known_customers", "known_products"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()
