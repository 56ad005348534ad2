"""Integrity checks that stand in for database constraints, plus row
counts and column profiles.

Each check returns the offending rows, so a loader can count them, show
them, or refuse to write.  Nulls pass reference and value checks, as they
pass SQL constraints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import MAX_CODE_LENGTH, MAX_COUNTRY_LENGTH


class IntegrityError(RuntimeError):
    """Rows about to be written break a key, reference, value or length rule."""


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are null or carried by more than one row, with ``n_rows``.

    Grouping counts are combined map-side, so a repeated key costs one
    counter per task, not one row per occurrence.
    """
    keys = list(keys)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    return counted.where(any_null | (F.col("n_rows") > 1))


def check_foreign_key(child: DataFrame, parent: DataFrame, keys: Sequence[str], parent_keys: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    keys = list(keys)
    parent_keys = list(parent_keys or keys)
    renamed = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_keys, keys)])
    not_null = None
    for k in keys:
        not_null = F.col(k).isNotNull() if not_null is None else not_null & F.col(k).isNotNull()
    return child.where(not_null).join(renamed, keys, "left_anti")


def check_missing_references(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-null child keys with no parent row.

    Reducing the child to its distinct keys first (map-side) shrinks the
    shuffle from one row per child to one per key and task.
    """
    keys = list(keys)
    distinct = child.select(*keys).dropna().distinct()
    return distinct.join(parent.select(*keys), keys, "left_anti")


def check_predicate(df: DataFrame, rules: dict[str, Column], id_col: str = "transaction_id") -> DataFrame:
    """One row (``id_col``, rule) per row and rule it breaks; null passes."""
    broken = F.array(
        *[F.when(~F.coalesce(cond, F.lit(True)), F.lit(text)) for text, cond in rules.items()]
    )
    return df.select(id_col, F.explode(F.array_compact(broken)).alias("rule"))


def _whole_int(c: Column) -> Column:
    """True where a double is a whole number in the 32-bit signed range."""
    return (F.floor(c) == c) & (c >= F.lit(-(2**31))) & (c <= F.lit(2**31 - 1))


def check_column_types(
    df: DataFrame,
    lengths: dict[str, int] | None = None,
    int_columns: Sequence[str] = ("CustomerID",),
) -> DataFrame:
    """(column_name, bad_value) for every value over its text length
    (in characters) or not a whole 32-bit number; nulls and NaN pass."""
    lengths = lengths or {"InvoiceNo": MAX_CODE_LENGTH, "StockCode": MAX_CODE_LENGTH, "Country": MAX_COUNTRY_LENGTH}
    probes = []
    for name, limit in lengths.items():
        probes.append(F.when(F.char_length(F.col(name)) > limit, F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("bad_value"))))
    for name in int_columns:
        c = F.col(name)
        present = c.isNotNull() & ~F.isnan(c)
        probes.append(
            F.when(present & ~_whole_int(c), F.struct(F.lit(name).alias("column_name"), c.cast("string").alias("bad_value")))
        )
    return df.select(F.explode(F.array_compact(F.array(*probes))).alias("_bad")).select("_bad.*")


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row (table_name, rows) per table."""
    spark = next(iter(tables.values())).sparkSession
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if parts else spark.createDataFrame([], "table_name string, rows bigint")


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether both hold the same rows equally often, in any order; null equals
    null.  One aggregate over all rows answers for both directions."""
    columns = left.columns
    marked = left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
    return marked.groupBy(*columns).agg(F.sum("_side").alias("_more")).where("_more <> 0").isEmpty()


def non_null_count(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.count_if(c.isNotNull() & ~F.isnan(c))
    return F.count(c)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type and non-null count (NaN counts as null).

    All counts come from a single aggregate pass over ``df``.
    """
    fields = df.schema.fields
    counts = df.agg(*[non_null_count(F.col(f"`{f.name}`"), f.dataType).cast("bigint").alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.explode(rows).alias("_p")).select("_p.*")


def profile_metrics(df: DataFrame) -> list[Column]:
    """The same non-null counts as aggregate columns, for ``DataFrame.observe``
    during a write, so profiling costs no extra scan."""
    return [non_null_count(F.col(f"`{f.name}`"), f.dataType).alias(f"non_null_{f.name}") for f in df.schema.fields]


def raise_on_violations(counts: dict[str, int]) -> None:
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        detail = ", ".join(f"{k}={v}" for k, v in sorted(bad.items()))
        raise IntegrityError(f"integrity checks failed: {detail}")


def validate_tables(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every key, reference, value and length check over the four
    normalised tables, one row (check_name, table_name, violations) each.

    Value and length checks of a table share one aggregate pass; reference
    checks reduce the child to distinct keys before the anti-join.
    """
    spark = customers.sparkSession
    results: list[tuple[str, str, int]] = []

    for name, table, df, key in (
        ("pk_customerid", "customers", customers, "customerid"),
        ("pk_stockcode", "products", products, "stockcode"),
        ("pk_invoiceno", "orders", orders, "invoiceno"),
        ("pk_transaction_id", "order_items", items, "transaction_id"),
    ):
        bad = check_primary_key(df, [key]).agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n"))
        # A null key counts its rows; a repeated key counts all rows carrying it.
        results.append((name, table, int(bad.first()["n"])))

    for name, table, child, parent, key in (
        ("fk_customerid", "orders", orders, customers, "customerid"),
        ("fk_invoiceno", "order_items", items, orders, "invoiceno"),
        ("fk_stockcode", "order_items", items, products, "stockcode"),
    ):
        results.append((name, table, check_foreign_key(child.select(key), parent, [key]).count()))

    def value_checks(df: DataFrame, table: str, rules: dict[str, Column]) -> None:
        row = df.agg(*[F.count_if(cond).alias(n) for n, cond in rules.items()]).first()
        results.extend((n, table, int(row[n])) for n in rules)

    value_checks(products, "products", {
        "ck_unitprice": F.col("unitprice") < 0,
        "len_stockcode": F.char_length("stockcode") > MAX_CODE_LENGTH,
    })
    value_checks(items, "order_items", {"ck_quantity": F.col("quantity") < 0})
    value_checks(orders, "orders", {"len_invoiceno": F.char_length("invoiceno") > MAX_CODE_LENGTH})
    value_checks(customers, "customers", {"len_country": F.char_length("country") > MAX_COUNTRY_LENGTH})
    return spark.createDataFrame(results, "check_name string, table_name string, violations bigint")
