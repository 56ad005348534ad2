"""Catalog tables of one store: the staging, normalised (oltp) and star
(olap) namespaces, each a database of Parquet tables under one folder.

Writes go through the public writer API: replace (overwrite), append,
truncate-and-load into an existing schema, create-if-absent, drop-and-
rebuild, and insert-if-absent (anti-join, then append), which counts the
rows it inserts during the write itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import fresh_folder

# Which namespace each table lives in.
STAGING_TABLES = ("retail_data_staging", "retail_data_received", "retail_data_set_aside", "retail_data_rejected", "retail_data_clean", "retail_data_returns")
OLTP_TABLES = ("customers", "products", "product_history", "orders", "order_items")
OLAP_TABLES = ("dim_customer", "dim_product", "dim_date", "fact_sales")
# Writer options of new tables; later inserts follow them.
FILE_OPTIONS = {"compression": "zstd"}


class Store:
    """The three namespaces of one deployment.

    ``prefix`` keeps several stores apart in one catalog (for example one
    per test run); ``root`` is the folder their files live under, which
    must be shared by all executors.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = (root or fresh_folder(spark, "store")).rstrip("/")
        self.prefix = prefix
        self.staging = f"{prefix}staging"
        self.oltp = f"{prefix}oltp"
        self.olap = f"{prefix}olap"
        self._ready: set[str] = set()

    # -- names -----------------------------------------------------------
    def database_of(self, table: str) -> str:
        if table in OLTP_TABLES:
            return self.oltp
        if table in OLAP_TABLES:
            return self.olap
        return self.staging

    def name(self, table: str) -> str:
        db = self.database_of(table)
        self.ensure_database(db)
        return f"`{db}`.`{table}`"

    def ensure_database(self, db: str) -> None:
        if db not in self._ready:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")
            self._ready.add(db)

    def ensure_databases(self) -> None:
        for db in (self.staging, self.oltp, self.olap):
            self.ensure_database(db)

    # -- reads -----------------------------------------------------------
    def exists(self, table: str) -> bool:
        db = self.database_of(table)
        return self.spark.catalog.tableExists(f"`{db}`.`{table}`")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def read_if_exists(self, table: str) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None

    def sql(self, text: str, args: dict | None = None) -> DataFrame:
        """Run SQL over the store.  ``{staging}``, ``{oltp}`` and ``{olap}``
        in the text name this store's namespaces; ``args`` fill named
        parameter markers such as ``:customer``."""
        self.ensure_databases()
        query = text.format(staging=f"`{self.staging}`", oltp=f"`{self.oltp}`", olap=f"`{self.olap}`")
        return self.spark.sql(query, args=args) if args else self.spark.sql(query)

    # -- writes ----------------------------------------------------------
    def replace(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = (), options: dict[str, str] | None = None
    ) -> None:
        """Replace the table's schema and rows with ``df``; ``options`` go to
        the file writer."""
        writer = df.write.mode("overwrite").format("parquet").options(**FILE_OPTIONS | (options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.name(table))

    def swap(self, table: str, write: Callable[[str], None]) -> None:
        """Put a new version in a table's place.  ``write`` creates it under the
        name that it is given and may read the present one, which is dropped
        only when the new one is complete."""
        self.finish_swap(table)
        written = self._next_version(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {written}")
        write(written)
        self.drop(table)
        self.finish_swap(table)

    def finish_swap(self, table: str) -> None:
        """Complete a swap that ended after the old version was dropped."""
        written = self._next_version(table)
        if not self.exists(table) and self.spark.catalog.tableExists(written):
            self.spark.sql(f"ALTER TABLE {written} RENAME TO {self.name(table)}")

    def _next_version(self, table: str) -> str:
        return f"{self.name(table)[:-1]}_next`"

    def rewrite(self, df: DataFrame, table: str) -> None:
        """Replace the table's rows with ``df``, which may be made from them.

        A partitioned table is rewritten in place, each partition once its new
        files are complete; one that ``df`` has no rows for stays as it is.
        """
        if not any(c.isPartition for c in self.spark.catalog.listColumns(self.name(table))):
            self.swap(table, lambda name: df.write.format("parquet").saveAsTable(name))
            return
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            df.select(*self.read(table).columns).write.insertInto(self.name(table), overwrite=True)
        finally:
            self.spark.conf.set(mode, before)

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` (matched by column name), creating the table on first use."""
        df.write.mode("append").format("parquet").options(**FILE_OPTIONS).saveAsTable(self.name(table))

    def truncate_load(self, df: DataFrame, table: str) -> None:
        """Empty and reload an existing table, keeping its schema and column
        order and matching columns by name; create it when missing."""
        if not isinstance(df, DataFrame):
            raise TypeError(f"expected a DataFrame, got {type(df).__name__}")
        if self.exists(table):
            target = self.read(table).schema
            have = set(df.columns)
            absent = [f.name for f in target.fields if f.name not in have]
            if absent:
                raise ValueError(f"input lacks columns of {table}: {', '.join(absent)}")
            ordered = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
            ordered.write.insertInto(self.name(table), overwrite=True)
        else:
            df.write.format("parquet").options(**FILE_OPTIONS).saveAsTable(self.name(table))

    def ensure_table(self, table: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """Create a typed, empty table unless it exists."""
        if self.exists(table):
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partition = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        options = ", ".join(f"'{name}' '{value}'" for name, value in FILE_OPTIONS.items())
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet OPTIONS ({options}){partition}")

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def rebuild(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> int:
        """Drop the table and recreate it from ``df``; returns its row count,
        counted while it is written."""
        self.drop(table)
        observed = Observation()
        writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.format("parquet").options(**FILE_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.name(table))
        return int(observed.get["rows"])

    def insert_if_absent(self, batch: DataFrame, table: str, keys: Sequence[str], schema: T.StructType | None = None) -> int:
        """Insert rows of ``batch`` whose ``keys`` are not stored yet; stored
        rows are never updated.  ``batch`` must hold one row per key.
        Returns the number of rows inserted, counted during the write."""
        if schema is not None:
            self.ensure_table(table, schema)
        target = self.read(table)
        delta = batch.join(target.select(*keys), list(keys), "left_anti")
        return self.append_counted(delta.select(*target.columns), table)

    def append_counted(self, df: DataFrame, table: str) -> int:
        observed = Observation()
        counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
        counted.write.insertInto(self.name(table))
        return int(observed.get["rows"])
