"""Working tables in the shared folder that last as long as one job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import fresh_folder

#: Spark's setting to remove shuffle files at the end of a query.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A new folder under ``spark.checkpoint.dir`` for one job's tables."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = fresh_folder(spark, label)
        self.tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back: later steps start from the stored
        rows, whichever executor computed them.  The shuffle files of the
        write go with it, so a job needs the disk of one step at a time."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        before = self.spark.conf.get(CLEAN_UP, None)
        self.spark.conf.set(CLEAN_UP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(CLEAN_UP, before) if before else self.spark.conf.unset(CLEAN_UP)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Scratch]:
    """Working tables for a job whose result is checkpointed before the end;
    the folder goes when the job ends, well or not."""
    made = Scratch(spark, label)
    try:
        yield made
    finally:
        made.remove()
