"""Very many equal vectors count as links without being compared one by one."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from salesmart.llm.embedding_dedup import vector_links


def test_equal_vectors(spark):
    kinds = F.when(F.col("vec_id") < 60_000, F.array(F.lit(1.0), F.lit(0.0), F.lit(0.0))).when(
        F.col("vec_id") < 60_010, F.array(F.lit(1.0), F.lit(0.1), F.lit(0.0))
    ).when(F.col("vec_id") < 60_020, F.array(F.lit(0.0), F.lit(1.0), F.lit(0.0)))
    table = spark.range(60_022).select(F.col("id").alias("vec_id")).withColumn("embedding", kinds)
    start = time.perf_counter()
    found = vector_links(table).groupBy("n_links", "component_id").agg(F.count("*"), F.count_if("kept")).collect()
    assert time.perf_counter() - start < 60
    assert {tuple(r) for r in found} == {(60_009, 0, 60_010, 1), (9, 60_010, 10, 1), (0, 60_020, 1, 1), (0, 60_021, 1, 1)}
