"""Streams stage and split export files exactly once across restarts."""

from __future__ import annotations

import os
from decimal import Decimal

from salesmart import runs
from salesmart.plans import transform
from salesmart.schemas import KEYED_SCHEMA, RAW_SCHEMA
from salesmart.streaming import staging

# Invented lines, with a repeat, a return and a line without a customer.
LINES = [
    ("1", "A", "Mug", 2, "2011-01-01 08:00:00", Decimal("2.50"), 1.0, "France"),
    ("1", "A", "Mug", 2, "2011-01-01 08:00:00", Decimal("2.50"), 1.0, "France"),
    ("C2", "A", "Mug", -1, "2011-01-02 08:00:00", Decimal("2.50"), 1.0, "France"),
    ("3", "B", "Cup", 1, "2011-01-03 08:00:00", Decimal("1.00"), None, "Spain"),
    ("4", "B", "Cup", 0, "2011-01-04 08:00:00", Decimal("1.00"), 2.0, "Spain"),
    ("5", "B", "Cup", 4, "2011-01-05 08:00:00", Decimal("1.00"), 2.0, "Spain"),
]


def drop(spark, folder, part, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{part}")
    src = [f for f in os.listdir(f"{folder}/tmp{part}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/tmp{part}/{src}", f"{folder}/landing/export{part}.parquet")


def test_staging_stream_restarts_without_loss_or_repeat(spark, tmp_path):
    folder = str(tmp_path)
    os.makedirs(f"{folder}/landing")
    drop(spark, folder, 1, LINES[:3])
    drop(spark, folder, 2, LINES[3:4])
    target, progress = f"{folder}/staged", f"{folder}/progress"
    staging.stage_exports(spark, f"{folder}/landing", target, progress, files_per_batch=1).awaitTermination()
    # Stopped; a new file arrives; the same query restarts from its checkpoint.
    drop(spark, folder, 3, LINES[4:])
    staging.stage_exports(spark, f"{folder}/landing", target, progress, files_per_batch=1).awaitTermination()
    staging.stage_exports(spark, f"{folder}/landing", target, progress).awaitTermination()
    got = sorted(map(tuple, staging.read_staged(spark, target).collect()), key=str)
    assert got == sorted(LINES, key=str)


def test_split_stream_matches_the_batch_split(spark, tmp_path):
    folder = str(tmp_path)
    os.makedirs(f"{folder}/landing")
    drop(spark, folder, 1, LINES[:2])
    drop(spark, folder, 2, LINES[2:])
    folders = {n: f"{folder}/{n}" for n in ("rejected", "clean", "returns")}
    staging.split_lines(spark, f"{folder}/landing", folders, f"{folder}/progress", files_per_batch=1).awaitTermination()
    staging.split_lines(spark, f"{folder}/landing", folders, f"{folder}/progress").awaitTermination()
    clean = staging.read_split(spark, folders["clean"], KEYED_SCHEMA)
    ids = [r["transaction_id"] for r in clean.collect()]
    assert len(ids) == len(set(ids)) and min(ids) >= 5000
    batch = transform.valid_sales(transform.key_lines(spark.createDataFrame(LINES, RAW_SCHEMA)))
    strip = lambda df: sorted((tuple(r)[1:] for r in df.collect()), key=str)
    assert strip(clean) == strip(batch)
    assert staging.read_split(spark, folders["rejected"], RAW_SCHEMA).count() == 1
    assert staging.read_split(spark, folders["returns"], KEYED_SCHEMA).count() == 1


def test_split_replayed_batch_replaces_its_output(spark, tmp_path):
    folder = str(tmp_path)
    folders = {n: f"{folder}/{n}" for n in ("rejected", "clean", "returns")}
    batch = spark.createDataFrame(LINES, RAW_SCHEMA)
    staging.split_batch(batch, 0, folders)
    staging.split_batch(batch, 0, folders)
    assert staging.read_split(spark, folders["clean"], KEYED_SCHEMA).count() == 3


def test_streams_read_a_file_and_a_folder_of_parts(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    for folder in (small_dir, str(tmp_path)):
        assert runs.stream_stage_exports(spark, folder).count() == lines.count()
        assert runs.stream_split_lines(spark, folder).count() == runs.valid_sales(spark, small_dir).count()
