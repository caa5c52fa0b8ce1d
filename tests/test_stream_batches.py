"""Streams over many small files: few batches, and few files in their state."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from nutrispark.sources.raw import OFF_EDITS_SCHEMA, OFF_PRODUCTS_SCHEMA
from nutrispark.streaming import jobs


def made_up_tables(spark, root: str) -> None:
    """Products and edits invented for the test, in several files each."""
    day = dt.datetime(2024, 5, 1, 12)
    products = [(f"{i:013d}", *[None] * 15, day) for i in range(300)]
    edits = [(i, f"{i:013d}", day, "update", f"name {i}", None, None, None) for i in range(100)]
    spark.createDataFrame(products, OFF_PRODUCTS_SCHEMA).repartition(3).write.parquet(f"{root}/off_products.parquet")
    spark.createDataFrame(edits, OFF_EDITS_SCHEMA).repartition(5).write.parquet(f"{root}/off_edits.parquet")


def test_small_files_share_a_batch(spark, tmp_path):
    made_up_tables(spark, str(tmp_path))
    counts = jobs.stream_daily_edit_counts(spark, str(tmp_path), str(tmp_path / "stream"))
    assert [tuple(r) for r in counts.collect()] == [(dt.date(2024, 5, 1), "update", 100)]
    assert [d for d in os.listdir(tmp_path / "stream/counts") if d.startswith("batch_id=")] == ["batch_id=0"]


def test_a_bucket_of_the_state_is_one_file(spark, tmp_path):
    made_up_tables(spark, str(tmp_path))
    products = jobs.stream_apply_off_edits(spark, str(tmp_path), str(tmp_path / "stream"))
    assert products.count() == 300 and products.where("name like 'name %'").count() == 100
    buckets = list(Path(tmp_path / "stream/state").glob("batch_id=*/_bucket=*"))
    assert len(buckets) > 60 and all(len(list(b.glob("*.parquet"))) == 1 for b in buckets)
