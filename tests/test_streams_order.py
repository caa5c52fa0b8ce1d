"""Product streams over tables of several files give the batch jobs' rows, in whatever order the files arrive."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from nutrispark.plans import analytics, staging
from nutrispark.sources.raw import ORD, read_raw
from nutrispark.streaming import jobs


def texts(df):
    return sorted(map(str, df.collect()))


def test_first_record_counts_in_any_order_of_arrival(spark, data_dir, tmp_path):
    root, aside = str(tmp_path / "raw"), str(tmp_path / "aside")
    rows = read_raw(spark, f"{data_dir}/sf0.001", "off_products").orderBy(ORD).drop(ORD)
    repeats = rows.limit(60).withColumn("brands", F.lit("later record")).withColumn("categories_tags", F.array(F.lit("en:cheeses")))
    os.makedirs(f"{root}/off_products.parquet")
    for i, part in enumerate([rows.limit(200), repeats.unionByName(rows.offset(200)), repeats.withColumn("brands", F.lit("last record"))]):
        part.coalesce(1).write.parquet(f"{aside}/{i}")
        file = next(f for f in os.listdir(f"{aside}/{i}") if f.endswith(".parquet"))
        shutil.copyfile(f"{aside}/{i}/{file}", f"{aside}/part-{i}.parquet")

    def arrive(i, age):
        target = f"{root}/off_products.parquet/part-{i}.parquet"
        shutil.copyfile(f"{aside}/part-{i}.parquet", target)
        os.utime(target, (1_700_000_000 - age, 1_700_000_000 - age))

    arrive(2, 300)
    arrive(1, 200)
    first = jobs.stream_clean_off_products(spark, root)
    assert texts(first) == texts(staging.clean_off(read_raw(spark, root, "off_products")).select(first.columns))
    jobs.stream_category_stats(spark, root)
    arrive(0, 100)  # both streams go on where they stopped
    want = staging.clean_off(read_raw(spark, root, "off_products"))
    assert texts(jobs.stream_clean_off_products(spark, root)) == texts(want.select(first.columns))
    enriched = staging.enrich(jobs._empty_usda(spark), want)
    assert texts(jobs.stream_category_stats(spark, root)) == texts(analytics.category_stats_df(enriched))
