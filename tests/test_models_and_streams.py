"""Queries without a fixed answer: held-out accuracy, sketch error bounds, streams against batch jobs."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from nutrispark.plans import analytics, learning, staging
from nutrispark.streaming import jobs


def _same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_grade_model_held_out_accuracy(spark, data_dir):
    predictions, accuracy = learning.predict_nutriscore_grade(spark, f"{data_dir}/sf0.01", with_accuracy=True)
    assert accuracy.first().accuracy >= 0.55
    assert predictions.where(~F.col("predicted_grade").isin(*learning.GRADES)).count() == 0
    assert predictions.count() == staging.clean_off_products(spark, f"{data_dir}/sf0.01").count()


def test_category_model_held_out_accuracy(spark, data_dir):
    _, accuracy = learning.predict_category_from_nutrients(spark, f"{data_dir}/sf0.01", with_accuracy=True)
    assert accuracy.first().accuracy >= 0.5


def test_sketches_stay_within_their_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    off = analytics._off_clean(spark, root)
    exact = (off.select("category", F.explode_outer(analytics.brand_list(F.col("brands"))).alias("b"))
             .groupBy("category").agg(F.count_distinct("b").alias("ex")))
    approx = analytics.approx_distinct_brands_per_category(spark, root)
    assert approx.join(exact, "category").where(
        F.abs(F.col("approx_brands") - F.col("ex")) > 0.05 * F.col("ex")).count() == 0
    values = defaultdict(list)
    for r in analytics._enriched(spark, root).where(F.col("energy_kcal").isNotNull()).collect():
        values[r.category].append(r.energy_kcal)
    for r in analytics.approx_energy_quantiles(spark, root).collect():
        v = sorted(values[r.category])
        n = len(v)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= 0.01 * n + 1


def test_streams_resume_without_repeating_rows(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    target = str(tmp_path / "stream")
    first = jobs.stream_clean_off_products(spark, root, target).count()
    again = jobs.stream_clean_off_products(spark, root, target).count()
    assert first == again == staging.clean_off_products(spark, root).count()


def test_kmeans_assigns_every_food_deterministically(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = {(r.source, r.food_id): r.cluster for r in learning.kmeans_nutrient_clusters(spark, root, k=4).collect()}
    again = {(r.source, r.food_id): r.cluster for r in learning.kmeans_nutrient_clusters(spark, root, k=4).collect()}
    assert first == again
    assert len(first) == staging.enrich_and_merge_foods(spark, root).count()
    assert set(first.values()) <= {0, 1, 2, 3}


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_graded_products_need_no_join(spark, tmp_path):
    from nutrispark.plans.learning import product_rows
    from nutrispark.sources.raw import OFF_PRODUCTS_SCHEMA

    spark.createDataFrame([], OFF_PRODUCTS_SCHEMA).write.parquet(str(tmp_path / "off_products.parquet"))
    assert "Join" not in _plan(product_rows(spark, str(tmp_path)))


def test_products_to_classify_are_narrowed_before_the_shuffle(spark, tmp_path):
    from nutrispark.plans.learning import category_model_frame
    from nutrispark.sources.raw import OFF_PRODUCTS_SCHEMA

    spark.createDataFrame([], OFF_PRODUCTS_SCHEMA).write.parquet(str(tmp_path / "off_products.parquet"))
    grouped = [line for line in _plan(category_model_frame(spark, str(tmp_path))).splitlines() if "Aggregate" in line]
    assert grouped and not any("nutriments" in line for line in grouped)
