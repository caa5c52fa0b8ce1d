"""Operators under skew and repartitioning, on generated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from nutrispark.operators.components import connected_components
from nutrispark.operators.dedup import keep_first, keep_first_stored
from nutrispark.operators.limits import balanced_sample, first_rows
from nutrispark.sources.raw import FILE_RANK_SHIFT
from nutrispark.plans.analytics import exact_median


def test_keep_first_with_a_hot_key_matches_a_brute_force(spark):
    # A third of the rows share one key; the first row of each key must survive.
    rows = [(("hot" if i % 3 == 0 else f"k{i % 50}"), i, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, _ord long, v string").repartition(7)
    got = {r.key: r.v for r in keep_first(df, ["key"]).collect()}
    expected = {}
    for key, _, v in rows:
        expected.setdefault(key, v)
    assert got == expected


def test_first_rows_and_balanced_sample(spark):
    df = spark.createDataFrame([(i, "a" if i % 4 else "b") for i in range(100)], "_ord long, source string")
    assert [r._ord for r in first_rows(df, 7).orderBy("_ord").collect()] == list(range(7))
    assert first_rows(df, 0).count() == 100
    sample = balanced_sample(df, per_source=3, total=5).collect()
    assert [(r.source, r._ord) for r in sample] == [("a", 1), ("a", 2), ("a", 3), ("b", 0), ("b", 4)]


def test_exact_median_matches_sorting(spark):
    values = [((i * 37) % 101) / 7.0 for i in range(1001)] + [5.5] * 400
    df = spark.createDataFrame([("g", v) for v in values] + [("h", 1.0), ("h", 4.0)], "g string, v double")
    got = {r.g: r.median for r in exact_median(df, "g", "v").collect()}
    s = sorted(values)
    n = len(s)
    expected = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert abs(got["g"] - expected) < 1e-12 and got["h"] == 2.5


def test_connected_components(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "id string")
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "f")], "src string, dst string")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "e", "g": "g"}


def test_results_do_not_depend_on_partitioning(spark):
    df = spark.range(500).select((F.col("id") % 13).cast("string").alias("key"), F.col("id").alias("_ord"),
                                 (F.col("id") * 7 % 11).alias("v"))
    a = sorted(map(tuple, keep_first(df, ["key"]).collect()))
    b = sorted(map(tuple, keep_first(df.repartition(17), ["key"]).collect()))
    assert a == b


def test_file_order_spans_several_files(spark, tmp_path):
    from nutrispark.sources.raw import RECIPE_LINES_SCHEMA, read_raw

    # Made-up recipe lines, written as three files; file names sort in write order.
    rows = [(i % 4, i, f"dish {i}", "sweets", str(i), float(i)) for i in range(30)]
    path = tmp_path / "recipe_lines.parquet"
    spark.createDataFrame(rows, RECIPE_LINES_SCHEMA).repartitionByRange(3, "line_no").write.parquet(str(path))
    ordered = read_raw(spark, str(tmp_path), "recipe_lines").orderBy("_ord").select("line_no").collect()
    assert [r.line_no for r in ordered] == list(range(30))
    firsts = {r.dish_id: r.line_no for r in keep_first(read_raw(spark, str(tmp_path), "recipe_lines"),
                                                       ["dish_id"]).collect()}
    assert firsts == {0: 0, 1: 1, 2: 2, 3: 3}


def test_reference_food_document_becomes_raw_rows(spark, tmp_path):
    import json

    from nutrispark.plans.staging import clean_usda
    from nutrispark.sources.raw import read_usda_document

    # A made-up document in the reference-food JSON layout.
    doc = {"FoundationFoods": [
        {"fdcId": 7, "description": " Kale ", "foodCategory": {"description": "Vegetables and Vegetable Products"},
         "foodNutrients": [{"nutrient": {"name": "Energy", "unitName": "KCAL"}, "amount": 35.0},
                           {"nutrient": {"name": "Protein", "unitName": "G"}, "amount": 2.9}],
         "publicationDate": "4/24/2025"},
        {"fdcId": 7, "description": "Kale again", "foodNutrients": []},
        {"fdcId": 8, "description": "Oats", "foodCategory": None},
    ]}
    path = tmp_path / "foods.json"
    path.write_text(json.dumps(doc, indent=2))
    rows = read_usda_document(spark, str(path), partitions=2)
    assert sorted(r._ord for r in rows.collect()) == [0, 1, 2]
    cleaned = {r.food_id: r for r in clean_usda(rows).collect()}
    assert set(cleaned) == {7, 8}
    assert (cleaned[7].description, cleaned[7].energy_kcal, cleaned[7].protein_g) == ("kale", 35.0, 2.9)
    assert cleaned[8].category == "unknown"


def test_document_with_a_food_on_each_line_is_read_in_parts(spark, tmp_path):
    import json

    from nutrispark.sources.raw import _foods_of_lines, read_usda_document

    # Made-up foods.
    foods = [json.dumps({"fdcId": i, "description": f"food }}, {{ {i}"}) for i in range(500)]
    path = tmp_path / "foods.json"
    path.write_text('{"FoundationFoods": [\n' + ",\n".join(foods) + "\n]}\n")
    settings = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert _foods_of_lines(spark, str(path)).inputFiles()[3:]
        rows = read_usda_document(spark, str(path)).orderBy("_ord").collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert [r.fdc_id for r in rows] == list(range(500))
    assert len({r._ord for r in rows}) == 500
    path.write_text('{"FoundationFoods": [\n' + ", ".join(foods[:2]) + "\n]}\n")
    assert _foods_of_lines(spark, str(path)) is None
    assert read_usda_document(spark, str(path)).count() == 2


def test_partitioned_tables_are_written_without_sorting_them(spark, tmp_path):
    from nutrispark.sources.store import read_table, replace_tables

    rows = spark.range(100).selectExpr("id", "id % 3 as part")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
    replace_tables({"t": (rows, str(tmp_path / "t"), ["part"])})
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    assert "Sort" not in runs.last().physicalPlanDescription()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) == before
    assert read_table(spark, str(tmp_path / "t")).where("part = id % 3").count() == 100


def test_landing_the_reference_food_document(spark, tmp_path):
    import json

    from nutrispark.sources.raw import land_usda_document

    # A made-up one-food document.
    doc = {"FoundationFoods": [{"fdcId": 9, "description": "Pear", "foodNutrients": [
        {"nutrient": {"name": "Energy", "unitName": "KCAL"}, "amount": 57.0}], "publicationDate": "2025-04-24"}]}
    path = tmp_path / "doc.json"
    path.write_text(json.dumps(doc))
    rows = land_usda_document(spark, str(path), str(tmp_path / "raw")).collect()
    assert [(r.fdc_id, r.description, str(r.publication_date)) for r in rows] == [(9, "Pear", "2025-04-24")]


def test_expired_cache_entries_are_absent(spark):
    import datetime as dt

    from nutrispark.plans.analytics import cache_entries, live_entries

    stats = spark.createDataFrame([("sweets", 3, 1.5, None, 0.25)],
                                  "category string, count long, avg_energy_kcal double, avg_protein_g double, "
                                  "avg_vitamin_density double")
    run = dt.datetime(2025, 1, 1)
    entries = cache_entries(stats, run)
    assert {r.key for r in entries.collect()} == {"category:sweets:count", "category:sweets:avg_energy_kcal",
                                                 "category:sweets:avg_vitamin_density"}
    assert live_entries(entries, run + dt.timedelta(seconds=3599)).count() == 3
    assert live_entries(entries, run + dt.timedelta(seconds=3600)).count() == 0


def test_table_versions_commit_atomically(spark, tmp_path):
    from nutrispark.sources.store import VERSION_PREFIX, read_table, replace_table, write_table

    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    assert read_table(spark, path).count() == 3
    # A write stopped midway leaves a version folder without _SUCCESS; readers skip it.
    spark.range(10).write.parquet(f"{path}/{VERSION_PREFIX}99999999999999999999999-stopped")
    import os

    os.remove(f"{path}/{VERSION_PREFIX}99999999999999999999999-stopped/_SUCCESS")
    assert read_table(spark, path).count() == 3
    write_table(spark.range(5), path)
    assert read_table(spark, path).count() == 5


def test_large_caps_and_samples_equal_plain_slices(spark):
    order = [(i % 3) * FILE_RANK_SHIFT + i // 3 for i in range(300_000)]
    rows = spark.range(300_000).selectExpr(f"(id % 3) * {FILE_RANK_SHIFT} + id div 3 as _ord", "if(id % 10 = 0, 'b', if(id % 1000 = 1, null, 'a')) as source")
    for n in (1, 65_536, 100_001, 165_537, 299_999, 400_000):
        got = first_rows(rows, n)
        assert got.count() == min(n, 300_000) and got.agg({"_ord": "max"}).first()[0] == sorted(order)[:n][-1]
    by_source = {s: sorted(o for i, o in enumerate(order) if (i % 10 == 0) == (s == "b") and (i % 10 == 0 or i % 1000 != 1)) for s in "ab"}
    for per_source, total in ((70_000, 0), (70_000, 90_000), (70_000, 5)):
        want = [("a", o) for o in by_source["a"][:per_source]] + [("b", o) for o in by_source["b"][:per_source]]
        got = [(r.source, r._ord) for r in balanced_sample(rows, per_source, total).collect()]
        assert got == (want[:total] if total else want)


def test_materialized_steps_leave_no_shuffle_files(spark):
    import time

    from nutrispark.sources.store import materialize

    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {f for f in map(str, (disk.getAllFiles().mkString("\n")).split("\n")) if "shuffle_" in f}
    before = shuffles()
    step = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test")
    for _ in range(50):  # they are deleted in the background
        if not shuffles() - before:
            break
        time.sleep(0.1)
    assert not shuffles() - before
    assert step.count() == 7


def test_first_rows_of_a_stored_table_are_found_without_moving_it(spark):
    # Positions at the edges of the words of 64 bits, in two files, with a null key.
    places = [0, 63, 64, 127, 128, FILE_RANK_SHIFT, FILE_RANK_SHIFT + 63, FILE_RANK_SHIFT + 64]
    keys = ["a", "b", "a", None, None, "b", "c", "c"]
    df = spark.createDataFrame([(k, p, f"v{p}") for k, p in zip(keys, places)], "key string, _ord long, v string").repartition(3)
    firsts = keep_first_stored(df, ["key"])
    assert {(r.key, r.v) for r in firsts.collect()} == {(r.key, r.v) for r in keep_first(df, ["key"]).collect()}
    assert firsts.columns == df.columns and firsts.count() == 4
    moved = [line for line in firsts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert moved and not any("v#" in line for line in moved)
