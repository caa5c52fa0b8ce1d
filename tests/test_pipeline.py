"""Rules of the pipeline checked on small hand-made tables (see handmade.py)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from handmade import write_tables
from nutrispark.functions.names import parse_name_text
from nutrispark.plans import analytics, graph, quality, staging, warehouse
from nutrispark.sources.raw import read_raw
from nutrispark.sources.store import read_table


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("raw")))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_enriched_rows_follow_the_cleaning_rules(spark, root):
    rows = by_key(staging.enrich_and_merge_foods(spark, root), "source", "food_id")
    assert set(rows) == {("USDA", "1"), ("USDA", "2"), ("USDA", "4"), ("OpenFoodFacts", "001"),
                         ("OpenFoodFacts", "002"), ("OpenFoodFacts", "003"), ("OpenFoodFacts", "004"),
                         ("OpenFoodFacts", "005")}
    oil = rows[("USDA", "1")]
    assert (oil.description, oil.category, oil.energy_kcal, oil.fat_g) == ("olive oil", "fats and oils", 800.0, 100.0)
    assert oil.salt_g is None and oil.total_vitamins == 16.0 and oil.vitamin_density == pytest.approx(0.02)
    carrot = rows[("USDA", "2")]
    assert carrot.protein_g == 1.0 and carrot.vitamin_a_ug == 800.0 and carrot.total_vitamins == 806.0
    assert carrot.vitamin_density == pytest.approx(20.15)
    rice = rows[("USDA", "4")]
    assert rice.category == "unknown" and rice.energy_kcal == 418.0  # the later kJ entry wins
    butter = rows[("OpenFoodFacts", "001")]
    assert (butter.description, butter.category, butter.sodium_mg, butter.salt_g) == (
        "beurre doux", "fats and oils", 500.0, 1.25)
    oil_product = rows[("OpenFoodFacts", "002")]
    assert oil_product.description == "öl" and oil_product.vitamin_e_mg == pytest.approx(15.625)
    assert oil_product.vitamin_density == pytest.approx(15.625 / 900)
    snack = rows[("OpenFoodFacts", "003")]
    assert (snack.description, snack.category, snack.protein_g) == ("acme", "sweets", 0.0)
    assert rows[("OpenFoodFacts", "004")].description == "unknown product"
    assert rows[("OpenFoodFacts", "004")].category == "unknown"
    milk = rows[("OpenFoodFacts", "005")]
    assert (milk.description, milk.category) == ("en:milks, en:dairy", "dairy and egg products")
    assert {r.food_type for r in rows.values() if r.source == "USDA"} == {"raw"}


def test_enriched_order_puts_reference_foods_first(spark, root):
    ordered = staging.enriched_table(spark, root).orderBy("_ord").select("source", "food_id").collect()
    assert [tuple(r) for r in ordered] == [
        ("USDA", "1"), ("USDA", "2"), ("USDA", "4"), ("OpenFoodFacts", "001"), ("OpenFoodFacts", "002"),
        ("OpenFoodFacts", "003"), ("OpenFoodFacts", "004"), ("OpenFoodFacts", "005")]


def test_unit_aware_enrichment(spark, root):
    rows = by_key(staging.enrich_unit_aware(spark, root), "source", "food_id")
    assert rows[("USDA", "4")].energy_kcal == 100.0
    assert rows[("USDA", "2")].total_vitamins == pytest.approx(6.8)


def test_star_schema_and_fat_gap(spark, root):
    star = warehouse.star_schema(spark, root)
    assert star["dim_food"].count() == 8
    assert star["dim_category"].count() == 5
    assert star["fact_food_nutrition"].count() == 8
    assert star["dim_date"].first().day_of_week == 3  # 2025-01-01 is a Wednesday; Sunday is 0
    gap = warehouse.fat_gap_top10(spark, root).collect()
    assert [(r.category_name, r.avg_fat_usda, r.avg_fat_off, r.fat_difference) for r in gap] == [
        ("fats and oils", 100.0, 85.0, -15.0)]
    integrity = warehouse.check_star_integrity(spark, root).collect()
    assert all(r.violations == 0 for r in integrity), integrity


def test_sodium_mart_deviation(spark, root):
    rows = by_key(warehouse.mart_sodium_analysis(spark, root), "category_name", "source_name")
    fats_off = rows[("fats and oils", "OpenFoodFacts")]
    assert fats_off.food_count == 2 and fats_off.avg_sodium_mg == 250.0
    assert fats_off.stddev_sodium_mg == pytest.approx(353.553391)
    assert rows[("fats and oils", "USDA")].stddev_sodium_mg is None


def test_graph_census_and_high_sodium(spark, root):
    census = graph.graph_census(spark, root).first()
    assert tuple(census) == (8, 5, 2, 2, 167)
    hits = [(r.food_id, r.nutrient) for r in graph.graph_high_sodium(spark, root).collect()]
    assert hits == [("001", "salt_g"), ("001", "sodium_mg"), ("2", "sodium_mg")]


def test_name_variants(spark):
    cases = [("7 up", "7 up"), ("1664", "1664"), ('{"text": "A"}', "A"), ('{"text": null, "en": "B"}', None),
             ('{"en": "B", "main": "C"}', "C"), ('[1, {"lang": "en", "text": "D"}]', "D"), ("[]", None),
             ("{broken", "{broken"), (None, None), ('{"text": "A"} x}', '{"text": "A"} x}'),
             ('{"text": "A"}, {"text": "B"}', '{"text": "A"}, {"text": "B"}'), ('["A"], "b": ["C"]', '["A"], "b": ["C"]'),
             ('{"text": "A"}] x}', '{"text": "A"}] x}'), ('{"text": "A"}} x}', '{"text": "A"}} x}')]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, s string")
    got = {r.i: r.name for r in df.select("i", parse_name_text(F.col("s")).alias("name")).collect()}
    assert [got[i] for i in range(len(cases))] == [c[1] for c in cases]


def test_last_of_repeated_json_keys_counts(spark):
    df = spark.createDataFrame([('{"text":"A","text":"B"}',), ('[{"lang":"en","text":"A","text":"C"}]',)], "s string")
    assert [r.name for r in df.select(parse_name_text(F.col("s")).alias("name")).collect()] == ["B", "C"]


def test_usda_validation_reasons(spark, root):
    got = {r.row_index: list(r.reasons) for r in quality.validate_usda_foods(spark, root, write=False).collect()}
    assert got == {
        2: ["repeated_id", "no_nutrients"],
        3: ["no_description", "no_nutrients"],
        4: ["repeated_id", "no_nutrients"],
        5: ["no_category", "energy_unit_conflict"],
        6: ["null_id", "no_nutrients"],
    }


def test_category_stats_cache_keys(spark, root):
    keys = {r.key for r in analytics.cache_category_stats(spark, root).collect()}
    assert "category:fats and oils:count" in keys and "category:unknown:avg_vitamin_density" in keys


def test_full_runs_are_repeatable(spark, root, tmp_path):
    import datetime as dt

    run_ts = dt.datetime(2025, 3, 4, 5, 6, 7)
    first = {r.object: r.rows for r in warehouse.warehouse_full_run(spark, root, run_ts, str(tmp_path / "wh")).collect()}
    again = {r.object: r.rows for r in warehouse.warehouse_full_run(spark, root, run_ts, str(tmp_path / "wh")).collect()}
    assert first == again
    assert first["fact_food_nutrition"] == 8 and first["snapshot"] == 8 and first["dim_date"] == 1
    versions = warehouse.read_snapshot(spark, str(tmp_path / "wh" / "snapshots"), "20250304_050607")
    assert versions.count() == 8
    graph_counts = {r.object: r.rows for r in graph.food_graph_full_run(spark, root, run_ts).collect()}
    assert graph_counts["edges"] == 167 and graph_counts["graph_census"] == 1


def test_sampled_graph(spark, root):
    sampled = graph.food_graph_full_run(spark, root, per_source=2, total=3)
    counts = {r.object: r.rows for r in sampled.collect()}
    vertices, _ = graph.stored_graph(spark, root, per_source=2, total=3)
    foods = [r.name for r in vertices.where(F.col("label") == "Food").collect()]
    # First two rows of each source in stored order, sources by name, then the first three.
    assert sorted(foods) == ["001", "002", "1"]
    assert counts["vertices"] == vertices.count()


def test_snapshots_of_different_inputs_share_one_store(spark, root, tmp_path):
    store = str(tmp_path / "snapshots")
    smaller = str(tmp_path / "raw")
    for table in ("usda_foods", "off_products"):
        spark.read.parquet(f"{root}/{table}.parquet").limit(2).coalesce(1).write.parquet(f"{smaller}/{table}.parquet")
    first = warehouse.snapshot_enriched_versions(spark, root, dt.datetime(2025, 1, 1), store).count()
    second = warehouse.snapshot_enriched_versions(spark, smaller, dt.datetime(2025, 1, 2), store).count()
    assert first > second > 0
    assert warehouse.read_snapshot(spark, store, "20250101_000000").count() == first
    assert warehouse.read_snapshot(spark, store, "20250102_000000").count() == second
    assert {r.snapshot for r in read_table(spark, f"{store}/latest").select("snapshot").collect()} == {"20250102_000000"}


def test_products_with_amounts_named_100g(spark, root, tmp_path):
    products = spark.read.parquet(f"{root}/off_products.parquet")
    other = "array<struct<name: string, value: double, `100g`: double, unit: string>>"
    products.withColumn("nutriments", F.col("nutriments").cast(other)).coalesce(1).write.parquet(f"{tmp_path}/a/off_products.parquet")
    expected = read_raw(spark, root, "off_products").drop("_ord").collect()
    assert read_raw(spark, f"{tmp_path}/a", "off_products").drop("_ord").collect() == expected
    lacking = "array<struct<name: string, value: double, amount: double, unit: string>>"
    products.withColumn("nutriments", F.col("nutriments").cast(lacking)).write.parquet(f"{tmp_path}/b/off_products.parquet")
    with pytest.raises(ValueError, match="neither"):
        read_raw(spark, f"{tmp_path}/b", "off_products")


def test_dishes_in_the_graph(spark, root):
    edges = {(r.src, r.dst, r.type): r.amount for r in graph.build_recipe_graph(spark, root).collect()}
    assert edges == {
        ("Dish:10", "Food:1", "HAS_INGREDIENT"): 50.0, ("Dish:10", "Food:2", "HAS_INGREDIENT"): 100.0,
        ("Dish:10", "Category:fats and oils", "IN_CATEGORY"): None, ("Dish:11", "Category:sweets", "IN_CATEGORY"): None}
    stored = f"{graph.graph_root_for(spark, root)}/with_dishes"
    vertices, every = read_table(spark, f"{stored}/vertices"), read_table(spark, f"{stored}/edges")
    ids = {r.id for r in vertices.collect()}
    assert vertices.count() == len(ids) and {"Dish:10", "Dish:11", "Category:sweets"} <= ids
    assert {end for r in every.collect() for end in (r.src, r.dst)} <= ids
    assert every.count() == graph.build_food_graph(spark, root).count() + len(edges)


def test_every_integrity_rule_can_fire(spark, root):
    """A star and graph spoiled for the test: each table holds every fault that its rules look for."""
    star = warehouse.star_schema(spark, root)
    spoiled = {}
    for name, table in star.items():
        faults = table.limit(1)
        for column in table.columns:
            if column in ("food_id", "category_name", "source_name", "category_type"):
                faults = faults.withColumn(column, F.repeat(F.lit("x"), F.lit(300)))
        missing = table.limit(1)
        for column in ("food_id", "description", "category_name"):
            if column in table.columns:
                missing = missing.withColumn(column, F.lit(None).cast("string"))
        if name == "fact_food_nutrition":
            for column in ("food_key", "source_key", "category_key"):
                faults = faults.withColumn(column, F.lit("unknown"))
            faults = faults.withColumn("date_key", F.lit(0))
        spoiled[name] = table.unionByName(table).unionByName(faults).unionByName(missing)
    vertices, edges = graph.stored_graph(spark, root)
    lost = edges.limit(1).withColumn("src", F.lit("Food:lost")).withColumn("dst", F.lit("Brand:lost"))
    found = warehouse.check_star_integrity_df(spoiled, vertices.unionByName(vertices), edges.unionByName(lost)).collect()
    assert len(found) > 15 and [(r.table, r.rule) for r in found if r.violations == 0] == []
