"""Amounts in free text, merged product records, and robust outliers against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import fmean, median, variance

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from handmade import m
from nutrispark.catalog import FACT_MEASURES, MEASURE_COLUMNS
from nutrispark.plans import packages, recovery
from nutrispark.plans.analytics import exact_median, nutrient_outliers, standardized_comparison
from nutrispark.sources.raw import OFF_PRODUCTS_SCHEMA, ORD, read_raw

AMOUNTS = {
    "500 g": (500, "g"), "0,5 kg": (500, "g"), "4 x 125 g": (500, "g"), "4X125g": (500, "g"), "33 cl": (330, "ml"), "17.6 oz": (498.951606999, "g"),
    "1 piece (12.5 g)": (12.5, "g"), " 250 ML ": (250, "ml"), "1.5L": (1500, "ml"), "2 dl": (200, "ml"), "30 mg": (0.03, "g"),
    "1,4 x 125 g": (125, "g"), "2 biscuits 30 g": (30, "g"), "3 x 4 x 10 g": (40, "g"), "10 grams 5 g": (5, "g"), "1.2.3 g": None,
    "family size": None, "0 g": None, "5 gé": None, "": None, " ": None, None: None,
}


def test_amounts_in_text(spark):
    df = spark.createDataFrame(list(enumerate(AMOUNTS)), "i int, text string")
    found = {r.text: r.a for r in df.select("text", packages.read_amount(df.text).alias("a")).collect()}
    for text, want in AMOUNTS.items():
        got = found[text]
        assert (got is None) == (want is None), text
        assert want is None or (got.amount == pytest.approx(want[0]) and got.unit == want[1]), text


def test_servings(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    sizes = {r.code: r for r in packages.package_sizes(spark, root).collect()}
    served = packages.serving_nutrition(spark, root).collect()
    assert served and all(r.serving_amount == sizes[r.food_id].serving_amount for r in served)
    assert all((r.servings_per_package is None) == (sizes[r.food_id].package_unit != r.serving_unit) for r in served)


def test_dish_servings(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = packages.dish_serving_comparison(spark, root).collect()
    servings = defaultdict(list)
    for r in packages.serving_nutrition(spark, root).collect():
        servings[r.category].append(r)
    assert rows and len({r.dish_id for r in rows}) == len(rows)
    for r in rows:
        same = servings[r.dish_category]
        assert r.servings > 0 and r.off_fat_g == (pytest.approx(sum(s.fat_g for s in same) / len(same)) if same else None)


def test_recovered_values(spark):
    """Products made up for the test, each lacking values that another place states."""
    nan = float("nan")
    flat = dict.fromkeys(recovery.FLAT.values())
    cases = [
        ([m("energy", 418.4), m("salt", 2.0)], {}, {("energy_kcal", 100.0, "derived"), ("sodium_mg", 800.0, "derived")}),
        ([m("energy", 418.4), m("fat", -1.0), m("sugars", nan)], {"energy_kcal_100g": 90.0, "fat_100g": 3.0, "sugars_100g": 4.0},
         {("energy_kcal", 90.0, "flat"), ("sugar_g", 4.0, "flat")}),
        (None, {"sodium_100g": 0.5, "proteins_100g": -2.0, "fiber_100g": nan}, {("sodium_mg", 500.0, "flat"), ("salt_g", 1.25, "derived")}),
        ([m("energy", 5.0), m("energy", None), m("sodium", -0.1)], {}, set()),
    ]
    rows = [{"code": str(i), "nutriments": entries, ORD: i, **flat, **old} for i, (entries, old, _) in enumerate(cases)]
    schema = StructType([*OFF_PRODUCTS_SCHEMA, StructField(ORD, LongType())])
    rows = [tuple(r.get(f.name) for f in schema) for r in rows]
    found = {r.food_id: r for r in recovery.recovered(spark.createDataFrame(rows, schema)).collect()}
    for i, (_, _, want) in enumerate(cases):
        assert sorted((r.nutrient, round(r.value, 9), r.origin) for r in found[str(i)].restored) == sorted(want)
    assert found["1"].fat_g == -1.0 and found["1"].energy_kcal == 90.0 and found["3"].energy_kcal == 0.0


def test_standardized_comparison(spark):
    names = [f.column for f in FACT_MEASURES]
    rng = random.Random(4)
    rows = [(s, c, *[rng.choice([None, rng.uniform(0, 5)]) for _ in names]) for s, n in (("USDA", 30), ("OpenFoodFacts", 90)) for c in ["a", "b", "unknown"] for _ in range(n)]
    rows += [("USDA", "only", *[1.0] * len(names))] * 3
    df = spark.createDataFrame(rows, "source string, category string, " + ", ".join(f"{c} double" for c in names))
    found = {r.nutrient: r for r in standardized_comparison(df.where("source = 'USDA'"), df.where("source != 'USDA'")).collect()}
    for k, name in enumerate(names):
        cells = {(s, c): [r[2 + k] for r in rows if r[:2] == (s, c) and r[2 + k] is not None] for s in ("USDA", "OpenFoodFacts") for c in "ab"}
        usda, off = (fmean(fmean(cells[s, c]) for c in "ab") for s in ("USDA", "OpenFoodFacts"))
        error = sum(variance(v) / len(v) for v in cells.values()) ** 0.5 / 2
        r = found[name]
        assert (r.categories, r.avg_usda, r.avg_off, r.difference, r.std_error) == pytest.approx((2, usda, off, off - usda, error))


def test_consolidated_records(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    groups = defaultdict(list)
    for r in read_raw(spark, root, "off_products").collect():
        code = r.code.strip()
        groups["0" + code if len(code) == 12 and code.isascii() and code.isdigit() else code].append(r)
    rows = packages.consolidate_products(spark, root, str(tmp_path / "products")).collect()
    assert len(rows) == len(groups) and any(len(r.codes) > 1 for r in rows)
    for row in rows:
        records = sorted(groups[row.barcode], key=lambda r: (r.last_modified, r[ORD]), reverse=True)
        assert row.records == len(records) and row.codes == sorted({r.code for r in records}) and row.last_modified == records[0].last_modified
        for field in ("product_name", "brands", "categories_tags", "main_category", "nutriments", "nutriscore_grade"):
            want = next((r[field] for r in records if r[field] and (not isinstance(r[field], str) or r[field].strip())), None)
            assert str(row[field]) == str(want)


def test_median_with_most_rows_on_one_value(spark):
    rng = random.Random(1)
    rows = [("hot", "x", 5.0)] * 3000 + [("hot", "x", rng.uniform(0, 9)) for _ in range(900)] + [("even", "x", v) for v in (1.0, 2.0, 4.0, 9.0)] + [("none", "x", None)]
    rows += [("spread", "y", rng.gauss(0, 1)) for _ in range(2501)] + [("halves", "y", v) for v in [1.0] * 50 + [2.0] * 50]
    groups = defaultdict(list)
    for a, b, v in rows:
        if v is not None:
            groups[a, b].append(v)
    found = exact_median(spark.createDataFrame(rows, "a string, b string, v double"), ["a", "b"], "v", accuracy=200).collect()
    assert {(r.a, r.b): r["median"] for r in found} == {k: pytest.approx(median(v)) for k, v in groups.items()}


def test_outliers_equal_plain_python(spark):
    rng = random.Random(2)
    names = list(MEASURE_COLUMNS)
    rows = [("S", str(i), rng.choice("ab"), *[rng.choice([0.0, 1.0, 1.0, 2.0, rng.expovariate(0.2)]) for _ in names]) for i in range(400)]
    schema = "source string, food_id string, category string, " + ", ".join(f"{c} double" for c in names)
    want = {}
    for category in "ab":
        for k, name in enumerate(names):
            values = {r[1]: r[3 + k] for r in rows if r[2] == category and r[3 + k] > 0}
            centre = median(values.values())
            mad = median(abs(v - centre) for v in values.values())
            want |= {(i, name): (v - centre) / (1.4826 * mad) for i, v in values.items() if mad and abs(v - centre) / (1.4826 * mad) > 3.5}
    found = {(r.food_id, r.nutrient): r.score for r in nutrient_outliers(spark.createDataFrame(rows, schema)).collect()}
    assert want and found == pytest.approx(want)
