"""Small hand-made raw tables covering the cleaning rules and their corner cases.

All rows are made up for the tests. They are written as Parquet files with the raw
schemas, so the jobs read them exactly as they read real input.
"""

from __future__ import annotations

import datetime as dt

from nutrispark.sources.raw import OFF_EDITS_SCHEMA, OFF_PRODUCTS_SCHEMA, RECIPE_LINES_SCHEMA, USDA_FOODS_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def n(name, amount, unit="G"):
    return {"nutrient": {"name": name, "unit_name": unit}, "amount": amount}


def usda_rows():
    zeros = [n(x, 0.0) for x in ("Protein", "Carbohydrate, by difference", "Fiber, total dietary", "Sugars, Total",
                                 "Calcium, Ca", "Iron, Fe", "Magnesium, Mg", "Potassium, K", "Zinc, Zn",
                                 "Vitamin C, total ascorbic acid", "Vitamin A, RAE", "Vitamin D (D2 + D3)")]
    return [
        (1, " Olive Oil\t", {"description": "Fats and Oils"},
         [n("Energy", 800.0, "KCAL"), n("Total lipid (fat)", 100.0), n("Vitamin E (alpha-tocopherol)", 16.0, "MG"),
          n("Sodium, Na", 2.0, "MG"), *zeros], dt.date(2020, 1, 1)),
        (2, "Carrot", {"description": "Vegetables and Vegetable Products"},
         [n("Energy", 40.0, "KCAL"), n("Protein", 1.0), n("Protein", None), n("Vitamin A, RAE", 800.0, "UG"),
          n("Vitamin C, total ascorbic acid", 6.0, "MG"), n("Sodium, Na", 70.0, "MG")], dt.date(2020, 1, 1)),
        (2, "Second carrot", {"description": "Sweets"}, [], dt.date(2020, 1, 1)),
        (3, None, {"description": "Sweets"}, [], dt.date(2020, 1, 1)),
        (3, "Late copy", {"description": "Sweets"}, [], dt.date(2020, 1, 1)),
        (4, "Rice", None, [n("Energy", 100.0, "KCAL"), n("Energy", 418.0, "kJ")], dt.date(2020, 1, 1)),
        (None, "No id", {"description": "Sweets"}, [], dt.date(2020, 1, 1)),
    ]


def m(name, per_100g):
    return {"name": name, "value": per_100g, "per_100g": per_100g, "unit": "g"}


def product(code, names, brands, tags, nutriments, grade=None, minute=0, main=None):
    return (code, names, brands, tags, main, nutriments, None, None, None, None, None, None, None, None, None,
            grade, T0 + dt.timedelta(minutes=minute))


def off_rows():
    return [
        product("001", [{"lang": "fr", "text": "Beurre"}, {"lang": "en", "text": "Butter"},
                        {"lang": "main", "text": "Beurre Doux"}], "Acme, Other", ["en:unmapped", "en:butters"],
                [m("energy-kcal", 750.0), m("fat", 80.0), m("sodium", 0.5), m("salt", 1.25)], "e", 0),
        product("002", [{"lang": "main", "text": ""}, {"lang": "de", "text": "Öl"}], None, ["en:oils"],
                [m("energy-kcal", 900.0), m("fat", 90.0), m("vitamin-e", 0.015625)], "d", 1),
        product("003", [], "Acme", ["en:snacks", "en:cakes"], [m("proteins", 5.0), m("proteins", None)], None, 2),
        product("004", None, None, None, None, None, 3),
        product("001", [{"lang": "main", "text": "Copy"}], None, None, None, "a", 4),
        product("005", None, None, ["en:milks", "en:dairy"], [], None, 5),
    ]


def edit(edit_id, code, minute, action, name, brands=None, tags=None, nutriments=None):
    return (edit_id, code, T0 + dt.timedelta(minutes=minute), action, name, brands, tags, nutriments)


def edit_rows():
    return [
        edit(1, "002", 10, "update", '{"text": "Huile"}', None, ["en:oils"], [m("fat", 99.0)]),
        edit(2, "003", 1, "update", "older than the product row", None, None, None),
        edit(3, "004", 20, " DELETE ", None),
        edit(4, "006", 30, "create", '[1, {"lang": "en", "text": "New thing"}]', "Acme", ["en:nuts"], [m("fat", 50.0)]),
        edit(1, "002", 10, "update", '{"text": "Huile"}', None, ["en:oils"], [m("fat", 99.0)]),
        edit(5, "004", 15, "update", "{broken", None, None, None),
    ]


def recipe_rows():
    return [
        (10, 1, "Carrot oil", " Fats and Oils", "1", 50.0),
        (10, 2, "Carrot oil", " Fats and Oils", "2", 100.0),
        (10, 2, "Carrot oil", " Fats and Oils", "2", 100.0),
        (10, 3, "Carrot oil", " Fats and Oils", "999", 10.0),
        (11, 1, "Nothing", "sweets", None, 5.0),
        (11, 2, "Nothing", "sweets", "1", -1.0),
    ]


def write_tables(spark, root: str) -> str:
    for name, rows, schema in (("usda_foods", usda_rows(), USDA_FOODS_SCHEMA),
                               ("off_products", off_rows(), OFF_PRODUCTS_SCHEMA),
                               ("off_edits", edit_rows(), OFF_EDITS_SCHEMA),
                               ("recipe_lines", recipe_rows(), RECIPE_LINES_SCHEMA)):
        df = spark.createDataFrame(rows, schema).coalesce(1)
        path = f"{root}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path + ".dir")
        # One Parquet file named like the raw table, in file order.
        import glob
        import shutil
        part = sorted(glob.glob(path + ".dir/part-*.parquet"))[0]
        shutil.copyfile(part, path)
    return root
