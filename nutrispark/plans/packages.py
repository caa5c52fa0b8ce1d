"""Package contents and serving sizes read from free text, and product records merged per barcode."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.functions.text import strip_ws
from nutrispark.plans.recipes import recipe_totals
from nutrispark.plans.staging import clean_off_products
from nutrispark.session import published_dir
from nutrispark.sources.raw import ORD, raw_path, read_raw
from nutrispark.sources.store import replace_table

PACKAGES_SCHEMA = "code string, quantity string, serving_size string"
SERVINGS_SCHEMA = "dish_id bigint, servings int"
# Grams or millilitres in each unit.
UNITS = {"mg": ("g", 0.001), "g": ("g", 1.0), "kg": ("g", 1000.0), "oz": ("g", 28.349523125),
         "ml": ("ml", 1.0), "cl": ("ml", 10.0), "dl": ("ml", 100.0), "l": ("ml", 1000.0)}
# A count such as the 4 in "4 x 125 g", a number with decimal point or comma, and a unit.
MEASURE = (r"(?i)(?:(?<![0-9.,])([0-9]+)\s*x\s*)?(?<![0-9.,])([0-9]+(?:[.,][0-9]+)?)\s*(" + "|".join(UNITS) + r")(?!\p{L})")
SERVING_NUTRIENTS = ["energy_kcal", "protein_g", "fat_g", "carbohydrate_g", "sugar_g", "salt_g", "sodium_mg"]


def read_amount(text: Column) -> Column:
    """The first measure in a text as ``struct<amount, unit>`` in g or ml; null without one or if it is zero."""
    count, number, unit = (F.regexp_extract(text, MEASURE, i) for i in (1, 2, 3))
    entries = [(F.lit(name), F.struct(F.lit(base).alias("base"), F.lit(factor).alias("factor"))) for name, (base, factor) in UNITS.items()]
    known = F.create_map(*chain.from_iterable(entries))[F.lower(unit)]
    amount = F.regexp_replace(number, ",", ".").try_cast("double") * known["factor"] * F.coalesce(count.try_cast("double"), F.lit(1.0))
    return F.when(amount > 0, F.struct(amount.alias("amount"), known["base"].alias("unit")))


def sizes(packages: DataFrame) -> DataFrame:
    """``code, package_amount, package_unit, serving_amount, serving_unit``, one row per code."""
    once = packages.dropDuplicates(["code"]).select(
        "code", read_amount(F.col("quantity")).alias("p"), read_amount(F.col("serving_size")).alias("s"))
    return once.select("code", F.col("p.amount").alias("package_amount"), F.col("p.unit").alias("package_unit"),
                       F.col("s.amount").alias("serving_amount"), F.col("s.unit").alias("serving_unit"))


def package_sizes(spark: SparkSession, root: str) -> DataFrame:
    return sizes(spark.read.schema(PACKAGES_SCHEMA).parquet(raw_path(root, "off_packages")))


def serving_nutrition(spark: SparkSession, root: str) -> DataFrame:
    """Energy and main nutrients of one serving of each product with a readable serving size.

    Values of drinks hold per 100 ml, so a millilitre counts like a gram.
    """
    served = package_sizes(spark, root).where("serving_amount is not null")
    products = clean_off_products(spark, root).join(served, F.col("food_id") == F.col("code"))
    return products.select(
        "food_id", "category", "serving_amount", "serving_unit",
        F.when(F.col("package_unit") == F.col("serving_unit"), F.col("package_amount") / F.col("serving_amount")).alias("servings_per_package"),
        *[(F.col(c) / 100 * F.col("serving_amount")).alias(c) for c in SERVING_NUTRIENTS])


def dish_serving_comparison(spark: SparkSession, root: str) -> DataFrame:
    """One serving of each dish beside the mean serving of the packaged products of its category."""
    servings = (spark.read.schema(SERVINGS_SCHEMA).parquet(raw_path(root, "dish_servings"))
                .dropDuplicates(["dish_id"]).where("servings > 0"))
    compared = ["energy_kcal", "fat_g", "sugar_g", "sodium_mg"]
    dishes = recipe_totals(spark, root).where("total_grams > 0").join(servings, "dish_id")
    premade = serving_nutrition(spark, root).groupBy(F.col("category").alias("dish_category")).agg(
        F.avg("serving_amount").alias("off_serving_g"), *[F.avg(c).alias(f"off_{c}") for c in compared])
    return dishes.select(
        "dish_id", "dish_category", "servings", (F.col("total_grams") / F.col("servings")).alias("dish_serving_g"),
        *[(F.col(c) / F.col("servings")).alias(f"dish_{c}") for c in compared],
    ).join(premade, "dish_category", "left").select(
        "dish_id", "dish_category", "servings", "dish_serving_g", "off_serving_g", *[f"{side}_{c}" for c in compared for side in ("dish", "off")])


def normal_barcode(code: Column) -> Column:
    """Without white space around it; a 12-digit code gets the leading zero of its 13-digit form."""
    stripped = strip_ws(code)
    return F.when(stripped.rlike("^[0-9]{12}$") & (F.length(stripped) == 12), F.concat(F.lit("0"), stripped)).otherwise(stripped)


def consolidated(products: DataFrame) -> DataFrame:
    """One record per barcode, each field with the newest value that any of its records states.

    Null, blank text and an empty array state nothing. The newest values are found while records are
    combined, so many records of one barcode never meet as rows.
    """
    newest = F.struct("last_modified", ORD)

    def last(name: str, states: Column) -> Column:
        return F.max_by(name, F.when(states, newest)).alias(name)

    def text(name: str) -> Column:
        return last(name, F.length(strip_ws(F.col(name))) > 0)

    def array(name: str) -> Column:
        return last(name, F.size(name) > 0)

    return products.groupBy(normal_barcode(F.col("code")).alias("barcode")).agg(
        F.count("*").alias("records"), F.sort_array(F.collect_set("code")).alias("codes"), array("product_name"), text("brands"),
        array("categories_tags"), text("main_category"), array("nutriments"), text("nutriscore_grade"), F.max("last_modified").alias("last_modified"))


def consolidate_products(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the consolidated product table and return it."""
    return replace_table(consolidated(read_raw(spark, root, "off_products")), path or published_dir(spark, "consolidated_products"))
