"""Nutrient values that a product leaves out of its nutrient list but states elsewhere on its record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.catalog import MEASURE_COLUMNS
from nutrispark.operators.dedup import keep_first
from nutrispark.plans.staging import OFF_COLUMNS, clean_off_rows
from nutrispark.session import published_dir
from nutrispark.sources.raw import read_raw
from nutrispark.sources.store import replace_table

# The older export's column for each measure; sodium there is in grams.
FLAT = {"energy_kcal": "energy_kcal_100g", "protein_g": "proteins_100g", "fat_g": "fat_100g", "carbohydrate_g": "carbohydrates_100g",
        "sugar_g": "sugars_100g", "fiber_g": "fiber_100g", "salt_g": "salt_100g", "sodium_mg": "sodium_100g"}
KJ_PER_KCAL = 4.184
SODIUM_MG_PER_SALT_G = 400


def known(amount: Column) -> Column:
    """The amount, or null if it is NaN or negative."""
    return F.when((amount >= 0) & ~F.isnan(amount), amount)


def recovered(products: DataFrame) -> DataFrame:
    """Cleaned products with restored values filled in, and ``restored``: an array of (nutrient, value, origin).

    A measure that the nutrient list lacks is taken from the older columns ('flat'), else worked out from energy
    in kJ, or from salt or sodium, whichever the other is ('derived'). Stated values stay, also wrong ones.
    """
    energy = F.try_element_at(F.filter("nutriments", lambda e: e["name"] == "energy"), F.lit(-1))["per_100g"]
    rows = keep_first(clean_off_rows(products.withColumn("_kj", energy), fill_missing=None, keep=(*FLAT.values(), "_kj")), ["food_id"])
    flat = {m: known(F.col(c) * (1000.0 if m == "sodium_mg" else 1.0)) for m, c in FLAT.items()}

    def stated(measure: str) -> Column:
        return known(F.coalesce(measure, flat[measure]))

    derived = {"energy_kcal": known(F.col("_kj")) / KJ_PER_KCAL, "salt_g": stated("sodium_mg") / SODIUM_MG_PER_SALT_G,
               "sodium_mg": stated("salt_g") * SODIUM_MG_PER_SALT_G}

    def found(measure: str, value: Column, origin: str) -> Column:
        return F.when(F.col(measure).isNull() & value.isNotNull(), F.struct(
            F.lit(measure).alias("nutrient"), value.alias("value"), F.lit(origin).alias("origin")))

    restored = {m: F.coalesce(found(m, flat[m], "flat"), *([found(m, derived[m], "derived")] if m in derived else [])) for m in FLAT}
    filled = {m: F.coalesce(m, *([restored[m]["value"]] if m in restored else []), F.lit(0.0)).alias(m) for m in MEASURE_COLUMNS}
    return rows.select(*[filled.get(c, F.col(c)) for c in OFF_COLUMNS], F.array_compact(F.array(*restored.values())).alias("restored"))


def recover_missing_nutrients(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the completed product table; return one row per restored value."""
    stored = replace_table(recovered(read_raw(spark, root, "off_products")), path or published_dir(spark, "completed_products"))
    return stored.select("food_id", F.explode("restored").alias("r")).select("food_id", "r.*")
