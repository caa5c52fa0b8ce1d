"""Reference data shared by every job: the nutrient table and the category vocabulary.

One nutrient table drives both source pivots, the unit conversion, the fact columns and
the graph units, so a column can never be named one way in staging and another way in
the warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Measure:
    column: str  # enriched column, per 100 g
    usda_name: str | None  # exact nutrient name in the reference-food source
    off_name: str  # nutriments entry name in the product source
    off_factor: float  # product values are grams; mg columns are scaled by 1000
    fact_column: str | None  # column in fact_food_nutrition (None: not loaded)


# The 17 per-100 g measures of the enriched table, in the order the cleaners emit them.
# Source names are exactly those used by the two public datasets.
MEASURES: tuple[Measure, ...] = (
    Measure("energy_kcal", "Energy", "energy-kcal", 1.0, "energy_kcal"),
    Measure("protein_g", "Protein", "proteins", 1.0, "protein_g"),
    Measure("fat_g", "Total lipid (fat)", "fat", 1.0, "fat_g"),
    Measure("carbohydrate_g", "Carbohydrate, by difference", "carbohydrates", 1.0, "carbohydrate_g"),
    Measure("fiber_g", "Fiber, total dietary", "fiber", 1.0, "fiber_g"),
    Measure("sugar_g", "Sugars, Total", "sugars", 1.0, "sugar_g"),
    Measure("salt_g", None, "salt", 1.0, None),
    Measure("sodium_mg", "Sodium, Na", "sodium", 1000.0, "sodium_mg"),
    Measure("calcium_mg", "Calcium, Ca", "calcium", 1000.0, "calcium_mg"),
    Measure("iron_mg", "Iron, Fe", "iron", 1000.0, "iron_mg"),
    Measure("magnesium_mg", "Magnesium, Mg", "magnesium", 1000.0, "magnesium_mg"),
    Measure("potassium_mg", "Potassium, K", "potassium", 1000.0, "potassium_mg"),
    Measure("zinc_mg", "Zinc, Zn", "zinc", 1000.0, "zinc_mg"),
    Measure("vitamin_c_mg", "Vitamin C, total ascorbic acid", "vitamin-c", 1000.0, "vitamin_c_mg"),
    Measure("vitamin_e_mg", "Vitamin E (alpha-tocopherol)", "vitamin-e", 1000.0, "vitamin_e_mg"),
    Measure("vitamin_a_ug", "Vitamin A, RAE", "vitamin-a", 1.0, "vitamin_a_mcg"),
    Measure("vitamin_d_ug", "Vitamin D (D2 + D3)", "vitamin-d", 1.0, "vitamin_d_mcg"),
)

MEASURE_COLUMNS: tuple[str, ...] = tuple(m.column for m in MEASURES)
USDA_MEASURES: tuple[Measure, ...] = tuple(m for m in MEASURES if m.usda_name is not None)
FACT_MEASURES: tuple[Measure, ...] = tuple(m for m in MEASURES if m.fact_column is not None)
VITAMIN_COLUMNS: tuple[str, ...] = ("vitamin_c_mg", "vitamin_a_ug", "vitamin_d_ug", "vitamin_e_mg")

USDA = "USDA"
OFF = "OpenFoodFacts"

# Descriptions of the two sources, as stored in dim_source.
SOURCE_DESCRIPTIONS: tuple[tuple[str, str], ...] = (
    (USDA, "USDA FoodData Central Foundation Foods"),
    (OFF, "Open Food Facts product database"),
)

# Category vocabulary: product category tags (exact text, all with the 'en:' prefix) and
# the reference category each maps to. 111 tags over 19 categories. Where the original
# list named a tag twice, the later assignment is the one that holds, and it is the one
# given here (en:milks -> dairy, en:butters -> fats and oils, en:peppers -> spices).
CATEGORY_TAGS: dict[str, tuple[str, ...]] = {
    "baked products": (
        "biscuits-and-cakes", "cakes", "biscuits", "cookies", "pies", "pastries", "muffins", "donuts", "breads",
    ),
    "beef products": ("meats", "beef"),
    "beverages": (
        "beverages", "carbonated-drinks", "sodas", "juices", "fruit-juices", "vegetable-juices", "waters", "teas",
        "coffees", "smoothies", "energy-drinks",
    ),
    "cereal grains and pasta": ("cereals-and-potatoes", "pastas", "noodles", "rices", "cereals", "oats", "wheats"),
    "dairy and egg products": ("eggs", "dairy", "cheeses", "yogurts", "creams", "milks"),
    "fats and oils": ("fats", "oils", "olive-oils", "sunflower-oils", "coconut-oils", "butters"),
    "finfish and shellfish products": ("fish", "seafood", "salmon", "tuna", "shrimp"),
    "fruits and fruit juices": (
        "fruits-and-vegetables-based-foods", "fruits", "apples", "bananas", "oranges", "berries", "citrus",
        "tropical-fruits",
    ),
    "lamb, veal, and game products": ("lamb", "veal", "game"),
    "legumes and legume products": ("legumes", "beans", "lentils", "peas", "chickpeas"),
    "nut and seed products": ("nuts", "seeds", "almonds", "walnuts", "peanuts", "sunflower-seeds", "pumpkin-seeds"),
    "pork products": ("pork",),
    "poultry products": ("poultry", "chicken", "turkey"),
    "restaurant foods": ("restaurant-foods", "fast-foods", "pizzas", "burgers", "sandwiches"),
    "sausages and luncheon meats": ("sausages", "luncheon-meats", "hams", "bacons"),
    "soups, sauces, and gravies": ("soups", "sauces", "gravies", "salad-dressings", "ketchups", "mustards"),
    "spices and herbs": ("spices", "herbs", "peppers", "salts", "sugars"),
    "sweets": (
        "snacks", "sweet-snacks", "cocoa-and-its-products", "confectioneries", "chocolates", "candies",
        "ice-creams", "desserts",
    ),
    "vegetables and vegetable products": (
        "plant-based-foods", "plant-based-foods-and-beverages", "vegetables", "potatoes", "carrots", "tomatoes",
        "onions", "lettuce", "spinach", "broccoli",
    ),
}

TAG_PREFIX = "en:"


def tag_to_category() -> dict[str, str]:
    """The vocabulary as an exact tag -> category lookup."""
    return {TAG_PREFIX + tag: category for category, tags in CATEGORY_TAGS.items() for tag in tags}


CATEGORIES: tuple[str, ...] = tuple(sorted(CATEGORY_TAGS))
