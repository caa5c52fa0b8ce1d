"""Reference SQL (DuckDB dialect) for the staging queries, over the raw tables as views.

Row order is the scan order of each raw table (``row_number() OVER ()``). The texts are
built once from the nutrient table and the vocabulary, so they can never drift from the
Spark code's constants. Tests run them against the same tables and compare results.
"""

from __future__ import annotations

from nutrispark.catalog import MEASURES, USDA_MEASURES, tag_to_category

# Python's white space set (what str.strip removes), as an RE2 character class.
WS = r"[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def norm(expr: str) -> str:
    return f"lower(regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g'))"


def nan_null(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


def _usda_measure(name: str, unit_aware: bool) -> str:
    cond = f"e.nutrient.name = '{name}' AND e.amount IS NOT NULL"
    if unit_aware and name == "Energy":
        cond += " AND upper(e.nutrient.unit_name) = 'KCAL'"
    return nan_null(f"(list_filter(food_nutrients, lambda e: {cond})[-1]).amount")


def _off_measure(name: str) -> str:
    return nan_null(f"(list_filter(nutriments, lambda e: e.name = '{name}')[-1]).per_100g")


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


VOCAB_MAP = "MAP {" + ", ".join(f"{_quote(t)}: {_quote(c)}" for t, c in sorted(tag_to_category().items())) + "}"


def usda_clean_sql(unit_aware: bool = False, fill: bool = True) -> str:
    measures = []
    for m in USDA_MEASURES:
        expr = _usda_measure(m.usda_name, unit_aware)
        measures.append(f"coalesce({expr}, 0.0) AS {m.column}" if fill else f"{expr} AS {m.column}")
    return f"""
usda_raw AS (SELECT *, row_number() OVER () AS _ord FROM usda_foods),
usda_first AS (
  SELECT * FROM usda_raw WHERE fdc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fdc_id ORDER BY _ord) = 1
),
usda_clean AS (
  SELECT 'USDA' AS source, fdc_id AS food_id, {norm('description')} AS description,
         {norm("coalesce(food_category.description, 'unknown')")} AS category,
         {', '.join(measures)}, _ord
  FROM usda_first WHERE description IS NOT NULL
)"""


def _pick_name(col: str) -> str:
    def first(cond: str) -> str:
        return f"(list_filter({col}, lambda e: length(e.text) > 0 AND {cond})[1]).text"
    main, en, any_lang = first("e.lang = 'main'"), first("e.lang = 'en'"), first("true")
    return f"coalesce({main}, {en}, {any_lang})"


def off_clean_sql(unit_aware: bool = False, fill: bool = True) -> str:
    measures = []
    for m in MEASURES:
        factor = m.off_factor
        if unit_aware and m.column in ("vitamin_a_ug", "vitamin_d_ug"):
            factor = 1_000_000.0
        expr = _off_measure(m.off_name)
        if factor != 1.0:
            expr = f"({expr} * {factor})"
        measures.append(f"coalesce({expr}, 0.0) AS {m.column}" if fill else f"{expr} AS {m.column}")
    mapped = f"(list_filter(list_transform(categories_tags, lambda t: {VOCAB_MAP}[t]), lambda c: c IS NOT NULL)[1])"
    tags = "CASE WHEN len(categories_tags) > 0 THEN array_to_string(categories_tags, ', ') END"
    return f"""
off_raw AS (SELECT *, row_number() OVER () AS _ord FROM off_products),
off_first AS (
  SELECT * FROM off_raw QUALIFY row_number() OVER (PARTITION BY code ORDER BY _ord) = 1
),
off_clean AS (
  SELECT 'OpenFoodFacts' AS source, code AS food_id,
         {norm(f"coalesce({_pick_name('product_name')}, brands, {tags}, 'unknown product')")} AS description,
         {norm(f"coalesce({mapped}, main_category, 'unknown')")} AS category,
         brands, categories_tags, {', '.join(measures)}, _ord
  FROM off_first
)"""


def enriched_sql(unit_aware: bool = False) -> str:
    if unit_aware:
        vit = ("coalesce(vitamin_c_mg, 0) + coalesce(vitamin_e_mg, 0)"
               " + (coalesce(vitamin_a_ug, 0) + coalesce(vitamin_d_ug, 0)) / 1000.0")
    else:
        vit = ("coalesce(vitamin_c_mg, 0) + coalesce(vitamin_a_ug, 0) + coalesce(vitamin_d_ug, 0)"
               " + coalesce(vitamin_e_mg, 0)")
    usda_cols = [m.column for m in USDA_MEASURES]
    return f"""{usda_clean_sql(unit_aware)},
{off_clean_sql(unit_aware)[1:]},
merged AS (
  SELECT 0 AS _src, _ord, NULL::VARCHAR AS brands, NULL::VARCHAR[] AS categories_tags, category, description,
         CAST(food_id AS VARCHAR) AS food_id, NULL::DOUBLE AS salt_g, source, {', '.join(usda_cols)}
  FROM usda_clean
  UNION ALL
  SELECT 1 AS _src, _ord, brands, categories_tags, category, description, food_id, salt_g, source,
         {', '.join(usda_cols)}
  FROM off_clean
),
enriched AS (
  SELECT brands, calcium_mg, carbohydrate_g, categories_tags, category, description, energy_kcal, fat_g, fiber_g,
         food_id, iron_mg, magnesium_mg, potassium_mg, protein_g, salt_g, sodium_mg, source, sugar_g,
         vitamin_a_ug, vitamin_c_mg, vitamin_d_ug, vitamin_e_mg, zinc_mg,
         {vit} AS total_vitamins,
         CASE WHEN energy_kcal > 0 THEN ({vit}) / energy_kcal ELSE 0.0 END AS vitamin_density,
         CASE WHEN source = 'USDA' THEN 'raw' ELSE 'processed' END AS food_type,
         _src, _ord
  FROM merged
)"""


ENRICHED_COLUMNS_SQL = ("brands, calcium_mg, carbohydrate_g, categories_tags, category, description, energy_kcal, "
                        "fat_g, fiber_g, food_id, iron_mg, magnesium_mg, potassium_mg, protein_g, salt_g, sodium_mg, "
                        "source, sugar_g, vitamin_a_ug, vitamin_c_mg, vitamin_d_ug, vitamin_e_mg, zinc_mg, "
                        "total_vitamins, vitamin_density, food_type")
USDA_COLUMNS_SQL = "source, food_id, description, category, " + ", ".join(m.column for m in USDA_MEASURES)
OFF_COLUMNS_SQL = ("source, food_id, description, category, brands, categories_tags, "
                   + ", ".join(m.column for m in MEASURES))

# Prefix giving every later query the enriched rows as ``enriched`` (with _src, _ord).
ENRICHED_CTE = "WITH " + enriched_sql().lstrip() + "\n"

CLEAN_USDA_FOODS_SQL = f"WITH {usda_clean_sql().lstrip()}\nSELECT {USDA_COLUMNS_SQL} FROM usda_clean"
CLEAN_OFF_PRODUCTS_SQL = f"WITH {off_clean_sql().lstrip()}\nSELECT {OFF_COLUMNS_SQL} FROM off_clean"
ENRICHED_FOODS_SQL = ENRICHED_CTE + f"SELECT {ENRICHED_COLUMNS_SQL} FROM enriched"
ENRICHED_UNIT_AWARE_SQL = "WITH " + enriched_sql(True).lstrip() + f"\nSELECT {ENRICHED_COLUMNS_SQL} FROM enriched"
FIRST_OFF_ROWS_SQL = (f"WITH {off_clean_sql().lstrip()}\n"
                      f"SELECT {OFF_COLUMNS_SQL} FROM off_clean ORDER BY _ord LIMIT 300000")

NUTRIENT_COMPLETENESS_SQL = (
    f"WITH {usda_clean_sql(fill=False).lstrip()},\n{off_clean_sql(fill=False)[1:]}\n"
    + "\nUNION ALL\n".join(
        [f"SELECT 'USDA' AS source, '{m.column}' AS nutrient, count(*) AS rows, count({m.column}) AS with_value, "
         f"count({m.column}) / count(*) AS share FROM usda_clean" for m in USDA_MEASURES]
        + [f"SELECT 'OpenFoodFacts' AS source, '{m.column}' AS nutrient, count(*) AS rows, count({m.column}) AS "
           f"with_value, count({m.column}) / count(*) AS share FROM off_clean" for m in MEASURES]))
