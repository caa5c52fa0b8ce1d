"""Reference SQL (DuckDB dialect) for the star schema, marts and reports over it.

Facts are one per enriched row and every enriched row has a category, so the marts can be
stated directly over the enriched rows; the food dimension is the first enriched row of
each food id.
"""

from __future__ import annotations

from nutrispark.catalog import FACT_MEASURES
from nutrispark.plans.staging_sql import ENRICHED_CTE

FIRST_FOOD_CTE = ENRICHED_CTE + """, first_food AS (
  SELECT * FROM enriched WHERE food_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY food_id ORDER BY _src, _ord) = 1
)
"""

FACTS_CTE = FIRST_FOOD_CTE + ", facts AS (SELECT category AS category_name, source AS source_name, food_id, " + ", ".join(
    f"{m.column} AS {m.fact_column}" for m in FACT_MEASURES) + ", vitamin_density FROM enriched)\n"

FACT_NAMES = ", ".join(m.fact_column for m in FACT_MEASURES)

STAR_FACTS_SQL = FACTS_CTE + f"SELECT source_name, food_id, category_name, DATE '2025-01-01' AS full_date, {FACT_NAMES}, vitamin_density FROM facts"

NUTRIENT_BY_CATEGORY_SQL = FACTS_CTE + """SELECT category_name, source_name, count(*) AS food_count,
  avg(energy_kcal) AS avg_energy_kcal, avg(protein_g) AS avg_protein_g, avg(fat_g) AS avg_fat_g,
  avg(carbohydrate_g) AS avg_carbohydrate_g, avg(sugar_g) AS avg_sugar_g, avg(fiber_g) AS avg_fiber_g,
  avg(sodium_mg) AS avg_sodium_mg
FROM facts GROUP BY category_name, source_name"""

SODIUM_SPREAD_SQL = FACTS_CTE + """SELECT category_name, source_name, count(*) AS food_count,
  avg(sodium_mg) AS avg_sodium_mg, min(sodium_mg) AS min_sodium_mg, max(sodium_mg) AS max_sodium_mg,
  stddev_samp(sodium_mg) AS stddev_sodium_mg
FROM facts GROUP BY category_name, source_name HAVING avg(sodium_mg) > 0"""

VITAMIN_DENSITY_SQL = FACTS_CTE + """SELECT category_name, count(*) AS food_count,
  avg(vitamin_density) AS avg_vitamin_density, avg(vitamin_a_mcg) AS avg_vitamin_a, avg(vitamin_c_mg) AS avg_vitamin_c,
  avg(vitamin_d_mcg) AS avg_vitamin_d, avg(vitamin_e_mg) AS avg_vitamin_e
FROM facts GROUP BY category_name HAVING avg(vitamin_density) > 0"""

MAGNESIUM_VITAMIN_C_SQL = FACTS_CTE + """SELECT category_name, count(*) AS food_count,
  avg(magnesium_mg) AS avg_magnesium_mg, avg(vitamin_c_mg) AS avg_vitamin_c_mg,
  covar_samp(magnesium_mg, vitamin_c_mg)
    / nullif(stddev_samp(magnesium_mg) * stddev_samp(vitamin_c_mg), 0) AS correlation_coef
FROM facts WHERE magnesium_mg > 0 AND vitamin_c_mg > 0
GROUP BY category_name HAVING count(*) >= 10"""

NUTRITION_OVERVIEW_SQL = FACTS_CTE + """SELECT d.description AS food_name, f.category_name, f.source_name,
  f.energy_kcal, f.protein_g, f.fat_g, f.carbohydrate_g, f.sugar_g, f.sodium_mg, f.vitamin_c_mg, f.magnesium_mg,
  f.vitamin_density
FROM facts f JOIN first_food d ON f.food_id = d.food_id"""

NUTRIENT_COMPARISON_SQL = FACTS_CTE + """SELECT category_name, source_name, count(*) AS food_count,
  avg(energy_kcal) AS avg_energy_kcal, avg(protein_g) AS avg_protein_g, avg(carbohydrate_g) AS avg_carbohydrate_g,
  avg(fat_g) AS avg_fat_g, avg(sugar_g) AS avg_sugar_g, avg(magnesium_mg) AS avg_magnesium_mg,
  avg(vitamin_a_mcg + vitamin_c_mg + vitamin_d_mcg + vitamin_e_mg) AS avg_total_vitamins
FROM facts WHERE source_name IN ('USDA', 'OpenFoodFacts')
GROUP BY category_name, source_name ORDER BY category_name, source_name"""

FAT_GAP_TOP10_SQL = FACTS_CTE + """SELECT category_name, avg_fat_usda, avg_fat_off, avg_fat_off - avg_fat_usda AS fat_difference
FROM (
  SELECT category_name,
    avg(CASE WHEN source_name = 'USDA' THEN fat_g END) AS avg_fat_usda,
    avg(CASE WHEN source_name = 'OpenFoodFacts' THEN fat_g END) AS avg_fat_off,
    count(CASE WHEN source_name = 'USDA' THEN 1 END) AS n_usda,
    count(CASE WHEN source_name = 'OpenFoodFacts' THEN 1 END) AS n_off
  FROM facts WHERE fat_g IS NOT NULL AND source_name IN ('USDA', 'OpenFoodFacts') GROUP BY category_name
) WHERE n_usda > 0 AND n_off > 0 AND avg_fat_off - avg_fat_usda <> 0
ORDER BY abs(avg_fat_off - avg_fat_usda) DESC, category_name LIMIT 10"""

SODIUM_BY_DISH_TYPE_SQL = FACTS_CTE + """SELECT category_name AS dish_type, source_name AS dataset, count(*) AS items,
  avg(sodium_mg) AS avg_sodium_mg, min(sodium_mg) AS min_sodium_mg, max(sodium_mg) AS max_sodium_mg
FROM facts WHERE source_name IN ('USDA', 'OpenFoodFacts')
GROUP BY category_name, source_name HAVING avg(sodium_mg) > 0 ORDER BY dish_type, dataset"""


def _unit(column: str) -> str:
    if column == "energy_kcal":
        return "kcal"
    return column.rsplit("_", 1)[1]


NUTRIENT_LONG_SQL = FACTS_CTE + "\nUNION ALL\n".join(
    f"SELECT source_name, food_id, '{m.fact_column}' AS nutrient, '{_unit(m.fact_column)}' AS unit, "
    f"{m.fact_column} AS value_per_100g FROM facts WHERE {m.fact_column} IS NOT NULL" for m in FACT_MEASURES)

MART_COUNTS_SQL = FACTS_CTE + """SELECT 'mart_nutrient_by_category' AS mart, (SELECT count(*) FROM (SELECT 1 FROM facts GROUP BY category_name, source_name)) AS rows
UNION ALL SELECT 'mart_sodium_analysis', (SELECT count(*) FROM (SELECT 1 FROM facts GROUP BY category_name, source_name HAVING avg(sodium_mg) > 0))
UNION ALL SELECT 'mart_vitamin_density', (SELECT count(*) FROM (SELECT 1 FROM facts GROUP BY category_name HAVING avg(vitamin_density) > 0))
UNION ALL SELECT 'mart_magnesium_vitamin_c', (SELECT count(*) FROM (SELECT 1 FROM facts WHERE magnesium_mg > 0 AND vitamin_c_mg > 0 GROUP BY category_name HAVING count(*) >= 10))
UNION ALL SELECT 'mart_nutrition_overview', (SELECT count(*) FROM facts)"""
