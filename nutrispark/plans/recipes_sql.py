"""Reference SQL (DuckDB dialect) for the recipe queries."""

from __future__ import annotations

from nutrispark.plans.staging_sql import norm
from nutrispark.plans.warehouse_sql import FIRST_FOOD_CTE

MEASURES = ("energy_kcal", "protein_g", "fat_g", "carbohydrate_g", "sugar_g", "sodium_mg")

LINES_CTE = FIRST_FOOD_CTE + f""", lines AS (SELECT DISTINCT * FROM recipe_lines),
usable AS (
  SELECT l.dish_id, l.line_no, l.food_id, l.grams, {', '.join(f'l.grams / 100 * f.{m} AS {m}' for m in MEASURES)}
  FROM lines l JOIN first_food f ON l.food_id = f.food_id WHERE l.grams > 0),
dishes AS (
  SELECT dish_id, arg_min(dish_name, line_no) AS dish_name, {norm('arg_min(dish_category, line_no)')} AS dish_category
  FROM lines GROUP BY dish_id),
totals AS (
  SELECT d.dish_id, d.dish_name, d.dish_category, count(u.dish_id) AS lines_used,
    coalesce(sum(u.grams), 0) AS total_grams, {', '.join(f'coalesce(sum(u.{m}), 0) AS {m}' for m in MEASURES)}
  FROM dishes d LEFT JOIN usable u ON d.dish_id = u.dish_id GROUP BY d.dish_id, d.dish_name, d.dish_category)
"""

RECIPE_TOTALS_SQL = LINES_CTE + "SELECT * FROM totals"

HOMEMADE_VS_PREMADE_SQL = LINES_CTE + """, off_means AS (
  SELECT category, avg(energy_kcal) AS e, avg(fat_g) AS f, avg(sugar_g) AS s FROM enriched
  WHERE source = 'OpenFoodFacts' GROUP BY category)
SELECT t.dish_id, t.dish_category,
  t.energy_kcal / t.total_grams * 100 AS dish_energy_100g, o.e AS off_energy_100g,
  t.energy_kcal / t.total_grams * 100 - o.e AS energy_diff,
  t.fat_g / t.total_grams * 100 AS dish_fat_100g, o.f AS off_fat_100g, t.fat_g / t.total_grams * 100 - o.f AS fat_diff,
  t.sugar_g / t.total_grams * 100 AS dish_sugar_100g, o.s AS off_sugar_100g,
  t.sugar_g / t.total_grams * 100 - o.s AS sugar_diff
FROM totals t LEFT JOIN off_means o ON t.dish_category = o.category WHERE t.total_grams > 0"""

INGREDIENT_SHARES_SQL = LINES_CTE + """, dt AS (
  SELECT dish_id, sum(energy_kcal) AS te, sum(fat_g) AS tf, sum(sugar_g) AS ts FROM usable GROUP BY dish_id)
SELECT u.dish_id, u.line_no, u.food_id,
  CASE WHEN dt.te <> 0 THEN u.energy_kcal / dt.te * 100 END AS energy_share,
  CASE WHEN dt.tf <> 0 THEN u.fat_g / dt.tf * 100 END AS fat_share,
  CASE WHEN dt.ts <> 0 THEN u.sugar_g / dt.ts * 100 END AS sugar_share
FROM usable u JOIN dt ON u.dish_id = dt.dish_id"""

MISSING_INGREDIENTS_SQL = LINES_CTE + """SELECT dish_id, line_no, food_id FROM lines l
WHERE food_id IS NULL OR NOT EXISTS (SELECT 1 FROM enriched e WHERE e.food_id = l.food_id)"""

DISH_CATEGORY_SUMMARY_SQL = LINES_CTE + """SELECT dish_category, count(*) AS dishes,
  avg(energy_kcal / total_grams * 100) AS avg_energy_100g, avg(total_grams) AS avg_total_grams
FROM totals WHERE total_grams > 0 GROUP BY dish_category"""
