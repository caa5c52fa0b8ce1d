"""Reference SQL (DuckDB dialect) for the graph queries, stated over the graph's rows.

The graph holds one Food per first enriched row of each food id; each query below reads
those rows directly instead of vertex and edge tables.
"""

from __future__ import annotations

from nutrispark.plans.graph import BREAKDOWN_NUTRIENTS, NUMERIC_COLUMNS, nutrient_unit
from nutrispark.plans.staging_sql import WS
from nutrispark.plans.warehouse_sql import FIRST_FOOD_CTE


def _blank(col: str) -> str:
    return f"regexp_replace(coalesce({col}, ''), '^{WS}+|{WS}+$', '', 'g') = ''"


GRAPH_ROWS_CTE = FIRST_FOOD_CTE + ", g AS (SELECT *, substr(coalesce(description, ''), 1, 200) AS food_desc FROM first_food)\n"

GRAPH_CENSUS_SQL = GRAPH_ROWS_CTE + f"""SELECT count(*) AS foods,
  count(DISTINCT CASE WHEN NOT {_blank('category')} THEN category END) AS categories,
  count(DISTINCT CASE WHEN NOT {_blank('brands')} THEN brands END) AS brands,
  count(DISTINCT source) AS sources,
  count(*) FILTER (WHERE NOT {_blank('brands')}) + count(source)
    + count(*) FILTER (WHERE NOT {_blank('category')}) + {' + '.join(f'count({c})' for c in NUMERIC_COLUMNS)}
    AS relationships
FROM g"""

TOP_PROTEIN_SQL = GRAPH_ROWS_CTE + f"""SELECT food_id, food_desc AS description, protein_g AS amount,
  CASE WHEN NOT {_blank('brands')} THEN brands END AS brand, source
FROM g WHERE protein_g IS NOT NULL ORDER BY protein_g DESC, food_id LIMIT 50"""

HIGH_SODIUM_SQL = GRAPH_ROWS_CTE + """SELECT * FROM (
  SELECT food_id, food_desc AS description, 'salt_g' AS nutrient, 'g' AS unit, salt_g AS amount
  FROM g WHERE food_type IN ('raw', 'processed') AND salt_g > 0.02
  UNION ALL
  SELECT food_id, food_desc, 'sodium_mg', 'mg', sodium_mg
  FROM g WHERE food_type IN ('raw', 'processed') AND sodium_mg > 20
) ORDER BY food_id, nutrient LIMIT 200"""

CATEGORY_BREAKDOWN_SQL = GRAPH_ROWS_CTE + "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT category, source, food_id, food_desc AS description, '{n}' AS nutrient, {n} AS amount "
    f"FROM g WHERE category = 'fats and oils' AND {n} > 0" for n in BREAKDOWN_NUTRIENTS
) + "\n) ORDER BY food_id, nutrient LIMIT 200"

SOURCE_NUTRIENT_DIFF_SQL = GRAPH_ROWS_CTE + "SELECT nutrient, round(u, 6) AS avg_usda, round(o, 6) AS avg_openfoodfacts, round(o - u, 6) AS diff FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS nutrient, coalesce(avg({c}) FILTER (WHERE source = 'USDA'), 0) AS u, "
    f"coalesce(avg({c}) FILTER (WHERE source = 'OpenFoodFacts'), 0) AS o FROM g" for c in NUMERIC_COLUMNS
) + "\n) ORDER BY abs(o - u) DESC, nutrient LIMIT 50"

FOODS_WITH_CATEGORY_SQL = GRAPH_ROWS_CTE + f"""SELECT food_id, food_desc AS description, category FROM g
WHERE NOT {_blank('category')} ORDER BY food_id LIMIT 50"""

BRAND_DEGREE_SQL = GRAPH_ROWS_CTE + f"""SELECT brands AS brand, count(*) AS foods FROM g
WHERE NOT {_blank('brands')} GROUP BY brands ORDER BY foods DESC, brand LIMIT 50"""

GRAPH_VERTICES_SQL = GRAPH_ROWS_CTE + f"""SELECT 'Food:' || food_id AS id, 'Food' AS label, food_id AS name, food_desc AS description,
  food_type, coalesce(category, '') AS category, NULL AS unit FROM g
UNION ALL SELECT DISTINCT 'Brand:' || brands, 'Brand', brands, NULL, NULL, NULL, NULL FROM g WHERE NOT {_blank('brands')}
UNION ALL SELECT DISTINCT 'Source:' || source, 'Source', source, NULL, NULL, NULL, NULL FROM g WHERE source IS NOT NULL
UNION ALL SELECT DISTINCT 'Category:' || category, 'Category', category, NULL, NULL, NULL, NULL FROM g
  WHERE NOT {_blank('category')}
UNION ALL SELECT * FROM (VALUES {', '.join(f"('Nutrient:{c}', 'Nutrient', '{c}', NULL, NULL, NULL, {repr(nutrient_unit(c)) if nutrient_unit(c) else 'NULL'})" for c in NUMERIC_COLUMNS)})"""

GRAPH_EDGES_SQL = GRAPH_ROWS_CTE + f"""SELECT 'Food:' || food_id AS src, 'Brand:' || brands AS dst, 'MANUFACTURED_BY' AS type,
  NULL::DOUBLE AS amount FROM g WHERE NOT {_blank('brands')}
UNION ALL SELECT 'Food:' || food_id, 'Source:' || source, 'FROM_SOURCE', NULL FROM g WHERE source IS NOT NULL
UNION ALL SELECT 'Food:' || food_id, 'Category:' || category, 'IN_CATEGORY', NULL FROM g WHERE NOT {_blank('category')}
""" + "\n".join(
    f"UNION ALL SELECT 'Food:' || food_id, 'Nutrient:{c}', 'HAS_NUTRIENT', {c} FROM g WHERE {c} IS NOT NULL"
    for c in NUMERIC_COLUMNS)

BALANCED_SAMPLE_SQL = FIRST_FOOD_CTE.replace(", first_food AS", ", unused_first_food AS") + """SELECT brands, calcium_mg,
  carbohydrate_g, categories_tags, category, description, energy_kcal, fat_g, fiber_g, food_id, iron_mg, magnesium_mg,
  potassium_mg, protein_g, salt_g, sodium_mg, source, sugar_g, vitamin_a_ug, vitamin_c_mg, vitamin_d_ug, vitamin_e_mg,
  zinc_mg, total_vitamins, vitamin_density, food_type
FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY _src, _ord) AS rn FROM enriched WHERE source IS NOT NULL)
WHERE rn <= 50 ORDER BY source, _src, _ord LIMIT 200"""

