"""Reference SQL (DuckDB dialect) for the reports over the enriched and cleaned product tables."""

from __future__ import annotations

from itertools import combinations

from nutrispark.catalog import MEASURE_COLUMNS
from nutrispark.functions.rounding import mean_half_even_sql
from nutrispark.plans.staging_sql import ENRICHED_CTE, VOCAB_MAP, WS, norm, off_clean_sql

STATS_COLUMNS = (f"{mean_half_even_sql('energy_kcal', 2)} AS avg_energy_kcal, "
                 f"{mean_half_even_sql('protein_g', 2)} AS avg_protein_g, "
                 f"{mean_half_even_sql('vitamin_density', 4)} AS avg_vitamin_density")

CATEGORY_STATS_SQL = ENRICHED_CTE + f"""SELECT category, count(*) AS count, {STATS_COLUMNS}
FROM enriched WHERE category IS NOT NULL GROUP BY category"""

CATEGORY_CACHE_SQL = ENRICHED_CTE + f""", stats AS (
  SELECT category, CAST(count(*) AS DOUBLE) AS count, {STATS_COLUMNS}
  FROM enriched WHERE category IS NOT NULL GROUP BY category)
SELECT 'category:' || category || ':' || stat AS key, value, TIMESTAMP '2025-01-01 01:00:00' AS expires_at
FROM (UNPIVOT stats ON count, avg_energy_kcal, avg_protein_g, avg_vitamin_density INTO NAME stat VALUE value)
WHERE value IS NOT NULL"""

DENSITY_BY_FOOD_TYPE_SQL = ENRICHED_CTE + """SELECT food_type, count(*) AS foods, avg(vitamin_density) AS avg_density,
  stddev_samp(vitamin_density) AS stddev_density, min(vitamin_density) AS min_density,
  median(vitamin_density) AS median_density, max(vitamin_density) AS max_density
FROM enriched GROUP BY food_type"""

CATEGORY_MINERAL_PROFILE_SQL = ENRICHED_CTE + """SELECT category, count(*) AS foods, avg(magnesium_mg) AS avg_magnesium_mg,
  avg(vitamin_c_mg) AS avg_vitamin_c_mg FROM enriched GROUP BY category"""

ENERGY_CONSISTENCY_SQL = ENRICHED_CTE + """SELECT source, food_id, energy_kcal, computed_kcal,
  (energy_kcal - computed_kcal) / greatest(energy_kcal, computed_kcal) AS deviation
FROM (SELECT *, 4 * protein_g + 4 * carbohydrate_g + 9 * fat_g AS computed_kcal FROM enriched)
WHERE greatest(energy_kcal, computed_kcal) > 0
  AND abs((energy_kcal - computed_kcal) / greatest(energy_kcal, computed_kcal)) > 0.25"""

TOP_PROTEIN_PER_CATEGORY_SQL = ENRICHED_CTE + """SELECT category, rank, source, food_id, description, protein_g FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY protein_g DESC, food_id, source) AS INTEGER) AS rank
  FROM enriched) WHERE rank <= 5"""

SUGAR_PERCENT_RANK_SQL = ENRICHED_CTE + """SELECT source, food_id, category, sugar_g,
  percent_rank() OVER (PARTITION BY category ORDER BY sugar_g) AS sugar_pct_rank FROM enriched"""

CATEGORY_ROLLUP_SQL = ENRICHED_CTE + """SELECT CASE grouping(category, source) WHEN 0 THEN 'category_source'
    WHEN 1 THEN 'category' ELSE 'all' END AS level,
  category, source, count(*) AS food_count, avg(energy_kcal) AS avg_energy_kcal, avg(sugar_g) AS avg_sugar_g
FROM enriched GROUP BY ROLLUP (category, source)"""

ENERGY_HISTOGRAM_SQL = ENRICHED_CTE + """SELECT category, CAST(floor(energy_kcal / 50) * 50 AS DOUBLE) AS bin_start,
  count(*) AS foods FROM enriched WHERE energy_kcal IS NOT NULL GROUP BY ALL"""

_PAIRS = list(combinations(sorted(MEASURE_COLUMNS), 2))
NUTRIENT_CORRELATION_SQL = ENRICHED_CTE + "\nUNION ALL\n".join(
    f"""SELECT source, '{a}' AS nutrient_a, '{b}' AS nutrient_b,
  count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS rows,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
    THEN covar_samp({a}, {b}) / nullif(stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END)
                                        * stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END), 0) END AS correlation
FROM enriched GROUP BY source""" for a, b in _PAIRS)

OFF_CLEAN_CTE = "WITH " + off_clean_sql().lstrip() + "\n"

GRADE_BY_CATEGORY_SQL = OFF_CLEAN_CTE + f""", graded AS (
  SELECT c.category, coalesce({norm('f.nutriscore_grade')}, 'missing') AS grade
  FROM off_clean c JOIN off_first f ON c._ord = f._ord)
SELECT category, grade, count(*) AS products,
  count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM graded GROUP BY category, grade"""


def brand_parts(col: str) -> str:
    part = f"lower(regexp_replace(regexp_replace(p, '{WS}+', ' ', 'g'), '^ | $', '', 'g'))"
    return f"list_distinct(list_filter(list_transform(string_split({col}, ','), lambda p: {part}), lambda p: p <> ''))"


BRAND_PROFILE_SQL = OFF_CLEAN_CTE + f"""SELECT brand, count(*) AS products, avg(energy_kcal) AS avg_energy_kcal,
  avg(sugar_g) AS avg_sugar_g, avg(fat_g) AS avg_fat_g, avg(salt_g) AS avg_salt_g
FROM (SELECT unnest({brand_parts('brands')}) AS brand, * FROM off_clean)
GROUP BY brand HAVING count(*) >= 20"""

HEAVY_HITTER_BRANDS_SQL = OFF_CLEAN_CTE + f"""SELECT brand, CAST(count(*) AS DOUBLE) AS approx_products,
  count(*) / (SELECT count(*) FROM off_clean) AS share
FROM (SELECT unnest({brand_parts('brands')}) AS brand FROM off_clean)
GROUP BY brand HAVING count(*) >= 0.01 * (SELECT count(*) FROM off_clean)"""

UNMAPPED_TAGS_SQL = OFF_CLEAN_CTE + f""", per AS (
  SELECT list_distinct(categories_tags) AS tags,
    len(list_filter(categories_tags, lambda t: {VOCAB_MAP}[t] IS NOT NULL)) = 0 AS none_mapped
  FROM off_clean)
SELECT tag, count(*) AS products, count(*) FILTER (WHERE none_mapped) AS products_unmapped
FROM (SELECT unnest(tags) AS tag, none_mapped FROM per)
WHERE tag IS NOT NULL AND {VOCAB_MAP}[tag] IS NULL GROUP BY tag"""

COOCCURRENCE_SQL = OFF_CLEAN_CTE + f""", cats AS (
  SELECT food_id, list_distinct(list_filter(list_transform(categories_tags, lambda t: {VOCAB_MAP}[t]),
                                            lambda c: c IS NOT NULL)) AS cs FROM off_clean),
one AS (SELECT food_id, unnest(cs) AS c FROM cats)
SELECT a.c AS category_a, b.c AS category_b, count(*) AS products
FROM one a JOIN one b ON a.food_id = b.food_id AND a.c < b.c GROUP BY a.c, b.c"""

BRAND_CATEGORY_SHARE_SQL = OFF_CLEAN_CTE + f""", per AS (SELECT unnest({brand_parts('brands')}) AS brand, category FROM off_clean)
SELECT brand, category, count(*) AS products,
  count(*) / sum(count(*)) OVER (PARTITION BY brand) AS share
FROM per GROUP BY brand, category"""
