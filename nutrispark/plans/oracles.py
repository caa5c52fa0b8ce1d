"""Index of the DuckDB reference SQL kept beside each query, by query name."""

from __future__ import annotations

from nutrispark.plans import analytics_sql, edits_sql, graph_sql, recipes_sql, staging_sql, warehouse_sql

ORACLES: dict[str, str] = {
    "clean_usda_foods": staging_sql.CLEAN_USDA_FOODS_SQL,
    "clean_off_products": staging_sql.CLEAN_OFF_PRODUCTS_SQL,
    "enrich_and_merge_foods": staging_sql.ENRICHED_FOODS_SQL,
    "staging_full_run": staging_sql.ENRICHED_FOODS_SQL,
    "cap_off_rows": staging_sql.FIRST_OFF_ROWS_SQL,
    "enrich_unit_aware": staging_sql.ENRICHED_UNIT_AWARE_SQL,
    "nutrient_completeness": staging_sql.NUTRIENT_COMPLETENESS_SQL,
    "build_star_schema": warehouse_sql.STAR_FACTS_SQL,
    "publish_marts": warehouse_sql.MART_COUNTS_SQL,
    "mart_nutrient_by_category": warehouse_sql.NUTRIENT_BY_CATEGORY_SQL,
    "mart_sodium_analysis": warehouse_sql.SODIUM_SPREAD_SQL,
    "mart_vitamin_density": warehouse_sql.VITAMIN_DENSITY_SQL,
    "mart_magnesium_vitamin_c": warehouse_sql.MAGNESIUM_VITAMIN_C_SQL,
    "mart_nutrition_overview": warehouse_sql.NUTRITION_OVERVIEW_SQL,
    "nutrient_comparison": warehouse_sql.NUTRIENT_COMPARISON_SQL,
    "fat_gap_top10": warehouse_sql.FAT_GAP_TOP10_SQL,
    "sodium_by_dish_type": warehouse_sql.SODIUM_BY_DISH_TYPE_SQL,
    "fact_nutrient_long": warehouse_sql.NUTRIENT_LONG_SQL,
    "category_stats": analytics_sql.CATEGORY_STATS_SQL,
    "cache_category_stats": analytics_sql.CATEGORY_CACHE_SQL,
    "density_by_food_type": analytics_sql.DENSITY_BY_FOOD_TYPE_SQL,
    "category_mineral_profile": analytics_sql.CATEGORY_MINERAL_PROFILE_SQL,
    "energy_consistency_check": analytics_sql.ENERGY_CONSISTENCY_SQL,
    "top_protein_per_category": analytics_sql.TOP_PROTEIN_PER_CATEGORY_SQL,
    "nutrient_rank_within_category": analytics_sql.SUGAR_PERCENT_RANK_SQL,
    "category_rollup": analytics_sql.CATEGORY_ROLLUP_SQL,
    "nutrient_histogram": analytics_sql.ENERGY_HISTOGRAM_SQL,
    "nutrient_correlation_matrix": analytics_sql.NUTRIENT_CORRELATION_SQL,
    "grade_by_category": analytics_sql.GRADE_BY_CATEGORY_SQL,
    "brand_nutrient_profile": analytics_sql.BRAND_PROFILE_SQL,
    "heavy_hitter_brands": analytics_sql.HEAVY_HITTER_BRANDS_SQL,
    "unmapped_category_tags": analytics_sql.UNMAPPED_TAGS_SQL,
    "category_cooccurrence": analytics_sql.COOCCURRENCE_SQL,
    "brand_category_share": analytics_sql.BRAND_CATEGORY_SHARE_SQL,
    "balanced_sample": graph_sql.BALANCED_SAMPLE_SQL,
    "graph_census": graph_sql.GRAPH_CENSUS_SQL,
    "graph_vertices": graph_sql.GRAPH_VERTICES_SQL,
    "build_food_graph": graph_sql.GRAPH_EDGES_SQL,
    "graph_top_protein": graph_sql.TOP_PROTEIN_SQL,
    "graph_high_sodium": graph_sql.HIGH_SODIUM_SQL,
    "graph_category_breakdown": graph_sql.CATEGORY_BREAKDOWN_SQL,
    "graph_source_nutrient_diff": graph_sql.SOURCE_NUTRIENT_DIFF_SQL,
    "graph_foods_with_category": graph_sql.FOODS_WITH_CATEGORY_SQL,
    "graph_brand_degree": graph_sql.BRAND_DEGREE_SQL,
    "validate_off_products": edits_sql.VALIDATE_OFF_PRODUCTS_SQL,
    "validate_usda_foods": edits_sql.VALIDATE_USDA_FOODS_SQL,
    "flag_outliers": edits_sql.OUTLIERS_SQL,
}
