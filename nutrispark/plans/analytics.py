"""Reports over the enriched table and the cleaned product table.

All aggregations are hash aggregations with map-side combining, so a category or brand
that carries a third of all rows never reaches one task as raw rows. Exact order
statistics (median, percent rank) work on bracketed or distinct values instead of whole
groups.
"""

from __future__ import annotations

import calendar
import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrispark.catalog import FACT_MEASURES, MEASURE_COLUMNS, OFF, USDA
from nutrispark.functions.categories import in_vocabulary, mapped_tags
from nutrispark.functions.rounding import mean_half_even
from nutrispark.functions.text import collapse_ws, strip_ws
from nutrispark.operators.dedup import keep_first
from nutrispark.operators.limits import top_k_per_group
from nutrispark.plans.staging import (
    clean_off,
    clean_usda,
    enriched_table,
    product_category,
    staged_table,
)
from nutrispark.session import published_dir
from nutrispark.sources.raw import ORD, read_raw
from nutrispark.sources.store import replace_table

DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
CACHE_TTL_SECONDS = 3600


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return enriched_table(spark, root).drop(ORD)


def _off_clean(spark: SparkSession, root: str) -> DataFrame:
    return staged_table(spark, root, "off_clean").drop(ORD)


# ---------------------------------------------------------------- category statistics and cache

def category_stats_df(enriched: DataFrame) -> DataFrame:
    """Count and half-even rounded means per non-null category (nulls skipped by the means).

    Means are taken in exact decimal arithmetic, so a mean that sits on a rounding tie is
    rounded the same way whatever the order in which partitions are summed.
    """
    return (enriched.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("count"),
        mean_half_even(F.col("energy_kcal"), 2).alias("avg_energy_kcal"),
        mean_half_even(F.col("protein_g"), 2).alias("avg_protein_g"),
        mean_half_even(F.col("vitamin_density"), 4).alias("avg_vitamin_density"),
    ))


def category_stats(spark: SparkSession, root: str) -> DataFrame:
    return category_stats_df(_enriched(spark, root))


def cache_entries(stats: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Statistics as expiring key-value rows ``category:<name>:<stat>``; null stats get no row.

    ``run_ts`` is a UTC wall-clock time; ``expires_at`` is the instant 3600 s after it.
    """
    stat_cols = ["count", "avg_energy_kcal", "avg_protein_g", "avg_vitamin_density"]
    long = stats.select("category", *[F.col(c).cast("double").alias(c) for c in stat_cols]).unpivot(
        ["category"], stat_cols, "stat", "value")
    expires = F.timestamp_seconds(F.lit(calendar.timegm(run_ts.timetuple()) + CACHE_TTL_SECONDS))
    return (long.where(F.col("value").isNotNull())
            .select(F.concat(F.lit("category:"), F.col("category"), F.lit(":"), F.col("stat")).alias("key"),
                    "value", expires.alias("expires_at")))


def write_category_cache(stats: DataFrame, cache_path: str, run_ts: dt.datetime) -> DataFrame:
    """Replace the key-value table with this run's entries (each key replaced as a whole)."""
    return replace_table(cache_entries(stats, run_ts), cache_path)


def live_entries(cache: DataFrame, at: dt.datetime) -> DataFrame:
    """Entries a reader at time ``at`` may use: expired ones count as absent."""
    return cache.where(F.col("expires_at") > F.timestamp_seconds(F.lit(calendar.timegm(at.timetuple()))))


def cache_category_stats(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Publish the statistics where readers find them, whatever input or release wrote them."""
    return write_category_cache(category_stats(spark, root), published_dir(spark, "category_stats_cache"), run_ts)


# ---------------------------------------------------------------- distributions

def exact_median(df: DataFrame, group: str | list[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Exact ``median`` per group (mean of the two middle values for an even count).

    ``percentile_approx`` brackets the middle ranks within a known rank error. The rows are counted per
    distinct value, which Spark combines before the shuffle, and only the values inside the bracket
    are put in order. So neither a large group nor a value held by most rows meets in one task.
    """
    groups = [group] if isinstance(group, str) else group
    vals = df.select(*groups, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    eps = 2.0 / accuracy
    bounds = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", F.greatest(F.lit(0.0), F.lit(0.5 - eps)), accuracy).alias("_lo"),
        F.percentile_approx("_v", F.least(F.lit(1.0), F.lit(0.5 + eps)), accuracy).alias("_hi"),
    )
    # Values below the bracket count as one.
    counts = vals.groupBy(*groups, "_v").count().join(bounds, groups).where("_v <= _hi")
    counts = (counts.withColumn("_v", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")))
              .groupBy(*groups, "_v", "_n").agg(F.sum("count").alias("_rows")))
    upto = F.sum("_rows").over(Window.partitionBy(*groups).orderBy(F.asc_nulls_first("_v")))
    ranked = counts.withColumn("_last", upto).withColumn("_first", F.col("_last") - F.col("_rows") + 1)

    def holds(rank) -> F.Column:
        return F.max(F.when(rank.between(F.col("_first"), F.col("_last")), F.col("_v")))

    return ranked.groupBy(*groups).agg(
        ((holds(F.floor((F.col("_n") + 1) / 2)) + holds(F.floor(F.col("_n") / 2) + 1)) / 2).alias("median"))


def nutrient_outliers(enriched: DataFrame, limit: float = 3.5) -> DataFrame:
    """Foods whose value is over ``limit`` robust deviations from the median of their category.

    One row per food and nutrient with the category's median (``centre``), the median distance from it
    (``mad``) and the ``score``. Only values above zero take part, as zero also stands for a missing one.
    """
    groups = ["category", "nutrient"]
    values = enriched.select("source", "food_id", "category", *MEASURE_COLUMNS).unpivot(
        ["source", "food_id", "category"], list(MEASURE_COLUMNS), "nutrient", "value").where("value > 0")
    away = values.join(exact_median(values, groups, "value").withColumnRenamed("median", "centre"), groups)
    away = away.withColumn("_away", F.abs(F.col("value") - F.col("centre")))
    mads = exact_median(away, groups, "_away").withColumnRenamed("median", "mad").where("mad > 0")
    return (away.join(mads, groups).withColumn("score", (F.col("value") - F.col("centre")) / (F.lit(1.4826) * F.col("mad")))
            .where(F.abs("score") > limit)
            .select("source", "food_id", "nutrient", "category", "value", "centre", "mad", "score"))


def nutrient_density_outliers_by_category(spark: SparkSession, root: str) -> DataFrame:
    return nutrient_outliers(_enriched(spark, root))


def density_by_food_type(spark: SparkSession, root: str) -> DataFrame:
    enriched = _enriched(spark, root)
    stats = enriched.groupBy("food_type").agg(
        F.count(F.lit(1)).alias("foods"),
        F.avg("vitamin_density").alias("avg_density"),
        F.stddev_samp("vitamin_density").alias("stddev_density"),
        F.min("vitamin_density").alias("min_density"),
        F.max("vitamin_density").alias("max_density"),
    )
    med = exact_median(enriched, "food_type", "vitamin_density")
    return stats.join(med, "food_type", "left").select(
        "food_type", "foods", "avg_density", "stddev_density", "min_density",
        F.col("median").alias("median_density"), "max_density")


def standardized_comparison(usda: DataFrame, off: DataFrame) -> DataFrame:
    """Mean of each nutrient per source over the categories that both have, each category weighing the same.

    ``usda`` and ``off`` are cleaned foods with null for amounts that are not stated; those are left out. A
    category takes part with two amounts from each source. ``std_error`` is that of the difference.
    """
    nutrients = [m.column for m in FACT_MEASURES]

    def long(df: DataFrame) -> DataFrame:
        return df.select("source", "category", *nutrients).unpivot(["source", "category"], nutrients, "nutrient", "amount").where("amount is not null")

    def of(source: str) -> list[Column]:
        amount = F.when(F.col("source") == source, F.col("amount"))
        return [F.count(amount).alias(f"n_{source}"), F.avg(amount).alias(f"avg_{source}"), F.var_samp(amount).alias(f"var_{source}")]

    cells = (long(usda).unionByName(long(off)).where("category != 'unknown'").groupBy("nutrient", "category").agg(*of(USDA), *of(OFF))
             .where((F.col(f"n_{USDA}") >= 2) & (F.col(f"n_{OFF}") >= 2)))
    spread = F.col(f"var_{USDA}") / F.col(f"n_{USDA}") + F.col(f"var_{OFF}") / F.col(f"n_{OFF}")
    means = cells.groupBy("nutrient").agg(
        F.count("*").alias("categories"), F.avg(f"avg_{USDA}").alias("avg_usda"), F.avg(f"avg_{OFF}").alias("avg_off"), F.sum(spread).alias("_spread"))
    return means.select("nutrient", "categories", "avg_usda", "avg_off", (F.col("avg_off") - F.col("avg_usda")).alias("difference"),
                        (F.sqrt("_spread") / F.col("categories")).alias("std_error"))


def standardized_source_comparison(spark: SparkSession, root: str) -> DataFrame:
    return standardized_comparison(clean_usda(read_raw(spark, root, "usda_foods"), unit_aware=True, fill_missing=None),
                                   clean_off(read_raw(spark, root, "off_products"), unit_aware=True, fill_missing=None))


def category_mineral_profile(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root).groupBy("category").agg(
        F.count(F.lit(1)).alias("foods"),
        F.avg("magnesium_mg").alias("avg_magnesium_mg"),
        F.avg("vitamin_c_mg").alias("avg_vitamin_c_mg"),
    )


def energy_consistency_check(spark: SparkSession, root: str, tolerance: float = 0.25) -> DataFrame:
    """Rows whose stated energy deviates from 4/4/9 kcal per g of protein/carbohydrate/fat by more than ``tolerance``."""
    e = _enriched(spark, root)
    computed = 4 * F.col("protein_g") + 4 * F.col("carbohydrate_g") + 9 * F.col("fat_g")
    larger = F.greatest(F.col("energy_kcal"), F.col("computed_kcal"))
    return (e.withColumn("computed_kcal", computed)
            .withColumn("_larger", larger)
            .where(F.col("_larger") > 0)
            .withColumn("deviation", (F.col("energy_kcal") - F.col("computed_kcal")) / F.col("_larger"))
            .where(F.abs(F.col("deviation")) > tolerance)
            .select("source", "food_id", "energy_kcal", "computed_kcal", "deviation"))


def top_protein_per_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    e = _enriched(spark, root)
    ranked = top_k_per_group(e, ["category"], [F.col("protein_g").desc(), F.col("food_id"), F.col("source")], k)
    return ranked.select("category", F.col("rank").cast("int"), "source", "food_id", "description", "protein_g")


def nutrient_rank_within_category(spark: SparkSession, root: str) -> DataFrame:
    """Percent rank of sugar within the category: rows strictly below / (rows - 1).

    Ranks are computed over the distinct (category, sugar) values with their counts (a
    map-side combined aggregation), then joined back. A category's window therefore holds
    one row per distinct sugar value, not per food: measured amounts carry a few decimals
    over a bounded range, so that list stays bounded even when the category holds a third of
    all rows; the join back on (category, value) is split by adaptive skew handling.
    """
    e = _enriched(spark, root).select("source", "food_id", "category", "sugar_g")
    counts = e.groupBy("category", "sugar_g").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("category").orderBy(F.col("sugar_g").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (counts.withColumn("_below", F.coalesce(F.sum("_c").over(w), F.lit(0)))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy("category"))))
    pct = F.when(F.col("_n") > 1, F.col("_below") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    r = ranked.select(F.col("category").alias("_cat"), F.col("sugar_g").alias("_sugar"), pct.alias("sugar_pct_rank"))
    cond = F.col("category").eqNullSafe(F.col("_cat")) & F.col("sugar_g").eqNullSafe(F.col("_sugar"))
    return e.join(r, cond, "left").select("source", "food_id", "category", "sugar_g", "sugar_pct_rank")


def category_rollup(spark: SparkSession, root: str) -> DataFrame:
    e = _enriched(spark, root)
    agg = e.rollup("category", "source").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("food_count"),
        F.avg("energy_kcal").alias("avg_energy_kcal"),
        F.avg("sugar_g").alias("avg_sugar_g"),
    )
    level = (F.when(F.col("_gid") == 0, "category_source").when(F.col("_gid") == 1, "category").otherwise("all"))
    return agg.select(level.alias("level"), "category", "source", "food_count", "avg_energy_kcal", "avg_sugar_g")


def nutrient_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of the 17 measures per source.

    Three steps, none of which holds more than a few rows per source after the scan:
    per-source column means; one pass of plain sums of the mean-shifted values and their
    pairwise products, grouped by source and the row's pattern of null measures (so each
    pair later uses exactly the rows where both values exist); and a small combine that
    turns the sums into sample covariance and deviations. Shifting by the mean keeps the
    sums-of-products formula numerically stable. The 153 product sums and the 136-way
    unpivot are written as SQL expressions, so the plan is built in a few JVM calls.
    """
    cols = sorted(MEASURE_COLUMNS)
    e = _enriched(spark, root).select("source", *cols)
    means = e.groupBy("source").agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    shifted = e.join(F.broadcast(means), "source").selectExpr(
        "source", *[f"{c} - _m_{c} AS {c}" for c in cols])
    keys = ["source", *[f"{c} IS NOT NULL AS _p_{c}" for c in cols]]
    sums = shifted.selectExpr(*keys, *[f"coalesce({c}, 0D) AS {c}" for c in cols]).groupBy(
        "source", *[f"_p_{c}" for c in cols]).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.expr(f"sum({c}) AS _s_{c}") for c in cols],
        *[F.expr(f"sum({a} * {b}) AS _q_{a}__{b}") for i, a in enumerate(cols) for b in cols[i:]])
    pairs = list(combinations(cols, 2))
    stack = ", ".join(
        f"'{a}', '{b}', _p_{a} AND _p_{b}, _s_{a}, _s_{b}, _q_{a}__{a}, _q_{b}__{b}, _q_{a}__{b}" for a, b in pairs)
    long = sums.selectExpr("source", "_n",
                           f"stack({len(pairs)}, {stack}) AS (a, b, both, sa, sb, qaa, qbb, qab)")
    per_pair = long.groupBy("source", "a", "b").agg(
        F.expr("sum(IF(both, _n, 0)) AS n"),
        *[F.expr(f"sum(IF(both, {c}, 0D)) AS {c}") for c in ("sa", "sb", "qaa", "qbb", "qab")])
    return per_pair.selectExpr(
        "source", "a AS nutrient_a", "b AS nutrient_b", "CAST(n AS BIGINT) AS rows",
        "CASE WHEN n >= 2 AND qaa - sa * sa / n > 0 AND qbb - sb * sb / n > 0 "
        "THEN (qab - sa * sb / n) / sqrt((qaa - sa * sa / n) * (qbb - sb * sb / n)) END AS correlation")


def nutrient_histogram(spark: SparkSession, root: str, width: float = 50.0) -> DataFrame:
    e = _enriched(spark, root).where(F.col("energy_kcal").isNotNull())
    bin_start = (F.floor(F.col("energy_kcal") / width) * width).cast("double")
    return e.groupBy("category", bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("foods"))


def grade_by_category(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root, "off_products").select("code", "categories_tags", "main_category",
                                                      "nutriscore_grade", ORD)
    kept = keep_first(raw, ["code"])
    grade = F.coalesce(F.lower(strip_ws(F.col("nutriscore_grade"))), F.lit("missing"))
    counts = (kept.select(product_category(F.col("categories_tags"), F.col("main_category")).alias("category"),
                          grade.alias("grade"))
              .groupBy("category", "grade").agg(F.count(F.lit(1)).alias("products")))
    total = F.sum("products").over(Window.partitionBy("category"))
    return counts.select("category", "grade", "products", (F.col("products") / total).alias("share"))


# ---------------------------------------------------------------- brands and tags

def brand_list(brands: Column) -> Column:
    """Brands split on ',', white space collapsed and trimmed, lower-cased, empty parts dropped, distinct."""
    parts = F.transform(F.split(brands, ","), lambda p: F.lower(collapse_ws(p)))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def brand_nutrient_profile(spark: SparkSession, root: str, min_products: int = 20) -> DataFrame:
    off = _off_clean(spark, root)
    exploded = off.select(F.explode(brand_list(F.col("brands"))).alias("brand"),
                          "energy_kcal", "sugar_g", "fat_g", "salt_g")
    return (exploded.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("energy_kcal").alias("avg_energy_kcal"),
        F.avg("sugar_g").alias("avg_sugar_g"),
        F.avg("fat_g").alias("avg_fat_g"),
        F.avg("salt_g").alias("avg_salt_g"),
    ).where(F.col("products") >= min_products))


def unmapped_category_tags(spark: SparkSession, root: str) -> DataFrame:
    off = _off_clean(spark, root)
    per_product = off.select(
        F.array_distinct(F.col("categories_tags")).alias("tags"),
        (F.size(F.coalesce(mapped_tags(F.col("categories_tags")), F.array())) == 0).alias("_none"))
    tags = per_product.select(F.explode("tags").alias("tag"), "_none").where(
        F.col("tag").isNotNull() & ~in_vocabulary(F.col("tag")))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("products"),
                                   F.count_if(F.col("_none")).alias("products_unmapped"))


def product_categories(off: DataFrame) -> DataFrame:
    """Distinct vocabulary categories of each product's tags."""
    return off.select("food_id", F.array_sort(F.array_distinct(mapped_tags(F.col("categories_tags")))).alias("cats"))


def cooccurrence(off: DataFrame) -> DataFrame:
    """Products carrying both categories of each unordered pair (a < b).

    A product has at most 19 distinct categories, so its pairs are a short bounded list
    built inside the row; the counting is a map-side combined aggregation.
    """
    cats = product_categories(off)
    pairs = F.flatten(F.transform(F.col("cats"), lambda a: F.transform(
        F.filter(F.col("cats"), lambda b: a < b), lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))))
    return (cats.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b"))
            .agg(F.count(F.lit(1)).alias("products")))


def category_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return cooccurrence(_off_clean(spark, root))


def category_components(spark: SparkSession, root: str, min_products: int = 5) -> DataFrame:
    from nutrispark.operators.components import connected_components

    off = _off_clean(spark, root)
    nodes = product_categories(off).select(F.explode("cats").alias("id")).distinct()
    edges = (cooccurrence(off).where(F.col("products") >= min_products)
             .select(F.col("category_a").alias("src"), F.col("category_b").alias("dst")))
    return connected_components(nodes, edges).select(F.col("id").alias("category"), "component")


# ---------------------------------------------------------------- sketches

def approx_distinct_brands_per_category(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    off = _off_clean(spark, root)
    per = off.select("category", F.explode_outer(brand_list(F.col("brands"))).alias("brand"))
    return per.groupBy("category").agg(F.approx_count_distinct("brand", rsd).cast("double").alias("approx_brands"))


def approx_energy_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    e = _enriched(spark, root).where(F.col("energy_kcal").isNotNull())
    q = F.percentile_approx("energy_kcal", [0.25, 0.5, 0.75], accuracy)
    return e.groupBy("category").agg(q.alias("_q")).select(
        "category", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def heavy_hitter_brands(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Brands on at least ``share`` of products; counts are exact (map-side combined), so within any error bound."""
    off = _off_clean(spark, root)
    n = off.count()
    brands = off.select(F.explode(brand_list(F.col("brands"))).alias("brand"))
    counts = brands.groupBy("brand").agg(F.count(F.lit(1)).alias("_c"))
    return (counts.where(F.col("_c") >= F.lit(share * n))
            .select("brand", F.col("_c").cast("double").alias("approx_products"),
                    (F.col("_c") / F.lit(float(max(n, 1)))).alias("share")))


def brand_category_share(spark: SparkSession, root: str) -> DataFrame:
    """For each normalized brand, its products per category and their share of the brand's products.

    Brands are split and normalized as in ``brand_nutrient_profile``; a product counts once
    per distinct brand. Both counts are map-side combined aggregations, joined on the brand.
    """
    off = _off_clean(spark, root)
    per = off.select(F.explode(brand_list(F.col("brands"))).alias("brand"), "category")
    counts = per.groupBy("brand", "category").agg(F.count(F.lit(1)).alias("products"))
    totals = per.groupBy("brand").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, "brand").select(
        "brand", "category", "products", (F.col("products") / F.col("_total")).alias("share"))
