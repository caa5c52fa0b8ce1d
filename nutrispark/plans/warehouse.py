"""Warehouse: star schema, marts and versioned snapshots of the enriched table.

Surrogate keys are the MD5 of the natural key: stable between runs, computed row by row, and
needing no global numbering. The fact
therefore derives its food, category, source and date keys without any lookup join; the
only shuffle in building the star is the keep-first of ``dim_food``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.catalog import FACT_MEASURES, OFF, SOURCE_DESCRIPTIONS, USDA
from nutrispark.operators.dedup import keep_first_stored
from nutrispark.plans.staging import enriched_table, input_fingerprint
from nutrispark.session import published_dir, work_dir
from nutrispark.sources.raw import ORD
from nutrispark.sources.store import current_version_path, read_table, replace_table, replace_tables, unsorted_partitions

DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
STAR_TABLES = ("dim_food", "dim_category", "dim_source", "dim_date", "fact_food_nutrition")
FACT_COLUMNS = [m.fact_column for m in FACT_MEASURES]


def surrogate_key(*parts: Column) -> Column:
    """Stable text key: the md5 of the parts joined by '|', in full, so that keys stay unique at any size."""
    return F.md5(F.concat_ws("|", *parts))


def timestamp(run_ts: dt.datetime) -> Column:
    """The run timestamp (UTC wall clock) as TIMESTAMP_NTZ, independent of any time-zone setting."""
    return F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def dim_food(enriched: DataFrame, run_ts: dt.datetime, keep=keep_first_stored) -> DataFrame:
    """One row per food_id: the first enriched row of the id, found by ``keep``, gives description and brands."""
    firsts = keep(enriched.select("food_id", "description", "brands", ORD).where(F.col("food_id").isNotNull()),
                  ["food_id"])
    return firsts.select(surrogate_key(F.col("food_id")).alias("food_key"), "food_id", "description", "brands",
                         timestamp(run_ts).alias("created_at"))


def dim_category(enriched: DataFrame) -> DataFrame:
    cats = enriched.where(F.col("category").isNotNull()).select(F.col("category").alias("category_name")).distinct()
    return cats.select(surrogate_key(F.col("category_name")).alias("category_key"), "category_name",
                       F.lit("food").alias("category_type"))


def dim_source(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(SOURCE_DESCRIPTIONS), "source_name string, source_description string").select(
        surrogate_key(F.col("source_name")).alias("source_key"), "source_name", "source_description")


def dim_date(spark: SparkSession, run_ts: dt.datetime) -> DataFrame:
    d = F.lit(run_ts.date())
    return spark.range(1).select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
    )


def fact_food_nutrition(enriched: DataFrame, run_ts: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact per enriched row; keys derived from the natural keys, measures copied, columns ``keep`` passed on."""
    d = F.lit(run_ts.date())
    return enriched.select(
        surrogate_key(F.col("source"), F.col("food_id")).alias("nutrition_key"),
        surrogate_key(F.col("food_id")).alias("food_key"),
        F.when(F.col("category").isNotNull(), surrogate_key(F.col("category"))).alias("category_key"),
        surrogate_key(F.col("source")).alias("source_key"),
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        *[F.coalesce(F.col(m.column), F.lit(0.0)).alias(m.fact_column) for m in FACT_MEASURES],
        F.col("vitamin_density"),
        timestamp(run_ts).alias("created_at"), *keep,
    )


def build_star(spark: SparkSession, enriched: DataFrame, run_ts: dt.datetime) -> dict[str, DataFrame]:
    return {
        "dim_food": dim_food(enriched, run_ts),
        "dim_category": dim_category(enriched),
        "dim_source": dim_source(spark),
        "dim_date": dim_date(spark, run_ts),
        "fact_food_nutrition": fact_food_nutrition(enriched, run_ts),
    }


def write_star(spark: SparkSession, enriched: DataFrame, warehouse_root: str, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """Replace the whole star under ``warehouse_root``; returns the committed tables."""
    star = build_star(spark, enriched, run_ts)
    root = warehouse_root.rstrip("/")
    return replace_tables({name: (df, f"{root}/{name}", None) for name, df in star.items()})


def read_star(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, f"{warehouse_root.rstrip('/')}/{name}") for name in STAR_TABLES}


def warehouse_root_for(spark: SparkSession, root: str, run_ts: dt.datetime) -> str:
    token = input_fingerprint(spark, root, ("usda_foods", "off_products"))
    return work_dir(spark, "warehouse", token, run_ts.strftime("%Y%m%d_%H%M%S"))


def star_schema(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """The stored star of this input and run time, built from the stored enriched table if needed."""
    wroot = warehouse_root_for(spark, root, run_ts)
    if all(current_version_path(spark, f"{wroot}/{t}") for t in STAR_TABLES):
        return read_star(spark, wroot)
    return write_star(spark, enriched_table(spark, root), wroot, run_ts)


def facts_with_names(star: dict[str, DataFrame]) -> DataFrame:
    """The fact with natural keys: a shuffle join to dim_food, small dimensions joined by key."""
    fact = star["fact_food_nutrition"]
    return (fact
            .join(star["dim_food"].select("food_key", "food_id", F.col("description").alias("food_name")), "food_key")
            .join(F.broadcast(star["dim_source"].select("source_key", "source_name")), "source_key")
            .join(star["dim_category"].select("category_key", "category_name"), "category_key", "left")
            .join(F.broadcast(star["dim_date"].select("date_key", "full_date")), "date_key"))


def build_star_schema(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the star for the stored enriched table; return the facts keyed by natural keys."""
    wroot = warehouse_root_for(spark, root, run_ts)
    star = write_star(spark, enriched_table(spark, root), wroot, run_ts)
    return facts_with_names(star).select("source_name", "food_id", "category_name", "full_date", *FACT_COLUMNS,
                                         "vitamin_density")


# ---------------------------------------------------------------- marts

def _category_facts(star: dict[str, DataFrame]) -> DataFrame:
    """Facts joined to their category and source names (facts without a category drop out)."""
    return (star["fact_food_nutrition"]
            .join(star["dim_category"].select("category_key", "category_name"), "category_key")
            .join(F.broadcast(star["dim_source"].select("source_key", "source_name")), "source_key"))


def mart_nutrient_by_category_df(star: dict[str, DataFrame]) -> DataFrame:
    return _category_facts(star).groupBy("category_name", "source_name").agg(
        F.count(F.lit(1)).alias("food_count"),
        *[F.avg(c).alias(f"avg_{c}") for c in
          ("energy_kcal", "protein_g", "fat_g", "carbohydrate_g", "sugar_g", "fiber_g", "sodium_mg")],
    )


def mart_sodium_analysis_df(star: dict[str, DataFrame]) -> DataFrame:
    return (_category_facts(star).groupBy("category_name", "source_name").agg(
        F.count(F.lit(1)).alias("food_count"),
        F.avg("sodium_mg").alias("avg_sodium_mg"),
        F.min("sodium_mg").alias("min_sodium_mg"),
        F.max("sodium_mg").alias("max_sodium_mg"),
        F.stddev_samp("sodium_mg").alias("stddev_sodium_mg"),
    ).where(F.col("avg_sodium_mg") > 0))


def mart_vitamin_density_df(star: dict[str, DataFrame]) -> DataFrame:
    return (_category_facts(star).groupBy("category_name").agg(
        F.count(F.lit(1)).alias("food_count"),
        F.avg("vitamin_density").alias("avg_vitamin_density"),
        F.avg("vitamin_a_mcg").alias("avg_vitamin_a"),
        F.avg("vitamin_c_mg").alias("avg_vitamin_c"),
        F.avg("vitamin_d_mcg").alias("avg_vitamin_d"),
        F.avg("vitamin_e_mg").alias("avg_vitamin_e"),
    ).where(F.col("avg_vitamin_density") > 0))


def pearson(x: str, y: str) -> Column:
    """Sample covariance over the product of sample deviations; null (never an error) when a deviation is 0."""
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(denom != 0, F.try_divide(F.covar_samp(x, y), denom))


def mart_magnesium_vitamin_c_df(star: dict[str, DataFrame]) -> DataFrame:
    both = _category_facts(star).where((F.col("magnesium_mg") > 0) & (F.col("vitamin_c_mg") > 0))
    return (both.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("food_count"),
        F.avg("magnesium_mg").alias("avg_magnesium_mg"),
        F.avg("vitamin_c_mg").alias("avg_vitamin_c_mg"),
        pearson("magnesium_mg", "vitamin_c_mg").alias("correlation_coef"),
    ).where(F.col("food_count") >= 10))


def mart_nutrition_overview_df(star: dict[str, DataFrame]) -> DataFrame:
    return (star["fact_food_nutrition"]
            .join(star["dim_food"].select("food_key", F.col("description").alias("food_name")), "food_key")
            .join(star["dim_category"].select("category_key", "category_name"), "category_key")
            .join(F.broadcast(star["dim_source"].select("source_key", "source_name")), "source_key")
            .select("food_name", "category_name", "source_name", "energy_kcal", "protein_g", "fat_g", "carbohydrate_g",
                    "sugar_g", "sodium_mg", "vitamin_c_mg", "magnesium_mg", "vitamin_density"))


MARTS = {
    "mart_nutrient_by_category": mart_nutrient_by_category_df,
    "mart_sodium_analysis": mart_sodium_analysis_df,
    "mart_vitamin_density": mart_vitamin_density_df,
    "mart_magnesium_vitamin_c": mart_magnesium_vitamin_c_df,
    "mart_nutrition_overview": mart_nutrition_overview_df,
}


def register_marts(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish the five marts as replaceable temporary views named after them."""
    views = {}
    for name, build in MARTS.items():
        df = build(star)
        df.createOrReplaceTempView(name)
        views[name] = df
    return views


def _counts(spark: SparkSession, frames: dict[str, DataFrame], label: str) -> DataFrame:
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_marts(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Register the five marts over the stored star; one row per mart with its row count."""
    views = register_marts(star_schema(spark, root, run_ts))
    return _counts(spark, {name: spark.table(name) for name in views}, "mart")


def mart_query(name: str):
    def run(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
        return MARTS[name](star_schema(spark, root, run_ts))
    run.__name__ = name
    run.__doc__ = f"The {name} mart over the stored star of the input."
    return run


mart_nutrient_by_category = mart_query("mart_nutrient_by_category")
mart_sodium_analysis = mart_query("mart_sodium_analysis")
mart_vitamin_density = mart_query("mart_vitamin_density")
mart_magnesium_vitamin_c = mart_query("mart_magnesium_vitamin_c")
mart_nutrition_overview = mart_query("mart_nutrition_overview")


# ---------------------------------------------------------------- reports over the star

def _known_source_facts(star: dict[str, DataFrame]) -> DataFrame:
    return _category_facts(star).where(F.col("source_name").isin(USDA, OFF))


def nutrient_comparison(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Average nutrients per category and source, sorted by both."""
    facts = _known_source_facts(star_schema(spark, root, run_ts))
    vit = F.col("vitamin_a_mcg") + F.col("vitamin_c_mg") + F.col("vitamin_d_mcg") + F.col("vitamin_e_mg")
    return (facts.groupBy("category_name", "source_name").agg(
        F.count(F.lit(1)).alias("food_count"),
        *[F.avg(c).alias(f"avg_{c}") for c in
          ("energy_kcal", "protein_g", "carbohydrate_g", "fat_g", "sugar_g", "magnesium_mg")],
        F.avg(vit).alias("avg_total_vitamins"),
    ).orderBy("category_name", "source_name"))


def fat_gap_top10(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The ten categories whose mean fat differs most between the two sources."""
    facts = _known_source_facts(star_schema(spark, root, run_ts)).where(F.col("fat_g").isNotNull())
    is_usda = F.col("source_name") == USDA
    is_off = F.col("source_name") == OFF
    per_cat = facts.groupBy("category_name").agg(
        F.avg(F.when(is_usda, F.col("fat_g"))).alias("avg_fat_usda"),
        F.avg(F.when(is_off, F.col("fat_g"))).alias("avg_fat_off"),
        F.count(F.when(is_usda, 1)).alias("_n_usda"),
        F.count(F.when(is_off, 1)).alias("_n_off"),
    ).withColumn("fat_difference", F.col("avg_fat_off") - F.col("avg_fat_usda"))
    return (per_cat.where((F.col("_n_usda") > 0) & (F.col("_n_off") > 0) & (F.col("fat_difference") != 0))
            .orderBy(F.abs(F.col("fat_difference")).desc(), F.col("category_name"))
            .limit(10)
            .select("category_name", "avg_fat_usda", "avg_fat_off", "fat_difference"))


def sodium_by_dish_type(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Sodium level per category and source (mean above zero), sorted."""
    facts = _known_source_facts(star_schema(spark, root, run_ts))
    return (facts.groupBy(F.col("category_name").alias("dish_type"), F.col("source_name").alias("dataset")).agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("sodium_mg").alias("avg_sodium_mg"),
        F.min("sodium_mg").alias("min_sodium_mg"),
        F.max("sodium_mg").alias("max_sodium_mg"),
    ).where(F.col("avg_sodium_mg") > 0).orderBy("dish_type", "dataset"))


def fact_nutrient_long(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                       output_root: str | None = None) -> DataFrame:
    """The wide fact unpivoted to one row per fact and non-null measure, with a nutrient dimension.

    Writes ``dim_nutrient`` and ``fact_nutrient_long`` beside the star; returns the long
    fact with natural keys.
    """
    star = star_schema(spark, root, run_ts)
    wroot = output_root or warehouse_root_for(spark, root, run_ts)
    dim_nutrient = spark.createDataFrame([(c, nutrient_unit(c)) for c in FACT_COLUMNS], "nutrient string, unit string")
    dim_nutrient = dim_nutrient.select(surrogate_key(F.col("nutrient")).alias("nutrient_key"), "nutrient", "unit")
    long = (star["fact_food_nutrition"]
            .unpivot(["nutrition_key", "food_key", "source_key"], FACT_COLUMNS, "nutrient", "value_per_100g")
            .where(F.col("value_per_100g").isNotNull())
            .withColumn("nutrient_key", surrogate_key(F.col("nutrient"))))
    replace_table(dim_nutrient, f"{wroot}/dim_nutrient")
    stored = replace_table(long.select("nutrition_key", "food_key", "source_key", "nutrient_key", "value_per_100g"),
                           f"{wroot}/fact_nutrient_long")
    return (stored
            .join(F.broadcast(read_table(spark, f"{wroot}/dim_nutrient")), "nutrient_key")
            .join(star["dim_food"].select("food_key", "food_id"), "food_key")
            .join(F.broadcast(star["dim_source"].select("source_key", "source_name")), "source_key")
            .select("source_name", "food_id", "nutrient", "unit", "value_per_100g"))


def nutrient_unit(column: str) -> str | None:
    if column == "energy_kcal":
        return "kcal"
    for suffix, unit in (("_g", "g"), ("_mg", "mg"), ("_mcg", "mcg")):
        if column.endswith(suffix):
            return unit
    return None


# ---------------------------------------------------------------- snapshots and the job

def snapshot_label(run_ts: dt.datetime) -> str:
    return run_ts.strftime("%Y%m%d_%H%M%S")


def write_snapshot(enriched: DataFrame, snapshots_root: str, run_ts: dt.datetime) -> DataFrame:
    """Store the rows as version ``run_ts`` and then make them 'latest'.

    Versions live in one table partitioned by ``snapshot``; dynamic partition overwrite
    replaces only this run's version and leaves older ones untouched. 'latest' is a
    separate table that is replaced only after the version has been committed.
    """
    label = snapshot_label(run_ts)
    rows = enriched.withColumn("snapshot", F.lit(label))
    with unsorted_partitions(enriched.sparkSession):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot").parquet(f"{snapshots_root.rstrip('/')}/versions"))
    version = read_snapshot(enriched.sparkSession, snapshots_root, label)
    replace_table(version, f"{snapshots_root.rstrip('/')}/latest")
    return version


def read_snapshot(spark: SparkSession, snapshots_root: str, label: str) -> DataFrame:
    """Rows of one stored version (partition pruning reads only that folder)."""
    return (spark.read.parquet(f"{snapshots_root.rstrip('/')}/versions")
            .where(F.col("snapshot") == label))


def snapshot_enriched_versions(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                               snapshots_root: str | None = None) -> DataFrame:
    enriched = enriched_table(spark, root)
    target = snapshots_root or published_dir(spark, "snapshots")
    version = write_snapshot(enriched.drop(ORD), target, run_ts)
    from nutrispark.plans.staging import ENRICHED_COLUMNS
    return version.select(*ENRICHED_COLUMNS, "snapshot")


def warehouse_full_run(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                       warehouse_root: str | None = None) -> DataFrame:
    """Star schema, the five marts and the snapshot of the stored enriched table; one row per object."""
    enriched = enriched_table(spark, root)
    wroot = warehouse_root or warehouse_root_for(spark, root, run_ts)
    star = write_star(spark, enriched, wroot, run_ts)
    views = register_marts(star)
    snapshots_root = f"{wroot}/snapshots" if warehouse_root else published_dir(spark, "snapshots")
    version = write_snapshot(enriched.drop(ORD), snapshots_root, run_ts)
    return _counts(spark, {**star, **{n: spark.table(n) for n in views}, "snapshot": version}, "object")


def check_star_integrity_df(star: dict[str, DataFrame], vertices: DataFrame | None, edges: DataFrame | None) -> DataFrame:
    """One row per rule with the number of violating rows (0 on a correct build)."""
    def uniq(df: DataFrame, col: str) -> Column:
        return F.count(F.lit(1)) - F.count_distinct(F.col(col))

    def too_long(col: str, n: int) -> Column:
        return F.count_if(F.char_length(F.col(col)) > n)

    def rules(table: str, df: DataFrame, named: list[tuple[str, Column]]) -> DataFrame:
        agg = df.agg(*[expr.alias(name) for name, expr in named])
        return agg.unpivot([], [n for n, _ in named], "rule", "violations").select(
            F.lit(table).alias("table"), "rule", F.col("violations").cast("long"))

    def missing(child: DataFrame, key: str, parent: DataFrame, nullable: bool = False) -> DataFrame:
        c = child.select(key)
        if nullable:
            c = c.where(F.col(key).isNotNull())
        return unmatched(c, parent.select(key), key)

    def unmatched(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
        """``violations``: the rows of ``child`` whose key is not in ``parent``. Rows are counted per key before the join."""
        counted = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        return counted.join(parent, key, "left_anti").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations"))

    food, cat, src, date, fact = (star[t] for t in STAR_TABLES)
    parts = [
        rules("dim_food", food, [
            ("food_key_unique", uniq(food, "food_key")),
            ("food_id_unique", uniq(food, "food_id")),
            ("food_id_not_null", F.count_if(F.col("food_id").isNull())),
            ("description_not_null", F.count_if(F.col("description").isNull())),
            ("food_id_max_255", too_long("food_id", 255)),
        ]),
        rules("dim_category", cat, [
            ("category_key_unique", uniq(cat, "category_key")),
            ("category_name_unique", uniq(cat, "category_name")),
            ("category_name_not_null", F.count_if(F.col("category_name").isNull())),
            ("category_name_max_255", too_long("category_name", 255)),
            ("category_type_max_50", too_long("category_type", 50)),
        ]),
        rules("dim_source", src, [
            ("source_key_unique", uniq(src, "source_key")),
            ("source_name_unique", uniq(src, "source_name")),
            ("source_name_max_100", too_long("source_name", 100)),
        ]),
        rules("dim_date", date, [
            ("date_key_unique", uniq(date, "date_key")),
            ("full_date_unique", uniq(date, "full_date")),
        ]),
    ]
    fact_rules = [
        ("food_key_found", missing(fact, "food_key", food)),
        ("source_key_found", missing(fact, "source_key", F.broadcast(src))),
        ("date_key_found", missing(fact, "date_key", F.broadcast(date))),
        ("category_key_found", missing(fact, "category_key", cat, nullable=True)),
    ]
    fact_unique = rules("fact_food_nutrition", fact, [("nutrition_key_unique", uniq(fact, "nutrition_key"))])
    parts.append(fact_unique)
    for name, df in fact_rules:
        parts.append(df.select(
            F.lit("fact_food_nutrition").alias("table"), F.lit(name).alias("rule"), "violations"))
    if vertices is not None and edges is not None:
        parts.append(rules("vertices", vertices, [("id_unique", uniq(vertices, "id"))]))
        ids = vertices.select(F.col("id"))
        for name, col in (("src_found", "src"), ("dst_found", "dst")):
            parts.append(unmatched(edges.select(F.col(col).alias("id")), ids, "id").select(
                F.lit("edges").alias("table"), F.lit(name).alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_star_integrity(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    from nutrispark.plans.graph import stored_graph
    vertices, edges = stored_graph(spark, root)
    return check_star_integrity_df(star_schema(spark, root, run_ts), vertices, edges)

