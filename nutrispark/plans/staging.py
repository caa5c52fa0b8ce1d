"""Staging: clean both food sources and merge them into the enriched food table.

Everything here is a pure ``DataFrame -> DataFrame`` transform over the raw scans of
``nutrispark.sources.raw``; each cleaner needs exactly one shuffle (for its keep-first
deduplication) and the merge is a narrow union. ``run_staging`` writes the three staged
tables; ``enriched_table`` reuses a committed enriched table of the same input.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.catalog import MEASURE_COLUMNS, OFF, USDA, USDA_MEASURES
from nutrispark.functions.categories import first_mapped_category
from nutrispark.functions.names import pick_localized_name
from nutrispark.functions.nutrients import (
    off_measure_columns,
    off_measures,
    off_nutriment_entries,
    usda_measure_columns,
    usda_measures,
    usda_nutrient_entries,
)
from nutrispark.functions.text import normalize_text
from nutrispark.operators.dedup import keep_first, keep_first_stored
from nutrispark.operators.limits import first_rows
from nutrispark.session import work_dir
from nutrispark.sources.raw import ORD, RAW_SCHEMAS, raw_path, read_raw, read_usda_document
from nutrispark.sources.store import current_version_path, file_stamps, read_table, replace_table, replace_tables

USDA_COLUMNS: list[str] = ["source", "food_id", "description", "category",
                           *[m.column for m in USDA_MEASURES]]
OFF_COLUMNS: list[str] = ["source", "food_id", "description", "category", "brands", "categories_tags",
                          *MEASURE_COLUMNS]
SOURCE_COLUMNS: list[str] = sorted(set(USDA_COLUMNS) | set(OFF_COLUMNS))
ENRICHED_COLUMNS: list[str] = [*SOURCE_COLUMNS, "total_vitamins", "vitamin_density", "food_type"]

# Position of each source in the enriched table's stored order (reference foods first).
SOURCE_RANK_SHIFT = 1 << 61


def _fill(c: Column, fill_missing: float | None) -> Column:
    return c if fill_missing is None else F.coalesce(c, F.lit(fill_missing))


def clean_usda(raw: DataFrame, unit_aware: bool = False, fill_missing: float | None = 0.0, keep=keep_first) -> DataFrame:
    """Reference foods -> one row per food id with 16 measure columns (keeps ``_ord``).

    Null ids are dropped, the first row of each id is kept (found by ``keep``), and only then are rows without a
    description dropped (so an id whose first row lacks one disappears). Each measure is the
    amount of the last entry of its exact nutrient name; missing measures become
    ``fill_missing`` (0 by default, ``None`` keeps nulls).
    """
    # Cleaning is row-local, so rows are narrowed to their cleaned form before the one
    # shuffle (the keep-first); the description filter must follow the deduplication.
    narrowed = raw.where(F.col("fdc_id").isNotNull()).select(
        F.col(ORD),
        F.col("fdc_id").alias("food_id"),
        normalize_text(F.col("description")).alias("description"),
        normalize_text(F.coalesce(F.col("food_category.description"), F.lit("unknown"))).alias("category"),
        usda_measures(usda_nutrient_entries(F.col("food_nutrients"), unit_aware)).alias("_m"),
    )
    measures = usda_measure_columns(F.col("_m"))
    cleaned = narrowed.select(
        F.lit(USDA).alias("source"), "food_id", "description", "category",
        *[_fill(measures[m.column], fill_missing).alias(m.column) for m in USDA_MEASURES],
        F.col(ORD),
    )
    return keep(cleaned, ["food_id"]).where(F.col("description").isNotNull())


def product_description(name: Column, brands: Column, tags: Column) -> Column:
    """Name, else brands, else the tags joined by ', ', else 'unknown product' (then normalized)."""
    joined_tags = F.when(F.size(tags) > 0, F.array_join(tags, ", "))
    return normalize_text(F.coalesce(name, brands, joined_tags, F.lit("unknown product")))


def product_category(tags: Column, main_category: Column) -> Column:
    """Category of the first vocabulary tag, else main_category, else 'unknown' (then normalized)."""
    return normalize_text(F.coalesce(first_mapped_category(tags), main_category, F.lit("unknown")))


def clean_off_rows(products: DataFrame, unit_aware: bool = False, fill_missing: float | None = 0.0,
                   name: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean product rows without deduplicating (keeps ``_ord`` when present, and the columns ``keep``).

    ``name`` overrides the product name before the fallbacks (used when a name comes from
    the edit feed); by default it is chosen from ``product_name``.
    """
    chosen = name if name is not None else pick_localized_name(F.col("product_name"))
    main = F.col("main_category") if "main_category" in products.columns else F.lit(None).cast("string")
    extra = [F.col(c) for c in (ORD, *keep) if c in products.columns]
    narrowed = products.select(
        F.col("code").alias("food_id"),
        product_description(chosen, F.col("brands"), F.col("categories_tags")).alias("description"),
        product_category(F.col("categories_tags"), main).alias("category"),
        F.col("brands"),
        F.col("categories_tags"),
        off_measures(off_nutriment_entries(F.col("nutriments"))).alias("_m"),
        *extra,
    )
    measures = off_measure_columns(F.col("_m"), unit_aware)
    return narrowed.select(
        F.lit(OFF).alias("source"), "food_id", "description", "category", "brands", "categories_tags",
        *[_fill(measures[c], fill_missing).alias(c) for c in MEASURE_COLUMNS],
        *extra,
    )


def clean_off(raw: DataFrame, unit_aware: bool = False, fill_missing: float | None = 0.0) -> DataFrame:
    """Product records -> one row per barcode (the first in file order), cleaned.

    The first rows are found from barcodes and positions alone, so no record is shuffled.
    """
    return clean_off_rows(keep_first_stored(raw, ["code"]), unit_aware, fill_missing)


def total_vitamins(unit_aware: bool = False) -> Column:
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    if unit_aware:
        return z("vitamin_c_mg") + z("vitamin_e_mg") + (z("vitamin_a_ug") + z("vitamin_d_ug")) / F.lit(1000.0)
    return z("vitamin_c_mg") + z("vitamin_a_ug") + z("vitamin_d_ug") + z("vitamin_e_mg")


def enrich(usda: DataFrame, off: DataFrame, unit_aware: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Union the cleaned sources (reference foods first) and derive the enrichment columns.

    Ids become text before the union; columns a source lacks are null. ``_ord`` carries the
    stored order: the source's rank in the high bits, then the row's own order. ``keep`` names further
    columns to pass on.
    """
    def ordered(df: DataFrame, rank: int) -> DataFrame:
        return df.withColumn(ORD, F.lit(rank * SOURCE_RANK_SHIFT) + F.col(ORD))

    merged = (ordered(usda.withColumn("food_id", F.col("food_id").cast("string")), 0)
              .unionByName(ordered(off, 1), allowMissingColumns=True))
    vit = total_vitamins(unit_aware)
    return merged.select(
        *SOURCE_COLUMNS,
        vit.alias("total_vitamins"),
        F.when(F.col("energy_kcal") > 0, vit / F.col("energy_kcal")).otherwise(F.lit(0.0)).alias("vitamin_density"),
        F.when(F.col("source") == USDA, F.lit("raw")).otherwise(F.lit("processed")).alias("food_type"),
        F.col(ORD), *keep,
    )


def build_enriched(spark: SparkSession, root: str, unit_aware: bool = False, off_cap: int = 0) -> DataFrame:
    """The enriched table computed from the raw tables under ``root`` (keeps ``_ord``)."""
    usda = clean_usda(read_raw(spark, root, "usda_foods"), unit_aware)
    off = clean_off(read_raw(spark, root, "off_products"), unit_aware)
    return enrich(usda, first_rows(off, off_cap), unit_aware)


def run_staging(spark: SparkSession, raw_root: str, staged_root: str, unit_aware: bool = False,
                off_cap: int = 0, document: str | None = None) -> DataFrame:
    """Write the staged reference-food, product and enriched tables; return the enriched rows.

    Reference foods come from the table under ``raw_root`` or, if given, from the published JSON ``document``.

    Each table is committed as a new version (``nutrispark.sources.store``): readers never
    see a partial table, and a run stopped midway and started again ends with the same
    tables. The enriched table is built from the staged tables just written, so the two
    cleaners run once. All inputs are checked before anything is written.
    """
    foods = read_usda_document(spark, document) if document else read_raw(spark, raw_root, "usda_foods")
    products = read_raw(spark, raw_root, "off_products")
    root = staged_root.rstrip("/")
    suffix = "_unit_aware" if unit_aware else ""
    cleaned = replace_tables({"usda": (clean_usda(foods, unit_aware), f"{root}/usda_clean{suffix}", None),
                              "off": (clean_off(products, unit_aware), f"{root}/off_clean{suffix}", None)})
    usda, off = cleaned["usda"], cleaned["off"]
    return replace_table(enrich(usda, first_rows(off, off_cap), unit_aware), f"{root}/enriched{suffix}")


def input_fingerprint(spark: SparkSession, root: str, tables: tuple[str, ...]) -> str:
    """Token of the input files' names, sizes and modification times, so tables built from
    other or changed inputs are never reused."""
    parts = [root.rstrip("/")]
    for table in tables:
        parts.append(f"{table}:{file_stamps(spark, raw_path(root, table))}")
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]


def staged_root_for(spark: SparkSession, root: str) -> str:
    return work_dir(spark, "staged", input_fingerprint(spark, root, ("usda_foods", "off_products")))


def enriched_table(spark: SparkSession, root: str, unit_aware: bool = False) -> DataFrame:
    """The stored enriched table of this input (with ``_ord``), staging it first if needed.

    Downstream jobs (warehouse, graph, analytics) read the stored table, as the staged
    Parquet between jobs is the hand-off point of the pipeline; it is built once per input.
    """
    staged = staged_root_for(spark, root)
    name = "enriched_unit_aware" if unit_aware else "enriched"
    if current_version_path(spark, f"{staged}/{name}") is None:
        return run_staging(spark, root, staged, unit_aware)
    return read_table(spark, f"{staged}/{name}")


def staged_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored staged table (``usda_clean`` or ``off_clean``) of this input, staging first if needed."""
    staged = staged_root_for(spark, root)
    if current_version_path(spark, f"{staged}/{name}") is None:
        run_staging(spark, root, staged)
    return read_table(spark, f"{staged}/{name}")




# ---------------------------------------------------------------- queries over a data root

def clean_usda_foods(spark: SparkSession, root: str) -> DataFrame:
    """Stage the reference foods and return the staged rows."""
    return staged_table(spark, root, "usda_clean").select(*USDA_COLUMNS)


def clean_off_products(spark: SparkSession, root: str) -> DataFrame:
    """Stage the product records and return the staged rows."""
    return staged_table(spark, root, "off_clean").select(*OFF_COLUMNS)


def enrich_and_merge_foods(spark: SparkSession, root: str) -> DataFrame:
    """The stored enriched table (staged first if needed)."""
    return enriched_table(spark, root).select(*ENRICHED_COLUMNS)


def staging_full_run(spark: SparkSession, root: str, staged_root: str | None = None, off_cap: int = 0) -> DataFrame:
    """The staging job: clean both sources, merge and enrich, writing all three staged tables."""
    target = staged_root or staged_root_for(spark, root)
    return run_staging(spark, root, target, off_cap=off_cap).select(*ENRICHED_COLUMNS)


def cap_off_rows(spark: SparkSession, root: str, n: int = 300_000) -> DataFrame:
    """The first ``n`` cleaned product rows in their order (all when ``n <= 0``)."""
    return first_rows(staged_table(spark, root, "off_clean"), n).select(*OFF_COLUMNS)


def enrich_unit_aware(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table with unit-aware arithmetic, stored beside the default one."""
    return enriched_table(spark, root, unit_aware=True).select(*ENRICHED_COLUMNS)


def nutrient_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows per source whose measure is reported, before missing values become 0."""
    usda = clean_usda(read_raw(spark, root, "usda_foods"), fill_missing=None)
    off = clean_off(read_raw(spark, root, "off_products"), fill_missing=None)

    def shares(df: DataFrame, source: str, cols: list[str]) -> DataFrame:
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols])
        return (agg.unpivot(["_rows"], cols, "nutrient", "with_value")
                .select(F.lit(source).alias("source"), "nutrient", F.col("_rows").alias("rows"),
                        F.col("with_value").cast("long").alias("with_value"),
                        F.when(F.col("_rows") > 0, F.col("with_value") / F.col("_rows")).alias("share")))

    return (shares(usda, USDA, [m.column for m in USDA_MEASURES])
            .unionByName(shares(off, OFF, list(MEASURE_COLUMNS))))


def land_raw_sources_query(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Land the four raw tables with their file order; one row per table with its row count."""
    from nutrispark.sources.raw import land_raw_sources

    target = landing_root or work_dir(spark, "landing", input_fingerprint(spark, root, tuple(RAW_SCHEMAS)))
    return land_raw_sources(spark, root, target)
