"""The food property graph as two tables, and the pattern queries over it.

``vertices(id, label, name, description, food_type, category, unit)`` with
``id = label + ':' + name`` and ``edges(src, dst, type, amount)``. Every edge starts at a
Food and no query follows a path longer than one hop, so each pattern is an equi-join on
``src``. Nutrient vertices are fixed by the schema (19 rows), which makes them the one
side that is always safe to broadcast; everything else is left to AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutrispark.catalog import MEASURE_COLUMNS, OFF, USDA
from nutrispark.functions.text import is_blank, normalize_text
from nutrispark.operators.dedup import keep_first_stored
from nutrispark.operators.limits import balanced_sample
from nutrispark.plans.staging import ENRICHED_COLUMNS, enriched_table, input_fingerprint
from nutrispark.session import work_dir
from nutrispark.sources.raw import ORD, read_raw
from nutrispark.sources.store import current_version_path, materialize, read_table, replace_tables

NUMERIC_COLUMNS: tuple[str, ...] = (*MEASURE_COLUMNS, "total_vitamins", "vitamin_density")
VERTEX_SCHEMA = "id string, label string, name string, description string, food_type string, category string, unit string"
EDGE_COLUMNS = ["src", "dst", "type", "amount"]


def nutrient_unit(name: str) -> str | None:
    """Unit of a nutrient column from its lower-cased name."""
    lower = name.lower()
    if lower.endswith("_g"):
        return "g"
    if "kcal" in lower or "energy" in lower:
        return "kcal"
    if "mg" in lower:
        return "mg"
    return None


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric, non-metadata columns of the graph rows (19 for the enriched schema)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name != ORD and not f.name.startswith("_")]


def graph_rows(enriched: DataFrame, per_source: int | None = None, total: int | None = None, keep=keep_first_stored) -> DataFrame:
    """First enriched row per food_id, found by ``keep`` (as dim_food); optionally from a balanced sample first."""
    rows = enriched
    if per_source is not None:
        rows = balanced_sample(enriched, per_source, total if total is not None else 0)
    return keep(rows.where(F.col("food_id").isNotNull()), ["food_id"])


def _vertex(df: DataFrame, label: str, name, description=None, food_type=None, category=None, unit=None) -> DataFrame:
    def s(c):
        return (c if c is not None else F.lit(None)).cast("string")
    return df.select(
        F.concat(F.lit(label + ":"), name).alias("id"), F.lit(label).alias("label"), s(name).alias("name"),
        s(description).alias("description"), s(food_type).alias("food_type"), s(category).alias("category"),
        s(unit).alias("unit"))


def build_vertices(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    foods = _vertex(rows, "Food", F.col("food_id"),
                    description=F.substring(F.coalesce(F.col("description"), F.lit("")), 1, 200),
                    food_type=F.col("food_type"), category=F.coalesce(F.col("category"), F.lit("")))
    brands = _vertex(rows.where(~is_blank(F.col("brands"))).select("brands").distinct(), "Brand", F.col("brands"))
    sources = _vertex(rows.where(F.col("source").isNotNull()).select("source").distinct(), "Source", F.col("source"))
    cats = _vertex(rows.where(~is_blank(F.col("category"))).select("category").distinct(), "Category",
                   F.col("category"))
    nutrient_rows = [(c, nutrient_unit(c)) for c in numeric_columns(rows)]
    nutrients = spark.createDataFrame(nutrient_rows, "name string, unit string")
    nutrients = _vertex(nutrients, "Nutrient", F.col("name"), unit=F.col("unit"))
    return foods.unionByName(brands).unionByName(sources).unionByName(cats).unionByName(nutrients)


def build_edges(rows: DataFrame) -> DataFrame:
    src = F.concat(F.lit("Food:"), F.col("food_id"))
    none = F.lit(None).cast("double")
    brand = rows.where(~is_blank(F.col("brands"))).select(
        src.alias("src"), F.concat(F.lit("Brand:"), F.col("brands")).alias("dst"),
        F.lit("MANUFACTURED_BY").alias("type"), none.alias("amount"))
    source = rows.where(F.col("source").isNotNull()).select(
        src.alias("src"), F.concat(F.lit("Source:"), F.col("source")).alias("dst"),
        F.lit("FROM_SOURCE").alias("type"), none.alias("amount"))
    category = rows.where(~is_blank(F.col("category"))).select(
        src.alias("src"), F.concat(F.lit("Category:"), F.col("category")).alias("dst"),
        F.lit("IN_CATEGORY").alias("type"), none.alias("amount"))
    cols = numeric_columns(rows)
    nutrient = (rows.select(src.alias("src"), *[F.col(c).cast("double").alias(c) for c in cols])
                .unpivot(["src"], cols, "nutrient", "amount")
                .where(F.col("amount").isNotNull())
                .select("src", F.concat(F.lit("Nutrient:"), F.col("nutrient")).alias("dst"),
                        F.lit("HAS_NUTRIENT").alias("type"), "amount"))
    return brand.unionByName(source).unionByName(category).unionByName(nutrient)


def graph_root_for(spark: SparkSession, root: str, per_source: int | None = None, total: int | None = None) -> str:
    token = input_fingerprint(spark, root, ("usda_foods", "off_products"))
    sample = "all" if per_source is None else f"sample_{per_source}_{total or 0}"
    return work_dir(spark, "graph", token, sample)


def write_graph(rows: DataFrame, graph_root: str) -> tuple[DataFrame, DataFrame]:
    """Replace the whole graph: vertices partitioned by label, edges by type.

    The graph rows (a keep-first shuffle of the enriched table) are materialized once and
    read by both writes.
    """
    rows = materialize(rows, "graph-rows")
    stored = replace_tables({"vertices": (build_vertices(rows), f"{graph_root}/vertices", ["label"]),
                             "edges": (build_edges(rows), f"{graph_root}/edges", ["type"])})
    vertices, edges = stored["vertices"], stored["edges"]
    return vertices.select(*[c.split()[0] for c in VERTEX_SCHEMA.split(", ")]), edges.select(*EDGE_COLUMNS)


def stored_graph(spark: SparkSession, root: str, per_source: int | None = None,
                 total: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored graph of this input, built from the stored enriched table if needed."""
    groot = graph_root_for(spark, root, per_source, total)
    if current_version_path(spark, f"{groot}/vertices") and current_version_path(spark, f"{groot}/edges"):
        return (read_table(spark, f"{groot}/vertices").select(*[c.split()[0] for c in VERTEX_SCHEMA.split(", ")]),
                read_table(spark, f"{groot}/edges").select(*EDGE_COLUMNS))
    return write_graph(graph_rows(enriched_table(spark, root), per_source, total), groot)


def build_food_graph(spark: SparkSession, root: str, per_source: int | None = None,
                     total: int | None = None) -> DataFrame:
    """Build and store the graph; return its edges."""
    groot = graph_root_for(spark, root, per_source, total)
    _, edges = write_graph(graph_rows(enriched_table(spark, root), per_source, total), groot)
    return edges


def with_dishes(vertices: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices of the graph with its dishes, and the edges that start at a dish.

    ``lines`` are recipe lines without repeats. A dish HAS_INGREDIENT each food of its usable lines, with
    the grams of all of them, and is IN_CATEGORY of its own category, whose vertex is added if it is new.
    """
    dish = F.concat(F.lit("Dish:"), F.col("dish_id").cast("string"))
    foods = vertices.where("label = 'Food'").select(F.col("id").alias("dst"))
    ingredients = (lines.where("grams > 0").select(dish.alias("src"), F.concat(F.lit("Food:"), "food_id").alias("dst"), "grams")
                   .groupBy("src", "dst").agg(F.sum("grams").alias("amount")).join(foods, "dst", "left_semi")
                   .select("src", "dst", F.lit("HAS_INGREDIENT").alias("type"), "amount"))
    category = normalize_text(F.col("dish_category"))
    named = lines.where(~is_blank(F.col("dish_category"))).select("dish_id", category.alias("category")).distinct()
    categories = named.select(dish.alias("src"), F.concat(F.lit("Category:"), "category").alias("dst"),
                              F.lit("IN_CATEGORY").alias("type"), F.lit(None).cast("double").alias("amount"))
    dishes = _vertex(lines.groupBy("dish_id").agg(F.min_by("dish_name", "line_no").alias("dish_name")), "Dish",
                     F.col("dish_id").cast("string"), description=F.col("dish_name"))
    new = _vertex(named.select("category").distinct(), "Category", F.col("category")).join(vertices.select("id"), "id", "left_anti")
    return vertices.unionByName(dishes).unionByName(new), ingredients.unionByName(categories)


def build_recipe_graph(spark: SparkSession, root: str) -> DataFrame:
    """Store the food graph extended by dishes and their ingredients; return the dishes' edges."""
    vertices, edges = stored_graph(spark, root)
    lines = read_raw(spark, root, "recipe_lines", ordered=False).where("dish_id is not null").dropDuplicates()
    all_vertices, dish_edges = with_dishes(vertices, lines)
    target = f"{graph_root_for(spark, root)}/with_dishes"
    stored = replace_tables({"vertices": (all_vertices, f"{target}/vertices", ["label"]),
                             "edges": (edges.unionByName(dish_edges), f"{target}/edges", ["type"])})
    return stored["edges"].where(F.col("src").startswith("Dish:")).select(*EDGE_COLUMNS)


def graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    return stored_graph(spark, root)[0]


def balanced_sample_query(spark: SparkSession, root: str, per_source: int = 50, total: int = 200) -> DataFrame:
    """First rows of each source from the stored enriched table, then the overall cap."""
    return balanced_sample(enriched_table(spark, root), per_source, total).select(*ENRICHED_COLUMNS)


# ---------------------------------------------------------------- queries

def census(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex counts per label and the edge count, in one aggregation over both tables."""
    items = vertices.select(F.col("label").alias("_kind")).unionByName(edges.select(F.lit("_edge").alias("_kind")))
    return items.groupBy().agg(*[F.count_if(F.col("_kind") == kind).cast("long").alias(name) for kind, name in
                                 (("Food", "foods"), ("Category", "categories"), ("Brand", "brands"),
                                  ("Source", "sources"), ("_edge", "relationships"))])


def graph_census(spark: SparkSession, root: str) -> DataFrame:
    return census(*stored_graph(spark, root))


def _food_id(col: str = "src"):
    return F.substring(F.col(col), len("Food:") + 1, 1 << 30)


def _edges(edges: DataFrame, kind: str) -> DataFrame:
    return edges.where(F.col("type") == kind)


def _target_name(edges: DataFrame, kind: str, alias: str) -> DataFrame:
    prefix = {"MANUFACTURED_BY": "Brand:", "FROM_SOURCE": "Source:", "IN_CATEGORY": "Category:"}[kind]
    return _edges(edges, kind).select("src", F.substring(F.col("dst"), len(prefix) + 1, 1 << 30).alias(alias))


def top_protein(vertices: DataFrame, edges: DataFrame, k: int = 50) -> DataFrame:
    top = (_edges(edges, "HAS_NUTRIENT").where(F.col("dst") == "Nutrient:protein_g")
           .select("src", _food_id().alias("food_id"), "amount")
           .orderBy(F.col("amount").desc(), F.col("food_id")).limit(k))
    foods = vertices.where(F.col("label") == "Food").select(F.col("id").alias("src"), "description")
    return (top.join(foods, "src")
            .join(_target_name(edges, "MANUFACTURED_BY", "brand"), "src", "left")
            .join(_target_name(edges, "FROM_SOURCE", "source"), "src", "left")
            .select("food_id", "description", "amount", "brand", "source")
            .orderBy(F.col("amount").desc(), F.col("food_id")))


def graph_top_protein(spark: SparkSession, root: str) -> DataFrame:
    return top_protein(*stored_graph(spark, root))


def high_sodium(vertices: DataFrame, edges: DataFrame, limit: int = 200) -> DataFrame:
    nutrients = (vertices.where((F.col("label") == "Nutrient")
                                & (F.lower(F.col("name")).contains("sodium") | F.lower(F.col("name")).contains("salt")))
                 .select(F.col("id").alias("dst"), F.col("name").alias("nutrient"), "unit"))
    foods = (vertices.where((F.col("label") == "Food") & F.col("food_type").isin("raw", "processed"))
             .select(F.col("id").alias("src"), "description"))
    hits = (_edges(edges, "HAS_NUTRIENT").join(F.broadcast(nutrients), "dst")
            .where(((F.col("unit").isNull() | (F.col("unit") == "mg")) & (F.col("amount") > 20))
                   | ((F.col("unit") == "g") & (F.col("amount") > 0.02))))
    return (hits.join(foods, "src")
            .select(_food_id().alias("food_id"), "description", "nutrient", "unit", "amount")
            .orderBy("food_id", "nutrient").limit(limit))


def graph_high_sodium(spark: SparkSession, root: str) -> DataFrame:
    return high_sodium(*stored_graph(spark, root))


BREAKDOWN_NUTRIENTS = ("energy_kcal", "protein_g", "fat_g", "carbohydrate_g", "sugar_g", "fiber_g", "vitamin_c_mg",
                       "magnesium_mg")


def category_breakdown(vertices: DataFrame, edges: DataFrame, category: str = "fats and oils",
                       limit: int = 200) -> DataFrame:
    in_cat = _edges(edges, "IN_CATEGORY").where(F.col("dst") == F.lit("Category:" + category)).select("src")
    sources = _target_name(edges, "FROM_SOURCE", "source")
    amounts = (_edges(edges, "HAS_NUTRIENT")
               .where(F.col("dst").isin(*["Nutrient:" + n for n in BREAKDOWN_NUTRIENTS]) & (F.col("amount") > 0))
               .select("src", F.substring(F.col("dst"), len("Nutrient:") + 1, 1 << 30).alias("nutrient"), "amount"))
    foods = vertices.where(F.col("label") == "Food").select(F.col("id").alias("src"), "description")
    return (in_cat.join(sources, "src").join(foods, "src").join(amounts, "src")
            .select(F.lit(category).alias("category"), "source", _food_id().alias("food_id"), "description",
                    "nutrient", "amount")
            .orderBy("food_id", "nutrient").limit(limit))


def graph_category_breakdown(spark: SparkSession, root: str, category: str = "fats and oils") -> DataFrame:
    return category_breakdown(*stored_graph(spark, root), category=category)


def source_nutrient_diff(vertices: DataFrame, edges: DataFrame, k: int = 50) -> DataFrame:
    per_source = (_edges(edges, "HAS_NUTRIENT").select("src", "dst", "amount")
                  .join(_target_name(edges, "FROM_SOURCE", "source"), "src")
                  .groupBy("dst").agg(
                      F.avg(F.when(F.col("source") == USDA, F.col("amount"))).alias("_usda"),
                      F.avg(F.when(F.col("source") == OFF, F.col("amount"))).alias("_off")))
    nutrients = vertices.where(F.col("label") == "Nutrient").select(F.col("id").alias("dst"), F.col("name").alias("nutrient"))
    usda = F.coalesce(F.col("_usda"), F.lit(0.0))
    off = F.coalesce(F.col("_off"), F.lit(0.0))
    return (nutrients.join(per_source, "dst", "left")
            .select("nutrient", F.round(usda, 6).alias("avg_usda"), F.round(off, 6).alias("avg_openfoodfacts"),
                    F.round(off - usda, 6).alias("diff"))
            .orderBy(F.abs(F.col("diff")).desc(), F.col("nutrient")).limit(k))


def graph_source_nutrient_diff(spark: SparkSession, root: str) -> DataFrame:
    return source_nutrient_diff(*stored_graph(spark, root))


def foods_with_category(vertices: DataFrame, edges: DataFrame, limit: int = 50) -> DataFrame:
    foods = vertices.where(F.col("label") == "Food").select(F.col("id").alias("src"), "description")
    return (_target_name(edges, "IN_CATEGORY", "category").join(foods, "src")
            .select(_food_id().alias("food_id"), "description", "category")
            .orderBy("food_id").limit(limit))


def graph_foods_with_category(spark: SparkSession, root: str) -> DataFrame:
    return foods_with_category(*stored_graph(spark, root))


def brand_degree(vertices: DataFrame, edges: DataFrame, k: int = 50) -> DataFrame:
    degree = _target_name(edges, "MANUFACTURED_BY", "brand").groupBy("brand").agg(F.count(F.lit(1)).alias("foods"))
    brands = vertices.where(F.col("label") == "Brand").select(F.col("name").alias("brand"))
    return (brands.join(degree, "brand", "left")
            .select("brand", F.coalesce(F.col("foods"), F.lit(0)).cast("long").alias("foods"))
            .orderBy(F.col("foods").desc(), F.col("brand")).limit(k))


def graph_brand_degree(spark: SparkSession, root: str) -> DataFrame:
    return brand_degree(*stored_graph(spark, root))


def food_graph_full_run(spark: SparkSession, root: str, run_ts=None, per_source: int | None = None,
                        total: int | None = None, graph_root: str | None = None) -> DataFrame:
    """Build and store the graph, census, category statistics and cache, and the four validation queries."""
    from nutrispark.plans.analytics import DEFAULT_RUN_TS, category_stats_df, write_category_cache

    run_ts = run_ts or DEFAULT_RUN_TS
    groot = graph_root or graph_root_for(spark, root, per_source, total)
    enriched = enriched_table(spark, root)
    vertices, edges = write_graph(graph_rows(enriched, per_source, total), groot)
    stats = category_stats_df(enriched)
    cache = write_category_cache(stats, f"{groot}/category_cache", run_ts)
    objects = {
        "vertices": vertices,
        "edges": edges,
        "graph_census": census(vertices, edges),
        "category_stats": stats,
        "cache_category_stats": cache,
        "graph_top_protein": top_protein(vertices, edges),
        "graph_high_sodium": high_sodium(vertices, edges),
        "graph_category_breakdown": category_breakdown(vertices, edges),
        "graph_source_nutrient_diff": source_nutrient_diff(vertices, edges),
    }
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("object"), "rows")
             for name, df in objects.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
