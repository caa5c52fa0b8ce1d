"""Raw input tables: declared schemas, scans that carry file order, landing and manifest.

Several rules of the pipeline depend on the order of rows in the source files ("keep the
first record per barcode", "the first N rows"). Spark has no row order, so every raw scan
adds ``_ord``: a long that increases with the row's position in the input. It is built
from the file's rank among the table's files (sorted by path) and the Parquet row index,
``_ord = file_rank * 2**40 + row_index``, and needs no shuffle or global sort.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutrispark.sources.store import list_children, materialize, replace_table

# Functions of this module run inside Python workers; ship them by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORD = "_ord"
FILE_RANK_SHIFT = 1 << 40

NUTRIMENT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("per_100g", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])
NUTRIMENTS = T.ArrayType(NUTRIMENT)

USDA_FOODS_SCHEMA = T.StructType([
    T.StructField("fdc_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("food_category", T.StructType([T.StructField("description", T.StringType())])),
    T.StructField("food_nutrients", T.ArrayType(T.StructType([
        T.StructField("nutrient", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("unit_name", T.StringType()),
        ])),
        T.StructField("amount", T.DoubleType()),
    ]))),
    T.StructField("publication_date", T.DateType()),
])

OFF_PRODUCTS_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("product_name", T.ArrayType(T.StructType([
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]))),
    T.StructField("brands", T.StringType()),
    T.StructField("categories_tags", T.ArrayType(T.StringType())),
    T.StructField("main_category", T.StringType()),
    T.StructField("nutriments", NUTRIMENTS),
    T.StructField("energy_kcal_100g", T.DoubleType()),
    T.StructField("proteins_100g", T.DoubleType()),
    T.StructField("fat_100g", T.DoubleType()),
    T.StructField("carbohydrates_100g", T.DoubleType()),
    T.StructField("sugars_100g", T.DoubleType()),
    T.StructField("fiber_100g", T.DoubleType()),
    T.StructField("salt_100g", T.DoubleType()),
    T.StructField("sodium_100g", T.DoubleType()),
    T.StructField("nutrition_score_fr_100g", T.DoubleType()),
    T.StructField("nutriscore_grade", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
])

OFF_EDITS_SCHEMA = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("edited_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brands", T.StringType()),
    T.StructField("categories_tags", T.ArrayType(T.StringType())),
    T.StructField("nutriments", NUTRIMENTS),
])

RECIPE_LINES_SCHEMA = T.StructType([
    T.StructField("dish_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("dish_name", T.StringType()),
    T.StructField("dish_category", T.StringType()),
    T.StructField("food_id", T.StringType()),
    T.StructField("grams", T.DoubleType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "usda_foods": USDA_FOODS_SCHEMA,
    "off_products": OFF_PRODUCTS_SCHEMA,
    "off_edits": OFF_EDITS_SCHEMA,
    "recipe_lines": RECIPE_LINES_SCHEMA,
}


def raw_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def with_file_order(df: DataFrame, col: str = ORD) -> DataFrame:
    """Add a long column that increases with the row's position in the (sorted) input files.

    A single-file input needs only the Parquet row index. For several files the file rank
    comes from the table's file listing, a driver-side list Spark already holds for the
    scan; it is joined back as a broadcast of one row per file.
    """
    files = df.inputFiles()
    row_index = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.withColumn(col, row_index)
    paths = sorted(r[0] for r in df.select(F.col("_metadata.file_path")).distinct().collect())
    ranks = df.sparkSession.createDataFrame(
        list(enumerate(paths)), T.StructType([
            T.StructField("_file_rank", T.LongType()), T.StructField("_file_path", T.StringType()),
        ]))
    return (df.withColumn("_file_path", F.col("_metadata.file_path")).withColumn("_row_index", row_index)
            .join(F.broadcast(ranks), "_file_path")
            .withColumn(col, F.col("_file_rank") * F.lit(FILE_RANK_SHIFT) + F.col("_row_index"))
            .drop("_file_path", "_file_rank", "_row_index"))


def stored_schema(spark: SparkSession, root: str, table: str) -> T.StructType:
    """The declared schema with the amount field of ``nutriments`` named as in the files.

    Exports call the amount per 100 g either ``per_100g`` or ``100g``. Spark would read a field
    that the files lack as null, so a table with neither fails here.
    """
    declared = RAW_SCHEMAS[table]
    if "nutriments" not in declared.names:
        return declared
    stored = spark.read.parquet(raw_path(root, table)).schema
    amounts = stored["nutriments"].dataType.elementType.names if "nutriments" in stored.names else []
    if "per_100g" in amounts:
        return declared
    if "100g" not in amounts:
        raise ValueError(f"{raw_path(root, table)}: nutriments has neither per_100g nor 100g")
    entry = T.StructType([T.StructField("100g" if f.name == "per_100g" else f.name, f.dataType) for f in NUTRIMENT])
    return T.StructType([T.StructField(f.name, T.ArrayType(entry)) if f.name == "nutriments" else f for f in declared])


def with_declared_names(df: DataFrame) -> DataFrame:
    """Rows read with ``stored_schema``, with the declared field names."""
    if "nutriments" not in df.columns or df.schema["nutriments"].dataType == NUTRIMENTS:
        return df
    return df.withColumn("nutriments", F.col("nutriments").cast(NUTRIMENTS))


def read_raw(spark: SparkSession, root: str, table: str, ordered: bool = True) -> DataFrame:
    """Scan a raw table with its declared schema; a missing file fails the read."""
    df = spark.read.schema(stored_schema(spark, root, table)).parquet(raw_path(root, table))
    return with_declared_names(with_file_order(df) if ordered else df)


def land_raw_sources(spark: SparkSession, root: str, landing_root: str) -> DataFrame:
    """Copy the four raw tables into ``landing_root`` with their file order, one committed version each.

    Returns one row per table with the number of rows landed. Every input must exist; a
    missing one fails the job before anything is written.
    """
    frames = {table: read_raw(spark, root, table) for table in RAW_SCHEMAS}
    counts = []
    for table, df in frames.items():
        landed = replace_table(df, f"{landing_root.rstrip('/')}/{table}")
        counts.append(landed.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "rows"))
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result


def ingest_manifest(spark: SparkSession, root: str, tables: tuple[str, ...] = tuple(RAW_SCHEMAS)) -> DataFrame:
    """One row per raw Parquet file with its size and SHA-256.

    Files are listed by the ``binaryFile`` source without reading their content; each file
    is then hashed by one task that streams it in chunks through Arrow's file system layer,
    so files of any size (beyond the 2 GB ``binaryFile`` content limit) are covered and the
    work spreads over the cluster.
    """
    paths = []
    for table in tables:
        path = raw_path(root, table)
        if not list_children(spark, path) and not _is_file(spark, path):
            raise FileNotFoundError(path)
        paths.append(path)
    listing = (spark.read.format("binaryFile").load(paths)
               .select(F.col("path"), F.col("length").alias("bytes")))
    # Spread the files over the shuffle partitions (AQE coalesces them when there are few).
    return listing.repartition("path").mapInPandas(_hash_files, "file string, bytes bigint, sha256 string")


def _is_file(spark: SparkSession, path: str) -> bool:
    from nutrispark.sources.store import path_exists
    return path_exists(spark, path)


def _hash_files(batches):
    import hashlib
    import posixpath
    import re
    from urllib.parse import urlparse

    import pandas as pd
    from pyarrow import fs as pafs

    for batch in batches:
        out = []
        for path, size in zip(batch["path"], batch["bytes"]):
            parsed = urlparse(path)
            if parsed.scheme in ("", "file"):
                filesystem, inner = pafs.LocalFileSystem(), parsed.path
            else:
                filesystem, inner = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))  # Hadoop's names of S3
            digest = hashlib.sha256()
            with filesystem.open_input_stream(inner) as stream:
                while True:
                    chunk = stream.read(8 << 20)
                    if not chunk:
                        break
                    digest.update(chunk)
            out.append((posixpath.basename(parsed.path), int(size), digest.hexdigest()))
        yield pd.DataFrame(out, columns=["file", "bytes", "sha256"])


# The reference-food JSON document: one object holding the food array, camel-case fields.
USDA_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("FoundationFoods", T.ArrayType(T.StructType([
        T.StructField("fdcId", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("foodCategory", T.StructType([T.StructField("description", T.StringType())])),
        T.StructField("foodNutrients", T.ArrayType(T.StructType([
            T.StructField("nutrient", T.StructType([
                T.StructField("name", T.StringType()),
                T.StructField("unitName", T.StringType()),
            ])),
            T.StructField("amount", T.DoubleType()),
        ]))),
        T.StructField("publicationDate", T.StringType()),
    ]))),
])


_FOODS = USDA_DOCUMENT_SCHEMA["FoundationFoods"].dataType


def _foods_of_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """``_file, _at, foods`` of documents with one food a line; None if a document is laid out otherwise.

    Such a document has the line ``{"FoundationFoods": [``, then a line for each food, and ``]}`` as its last line. Spark
    reads its parts in many tasks, and no task holds more than some of the foods at once.
    """
    lines = spark.read.text(path).select(
        F.regexp_replace("value", r"^\s+|[\s,]+$", "").alias("line"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_row")).where("line != ''")
    whole = F.col("line").startswith("{") & F.col("line").endswith("}")
    opening, closing = F.col("line").rlike(r'^\{\s*"FoundationFoods"\s*:\s*\[$'), F.col("line").rlike(r"^\]\s*\}$")
    form = lines.groupBy("_file").agg(F.count_if(opening).alias("opening"), F.count_if(closing).alias("closing"),
                                      F.count_if(~whole).alias("others"))
    if not form.where("opening != 1 or closing != 1 or others != 2").isEmpty():
        return None
    foods = materialize(lines.where(whole).withColumn("foods", F.from_json(F.concat(F.lit("["), "line", F.lit("]")), _FOODS))
                        .drop("line"), "document-foods")
    if not foods.where("foods is null or size(foods) != 1").isEmpty():
        return None
    # Rows are numbered per task, which can read several parts of files: a line's place is the start of its
    # part plus its number there, as every line before it takes more than one byte.
    firsts = foods.groupBy("_file", "_start").agg(F.min("_row").alias("_first"))  # a row per part
    return foods.join(F.broadcast(firsts), ["_file", "_start"]).select(
        "_file", (F.col("_start") + F.col("_row") - F.col("_first")).alias("_at"), "foods")


def read_usda_document(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Reference foods from the JSON document form: one row per element of ``FoundationFoods``.

    The rows have the columns of the ``usda_foods`` table plus ``_ord`` (document rank and place in the
    array). A document with one food a line is read in parts. Any other is parsed by one task, which
    holds all of it, so the rows are redistributed over ``partitions`` tasks (default: the session's shuffle
    partitions) right after the array is exploded.
    """
    doc = _foods_of_lines(spark, path)
    by_line = doc is not None
    if not by_line:
        doc = (spark.read.schema(USDA_DOCUMENT_SCHEMA).option("multiLine", True).json(path)
               .select(F.col("_metadata.file_path").alias("_file"), F.lit(0).alias("_at"), F.col("FoundationFoods").alias("foods")))
    files = sorted(r[0] for r in doc.select("_file").distinct().collect())
    rank = F.lit(0)
    for i, f in enumerate(files):
        rank = F.when(F.col("_file") == f, F.lit(i)).otherwise(rank)
    foods = doc.select(rank.alias("_rank"), "_at", F.posexplode("foods").alias("_pos", "f"))
    rows = foods.select(
        F.col("f.fdcId").alias("fdc_id"),
        F.col("f.description").alias("description"),
        F.col("f.foodCategory").alias("food_category"),
        F.transform(F.col("f.foodNutrients"), lambda e: F.struct(
            F.struct(e["nutrient"]["name"].alias("name"), e["nutrient"]["unitName"].alias("unit_name")).alias("nutrient"),
            e["amount"].alias("amount"))).alias("food_nutrients"),
        F.to_date(F.coalesce(F.try_to_timestamp(F.col("f.publicationDate"), F.lit("M/d/yyyy")),
                             F.try_to_timestamp(F.col("f.publicationDate"), F.lit("yyyy-MM-dd")))).alias("publication_date"),
        (F.col("_rank").cast("long") * F.lit(FILE_RANK_SHIFT) + F.col("_at") + F.col("_pos")).alias(ORD),
    )
    if by_line and partitions is None:
        return rows
    return rows.repartition(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))


def land_usda_document(spark: SparkSession, json_path: str, raw_root: str) -> DataFrame:
    """Convert the JSON document into the ``usda_foods`` raw table (Parquet, file order kept)."""
    rows = read_usda_document(spark, json_path).orderBy(ORD).drop(ORD)
    out = raw_path(raw_root, "usda_foods")
    rows.coalesce(1).write.mode("errorifexists").parquet(out)
    return spark.read.schema(USDA_FOODS_SCHEMA).parquet(out)
