"""Models learned from cleaned nutrients with Spark MLlib.

Training and scoring are distributed MLlib stages (vector assembly, scaling, tree
ensembles, k-means); the held-out rule is a deterministic function of the barcode, so the
same input always splits the same way, and every estimator gets a fixed seed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.catalog import CATEGORIES, MEASURE_COLUMNS
from nutrispark.functions.categories import first_mapped_category
from nutrispark.functions.text import strip_ws
from nutrispark.operators.dedup import keep_first
from nutrispark.plans.staging import clean_off_rows, enriched_table
from nutrispark.sources.raw import ORD, read_raw
from nutrispark.sources.store import materialize

GRADES = ("a", "b", "c", "d", "e")
SEED = 7


def held_out(code) -> F.Column:
    """Products whose trimmed barcode ends in 0 or 5 are never used to fit."""
    return F.substring(strip_ws(code), -1, 1).isin("0", "5")


def _features(cols: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")


def _forest(label_values: tuple[str, ...], feature_cols: list[str], trees: int = 30, depth: int = 8) -> Pipeline:
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc",
                            handleInvalid="skip").setStringOrderType("alphabetAsc")
    # Split statistics are built per partition and merged on the driver, up to maxMemoryInMB
    # each; a small bound keeps the merge small (more, cheaper passes over the data instead).
    forest = RandomForestClassifier(featuresCol="features", labelCol="label_idx", numTrees=trees, maxDepth=depth,
                                    maxMemoryInMB=16, seed=SEED, predictionCol="pred_idx")
    return Pipeline(stages=[indexer, _features(feature_cols), forest])


def _predict(model, rows: DataFrame, out_col: str) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(rows.withColumn("label", F.lit(labels[0])))
    back = IndexToString(inputCol="pred_idx", outputCol=out_col, labels=labels)
    return back.transform(scored)


def held_out_accuracy(predictions: DataFrame, label: str, predicted: str) -> DataFrame:
    """Share of held-out labelled rows predicted right, as a one-row table."""
    return (predictions.where(F.col("_held_out") & F.col(label).isNotNull())
            .agg(F.count(F.lit(1)).alias("rows"), F.avg((F.col(label) == F.col(predicted)).cast("double")).alias("accuracy")))


def product_rows(spark: SparkSession, root: str) -> DataFrame:
    """The product rows the cleaner keeps (one per barcode), cleaned, with their raw grade."""
    cleaned = clean_off_rows(read_raw(spark, root, "off_products"), keep=("nutriscore_grade",)).where("food_id is not null")
    kept = keep_first(cleaned.drop("description", "brands", "categories_tags"), ["food_id"])
    return kept.drop(ORD).withColumn("grade", F.lower(strip_ws(F.col("nutriscore_grade")))).drop("nutriscore_grade")


def grade_model_frame(spark: SparkSession, root: str) -> DataFrame:
    rows = product_rows(spark, root)
    # Untranslated categories are open-ended; they share one level so the feature stays small.
    category = F.when(F.col("category").isin(*CATEGORIES), F.col("category")).otherwise(F.lit("other"))
    return rows.select(
        F.col("food_id").alias("code"), *MEASURE_COLUMNS, category.alias("category"),
        F.when(F.col("grade").isin(*GRADES), F.col("grade")).alias("grade"),
        held_out(F.col("food_id")).alias("_held_out"))


def fit_grade_model(frame: DataFrame):
    cat_indexer = StringIndexer(inputCol="category", outputCol="category_idx", handleInvalid="keep")
    train = frame.where(~F.col("_held_out") & F.col("grade").isNotNull()).withColumn("label", F.col("grade"))
    cat_model = cat_indexer.fit(train)
    pipeline = _forest(GRADES, [*MEASURE_COLUMNS, "category_idx"])
    return cat_model, pipeline.fit(cat_model.transform(train))


def predict_nutriscore_grade(spark: SparkSession, root: str, with_accuracy: bool = False):
    """Predicted grade a..e for every kept product (held-out products never used to fit)."""
    frame = materialize(grade_model_frame(spark, root), "products-to-grade")  # fitting reads it many times
    cat_model, model = fit_grade_model(frame)
    scored = _predict(model, cat_model.transform(frame), "predicted_grade")
    out = scored.select("code", "predicted_grade")
    if with_accuracy:
        return out, held_out_accuracy(scored, "grade", "predicted_grade")
    return out


def category_model_frame(spark: SparkSession, root: str) -> DataFrame:
    cleaned = clean_off_rows(read_raw(spark, root, "off_products"))
    rows = cleaned.select("food_id", *MEASURE_COLUMNS, first_mapped_category(F.col("categories_tags")).alias("mapped"), ORD)
    return keep_first(rows, ["food_id"]).select(
        F.col("food_id").alias("code"), *MEASURE_COLUMNS, "mapped", held_out(F.col("food_id")).alias("_held_out"))


def predict_category_from_nutrients(spark: SparkSession, root: str, with_accuracy: bool = False):
    """A vocabulary category for every product, learned from the 17 measures of mapped products."""
    frame = materialize(category_model_frame(spark, root), "products-to-classify")  # fitting reads it many times
    train = frame.where(~F.col("_held_out") & F.col("mapped").isNotNull()).withColumn("label", F.col("mapped"))
    model = _forest(CATEGORIES, list(MEASURE_COLUMNS), trees=30, depth=10).fit(train)
    scored = _predict(model, frame, "predicted_category")
    out = scored.select("code", "predicted_category")
    if with_accuracy:
        return out, held_out_accuracy(scored, "mapped", "predicted_category")
    return out


MACROS = ("energy_kcal", "protein_g", "fat_g", "carbohydrate_g", "sugar_g", "fiber_g")


def kmeans_nutrient_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Every enriched food assigned to one of ``k`` clusters of its standardized macronutrient profile."""
    e = enriched_table(spark, root).drop(ORD).select("source", "food_id", *MACROS)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(MACROS), outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=30),
    ])
    filled = e.na.fill(0.0, list(MACROS))
    model = pipeline.fit(filled)
    return model.transform(filled).select("source", "food_id", F.col("cluster").cast("int"), *MACROS)
