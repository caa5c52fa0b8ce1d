"""What products and stored snapshots looked like at other times.

The history of a product is the chain of its versions by the time they were made, so an edit that
arrives late splits the span of the version before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrispark.catalog import MEASURE_COLUMNS
from nutrispark.functions.nutrients import off_measure_columns, off_measures, off_nutriment_entries
from nutrispark.plans.edits import versions
from nutrispark.plans.refresh import FIRST_TS, REFRESH_TS, refresh_products, with_reference_foods
from nutrispark.plans.staging import ENRICHED_COLUMNS
from nutrispark.plans.warehouse import read_snapshot, snapshot_label, write_snapshot
from nutrispark.session import published_dir
from nutrispark.sources.raw import read_raw
from nutrispark.sources.store import replace_table

HISTORY_COLUMNS = ["code", "valid_from", "valid_to", "is_current", "name", "brands", "categories_tags", "nutriments", "origin"]
FOOD_KEY = ("source", "food_id")


def product_versions(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of each product with the span in which it was valid (``HISTORY_COLUMNS``).

    Of versions with the same time the one that would win counts. A delete ends the span before it and
    has no row of its own; repeated deliveries of an edit change nothing.
    """
    every = versions(products, edits)
    rest = [c for c in every.columns if c not in ("code", "changed_at")]
    winners = every.groupBy("code", "changed_at").agg(F.max_by(F.struct(*rest), "_key").alias("w")).select("code", "changed_at", "w.*")
    following = F.lead("changed_at").over(Window.partitionBy("code").orderBy("changed_at"))
    spans = winners.withColumn("valid_to", following).where("action is null or action != 'delete'")
    return spans.withColumn("valid_from", F.col("changed_at")).withColumn("is_current", F.col("valid_to").isNull()).select(HISTORY_COLUMNS)


def catalog_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The products as they were at a moment (UTC), one row per barcode."""
    at = F.lit(moment.replace(tzinfo=moment.tzinfo or dt.timezone.utc))
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


def product_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the history table of all products and return it."""
    rows = product_versions(read_raw(spark, root, "off_products"), read_raw(spark, root, "off_edits"))
    return replace_table(rows, path or published_dir(spark, "product_history"))


def reformulations(history: DataFrame) -> DataFrame:
    """``code, nutrient, changed_at, old_value, new_value``: where a stated amount differs from the one stated last.

    Versions that do not state a nutrient are passed over.
    """
    amounts = off_measure_columns(F.col("_m"), False)
    stated = history.withColumn("_m", off_measures(off_nutriment_entries(F.col("nutriments")))).select(
        "code", "valid_from", *[amounts[c].alias(c) for c in MEASURE_COLUMNS])
    values = stated.unpivot(["code", "valid_from"], list(MEASURE_COLUMNS), "nutrient", "new_value").where("new_value is not null")
    last = F.lag("new_value").over(Window.partitionBy("code", "nutrient").orderBy("valid_from"))
    return (values.withColumn("old_value", last).where("old_value != new_value")
            .select("code", "nutrient", F.col("valid_from").alias("changed_at"), "old_value", "new_value"))


def product_reformulations(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the stated nutrients of every product over its history."""
    return reformulations(product_versions(read_raw(spark, root, "off_products"), read_raw(spark, root, "off_edits")))


def compare_snapshots(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``source, food_id, change, changed_columns`` of the foods that two versions do not share unchanged.

    Foods are matched by source and id. Null equals null and NaN equals NaN.
    """
    others = [c for c in ENRICHED_COLUMNS if c not in FOOD_KEY]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(k).alias(f"{name}_{k}") for k in FOOD_KEY], F.struct(*others).alias(name))

    pairs = side(earlier, "a").join(side(later, "b"), F.equal_null("a_source", "b_source") & F.equal_null("a_food_id", "b_food_id"), "full")
    differing = F.array_compact(F.array(*[F.when(~F.equal_null(f"a.{c}", f"b.{c}"), F.lit(c)) for c in others]))
    change = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").otherwise("changed")
    return (pairs.select(*[F.coalesce(f"a_{k}", f"b_{k}").alias(k) for k in FOOD_KEY], change.alias("change"),
                         F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))


def snapshot_diff(spark: SparkSession, root: str, first_ts: dt.datetime = FIRST_TS, later_ts: dt.datetime = REFRESH_TS,
                  snapshots_root: str | None = None) -> DataFrame:
    """Store the enriched table without the edit feed and with it as two snapshots, and compare them by their labels."""
    target = snapshots_root or published_dir(spark, "compared_snapshots")
    products, edits = read_raw(spark, root, "off_products"), read_raw(spark, root, "off_edits")
    for run_ts, feed in ((first_ts, edits.limit(0)), (later_ts, edits)):
        rows = with_reference_foods(spark, root, refresh_products(spark, products, feed, f"{target}/products"))
        write_snapshot(rows.select(*ENRICHED_COLUMNS), target, run_ts)
    return compare_snapshots(*[read_snapshot(spark, target, snapshot_label(ts)) for ts in (first_ts, later_ts)])
