"""Row-level validation of the raw tables and outlier flagging of the enriched table.

Each check is a column expression; a row's reasons are the names of the checks it fails,
in a fixed order (``array_compact`` over ``when`` expressions). "An earlier row has the
same key" is decided against the key's first position (a map-side combined ``min``),
joined back on the key, so no window ever holds a whole key group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.catalog import MEASURE_COLUMNS
from nutrispark.functions.names import parse_whole_json
from nutrispark.functions.text import strip_ws
from nutrispark.plans.edits import normalized_action
from nutrispark.plans.staging import enriched_table, input_fingerprint
from nutrispark.session import work_dir
from nutrispark.sources.raw import ORD, read_raw
from nutrispark.sources.store import replace_table


def reasons(*checks: tuple[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def repeated(df: DataFrame, key: str) -> DataFrame:
    """Adds ``_repeated``: an earlier row (smaller ``_ord``) has the same non-null key."""
    firsts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(ORD).alias("_first"))
    return (df.join(firsts, key, "left")
            .withColumn("_repeated", F.coalesce(F.col(ORD) > F.col("_first"), F.lit(False))))


def ean_check_digit_ok(code: Column, max_len: int = 13) -> Column:
    """The last digit is the EAN/UPC check digit of the others (weights 3, 1, 3, ... from the right).

    For codes of up to ``max_len`` ASCII digits; a fixed sum of digit terms, so it compiles
    to plain generated code.
    """
    n = F.length(code)

    def digit_from_right(i: int) -> Column:  # i = 1 is the digit left of the check digit
        return F.when(n > i, F.substring(code, n - i, 1).cast("int")).otherwise(F.lit(0))

    total = sum(digit_from_right(i) * (3 if i % 2 == 1 else 1) for i in range(1, max_len))
    check = F.substring(code, n, 1).cast("int")
    return ((F.lit(10) - total % 10) % 10) == check


def split_quarantine(df: DataFrame, reasons_col: str, table_path: str | None) -> DataFrame:
    """Store every row with its status and return the failing rows (with reasons).

    One write of a table partitioned by ``status``: the ``quarantine`` partition holds the
    failing rows with their reasons, the ``passing`` partition the rows that go on. Both
    come from a single pass over the checks.
    """
    if not table_path:
        return df.where(F.size(F.col(reasons_col)) > 0)
    status = F.when(F.size(F.col(reasons_col)) > 0, F.lit("quarantine")).otherwise(F.lit("passing"))
    stored = replace_table(df.withColumn("status", status), table_path, ["status"])
    return stored.where(F.col("status") == "quarantine").drop("status")


def _path(spark: SparkSession, root: str, name: str) -> str:
    return work_dir(spark, "quality", input_fingerprint(spark, root, ("usda_foods", "off_products", "off_edits")), name)


def validate_off_products(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    df = repeated(read_raw(spark, root, "off_products"), "code")
    fmt_ok = F.col("code").rlike(r"\A[0-9]{12,13}\z")
    checked = df.withColumn("reasons", reasons(
        ("code_format", ~fmt_ok | F.col("code").isNull()),
        ("code_check_digit", fmt_ok & ~ean_check_digit_ok(F.col("code"))),
        ("code_repeated", F.col("_repeated")),
        ("no_name", ~F.coalesce(F.exists(F.col("product_name"), lambda e: F.length(e["text"]) > 0), F.lit(False))),
        ("no_nutriments", F.coalesce(F.size(F.col("nutriments")) <= 0, F.lit(True))),
        ("bad_amount", F.coalesce(F.exists(F.col("nutriments"),
                                           lambda e: F.isnan(e["per_100g"]) | (e["per_100g"] < 0)), F.lit(False))),
    )).drop("_repeated", "_first")
    failing = split_quarantine(checked, "reasons", _path(spark, root, "off_products") if write else None)
    return failing.select(F.col(ORD).alias("row_index"), "code", "reasons")


def validate_usda_foods(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    df = repeated(read_raw(spark, root, "usda_foods"), "fdc_id")
    energy_units = F.transform(F.filter(F.col("food_nutrients"), lambda e: e["nutrient"]["name"] == "Energy"),
                               lambda e: e["nutrient"]["unit_name"])
    checked = df.withColumn("reasons", reasons(
        ("null_id", F.col("fdc_id").isNull()),
        ("repeated_id", F.col("_repeated")),
        ("no_description", F.coalesce(strip_ws(F.col("description")) == "", F.lit(True))),
        ("no_category", F.col("food_category").isNull() | F.col("food_category.description").isNull()),
        ("no_nutrients", F.coalesce(F.size(F.col("food_nutrients")) <= 0, F.lit(True))),
        ("energy_unit_conflict", F.coalesce(F.array_contains(energy_units, "KCAL")
                                            & F.array_contains(energy_units, "kJ"), F.lit(False))),
    )).drop("_repeated", "_first")
    failing = split_quarantine(checked, "reasons", _path(spark, root, "usda_foods") if write else None)
    return failing.select(F.col(ORD).alias("row_index"), "fdc_id", "reasons")


def validate_off_edits(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    edits = read_raw(spark, root, "off_edits")
    product_codes = read_raw(spark, root, "off_products", ordered=False).select("code").distinct().withColumn(
        "_in_products", F.lit(True))
    create_codes = (edits.where(normalized_action(F.col("action")) == "create").select("code").distinct()
                    .withColumn("_created", F.lit(True)))
    df = (repeated(edits, "edit_id")
          .join(product_codes, "code", "left")
          .join(create_codes, "code", "left"))
    action = normalized_action(F.col("action"))
    in_products = F.coalesce(F.col("_in_products"), F.lit(False))
    created = F.coalesce(F.col("_created"), F.lit(False))
    name = F.col("product_name")
    bad_json = (name.startswith("[") | name.startswith("{")) & parse_whole_json(name).isNull()
    checked = df.withColumn("reasons", reasons(
        ("unknown_action", ~F.coalesce(action.isin("update", "create", "delete"), F.lit(False))),
        ("repeated_delivery", F.col("_repeated")),
        ("create_existing", (action == "create") & in_products),
        ("unknown_code", action.isin("update", "delete") & ~in_products & ~created),
        ("bad_name", F.coalesce(bad_json, F.lit(False))),
    )).drop("_repeated", "_first", "_in_products", "_created")
    failing = split_quarantine(checked, "reasons", _path(spark, root, "off_edits") if write else None)
    return failing.select(F.col(ORD).alias("row_index"), "edit_id", "reasons")


OUTLIER_MEASURES = tuple(sorted(MEASURE_COLUMNS))


def outlier_reasons() -> Column:
    checks = [(f"{c}_negative", F.coalesce(F.col(c) < 0, F.lit(False))) for c in OUTLIER_MEASURES]
    macros = F.col("protein_g") + F.col("fat_g") + F.col("carbohydrate_g") + F.col("fiber_g")
    checks += [
        ("energy_over_900", F.coalesce(F.col("energy_kcal") > 900, F.lit(False))),
        ("macros_over_100", F.coalesce(macros > 100, F.lit(False))),
        ("density_over_100", F.coalesce(F.col("vitamin_density") > 100, F.lit(False))),
    ]
    return reasons(*checks)


def flag_outliers(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Enriched rows with implausible values, with reasons; clean rows go to their own table."""
    e = enriched_table(spark, root).drop(ORD).withColumn("reasons", outlier_reasons())
    base = work_dir(spark, "quality", input_fingerprint(spark, root, ("usda_foods", "off_products")), "outliers")
    return split_quarantine(e, "reasons", base if write else None).select("source", "food_id", "reasons")
