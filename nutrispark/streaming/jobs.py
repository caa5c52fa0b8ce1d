"""Structured Streaming versions of the product and edit jobs.

Every stream keeps its progress in a checkpoint folder under the shared checkpoint root
and writes each micro-batch idempotently: a batch's output goes to its own
``batch_id=<n>`` partition (dynamic partition overwrite), so a batch replayed after a
restart replaces exactly what its first attempt wrote. Files arrive in any order; where the first
record counts, it is the first by file name and position, as in the batch jobs. The folder of a
stream depends on its name and its source alone, so a stream resumes after new files and new releases.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.functions.rounding import exact_units, half_even_quotient
from nutrispark.operators.dedup import keep_first, rows_at
from nutrispark.plans.edits import APPLY_COLUMNS, latest_versions, normalized_action, versions
from nutrispark.plans.staging import OFF_COLUMNS, clean_off_rows, enrich
from nutrispark.session import published_dir
from nutrispark.sources.raw import (
    OFF_EDITS_SCHEMA, OFF_PRODUCTS_SCHEMA, ORD, raw_path, read_raw, stored_schema, with_declared_names)
from nutrispark.sources.store import discard, is_folder, materialize, path_exists, unsorted_partitions

DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
BATCH_BYTES = 1 << 30

# Place of a row in its table: file, then position in the file.
PLACE = "_place"


def _stream_root(spark: SparkSession, root: str, name: str) -> str:
    source = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return published_dir(spark, "streams", source, name)


def _source(spark: SparkSession, root: str, table: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over exactly the table that the batch jobs read: a folder of part files, or one file.

    New part files of a folder are picked up as they land. A file source needs a folder, so a table
    that is one file is picked out of ``root`` by its full name. A batch has ``BATCH_BYTES`` of files, or
    ``max_files_per_trigger`` files if given: each batch looks up its keys in the state, so a batch for
    every small file would read the whole state as often as there are files.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    stream = spark.readStream.schema(schema).option(*limit)
    path = raw_path(root, table)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def _file_stream(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    stream = _source(spark, root, table, stored_schema(spark, root, table), max_files_per_trigger)
    return with_declared_names(stream.withColumn("_row_index", F.col("_metadata.row_index")).withColumn(
        "_file", F.col("_metadata.file_path")))


# Order within a batch: the file in the high bits, then the row within the file (32 bits). Batches need no
# order among each other: rows of earlier batches are found by their keys, and edits by their time.
_FILE_SHIFT = 1 << 32


def _ordered_batch(batch: DataFrame) -> DataFrame:
    """Order within the batch, by file and row position."""
    files = sorted(r[0] for r in batch.select("_file").distinct().collect())  # a row per file
    ranks = batch.sparkSession.createDataFrame(list(enumerate(files)), "_rank bigint, _file string")
    return (batch.join(F.broadcast(ranks), "_file")
            .withColumn(ORD, F.col("_rank") * F.lit(_FILE_SHIFT) + F.col("_row_index")).drop("_file", "_rank", "_row_index"))


def _write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: tuple[str, ...] = ()) -> None:
    if extra_partitions:  # else each task would write a file to each of them
        df = df.repartition(*extra_partitions)
    with unsorted_partitions(df.sparkSession):
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", *extra_partitions).parquet(path))


STATE_BUCKETS = 64


def _bucket(code) -> F.Column:
    return F.pmod(F.xxhash64(code), F.lit(STATE_BUCKETS)).cast("int")


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- products

def _product_files(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """The records of the files in ``batch(_file)``.

    A batch that a stream hands over is read with all its columns whenever it is used; files read by name
    give only the columns that a step needs.
    """
    files = sorted(unquote(r[0]) for r in batch.distinct().collect())  # a row per file
    rows = spark.read.schema(stored_schema(spark, root, "off_products")).parquet(*files or [raw_path(root, "off_products")])
    placed = rows.withColumn("_row_index", F.col("_metadata.row_index")).withColumn("_file", F.col("_metadata.file_path"))
    return with_declared_names(placed if files else placed.limit(0))


def clean_product_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """The batch's first record of each code, cleaned, unless an earlier batch brought one that stands before it.

    Which records count is found from codes and places alone, so no record is shuffled.
    """
    rows = _ordered_batch(batch.withColumn(PLACE, F.struct("_file", "_row_index")))
    earlier = _earlier_batches(spark, table, batch_id)
    if earlier is None:
        firsts = rows.groupBy("code").agg(F.min(ORD).alias(ORD))
    else:
        seen = earlier.groupBy(F.col("food_id").alias("code")).agg(F.min(PLACE).alias("_seen"))
        firsts = (keep_first(rows.select("code", PLACE, ORD), ["code"]).join(seen, "code", "left")
                  .where(F.col("_seen").isNull() | (F.col(PLACE) < F.col("_seen"))))
    return clean_off_rows(rows_at(rows, firsts.select(ORD)).drop(ORD), keep=(PLACE,))


def first_records(rows: DataFrame) -> DataFrame:
    """The rows that count: a record replaces those of its code that stand after it, whenever they arrived."""
    return keep_first(rows, ["food_id"], PLACE)


def stream_clean_products(spark: SparkSession, root: str, stream_root: str | None = None,
                          max_files_per_trigger: int | None = None, on_batch=None) -> str:
    """Run the product cleaning stream to the end of the available input; returns the staged table path.

    ``on_batch(new, replaced, batch_id)`` gets the rows that each batch adds and those that they replace.
    """
    base = stream_root or _stream_root(spark, root, "clean_off_products")
    table = f"{base}/table"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(clean_product_batch(spark, _product_files(spark, root, batch), batch_id, table), table, batch_id)
        if on_batch is not None:
            stored = spark.read.parquet(table)
            new = stored.where(F.col("batch_id") == batch_id)
            earlier = stored.where(F.col("batch_id") < batch_id)
            # Mostly few codes: stored by themselves, they are known to be few, and the table is not shuffled to find them.
            again = materialize(new.select("food_id").join(earlier.select("food_id"), "food_id", "left_semi"), "replaced-codes")
            on_batch(new, first_records(earlier.join(again, "food_id", "left_semi")), batch_id)
            discard(again)

    spark.read.schema(OFF_PRODUCTS_SCHEMA).parquet(raw_path(root, "off_products"))
    stream = _source(spark, root, "off_products", OFF_PRODUCTS_SCHEMA, max_files_per_trigger).select(F.col("_metadata.file_path").alias("_file"))
    _run(stream.writeStream.foreachBatch(handle), f"{base}/checkpoint")
    return table


def stream_clean_off_products(spark: SparkSession, root: str, stream_root: str | None = None) -> DataFrame:
    table = stream_clean_products(spark, root, stream_root)
    return first_records(spark.read.parquet(table)).select(*OFF_COLUMNS)


def stream_category_stats(spark: SparkSession, root: str, stream_root: str | None = None,
                          run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per-category product statistics kept up to date from the cleaning stream.

    Each batch adds its new rows' counts and exact sums (integer units, so the result does
    not depend on how rows fall into batches) to the running totals, takes off those of rows that
    they replace, and stores the result as that batch's snapshot (replayable), then refreshes the
    key-value table.
    """
    from nutrispark.plans.analytics import write_category_cache

    base = stream_root or _stream_root(spark, root, "category_stats")
    sums_path = f"{base}/sums"

    def stats_from(sums: DataFrame) -> DataFrame:
        return sums.select("category", F.col("n").alias("count"),
                           half_even_quotient(F.col("s_energy"), F.col("n_energy"), 2).alias("avg_energy_kcal"),
                           half_even_quotient(F.col("s_protein"), F.col("n_protein"), 2).alias("avg_protein_g"),
                           half_even_quotient(F.col("s_density"), F.col("n_density"), 4).alias("avg_vitamin_density"))

    def totals(rows: DataFrame, sign: int) -> DataFrame:
        enriched = enrich(_empty_usda(spark), rows.withColumn(ORD, F.lit(0).cast("long"))).where(F.col("category").isNotNull())
        return enriched.groupBy("category").agg(
            (sign * F.count(F.lit(1))).alias("n"),
            *[(sign * total).alias(name) for short, column in (("energy", "energy_kcal"), ("protein", "protein_g"), ("density", "vitamin_density"))
              for name, total in ((f"s_{short}", F.sum(exact_units(F.col(column)))), (f"n_{short}", F.count(column)))])

    def update(new: DataFrame, replaced: DataFrame, batch_id: int) -> None:
        batch_sums = totals(new, 1).unionByName(totals(replaced, -1))
        earlier = _earlier_batches(spark, sums_path, batch_id)
        if earlier is not None and not earlier.isEmpty():
            last = earlier.agg(F.max("batch_id")).first()[0]
            batch_sums = earlier.where(F.col("batch_id") == last).drop("batch_id").unionByName(batch_sums)
        combined = batch_sums.groupBy("category").agg(*[F.sum(c).alias(c) for c in batch_sums.columns if c != "category"]).where("n > 0")
        _write_batch(combined, sums_path, batch_id)
        latest = spark.read.parquet(sums_path).where(F.col("batch_id") == batch_id).drop("batch_id")
        write_category_cache(stats_from(latest), f"{base}/cache", run_ts)

    stream_clean_products(spark, root, f"{base}/clean", on_batch=update)
    sums = spark.read.parquet(sums_path)
    last = sums.agg(F.max("batch_id")).first()[0]
    return stats_from(sums.where(F.col("batch_id") == last).drop("batch_id"))


def _empty_usda(spark: SparkSession) -> DataFrame:
    from nutrispark.catalog import USDA_MEASURES
    cols = ", ".join(["source string", "food_id bigint", "description string", "category string",
                      *[f"{m.column} double" for m in USDA_MEASURES], f"{ORD} bigint"])
    return spark.createDataFrame([], cols)


# ---------------------------------------------------------------- edits

def stream_apply_off_edits(spark: SparkSession, root: str, stream_root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the edit feed to the product table as a stream of upserts.

    The state table holds, per barcode, its winning version (deletes as tombstones so an
    older edit arriving later cannot bring a product back), as merge-on-read partitions: a
    batch writes only the new versions of the barcodes it touches, partitioned by batch and
    by a hash bucket of the barcode, and reads back only the buckets it touches (partition
    pruning). Taking the latest version is idempotent, so replays and repeated deliveries
    change nothing.
    """
    base = stream_root or _stream_root(spark, root, "apply_off_edits")
    state = f"{base}/state"
    products = read_raw(spark, root, "off_products")
    empty_edits = spark.createDataFrame([], OFF_EDITS_SCHEMA).withColumn(ORD, F.lit(0).cast("long"))
    if not path_exists(spark, f"{state}/_SUCCESS"):  # a first load that was stopped midway is written again
        initial = latest_versions(versions(products, empty_edits)).withColumn("_bucket", _bucket(F.col("code")))
        _write_batch(initial, state, -1, ("_bucket",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        edits = _ordered_batch(batch)
        touched = edits.select("code").distinct().withColumn("_bucket", _bucket(F.col("code")))
        buckets = [r[0] for r in touched.select("_bucket").distinct().collect()]  # at most STATE_BUCKETS values
        current = (spark.read.parquet(state)
                   .where((F.col("batch_id") < batch_id) & F.col("_bucket").isin(buckets))
                   .drop("batch_id")
                   .join(touched, ["code", "_bucket"], "left_semi")
                   .drop("_bucket"))
        incoming = versions(products.limit(0), edits)
        merged = latest_versions(current.unionByName(incoming)).withColumn("_bucket", _bucket(F.col("code")))
        _write_batch(merged, state, batch_id, ("_bucket",))

    stream = _file_stream(spark, root, "off_edits", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(handle), f"{base}/checkpoint")
    final = latest_versions(spark.read.parquet(state).drop("batch_id", "_bucket"))
    return final.where(F.col("action").isNull() | (F.col("action") != "delete")).select(*APPLY_COLUMNS)


def stream_daily_edit_counts(spark: SparkSession, root: str, stream_root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct edits per UTC day and action, kept by Structured Streaming state.

    ``dropDuplicates(edit_id)`` drops repeated deliveries across batches; the aggregation
    runs in complete mode, so a late edit updates the count of its own (past) day. Each
    batch's full result is stored as that batch's snapshot.
    """
    base = stream_root or _stream_root(spark, root, "daily_edit_counts")
    table = f"{base}/counts"
    spark.read.schema(OFF_EDITS_SCHEMA).parquet(raw_path(root, "off_edits"))
    edits = _source(spark, root, "off_edits", OFF_EDITS_SCHEMA, max_files_per_trigger)
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("edited_at")) / F.lit(86_400_000_000)).cast("int"))
    counts = (edits.select("edit_id", utc_day.alias("day"),
                           normalized_action(F.col("action")).alias("action"))
              .dropDuplicates(["edit_id"])
              .groupBy("day", "action").agg(F.count(F.lit(1)).alias("edits")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table, batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(handle), f"{base}/checkpoint")
    stored = spark.read.parquet(table)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == last).select("day", "action", "edits")
