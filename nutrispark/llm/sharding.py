"""Cutting a corpus into equal shards that all have the mixture of the whole.

The shuffled rows of each source are spread evenly over one common order, which is then cut into
equally long pieces. Everything runs as built-in SQL functions. Positions are found from counts of
parts, so no task ranks a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nutrispark.llm.tables import identity, keyed_rows, original_id, read
from nutrispark.sources.store import materialize

SHARDS = 40
SEED = 1
ROW_BYTES = 16  # what a row takes in a shard besides its text
# Parts of each source, and of the common order, that are ranked separately.
PART_BITS = 12


def share(value: Column) -> Column:
    """A 64-bit hash as a number from 0 to below 1."""
    return F.shiftrightunsigned(value, 11) / F.lit(2.0 ** 53)


def ranks_in_sources(rows: DataFrame) -> DataFrame:
    """Adds ``rank``, from 1 in the order of ``_shuffled``, and ``source_rows`` for the row's source."""
    parted = rows.withColumn("part", F.shiftrightunsigned("_shuffled", 64 - PART_BITS).cast("int"))
    source = Window.partitionBy("source")
    counts = parted.groupBy("source", "part").count().select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), F.sum("count").over(source).alias("source_rows"),
        (F.sum("count").over(source.orderBy("part")) - F.col("count")).alias("before"))
    in_part = Window.partitionBy("source", "part").orderBy("_shuffled", "_id", "_tag")
    return (parted.withColumn("in_part", F.row_number().over(in_part))
            .join(counts, F.equal_null("source", "_source") & (F.col("part") == F.col("_part")))
            .withColumn("rank", F.col("before") + F.col("in_part")).drop("_source", "_part", "part", "before", "in_part"))


def shard_places(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``_id, _tag, source, size, text_crc32, shard, slot`` of every row; see ``identity`` for the first two.

    Shards are numbered from 0 and differ by one row at most; slots are numbered from 0 in each.
    A source's n-th of N rows stands at (n - u) / N of the common order, with a number u from 0 to 1
    for each source, so that sources of a few rows don't all meet in the middle.
    Null texts count as empty and rows with a null source as one source. Repeated rows are placed
    one by one. An empty table gives an empty result.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    rows = docs.select(*identity(docs), docs["source"].cast("string").alias("source"),
                       (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = materialize(rows.withColumn("_shuffled", F.xxhash64(F.lit(seed), "_id", "_tag")), "sizes")
    place = (F.col("rank") - share(F.xxhash64(F.lit(seed), "source"))) / F.col("source_rows")
    ranked = materialize(ranks_in_sources(rows).withColumn("place", place).withColumn(
        "part", F.least(F.floor(F.col("place") * 2 ** PART_BITS), F.lit(2 ** PART_BITS - 1)).cast("int")), "ranks")
    everything = Window.partitionBy(F.lit(0))  # one row for each part
    counts = ranked.groupBy("part").count().select(
        "part", F.sum("count").over(everything).alias("rows"),
        (F.sum("count").over(everything.orderBy("part")) - F.col("count")).alias("before"))
    in_part = Window.partitionBy("part").orderBy("place", "source", "_shuffled", "_id", "_tag")
    return (ranked.withColumn("in_part", F.row_number().over(in_part)).join(F.broadcast(counts), "part")
            .withColumn("position", F.col("before") + F.col("in_part") - 1)
            .withColumn("shard", F.expr(f"position * {shards} div rows").cast("int"))
            .withColumn("slot", F.expr(f"position - (cast(shard as long) * rows + {shards - 1}) div {shards}"))
            .select("_id", "_tag", "source", "size", "text_crc32", "shard", "slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED, files: int = SHARDS) -> None:
    """Write whole rows as Parquet into ``path/_shard=<n>/``, in the order of their slots.

    ``files`` is the number of tasks that write; a shard larger than one task's share has several
    files, in order. The folder's name gets more underscores if the rows have a column of that name.
    """
    copy = F.row_number().over(Window.partitionBy("_id", "_tag").orderBy("_id"))
    places = shard_places(docs, shards, seed).withColumn("_copy", copy).select("_id", "_tag", "_copy", "shard", "slot")
    rows = keyed_rows(docs).withColumn("_copy", copy).join(places, ["_id", "_tag", "_copy"])
    folder = "_shard"
    while folder in docs.columns:
        folder = "_" + folder
    (rows.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
     .select("_row.*", F.col("shard").alias(folder)).write.partitionBy(folder).parquet(path))


def sharding(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_places(read(spark, root, "documents")).select(
        original_id(), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
