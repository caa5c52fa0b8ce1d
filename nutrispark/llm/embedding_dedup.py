"""Near-duplicate vectors: Euclidean p-stable hashing followed by exact cosine checks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.llm.hashing import mixed
from nutrispark.llm.tables import map_batches, read
from nutrispark.operators.components import connected_components
from nutrispark.sources.store import materialize

COSINE = 0.95
# At the threshold two unit vectors are 0.32 apart and share a bucket of one table with probability 0.26,
# so 16 tables find 99 % of such pairs and more of closer ones; unrelated vectors share one in 1,000 buckets.
TABLES, PROJECTIONS, WIDTH = 16, 10, 2.0
BLOCK = 1500


def bucket_keys(unit: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """One 64-bit bucket key per vector and table: the quantised random projections, hashed."""
    n, size = unit.shape
    random = np.random.RandomState(size)
    directions, shifts = random.standard_normal((size, tables * projections)), random.uniform(0, width, tables * projections)
    cells = np.floor((unit @ directions + shifts) / width).astype(np.int64).view(np.uint64).reshape(n, tables, projections)
    keys = np.full((n, tables), size, np.uint64)
    for i in range(projections):
        keys = mixed(keys * np.uint64(31) + cells[:, :, i])
    return keys.view(np.int64)


def local_groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row reachable from it."""
    label = np.arange(len(linked))
    rows, columns = np.nonzero(linked)
    while len(rows):
        low = label.copy()
        np.minimum.at(low, rows, label[columns])
        low = low[low]
        if (low == label).all():
            break
        label = low
    return label


def usable_vector(vector: Column) -> Column:
    """The vector as doubles, or null if it is empty or zero or holds null or non-finite components."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & F.exists(values, lambda x: x != 0), F.transform(values, lambda x: x + 0.0))


def bucketed(kinds: DataFrame, tables: int, projections: int, width: float) -> DataFrame:
    """Each vector once per table: ``table, bucket, kind, copies, unit, keys``; ``keys`` are its buckets of all tables."""

    def run(batch: pa.RecordBatch):
        vectors = batch.column("embedding").to_pylist()
        sizes = np.array([len(v) for v in vectors])
        for size in np.unique(sizes):
            here = np.flatnonzero(sizes == size)
            x = np.array([vectors[i] for i in here], np.float64)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
            keys = bucket_keys(x, tables, projections, width)
            picked = pa.array(here)
            for table in range(tables):
                yield {"table": np.full(len(here), table), "bucket": keys[:, table], "kind": batch.column("kind").take(picked),
                       "copies": batch.column("copies").take(picked), "unit": [v.tobytes() for v in x],
                       "keys": [k.tobytes() for k in keys]}

    return map_batches(kinds, run, "table int, bucket bigint, kind bigint, copies bigint, unit binary, keys binary")


def in_blocks(rows: DataFrame, block: int) -> DataFrame:
    """Split buckets of more than ``block`` vectors: each pair of blocks becomes a group of its own (``i``, ``j``)."""
    sizes = rows.groupBy("table", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    return (rows.join(sizes, ["table", "bucket"])
            .withColumn("blocks", F.ceil(F.col("size") / block).cast("int"))
            .withColumn("own", F.pmod(F.col("kind"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .select("table", "bucket", "i", "j", "own", "kind", "copies", "unit", "keys"))


def linked_pairs(blocks: DataFrame, cosine: float) -> DataFrame:
    """``kind, links, root`` per vector and group: the copies it links with, and a vector connected with it.

    A pair counts in the first table in which it shares a bucket, so links are counted once.
    """

    def compare(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        table, i, j = key[0].as_py(), key[2].as_py(), key[3].as_py()
        unit = np.array([np.frombuffer(v) for v in group.column("unit").to_pylist()])
        keys = np.array([np.frombuffer(v, np.int64) for v in group.column("keys").to_pylist()])
        own, copies = group.column("own").to_numpy(), group.column("copies").to_numpy()
        kind = group.column("kind").to_numpy()
        linked = unit @ unit.T >= cosine
        np.fill_diagonal(linked, False)
        if i != j:
            linked &= own[:, None] != own[None, :]
        for earlier in range(table):
            linked &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
        links = linked @ copies
        found = links > 0
        return pa.table({"kind": kind[found], "links": links[found].astype(np.int64), "root": kind[local_groups(linked)][found]})

    return blocks.groupBy("table", "bucket", "i", "j").applyInArrow(compare, "kind bigint, links bigint, root bigint")


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, tables: int = TABLES, projections: int = PROJECTIONS,
                    width: float = WIDTH, block: int = BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors that are null, empty or zero, or that hold null or non-finite components, are linked
    with nothing, and so are vectors of different lengths. Equal vectors are compared once and
    count as linked. A null id stays null and names a component only if no other member has an id.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), usable_vector(F.col("embedding")).alias("embedding"))
    rows = rows.withColumn("kind", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    kinds = materialize(rows.where("kind is not null").groupBy("kind").agg(
        F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vectors")
    found = materialize(linked_pairs(in_blocks(materialize(bucketed(kinds, tables, projections, width), "buckets"), block), cosine), "links")
    groups = connected_components(None, found.select(F.col("kind").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("kind").agg(F.sum("links").alias("links"))
    kinds = (kinds.select("kind", "copies").join(links, "kind", "left")
             .join(groups.withColumnRenamed("id", "kind"), "kind", "left")
             .select("kind", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "kind").alias("group")))
    out = rows.select("vec_id", "kind").join(kinds, "kind", "left")
    names = out.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("name"))
    out = out.join(names, "group", "left").withColumn("component_id", F.coalesce("name", "vec_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                      F.equal_null("vec_id", "component_id").alias("kept"))


def embedding_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and verdict of every vector."""
    return similar_vectors(read(spark, root, "embeddings"))
