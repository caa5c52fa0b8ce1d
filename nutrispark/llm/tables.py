"""Reading the text tables, row identities, and small helpers shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NO_ID = -(2 ** 63)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def identity(docs: DataFrame) -> list[Column]:
    """The columns ``_id`` and ``_tag``; see ``keyed_texts``."""
    return [F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("_id"),
            F.hash(docs["text"].cast("string")).alias("_tag")]


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``_id``, ``_tag`` and the whole row as the struct ``_row``, so that no column name can clash."""
    return docs.select(*identity(docs), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``_id``, ``_tag`` and ``text`` of every document.

    The pair (``_id``, ``_tag``) identifies a document by id and content, so rows that share an id
    but not a text stay apart, and rows repeated in full share one result. A null id is kept as
    the smallest long. Other columns are left out, so their names cannot clash.
    """
    return docs.select(*identity(docs), docs["text"].cast("string").alias("text"))


def original_id(column: str = "_id"):
    """The document id again, with null for documents that had none."""
    return F.when(F.col(column) != NO_ID, F.col(column)).alias("doc_id")


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[dict]], schema: str | StructType) -> DataFrame:
    """Apply ``function`` to each Arrow batch; it yields dicts of equally long columns in ``schema``'s order."""
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in function(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def slices_by_size(sizes: list[int], limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most; a larger item stands alone."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def slices_of_texts(batch: pa.RecordBatch, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose column ``text`` has ``limit`` bytes at most; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
    for part in slices_by_size(sizes, limit):
        yield batch.slice(part.start, part.stop - part.start)


def hashed_counts(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int) -> np.ndarray:
    """Count the 64-bit values that ``hashes`` yields for each batch in 2**bits cells, by their highest bits.

    Each task counts its own rows, up to 255 a cell, and hands on slices of the cells, which are summed
    per slice. The result has a fixed size whatever the input, so it can be broadcast.
    """
    part_bits = min(bits, 14)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(2 ** bits, np.uint32)
        for batch in batches:
            for values in hashes(batch):
                np.add.at(cells, (values >> np.uint64(64 - bits)).astype(np.int64), 1)
        parts = [(i, part) for i, part in enumerate(np.minimum(cells, 255).astype(np.uint8).reshape(-1, 2 ** part_bits)) if part.any()]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()),
                                              pa.array([p.tobytes() for _, p in parts], pa.binary())], ["part", "cells"])

    def total(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        cells = np.zeros(2 ** part_bits, np.uint64)
        for value in table.column("cells"):
            cells += np.frombuffer(value.as_py(), np.uint8)
        cells = np.minimum(cells, 2 ** 32 - 1).astype(np.uint32)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "cells": pa.array([cells.tobytes()], pa.binary())})

    parts = (df.mapInArrow(count, "part int, cells binary")
             .groupBy("part").applyInArrow(total, "part int, cells binary"))
    cells = np.zeros((2 ** (bits - part_bits), 2 ** part_bits), np.uint32)
    for part, values in parts.collect():  # a fixed number of cells
        cells[part] = np.frombuffer(values, np.uint32)
    return cells.reshape(-1)
