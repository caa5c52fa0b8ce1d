"""Keep-first deduplication that is safe under key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrispark.sources.raw import ORD


def keep_first(df: DataFrame, keys: list[str], order: str = ORD) -> DataFrame:
    """Keep, for each key, the row with the smallest ``order`` value; null keys form one group.

    Written as an aggregation (``min_by`` over the packed row) rather than a window, so Spark
    combines map-side: a key carried by a third of all rows leaves each map task as a single
    row, and no task ever holds a whole hot group.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    return (df.groupBy(*keys)
            .agg(F.min_by(packed, F.col(order)).alias("_first"))
            .select(*keys, *[F.col("_first")[c].alias(c) for c in rest])
            .select(*df.columns))


# Cells that keys are hashed to before a join, in which a bit each tells the cells in use.
KEY_CELLS = 1 << 26


def _word_and_bit(order: str) -> tuple[Column, Column]:
    return F.shiftright(F.col(order), 6), F.call_function("shiftleft", F.lit(1).cast("long"), F.col(order).bitwiseAND(63).cast("int"))


def position_bits(positions: DataFrame, order: str = ORD) -> DataFrame:
    """``_word, _bits``: the positions as one bit each, in words of 64."""
    word, bit = _word_and_bit(order)
    return positions.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def rows_at(df: DataFrame, positions: DataFrame, order: str = ORD) -> DataFrame:
    """The rows of ``df`` whose ``order`` occurs in ``positions(order)``, without moving a row.

    The positions become one bit each, in words of 64, and every task gets all words: a stored table of 40 million
    rows takes about 15 MB.
    """
    word, bit = _word_and_bit(order)
    return (df.join(F.broadcast(position_bits(positions, order)), word == F.col("_word"))
            .where(F.col("_bits").bitwiseAND(bit) != 0).drop("_word", "_bits"))


def rows_not_at(df: DataFrame, bits: DataFrame, order: str = ORD) -> DataFrame:
    """The rows of ``df`` whose ``order`` is in none of the ``bits`` of ``position_bits``, without moving a row."""
    word, bit = _word_and_bit(order)
    words = bits.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    return (df.join(F.broadcast(words), word == F.col("_word"), "left")
            .where(F.coalesce(F.col("_bits").bitwiseAND(bit), F.lit(0)) == 0).drop("_word", "_bits"))


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key``, which may be null, occurs in ``keys(key)``.

    Rows are first held against one bit per hash of the keys, so that few others are shuffled. A semi-join would be
    moved before that step.
    """
    cell = F.xxhash64(F.col(key)).bitwiseAND(KEY_CELLS - 1)
    likely = rows_at(df.withColumn("_cell", cell), keys.select(cell.alias("_cell")), "_cell").drop("_cell")
    wanted = keys.select(F.col(key).alias("_wanted")).distinct()
    return likely.join(wanted, F.equal_null(F.col(key), F.col("_wanted"))).drop("_wanted")


def keep_first_stored(df: DataFrame, keys: list[str], order: str = ORD) -> DataFrame:
    """``keep_first`` for rows of stored tables, whose ``order`` values are all different.

    Only the keys and positions are shuffled, and wide rows are neither moved nor sorted. ``df`` is read twice.
    """
    return rows_at(df, df.groupBy(*keys).agg(F.min(order).alias(order)), order)
