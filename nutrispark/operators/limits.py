"""Ordered caps and samples over file order, without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutrispark.sources.raw import FILE_RANK_SHIFT, ORD


# Row positions that are counted together, as a power of two. No task puts more rows than that in order.
BLOCK_BITS = 16


def _block(order: str) -> Column:
    return F.shiftright(F.col(order), BLOCK_BITS)


def first_rows(df: DataFrame, n: int, order: str = ORD) -> DataFrame:
    """The ``n`` rows with the smallest ``order``, whose values differ (all rows when ``n <= 0``).

    An ordered LIMIT would gather n rows in one task. Instead the n-th position is found from counts,
    first per file (its rank is in the high bits of ``order``), then per block of that file, and the
    result is a plain filter.
    """
    if n <= 0:
        return df
    positions = df.select(order)
    for part in (F.floor(F.col(order) / F.lit(FILE_RANK_SHIFT)), _block(order)):
        counts = sorted(tuple(r) for r in positions.groupBy(part.alias("part")).count().collect())  # a row per file, then per block
        for value, count in counts:
            if n <= count:
                positions = positions.where(part == value)
                break
            n -= count
        else:
            return df
    return df.where(F.col(order) <= positions.orderBy(order).limit(n).agg(F.max(order)).first()[0])


def first_per_group(df: DataFrame, group: str, limits: DataFrame, order: str = ORD) -> DataFrame:
    """The first rows of each group by ``order``, as many as its ``_limit`` in ``limits(group, _limit)`` says.

    Counts of blocks tell which blocks are needed, and rows are ranked within their block only, so a
    large group with a large limit is spread over many tasks.
    """
    counts = df.groupBy(group, _block(order).alias("_block")).count().join(limits, group)
    before = F.sum("count").over(Window.partitionBy(group).orderBy("_block")) - F.col("count")
    needed = counts.withColumn("_rest", F.col("_limit") - before).where("_rest > 0").select(group, "_block", "_rest")
    rank = F.row_number().over(Window.partitionBy(group, "_block").orderBy(order))
    return (df.withColumn("_block", _block(order)).join(needed, [group, "_block"])
            .withColumn("_rank", rank).where("_rank <= _rest").select(*df.columns))


def balanced_sample(df: DataFrame, per_source: int = 50, total: int = 200,
                    source: str = "source", order: str = ORD) -> DataFrame:
    """First ``per_source`` rows of each non-null source (sources in name order), then the first ``total``.

    ``total`` of 0 lifts the overall cap. When no row has a source, the first ``total`` rows.
    The result keeps ``order`` and comes sorted by source, then order.
    """
    known = df.where(F.col(source).isNotNull())
    if known.isEmpty():
        return first_rows(df, total, order).orderBy(order)
    limits = known.groupBy(source).agg(F.least(F.count("*"), F.lit(per_source)).alias("_limit"))
    if total > 0:
        before = F.sum("_limit").over(Window.orderBy(source)) - F.col("_limit")  # a row per source
        limits = limits.withColumn("_limit", F.least("_limit", F.lit(total) - before)).where("_limit > 0")
    return first_per_group(known, source, limits, order).orderBy(source, order)


def top_k_per_group(df: DataFrame, group: list[str], order_by: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Rank rows within each group by ``order_by`` and keep ranks 1..k (map-side limited)."""
    w = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
