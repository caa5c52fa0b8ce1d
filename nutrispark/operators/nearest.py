"""Exact nearest neighbours: targets lie in tiles of similar size, and a probe visits only tiles that can hold a closer one.

Tiles come from median splits of a bounded sample. The sample shapes the tiles alone; every target is in
one, and the result is exact whatever their shape.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrispark.sources.store import materialize

# Functions of this module run inside Python workers; ship them by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_ROWS = 2048
MOST_TILES = 4096
SAMPLED_PER_TILE = 32
# Distances that are held at once.
MATRIX = 2 ** 21


def median_splits(points: np.ndarray, leaf: int):
    """Nested ``(column, value, below, rest)``, cut until a part has ``leaf`` points at most; None for such a part."""
    if len(points) <= leaf:
        return None
    column = int(np.argmax(np.ptp(points, axis=0)))
    values = points[:, column]
    cut = np.median(values)
    if not (values < cut).any():  # more than half of them are the smallest value
        larger = values[values > cut]
        if not len(larger):
            return None
        cut = larger.min()
    below = values < cut
    return column, cut, median_splits(points[below], leaf), median_splits(points[~below], leaf)


def tile_numbers(splits, points: np.ndarray) -> np.ndarray:
    numbers = np.zeros(len(points), np.int64)

    def place(part, rows: np.ndarray, number: int) -> None:
        if part is None:
            numbers[rows] = number
            return
        column, cut, low, high = part
        below = points[rows, column] < cut
        place(low, rows[below], 2 * number)
        place(high, rows[~below], 2 * number + 1)

    place(splits, np.arange(len(points)), 1)
    return numbers


def distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of each point from each box; a box with equal bounds is a point."""
    total = np.zeros((len(points), len(low)))
    for c in range(points.shape[1]):
        x = points[:, c, None]
        total += np.maximum(np.maximum(low[:, c] - x, x - high[:, c]), 0.0) ** 2
    return np.sqrt(total)


def nearest_neighbors(probes: DataFrame, targets: DataFrame, cols: tuple[str, ...], block: str | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """For each probe ``(pid, *cols[, block])``, a target ``(tid, *cols[, block])`` at minimal Euclidean distance.

    With ``block``, only targets of the probe's own block count, and probes of blocks without targets get
    no row. Equal vectors are compared once; of equally near targets the smallest id is taken. A probe first
    searches the tile nearest to it and then all tiles nearer than the target found there. Null and NaN
    coordinates count as 0. Without targets the result is empty. The probes' columns ``keep`` are passed on.
    """
    spark, cols = probes.sparkSession, list(cols)
    group = F.col(block).cast("string") if block else F.lit("")
    vector = [F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)).alias(c) for c in cols]
    key = ["_block", *cols]
    found = materialize(targets.select("tid", group.alias("_block"), *vector).where("_block is not null")
                        .groupBy(*key).agg(F.min("tid").alias("tid")), "nn-targets")
    rows = found.count()
    wanted = min(MOST_TILES, rows // TILE_ROWS + 1) * SAMPLED_PER_TILE
    sample = found.select(*key).sample(min(1.0, wanted / max(rows, 1)), seed=1).toPandas()  # about ``wanted`` rows
    splits = {b: median_splits(part[cols].to_numpy(), SAMPLED_PER_TILE) for b, part in sample.groupby("_block")}

    fields = "_block string, " + ", ".join(f"`{c}` double" for c in cols)

    def tiled(frames):
        for frame in frames:
            numbers = np.ones(len(frame), np.int64)
            points = frame[cols].to_numpy()
            for b, at in frame.groupby("_block").indices.items():
                numbers[at] = tile_numbers(splits.get(b), points[at])
            if len(frame):
                yield frame.assign(_tile=numbers)

    tiles = materialize(found.mapInPandas(tiled, f"{fields}, tid {found.schema['tid'].dataType.simpleString()}, _tile bigint"), "nn-tiles")
    bounds = tiles.groupBy("_block", "_tile").agg(
        *[F.min(c).alias(f"low_{c}") for c in cols], *[F.max(c).alias(f"high_{c}") for c in cols]).toPandas()  # a row per tile
    boxes = {b: (part["_tile"].to_numpy(), part[[f"low_{c}" for c in cols]].to_numpy(), part[[f"high_{c}" for c in cols]].to_numpy())
             for b, part in bounds.groupby("_block")}
    shared = spark.sparkContext.broadcast(boxes)

    def visits(frames):
        """The tile nearest to each probe, or, once it has a distance, all others that are as near."""
        for frame in frames:
            points = frame[cols].to_numpy()
            for b, at in frame.groupby("_block").indices.items():
                if b not in shared.value:
                    continue
                numbers, low, high = shared.value[b]
                step = max(1, MATRIX // len(numbers))
                for part in (at[i:i + step] for i in range(0, len(at), step)):
                    away = distances(points[part], low, high)
                    home = away.argmin(axis=1)
                    if "distance" in frame:
                        near = away <= frame["distance"].to_numpy()[part, None] * (1 + 1e-9)
                        near[np.arange(len(part)), home] = False
                        which, tile = np.nonzero(near)
                    else:
                        which, tile = np.arange(len(part)), home
                    if len(which):
                        yield pd.DataFrame({"_block": b, **dict(zip(cols, points[part[which]].T)), "_tile": numbers[tile]})

    def search(there: pd.DataFrame, probing: pd.DataFrame) -> pd.DataFrame:
        if there.empty or probing.empty:
            return pd.DataFrame()
        there = there.sort_values("tid")
        targets_at, points = there[cols].to_numpy(), probing[cols].to_numpy()
        best, away = np.zeros(len(points), np.int64), np.zeros(len(points))
        step = max(1, MATRIX // len(there))
        for i in range(0, len(points), step):
            all_away = distances(points[i:i + step], targets_at, targets_at)
            best[i:i + step] = all_away.argmin(axis=1)
            away[i:i + step] = all_away.min(axis=1)
        return pd.DataFrame({"_block": probing["_block"].iloc[0], **dict(zip(cols, points.T)), "distance": away,
                             "tid": there["tid"].to_numpy(object)[best]})

    def searched(probing: DataFrame) -> DataFrame:
        tile = ["_block", "_tile"]
        return (tiles.groupBy(*tile).cogroup(probing.mapInPandas(visits, f"{fields}, _tile bigint").groupBy(*tile))
                .applyInPandas(search, f"{fields}, distance double, tid {found.schema['tid'].dataType.simpleString()}"))

    asked = probes.select("pid", *keep, group.alias("_block"), *vector)
    first = materialize(searched(asked.select(*key).distinct()), "nn-first")
    best = (first.unionByName(searched(first)).groupBy(*key)
            .agg(F.min(F.struct("distance", "tid")).alias("best")))
    return asked.join(best, key).select("pid", "best.tid", "best.distance", *keep)
