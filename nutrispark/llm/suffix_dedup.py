"""Exact removal of long repeated byte strings by external induced suffix sorting.

Sorting every suffix of a corpus needs many times the corpus in disk space, yet only suffixes
that share a long prefix matter. The work is therefore cut into shards by content:

1. *Anchors.* Every ``length``-byte string holds one anchor, the ``GRAM``-byte string in it with
   the smallest hash. It depends on the string alone, so equal strings have equal anchors at
   equal offsets, and a string whose anchor occurs once in the corpus cannot repeat.
2. *Shards.* Anchors that occur again bring their surrounding text to the shard of their hash.
   Identical surroundings are sent once.
3. *Induced sorting.* A shard's anchor suffixes arrive in order from Spark's external sort, each
   with the prefix length it shares with the one before. The order of the suffixes that begin one
   byte earlier follows by moving each tuple (suffix, shared prefix) to the queue of its new first
   byte; repeated for every distance, this yields all suffixes of the shard. The queues are files,
   read and written in order, so memory does not depend on the size of a shard.
4. A string repeats if it shares ``length`` bytes with a neighbour in that order.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.llm.hashing import SubstringHashes
from nutrispark.llm.tables import keyed_texts, map_batches, original_id, read, slices_by_size
from nutrispark.sources.store import materialize

LENGTH = 200
GRAM = 48
PIECE = 2 ** 22
CHUNK = 2 ** 17
_PLACE_BITS = np.uint64(24)


def text_bytes(text: str | None) -> bytes:
    return text.encode("utf-8") if text else b""


def anchors_of(buffer: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of string starts that share an anchor; ``bounds`` separates the texts within ``buffer``.

    ``start`` and ``n`` give the run, ``back`` the distance from its first start to the anchor,
    ``name`` the anchor's hash and ``around`` the hash of all bytes that the run's strings cover.
    """
    hashes = SubstringHashes(buffer)
    names = hashes.of_length(GRAM)
    places = np.arange(len(names), dtype=np.uint64)
    least, span, width = (names >> _PLACE_BITS << _PLACE_BITS) | places, 1, length - GRAM + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    anchor = (least & np.uint64(2 ** int(_PLACE_BITS) - 1)).astype(np.int64)
    inside = np.ones(len(anchor) + 1, bool)  # the strings that cross from one text into the next are out
    for end in bounds[1:-1]:
        inside[max(0, end - length + 1):end] = False
    inside[len(anchor):] = False
    new = np.ones(len(anchor) + 1, bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:-1] != inside[:-2])
    edges = np.flatnonzero(new)
    start, end = edges[:-1], edges[1:]
    keep = inside[start]
    start, end = start[keep], end[keep]
    at = anchor[start]
    return {"start": start, "n": end - start, "back": at - start, "name": names[at].view(np.int64),
            "around": hashes.of(start, end - 1 + length).view(np.int64)}


def text_anchors(texts: DataFrame, length: int, piece: int = PIECE) -> DataFrame:
    """All anchors of the texts: ``_id, _tag, start, n, back, name, around``. Texts of any length pass in pieces."""

    def pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
        for row, text in enumerate(batch.column("text").to_pylist()):
            data = text_bytes(text)
            for first in range(0, max(0, len(data) - length + 1), piece):
                yield row, first, data[first:first + piece + length - 1]

    def run(batch: pa.RecordBatch):
        found = list(pieces(batch))
        for part in slices_by_size([len(data) for _, _, data in found], piece):
            rows, firsts, texts_ = zip(*found[part])
            bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts_])])
            out = anchors_of(np.frombuffer(b"".join(texts_), np.uint8), bounds, length)
            owner = np.searchsorted(bounds, out["start"], side="right") - 1
            picked = pa.array(np.asarray(rows)[owner])
            out["start"] = out["start"] - bounds[owner] + np.asarray(firsts)[owner]
            yield out | {c: batch.column(c).take(picked) for c in ("_id", "_tag")}

    return map_batches(texts, run, "_id bigint, _tag int, start bigint, n int, back int, name bigint, around bigint")


class _Shard:
    """The suffixes of one shard, held in files that disappear with the object."""

    def __init__(self, length: int, chunk: int):
        self.length, self.width, self.chunk = length, length - GRAM + 1, chunk
        self.n = 0
        self._files = {k: tempfile.TemporaryFile() for k in ("left", "shared", "n", "back", "key")}
        self._last: tuple[np.ndarray, int] | None = None

    def add(self, batch: pa.RecordBatch) -> None:
        """Append anchor suffixes, which arrive sorted by the text from the anchor on."""
        n, length = len(batch), self.length
        right, left = np.zeros((n, length), np.uint8), np.zeros((n, self.width), np.uint8)
        sizes, back = np.zeros(n, np.int64), batch.column("back").to_numpy(zero_copy_only=False)
        for i, (text, b) in enumerate(zip(batch.column("after").to_pylist(), batch.column("before").to_pylist())):
            sizes[i] = len(text)
            right[i, :len(text)] = np.frombuffer(text, np.uint8)
            left[i, :len(b)] = np.frombuffer(b, np.uint8)[::-1]
        above = np.vstack([self._last[0][None] if self._last else np.zeros((1, length), np.uint8), right[:-1]])
        sizes_above = np.concatenate([[self._last[1] if self._last else 0], sizes[:-1]])
        differs = np.hstack([right != above, np.ones((n, 1), bool)])
        shared = np.minimum(differs.argmax(axis=1), np.minimum(sizes, sizes_above))
        self._last = right[-1], int(sizes[-1])
        self._files["left"].write(left.tobytes())
        self._files["shared"].write(shared.astype(np.int16).tobytes())
        self._files["back"].write(back.astype(np.int16).tobytes())
        self._files["n"].write(batch.column("n").to_numpy(zero_copy_only=False).astype(np.int16).tobytes())
        self._files["key"].write(np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("name", "around")])
                                 .astype(np.int64).tobytes())
        self.n += n

    def _view(self, key: str, dtype, *shape: int) -> np.ndarray:
        self._files[key].flush()
        return np.memmap(self._files[key], dtype, "r+", shape=(self.n, *shape))

    def repeats(self) -> Iterator[pa.RecordBatch]:
        """``name, around, runs``: the runs (offset, n) of repeated starts of each anchor that has any."""
        if not self.n:
            return
        left, back, count = self._view("left", np.uint8, self.width), self._view("back", np.int16), self._view("n", np.int16)
        keys = self._view("key", np.int64, 2)
        marks = np.memmap(tempfile.TemporaryFile(), np.uint8, "w+", shape=(self.n, self.width))
        order = np.memmap(tempfile.TemporaryFile(), np.int64, "w+", shape=(self.n,))
        order[:] = np.arange(self.n)
        shared = self._view("shared", np.int16)
        size = self.n
        for distance in range(self.width):
            if distance:
                order, shared, size = self._induce(order, shared, size, left, back, distance)
            self._mark(order, shared, size, marks, back, count, distance)
        for first in range(0, self.n, self.chunk):
            part = np.diff(np.pad(marks[first:first + self.chunk], ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, begin), (_, end) = np.nonzero(part == 1), np.nonzero(part == -1)
            if len(row):
                rows, at = np.unique(row, return_index=True)
                runs = pa.StructArray.from_arrays([pa.array(begin.astype(np.int32)), pa.array((end - begin).astype(np.int32))],
                                                  ["offset", "n"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[first + rows, 0]), pa.array(keys[first + rows, 1]),
                    pa.ListArray.from_arrays(pa.array(np.append(at, len(row)).astype(np.int32)), runs)], ["name", "around", "runs"])

    def _mark(self, order, shared, size, marks, back, count, distance) -> None:
        for first in range(0, size, self.chunk):
            last = min(size, first + self.chunk)
            long = np.asarray(shared[first:last + 1]) >= self.length
            again = long[:last - first].copy()
            again[:len(long) - 1] |= long[1:]
            rows = np.asarray(order[first:last])[again]
            offset = back[rows].astype(np.int64) - distance
            fits = (offset >= 0) & (offset < count[rows])
            marks[rows[fits], offset[fits]] = 1

    def _induce(self, order, shared, size, left, back, distance):
        """Order and shared prefixes of the suffixes one byte further left, through one queue per first byte."""
        heads = np.zeros(257, np.int64)
        parts = [(i, min(size, i + self.chunk)) for i in range(0, size, self.chunk)]
        for first, last in parts:
            rows = np.asarray(order[first:last])
            heads[1:] += np.bincount(left[rows[back[rows] >= distance], distance - 1], minlength=256)
        heads = np.cumsum(heads)
        total, heads = int(heads[-1]), heads[:-1].copy()
        if not total:
            return order[:0], shared[:0], 0
        new_order = np.memmap(tempfile.TemporaryFile(), np.int64, "w+", shape=(total,))
        new_shared = np.memmap(tempfile.TemporaryFile(), np.int16, "w+", shape=(total,))
        since = np.full(256, -1, np.int16)  # least shared prefix since the last suffix of each queue
        for first, last in parts:
            rows, prefix = np.asarray(order[first:last]), np.asarray(shared[first:last])
            kept = np.flatnonzero(back[rows] >= distance)
            byte = left[rows[kept], distance - 1]
            by_queue = np.argsort(byte, kind="stable")
            at, queue = kept[by_queue], byte[by_queue]
            leads = np.ones(len(at), bool)
            leads[1:] = queue[1:] != queue[:-1]
            table = _minima(prefix)
            low = np.empty(len(at), np.int64)
            low[1:] = at[:-1] + 1
            low[leads] = 0
            value = _least(table, low, at + 1)
            value[leads] = np.minimum(value[leads], since[queue[leads]])
            begin = np.flatnonzero(leads)
            within = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))
            target = heads[queue] + within
            new_order[target] = rows[at]
            new_shared[target] = np.minimum(value + 1, self.length)
            heads += np.bincount(queue, minlength=256)
            since = np.minimum(since, prefix.min())
            if len(at):
                tail = np.append(leads[1:], True)
                ends = at[tail] + 1
                rest = np.full(len(ends), self.length, np.int16)
                open_ = ends < len(prefix)
                rest[open_] = _least(table, ends[open_], np.full(open_.sum(), len(prefix)))
                since[queue[tail]] = rest
        return new_order, new_shared, total


def _minima(values: np.ndarray) -> list[np.ndarray]:
    table, span = [values], 1
    while 2 * span <= len(values):
        table.append(np.minimum(table[-1][:-span], table[-1][span:]))
        span *= 2
    return table


def _least(table: list[np.ndarray], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Minimum of values[low:high] for arrays of non-empty ranges."""
    level = np.frexp((high - low).astype(np.float64))[1] - 1
    out = np.empty(len(low), np.int16)
    for i in np.unique(level):
        here = level == i
        out[here] = np.minimum(table[i][low[here]], table[i][high[here] - 2 ** int(i)])
    return out


def sorted_repeats(surroundings: DataFrame, length: int, chunk: int = CHUNK) -> DataFrame:
    """Runs of repeated starts per (``name``, ``around``) among rows with the anchor's text ``before`` and ``after``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(length, chunk)
        for batch in batches:
            if len(batch):
                shard.add(batch)
        yield from shard.repeats()

    return (surroundings.select("name", "around", "n", "back", "before", "after").repartition("name")
            .sortWithinPartitions("after").mapInArrow(run, "name bigint, around bigint, runs array<struct<offset:int,n:int>>"))


def repeated_starts(docs: DataFrame, length: int = LENGTH, piece: int = PIECE, chunk: int = CHUNK) -> DataFrame:
    """``_id, _tag, runs``: for each text the runs (start, n) of starts of ``length``-byte strings that occur elsewhere.

    Elsewhere is any other place of the corpus, in the same text or another one. ``piece`` bytes of
    text are hashed, and ``chunk`` suffixes of a shard are held in memory, at a time.
    """
    texts = keyed_texts(docs)
    anchors = materialize(text_anchors(texts, length, piece), "anchors")
    names = (anchors.groupBy("name").agg(F.count("*").alias("total"), F.min("around").alias("low"), F.max("around").alias("high"))
             .where("total > 1").select("name", (F.col("low") != F.col("high")).alias("mixed")))
    again = materialize(anchors.join(names, "name"), "again")
    whole = again.where("not mixed").select("_id", "_tag", "start", "n")

    # Anchors in different surroundings: one place stands for all places with the same surroundings.
    mixed = again.where("mixed")
    kinds = materialize(mixed.groupBy("name", "around").agg(
        F.count("*").alias("total"), F.min(F.struct("_id", "_tag", "start", "n", "back")).alias("at")), "surroundings")
    places = kinds.select("name", "around", "at.*").groupBy("_id", "_tag").agg(
        F.collect_list(F.struct("name", "around", "start", "n", "back")).alias("places"))

    def cut(batch: pa.RecordBatch):
        for text, found in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
            data = text_bytes(text)
            out = {k: [p[k] for p in found] for k in ("name", "around", "n", "back")}
            yield out | {"before": [data[p["start"]:p["start"] + p["back"]] for p in found],
                         "after": [data[p["start"] + p["back"]:p["start"] + p["n"] - 1 + length] for p in found]}

    around = map_batches(texts.dropDuplicates(["_id", "_tag"]).join(places, ["_id", "_tag"]), cut,
                         "name bigint, around bigint, n int, back int, before binary, after binary")
    partly = (kinds.where("total = 1").select("name", "around")
              .join(sorted_repeats(around, length, chunk), ["name", "around"]))
    partly = mixed.join(partly, ["name", "around"]).select(
        "_id", "_tag", "start", F.explode("runs").alias("r")).select("_id", "_tag", F.expr("start + r.offset").alias("start"), "r.n")
    copied = mixed.join(kinds.where("total > 1").select("name", "around"), ["name", "around"]).select("_id", "_tag", "start", "n")
    return (whole.unionByName(copied).unionByName(partly)
            .groupBy("_id", "_tag").agg(F.collect_list(F.struct("start", "n")).alias("runs")))


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, **sizes: int) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text's bytes outside all repeated strings, as binary.

    Null and empty texts, and texts shorter than ``length`` bytes, lose nothing. Rows repeated in
    full are copies of each other.
    """
    texts = keyed_texts(docs)
    joined = texts.join(repeated_starts(docs, length, **sizes), ["_id", "_tag"], "left").select(original_id(), "text", "runs")

    def run(batch: pa.RecordBatch):
        out = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept")}
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            data = text_bytes(text)
            kept, done, spans, removed = [], 0, 0, 0
            for start, end in sorted((r["start"], r["start"] + r["n"] - 1 + length) for r in runs or ()):
                if start > done or not spans:
                    kept.append(data[done:start])
                    spans, removed, done = spans + 1, removed + end - start, end
                elif end > done:
                    removed, done = removed + end - done, end
            kept.append(data[done:])
            for k, v in zip(out, (len(data), removed, spans, b"".join(kept))):
                out[k].append(v)
        yield out | {"doc_id": batch.column("doc_id")}

    return map_batches(joined, run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def suffix_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that lie outside all 200-byte strings found more than once in the corpus."""
    return drop_repeated_bytes(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
