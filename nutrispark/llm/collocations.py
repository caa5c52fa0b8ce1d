"""Phrases whose words occur together far more often than apart, found in two passes.

The first pass gathers mergeable Misra-Gries summaries of all n-grams, one per hash partition. A
summary with more counters than the partition's mass divided by the threshold keeps every n-gram
that reaches the threshold. The second pass counts those that were kept exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nutrispark.llm.hashing import SubstringHashes, mixed
from nutrispark.llm.tables import read, slices_of_texts
from nutrispark.sources.store import materialize

LONGEST = 4
THRESHOLD = 30
MOST_COUNTED = 255  # counts of a summary take a byte; beyond it they need not be told apart
INSIDE_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP = 2000
NO_LANGUAGE = "und"

COUNTERS = 2 ** 20
# Text handled at once, and n-grams that a task gathers before it passes a summary on.
TEXT_BYTES = 1_000_000
GATHERED = 3_000_000
# The set of kept n-grams that every task of the second pass reads: bits for each, and bits at most.
# With more n-grams than it has room for, more phrases are shuffled; the counts stay exact.
KEPT_BITS = 32
MOST_BITS = 2 ** 29

_KINDS = np.zeros(256, np.uint8)  # 0: in a word, 1: between words, 2: between pieces
_KINDS[list(b" \t")] = 1
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2


class Phrases:
    """All n-grams of some texts: hashes that depend on language and words, and the words' places."""

    def __init__(self, texts: list[str | None], languages: list[str]):
        parts = [(t or "").encode("utf-8").lower() for t in texts]  # bytes: only A-Z change
        self.buffer = b"\n".join(parts) + b"\n"
        data = np.frombuffer(self.buffer, np.uint8)
        kinds = _KINDS[data]
        edges = np.diff((kinds == 0).view(np.int8), prepend=0)
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.piece = np.cumsum(kinds == 2, dtype=np.int32)[self.starts]
        self.languages, codes = np.unique(np.array(languages, object), return_inverse=True)
        borders = np.cumsum([len(p) + 1 for p in parts])
        self.language = codes[np.searchsorted(borders, self.starts, "right")]
        seeds = np.array([int.from_bytes(blake2b(name.encode("utf-8"), digest_size=8).digest()) for name in self.languages], np.uint64)
        self._words = SubstringHashes(data).of(self.starts, self.ends) ^ seeds[self.language]

    def of_length(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n-word phrases within pieces, and the positions of their first words."""
        count = max(0, len(self._words) - n + 1)
        hashes = self._words[:count]
        for i in range(1, n):
            hashes = mixed(hashes * np.uint64(3) + self._words[i:i + count])
        at = np.flatnonzero(self.piece[:count] == self.piece[n - 1:])
        return hashes[at], at

    def spelled(self, first: np.ndarray, n: int) -> list[bytes]:
        """The phrases of ``n`` words that begin at the given words, with single spaces."""
        words = [[self.buffer[s:e] for s, e in zip(self.starts[first + i].tolist(), self.ends[first + i].tolist())] for i in range(n)]
        return list(map(b" ".join, zip(*words)))


def phrases_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    for batch in batches:
        for rows in slices_of_texts(batch, TEXT_BYTES):
            yield Phrases(rows.column("text").to_pylist(), rows.column("lang").to_pylist())


def merged(marks: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different marks in ascending order with the sums of their counts."""
    order = np.argsort(marks, kind="stable")
    marks = marks[order]
    first = np.flatnonzero(np.diff(marks, prepend=marks[:1] ^ np.array(1, marks.dtype)))
    return marks[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


class Summary:
    """Misra-Gries counters of one hash partition; ``lost`` bounds what was subtracted from any of them."""

    def __init__(self, counters: int):
        self.counters, self.lost = counters, 0
        self.marks, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, marks: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append((marks, counts))
        if sum(len(m) for m, _ in self._waiting) > self.counters:
            self.merge()

    def merge(self) -> None:
        marks, counts = zip((self.marks, self.counts), *self._waiting)
        self.marks, self.counts = merged(np.concatenate(marks), np.concatenate(counts))
        self._waiting = []
        if len(self.marks) > self.counters:
            less = -np.partition(-self.counts, self.counters)[self.counters]
            above = self.counts > less
            self.marks, self.counts, self.lost = self.marks[above], self.counts[above] - less, self.lost + int(less)


def packed(marks: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Ascending marks as differences, byte by byte of each, so that the shuffle's compression finds the zeros."""
    steps = np.diff(marks, prepend=np.uint32(0)).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes(), counts.astype(np.uint8).tobytes()


def unpacked(marks: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps = np.ascontiguousarray(np.frombuffer(marks, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)
    return np.cumsum(steps, dtype=np.uint32), np.frombuffer(counts, np.uint8).astype(np.int64)


def summaries(texts: DataFrame, longest: int, threshold: int, bits: int) -> DataFrame:
    """``part, marks, counts``: local counts of all n-grams by hash partition, the highest ``bits`` bits of the hash.

    The next 32 bits mark an n-gram within its partition; two that share a mark are kept or dropped
    together. Counts are cut at the threshold, which decides alike and keeps frequent n-grams from
    filling a partition.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summary() -> pa.RecordBatch:
            marks = np.concatenate(held)
            held.clear()
            marks.sort()
            first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
            counts = np.minimum(np.diff(first, append=len(marks)), threshold)
            marks = marks[first]
            borders = np.searchsorted(marks, np.arange(2 ** bits + 1, dtype=np.uint64) << np.uint64(32))
            parts = [i for i in range(2 ** bits) if borders[i] < borders[i + 1]]
            rows = [packed(marks[borders[i]:borders[i + 1]].astype(np.uint32), counts[borders[i]:borders[i + 1]]) for i in parts]
            return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array([m for m, _ in rows], pa.binary()),
                                               pa.array([c for _, c in rows], pa.binary())], ["part", "marks", "counts"])

        for phrases in phrases_of(batches):
            for n in range(1, longest + 1):
                hashes, _ = phrases.of_length(n)
                if len(hashes):
                    held.append(hashes >> np.uint64(32 - bits))
                    size += len(hashes)
            if size >= GATHERED:
                yield summary()
                size = 0
        if size:
            yield summary()

    return texts.mapInArrow(gather, "part int, marks binary, counts binary")


def kept_marks(gathered: DataFrame, threshold: int, parts: int, counters: int) -> DataFrame:
    """``part, marks, n_marks, lost``: per partition the n-grams that may reach the threshold."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, None

        def result() -> pa.RecordBatch:
            summary.merge()
            marks = summary.marks[summary.counts + summary.lost >= threshold]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([marks.tobytes()], pa.binary()), pa.array([len(marks)], pa.int64()),
                 pa.array([summary.lost], pa.int64())], ["part", "marks", "n_marks", "lost"])

        for batch in batches:
            for row in zip(*batch.columns):
                key, marks, counts = (value.as_py() for value in row)
                if key != part:
                    if summary:
                        yield result()
                    part, summary = key, Summary(counters)
                summary.add(*unpacked(marks, counts))
        if summary:
            yield result()

    return (gathered.repartition(parts, "part").sortWithinPartitions("part")
            .mapInArrow(merge, "part int, marks binary, n_marks long, lost long"))


def kept_set(kept: DataFrame, bits: int, set_bits: int) -> bytes:
    """A flag for each value of the hashes' highest ``set_bits`` bits: whether an n-gram kept begins so."""
    part_bits = set_bits - bits

    def flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, marks in zip(batch.column(0), batch.column(1)):
                cells = np.zeros(2 ** part_bits, bool)
                cells[np.frombuffer(marks.as_py(), np.uint32) >> np.uint32(32 - part_bits)] = True
                packed_cells = np.packbits(cells, bitorder="little").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()], pa.int32()), pa.array([packed_cells], pa.binary())], ["part", "flags"])

    size = 2 ** (part_bits - 3)
    result = bytearray(size << bits)
    for part, values in kept.select("part", "marks").mapInArrow(flags, "part int, flags binary").toLocalIterator():  # MOST_BITS in all
        result[part * size:(part + 1) * size] = values
    return bytes(result)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, threshold: int = THRESHOLD, counters: int = COUNTERS) -> DataFrame:
    """``lang, words, phrase, n``: every phrase of up to ``longest`` words found ``threshold`` times in a language, counted exactly.

    The phrase without words counts all words of the language.
    """
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), docs["text"].cast("string").alias("text"))
    # A word takes two bytes at least, so this bounds the n-grams, and with them the counters that are needed.
    mass = longest * (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2
    most = min(threshold, MOST_COUNTED)
    bits = min(24, (mass // (most * counters)).bit_length())
    while True:
        kept = materialize(kept_marks(summaries(texts, longest, most, bits), most, 2 ** bits, counters), "kept-phrases")
        total, lost = kept.agg(F.coalesce(F.sum("n_marks"), F.lit(0)), F.coalesce(F.max("lost"), F.lit(0))).first()
        if lost < most:
            break
        counters *= 2  # a partition held more than its share of the mass
    set_bits = max(bits + 3, min(MOST_BITS, KEPT_BITS * total).bit_length())
    known = texts.sparkSession.sparkContext.broadcast(kept_set(kept, bits, set_bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.frombuffer(known.value, np.uint8)
        for phrases in phrases_of(batches):
            names = phrases.languages
            found = [(names, np.zeros(len(names), np.int32), [b""] * len(names), np.bincount(phrases.language, minlength=len(names)))]
            for n in range(1, longest + 1):
                hashes, at = phrases.of_length(n)
                cells = hashes >> np.uint64(64 - set_bits)
                hit = (flags[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
                _, first, counts = np.unique(hashes[hit], return_index=True, return_counts=True)
                first = at[hit][first]
                found.append((names[phrases.language[first]], np.full(len(first), n, np.int32), phrases.spelled(first, n), counts))
            for lang, words, phrase, counts in found:
                yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(words), pa.array(phrase, pa.binary()).cast(pa.string()),
                                                  pa.array(counts, pa.int64())], ["lang", "words", "phrase", "n"])

    return (texts.mapInArrow(count, "lang string, words int, phrase string, n long")
            .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= threshold) | (F.col("words") == 0)))


def without_parts_of_longer(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases without those that stand inside a longer one in ``percent`` of their places or more."""
    inside = phrases.where("words > 2").select("lang", F.col("n").alias("longer"), F.expr("""
        explode(flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1),
            i -> array_join(slice(split(phrase, ' '), i, m), ' '))))) as phrase"""))
    longest = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(longest, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("n"))).drop("longer")


def collocations(docs: DataFrame, top: int = TOP, threshold: int = THRESHOLD) -> DataFrame:
    """The ``top`` phrases of two to four words per language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut that scores least, ``n`` all words of
    the language; the score is 2,000,000 a / (l + r), rounded down, and ties go to the more frequent
    phrase, then in byte order. Null texts have no words, a null language is ``und``, an empty table
    gives an empty result, and repeated rows count again. Columns other than ``text`` and ``lang`` are ignored.
    """
    counts = materialize(frequent_phrases(docs, threshold=threshold), "phrases")
    cuts = (without_parts_of_longer(counts.where("words > 1"), INSIDE_PERCENT)
            .select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
                    F.expr("substring_index(phrase, ' ', k - words)").alias("right")))
    parts = counts.where("words > 0")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr(f"cast(a as decimal(20, 0)) * {SCORE_SCALE} div (l + r)")))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(counts.where("words = 0").select("lang", "n"), "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    return collocations(read(spark, root, "documents"))
