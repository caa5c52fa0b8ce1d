"""Grouping of spelling variants: rare words linked to the frequent word one edit away.

The pairs of words that differ by one edit are what the vocabulary's acceptor, composed with a
one-edit transducer and with the acceptor again, accepts. A pair agrees in all but one part of
the words, so the work is dealt out by the parts that agree: each such context is an initial
state, and each task holds the minimal acceptor of what its contexts can hold in between.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrispark.sources.store import discard, materialize

LEAST_LENGTH = 7
LEAST_COUNT = 2
RATIO = 10
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Larger contexts are divided further. 90 letters make 8,191 words of two letters at most, so dividing ends.
CONTEXT_WORDS = 20_000
TASK_WORDS = 60_000
# Different words that a task counts before it passes its counts on.
COUNTED_WORDS = 300_000


def letter_runs(text: str) -> list[str]:
    """Maximal runs of Latin letters, with only A-Z lower-cased."""
    return LETTERS.findall(text.encode("utf-8").lower().decode("utf-8"))


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of all words of the texts that are long and frequent enough; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= least_length]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(letter_runs(text.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select(docs["text"].cast("string").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


class Acceptor:
    """A minimal acceptor of several word sets; equal states are stored once, whichever set they serve."""

    def __init__(self):
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        self._known: dict[tuple, int] = {}

    def _state(self, final: bool, arcs: dict[str, int]) -> int:
        key = (final, *arcs.items())
        state = self._known.get(key)
        if state is None:
            state = self._known[key] = len(self.arcs)
            self.final.append(final)
            self.arcs.append(arcs)
        return state

    def add(self, words: list[str]) -> int:
        """The initial state for a set of different words in ascending order."""
        final, arcs = [False], [{}]  # along the word before
        before = ""

        def close(depth: int) -> None:
            while len(arcs) > depth + 1:
                state = self._state(final.pop(), arcs.pop())
                arcs[-1][before[len(arcs) - 1]] = state

        for word in words:
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            close(same)
            final.extend([False] * (len(word) - same))
            arcs.extend({} for _ in range(len(word) - same))
            final[-1], before = True, word
        close(0)
        return self._state(final[0], arcs[0])

    def _common(self, p: int, q: int, but: str = "") -> Iterator[str]:
        """Words accepted from both states, without those that begin with ``but``."""
        todo = [(p, q, None)]
        while todo:
            p, q, path = todo.pop()
            if self.final[p] and self.final[q]:
                yield spelled(path)
            others = self.arcs[q]
            todo.extend((state, others[c], (path, c)) for c, state in self.arcs[p].items()
                        if c in others and (path or c != but))

    def one_edit_pairs(self, initial: int) -> Iterator[tuple[str, str]]:
        """Each pair of accepted words that differ by one inserted, deleted or replaced letter, once.

        States of the composition are (state, edited or not, state). Until the edit both sides are in
        the same state; after it, both must read the same letters. Of a run of equal letters the last
        one counts as inserted, which makes the edit unique.
        """
        todo = [(initial, None)]
        while todo:
            state, path = todo.pop()
            arcs = list(self.arcs[state].items())
            start = None
            for i, (letter, after) in enumerate(arcs):
                for end in self._common(after, state, letter):
                    start = spelled(path) if start is None else start
                    yield start + letter + end, start + end
                for other, after_other in arcs[:i]:
                    for end in self._common(after, after_other):
                        start = spelled(path) if start is None else start
                        yield start + letter + end, start + other + end
                todo.append((after, (path, letter)))


def spelled(path: tuple | None) -> str:
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def divided(rows: DataFrame) -> DataFrame:
    """Rows ``before, middle, after, n`` with a part of the middle moved to either side.

    Two middles that differ by one edit, the shorter of m letters, agree in the first m // 2 letters or
    in the last m - m // 2. A middle of M letters can be the shorter one or have a letter more.
    """
    size = F.length("middle")

    def parts(m):
        head = F.floor(m / 2).cast("int")
        tail = (size - m + head).cast("int")
        return [
            F.struct(F.concat("before", F.substring("middle", F.lit(1), head)).alias("before"),
                     F.substring("middle", head + 1, size).alias("middle"), F.col("after")),
            F.struct(F.col("before"), F.substring("middle", F.lit(1), tail).alias("middle"),
                     F.concat(F.substring("middle", tail + 1, size), "after").alias("after"))]

    shares = F.array_distinct(F.array(*parts(size), *parts(F.greatest(size - 1, F.lit(0)))))
    return rows.select(F.explode(shares).alias("s"), "n").select("s.*", "n", F.xxhash64("s.before", "s.after").alias("context"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every pair of words one edit apart, in both directions."""
    def pairs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = sorted(zip(*[table.column(c).to_pylist() for c in ("before", "after", "middle", "n")]))
        acceptor, found, near, near_n, i = Acceptor(), [], [], [], 0
        while i < len(rows):
            before, after = rows[i][:2]
            counts = {}
            while i < len(rows) and rows[i][0] == before and rows[i][1] == after:
                counts[rows[i][2]] = rows[i][3]
                i += 1
            if len(counts) > 1:
                for a, b in acceptor.one_edit_pairs(acceptor.add(list(counts))):
                    first, second = before + a + after, before + b + after
                    found += first, second
                    near += second, first
                    near_n += counts[b], counts[a]
        return pa.table({"word": pa.array(found, pa.string()), "near": pa.array(near, pa.string()), "near_n": pa.array(near_n, pa.int64())})

    rows = words.select(F.lit("").alias("before"), F.col("word").alias("middle"), F.lit("").alias("after"), "n")
    found = None
    while True:
        rows = materialize(divided(rows), "contexts")
        large = materialize(rows.groupBy("context").count().where(F.col("count") > CONTEXT_WORDS), "large-contexts")
        any_large = not large.isEmpty()
        small = rows.join(large, "context", "left_anti") if any_large else rows
        buckets = max(1, rows.count() // TASK_WORDS)
        some = (small.groupBy(F.pmod("context", F.lit(buckets)).alias("bucket"))
                .applyInArrow(pairs, "word string, near string, near_n long"))
        found = some if found is None else found.union(some)
        if not any_large:
            return found.dropDuplicates(["word", "near"])
        rows = rows.join(large, "context", "left_semi")


def final_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the end of each chain of forms.

    Counts grow along a chain by the ratio, so it is short; each pass doubles the steps taken.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(roots.join(onward, "root", "left")
                              .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        discard(roots)
        roots = further
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def spelling_variants(docs: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Words of the texts with the more frequent form each is a variant of.

    Returns ``word, form, root, n, n_near, form_n``. A word's form is the most frequent word one edit
    away (of equals, the first in code-point order) if it occurs at least ``ratio`` times as often;
    ``root`` is the end of the chain of forms, the word itself if it has none. Null and empty texts
    hold no words; an empty table gives an empty result. Columns other than ``text`` are ignored.
    """
    words = materialize(count_words(docs), "vocabulary")
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    near_n = -F.col("best.minus_n")
    is_form = near_n >= ratio * F.col("n")
    judged = materialize(words.join(nearest, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, near_n).alias("form_n")), "forms")
    return (judged.join(final_forms(judged.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
