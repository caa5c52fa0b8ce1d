"""Removal of passages of three or more lines or sentences that repeat across a corpus."""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nutrispark.llm.hashing import mixed
from nutrispark.llm.tables import keyed_rows, keyed_texts, map_batches, read

WINDOW = 3
BLANK = " \t\r"
# A line, or a piece of it up to a sentence end. Pieces have over 20 characters before that end, so
# initials and abbreviations do not count as sentences.
_PART = re.compile(r"""[^\n]{20,}?(?:[.!?\u2026]["'\u201d\u2019\u00bb)\]]*[ \t\r]+|[\u3002\uff01\uff1f][\u300d\u300f\u201d\u2019]*[ \t\r]*)|[^\n]+""")


def window_hashes(text: str) -> np.ndarray:
    """Two 64-bit hashes for each window of three consecutive parts; a text of fewer parts is one window."""
    parts = [part for p in _PART.findall(text) if (part := p.strip(BLANK))]
    if not parts:
        return np.zeros((0, 2), np.uint64)
    digests = b"".join([blake2b(p.encode("utf-8", "surrogatepass"), digest_size=16).digest() for p in parts])
    hashes = np.frombuffer(digests.ljust(16 * WINDOW, b"\0"), np.uint64).reshape(-1, 2)
    n = len(hashes) - WINDOW + 1
    windows = np.zeros((n, 2), np.uint64)
    for i in range(WINDOW):
        windows = mixed(windows + hashes[i:i + n])
    return windows


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``_id, _tag, starts``: where later occurrences of repeated windows begin, counted in parts.

    Parts are the non-blank lines, broken at sentence ends, so a passage is found however its
    paragraphs are set; a window is three consecutive ones. Of equal windows the first stays, in order of
    document id, then content, then position. Windows meet by a 128-bit hash; the first
    occurrence is a minimum, which Spark combines before the shuffle, so a window found in a
    third of all documents still leaves each map task as one row.
    """
    def hashed(batch: pa.RecordBatch):
        found = [window_hashes(text or "") for text in batch.column("text").to_pylist()]
        sizes = [len(f) for f in found]
        rows = pa.array(np.repeat(np.arange(len(sizes)), sizes))
        both = np.concatenate([np.zeros((0, 2), np.uint64), *found]).view(np.int64)
        yield {"_id": batch.column("_id").take(rows), "_tag": batch.column("_tag").take(rows),
               "at": np.concatenate([np.zeros(0, np.int32), *(np.arange(n, dtype=np.int32) for n in sizes)]),
               "a": np.ascontiguousarray(both[:, 0]), "b": np.ascontiguousarray(both[:, 1])}

    windows = map_batches(texts, hashed, "_id bigint, _tag int, at int, a bigint, b bigint")
    place = F.struct("_id", "_tag", "at")
    first = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    return (windows.join(first.select("a", "b", "first"), ["a", "b"]).where(place > F.col("first"))
            .groupBy("_id", "_tag").agg(F.collect_set("at").alias("starts")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``_row``, with ``_lines`` (text, n_lines, n_removed): its text without repeated passages.

    The covered parts of all later occurrences are merged, so overlapping windows remove a long
    passage once. What stays of a line keeps its white space; ``n_removed`` counts the lines of which
    nothing stays. Blank lines are never compared; one goes when the lines around it both go.
    A text of fewer than three parts goes if an earlier text has just the same parts.
    """
    found = repeated_windows(keyed_texts(docs))
    rows = keyed_rows(docs)
    joined = (rows.join(found, ["_id", "_tag"], "left")
              .select("_row", F.col("_row.text").cast("string").alias("text"), "starts"))

    def cleaned(text: str | None, starts: list[int] | None) -> tuple[str | None, int, int]:
        lines = text.split("\n") if text is not None else []
        if not starts:
            return text, len(lines), 0
        parts = [_PART.findall(line) if line.strip(BLANK) else [] for line in lines]
        ends = np.cumsum([len(p) for p in parts])
        edges = np.zeros(ends[-1] + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, np.minimum(np.asarray(starts) + WINDOW, ends[-1]), -1)
        covered = np.cumsum(edges) > 0
        full = np.array([bool(p) for p in parts])
        gone = np.zeros(len(lines), bool)
        for i in np.flatnonzero(full):
            out = covered[ends[i] - len(parts[i]):ends[i]]
            gone[i] = out.all()
            if out.any() and not gone[i]:
                tail = lines[i][len(lines[i].rstrip(BLANK)):]
                lines[i] = "".join(p for p, o in zip(parts[i], out) if not o).rstrip(BLANK) + tail
        before = np.maximum.accumulate(np.where(full, np.arange(len(lines)), -1))
        after = np.minimum.accumulate(np.where(full, np.arange(len(lines)), len(lines))[::-1])[::-1]
        inner = ~full & (before >= 0) & (after < len(lines))
        gone[inner] = gone[before[inner]] & gone[after[inner]]
        return "\n".join(line for line, out in zip(lines, gone) if not out), len(lines), int(gone.sum())

    def clean(batch):
        done = [cleaned(t, s) for t, s in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist())]
        yield {"_row": batch.column("_row"), "_lines": [dict(zip(("text", "n_lines", "n_removed"), d)) for d in done]}

    lines = StructType.fromDDL("_lines struct<text:string,n_lines:bigint,n_removed:bigint>")
    return map_batches(joined, clean, StructType([rows.schema["_row"], *lines]))


def replace_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with cleaned texts; documents of which no word is left go. ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(docs).where("_lines.n_removed = 0 or trim(BOTH ' \t\r\n' FROM _lines.text) != ''")
    new = {"text": F.col("_lines.text"), "n_chars": F.length("_lines.text").cast("long")}
    return cleaned.select(*[new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of three lines or sentences that an earlier document, or an earlier place, already holds."""
    out = drop_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
    return out.select("_row.doc_id", "_lines.text", "_lines.n_lines", "_lines.n_removed")
