"""Repeated byte strings against a brute-force search."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from nutrispark.llm import suffix_dedup


def brute_force(texts: list[str | None], length: int) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Texts invented for the test: shared passages in changing surroundings, copies, runs of one letter."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (45, 60, 90, 300)]
    texts: list[str | None] = [None, "", "a", "x" * 199, "x" * 200, "y" * 450, prose(30)]
    for _ in range(60):
        parts = [prose(rng.randint(0, 80)) for _ in range(rng.randint(1, 3))]
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(shared)
            cut = rng.randint(0, 40)
            parts.insert(rng.randint(0, len(parts)), passage[cut:len(passage) - rng.randint(0, 30)])
        texts.append("".join(parts))
    return texts + texts[8:12] + [texts[-1]]


@pytest.mark.parametrize("seed, sizes", [(1, {}), (2, {"piece": 500, "chunk": 7})])
def test_equals_brute_force(spark, seed, sizes):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id bigint, text string, n_bytes string")
    rows = suffix_dedup.drop_repeated_bytes(docs, **sizes).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows}
    want = brute_force(texts, suffix_dedup.LENGTH)
    assert sum(w[1] > 0 for w in want) > 20
    assert [got[i] for i in range(len(texts))] == want


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id bigint, text string"
    assert suffix_dedup.drop_repeated_bytes(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(100)))
    rows = suffix_dedup.drop_repeated_bytes(spark.createDataFrame([(1, text), (1, text), (None, "short")], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, len(text)), (1, len(text))]
