"""Pairs one edit apart against a comparison of all words, forms and roots against plain loops."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from nutrispark.llm import spelling_variants as sv

SCHEMA = "doc_id long, text string, word string, near string, n string"


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    return any(a[:i] + a[i + 1:] == b or (len(a) == len(b) and a[:i] + a[i + 1:] == b[:i] + b[i + 1:]) for i in range(len(a))) and a != b


def expected(texts, ratio=10):
    counts = Counter()
    for text in texts:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", lowered))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


@pytest.mark.parametrize("context_words", [sv.CONTEXT_WORDS, 40])
def test_equals_comparison_of_all_words(spark, monkeypatch, context_words):
    monkeypatch.setattr(sv, "CONTEXT_WORDS", context_words)  # 40: contexts are divided again
    rng = random.Random(3)
    stems = ["".join(rng.choices("abé", k=rng.randint(6, 10))) for _ in range(12)] + ["aaaaaaaa", "abababab"]
    texts = [None, "", "short words only", "x" * 2_000 + " " + "x" * 2_001, "x" * 2_000 + " " + "x" * 2_001]
    for _ in range(60):
        words = []
        for _ in range(60):
            word = rng.choice(stems[:3] if rng.random() < 0.7 else stems)
            if rng.random() < 0.15:
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "a", "É", "B"]) + word[at + rng.randint(0, 1):]
            words.append(word.upper() if word.isascii() and rng.random() < 0.1 else word)
        texts.append(" ".join(words))
    texts.append("unchained " * 200 + "unchaine " * 20 + "nchaine nchaine")
    docs = spark.createDataFrame([(i, t, "clash", None, "clash") for i, t in enumerate(texts)], SCHEMA)
    found = {tuple(r) for r in sv.spelling_variants(docs).collect()}
    assert found == expected(texts)
    assert any(form and root != form for _, form, root, *_ in found)


def test_empty_table(spark):
    found = sv.spelling_variants(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
