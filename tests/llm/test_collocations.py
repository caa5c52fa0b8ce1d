"""Collocations against plain counting of all phrases, with ample and with scarce counters."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from nutrispark.llm import collocations as c

SCHEMA = "text string, lang string, phrase string, n string, words string"


def expected(rows, threshold, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for m in range(1, 5):
                counts[lang].update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 1, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return result


@pytest.mark.parametrize("counters", [c.COUNTERS, 64])
def test_equals_plain_counting(spark, monkeypatch, counters):
    monkeypatch.setattr(c.frequent_phrases, "__defaults__", (c.LONGEST, c.THRESHOLD, counters))
    monkeypatch.setattr(c, "GATHERED", 500)
    monkeypatch.setattr(c, "TEXT_BYTES", 3000)
    rng = random.Random(5)
    words = ["the", "of", "New", "York", "été", "a", "\x00", "x-ray", "日本"] + [f"w{i}" for i in range(300)]
    rows = [(None, "en"), ("", "en"), (" \t\n", None), ("..!", "fr"), ("one " * 5000, "en")]
    for _ in range(300):
        text = "".join(rng.choice(words[:9] if rng.random() < 0.6 else words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(60))
        rows.append((text + " new york stock exchange" * rng.randint(0, 1), rng.choice(["en", "en", "fr", None])))
    rows += rows[-20:]
    docs = spark.createDataFrame([(*r, "clash", None, "clash") for r in rows], SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in c.collocations(docs, top=50).collect())
    assert found == sorted(expected(rows, 30, 50)) and len(found) > 30


def test_summary_keeps_every_frequent_mark():
    rng = np.random.default_rng(2)
    marks = np.concatenate([rng.integers(0, 2 ** 32, 20_000), np.repeat(rng.integers(0, 2 ** 32, 50), 30)]).astype(np.uint32)
    rng.shuffle(marks)
    summary = c.Summary(len(marks) // 30 + 1)
    for part in np.array_split(marks, 40):
        summary.add(*np.unique(part, return_counts=True))
    summary.merge()
    values, counts = np.unique(marks, return_counts=True)
    kept = summary.marks[summary.counts + summary.lost >= 30]
    assert summary.lost < 30 and np.isin(values[counts >= 30], kept).all() and len(summary.marks) <= summary.counters


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
