"""Groups of similar documents against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from nutrispark.llm import ngram_join


def shingles(text: str | None) -> frozenset:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def made_up_texts(seed: int) -> dict[int, str | None]:
    """Texts invented for the test: near copies at all distances from the threshold, and chains of them."""
    rng = random.Random(seed)
    vocabulary = ["w%d" % i for i in range(400)] + ["É", "Word", "word", "\x1f"]
    texts: list[str | None] = [None, "", " \n\t", "one two", "ONE  two", "one two three", "a b c d e", "A b c d e f"]
    for _ in range(40):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 6)):
            texts.append(rng.choice((" ", "\n")).join(words))
            for _ in range(rng.randint(0, 3)):
                words = list(words)
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rng.shuffle(texts)
    return {i * 7 + 3: t for i, t in enumerate(texts)}


def test_equals_brute_force(spark):
    texts = made_up_texts(5)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, key string")
    got = {r._id: (r.n, r.component) for r in ngram_join.similar_groups(docs).collect()}
    want = brute_force(texts)
    assert 10 < len({c for _, c in want.values()}) < len(want) - 20
    assert got == want
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in want.values()}


def test_odd_tables(spark):
    schema = "doc_id bigint, text string"
    assert ngram_join.similar_groups(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (4, "other"), (None, None)], schema)
    got = sorted((r.n, r.component) for r in ngram_join.similar_groups(docs).collect() if r.n)
    assert got == [(1, 4), (26, 4), (26, 4), (26, 4)]
    kept = ngram_join.keep_one_per_group(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (4, text), (4, "other")]
