"""Linked vectors against an exact comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np

from nutrispark.llm import embedding_dedup


def brute_force(rows):
    usable = {i: np.array(v, float) for i, v in rows
              if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    links = {i: set() for i, _ in rows}
    for i, a in usable.items():
        for j, b in usable.items():
            if i < j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                links[i].add(j)
                links[j].add(i)
    return links


def made_up_vectors():
    """Vectors invented for the test: tight groups, chains, scaled and exact copies, and unusable ones."""
    random = np.random.RandomState(3)
    vectors = [None, [], [0.0] * 32, [1.0] * 31 + [None], [1.0] * 31 + [math.nan], [math.inf] + [1.0] * 31, [1.0, 2.0]]
    for _ in range(60):
        base = random.standard_normal(32)
        for _ in range(random.randint(1, 9)):
            vectors.append(list(map(float, base)))
            base = base + random.uniform(0, 0.3) * random.standard_normal(32)
    vectors += vectors[-30:-20] + [[x * 3 for x in v] for v in vectors[-20:-15]]
    return [(i + 100, v) for i, v in enumerate(vectors)]


def test_finds_links_and_nothing_else(spark):
    rows = made_up_vectors()
    want = brute_force(rows)
    for block in (10_000, 3):
        got = {r.vec_id: r for r in embedding_dedup.similar_vectors(
            spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), block=block).collect()}
        assert set(got) == set(want)
        assert all(got[i].n_links <= len(want[i]) for i in want)
        assert sum(r.n_links for r in got.values()) >= 0.95 * sum(map(len, want.values())) > 100
        assert all(got[i].component_id == i and got[i].kept and not got[i].n_links for i in range(100, 107))
        assert all(got[i].component_id == got[got[i].component_id].component_id for i in got)
        if all(got[i].n_links == len(want[i]) for i in want):
            assert all(got[i].component_id == got[j].component_id for i in want for j in want[i])


def test_empty_table_and_repeated_rows(spark):
    schema = "vec_id bigint, embedding array<float>, kind string"
    assert embedding_dedup.similar_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(7, [1.0, 0.0], "a"), (7, [1.0, 0.0], "a"), (None, [2.0, 0.0], None), (9, None, None)]
    got = embedding_dedup.similar_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in got) == [
        (0, 2, 7, False), (7, 2, 7, True), (7, 2, 7, True), (9, 0, 9, True)]
