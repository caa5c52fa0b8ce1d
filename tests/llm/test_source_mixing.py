"""Domain classifier by held-out accuracy, and the rates by the totals they reach."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from nutrispark.llm import source_mixing
from nutrispark.llm.tables import read


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labelled = source_mixing.labelled_texts(read(spark, root, "documents"), read(spark, root, "labels"))
    held_out = F.pmod(F.xxhash64("_id", F.lit(9)), F.lit(4)) == 0
    model = source_mixing.fit_domains(labelled.where(~held_out))
    rows = source_mixing.score(labelled.where(held_out), model, "domain").select("domain", "p").collect()
    truth, p = np.array([r.domain for r in rows]), np.array([r.p for r in rows])
    right = p.argmax(axis=1) == truth
    print("accuracy", right.mean(), [right[truth == k].mean() for k in range(3)], np.bincount(truth), model.confidence)
    assert np.allclose(p.sum(axis=1), 1)
    assert right.mean() > 0.9 and min(right[truth == k].mean() for k in range(3)) > 0.6


def test_totals_match_targets(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    mixed = source_mixing.source_mixing(spark, root).toPandas()
    totals = np.array([(mixed.rate * mixed.tokens * mixed[f"p_{d}"]).sum() for d in source_mixing.DOMAINS])
    assert (mixed.rate >= 0).all()
    assert abs(totals / totals.sum() - np.array(source_mixing.TARGETS)).max() < 0.02
    assert abs((mixed.copies * mixed.tokens).sum() / (mixed.rate * mixed.tokens).sum() - 1) < 0.1


def least_squares(p, tokens, goal):
    """Nonnegative rates by minimizing the same sum of squares over one document at a time."""
    weighted = p * tokens[:, None]
    inverse = np.linalg.inv(source_mixing.measure(weighted.T @ p))
    rate = np.ones(len(p))
    for _ in range(3000):
        for i, row in enumerate(weighted):
            slope = row @ inverse @ (weighted.T @ rate - goal) + source_mixing.EVENNESS * tokens[i] * (rate[i] - 1)
            rate[i] = max(0, rate[i] - slope / (row @ inverse @ row + source_mixing.EVENNESS * tokens[i]))
    return rate


@pytest.mark.parametrize("targets", [(0.85, 0.15, 0.0), (0.2, 0.3, 0.5), (0.0, 1.0, 0.0)])
def test_rates_equal_a_plain_solver(spark, targets):
    rng = np.random.default_rng(6)
    p, tokens = rng.dirichlet([0.7, 0.4, 0.4], 30), rng.integers(1, 900, 30)
    scored = spark.createDataFrame([(int(t), row.tolist()) for t, row in zip(tokens, p)], "tokens bigint, p array<double>")
    found = source_mixing.rates(p, source_mixing.fit_rates(scored, targets, epochs=1.0, tolerance=1e-9))
    goal = np.array(targets) * max(t / s for t, s in zip(tokens @ p, targets) if s > 0)
    assert np.allclose(found, least_squares(p, tokens, goal), atol=1e-3)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, "", 4), (None, "a b", 5), (2, "c d", 6), (2, "c d", 6)], "doc_id bigint, text string, copies int")
    labels = spark.createDataFrame([(2, 1, 0), (2, 1, 0), (None, 1, 1), (1, None, 0)], "doc_id bigint, quality int, toxic int")
    rows = source_mixing.mixed_documents(docs, labels.limit(0)).collect()
    assert len(rows) == 5 and all(np.isclose(sum(r.p), 1) for r in rows)
    assert source_mixing.mix(docs, labels).columns == docs.columns
    assert source_mixing.mixed_documents(docs.limit(0), labels).count() == 0
