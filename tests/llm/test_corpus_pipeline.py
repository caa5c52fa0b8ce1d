"""The whole preparation job over small tables: what each stage must drop is gone, everything else is encoded."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write(spark, root, rows):
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_run(spark, tmp_path):
    rng = random.Random(8)
    texts = {i: [f"w{rng.randrange(5000)}" for _ in range(120)] for i in range(1, 9)}
    near = texts[3][:60] + ["changed"] + texts[3][61:]
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    rows += [(20, " ".join(near)), (21, rows[4][1]), (22, None), (23, ""), (24, "too short"), (25, "again and again " * 60)]
    result = corpus_pipeline.run(spark, write(spark, str(tmp_path), rows))
    assert {r.doc_id for r in result.collect()} == set(texts)
    assert result.where("length(tokens) > 0").count() == result.count()


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, str(tmp_path), [])).count() == 0
