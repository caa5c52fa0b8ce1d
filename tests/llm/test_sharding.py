"""Shards hold every row once, are equally long and have the mixture of the whole; compared with a plain sort."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

from nutrispark.llm import sharding

SCHEMA = "doc_id long, text string, source string, shard string, slot string, _shard int"


def rows_of(n):
    rows = [(i, f"text é {i}" if i % 50 else [None, ""][i % 100 // 50], "big" if i % 3 else ["mid", None, f"small{i}" if i < 80 else "mid"][i // 3 % 3], "clash", None, i)
            for i in range(n)]
    return rows + rows[:7] + [(None, "no id", "big", None, None, None)] * 3


def test_shards_are_equal_and_mixed(spark):
    rows = rows_of(3000)
    places = sharding.shard_places(spark.createDataFrame(rows, SCHEMA), shards=7).toPandas()
    assert len(places) == len(rows)
    assert Counter(zip(places["size"], places.text_crc32)) == Counter(
        (len((r[1] or "").encode()) + 16, crc32((r[1] or "").encode())) for r in rows)
    sizes = places.groupby("shard").size()
    assert list(sizes.index) == list(range(7)) and sizes.max() - sizes.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in places.groupby("shard"))
    for _, shares in places.fillna({"source": "none"}).groupby(["source", "shard"]).size().unstack(fill_value=0).iterrows():
        assert shares.max() - shares.min() <= 2


def test_order_equals_plain_sort(spark):
    docs = spark.createDataFrame(rows_of(500), SCHEMA)
    ranked = sharding.ranks_in_sources(docs.selectExpr("doc_id as _id", "0 as _tag", "source", "xxhash64(doc_id) as _shuffled")).toPandas()
    for _, group in ranked.fillna({"source": "none"}).groupby("source"):
        assert sorted(group["rank"]) == list(range(1, len(group) + 1)) and (group.source_rows == len(group)).all()
        by_rank = group.sort_values("rank")
        assert (by_rank._shuffled.astype("uint64").diff().dropna() >= 0).all()


def test_written_rows_are_whole_and_in_order(spark, tmp_path):
    rows = rows_of(200)
    docs = spark.createDataFrame(rows, SCHEMA)
    sharding.write_shards(docs, str(tmp_path / "out"), shards=3, files=5)
    written = spark.read.parquet(str(tmp_path / "out"))
    assert Counter(tuple(r) for r in written.drop("__shard").collect()) == Counter(rows)
    slots = {r._id: r.slot for r in sharding.shard_places(docs, shards=3).where("_id > 6").collect()}
    for file in sorted((tmp_path / "out").rglob("*.parquet")):
        found = [slots[r.doc_id] for r in spark.read.parquet(str(file)).collect() if (r.doc_id or 0) > 6]
        assert found == sorted(found)


def test_empty_table(spark):
    assert sharding.shard_places(spark.createDataFrame([], SCHEMA)).count() == 0
