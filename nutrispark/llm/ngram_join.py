"""Documents whose sets of word 5-grams overlap: an exact Jaccard self-join and its connected groups.

Candidates come from rare-first prefix filtering: two sets can only reach the threshold if the
rarest quarter of each has an n-gram in common. Length, positional and suffix filters drop most
candidates before their texts are compared, once per pair. Because the result is groups, not pairs,
documents that are already connected are never compared again; a group of thousands of near copies
costs a few comparisons per document instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrispark.llm.hashing import SubstringHashes, mixed
from nutrispark.llm.tables import NO_ID, hashed_counts, keyed_rows, keyed_texts, map_batches, original_id, read, slices_by_size
from nutrispark.operators.components import connected_components
from nutrispark.sources.store import discard, materialize

WORDS = 5
PERCENT = 75
COUNT_BITS = 23
RANGES = 16
SLICE = 2 ** 21
# Keys of eight bytes that are broadcast at most.
FEW_KEYS = 500_000


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct 5-grams, A-Z lower-cased.

    Words are runs of anything but ASCII white space. A text of one to four words has one n-gram
    with all of them; without words the set is empty.
    """
    for part in slices_by_size([len(t or "") + 1 for t in texts], SLICE):
        words = [(t or "").encode("utf-8").lower().split() for t in texts[part]]
        buffer = np.frombuffer(b"\n".join([b" ".join(w) for w in words]) + b"\n", np.uint8)
        ends = np.flatnonzero((buffer == 32) | (buffer == 10))
        starts = np.concatenate([[0], ends[:-1] + 1])
        first = 0
        hashes = SubstringHashes(buffer)
        for text_words in words:
            n = len(text_words)
            last = first + max(n, 1)
            if n == 0:
                yield np.zeros(0, np.uint64)
            else:
                grams = max(1, n - WORDS + 1)
                found = np.sort(hashes.of(starts[first:first + grams], ends[last - grams:last]))
                yield found[np.append(True, found[1:] != found[:-1])]
            first = last


def set_key(values: np.ndarray) -> int:
    """One 64-bit number for a whole set, equal for equal sets."""
    places = np.arange(1, len(values) + 1, dtype=np.uint64)
    return int(mixed(np.bitwise_xor.reduce(mixed(values + places), keepdims=True)).view(np.int64)[0]) if len(values) else 0


def document_sets(texts: DataFrame) -> DataFrame:
    """``_id, _tag, n, key, sizes``: size and key of each set, and how many hashes fall into each of 16 ranges."""

    def run(batch: pa.RecordBatch):
        sets = list(shingle_sets(batch.column("text").to_pylist()))
        yield {"_id": batch.column("_id"), "_tag": batch.column("_tag"), "n": [len(s) for s in sets],
               "key": [set_key(s) for s in sets],
               "sizes": [np.bincount((s >> np.uint64(60)).astype(np.int64), minlength=RANGES).astype(np.int32) for s in sets]}

    return map_batches(texts, run, "_id bigint, _tag int, n bigint, key bigint, sizes array<int>")


def rare_prefixes(texts: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """``gram, key, n, at``: the rarest n-grams of each set, so many that sets in reach of each other share one.

    All sets use one order: by the magnitude of the corpus count of the n-gram's cell, then by hash.
    The cells need not tell all n-grams apart, since any common order gives complete results.
    """
    magnitude = np.frexp(counts.astype(np.float64))[1].astype(np.uint8)  # 2**COUNT_BITS bytes, whatever the corpus
    shared = texts.sparkSession.sparkContext.broadcast(magnitude)

    def run(batch: pa.RecordBatch):
        grams, keys, sizes, places = [], [], [], []
        for values in shingle_sets(batch.column("text").to_pylist()):
            n = len(values)
            if not n:
                continue
            rank = shared.value[(values >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64)
            order = np.argsort((rank << np.uint64(58)) | (values >> np.uint64(6)), kind="stable")
            prefix = n - -(-percent * n // 100) + 1
            grams.append(values[order[:prefix]])
            keys.append(np.full(prefix, set_key(values)))
            sizes.append(np.full(prefix, n))
            places.append(np.arange(prefix))
        if grams:
            yield {"gram": np.concatenate(grams).view(np.int64), "key": np.concatenate(keys),
                   "n": np.concatenate(sizes), "at": np.concatenate(places)}

    return map_batches(texts, run, "gram bigint, key bigint, n int, at int")


def _reach(percent: int, n: Column, m: Column) -> Column:
    """Smallest intersection of sets of sizes n and m that reaches the threshold."""
    return F.ceil(F.lit(percent) * (n + m) / F.lit(100 + percent))


def plausible(pairs: DataFrame, sets: DataFrame, percent: int, one_each: bool = False) -> DataFrame:
    """Distinct ``a, b`` that pass the length, positional and suffix filters.

    With ``one_each``, only the partner with which ``a`` shares the most n-grams is taken.

    ``pairs`` has key, size and place of the shared n-gram on both sides. Before the first n-gram that two
    sets share they have none in common, so what follows in the shorter rest must reach the threshold alone;
    n-grams shared later need not pass. The suffix filter compares how many hashes both sets have in each
    range: the differences add up to no more than the sets' own.
    """
    n, m = F.col("n"), F.col("m")
    near = pairs.where((100 * F.least(n, m) >= percent * F.greatest(n, m))
                       & (F.least(n - F.col("at"), m - F.col("bt")) >= _reach(percent, n, m)))
    if one_each:
        shared = F.struct("count", "b")
        near = near.groupBy("a", "b").count().groupBy("a").agg(F.max(shared).alias("most")).select("a", "most.b")
    near = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left, right = (sets.select(F.col("key").alias(c), F.col("n").alias(f"n_{c}"), F.col("sizes").alias(f"s_{c}")) for c in "ab")
    apart = F.expr("aggregate(zip_with(s_a, s_b, (x, y) -> abs(x - y)), 0, (s, x) -> s + x)")
    return (near.join(left, "a").join(right, "b")
            .where(apart <= F.col("n_a") + F.col("n_b") - 2 * _reach(percent, F.col("n_a"), F.col("n_b"))).select("a", "b"))


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets truly reach the threshold. ``texts`` has one text per key."""

    def run(batch: pa.RecordBatch):
        ok = []
        for a, b in zip(shingle_sets(batch.column("text_a").to_pylist()), shingle_sets(batch.column("text_b").to_pylist())):
            common = len(np.intersect1d(a, b, assume_unique=True))
            ok.append(100 * common >= percent * (len(a) + len(b) - common))
        keep = pa.array(ok, pa.bool_())
        yield {c: batch.column(c).filter(keep) for c in "ab"}

    keys = materialize(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "compared")
    if keys.count() <= FEW_KEYS:  # then the other texts are left out before the shuffle
        texts = texts.join(F.broadcast(keys), "key", "left_semi")
    left, right = (texts.select(F.col("key").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return map_batches(pairs.join(left, "a").join(right, "b"), run, "a bigint, b bigint")


def connect(shared: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``id, component``: connected groups of the keys that have links, from the shared prefix n-grams.

    First each set is compared with one other: of its neighbours and the first sets in the n-grams' lists,
    ordered by size and then by changing hashes, the most frequent. A group of near copies so gathers around
    its first set instead of forming a long chain. That goes on while it still connects many. Then all
    remaining pairs of sets that share an n-gram and are not yet connected are compared, so no link between
    groups is lost.
    """
    links, groups, turn, exhaustive = None, None, 0, False
    while True:
        rows = shared if groups is None else shared.join(groups.withColumnRenamed("id", "key"), "key", "left")
        rows = rows.withColumn("component", F.col("key") if groups is None else F.coalesce("component", "key"))
        group = Window.partitionBy("gram")
        rows = rows.withColumn("low", F.min("component").over(group)).withColumn("high", F.max("component").over(group))
        rows = materialize(rows.where("low != high").select("gram", "key", "n", "at", "component"), "open")
        open_sets = rows.select("key").distinct().count()
        if not open_sets:
            break
        if exhaustive:
            other = rows.select("gram", F.col("key").alias("b"), F.col("n").alias("m"), F.col("at").alias("bt"),
                                F.col("component").alias("other"))
            pairs = rows.withColumnRenamed("key", "a").join(other, "gram").where("component < other")
        else:
            order = group.orderBy("n", "key") if turn == 0 else group.orderBy(F.xxhash64("key", F.lit(turn)))
            entry = F.struct("key", "n", "at", "component")
            near = F.array_distinct(F.array(F.lag(entry).over(order), F.first(entry).over(order)))
            pairs = rows.select(F.col("key").alias("a"), "n", "at", "component", near.alias("near"))
            pairs = pairs.select("a", "n", "at", "component", F.explode("near").alias("p")).where("p is not null")
            pairs = pairs.select("a", "n", "at", "component", F.col("p.key").alias("b"), F.col("p.n").alias("m"),
                                 F.col("p.at").alias("bt"), F.col("p.component").alias("other")).where("component != other")
        candidates = materialize(plausible(pairs, sets, percent, one_each=not exhaustive), "candidates")
        new = materialize(verified(candidates, texts, percent), "links")
        discard(rows)
        discard(candidates)
        found = new.count()
        links = new if links is None else links.unionByName(new)
        if found:
            # Between turns most connections will do: a pair that is not known as connected is compared once more.
            groups = connected_components(None, links.select(F.col("a").alias("src"), F.col("b").alias("dst")),
                                          passes=None if exhaustive else 2)
        if exhaustive:
            break
        turn += 1
        exhaustive = found * 10 < open_sets
    return groups if groups is not None else sets.select(F.col("key").alias("id"), F.col("key").alias("component")).limit(0)


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``_id, _tag, n, component, group``: each document's set size and the smallest id connected with it.

    ``group`` tells groups apart even if ids repeat in the table; it is null for empty sets.
    Two documents are linked if their n-gram sets' intersection is at least ``percent`` of their
    union. Null and empty texts, and texts of white space, have empty sets and stand alone. A null
    id names a group only if no other member has one.
    """
    texts = keyed_texts(docs)
    counts = hashed_counts(texts.select("text"), lambda batch: shingle_sets(batch.column("text").to_pylist()), COUNT_BITS)
    members = materialize(document_sets(texts), "sets")
    sets = materialize(members.where("n > 0").groupBy("key").agg(
        F.first("n").alias("n"), F.first("sizes").alias("sizes"), F.min(F.struct("_id", "_tag")).alias("owner")), "kinds")
    by_gram = Window.partitionBy("gram").orderBy("n", "key")
    everywhere = by_gram.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = rare_prefixes(texts, counts, percent).select(
        "*", F.lag("key").over(by_gram).alias("before"), F.min("key").over(everywhere).alias("low"),
        F.max("key").over(everywhere).alias("high"))
    shared = materialize(shared.where("low != high and (before is null or before != key)").select("gram", "key", "n", "at"), "shared")
    owners = sets.join(shared.select("key").distinct(), "key", "left_semi").select("key", "owner.*")
    kinds = materialize(texts.join(owners, ["_id", "_tag"]).dropDuplicates(["_id", "_tag"]).select("key", "text"), "texts")
    groups = connect(shared, sets, kinds, percent)
    discard(shared)
    discard(kinds)

    grouped = members.join(groups.withColumnRenamed("id", "key"), "key", "left").select(
        "_id", "_tag", "n", F.when(F.col("n") > 0, F.coalesce("component", "key")).alias("group"))
    names = grouped.where("group is not null").groupBy("group").agg(F.min(F.when(F.col("_id") != NO_ID, F.col("_id"))).alias("name"))
    return grouped.join(names, "group", "left").select(
        "_id", "_tag", "n", F.coalesce("name", "_id").alias("component"), "group")


def keep_one_per_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without near copies: of each connected group the document with the smallest id stays.

    Rows without an id go before rows with one, and of rows repeated in full one stays. Texts without
    words stay, as they are linked with nothing.
    """
    groups = materialize(similar_groups(docs, percent).where("n > 0"), "groups")
    place = F.struct((F.col("_id") == NO_ID).alias("nameless"), "_id", "_tag")
    keep = groups.groupBy("group").agg(F.min(place).alias("keep")).select("keep._id", "keep._tag")
    gone = materialize(groups.select("_id", "_tag").join(keep, ["_id", "_tag"], "left_anti").distinct(), "near-copies")
    twice = materialize(groups.groupBy("_id", "_tag").count().where("count > 1").select("_id", "_tag"), "repeated-rows")
    rows = keyed_rows(docs).join(gone, ["_id", "_tag"], "left_anti")
    once = rows.join(twice, ["_id", "_tag"], "left_anti")
    return once.unionByName(rows.join(twice, ["_id", "_tag"]).dropDuplicates(["_id", "_tag"])).select("_row.*")


def ngram_join(spark: SparkSession, root: str) -> DataFrame:
    """The group of similar documents of every document."""
    return similar_groups(read(spark, root, "documents")).select(
        original_id(), F.col("n").alias("n_shingles"),
        F.when(F.col("component") != NO_ID, F.col("component")).alias("component_id"))
