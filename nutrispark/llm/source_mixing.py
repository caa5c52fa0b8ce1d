"""Mixing documents to target shares of domains that a classifier assigns softly.

A table of labelled documents trains a word classifier, which gives every document a probability
for each domain. Each document then gets a rate, the number of times it should be read, such that
the expected tokens of all domains match their targets. The rates solve a nonnegative least-squares
problem with one unknown per document. The gradient of a document's rate depends on its domain
probabilities alone, so the steps of the projected gradient add up to one number per domain, and
each step is one small sum over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nutrispark.llm.hashing import SubstringHashes, mixed
from nutrispark.llm.tables import keyed_rows, keyed_texts, map_batches, original_id, read, slices_by_size
from nutrispark.sources.store import materialize

DOMAINS = ("good", "poor", "toxic")
TARGETS = (0.85, 0.15, 0.0)
# Labelled documents that the classifier learns from, at most; a quarter of them sets its confidence.
TRAINING_DOCUMENTS = 20_000
# How often the domain that is most abundant for its target is read.
EPOCHS = 1.25
# Weight of keeping rates near one against meeting the targets, whose last hundredths would cost many clean documents.
EVENNESS = 0.01
WORD_BITS = 18
# Lengths in bytes.
BEGINNINGS = (4, 6)
# Standard deviations by which a feature's count in a domain must exceed its expected one.
SIGNIFICANT = 4.0
SLICE = 2 ** 21
# Shares of wrong labels that are tried with each confidence, so that a few of them don't make every posterior doubtful.
WRONG_LABELS = (0.01, 0.02, 0.05, 0.1, 0.2)


# What a byte belongs to: white space, a word (all of UTF-8 beyond ASCII counts as letters), a run of symbols, or a number.
_SPACE, _LETTER, _SYMBOL, _DIGIT = range(4)
_KINDS = np.full(256, _LETTER, np.uint8)
_KINDS[:128] = [_SPACE if chr(b).isspace() and b < 28 or b == 32 else _DIGIT if chr(b).isdigit() else
                _LETTER if chr(b).isalpha() else _SYMBOL for b in range(128)]


def text_features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(cells, owner, sizes) for runs of texts: the hash cells of each text's different features, the place of that
    text in the run, and the number of words of each text.

    Features are lower-cased words, runs of symbols, and the beginnings of longer words, which stand for
    their inflected forms. A feature found 2, 4, 8, ... times counts as a further one for each of these steps.
    """
    for part in slices_by_size([len(t or "") + 1 for t in texts], SLICE):
        raw = [(t or "").lower().encode("utf-8") for t in texts[part]]
        text_ends = np.cumsum([len(r) + 1 for r in raw])
        buffer = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
        kinds = _KINDS[buffer]
        bounds = np.flatnonzero(np.diff(kinds, prepend=255, append=255))
        starts, ends = bounds[:-1], bounds[1:]
        after_space = np.append(True, kinds[starts[1:] - 1] == _SPACE) & (kinds[starts] != _SPACE)
        sizes = np.bincount(np.searchsorted(text_ends, starts[after_space], "right"), minlength=len(raw))

        useful = (kinds[starts] == _LETTER) | (kinds[starts] == _SYMBOL)
        starts, ends = starts[useful], ends[useful]
        hashes = SubstringHashes(buffer)
        found, places = [hashes.of(starts, ends)], [starts]
        for length in BEGINNINGS:
            longer = starts[(ends - starts > length) & (kinds[starts] == _LETTER)]
            found.append(mixed(hashes.of(longer, longer + length) + np.uint64(length)))
            places.append(longer)
        cells = (np.concatenate(found) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        owner = np.searchsorted(text_ends, np.concatenate(places), "right")
        different, times = np.unique(owner << WORD_BITS | cells, return_counts=True)
        cells, owner = different & (2 ** WORD_BITS - 1), different >> WORD_BITS
        all_cells, all_owners, step = [cells], [owner], 1
        while (often := times >= 2 ** step).any():
            repeated = mixed(cells[often].astype(np.uint64) + np.uint64(step << WORD_BITS))
            all_cells.append((repeated >> np.uint64(64 - WORD_BITS)).astype(np.int64))
            all_owners.append(owner[often])
            step += 1
        yield np.concatenate(all_cells), np.concatenate(all_owners), sizes


class DomainModel:
    """Naive Bayes over the hashed features that a text holds, with a confidence fitted on texts it did not count.

    ``counts`` has the number of texts of each domain with each feature. Only features far more frequent
    in some domain than its share of all texts lets expect have a say; the many others would add up to noise.
    """

    def __init__(self, counts: np.ndarray, documents: np.ndarray):
        expected = documents[:, None] * counts.sum(axis=0) / max(documents.sum(), 1)
        telling = (counts - expected > SIGNIFICANT * np.sqrt(expected + 1)).any(axis=0)
        share = (counts + (expected + 0.5) / (documents[:, None] + 1)) / (documents[:, None] + 2)
        self.words = (np.log(share / (1 - share)) * telling).T
        self.without = (np.log(1 - share) * telling).sum(axis=1)  # what a text without any of them says
        self.prior = np.log((documents + 1) / (documents.sum() + len(documents)))
        self.confidence = 1.0

    def evidence(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """What each text's words say for each domain, and its number of words."""
        found, sizes = [], []
        for cells, owner, n in text_features(texts):
            found.append(self.without + np.column_stack([np.bincount(owner, self.words[cells, k], len(n)) for k in range(self.words.shape[1])]))
            sizes.append(n)
        return np.vstack(found), np.concatenate(sizes)

    def posteriors(self, evidence: np.ndarray, confidence: float | None = None) -> np.ndarray:
        logits = self.prior + evidence * (self.confidence if confidence is None else confidence)
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def labelled_ids(labels: DataFrame) -> DataFrame:
    """``_id, domain`` of complete labels: toxic first, else by quality."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 1, 0).when(F.col("quality") == 0, 1)
    known = labels.select(F.col("doc_id").cast("long").alias("_id"), domain.alias("domain")).where(
        "_id is not null and domain is not null and toxic is not null")
    return known.groupBy("_id").agg(F.max("domain").alias("domain"))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``_id, _tag, text, domain`` of the documents with complete labels."""
    return keyed_texts(docs).join(labelled_ids(labels), "_id").select("_id", "_tag", "text", "domain")


def training_texts(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``labelled_texts`` of at most ``documents`` ids, chosen by a hash of the id before any text is read.

    Of documents that share an id, one is taken.
    """
    ids = docs.select(docs["doc_id"].cast("long").alias("_id"))
    known = materialize(labelled_ids(labels).join(ids, "_id", "left_semi").withColumn("order", F.xxhash64("_id")), "labelled-ids")
    share = min(1.0, 1.2 * documents / max(known.count(), 1))  # leaves little to sort
    chosen = known.where((F.pmod("order", F.lit(2 ** 20)) <= share * 2 ** 20)).orderBy("order").limit(documents).drop("order")
    texts = keyed_texts(docs).join(F.broadcast(chosen), "_id")  # as many ids as the limit says
    return texts.groupBy("_id", "domain").agg(F.min(F.struct("_tag", "text")).alias("t")).select("_id", "t._tag", "t.text", "domain")


def fit_domains(labelled: DataFrame) -> DomainModel:
    """Fit the classifier on a bounded number of labelled texts, a quarter of which sets its confidence."""
    chosen = labelled.withColumn("check", F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(4)) == 0)
    chosen = materialize(chosen.repartition("_id", "_tag"), "labelled")
    kinds = len(DOMAINS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((kinds, 2 ** WORD_BITS), np.int64)
        for batch in batches:
            domains = batch.column("domain").to_numpy(zero_copy_only=False).astype(np.int64)
            first = 0
            for cells, owner, n in text_features(batch.column("text").to_pylist()):
                np.add.at(counts, (domains[first + owner], cells), 1)
                first += len(n)
        where = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(where[0], pa.int32()), pa.array(where[1], pa.int32()),
                                          pa.array(counts[where], pa.int64())], ["domain", "cell", "n"])

    training = chosen.where("not check")
    cells = (training.select("text", "domain").mapInArrow(count, "domain int, cell int, n bigint")
             .groupBy("domain", "cell").agg(F.sum("n").alias("n")).toArrow())  # a fixed number of cells
    counts = np.zeros((kinds, 2 ** WORD_BITS))
    counts[cells["domain"].to_numpy(), cells["cell"].to_numpy()] = cells["n"].to_numpy()
    sizes = np.zeros(kinds)
    for row in training.groupBy("domain").count().collect():
        sizes[row["domain"]] = row["count"]
    model = DomainModel(counts, sizes)
    checked = score(chosen.where("check"), model, "domain").select("domain", "evidence").collect()  # a part of the bounded sample
    if checked:
        truth, evidence = np.array([r.domain for r in checked]), np.array([r.evidence for r in checked])
        own = {c: model.posteriors(evidence, c)[np.arange(len(truth)), truth] for c in 2.0 ** np.arange(-8, 1)}
        losses = {(c, wrong): -np.log((1 - wrong) * p + wrong / kinds).mean() for c, p in own.items() for wrong in WRONG_LABELS}
        model.confidence = min(losses, key=losses.get)[0]
    return model


def score(texts: DataFrame, model: DomainModel, *keep: str) -> DataFrame:
    """The columns ``keep`` with ``tokens`` (words), ``evidence`` and the domain probabilities ``p`` of every text."""
    shared = texts.sparkSession.sparkContext.broadcast(model)  # a fixed number of cells

    def run(batch: pa.RecordBatch):
        if len(batch):
            evidence, sizes = shared.value.evidence(batch.column("text").to_pylist())
            yield {c: batch.column(c) for c in keep} | {
                "tokens": sizes, "evidence": list(evidence), "p": list(shared.value.posteriors(evidence))}

    scores = StructType.fromDDL("tokens bigint, evidence array<double>, p array<double>")
    schema = StructType([*texts.select(*keep).schema, *scores])
    return map_batches(texts.select(*keep, "text"), run, schema)


def rates(p: np.ndarray, descent: np.ndarray) -> np.ndarray:
    """Each document's rate: one, less its probabilities' part in the steps so far, and never negative."""
    return np.maximum(0, 1 - p @ descent)


def domain_sums(scored: DataFrame, descent: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Sums over all tokens: rates by domain, products of the probabilities of documents still read, squared rates."""
    k = len(DOMAINS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k + 1, k + 1))
        for batch in batches:
            if len(batch):
                p = np.array(batch.column("p").to_pylist())
                rate = rates(p, descent)
                with_rate = np.column_stack([p * (rate > 0)[:, None], rate])
                sums += (with_rate * batch.column("tokens").to_numpy(zero_copy_only=False)[:, None]).T @ np.column_stack([p, rate])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size), pa.int32()), pa.array(sums.ravel())], ["at", "value"])

    sums = np.zeros((k + 1) ** 2)
    for at, value in scored.select("tokens", "p").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value")).collect():
        sums[at] = value
    sums = sums.reshape(k + 1, k + 1)
    return sums[k, :k], sums[:k, :k], sums[k, k]


def measure(products: np.ndarray) -> np.ndarray:
    """The domains' products with a little added, so that domains no document tells apart can be inverted too."""
    return products + 1e-3 * np.trace(products) * np.eye(len(products))


def fit_rates(scored: DataFrame, targets: tuple[float, ...] = TARGETS, epochs: float = EPOCHS, tolerance: float = 1e-3) -> np.ndarray:
    """The descent for ``rates`` that solves the least-squares problem.

    Minimized are the misfit of the domain totals, measured by the inverse of the domains' products, and
    ``EVENNESS`` times the squared changes of the rates. Its dual has one unknown per domain and is smooth and
    convex, so steps weighted by the products of the documents still read end after a few passes, also where
    no rates reach the targets. The end is a gradient below ``tolerance`` of all tokens.
    """
    descent = np.zeros(len(DOMAINS))
    totals, products, squares = domain_sums(scored, descent)
    if not totals.sum():
        return descent
    shares = np.array(targets) / sum(targets)
    goal = shares * epochs * max(t / s for t, s in zip(totals, shares) if s > 0)
    even = EVENNESS * measure(products)

    def value(at: np.ndarray, squares: float) -> float:
        return (at @ even @ at + squares) / 2 + goal @ at

    while np.abs(gradient := even @ descent - totals + goal).sum() > tolerance * goal.sum():
        step, size = -np.linalg.solve(products + even, gradient), 1.0
        before = value(descent, squares)
        while True:
            totals, products, squares = domain_sums(scored, descent + size * step)
            after = value(descent + size * step, squares)
            if after <= before + 1e-4 * size * (gradient @ step):
                break
            size /= 4
            if size < 1e-6:  # the sums are not precise enough to descend further
                return descent
        descent = descent + size * step
        if not after < before - 1e-9 * abs(before):  # no further progress within the precision of the sums
            break
    return descent


def mixed_documents(docs: DataFrame, labels: DataFrame, targets: tuple[float, ...] = TARGETS) -> DataFrame:
    """``_id, _tag, tokens, p, rate, copies`` of every document.

    ``copies`` is the rate rounded up or down by a hash of the document, so that it is right on
    average. Null and empty texts have no tokens and the domains' prior probabilities. Without
    labelled rows all domains are equally likely. Labels of one id must agree, else toxic wins, then poor.
    """
    model = fit_domains(training_texts(docs, labels))
    scored = materialize(score(keyed_texts(docs), model, "_id", "_tag").drop("evidence"), "domains")
    descent = fit_rates(scored, targets)

    names = scored.columns

    def run(batch: pa.RecordBatch):
        if len(batch):
            yield {c: batch.column(c) for c in names} | {"rate": rates(np.array(batch.column("p").to_pylist()), descent)}

    chance = F.pmod(F.xxhash64("_id", "_tag"), F.lit(2 ** 20)) / F.lit(2.0 ** 20)
    return map_batches(scored, run, StructType([*scored.schema, *StructType.fromDDL("rate double")])).withColumn("copies", F.floor(F.col("rate") + chance))


def mix(docs: DataFrame, labels: DataFrame, targets: tuple[float, ...] = TARGETS) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says; documents of unwanted domains are left out."""
    other = materialize(mixed_documents(docs, labels, targets).where("copies != 1").groupBy("_id", "_tag").agg(F.first("copies").alias("copies")), "copies")
    rows = keyed_rows(docs).join(other, ["_id", "_tag"], "left")
    times = F.expr("sequence(1, cast(coalesce(copies, 1) as int))")
    return rows.where("copies is null or copies > 0").withColumn("_time", F.explode(times)).select("_row.*")


def source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """Domain probabilities, rate and number of copies of every document."""
    return mixed_documents(read(spark, root, "documents"), read(spark, root, "labels")).select(
        original_id(), "tokens", *[F.col("p")[i].alias(f"p_{d}") for i, d in enumerate(DOMAINS)], "rate", "copies")
