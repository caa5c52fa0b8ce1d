"""Rule-based document filtering with the frequency of lines across a host's documents.

Everything runs as built-in SQL functions on whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.llm.tables import identity, keyed_rows, original_id, read
from nutrispark.sources.store import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = "\t\n\x0b\f\r"
# A line is boilerplate if more than this share of its host's different documents hold it, and so many at least.
LINE_SHARE = 0.1
LINE_DOCUMENTS = 20
# A document is depleted if its other lines hold fewer words than this share of its words.
KEPT_SHARE = 0.3


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))
    return F.array_remove(F.split(spaced, " "), "")


def count_repeated_words() -> Column:
    """Words of the array ``words`` inside three-word windows that occur at least twice in it.

    Windows are sorted by hash, so equal ones stand side by side; the positions of those with an
    equal neighbour, in order, cover min(3, distance to the next) words each.
    """
    return F.expr("""
        aggregate(
          sort_array(flatten(transform(array(sort_array(
              transform(sequence(0, greatest(size(words) - 3, 0)), i -> struct(
                  if(i + 2 < size(words), xxhash64(words[i], words[i + 1], words[i + 2]), null) as h, i as i)))),
            w -> transform(filter(sequence(0, size(w) - 1),
                k -> (k > 0 and get(w, k - 1).h = w[k].h) or get(w, k + 1).h = w[k].h), k -> w[k].i)))),
          struct(0L as n, -3 as last),
          (s, i) -> struct(s.n + least(3, i - s.last) as n, i as last), s -> s.n)""")


def line_hash(line: Column) -> Column:
    """Hash of a line's words, whatever their letter case and the white space around them."""
    return F.xxhash64(F.lower(F.array_join(words_of(line), " ")))


def text_measures(docs: DataFrame) -> DataFrame:
    """Identity, source and counts of every document, with its non-blank lines as an array of (hash, words)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select(*identity(docs), docs["source"].cast("string").alias("source"), docs["text"].cast("string").alias("text"))
    parts = parts.select("_id", "_tag", "source", "text", words_of(F.col("text")).alias("words"), F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" " + SPACES)) != "").alias("lines"))

    def line_words(line: Column) -> Column:
        return F.struct(line_hash(line).alias("line"), F.size(words_of(line)).alias("words"))

    return parts.select(
        "_id", "_tag", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate(text, " " + SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        count_repeated_words().cast("long").alias("n_repeat_words"), F.xxhash64("text").alias("content"),
        F.transform("lines", line_words).alias("lines"))


def frequent_lines(measures: DataFrame, share: float, documents: int) -> DataFrame:
    """``host, line``: lines in more than ``share`` of the different texts of their host, and in ``documents`` at least.

    Copies of a text count once, so a group of copies cannot turn its own lines into boilerplate.
    A host has at most 1 / share times its mean number of lines of them.
    """
    texts = measures.groupBy("source", "content").agg(F.first("lines.line").alias("lines"))
    hosts = texts.groupBy(F.col("source").alias("host")).agg(F.count("*").alias("texts"))
    lines = (texts.select("source", F.explode(F.array_distinct("lines")).alias("line"))
             .groupBy("source", "line").agg(F.count("*").alias("n")).where(F.col("n") >= documents))
    return lines.join(hosts, F.equal_null("source", "host")).where(F.col("n") > share * F.col("texts")).select("host", "line")


def judge_documents(docs: DataFrame, share: float = LINE_SHARE, documents: int = LINE_DOCUMENTS,
                    kept_share: float = KEPT_SHARE) -> DataFrame:
    """One row per document: ``_id, _tag``, its counts, ``base_failed``, ``n_line_words``, ``common_lines`` and ``kept``.

    ``n_line_words`` counts the words in the host's frequent lines, ``common_lines`` has the hashes of
    those lines, or null. A document is rejected if it is
    too short or repeats itself too much, or if its other lines keep less than ``kept_share`` of its
    words. Null and empty texts have no words and are rejected. A null source is a host of its own.
    """
    measures = materialize(text_measures(docs), "measures")
    frequent = materialize(frequent_lines(measures, share, documents), "frequent-lines")
    lines = measures.select("_id", "_tag", "source", F.explode("lines").alias("l")).select("_id", "_tag", "source", "l.*")
    common = (lines.join(frequent.withColumnRenamed("line", "common"), F.equal_null("source", "host") & (F.col("line") == F.col("common")))
              .groupBy("_id", "_tag").agg(F.sum("words").alias("in_lines"), F.collect_set("line").alias("common_lines")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # Rows repeated in full count their lines together; each has its share.
    copies = measures.groupBy("_id", "_tag").agg(F.count("*").alias("rows"))
    in_lines = common.join(copies, ["_id", "_tag"]).select(
        "_id", "_tag", "common_lines", (F.col("in_lines") / F.col("rows")).cast("long").alias("in_lines"))
    return (measures.drop("lines", "content").join(in_lines, ["_id", "_tag"], "left")
            .withColumn("base_failed", base_failed)
            .withColumn("n_line_words", F.coalesce("in_lines", F.lit(0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_line_words") >= kept_share * F.col("n_words")))
            .drop("in_lines"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, without their host's frequent lines; ``n_chars`` follows the text.

    Rows that share id and text but not the host are treated alike: they lose the frequent lines of each host.
    """
    judged = judge_documents(docs).where("not kept or common_lines is not null")
    marked = materialize(judged.groupBy("_id", "_tag").agg(
        F.min("kept").alias("kept"), F.first("common_lines").alias("common")), "marked")
    text = F.col("_row.text").cast("string")
    others = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("common", line_hash(line)))
    rows = (keyed_rows(docs).join(marked, ["_id", "_tag"], "left").where("kept is null or kept")
            .select("_row", F.when(F.size("common") > 0, F.array_join(others, "\n")).otherwise(text).alias("_text")))
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return rows.select(*[new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_documents(read(spark, root, "documents")).select(
        original_id(), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "n_line_words")
