"""Quality rules: text statistics of each document, and lines that too many documents of a host repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.tables import free_name, stored

#: White space that separates words.
SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text; none if it is NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def normalised(line: Column) -> Column:
    """A line in lower case, with digits as 0 and white space as single blanks."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\p{Nd}", "0"), SPACE, " "))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word and line statistics of whole texts, one row per input row.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words in windows of three
    words that the text holds twice or more). NULL and empty texts have zeros.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id",
        words_of(F.col("text")).alias("words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    triples = F.when(
        F.size("words") > 2,
        F.transform(
            F.arrays_zip(
                F.slice("words", F.lit(1), F.size("words") - 2).alias("a"),
                F.slice("words", F.lit(2), F.size("words") - 2).alias("b"),
                F.slice("words", F.lit(3), F.size("words") - 2).alias("c"),
            ),
            lambda three: F.xxhash64(three["a"], three["b"], three["c"]),
        ),
    ).otherwise(F.array().cast("array<long>"))
    hashed = counted.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        triples.alias("windows"),
    )
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    sorted_places = F.when(
        repeats, F.array_sort(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    )
    ordered = hashed.withColumn("places", sorted_places).drop("windows")

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.get("places", a)["window"] == F.get("places", b)["window"], F.lit(False))

    found = ordered.withColumn(
        "found",
        F.array_sort(
            F.transform(F.filter("places", lambda place, k: same(k, k - 1) | same(k, k + 1)), lambda place: place["at"])
        ),
    ).drop("places")
    covered = F.aggregate(
        "found",
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).alias("last")),
        lambda state, at: F.struct((state["words"] + F.least(F.lit(3), at - state["last"])).alias("words"), at.alias("last")),
        lambda state: state["words"],
    )
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("found")


def host_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: ``doc_id``, ``copy`` (equal texts share it), ``line``, ``n_words``.

    ``line`` hashes the host (column ``source``) with the line in lower case,
    digits as 0 and white space as single blanks.
    """
    split = F.explode(F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    lines = docs.select("doc_id", "source", F.xxhash64("text").alias("copy"), split.alias("line"))
    return lines.select("doc_id", "copy", F.xxhash64("source", normalised(F.col("line"))).alias("line"), F.size(words_of(F.col("line"))).alias("n_words"))


def frequent_lines(lines: DataFrame, limit: int) -> DataFrame:
    """The lines that over ``limit`` different texts of their host hold, with the smallest id among their documents.

    Exact copies of a text count once, so a clean text does not condemn itself by being copied.
    """
    texts = lines.groupBy("line", "copy").agg(F.min("doc_id").alias("doc_id"))
    counted = texts.groupBy("line").agg(F.count("*").alias("texts"), F.min("doc_id").alias("first"))
    return counted.where(F.col("texts") > limit).select("line", "first")


def line_losses(docs: DataFrame, limit: int) -> DataFrame:
    """Per document with frequent lines: ``lost_words`` and the hashes of ``lost_lines``.

    A frequent line stays in the first document that holds it and in that one's exact copies.
    """
    lines = stored(host_lines(docs), "lines")
    frequent = stored(frequent_lines(lines, limit), "frequent-lines")
    first = frequent.join(lines.select("line", "copy", F.col("doc_id").alias("first")), ["line", "first"]).select("line", F.col("copy").alias("kept_copy")).distinct()
    lost = lines.join(stored(first, "first-copies"), "line").where("copy != kept_copy")
    return lost.groupBy("doc_id").agg(F.sum("n_words").alias("lost_words"), F.collect_set("line").alias("lost_lines"))


def without_frequent_lines(docs: DataFrame, limit: int = 50) -> DataFrame:
    """The documents with their host's frequent lines removed from ``text``; all columns and rows stay.

    NULL texts stay NULL. A text of which nothing is left is empty.
    """
    own_id, lost = free_name(docs, "own_id"), free_name(docs, "lost_lines")
    losses = line_losses(docs, limit).select(F.col("doc_id").alias(own_id), F.col("lost_lines").alias(lost))
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(lost, F.xxhash64(F.col("source"), normalised(line))))
    joined = docs.join(losses, F.col("doc_id") == F.col(own_id), "left")
    return joined.withColumn("text", F.when(F.col(lost).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))).select(*docs.columns)


def quality_verdicts(docs: DataFrame, limit: int = 50, least_left: int = 30) -> DataFrame:
    """Statistics and verdict of each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the host; NULL is a host of
    its own). Adds to :func:`text_statistics` ``base_failed`` (under 50 words, or
    over half of them in repeated windows), ``lost_words`` (words in lines that
    over ``limit`` texts of the host hold) and ``kept``: false if the base rules
    fail or under ``least_left`` percent of the words are left. One row per input
    row; rows that repeat an id share their losses.
    """
    losses = line_losses(docs, limit).select("doc_id", "lost_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = text_statistics(docs).join(losses, "doc_id", "left").withColumn("lost_words", F.coalesce("lost_words", F.lit(0).cast("long")))
    left = 100 * (F.col("n_words") - F.col("lost_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (left >= least_left * F.col("n_words")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdicts of all documents."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
