"""From raw documents to token ids: the stages that turn a crawled corpus into training data.

A ``doc_id`` names a document: rows that repeat one stay or go together, and rows
without one are never turned down. Texts that are NULL or have no letters go in the
first stage. Columns beyond those that a stage needs pass through it unchanged, up to
the last one, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.byte_pairs import with_token_ids
from epiframe.llm.languages import fit_text_model, identify_languages
from epiframe.llm.mixing import mixed_documents
from epiframe.llm.near_duplicates import near_duplicates
from epiframe.llm.repeated_passages import without_repeats
from epiframe.llm.tables import stored


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents that a table of ``doc_id`` and ``kept`` does not turn down; a NULL id cannot be turned down."""
    return docs.join(stored(judged.where("not kept").select("doc_id").distinct(), "turned-down"), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are text in some language."""
    return _without(docs, identify_languages(docs, fit_text_model(docs)))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return _without(docs, near_duplicates(docs, words=5, percent=80))


def first_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep only the first occurrence of passages of 200 bytes or more."""
    return without_repeats(docs, length=200).withColumn("n_chars", F.length("text").cast("long"))


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source what its target asks, repeating documents of small sources."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text and check that its ids decode to it."""
    return with_token_ids(docs)


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", first_passages),
    ("source_mix", weighted_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in a folder; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
