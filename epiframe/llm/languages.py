"""Language identification that weighs a text against what its markup, address and host say.

The text's likelihood under each language comes from counts of three-byte runs.
What the other evidence is worth is learned from the documents at hand: how often
each declared markup language and address suffix goes with each language, and
which languages each host holds, smoothed towards its domain and the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.tables import slices, stored
from epiframe.llm.wording import text_bytes

#: Labelled documents of each language that a text model is fitted on, at most.
FITTED = 1_000
_BUCKETS = 1 << 16
#: Three-byte runs of a text count as this many independent ones at most: neighbours depend on each other.
_EVIDENCE = 60.0


class TextModel:
    """Log-likelihood of three-byte runs under each language."""

    def __init__(self, languages: list[str], table: np.ndarray, plain: list[float]):
        self.languages, self.table, self.plain = languages, table, plain

    def scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean log-likelihood per run for each text and language, and the number of runs."""
        data, starts = text_bytes(column)
        codes, index = _runs(data, starts)
        sizes = np.diff(index)
        sums = np.zeros((len(sizes), len(self.languages)))
        full = sizes > 0
        if full.any():
            for k in range(len(self.languages)):
                sums[full, k] = np.add.reduceat(self.table[k][codes], index[:-1][full])
        return sums / np.maximum(sizes, 1)[:, None], sizes


def _runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three bytes that hold a letter, and each text's first one. A-Z count as a-z."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    low = data.astype(np.uint32)
    low[(data >= 65) & (data <= 90)] += 32
    letter = ((low >= 97) & (low <= 122)) | (low >= 128)
    low[~letter] = 32
    codes = ((low[:-2] * np.uint32(0x9E3779B1) + low[1:-1] * np.uint32(0x85EBCA77) + low[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)).astype(np.int64)
    used = letter[:-2] | letter[1:-1] | letter[2:]
    ends = starts[1:]
    for back in (1, 2):  # runs that would cross into the next text
        cross = ends - back
        used[cross[(cross >= 0) & (cross < len(used))]] = False
    at = np.flatnonzero(used)
    return codes[at], np.searchsorted(at, starts)


def fit_text_model(docs: DataFrame, label: str = "lang", rows: int = FITTED) -> TextModel:
    """Fit on at most ``rows`` different documents of each label, picked by hash, so that rare languages are known too.

    Rows without label or text are passed over. Without labelled rows, the model
    knows one language only, ``und`` (undetermined), which any text may be in.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull()).select(F.col(label).alias("label"), F.xxhash64("doc_id", "text").alias("mark"), "text")
    marks = labelled.select("label", "mark").distinct()
    sizes = marks.groupBy("label").agg(F.count("*").alias("size"))
    # About twice the rows asked for are ranked, so that no task ranks a whole frequent language.
    few = marks.join(sizes, "label").where(F.pmod(F.xxhash64("mark"), F.col("size")) < 2 * rows + 100)
    picked = few.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("mark"))).where(F.col("rank") <= rows)
    sample = labelled.join(F.broadcast(picked.select("label", "mark")), ["label", "mark"]).dropDuplicates(["label", "mark"]).select("label", "text")
    counts: dict[str, np.ndarray] = {}
    for language, text in sample.toLocalIterator():
        codes, _ = _runs(*text_bytes(pa.array([text], pa.string())))
        counts.setdefault(language, np.zeros(_BUCKETS))
        counts[language] += np.bincount(codes, minlength=_BUCKETS)
    if not counts:
        counts["und"] = np.zeros(_BUCKETS)
    languages = sorted(counts)
    shares = np.array([(counts[one] + 0.02) / (counts[one].sum() + 0.02 * _BUCKETS) for one in languages])
    table = np.log(shares)
    own = [float((shares[k] * table[k]).sum()) for k in range(len(languages))]
    return TextModel(languages, table.astype(np.float32), own)


def _text_evidence(docs: DataFrame, model: TextModel, columns: list[str]) -> DataFrame:
    """``doc_id``, the given columns, and ``likelihoods`` of the whole text per language (NULL without any letters)."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                means, sizes = model.scores(part.column("text"))
                worth = _EVIDENCE * sizes / (sizes + _EVIDENCE)
                logs = (means - means.max(axis=1, keepdims=True)) * worth[:, None]
                # Nats per run that the text is less likely than the best language's own texts.
                odd = (np.array(model.plain)[means.argmax(axis=1)] - means.max(axis=1)).astype(float)
                found = [own if size else None for own, size in zip(logs.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in ("doc_id", *columns)), pa.array(found, pa.list_(pa.float64())), pa.array(odd)],
                    ["doc_id", *columns, "likelihoods", "oddness"],
                )

    kinds = ", ".join(f"{name} string" for name in columns)
    return docs.select(F.col("doc_id").cast("long"), *columns, "text").mapInArrow(score, f"doc_id long, {kinds}, likelihoods array<double>, oddness double")


def _best(scores: Column) -> Column:
    """Position from 1 of the greatest score."""
    return F.array_position(scores, F.array_max(scores)).cast("int")


def _evidence_table(found: DataFrame, value: str, count: int) -> DataFrame:
    """Per value of a column the languages of its documents: counts of the likeliest ones by text."""
    counts = [F.count(F.when(F.col("best") == k + 1, True)).alias(f"n{k}") for k in range(count)]
    table = found.where(F.col(value).isNotNull() & F.col("best").isNotNull()).groupBy(value).agg(*counts)
    return table.select(value, F.array(*(f"n{k}" for k in range(count))).alias(f"{value}_counts"))


def _smoothed(counts: Column, prior: Column, strength: float) -> Column:
    """Shares of counts with ``strength`` more documents dealt out by a prior; the prior itself without counts."""
    size = F.aggregate(counts, F.lit(0.0), lambda total, one: total + one)
    return F.when(counts.isNull(), prior).otherwise(F.zip_with(counts, prior, lambda one, share: (one + strength * share) / (size + strength)))


def identify_languages(docs: DataFrame, model: TextModel, least_confidence: float = 0.5, most_odd: float = 5.0) -> DataFrame:
    """The likeliest language of each document, from its text and what surrounds it.

    ``docs`` needs ``doc_id`` and ``text``; ``markup`` (the language that the page
    declares), ``url`` and ``source`` are used where present and may be NULL. The
    host is the address's, or else ``source``. Returns one row per input row:
    ``doc_id``, ``lang``, ``confidence`` (its posterior probability), ``text_lang``
    (by the text alone) and ``kept``. Documents without letters have no language
    and are not kept; neither are those below ``least_confidence`` or whose text is
    ``most_odd`` nats a run less likely than usual for its language.
    """
    count = len(model.languages)
    text_or_null = lambda name: F.col(name).cast("string") if name in docs.columns else F.lit(None).cast("string")
    url = text_or_null("url")
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    described = docs.select(
        "doc_id",
        "text",
        F.lower(F.substring(F.trim(text_or_null("markup")), 1, 2)).alias("markup"),
        F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"),
        F.coalesce(F.nullif(host, F.lit("")), text_or_null("source")).alias("host"),
    ).withColumn("domain", F.substring_index("host", ".", -2))
    columns = ["markup", "suffix", "host", "domain"]
    found = stored(_text_evidence(described, model, columns), "languages").withColumn("best", _best(F.col("likelihoods")))
    whole = found.agg(*(F.count(F.when(F.col("best") == k + 1, True)) for k in range(count))).first()
    shares = F.array(*(F.lit((one + 1.0) / (sum(whole) + count)) for one in whole))
    joined = found
    for column in columns:
        # The tables are written first, so that a join on a frequent host can be split.
        joined = joined.join(stored(_evidence_table(found, column, count), column), column, "left")
    prior = _smoothed(F.col("host_counts"), _smoothed(F.col("domain_counts"), shares, 20.0), 20.0)
    # P(value | language) up to a factor: P(language | value) / P(language).
    worth = lambda column: F.zip_with(_smoothed(F.col(f"{column}_counts"), shares, 20.0), shares, lambda one, share: F.log(one / share))
    logs = lambda: F.zip_with(F.zip_with(F.coalesce("likelihoods", F.transform(shares, lambda one: one * 0)), F.transform(prior, lambda one: F.log(one)), lambda a, b: a + b), F.zip_with(worth("markup"), worth("suffix"), lambda a, b: a + b), lambda a, b: a + b)
    fused = joined.select("doc_id", "likelihoods", "best", "oddness", logs().alias("logs"))
    total = F.aggregate("logs", F.lit(0.0), lambda total, one: total + F.exp(one - F.array_max("logs")))
    names = F.array(*map(F.lit, model.languages))
    has = F.col("likelihoods").isNotNull()
    named = fused.select(
        "doc_id",
        F.when(has, F.get(names, _best(F.col("logs")) - 1)).alias("lang"),
        F.when(has, 1 / total).alias("confidence"),
        F.get(names, F.col("best") - 1).alias("text_lang"),
        "oddness",
    )
    sure = (F.col("confidence") >= least_confidence) & (F.col("oddness") <= most_odd)
    return named.withColumn("kept", F.coalesce(sure, F.lit(False))).drop("oddness")
