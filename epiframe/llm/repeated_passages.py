"""Passages that occur more than once in a corpus, found by suffix order and previous factors.

Texts are cut so that equal passages end up together: every string of the wished
length belongs to the rarest-looking short run of bytes in it, its anchor, and
neighbouring strings with one anchor form a piece. Pieces that equal another one
repeat as a whole. The others are compared per anchor: their suffixes are sorted,
and a suffix repeats an earlier (later) one if it shares the wished length with
the previous or next smaller (greater) position in that order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.tables import free_name, runs, slices, stored
from epiframe.llm.wording import mixed, powers, text_bytes

#: Bytes of an anchor.
ANCHOR = 24
#: Different pieces of one anchor up to which a single task compares them.
TOGETHER = 5_000
#: Bytes of pieces whose suffixes a task sorts at once.
SORTED = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_CODES = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_LOW = np.uint64(2**32 - 1)


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from blocks' minima to the left and right."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, 2**64 - 1, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


class Sums:
    """Hashes of any part of a byte array."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.shift = powers(_BASE_INVERSE, len(data))

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[begin]) * self.shift[begin]


def pieces(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut texts into runs of string starts with one anchor.

    Returns per piece its text's index, where its first string starts in the text,
    the number of strings, and the hashes of its anchor and of all its bytes.
    """
    nothing = tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sizes = np.diff(starts)
    if not (sizes >= length).any():
        return nothing
    sums = Sums(data)
    anchor = min(ANCHOR, length)
    at = np.arange(len(data) - anchor + 1)
    grams = mixed((sums.sums[anchor:] - sums.sums[: len(at)]) * sums.shift[: len(at)])
    least = _least_ahead((grams & ~_LOW) | at.astype(np.uint64), length - anchor + 1)
    inside = np.zeros(len(data) + 1, np.int8)
    full = sizes >= length
    inside[starts[:-1][full]] += 1
    inside[starts[1:][full] - length + 1] -= 1
    first = np.flatnonzero(np.cumsum(inside)[: len(least)])
    anchors = (least[first] & _LOW).astype(np.int64)
    new = np.ones(len(first), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (first[1:] != first[:-1] + 1)
    edges = np.flatnonzero(new)
    counts = np.diff(np.append(edges, len(first)))
    begin, own = first[edges], anchors[edges]
    text = np.searchsorted(starts, begin, side="right") - 1
    shape = (own - begin).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + counts.astype(np.uint64)
    return text, begin - starts[text], counts, grams[own], mixed(sums.of(begin, begin + counts + length - 1) + mixed(shape))


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest one before it with a smaller value, or -1."""
    found = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero(found >= 0)
    while len(open_):
        open_ = open_[values[found[open_]] > values[open_]]
        found[open_] = found[found[open_]]
        open_ = open_[found[open_] >= 0]
    return found


def has_factors(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the suffixes at ascending positions share ``length`` bytes with an earlier one, and with a later one."""
    padded = np.zeros(len(data) + 8, np.uint64)
    padded[: len(data)] = data
    keys, size = np.zeros(len(data), np.uint64), min(8, length)
    for k in range(size):
        keys = (keys << np.uint64(8)) | padded[k : k + len(data)]

    def ranked(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.empty(len(keys), np.uint64)
        ranks[order] = np.concatenate(([1], 1 + np.cumsum(ordered[1:] != ordered[:-1]))).astype(np.uint64)
        return ranks

    ranks = ranked(keys)
    while 2 * size < length:
        ahead = np.zeros(len(ranks), np.uint64)
        ahead[:-size] = ranks[size:]
        ranks = ranked((ranks << np.uint64(32)) | ahead)
        size *= 2
    begun = (ranks[at] << np.uint64(32)) | ranks[at + length - size]
    order = np.argsort(begun)
    ordered = begun[order]
    alike = np.zeros(len(order) + 1, bool)
    alike[1:-1] = ordered[1:] == ordered[:-1]
    order = order[alike[1:] | alike[:-1]]  # a suffix with a factor of this length lies beside one that begins alike
    earlier, later = np.zeros(len(at), bool), np.zeros(len(at), bool)
    for found, positions in ((earlier, order), (later, -order)):
        for way in (1, -1):
            near = _previous_smaller(positions[::way])
            own = order[::way]
            hit = (near >= 0) & (begun[own[near]] == begun[own])
            found[own[hit]] = True
    return earlier, later


def _runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _cut(length: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SORTED):
                text, begin, count, anchor, piece = pieces(*text_bytes(part.column("text")), length)
                ids = part.column("doc_id").to_numpy(False)[text].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(begin.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64))],
                    ["doc_id", "begin", "count", "anchor", "piece"],
                )

    return cut


def _extract(length: int):
    """Turn each document's wanted pieces into rows with their bytes."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows: list[tuple] = []
                for doc, text, wanted in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), part.column("wanted").to_pylist()):
                    data = text.encode()
                    rows += [(one["anchor"], one["wide"], doc, one["begin"], one["copied"], data[one["begin"] : one["begin"] + one["count"] + length - 1]) for one in wanted]
                kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds],
                    ["anchor", "wide", "doc_id", "begin", "copied", "bytes"],
                )

    return extract


def _spans(docs: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(docs.astype(np.int64)), pa.array(begins.astype(np.int32)), pa.array(ends.astype(np.int32))], ["doc_id", "begin", "end"])


def _compare(length: int, keep_first: bool):
    """Spans of the strings that other pieces of the same anchor hold too."""

    def spans_of(group: pa.Table) -> pa.RecordBatch:
        group = group.sort_by([("doc_id", "ascending"), ("begin", "ascending")])
        texts = group.column("bytes").to_pylist()
        sizes = np.array([len(text) for text in texts])
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(texts)), counts)
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
        earlier, later = has_factors(np.frombuffer(b"".join(texts), np.uint8), at, length)
        flags = np.zeros(sizes.sum() + 1, bool)
        flags[at] = earlier if keep_first else earlier | later
        begins, ends = _runs_of(flags)
        own = np.searchsorted(starts, begins, side="right") - 1
        moved = group.column("begin").to_numpy()[own] - starts[own]
        return _spans(group.column("doc_id").to_numpy()[own], begins + moved, ends + moved + length - 1)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in runs(batches, "anchor"):
            own = group.column("bytes").nbytes
            if held and size + own > SORTED:
                yield spans_of(pa.concat_tables(held))
                held, size = [], 0
            held.append(group)
            size += own
        if held:
            yield spans_of(pa.concat_tables(held))

    return compare


def _single_strings(length: int):
    """Every string of the pieces of very common anchors, by hash."""

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, begin, copied, text in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "begin", "copied", "bytes"))):
                count = len(text) - length + 1
                first = np.arange(count)
                hashes = mixed(Sums(np.frombuffer(text, np.uint8)).of(first, first + length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.full(count, doc)), pa.array((first + begin).astype(np.int32))], ["string", "doc_id", "begin"]
                )

    return strings


def repeated_spans(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """Where each text holds strings of ``length`` UTF-8 bytes that occur elsewhere too.

    ``docs`` needs ``doc_id`` (whole numbers) and ``text``. With ``keep_first`` the
    first occurrence, by id and position, is left out. Strings may overlap and may
    repeat within one text; they never reach from one text into the next. Returns
    ``doc_id`` and ``spans``, an array of byte ranges that may overlap; texts without
    any are absent, as are rows with a NULL id or text. Rows that repeat an id
    must repeat its text; each then counts as a document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    cut = stored(texts.mapInArrow(_cut(length), "doc_id long, begin int, count int, anchor long, piece long"), "pieces")
    place = F.struct("doc_id", "begin", "count")
    different = stored(
        cut.groupBy("anchor", "piece").agg(F.min(place).alias("first"), F.count("*").alias("copies")), "different-pieces"
    )
    copied = different.where("copies > 1").select("piece", "anchor", F.col("first.doc_id").alias("first_id"), F.col("first.begin").alias("first_begin"))
    again = cut.join(copied, ["piece", "anchor"])
    if keep_first:
        again = again.where("doc_id != first_id or begin != first_begin")
    whole = again.select("doc_id", "begin", (F.col("begin") + F.col("count") + (length - 1)).alias("end"))

    shared = different.groupBy("anchor").agg(F.count("*").alias("pieces")).where("pieces > 1")
    compared = different.join(stored(shared, "shared-anchors"), "anchor").select(
        "first.*", "anchor", (F.col("copies") > 1).alias("copied"), (F.col("pieces") > TOGETHER).alias("wide")
    )
    wanted = compared.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "count", "anchor", "copied", "wide")).alias("wanted"))
    held = stored(
        texts.join(wanted, "doc_id").mapInArrow(_extract(length), "anchor long, wide boolean, doc_id long, begin int, copied boolean, bytes binary"),
        "compared-pieces",
    )
    alike = (
        held.where("not wide").drop("wide").repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_compare(length, keep_first), "doc_id long, begin int, end int")
    )
    strings = held.where("wide").mapInArrow(_single_strings(length), "string long, doc_id long, begin int")
    common = strings.groupBy("string").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "begin")).alias("first")).where("copies > 1")
    single = strings.join(stored(common, "common-strings"), "string")
    if keep_first:
        single = single.where(F.struct("doc_id", "begin") != F.col("first"))
    single = single.select("doc_id", "begin", (F.col("begin") + length).alias("end"))
    return whole.union(alike).union(single).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted((one["begin"], one["end"]) for one in spans or ()):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((begin, end))
    return merged


def _left(data: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    return [data[begin:end] for begin, end in zip([0, *(end for _, end in spans)], [*(begin for begin, _ in spans), len(data)])]


def without_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """The documents with repeated passages taken out of ``text``; all rows and columns stay.

    Characters that a passage cuts through go with it. A text of which nothing is
    left is empty; NULL stays NULL. See :func:`repeated_spans` for what repeats.
    """
    own_id, own_spans = free_name(docs, "own_id"), free_name(docs, "spans")
    spans = repeated_spans(docs, length, keep_first).select(F.col("doc_id").alias(own_id), F.col("spans").alias(own_spans))

    @F.arrow_udf("string")
    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        left = (
            None if text is None else "".join(part.decode("utf-8", "ignore") for part in _left(text.encode(), _merged(own)))
            for text, own in zip(texts.to_pylist(), spans.to_pylist())
        )
        return pa.array(left, pa.string())

    joined = docs.join(spans, F.col("doc_id") == F.col(own_id), "left")
    return joined.withColumn("text", kept("text", own_spans)).select(*docs.columns)


def removal_digests(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """What removing repeated passages leaves of each text, as counts and a digest.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_sha256`` of the remaining bytes. NULL texts
    count as empty.
    """
    spans = repeated_spans(docs, length, keep_first)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc, text, own in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), part.column("spans").to_pylist()):
                    data, merged = (text or "").encode(), _merged(own)
                    rows.append((doc, len(data), sum(end - begin for begin, end in merged), len(merged), sha256(b"".join(_left(data, merged))).hexdigest()))
                kinds = (*(pa.int64(),) * 4, pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(spans, "doc_id", "left").mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur twice or more."""
    return removal_digests(spark.read.parquet(f"{folder}/documents.parquet"))
