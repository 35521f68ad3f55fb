"""Drop lines that many documents share, looked up in a sharded minimal perfect hash.

Every distinct line hash of the corpus gets a place of its own, without gaps, in
the arrays of its shard: one holds short fingerprints, one the number of documents.
Documents are dealt into slices, and a slice asks each shard once about all its
lines, so a line in every document weighs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.tables import runs, slices, stored
from epiframe.llm.wording import mixed

#: Documents whose lines are looked up together.
SLICE_ROWS = 256
#: Distinct lines of slices that one shard of the index takes, about.
SHARD_LINES = 1 << 16
#: Lines that a task holds before it adds up equal ones.
HELD_LINES = 1 << 20


def line_hashes(text: bytes, least_chars: int = 1) -> list[bytes | None]:
    """A 128-bit hash for each line of a text: stripped of white space, A-Z as a-z; None for shorter lines."""
    keys = [line.strip(b" \t\n\v\f\r") for line in text.lower().split(b"\n")]
    return [xxhash.xxh3_128_digest(key) if len(key) >= least_chars and len(key.decode("utf-8", "replace")) >= least_chars else None for key in keys]


def _lines(packed: Iterable[bytes]) -> np.ndarray:
    """Line hashes as rows of two 64-bit numbers."""
    return np.frombuffer(b"".join(packed), "<u8").reshape(-1, 2)


def summed(lines: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct lines in order, with the sum of their counts."""
    if not len(lines):
        return lines, counts
    order = np.lexsort((lines[:, 1], lines[:, 0]))
    lines, counts = lines[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], (lines[1:] != lines[:-1]).any(axis=1))))
    return lines[first], np.add.reduceat(counts, first)


def _spots(lines: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = mixed(lines[:, 1] + np.uint64(0x9E3779B97F4A7C15) * np.arange(level + 1, level + 2, dtype=np.uint64))
    return (mixed(lines[:, 0] ^ salt) % np.uint64(size)).astype(np.int64)


def perfect_hash(lines: np.ndarray) -> list[bytes]:
    """Bit arrays that give each of the distinct lines a place of its own.

    A line is placed at the first level where no other line wants its bit; its
    place is the number of bits set before that one.
    """
    levels: list[bytes] = []
    while len(lines):
        size = -(-2 * len(lines) // 8) * 8
        spots = _spots(lines, len(levels), size)
        alone = np.bincount(spots, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        lines = lines[~alone[spots]]
    return levels


class LineCounts:
    """One shard of the index: the number of documents of each of its lines."""

    def __init__(self, levels: list[bytes], fingerprints: bytes = b"", counts: bytes = b""):
        self.bits = [np.unpackbits(np.frombuffer(level, np.uint8)).astype(bool) for level in levels]
        sizes = np.cumsum([0, *(int(bits.sum()) for bits in self.bits)])
        self.ranks = [np.cumsum(bits, dtype=np.int32) - 1 + before for bits, before in zip(self.bits, sizes)]
        self.fingerprints = np.frombuffer(fingerprints, "<u4")
        self.counts = np.frombuffer(counts, f"<u{len(counts) // max(int(sizes[-1]), 1) or 1}")

    def places(self, lines: np.ndarray) -> np.ndarray:
        """Each line's place; lines that the index was not made from get any place, or -1."""
        places, left = np.full(len(lines), -1, np.int64), np.arange(len(lines))
        for level, (bits, ranks) in enumerate(zip(self.bits, self.ranks)):
            spots = _spots(lines[left], level, len(bits))
            hit = bits[spots]
            places[left[hit]] = ranks[spots[hit]]
            left = left[~hit]
        return places

    def documents(self, lines: np.ndarray) -> np.ndarray:
        """Number of documents of each line, 0 for lines with another fingerprint than the one in their place."""
        places = self.places(lines)
        known = places >= 0
        known[known] = self.fingerprints[places[known]] == _fingerprints(lines[known])
        found = np.zeros(len(lines), np.int64)
        found[known] = self.counts[places[known]]
        return found


def _fingerprints(lines: np.ndarray) -> np.ndarray:
    return (lines[:, 1] >> np.uint64(32)).astype("<u4")


def _sliced_lines(least_chars: int):
    """The distinct lines of each slice and how many of its documents hold them."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for own in runs([part], "slice"):
                    held = [b"".join({line for line in line_hashes(text or b"", least_chars) if line}) for text in own.column("text").to_pylist()]
                    lines = _lines(held)
                    lines, counts = summed(lines, np.ones(len(lines), np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [own.column("slice").combine_chunks()[:1], pa.array([lines.tobytes()], pa.binary()), pa.array([counts.astype("<i8").tobytes()], pa.binary())],
                        ["slice", "lines", "counts"],
                    )

    return count


def _dealt(lines: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of the lines of each shard."""
    own = (lines[:, 0] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(own, kind="stable")
    found, first = np.unique(own[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]) if len(found) else [])


def _counts_by_shard(shards: int):
    """Add up what a task's slices say about a line before it is sent to its shard."""

    def emit(lines: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        dealt = [(shard, lines[at].tobytes(), counts[at].tobytes()) for shard, at in _dealt(lines, shards)]
        columns = zip(*dealt) if dealt else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], ["shard", "lines", "counts"])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, counts = _lines([]), np.zeros(0, np.int64)
        for batch in batches:
            for own, number in zip(batch.column("lines"), batch.column("counts")):
                lines = np.concatenate([lines, _lines([own.as_py()])])
                counts = np.concatenate([counts, np.frombuffer(number.as_py(), "<i8")])
                if len(lines) > HELD_LINES:
                    lines, counts = summed(lines, counts)
                    if 2 * len(lines) > HELD_LINES:
                        yield emit(lines, counts)
                        lines, counts = _lines([]), np.zeros(0, np.int64)
        yield emit(*summed(lines, counts))

    return deal


def _indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The arrays of each shard."""
    for shard in runs(batches, "shard"):
        lines, counts = summed(_lines(shard.column("lines").to_pylist()), np.frombuffer(b"".join(shard.column("counts").to_pylist()), "<i8"))
        levels = perfect_hash(lines)
        places = LineCounts(levels).places(lines)
        fingerprints, ordered = np.empty(len(lines), "<u4"), np.empty(len(lines), np.min_scalar_type(int(counts.max())))
        fingerprints[places], ordered[places] = _fingerprints(lines), counts
        yield pa.RecordBatch.from_arrays(
            [shard.column("shard").combine_chunks()[:1], pa.array([levels], pa.list_(pa.binary())), pa.array([fingerprints.tobytes()], pa.binary()), pa.array([ordered.tobytes()], pa.binary())],
            ["shard", "levels", "fingerprints", "counts"],
        )


def _asked(shards: int):
    """Each slice's lines, dealt to the shards that know about them."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, packed in zip(batch.column("slice").to_pylist(), batch.column("lines")):
                lines = _lines([packed.as_py()])
                dealt = [(shard, lines[at].tobytes()) for shard, at in _dealt(lines, shards)]
                if dealt:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard for shard, _ in dealt], pa.int64()), pa.array([own] * len(dealt), pa.int64()), pa.array([part for _, part in dealt], pa.binary())],
                        ["shard", "slice", "lines"],
                    )

    return deal


def _common(least_documents: int):
    """Answer the slices' questions: the lines in at least so many documents. A shard's arrays come before its questions."""

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineCounts([])
        for batch in batches:
            found: list[tuple[int, bytes]] = []
            for row in range(batch.num_rows):
                own = batch.column("slice")[row].as_py()
                if own is None:
                    index = LineCounts(*(batch.column(name)[row].as_py() for name in ("levels", "fingerprints", "counts")))
                    continue
                lines = _lines([batch.column("lines")[row].as_py()])
                common = lines[index.documents(lines) >= least_documents]
                if len(common):
                    found.append((own, common.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([own for own, _ in found], pa.int64()), pa.array([lines for _, lines in found], pa.binary())], ["slice", "common"])

    return answer


def _dropped(least_chars: int):
    """Take each slice's common lines out of its documents; the lines come before the documents."""

    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, common = None, set()
        for batch in batches:
            for part in slices(batch, "text"):
                ids, texts, sizes, gone = [], [], [], []
                for own, lines, doc_id, text in zip(*(part.column(name).to_pylist() for name in ("slice", "common", "doc_id", "text"))):
                    if own != current:
                        current, common = own, set()
                    if lines is not None:
                        common.update(lines[k : k + 16] for k in range(0, len(lines), 16))
                        continue
                    text = text or b""
                    split = text.split(b"\n")
                    kept = [line for line, key in zip(split, line_hashes(text, least_chars)) if key not in common] if common else split
                    ids.append(doc_id)
                    texts.append(b"\n".join(kept))
                    sizes.append(len(split))
                    gone.append(len(split) - len(kept))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(texts, pa.binary()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"]
                )

    return drop


def line_index(lines: DataFrame, shards: int) -> DataFrame:
    """The index over the ``lines`` and ``counts`` of slices: one row of arrays per shard, each for :class:`LineCounts`."""
    counted = lines.select("lines", "counts").mapInArrow(_counts_by_shard(shards), "shard long, lines binary, counts binary")
    return counted.repartition("shard").sortWithinPartitions("shard").mapInArrow(_indexed, "shard long, levels array<binary>, fingerprints binary, counts binary")


def without_common_lines(docs: DataFrame, least_documents: int = 10, least_chars: int = 1) -> DataFrame:
    """Drop every line that at least ``least_documents`` documents hold, from all of them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Lines end at
    line feeds. Two lines are equal if they differ only in white space at their ends
    and in the case of A-Z. Lines of fewer than ``least_chars`` characters without
    that white space always stay.

    Returns one row per input row: ``doc_id``, ``text`` (the other lines, unchanged),
    ``n_lines`` (before dropping) and ``n_dropped``. A NULL text counts as empty, and
    an empty text has one empty line. Each row counts as a document, repeated ones too.
    """
    number = F.shiftright(F.monotonically_increasing_id(), SLICE_ROWS.bit_length() - 1)
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).withColumn("slice", number), "slices")
    lines = stored(texts.select("slice", "text").mapInArrow(_sliced_lines(least_chars), "slice long, lines binary, counts binary"), "lines")
    total = lines.agg(F.sum(F.length("lines") / 16)).first()[0] or 0
    shards = int(total) // SHARD_LINES + 1
    index = stored(line_index(lines, shards), "line-index")
    asked = lines.select("slice", "lines").mapInArrow(_asked(shards), "shard long, slice long, lines binary")
    common = (
        asked.unionByName(index, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", F.col("slice").asc_nulls_first())
        .mapInArrow(_common(least_documents), "slice long, common binary")
    )
    return (
        texts.unionByName(common, allowMissingColumns=True)
        .repartition("slice")
        .sortWithinPartitions("slice", F.col("common").isNull())
        .mapInArrow(_dropped(least_chars), "doc_id long, text binary, n_lines long, n_dropped long")
        .withColumn("text", F.col("text").cast("string"))
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents hold."""
    kept = without_common_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
