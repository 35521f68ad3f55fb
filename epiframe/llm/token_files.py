"""Token files: ids in directly addressable codes, readable at any position without decoding a block.

Each id is cut into 8-bit chunks, lowest first. Level 0 holds the first chunk of
every id, level 1 the second chunk of the ids that have one, and so on. A bitmap
per level says which ids continue; a directory of counts gives the position of a
continuing id on the next level.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.tables import slices
from epiframe.llm.wording import hashes_of, text_bytes, word_places
from epiframe.session import scratch_folder

#: Bits that one entry of a rank directory covers.
RANK_BITS = 512
#: Ids per row of a token file, rounded up to whole documents.
SEGMENT_IDS = 500_000
#: Words whose ids a task remembers before it starts afresh.
WORDS_KEPT = 1_200_000


class DirectCodes:
    """A sequence of unsigned 32-bit ids with random access to any range of them."""

    def __init__(self, levels: list[dict]):
        self.levels = levels

    @classmethod
    def of(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], np.asarray(ids, np.uint32)
        while True:
            more = rest > 255
            bits = np.packbits(more, bitorder="little")
            ranks = np.concatenate(([0], np.cumsum(np.add.reduceat(more.astype(np.int64), np.arange(0, len(more), RANK_BITS))))) if len(more) else np.zeros(1)
            levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.astype("<i8").tobytes()})
            if not more.any():
                return cls(levels)
            rest = rest[more] >> np.uint32(8)

    def _rank(self, level: dict, position: int) -> int:
        """How many ids before a position continue on the next level."""
        entry = position // RANK_BITS
        rank = int(np.frombuffer(level["ranks"], "<i8", 1, entry * 8)[0])
        begin, whole = entry * RANK_BITS // 8, position // 8
        bits = np.frombuffer(level["more"][begin : whole + 1], np.uint8)
        return rank + int(np.unpackbits(bits, bitorder="little")[: position - entry * RANK_BITS].sum())

    def part(self, begin: int, end: int) -> np.ndarray:
        """The ids at positions ``begin`` to ``end - 1``."""
        ids, at, shift = np.zeros(end - begin, np.uint32), np.arange(end - begin), 0
        for level in self.levels:
            if begin == end:
                break
            ids[at] |= np.frombuffer(level["chunks"], np.uint8, end - begin, begin).astype(np.uint32) << np.uint32(shift)
            bits = np.unpackbits(np.frombuffer(level["more"][begin // 8 : (end + 7) // 8], np.uint8), bitorder="little")
            at = at[bits[begin % 8 : begin % 8 + end - begin].astype(bool)]
            begin = self._rank(level, begin)
            end = begin + len(at)
            shift += 8
        return ids


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokens:
    """Ids of texts by a tokenizer that drops white space, so that each distinct word is tokenized only once.

    Words are remembered by 64-bit hash. New ones go through the library as one
    text, with a control character between them as a word of its own.
    """

    BETWEEN = "\x01"
    #: Tokens never join an ASCII letter or digit (kind 1) with these marks (kind 2). Apostrophes and the marks of special tokens may.
    KINDS = np.array([1 if byte < 128 and chr(byte).isalnum() else 2 if chr(byte) in "!\"#$%&()*+,-./:;=?@[\\]^_`{}~" else 0 for byte in range(256)], np.uint8)

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self.border,) = self.tokenizer.encode(self.BETWEEN, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        split = [self.BETWEEN in word for word in words]
        plain = [word for word, odd in zip(words, split) if not odd]
        (found,) = self.tokenizer.encode_batch_fast([f" {self.BETWEEN} ".join([*plain, ""])], add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        borders = np.flatnonzero(ids == self.border)
        # Each word's ids without the border after it.
        parts, ends = [np.delete(ids, borders)], [borders - np.arange(len(borders))]
        odd = [self.tokenizer.encode(word, add_special_tokens=False).ids for word, odd in zip(words, split) if odd]
        parts += [np.array(own, np.uint32) for own in odd]
        ends.append(len(parts[0]) + np.cumsum([len(own) for own in odd], dtype=np.int64))
        order = [one for one, odd in zip(hashes, split) if not odd] + [one for one, odd in zip(hashes, split) if odd]
        self.known.update(zip(order, range(len(self.known), len(self.known) + len(order))))
        self.ends = np.concatenate([self.ends, *(self.ends[-1] + end for end in ends)])
        self.ids = np.concatenate([self.ids, *parts])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end. NULL counts as empty."""
        if len(self.known) > WORDS_KEPT:
            self._forget()
        data, starts = text_bytes(column)
        first, end, index = word_places(data, starts, self.KINDS)
        raw = data.tobytes()
        # Case counts in special tokens only.
        distinct, at, inverse = np.unique(hashes_of(data, first, end, fold=b"<|" not in raw), return_index=True, return_inverse=True)
        hashes = distinct.tolist()
        new = [k for k, one in enumerate(hashes) if one not in self.known]
        if new:
            places = zip(first[at[new]].tolist(), end[at[new]].tolist())
            self._learn([hashes[k] for k in new], [raw[begin:stop].decode() for begin, stop in places])
        word = np.fromiter(map(self.known.__getitem__, hashes), np.int64, len(hashes))[inverse]
        begins, sizes = self.ends[word], self.ends[word + 1] - self.ends[word]
        done = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(done[-1]) + np.repeat(begins - done[:-1], sizes)]
        return ids, done[index[1:]]


@lru_cache(1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer with its remembered words, once per Python process."""
    return WordTokens(path)


SEGMENT = "segment long, doc_ids array<long>, ends array<long>, levels array<struct<chunks binary, more binary, ranks binary>>"


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 1) -> None:
    """Tokenize whole texts and write their ids below ``folder`` in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` (whole numbers; NULL comes first) and ``text`` (NULL
    is empty). ``end_id`` closes each document. A row of the files is a segment:
    its order, its documents, the position after each one's last id, and the
    levels of :class:`DirectCodes`. An empty table writes files without rows.
    """
    path = tokenizer_path or default_tokenizer()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens, order = word_tokens(path), TaskContext.get().partitionId() << 32
        doc_ids: list = []
        parts: list[np.ndarray] = []
        ends: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            nonlocal order
            codes = DirectCodes.of(np.concatenate(parts))
            row = {"segment": order, "doc_ids": list(doc_ids), "ends": np.concatenate(ends).tolist(), "levels": codes.levels}
            order += 1
            for held in (doc_ids, parts, ends):
                held.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
        schema = pa.schema([("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("levels", pa.list_(level))])
        size = 0
        for batch in batches:
            for piece in slices(batch, "text"):
                ids, stops = tokens.encode(piece.column("text"))
                doc_ids += piece.column("doc_id").to_pylist()
                parts.append(np.insert(ids, stops, end_id))
                ends.append(size + stops + np.arange(1, len(stops) + 1))
                size += len(parts[-1])
                if size >= SEGMENT_IDS:
                    yield segment()
                    size = 0
        if parts:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, SEGMENT).write.option("compression", "none").parquet(folder)


def _starts(segments: DataFrame) -> DataFrame:
    """Each segment's number of ids, and how many lie before it."""
    # One number per segment of half a million ids is all that the ordered window sees.
    sizes = segments.select("segment", F.element_at("ends", -1).alias("size"))
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("segment", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))


def read_token_ranges(spark: SparkSession, folder: str, ranges: DataFrame) -> DataFrame:
    """The ids at any positions of token files, such as windows of a fixed length for training.

    ``ranges`` has ``begin`` and ``end`` (one past the last), counted over all files.
    Returns ``begin``, ``end`` and ``ids`` for each different range with ids; one that
    reaches beyond the last id ends there. Only the asked parts of a segment are decoded.
    """
    segments = spark.read.schema(SEGMENT).parquet(folder)
    # Segments and ranges meet where they touch the same stretch of positions.
    stretches = lambda begin, end: F.explode(F.sequence(F.expr(f"{begin} div {SEGMENT_IDS}"), F.expr(f"({end} - 1) div {SEGMENT_IDS}"))).alias("stretch")
    held = _starts(segments).withColumn("last", F.col("first") + F.col("size"))
    held = held.select("segment", "first", "last", stretches("first", "last"))
    wanted = ranges.where("begin >= 0 and begin < end").select(F.col("begin").cast("long"), F.col("end").cast("long")).distinct()
    met = wanted.select("begin", "end", stretches("begin", "end")).join(held, "stretch").where("begin < last and end > first")
    asked = met.groupBy("segment", "first").agg(F.collect_set(F.struct("begin", "end")).alias("asked"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                codes, first, size = DirectCodes(one["levels"]), one["first"], one["size"]
                parts = [(own["begin"], own["end"], max(own["begin"], first), codes.part(max(own["begin"] - first, 0), min(own["end"] - first, size))) for own in one["asked"]]
                columns = zip(zip(*parts), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays([pa.array(list(values), kind) for values, kind in columns], ["begin", "end", "place", "ids"])

    found = segments.select("segment", F.element_at("ends", -1).alias("size"), "levels").join(asked, "segment")
    parts = found.mapInArrow(decode, "begin long, end long, place long, ids array<long>")
    joined = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("place", "ids"))), lambda part: part["ids"]))
    return parts.groupBy("begin", "end").agg(joined.alias("ids"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of token files: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``, ``ids_crc32``.

    The checksum covers the document's ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT).parquet(folder)
    starts = _starts(segments).drop("size")

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                codes, begins = DirectCodes(one["levels"]), [0, *one["ends"][:-1]]
                sums = [zlib.crc32(codes.part(begin, end).astype("<u4").tobytes()) for begin, end in zip(begins, one["ends"])]
                yield pa.RecordBatch.from_pydict(
                    {
                        "segment": pa.array([one["segment"]] * len(sums), pa.int64()),
                        "doc_id": pa.array(one["doc_ids"], pa.int64()),
                        "begin": pa.array(begins, pa.int64()),
                        "n_tokens": pa.array(np.diff([0, *one["ends"]]), pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    return (
        segments.mapInArrow(documents, "segment long, doc_id long, begin long, n_tokens long, ids_crc32 long")
        .join(starts, "segment")
        .select("doc_id", (F.col("first") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the shared checkpoint folder and list what the files hold."""
    files = scratch_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), files)
    return read_token_files(spark, files)
