"""Byte-pair encoding and decoding by a token automaton compiled from the merges.

The automaton reads tokens, and its state is the token read last. At first every
state reads every byte. Each merge (left, right) then passes through a gadget: the
new token leads from wherever ``left`` could be read to a state that continues like
the one after ``right``; and the state after ``left`` loses its arc ``right``, and
with it all tokens that begin with ``right`` and are made later. What is left
accepts exactly one token path for each word: its encoding.

When all merges are in, the arcs are written out as a table of bits. States with the
same arcs share a row, tokens that the same states read share a column.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.tables import slices, small_batches

#: How byte-level vocabularies cut text into words before any merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words whose ids a Python process remembers.
WORDS_KEPT = 150_000
#: Rows of the arc table that are filled in at once.
ROWS_AT_ONCE = 64


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if visible, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


class TokenAutomaton:
    """Deterministic automaton over the tokens of a byte-pair vocabulary.

    ``labels`` gives each id's bytes; ``merges`` lists pairs of ids with the id
    they form, first merge first. A merge whose pair earlier merges always break
    up adds nothing, and tokens that no merge forms are never read.
    """

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        self.labels = labels
        # Per state the tokens whose arcs it lost, each with the merge that took it.
        lost: dict[int, dict[int, int]] = {token: {} for token, label in labels.items() if len(label) == 1}
        made: dict[int, tuple[int, int]] = {}
        for order, (left, right, token) in enumerate(merges):
            if token not in lost and left in lost and right in lost and self._reads(lost[left], right, made):
                lost[token] = lost[right].copy()
                lost[left][right] = order
                made[token] = (order, left)
        self._write_table(lost, made)
        #: Every beginning of a token's bytes, with the token that it is, or -1.
        self._beginnings = {labels[token][:size]: -1 for token in lost for size in range(1, len(labels[token]))}
        self._beginnings |= {labels[token]: token for token in lost}

    @staticmethod
    def _reads(lost: dict[int, int], token: int, made: dict[int, tuple[int, int]]) -> bool:
        """Whether a state reads a token: no arc that the token grew from was lost by the time it grew."""
        until = float("inf")
        while True:
            if token in lost and lost[token] <= until:
                return False
            if token not in made:
                return True
            until, token = made[token]

    def _write_table(self, lost: dict[int, dict[int, int]], made: dict[int, tuple[int, int]]) -> None:
        """Write out which token each state reads.

        Tokens are put in an order in which each is followed by those that grew from
        it, latest first. A lost arc then takes one unbroken range of tokens with it.
        """
        grown: dict[int, list[int]] = {}
        for token, (_, left) in made.items():
            grown.setdefault(left, []).append(token)
        place: dict[int, int] = {}
        after: dict[int, int] = {}
        waiting = [(token, False) for token in lost if token not in made]
        while waiting:
            token, done = waiting.pop()
            if done:
                after[token] = len(place)
            else:
                place[token] = len(place)
                waiting.append((token, True))
                waiting += [(one, False) for one in grown.get(token, ())]

        # The range that each merge takes from the states whose arc it took.
        taken: dict[int, tuple[int, int]] = {}
        rows: dict[tuple[int, ...], bytes] = {}
        for arcs in lost.values():
            rows[tuple(arcs.values())] = b""
            for token, order in arcs.items():
                if order not in taken:
                    later = grown.get(token, [])
                    first = bisect_left(later, order, key=lambda one: made[one][0])
                    taken[order] = place[token], after[later[first]] if first < len(later) else place[token] + 1

        edges = np.unique([0, *chain.from_iterable(taken.values())])
        columns = np.searchsorted(edges, np.arange(len(place)), "right") - 1
        self._column = dict(zip(place, columns.tolist()))
        bounds = np.zeros((max(taken, default=0) + 1, 2), np.int64)
        bounds[list(taken)] = np.searchsorted(edges, np.array(list(taken.values()), np.int64).reshape(-1, 2))
        distinct = list(rows)
        for begin in range(0, len(distinct), ROWS_AT_ONCE):
            part = distinct[begin : begin + ROWS_AT_ONCE]
            steps = np.zeros((len(part), len(edges)), np.int32)
            at = np.repeat(np.arange(len(part)), [len(one) for one in part])
            orders = np.fromiter(chain.from_iterable(part), np.int64, len(at))
            np.add.at(steps, (at, bounds[orders, 0]), 1)
            np.add.at(steps, (at, bounds[orders, 1]), -1)
            open_arcs = np.cumsum(steps, axis=1, out=steps) == 0
            rows |= zip(part, map(bytes, np.packbits(open_arcs, axis=1, bitorder="little")))
        self._arcs = {state: rows[tuple(arcs.values())] for state, arcs in lost.items()}

    def leads_on(self, last: int, token: int) -> bool:
        """Whether the state after ``last`` has an arc ``token``."""
        column = self._column[token]
        return bool(self._arcs[last][column >> 3] >> (column & 7) & 1)

    def encode(self, word: bytes) -> tuple[int, ...]:
        """The ids on the one accepted path that spells the word.

        As no other path is accepted, the one of the longest steps is the encoding
        if it reaches the end of the word, as it does for most words.
        """
        return self._longest_steps(word) or self._only_path(word)

    def _longest_steps(self, word: bytes) -> tuple[int, ...]:
        """The path that always takes the longest token that can be read; empty if it ends too early."""
        find, columns = self._beginnings.get, self._column
        if (whole := find(word, -1)) >= 0:
            return (whole,)
        path: list[int] = []
        begin, size, arcs = 0, len(word), None
        while begin < size:
            best = -1
            for end in range(begin + 1, size + 1):
                if (token := find(word[begin:end])) is None:
                    break
                if token >= 0:
                    column = columns[token]
                    if arcs is None or arcs[column >> 3] >> (column & 7) & 1:
                        best, until = token, end
            if best < 0:
                return ()
            path.append(best)
            begin, arcs = until, self._arcs[best]
        return tuple(path)

    def _only_path(self, word: bytes) -> tuple[int, ...]:
        """The accepted path, from the last token of each beginning of the word.

        Every beginning has one accepted path of its own, so one pass from left to
        right finds these tokens, and they lead back from the word's end.
        """
        find, columns = self._beginnings.get, self._column
        size = len(word)
        last = [-1] * (size + 1)
        for end in range(1, size + 1):
            if (token := find(word[:end])) is None:
                break
            last[end] = token
        for begin in range(1, size):
            if last[begin] < 0:
                break
            arcs = self._arcs[last[begin]]
            for end in range(begin + 1, size + 1):
                if (token := find(word[begin:end])) is None:
                    break
                if token >= 0 > last[end]:
                    column = columns[token]
                    if arcs[column >> 3] >> (column & 7) & 1:
                        last[end] = token
        if size and last[size] < 0:
            raise ValueError(f"the vocabulary cannot spell {word!r}")
        path = []
        while size:
            path.append(last[size])
            size -= len(self.labels[last[size]])
        return tuple(reversed(path))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The labels of the arcs that the ids take, one after the other."""
        return b"".join(map(self.labels.__getitem__, ids))


class BytePairCoder:
    """Encodes and decodes texts with a byte-level vocabulary file (tokenizers' JSON format)."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, vocabulary = _byte_letters(), content["model"]["vocab"]
        labels = {token: bytes(map(letters.__getitem__, text)) for text, token in vocabulary.items()}
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in content["model"]["merges"])
        automaton = TokenAutomaton(labels, [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.added = {one["content"]: one["id"] for one in content["added_tokens"]}
        self.labels = automaton.labels | {token: text.encode() for text, token in self.added.items()}
        self.digits = {token: str(token) for token in self.labels}
        self._cut = regex.compile("(" + "|".join(regex.escape(text) for text in sorted(self.added, key=len, reverse=True)) + ")").split if self.added else lambda text: [text]
        self._words = regex.compile(WORDS).findall
        self._encoded = lru_cache(WORDS_KEPT)(lambda word: automaton.encode(word.encode()))

    def encode(self, text: str) -> list[int]:
        """The ids of a text; the strings of added tokens become those tokens."""
        ids: list[int] = []
        for k, part in enumerate(self._cut(text)):
            if k % 2:
                ids.append(self.added[part])
            else:
                ids += chain.from_iterable(map(self._encoded, self._words(part)))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(1)
def coder(path: str) -> BytePairCoder:
    """The compiled vocabulary, once per Python process."""
    return BytePairCoder(path)


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_token_ids(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document ``doc_id``, ``token_ids``, ``n_tokens`` and ``exact``: whether the ids decode to the text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. NULL texts
    count as empty and have no ids. One row per input row, repeated rows included.
    """
    path = path or default_vocabulary()
    small_batches(docs.sparkSession)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(path)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = [code.encode(text) for text in texts]
                exact = [code.decode(own) == text for own, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64()), pa.array(exact, pa.bool_())],
                    ["doc_id", "token_ids", "n_tokens", "exact"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, token_ids array<int>, n_tokens long, exact boolean"
    )


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document its number of ids and digests of the ids and of the text decoded from them.

    ``ids_sha256`` covers the decimal ids joined by commas, ``decoded_sha256`` the
    decoded text in UTF-8. Rows and NULLs are treated as by :func:`with_token_ids`.
    """
    path = path or default_vocabulary()
    small_batches(docs.sparkSession)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(path)
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, of_ids, of_texts = [], [], []
                for text in part.column("text").to_pylist():
                    ids = code.encode(text or "")
                    sizes.append(len(ids))
                    of_ids.append(sha256(",".join(map(code.digits.__getitem__, ids)).encode()).hexdigest())
                    of_texts.append(sha256(code.decode(ids).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair encoding and its decoding."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"))
