"""Passages that repeat themselves with a fixed period, found by multi-scale minimizers.

Inside a run of period ``q`` every window of words returns ``q`` words later. So
does the window's minimizer: the word group with the smallest hash. Per scale,
equal minimizers at most two periods apart propose a period, and comparing words
to both sides tells how far it holds. Periods too short for windows are found by
comparing the text with itself at each lag.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.tables import slices, small_batches
from epiframe.llm.wording import mixed

#: Periods up to this one less are found by direct comparison; scales above it double. A power of two.
FIRST_SCALE = 32

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(2**64 - 1)


def _extent(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``lag`` apart are equal: its start and end."""
    if words[at] != words[at + lag]:
        return at, at
    end, step = at + 1, 64
    while end + lag < len(words):
        apart = words[end : min(end + step, len(words) - lag)] != words[end + lag : end + lag + step]
        if apart.any():
            end += int(apart.argmax())
            break
        end, step = end + len(apart), 2 * step
    start, step = at, 64
    while start:
        low = max(start - step, 0)
        apart = words[low:start] != words[low + lag : start + lag]
        if apart.any():
            start -= int(apart[::-1].argmax())
            break
        start, step = low, 2 * step
    return start, end + lag


def _sliding(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values."""
    pick, fill = (np.minimum, _LAST) if least else (np.maximum, np.uint64(0))
    rows = np.concatenate([values, np.full(-len(values) % width, fill)]).reshape(-1, width)
    ahead = pick.accumulate(rows, axis=1).ravel()
    back = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return pick(back[:count], ahead[width - 1 : width - 1 + count])


def _minimizers(groups: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest group of any ``width`` neighbours; groups with the greatest value are never one."""
    if len(groups) < width:
        return np.zeros(0, np.int64)
    least = _sliding(groups, width, least=True)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero((_sliding(np.concatenate([edge, least, edge]), width, least=False) == groups) & (groups != _LAST))


def _equal_pairs(groups: np.ndarray, places: np.ndarray, scale: int) -> Iterator[tuple[int, int]]:
    """Places of equal groups that lie ``scale`` or more, but less than twice that, apart: place and distance."""
    order = places[np.argsort(groups[places], kind="stable")]
    for step in range(1, len(order)):
        lags = order[step:] - order[:-step]
        near = (groups[order[step:]] == groups[order[:-step]]) & (lags < 2 * scale)
        if not near.any():
            break
        right = np.flatnonzero(near & (lags >= scale))
        yield from zip(order[right].tolist(), lags[right].tolist())


class _Runs:
    """The runs found so far in a row of words: the smallest period of each start and end."""

    def __init__(self, words: np.ndarray, least: int):
        self.words, self.least = words, least
        self.periods: dict[tuple[int, int], int] = {}
        self._reached: dict[int, list[tuple[int, int]]] = {}

    def add(self, start: int, end: int, lag: int) -> None:
        if end - start >= max(self.least, 2 * lag):
            self.periods[start, end] = min(lag, self.periods.get((start, end), lag))

    def extend(self, pairs: Iterable[tuple[int, int]]) -> None:
        """Try each place and lag, in order of lag and place so that a stretch is compared once."""
        last, until = 0, 0
        for lag, at in sorted((lag, at) for at, lag in pairs):
            if lag != last or at >= until:
                start, end = _extent(self.words, at, lag)
                self.add(start, end, lag)
                last, until = lag, end - lag

    def of(self, low: int, high: int) -> list[tuple[int, int, int]]:
        """Start, end and period of the runs with a period from ``low`` up to ``high``, in order of period and start."""
        return sorted(((*ends, lag) for ends, lag in self.periods.items() if low <= lag < high), key=lambda run: (run[2], run[0]))


def _seams(words: np.ndarray, runs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Places and lags of longer periods at the seam of two touching runs of one period.

    A block that itself has a short period, such as ``a b a b a``, twice in a row
    has no minimizer, since groups inside a run are left out. But its two copies lie in
    two runs of the short period that touch where the copies meet.
    """
    for (start, end, period), (other, other_end, same) in zip(runs, runs[1:]):
        if period == same and other <= end:
            at = other + period
            lags = np.arange(2 * period + 1, min(end - start, other_end - other) + period + 1)
            lags = lags[(lags <= at) & (at + period <= len(words))]
            for shift in range(period):
                if not len(lags):
                    break
                lags = lags[words[at - lags + shift] == words[at + shift]]
            yield from zip((at - lags).tolist(), lags.tolist())


def find_runs(words: np.ndarray, longest: int, least: int = 12, first_scale: int = FIRST_SCALE) -> list[tuple[int, int, int]]:
    """All runs in a row of word hashes: start, end and smallest period, by start and period.

    A run has at least ``least`` words and two periods, and no neighbouring word
    continues it. No run is longer than ``longest`` words. ``first_scale`` is a
    power of two and at least twice ``least``.
    """
    found = _Runs(words, least)
    for lag in range(1, min(first_scale, longest // 2 + 1, len(words))):
        equal = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        starts, ends = edges[::2], edges[1::2] + lag
        for at in np.flatnonzero(ends - starts >= max(least, 2 * lag)).tolist():
            found.add(int(starts[at]), int(ends[at]), lag)
    found.extend(_seams(words, found.of(1, first_scale)))
    groups, size, scale = words, 1, first_scale
    while scale <= longest // 2:
        while size < scale // 2:
            groups = mixed(groups[:-size] * _GOLDEN + groups[size:])
            size *= 2
        plain = groups.copy()
        for start, end, _ in found.of(1, size // 2 + 1):
            plain[start : max(end - size + 1, start)] = _LAST
        found.extend(_equal_pairs(plain, _minimizers(plain, size), scale))
        found.extend(_seams(words, found.of(scale, 2 * scale)))
        scale *= 2
    return sorted((start, end, lag) for (start, end), lag in found.periods.items())


def _runs_of(texts: list[list[bytes]], least: int) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of the runs of each text, which is a list of words. Texts of like size are searched together."""
    sizes = np.array([len(words) for words in texts], np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    kinds = np.frexp(sizes.astype(float))[1]
    for kind in np.unique(kinds[sizes >= least]):
        own = np.flatnonzero((kinds == kind) & (sizes >= least))
        ends = np.cumsum(sizes[own])
        # Only equality counts; each text has hashes of its own, so that no run crosses into the next.
        hashes = np.concatenate([np.fromiter(map(hash, texts[k]), np.int64, sizes[k]) for k in own]).view(np.uint64)
        hashes ^= np.repeat(mixed((own + 1).astype(np.uint64) * _GOLDEN), sizes[own])
        for start, end, period in find_runs(hashes, int(sizes[own].max()), least):
            text = int(np.searchsorted(ends, start, side="right"))
            found[own[text]].append((int(start - ends[text] + sizes[own[text]]), end - start, period))
    return found


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that repeat a run's first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = list(compress(words, keep))
    return b" ".join(words)


def without_periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find every run of words that repeats with a fixed period, and keep only its first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by white space (the space and the characters 9 to 13). A run is a
    stretch of at least ``least`` words and two periods in which words one period
    apart are equal, and which no neighbouring word continues. Its period is the
    smallest that fits. Runs may overlap.

    Returns one row per input row: ``doc_id``, ``runs`` (``start`` as a word number
    from 0, ``length`` and ``period``, by start and period) and ``text`` (the
    words that are left, joined by one space). NULL and empty texts have no words.
    """

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [(text or b"").split() for text in part.column("text").to_pylist()]
                runs = _runs_of(texts, least)
                left = pa.array(map(_collapsed, texts, runs), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(runs, kind), left], ["doc_id", "runs", "text"])

    small_batches(docs.sparkSession)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = found.mapInArrow(collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text binary")
    return found.withColumn("text", F.col("text").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    ``exponent_milli`` is how many thousandths of a period the longest run has. Its
    four columns are NULL without a run. ``runs_sha256`` covers a line
    ``start,length,period`` for each run.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (
        without_periodic_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.start")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.period")).alias("period"),
            F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
