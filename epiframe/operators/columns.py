"""Column selection by position and by name range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_positions(df: DataFrame, ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """Drop 1-based inclusive column ranges, e.g. ``[(13, 31), (42, 45)]``."""
    dropped = {i for lo, hi in ranges for i in range(lo, hi + 1)}
    width = len(df.columns)
    for lo, hi in ranges:
        if lo < 1 or hi > width or lo > hi:
            raise ValueError(f"column range {lo}-{hi} is outside 1-{width}")
    return df.select(*[df.columns[i - 1] for i in range(1, width + 1) if i not in dropped])


def select_name_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Select the run of columns from ``first`` to ``last`` inclusive."""
    cols = df.columns
    lo, hi = cols.index(first), cols.index(last)
    return df.select(*cols[lo : hi + 1])


def relocate(df: DataFrame, moved: Sequence[str], after: str) -> DataFrame:
    """Move columns to follow ``after``, keeping the others in order."""
    rest = [c for c in df.columns if c not in moved]
    at = rest.index(after) + 1
    return df.select(*rest[:at], *moved, *rest[at:])


def drop_checked(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop named columns; an unknown name is an error rather than ignored."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.drop(*names)
