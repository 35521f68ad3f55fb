"""Left joins where NULL keys match each other and clashing names get suffixes.

These pair two slices of one table (for example vaccinated and unvaccinated
rows of the same week and age). The analyses themselves use windows and
conditional aggregates instead, which need one shuffle rather than two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_mapped(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left join on ``(left_name, right_name)`` pairs; the left key names are kept.

    Non-key columns present on both sides are renamed with ``suffixes``.
    """
    l, r = left.alias("_l"), right.alias("_r")
    cond = F.lit(True)
    for a, b in pairs:
        cond = cond & F.col(f"_l.{a}").eqNullSafe(F.col(f"_r.{b}"))
    left_keys = [a for a, _ in pairs]
    right_keys = {b for _, b in pairs}
    left_rest = [c for c in left.columns if c not in left_keys]
    right_rest = [c for c in right.columns if c not in right_keys]
    clash = set(left_rest) & set(right_rest)
    out = [F.col(f"_l.{c}").alias(c) for c in left_keys]
    out += [F.col(f"_l.{c}").alias(c + suffixes[0] if c in clash else c) for c in left_rest]
    out += [F.col(f"_r.{c}").alias(c + suffixes[1] if c in clash else c) for c in right_rest]
    return l.join(r, cond, "left").select(*out)


def left_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes: tuple[str, str] = ("_x", "_y")
) -> DataFrame:
    """Left join on the listed keys, present under the same name on both sides."""
    return left_join_mapped(left, right, [(k, k) for k in keys], suffixes)


def left_join_natural(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on every column name the two sides share."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("no shared columns to join on")
    return left_join_keys(left, right, shared)
