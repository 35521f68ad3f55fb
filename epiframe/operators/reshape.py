"""Long/wide reshaping and sorting.

``pivot_wide`` is written as conditional aggregates over the identifying
columns, with the value list given up front, so Spark plans one aggregate and
needs no pass to discover the values. A key that occurs twice for one row is
an error (raised inside the value expression, so pruning cannot skip it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_wide(
    df: DataFrame,
    ids: Sequence[str],
    key: str,
    value: str,
    values: Sequence[str],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Long to wide: one column per key value; a missing pair is NULL."""
    names = list(names or values)
    value_type = dict(df.dtypes)[value]
    columns: list[Column] = []
    for v, name in zip(values, names):
        hits = F.count(F.when(F.col(key) == v, F.lit(1)))
        picked = F.max(F.when(F.col(key) == v, F.col(value)))
        duplicate = F.raise_error(F.lit(f"pivot_wide: repeated key value '{v}' for one row"))
        columns.append(F.when(hits > 1, duplicate.cast(value_type)).otherwise(picked).alias(name))
    return df.groupBy(*ids).agg(*columns)


def unpivot_long(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], key: str, value: str
) -> DataFrame:
    """Wide to long, one row per id row and column; NULL values are kept."""
    return df.unpivot(list(ids), list(columns), key, value)


def sort_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Sort ascending with NULLs last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in columns])
