"""Turn a feed with republished rows into its current table.

Feeds republish a key's row with a later ``version`` when its counts change,
deliver some rows twice, and carry stray white space in text keys. The current
table keeps, per key, the row with the greatest version. Rows that cannot be
placed go to a quarantine table instead: rows with a NULL in a required key
column, and keys whose greatest version holds differing rows (which one is
right cannot be told).

Plan: one aggregate on the key, combined map-side before its shuffle, so a
key delivered many times or revised often never gathers its copies in one
task. The rows left at the greatest version are compared whole (their
smallest and largest row must be equal); a conflicting key is quarantined
with those two differing rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions.text import trim_to_null

# Sorts after every negated timestamp, so a NULL version never wins.
_LATEST_LAST = 2**63 - 1
QUARANTINE_NULL_KEY = "null_key"
QUARANTINE_CONFLICT = "conflicting_rows"


def normalise_text(df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Trim the given text columns; empty text becomes NULL."""
    return df.withColumns({c: trim_to_null(c) for c in text_columns})


def _missing_key(required: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return cond


def _latest_by_key(
    keyed: DataFrame, key: Sequence[str], version: str | None
) -> tuple[DataFrame, Column, list[str]]:
    """One aggregate per key holding the greatest and smallest rows of its latest version.

    Combined map-side before the shuffle, so repeated rows and revisions of a
    hot key shrink to one row per task before they move. "_high" is the
    greatest row of the greatest version and "_low" the smallest row of that
    version (negated version first); they are equal exactly when the rows
    left at the greatest version agree. Returns the aggregate, that test and
    the value columns.
    """
    values = [c for c in keyed.columns if c not in key]
    row = [F.col(c) for c in values]
    if version is not None:
        stamp = F.unix_micros(F.col(version))
        first = F.coalesce(-stamp, F.lit(_LATEST_LAST))
        high, low = F.struct(stamp.alias("_v"), *row), F.struct(first.alias("_v"), *row)
    else:
        high = low = F.struct(*row)
    grouped = keyed.groupBy(*key).agg(F.max(high).alias("_high"), F.min(low).alias("_low"))
    agreed = F.struct(*[F.col(f"_high.{c}") for c in values]) == F.struct(
        *[F.col(f"_low.{c}") for c in values]
    )
    return grouped, agreed, values


def _side(columns: Sequence[str], key: Sequence[str], side: str) -> list[Column]:
    return [F.col(c) if c in key else F.col(f"{side}.{c}").alias(c) for c in columns]


def latest_rows(
    df: DataFrame,
    key: Sequence[str],
    required: Sequence[str],
    version: str | None = "version",
    cluster_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into its current rows and its quarantined rows.

    ``key`` columns identify a row; a NULL in a key column outside ``required``
    is a value of its own. Without a ``version`` column, every distinct row of
    a key is a candidate, so a key with differing rows is quarantined.

    Returns ``(current, quarantine)``. ``current`` has the columns of ``df`` in
    their order, partitioned by ``cluster_by`` when given; ``quarantine`` adds a
    ``reason`` column. A conflicting key is described by its smallest and
    largest rows at the greatest version.
    """
    columns = df.columns
    missing = _missing_key(required)
    grouped, agreed, _ = _latest_by_key(df.where(~missing), key, version)
    current = grouped.where(agreed).select(*_side(columns, key, "_high"))
    if cluster_by:
        current = current.repartition(*cluster_by)
    sides = F.array(*[F.struct(*_side(columns, key, side)) for side in ("_high", "_low")])
    conflict_rows = grouped.where(~agreed).select(F.inline(sides))
    quarantine = (
        df.where(missing)
        .withColumn("reason", F.lit(QUARANTINE_NULL_KEY))
        .unionByName(conflict_rows.withColumn("reason", F.lit(QUARANTINE_CONFLICT)))
    )
    return current, quarantine


def tagged_latest_rows(
    df: DataFrame,
    key: Sequence[str],
    version: str | None,
    state: str,
    current: str,
    conflict: str,
) -> DataFrame:
    """Current and conflicting rows of keyed rows in one pass, tagged in ``state``.

    A settled key gives its one current row; a key whose greatest version
    holds differing rows gives its smallest and largest rows there, tagged
    ``conflict``. Rows must have their required key columns set.
    """
    columns = df.columns
    grouped, agreed, _ = _latest_by_key(df, key, version)

    def tagged(side: str, tag: str) -> Column:
        return F.struct(*_side(columns, key, side), F.lit(tag).alias(state))

    rows = F.when(agreed, F.array(tagged("_high", current))).otherwise(
        F.array(tagged("_high", conflict), tagged("_low", conflict))
    )
    return grouped.select(F.inline(rows))


def current_rows(
    df: DataFrame,
    key: Sequence[str],
    required: Sequence[str],
    text_columns: Sequence[str],
    version: str | None = "version",
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Current table of a raw feed: trim text, then keep each key's latest row.

    ``cluster_by`` (some of the key's columns) partitions the current rows by
    those columns, so several following windows over groups that contain them
    share one shuffle of the (already deduplicated) current rows.
    """
    current, _ = latest_rows(normalise_text(df, text_columns), key, required, version, cluster_by)
    return current


# Keys and text columns of each feed.
HOSP_KEY = ("geoRegion", "date", "altersklasse", "vaccination_status")
HOSP_REQUIRED = ("geoRegion", "date")
HOSP_TEXT = ("geoRegion", "altersklasse", "vaccination_status")

TESTS_KEY = ("geoRegion", "datum")
TESTS_REQUIRED = ("geoRegion", "datum")
TESTS_TEXT = ("geoRegion", "canton")

CAPACITY_KEY = ("geoRegion", "date")
CAPACITY_REQUIRED = ("geoRegion", "date")
CAPACITY_TEXT = ("geoRegion",)


def current_weekly(raw: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Current rows of a weekly admissions or deaths feed."""
    return current_rows(raw, HOSP_KEY, HOSP_REQUIRED, HOSP_TEXT, cluster_by=cluster_by)


def current_tests(raw: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Current rows of the daily test feed."""
    return current_rows(raw, TESTS_KEY, TESTS_REQUIRED, TESTS_TEXT, cluster_by=cluster_by)


def current_capacity(raw: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Rows of the capacity feed, one per region and day, in file column order."""
    return current_rows(
        raw, CAPACITY_KEY, CAPACITY_REQUIRED, CAPACITY_TEXT, version=None, cluster_by=cluster_by
    )


def as_of(raw: DataFrame, cutoff: Column, version: str = "version") -> DataFrame:
    """The rows published up to ``cutoff``; the filter reaches the Parquet scan."""
    return raw.where(F.col(version) <= cutoff)
