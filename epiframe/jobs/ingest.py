"""Load feed files into current tables and merge delivery batches into them.

A feed table in a :class:`~epiframe.jobs.store.TableStore` keeps, per key,
the rows of the key's greatest version: one row for a settled key (state
``current``), several for a key whose greatest version holds differing rows
(state ``conflict``, held back until a later version settles it), and the
rows whose required key columns are NULL (state ``null_key``). The table is
cut into slices (months or weeks), and a batch rewrites only the slices it
touches. Each merged batch id is recorded in the same commit as the data, so
a repeated or replayed batch changes nothing and a stopped job resumes from
the last commit without losing or doubling rows. Merging is order-free:
whatever order batches arrive in, the result equals loading all rows at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.jobs.store import Change, TableStore, touched_slices
from epiframe.operators import current as cur
from epiframe.sources.feeds import (
    CAPACITY_DAILY_SCHEMA,
    DEATH_WEEKLY_SCHEMA,
    HOSP_WEEKLY_SCHEMA,
    TESTS_DAILY_SCHEMA,
    read_feed,
)

ROW_STATE = "row_state"
CURRENT = "current"
CONFLICT = "conflict"
NULL_KEY = "null_key"
UNKEYED = "ef_unkeyed"


@dataclass(frozen=True)
class FeedSpec:
    """How a feed is keyed, cleaned and sliced."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    text: tuple[str, ...]
    version: str | None
    slice_by: Callable[[], Column]


def _month(c: str) -> Callable[[], Column]:
    return lambda: F.date_format(F.col(c), "yyyy-MM")


def _week() -> Column:
    return F.col("date")


TESTS_FEED = FeedSpec(
    "tests_daily", TESTS_DAILY_SCHEMA, cur.TESTS_KEY, cur.TESTS_REQUIRED, cur.TESTS_TEXT,
    "version", _month("datum"),
)
HOSP_FEED = FeedSpec(
    "hosp_weekly", HOSP_WEEKLY_SCHEMA, cur.HOSP_KEY, cur.HOSP_REQUIRED, cur.HOSP_TEXT,
    "version", _week,
)
DEATH_FEED = FeedSpec(
    "death_weekly", DEATH_WEEKLY_SCHEMA, cur.HOSP_KEY, cur.HOSP_REQUIRED, cur.HOSP_TEXT,
    "version", _week,
)
CAPACITY_FEED = FeedSpec(
    "capacity_daily", CAPACITY_DAILY_SCHEMA, cur.CAPACITY_KEY, cur.CAPACITY_REQUIRED,
    cur.CAPACITY_TEXT, None, _month("date"),
)


def merged_before(store: TableStore, log: str, batch_id: str | int) -> bool:
    """Whether a store has taken in a batch: a named one, or a stream's epoch by its number."""
    if isinstance(batch_id, int):
        return batch_id <= store.meta(f"{log}:epoch", -1)
    return batch_id in store.meta(log, [])


def remembered(store: TableStore, log: str, batch_id: str | int) -> dict:
    """What a commit notes about a batch. Epochs come in order, so only the last one is kept."""
    if isinstance(batch_id, int):
        return {f"{log}:epoch": batch_id}
    return {log: store.meta(log, []) + [batch_id]}


def _settled(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Each key's current row, and the rows held back, marked in ``ROW_STATE``.

    Rows without a required key column are grouped by their whole content, so one
    aggregate settles keys and drops repeated rows.
    """
    columns = [f.name for f in spec.schema.fields]
    missing = F.lit(False)
    for c in spec.required:
        missing = missing | F.col(c).isNull()
    merged = cur.tagged_latest_rows(
        rows.withColumn(UNKEYED, F.when(missing, F.struct(*columns))), (*spec.key, UNKEYED), spec.version,
        ROW_STATE, CURRENT, CONFLICT,
    )
    state = F.when(F.col(UNKEYED).isNotNull(), F.lit(NULL_KEY)).otherwise(F.col(ROW_STATE))
    return merged.withColumn(ROW_STATE, state).drop(UNKEYED)


def replace_table(store: TableStore, spec: FeedSpec, rows: DataFrame, source: str) -> bool:
    """Make a feed's table hold these rows alone, in one commit; False if it holds them already by the name of their source."""
    log = f"source:{spec.name}"
    if store.meta(log) == source:
        return False
    settled = _settled(cur.normalise_text(rows.select(*spec.schema.names), spec.text), spec)
    store.commit({spec.name: Change(settled, slice_by=spec.slice_by())}, meta={log: source}, after=store.manifest()["version"])
    return True


def merge_batch(store: TableStore, spec: FeedSpec, batch: DataFrame, batch_id: str | int) -> bool:
    """Merge one delivery batch into the feed's table; False if it was merged before.

    The batch is read twice, the first time for its dates alone, and never cached.
    """
    log = f"batches:{spec.name}"
    version = store.manifest()["version"]
    if merged_before(store, log, batch_id):
        return False
    columns = [f.name for f in spec.schema.fields]
    slice_by = spec.slice_by()
    touched = touched_slices(batch, slice_by)
    rows = cur.normalise_text(batch.select(*columns), spec.text)
    if store.has(spec.name):
        rows = store.read(spec.name, touched).drop(ROW_STATE).unionByName(rows)
    merged = _settled(rows, spec)
    store.commit(
        {spec.name: Change(merged, slice_by=slice_by, slices=touched)},
        meta=remembered(store, log, batch_id),
        after=version,
    )
    return True


def read_current(store: TableStore, spec: FeedSpec, slices: Iterable[str] | None = None) -> DataFrame:
    """The current rows of a feed table (one per key), in the feed's column order; none before its first batch."""
    if not store.has(spec.name):
        return store.spark.createDataFrame([], spec.schema)
    return store.read(spec.name, slices).where(F.col(ROW_STATE) == CURRENT).drop(ROW_STATE)


def read_quarantine(store: TableStore, spec: FeedSpec) -> DataFrame:
    """Rows held back: NULL keys, and keys whose latest version holds differing rows."""
    return (
        store.read(spec.name)
        .where(F.col(ROW_STATE) != CURRENT)
        .withColumnRenamed(ROW_STATE, "reason")
        .withColumn(
            "reason",
            F.when(F.col("reason") == NULL_KEY, F.lit(cur.QUARANTINE_NULL_KEY)).otherwise(
                F.lit(cur.QUARANTINE_CONFLICT)
            ),
        )
    )


def input_fingerprint(spark: SparkSession, path: str | list[str]) -> str:
    """Identity of the files under ``path`` (names, sizes, modification times).

    The binary file source reads only their metadata here, never their content,
    and the executors add up one hash per file, so the result does not depend on
    the order in which Spark lists them.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    summary = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h2"),
    ).first()
    return f"{summary['files']}-{summary['h1']}-{summary['h2']}"


def ingest_feed(spark: SparkSession, spec: FeedSpec, feed_path: str, store: TableStore) -> DataFrame:
    """Load feed files (declared schema, columns by name) into the feed's current table.

    The files' fingerprint is the batch id: rerunning on unchanged files does
    nothing, and a run stopped before its commit is simply run again.
    """
    merge_batch(store, spec, read_feed(spark, feed_path, spec.schema), f"files:{input_fingerprint(spark, feed_path)}")
    return read_current(store, spec)


def merge_batches(
    store: TableStore, spec: FeedSpec, batches: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Merge delivery batches in order; batches merged before are skipped, so a
    stopped run resumes after the last committed batch."""
    for batch_id, batch in batches:
        merge_batch(store, spec, batch, batch_id)
    return read_current(store, spec)
