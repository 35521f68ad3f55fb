"""Helpers shared by the corpus operators: stored intermediate tables and runs of equal keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from epiframe.session import scratch_folder

#: Text bytes that a task turns into arrays at once.
SLICE_BYTES = 2_000_000
#: Rows of an Arrow batch, at most. Spark's default of 10,000 is meant for narrow rows, not for texts.
BATCH_ROWS = 1_000


def small_batches(spark: SparkSession) -> None:
    """Bound the session's Arrow batches, so that a task's memory does not grow with ten thousand texts at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    The result has no lineage: losing an executor never repeats the work before it.
    """
    small_batches(df.sparkSession)
    folder = scratch_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """A name for a column of our own that the table does not use, in whatever case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``limit`` bytes of text, or a single row."""
    lengths = np.array(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(False), dtype=np.int64)
    ends = np.cumsum(lengths)
    begin = 0
    while begin < batch.num_rows:
        base = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the consecutive rows that share a key, across the borders of batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(False)
        borders = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), batch.num_rows]
        for begin, end in zip(borders[:-1], borders[1:]):
            if held and keys[begin] != last:
                yield pa.Table.from_batches(held)
                held = []
            last = keys[begin]
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)
