"""Written tables that change only by atomic commits.

A store is a folder holding Parquet data folders and a log of numbered commit
files. Each commit names, for every table of the store, the data folders that
make it up, plus small metadata such as the ids of merged batches. Writers
first write new data folders, then publish one new commit file by an atomic
rename, so readers and a restarted job see either the previous commit or the
new one in full, never a half-written table. Several tables can change in one
commit.

A table may be cut into *slices* by the value of a column expression (for
example the month of a day). A commit can replace some slices and keep the
data folders of the others, so merging a batch rewrites only the slices it
touches. Data folders are never modified once written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE = "ef_slice"
_COMMITS = "_commits"
_NO_SLICE = "__none__"


@dataclass
class Change:
    """New content for one table: all of it, or only the listed slices."""

    df: DataFrame
    slice_by: Column | None = None
    slices: list[str] | None = None


class TableStore:
    """A folder of tables published together through a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ---- commit log ----------------------------------------------------------

    def _commit_numbers(self) -> list[int]:
        folder = self._Path(f"{self.root}/{_COMMITS}")
        if not self._fs.exists(folder):
            return []
        numbers = []
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                numbers.append(int(name[:-5]))
        return sorted(numbers)

    def manifest(self) -> dict:
        """The latest commit's content (empty before the first commit)."""
        numbers = self._commit_numbers()
        if not numbers:
            return {"version": 0, "tables": {}, "meta": {}}
        path = self._Path(f"{self.root}/{_COMMITS}/{numbers[-1]:010d}.json")
        stream = self._fs.open(path)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def _publish(self, manifest: dict) -> None:
        number = manifest["version"]
        folder = f"{self.root}/{_COMMITS}"
        self._fs.mkdirs(self._Path(folder))
        staged = self._Path(f"{folder}/.staged-{uuid.uuid4().hex}")
        out = self._fs.create(staged, False)
        try:
            out.write(bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        final = self._Path(f"{folder}/{number:010d}.json")
        if self._fs.exists(final) or not self._fs.rename(staged, final):
            raise RuntimeError(f"another writer committed version {number} of {self.root} first")

    # ---- reading -------------------------------------------------------------

    def has(self, name: str) -> bool:
        return name in self.manifest()["tables"]

    def meta(self, key: str, default=None):
        return self.manifest()["meta"].get(key, default)

    def slices(self, name: str) -> list[str]:
        return sorted(self.manifest()["tables"].get(name, {}).get("slices", {}))

    def read(self, name: str, slices: Iterable[str] | None = None) -> DataFrame:
        """Read a table as of the latest commit, optionally only some slices."""
        entry = self.manifest()["tables"][name]
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        if "slices" in entry:
            wanted = entry["slices"] if slices is None else {
                s: entry["slices"][s] for s in slices if s in entry["slices"]
            }
            paths = [p for group in wanted.values() for p in group]
        else:
            paths = entry["paths"]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{p}" for p in paths])

    # ---- writing -------------------------------------------------------------

    def _write(self, df: DataFrame, slice_by: Column | None) -> tuple[str, list[str] | dict]:
        folder = f"data/{uuid.uuid4().hex}"
        target = f"{self.root}/{folder}"
        if slice_by is None:
            df.write.mode("errorifexists").parquet(target)
            return folder, [folder]
        sliced = df.withColumn(SLICE, F.coalesce(slice_by.cast("string"), F.lit(_NO_SLICE)))
        # Rebalancing brings a slice's rows together, so files stay few, and splits a
        # large slice over several tasks by its measured size, without a sampling job.
        sliced.hint("rebalance", SLICE).write.mode("errorifexists").partitionBy(SLICE).parquet(target)
        found: dict[str, list[str]] = {}
        path = self._Path(target)
        if self._fs.exists(path):
            for status in self._fs.listStatus(path):
                name = status.getPath().getName()
                if status.isDirectory() and name.startswith(f"{SLICE}="):
                    value = self.spark.sparkContext._jvm.java.net.URLDecoder.decode(
                        name[len(SLICE) + 1 :], "UTF-8"
                    )
                    found[value] = [f"{folder}/{name}"]
        return folder, found

    def commit(self, changes: Mapping[str, Change], meta: Mapping | None = None, after: int | None = None) -> int:
        """Write the changed tables and publish them, with ``meta``, in one commit.

        ``after`` is the version that the changes were computed from; a commit by
        another writer since then is an error.
        """
        manifest = self.manifest()
        if after is not None and manifest["version"] != after:
            raise RuntimeError(f"another writer has committed to {self.root} since version {after}")
        tables = dict(manifest["tables"])
        for name, change in changes.items():
            schema = change.df.schema.json()
            if change.slice_by is None:
                _, paths = self._write(change.df, None)
                tables[name] = {"schema": schema, "paths": paths}
                continue
            _, found = self._write(change.df, change.slice_by)
            previous = dict(tables.get(name, {}).get("slices", {})) if change.slices is not None else {}
            for value in change.slices or []:
                previous.pop(value, None)
            previous.update(found)
            tables[name] = {"schema": schema, "slices": previous}
        new_meta = dict(manifest["meta"])
        new_meta.update(meta or {})
        version = manifest["version"] + 1
        self._publish({"version": version, "tables": tables, "meta": new_meta})
        return version


def slice_value(value) -> str:
    """The text of a slice value as stored (NULL has its own slice)."""
    return _NO_SLICE if value is None else str(value)


def touched_slices(df: DataFrame, slice_by: Column) -> list[str]:
    """The distinct slice values of ``df``.

    Slices are coarse (months or weeks), so this list stays small however
    many rows the batch holds.
    """
    rows = df.select(F.coalesce(slice_by.cast("string"), F.lit(_NO_SLICE)).alias("s")).distinct().collect()
    return sorted(r["s"] for r in rows)
