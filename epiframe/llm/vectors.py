"""Near-duplicate embeddings: binary codes from a learned rotation, looked up in several Hamming tables.

The rotation turns principal directions until their signs keep as much of each
vector as they can. Vectors that agree in all bits of any one table meet there,
and the original vectors decide whether they link.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.components import connected
from epiframe.llm.tables import runs, stored

#: Vectors that the rotations are learned from, at most.
FITTED = 10_000
#: Vectors of one table entry that a task compares with as many others at once.
BLOCK = 512
#: Bits of a learned code, and the chance aimed at to miss a pair just at the threshold.
BITS, MISSED = 64, 2e-4


def learned_rotations(sample: np.ndarray, rotations: int, bits: int, steps: int = 30) -> np.ndarray:
    """Projections (``rotations`` x dimensions x ``bits``) whose signs lose little of the sampled unit vectors."""
    size = sample.shape[1]
    spread = sample.T @ sample / max(len(sample), 1) + 1e-9 * np.eye(size)
    principal = np.linalg.eigh(spread)[1][:, ::-1][:, : min(bits, size)]
    reduced, random, found = sample @ principal, np.random.default_rng(3), []
    for _ in range(rotations):
        turn = np.linalg.qr(random.normal(size=(principal.shape[1],) * 2))[0]
        for _ in range(steps if len(sample) else 0):
            left, _, right = np.linalg.svd(np.where(reduced @ turn >= 0, 1.0, -1.0).T @ reduced)
            turn = (left @ right).T
        found.append(principal @ turn)
    return np.array(found)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def _unit_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors at length 1 in double precision; those that cannot link with anything as NULL."""
    for batch in batches:
        units = []
        for vector, label in zip(batch.column("embedding").to_pylist(), batch.column("label").to_pylist()):
            unit = None
            if vector and label is not None and None not in vector:
                own = np.array(vector, np.float64)
                top = np.abs(own).max()
                if np.isfinite(own).all() and top > 0:
                    own = own / top
                    unit = (own / np.sqrt((own * own).sum())).astype("<f8").tobytes()
            units.append(unit)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(units, pa.binary())], ["vec_id", "label", "unit"])


def _smallest_reached(reps: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each one reaches through the links between positions ``a`` and ``b``."""
    least = reps.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if (least == before).all():
            return least


def _compare(least_cosine: float):
    """Count each linked pair of a block pair once, in the first table where the two meet."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in runs(batches, "task"):
            if pair.num_rows < 2:
                continue
            reps, copies = pair.column("rep").to_numpy(), pair.column("copies").to_numpy()
            units = _matrix(pair.column("unit").combine_chunks())
            keys = np.array(pair.column("keys").to_pylist())
            blocks, table = pair.column("block").to_numpy(), int(pair.column("table")[0].as_py())
            first, second = int(pair.column("low")[0].as_py()), int(pair.column("high")[0].as_py())
            rows, others = np.flatnonzero(blocks == first), np.flatnonzero(blocks == second)
            near = (units[rows] @ units[others].T >= least_cosine) & (reps[rows][:, None] != reps[others][None, :])
            a, b = np.nonzero(near)
            a, b = rows[a], others[b]
            least = _smallest_reached(reps, a, b)
            fresh = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
            a, b, links = a[fresh], b[fresh], np.zeros(len(reps), np.int64)
            np.add.at(links, a, copies[b])
            if first != second:
                np.add.at(links, b, copies[a])
            tied = np.flatnonzero((links > 0) | (least < reps))
            if len(tied):
                yield pa.RecordBatch.from_arrays([pa.array(reps[tied]), pa.array(links[tied]), pa.array(least[tied])], ["rep", "links", "least"])

    return compare


def table_plan(rows: int, least_cosine: float) -> tuple[int, int]:
    """How many rotations to learn, and how many keys to cut each one's code into.

    Keys get a bit more whenever the table doubles, up to 32, so that entries stay small. Wider
    keys agree less often; more tables keep the chance to miss a pair at ``MISSED``, if
    each bit parts two vectors as often as a random plane would.
    """
    keys = BITS // min(max(rows.bit_length(), 16), 32)
    agree = (1 - math.acos(least_cosine) / math.pi) ** -(-BITS // keys)
    return math.ceil(math.log(MISSED) / math.log1p(-agree) / keys), keys


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98, fitted: int = FITTED) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``, and name each group.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``. Learned codes of up to
    64 bits are cut into keys (:func:`table_plan`); pairs that share a key are compared by their original vectors in double precision. Equal vectors
    count as one with copies. Entries of any size are compared in blocks, so none
    is skipped and no task holds a whole one.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reached, itself included), ``kept``.
    Vectors link with nothing if they or their label are NULL, if they are empty
    or zero, or hold NULL or non-finite numbers. Within a label all must have the
    same number of dimensions as the rest of the table.
    """
    raw = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    units = stored(raw.mapInArrow(_unit_vectors, "vec_id long, label string, unit binary"), "units")
    usable = units.where("unit is not null")
    distinct = usable.groupBy("label", "unit").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    picked = usable.select("vec_id").orderBy(F.xxhash64("vec_id")).limit(fitted)
    sample = usable.join(F.broadcast(picked.distinct()), "vec_id").select("unit").limit(fitted).toPandas()["unit"]
    learned = _matrix(pa.array(sample, pa.binary())) if len(sample) else np.zeros((0, 1))
    rotations, tables = table_plan(usable.count(), least_cosine)
    projections = learned_rotations(learned, rotations, BITS)
    width = -(-projections.shape[2] // tables)

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(width, dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            own = _matrix(batch.column("unit"))
            signs = [own @ projection >= 0 for projection in projections]
            keys = np.array([sign[:, k : k + width] @ weights[: sign[:, k : k + width].shape[1]] for sign in signs for k in range(0, sign.shape[1], width)]).T
            yield batch.append_column("keys", pa.array(keys.tolist(), pa.list_(pa.int64())))

    codes = stored(distinct.mapInArrow(coded, "label string, unit binary, rep long, copies long, keys array<long>"), "codes")
    entries = codes.select("rep", "label", F.posexplode("keys").alias("table", "key")).select("rep", "table", F.xxhash64("label", "table", "key").alias("entry"))
    sizes = entries.groupBy("entry").agg(F.count("*").alias("size")).where("size > 1")
    # A large entry is cut into blocks; every pair of blocks is a task of its own.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = entries.join(stored(sizes, "entries"), "entry").withColumn("block", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    tasks = paired.withColumn("task", F.xxhash64("entry", "low", "high")).select("rep", "table", "block", "low", "high", "task")
    found = stored(
        tasks.join(codes.select("rep", "copies", "unit", "keys"), "rep")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_compare(least_cosine), "rep long, links long, least long"),
        "vector-links",
    )
    groups = connected(found.select(F.col("rep").alias("a"), F.col("least").alias("b")))
    counted = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(counted, "rep", "left")
        .join(groups, F.col("rep") == F.col("id"), "left")
        .select("label", "unit", F.coalesce("component", "rep").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    result = units.join(stored(named, "vector-groups"), ["label", "unit"], "left")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
