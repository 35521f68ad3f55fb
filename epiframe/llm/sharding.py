"""Stable placement of documents on shards by a lookup table filled from permutations.

Every shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns claiming their next free slot. A document's key
hashes to a slot. Shards get equally many slots, and adding or removing a shard
moves few documents beyond those that must move.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.session import scratch_folder

#: Slots of the table: a prime, over a hundred times the number of shards it serves.
SLOTS = 65_537


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of the shard that claims it. ``slots`` must be a prime."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, and there must be one at least")
    owners, left = [-1] * slots, slots
    wishes = []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        wishes.append((int.from_bytes(digest[:8], "little") % slots, int.from_bytes(digest[8:], "little") % (slots - 1) + 1))
    turns = [0] * len(shards)
    while left:
        for shard, (offset, skip) in enumerate(wishes):
            if not left:
                break
            while owners[slot := (offset + turns[shard] * skip) % slots] >= 0:
                turns[shard] += 1
            owners[slot] = shard
            left -= 1
    return owners


def with_shards(docs: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``shard``, the name of the shard that each row's key belongs to.

    The table of ``slots`` rows is broadcast, whatever the size of ``docs``. Equal
    keys share a shard; a NULL key counts as a key of its own. A column named
    ``shard`` is replaced; all others and all rows stay.
    """
    table = docs.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(",".join(map(str, slot_owners(shards, slots)))), ",")).alias("_slot", "_owner")
    )
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = table.select("_slot", F.element_at(names, F.col("_owner").cast("int") + 1).alias("shard"))
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    return docs.drop("shard").join(F.broadcast(table), slot == table["_slot"]).drop(table["_slot"])


def write_shards(docs: DataFrame, folder: str, key: Column, shards: list[str]) -> None:
    """Write the rows below ``folder``, one ``shard=<name>`` folder per shard.

    A large shard is written by several tasks, so no task holds a whole shard.
    """
    with_shards(docs, key, shards).hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 128 shards in the shared checkpoint folder and list which shard holds which document."""
    files = scratch_folder(spark, "shards")
    write_shards(spark.read.parquet(f"{folder}/documents.parquet"), files, F.col("doc_id"), [f"shard-{k:03d}" for k in range(128)])
    return spark.read.parquet(files).select("doc_id", "source", F.length("text").cast("long").alias("n_chars"), "shard")
