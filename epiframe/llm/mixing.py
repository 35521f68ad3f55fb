"""Mixing sources to target weights by fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual
finish time is the number of words its source has served once it is through,
divided by the source's target. Serving all queues in the order of these times
keeps each source near its share at every moment, so the mix is what is served
until the total budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.line_rules import words_of
from epiframe.llm.tables import free_name, stored

#: How often a mix may take the same document.
PASSES = 3


def with_running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` up to each row in the global order, without one task that sees all rows.

    Range partitions are summed each for itself and shifted by the sum of those before.
    """
    parts = stored(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    # One row per range partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.groupBy("_part").agg(F.sum(value).alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = parts.withColumn(name, F.sum(value).over(within))
    return summed.join(F.broadcast(shifts), "_part").withColumn(name, F.col(name) + F.col("_shift")).drop("_part", "_shift")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Each source's size, the sizes of the sources before it, and its target in words.

    Sources in code point order, NULL last, weigh 1, 2, 3 and so on in turn and
    share the total of all sizes by weight. A target stops at three times its
    source's size; what it leaves goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # The windows below see one row per source.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    named = totals.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn(
        "sizes_before", F.sum("source_size").over(by_name.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("source_size")
    )
    everything = Window.partitionBy(F.lit(1))
    fullest = Window.partitionBy(F.lit(1)).orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ceiling = PASSES * F.col("source_size")
    # Sources reach their ceiling in this order; the first that does not sets the words per weight for itself and all after it.
    stopped = F.sum(ceiling).over(fullest.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - ceiling
    rated = named.withColumn("rate", (F.sum("source_size").over(everything) - stopped) / F.sum("weight").over(rest))
    free = ceiling >= F.col("rate") * F.col("weight")
    level = F.max(F.when(free, F.struct(-F.col("source_size") / F.col("weight"), "rate"))).over(everything)["rate"]
    target = F.least(ceiling.cast("double"), F.coalesce(level * F.col("weight"), ceiling.cast("double")))
    return rated.select("source", "source_size", "sizes_before", target.alias("target"))


def mix_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``copies``, next to ``doc_id``, ``source``, ``size``, ``source_size``, ``target``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Sizes are numbers of words; a
    text that is NULL or without words has size 0 and rides along with its source's
    queue. Sources without any words are left out of the mix. The order within a
    source is a hash of ``doc_id`` and ``seed``, so a rerun gives the same mix.
    One row per input row; repeated rows queue one after the other.
    """
    sizes = stored(docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size")), "sizes")
    sizes = sizes.withColumn("_shuffled", F.xxhash64(F.lit(seed), "doc_id"))
    # NULL sources come last here too.
    sizes = sizes.withColumn("_unnamed", F.col("source").isNull())
    queued = with_running_total(sizes, ["_unnamed", "source", "_shuffled", "doc_id"], "size", "_served")
    targets = stored(source_targets(sizes), "targets").withColumnRenamed("source", "_source")
    timed = stored(queued.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "_unnamed"), "queues")
    budget = timed.agg(F.sum("size")).first()[0] or 0
    passes = timed.select("doc_id", "size", F.explode(F.array(*(_finish(k) for k in range(PASSES)))).alias("finish"))
    served = with_running_total(passes.where("finish is not null"), ["finish", "doc_id"], "size", "total")
    last = served.where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    copies = sum((F.coalesce(_finish(k) <= F.lit(last).cast("double"), F.lit(False)).cast("int") for k in range(PASSES)), F.lit(0))
    return timed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def _finish(k: int) -> Column:
    """Virtual finish time of a document in its source's pass ``k``."""
    served = k * F.col("source_size") + F.col("_served") - F.col("sizes_before")
    return F.try_divide(served.cast("double"), F.col("target"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as :func:`mix_plan` takes it, with all their columns."""
    own_id, copies, copy = (free_name(docs, name) for name in ("own_id", "copies", "copy"))
    plan = mix_plan(docs, seed).where("copies > 0").groupBy(F.col("doc_id").alias(own_id)).agg(F.max("copies").alias(copies))
    taken = docs.join(plan, F.col("doc_id").eqNullSafe(F.col(own_id)))
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of each document, with its source's size and target."""
    plan = mix_plan(spark.read.parquet(f"{folder}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
