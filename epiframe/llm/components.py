"""Connected components of a large set of links, computed by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` has two id columns ``a`` and ``b``. Each round first ties every
    larger neighbour of an id to the id's smallest neighbour, then does the same
    for the smaller ones, until every id hangs directly on the smallest id of
    its component. Returns ``id`` and ``component``; ids without a link to
    another id are absent. Links with a NULL end are ignored.
    """
    links = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("apart"))
        .where("apart")
        .select("a", "b")
        .distinct()
    )
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.where("a != b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        tied = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        links = stored(tied.union(least).distinct(), "links")
