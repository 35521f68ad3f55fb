"""Preference data for chat models: one shared prompt and two masked completions for each pair of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendered(role: Column, text: Column) -> Column:
    """A turn as the model reads it."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("user")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def preference_turns(pairs: DataFrame) -> DataFrame:
    """Split pairs of conversations into the turns they share at the start and the turns that differ.

    ``pairs`` has one row per turn: ``pair_id``, ``chosen`` (whether the turn is
    from the preferred conversation), ``turn``, ``role`` and ``text``. Returns one
    row per rendered turn: ``pair_id``, ``part`` (``prompt``, ``chosen`` or
    ``rejected``), ``turn``, ``place`` (order within the turn), ``text`` and ``trained``: true for assistant turns of
    the two completions, which alone count for the loss. The longest common start
    is rendered once, as prompt.

    Equal rows count once; different rows with one turn number keep together, in
    the order of role and text. A NULL role renders as user, a NULL text as empty,
    a NULL turn sorts first. Conversations that do not differ are all prompt. Rows
    stay one per turn, so a conversation of any length never gathers in one task.
    """
    row = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def side(chosen: bool) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("chosen") == chosen, row)))

    def part(name: str, rows: str) -> Column:
        return F.struct(F.lit(name).alias("part"), F.col(rows).alias("rows"))

    turns = pairs.withColumn("turn", F.coalesce(F.col("turn").cast("long"), F.lit(-(2**62)))).groupBy("pair_id", "turn")
    turns = turns.agg(side(True).alias("chosen"), side(False).alias("rejected"))
    parting = turns.where("chosen != rejected").groupBy(F.col("pair_id").alias("_pair")).agg(F.min("turn").alias("_parting"))
    split = turns.join(parting, F.col("pair_id").eqNullSafe(F.col("_pair")), "left")
    shared = F.col("_parting").isNull() | (F.col("turn") < F.col("_parting"))
    parts = F.when(shared, F.array(part("prompt", "chosen"))).otherwise(F.array(part("chosen", "chosen"), part("rejected", "rejected")))
    flat = split.select("pair_id", "turn", F.explode(parts).alias("one")).select("pair_id", "turn", "one.part", F.posexplode("one.rows").alias("place", "row"))
    return flat.select(
        "pair_id",
        "part",
        F.when(F.col("turn") > -(2**62), F.col("turn")).alias("turn"),
        "place",
        rendered(F.col("row.role"), F.col("row.text")).alias("text"),
        ((F.col("part") != "prompt") & (F.col("row.role") == "assistant")).alias("trained"),
    )


def preference_records(pairs: DataFrame) -> DataFrame:
    """One record per pair: ``pair_id``, the shared ``prompt``, and the turns of the ``chosen`` and the ``rejected`` completion.

    A completion is an array of ``text`` and ``trained``, in order; its text is masked where
    it is not trained. Rules and input are those of :func:`preference_turns`. A pair's
    turns gather in one row, as a trainer reads them, so each pair must fit into memory.
    """
    turns = preference_turns(pairs)
    turn = F.struct("turn", "place", "text", "trained")

    def part(name: str) -> Column:
        ordered = F.array_sort(F.collect_list(F.when(F.col("part") == name, turn)))
        return F.transform(ordered, lambda one: F.struct(one["text"].alias("text"), one["trained"].alias("trained")))

    prompt = F.array_join(F.transform(part("prompt"), lambda one: one["text"]), "")
    return turns.groupBy("pair_id").agg(prompt.alias("prompt"), part("chosen").alias("chosen"), part("rejected").alias("rejected"))
