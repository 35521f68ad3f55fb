"""Checks of the feeds against their own rules.

Each check returns one row per broken rule (or per checked total); a job may
write the flagged rows to a quarantine table for the publisher.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.numeric import strict_sum

TOTAL = "all"
UNKNOWN_AGE = "Unbekannt"


def _flag_rules(df: DataFrame, keys: list[str], rules: dict[str, Column]) -> DataFrame:
    """One output row per (row, rule) whose condition is true; NULL counts as false."""
    flags = F.array(
        *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    )
    return df.select(*keys, F.explode(F.filter(flags, lambda r: r.isNotNull())).alias("rule"))


def tests_validation(current: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Daily test rows that break the feed's arithmetic rules."""
    e, p, n, share = (F.col(c) for c in ("entries", "entries_pos", "entries_neg", "pos_anteil"))
    rules = {
        "null_count": e.isNull() | p.isNull() | n.isNull(),
        "negative": F.coalesce(e < 0, F.lit(False))
        | F.coalesce(p < 0, F.lit(False))
        | F.coalesce(n < 0, F.lit(False)),
        "sum_mismatch": e.isNotNull() & p.isNotNull() & n.isNotNull() & (p + n != e),
        "share_mismatch": (e > 0)
        & p.isNotNull()
        & share.isNotNull()
        & (F.abs(share - p.cast("double") * F.lit(100.0) / e.cast("double")) > tolerance),
    }
    return _flag_rules(current, ["geoRegion", "datum"], rules)


def weekly_validation(current: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Weekly rows that break the feed's rules: bad week keys, missing or negative
    values, and incidences that do not match entries and population."""
    date, e, total, pop, inz, age = (
        F.col(c) for c in ("date", "entries", "sumTotal", "pop", "inz_entries", "altersklasse")
    )
    week = F.pmod(date, F.lit(100))
    rules = {
        "bad_week": (week < 1) | (week > 53) | (date < 200001) | (date > 209953),
        "null_value": e.isNull()
        | (pop.isNull() & (age.isNull() | (age != UNKNOWN_AGE)))
        | (inz.isNull() & F.coalesce(pop > 0, F.lit(False))),
        "negative": F.coalesce(e < 0, F.lit(False))
        | F.coalesce(total < 0, F.lit(False))
        | F.coalesce(pop < 0, F.lit(False)),
        "incidence_mismatch": (pop > 0)
        & e.isNotNull()
        & inz.isNotNull()
        & (F.abs(inz - e.cast("double") * F.lit(100000.0) / pop.cast("double")) > tolerance),
    }
    return _flag_rules(
        current, ["geoRegion", "date", "altersklasse", "vaccination_status"], rules
    )


def _part_sum(is_part: Column, window) -> Column:
    """NULL-strict sum of entries over the parts in the window; NULL without parts."""
    parts = F.count(F.when(is_part, F.lit(1))).over(window)
    values = F.count(F.when(is_part, F.col("entries"))).over(window)
    total = F.sum(F.when(is_part, F.col("entries"))).over(window)
    return F.when((parts > 0) & (parts == values), total)


def total_rows_consistency(current: DataFrame) -> DataFrame:
    """Does each ``all`` age or ``all`` status row equal the sum of its parts?

    The feed is partitioned once by region and week; both part sums are windows
    inside that partitioning (about a dozen ages times five statuses per group).
    """
    age, status = F.col("altersklasse"), F.col("vaccination_status")
    by_week = current.repartition("geoRegion", "date")
    same_status = Window.partitionBy("geoRegion", "date", "vaccination_status")
    same_age = Window.partitionBy("geoRegion", "date", "altersklasse")
    age_is_total = F.coalesce(age == TOTAL, F.lit(False))
    checked = by_week.withColumns(
        {
            "_age_parts": _part_sum(age.isNotNull() & (age != TOTAL), same_status),
            "_status_parts": _part_sum(status.isNotNull() & (status != TOTAL), same_age),
        }
    ).where(age_is_total | F.coalesce(status == TOTAL, F.lit(False)))
    kind = F.when(age_is_total, F.lit("age")).otherwise(F.lit("status"))
    parts = F.when(age_is_total, F.col("_age_parts")).otherwise(F.col("_status_parts"))
    return checked.select(
        "geoRegion", "date", "altersklasse", "vaccination_status",
        kind.alias("kind"), "entries", parts.alias("parts_entries"),
        (F.col("entries") == parts).alias("matches"),
    )


def running_total_check(current: DataFrame) -> DataFrame:
    """Does each row's running total equal the sum of its series' entries so far?

    A series (region, age, status) holds one row per week, so its window is
    bounded by the number of published weeks.
    """
    series = (
        Window.partitionBy("geoRegion", "altersklasse", "vaccination_status")
        .orderBy("date")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    expected = strict_sum("entries", series)
    return current.select(
        "geoRegion", "date", "altersklasse", "vaccination_status", "sumTotal",
        expected.alias("expected"),
    ).withColumn("matches", F.col("sumTotal") == F.col("expected"))
