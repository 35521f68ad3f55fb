"""Daily hospital capacity series.

Only the first two capacity columns have known names; the measures are
addressed by position. The series keeps columns 1-12 and 32-41 (1-based,
file order), renames the day to ``datum`` and adds calendar keys after it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.numeric import ieee_divide, round_half_even
from epiframe.operators.columns import drop_positions, relocate
from epiframe.operators.rolling import day_frame
from epiframe.plans.daily import NATIONAL, with_calendar_keys
from epiframe.plans.situation import iso_week_key

DROPPED_POSITIONS = ((13, 31), (42, 45))


def capacity_projection(
    current: DataFrame, dropped: Sequence[tuple[int, int]] = DROPPED_POSITIONS
) -> DataFrame:
    """Positional projection with ``datum``, ``date``, ``year``, ``kw`` in front."""
    kept = drop_positions(current, dropped).withColumnRenamed("date", "datum")
    keyed = with_calendar_keys(kept, "datum")
    return relocate(keyed, ["date", "year", "kw"], after="datum")


def capacity_series(current: DataFrame, region: str = NATIONAL) -> DataFrame:
    """The national (or one region's) capacity series."""
    return capacity_projection(current.where(F.col("geoRegion") == region))


KEY_COLUMNS = ("date", "geoRegion")


def rolling_means(current: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of every capacity measure, per region and day.

    The measures are all columns after the day and the region, in file
    order; each gets a column ``<name>_<days>davg``. The frame covers the
    row's day and the ``days - 1`` calendar days before it; a mean is NULL
    unless all ``days`` days are present with a value, as in the trailing
    test windows. ``days_present`` counts the days found.

    Plan: all means share one window partitioned by region, computed in one
    pass; a region's series has one row per day, bounded by the calendar.
    """
    measures = [c for c in current.columns if c not in KEY_COLUMNS]
    frame = day_frame(["geoRegion"], "date", days)
    means = [
        F.when(
            F.count(m).over(frame) == days,
            F.sum(m).over(frame).cast("double") / F.lit(float(days)),
        ).alias(f"{m}_{days}davg")
        for m in measures
    ]
    return current.select(
        "geoRegion", "date", F.count(F.lit(1)).over(frame).cast("int").alias("days_present"), *means
    )


def ward_occupancy(current: DataFrame, wards: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Weekly bed occupancy per region and ward, with the fullest day of each week.

    ``wards`` names for each ward the columns of its occupied and of all its beds.
    Days without both values, or without beds, do not count.
    """
    listed = F.array(*(F.struct(F.lit(ward).alias("ward"), F.col(occupied).alias("occupied"), F.col(beds).alias("beds")) for ward, (occupied, beds) in wards.items()))
    # Filtered before they become rows: a filter on the rows would make the optimizer reason about every measure at once.
    usable = F.filter(listed, lambda one: one["occupied"].isNotNull() & (one["beds"] > 0))
    days = current.select("geoRegion", F.col("date").alias("day"), F.inline(usable))
    share = lambda occupied, total: ieee_divide(occupied, total)
    weeks = days.groupBy("geoRegion", iso_week_key(F.col("day")).alias("date"), "ward").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("occupied").alias("occupied"),
        F.sum("beds").alias("beds"),
        F.max(F.struct(share("occupied", "beds").alias("share"), (-F.unix_date("day")).alias("early"), F.col("day"))).alias("peak"),
    )
    percent = lambda value: round_half_even(value * F.lit(100.0), 2)
    return weeks.select(
        "geoRegion", "date", "ward", "days", "occupied", "beds", percent(share("occupied", "beds")).alias("occupancy"),
        F.col("peak.day").alias("peak_day"), percent(F.col("peak.share")).alias("peak_occupancy"),
    )
