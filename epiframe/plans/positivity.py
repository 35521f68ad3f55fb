"""Positivity over time: quantiles of any period from stored summaries, levels and their changes, reproduction numbers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.calendar import day_week
from epiframe.functions.numeric import ieee_divide
from epiframe.plans.effects import Z_95

#: Size of a weekly summary: ranks read from merged ones are off by about 0.2% of all values.
SUMMARY_SIZE = 2000
#: Days that an infected person's cases are spread over, and the shape of their gamma-like distribution.
SPREAD_DAYS, SPREAD_POWER, SPREAD_RATE = 14, 3.355, 0.907


def positivity_summaries(current: DataFrame) -> DataFrame:
    """One mergeable summary of all regions' daily positivity per week of the daily series.

    A summary is a quantile sketch whose size does not grow with the number of values.
    """
    shares = current.where("abs(pos_anteil) < double('infinity')")
    return shares.groupBy(F.year("datum").alias("year"), day_week("datum").alias("kw")).agg(
        F.count("pos_anteil").alias("n"), F.kll_sketch_agg_double("pos_anteil", SUMMARY_SIZE).alias("summary")
    )


def positivity_to_date(summaries: DataFrame) -> DataFrame:
    """Median and 90th percentile of each year's positivity up to each week, from the weekly summaries alone."""
    so_far = Window.partitionBy("year").orderBy("kw")
    merged = summaries.select("year", "kw", F.sum("n").over(so_far).alias("n"), F.kll_merge_agg_double("summary", SUMMARY_SIZE).over(so_far).alias("merged"))
    quantile = lambda share: F.kll_sketch_get_quantile_double("merged", F.lit(share))
    return merged.select("year", "kw", "n", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def steady_segments(values: np.ndarray, penalty: float) -> list[int]:
    """Starts of the segments that minimise squared distances from the segments' means plus ``penalty`` for each.

    Dynamic programming over all segmentations: the best one up to each value
    ends with the best last segment.
    """
    shifted = values - values.mean()
    sums, squares = np.concatenate([[0.0], np.cumsum(shifted)]), np.concatenate([[0.0], np.cumsum(shifted**2)])
    best, cut = np.zeros(len(values) + 1), np.zeros(len(values) + 1, np.int64)
    for end in range(1, len(values) + 1):
        starts = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - starts)
        costs = best[:end] + np.maximum(spread, 0) + penalty
        cut[end] = costs.argmin()
        best[end] = costs[cut[end]]
    found, end = [], len(values)
    while end:
        end = int(cut[end])
        found.append(end)
    return found[::-1]


def positivity_change_points(weekly: DataFrame, penalty: float = 20.0) -> DataFrame:
    """Periods of steady positivity per region, from its weekly tests.

    Each region's weeks are cut so that squared distances from the periods' means,
    plus ``penalty`` per period, are least. Weeks without a finite positivity are
    skipped. A task takes one region's weeks at a time; their number is bounded by the calendar.
    """

    def cut(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("date")
        starts = steady_segments(weeks["positivity"].to_numpy(), penalty)
        segment = np.searchsorted(starts, np.arange(len(weeks)), side="right")
        levels = weeks.groupby(segment).agg(start_date=("date", "first"), end_date=("date", "last"), weeks=("date", "size"), level=("positivity", "mean"))
        return levels.rename_axis("segment").reset_index().assign(geoRegion=weeks["geoRegion"].iloc[0])

    series = weekly.where("abs(positivity) < double('infinity')").select("geoRegion", (F.col("year") * 100 + F.col("kw")).alias("date"), "positivity")
    return (
        series.groupBy("geoRegion")
        .applyInPandas(cut, "geoRegion string, segment int, start_date int, end_date int, weeks int, level double")
    )


def reproduction_numbers(current: DataFrame) -> DataFrame:
    """How many people each infected person infects, per region and day, with 95% limits.

    The positive tests of seven days are set against those expected if every case led
    to one other, spread over the following 14 days. Days whose three weeks up to
    them lack a count have no row. One window per region, whose rows are its days.
    """
    spread = [k**SPREAD_POWER * math.exp(-SPREAD_RATE * k) for k in range(1, SPREAD_DAYS + 1)]
    days = 7 + SPREAD_DAYS
    # Weight of the count j days before the last day: all ways to reach one of the last seven days from it.
    weights = [sum(spread[j - i - 1] for i in range(7) if 1 <= j - i <= SPREAD_DAYS) / sum(spread) for j in range(days)]
    frame = Window.partitionBy("geoRegion").orderBy(F.unix_date("datum")).rangeBetween(1 - days, 0)
    counts = current.where("entries_pos >= 0").select("geoRegion", "datum", F.collect_list("entries_pos").over(frame).alias("counts")).where(F.size("counts") == days)
    total = lambda values, start: F.aggregate(values, F.lit(start), lambda one, other: one + other)
    summed = counts.select(
        "geoRegion",
        "datum",
        F.aggregate(F.slice("counts", days - 6, 7), F.lit(0).cast("long"), lambda one, other: one + other).alias("positives"),
        total(F.zip_with("counts", F.array(*map(F.lit, weights[::-1])), lambda count, weight: count * weight), 0.0).alias("expected"),
    )
    limit = lambda side: F.when((F.col("positives") > 0) & (F.col("expected") > 0), F.col("r") * F.exp(side * Z_95 / F.sqrt("positives")))
    return summed.withColumn("r", ieee_divide("positives", "expected")).withColumns({"r_low": limit(-1), "r_high": limit(1)})
