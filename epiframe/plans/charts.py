"""Chart datasets: the numbers each of the five weekly charts shows, as tidy tables.

Charts stack bars with a hidden sum that skips missing values, so these use
Spark's plain ``sum`` rather than the NULL-strict sum of the analyses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.text import concat_strict, label_two_ways
from epiframe.operators.columns import select_name_range
from epiframe.operators.reshape import sort_rows, unpivot_long

ENTRIES_LABEL = "Anteile Hospitalisierungen"  # label of the share of admissions
POPULATION_LABEL = "Anteile Bevölkerung"  # label of the share of population
ALL_VACCINATED_SERIES = "all_vaccinated"


def incidence_series(
    overview: DataFrame, start_week: int = 30, start_year: int = 2021, since: bool = True
) -> DataFrame:
    """Weekly incidence per age and status; with ``since``, rows with ``kw >= start_week``
    or ``year > start_year`` (so weeks 30-53 of earlier years pass too)."""
    rows = overview
    if since:
        rows = rows.where((F.col("kw") >= start_week) | (F.col("year") > start_year))
    return rows.select("geoRegion", "altersklasse", "vaccination_status", "date", "inz_entries")


def latest_week_numbers(df: DataFrame, weeks: int = 12) -> DataFrame:
    """Rows whose week number is among the ``weeks`` numbers ending at the largest one.

    The largest ``kw`` of the whole table is a scalar subquery; years are ignored,
    so a new January drops out once December is in the table.
    """
    top = df.select(F.max("kw")).scalar()
    return df.where((F.col("kw") >= top - F.lit(weeks - 1)) & (F.col("kw") <= top))


def latest_weeks(df: DataFrame, weeks: int = 12) -> DataFrame:
    """Rows of the ``weeks`` greatest distinct ``YYYYWW`` keys, across year boundaries.

    The distinct week keys are few (one per published week), so ordering them
    to find the threshold is a small top-k, not a sort of the table.
    """
    threshold = (
        df.select("date").distinct().orderBy(F.col("date").desc()).limit(weeks).select(F.min("date"))
    ).scalar()
    return df.where(F.col("date") >= threshold)


def actual_vs_counterfactual(overview: DataFrame, weeks: int = 12) -> DataFrame:
    """Recent weekly events per status beside the all-vaccinated estimate, per age.

    The estimate repeats on both status rows of a cell, so each row adds half
    of it; a cell with only a vaccinated row shows half its estimate.
    """
    recent = latest_week_numbers(overview, weeks)
    series = F.inline(
        F.array(
            F.struct(
                F.col("vaccination_status").alias("series"),
                F.col("entries").cast("double").alias("value"),
            ),
            F.struct(
                F.lit(ALL_VACCINATED_SERIES).alias("series"),
                (F.col("entries_all_vaxxed") / F.lit(2.0)).alias("value"),
            ),
        )
    )
    return (
        recent.select("geoRegion", "date", "altersklasse", series)
        .groupBy("geoRegion", "date", "altersklasse", "series")
        .agg(F.sum("value").alias("value"))
    )


def _in_latest(totals: DataFrame, first_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of aggregated ``totals`` from the week on that ``first_of`` finds in the same totals.

    ``week`` must be an aggregate's value: a filter on a grouping column would sink below
    the shuffle, and the feed would be read once for the filter and once for the rows.
    For the same reason every column takes part in finding the week.
    """
    whole = F.struct("week", *(c for c in totals.columns if c != "week")).alias("whole")
    return totals.where(F.col("week") >= first_of(totals.select(whole)).scalar()).drop("week")


def counterfactual_by_week_number(counterfactual: DataFrame, weeks: int = 12) -> DataFrame:
    """All-vaccinated estimate summed per week number and age over the latest week numbers."""
    totals = counterfactual.groupBy("geoRegion", "kw", "altersklasse").agg(
        F.sum("entries_all_vaxxed").alias("entries_all_vaxxed"), F.max("kw").alias("week")
    )
    return _in_latest(totals, lambda rows: rows.agg(F.max("whole")["week"] - (weeks - 1)))


def recent_weeks_counterfactual(counterfactual: DataFrame, weeks: int = 12) -> DataFrame:
    """The all-vaccinated estimate for the latest published weeks, counted across years."""
    cells = counterfactual.groupBy("geoRegion", "date", "altersklasse").agg(
        F.max("entries_all_vaxxed").alias("entries_all_vaxxed"), F.max("date").alias("week")
    )

    def first(rows: DataFrame) -> DataFrame:
        by_week = rows.groupBy(F.col("whole.week").alias("week")).agg(F.max("whole").alias("whole"))
        return by_week.orderBy(F.desc("whole")).limit(weeks).agg(F.min("whole")["week"])

    return _in_latest(cells, first)


def share_comparison(period_overview: DataFrame) -> DataFrame:
    """Each age and status's two shares as labelled long rows, sorted for the bar chart."""
    shares = select_name_range(period_overview, "rel_pop", "rel_entries").columns
    long = unpivot_long(
        period_overview, ["geoRegion", "altersklasse", "vaccination_status"], shares, "condition", "measurement"
    )
    labelled = long.withColumn(
        "condition", label_two_ways(F.col("condition") == "rel_entries", ENTRIES_LABEL, POPULATION_LABEL)
    ).withColumn("xvar", concat_strict("altersklasse", "condition", sep=": "))
    return sort_rows(labelled, "geoRegion", "altersklasse", "condition", "vaccination_status")
