"""Weekly cohort analyses of admissions (or deaths) by vaccination status.

A *cell* is one region, week and age class. Within a cell the fully vaccinated
and the unvaccinated rows are compared: how many times higher the unvaccinated
incidence is, how many events the cell would have had if everyone had the
vaccinated incidence, and what reduction that implies. Over all weeks, each
group's share of events is set against its share of the population.

Plans: the cell values need every row of the cell, so they come from one
aggregate (or one window, where rows are kept) partitioned by the cell. A cell
holds at most two rows, so no cell can skew a task, and the aggregates combine
map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.calendar import iso_week_monday, split_week_key
from epiframe.functions.numeric import ieee_divide, round_half_even, strict_sum
from epiframe.operators.reshape import pivot_wide

VACCINATED = "fully_vaccinated"
UNVACCINATED = "not_vaccinated"
EXCLUDED_AGES = ("Unbekannt", "all")
RATE_BASE = 100000.0

CELL = ("geoRegion", "date", "year", "kw", "altersklasse")
PANEL_COLUMNS = (
    "geoRegion", "date", "year", "kw", "altersklasse", "vaccination_status",
    "entries", "sumTotal", "pop", "inz_entries",
)
OVERVIEW_COLUMNS = PANEL_COLUMNS + (
    "inz_entries_rel", "pop_total", "entries_total", "entries_all_vaxxed", "rel_pop", "rel_entries",
)


def weekly_panel(
    current: DataFrame,
    excluded_ages: Sequence[str] = EXCLUDED_AGES,
    statuses: Sequence[str] = (VACCINATED, UNVACCINATED),
) -> DataFrame:
    """Clean panel: split the week key, drop unknown and total ages, keep two statuses."""
    year, kw = split_week_key("date")
    return (
        current.where(
            F.col("altersklasse").isNotNull()
            & ~F.col("altersklasse").isin(*excluded_ages)
            & F.col("vaccination_status").isin(*statuses)
        )
        .withColumns({"year": year, "kw": kw})
        .select(*PANEL_COLUMNS)
    )


def _of(status: str, value: str) -> Column:
    return F.when(F.col("vaccination_status") == status, F.col(value))


def _has(status: str) -> Column:
    return F.max(F.when(F.col("vaccination_status") == status, F.lit(True)))


def counterfactual_value(inz_vac: Column, pop_total: Column) -> Column:
    """Events if everyone had the vaccinated incidence, rounded to a whole number."""
    return round_half_even(inz_vac * pop_total / F.lit(RATE_BASE), 0)


def reduction_value(all_vaxxed: Column, total: Column) -> Column:
    """Percent fewer events under the counterfactual, ``100 - (cf / total * 100)``."""
    return round_half_even(F.lit(100.0) - ieee_divide(all_vaxxed, total) * F.lit(100.0), 2)


def cell_summary(panel: DataFrame) -> DataFrame:
    """One row per cell with both statuses' values side by side.

    Columns: the cell, ``has_vac``/``has_unvac``, ``pop_vac``/``pop_unvac``,
    ``inz_vac``/``inz_unvac``, ``entries_vac``/``entries_unvac``, ``pop_total``,
    ``entries_total`` (NULL when a term is NULL) and ``entries_all_vaxxed``.
    """
    cells = panel.groupBy(*CELL).agg(
        F.coalesce(_has(VACCINATED), F.lit(False)).alias("has_vac"),
        F.coalesce(_has(UNVACCINATED), F.lit(False)).alias("has_unvac"),
        F.max(_of(VACCINATED, "pop")).alias("pop_vac"),
        F.max(_of(UNVACCINATED, "pop")).alias("pop_unvac"),
        F.max(_of(VACCINATED, "inz_entries")).alias("inz_vac"),
        F.max(_of(UNVACCINATED, "inz_entries")).alias("inz_unvac"),
        F.max(_of(VACCINATED, "entries")).alias("entries_vac"),
        F.max(_of(UNVACCINATED, "entries")).alias("entries_unvac"),
        strict_sum("pop").alias("pop_total"),
        strict_sum("entries").alias("entries_total"),
    )
    return cells.withColumn(
        "entries_all_vaxxed", counterfactual_value(F.col("inz_vac"), F.col("pop_total"))
    )


def cohort_population(panel: DataFrame) -> DataFrame:
    """Population per region, week and age over the two compared statuses."""
    return cell_summary(panel).select("geoRegion", "year", "kw", "altersklasse", "pop_total")


def cohort_entries(panel: DataFrame) -> DataFrame:
    """Events per region, week and age over the two compared statuses."""
    return cell_summary(panel).select("geoRegion", "year", "kw", "altersklasse", "entries_total")


def incidence_ratio(panel: DataFrame) -> DataFrame:
    """Unvaccinated over vaccinated incidence, one row per cell with an unvaccinated row."""
    return (
        cell_summary(panel)
        .where("has_unvac")
        .select(
            *CELL,
            F.col("pop_unvac").alias("pop_x"),
            F.col("inz_unvac").alias("inz_entries_unvac"),
            F.col("pop_vac").alias("pop_y"),
            F.col("inz_vac").alias("inz_entries_vac"),
            ieee_divide("inz_unvac", "inz_vac").alias("inz_entries_rel"),
        )
    )


def counterfactual(panel: DataFrame) -> DataFrame:
    """Events each cell would have had at the vaccinated incidence; one row per vaccinated row."""
    return cell_summary(panel).where("has_vac").select(*CELL, "entries_all_vaxxed")


def cohort_overview(panel: DataFrame) -> DataFrame:
    """Each panel row with its cell's totals, ratio, counterfactual and both shares.

    One window over the cell replaces the aggregate-and-join-back of a join plan.
    """
    cell = Window.partitionBy("geoRegion", "date", "altersklasse")
    inz_vac = F.max(_of(VACCINATED, "inz_entries")).over(cell)
    inz_unvac = F.max(_of(UNVACCINATED, "inz_entries")).over(cell)
    has_unvac = F.max(F.when(F.col("vaccination_status") == UNVACCINATED, F.lit(True))).over(cell)
    with_cell = panel.withColumns(
        {
            "inz_entries_rel": F.when(has_unvac, ieee_divide(inz_unvac, inz_vac)),
            "pop_total": strict_sum("pop", cell),
            "entries_total": strict_sum("entries", cell),
            "_inz_vac": inz_vac,
        }
    )
    return with_cell.withColumns(
        {
            "entries_all_vaxxed": counterfactual_value(F.col("_inz_vac"), F.col("pop_total")),
            "rel_pop": round_half_even(ieee_divide("pop", "pop_total") * F.lit(100.0), 2),
            "rel_entries": round_half_even(ieee_divide("entries", "entries_total") * F.lit(100.0), 2),
        }
    ).select(*OVERVIEW_COLUMNS)


def _comparison_from_cells(cells: DataFrame) -> DataFrame:
    return (
        cells.select(
            *CELL,
            F.col("entries_vac").alias("entries_vaxxed"),
            F.col("entries_unvac").alias("entries_unvaxxed"),
            (F.col("entries_vac") + F.col("entries_unvac")).alias("entries_total"),
            "entries_all_vaxxed",
        )
        .withColumn("reduction", reduction_value(F.col("entries_all_vaxxed"), F.col("entries_total")))
    )


def comparison_by_age(panel: DataFrame) -> DataFrame:
    """Per cell, both statuses' events, the counterfactual and the implied reduction."""
    return _comparison_from_cells(cell_summary(panel))


def comparison_by_age_anchored(panel: DataFrame) -> DataFrame:
    """The per-cell comparison, only for cells that have a vaccinated row."""
    return _comparison_from_cells(cell_summary(panel).where("has_vac"))


def comparison_by_week(by_age: DataFrame) -> DataFrame:
    """Weekly sums over ages of the per-cell comparison, reduction recomputed.

    The already rounded per-cell estimates are summed, as the weekly report does.
    """
    return (
        by_age.groupBy("geoRegion", "year", "kw")
        .agg(
            strict_sum("entries_vaxxed").alias("entries_vaxxed"),
            strict_sum("entries_unvaxxed").alias("entries_unvaxxed"),
            strict_sum("entries_total").alias("entries_total"),
            strict_sum("entries_all_vaxxed").alias("entries_all_vaxxed"),
        )
        .withColumn("reduction", reduction_value(F.col("entries_all_vaxxed"), F.col("entries_total")))
    )


def _shares(grouped: DataFrame) -> DataFrame:
    shares = grouped.withColumns(
        {
            "rel_pop": round_half_even(ieee_divide("pop", "pop_total") * F.lit(100.0), 2),
            "rel_entries": round_half_even(ieee_divide("entries", "entries_total") * F.lit(100.0), 2),
        }
    )
    return shares.withColumn("factor", round_half_even(ieee_divide("rel_entries", "rel_pop"), 2))


def _period_sums(overview: DataFrame, keys: Sequence[str]) -> DataFrame:
    return overview.groupBy(*keys).agg(
        strict_sum("entries").alias("entries"),
        strict_sum("pop").alias("pop"),
        strict_sum("entries_total").alias("entries_total"),
        strict_sum("pop_total").alias("pop_total"),
    )


def period_shares(overview: DataFrame) -> DataFrame:
    """Over all weeks, each age and status's share of events and of population, and their ratio.

    ``pop`` summed over weeks is person-weeks; the factor divides the rounded shares.
    """
    return _shares(_period_sums(overview, ("geoRegion", "altersklasse", "vaccination_status")))


def period_shares_by_year(overview: DataFrame) -> DataFrame:
    """As :func:`period_shares`, per calendar year of the week key."""
    return _shares(
        _period_sums(overview, ("geoRegion", "year", "altersklasse", "vaccination_status"))
    )


def period_factor_ratio(shares: DataFrame) -> DataFrame:
    """Per age, the unvaccinated factor over the vaccinated one (unrounded)."""
    factors = pivot_wide(
        shares, ["geoRegion", "altersklasse"], "vaccination_status", "factor",
        [VACCINATED, UNVACCINATED], ["factor_vac", "factor_unvac"],
    )
    return factors.withColumn("factor_rel", ieee_divide("factor_unvac", "factor_vac"))


def period_overview(shares: DataFrame) -> DataFrame:
    """The all-weeks shares with the age class's factor ratio on both status rows."""
    age = Window.partitionBy("geoRegion", "altersklasse")
    return shares.withColumn(
        "factor_rel",
        ieee_divide(
            F.max(_of(UNVACCINATED, "factor")).over(age),
            F.max(_of(VACCINATED, "factor")).over(age),
        ),
    )


def peak_week_by_age(by_age: DataFrame) -> DataFrame:
    """Per region and age, the week with the most unvaccinated events (earliest on ties)."""
    best = F.max(
        F.struct(
            F.col("entries_unvaxxed"),
            (-F.col("date")).alias("earliest"),
            F.col("date"),
            F.col("reduction"),
        )
    )
    return (
        by_age.where(F.col("entries_unvaxxed").isNotNull())
        .groupBy("geoRegion", "altersklasse")
        .agg(best.alias("_peak"))
        .select(
            "geoRegion",
            "altersklasse",
            F.col("_peak.date").alias("peak_date"),
            F.col("_peak.entries_unvaxxed").alias("peak_entries"),
            F.col("_peak.reduction").alias("reduction"),
        )
    )


def events_side_by_side(hosp_weeks: DataFrame, death_weeks: DataFrame) -> DataFrame:
    """Weekly admissions and deaths, actual and counterfactual, per region and week.

    Both inputs come out of an aggregate on the same keys, so the full outer
    join reuses their partitioning.
    """
    keys = ["geoRegion", "year", "kw"]
    hosp = hosp_weeks.select(
        *keys,
        F.col("entries_total").alias("hosp_total"),
        F.col("entries_all_vaxxed").alias("hosp_all_vaxxed"),
        F.col("reduction").alias("hosp_reduction"),
    )
    death = death_weeks.select(
        *keys,
        F.col("entries_total").alias("death_total"),
        F.col("entries_all_vaxxed").alias("death_all_vaxxed"),
        F.col("reduction").alias("death_reduction"),
    )
    return hosp.join(death, on=keys, how="full").select(
        *keys,
        "hosp_total", "hosp_all_vaxxed", "hosp_reduction",
        "death_total", "death_all_vaxxed", "death_reduction",
    )


def deaths_per_admissions(hosp_panel: DataFrame, death_panel: DataFrame) -> DataFrame:
    """Deaths per 100 admissions for each region, week, age class and status.

    One row per key of either panel; what the other one lacks is NULL. Both
    panels hold one row per key, so the join cannot multiply rows.
    """
    keys = ["geoRegion", "date", "year", "kw", "altersklasse", "vaccination_status"]
    deaths = death_panel.select(*keys, F.col("entries").alias("deaths"))
    joined = hosp_panel.select(*keys, F.col("entries").alias("admissions")).join(deaths, on=keys, how="full")
    return joined.select(
        "geoRegion", "date", "year", "kw", "altersklasse", "vaccination_status", "admissions", "deaths",
        round_half_even(ieee_divide("deaths", "admissions") * F.lit(100.0), 2).alias("deaths_per_100"),
    )


ROLLING_INCIDENCE_COLUMNS = PANEL_COLUMNS[:6] + (
    "weeks_present", "entries_4w", "pop", "inz_entries_4w",
)


def rolling_incidence(panel: DataFrame, weeks: int = 4) -> DataFrame:
    """Trailing ``weeks``-week events per 100,000 for each region, age class and status.

    The frame covers the row's week and the ``weeks - 1`` calendar weeks
    before it (by each week's Monday, so it runs across a year end); a
    missing week shrinks it rather than reaching further back.
    ``weeks_present`` counts the weeks found. ``entries_4w`` is NULL unless
    all ``weeks`` weeks are present with a count, and the incidence divides
    it by the row's own ``pop``.

    Plan: one window partitioned by region, age class and status, so a task
    holds whole series; a series has one row per week, so its size is
    bounded by the calendar however large the feed grows.
    """
    day = F.unix_date(iso_week_monday("year", "kw"))
    frame = (
        Window.partitionBy("geoRegion", "altersklasse", "vaccination_status")
        .orderBy(day)
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    rolled = panel.withColumns(
        {
            "weeks_present": F.count(F.lit(1)).over(frame).cast("int"),
            "entries_4w": F.when(
                F.count("entries").over(frame) == weeks, F.sum("entries").over(frame)
            ),
        }
    )
    return rolled.withColumn(
        "inz_entries_4w",
        round_half_even(ieee_divide("entries_4w", "pop") * F.lit(RATE_BASE), 2),
    ).select(*ROLLING_INCIDENCE_COLUMNS)
