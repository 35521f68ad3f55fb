"""Named analyses over a folder of feed files.

Each function takes a session and the folder holding the feeds as
``<name>.parquet`` and returns the result as a DataFrame, without running it.
They read the raw feeds, form the current rows (latest revision per key) and
apply the analysis, so every result is computed from the whole feed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.current import as_of, current_capacity, current_tests, current_weekly
from epiframe.plans import capacity, charts, checks, cohorts, daily, effects, outcomes, positivity
from epiframe.sources import portal
from epiframe.sources.feeds import read_table

# Default moment for the "as known then" reconstructions.
DEFAULT_CUTOFF = datetime(2022, 6, 30, 0, 0, 0, tzinfo=timezone.utc)


# Weekly work is clustered by region and week: a region-week holds a few dozen
# rows, and both the current-row step and every cell window fall inside it.
WEEK_CLUSTER = ("geoRegion", "date")
# Daily series are clustered by region: trailing windows need a region's days
# together, and a region's history is bounded by the number of days.
REGION_CLUSTER = ("geoRegion",)


def _weekly(spark: SparkSession, folder: str, feed: str, cluster_by=WEEK_CLUSTER) -> DataFrame:
    return current_weekly(read_table(spark, folder, feed), cluster_by)


def _panel(
    spark: SparkSession, folder: str, feed: str = "hosp_weekly", cluster_by=WEEK_CLUSTER
) -> DataFrame:
    return cohorts.weekly_panel(_weekly(spark, folder, feed, cluster_by))


def _tests(spark: SparkSession, folder: str, cluster_by=()) -> DataFrame:
    return current_tests(read_table(spark, folder, "tests_daily"), cluster_by)


# ---- weekly admissions -------------------------------------------------------

def current_hosp_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Current admissions rows: one per region, week, age and status, latest version."""
    return _weekly(spark, folder, "hosp_weekly", ())


def current_death_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Current death rows, read from the death feed itself."""
    return _weekly(spark, folder, "death_weekly", ())


def hosp_panel(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder, cluster_by=())


def cohort_population(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_population(_panel(spark, folder))


def cohort_entries(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_entries(_panel(spark, folder))


def incidence_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.incidence_ratio(_panel(spark, folder))


def counterfactual(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.counterfactual(_panel(spark, folder))


def cohort_overview(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_overview(_panel(spark, folder))


def comparison_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.comparison_by_age(_panel(spark, folder))


def comparison_by_age_anchored(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.comparison_by_age_anchored(_panel(spark, folder))


def comparison_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.comparison_by_week(cohorts.comparison_by_age(_panel(spark, folder)))


def period_shares(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.period_shares(cohorts.cohort_overview(_panel(spark, folder)))


def period_factor_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.period_factor_ratio(period_shares(spark, folder))


def period_overview(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.period_overview(period_shares(spark, folder))


def period_shares_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.period_shares_by_year(cohorts.cohort_overview(_panel(spark, folder)))


def peak_week_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.peak_week_by_age(comparison_by_age(spark, folder))


def cohort_overview_as_of(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """The overview as it could have been computed at ``cutoff``."""
    raw = as_of(read_table(spark, folder, "hosp_weekly"), F.lit(cutoff))
    return cohorts.cohort_overview(cohorts.weekly_panel(current_weekly(raw)))


# ---- weekly deaths -----------------------------------------------------------

def death_panel(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder, "death_weekly", ())


def death_cohort_overview(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_overview(death_panel(spark, folder))


def death_incidence_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.incidence_ratio(death_panel(spark, folder))


def death_comparison_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.comparison_by_age(death_panel(spark, folder))


def death_comparison_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.comparison_by_week(death_comparison_by_age(spark, folder))


def death_period_shares(spark: SparkSession, folder: str) -> DataFrame:
    shares = cohorts.period_shares(death_cohort_overview(spark, folder))
    return cohorts.period_overview(shares)


def hosp_death_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.events_side_by_side(
        comparison_by_week(spark, folder), death_comparison_by_week(spark, folder)
    )


# ---- chart data --------------------------------------------------------------

def hosp_incidence_series(spark: SparkSession, folder: str) -> DataFrame:
    return charts.incidence_series(cohort_overview(spark, folder))


def actual_vs_counterfactual(spark: SparkSession, folder: str) -> DataFrame:
    return charts.actual_vs_counterfactual(cohort_overview(spark, folder))


def counterfactual_by_week_number(spark: SparkSession, folder: str) -> DataFrame:
    return charts.counterfactual_by_week_number(counterfactual(spark, folder))


def recent_weeks_counterfactual(spark: SparkSession, folder: str) -> DataFrame:
    return charts.recent_weeks_counterfactual(counterfactual(spark, folder))


def death_incidence_series(spark: SparkSession, folder: str) -> DataFrame:
    return charts.incidence_series(death_panel(spark, folder), since=False)


def share_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return charts.share_comparison(period_overview(spark, folder))


# ---- daily tests -------------------------------------------------------------

def current_tests_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Current daily test rows: one per region and day, latest version."""
    return _tests(spark, folder)


def testing_trends(spark: SparkSession, folder: str) -> DataFrame:
    return daily.testing_trends(_tests(spark, folder, REGION_CLUSTER))


def testing_trends_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return daily.testing_trends_by_region(_tests(spark, folder, REGION_CLUSTER))


def calendar_rolling_tests(spark: SparkSession, folder: str) -> DataFrame:
    return daily.calendar_rolling_tests(_tests(spark, folder, REGION_CLUSTER))


def weekly_tests_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return daily.weekly_tests_by_region(_tests(spark, folder, REGION_CLUSTER))


def canton_daily_tests(spark: SparkSession, folder: str) -> DataFrame:
    return daily.canton_daily_tests(_tests(spark, folder))


def canton_rolling_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 7-day tests, positivity and incidence per canton and day."""
    return daily.canton_rolling_tests(_tests(spark, folder))


def missing_days(spark: SparkSession, folder: str) -> DataFrame:
    return daily.missing_days(_tests(spark, folder, REGION_CLUSTER))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return daily.feed_freshness(read_table(spark, folder, "tests_daily"))


def revision_report(spark: SparkSession, folder: str) -> DataFrame:
    return daily.revision_report(read_table(spark, folder, "tests_daily"))


def tests_as_of(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The daily test table as it was known at ``cutoff``."""
    return current_tests(as_of(read_table(spark, folder, "tests_daily"), F.lit(cutoff)))


def approx_positivity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return daily.positivity_quantiles(weekly_tests_by_region(spark, folder))


def approx_reporting_regions(spark: SparkSession, folder: str) -> DataFrame:
    return daily.reporting_regions(read_table(spark, folder, "tests_daily"))


def top_positivity_regions(spark: SparkSession, folder: str) -> DataFrame:
    return daily.top_positivity_regions(weekly_tests_by_region(spark, folder))


# ---- capacity ----------------------------------------------------------------

def current_capacity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity rows, one per region and day, in file column order."""
    return current_capacity(read_table(spark, folder, "capacity_daily"))


def capacity_series(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.capacity_series(current_capacity_daily(spark, folder))


def capacity_series_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.capacity_projection(current_capacity_daily(spark, folder))


# ---- checks ------------------------------------------------------------------

def tests_validation(spark: SparkSession, folder: str) -> DataFrame:
    return checks.tests_validation(_tests(spark, folder))


def weekly_validation(spark: SparkSession, folder: str) -> DataFrame:
    return checks.weekly_validation(current_hosp_weekly(spark, folder))


def total_rows_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return checks.total_rows_consistency(current_hosp_weekly(spark, folder))


def running_total_check(spark: SparkSession, folder: str) -> DataFrame:
    # A series is one region's age and status over all weeks, so cluster by region.
    raw = read_table(spark, folder, "hosp_weekly")
    return checks.running_total_check(current_weekly(raw, REGION_CLUSTER))


# ---- portal pages ------------------------------------------------------------

def page_links(spark: SparkSession, folder: str) -> DataFrame:
    return portal.page_links(read_table(spark, folder, "portal_pages"))


def feed_download_url(spark: SparkSession, folder: str, n: int = 21) -> DataFrame:
    return portal.nth_link(read_table(spark, folder, "portal_pages"), n)


def latest_feed_urls(spark: SparkSession, folder: str, n: int = 21) -> DataFrame:
    return portal.latest_links(read_table(spark, folder, "portal_pages"), n)


# ---- further analyses ----------------------------------------------------------

def canton_weekly_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly positive tests per 100,000 residents per canton."""
    return daily.canton_weekly_incidence(_tests(spark, folder))


def deaths_per_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per 100 admissions per region, week, age class and status."""
    return cohorts.deaths_per_admissions(hosp_panel(spark, folder), death_panel(spark, folder))


def _rolling_incidence(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    # Series run over all weeks of a region, so cluster the current rows by region.
    raw = read_table(spark, folder, feed)
    return cohorts.rolling_incidence(cohorts.weekly_panel(current_weekly(raw, REGION_CLUSTER)))


def hosp_rolling_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing four-week admissions per 100,000 per region, age class and status."""
    return _rolling_incidence(spark, folder, "hosp_weekly")


def death_rolling_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing four-week deaths per 100,000 per region, age class and status."""
    return _rolling_incidence(spark, folder, "death_weekly")


def capacity_rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 7-day means of every capacity measure per region and day."""
    raw = read_table(spark, folder, "capacity_daily")
    return capacity.rolling_means(current_capacity(raw, REGION_CLUSTER))


def vaccine_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """How well full vaccination protected against admission and death, adjusted for week and age."""
    return effects.vaccine_effectiveness(hosp_panel(spark, folder), death_panel(spark, folder))


def epidemic_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's epidemic waves: when they began, peaked and ended, and their positive tests."""
    return effects.epidemic_waves(_tests(spark, folder))


# ---- admissions and deaths beside the tests ------------------------------------

def admissions_with_known_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Every published weekly admission total beside the test counts known at that moment."""
    return outcomes.admissions_with_known_tests(read_table(spark, folder, "hosp_weekly"), read_table(spark, folder, "tests_daily"))


def wave_report(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions and deaths of each region's epidemic waves."""
    return outcomes.wave_report(epidemic_waves(spark, folder), current_hosp_weekly(spark, folder), current_death_weekly(spark, folder))


def positivity_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady test positivity per region."""
    return positivity.positivity_change_points(weekly_tests_by_region(spark, folder))


def reproduction_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How many people each infected person infects, per region and day."""
    return positivity.reproduction_numbers(_tests(spark, folder))
