"""Every analysis against its DuckDB reference query (join form) over the same files."""

import os

import pytest

from epiframe import analyses as A
from epiframe.plans import cohorts_sql as C
from epiframe.plans import daily_sql as D
from epiframe.plans import outcomes_sql as O
from epiframe.plans.sql_rules import trim_sql
from epiframe.sources import portal_sql as P
from tests.compare import duck_connection, rows_differ

PAIRS = {
    "hosp_panel": C.HOSP_PANEL_SQL,
    "death_panel": C.DEATH_PANEL_SQL,
    "cohort_population": C.COHORT_POPULATION_SQL,
    "cohort_entries": C.COHORT_ENTRIES_SQL,
    "incidence_ratio": C.INCIDENCE_RATIO_SQL,
    "death_incidence_ratio": C.DEATH_INCIDENCE_RATIO_SQL,
    "counterfactual": C.COUNTERFACTUAL_SQL,
    "cohort_overview": C.COHORT_OVERVIEW_SQL,
    "death_cohort_overview": C.DEATH_COHORT_OVERVIEW_SQL,
    "cohort_overview_as_of": C.COHORT_OVERVIEW_AS_OF_SQL,
    "comparison_by_age": C.COMPARISON_BY_AGE_SQL,
    "comparison_by_age_anchored": C.COMPARISON_BY_AGE_ANCHORED_SQL,
    "death_comparison_by_age": C.DEATH_COMPARISON_BY_AGE_SQL,
    "comparison_by_week": C.COMPARISON_BY_WEEK_SQL,
    "death_comparison_by_week": C.DEATH_COMPARISON_BY_WEEK_SQL,
    "period_shares": C.PERIOD_SHARES_SQL,
    "period_shares_by_year": C.PERIOD_SHARES_BY_YEAR_SQL,
    "period_factor_ratio": C.PERIOD_FACTOR_RATIO_SQL,
    "period_overview": C.PERIOD_OVERVIEW_SQL,
    "death_period_shares": C.DEATH_PERIOD_SHARES_SQL,
    "hosp_death_weekly": C.HOSP_DEATH_WEEKLY_SQL,
    "peak_week_by_age": C.PEAK_WEEK_BY_AGE_SQL,
    "hosp_incidence_series": C.HOSP_INCIDENCE_SERIES_SQL,
    "death_incidence_series": C.DEATH_INCIDENCE_SERIES_SQL,
    "actual_vs_counterfactual": C.ACTUAL_VS_COUNTERFACTUAL_SQL,
    "counterfactual_by_week_number": C.COUNTERFACTUAL_BY_WEEK_NUMBER_SQL,
    "recent_weeks_counterfactual": C.RECENT_WEEKS_COUNTERFACTUAL_SQL,
    "share_comparison": C.SHARE_COMPARISON_SQL,
    "current_tests_daily": D.CURRENT_TESTS_SQL,
    "tests_as_of": D.TESTS_AS_OF_SQL,
    "current_hosp_weekly": D.CURRENT_HOSP_SQL,
    "current_death_weekly": D.CURRENT_DEATH_SQL,
    "current_capacity_daily": D.CURRENT_CAPACITY_SQL,
    "testing_trends": D.TESTING_TRENDS_SQL,
    "testing_trends_by_region": D.TESTING_TRENDS_BY_REGION_SQL,
    "calendar_rolling_tests": D.CALENDAR_ROLLING_TESTS_SQL,
    "weekly_tests_by_region": D.WEEKLY_TESTS_BY_REGION_SQL,
    "top_positivity_regions": D.TOP_POSITIVITY_REGIONS_SQL,
    "canton_daily_tests": D.CANTON_DAILY_TESTS_SQL,
    "missing_days": D.MISSING_DAYS_SQL,
    "feed_freshness": D.FEED_FRESHNESS_SQL,
    "revision_report": D.REVISION_REPORT_SQL,
    "capacity_series": D.CAPACITY_SERIES_SQL,
    "capacity_series_by_region": D.CAPACITY_SERIES_BY_REGION_SQL,
    "tests_validation": D.TESTS_VALIDATION_SQL,
    "weekly_validation": D.WEEKLY_VALIDATION_SQL,
    "total_rows_consistency": D.TOTAL_ROWS_CONSISTENCY_SQL,
    "running_total_check": D.RUNNING_TOTAL_CHECK_SQL,
    "page_links": P.PAGE_LINKS_SQL,
    "feed_download_url": P.FEED_DOWNLOAD_URL_SQL,
    "latest_feed_urls": P.LATEST_FEED_URLS_SQL,
    "canton_weekly_incidence": D.CANTON_WEEKLY_INCIDENCE_SQL,
    "deaths_per_admissions": C.DEATHS_PER_ADMISSIONS_SQL,
    "hosp_rolling_incidence": C.HOSP_ROLLING_INCIDENCE_SQL,
    "death_rolling_incidence": C.DEATH_ROLLING_INCIDENCE_SQL,
    "capacity_rolling_means": D.CAPACITY_ROLLING_MEANS_SQL,
    "canton_rolling_tests": D.CANTON_ROLLING_TESTS_SQL,
    "admissions_with_known_tests": O.ADMISSIONS_WITH_KNOWN_TESTS_SQL,
    "wave_report": O.WAVE_REPORT_SQL,
    "reproduction_numbers": O.REPRODUCTION_NUMBERS_SQL,
}

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck_connection(os.path.join(data_root, f)) for f in FOLDERS if os.path.isdir(os.path.join(data_root, f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference(spark, data_root, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    result = getattr(A, name)(spark, os.path.join(data_root, folder))
    assert rows_differ(result, connections[folder], PAIRS[name]) == []


@pytest.mark.parametrize("name", ["approx_positivity_quantiles", "approx_reporting_regions"])
def test_approximate_summaries_within_bounds(spark, data_root, name):
    import math

    folder = os.path.join(data_root, "sf0.01")
    if name == "approx_reporting_regions":
        con = duck_connection(folder)
        exact = dict(con.sql(
            f"SELECT datum, count(DISTINCT {trim_sql('geoRegion')}) FROM tests_daily "
            "WHERE geoRegion IS NOT NULL AND datum IS NOT NULL GROUP BY datum"
        ).fetchall())
        got = {r.datum: r.regions for r in A.approx_reporting_regions(spark, folder).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
        return
    weekly = [r for r in A.weekly_tests_by_region(spark, folder).collect()
              if r.positivity is not None and math.isfinite(r.positivity)]
    by_week = {}
    for r in weekly:
        by_week.setdefault((r.year, r.kw), []).append(r.positivity)
    for r in A.approx_positivity_quantiles(spark, folder).collect():
        values = sorted(by_week[(r.year, r.kw)])
        n = len(values)
        assert r.regions == n
        band = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(q * n)
            allowed = values[max(0, rank - 1 - band): rank + band]
            assert got in allowed
