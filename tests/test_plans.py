"""Plan checks: built-in expressions only, pushdown to the scan, few shuffles."""

import os
import re

import pytest

from epiframe import analyses as A


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NAMES = [
    "cohort_overview", "comparison_by_week", "period_overview", "testing_trends_by_region",
    "calendar_rolling_tests", "canton_daily_tests", "top_positivity_regions", "page_links",
    "latest_feed_urls", "total_rows_consistency", "running_total_check", "missing_days",
    "hosp_rolling_incidence", "death_rolling_incidence", "capacity_rolling_means",
    "canton_rolling_tests",
]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_and_no_unpartitioned_window(spark, data_root, name):
    plan = _plan(getattr(A, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan
    assert "SinglePartition" not in plan


def test_exchanges_are_few(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    limits = {"cohort_overview": 2, "testing_trends_by_region": 2, "total_rows_consistency": 2, "page_links": 0, "feed_download_url": 0,
              "hosp_rolling_incidence": 2, "death_rolling_incidence": 2, "capacity_rolling_means": 2,
              "canton_rolling_tests": 4, "hosp_panel": 1, "death_panel": 1,
              "current_hosp_weekly": 1, "current_death_weekly": 1, "death_incidence_series": 1}
    for name, limit in limits.items():
        assert _plan(getattr(A, name)(spark, folder)).count("Exchange") <= limit, name


def test_filters_and_columns_reach_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(A.cohort_overview_as_of(spark, folder))
    assert "PushedFilters: [IsNotNull(version), LessThanOrEqual(version," in plan
    links_plan = _plan(A.page_links(spark, folder))
    assert "ReadSchema: struct<page_id:bigint,html:string>" in links_plan
    trends = A.testing_trends(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    # The national filter is applied before the shuffle, right after the scan.
    assert trends.rfind("= CH)") > trends.rfind("Repartition") or "Repartition" not in trends


@pytest.mark.parametrize("name", ["counterfactual_by_week_number", "recent_weeks_counterfactual"])
def test_the_latest_weeks_are_found_without_another_scan(spark, data_root, name):
    result = getattr(A, name)(spark, os.path.join(data_root, "sf0.001"))
    result.collect()
    final = _plan(result).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final or final.count("FileScan") == 1


def test_canton_windows_sort_each_district_once(spark, data_root):
    plan = _plan(A.canton_rolling_tests(spark, os.path.join(data_root, "sf0.001")))
    assert len(re.findall(r"Sort \[canton#\d+ ASC NULLS FIRST, geoRegion#\d+", plan)) == 1
