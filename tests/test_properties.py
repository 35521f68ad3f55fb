"""Results do not depend on how the input is split into partitions or shuffled."""

import os

import pytest
from pyspark.sql import functions as F

from epiframe.operators.current import current_capacity, current_tests, current_weekly
from epiframe.plans import capacity, cohorts, daily
from epiframe.sources.feeds import read_table


def _rows(df):
    return sorted(tuple(repr(v) for v in r) for r in df.collect())


def _weekly(raw):
    return cohorts.weekly_panel(current_weekly(raw))


ANALYSES = {
    "cohort_overview": ("hosp_weekly", lambda raw: cohorts.cohort_overview(_weekly(raw))),
    "comparison_by_week": (
        "hosp_weekly", lambda raw: cohorts.comparison_by_week(cohorts.comparison_by_age(_weekly(raw)))
    ),
    "rolling_incidence": ("hosp_weekly", lambda raw: cohorts.rolling_incidence(_weekly(raw))),
    "testing_trends_by_region": (
        "tests_daily", lambda raw: daily.testing_trends_by_region(current_tests(raw))
    ),
    "top_positivity_regions": (
        "tests_daily",
        lambda raw: daily.top_positivity_regions(daily.weekly_tests_by_region(current_tests(raw))),
    ),
    "canton_rolling_tests": ("tests_daily", lambda raw: daily.canton_rolling_tests(current_tests(raw))),
    "capacity_rolling_means": ("capacity_daily", lambda raw: capacity.rolling_means(current_capacity(raw))),
}


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_same_rows_however_the_input_is_split(spark, data_root, name):
    feed, analysis = ANALYSES[name]
    raw = read_table(spark, os.path.join(data_root, "odd"), feed)
    expected = _rows(analysis(raw))
    reordered = raw.repartition(7).sortWithinPartitions(F.xxhash64(*raw.columns))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = _rows(analysis(reordered))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert got == expected
