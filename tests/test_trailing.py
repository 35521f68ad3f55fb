"""Trailing windows over weekly series and over the capacity measures."""

import datetime as dt

from pyspark.sql import functions as F

from epiframe.functions.calendar import iso_week_monday
from epiframe.operators.current import current_capacity, current_tests, current_weekly
from epiframe.plans import capacity, cohorts, daily
from epiframe.sources.feeds import CAPACITY_DAILY_SCHEMA
from tests.feeds import daily_feed, weekly


def test_iso_week_monday_across_year_ends(spark):
    df = spark.createDataFrame(
        [(2021, 1), (2020, 53), (2021, 52), (2022, 1), (2015, 1), (2026, 1)], "year int, kw int"
    )
    got = [r[0] for r in df.select(iso_week_monday("year", "kw")).collect()]
    assert got == [
        dt.date(2021, 1, 4), dt.date(2020, 12, 28), dt.date(2021, 12, 27),
        dt.date(2022, 1, 3), dt.date(2014, 12, 29), dt.date(2025, 12, 29),
    ]


# One series crosses the year end, misses week 202202 and has a NULL count; a
# second status and a second age class must not mix into it. Made-up values.
ROLLING_ROWS = [
    (202150, "60 - 69", "fully_vaccinated", 10, 10, 100000, 10.0),
    (202151, "60 - 69", "fully_vaccinated", 20, 30, 100000, 20.0),
    (202152, "60 - 69", "fully_vaccinated", 30, 60, 100000, 30.0),
    (202201, "60 - 69", "fully_vaccinated", 40, 100, 200000, 20.0),
    (202203, "60 - 69", "fully_vaccinated", 5, 105, 200000, 2.5),
    (202204, "60 - 69", "fully_vaccinated", None, 105, 200000, None),
    (202201, "60 - 69", "not_vaccinated", 1000, 1000, 50000, 2000.0),
    (202201, "80+", "fully_vaccinated", 1, 1, 300000, 0.33),
    (202202, "80+", "fully_vaccinated", 2, 3, 300000, 0.67),
    (202203, "80+", "fully_vaccinated", 2, 5, 300000, 0.67),
    (202204, "80+", "fully_vaccinated", 2, 7, 300000, 0.67),
]


def test_rolling_incidence_frames_by_calendar_week(spark):
    panel = cohorts.weekly_panel(current_weekly(weekly(spark, ROLLING_ROWS)))
    rows = {
        (r.date, r.altersklasse, r.vaccination_status): r
        for r in cohorts.rolling_incidence(panel).collect()
    }
    assert len(rows) == len(ROLLING_ROWS)

    def s(d):
        return rows[(d, "60 - 69", "fully_vaccinated")]

    assert [s(d).weeks_present for d in (202150, 202151, 202152, 202201, 202203, 202204)] == [1, 2, 3, 4, 3, 3]
    assert (s(202201).entries_4w, s(202201).inz_entries_4w) == (100, 50.0)
    assert s(202150).entries_4w is None and s(202203).entries_4w is None
    assert s(202204).entries_4w is None and s(202204).inz_entries_4w is None
    other = rows[(202201, "60 - 69", "not_vaccinated")]
    assert (other.weeks_present, other.entries_4w) == (1, None)
    old = rows[(202204, "80+", "fully_vaccinated")]
    assert (old.weeks_present, old.entries_4w, old.inz_entries_4w) == (4, 7, 2.33)


def _capacity(spark, rows):
    """Rows of (day of January 2022, region, m03, m04); the other measures are 0."""
    full = [
        (dt.date(2022, 1, d), region, m03, m04) + (0,) * 41 for d, region, m03, m04 in rows
    ]
    return spark.createDataFrame(full, CAPACITY_DAILY_SCHEMA)


def test_capacity_means_need_every_day_of_the_frame(spark):
    rows = [(d, "CH", d, None if d == 2 else 1) for d in (1, 2, 3, 4, 5, 6, 7, 9, 10)]
    rows.append((7, "K01", 700, 700))
    means = capacity.rolling_means(current_capacity(_capacity(spark, rows)))
    assert means.columns[:5] == ["geoRegion", "date", "days_present", "m03_7davg", "m04_7davg"]
    assert len(means.columns) == 3 + 43
    got = {(r.geoRegion, r.date.day): r for r in means.collect()}
    ch7 = got[("CH", 7)]
    assert (ch7.days_present, ch7.m03_7davg, ch7.m04_7davg, ch7.m45_7davg) == (7, 4.0, None, 0.0)
    assert got[("CH", 6)].m03_7davg is None
    assert (got[("CH", 9)].days_present, got[("CH", 9)].m03_7davg) == (6, None)
    assert (got[("CH", 10)].days_present, got[("CH", 10)].m03_7davg) == (6, None)
    assert (got[("K01", 7)].days_present, got[("K01", 7)].m03_7davg) == (1, None)


def test_canton_rolling_tests_sum_districts_then_days(spark):
    # Made-up districts: two in K01 over a week (one count missing on day 3),
    # one in K02 on day 7 only, and the national row, which has no canton.
    rows = []
    for d in range(1, 8):
        day = dt.date(2022, 1, d)
        rows.append(("D000001", "K01", day, 10, 1, 9, 10.0, 1000))
        rows.append(("D000002", "K01", day, None if d == 3 else 20, 2, 18, 10.0, 3000))
    rows.append(("D000003", "K02", dt.date(2022, 1, 7), 5, 0, 5, 0.0, 500))
    rows.append(("CH", None, dt.date(2022, 1, 7), 35, 3, 32, 8.57, 4500))
    got = {
        (r.canton, r.datum.day): r
        for r in daily.canton_rolling_tests(current_tests(daily_feed(spark, rows))).collect()
    }
    assert len(got) == 8
    k01 = got[("K01", 7)]
    assert (k01.days_present, k01.districts, k01.tests_7d, k01.pos_7d, k01.null_rows_7d) == (7, 2, 190, 21, 1)
    assert (k01.population, k01.positivity_7d, k01.incidence_7d) == (4000, 11.05, 525.0)
    assert (got[("K01", 2)].days_present, got[("K01", 2)].tests_7d) == (2, 60)
    k02 = got[("K02", 7)]
    assert (k02.days_present, k02.tests_7d, k02.positivity_7d) == (1, 5, 0.0)


def test_canton_population_holds_when_a_district_misses_a_day(spark):
    rows = [("D000001", "K01", dt.date(2022, 1, d), 10, 1, 9, 10.0, 1000) for d in (1, 2, 3)]
    rows.append(("D000002", "K01", dt.date(2022, 1, 1), 10, 1, 9, 10.0, 3000))
    found = daily.canton_rolling_tests(current_tests(daily_feed(spark, rows))).collect()
    assert {r.datum.day: (r.districts, r.population) for r in found} == {1: (2, 4000), 2: (1, 4000), 3: (1, 4000)}


def test_odd_week_keys_do_not_raise(spark):
    df = spark.createDataFrame([(None, 5), (2021, None), (2021, 0), (9999, 53)], "year int, kw int")
    days = [r[0] for r in df.select(F.unix_date(iso_week_monday("year", "kw"))).collect()]
    assert days[:2] == [None, None]
    assert days[2] == (dt.date(2021, 1, 4) - dt.timedelta(days=7) - dt.date(1970, 1, 1)).days
    # Made-up keys outside the published range: too short, week 00 and week 99.
    rows = [(d, "60 - 69", "fully_vaccinated", 1, 1, 100000, 1.0) for d in (5, 202100, 999999)]
    panel = cohorts.weekly_panel(current_weekly(weekly(spark, rows)))
    assert [r.weeks_present for r in cohorts.rolling_incidence(panel).collect()] == [1, 1, 1]
