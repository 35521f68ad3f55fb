"""Totals, releases, delays, levels and wards against reference SQL or plain Python. All rows written here are made up."""

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from epiframe import analyses
from epiframe.jobs import runs
from epiframe.plans import capacity, outcomes, positivity
from epiframe.plans.outcomes_sql import DASHBOARD_TOTALS_SQL, ward_occupancy_sql
from epiframe.sources.feeds import HOSP_WEEKLY_SCHEMA
from tests.compare import duck_connection, rows_differ

V1, V2 = dt.datetime(2022, 1, 10, 8), dt.datetime(2022, 2, 10, 8)


def test_no_range_or_nested_loop_joins(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for analysis in (analyses.admissions_with_known_tests, analyses.wave_report):
        plan = analysis(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_dashboard_totals(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert rows_differ(runs.dashboard_totals(spark, path), duck_connection(path), DASHBOARD_TOTALS_SQL) == []


def test_ward_occupancy(spark, data_root):
    path, wards = os.path.join(data_root, "odd"), {"north": ("m03", "m14"), "south": ("m15", "m04"), "east": ("m25", "m36")}
    assert rows_differ(capacity.ward_occupancy(analyses.current_capacity_daily(spark, path), wards), duck_connection(path), ward_occupancy_sql(wards)) == []


def test_release_changes_count_copies(spark):
    row = lambda week, entries, age="80+", version=V1: (week, "CH", age, "all", entries, entries, None, None, version)
    old = [row(1, 5), row(1, 5), row(2, 7), row(3, 1), row(4, 2, None)]
    new = [row(1, 5), row(2, 8, version=V2), row(4, 2, None), row(5, 9), row(5, 9)]
    frames = [spark.createDataFrame(rows, HOSP_WEEKLY_SCHEMA) for rows in (old, new)]
    found = {(r.date, r.entries): (r.old_copies, r.new_copies, r.change) for r in outcomes.release_changes(*frames).collect()}
    assert found == {(1, 5): (2, 1, "changed"), (2, 7): (1, 0, "changed"), (2, 8): (0, 1, "changed"), (3, 1): (1, 0, "removed"), (5, 9): (0, 2, "added")}
    back = {(r.date, r.entries): (r.new_copies, r.old_copies) for r in outcomes.release_changes(*frames[::-1]).collect()}
    assert back == {key: value[:2] for key, value in found.items()}
    assert outcomes.release_changes(frames[0], frames[0]).collect() == []


def test_segments_are_the_best_of_all():
    pick = random.Random(1)
    cost = lambda parts: sum(((part - part.mean()) ** 2).sum() + 20 for part in parts)
    for size in (*range(1, 11), 11):
        values = np.array([pick.choice([1.0, 2.5, 9.0]) * pick.choice([1, 1, 4]) for _ in range(size)])
        found = np.split(values, positivity.steady_segments(values, 20.0)[1:])
        every = (np.split(values, cuts) for count in range(size) for cuts in itertools.combinations(range(1, size), count))
        assert math.isclose(cost(found), min(map(cost, every)), rel_tol=1e-9)


def test_change_points_cover_each_regions_weeks(spark):
    weeks = [("A", 2021, 50 + k, 2.0 if k < 2 else 30.0) for k in range(4)] + [("A", 2022, 1, None), ("A", 2022, 2, 31.0), ("B", 2022, 2, float("inf")), ("C", 2022, 3, 5.0)]
    weekly = spark.createDataFrame(weeks, "geoRegion string, year int, kw int, positivity double")
    found = [tuple(row) for row in positivity.positivity_change_points(weekly).orderBy("geoRegion", "segment").collect()]
    assert found == [("A", 1, 202150, 202151, 2, 2.0), ("A", 2, 202152, 202202, 3, 91 / 3), ("C", 1, 202203, 202203, 1, 5.0)]


def test_quantiles_to_date_come_within_their_error(spark, data_root):
    folder = os.path.join(data_root, "odd")
    days = [r for r in analyses.current_tests_daily(spark, folder).collect() if r.pos_anteil is not None and math.isfinite(r.pos_anteil)]
    key = lambda day: (day.year, (day.timetuple().tm_yday - 1) // 7 + 1)
    found = runs.positivity_to_date(spark, folder).collect()
    assert sorted((r.year, r.kw) for r in found) == sorted({key(r.datum) for r in days})
    for row in found:
        values = sorted(r.pos_anteil for r in days if key(r.datum)[0] == row.year and key(r.datum)[1] <= row.kw)
        assert row.n == len(values)
        for share, value in ((0.5, row.p50), (0.9, row.p90)):
            rank, off = math.ceil(share * row.n), max(1, 0.01 * row.n)
            assert value in values and values.index(value) + 1 - off <= rank <= values.index(value) + values.count(value) + off


def test_lags_equal_plain_correlations(spark):
    pick, monday = random.Random(2), dt.date(2020, 11, 2)
    key = lambda k: int("%d%02d" % (monday + dt.timedelta(weeks=k)).isocalendar()[:2])
    tests = {k: pick.randrange(100) for k in range(40) if k != 7}
    rows = [("A", key(k), tests.get(k), tests.get(k - 3, 5) * 2, None if k % 2 else 1) for k in range(40)] + [("A", 202199, 1, 1, 1), ("B", key(0), 3, 4, None)]
    found = {(r.geoRegion, r.outcome, r.lag): r for r in outcomes.outcome_lags(spark.createDataFrame(rows, "geoRegion string, date int, positives long, admissions long, deaths long")).collect()}
    assert Counter(key[:2] for key in found) == {("A", "admissions"): 9, ("A", "deaths"): 9, ("B", "admissions"): 1}
    for lag in range(9):
        pairs = [(tests[k], tests.get(k + lag - 3, 5) * 2) for k in tests if k + lag < 40]
        row = found["A", "admissions", lag]
        assert row.pairs == len(pairs) and math.isclose(row.correlation, np.corrcoef(np.array(pairs).T)[0, 1], rel_tol=1e-9)
        assert row.best == (lag == 3) and found["A", "deaths", lag].correlation is None and not found["A", "deaths", lag].best
