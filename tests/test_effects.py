"""Vaccine effectiveness, epidemic waves and the revision history on small made-up feeds."""

import datetime as dt
import math

import pytest

from epiframe.operators.current import current_tests, current_weekly
from epiframe.plans import cohorts, daily, effects
from tests.feeds import daily_feed, weekly


def test_effectiveness_pools_strata(spark):
    rows = [
        (202101, "80+", "fully_vaccinated", 10, 10, 1000, 0.0),
        (202101, "80+", "not_vaccinated", 40, 40, 1000, 0.0),
        (202102, "80+", "fully_vaccinated", 5, 15, 1500, 0.0),
        (202102, "80+", "not_vaccinated", 20, 60, 500, 0.0),
        (202102, "70 - 79", "fully_vaccinated", 5, 5, 0, None),
        (202102, "70 - 79", "not_vaccinated", 5, 5, 500, 0.0),
    ]
    panel = cohorts.weekly_panel(current_weekly(weekly(spark, rows)))
    found = {(r.outcome, r.altersklasse): r for r in effects.vaccine_effectiveness(panel, panel).collect()}
    assert set(found) == {(o, a) for o in ("admission", "death") for a in ("80+", "all")}
    one = found[("admission", "80+")]
    a, b = 10 * 1000 / 2000 + 5 * 500 / 2000, 40 * 1000 / 2000 + 20 * 1500 / 2000
    error = math.sqrt((50 * 1e6 / 4e6 + 25 * 1500 * 500 / 4e6) / (a * b))
    assert one.strata == 2
    assert one.rate_ratio == pytest.approx(a / b)
    assert one.ratio_high == pytest.approx(a / b * math.exp(1.96 * error))


def test_waves_break_at_missing_weeks_and_cross_years(spark):
    counts = {dt.date(2021, 12, 20): 150, dt.date(2021, 12, 27): 300, dt.date(2022, 1, 3): 300, dt.date(2022, 1, 17): 100, dt.date(2022, 1, 24): 99}
    rows = [("D000001", "K01", day, 1000, n, 1, 1.0, 100000) for day, n in counts.items()]
    rows.append(("D000001", "K01", dt.date(2022, 1, 10), 1000, None, 1, 1.0, 90000))
    waves = sorted(effects.epidemic_waves(current_tests(daily_feed(spark, rows))).collect(), key=lambda r: r.wave)
    assert [(r.wave, r.start_week, r.end_week, r.weeks, r.positives) for r in waves] == [
        (1, dt.date(2021, 12, 20), dt.date(2022, 1, 3), 3, 750),
        (2, dt.date(2022, 1, 17), dt.date(2022, 1, 17), 1, 100),
    ]
    assert (waves[0].peak_week, waves[0].peak_incidence) == (dt.date(2021, 12, 27), 300.0)


def test_history_has_one_state_per_settled_version(spark):
    day, times = dt.date(2022, 1, 1), [dt.datetime(2022, 1, d) for d in (2, 3, 4)]
    row = lambda n: [("D000001", "K01", day, n, 1, 1, 1.0, 10)]
    feed = daily_feed(spark, row(5) * 2, times[0]).union(daily_feed(spark, row(6) + row(7), times[1])).union(daily_feed(spark, row(8), times[2]))
    states = sorted(daily.revision_history(feed).collect(), key=lambda r: r.valid_from)
    assert [(r.entries, r.valid_from, r.valid_to) for r in states] == [(5, times[0], times[1]), (8, times[2], None)]
