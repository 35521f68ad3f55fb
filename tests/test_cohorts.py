import math

import pytest

from epiframe.operators.current import current_weekly
from epiframe.plans import charts, cohorts
from tests.feeds import GAPS_ROWS, PANEL_ROWS, weekly


def _panel(spark, rows):
    return cohorts.weekly_panel(current_weekly(weekly(spark, rows)))


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_panel_keeps_two_statuses_and_known_ages(spark):
    panel = _panel(spark, PANEL_ROWS).collect()
    assert len(panel) == 8
    assert {(r.year, r.kw) for r in panel} == {(2021, 52), (2022, 1)}


def test_overview_values(spark):
    rows = _by(cohorts.cohort_overview(_panel(spark, PANEL_ROWS)).collect(), "date", "altersklasse", "vaccination_status")
    a = rows[(202152, "60 - 69", "fully_vaccinated")]
    assert (a.pop_total, a.entries_total, a.inz_entries_rel, a.entries_all_vaxxed) == (500000, 28, 10.0, 10.0)
    assert (a.rel_pop, a.rel_entries) == (80.0, 28.57)
    b = rows[(202152, "80+", "not_vaccinated")]
    assert (b.inz_entries_rel, b.entries_all_vaxxed, b.rel_entries) == (124.0, 2.0, 96.88)
    assert rows[(202152, "80+", "fully_vaccinated")].rel_entries == 3.12
    c = rows[(202201, "60 - 69", "not_vaccinated")]
    assert c.inz_entries_rel == math.inf and c.rel_entries == 100.0
    d = rows[(202201, "80+", "fully_vaccinated")]
    assert math.isnan(d.inz_entries_rel) and math.isnan(d.rel_entries)


def test_overview_has_one_row_per_panel_row_and_shares_add_up(spark):
    panel = _panel(spark, PANEL_ROWS)
    overview = cohorts.cohort_overview(panel).collect()
    assert len(overview) == panel.count()
    for cell in {(r.date, r.altersklasse) for r in overview}:
        shares = [r.rel_pop for r in overview if (r.date, r.altersklasse) == cell]
        assert abs(sum(shares) - 100) <= 0.01


def test_comparisons(spark):
    panel = _panel(spark, PANEL_ROWS)
    by_age = _by(cohorts.comparison_by_age(panel).collect(), "date", "altersklasse")
    assert by_age[(202152, "60 - 69")].reduction == 64.29
    assert by_age[(202152, "80+")].reduction == 96.88
    assert by_age[(202201, "60 - 69")].reduction == 100.0
    assert math.isnan(by_age[(202201, "80+")].reduction)
    weeks = _by(cohorts.comparison_by_week(cohorts.comparison_by_age(panel)).collect(), "year", "kw")
    w = weeks[(2021, 52)]
    assert (w.entries_vaxxed, w.entries_unvaxxed, w.entries_total, w.entries_all_vaxxed, w.reduction) == (10, 82, 92, 12.0, 86.96)
    assert weeks[(2022, 1)].reduction == 100.0


def test_period_tables_keep_every_rounding_step(spark):
    overview = cohorts.cohort_overview(_panel(spark, PANEL_ROWS))
    shares = cohorts.period_shares(overview)
    rows = _by(cohorts.period_overview(shares).collect(), "altersklasse", "vaccination_status")
    assert rows[("60 - 69", "fully_vaccinated")].rel_entries == 21.05
    assert rows[("60 - 69", "not_vaccinated")].factor == 3.95
    assert rows[("80+", "fully_vaccinated")].factor == 0.04
    assert rows[("80+", "not_vaccinated")].factor_rel == pytest.approx(121.0)
    assert rows[("60 - 69", "fully_vaccinated")].factor_rel == pytest.approx(3.95 / 0.26)


def test_missing_values_and_statuses(spark):
    panel = _panel(spark, GAPS_ROWS)
    overview = _by(cohorts.cohort_overview(panel).collect(), "altersklasse", "vaccination_status")
    assert overview[("A", "fully_vaccinated")].entries_all_vaxxed == 4.0
    assert overview[("B", "not_vaccinated")].entries_all_vaxxed is None
    assert overview[("C", "fully_vaccinated")].pop_total is None
    by_age = _by(cohorts.comparison_by_age(panel).collect(), "altersklasse")
    assert by_age[("A",)].entries_total is None and by_age[("C",)].entries_total == 6
    assert {r.altersklasse for r in cohorts.incidence_ratio(panel).collect()} == {"B", "C"}
    assert {r.altersklasse for r in cohorts.comparison_by_age_anchored(panel).collect()} == {"A", "C"}
    chart = _by(charts.actual_vs_counterfactual(cohorts.cohort_overview(panel)).collect(), "altersklasse", "series")
    assert chart[("A", "all_vaccinated")].value == 2.0


def test_week_filters(spark):
    dates = [202045, 202129, 202130, 202140, 202141, 202152, 202201]
    rows = [(d, "A", "fully_vaccinated", 1, 1, 10, 1.0) for d in dates]
    overview = cohorts.cohort_overview(_panel(spark, rows))
    since = sorted(r.date for r in charts.incidence_series(overview).collect())
    assert since == [d for d in dates if d != 202129]
    recent = sorted(r.date for r in charts.latest_week_numbers(overview).collect())
    assert recent == [202045, 202141, 202152]
    latest = sorted(r.date for r in charts.latest_weeks(overview, 3).collect())
    assert latest == [202141, 202152, 202201]


def test_share_comparison_labels(spark):
    overview = cohorts.cohort_overview(_panel(spark, PANEL_ROWS))
    long = charts.share_comparison(cohorts.period_overview(cohorts.period_shares(overview))).collect()
    assert len(long) == 8
    assert {r.condition for r in long} == {"Anteile Hospitalisierungen", "Anteile Bevölkerung"}
    assert long[0].xvar == "60 - 69: Anteile Bevölkerung"


def test_peak_week_ties_go_to_the_earliest_week(spark):
    rows = [(202140 + i, "A", "not_vaccinated", e, 0, 10, 1.0) for i, e in enumerate([3, 7, 7, 2])]
    peak = cohorts.peak_week_by_age(cohorts.comparison_by_age(_panel(spark, rows))).first()
    assert (peak.peak_date, peak.peak_entries) == (202141, 7)
