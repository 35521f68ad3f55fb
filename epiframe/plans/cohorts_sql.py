"""Reference SQL (DuckDB, join form) for the weekly cohort analyses and their charts.

Each constant is a complete query over the feed views ``hosp_weekly`` and
``death_weekly``; tests compare the Spark results with them.
"""

from __future__ import annotations

from epiframe.plans.sql_rules import (
    current_weekly_ctes,
    div_sql,
    round_sql,
    strict_sum_sql,
    trim_sql,
    week_number_sql,
    week_year_sql,
)

_CELL = "geoRegion, date, year, kw, altersklasse"
_PANEL_COLS = (
    "geoRegion, date, year, kw, altersklasse, vaccination_status, entries, sumTotal, pop, inz_entries"
)


def _panel_ctes(table: str, where: str = "", cur: str = "cur", panel: str = "panel") -> str:
    return (
        current_weekly_ctes(cur, table, where)
        + f", {panel} AS (SELECT geoRegion, date, {week_year_sql('date')} AS year, "
        f"{week_number_sql('date')} AS kw, altersklasse, vaccination_status, entries, sumTotal, "
        f"pop, inz_entries FROM {cur} WHERE altersklasse IS NOT NULL "
        f"AND altersklasse NOT IN ('Unbekannt', 'all') "
        f"AND vaccination_status IN ('fully_vaccinated', 'not_vaccinated'))"
    )


def _slices_ctes() -> str:
    """Totals per cell and the two status slices, joined to the cell later."""
    return (
        f", tot AS (SELECT geoRegion, date, altersklasse, {strict_sum_sql('pop')} AS pop_total, "
        f"{strict_sum_sql('entries')} AS entries_total FROM panel GROUP BY geoRegion, date, altersklasse)"
        f", unv AS (SELECT geoRegion, date, altersklasse, pop AS pop_unv, inz_entries AS inz_unv, "
        f"entries AS entries_unv FROM panel WHERE vaccination_status = 'not_vaccinated')"
        f", vac AS (SELECT geoRegion, date, altersklasse, pop AS pop_vac, inz_entries AS inz_vac, "
        f"entries AS entries_vac FROM panel WHERE vaccination_status = 'fully_vaccinated')"
        f", cf0 AS (SELECT v.geoRegion, v.date, v.altersklasse, v.inz_vac * CAST(t.pop_total AS DOUBLE) "
        f"/ 100000.0 AS x FROM vac v JOIN tot t USING (geoRegion, date, altersklasse))"
        f", cf AS (SELECT geoRegion, date, altersklasse, {round_sql('x', 0)} AS entries_all_vaxxed FROM cf0)"
    )


def _overview_ctes(table: str, where: str = "") -> str:
    return (
        _panel_ctes(table, where)
        + _slices_ctes()
        + f", ov0 AS (SELECT p.*, CASE WHEN u.geoRegion IS NOT NULL THEN {div_sql('u.inz_unv', 'v.inz_vac')} "
        f"END AS inz_entries_rel, t.pop_total, t.entries_total, c.entries_all_vaxxed, "
        f"{div_sql('p.pop', 't.pop_total')} * 100.0 AS rp, {div_sql('p.entries', 't.entries_total')} * 100.0 AS re "
        f"FROM panel p JOIN tot t USING (geoRegion, date, altersklasse) "
        f"LEFT JOIN unv u USING (geoRegion, date, altersklasse) "
        f"LEFT JOIN vac v USING (geoRegion, date, altersklasse) "
        f"LEFT JOIN cf c USING (geoRegion, date, altersklasse))"
        f", overview AS (SELECT {_PANEL_COLS}, inz_entries_rel, pop_total, entries_total, entries_all_vaxxed, "
        f"{round_sql('rp', 2)} AS rel_pop, {round_sql('re', 2)} AS rel_entries FROM ov0)"
    )


def _comparison_ctes(table: str, anchored: bool = False) -> str:
    cells = "SELECT DISTINCT geoRegion, date, year, kw, altersklasse FROM panel"
    if anchored:
        cells += " WHERE vaccination_status = 'fully_vaccinated'"
    return (
        _panel_ctes(table)
        + _slices_ctes()
        + f", cells AS ({cells})"
        + f", cmp0 AS (SELECT c.geoRegion, c.date, c.year, c.kw, c.altersklasse, v.entries_vac AS entries_vaxxed, "
        f"u.entries_unv AS entries_unvaxxed, v.entries_vac + u.entries_unv AS entries_total, f.entries_all_vaxxed "
        f"FROM cells c LEFT JOIN vac v USING (geoRegion, date, altersklasse) "
        f"LEFT JOIN unv u USING (geoRegion, date, altersklasse) "
        f"LEFT JOIN cf f USING (geoRegion, date, altersklasse))"
        f", cmp1 AS (SELECT *, 100.0 - ({div_sql('entries_all_vaxxed', 'entries_total')} * 100.0) AS x FROM cmp0)"
        f", by_age AS (SELECT {_CELL}, entries_vaxxed, entries_unvaxxed, entries_total, entries_all_vaxxed, "
        f"{round_sql('x', 2)} AS reduction FROM cmp1)"
    )


def _by_week_ctes(table: str, name: str = "by_week") -> str:
    return (
        _comparison_ctes(table)
        + f", wk0 AS (SELECT geoRegion, year, kw, {strict_sum_sql('entries_vaxxed')} AS entries_vaxxed, "
        f"{strict_sum_sql('entries_unvaxxed')} AS entries_unvaxxed, {strict_sum_sql('entries_total')} AS entries_total, "
        f"CASE WHEN count(entries_all_vaxxed) = count(*) THEN sum(entries_all_vaxxed) END AS entries_all_vaxxed "
        f"FROM by_age GROUP BY geoRegion, year, kw)"
        f", wk1 AS (SELECT *, 100.0 - ({div_sql('entries_all_vaxxed', 'entries_total')} * 100.0) AS x FROM wk0)"
        f", {name} AS (SELECT geoRegion, year, kw, entries_vaxxed, entries_unvaxxed, entries_total, "
        f"entries_all_vaxxed, {round_sql('x', 2)} AS reduction FROM wk1)"
    )


def _shares_ctes(table: str, keys: str = "geoRegion, altersklasse, vaccination_status") -> str:
    return (
        _overview_ctes(table)
        + f", sh0 AS (SELECT {keys}, {strict_sum_sql('entries')} AS entries, {strict_sum_sql('pop')} AS pop, "
        f"{strict_sum_sql('entries_total')} AS entries_total, {strict_sum_sql('pop_total')} AS pop_total "
        f"FROM overview GROUP BY {keys})"
        f", sh1 AS (SELECT *, {div_sql('pop', 'pop_total')} * 100.0 AS rp, "
        f"{div_sql('entries', 'entries_total')} * 100.0 AS re FROM sh0)"
        f", sh2 AS (SELECT * EXCLUDE (rp, re), {round_sql('rp', 2)} AS rel_pop, {round_sql('re', 2)} AS rel_entries FROM sh1)"
        f", shares AS (SELECT * , {round_sql(div_sql('rel_entries', 'rel_pop'), 2)} AS factor FROM sh2)"
    )


def _ratio_ctes(table: str) -> str:
    return (
        _shares_ctes(table)
        + ", ratio AS (SELECT geoRegion, altersklasse, "
        "max(CASE WHEN vaccination_status = 'fully_vaccinated' THEN factor END) AS factor_vac, "
        "max(CASE WHEN vaccination_status = 'not_vaccinated' THEN factor END) AS factor_unvac "
        "FROM shares GROUP BY geoRegion, altersklasse)"
        + f", period AS (SELECT s.*, {div_sql('r.factor_unvac', 'r.factor_vac')} AS factor_rel "
        "FROM shares s JOIN ratio r USING (geoRegion, altersklasse))"
    )


def _panel(table: str) -> str:
    return f"WITH {_panel_ctes(table)} SELECT {_PANEL_COLS} FROM panel"


def _incidence_ratio(table: str) -> str:
    return (
        f"WITH {_panel_ctes(table)}{_slices_ctes()} "
        f"SELECT p.geoRegion, p.date, p.year, p.kw, p.altersklasse, u.pop_unv AS pop_x, u.inz_unv AS inz_entries_unvac, "
        f"v.pop_vac AS pop_y, v.inz_vac AS inz_entries_vac, {div_sql('u.inz_unv', 'v.inz_vac')} AS inz_entries_rel "
        f"FROM panel p JOIN unv u USING (geoRegion, date, altersklasse) "
        f"LEFT JOIN vac v USING (geoRegion, date, altersklasse) "
        f"WHERE p.vaccination_status = 'not_vaccinated'"
    )


def _overview(table: str) -> str:
    return f"WITH {_overview_ctes(table)} SELECT * FROM overview"


def _by_age(table: str, anchored: bool = False) -> str:
    return f"WITH {_comparison_ctes(table, anchored)} SELECT * FROM by_age"


def _by_week(table: str) -> str:
    return f"WITH {_by_week_ctes(table)} SELECT * FROM by_week"


HOSP_PANEL_SQL = _panel("hosp_weekly")
DEATH_PANEL_SQL = _panel("death_weekly")

COHORT_POPULATION_SQL = (
    f"WITH {_panel_ctes('hosp_weekly')} SELECT geoRegion, year, kw, altersklasse, "
    f"{strict_sum_sql('pop')} AS pop_total FROM panel GROUP BY geoRegion, year, kw, altersklasse"
)
COHORT_ENTRIES_SQL = (
    f"WITH {_panel_ctes('hosp_weekly')} SELECT geoRegion, year, kw, altersklasse, "
    f"{strict_sum_sql('entries')} AS entries_total FROM panel GROUP BY geoRegion, year, kw, altersklasse"
)
INCIDENCE_RATIO_SQL = _incidence_ratio("hosp_weekly")
DEATH_INCIDENCE_RATIO_SQL = _incidence_ratio("death_weekly")

COUNTERFACTUAL_SQL = (
    f"WITH {_panel_ctes('hosp_weekly')}{_slices_ctes()} "
    f"SELECT p.geoRegion, p.date, p.year, p.kw, p.altersklasse, c.entries_all_vaxxed "
    f"FROM panel p JOIN cf c USING (geoRegion, date, altersklasse) "
    f"WHERE p.vaccination_status = 'fully_vaccinated'"
)

COHORT_OVERVIEW_SQL = _overview("hosp_weekly")
DEATH_COHORT_OVERVIEW_SQL = _overview("death_weekly")

COHORT_OVERVIEW_AS_OF_SQL = (
    f"WITH {_overview_ctes('hosp_weekly', where='version <= TIMESTAMPTZ ' + chr(39) + '2022-06-30 00:00:00+00' + chr(39))} "
    f"SELECT * FROM overview"
)

COMPARISON_BY_AGE_SQL = _by_age("hosp_weekly")
COMPARISON_BY_AGE_ANCHORED_SQL = _by_age("hosp_weekly", anchored=True)
DEATH_COMPARISON_BY_AGE_SQL = _by_age("death_weekly")

COMPARISON_BY_WEEK_SQL = _by_week("hosp_weekly")
DEATH_COMPARISON_BY_WEEK_SQL = _by_week("death_weekly")

PERIOD_SHARES_SQL = f"WITH {_shares_ctes('hosp_weekly')} SELECT * FROM shares"
PERIOD_SHARES_BY_YEAR_SQL = (
    f"WITH {_shares_ctes('hosp_weekly', 'geoRegion, year, altersklasse, vaccination_status')} SELECT * FROM shares"
)
PERIOD_FACTOR_RATIO_SQL = (
    f"WITH {_ratio_ctes('hosp_weekly')} SELECT geoRegion, altersklasse, factor_vac, factor_unvac, "
    f"{div_sql('factor_unvac', 'factor_vac')} AS factor_rel FROM ratio"
)
PERIOD_OVERVIEW_SQL = f"WITH {_ratio_ctes('hosp_weekly')} SELECT * FROM period"
DEATH_PERIOD_SHARES_SQL = f"WITH {_ratio_ctes('death_weekly')} SELECT * FROM period"

HOSP_DEATH_WEEKLY_SQL = (
    "WITH h AS (" + _by_week("hosp_weekly") + "), d AS (" + _by_week("death_weekly") + ") "
    "SELECT coalesce(h.geoRegion, d.geoRegion) AS geoRegion, coalesce(h.year, d.year) AS year, "
    "coalesce(h.kw, d.kw) AS kw, h.entries_total AS hosp_total, h.entries_all_vaxxed AS hosp_all_vaxxed, "
    "h.reduction AS hosp_reduction, d.entries_total AS death_total, d.entries_all_vaxxed AS death_all_vaxxed, "
    "d.reduction AS death_reduction FROM h FULL OUTER JOIN d "
    "ON h.geoRegion = d.geoRegion AND h.year = d.year AND h.kw = d.kw"
)

PEAK_WEEK_BY_AGE_SQL = (
    f"WITH {_comparison_ctes('hosp_weekly')} SELECT geoRegion, altersklasse, date AS peak_date, "
    f"entries_unvaxxed AS peak_entries, reduction FROM by_age WHERE entries_unvaxxed IS NOT NULL "
    f"QUALIFY row_number() OVER (PARTITION BY geoRegion, altersklasse ORDER BY entries_unvaxxed DESC, date ASC) = 1"
)

HOSP_INCIDENCE_SERIES_SQL = (
    f"WITH {_panel_ctes('hosp_weekly')} SELECT geoRegion, altersklasse, vaccination_status, date, inz_entries "
    f"FROM panel WHERE kw >= 30 OR year > 2021"
)
DEATH_INCIDENCE_SERIES_SQL = (
    f"WITH {_panel_ctes('death_weekly')} SELECT geoRegion, altersklasse, vaccination_status, date, inz_entries "
    f"FROM panel"
)

ACTUAL_VS_COUNTERFACTUAL_SQL = (
    f"WITH {_overview_ctes('hosp_weekly')}, "
    f"recent AS (SELECT * FROM overview WHERE kw BETWEEN (SELECT max(kw) FROM overview) - 11 "
    f"AND (SELECT max(kw) FROM overview)) "
    f"SELECT geoRegion, date, altersklasse, vaccination_status AS series, CAST(entries AS DOUBLE) AS value FROM recent "
    f"UNION ALL SELECT geoRegion, date, altersklasse, 'all_vaccinated' AS series, sum(entries_all_vaxxed / 2.0) AS value "
    f"FROM recent GROUP BY geoRegion, date, altersklasse"
)

_COUNTERFACTUAL_ROWS = (
    f"{_panel_ctes('hosp_weekly')}{_slices_ctes()}, cfrows AS (SELECT p.geoRegion, p.date, p.year, p.kw, "
    f"p.altersklasse, c.entries_all_vaxxed FROM panel p JOIN cf c USING (geoRegion, date, altersklasse) "
    f"WHERE p.vaccination_status = 'fully_vaccinated')"
)

COUNTERFACTUAL_BY_WEEK_NUMBER_SQL = (
    f"WITH {_COUNTERFACTUAL_ROWS} SELECT geoRegion, kw, altersklasse, sum(entries_all_vaxxed) AS entries_all_vaxxed "
    f"FROM cfrows WHERE kw BETWEEN (SELECT max(kw) FROM cfrows) - 11 AND (SELECT max(kw) FROM cfrows) "
    f"GROUP BY geoRegion, kw, altersklasse"
)

RECENT_WEEKS_COUNTERFACTUAL_SQL = (
    f"WITH {_COUNTERFACTUAL_ROWS} SELECT geoRegion, date, altersklasse, entries_all_vaxxed FROM cfrows "
    f"WHERE date IN (SELECT DISTINCT date FROM cfrows ORDER BY date DESC LIMIT 12)"
)

SHARE_COMPARISON_SQL = (
    f"WITH {_ratio_ctes('hosp_weekly')}, long AS ("
    "SELECT geoRegion, altersklasse, vaccination_status, 'Anteile Hospitalisierungen' AS condition, "
    "rel_entries AS measurement FROM period UNION ALL "
    "SELECT geoRegion, altersklasse, vaccination_status, 'Anteile Bevölkerung' AS condition, "
    "rel_pop AS measurement FROM period) "
    "SELECT *, altersklasse || ': ' || condition AS xvar FROM long "
    "ORDER BY geoRegion NULLS LAST, altersklasse NULLS LAST, condition NULLS LAST, vaccination_status NULLS LAST"
)

OVERVIEW_REFRESH_SQL = (
    f"WITH {_overview_ctes('hosp_weekly')}, touched AS (SELECT DISTINCT "
    f"{trim_sql('geoRegion')} AS g, date AS d, {trim_sql('altersklasse')} AS a FROM hosp_weekly "
    f"WHERE version > TIMESTAMPTZ '2022-06-30 00:00:00+00') "
    f"SELECT o.* FROM overview o SEMI JOIN touched t ON o.geoRegion = t.g AND o.date = t.d "
    f"AND o.altersklasse IS NOT DISTINCT FROM t.a"
)

DEATHS_PER_ADMISSIONS_SQL = (
    f"WITH {_panel_ctes('hosp_weekly')}, hp AS (SELECT * FROM panel), "
    f"{_panel_ctes('death_weekly', cur='dcur', panel='dpanel')}, "
    f"j AS (SELECT coalesce(h.geoRegion, d.geoRegion) AS geoRegion, coalesce(h.date, d.date) AS date, "
    f"coalesce(h.year, d.year) AS year, coalesce(h.kw, d.kw) AS kw, "
    f"coalesce(h.altersklasse, d.altersklasse) AS altersklasse, "
    f"coalesce(h.vaccination_status, d.vaccination_status) AS vaccination_status, "
    f"h.entries AS admissions, d.entries AS deaths, {div_sql('d.entries', 'h.entries')} * 100.0 AS r "
    f"FROM hp h FULL JOIN dpanel d ON h.geoRegion = d.geoRegion AND h.date = d.date "
    f"AND h.altersklasse = d.altersklasse AND h.vaccination_status = d.vaccination_status) "
    f"SELECT * EXCLUDE (r), {round_sql('r', 2)} AS deaths_per_100 FROM j"
)

# Trailing four weeks by self-join: each panel row with the rows of its series
# whose ISO week starts at most 21 days before its own.
_MONDAY = "(make_date(year, 1, 4) - CAST(isodow(make_date(year, 1, 4)) - 1 AS INTEGER)) + 7 * (kw - 1)"

def _rolling_incidence_sql(table: str) -> str:
    return (
        f"WITH {_panel_ctes(table)}, wk AS (SELECT *, {_MONDAY} AS monday FROM panel), "
        f"r0 AS (SELECT p.geoRegion, p.date, p.year, p.kw, p.altersklasse, p.vaccination_status, "
        f"CAST(count(*) AS INTEGER) AS weeks_present, "
        f"CAST(CASE WHEN count(q.entries) = 4 THEN sum(q.entries) END AS BIGINT) AS entries_4w, p.pop "
        f"FROM wk p JOIN wk q ON q.geoRegion = p.geoRegion AND q.altersklasse = p.altersklasse "
        f"AND q.vaccination_status = p.vaccination_status AND q.monday BETWEEN p.monday - 21 AND p.monday "
        f"GROUP BY p.geoRegion, p.date, p.year, p.kw, p.altersklasse, p.vaccination_status, p.pop), "
        f"r1 AS (SELECT *, {div_sql('entries_4w', 'pop')} * 100000.0 AS r FROM r0) "
        f"SELECT * EXCLUDE (r), {round_sql('r', 2)} AS inz_entries_4w FROM r1"
    )


HOSP_ROLLING_INCIDENCE_SQL = _rolling_incidence_sql("hosp_weekly")
DEATH_ROLLING_INCIDENCE_SQL = _rolling_incidence_sql("death_weekly")
