"""DuckDB reference SQL of the weekly situation, written as joins."""

from epiframe.plans.sql_rules import current_tests_ctes, current_weekly_ctes, div_sql, round_sql

_TOTAL = "altersklasse = 'all' AND vaccination_status = 'all'"
_BOTH = "FILTER (WHERE entries IS NOT NULL AND entries_pos IS NOT NULL)"

WEEKLY_SITUATION_SQL = (
    f"WITH {current_tests_ctes('t')}, {current_weekly_ctes('h', 'hosp_weekly')}, {current_weekly_ctes('d', 'death_weekly')}, "
    f"w AS (SELECT geoRegion, CAST(isoyear(datum) * 100 + weekofyear(datum) AS INTEGER) AS date, count(*) AS days, "
    f"CAST(sum(entries) AS BIGINT) AS tests, CAST(sum(entries_pos) AS BIGINT) AS positives, "
    f"CAST(sum(entries_pos) {_BOTH} AS BIGINT) AS p, CAST(sum(entries) {_BOTH} AS BIGINT) AS n FROM t GROUP BY 1, 2), "
    f"ht AS (SELECT * FROM h WHERE {_TOTAL}), dt AS (SELECT * FROM d WHERE {_TOTAL}), "
    f"k AS (SELECT geoRegion, date FROM w UNION SELECT geoRegion, date FROM ht UNION SELECT geoRegion, date FROM dt), "
    f"c AS (SELECT geoRegion, canton FROM t WHERE canton IS NOT NULL "
    f"QUALIFY row_number() OVER (PARTITION BY geoRegion ORDER BY datum DESC) = 1), "
    f"r AS (SELECT k.geoRegion, k.date, c.canton, CASE WHEN k.geoRegion = 'CH' THEN 'national' ELSE 'regional' END AS level, "
    f"CAST(coalesce(w.days, 0) AS INTEGER) AS days, w.tests, w.positives, {div_sql('w.p', 'w.n')} * 100.0 AS x, "
    f"ht.entries AS admissions, dt.entries AS deaths FROM k LEFT JOIN w USING (geoRegion, date) "
    f"LEFT JOIN ht USING (geoRegion, date) LEFT JOIN dt USING (geoRegion, date) LEFT JOIN c USING (geoRegion)) "
    f"SELECT geoRegion, date, canton, level, days, tests, positives, {round_sql('x', 2)} AS positivity, admissions, deaths FROM r"
)
