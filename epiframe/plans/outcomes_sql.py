"""DuckDB reference SQL of the analyses that set admissions, deaths and tests beside each other, written as joins."""

from epiframe.plans.sql_rules import (
    TESTS_COLUMNS,
    TESTS_TEXT,
    WEEKLY_COLUMNS,
    WEEKLY_TEXT,
    current_capacity_ctes,
    current_tests_ctes,
    current_weekly_ctes,
    div_sql,
    round_sql,
    trimmed_sql,
)

_TOTAL = "altersklasse = 'all' AND vaccination_status = 'all'"
_ISO_WEEK = "CAST(isoyear({0}) * 100 + weekofyear({0}) AS INTEGER)"
#: Monday of every ISO week that the feeds can name.
_MONDAYS = (
    f"mondays AS (SELECT CAST(d AS DATE) AS week, {_ISO_WEEK.format('d')} AS date "
    "FROM range(TIMESTAMP '2015-01-05', TIMESTAMP '2035-01-01', INTERVAL 7 DAY) r(d))"
)

ADMISSIONS_WITH_KNOWN_TESTS_SQL = (
    f"WITH h AS (SELECT DISTINCT * FROM ({trimmed_sql('hosp_weekly', WEEKLY_COLUMNS, WEEKLY_TEXT)}) WHERE {_TOTAL} AND geoRegion IS NOT NULL AND date IS NOT NULL), "
    "p AS (SELECT * FROM h QUALIFY count(*) OVER (PARTITION BY geoRegion, date, version) = 1), "
    f"t AS (SELECT DISTINCT *, {_ISO_WEEK.format('datum')} AS week FROM ({trimmed_sql('tests_daily', TESTS_COLUMNS, TESTS_TEXT)})), "
    "k AS (SELECT p.geoRegion, p.date, p.version, t.datum, t.entries, t.entries_pos FROM p JOIN t ON t.geoRegion = p.geoRegion AND t.week = p.date AND t.version <= p.version "
    "QUALIFY t.version = max(t.version) OVER (PARTITION BY p.geoRegion, p.date, p.version, t.datum)), "
    "u AS (SELECT * FROM k QUALIFY count(*) OVER (PARTITION BY geoRegion, date, version, datum) = 1) "
    "SELECT p.geoRegion, p.date, p.version, p.entries AS admissions, CAST(count(u.datum) AS INTEGER) AS \"days\", "
    "CAST(sum(u.entries) AS BIGINT) AS tests, CAST(sum(u.entries_pos) AS BIGINT) AS positives FROM p LEFT JOIN u USING (geoRegion, date, version) GROUP BY ALL"
)

WAVES_CTES = (
    f"{current_tests_ctes('t')}, {_MONDAYS}, pops AS (SELECT geoRegion, max(pop) AS pop FROM t GROUP BY 1 HAVING max(pop) > 0), "
    "high AS (SELECT geoRegion, CAST(date_trunc('week', datum) AS DATE) AS week, CAST(sum(entries_pos) AS BIGINT) AS positives "
    "FROM t JOIN pops USING (geoRegion) GROUP BY 1, 2 HAVING sum(entries_pos) * 100000 / CAST(any_value(pops.pop) AS DOUBLE) >= 100), "
    "runs AS (SELECT *, week - CAST(7 * row_number() OVER (PARTITION BY geoRegion ORDER BY week) AS INTEGER) AS run FROM high), "
    "waves AS (SELECT geoRegion, CAST(row_number() OVER (PARTITION BY geoRegion ORDER BY min(week)) AS INTEGER) AS wave, min(week) AS start_week, max(week) AS end_week, "
    "CAST(count(*) AS INTEGER) AS weeks, CAST(sum(positives) AS BIGINT) AS positives FROM runs GROUP BY geoRegion, run)"
)

WAVE_REPORT_SQL = (
    f"WITH {WAVES_CTES}, {current_weekly_ctes('h', 'hosp_weekly')}, {current_weekly_ctes('d', 'death_weekly')}, "
    f"a AS (SELECT geoRegion, week, entries FROM h JOIN mondays USING (date) WHERE {_TOTAL}), b AS (SELECT geoRegion, week, entries FROM d JOIN mondays USING (date) WHERE {_TOTAL}) "
    "SELECT waves.*, (SELECT CAST(sum(entries) AS BIGINT) FROM a WHERE a.geoRegion = waves.geoRegion AND week BETWEEN start_week AND end_week) AS admissions, "
    "(SELECT CAST(count(entries) AS INTEGER) FROM a WHERE a.geoRegion = waves.geoRegion AND week BETWEEN start_week AND end_week) AS admission_weeks, "
    "(SELECT CAST(sum(entries) AS BIGINT) FROM b WHERE b.geoRegion = waves.geoRegion AND week BETWEEN start_week AND end_week) AS deaths, "
    "(SELECT CAST(count(entries) AS INTEGER) FROM b WHERE b.geoRegion = waves.geoRegion AND week BETWEEN start_week AND end_week) AS death_weeks FROM waves"
)

DASHBOARD_TOTALS_SQL = (
    f"WITH {current_weekly_ctes('h', 'hosp_weekly')}, {current_weekly_ctes('d', 'death_weekly')}, "
    "s AS (SELECT *, entries AS a, NULL AS b FROM h UNION ALL SELECT *, NULL, entries FROM d), "
    "c AS (SELECT * FROM s WHERE geoRegion != 'all' AND altersklasse != 'all' AND vaccination_status != 'all'), "
    "g AS (SELECT *, unnest(CASE WHEN geoRegion = 'CH' THEN ['CH'] ELSE [geoRegion, 'all'] END) AS g FROM c), "
    "ga AS (SELECT *, unnest([altersklasse, 'all']) AS ag FROM g), gas AS (SELECT *, unnest([vaccination_status, 'all']) AS st FROM ga) "
    "SELECT date, g AS geoRegion, ag AS altersklasse, st AS vaccination_status, CAST(sum(a) AS BIGINT) AS admissions, CAST(sum(b) AS BIGINT) AS deaths, "
    "count(*) FILTER (WHERE entries IS NULL) AS null_rows FROM gas GROUP BY ALL"
)

REPRODUCTION_NUMBERS_SQL = (
    f"WITH {current_tests_ctes('t')}, w AS (SELECT k, pow(k, 3.355) * exp(-0.907 * k) AS w FROM range(1, 15) r(k)), ww AS (SELECT k, w / sum(w) OVER () AS w FROM w), "
    "p AS (SELECT geoRegion, datum, entries_pos AS p FROM t WHERE entries_pos >= 0), "
    "full_days AS (SELECT a.geoRegion, a.datum FROM p a JOIN p b ON a.geoRegion = b.geoRegion AND b.datum BETWEEN a.datum - 20 AND a.datum GROUP BY ALL HAVING count(*) = 21), "
    "e AS (SELECT f.geoRegion, f.datum, sum(p.p * ww.w) AS expected FROM full_days f CROSS JOIN range(0, 7) i(i) CROSS JOIN ww "
    "JOIN p ON p.geoRegion = f.geoRegion AND p.datum = f.datum - CAST(i + k AS INTEGER) GROUP BY ALL), "
    "s AS (SELECT f.geoRegion, f.datum, CAST(sum(p.p) AS BIGINT) AS positives FROM full_days f JOIN p ON p.geoRegion = f.geoRegion AND p.datum BETWEEN f.datum - 6 AND f.datum GROUP BY ALL), "
    f"r AS (SELECT s.*, expected, {div_sql('positives', 'expected')} AS r FROM s JOIN e USING (geoRegion, datum)) "
    "SELECT *, CASE WHEN positives > 0 AND expected > 0 THEN r * exp(-1.96 / sqrt(positives)) END AS r_low, CASE WHEN positives > 0 AND expected > 0 THEN r * exp(1.96 / sqrt(positives)) END AS r_high FROM r"
)


def ward_occupancy_sql(wards: dict[str, tuple[str, str]]) -> str:
    """Weekly occupancy for a list of wards, each with its columns of occupied and of all beds."""
    rows = " UNION ALL ".join(f"SELECT geoRegion, date AS day, '{ward}' AS ward, {occupied} AS o, {beds} AS b FROM c" for ward, (occupied, beds) in wards.items())
    occupancy = round_sql(div_sql("{0}", "{1}") + " * 100.0", 2)
    return (
        f"WITH {current_capacity_ctes('c')}, u AS (SELECT *, {_ISO_WEEK.format('day')} AS date FROM ({rows}) WHERE o IS NOT NULL AND b > 0), "
        "p AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY geoRegion, date, ward ORDER BY o / CAST(b AS DOUBLE) DESC, day) = 1), "
        'g AS (SELECT geoRegion, date, ward, CAST(count(*) AS INTEGER) AS "days", CAST(sum(o) AS BIGINT) AS occupied, CAST(sum(b) AS BIGINT) AS beds FROM u GROUP BY ALL) '
        f"SELECT g.*, {occupancy.format('occupied', 'beds')} AS occupancy, p.day AS peak_day, {occupancy.format('p.o', 'p.b')} AS peak_occupancy FROM g JOIN p USING (geoRegion, date, ward)"
    )
