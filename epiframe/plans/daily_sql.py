"""Reference SQL (DuckDB) for the daily test and capacity analyses and the feed checks."""

from __future__ import annotations

from epiframe.plans.sql_rules import (
    CAPACITY_COLUMNS,
    current_capacity_ctes,
    current_tests_ctes,
    current_weekly_ctes,
    day_week_sql,
    div_sql,
    round_sql,
    strict_sum_sql,
    trim_sql,
    week_text_sql,
)

_CUTOFF = "TIMESTAMPTZ '2022-06-30 00:00:00+00'"

CURRENT_TESTS_SQL = f"WITH {current_tests_ctes('cur')} SELECT * FROM cur"
TESTS_AS_OF_SQL = f"WITH {current_tests_ctes('cur', where='version <= ' + _CUTOFF)} SELECT * FROM cur"
CURRENT_HOSP_SQL = f"WITH {current_weekly_ctes('cur', 'hosp_weekly')} SELECT * FROM cur"
CURRENT_DEATH_SQL = f"WITH {current_weekly_ctes('cur', 'death_weekly')} SELECT * FROM cur"
CURRENT_CAPACITY_SQL = f"WITH {current_capacity_ctes('cur')} SELECT * FROM cur"


def _sum7(x: str, w: str, n: int) -> str:
    return f"CAST(CASE WHEN count({x}) OVER {w} = {n} THEN sum({x}) OVER {w} END AS BIGINT)"


def _trends_ctes(where: str = "") -> str:
    clause = f" WHERE {where}" if where else ""
    return (
        current_tests_ctes("cur")
        + f", r0 AS (SELECT geoRegion, datum, entries AS tests, entries_pos, entries_neg, pos_anteil, pop, "
        f"{_sum7('entries', 'w7', 7)} AS tests_7dsum, {_sum7('entries_pos', 'w7', 7)} AS pos_7dsum, "
        f"{_sum7('entries_neg', 'w7', 7)} AS neg_7dsum, {_sum7('entries_pos', 'w14', 14)} AS pos_14dsum "
        f"FROM cur{clause} "
        f"WINDOW w7 AS (PARTITION BY geoRegion ORDER BY datum ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), "
        f"w14 AS (PARTITION BY geoRegion ORDER BY datum ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))"
        f", r1 AS (SELECT *, {div_sql('pos_7dsum', '7')} AS a7, {div_sql('pos_14dsum', '14')} AS a14, "
        f"{div_sql('pos_7dsum', 'tests_7dsum')} * 100.0 AS share FROM r0)"
        f", trends AS (SELECT geoRegion, datum, {week_text_sql('datum')} AS date, CAST(year(datum) AS INTEGER) AS year, "
        f"{day_week_sql('datum')} AS kw, tests, entries_pos, entries_neg, pos_anteil, {round_sql('share', 1)} AS pos_anteil_7davg, "
        f"pop, tests_7dsum, pos_7dsum, neg_7dsum, {round_sql('a7', 0)} AS pos_7davg, {round_sql('a14', 0)} AS pos_14davg FROM r1)"
    )


TESTING_TRENDS_SQL = f"WITH {_trends_ctes("geoRegion = 'CH'")} SELECT * EXCLUDE (geoRegion) FROM trends"
TESTING_TRENDS_BY_REGION_SQL = f"WITH {_trends_ctes()} SELECT * FROM trends"

CALENDAR_ROLLING_TESTS_SQL = (
    f"WITH {current_tests_ctes('cur')}, c0 AS (SELECT geoRegion, datum, CAST(count(*) OVER w AS INTEGER) AS days_present, "
    f"CAST(CASE WHEN count(entries) OVER w = count(*) OVER w THEN sum(entries) OVER w END AS BIGINT) AS tests_7d, "
    f"CAST(CASE WHEN count(entries_pos) OVER w = count(*) OVER w THEN sum(entries_pos) OVER w END AS BIGINT) AS pos_7d "
    f"FROM cur WINDOW w AS (PARTITION BY geoRegion ORDER BY datum RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)), "
    f"c1 AS (SELECT *, {div_sql('pos_7d', 'tests_7d')} * 100.0 AS x FROM c0) "
    f"SELECT geoRegion, datum, days_present, tests_7d, pos_7d, {round_sql('x', 1)} AS positivity_7d FROM c1"
)

_WEEKLY_TESTS_CTES = (
    f"{current_tests_ctes('cur')}, w0 AS (SELECT geoRegion, CAST(year(datum) AS INTEGER) AS year, "
    f"{day_week_sql('datum')} AS kw, CAST(count(*) AS INTEGER) AS days, {strict_sum_sql('entries')} AS tests, "
    f"{strict_sum_sql('entries_pos')} AS positives, {strict_sum_sql('entries_neg')} AS negatives "
    f"FROM cur GROUP BY ALL), w1 AS (SELECT *, {div_sql('positives', 'tests')} * 100.0 AS x FROM w0), "
    f"weekly AS (SELECT * EXCLUDE (x), {round_sql('x', 2)} AS positivity FROM w1)"
)

WEEKLY_TESTS_BY_REGION_SQL = f"WITH {_WEEKLY_TESTS_CTES} SELECT * FROM weekly"

TOP_POSITIVITY_REGIONS_SQL = (
    f"WITH {_WEEKLY_TESTS_CTES} SELECT year, kw, CAST(row_number() OVER (PARTITION BY year, kw "
    f"ORDER BY positivity DESC, geoRegion ASC) AS INTEGER) AS rank, geoRegion, tests, positivity FROM weekly "
    f"WHERE tests >= 100 AND positivity IS NOT NULL QUALIFY rank <= 10"
)

CANTON_DAILY_TESTS_SQL = (
    f"WITH {current_tests_ctes('cur')}, c0 AS (SELECT canton, datum, count(*) AS districts, "
    f"CAST(sum(entries) AS BIGINT) AS tests, CAST(sum(entries_pos) AS BIGINT) AS positives, "
    f"count(*) FILTER (WHERE entries IS NULL OR entries_pos IS NULL) AS null_rows FROM cur "
    f"WHERE canton IS NOT NULL GROUP BY canton, datum), c1 AS (SELECT *, {div_sql('positives', 'tests')} * 100.0 AS x FROM c0) "
    f"SELECT * EXCLUDE (x), {round_sql('x', 2)} AS positivity FROM c1"
)

MISSING_DAYS_SQL = (
    f"WITH {current_tests_ctes('cur')}, span AS (SELECT geoRegion, min(datum) AS lo, max(datum) AS hi FROM cur "
    f"GROUP BY geoRegion), days AS (SELECT geoRegion, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS datum "
    f"FROM span) SELECT d.geoRegion, d.datum FROM days d ANTI JOIN cur c ON d.geoRegion = c.geoRegion AND d.datum = c.datum"
)

_RAW_TESTS = (
    f"raw AS (SELECT DISTINCT {trim_sql('geoRegion')} AS geoRegion, {trim_sql('canton')} AS canton, datum, entries, "
    f"entries_pos, entries_neg, pos_anteil, pop, timezone('UTC', version) AS version FROM tests_daily), "
    f"keyed AS (SELECT * FROM raw WHERE geoRegion IS NOT NULL AND datum IS NOT NULL)"
)

FEED_FRESHNESS_SQL = (
    f"WITH {_RAW_TESTS}, per_day AS (SELECT geoRegion, datum, max(version) AS mv, count(DISTINCT version) AS nv "
    f"FROM keyed GROUP BY geoRegion, datum) SELECT geoRegion, max(datum) AS last_datum, max(mv) AS last_version, "
    f"count(*) AS rows, count(*) FILTER (WHERE nv > 1) AS revised_days FROM per_day GROUP BY geoRegion"
)

REVISION_REPORT_SQL = (
    f"WITH {_RAW_TESTS}, v AS (SELECT *, min(version) OVER k AS lo, max(version) OVER k AS hi FROM keyed "
    f"WINDOW k AS (PARTITION BY geoRegion, datum)), per_day AS (SELECT geoRegion, datum, count(DISTINCT version) AS versions, "
    f"max(entries) FILTER (WHERE version = lo) AS first_entries, max(entries) FILTER (WHERE version = hi) AS last_entries "
    f"FROM v GROUP BY geoRegion, datum) SELECT geoRegion, datum, versions, first_entries, last_entries, "
    f"last_entries - first_entries AS change FROM per_day WHERE versions >= 2"
)

_KEPT_CAPACITY = [c for i, c in enumerate(CAPACITY_COLUMNS, start=1) if not (13 <= i <= 31 or 42 <= i <= 45)]


def _capacity(where: str = "") -> str:
    measures = ", ".join(c for c in _KEPT_CAPACITY if c not in ("date", "geoRegion"))
    clause = f" WHERE {where}" if where else ""
    return (
        f"WITH {current_capacity_ctes('cur')} SELECT date AS datum, {week_text_sql('date')} AS date, "
        f"CAST(year(date) AS INTEGER) AS year, {day_week_sql('date')} AS kw, geoRegion, {measures} FROM cur{clause}"
    )


CAPACITY_SERIES_SQL = _capacity("geoRegion = 'CH'")
CAPACITY_SERIES_BY_REGION_SQL = _capacity()

TESTS_VALIDATION_SQL = (
    f"WITH {current_tests_ctes('cur')} "
    "SELECT geoRegion, datum, 'null_count' AS rule FROM cur WHERE entries IS NULL OR entries_pos IS NULL OR entries_neg IS NULL "
    "UNION ALL SELECT geoRegion, datum, 'negative' FROM cur WHERE coalesce(entries < 0, false) OR coalesce(entries_pos < 0, false) "
    "OR coalesce(entries_neg < 0, false) "
    "UNION ALL SELECT geoRegion, datum, 'sum_mismatch' FROM cur WHERE entries IS NOT NULL AND entries_pos IS NOT NULL "
    "AND entries_neg IS NOT NULL AND entries_pos + entries_neg <> entries "
    "UNION ALL SELECT geoRegion, datum, 'share_mismatch' FROM cur WHERE entries > 0 AND entries_pos IS NOT NULL "
    "AND pos_anteil IS NOT NULL AND abs(pos_anteil - CAST(entries_pos AS DOUBLE) * 100.0 / CAST(entries AS DOUBLE)) > 0.01"
)

WEEKLY_VALIDATION_SQL = (
    f"WITH {current_weekly_ctes('cur', 'hosp_weekly')} "
    "SELECT geoRegion, date, altersklasse, vaccination_status, 'bad_week' AS rule FROM cur "
    "WHERE (date % 100) NOT BETWEEN 1 AND 53 OR date < 200001 OR date > 209953 "
    "UNION ALL SELECT geoRegion, date, altersklasse, vaccination_status, 'null_value' FROM cur "
    "WHERE entries IS NULL OR (pop IS NULL AND (altersklasse IS NULL OR altersklasse <> 'Unbekannt')) "
    "OR (inz_entries IS NULL AND coalesce(pop > 0, false)) "
    "UNION ALL SELECT geoRegion, date, altersklasse, vaccination_status, 'negative' FROM cur "
    "WHERE coalesce(entries < 0, false) OR coalesce(sumTotal < 0, false) OR coalesce(pop < 0, false) "
    "UNION ALL SELECT geoRegion, date, altersklasse, vaccination_status, 'incidence_mismatch' FROM cur "
    "WHERE pop > 0 AND entries IS NOT NULL AND inz_entries IS NOT NULL "
    "AND abs(inz_entries - CAST(entries AS DOUBLE) * 100000.0 / CAST(pop AS DOUBLE)) > 0.01"
)

TOTAL_ROWS_CONSISTENCY_SQL = (
    f"WITH {current_weekly_ctes('cur', 'hosp_weekly')}, "
    "age_parts AS (SELECT geoRegion, date, vaccination_status, count(*) AS n, count(entries) AS nv, sum(entries) AS s "
    "FROM cur WHERE altersklasse IS NOT NULL AND altersklasse <> 'all' GROUP BY geoRegion, date, vaccination_status), "
    "status_parts AS (SELECT geoRegion, date, altersklasse, count(*) AS n, count(entries) AS nv, sum(entries) AS s "
    "FROM cur WHERE vaccination_status IS NOT NULL AND vaccination_status <> 'all' GROUP BY geoRegion, date, altersklasse), "
    "totals AS (SELECT *, CASE WHEN altersklasse = 'all' THEN 'age' ELSE 'status' END AS kind FROM cur "
    "WHERE altersklasse = 'all' OR vaccination_status = 'all'), "
    "checked AS (SELECT t.geoRegion, t.date, t.altersklasse, t.vaccination_status, t.kind, t.entries, "
    "CAST(CASE WHEN t.kind = 'age' THEN (CASE WHEN a.n > 0 AND a.n = a.nv THEN a.s END) "
    "ELSE (CASE WHEN s.n > 0 AND s.n = s.nv THEN s.s END) END AS BIGINT) AS parts_entries FROM totals t "
    "LEFT JOIN age_parts a ON a.geoRegion = t.geoRegion AND a.date = t.date "
    "AND a.vaccination_status IS NOT DISTINCT FROM t.vaccination_status "
    "LEFT JOIN status_parts s ON s.geoRegion = t.geoRegion AND s.date = t.date "
    "AND s.altersklasse IS NOT DISTINCT FROM t.altersklasse) "
    "SELECT *, entries = parts_entries AS matches FROM checked"
)

RUNNING_TOTAL_CHECK_SQL = (
    f"WITH {current_weekly_ctes('cur', 'hosp_weekly')}, r AS (SELECT geoRegion, date, altersklasse, vaccination_status, "
    "sumTotal, CAST(CASE WHEN count(entries) OVER w = count(*) OVER w THEN sum(entries) OVER w END AS BIGINT) AS expected "
    "FROM cur WINDOW w AS (PARTITION BY geoRegion, altersklasse, vaccination_status ORDER BY date "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) SELECT *, sumTotal = expected AS matches FROM r"
)

CANTON_WEEKLY_INCIDENCE_SQL = (
    f"WITH {current_tests_ctes('cur')}, d AS (SELECT canton, CAST(year(datum) AS INTEGER) AS year, "
    f"{day_week_sql('datum')} AS kw, geoRegion, sum(entries_pos) AS positives, "
    f"count(*) FILTER (WHERE entries_pos IS NULL) AS null_rows, max(pop) AS pop FROM cur "
    f"WHERE canton IS NOT NULL GROUP BY ALL), w AS (SELECT canton, year, kw, count(*) AS districts, "
    f"CAST(sum(positives) AS BIGINT) AS positives, CAST(sum(null_rows) AS BIGINT) AS null_rows, "
    f"CAST(sum(pop) AS BIGINT) AS population FROM d GROUP BY canton, year, kw), "
    f"x AS (SELECT *, {div_sql('positives', 'population')} * 100000.0 AS r FROM w) "
    f"SELECT * EXCLUDE (r), {round_sql('r', 2)} AS incidence FROM x"
)

# Trailing seven days by self-join: each capacity row with its region's rows of
# the six days before and the day itself.
_MEASURES = CAPACITY_COLUMNS[2:]
CAPACITY_ROLLING_MEANS_SQL = (
    f"WITH {current_capacity_ctes('cur')} SELECT p.geoRegion, p.date, CAST(count(*) AS INTEGER) AS days_present, "
    + ", ".join(
        f"CASE WHEN count(q.{m}) = 7 THEN CAST(sum(q.{m}) AS DOUBLE) / 7.0 END AS {m}_7davg" for m in _MEASURES
    )
    + " FROM cur p JOIN cur q ON q.geoRegion = p.geoRegion AND q.date BETWEEN p.date - 6 AND p.date "
    "GROUP BY p.geoRegion, p.date"
)

# Trailing seven days per canton by self-join of the canton day totals.
CANTON_ROLLING_TESTS_SQL = (
    f"WITH {current_tests_ctes('cur')}, c0 AS (SELECT canton, datum, count(*) AS districts, "
    f"sum(entries) AS tests, sum(entries_pos) AS positives, "
    f"count(*) FILTER (WHERE entries IS NULL OR entries_pos IS NULL) AS null_rows "
    f"FROM cur WHERE canton IS NOT NULL GROUP BY canton, datum), "
    f"d0 AS (SELECT p.canton, p.datum, q.geoRegion, max(q.pop) AS pop FROM c0 p JOIN cur q "
    f"ON q.canton = p.canton AND q.datum BETWEEN p.datum - 6 AND p.datum GROUP BY ALL), "
    f"d1 AS (SELECT canton, datum, sum(pop) AS population FROM d0 GROUP BY ALL), "
    f"c1 AS (SELECT p.canton, p.datum, CAST(count(*) AS INTEGER) AS days_present, p.districts, "
    f"CAST(CASE WHEN count(q.tests) = count(*) THEN sum(q.tests) END AS BIGINT) AS tests_7d, "
    f"CAST(CASE WHEN count(q.positives) = count(*) THEN sum(q.positives) END AS BIGINT) AS pos_7d, "
    f"CAST(sum(q.null_rows) AS BIGINT) AS null_rows_7d, CAST(any_value(d1.population) AS BIGINT) AS population "
    f"FROM c0 p JOIN c0 q ON q.canton = p.canton AND q.datum BETWEEN p.datum - 6 AND p.datum "
    f"JOIN d1 ON d1.canton = p.canton AND d1.datum = p.datum "
    f"GROUP BY p.canton, p.datum, p.districts), "
    f"c2 AS (SELECT *, {div_sql('pos_7d', 'tests_7d')} * 100.0 AS x, "
    f"{div_sql('pos_7d', 'population')} * 100000.0 AS y FROM c1) "
    f"SELECT * EXCLUDE (x, y), {round_sql('x', 2)} AS positivity_7d, {round_sql('y', 2)} AS incidence_7d FROM c2"
)
