"""SQL text for the rules of :mod:`epiframe.functions`, for the reference queries.

The reference queries restate each analysis in DuckDB SQL, in join form, so
tests can compare the Spark plans (windows and conditional aggregates) with an
independent formulation over the same Parquet files, registered as views under
their feed names. These helpers emit the shared pieces: trimming, NULL-strict
sums, exact half-even rounding, week keys and the current-row rule.
"""

from __future__ import annotations

from collections.abc import Sequence


# Space, tab, line feed, carriage return, form feed and vertical tab.
WHITE_SPACE_SQL = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def trim_sql(x: str) -> str:
    """Trim surrounding white space; empty text becomes NULL."""
    t = f"trim({x}, {WHITE_SPACE_SQL})"
    return f"(CASE WHEN {t} = '' THEN NULL ELSE {t} END)"


def strict_sum_sql(x: str) -> str:
    """Sum that is NULL when any term is NULL, as BIGINT."""
    return f"CAST(CASE WHEN count({x}) = count(*) THEN sum({x}) END AS BIGINT)"


def div_sql(a: str, b: str) -> str:
    """IEEE division in doubles (DuckDB already gives Inf and NaN)."""
    return f"(CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE))"


def round_sql(x: str, digits: int) -> str:
    """Half-even rounding on the double's exact value (same steps as the Spark column)."""
    p = f"{float(10**digits)!r}"
    y = f"(({x}) * {p})"
    s = f"(({x}) * 134217729.0)"
    hi = f"({s} - ({s} - ({x})))"
    lo_part = f"(({x}) - {hi})"
    err = f"(({hi} * {p} - {y}) + {lo_part} * {p})"
    low = f"floor({y})"
    frac = f"({y} - {low})"
    odd = f"(abs(fmod({low}, 2.0)) = 1.0)"
    up = f"({frac} > 0.5 OR ({frac} = 0.5 AND ({err} > 0 OR ({err} = 0 AND {odd}))))"
    return (
        f"(CASE WHEN ({x}) IS NULL OR isnan({x}) OR abs({y}) >= 4503599627370496.0 THEN ({x}) "
        f"ELSE (({low} + CASE WHEN {up} THEN 1.0 ELSE 0.0 END) / {p}) + 0.0 END)"
    )


def week_year_sql(x: str) -> str:
    return f"TRY_CAST(left(CAST({x} AS VARCHAR), 4) AS INTEGER)"


def week_number_sql(x: str) -> str:
    return f"TRY_CAST(right(CAST({x} AS VARCHAR), 2) AS INTEGER)"


def day_week_sql(x: str) -> str:
    return f"CAST(floor((dayofyear({x}) - 1) / 7) + 1 AS INTEGER)"


def week_text_sql(x: str) -> str:
    return f"(CAST(year({x}) AS VARCHAR) || lpad(CAST({day_week_sql(x)} AS VARCHAR), 2, '0'))"


def trimmed_sql(table: str, columns: Sequence[str], text: Sequence[str], where: str = "") -> str:
    """SELECT of a feed with text trimmed and ``version`` as a UTC timestamp."""
    cols = []
    for c in columns:
        if c in text:
            cols.append(f"{trim_sql(c)} AS {c}")
        elif c == "version":
            cols.append("timezone('UTC', version) AS version")
        else:
            cols.append(c)
    clause = f" WHERE {where}" if where else ""
    return f"SELECT {', '.join(cols)} FROM {table}{clause}"


def current_ctes(
    name: str,
    table: str,
    columns: Sequence[str],
    key: Sequence[str],
    required: Sequence[str],
    text: Sequence[str],
    versioned: bool = True,
    where: str = "",
) -> str:
    """CTEs ending in ``name``: the latest row per key, conflicting keys left out."""
    k = ", ".join(key)
    filled = " AND ".join(f"{c} IS NOT NULL" for c in required)
    if versioned:
        top = (
            f"SELECT DISTINCT * FROM {name}_k "
            f"QUALIFY version = max(version) OVER (PARTITION BY {k})"
        )
    else:
        top = f"SELECT DISTINCT * FROM {name}_k"
    return (
        f"{name}_t AS ({trimmed_sql(table, columns, text, where)}), "
        f"{name}_k AS (SELECT * FROM {name}_t WHERE {filled}), "
        f"{name}_top AS ({top}), "
        f"{name} AS (SELECT * FROM {name}_top QUALIFY count(*) OVER (PARTITION BY {k}) = 1)"
    )


WEEKLY_COLUMNS = (
    "date", "geoRegion", "altersklasse", "vaccination_status",
    "entries", "sumTotal", "pop", "inz_entries", "version",
)
WEEKLY_KEY = ("geoRegion", "date", "altersklasse", "vaccination_status")
WEEKLY_TEXT = ("geoRegion", "altersklasse", "vaccination_status")

TESTS_COLUMNS = (
    "geoRegion", "canton", "datum", "entries", "entries_pos", "entries_neg",
    "pos_anteil", "pop", "version",
)
TESTS_KEY = ("geoRegion", "datum")
TESTS_TEXT = ("geoRegion", "canton")

CAPACITY_COLUMNS = ("date", "geoRegion") + tuple(f"m{i:02d}" for i in range(3, 46))


def current_weekly_ctes(name: str, table: str, where: str = "") -> str:
    return current_ctes(
        name, table, WEEKLY_COLUMNS, WEEKLY_KEY, ("geoRegion", "date"), WEEKLY_TEXT, where=where
    )


def current_tests_ctes(name: str, where: str = "") -> str:
    return current_ctes(
        name, "tests_daily", TESTS_COLUMNS, TESTS_KEY, TESTS_KEY, TESTS_TEXT, where=where
    )


def current_capacity_ctes(name: str) -> str:
    return current_ctes(
        name, "capacity_daily", CAPACITY_COLUMNS, ("geoRegion", "date"),
        ("geoRegion", "date"), ("geoRegion",), versioned=False,
    )
