"""Daily laboratory test series: trailing totals, weekly roll-ups, canton sums,
gaps, freshness, revisions and approximate summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.calendar import day_week, week_key_text
from epiframe.functions.numeric import ieee_divide, round_half_even, strict_sum
from epiframe.functions.text import trim_to_null
from epiframe.operators.current import TESTS_TEXT, normalise_text
from epiframe.operators.rolling import day_frame, full_frame_sum, row_frame

NATIONAL = "CH"

TRENDS_COLUMNS = (
    "datum", "date", "year", "kw", "tests", "entries_pos", "entries_neg", "pos_anteil",
    "pos_anteil_7davg", "pop", "tests_7dsum", "pos_7dsum", "neg_7dsum", "pos_7davg", "pos_14davg",
)


def with_calendar_keys(df: DataFrame, day: str = "datum") -> DataFrame:
    """Add ``year``, ``kw`` (blocks of seven days from 1 January) and the text key ``date``."""
    keyed = df.withColumns({"year": F.year(day), "kw": day_week(day)})
    return keyed.withColumn("date", week_key_text("year", "kw"))


def rolling_trends(current: DataFrame, short: int = 7, long: int = 14) -> DataFrame:
    """Trailing ``short``- and ``long``-row totals, averages and positivity per region."""
    w_short = row_frame(["geoRegion"], "datum", short)
    w_long = row_frame(["geoRegion"], "datum", long)
    rolled = current.withColumnRenamed("entries", "tests").withColumns(
        {
            "tests_7dsum": full_frame_sum("tests", w_short, short),
            "pos_7dsum": full_frame_sum("entries_pos", w_short, short),
            "neg_7dsum": full_frame_sum("entries_neg", w_short, short),
            "_pos_long": full_frame_sum("entries_pos", w_long, long),
        }
    )
    rolled = rolled.withColumns(
        {
            "pos_7davg": round_half_even(ieee_divide("pos_7dsum", F.lit(float(short))), 0),
            "pos_14davg": round_half_even(ieee_divide("_pos_long", F.lit(float(long))), 0),
            "pos_anteil_7davg": round_half_even(
                ieee_divide("pos_7dsum", "tests_7dsum") * F.lit(100.0), 1
            ),
        }
    )
    return with_calendar_keys(rolled)


def testing_trends(current: DataFrame, region: str = NATIONAL) -> DataFrame:
    """One region's daily series (the national one by default) with trailing windows."""
    return rolling_trends(current.where(F.col("geoRegion") == region)).select(*TRENDS_COLUMNS)


def testing_trends_by_region(current: DataFrame) -> DataFrame:
    """Every region's daily series with trailing windows; frames never cross regions."""
    return rolling_trends(current).select("geoRegion", *TRENDS_COLUMNS)


def calendar_rolling_tests(current: DataFrame, days: int = 7) -> DataFrame:
    """Trailing totals over calendar days, so a reporting gap shrinks the window."""
    frame = day_frame(["geoRegion"], "datum", days)
    rolled = current.select(
        "geoRegion",
        "datum",
        F.count(F.lit(1)).over(frame).cast("int").alias("days_present"),
        strict_sum("entries", frame).alias("tests_7d"),
        strict_sum("entries_pos", frame).alias("pos_7d"),
    )
    return rolled.withColumn(
        "positivity_7d", round_half_even(ieee_divide("pos_7d", "tests_7d") * F.lit(100.0), 1)
    )


def weekly_tests_by_region(current: DataFrame) -> DataFrame:
    """Daily tests rolled up to the daily series' week numbering, per region."""
    weekly = (
        current.withColumns({"year": F.year("datum"), "kw": day_week("datum")})
        .groupBy("geoRegion", "year", "kw")
        .agg(
            F.count(F.lit(1)).cast("int").alias("days"),
            strict_sum("entries").alias("tests"),
            strict_sum("entries_pos").alias("positives"),
            strict_sum("entries_neg").alias("negatives"),
        )
    )
    return weekly.withColumn(
        "positivity", round_half_even(ieee_divide("positives", "tests") * F.lit(100.0), 2)
    )


def canton_daily_tests(current: DataFrame) -> DataFrame:
    """Daily totals per canton over its districts; the aggregate combines map-side,
    so a canton holding a large share of districts does not load one task."""
    daily = (
        current.withColumn("canton", trim_to_null("canton"))
        .where(F.col("canton").isNotNull())
        .groupBy("canton", "datum")
        .agg(
            F.count(F.lit(1)).alias("districts"),
            F.sum("entries").alias("tests"),
            F.sum("entries_pos").alias("positives"),
            F.count(
                F.when(F.col("entries").isNull() | F.col("entries_pos").isNull(), F.lit(1))
            ).alias("null_rows"),
        )
    )
    return daily.withColumn(
        "positivity", round_half_even(ieee_divide("positives", "tests") * F.lit(100.0), 2)
    )


def missing_days(current: DataFrame) -> DataFrame:
    """Days strictly between a region's first and last day that have no row.

    Each day is compared with the region's previous day; only the gaps are
    expanded, so nothing is generated for regions without gaps.
    """
    by_day = Window.partitionBy("geoRegion").orderBy("datum")
    gaps = (
        current.select("geoRegion", "datum")
        .withColumn("_previous", F.lag("datum").over(by_day))
        .where(F.date_diff("datum", "_previous") > 1)
    )
    return gaps.select(
        "geoRegion",
        F.explode(
            F.sequence(F.date_add("_previous", 1), F.date_sub("datum", 1), F.expr("INTERVAL 1 DAY"))
        ).alias("datum"),
    )


def _trimmed_keyed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("geoRegion", trim_to_null("geoRegion")).where(
        F.col("geoRegion").isNotNull() & F.col("datum").isNotNull()
    )


def feed_freshness(raw: DataFrame) -> DataFrame:
    """Per region: latest day, latest publication, days reported, days republished."""
    per_day = _trimmed_keyed(raw).groupBy("geoRegion", "datum").agg(
        F.max("version").alias("last_version"),
        F.count_distinct("version").alias("versions"),
    )
    return per_day.groupBy("geoRegion").agg(
        F.max("datum").alias("last_datum"),
        F.max("last_version").alias("last_version"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("versions") > 1, F.lit(1))).alias("revised_days"),
    )


def revision_report(raw: DataFrame) -> DataFrame:
    """Per region and day published more than once: versions and how far the count moved.

    The first and last counts come from the least and greatest version; among
    differing rows at one version the greatest non-NULL count is taken.
    """
    entries = F.col("entries")
    missing = F.when(entries.isNull(), F.lit(1)).otherwise(F.lit(0))
    per_day = _trimmed_keyed(raw).groupBy("geoRegion", "datum").agg(
        F.count_distinct("version").alias("versions"),
        F.min(F.struct(F.col("version"), missing.alias("m"), (-entries).alias("neg"), entries.alias("e"))).alias("_first"),
        F.max(F.struct(F.col("version"), entries.alias("e"))).alias("_last"),
    )
    return per_day.where(F.col("versions") >= 2).select(
        "geoRegion",
        "datum",
        "versions",
        F.col("_first.e").alias("first_entries"),
        F.col("_last.e").alias("last_entries"),
        (F.col("_last.e") - F.col("_first.e")).alias("change"),
    )


def positivity_quantiles(weekly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per week, approximate median and 90th percentile of regional positivity.

    ``percentile_approx`` keeps a mergeable sketch per partition, so a week with
    many regions never gathers its values in one place. The rank error is at
    most ``1 / accuracy`` of the regions.
    """
    finite = weekly.where(
        F.col("positivity").isNotNull()
        & ~F.isnan("positivity")
        & (F.abs("positivity") != F.lit(float("inf")))
    )
    return (
        finite.groupBy("year", "kw")
        .agg(
            F.count(F.lit(1)).alias("regions"),
            F.percentile_approx("positivity", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("year", "kw", "regions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def reporting_regions(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per day, the approximate number of distinct reporting regions (HyperLogLog++)."""
    return (
        _trimmed_keyed(raw)
        .groupBy("datum")
        .agg(F.approx_count_distinct("geoRegion", relative_error).alias("regions"))
    )


def top_positivity_regions(
    weekly: DataFrame, k: int = 10, min_tests: int = 100, buckets: int = 64
) -> DataFrame:
    """Per week, the ``k`` eligible regions with the highest positivity.

    Two rounds: each (week, region bucket) keeps its own top ``k``, then each
    week ranks at most ``buckets * k`` candidates. No task ever sorts all
    regions of a week. Ties go to the smaller region code.
    """
    order: list[Column] = [F.col("positivity").desc(), F.col("geoRegion").asc()]
    eligible = weekly.where((F.col("tests") >= min_tests) & F.col("positivity").isNotNull())
    bucketed = eligible.withColumn("_bucket", F.pmod(F.hash("geoRegion"), F.lit(buckets)))
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("year", "kw", "_bucket").orderBy(*order))
    ).where(F.col("_local") <= k)
    ranked = local.withColumn(
        "rank", F.row_number().over(Window.partitionBy("year", "kw").orderBy(*order))
    ).where(F.col("rank") <= k)
    return ranked.select("year", "kw", "rank", "geoRegion", "tests", "positivity")


def canton_weekly_incidence(current: DataFrame) -> DataFrame:
    """Weekly positive tests per 100,000 residents per canton.

    Residents are the sum over the canton's districts of each district's
    largest published population in that week. Positives skip NULL terms and
    ``null_rows`` counts the district days without a positive count. Both
    aggregates combine map-side, so a large canton does not load one task.
    """
    weekly_district = (
        current.withColumn("canton", trim_to_null("canton"))
        .where(F.col("canton").isNotNull())
        .withColumns({"year": F.year("datum"), "kw": day_week("datum")})
        .groupBy("canton", "year", "kw", "geoRegion")
        .agg(
            F.sum("entries_pos").alias("positives"),
            F.count(F.when(F.col("entries_pos").isNull(), F.lit(1))).alias("null_rows"),
            F.max("pop").alias("pop"),
        )
    )
    weekly = weekly_district.groupBy("canton", "year", "kw").agg(
        F.count(F.lit(1)).alias("districts"),
        F.sum("positives").alias("positives"),
        F.sum("null_rows").alias("null_rows"),
        F.sum("pop").alias("population"),
    )
    return weekly.withColumn(
        "incidence",
        round_half_even(ieee_divide("positives", "population") * F.lit(100000.0), 2),
    )


def canton_rolling_tests(current: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day tests, positivity and incidence per canton.

    Each canton day first sums its districts (NULL terms skipped and counted
    in ``null_rows``, as in the canton daily totals). The frame then covers the
    row's day and the ``days - 1`` calendar days before it: ``tests_7d`` and
    ``pos_7d`` are NULL if a day in the frame has no total, ``null_rows_7d``
    adds up the skipped district rows, and ``population``, which the incidence
    divides by, adds up each district's greatest one in the frame, so a
    district that misses a day still counts.

    Plan: one window per district, sorted once, finds its greatest population in each
    frame; only days that a district missed get a row of their own. The canton sums
    combine map-side, so a canton holding a large share of the districts does not
    load one task; the last window then runs on one row per canton and day,
    bounded by the calendar.
    """
    districts = current.withColumn("canton", trim_to_null("canton")).where(F.col("canton").isNotNull())
    district = ["canton", "geoRegion"]
    by_day = Window.partitionBy(*district).orderBy(F.unix_date("datum"))
    # The row's day and the missing days after it whose frame reaches back to it.
    until_next = F.least(F.coalesce(F.datediff(F.lead("datum").over(by_day), "datum"), F.lit(days)), F.lit(days))
    # On each of these days, the frame's rows end with this one.
    greatest = F.array(*(F.max("pop").over(by_day.rangeBetween(later + 1 - days, 0)) for later in range(days)))
    daily = (
        districts.select(*district, "datum", "entries", "entries_pos", until_next.alias("span"), greatest.alias("greatest"))
        .select("canton", "datum", "entries", "entries_pos", F.posexplode(F.slice("greatest", 1, F.col("span"))).alias("later", "pop"))
        .withColumn("datum", F.date_add("datum", F.col("later")))
    )
    own = F.col("later") == 0
    missing = own & (F.col("entries").isNull() | F.col("entries_pos").isNull())
    totals = (
        daily.groupBy("canton", "datum")
        .agg(
            F.count(F.when(own, F.lit(1))).alias("districts"),
            F.sum(F.when(own, F.col("entries"))).alias("tests"),
            F.sum(F.when(own, F.col("entries_pos"))).alias("positives"),
            F.count(F.when(missing, F.lit(1))).alias("null_rows"),
            F.sum("pop").alias("population"),
        )
        .where("districts > 0")
    )
    frame = day_frame(["canton"], "datum", days)
    rolled = totals.select(
        "canton",
        "datum",
        F.count(F.lit(1)).over(frame).cast("int").alias("days_present"),
        "districts",
        strict_sum("tests", frame).alias("tests_7d"),
        strict_sum("positives", frame).alias("pos_7d"),
        F.sum("null_rows").over(frame).alias("null_rows_7d"),
        "population",
    )
    return rolled.withColumns(
        {
            "positivity_7d": round_half_even(ieee_divide("pos_7d", "tests_7d") * F.lit(100.0), 2),
            "incidence_7d": round_half_even(
                ieee_divide("pos_7d", "population") * F.lit(100000.0), 2
            ),
        }
    )


def revision_history(raw: DataFrame) -> DataFrame:
    """Every published state of the daily test table, with the time from which and until which it held.

    A state ends with the next version of its region and day. A version that
    holds differing rows gives no state but ends the one before it.
    """
    keys = ["geoRegion", "datum", "version"]
    rows = normalise_text(raw, TESTS_TEXT).where("geoRegion is not null and datum is not null")
    values = F.struct(*(c for c in rows.columns if c not in keys))
    states = rows.groupBy(*keys).agg(F.min(values).alias("low"), F.max(values).alias("high"))
    # A region's day has one row per version here.
    following = Window.partitionBy("geoRegion", "datum").orderBy("version")
    dated = states.withColumn("valid_to", F.lead("version").over(following)).where("low = high")
    return dated.select(
        "geoRegion", "low.canton", "datum", "low.entries", "low.entries_pos", "low.entries_neg", "low.pos_anteil", "low.pop",
        F.col("version").alias("valid_from"), "valid_to",
    )
