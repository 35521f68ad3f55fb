"""The weekly situation of each region, and forecasts of its hospital admissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.numeric import ieee_divide, round_half_even
from epiframe.functions.text import label_two_ways
from epiframe.operators.columns import drop_checked, relocate
from epiframe.operators.joins import left_join_natural
from epiframe.plans.daily import NATIONAL

MEASURES = ("entries", "entries_pos", "tests_known", "positives_known", "admissions", "deaths")


def iso_week_key(day: Column) -> Column:
    """The ISO week of a day as YYYYWW."""
    return (F.extract(F.lit("YEAROFWEEK"), day) * 100 + F.weekofyear(day)).cast("int")


def weekly_totals(weekly: DataFrame, name: str) -> DataFrame:
    """The feed's own totals over all ages and statuses, one row per region and week."""
    total = (F.col("altersklasse") == "all") & (F.col("vaccination_status") == "all")
    return weekly.where(total).select("geoRegion", "date", F.col("entries").alias(name))


def weekly_situation(tests: DataFrame, hosp: DataFrame, deaths: DataFrame) -> DataFrame:
    """Tests, admissions and deaths per region and ISO week, from current rows of the three feeds.

    A week has a row if any feed has one. Sums skip NULL counts; positivity uses
    only the days with both counts. The canton is that of the region's latest test
    day naming one. The feeds are stacked and summed by one aggregate, combined
    before its shuffle, instead of being joined.
    """
    both = F.col("entries").isNotNull() & F.col("entries_pos").isNotNull()
    days = tests.select(
        "geoRegion", iso_week_key(F.col("datum")).alias("date"), F.lit(1).alias("days"), "entries", "entries_pos",
        F.when(both, F.col("entries")).alias("tests_known"), F.when(both, F.col("entries_pos")).alias("positives_known"),
    )
    stacked = days.unionByName(weekly_totals(hosp, "admissions"), True).unionByName(weekly_totals(deaths, "deaths"), True)
    weeks = stacked.groupBy("geoRegion", "date").agg(
        F.count("days").cast("int").alias("days"), *[F.sum(c).alias(c) for c in MEASURES]
    )
    cantons = tests.where("canton is not null").groupBy("geoRegion").agg(F.max_by("canton", "datum").alias("canton"))
    report = (
        left_join_natural(weeks, cantons)
        .withColumnsRenamed({"entries": "tests", "entries_pos": "positives"})
        .withColumns({
            "level": label_two_ways(F.col("geoRegion") == NATIONAL, "national", "regional"),
            "positivity": round_half_even(ieee_divide("positives_known", "tests_known") * F.lit(100.0), 2),
        })
    )
    report = relocate(relocate(report, ["canton", "level"], "date"), ["positivity"], "positives")
    return drop_checked(report, ["tests_known", "positives_known"])


def iso_monday(week: Column) -> Column:
    """The Monday of a YYYYWW week as days since 1970; NULL if that ISO year has no such week."""
    fourth = F.make_date((week / 100).cast("int"), F.lit(1), F.lit(4))
    monday = F.date_add(F.date_trunc("week", fourth).cast("date"), ((week % 100 - 1) * 7).cast("int"))
    return F.when(iso_week_key(monday) == week, F.unix_date(monday))


def admission_forecast(situation: DataFrame, horizons: int = 4, damping: float = 0.7) -> DataFrame:
    """Admissions expected one to four weeks after every past week with a count, beside what came.

    A damped trend: the origin's count carried on at the region's recent weekly growth
    (the last two weeks against the two before, at most doubled or halved), of which each
    further week keeps the share ``damping`` of the week before. Without counts to measure
    growth by, the count stays as it is. Nothing later than the origin enters. Rows whose
    date is no ISO week are left out.

    One window per region; a region has one row per week.
    """
    region = Window.partitionBy("geoRegion").orderBy("_day")
    latest, before = (F.avg("admissions").over(region.rangeBetween(*days)) for days in ((-7, 0), (-21, -14)))
    two_weeks = F.least(F.greatest(F.try_divide(latest, before), F.lit(0.5)), F.lit(2.0))
    ahead = F.array(*[
        F.struct(
            F.lit(h).alias("horizon"),
            F.lit(sum(damping**k for k in range(1, h + 1))).alias("_weeks"),
            F.max("admissions").over(region.rangeBetween(7 * h, 7 * h)).alias("actual"),
        )
        for h in range(1, horizons + 1)
    ])
    known = situation.where("admissions is not null").withColumn("_day", iso_monday(F.col("date"))).where("_day is not null")
    grown = known.select(
        "geoRegion", F.col("date").alias("origin"), "_day", "admissions",
        F.when(before > 0, F.sqrt(two_weeks)).otherwise(1.0).alias("_growth"), ahead.alias("_ahead"),
    )
    return grown.select("*", F.inline("_ahead")).select(
        "geoRegion", "origin", "horizon",
        iso_week_key(F.date_from_unix_date((F.col("_day") + 7 * F.col("horizon")).cast("int"))).alias("target"),
        (F.greatest("admissions", F.lit(0)) * F.pow("_growth", "_weeks")).alias("forecast"), "actual",
    )
