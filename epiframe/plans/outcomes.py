"""Admissions and deaths beside the tests: as known at publication, per wave, at every level, and by delay."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.current import HOSP_KEY, HOSP_TEXT, latest_rows, normalise_text
from epiframe.plans.daily import NATIONAL, revision_history
from epiframe.plans.situation import iso_monday, iso_week_key, weekly_totals

#: Value under which a total over all regions, ages or statuses is found.
ALL = "all"
LEVELS = ("geoRegion", "altersklasse", "vaccination_status")


def admissions_with_known_tests(hosp: DataFrame, tests: DataFrame) -> DataFrame:
    """Every published weekly admission total beside the week's test counts as they stood at that moment.

    Takes the raw feeds. Each published state of a test day adds its counts when it
    becomes valid and takes them back when the next one does. Stacked with the
    publications, a running sum over a region's week therefore gives what was known
    at each of them, with a single window and no join on a range of times. A version
    of an admission total that holds differing rows is left out.
    """
    totals = normalise_text(hosp, HOSP_TEXT).where((F.col("altersklasse") == ALL) & (F.col("vaccination_status") == ALL))
    published, _ = latest_rows(totals, ("geoRegion", "date", "version"), ("geoRegion", "date"), version=None)
    turns = F.inline(F.array(
        F.struct(F.col("valid_from").alias("version"), F.lit(1).alias("sign")), F.struct(F.col("valid_to").alias("version"), F.lit(-1).alias("sign")),
    ))
    changes = revision_history(tests).select("geoRegion", iso_week_key(F.col("datum")).alias("date"), "entries", "entries_pos", turns)
    stacked = (
        published.select("geoRegion", "date", "version", F.col("entries").alias("admissions"), F.lit(True).alias("published"))
        .unionByName(changes.where("version is not null"), allowMissingColumns=True)
    )
    # Rows of the same moment are in each other's frames.
    known = Window.partitionBy("geoRegion", "date").orderBy("version")

    def total(column: str):
        values = F.sum(F.when(F.col(column).isNotNull(), F.col("sign"))).over(known)
        return F.when(values > 0, F.sum(F.col(column) * F.col("sign")).over(known))

    rows = stacked.withColumns({"days": F.coalesce(F.sum("sign").over(known), F.lit(0)).cast("int"), "tests": total("entries"), "positives": total("entries_pos")})
    return rows.where("published").select("geoRegion", "date", "version", "admissions", "days", "tests", "positives")


def wave_report(waves: DataFrame, hosp: DataFrame, deaths: DataFrame) -> DataFrame:
    """Admissions and deaths that fell into each epidemic wave, from current weekly rows.

    A wave is spread over its weeks, so that weekly totals join by region and week
    instead of by a range. ``admission_weeks`` and ``death_weeks`` tell how many of
    the wave's weeks have a count.
    """
    weekly = weekly_totals(hosp, "admissions").unionByName(weekly_totals(deaths, "deaths"), allowMissingColumns=True)
    totals = (
        weekly.withColumn("week", F.date_from_unix_date(iso_monday(F.col("date"))))
        .where("week is not null")
        .groupBy("geoRegion", "week")
        .agg(F.sum("admissions").alias("admissions"), F.sum("deaths").alias("deaths"))
    )
    own = ["geoRegion", "wave", "start_week", "end_week", "weeks", "positives"]
    spread = waves.select(*own, F.explode(F.sequence("start_week", "end_week", F.expr("interval 7 days"))).alias("week"))
    return spread.join(totals, ["geoRegion", "week"], "left").groupBy(*own).agg(
        F.sum("admissions").alias("admissions"),
        F.count("admissions").cast("int").alias("admission_weeks"),
        F.sum("deaths").alias("deaths"),
        F.count("deaths").cast("int").alias("death_weeks"),
    )


def dashboard_totals(hosp: DataFrame, deaths: DataFrame) -> DataFrame:
    """Weekly admissions and deaths for each region, age class and status and for all of them, from current rows.

    One aggregate over grouping sets gives every level. The feeds' own totals are
    left out, and the national series does not count among all regions: it keeps a
    flag of its own in every set, by which its share of those totals is dropped.
    """
    counted = lambda feed, name: feed.withColumn(name, F.col("entries"))
    stacked = counted(hosp, "admissions").unionByName(counted(deaths, "deaths"), allowMissingColumns=True)
    single = stacked.where(" and ".join(f"{level} != '{ALL}'" for level in LEVELS)).withColumn("national", F.col("geoRegion") == NATIONAL)
    sets = [["date", "national", *levels] for size in range(len(LEVELS) + 1) for levels in combinations(LEVELS, size)]
    totals = single.groupingSets(sets, "date", "national", *LEVELS).agg(
        F.grouping("geoRegion").alias("together"),
        *(F.grouping(level).alias(f"all_{level}") for level in LEVELS),
        F.sum("admissions").alias("admissions"),
        F.sum("deaths").alias("deaths"),
        F.count(F.when(F.col("entries").isNull(), True)).alias("null_rows"),
    )
    named = [F.when(F.col(f"all_{level}") == 1, ALL).otherwise(F.col(level)).alias(level) for level in LEVELS]
    return totals.where("not (national and together = 1)").select("date", *named, "admissions", "deaths", "null_rows")


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that two releases of a weekly feed hold in different numbers of copies.

    NULL equals NULL. A row is ``added`` if the old release lacks its key (region,
    week, age class and status), ``removed`` if the new one lacks it and else
    ``changed``: a revised row appears in its old and in its new state. Copies are
    counted before rows are compared, so a row delivered many times moves once per task.
    """
    sides = old.withColumns({"old_copies": F.lit(1), "new_copies": F.lit(0)}).unionByName(new.withColumns({"old_copies": F.lit(0), "new_copies": F.lit(1)}))
    rows = sides.groupBy(*old.columns).agg(F.sum("old_copies").alias("old_copies"), F.sum("new_copies").alias("new_copies"))
    key = Window.partitionBy(*HOSP_KEY)
    change = F.when(F.sum("old_copies").over(key) == 0, "added").when(F.sum("new_copies").over(key) == 0, "removed").otherwise("changed")
    values = [column for column in old.columns if column not in HOSP_KEY]
    return rows.withColumn("change", change).where("old_copies != new_copies").select(*HOSP_KEY, *values, "old_copies", "new_copies", "change")


def outcome_lags(situation: DataFrame, longest: int = 8, least_pairs: int = 10) -> DataFrame:
    """How closely admissions and deaths follow the positive tests of up to ``longest`` weeks before, per region.

    Takes the weekly situation. Correlations over fewer than ``least_pairs`` weeks,
    or without variation, are NULL. ``best`` marks the shortest of the lags that fit best.
    """
    region = Window.partitionBy("geoRegion").orderBy("day")
    days = situation.withColumn("day", iso_monday(F.col("date"))).where("day is not null")
    later = [
        F.struct(F.lit(name).alias("outcome"), F.lit(lag).alias("lag"), F.max(name).over(region.rangeBetween(7 * lag, 7 * lag)).cast("double").alias("value"))
        for name in ("admissions", "deaths")
        for lag in range(longest + 1)
    ]
    pairs = days.withColumn("later", F.array(*later)).where("positives is not null").select("geoRegion", "positives", F.inline("later")).where("value is not null")
    varied = (F.min("positives") < F.max("positives")) & (F.min("value") < F.max("value")) & (F.count(F.lit(1)) >= least_pairs)
    tests = F.col("positives").cast("double")
    fit = F.try_divide(F.covar_pop(tests, "value"), F.stddev_pop(tests) * F.stddev_pop("value"))
    rated = pairs.groupBy("geoRegion", "outcome", "lag").agg(F.count(F.lit(1)).alias("pairs"), F.when(varied, fit).alias("correlation"))
    outcome = Window.partitionBy("geoRegion", "outcome")
    close = F.col("correlation") >= F.max("correlation").over(outcome) - 1e-9
    ranked = rated.withColumn("close", close).withColumn("first", F.min(F.when(F.col("close"), F.col("lag"))).over(outcome))
    return ranked.select("geoRegion", "outcome", "lag", "pairs", "correlation", F.coalesce(F.col("lag") == F.col("first"), F.lit(False)).alias("best"))
