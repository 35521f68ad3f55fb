"""Effects over a whole epidemic: vaccine effectiveness and epidemic waves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.numeric import ieee_divide

#: Value of a standard normal variable that 2.5% lie beyond.
Z_95 = 1.96


def _strata(panel: DataFrame, outcome: str) -> DataFrame:
    """Cells (region, week, age) with usable counts of both statuses, side by side as doubles."""

    def of(status: str, column: str):
        return F.max(F.when(F.col("vaccination_status") == status, F.col(column))).cast("double")

    cells = panel.groupBy("geoRegion", "date", "altersklasse").agg(
        of("fully_vaccinated", "entries").alias("v"),
        of("fully_vaccinated", "pop").alias("v_pop"),
        of("not_vaccinated", "entries").alias("u"),
        of("not_vaccinated", "pop").alias("u_pop"),
    )
    return cells.where("v >= 0 and u >= 0 and v_pop > 0 and u_pop > 0").withColumn("outcome", F.lit(outcome))


def vaccine_effectiveness(hosp_panel: DataFrame, death_panel: DataFrame) -> DataFrame:
    """Rate ratio of the fully vaccinated to the unvaccinated, pooled over weeks and ages.

    Each cell of region, week and age is a stratum, weighted as in the
    Mantel-Haenszel estimate for person-time, so a change of the vaccinated
    share over time or age does not pass for an effect. One row per outcome,
    region and age class, and one with age ``all`` over all classes. Limits are
    NULL where either side has no events.
    """
    strata = _strata(hosp_panel, "admission").union(_strata(death_panel, "death"))
    total = F.col("v_pop") + F.col("u_pop")
    sums = (
        strata.withColumn("altersklasse", F.explode(F.array("altersklasse", F.lit("all"))))
        .groupBy("outcome", "geoRegion", "altersklasse")
        .agg(
            F.count(F.lit(1)).alias("strata"),
            F.sum(F.col("v") * F.col("u_pop") / total).alias("a"),
            F.sum(F.col("u") * F.col("v_pop") / total).alias("b"),
            F.sum((F.col("v") + F.col("u")) * F.col("v_pop") * F.col("u_pop") / (total * total)).alias("spread"),
        )
    )
    error = F.when((F.col("a") > 0) & (F.col("b") > 0), F.sqrt(F.try_divide(F.col("spread"), F.col("a") * F.col("b"))))
    rated = sums.withColumns({"rate_ratio": ieee_divide("a", "b"), "error": error})
    return rated.select(
        "outcome",
        "geoRegion",
        "altersklasse",
        "strata",
        "rate_ratio",
        ((1 - F.col("rate_ratio")) * 100).alias("effectiveness"),
        (F.col("rate_ratio") * F.exp(-Z_95 * F.col("error"))).alias("ratio_low"),
        (F.col("rate_ratio") * F.exp(Z_95 * F.col("error"))).alias("ratio_high"),
    )


def epidemic_waves(current: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Runs of weeks in which a region had ``threshold`` or more positive tests per 100,000 residents.

    Weeks run from Monday to Sunday; one without a positive count ends a wave. The
    population is the greatest that the region reports. Windows run on one row per
    region and week.
    """
    region = Window.partitionBy("geoRegion")
    weeks = (
        current.groupBy("geoRegion", F.date_trunc("week", "datum").cast("date").alias("week"))
        .agg(F.sum("entries_pos").alias("positives"), F.max("pop").alias("pop"))
        .withColumn("pop", F.max("pop").over(region))
        .where("pop > 0 and positives is not null")
        .withColumn("incidence", (F.col("positives") * 100000).cast("double") / F.col("pop"))
        .where(F.col("incidence") >= threshold)
    )
    number = F.row_number().over(region.orderBy("week"))
    runs = weeks.withColumn("run", F.unix_date("week") - 7 * number)
    peak = F.max(F.struct("incidence", (-F.unix_date("week")).alias("early"), "week"))
    waves = runs.groupBy("geoRegion", "run").agg(
        F.min("week").alias("start_week"),
        F.max("week").alias("end_week"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
        peak.alias("peak"),
        F.sum("positives").alias("positives"),
    )
    return waves.select(
        "geoRegion",
        F.row_number().over(region.orderBy("start_week")).alias("wave"),
        "start_week",
        "end_week",
        "weeks",
        F.col("peak.week").alias("peak_week"),
        F.col("peak.incidence").alias("peak_incidence"),
        "positives",
    )
