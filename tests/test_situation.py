"""The weekly situation against reference SQL, and what a forecast may know."""

import os

import pytest
from pyspark.sql import functions as F

from epiframe.operators.current import current_tests, current_weekly
from epiframe.plans import situation
from epiframe.plans.situation_sql import WEEKLY_SITUATION_SQL
from epiframe.sources.feeds import read_table
from tests.compare import duck_connection, rows_differ


def _situation(spark, folder):
    tests, hosp, deaths = (read_table(spark, folder, name) for name in ("tests_daily", "hosp_weekly", "death_weekly"))
    return situation.weekly_situation(current_tests(tests), current_weekly(hosp), current_weekly(deaths))


@pytest.fixture(scope="module")
def report(spark, data_root):
    return _situation(spark, os.path.join(data_root, "sf0.01")).persist()


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_situation_equals_its_reference_query(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert rows_differ(_situation(spark, folder), duck_connection(folder), WEEKLY_SITUATION_SQL) == []


def test_forecasts_miss_by_less_than_the_last_count(report):
    made = situation.admission_forecast(report).join(
        report.select("geoRegion", F.col("date").alias("origin"), "admissions"), ["geoRegion", "origin"]
    )
    mine, last, rows, bad = made.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))), F.avg(F.abs(F.col("admissions") - F.col("actual"))),
        F.count("*"), F.count_if(F.col("forecast").isNull() | (F.col("forecast") < 0)),
    ).first()
    assert mine < last and bad == 0
    assert rows == 4 * report.where("admissions is not null").count()


def test_later_weeks_do_not_change_a_forecast(report):
    def until(df):
        return {(r.geoRegion, r.origin, r.horizon): r.forecast for r in df.where("origin <= 202140").collect()}

    whole = until(situation.admission_forecast(report))
    assert until(situation.admission_forecast(report.where("date <= 202140"))) == pytest.approx(whole, rel=1e-6)
    changed = report.withColumn("admissions", F.when(F.col("date") > 202140, F.col("admissions") * 50).otherwise(F.col("admissions")))
    assert until(situation.admission_forecast(changed)) == pytest.approx(whole, rel=1e-6)


def test_targets_cross_the_year_end_and_false_weeks_are_ignored(spark):
    weeks = spark.createDataFrame([("A", 202052, 5), ("A", 202053, 7), ("A", 202101, 9), ("A", 202153, 1), ("A", 202100, 1)], "geoRegion string, date int, admissions long")
    got = {(r.origin, r.horizon): (r.target, r.actual) for r in situation.admission_forecast(weeks).collect()}
    assert got[202052, 1] == (202053, 7) and got[202052, 2] == (202101, 9) and got[202053, 1] == (202101, 9)
    assert {origin for origin, _ in got} == {202052, 202053, 202101}
