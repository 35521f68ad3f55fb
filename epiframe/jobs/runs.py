"""Named jobs over a folder of feed files.

Each function takes a session and the folder holding the feeds as
``<name>.parquet``, runs the job into a fresh folder below the session's
checkpoint folder (``spark.checkpoint.dir``, shared by all executors) and
returns the job's result table as a DataFrame read from what it wrote. Given a
``root`` folder, a job keeps its tables and checkpoints there, so calling it again
with the same ``root`` goes on from the last commit.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.analyses import DEFAULT_CUTOFF
from epiframe.jobs import reports
from epiframe.jobs.ingest import (
    CAPACITY_FEED,
    DEATH_FEED,
    HOSP_FEED,
    TESTS_FEED,
    FeedSpec,
    ingest_feed,
)
from epiframe.jobs.store import Change, TableStore
from epiframe.operators.current import current_tests, current_weekly
from epiframe.plans import daily, outcomes, positivity, situation
from epiframe.session import scratch_folder
from epiframe.sources.feeds import read_table
from epiframe.streaming import feeds as streams


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _ingest(spark: SparkSession, folder: str, spec: FeedSpec, root: str | None) -> DataFrame:
    root = root or scratch_folder(spark, f"ingest-{spec.name}")
    return ingest_feed(spark, spec, _path(folder, spec.name), TableStore(spark, f"{root}/feeds"))


def ingest_hosp_weekly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _ingest(spark, folder, HOSP_FEED, root)


def ingest_death_weekly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _ingest(spark, folder, DEATH_FEED, root)


def ingest_tests_daily(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _ingest(spark, folder, TESTS_FEED, root)


def ingest_capacity_daily(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _ingest(spark, folder, CAPACITY_FEED, root)


def _stores(spark: SparkSession, name: str, root: str | None) -> tuple[TableStore, TableStore]:
    root = root or scratch_folder(spark, name)
    return TableStore(spark, f"{root}/feeds"), TableStore(spark, f"{root}/reports")


def hosp_weekly_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    feeds, out = _stores(spark, "hosp-weekly-report", root)
    return reports.hosp_weekly_report(spark, _path(folder, "hosp_weekly"), feeds, out)


def daily_series_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    feeds, out = _stores(spark, "daily-series-report", root)
    return reports.daily_series_report(
        spark, _path(folder, "tests_daily"), _path(folder, "capacity_daily"), feeds, out
    )


def chart_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    feeds, out = _stores(spark, "chart-refresh", root)
    return reports.chart_refresh(
        spark, _path(folder, "hosp_weekly"), _path(folder, "death_weekly"), feeds, out
    )


def tests_validation(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    feeds, out = _stores(spark, "tests-validation", root)
    return reports.validation_report(spark, _path(folder, "tests_daily"), feeds, out, weekly=False)


def weekly_validation(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    feeds, out = _stores(spark, "weekly-validation", root)
    return reports.validation_report(spark, _path(folder, "hosp_weekly"), feeds, out, weekly=True)


def overview_refresh(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF, root: str | None = None
) -> DataFrame:
    feeds, out = _stores(spark, "overview-refresh", root)
    raw = read_table(spark, folder, "hosp_weekly")
    return reports.overview_refresh(spark, raw, F.lit(cutoff), feeds, out)


def tests_stream_current(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return streams.tests_stream_current(
        spark, _path(folder, "tests_daily"), root or scratch_folder(spark, "tests-stream-current")
    )


def tests_stream_trends(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return streams.tests_stream_trends(
        spark, _path(folder, "tests_daily"), root or scratch_folder(spark, "tests-stream-trends")
    )


def canton_stream_daily(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return streams.canton_stream_daily(
        spark, _path(folder, "tests_daily"), root or scratch_folder(spark, "canton-stream-daily")
    )


def hosp_stream_overview(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return streams.hosp_stream_overview(
        spark, _path(folder, "hosp_weekly"), root or scratch_folder(spark, "hosp-stream-overview")
    )


def tests_revision_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write every published state of the daily test table with the time it was valid."""
    _, out = _stores(spark, "tests-revision-history", root)
    history = daily.revision_history(read_table(spark, folder, "tests_daily"))
    out.commit({"tests_revision_history": Change(history)})
    return out.read("tests_revision_history")


def weekly_situation_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    feeds, out = _stores(spark, "weekly-situation", root)
    paths = [_path(folder, name) for name in ("tests_daily", "hosp_weekly", "death_weekly")]
    return reports.weekly_situation_report(spark, *paths, feeds, out)


def admission_forecast(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Forecast admissions from the written weekly situation."""
    return situation.admission_forecast(weekly_situation_report(spark, folder, root))


def outcome_lags(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """By how many weeks admissions and deaths trail the positive tests, from the written weekly situation."""
    return outcomes.outcome_lags(weekly_situation_report(spark, folder, root))


def dashboard_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write weekly admissions and deaths at every level of region, age class and status."""
    _, out = _stores(spark, "dashboard-totals", root)
    hosp, deaths = (current_weekly(read_table(spark, folder, name)) for name in ("hosp_weekly", "death_weekly"))
    out.commit({"dashboard_totals": Change(outcomes.dashboard_totals(hosp, deaths))})
    return out.read("dashboard_totals")


def positivity_to_date(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write one summary of positivity per week and answer each year to date from the written summaries."""
    _, out = _stores(spark, "positivity-summaries", root)
    out.commit({"positivity_summaries": Change(positivity.positivity_summaries(current_tests(read_table(spark, folder, "tests_daily"))))})
    return positivity.positivity_to_date(out.read("positivity_summaries"))
