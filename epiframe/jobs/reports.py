"""Report jobs: from raw feeds to written report tables, published together.

Each job ingests its feeds into their current tables, computes its reports
and publishes all of them in one commit of its report store, so a stopped run
leaves the previous run's reports intact and a rerun on unchanged input
publishes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.jobs.ingest import (
    CAPACITY_FEED,
    DEATH_FEED,
    HOSP_FEED,
    TESTS_FEED,
    ingest_feed,
    merge_batch,
    merged_before,
    read_current,
    remembered,
)
from epiframe.jobs.store import Change, TableStore, touched_slices
from epiframe.operators.current import normalise_text
from epiframe.plans import capacity, charts, checks, cohorts, daily, situation
from epiframe.session import written

#: Where a report store notes the refreshes of its overview.
REFRESHES = "overview_refreshes"


def hosp_weekly_report(
    spark: SparkSession, feed_path: str, feeds: TableStore, reports: TableStore
) -> DataFrame:
    """Ingest admissions, write the overview, per-age comparison, period shares and
    period overview tables, and return the weekly comparison."""
    current = ingest_feed(spark, HOSP_FEED, feed_path, feeds)
    panel = cohorts.weekly_panel(current)
    overview = written(cohorts.cohort_overview(panel), "overview")
    shares = written(cohorts.period_shares(overview), "period-shares")
    reports.commit(
        {
            "cohort_overview": Change(overview),
            "comparison_by_age": Change(cohorts.comparison_by_age(panel)),
            "period_shares": Change(shares),
            "period_overview": Change(cohorts.period_overview(shares)),
        }
    )
    return cohorts.comparison_by_week(reports.read("comparison_by_age"))


def daily_series_report(
    spark: SparkSession,
    tests_path: str,
    capacity_path: str,
    feeds: TableStore,
    reports: TableStore,
    region: str = daily.NATIONAL,
) -> DataFrame:
    """Ingest tests and capacity, write the national trends and capacity series,
    and return the trends."""
    tests = ingest_feed(spark, TESTS_FEED, tests_path, feeds)
    beds = ingest_feed(spark, CAPACITY_FEED, capacity_path, feeds)
    reports.commit(
        {
            "testing_trends": Change(daily.testing_trends(tests, region)),
            "capacity_series": Change(capacity.capacity_series(beds, region)),
        }
    )
    return reports.read("testing_trends")


def chart_refresh(
    spark: SparkSession, hosp_path: str, death_path: str, feeds: TableStore, reports: TableStore
) -> DataFrame:
    """Refresh the five chart datasets; returns rows per chart and region.

    Drawing the charts is left to the consumer of these tables: the datasets
    are small per region and carry every value a chart shows.
    """
    hosp = ingest_feed(spark, HOSP_FEED, hosp_path, feeds)
    deaths = ingest_feed(spark, DEATH_FEED, death_path, feeds)
    panel = cohorts.weekly_panel(hosp)
    overview = written(cohorts.cohort_overview(panel), "overview")
    shares = cohorts.period_overview(cohorts.period_shares(overview))
    datasets = {
        "hosp_incidence_series": charts.incidence_series(overview),
        "actual_vs_counterfactual": charts.actual_vs_counterfactual(overview),
        "counterfactual_by_week_number": charts.counterfactual_by_week_number(cohorts.counterfactual(panel)),
        "death_incidence_series": charts.incidence_series(cohorts.weekly_panel(deaths), since=False),
        "share_comparison": charts.share_comparison(shares),
    }
    reports.commit({name: Change(df) for name, df in datasets.items()})
    summary = None
    for name in datasets:
        counted = (
            reports.read(name).groupBy("geoRegion").count().select(
                F.lit(name).alias("chart"), "geoRegion", F.col("count").alias("rows")
            )
        )
        summary = counted if summary is None else summary.unionByName(counted)
    return summary


def validation_report(
    spark: SparkSession, feed_path: str, feeds: TableStore, reports: TableStore, weekly: bool
) -> DataFrame:
    """Ingest a feed and write its rule breaks to a quarantine table; returns them."""
    if weekly:
        flagged = checks.weekly_validation(ingest_feed(spark, HOSP_FEED, feed_path, feeds))
        name = "hosp_weekly_quarantine"
    else:
        flagged = checks.tests_validation(ingest_feed(spark, TESTS_FEED, feed_path, feeds))
        name = "tests_daily_quarantine"
    reports.commit({name: Change(flagged)})
    return reports.read(name)


def weekly_situation_report(
    spark: SparkSession, tests_path: str, hosp_path: str, death_path: str, feeds: TableStore, reports: TableStore
) -> DataFrame:
    """Ingest the test, admission and death feeds, write the weekly situation per region and return it."""
    tests = ingest_feed(spark, TESTS_FEED, tests_path, feeds)
    hosp = ingest_feed(spark, HOSP_FEED, hosp_path, feeds)
    deaths = ingest_feed(spark, DEATH_FEED, death_path, feeds)
    reports.commit({"weekly_situation": Change(situation.weekly_situation(tests, hosp, deaths))})
    return reports.read("weekly_situation")


# ---- incremental overview -----------------------------------------------------

CELL_KEYS = ("geoRegion", "date", "altersklasse")


def _cells_of(rows: DataFrame) -> DataFrame:
    """Distinct (region, week, age) cells of raw feed rows, keys cleaned as in ingestion."""
    return (
        normalise_text(rows.select(*CELL_KEYS), ("geoRegion", "altersklasse"))
        .where(F.col("geoRegion").isNotNull() & F.col("date").isNotNull())
        .distinct()
    )


def _on_cells(left: DataFrame, cells: DataFrame) -> Column:
    cond = F.lit(True)
    for c in CELL_KEYS:
        cond = cond & left[c].eqNullSafe(cells[c])
    return cond


def refresh_overview(
    feeds: TableStore, reports: TableStore, touched_rows: DataFrame, refresh_id: str | int
) -> None:
    """Rewrite the overview rows of the cells ``touched_rows`` fall in; nothing if this refresh was applied before.

    Touched cells are recomputed from the current feed table. The other cells of
    their weeks are copied as written, and other weeks keep their files. The first
    refresh writes the whole overview.
    """
    if merged_before(reports, REFRESHES, refresh_id):
        return
    noted = remembered(reports, REFRESHES, refresh_id)
    week = F.col("date")
    if not reports.has("cohort_overview"):
        overview = cohorts.cohort_overview(cohorts.weekly_panel(read_current(feeds, HOSP_FEED)))
        reports.commit({"cohort_overview": Change(overview, slice_by=week)}, meta=noted)
        return
    cells = _cells_of(touched_rows).persist()
    try:
        weeks = touched_slices(cells, week)
        panel = cohorts.weekly_panel(read_current(feeds, HOSP_FEED, weeks))
        recomputed = cohorts.cohort_overview(panel.join(cells, _on_cells(panel, cells), "left_semi"))
        old = reports.read("cohort_overview", weeks)
        kept = old.join(cells, _on_cells(old, cells), "left_anti")
        reports.commit(
            {"cohort_overview": Change(kept.unionByName(recomputed), slice_by=week, slices=weeks)}, meta=noted
        )
    finally:
        cells.unpersist()


def rows_fingerprint(rows: DataFrame) -> str:
    """Identity of a set of rows, whatever their order: new rows make a new batch."""
    found = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{found[0]}-{found[1]}"


def overview_refresh(
    spark: SparkSession, raw: DataFrame, cutoff: Column, feeds: TableStore, reports: TableStore
) -> DataFrame:
    """Write the overview as of ``cutoff``, then bring it up to date with the later
    rows, rewriting only the cells they touch; returns the final rows of those cells."""
    early = raw.where(F.col("version") <= cutoff)
    late = raw.where(F.col("version") > cutoff)
    for name, rows in (("early", early), ("late", late)):
        batch_id = f"{name}:{rows_fingerprint(rows)}"
        merge_batch(feeds, HOSP_FEED, rows, batch_id)
        refresh_overview(feeds, reports, rows, batch_id)
    overview = reports.read("cohort_overview")
    touched = _cells_of(late)
    return overview.join(touched, _on_cells(overview, touched), "left_semi")

