"""Streaming upkeep of the daily test and weekly admissions tables.

Feed files are read as a file stream. Each micro-batch is merged into the
feed's current table by :func:`epiframe.jobs.ingest.merge_batch` inside
``foreachBatch``: the batch id is the stream's epoch, recorded in the same
commit as the data, so a replayed epoch after a restart changes nothing. No
watermark is set: a revision months after its day still replaces the older
row. After the merge, each job rewrites only the parts of its report that the
batch touched:

* trends per region: a revision changes its day and the next 13 rows, whose
  trailing frames hold it; only these are recomputed, and only the months
  holding them are rewritten;
* canton totals: the months the batch touched are recomputed from all
  districts of those months;
* the cohort overview: the cells the batch touched are recomputed.

The stream's own checkpoint (offsets) lives next to the tables, in the
folder given to the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.jobs.ingest import HOSP_FEED, TESTS_FEED, FeedSpec, merge_batch, merged_before, read_current, remembered
from epiframe.jobs.reports import refresh_overview
from epiframe.jobs.store import Change, TableStore, touched_slices
from epiframe.operators.current import normalise_text
from epiframe.plans import cohorts, daily


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can list: a folder as is, a single file as a glob of itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed files under ``path`` as a stream, columns bound by name."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source(spark, path))


def run_batches(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]
) -> None:
    """Hand every micro-batch that the stream has now to ``handle``, with its epoch."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _merging(feeds: TableStore, spec: FeedSpec, then=None) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch: int) -> None:
        merge_batch(feeds, spec, batch, epoch)
        if then is not None:
            then(batch, epoch)

    return handle


def tests_stream_current(
    spark: SparkSession, feed_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the current daily test table up to date from the feed read as a stream."""
    feeds = TableStore(spark, f"{root}/feeds")
    stream = read_feed_stream(spark, feed_path, TESTS_FEED.schema, max_files_per_trigger)
    run_batches(stream, f"{root}/_offsets/tests_current", _merging(feeds, TESTS_FEED))
    return read_current(feeds, TESTS_FEED)


#: Rows before its own that the longest trailing frame of a trend row holds.
TREND_ROWS_BEFORE = 13
REGION_DAY = ["geoRegion", "datum"]


def _month_number(day: str = "datum") -> Column:
    return F.year(day) * 12 + F.month(day)


def _slice_number(month: str) -> int:
    return int(month[:4]) * 12 + int(month[5:7])


def months_in_reach(feeds: TableStore, changed: DataFrame, touched: list[str], step: int) -> set[str]:
    """The months before (``step`` -1) or after (1) the touched ones that hold the next 13 rows of each changed region.

    Looks one month further, then two, four and so on, each time only from the
    touched months where some region has fewer rows so far. For most batches the
    neighbouring month is enough; a region without more rows is followed to the
    end of the table.
    """
    months = {_slice_number(m): m for m in feeds.slices(TESTS_FEED.name) if m[:1].isdigit()}
    cells = changed.select("geoRegion", _month_number().alias("_touched")).distinct()
    found: set[str] = set()
    waiting, span = {_slice_number(m) for m in touched}, 1
    while waiting:
        near = {n for n in months if any(0 < (n - t) * step <= span for t in waiting)}
        found |= {months[n] for n in near}
        waiting = {t for t in waiting if any((n - t) * step > span for n in months)}
        if not waiting:
            break
        rows = (
            read_current(feeds, TESTS_FEED, [months[n] for n in near])
            .groupBy("geoRegion", _month_number().alias("_near"))
            .count()
        )
        away = (F.col("_near") - F.col("_touched")) * step
        enough = (
            cells.join(rows, "geoRegion")
            .where(away.between(1, span))
            .groupBy("geoRegion", "_touched")
            .agg(F.sum("count").alias("_rows"))
            .where(F.col("_rows") >= TREND_ROWS_BEFORE)
        )
        short = cells.where(F.col("_touched").isin(*waiting)).join(enough, ["geoRegion", "_touched"], "left_anti")
        waiting = {r[0] for r in short.select("_touched").distinct().collect()}
        span *= 2
    return found


def affected_days(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """The changed region days, and the 13 rows after each, whose trailing frames hold it."""
    days = (
        rows.select(*REGION_DAY, F.lit(1).alias("_row"), F.lit(0).alias("_changed"))
        .unionByName(changed.select(*REGION_DAY, F.lit(0).alias("_row"), F.lit(1).alias("_changed")))
        .groupBy(*REGION_DAY)
        .agg(F.max("_row").alias("_row"), F.max("_changed").alias("_changed"))
    )
    so_far = Window.partitionBy("geoRegion").orderBy("datum")
    counted = days.withColumn("_rows", F.sum("_row").over(so_far))
    at_change = F.last(F.when(F.col("_changed") == 1, F.col("_rows")), ignorenulls=True).over(so_far)
    return (
        counted.withColumn("_since", F.col("_rows") - at_change)
        .where(F.col("_since") <= TREND_ROWS_BEFORE)
        .select(*REGION_DAY)
    )


def refresh_trends(feeds: TableStore, reports: TableStore, batch: DataFrame, epoch: int) -> None:
    """Rewrite the trend rows that a merged batch can change: its days and the 13 rows after each.

    Reads only the touched months and those around them that hold the frames'
    rows, and rewrites only the months of rows that change; other rows of these
    months are copied as written. The first batch writes all trends.
    """
    if merged_before(reports, "trends", epoch):
        return
    noted = remembered(reports, "trends", epoch)
    month = TESTS_FEED.slice_by()
    if not reports.has("trends"):
        trends = daily.testing_trends_by_region(read_current(feeds, TESTS_FEED))
        reports.commit({"trends": Change(trends, slice_by=month)}, meta=noted)
        return
    changed = (
        normalise_text(batch.select(*REGION_DAY), ["geoRegion"])
        .where(F.col("geoRegion").isNotNull() & F.col("datum").isNotNull())
        .distinct()
        .persist()
    )
    affected = None
    try:
        touched = touched_slices(changed, month)
        if not touched:
            reports.commit({}, meta=noted)
            return
        around = months_in_reach(feeds, changed, touched, -1) | months_in_reach(feeds, changed, touched, 1)
        rows = read_current(feeds, TESTS_FEED, sorted(around | set(touched))).join(
            changed.select("geoRegion").distinct(), "geoRegion", "left_semi"
        )
        affected = affected_days(rows, changed).persist()
        months = touched_slices(affected, month)
        recomputed = daily.testing_trends_by_region(rows).join(affected, REGION_DAY, "left_semi")
        kept = reports.read("trends", months).join(affected, REGION_DAY, "left_anti")
        reports.commit({"trends": Change(kept.unionByName(recomputed), slice_by=month, slices=months)}, meta=noted)
    finally:
        changed.unpersist()
        if affected is not None:
            affected.unpersist()


def tests_stream_trends(
    spark: SparkSession, feed_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming per-region trends: each batch rewrites only the trend rows it can change."""
    feeds = TableStore(spark, f"{root}/feeds")
    reports = TableStore(spark, f"{root}/reports")
    stream = read_feed_stream(spark, feed_path, TESTS_FEED.schema, max_files_per_trigger)
    run_batches(
        stream, f"{root}/_offsets/tests_trends",
        _merging(feeds, TESTS_FEED, lambda batch, epoch: refresh_trends(feeds, reports, batch, epoch)),
    )
    if not reports.has("trends"):
        return daily.testing_trends_by_region(read_current(feeds, TESTS_FEED))
    return reports.read("trends")


def canton_stream_daily(
    spark: SparkSession, feed_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming canton totals: each batch recomputes the months it touched, so a
    revised district day replaces its earlier row in the totals."""
    feeds = TableStore(spark, f"{root}/feeds")
    reports = TableStore(spark, f"{root}/reports")
    month = TESTS_FEED.slice_by

    def refresh(batch: DataFrame, epoch: int) -> None:
        if merged_before(reports, "cantons", epoch):
            return
        months = touched_slices(batch.where(F.col("datum").isNotNull()), month())
        totals = daily.canton_daily_tests(read_current(feeds, TESTS_FEED, months))
        reports.commit(
            {"canton_daily": Change(totals, slice_by=month(), slices=months)},
            meta=remembered(reports, "cantons", epoch),
        )

    stream = read_feed_stream(spark, feed_path, TESTS_FEED.schema, max_files_per_trigger)
    run_batches(stream, f"{root}/_offsets/canton_daily", _merging(feeds, TESTS_FEED, refresh))
    if not reports.has("canton_daily"):
        return daily.canton_daily_tests(read_current(feeds, TESTS_FEED))
    return reports.read("canton_daily")


def hosp_stream_overview(
    spark: SparkSession, feed_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming cohort overview: each batch rewrites the overview rows of the cells it touched."""
    feeds = TableStore(spark, f"{root}/feeds")
    reports = TableStore(spark, f"{root}/reports")
    stream = read_feed_stream(spark, feed_path, HOSP_FEED.schema, max_files_per_trigger)
    run_batches(
        stream, f"{root}/_offsets/hosp_overview",
        _merging(feeds, HOSP_FEED, lambda batch, epoch: refresh_overview(feeds, reports, batch, epoch)),
    )
    if not reports.has("cohort_overview"):
        return cohorts.cohort_overview(cohorts.weekly_panel(read_current(feeds, HOSP_FEED)))
    return reports.read("cohort_overview")
