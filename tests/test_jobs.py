"""Written-table jobs: merges, restarts, streams, report reruns and CSV reading."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from epiframe.jobs import reports
from epiframe.jobs.ingest import HOSP_FEED, TESTS_FEED, ingest_feed, merge_batch, merge_batches, read_current, read_quarantine
from epiframe.jobs.store import TableStore
from epiframe.operators.current import current_tests, current_weekly
from epiframe.plans import cohorts, daily
from epiframe.sources.csv import read_feed_csv
from epiframe.sources.feeds import HOSP_WEEKLY_SCHEMA, read_table
from epiframe.streaming import feeds as streams
from tests.feeds import daily_feed


def _same(a, b):
    """Equal as multisets of rows; NaN equals NaN."""

    def rows(df):
        return sorted(tuple(repr(v) for v in r) for r in df.collect())

    return rows(a) == rows(b.select(*a.columns))


def test_conflicting_latest_rows_are_quarantined_until_settled(spark, scratch):
    day = dt.date(2021, 3, 1)
    v1, v2, v3 = (dt.datetime(2021, 3, d) for d in (2, 3, 4))
    row = ("A", "K01", day, 10, 1, 9, 10.0, 100)
    store = TableStore(spark, f"{scratch}/feeds")
    merge_batch(store, TESTS_FEED, daily_feed(spark, [row], v1), "b1")
    merge_batch(store, TESTS_FEED, daily_feed(spark, [row[:3] + (11,) + row[4:]], v2), "b2")
    merge_batch(store, TESTS_FEED, daily_feed(spark, [row[:3] + (12,) + row[4:]], v2), "b3")
    assert read_current(store, TESTS_FEED).count() == 0
    assert {r.reason for r in read_quarantine(store, TESTS_FEED).collect()} == {"conflicting_rows"}
    merge_batch(store, TESTS_FEED, daily_feed(spark, [row], v3), "b4")
    assert [r.entries for r in read_current(store, TESTS_FEED).collect()] == [10]


def test_batches_in_any_order_equal_the_whole_feed(spark, data_root, scratch):
    raw = read_table(spark, os.path.join(data_root, "odd"), "tests_daily")
    tagged = raw.withColumn("_b", F.pmod(F.xxhash64(*raw.columns), F.lit(5)))
    batches = [(f"b{i}", tagged.where(F.col("_b") == i).drop("_b")) for i in range(5)]
    random.seed(11)
    random.shuffle(batches)
    batches.insert(2, batches[0])
    store = TableStore(spark, f"{scratch}/feeds")
    merged = merge_batches(store, TESTS_FEED, batches[:3])
    version = store.manifest()["version"]
    merged = merge_batches(store, TESTS_FEED, batches)
    assert store.manifest()["version"] == version + 3
    assert _same(merged, current_tests(raw))


def test_ingest_rerun_changes_nothing(spark, data_root, scratch):
    path = os.path.join(data_root, "odd", "hosp_weekly.parquet")
    store = TableStore(spark, f"{scratch}/feeds")
    first = ingest_feed(spark, HOSP_FEED, path, store)
    version = store.manifest()["version"]
    again = ingest_feed(spark, HOSP_FEED, path, store)
    assert store.manifest()["version"] == version
    assert _same(first, again)
    assert _same(first, current_weekly(read_table(spark, os.path.join(data_root, "odd"), "hosp_weekly")))


def test_report_rerun_publishes_the_same_rows(spark, data_root, scratch):
    path = os.path.join(data_root, "odd", "hosp_weekly.parquet")
    feeds, out = TableStore(spark, f"{scratch}/feeds"), TableStore(spark, f"{scratch}/reports")
    first = reports.hosp_weekly_report(spark, path, feeds, out)
    tables = {n: out.read(n) for n in ("cohort_overview", "comparison_by_age", "period_shares", "period_overview")}
    snapshot = {n: sorted(map(str, t.collect())) for n, t in tables.items()}
    second = reports.hosp_weekly_report(spark, path, feeds, out)
    assert _same(first, second)
    assert {n: sorted(map(str, out.read(n).collect())) for n in tables} == snapshot


def test_a_second_refresh_takes_in_new_rows(spark, data_root, scratch):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "hosp_weekly")
    first, cutoff = raw.where("date < 202200"), F.lit(dt.datetime(2021, 12, 1))
    feeds, out = TableStore(spark, f"{scratch}/feeds"), TableStore(spark, f"{scratch}/reports")
    reports.overview_refresh(spark, first, cutoff, feeds, out)
    reports.overview_refresh(spark, raw, cutoff, feeds, out)
    assert _same(out.read("cohort_overview"), cohorts.cohort_overview(cohorts.weekly_panel(current_weekly(raw))))


def test_overview_refresh_equals_whole_table_overview(spark, data_root, scratch):
    raw = read_table(spark, os.path.join(data_root, "odd"), "hosp_weekly")
    feeds, out = TableStore(spark, f"{scratch}/feeds"), TableStore(spark, f"{scratch}/reports")
    cutoff = F.lit(dt.datetime(2022, 6, 30, tzinfo=dt.timezone.utc))
    touched = reports.overview_refresh(spark, raw, cutoff, feeds, out)
    whole = cohorts.cohort_overview(cohorts.weekly_panel(current_weekly(raw)))
    assert _same(out.read("cohort_overview"), whole)
    assert touched.count() > 0


def _split_feed(spark, data_root, scratch, name, parts=4):
    raw = read_table(spark, os.path.join(data_root, "odd"), name)
    folder = f"{scratch}/{name}"
    raw.withColumn("_p", F.pmod(F.xxhash64(*raw.columns), F.lit(parts))).repartition("_p").write.partitionBy("_p").parquet(folder)
    return raw, folder


def test_streams_over_several_files_and_a_restart(spark, data_root, scratch):
    raw, folder = _split_feed(spark, data_root, scratch, "tests_daily")
    files = f"{folder}/*/*.parquet"
    root = f"{scratch}/stream"
    current = streams.tests_stream_current(spark, files, root, max_files_per_trigger=1)
    assert _same(current, current_tests(raw))
    trends = streams.tests_stream_trends(spark, files, f"{scratch}/trends", max_files_per_trigger=1)
    assert _same(trends, daily.testing_trends_by_region(current_tests(raw)))
    cantons = streams.canton_stream_daily(spark, files, f"{scratch}/cantons", max_files_per_trigger=2)
    assert _same(cantons, daily.canton_daily_tests(current_tests(raw)))
    version = TableStore(spark, f"{root}/feeds").manifest()["version"]
    again = streams.tests_stream_current(spark, files, root, max_files_per_trigger=1)
    assert TableStore(spark, f"{root}/feeds").manifest()["version"] == version
    assert _same(again, current)


def _arrivals_by_version(spark, data_root, scratch, parts=4):
    """The test feed cut into files by publication time, written oldest first."""
    raw = read_table(spark, os.path.join(data_root, "odd"), "tests_daily")
    low, high = raw.agg(F.min("version"), F.max("version")).first()
    step = (high - low) / parts
    folder = f"{scratch}/by_version"
    for k in range(parts):
        lo, hi = low + step * k, low + step * (k + 1)
        part = raw.where((F.col("version") >= lo) & ((F.col("version") < hi) if k < parts - 1 else F.lit(True)))
        part.coalesce(1).write.parquet(f"{folder}/part={k}")
    return raw, f"{folder}/*/*.parquet"


def test_trends_stream_rewrites_only_months_it_changes(spark, data_root, scratch):
    raw, files = _arrivals_by_version(spark, data_root, scratch)
    root = f"{scratch}/trends"
    trends = streams.tests_stream_trends(spark, files, root, max_files_per_trigger=1)
    assert _same(trends, daily.testing_trends_by_region(current_tests(raw)))
    slices = TableStore(spark, f"{root}/reports").manifest()["tables"]["trends"]["slices"]
    written_by = {p.split("/")[1] for paths in slices.values() for p in paths}
    # Months that later batches did not change keep the data written before them.
    assert len(written_by) > 1


def test_a_late_revision_leaves_later_months_alone(spark, scratch):
    # Region A reports daily, B every tenth day, so that B's frames reach back over several months.
    start, stamp = dt.date(2021, 1, 1), dt.datetime(2022, 1, 1)
    days = [("A", start + dt.timedelta(d)) for d in range(360)] + [("B", start + dt.timedelta(10 * d)) for d in range(36)]
    rows = [(r, "K01", d, 10 + d.day, d.day, 10, 1.0, 100) for r, d in days]
    first = daily_feed(spark, rows, stamp)
    late = daily_feed(
        spark, [("A", "K01", dt.date(2021, 3, 5), 99, 9, 90, 1.0, 100), ("B", "K01", dt.date(2021, 6, 10), 99, 9, 90, 1.0, 100)],
        stamp + dt.timedelta(1),
    )
    files, root = f"{scratch}/arrivals", f"{scratch}/late"
    first.coalesce(1).write.parquet(f"{files}/part=0")
    streams.tests_stream_trends(spark, f"{files}/*/*.parquet", root)
    store = TableStore(spark, f"{root}/reports")
    before = store.manifest()
    late.coalesce(1).write.parquet(f"{files}/part=1")
    trends = streams.tests_stream_trends(spark, f"{files}/*/*.parquet", root)
    assert _same(trends, daily.testing_trends_by_region(current_tests(first.unionByName(late))))
    after = store.manifest()
    old, new = (m["tables"]["trends"]["slices"] for m in (before, after))
    assert {m for m in new if new[m] != old[m]} == {"2021-03", *(f"2021-{m:02d}" for m in range(6, 11))}
    assert {k: type(v) for k, v in after["meta"].items()} == {k: type(v) for k, v in before["meta"].items()} == {"trends:epoch": int}


def test_streams_over_an_empty_folder_give_empty_tables(spark, scratch):
    os.makedirs(f"{scratch}/none")
    for job in (streams.tests_stream_current, streams.tests_stream_trends, streams.canton_stream_daily, streams.hosp_stream_overview):
        assert job(spark, f"{scratch}/none", f"{scratch}/{job.__name__}").count() == 0


def test_a_refresh_keeps_the_files_of_other_weeks(spark, data_root, scratch):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "hosp_weekly")
    feeds, out = TableStore(spark, f"{scratch}/feeds"), TableStore(spark, f"{scratch}/reports")
    merge_batch(feeds, HOSP_FEED, raw, "all")
    reports.refresh_overview(feeds, out, raw, "all")
    before = out.manifest()["tables"]["cohort_overview"]["slices"]
    reports.refresh_overview(feeds, out, raw.where("date = 202140"), "one")
    after = out.manifest()["tables"]["cohort_overview"]["slices"]
    assert {w for w in after if after[w] != before[w]} == {"202140"}


def test_overview_stream(spark, data_root, scratch):
    raw, folder = _split_feed(spark, data_root, scratch, "hosp_weekly", parts=3)
    overview = streams.hosp_stream_overview(spark, f"{folder}/*/*.parquet", f"{scratch}/o", max_files_per_trigger=1)
    assert _same(overview, cohorts.cohort_overview(cohorts.weekly_panel(current_weekly(raw))))


def test_csv_columns_bound_by_header(spark, scratch):
    # Made-up export files: different column orders, padding, NA and empty fields.
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/a.csv", "w") as f:
        f.write("date,geoRegion,altersklasse,vaccination_status,entries,sumTotal,pop,inz_entries,version\n")
        f.write("202105, CH ,80+,not_vaccinated,1e5,7,NA,1.5,2021-02-09T08:00:00Z\n")
    with open(f"{scratch}/csv/b.csv", "w") as f:
        f.write("version,pop,inz_entries,vaccination_status,geoRegion,sumTotal,date,entries,altersklasse\n")
        f.write("2021-02-16T08:00:00.5+01:00,  1000 ,,all,CH,3,202106,2, \n")
    got = sorted(read_feed_csv(spark, f"{scratch}/csv", HOSP_WEEKLY_SCHEMA).collect(), key=lambda r: r.date)
    assert [tuple(r) for r in got] == [
        (202105, "CH", "80+", "not_vaccinated", 100000, 7, None, 1.5, dt.datetime(2021, 2, 9, 8, 0)),
        (202106, "CH", None, "all", 2, 3, 1000, None, dt.datetime(2021, 2, 16, 7, 0, 0, 500000)),
    ]


def test_stream_resumes_with_new_files_only(spark, data_root, scratch):
    raw = read_table(spark, os.path.join(data_root, "odd"), "tests_daily")
    tagged = raw.withColumn("_p", F.pmod(F.xxhash64(*raw.columns), F.lit(4)))
    folder = f"{scratch}/arrivals"
    for part in (0, 1):
        tagged.where(F.col("_p") == part).drop("_p").write.parquet(f"{folder}/part={part}")
    root = f"{scratch}/resume"
    files = f"{folder}/*/*.parquet"
    first = streams.canton_stream_daily(spark, files, root)
    assert _same(first, daily.canton_daily_tests(current_tests(tagged.where(F.col("_p") <= 1).drop("_p"))))
    for part in (2, 3):
        tagged.where(F.col("_p") == part).drop("_p").write.parquet(f"{folder}/part={part}")
    final = streams.canton_stream_daily(spark, files, root)
    assert _same(final, daily.canton_daily_tests(current_tests(raw)))


def test_chart_refresh_writes_each_chart_dataset(spark, data_root, scratch):
    from epiframe.plans import charts

    folder = os.path.join(data_root, "odd")
    feeds, out = TableStore(spark, f"{scratch}/feeds"), TableStore(spark, f"{scratch}/reports")
    summary = reports.chart_refresh(
        spark, f"{folder}/hosp_weekly.parquet", f"{folder}/death_weekly.parquet", feeds, out
    )
    panel = cohorts.weekly_panel(current_weekly(read_table(spark, folder, "hosp_weekly")))
    overview = cohorts.cohort_overview(panel)
    expected = {
        "hosp_incidence_series": charts.incidence_series(overview),
        "actual_vs_counterfactual": charts.actual_vs_counterfactual(overview),
        "counterfactual_by_week_number": charts.counterfactual_by_week_number(cohorts.counterfactual(panel)),
        "death_incidence_series": charts.incidence_series(
            cohorts.weekly_panel(current_weekly(read_table(spark, folder, "death_weekly"))), since=False
        ),
        "share_comparison": charts.share_comparison(cohorts.period_overview(cohorts.period_shares(overview))),
    }
    counts = {(r.chart, r.geoRegion): r.rows for r in summary.collect()}
    for name, df in expected.items():
        assert _same(out.read(name), df), name
        per_region = {g: n for (c, g), n in counts.items() if c == name}
        assert sum(per_region.values()) == df.count()


def test_input_fingerprint_changes_only_with_the_files(spark, scratch):
    from epiframe.jobs.ingest import input_fingerprint

    folder = f"{scratch}/landing"
    spark.range(10).write.parquet(f"{folder}/a")
    first = input_fingerprint(spark, folder)
    assert input_fingerprint(spark, folder) == first
    spark.range(5).write.parquet(f"{folder}/b")
    assert input_fingerprint(spark, folder) != first
