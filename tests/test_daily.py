import datetime as dt
import random

from pyspark.sql import functions as F

from epiframe.operators.current import current_capacity, current_tests
from epiframe.plans import capacity, daily
from epiframe.sources.feeds import CAPACITY_DAILY_SCHEMA
from tests.feeds import daily_feed

START = dt.date(2021, 1, 1)


def _series(region="CH", days=15, skip=(), null_pos=()):
    """A made-up daily series: 100 tests a day, ``i`` positives on day ``i``."""
    rows = []
    for i in range(1, days + 1):
        if i in skip:
            continue
        pos = None if i in null_pos else i
        rows.append((region, None, START + dt.timedelta(days=i - 1), 100, pos, 100 - i, float(i), 800000))
    return rows


def _trends(spark, rows):
    return {r.datum.day: r for r in daily.testing_trends(current_tests(daily_feed(spark, rows))).collect()}


def test_trailing_row_windows(spark):
    rows = _trends(spark, _series() + _series(region="R1"))
    assert rows[6].tests_7dsum is None and rows[6].pos_7davg is None
    assert (rows[7].tests_7dsum, rows[7].pos_7dsum, rows[7].neg_7dsum, rows[7].pos_7davg) == (700, 28, 672, 4.0)
    assert rows[7].pos_14davg is None and rows[7].pos_anteil_7davg == 4.0 and rows[7].date == "202101"
    assert (rows[8].pos_7dsum, rows[8].pos_7davg, rows[8].date) == (35, 5.0, "202102")
    assert (rows[14].pos_7dsum, rows[14].pos_14davg) == (77, 8.0)
    assert (rows[15].pos_7dsum, rows[15].pos_14davg, rows[15].date) == (84, 8.0, "202103")


def test_null_term_blanks_each_frame_holding_it(spark):
    rows = _trends(spark, _series(null_pos={8}))
    assert all(rows[d].pos_7dsum is None for d in range(8, 15))
    assert rows[15].pos_7dsum == 84


def test_frames_count_rows_not_days(spark):
    rows = _trends(spark, _series(skip={8}))
    assert rows[9].pos_7dsum == 36


def test_calendar_window_shrinks_over_gaps(spark):
    rows = {r.datum.day: r for r in daily.calendar_rolling_tests(current_tests(daily_feed(spark, _series(skip={8})))).collect()}
    assert rows[9].days_present == 6 and rows[9].pos_7d == 3 + 4 + 5 + 6 + 7 + 9
    assert rows[1].days_present == 1 and rows[1].positivity_7d == 1.0


def test_missing_days_match_brute_force(spark):
    random.seed(7)
    rows = []
    for region in ("A", "B", "C"):
        days = sorted(random.sample(range(60), 40))
        rows += [(region, None, START + dt.timedelta(days=d), 1, 0, 1, 0.0, 1) for d in days]
    got = {(r.geoRegion, r.datum) for r in daily.missing_days(current_tests(daily_feed(spark, rows))).collect()}
    want = set()
    for region in ("A", "B", "C"):
        present = {r[2] for r in rows if r[0] == region}
        lo, hi = min(present), max(present)
        want |= {(region, lo + dt.timedelta(days=i)) for i in range((hi - lo).days) if lo + dt.timedelta(days=i) not in present}
    assert got == want


def test_top_regions_match_brute_force(spark):
    random.seed(3)
    rows = []
    for r in range(300):
        for d in range(7):
            tests = random.choice([50, 120, 400])
            rows.append((f"D{r:03d}", "K01", START + dt.timedelta(days=d), tests, random.randint(0, tests // 4), 0, 0.0, 1))
    weekly = daily.weekly_tests_by_region(current_tests(daily_feed(spark, rows)))
    got = [(r["rank"], r.geoRegion) for r in daily.top_positivity_regions(weekly, buckets=8).orderBy("rank").collect()]
    eligible = sorted(
        ((r.positivity, r.geoRegion) for r in weekly.collect() if r.tests >= 100 and r.positivity is not None),
        key=lambda t: (-t[0], t[1]),
    )
    assert got == [(i + 1, g) for i, (_, g) in enumerate(eligible[:10])]


def test_canton_totals_skip_nulls_and_count_them(spark):
    day = START
    rows = [("D1", "K01", day, 10, 1, 9, 10.0, 1), ("D2", " K01 ", day, None, 2, 0, 0.0, 1), ("CH", None, day, 5, 1, 4, 20.0, 1)]
    got = daily.canton_daily_tests(current_tests(daily_feed(spark, rows))).collect()
    assert [(r.canton, r.districts, r.tests, r.positives, r.null_rows, r.positivity) for r in got] == [
        ("K01", 2, 10, 3, 1, 30.0)
    ]


def test_capacity_projection_by_position(spark):
    row = (START, " CH ") + tuple(range(3, 46))
    other = (START, "D000001") + tuple(range(3, 46))
    cap = current_capacity(spark.createDataFrame([row, row, other], CAPACITY_DAILY_SCHEMA))
    out = capacity.capacity_series(cap)
    assert out.columns == ["datum", "date", "year", "kw", "geoRegion"] + [f"m{i:02d}" for i in list(range(3, 13)) + list(range(32, 42))]
    first = out.collect()
    assert len(first) == 1 and first[0].date == "202101" and first[0].m41 == 41


def test_revisions_and_freshness(spark):
    v1, v2 = dt.datetime(2021, 1, 2), dt.datetime(2021, 3, 1)
    base = ("A", "K01", START, 10, 1, 9, 10.0, 1)
    raw = daily_feed(spark, [base], v1).unionByName(daily_feed(spark, [base[:3] + (12,) + base[4:]], v2))
    rev = daily.revision_report(raw).first()
    assert (rev.versions, rev.first_entries, rev.last_entries, rev.change) == (2, 10, 12, 2)
    fresh = daily.feed_freshness(raw).first()
    assert (fresh.rows, fresh.revised_days, fresh.last_version) == (1, 1, v2)
    assert current_tests(raw).first().entries == 12
    assert current_tests(raw.where(F.col("version") <= F.lit(v1))).first().entries == 10
