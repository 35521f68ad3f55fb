import pytest
from pyspark.sql import functions as F

from epiframe.operators.joins import left_join_keys, left_join_natural
from epiframe.operators.reshape import pivot_wide, unpivot_long
from epiframe.sources.portal import latest_links, nth_link, page_links
from epiframe.sources.feeds import PORTAL_PAGES_SCHEMA

# A made-up page: an anchor inside a comment and one inside a script must not count.
PAGE = (
    '<!-- <a href="/no"> --><a name="top">t</a><article><A HREF=\'/b\'>b</A>'
    '<script>"<a href=/no>"</script><a class=x href=/c.csv?a=1&amp;b=2>c</a>'
)


def _pages(spark, rows):
    return spark.createDataFrame(rows, PORTAL_PAGES_SCHEMA)


def test_links_in_document_order(spark):
    import datetime as dt

    t = dt.datetime(2022, 1, 1)
    pages = _pages(spark, [(1, "u", PAGE, t), (2, "u", None, t)])
    links = [(r.page_id, r.position, r.href) for r in page_links(pages).orderBy("position").collect()]
    assert links == [(1, 1, None), (1, 2, "/b"), (1, 3, "/c.csv?a=1&b=2")]
    nth = {r.page_id: r.download_url for r in nth_link(pages, 3).collect()}
    assert nth == {1: "/c.csv?a=1&b=2", 2: None}
    assert nth_link(pages, 21).first().download_url is None


def test_latest_link_per_address(spark):
    import datetime as dt

    rows = [(1, "u", PAGE, dt.datetime(2022, 1, 1)), (2, "u", "<a href='/new'>", dt.datetime(2022, 2, 1)),
            (3, "v", "<a href=/v>", dt.datetime(2022, 1, 1)), (4, None, "<a href=/x>", dt.datetime(2023, 1, 1))]
    got = {r.url: (r.page_id, r.download_url) for r in latest_links(_pages(spark, rows), 1).collect()}
    assert got == {"u": (2, "/new"), "v": (3, "/v")}


def test_null_safe_left_joins(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, pop long")
    right = spark.createDataFrame([(None, 5), ("a", 6), ("a", 7)], "k string, pop long")
    got = sorted(left_join_keys(left, right, ["k"]).collect(), key=lambda r: (r.k is None, r.k or "", r.pop_y or 0))
    assert [tuple(r) for r in got] == [("a", 2, 6), ("a", 2, 7), ("b", 3, None), (None, 1, 5)]
    assert sorted(map(tuple, left_join_natural(left, right).collect()), key=str) == sorted(map(tuple, left.collect()), key=str)


def test_pivot_and_unpivot_round_trip(spark):
    long = spark.createDataFrame([("w1", "v", 1), ("w1", "u", 2), ("w2", "v", 3)], "w string, s string, x long")
    wide = pivot_wide(long, ["w"], "s", "x", ["v", "u"])
    assert sorted(map(tuple, wide.collect())) == [("w1", 1, 2), ("w2", 3, None)]
    back = unpivot_long(wide, ["w"], ["v", "u"], "s", "x").where(F.col("x").isNotNull())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, long.collect()))
    twice = long.unionByName(long.limit(1))
    with pytest.raises(Exception):
        pivot_wide(twice, ["w"], "s", "x", ["v", "u"]).collect()
