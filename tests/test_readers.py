"""CSV exports with other columns than the schema, and odd anchors. All contents are made up."""

import os

import pytest
from pyspark.sql import types as T

from epiframe.sources.csv import read_feed_csv
from epiframe.sources.portal import page_links

SCHEMA = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])


def _write(folder, files):
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(text)


def test_extra_and_missing_columns_lose_no_records(spark, scratch):
    _write(scratch, {"x.csv": 'id,b,a\n1," x, ""y"" ",5\n2,NA,6,\n', "y.csv": "a\n7\n\n8\n", "z.csv": "b, a \n,9\nz\n"})
    rows = {(r.a, r.b) for r in read_feed_csv(spark, scratch, SCHEMA).collect()}
    assert rows == {(5, 'x, "y"'), (6, None), (7, None), (8, None), (9, None), (None, "z")}


def test_records_that_span_lines_are_returned_whole(spark, scratch):
    _write(scratch, {
        "x.csv": 'id,b,a\n1,"first\nsecond, ""third""\n\nlast",5\n2, "x" ,NA\n\n3,,"6"\n',
        "y.csv": '\ufeffa,b\n7,"\n8,y"\n9\n',
    })
    rows = {(r.a, r.b) for r in read_feed_csv(spark, scratch, SCHEMA, multi_line=True).collect()}
    assert rows == {(5, 'first\nsecond, "third"\n\nlast'), (None, "x"), (6, None), (7, "8,y"), (9, None)}


@pytest.mark.parametrize("multi_line", [False, True])
def test_both_ways_of_reading_agree_on_plain_files(spark, scratch, multi_line):
    _write(scratch, {"x.csv": 'b,a\n" p ",1e2\n"q, ""r""",\nNA,3\nNA,3\n', "y.csv": "a,b\n 4 , s \n"})
    rows = sorted(map(str, read_feed_csv(spark, scratch, SCHEMA, multi_line=multi_line).collect()))
    assert rows == sorted(["Row(a=100, b='p')", "Row(a=None, b='q, \"r\"')", "Row(a=3, b=None)", "Row(a=3, b=None)", "Row(a=4, b='s')"])


def test_a_file_without_any_known_column_is_an_error(spark, scratch):
    _write(scratch, {"x.csv": "c,d\n1,2\n"})
    with pytest.raises(Exception, match="no known column"):
        read_feed_csv(spark, scratch, SCHEMA).collect()


def test_href_is_read_from_its_own_attribute(spark):
    html = '<a title="see href=/no" href="/yes"></a><a class="x"href="/y"></a><script-x><a HREF=\'/z\'></a></script-x><a name=n></a>'
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert [r.href for r in page_links(pages).orderBy("position").collect()] == ["/yes", "/y", "/z", None]
