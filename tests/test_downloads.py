"""Loading the files behind current download links. Pages and files are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from epiframe.jobs.downloads import landing_folder, portal_feed_load
from epiframe.jobs.store import TableStore
from epiframe.sources.feeds import PORTAL_PAGES_SCHEMA


def _land(spark, landing, url, text):
    folder = os.path.join(landing, spark.range(1).select(landing_folder(F.lit(url))).first()[0])
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as file:
        file.write(text)


def test_only_current_links_are_loaded(spark, scratch):
    day = lambda k: dt.datetime(2022, 1, k)
    pages = [(1, "u", "<a href=/old>", day(1)), (2, "u", "<a href=/new>", day(2)), (3, "v", "<a href=/v>", day(1)),
             (4, "w", "<a href=/nofile>", day(1)), (5, "x", "<a href=/x>", day(1)), (6, "x", "<b>no link</b>", day(2))]
    pages = spark.createDataFrame(pages, PORTAL_PAGES_SCHEMA)
    head, when = "date,geoRegion,altersklasse,vaccination_status,entries,version\n", "2022-01-05T00:00:00Z"
    both = f"202201,CH,80+,all,7,{when}\n"
    _land(spark, f"{scratch}/landing", "/new", f"{head}{both}202202,CH,80+,all,1,{when}\n202202,CH,80+,all,2,2022-01-09T00:00:00Z\n")
    _land(spark, f"{scratch}/landing", "/v", head + both)
    for url in ("/old", "/x"):
        _land(spark, f"{scratch}/landing", url, f"{head}202203,CH,80+,all,9,{when}\n")
    store = TableStore(spark, f"{scratch}/feeds")
    for _ in range(2):
        found = portal_feed_load(spark, pages, f"{scratch}/landing", store, position=1)
        assert {(r.date, r.entries, r.download_url) for r in found.collect()} == {(202201, 7, "/new"), (202202, 2, "/new")}
        assert found.count() == 2 and store.manifest()["version"] == 1


def test_pages_without_links_load_nothing(spark, scratch):
    pages = spark.createDataFrame([(1, "u", None, dt.datetime(2022, 1, 1))], PORTAL_PAGES_SCHEMA)
    assert portal_feed_load(spark, pages, f"{scratch}/none", TableStore(spark, f"{scratch}/feeds")).count() == 0


def test_a_new_release_replaces_the_old_one(spark, scratch):
    at = lambda k: dt.datetime(2022, 1, k)
    head, old = "date,geoRegion,altersklasse,vaccination_status,entries,version\n", "202201,CH,80+,all,7,2022-01-05T00:00:00Z\n202202,CH,80+,all,1,2022-01-05T00:00:00Z\n"
    _land(spark, f"{scratch}/landing", "/r1", head + old)
    _land(spark, f"{scratch}/landing", "/r2", head + old + "202203,CH,80+,all,4,2022-01-12T00:00:00Z\n")
    store, pages = TableStore(spark, f"{scratch}/feeds"), [(1, "u", "<a href=/r1>", at(1)), (2, "u", "<a href=/r2>", at(2)), (3, "u", "<b>gone</b>", at(3))]
    loaded = lambda count: sorted((r.date, r.download_url) for r in portal_feed_load(spark, spark.createDataFrame(pages[:count], PORTAL_PAGES_SCHEMA), f"{scratch}/landing", store, position=1).collect())
    assert loaded(1) == [(202201, "/r1"), (202202, "/r1")]
    assert loaded(2) == [(202201, "/r2"), (202202, "/r2"), (202203, "/r2")]
    assert loaded(3) == []
    assert loaded(1) == [(202201, "/r1"), (202202, "/r1")]
