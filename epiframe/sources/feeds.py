"""Declared schemas of the four feeds and how to read them.

Columns are bound by name, never by position, so files with extra or
reordered columns read the same. The hospital capacity feed is the exception
in one way: its measures are known only by position, so its schema is kept in
file order and later projections address columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HOSP_WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.IntegerType()),
        T.StructField("geoRegion", T.StringType()),
        T.StructField("altersklasse", T.StringType()),
        T.StructField("vaccination_status", T.StringType()),
        T.StructField("entries", T.LongType()),
        T.StructField("sumTotal", T.LongType()),
        T.StructField("pop", T.LongType()),
        T.StructField("inz_entries", T.DoubleType()),
        T.StructField("version", T.TimestampType()),
    ]
)

# Deaths are published in exactly the layout of the admissions.
DEATH_WEEKLY_SCHEMA = HOSP_WEEKLY_SCHEMA

TESTS_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("geoRegion", T.StringType()),
        T.StructField("canton", T.StringType()),
        T.StructField("datum", T.DateType()),
        T.StructField("entries", T.LongType()),
        T.StructField("entries_pos", T.LongType()),
        T.StructField("entries_neg", T.LongType()),
        T.StructField("pos_anteil", T.DoubleType()),
        T.StructField("pop", T.LongType()),
        T.StructField("version", T.TimestampType()),
    ]
)

# The capacity feed: the day, the region, then 43 measures m03 ... m45.
CAPACITY_DAILY_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("geoRegion", T.StringType())]
    + [T.StructField(f"m{i:02d}", T.LongType()) for i in range(3, 46)]
)

PORTAL_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

FEED_SCHEMAS = {
    "hosp_weekly": HOSP_WEEKLY_SCHEMA,
    "death_weekly": DEATH_WEEKLY_SCHEMA,
    "tests_daily": TESTS_DAILY_SCHEMA,
    "capacity_daily": CAPACITY_DAILY_SCHEMA,
    "portal_pages": PORTAL_PAGES_SCHEMA,
}


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet feed files with a declared schema, columns bound by name."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the feed ``name`` stored as ``<folder>/<name>.parquet``."""
    return read_feed(spark, f"{folder.rstrip('/')}/{name}.parquet", FEED_SCHEMAS[name])
