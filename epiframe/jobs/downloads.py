"""From fetched portal pages to one current admissions table.

Pages are fetched again and again, and a dataset's download link changes with each
release. Downloaded files lie in a landing folder, each link's in a folder of its
own (:func:`landing_folder`). Only the files behind the current links are read.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.jobs.ingest import HOSP_FEED, input_fingerprint, read_current, replace_table
from epiframe.jobs.store import TableStore
from epiframe.sources.csv import read_feed_csv
from epiframe.sources.portal import latest_links

#: Admissions with the link whose file held the row.
LINKED_ADMISSIONS = replace(
    HOSP_FEED,
    name="linked_admissions",
    schema=T.StructType([*HOSP_FEED.schema.fields, T.StructField("download_url", T.StringType())]),
)


def landing_folder(url: Column) -> Column:
    """Name of the folder that holds a link's files: any link makes a valid name of fixed length."""
    return F.concat(F.lit("link="), F.sha2(url, 256))


def _landed(path: str) -> Column:
    return F.regexp_extract(path, r"/(link=[0-9a-f]{64})/", 1)


def portal_feed_load(spark: SparkSession, pages: DataFrame, landing: str, feeds: TableStore, position: int = 21) -> DataFrame:
    """Make the admissions table hold the files behind each dataset's current download link, and return it.

    The current link is the ``position``-th of the address's latest page. Addresses
    without one, and links without a file, load nothing. A row that several files
    hold counts once, with the first of their links. A new release replaces the table in
    one commit, so no row of an outdated link stays. Rerun on unchanged files, the job
    changes nothing.

    The driver sees one folder name per current link, as it does for any folder that
    Spark reads.
    """
    links = latest_links(pages, position).where("download_url is not null").select("download_url").distinct()
    links = links.withColumn("folder", landing_folder(F.col("download_url")))
    rows, source = spark.createDataFrame([], LINKED_ADMISSIONS.schema), "none"
    if not links.isEmpty():
        # The binary source lists the files; without its content column it opens none.
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
        found = listed.select(_landed("path").alias("folder")).distinct().join(links, "folder", "left_semi")
        paths = sorted(f"{landing.rstrip('/')}/{row.folder}" for row in found.toLocalIterator())
        if paths:
            names = HOSP_FEED.schema.names
            read = read_feed_csv(spark, paths, HOSP_FEED.schema, file_column="file").withColumn("folder", _landed("file"))
            rows = read.join(links, "folder").groupBy(*names).agg(F.min("download_url").alias("download_url"))
            source = f"files:{input_fingerprint(spark, paths)}"
    replace_table(feeds, LINKED_ADMISSIONS, rows, source)
    return read_current(feeds, LINKED_ADMISSIONS)
