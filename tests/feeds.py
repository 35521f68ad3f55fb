"""Small feed tables built by the tests. All values are made up."""

from __future__ import annotations

import datetime as dt

from epiframe.sources.feeds import HOSP_WEEKLY_SCHEMA, TESTS_DAILY_SCHEMA

V1 = dt.datetime(2022, 1, 10, 8, 0, 0)


def weekly(spark, rows, region="CH", version=V1):
    """Rows of (date, age, status, entries, sumTotal, pop, inz_entries) as a weekly feed."""
    full = [(d, region, a, s, e, t, p, i, version) for d, a, s, e, t, p, i in rows]
    return spark.createDataFrame(full, HOSP_WEEKLY_SCHEMA)


def daily_feed(spark, rows, version=V1):
    """Rows of (geoRegion, canton, datum, entries, pos, neg, share, pop) as a daily test feed."""
    return spark.createDataFrame([r + (version,) for r in rows], TESTS_DAILY_SCHEMA)


# A weekly panel with ties in rounding, zero denominators and rows the panel drops.
PANEL_ROWS = [
    (202152, "60 - 69", "fully_vaccinated", 8, 8, 400000, 2.0),
    (202152, "60 - 69", "not_vaccinated", 20, 20, 100000, 20.0),
    (202152, "80+", "fully_vaccinated", 2, 2, 200000, 1.0),
    (202152, "80+", "not_vaccinated", 62, 62, 50000, 124.0),
    (202201, "60 - 69", "fully_vaccinated", 0, 8, 400000, 0.0),
    (202201, "60 - 69", "not_vaccinated", 10, 30, 100000, 10.0),
    (202201, "80+", "fully_vaccinated", 0, 2, 200000, 0.0),
    (202201, "80+", "not_vaccinated", 0, 62, 50000, 0.0),
    (202152, "all", "fully_vaccinated", 10, 10, 600000, 1.67),
    (202152, "Unbekannt", "not_vaccinated", 1, 1, None, None),
    (202152, "80+", "partially_vaccinated", 3, 3, 10000, 30.0),
    (202152, None, "not_vaccinated", 1, 1, 1000, 100.0),
]

# Missing values and missing statuses.
GAPS_ROWS = [
    (202140, "A", "fully_vaccinated", 4, 4, 100000, 4.0),
    (202140, "B", "not_vaccinated", 6, 6, 50000, 12.0),
    (202140, "C", "fully_vaccinated", 1, 1, 100000, 1.0),
    (202140, "C", "not_vaccinated", 5, 5, None, None),
]
