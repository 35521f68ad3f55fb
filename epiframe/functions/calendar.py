"""Week numbering used by the feeds.

Weekly feeds carry the week as the integer ``YYYYWW``. Daily feeds are keyed
by a calendar day and numbered in seven-day blocks counted from 1 January
(1-7 January is week 1, 31 December of a leap year is day 366 and week 53);
this is not the ISO week.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epiframe.functions.text import pad_left, paste


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_week_key(c: Column | str) -> tuple[Column, Column]:
    """``(year, kw)`` from a ``YYYYWW`` key: its first four and last two digits."""
    text = _col(c).cast("string")
    year = F.left(text, F.lit(4)).try_cast("int")
    kw = F.right(text, F.lit(2)).try_cast("int")
    return year, kw


def day_week(c: Column | str) -> Column:
    """Seven-day block of the year a day falls in, counted from 1 January."""
    return (F.floor((F.dayofyear(_col(c)) - F.lit(1)) / F.lit(7)) + F.lit(1)).cast("int")


def week_key_text(year: Column | str, kw: Column | str) -> Column:
    """The text key ``YYYYWW``: year followed by the week padded to two digits."""
    return paste(_col(year), pad_left(_col(kw), 2))


def iso_week_monday(year: Column | str, kw: Column | str) -> Column:
    """Monday of ISO week ``kw`` of ``year``; week 1 is the week holding 4 January.

    Consecutive weeks are seven days apart across a year end (202152 is
    followed by 202201), so windows over weeks can be framed in days.
    """
    jan4 = F.make_date(_col(year), F.lit(1), F.lit(4))
    first_monday = F.date_sub(jan4, F.weekday(jan4))
    return F.date_add(first_monday, (_col(kw) - F.lit(1)) * F.lit(7))
