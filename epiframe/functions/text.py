"""Text rules of the feeds: trimming, padding and the two kinds of concatenation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_to_null(c: Column | str) -> Column:
    """Drop surrounding white space; empty text becomes NULL. Case is kept."""
    trimmed = F.trim(_col(c), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def pad_left(c: Column | str, width: int, pad: str = "0") -> Column:
    """Pad on the left to ``width``; longer text is kept whole, never cut."""
    s = _col(c).cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, pad))


def paste(*parts: Column | str) -> Column:
    """Concatenate where a NULL part is written as the text ``NA``."""
    return F.concat(*[F.coalesce(_col(p).cast("string"), F.lit("NA")) for p in parts])


def concat_strict(*parts: Column | str, sep: str = "") -> Column:
    """Concatenate with a separator; any NULL part makes the result NULL."""
    items: list[Column] = []
    for i, p in enumerate(parts):
        if i and sep:
            items.append(F.lit(sep))
        items.append(_col(p).cast("string"))
    return F.concat(*items)


def label_two_ways(test: Column, when_true: str, when_false: str) -> Column:
    """Recode a condition into one of two labels; a NULL condition gives NULL."""
    return F.when(test, F.lit(when_true)).when(~test, F.lit(when_false))
