"""Link extraction from fetched portal pages.

A dataset page lists its resources as anchors; the download link of a feed is
the anchor at a fixed position. Pages are parsed with regular expressions on
the executors: comments, script and style elements are removed, anchor start
tags (``<a ...>`` in any case) are found in document order, and the ``href``
attribute is read whether its value is double-quoted, single-quoted or bare.
The basic entities ``&amp; &lt; &gt; &quot; &#39;`` are decoded. Known limit:
a ``>`` inside an attribute value ends the tag early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = r"(?is)<!--.*?(-->|$)|<script(?=[\s/>])[^>]*>.*?(</script\s*>|$)|<style(?=[\s/>])[^>]*>.*?(</style\s*>|$)"
_ANCHOR = r"(?i)<a([\s/][^>]*)?>"
# An attribute with its value, which may be double-quoted, single-quoted or bare.
_ATTRIBUTE = r"""([^\s/>=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
# The five basic HTML entities and their characters; &amp; is decoded last so
# that "&amp;lt;" becomes "&lt;" and not "<".
_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def _decode(c: Column) -> Column:
    for entity, char in _ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def _href(attributes: Column) -> Column:
    named = F.filter(
        F.regexp_extract_all(attributes, F.lit(_ATTRIBUTE), F.lit(0)), lambda one: one.rlike(r"(?i)^href\s*=")
    )
    first = F.get(named, F.lit(0))
    value = F.concat(*[F.regexp_extract(first, _ATTRIBUTE, group) for group in (2, 3, 4)])
    return F.when(F.size(named) > 0, _decode(value))


def anchor_attributes(html: Column | str) -> Column:
    """Array of each anchor's attribute text, in document order; NULL for NULL html."""
    html = F.col(html) if isinstance(html, str) else html
    visible = F.regexp_replace(html, _HIDDEN, "")
    return F.regexp_extract_all(visible, F.lit(_ANCHOR), F.lit(1))


def link_array(html: Column | str) -> Column:
    """Array of each anchor's decoded ``href`` (NULL where it has none)."""
    return F.transform(anchor_attributes(html), _href)


def page_links(pages: DataFrame) -> DataFrame:
    """One row per anchor: ``(page_id, position, href)``, positions counted from 1."""
    exploded = pages.select("page_id", F.posexplode(anchor_attributes("html")).alias("pos", "attrs"))
    return exploded.select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"), _href(F.col("attrs")).alias("href")
    )


def nth_link(pages: DataFrame, n: int = 21) -> DataFrame:
    """Each page's ``n``-th link (1-based), NULL past the end; no shuffle."""
    return pages.select(
        "page_id", "url", "fetched_at",
        F.try_element_at(link_array("html"), F.lit(n)).alias("download_url"),
    )


def latest_links(pages: DataFrame, n: int = 21) -> DataFrame:
    """Per dataset address, the ``n``-th link of its most recently fetched page.

    Ties on the fetch time go to the greatest page id. The link is picked per
    page before the shuffle, so only small rows move.
    """
    latest = F.max(F.struct("fetched_at", "page_id", "download_url"))
    return (
        nth_link(pages.where(F.col("url").isNotNull()), n)
        .groupBy("url")
        .agg(latest.alias("_latest"))
        .select(
            "url",
            F.col("_latest.page_id").alias("page_id"),
            F.col("_latest.fetched_at").alias("fetched_at"),
            F.col("_latest.download_url").alias("download_url"),
        )
    )
