"""Reference SQL (DuckDB) for link extraction from the fetched portal pages.

The patterns are those of :mod:`epiframe.sources.portal`, written for DuckDB's
regular expressions.
"""

from __future__ import annotations

_HIDDEN = r"(?is)<!--.*?(-->|$)|<script\b[^>]*>.*?(</script\s*>|$)|<style\b[^>]*>.*?(</style\s*>|$)"
_ANCHOR = r"(?i)<a([\s/][^>]*)?>"
_HREF = r"""(?i)(?:^|[\s/])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""


def _q(pattern: str) -> str:
    return "'" + pattern.replace("'", "''") + "'"


def _href(a: str) -> str:
    value = " || ".join(f"coalesce(regexp_extract({a}, {_q(_HREF)}, {g}), '')" for g in (1, 2, 3))
    decoded = value
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        decoded = f"replace({decoded}, {_q(entity)}, {_q(char)})"
    return f"(CASE WHEN regexp_matches({a}, {_q(_HREF)}) THEN {decoded} END)"


_ANCHORS = (
    f"anchors AS (SELECT page_id, url, fetched_at, regexp_extract_all(regexp_replace(html, {_q(_HIDDEN)}, '', 'g'), "
    f"{_q(_ANCHOR)}, 1) AS attrs FROM portal_pages), "
    f"links AS (SELECT page_id, url, fetched_at, list_transform(attrs, lambda a: {_href('a')}) AS hrefs FROM anchors)"
)

PAGE_LINKS_SQL = (
    f"WITH {_ANCHORS} SELECT page_id, CAST(unnest(generate_series(1, len(hrefs))) AS INTEGER) AS position, "
    f"unnest(hrefs) AS href FROM links"
)

FEED_DOWNLOAD_URL_SQL = (
    f"WITH {_ANCHORS} SELECT page_id, url, timezone('UTC', fetched_at) AS fetched_at, hrefs[21] AS download_url FROM links"
)

LATEST_FEED_URLS_SQL = (
    f"WITH {_ANCHORS} SELECT url, page_id, timezone('UTC', fetched_at) AS fetched_at, hrefs[21] AS download_url "
    f"FROM links WHERE url IS NOT NULL "
    f"QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1"
)
