"""Column expressions for parsing and canonicalizing URLs, tolerant of malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the host, port, path and query. Ignores the optional scheme, userinfo and fragment.
_URL_PATTERN = (
    r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host, or an empty string if there is none."""
    return _part(url, 1)


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages and subdomains together.

    ``https://www.Example.com:443/a?y=2&x=1#top`` becomes ``com,example)/a?x=1&y=2``. Keys contain
    no whitespace or control characters. A null URL is treated as an empty string.
    """
    host = F.regexp_replace(extract_host(url), r"^www\d*\.|\.$", "")
    port = F.regexp_replace(_part(url, 2), r"^:(80|443)?$", "")
    query = F.array_join(F.sort_array(F.split(_part(url, 4), "&")), "&")
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.regexp_replace(_part(url, 3), "^/?", ")/"),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)),
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), _URL_PATTERN, group
    )
