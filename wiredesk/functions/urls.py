"""Article URL parsing. Feeds send malformed URLs, so a strict URI parser is not used."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    when,
)

# Capture groups: host, path, query.
_HTTP_URL_PATTERN = r"(?i)\Ahttps?://([^/?#]*+)([^?#]*+)\??([^#]*+)"
_TRACKING_PREFIX = "utm_"


def extract_host(url: Column) -> Column:
    """Extract the lowercase host without a leading `www.`, or null for non-HTTP(S) URLs."""
    host = lower(regexp_extract(url, _HTTP_URL_PATTERN, 1))
    return when(url.rlike(r"(?i)\Ahttps?://"), regexp_replace(host, r"\Awww\.", ""))


def canonical_url(url: Column) -> Column:
    """Strip the scheme, `www.`, trailing slashes, tracking parameters and fragment from a URL."""
    path = rtrim(regexp_extract(url, _HTTP_URL_PATTERN, 2), lit("/"))
    query_params = F.filter(
        split(regexp_extract(url, _HTTP_URL_PATTERN, 3), "&"),
        lambda param: (param != "") & ~param.startswith(_TRACKING_PREFIX),
    )
    query = nullif(array_join(query_params, "&"), lit(""))
    return concat(extract_host(url), concat_ws("?", path, query))


def strip_query_and_fragment(url: Column) -> Column:
    """Return the URL up to its first `?` or `#`."""
    return regexp_extract(url, r"\A[^?#]*+", 0)
