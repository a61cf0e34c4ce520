"""Column expressions for parsing and normalizing URLs. They return null for input that is not an absolute URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    unhex,
    upper,
    when,
)

# Captures scheme, host, port, path and query, per RFC 3986. Older archives wrap URLs in angle brackets.
_URL_PATTERN = r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:>\s]+)(?::(\d*))?([^?#>]*)(?:\?([^#>]*))?"
_SCHEME, _HOST, _PORT, _PATH, _QUERY = range(1, 6)
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"^(?i)(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Percent-encodings of unreserved characters (letters, digits, - . _ and ~), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"^(?i)(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def extract_host(url: Column) -> Column:
    return nullif(
        rtrim(lower(regexp_extract(url, _URL_PATTERN, _HOST)), lit(".")), lit("")
    )


def extract_section(url: Column) -> Column:
    """Return the first directory in the path, or an empty string for a top-level page."""
    return when(
        extract_host(url).isNotNull(),
        regexp_extract(regexp_extract(url, _URL_PATTERN, _PATH), "^/([^/]*)/", 1),
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form.

    Lowercases the scheme and host, and decodes unnecessary escapes. Removes credentials, default ports, dot segments,
    tracking parameters and the fragment. The remaining parameters are stably sorted by name.
    """
    scheme, port, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group)
        for group in (_SCHEME, _PORT, _PATH, _QUERY)
    )
    is_default = (port == "") | concat(lower(scheme), lit(":"), port).isin(
        "http:80", "https:443"
    )
    port = when(is_default, "").otherwise(concat(lit(":"), port))
    query = nullif(_sort_query_params(_normalize_percent_encoding(query)), lit(""))
    resource = concat_ws(
        "?", _remove_dot_segments(_normalize_percent_encoding(path)), query
    )
    return concat(lower(scheme), lit("://"), extract_host(url), port, resource)


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column, index: Column) -> Column:
        code = left(part, lit(2))
        rest = substr(part, lit(3))
        escape = when(
            part.rlike(_UNRESERVED_ESCAPE_PATTERN), unhex(code).cast("string")
        )
        escape = escape.when(
            part.rlike(r"^\p{XDigit}{2}"), concat(lit("%"), upper(code))
        )
        return when(index == 0, part).otherwise(
            concat(escape.otherwise(concat(lit("%"), code)), rest)
        )

    return array_join(transform(split(text, "%"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        resolved = when(segment.isin("..", "../"), regexp_replace(acc, "[^/]*/$", ""))
        return resolved.when(segment.isin(".", "./"), acc).otherwise(
            concat(acc, segment)
        )

    return concat(
        lit("/"),
        aggregate(split(substr(path, lit(2)), "(?<=/)"), lit(""), resolve_segment),
    )


def _sort_query_params(query: Column) -> Column:
    params = F.filter(
        split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    keyed_params = transform(
        params,
        lambda pair, i: struct(substring_index(pair, "=", 1), i, pair.alias("pair")),
    )
    return array_join(sort_array(keyed_params)["pair"], "&")
