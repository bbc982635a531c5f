"""Normalize URLs so that equivalent forms match the same list entries.

A URL is parsed into a host and a list of segments: a `/segment` for each path component, followed
by a `?parameter` or `&parameter` for each query parameter. The scheme, user info, port and fragment
are dropped.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.llm.expressions import bind, running

_URL_PATTERN = (
    r"\A\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/\\?#]*@)?"
    r"(\[[^\]/]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#\s]*)(?:\?([^#\s]*))?"
)
_HOST, _PATH, _QUERY = 1, 2, 3
# java.net.IDN flag that allows code points newer than the IDNA standard.
_ALLOW_UNASSIGNED = 1
# Characters that stay percent-encoded because decoding them would change how a URL is parsed.
_DELIMITERS = "%/\\?&# \t\n\v\f\r"


def extract_host(url: Column) -> Column:
    """Return the lowercase ASCII (Punycode) host without wildcards, or an empty string if absent."""

    def to_ascii(host: Column) -> Column:
        idn_flags = F.lit(_ALLOW_UNASSIGNED)
        converted = F.try_reflect(
            F.lit("java.net.IDN"), F.lit("toASCII"), host, idn_flags
        )
        return F.coalesce(F.when(host.rlike(r"[^\x00-\x7F]"), converted), host)

    labels = F.split(
        F.lower(_normalize_escapes(_extract_url_part(url, _HOST))), "[.。．｡]"
    )
    return bind(
        F.concat_ws(".", F.array_remove(F.array_remove(labels, ""), "*")), to_ascii
    )


def extract_segments(url: Column) -> Column:
    """Return the path and query segments, preserving case.

    Percent-encoding is normalized and dot segments are resolved.
    """

    def split_component(group_index: int, separators: str) -> Column:
        parts = F.array_remove(
            F.split(_extract_url_part(url, group_index), separators), ""
        )
        return F.transform(parts, lambda part: _normalize_escapes(part))

    segments = bind(
        F.array_remove(split_component(_PATH, r"[/\\]"), "."), _resolve_parent_segments
    )
    query_params = split_component(_QUERY, "&")
    return F.concat(
        F.transform(segments, lambda segment: F.concat(F.lit("/"), segment)),
        F.transform(
            query_params, lambda p, i: F.concat(F.when(i == 0, "?").otherwise("&"), p)
        ),
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)


def _normalize_escapes(text: Column) -> Column:
    """Percent-decode all but delimiters. Return `text` unchanged if its escapes are not UTF-8."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    for delimiter in _DELIMITERS:
        decoded = F.replace(decoded, F.lit(delimiter), F.lit(f"%{ord(delimiter):02X}"))
    validated = bind(
        decoded,
        lambda value: F.when(~value.contains("\N{REPLACEMENT CHARACTER}"), value),
    )
    return F.coalesce(F.when(text.contains("%"), validated), text)


def _resolve_parent_segments(segments: Column) -> Column:
    """Resolve `..` segments in linear time.

    Compute a running sum from right to left, with -1 for `..` and +1 for any other segment. Keep
    the segments at which the sum reaches a new positive maximum.
    """
    depth_deltas = F.transform(
        F.reverse(segments), lambda segment: F.when(segment == "..", -1).otherwise(1)
    )

    def keep_new_maxima(running_max: Column) -> Column:
        return F.filter(
            segments,
            lambda _, i: running_max[i] > F.zeroifnull(F.get(running_max, i + 1)),
        )

    resolved = bind(
        F.reverse(running(running(depth_deltas, operator.add), F.greatest)),
        keep_new_maxima,
    )
    return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)
