"""SQL expression builders for parsing and canonicalizing URLs."""

from barsignals.llm.text import let, lower_ascii

_URL_PARTS_PATTERN = r"r'://([^/?#]*)([^?#]*)\??([^#]*)'"
# Tracking parameters, which only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"r'(?i)^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|$)'"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"r'(?i)^(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)'"


def extract_host(url: str) -> str:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    return lower_ascii(_part(url, 1))


def extract_path(url: str) -> str:
    """Extract the path, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _part(url, 2)


def canonicalize_url(url: str) -> str:
    """Normalize common variants of a URL to one canonical form, or null if there is no host.

    Removes the scheme, user info, ``www.``, default port, fragment, tracking parameters, dot
    segments, unnecessary percent-encoding, and repeated or trailing slashes. Lowercases the host
    and sorts the query parameters. The path keeps its case.
    """
    host = (
        rf"regexp_replace({extract_host(url)}, r'^(.*@)?(www\.)?|\.?(:80|:443)?$', '')"
    )
    segments = f"filter(split({_normalize_percent_encoding(extract_path(url))}, '/'), s -> s NOT IN ('', '.'))"
    parameters = f"""sort_array(filter(
        split({_normalize_percent_encoding(_part(url, 3))}, '&'),
        parameter -> parameter != '' AND parameter NOT RLIKE {_TRACKING_PARAM_PATTERN}))"""
    query = f"concat_ws('?', '', nullif(array_join({parameters}, '&'), ''))"
    return (
        f"concat(nullif({host}, ''), '/', {_resolve_dot_segments(segments)}, {query})"
    )


def _part(url: str, group: int) -> str:
    return f"regexp_extract(coalesce({url}, ''), {_URL_PARTS_PATTERN}, {group})"


def _resolve_dot_segments(segments: str) -> str:
    """Join path segments with slashes, resolving each ``..`` to the parent path."""
    parent = (
        "left(walked, length(walked) - length(substring_index(walked, '/', -1)) - 1)"
    )
    resolved = f"aggregate(parts, '', (walked, s) -> IF(s = '..', {parent}, concat(walked, '/', s)))"
    path = f"IF(array_contains(parts, '..'), substring({resolved}, 2), array_join(parts, '/'))"
    return let("parts", segments, path)


def _normalize_percent_encoding(text: str) -> str:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""
    normalized_escape = let(
        "code",
        "left(piece, 2)",
        f"IF(code RLIKE {_UNRESERVED_ESCAPE_PATTERN}, string(unhex(code)), concat('%', upper(code)))",
    )
    return f"""array_join(transform(
        split({text}, '%'),
        (piece, i) -> IF(i = 0, piece, concat({normalized_escape}, substring(piece, 3)))), '')"""
