"""Strict parsing of numbers and timestamps from strings. Invalid input becomes null.

Spark's casts accept values that are invalid in the feeds (``1d``, ``0x1p3``, ``NaN``, a bare
date), so each cast is guarded by a regex.
"""

from barsignals.functions.sql import is_finite

DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:Z|[+-]\d\d:\d\d)"


def full_match_pattern(pattern: str) -> str:
    """Build a regex literal that matches the entire string, ignoring surrounding spaces."""
    return rf"r'\A *+{pattern} *+\z'"


def is_number(text: str) -> str:
    """Check for a decimal number that is finite when cast to a double."""
    return f"({text} RLIKE {full_match_pattern(DECIMAL_PATTERN)} AND {is_finite(f'try_cast({text} AS DOUBLE)')})"


def number(text: str) -> str:
    """Parse a double, or return null if :func:`is_number` rejects the string."""
    return f"IF({is_number(text)}, try_cast({text} AS DOUBLE), NULL)"


def is_timestamp(text: str) -> str:
    """Check for a valid timestamp like ``2024-01-31T09:00:00Z`` or ``2024-01-31T11:00:00+02:00``."""
    return f"({text} RLIKE {full_match_pattern(TIMESTAMP_PATTERN)} AND try_cast({text} AS TIMESTAMP_LTZ) IS NOT NULL)"


def parse_timestamp(text: str) -> str:
    """Parse a timestamp, or return null if :func:`is_timestamp` rejects the string."""
    return f"IF({is_timestamp(text)}, try_cast({text} AS TIMESTAMP_LTZ), NULL)"


def parse_timestamp_ntz(text: str) -> str:
    """Parse a timestamp without a time zone, such as ``2024-01-31 09:00:00``."""
    pattern = full_match_pattern(f"{_DATE_PATTERN} {_TIME_PATTERN}")
    return f"IF({text} RLIKE {pattern}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_boolean(text: str) -> str:
    """Parse ``True`` or ``False``, ignoring case."""
    return f"CASE lower(trim({text})) WHEN 'true' THEN true WHEN 'false' THEN false END"
