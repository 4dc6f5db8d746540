"""Date and time arithmetic in UTC, independent of the session time zone."""

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

_FIRST_MONDAY = 4 * DAY
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def period_index(timestamp: str, period_seconds: int) -> str:
    """Return the number of whole periods since the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {period_seconds})"


def period_start(timestamp: str, period_seconds: int) -> str:
    """Truncate a timestamp to the start of its period. Weeks begin on Monday."""
    epoch_seconds = f"unix_seconds({timestamp})"
    return f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds} - {_FIRST_MONDAY}, {period_seconds}))"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int({period_index(timestamp, DAY)}))"


def ntz_to_epoch_seconds(timestamp_ntz: str) -> str:
    """Convert a timestamp without a time zone to epoch seconds, interpreting it as UTC."""
    return f"bigint({timestamp_ntz} - {_EPOCH})"


def format_utc(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    return f"string({_EPOCH} + make_dt_interval(0, 0, 0, unix_seconds({timestamp})))"
