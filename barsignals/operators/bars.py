"""Build clean price bars and data quality reports from raw records and trades.

A bar table has ``symbol``, ``ts``, ``open``, ``high``, ``low``, ``close`` and ``volume``, with
one row per symbol and ``ts``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignals.functions import text
from barsignals.functions.sql import (
    aggregate,
    array,
    max_row_per_key,
    is_finite,
    struct,
    with_columns,
)
from barsignals.functions.times import DAY, HOUR, WEEK, period_index, period_start
from barsignals.operators.joins import join_lookup
from barsignals.operators.ordered import SkewAwareWindow, lag, row_number, running_max
from barsignals.session import checkpoint
from barsignals.settings import LOOKBACK_DAYS

BAR_KEY = ["symbol", "ts"]

# Maps each OHLCV column to the broker's source field.
NUMBER_FIELDS = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
}
OHLCV = list(NUMBER_FIELDS)
TEXT_FIELDS = ["begins_at", *NUMBER_FIELDS.values()]

INTERVAL_SECONDS = {
    "15second": 15,
    "5minute": 300,
    "10minute": 600,
    "hour": HOUR,
    "day": DAY,
    "week": WEEK,
}

# Bars start on whole seconds and are unique, so a symbol has at most 86,400 in a day.
BAR_ORDER = SkewAwareWindow(["symbol"], ["ts"], period_index("ts", DAY), bounded=True)

IS_VALID_TICK = " AND ".join(
    ["symbol != ''", "ts IS NOT NULL", is_finite("price"), is_finite("quantity")]
)

_FIELD_CHECKS = {
    "symbol": "symbol != ''",
    "begins_at": text.is_timestamp("begins_at"),
    **{field: text.is_number(field) for field in NUMBER_FIELDS.values()},
}


def parse_valid_records(records: DataFrame) -> DataFrame:
    """Parse records with a valid symbol, timestamp and OHLCV values, preserving other columns."""
    # This runs on every record, so use a single regex match per record and one cast per field.
    # Wrapping the casts in a generator stops the optimiser from repeating them in the filter.
    concat_expr = " || ';' || ".join(TEXT_FIELDS)
    pattern = text.full_match_pattern(
        " *+; *+".join([text.TIMESTAMP_PATTERN] + [text.DECIMAL_PATTERN] * len(OHLCV))
    )
    casts = ["try_cast(begins_at AS TIMESTAMP_LTZ) AS ts"]
    casts += [
        f"try_cast({field} AS DOUBLE) AS {name}"
        for name, field in NUMBER_FIELDS.items()
    ]
    parsed_df = records.filter(
        f"symbol != '' AND ({concat_expr}) RLIKE {pattern}"
    ).selectExpr(
        "symbol",
        f"inline(array({struct(casts)}))",
        f"* EXCEPT (symbol, {', '.join(TEXT_FIELDS)})",
    )
    return parsed_df.filter(" AND ".join(["ts IS NOT NULL", *map(is_finite, OHLCV)]))


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, listing failed fields in ``bad_columns``."""
    failures = array(
        f"IF({check}, NULL, '{name}')" for name, check in _FIELD_CHECKS.items()
    )
    invalid_df = records.filter(f"({' AND '.join(_FIELD_CHECKS.values())}) IS NOT TRUE")
    return with_columns(invalid_df, bad_columns=f"array_compact({failures})")


def get_latest_revisions(valid_records: DataFrame) -> DataFrame:
    """Keep the latest fetched revision of each bar, breaking ties by highest ``record_id``."""
    return max_row_per_key(valid_records, BAR_KEY, ["fetched_at", "record_id"])


def clean_bars(records: DataFrame) -> DataFrame:
    """Build a bar table from raw records, keeping the latest valid revision of each bar."""
    return get_latest_revisions(parse_valid_records(records))


def filter_trailing_span(bars: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Keep rows less than ``days`` before their symbol's latest timestamp, added as ``as_of``."""
    symbol_stats = aggregate(bars, ["symbol"], as_of="max(ts)", _bars="count(*)")
    joined_df = join_lookup(bars, symbol_stats, ["symbol"], load="_bars").drop("_bars")
    return joined_df.filter(f"unix_seconds(ts) > unix_seconds(as_of) - {days * DAY}")


def get_recent_bars(records: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Return the trailing ``days`` of :func:`clean_bars`, filtering before the shuffle."""
    return get_latest_revisions(
        filter_trailing_span(parse_valid_records(records), days)
    )


def summarize_rejects(records: DataFrame) -> DataFrame:
    """Deduplicate invalid records, counting occurrences in ``copies``.

    ``covered`` indicates whether a valid record exists for the same bar.
    """
    invalid_df = find_invalid_records(records)
    reject_counts = aggregate(invalid_df, invalid_df.columns, copies="count(*)")
    rejects = checkpoint(
        with_columns(reject_counts, ts=text.parse_timestamp("begins_at"))
    )
    valid_keys = (
        parse_valid_records(records).selectExpr(*BAR_KEY, "true AS covered").distinct()
    )
    covered_keys = valid_keys.join(
        rejects.select(*BAR_KEY).distinct(), BAR_KEY, "left_semi"
    )
    joined_df = join_lookup(rejects, covered_keys, BAR_KEY, "left")
    return with_columns(joined_df, covered="covered IS NOT NULL").drop("ts")


def summarize_coverage(bars: DataFrame, step_seconds: int = HOUR) -> DataFrame:
    """Report each symbol's time range, gaps and longest run of equal closes."""
    bar_deltas = BAR_ORDER.scan(
        bars.select(*BAR_KEY, "close", "volume"),
        bar_no=row_number(),
        previous_ts=lag("ts"),
        previous_close=lag("close"),
    ).selectExpr(
        *BAR_KEY,
        "bar_no",
        "volume",
        "unix_seconds(ts) - unix_seconds(previous_ts) AS step",
        "IF(close = previous_close, NULL, bar_no) AS moved_at",
    )
    return aggregate(
        BAR_ORDER.scan(checkpoint(bar_deltas), flat_since=running_max("moved_at")),
        ["symbol"],
        n_bars="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        n_gaps=f"count_if(step > {step_seconds})",
        longest_step_seconds="max(step)",
        n_zero_volume="count_if(volume = 0)",
        longest_flat="max(bar_no - flat_since + 1)",
    )


def find_revised_bars(valid_records: DataFrame) -> DataFrame:
    """Return the bars whose close changed between consecutive fetches."""
    fetches = valid_records.select(
        *BAR_KEY, "fetched_at", "record_id", "close"
    ).distinct()
    window = SkewAwareWindow(
        BAR_KEY, ["fetched_at", "record_id"], period_index("fetched_at", DAY)
    )
    close_stats = aggregate(
        window.scan(checkpoint(fetches), previous_close=lag("close")),
        [*BAR_KEY, "close"],
        n_records="count(*)",
        n_changes="count_if(close != previous_close)",
        is_first="bool_or(previous_close IS NULL)",
        last_change="max(struct(fetched_at, record_id)) FILTER (WHERE close != previous_close)",
    )
    return aggregate(
        close_stats,
        BAR_KEY,
        n_records="sum(n_records)",
        n_changes="sum(n_changes)",
        first_close="max(close) FILTER (WHERE is_first)",
        last_close="max_by(close, last_change)",
        settled_at="max(last_change.fetched_at)",
        reverted="bool_or(n_changes + int(is_first) > 1)",
    ).filter("n_changes > 0")


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Return deduplicated trades that have a symbol, timestamp and finite price and quantity."""
    valid_ticks = ticks.filter(IS_VALID_TICK)
    return valid_ticks.select("tick_id", "symbol", "ts", "price", "quantity").distinct()


def ticks_to_partial_bars(ticks: DataFrame, interval: str = "hour") -> DataFrame:
    """Convert each valid tick to a partial bar for :func:`merge_partial_bars`."""
    tick_sort_key = "struct(ts AS traded_at, tick_id)"
    return ticks.selectExpr(
        "symbol",
        f"{period_start('ts', INTERVAL_SECONDS[interval])} AS ts",
        *(f"price AS {name}" for name in ("open", "high", "low", "close")),
        "quantity AS volume",
        "1L AS n_ticks",
        f"{tick_sort_key} AS first_tick",
        f"{tick_sort_key} AS last_tick",
    )


def merge_partial_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge partial bars into one row per bar. The merge is associative and commutative."""
    return aggregate(
        partial_bars,
        BAR_KEY,
        **_ohlcv_aggregates("first_tick", "last_tick"),
        n_ticks="sum(n_ticks)",
        first_tick="min(first_tick)",
        last_tick="max(last_tick)",
    )


def resample(ticks: DataFrame, interval: str = "hour") -> DataFrame:
    """Resample raw trades into bars. Periods without trades are omitted."""
    merged_df = merge_partial_bars(ticks_to_partial_bars(clean_ticks(ticks), interval))
    return merged_df.drop("first_tick", "last_tick")


def rollup(
    bars: DataFrame, intervals: Sequence[str] = ("hour", "day", "week")
) -> DataFrame:
    """Roll bars up to each of the coarser ``intervals`` in a single aggregation."""
    periods = array(
        f"struct('{name}' AS bar_interval, {period_start('ts', INTERVAL_SECONDS[name])} AS start)"
        for name in intervals
    )
    return aggregate(
        bars.selectExpr("*", f"inline({periods})"),
        ["symbol", "bar_interval", "start"],
        **_ohlcv_aggregates("ts", "ts"),
        n_bars="count(*)",
    ).withColumnRenamed("start", "ts")


def _ohlcv_aggregates(open_order_col: str, close_order_col: str) -> dict[str, str]:
    """Return the SQL aggregate expressions that combine OHLCV rows into one bar."""
    return {
        "open": f"min_by(open, {open_order_col})",
        "high": "max(high)",
        "low": "min(low)",
        "close": f"max_by(close, {close_order_col})",
        "volume": "sum(volume)",
    }
