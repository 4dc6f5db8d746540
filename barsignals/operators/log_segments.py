"""Sessionize each bot's decoded log into segments separated by long gaps.

Periods are sized to the gap threshold, so a long gap cannot occur within one. The log is first
pre-aggregated per bot and period, and only those rows, a few per day, are sorted and merged.
"""

from pyspark.sql import DataFrame

from barsignals.functions.sql import aggregate, with_columns
from barsignals.functions.times import HOUR, ntz_to_epoch_seconds
from barsignals.operators.joins import join_lookup
from barsignals.operators.ordered import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    SkewAwareWindow,
    lag,
    row_number,
    running_count,
)
from barsignals.session import checkpoint
from barsignals.settings import BOT_KEY, SEGMENT_GAP_SECONDS

_PRICE_STRUCT = "IF(current_price IS NULL, NULL, struct(ts, row_id, current_price))"

# Output column -> (aggregate function, input expression). Each function also merges partial results.
_SEGMENT_AGGREGATES = {
    "first_ts": ("min", "ts"),
    "last_ts": ("max", "ts"),
    "n_rows": ("sum", "1"),
    "n_in_position": ("sum", "int(in_position <=> true)"),
    "n_buy": ("sum", "int(action <=> 'BUY')"),
    "n_stop_loss": ("sum", "int(action <=> 'STOP_LOSS')"),
    "first_priced": ("min", _PRICE_STRUCT),
    "last_priced": ("max", _PRICE_STRUCT),
    "n_probabilities": ("sum", "int(buy_probability IS NOT NULL)"),
    "sum_probability": ("sum", "buy_probability"),
    "max_probability": ("max", "buy_probability"),
}


def log_order(*keys: str) -> SkewAwareWindow:
    """Return a window over timestamped rows, partitioned by ``keys`` and ordered by ``ts``, ``row_id``."""
    return SkewAwareWindow(
        keys, ["ts", "row_id"], f"floor({ntz_to_epoch_seconds('ts')} / {HOUR})"
    )


def filter_timestamped(log_df: DataFrame) -> DataFrame:
    """Return the rows with a valid timestamp."""
    return log_df.filter("ts IS NOT NULL")


def _period_index(gap_seconds: int) -> str:
    return f"floor({ntz_to_epoch_seconds('ts')} / {gap_seconds + 1})"


def aggregate_by_period(
    log_df: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS
) -> DataFrame:
    """Compute partial aggregates per bot and period. A period never contains a long gap."""
    agg_exprs = {
        name: f"{agg_func}({expr})"
        for name, (agg_func, expr) in _SEGMENT_AGGREGATES.items()
    }
    return aggregate(
        filter_timestamped(log_df),
        [*BOT_KEY, f"{_period_index(gap_seconds)} AS period"],
        **agg_exprs,
    )


def _assign_segment_ids(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(BOT_KEY)} ORDER BY first_ts, last_ts"
    gap_expr = f"bigint(first_ts - max(last_ts) OVER ({window_spec} {PRECEDING_FRAME}))"
    flagged_df = with_columns(intervals, _opens=f"{gap_expr} > {gap_seconds}")
    return with_columns(
        flagged_df, segment=f"count_if(_opens) OVER ({window_spec} {CUMULATIVE_FRAME})"
    )


def merge_into_segments(
    partial_aggs: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS
) -> DataFrame:
    """Merge partial aggregates, which may overlap in time, into one row per bot and ``segment``."""
    agg_exprs = {
        name: f"{agg_func}({name})"
        for name, (agg_func, _) in _SEGMENT_AGGREGATES.items()
    }
    return aggregate(
        _assign_segment_ids(partial_aggs, gap_seconds),
        [*BOT_KEY, "segment"],
        **agg_exprs,
    )


def summarize_segments(
    log_df: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS
) -> DataFrame:
    """Summarize the time range, actions, prices and probabilities per bot and segment."""
    return merge_into_segments(
        aggregate_by_period(log_df, gap_seconds), gap_seconds
    ).selectExpr(
        *BOT_KEY,
        "segment",
        "first_ts",
        "last_ts",
        "n_rows",
        "n_in_position",
        "n_buy",
        "n_stop_loss",
        "first_priced.current_price AS first_price",
        "last_priced.current_price AS last_price",
        "try_divide(sum_probability, n_probabilities) AS mean_probability",
        "max_probability",
    )


def with_segment(
    log_df: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS
) -> DataFrame:
    """Return timestamped rows with their ``segment``, the running count of the bot's long gaps."""
    join_keys = [*BOT_KEY, "period"]
    keyed_df = with_columns(
        filter_timestamped(log_df), period=_period_index(gap_seconds)
    )
    intervals = aggregate(
        keyed_df, join_keys, first_ts="min(ts)", last_ts="max(ts)", _rows="count(*)"
    )
    segments = _assign_segment_ids(intervals, gap_seconds).select(
        *join_keys, "segment", "_rows"
    )
    return join_lookup(keyed_df, segments, join_keys, load="_rows").drop(
        "period", "_rows"
    )


def with_gaps(log_df: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS) -> DataFrame:
    """Return timestamped rows with their ``seq``, ``gap_seconds`` and ``new_segment`` flag."""
    lagged_df = log_order(*BOT_KEY).scan(
        filter_timestamped(log_df), seq=row_number(), _before=lag("ts")
    )
    gap_expr = "bigint(ts - _before)"
    return with_columns(
        lagged_df,
        gap_seconds=gap_expr,
        new_segment=f"coalesce({gap_expr} > {gap_seconds}, false)",
    ).drop("_before")


def with_position_runs(
    log_df: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS
) -> DataFrame:
    """Return rows with a non-null ``in_position``; ``stretch`` counts its changes so far in the segment."""
    valid_df = with_segment(log_df, gap_seconds).filter("in_position IS NOT NULL")
    positions = valid_df.select(
        "row_id", *BOT_KEY, "segment", "ts", "in_position", "current_price"
    )
    segment_window = log_order(*BOT_KEY, "segment")
    lagged_df = checkpoint(segment_window.scan(positions, _before=lag("in_position")))
    change_count = running_count("in_position != _before")
    return segment_window.scan(lagged_df, stretch=change_count).drop("_before")
