"""Skew-aware window functions that distribute a large key across multiple tasks.

A plain window sends all rows of a symbol or a bot to one task. Here a key's rows are split into
consecutive slices, usually by time. Each slice is aggregated to one row, a window over those
few rows computes each slice's carry value, and a window within the slice produces the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.sql import aggregate, with_columns
from barsignals.session import MAX_GROUP_ROWS, MAX_SERIES_ROWS, checkpoint, measure

PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate defined by three SQL templates.

    ``summary`` aggregates one slice, whose rows are ordered by ``{order}``. ``carry`` derives the
    state this slice needs from the others by reading ``{summary}`` over the ``{slices}`` window.
    ``value`` combines that ``{carry}`` with a result over the slice's own ``{rows}`` window.
    """

    summary: str
    carry: str
    value: str


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the key."""
    return RunningAggregate(
        "count(*)",
        f"sum({{summary}}) OVER ({{slices}} {PRECEDING_FRAME})",
        "coalesce({carry}, 0L) + row_number() OVER ({rows})",
    )


def row_count() -> RunningAggregate:
    """Return the total number of rows for the key."""
    return RunningAggregate(
        "count(*)",
        f"sum({{summary}}) OVER ({{slices}} {_UNBOUNDED_FRAME})",
        f"coalesce({{carry}}, count(*) OVER ({{rows}} {_UNBOUNDED_FRAME}))",
    )


def lag(column: str) -> RunningAggregate:
    """Return the previous row's value, or null for the first row."""
    return RunningAggregate(
        f"max_by({column}, {{order}})",
        "lag({summary}) OVER ({slices})",
        f"IF(row_number() OVER ({{rows}}) = 1, {{carry}}, lag({column}) OVER ({{rows}}))",
    )


def lead(column: str) -> RunningAggregate:
    """Return the next row's value, or null for the last row."""
    return RunningAggregate(
        f"min_by({column}, {{order}})",
        "lead({summary}) OVER ({slices})",
        f"IF(lead(true) OVER ({{rows}}), lead({column}) OVER ({{rows}}), {{carry}})",
    )


def running_count(condition: str) -> RunningAggregate:
    """Count the rows that meet the condition, up to and including the current row."""
    return RunningAggregate(
        f"count_if({condition})",
        f"sum({{summary}}) OVER ({{slices}} {PRECEDING_FRAME})",
        f"coalesce({{carry}}, 0) + count_if({condition}) OVER ({{rows}} {CUMULATIVE_FRAME})",
    )


def running_sum(column: str) -> RunningAggregate:
    """Sum the non-null values up to and including the current row."""
    return RunningAggregate(
        f"sum({column})",
        f"sum({{summary}}) OVER ({{slices}} {PRECEDING_FRAME})",
        f"coalesce({{carry}}, 0) + coalesce(sum({column}) OVER ({{rows}} {CUMULATIVE_FRAME}), 0)",
    )


def running_max(column: str, include_current: bool = True) -> RunningAggregate:
    """Return the cumulative maximum, ignoring nulls."""
    frame = CUMULATIVE_FRAME if include_current else PRECEDING_FRAME
    return RunningAggregate(
        f"max({column})",
        f"max({{summary}}) OVER ({{slices}} {PRECEDING_FRAME})",
        f"greatest({{carry}}, max({column}) OVER ({{rows}} {frame}))",
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by the non-null ``keys`` and ordered by the expressions in ``order``.

    Rows are first counted per key. Only if a key is too large are they split by ``slice_by``, which
    must be non-decreasing in the sort order. If a slice is still too large, range partitioning on
    the full sort key is used instead, which can split even rows with the same timestamp.
    The count is skipped if ``bounded`` guarantees that slices are small, or if ``at_most``, an upper
    bound on the rows per key, is within the slice size limit.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: str
    bounded: bool = False
    at_most: float = math.inf

    def scan(self, df: DataFrame, /, **columns: RunningAggregate) -> DataFrame:
        """Add a column for each running aggregate. ``df`` is read more than once."""
        partition_by = ", ".join(self.keys)
        order_by = ", ".join(self.order)
        sliced_df = self._sliced(df)
        if sliced_df is None:
            row_window = f"PARTITION BY {partition_by} ORDER BY {order_by}"
            value_exprs = {
                name: agg.value.format(carry="NULL", rows=row_window)
                for name, agg in columns.items()
            }
            return with_columns(df, **value_exprs)

        slice_window = f"PARTITION BY {partition_by} ORDER BY _slice"
        row_window = f"PARTITION BY {partition_by}, _slice ORDER BY {order_by}"
        summary_exprs = {}
        carry_exprs = {}
        value_exprs = {}
        for name, agg in columns.items():
            carry_column = f"_carry_{name}"
            summary_exprs[carry_column] = agg.summary.format(order=f"({order_by})")
            carry_exprs[carry_column] = agg.carry.format(
                summary=carry_column, slices=slice_window
            )
            value_exprs[name] = agg.value.format(carry=carry_column, rows=row_window)
        slice_key = [*self.keys, "_slice"]
        carry_df = with_columns(
            aggregate(sliced_df, slice_key, **summary_exprs), **carry_exprs
        )
        joined_df = sliced_df.join(carry_df.hint("shuffle_hash"), slice_key, "left")
        return with_columns(joined_df, **value_exprs).drop("_slice", *carry_exprs)

    def _sliced(self, df: DataFrame) -> DataFrame | None:
        """Return ``df`` with a ``_slice`` column, or None if every key fits in one task."""
        max_slice_rows = MAX_GROUP_ROWS.of(df.sparkSession)
        if self.at_most <= max_slice_rows:
            return None
        sliced_df = with_columns(df, _slice=self.slice_by)
        if self.bounded:
            return sliced_df
        slice_counts = aggregate(sliced_df, [*self.keys, "_slice"], n="count(*)")
        size_stats = measure(
            aggregate(slice_counts, self.keys, n="sum(n)", burst="max(n)"),
            longest="coalesce(max(n), 0)",
            total="sum(n)",
            burst="max(burst)",
        )
        if size_stats["longest"] <= MAX_SERIES_ROWS.of(df.sparkSession):
            return None
        if size_stats["burst"] <= max_slice_rows:
            return sliced_df
        # Range bounds are sampled, so checkpoint to keep the slices stable across reads.
        sort_key = map(F.expr, [*self.keys, *self.order])
        repartitioned_df = df.repartitionByRange(
            math.ceil(2 * size_stats["total"] / max_slice_rows), *sort_key
        )
        return checkpoint(with_columns(repartitioned_df, _slice="spark_partition_id()"))
