"""Exact, parallel computation of recursive indicators over series of any length.

A short series fits in one block and needs one pass. A multi-block series needs two: the first
computes each block's partial sums, a prefix scan over those few rows derives each block's
initial state, and the second computes the indicator values.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsignals.functions.sql import with_columns
from barsignals.operators.bars import BAR_KEY
from barsignals.operators.blocks import BLOCK_BARS, BLOCK_KEY, Blocks
from barsignals.operators.joins import join_lookup
from barsignals.operators.smoothers import Series, Smoother
from barsignals.session import repartition_for_compute

INPUT_COLUMNS = [*BAR_KEY, "high", "low", "close", "volume"]

# State needed to resume a series without reading its earlier bars.
STATE_COLUMNS = ["n_before", "close_before", "sums"]
_STATE_FIELDS = "n_before BIGINT, close_before DOUBLE, sums ARRAY<DOUBLE>"
_BLOCK_STATE_SCHEMA = f"symbol STRING, block BIGINT, {_STATE_FIELDS}"
_BLOCK_STATE_ARROW_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "block": pa.int64(),
        "n_before": pa.int64(),
        "close_before": pa.float64(),
        "sums": pa.list_(pa.float64()),
    }
)


def add_smoothed_indicators(
    bars: DataFrame,
    *smoothers: Smoother,
    start: DataFrame | None = None,
    bookmark_every: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each bar's ``symbol``, ``ts``, ``close``, 1-based ``bar_no`` and indicator values.

    If ``bookmark_every`` is set, bars at that interval get a ``bookmark``: a ``first_ts`` and the
    :data:`STATE_COLUMNS` before that time. To resume, pass a symbol's bars from ``first_ts`` on,
    and that state with the ``symbol`` in ``start``. Values are then valid from the bookmarked bar
    on. The columns in ``keep`` pass through unchanged.
    """
    kernel = _Kernel(
        smoothers, bookmark_every, {name: dict(bars.dtypes)[name] for name in keep}
    )
    block_size = min(BLOCK_BARS, *(smoother.max_block_bars for smoother in smoothers))
    lookahead = max(smoother.lookahead for smoother in smoothers)
    blocks = Blocks(
        bars.select(*INPUT_COLUMNS, *keep), kernel.lookback, lookahead, block_size
    )
    grouped = blocks.rows.groupBy(*BLOCK_KEY)

    states = (
        None
        if start is None
        else start.selectExpr("symbol", "0L AS block", *STATE_COLUMNS)
    )
    if blocks.long is not None:
        states = _compute_block_states(blocks, kernel, states)
    if states is None:
        return grouped.applyInArrow(
            lambda block: kernel.values(block, None), kernel.schema
        )
    states = repartition_for_compute(states, BLOCK_KEY, blocks.useful_tasks).groupBy(
        *BLOCK_KEY
    )
    return grouped.cogroup(states).applyInArrow(
        lambda block, state: kernel.values(block, next(iter(state.to_pylist()), None)),
        kernel.schema,
    )


def _compute_block_states(
    blocks: Blocks, kernel: "_Kernel", initial_states: DataFrame | None
) -> DataFrame:
    """Return the state before each block except a symbol's first, plus any ``initial_states``."""
    df = with_columns(blocks.long, block=f"(bar_no - 1) DIV {blocks.size}")
    if initial_states is not None:
        df = with_columns(
            join_lookup(df, initial_states.drop("block", "sums"), ["symbol"], "left"),
            bar_no="bar_no + coalesce(n_before, 0)",
            previous_close="coalesce(previous_close, close_before)",
        )
    partial_states = df.groupBy(*BLOCK_KEY).applyInArrow(
        lambda block: kernel.added(block), _BLOCK_STATE_SCHEMA
    )
    steps = (
        partial_states
        if initial_states is None
        else partial_states.unionByName(initial_states)
    )
    return steps.groupBy("symbol").applyInArrow(
        lambda group: kernel.scan(group), _BLOCK_STATE_SCHEMA
    )


class _Kernel:
    """Applies smoothers to Arrow tables, concatenating their running sums into one state vector."""

    def __init__(
        self,
        smoothers: Sequence[Smoother],
        bookmark_every: int | None,
        kept: dict[str, str],
    ):
        offsets = np.cumsum([len(smoother.decays) for smoother in smoothers])
        self.parts = [
            (s, slice(end - len(s.decays), end)) for s, end in zip(smoothers, offsets)
        ]
        self.blank = {"n_before": 0, "close_before": None, "sums": [0.0] * offsets[-1]}
        self.lookback = max(smoother.lookback for smoother in smoothers)
        self.bookmark_every = bookmark_every
        self.kept = list(kept)
        types = {
            "symbol": "STRING",
            "ts": "TIMESTAMP",
            "close": "DOUBLE",
            "bar_no": "BIGINT",
        }
        types |= {
            name: smoother.output_type
            for smoother in smoothers
            for name in smoother.outputs
        }
        if bookmark_every:
            types["bookmark"] = f"STRUCT<first_ts TIMESTAMP, {_STATE_FIELDS}>"
        self.schema = ", ".join(
            f"{name} {dtype}" for name, dtype in (types | kept).items()
        )

    def added(self, block: pa.Table) -> pa.Table:
        """Compute a block's final state from zero-initialized sums, keyed by the next block."""
        block = block.sort_by("ts")
        first_row = block.drop_columns("ts").slice(0, 1).to_pylist()[0]
        series = _to_series(block, first_row["bar_no"] - 1, first_row["previous_close"])
        state = {
            "symbol": first_row["symbol"],
            "block": first_row["block"] + 1,
            "n_before": series.bar_no[-1],
            "close_before": series.close[-1],
            "sums": self._sums(series, self.blank["sums"])[:, -1].tolist(),
        }
        return pa.Table.from_pylist([state], _BLOCK_STATE_ARROW_SCHEMA)

    def scan(self, steps: pa.Table) -> pa.Table:
        """Combine a symbol's partial block states into cumulative states with a prefix scan."""
        states = steps.sort_by("block").to_pylist()
        for prev_state, state in zip(states, states[1:]):
            n_bars = state["n_before"] - prev_state["n_before"]
            initial, partial = np.array(prev_state["sums"]), np.array(state["sums"])
            final_sums = [
                s.carry(initial[part], partial[part], n_bars) for s, part in self.parts
            ]
            state["sums"] = np.concatenate(final_sums)
        return pa.Table.from_pylist(states, _BLOCK_STATE_ARROW_SCHEMA)

    def values(self, block: pa.Table, state: dict | None) -> pa.Table:
        """Compute a block's indicator values and drop its overlap rows."""
        if not len(block):
            return pa.table({})
        block, state = block.sort_by("ts"), state or self.blank
        series = _to_series(block, state["n_before"], state["close_before"])
        sums = self._sums(series, state["sums"])
        # Spark passes timestamps in the session time zone but only accepts UTC in the result.
        ts = block["ts"].combine_chunks().cast(pa.timestamp("us", "UTC"))
        columns = dict(
            symbol=block["symbol"], ts=ts, close=series.close, bar_no=series.bar_no
        )
        for smoother, part in self.parts:
            for name, values in zip(
                smoother.outputs, smoother.values(series, sums[part, 1:])
            ):
                columns[name] = pa.array(values, from_pandas=True)
        if self.bookmark_every:
            columns["bookmark"] = self._bookmarks(ts, series, sums)
        columns |= {name: block[name] for name in self.kept}
        return pa.table(columns).filter(block["owned"])

    def _sums(self, series: Series, initial_sums: Sequence[float]) -> np.ndarray:
        initial_sums = np.array(initial_sums)
        return np.concatenate(
            [s.sums(series, initial_sums[part]) for s, part in self.parts]
        )

    def _bookmarks(self, ts: pa.Array, series: Series, sums: np.ndarray) -> pa.Array:
        """Return the state before each bookmarked bar's lookback window; null for other bars."""
        lookback_idx = np.arange(len(ts)) - self.lookback
        is_bookmarked = (series.bar_no % self.bookmark_every == 0) & (lookback_idx >= 0)
        start_idx = lookback_idx[is_bookmarked]
        fields = [
            ts.take(start_idx),
            pa.array(series.bar_no[start_idx] - 1),
            pa.array(series.previous_close[start_idx], from_pandas=True),
            pa.array(sums[:, start_idx].T.tolist(), pa.list_(pa.float64())),
        ]
        bookmarks = pa.StructArray.from_arrays(fields, ["first_ts", *STATE_COLUMNS])
        return bookmarks.take(pa.array(is_bookmarked.cumsum() - 1, mask=~is_bookmarked))


def _to_series(table: pa.Table, n_before: int, close_before: float | None) -> Series:
    arrays = (table[name].to_numpy() for name in INPUT_COLUMNS[len(BAR_KEY) :])
    return Series.of(*arrays, n_before, close_before)
