"""Partition series of any length into blocks that each fit in one task.

Most symbols fit in a single block. Longer series are numbered and split into overlapping blocks
of a few thousand bars, so each bar has one block containing its full lookback and lookahead
window. That block owns the bar; other blocks include it only as context.
"""

from pyspark.sql import DataFrame

from barsignals.functions.sql import aggregate, with_columns
from barsignals.operators.bars import BAR_ORDER
from barsignals.operators.joins import Lookup
from barsignals.operators.ordered import lag, row_number
from barsignals.session import (
    MAX_SERIES_ROWS,
    checkpoint,
    checkpoint_with_metrics,
    repartition_for_compute,
)

BLOCK_KEY = ["symbol", "block"]
BLOCK_WINDOW = "PARTITION BY symbol, block ORDER BY ts"
BLOCK_BARS = 4096

_BARS_PER_TASK = 15_000


class Blocks:
    """Bars partitioned into blocks for windows spanning ``lookback`` and ``lookahead`` bars.

    Block ``b`` of a long series starts after bar ``b * size``. ``rows`` contains a copy of each
    bar for every ``block`` that includes it, with an ``owned`` flag. ``long`` contains one row per
    bar of the long series, with ``bar_no`` and ``previous_close``, or is None if there are none.
    """

    def __init__(
        self, bars: DataFrame, lookback: int, lookahead: int, size: int = BLOCK_BARS
    ):
        max_rows = MAX_SERIES_ROWS.of(bars.sparkSession)
        self.size = min(size, max_rows)
        bars, metrics = checkpoint_with_metrics(bars, rows="count(*)")
        self.useful_tasks = metrics["rows"] / _BARS_PER_TASK
        short_df, long_df = (
            _split_by_series_length(bars, max_rows)
            if metrics["rows"] > max_rows
            else (bars, None)
        )
        rows = with_columns(short_df, block="0L", owned="true")
        if long_df is not None:
            long_df = checkpoint(
                BAR_ORDER.scan(
                    long_df, bar_no=row_number(), previous_close=lag("close")
                )
            )
            rows = rows.unionByName(self._overlapping(long_df, lookback, lookahead))
        self.long = long_df
        self.rows = repartition_for_compute(rows, BLOCK_KEY, self.useful_tasks)

    def _overlapping(
        self, numbered_bars: DataFrame, lookback: int, lookahead: int
    ) -> DataFrame:
        def owner_block_expr(bar_no: str) -> str:
            return f"greatest({bar_no} - {lookback + 1}, 0) DIV {self.size}"

        block_ids = f"sequence({owner_block_expr(f'bar_no - {lookahead}')}, (bar_no - 1) DIV {self.size})"
        exploded_df = with_columns(numbered_bars, block=f"explode({block_ids})")
        flagged_df = with_columns(
            exploded_df, owned=f"block = {owner_block_expr('bar_no')}"
        )
        return flagged_df.drop("bar_no", "previous_close")


def _split_by_series_length(
    bars: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    lengths = aggregate(bars, ["symbol"], _length="count(*)").filter(
        f"_length > {max_rows}"
    )
    long_series_lookup = Lookup.of(lengths, ["symbol"], load="_length")
    if not long_series_lookup.size:
        return bars, None
    joined_df = long_series_lookup.join(bars, "left")
    return tuple(
        joined_df.filter(f"_length IS {c}").drop("_length")
        for c in ("NULL", "NOT NULL")
    )
