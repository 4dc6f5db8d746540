"""Backtest the trading rules over each symbol's full price history.

Instead of replaying each symbol bar by bar, a single price search finds the exit of every candidate
entry, which also determines the next candidate. The executed trades form the chain starting at a
symbol's first candidate, traversed sequentially within blocks and by pointer jumping between them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsignals.functions import trading
from barsignals.functions.scoring import MODEL_MARGIN
from barsignals.functions.sql import double, with_columns
from barsignals.operators.bars import BAR_KEY, BAR_ORDER
from barsignals.operators.first_passage import find_first_passage
from barsignals.operators.joins import Lookup
from barsignals.operators.models import predict_asof
from barsignals.operators.ordered import row_number, running_count, running_sum
from barsignals.operators.smoothing import INPUT_COLUMNS
from barsignals.session import (
    MAX_SERIES_ROWS,
    checkpoint,
    materialize,
    checkpoint_with_metrics,
)
from barsignals.settings import TradingRules

_STEP_KEY = ["symbol", "step"]


def backtest(
    bars: DataFrame, model_versions: DataFrame, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Return one row per trade, scoring each bar with the model version as of its timestamp."""
    scored = predict_asof(bars.select(*INPUT_COLUMNS), model_versions)
    signals = scored.select(
        *BAR_KEY, "close", "model_id", "margin_milli", "probability"
    )
    return simulate_trades(signals, rules)


def simulate_trades(
    scored: DataFrame, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Buy on a confident signal, hold one trade at a time, and exit at stop loss or take profit.

    Uses close prices only and ignores fees. A bar that closes a trade may open the next. ``growth``
    compounds the returns at the configured position size. The last trade may still be ``open``.
    """
    is_entry = f"close > 0 AND {trading.is_confident('probability', rules)}"
    limit_price = trading.take_profit_price("close", MODEL_MARGIN, rules)
    trade = f"struct(step, ts AS entry_ts, close AS entry_price, model_id, {limit_price} AS limit_price)"
    numbered = BAR_ORDER.scan(
        checkpoint(scored), bar_no=row_number(), step=running_count(is_entry)
    )
    events = numbered.selectExpr(
        *BAR_KEY,
        "bar_no",
        f"struct(ts, close AS price, step + int(NOT ({is_entry})) AS next_step) AS quote",
        f"IF({is_entry}, {trade}, NULL) AS watch",
    )

    def hits_stop_loss(price: str) -> str:
        return trading.hits_stop("watch.entry_price", price, rules)

    exits = find_first_passage(
        events,
        BAR_ORDER,
        lambda low, high: f"{hits_stop_loss(low)} OR {high} >= watch.limit_price",
        seen="bar_no",
    )
    candidates = exits.selectExpr(
        "symbol",
        "watch.*",
        f"IF(quote IS NULL, 'open', IF({hits_stop_loss('quote.price')}, 'stop', 'limit')) AS outcome",
        "quote.ts AS exit_ts",
        "quote.price AS exit_price",
        "(quote.price - watch.entry_price) / watch.entry_price AS trade_return",
        "quote.next_step",
    )
    return _with_cumulative_growth(checkpoint(follow_chain(candidates)), rules).drop(
        "step", "next_step"
    )


def follow_chain(steps: DataFrame) -> DataFrame:
    """Return the rows reachable from each symbol's ``step`` 1 by following ``next_step``.

    Steps must be numbered without gaps, and ``next_step`` must be null or greater than ``step``.
    """
    block_size = MAX_SERIES_ROWS.of(steps.sparkSession)
    steps, metrics = checkpoint_with_metrics(steps, steps="coalesce(max(step), 0)")
    block = f"(step - 1) DIV {block_size} AS block"
    links = steps.selectExpr(
        *_STEP_KEY, block, f"coalesce(next_step, {2**62}L) AS target"
    )
    block_entries = steps.filter("step = 1").select(*_STEP_KEY)
    if metrics["steps"] > block_size:
        jumps = links.groupBy("symbol", "block").applyInArrow(
            _resolve_block_exits, links.schema
        )
        jumps = Lookup.of(jumps.drop("block"), _STEP_KEY)
        while jumps.size:
            new_entries = jumps.join(block_entries).selectExpr(
                "symbol", "target AS step"
            )
            block_entries = materialize(block_entries.union(new_entries))
            first_hop = jumps.table.selectExpr(
                "symbol", "step AS origin", "target AS step"
            )
            doubled_jumps = jumps.join(first_hop).selectExpr(
                "symbol", "origin AS step", "target"
            )
            jumps = Lookup.of(materialize(doubled_jumps), _STEP_KEY)
    flagged = links.join(
        with_columns(block_entries, is_entered="true"), _STEP_KEY, "left"
    )
    visited = flagged.groupBy("symbol", "block").applyInArrow(
        _traverse_block, "symbol STRING, step BIGINT"
    )
    return steps.join(visited, _STEP_KEY, "left_semi").select(steps.columns)


def _resolve_block_exits(block: pa.Table) -> pa.Table:
    """Replace each target with the first step on its chain that lies outside the block."""
    block = block.sort_by("step")
    first_step = block["step"][0].as_py()
    target = block["target"].to_numpy().copy()
    while (in_block := target < first_step + len(block)).any():
        target[in_block] = target[target[in_block] - first_step]
    return block.drop_columns("target").append_column("target", [target])


def _traverse_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("step")
    next_indices = (block["target"].to_numpy() - block["step"][0].as_py()).tolist()
    visited = []
    index = block["is_entered"].index(True).as_py()
    while 0 <= index < len(block):
        visited.append(index)
        index = next_indices[index]
    return block.select(_STEP_KEY).take(np.array(visited, np.int64))


def _with_cumulative_growth(trades: DataFrame, rules: TradingRules) -> DataFrame:
    """Add the cumulative product of trade growth factors by summing logs and tracking the sign."""
    factor = f"(1 + {double(rules.position_size)} * trade_return)"
    running_totals = BAR_ORDER.scan(
        with_columns(trades, ts="entry_ts"),
        logarithm=running_sum(f"ln(abs({factor}))"),
        negative=running_count(f"{factor} < 0"),
        zero=running_count(f"{factor} = 0"),
    )
    product = "IF(zero > 0, 0D, exp(logarithm) * (1 - 2 * (negative % 2)))"
    return running_totals.selectExpr(
        *trades.columns, f"IF(outcome = 'open', NULL, {product}) AS growth"
    )
