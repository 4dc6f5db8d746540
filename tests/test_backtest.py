"""Compare the distributed backtest with a sequential reference implementation."""

import numpy as np
import pandas as pd
import pyarrow as pa

from barsignals.functions.sql import with_columns
from barsignals.operators.backtest import simulate_trades
from barsignals.operators.features import add_features
from barsignals.operators.models import predict_asof
from barsignals.plans import bars_sql, inputs, scoring_sql, trading
from barsignals.settings import FEATURES, TradingRules
from barsignals.sources.tables import read_table
from tests.compare import assert_same_table, run_duckdb_sql
from tests.rows import create_bars_df
from tests.work import recorded_shuffles


def run_reference_backtest(
    scored_bars: pd.DataFrame, rules: TradingRules
) -> list[dict]:
    trades = []
    for symbol, bars in scored_bars.sort_values("ts").groupby("symbol"):
        trade, growth = None, 1.0
        for bar in bars.itertuples():
            if trade:
                trade_return = (bar.close - trade["entry_price"]) / trade["entry_price"]
                if (
                    -trade_return >= rules.stop_loss
                    or bar.close >= trade["limit_price"]
                ):
                    growth *= 1 + rules.position_size * trade_return
                    trade["outcome"] = (
                        "stop" if -trade_return >= rules.stop_loss else "limit"
                    )
                    trade.update(exit_ts=bar.ts, exit_price=bar.close)
                    trade.update(trade_return=trade_return, growth=growth)
                    trade = None
            if not trade and bar.close > 0 and bar.probability >= rules.buy_probability:
                limit_price = (
                    np.rint(bar.close * (1 + bar.margin_milli / 1000) * 100) / 100
                )
                trade = dict(
                    symbol=symbol,
                    entry_ts=bar.ts,
                    entry_price=bar.close,
                    outcome="open",
                )
                trade.update(model_id=int(bar.model_id), limit_price=limit_price)
                trades.append(trade)
    return trades


def assert_same_trades(trades, scored_bars: pd.DataFrame, rules: TradingRules) -> None:
    actual = trades.toArrow()
    assert_same_table(
        actual,
        pa.Table.from_pylist(run_reference_backtest(scored_bars, rules), actual.schema),
    )
    assert set(actual["outcome"].to_pylist()) == {"stop", "limit", "open"}


def test_backtest_matches_reference_across_blocks(cramped):
    rng = np.random.default_rng(1)
    close = 100 * np.exp(rng.normal(0, 0.01, 900).cumsum())
    # Cover a flat period longer than a block, a negative price, and prices that round to 0.00.
    close[200:500], close[600], close[860:880], close[-9:] = 100, -900, 0.001, 50
    scored_bars = pd.DataFrame(
        {
            "symbol": ["long"] * 850 + ["short"] * 50,
            "ts": pd.date_range("2024-01-01", periods=900, freq="h", tz="UTC"),
            "close": close,
            "model_id": np.arange(900),
            "margin_milli": rng.integers(20, 40, 900),
            "probability": rng.random(900),
        }
    )
    rules = TradingRules(buy_probability=0.4, stop_loss=0.02, position_size=0.5)
    assert_same_trades(
        simulate_trades(cramped.createDataFrame(pa.table(scored_bars)), rules),
        scored_bars,
        rules,
    )


def test_sample_backtest_uses_point_in_time_models(standard, sample_tables):
    sql = f"""SELECT b.symbol, ts, b.close, model_id, margin_milli, probability
        FROM ({bars_sql.CLEAN_BARS}) b
        LEFT JOIN ({scoring_sql.PREDICTIONS_AS_OF}) USING (symbol, ts)
        LEFT JOIN stored_models USING (model_id)"""
    trades = trading.strategy_backtest(standard, sample_tables)
    assert_same_trades(
        trades, run_duckdb_sql(sql, sample_tables).to_pandas(), TradingRules()
    )


def test_model_lookup_does_not_shuffle_feature_columns(spark, small_tables):
    with recorded_shuffles() as shuffles:
        trading.strategy_backtest(spark, small_tables)
    assert shuffles and not any(columns & set(FEATURES) for columns, _ in shuffles)


def test_backtest_shuffles_bar_level_rows_once(spark):
    bars = create_bars_df(spark, 100 + 10 * np.sin(np.arange(1000) / 20))
    signal = "IF(hour(ts) = 0, 1D, 0D)"
    with recorded_shuffles() as shuffles:
        simulate_trades(
            with_columns(bars, model_id="1L", margin_milli="20", probability=signal)
        )
    assert sum(n_rows >= 1000 for _, n_rows in shuffles) == 1


def test_predictions_from_bars_and_features_match_with_null_and_duplicate_versions(
    cramped, awkward_tables
):
    bars = inputs.load_clean_bars(cramped, awkward_tables)
    models_df = read_table(cramped, awkward_tables, "stored_models")
    null_trained_at_df = with_columns(
        models_df, model_id="model_id + 1000", trained_at="timestamp(NULL)"
    )
    null_symbol_df = with_columns(
        models_df, model_id="model_id + 2000", symbol="string(NULL)"
    )
    versions = (
        models_df.union(models_df).union(null_trained_at_df).union(null_symbol_df)
    )
    assert_same_table(
        predict_asof(bars, versions), predict_asof(add_features(bars), versions), 0
    )
