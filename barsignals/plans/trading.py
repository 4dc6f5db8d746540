"""Queries on holdings, decisions and orders."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.jobs import trading as jobs
from barsignals.operators import bars, holdings
from barsignals.operators import decisions as rules
from barsignals.plans import inputs
from barsignals.session import new_work_path
from barsignals.settings import BOT_KEY
from barsignals.sources.tables import run_concurrently, read_table

_HOLDINGS_TABLES = ("bot_polls", "position_snapshots")
_HOLDINGS_AND_FUNDS_TABLES = (*_HOLDINGS_TABLES, "account_snapshots")


def _load_positions_at_polls(
    spark: SparkSession, folder: str, tables: tuple[str, ...]
) -> DataFrame:
    return holdings.positions_at_polls(
        *(read_table(spark, folder, name) for name in tables)
    )


def _compute_decisions(
    spark: SparkSession, folder: str, tables: tuple[str, ...]
) -> DataFrame:
    models_df = inputs.load_current_models(spark, folder)
    positions_df, scored_df = run_concurrently(
        spark,
        lambda: _load_positions_at_polls(spark, folder, tables),
        lambda: rules.scored_bars(inputs.load_clean_bars(spark, folder), models_df),
    )
    return rules.decide(positions_df, scored_df)


def positions_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the broker's nested position arrays into typed rows."""
    return holdings.position_entries(read_table(spark, folder, "position_snapshots"))


def account_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's current buying power and buy order amount."""
    return holdings.current_funds(read_table(spark, folder, "account_snapshots"))


def held_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bot's current position status."""
    return holdings.current_positions(
        *(read_table(spark, folder, name) for name in _HOLDINGS_TABLES)
    )


def asof_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position and buying power as of each poll."""
    return _load_positions_at_polls(spark, folder, _HOLDINGS_AND_FUNDS_TABLES).drop(
        "run_started_at", "snapshot_ts"
    )


def entry_price_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return entry prices, using the cost basis to recover those lost in a restart."""
    return holdings.recovered_entry_prices(
        read_table(spark, folder, "position_snapshots")
    )


def holding_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open and close times of each holding period."""
    return holdings.holding_episodes(read_table(spark, folder, "position_snapshots"))


def poll_price_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point-in-time price for each poll and flag later revisions."""
    valid_df = bars.parse_valid_records(read_table(spark, folder, "raw_bars"))
    return rules.prices_as_known(read_table(spark, folder, "bot_polls"), valid_df)


def stop_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each open position's loss at each poll and flag stop-loss triggers."""
    positions_df = _load_positions_at_polls(spark, folder, _HOLDINGS_TABLES)
    return rules.stop_loss_checks(positions_df, inputs.load_clean_bars(spark, folder))


def decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return a STOP_LOSS, BUY or HOLD decision for each poll using the stored models."""
    return _compute_decisions(spark, folder, _HOLDINGS_TABLES).select(*rules.DECISION)


def order_intents(spark: SparkSession, folder: str) -> DataFrame:
    """Generate order intents from the trading decisions."""
    orders_df = rules.order_intents(
        _compute_decisions(spark, folder, _HOLDINGS_AND_FUNDS_TABLES)
    )
    return orders_df.select("poll_id", "leg", *BOT_KEY, "ts", *rules.ORDER)


def decision_log_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trading decisions to one CSV log per run and return the logged rows."""
    return jobs.write_decision_logs(
        _compute_decisions(spark, folder, _HOLDINGS_TABLES),
        inputs.load_current_models(spark, folder),
        read_table(spark, folder, "bot_polls"),
        new_work_path(spark, "logs"),
    )


def live_decision_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run one trading cycle for every bot: grid search, refit, decide and record the results."""
    table_names = ("raw_bars", "position_snapshots", "account_snapshots", "bot_polls")
    decisions_df = jobs.decision_pass(
        *(read_table(spark, folder, name) for name in table_names),
        new_work_path(spark, "pass"),
    )
    return decisions_df.select(
        *BOT_KEY,
        "ts",
        "current_price",
        "held",
        "entry_price",
        "buying_power",
        "stop_loss",
        "margin_milli",
        "horizon",
        "probability",
        "action",
        "amount",
        "limit_price",
    )


def strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the trading rules with the stored models and return the trades and their P&L."""
    input_dfs = (
        read_table(spark, folder, name) for name in ("raw_bars", "stored_models")
    )
    return jobs.backtest_job(*input_dfs, new_work_path(spark, "backtest"))
