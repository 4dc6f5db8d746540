"""Queries that compute technical indicators over each symbol's full history."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.jobs import ingest
from barsignals.operators import windows
from barsignals.operators.bars import BAR_KEY
from barsignals.operators.features import (
    FEATURE_COLUMNS,
    add_features,
    get_latest_features,
)
from barsignals.operators.joins import join_lookup
from barsignals.operators.smoothers import Atr, Ema, Macd, Obv, Rsi, Smoother
from barsignals.operators.smoothing import add_smoothed_indicators
from barsignals.plans import inputs
from barsignals.session import new_work_path
from barsignals.sources.bar_store import BarStore, FeatureStore
from barsignals.sources.tables import read_table, write_table


def _compute_window_indicators(
    spark: SparkSession,
    folder: str,
    prices: list[str],
    *chosen: windows.WindowIndicator,
) -> DataFrame:
    bars = inputs.load_clean_bars(spark, folder).select(*BAR_KEY, *prices)
    return windows.add_window_indicators(bars, *chosen).drop(*prices)


def _compute_smoothed_indicators(
    spark: SparkSession, folder: str, *chosen: Smoother
) -> DataFrame:
    return add_smoothed_indicators(inputs.load_clean_bars(spark, folder), *chosen).drop(
        "close", "bar_no"
    )


def sma(spark: SparkSession, folder: str) -> DataFrame:
    """Compute simple moving averages over 10 and 50 bars."""
    return _compute_window_indicators(
        spark, folder, ["close"], windows.sma(10), windows.sma(50)
    )


def ema(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages over 10 and 50 bars."""
    return _compute_smoothed_indicators(spark, folder, Ema(10), Ema(50))


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the relative strength index over 14 and 28 bars."""
    return _compute_smoothed_indicators(spark, folder, Rsi(14), Rsi(28))


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MACD and signal lines from the 12- and 26-bar EMAs."""
    return _compute_smoothed_indicators(spark, folder, Macd())


def bollinger(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Bollinger bands over 20 bars."""
    return _compute_window_indicators(spark, folder, ["close"], windows.bollinger())


def stochastic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the slow stochastic oscillator over 14 bars."""
    return _compute_window_indicators(
        spark, folder, ["high", "low", "close"], windows.stochastic()
    )


def atr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the true range and its 14-bar average."""
    return _compute_smoothed_indicators(spark, folder, Atr())


def cci(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the commodity channel index over 20 bars."""
    return _compute_window_indicators(
        spark, folder, ["high", "low", "close"], windows.cci()
    )


def williams_r(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Williams %R over 14 bars."""
    return _compute_window_indicators(
        spark, folder, ["high", "low", "close"], windows.williams_r()
    )


def obv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute on-balance volume."""
    return _compute_smoothed_indicators(spark, folder, Obv())


def momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in closing price over 10 bars."""
    return _compute_window_indicators(spark, folder, ["close"], windows.momentum())


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the table of bars that have all 16 features."""
    return write_table(inputs.features(spark, folder), new_work_path(spark, "features"))


def latest_row(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest price and latest complete features, used for inference."""
    return get_latest_features(add_features(inputs.load_clean_bars(spark, folder)))


def feature_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the broker's responses, refresh the feature table and flag the recomputed rows."""
    output_path = new_work_path(spark, "refresh")
    bar_store = BarStore(spark, f"{output_path}/bars")
    feature_store = FeatureStore(spark, f"{output_path}/features")
    ingest.merge_records(
        bar_store, read_table(spark, folder, "raw_bars"), f"{output_path}/records"
    )
    feature_store.refresh(bar_store)

    initial_batch = bar_store.batch
    responses = read_table(spark, folder, "fetch_responses")
    bar_store.merge(ingest.load_responses(responses, f"{output_path}/responses"))
    feature_store.refresh(bar_store)
    joined_df = join_lookup(
        feature_store.read(), bar_store.changes_after(initial_batch), ["symbol"], "left"
    )
    return joined_df.selectExpr(
        *FEATURE_COLUMNS, "(ts >= first_change) IS TRUE AS refreshed"
    )
