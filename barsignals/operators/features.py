"""Build the feature table, computing all 16 indicators for every bar in one pass.

Half of the features are recursive and already require the bars as arrays. The other half are
computed from the same arrays rather than with :mod:`windows`, which is about three times faster
than chaining window operators. Tests verify that both implementations produce the same values.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from barsignals.functions.sql import aggregate, is_finite, struct
from barsignals.operators.bars import BAR_KEY
from barsignals.operators.smoothers import (
    Atr,
    Ema,
    Macd,
    Obv,
    Rsi,
    Series,
    Smoother,
    safe_divide,
)
from barsignals.operators.smoothing import add_smoothed_indicators
from barsignals.settings import (
    BOLLINGER_LENGTH,
    BOLLINGER_NUM_STD,
    CCI_FACTOR,
    CCI_LENGTH,
    FEATURES,
    MOMENTUM_LENGTH,
    RANGE_LENGTH,
    RANGE_SMOOTHING,
)

FEATURE_COLUMNS = [*BAR_KEY, "close", *FEATURES]
IS_COMPLETE = f"coalesce({is_finite(' + '.join(FEATURES))}, false)"


def _sliding_windows(values: np.ndarray, length: int) -> np.ndarray:
    """Return a view with each bar's trailing ``length`` values as a column, NaN-padded in front."""
    return sliding_window_view(
        np.append(np.full(length - 1, np.nan), values), len(values)
    )


class _WindowedFeatures(Smoother):
    outputs = (
        "sma_10",
        "sma_50",
        "bollinger_upper",
        "bollinger_lower",
        "stoch",
        "williams_r",
        f"cci_{CCI_LENGTH}",
        f"momentum_{MOMENTUM_LENGTH}",
    )
    lookback = 49

    def values(self, series: Series, sums: np.ndarray) -> list:
        close = series.close
        typical_price = (series.high + series.low + series.close) / 3
        lowest_low = _sliding_windows(series.low, RANGE_LENGTH).min(axis=0)
        highest_high = _sliding_windows(series.high, RANGE_LENGTH).max(axis=0)
        range_position = safe_divide(close - lowest_low, highest_high - lowest_low)
        fast_k = np.where(highest_high == lowest_low, 0.0, 100 * range_position)
        # Subtract the current price so offsets and their deviation are exactly 0 in a flat window.
        close_offsets = _sliding_windows(close, BOLLINGER_LENGTH) - close
        typical_offsets = _sliding_windows(typical_price, CCI_LENGTH) - typical_price
        middle_band = close + close_offsets.mean(axis=0)
        band_offset = BOLLINGER_NUM_STD * close_offsets.std(axis=0)
        mean_offset = typical_offsets.mean(axis=0)
        return [
            _sliding_windows(close, 10).mean(axis=0),
            _sliding_windows(close, 50).mean(axis=0),
            middle_band + band_offset,
            middle_band - band_offset,
            _sliding_windows(fast_k, RANGE_SMOOTHING).mean(axis=0),
            100 * (range_position - 1),
            safe_divide(
                -mean_offset,
                CCI_FACTOR * np.abs(typical_offsets - mean_offset).mean(axis=0),
            ),
            close - _sliding_windows(close, MOMENTUM_LENGTH + 1)[0],
        ]


class FuturePrices(Smoother):
    """Closing prices from ``nearest`` to ``horizon`` bars ahead, truncated at the series end."""

    outputs = ("future_prices",)
    output_type = "ARRAY<DOUBLE>"

    def __init__(self, horizon: int, nearest: int = 1):
        self.lookahead, self.nearest = horizon, nearest

    def values(self, series: Series, sums: np.ndarray) -> list:
        n_bars = len(series.close)
        future_indices = np.arange(n_bars)[:, None] + np.arange(
            self.nearest, self.lookahead + 1
        )
        in_bounds = future_indices < n_bars
        offsets = np.append(0, in_bounds.sum(axis=1).cumsum())
        return [
            pa.ListArray.from_arrays(offsets, series.close[future_indices[in_bounds]])
        ]


FEATURE_SMOOTHERS = (
    Ema(10),
    Ema(50),
    Rsi(14),
    Rsi(28),
    Macd(),
    Atr(),
    Obv(),
    _WindowedFeatures(),
)


def add_features(
    bars: DataFrame, *extra_smoothers: Smoother, keep: Sequence[str] = ()
) -> DataFrame:
    """Add ``bar_no``, the 16 features and any extra indicators, keeping incomplete rows."""
    return add_smoothed_indicators(
        bars, *FEATURE_SMOOTHERS, *extra_smoothers, keep=keep
    )


def compute_feature_matrix(series: Series) -> np.ndarray:
    """Compute the bars-by-features matrix for a full in-memory series. Missing values are NaN."""
    values = {}
    for smoother in FEATURE_SMOOTHERS:
        sums = smoother.sums(series, np.zeros(len(smoother.decays)))
        values.update(zip(smoother.outputs, smoother.values(series, sums[:, 1:])))
    return np.column_stack([values[name] for name in FEATURES])


def build_feature_table(bars: DataFrame) -> DataFrame:
    """Compute features and keep only the bars where all 16 are finite."""
    return add_features(bars).filter(IS_COMPLETE).select(*FEATURE_COLUMNS)


def ensure_features(bars_or_features: DataFrame) -> DataFrame:
    """Return the feature table, computing it only if a feature column is missing."""
    if set(FEATURES) <= set(bars_or_features.columns):
        return bars_or_features.filter(IS_COMPLETE).select(*FEATURE_COLUMNS)
    return build_feature_table(bars_or_features)


def get_latest_features(features_df: DataFrame) -> DataFrame:
    """Return each symbol's latest bar and latest complete features from :func:`add_features`.

    ``as_of`` and ``current_price`` come from the latest bar. ``feature_ts`` is earlier if the
    series ends with constant prices. It and the features are null if the symbol has no complete
    row. ``n_bars`` counts all bars.
    """
    feature_struct = struct(["ts AS feature_ts", *FEATURES])
    return aggregate(
        features_df,
        ["symbol"],
        as_of="max(ts)",
        current_price="max_by(close, ts)",
        n_bars="count(*)",
        row=f"max_by({feature_struct}, ts) FILTER (WHERE {IS_COMPLETE})",
    ).select("symbol", "as_of", "current_price", "n_bars", "row.*")
