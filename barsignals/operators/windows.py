"""Fixed-length rolling indicators, implemented as Spark window expressions.

Lengths are measured in bars, not hours, and an indicator is null until it has enough bars::

    add_window_indicators(bars, sma(200), bollinger(20))
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from barsignals.functions.sql import double, quote_columns, with_columns
from barsignals.operators.blocks import BLOCK_WINDOW, Blocks
from barsignals.settings import (
    BOLLINGER_LENGTH,
    BOLLINGER_NUM_STD,
    CCI_FACTOR,
    CCI_LENGTH,
    MOMENTUM_LENGTH,
    RANGE_LENGTH,
    RANGE_SMOOTHING,
)


@dataclass(frozen=True)
class WindowIndicator:
    """An indicator whose SQL ``outputs`` may reference ``helpers`` columns and ``BLOCK_WINDOW``."""

    outputs: Mapping[str, str]
    lookback: int = 0
    lookahead: int = 0
    helpers: Mapping[str, str] = field(default_factory=dict)


def add_window_indicators(bars: DataFrame, *indicators: WindowIndicator) -> DataFrame:
    """Add indicator columns to every bar. All indicators share one shuffle and one sort."""
    lookback = max(indicator.lookback for indicator in indicators)
    lookahead = max(indicator.lookahead for indicator in indicators)
    helpers = {
        name: expr
        for indicator in indicators
        for name, expr in indicator.helpers.items()
    }
    outputs = {
        name: f"IF(_place > {indicator.lookback}, {expr}, NULL)"
        for indicator in indicators
        for name, expr in indicator.outputs.items()
    }
    df = Blocks(bars, lookback, lookahead).rows
    df = with_columns(df, _place=f"row_number() OVER ({BLOCK_WINDOW})", **helpers)
    columns = quote_columns(dict.fromkeys([*bars.columns, *outputs]))
    return with_columns(df, **outputs).filter("owned").select(columns)


def _trailing_window(length: int) -> str:
    return f"({BLOCK_WINDOW} ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW)"


def _range_position(length: int) -> str:
    """Return SQL scaling the close from lowest low (0) to highest high (1); null if they match."""
    lowest = f"min(low) OVER {_trailing_window(length)}"
    highest = f"max(high) OVER {_trailing_window(length)}"
    return f"try_divide(close - {lowest}, {highest} - {lowest})"


def sma(length: int) -> WindowIndicator:
    """Simple moving average of the close."""
    mean = f"sum(close) OVER {_trailing_window(length)} / {length}"
    return WindowIndicator({f"sma_{length}": mean}, lookback=length - 1)


def bollinger(
    length: int = BOLLINGER_LENGTH, num_std: float = BOLLINGER_NUM_STD
) -> WindowIndicator:
    """Bollinger bands: the moving average +/- ``num_std`` population standard deviations."""
    stddev = f"stddev_pop(close) OVER {_trailing_window(length)}"
    middle_band = f"IF({stddev} = 0, close, sum(close) OVER {_trailing_window(length)} / {length})"
    bands = {
        "bollinger_upper": f"{middle_band} + {double(num_std)} * {stddev}",
        "bollinger_lower": f"{middle_band} - {double(num_std)} * {stddev}",
    }
    return WindowIndicator(bands, lookback=length - 1)


def stochastic(
    length: int = RANGE_LENGTH, smoothing: int = RANGE_SMOOTHING
) -> WindowIndicator:
    """Slow stochastic oscillator. Fast %K is 0 when the high-low range is zero."""
    return WindowIndicator(
        {"stoch": f"avg(_fast) OVER {_trailing_window(smoothing)}"},
        lookback=length + smoothing - 2,
        helpers={"_fast": f"100 * coalesce({_range_position(length)}, 0D)"},
    )


def williams_r(length: int = RANGE_LENGTH) -> WindowIndicator:
    """Williams %R; null when the high-low range is zero."""
    return WindowIndicator(
        {"williams_r": f"100 * ({_range_position(length)} - 1)"}, lookback=length - 1
    )


def cci(length: int = CCI_LENGTH) -> WindowIndicator:
    """Commodity channel index; null when the typical price is constant over the window."""
    typical_price = "(high + low + close) / 3"
    prices = f"_prices_{length}"
    mean = f"_mean_{length}"
    mean_deviation = f"aggregate({prices}, 0D, (total, price) -> total + abs(price - {mean})) / {length}"
    cci_expr = f"try_divide({typical_price} - {mean}, {double(CCI_FACTOR)} * ({mean_deviation}))"
    return WindowIndicator(
        {
            f"cci_{length}": f"IF(array_min({prices}) < array_max({prices}), {cci_expr}, NULL)"
        },
        lookback=length - 1,
        helpers={
            prices: f"collect_list({typical_price}) OVER {_trailing_window(length)}",
            mean: f"sum({typical_price}) OVER {_trailing_window(length)} / {length}",
        },
    )


def momentum(length: int = MOMENTUM_LENGTH) -> WindowIndicator:
    """The close minus the close ``length`` bars earlier."""
    change = f"close - lag(close, {length}) OVER ({BLOCK_WINDOW})"
    return WindowIndicator({f"momentum_{length}": change}, lookback=length)


def future_price(horizon: int) -> WindowIndicator:
    """The close exactly ``horizon`` bars later."""
    future_close = f"lead(close, {horizon}) OVER ({BLOCK_WINDOW})"
    return WindowIndicator({"future_price": future_close}, lookahead=horizon)
