"""Strategy parameters and their defaults."""

from dataclasses import dataclass

# Model input features. All arrays of means, scales and weights follow this order.
FEATURES = (
    "sma_10",
    "sma_50",
    "ema_10",
    "ema_50",
    "rsi_14",
    "rsi_28",
    "macd",
    "macd_signal",
    "bollinger_upper",
    "bollinger_lower",
    "stoch",
    "atr_14",
    "cci_20",
    "williams_r",
    "obv",
    "momentum_10",
)

# Window lengths, in bars, for Bollinger Bands, the high-low range and its smoothing,
# the Commodity Channel Index (CCI) and momentum.
BOLLINGER_LENGTH = 20
RANGE_LENGTH, RANGE_SMOOTHING = 14, 3
CCI_LENGTH = 20
MOMENTUM_LENGTH = 10

# Bollinger Band offset from the middle band in standard deviations, and the CCI scaling constant.
BOLLINGER_NUM_STD = 2.0
CCI_FACTOR = 0.015

# A bot is one account trading one symbol.
BOT_KEY = ("account_id", "symbol")

# By default, a bar is profitable if its forward return over HORIZON bars exceeds MARGIN.
MARGIN = 0.005
HORIZON = 12

LOOKBACK_DAYS = 30
SPLIT_SEED = 42
SIGNAL_THRESHOLD = 0.5
SEGMENT_GAP_SECONDS = 10 * 3600

# A feature is treated as constant if its standard deviation is at most this fraction of its mean.
CONSTANT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LabelGrid:
    """Search grid of label definitions: every combination of margin (in thousandths) and horizon."""

    margins_milli: tuple[int, ...] = tuple(range(20, 40))
    horizons: tuple[int, ...] = tuple(range(3, 40))

    def __post_init__(self) -> None:
        for axis in (self.margins_milli, self.horizons):
            if not axis or len(set(axis)) != len(axis):
                raise ValueError(
                    "margins and horizons must be non-empty and without repeats"
                )
        if min(self.horizons) < 1:
            raise ValueError("a horizon is at least one bar")


@dataclass(frozen=True)
class TradingRules:
    """Entry, position sizing and exit parameters.

    ``position_size`` is the fraction of buying power spent per buy order. The take-profit
    limit targets the model's margin divided by ``sell_safety``.
    """

    buy_probability: float = 0.7
    stop_loss: float = 0.05
    position_size: float = 0.1
    sell_safety: float = 1.0
