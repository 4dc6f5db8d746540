"""Recursive indicators, which built-in window functions cannot compute.

Each is based on running sums of the form ``s[t] = decay * s[t-1] + term[t]``. The recurrence is
linear, so a block's contribution is independent of the prior state; :mod:`smoothing` uses this
to process all blocks of a series in parallel. This module implements the per-block computation.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Series(NamedTuple):
    """Consecutive bars of one symbol. ``previous_close`` is NaN on the symbol's first bar."""

    bar_no: np.ndarray
    high: np.ndarray
    low: np.ndarray
    close: np.ndarray
    volume: np.ndarray
    previous_close: np.ndarray

    @classmethod
    def of(
        cls,
        high: np.ndarray,
        low: np.ndarray,
        close: np.ndarray,
        volume: np.ndarray,
        n_before: int = 0,
        close_before: float | None = None,
    ) -> "Series":
        previous_close = np.append(
            np.nan if close_before is None else close_before, close[:-1]
        )
        bar_no = n_before + np.arange(1, len(close) + 1)
        return cls(bar_no, high, low, close, volume, previous_close)

    def from_bar(self, first_bar_no: int, values: np.ndarray) -> np.ndarray:
        return np.where(self.bar_no >= first_bar_no, values, np.nan)


class Smoother:
    """Base class for indicators with one running sum per decay factor. NaN outputs become null."""

    outputs: Sequence[str]
    output_type = "DOUBLE"
    decays: Sequence[float] = ()
    lookback = 0
    lookahead = 0
    max_block_bars = math.inf

    def terms(self, series: Series) -> list[np.ndarray]:
        """Return each bar's contribution to each running sum."""
        return []

    def values(self, series: Series, sums: np.ndarray) -> list:
        """Compute the output columns from the running sums at each bar."""
        raise NotImplementedError

    def sums(self, series: Series, initial_sums: np.ndarray) -> np.ndarray:
        """Return one row per running sum: its initial value, then its value at each bar."""
        terms = np.reshape(self.terms(series), (len(self.decays), len(series.close)))
        return _decayed_cumsum(np.column_stack([initial_sums, terms]), self.decays)

    def carry(
        self, initial_sums: np.ndarray, partial_sums: np.ndarray, n_bars: int
    ) -> np.ndarray:
        """Return a block's final sums from its initial sums and zero-initialized partial sums."""
        return initial_sums * np.power(self.decays, n_bars) + partial_sums


def _decayed_cumsum(sums: np.ndarray, decays: Sequence[float]) -> np.ndarray:
    """Compute each row's decayed cumulative sum in place, doubling the stride on each pass."""
    stride = 1
    while stride < sums.shape[1]:
        sums[:, stride:] += np.power(decays, stride)[:, None] * sums[:, :-stride]
        stride *= 2
    return sums


def safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning NaN where the divisor is 0."""
    return dividend / np.where(divisor == 0, np.nan, divisor)


def _validate_length(length: int) -> int:
    if length < 2:
        raise ValueError("a smoothed indicator needs a length of at least 2")
    return length


def _ema_decay(length: int) -> float:
    return 1 - 2 / (_validate_length(length) + 1)


def _ema_terms(inputs: np.ndarray, input_no: np.ndarray, length: int) -> np.ndarray:
    """Weight the inputs so the EMA is seeded with the mean of the first ``length`` values."""
    decay = _ema_decay(length)
    weights = np.where(input_no > length, 1 - decay, 0.0)
    seed_mask = (input_no >= 1) & (input_no <= length)
    weights[seed_mask] = decay ** (input_no[seed_mask] - length) / length
    return inputs * weights


class Ema(Smoother):
    """Exponential moving average of the close."""

    def __init__(self, length: int):
        self.length = length
        self.outputs = [f"ema_{length}"]
        self.decays = [_ema_decay(length)]

    def terms(self, series: Series) -> list[np.ndarray]:
        return [_ema_terms(series.close, series.bar_no, self.length)]

    def values(self, series: Series, sums: np.ndarray) -> list:
        return [series.from_bar(self.length, sums[0])]


class Macd(Smoother):
    """MACD line (fast EMA minus slow EMA) and signal line (EMA of the MACD line).

    Signal state is not propagated between blocks, as its input depends on the propagated sums.
    Instead, it uses a lookback long enough for its weights to decay below double precision.
    """

    outputs = ("macd", "macd_signal")

    def __init__(self, fast: int = 12, slow: int = 26, signal: int = 9):
        self.lengths, self.signal = (fast, slow), signal
        self.decays = [_ema_decay(fast), _ema_decay(slow)]
        self.lookback = math.ceil(math.log(1e-17, _ema_decay(signal)))

    def terms(self, series: Series) -> list[np.ndarray]:
        return [
            _ema_terms(series.close, series.bar_no, length) for length in self.lengths
        ]

    def values(self, series: Series, sums: np.ndarray) -> list:
        macd = sums[0] - sums[1]
        first_bar_no = max(self.lengths)
        terms = _ema_terms(macd, series.bar_no - first_bar_no + 1, self.signal)
        signal = _decayed_cumsum(terms[None], [_ema_decay(self.signal)])[0]
        return [
            series.from_bar(first_bar_no, macd),
            series.from_bar(first_bar_no + self.signal - 1, signal),
        ]


class Rsi(Smoother):
    """Relative strength index: smoothed gains as a percentage of smoothed absolute changes.

    While the close is unchanged, both sums decay but their ratio is constant. To avoid underflow,
    they stop decaying once they are negligible relative to any price change.
    """

    _FAINT = 1e-250

    def __init__(self, length: int):
        self.length = _validate_length(length)
        self.outputs = [f"rsi_{length}"]
        self.decays = [1 - 1 / length] * 2
        self.max_block_bars = int(math.log(1e-200, self.decays[0]))

    def terms(self, series: Series) -> list[np.ndarray]:
        change = np.where(series.bar_no > 1, series.close - series.previous_close, 0.0)
        return [np.maximum(change, 0), np.abs(change)]

    def values(self, series: Series, sums: np.ndarray) -> list:
        return [series.from_bar(self.length + 1, 100 * safe_divide(*sums))]

    def sums(self, series: Series, initial_sums: np.ndarray) -> np.ndarray:
        sums = super().sums(series, initial_sums)
        above_threshold_idx = np.where(
            sums[1] > self._FAINT, np.arange(sums.shape[1]), 0
        )
        return sums[:, np.maximum.accumulate(above_threshold_idx)]

    def carry(
        self, initial_sums: np.ndarray, partial_sums: np.ndarray, n_bars: int
    ) -> np.ndarray:
        sums = super().carry(initial_sums, partial_sums, n_bars)
        return (
            sums
            if sums[1] > self._FAINT or not initial_sums[1]
            else initial_sums / initial_sums[1] * self._FAINT
        )


class Atr(Smoother):
    """True range and its exponentially weighted mean, with ``alpha = 1/length``."""

    def __init__(self, length: int = 14):
        self.length = _validate_length(length)
        self.outputs = ["true_range", f"atr_{length}"]
        self.decays = [1 - 1 / length] * 2

    def terms(self, series: Series) -> list[np.ndarray]:
        has_previous = series.bar_no > 1
        return [np.where(has_previous, self._true_range(series), 0.0), has_previous]

    def values(self, series: Series, sums: np.ndarray) -> list:
        return [
            self._true_range(series),
            series.from_bar(self.length + 1, safe_divide(*sums)),
        ]

    @staticmethod
    def _true_range(series: Series) -> np.ndarray:
        high = series.high
        low = series.low
        prev_close = series.previous_close
        return np.max(
            [high - low, np.abs(high - prev_close), np.abs(low - prev_close)], axis=0
        )


class Obv(Smoother):
    """On-balance volume. The first bar is treated as a price increase."""

    outputs = ("obv",)
    decays = (1.0,)

    def terms(self, series: Series) -> list[np.ndarray]:
        direction = np.sign(series.close - series.previous_close)
        return [series.volume * np.where(series.bar_no > 1, direction, 1.0)]

    def values(self, series: Series, sums: np.ndarray) -> list:
        return [sums[0]]
