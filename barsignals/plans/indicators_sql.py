"""Indicator queries in DuckDB SQL. Exponential smoothing runs bar by bar in a recursive CTE."""

from barsignals.plans.bars_sql import CLEAN_BARS, MERGED_BARS
from barsignals.settings import FEATURES

FEATURE_LIST = ", ".join(FEATURES)
FEATURE_NAMES = str(list(FEATURES))


def _trailing_window(length: int) -> str:
    return f"(PARTITION BY symbol ORDER BY ts ROWS {length - 1} PRECEDING)"


def _ema_step_expr(
    prev_ema: str, value: str, length: int, input_count: str = "b.n"
) -> str:
    return f"""(CASE WHEN {input_count} < 1 THEN 0
        WHEN {input_count} <= {length} THEN {prev_ema} + {value} / {length}
        ELSE {prev_ema} + ({value} - {prev_ema}) * 2 / {length + 1} END)"""


def indicators_sql(bars_query: str) -> str:
    """Build a query returning each bar with its per-symbol row number ``n`` and all indicators."""
    fast_ema = _ema_step_expr("e12", "close", 12)
    slow_ema = _ema_step_expr("e26", "close", 26)
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT symbol, ts, high, low, close, volume, row_number() OVER w AS n,
            close - lag(close) OVER w AS move, (high + low + close) / 3 AS tp,
            CASE WHEN lag(close) OVER w IS NOT NULL THEN greatest(high - low,
                abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS true_range
        FROM ({bars_query}) WINDOW w AS (PARTITION BY symbol ORDER BY ts)
    ), smoothed (symbol, n, e10, e50, e12, e26, e9, g14, l14, g28, l28, ranges, weights) AS (
        SELECT DISTINCT symbol, 0::BIGINT, {", ".join(["0::DOUBLE"] * 11)} FROM numbered
        UNION ALL
        SELECT b.symbol, b.n, {_ema_step_expr("e10", "close", 10)}, {_ema_step_expr("e50", "close", 50)},
            {fast_ema}, {slow_ema}, {_ema_step_expr("e9", f"({fast_ema} - {slow_ema})", 9, "b.n - 25")},
            g14 * 13 / 14 + greatest(move, 0), l14 * 13 / 14 + greatest(-move, 0),
            g28 * 27 / 28 + greatest(move, 0), l28 * 27 / 28 + greatest(-move, 0),
            ranges * 13 / 14 + coalesce(true_range, 0), weights * 13 / 14 + (b.n > 1)::INTEGER
        FROM smoothed s JOIN numbered b ON b.symbol = s.symbol AND b.n = s.n + 1
    ), windowed AS (
        SELECT *, avg(close) OVER {_trailing_window(10)} AS m10, avg(close) OVER {_trailing_window(50)} AS m50,
            avg(close) OVER {_trailing_window(20)} AS m20, list(close) OVER {_trailing_window(20)} AS closes,
            (close - min(low) OVER {_trailing_window(14)})
                / nullif(max(high) OVER {_trailing_window(14)} - min(low) OVER {_trailing_window(14)}, 0) AS in_range,
            list(tp) OVER {_trailing_window(20)} AS tps, avg(tp) OVER {_trailing_window(20)} AS tp_mean
        FROM numbered JOIN smoothed USING (symbol, n)
    )
    SELECT symbol, ts, n, close, true_range,
        CASE WHEN n >= 10 THEN m10 END AS sma_10, CASE WHEN n >= 50 THEN m50 END AS sma_50,
        CASE WHEN n >= 10 THEN e10 END AS ema_10, CASE WHEN n >= 50 THEN e50 END AS ema_50,
        CASE WHEN n > 14 THEN 100 * g14 / nullif(g14 + l14, 0) END AS rsi_14,
        CASE WHEN n > 28 THEN 100 * g28 / nullif(g28 + l28, 0) END AS rsi_28,
        CASE WHEN n >= 26 THEN e12 - e26 END AS macd,
        CASE WHEN n >= 34 THEN e9 END AS macd_signal,
        CASE WHEN n >= 20 THEN m20 + 2 * list_stddev_pop(closes) END AS bollinger_upper,
        CASE WHEN n >= 20 THEN m20 - 2 * list_stddev_pop(closes) END AS bollinger_lower,
        CASE WHEN n >= 16 THEN avg(100 * coalesce(in_range, 0)) OVER {_trailing_window(3)} END AS stoch,
        CASE WHEN n >= 15 THEN ranges / weights END AS atr_14,
        CASE WHEN n >= 20 AND list_min(tps) < list_max(tps) THEN (tp - tp_mean)
            / (0.015 * list_avg(list_transform(tps, lambda t: abs(t - tp_mean)))) END AS cci_20,
        CASE WHEN n >= 14 THEN 100 * (in_range - 1) END AS williams_r,
        sum(volume * coalesce(sign(move), 1)) OVER w AS obv,
        close - lag(close, 10) OVER w AS momentum_10
    FROM windowed WINDOW w AS (PARTITION BY symbol ORDER BY ts)"""


def features_sql(bars_query: str) -> str:
    """Build a query returning the bars whose features are all non-null."""
    return f"""SELECT symbol, ts, close, {FEATURE_LIST} FROM ({indicators_sql(bars_query)})
    WHERE {" + ".join(FEATURES)} IS NOT NULL"""


def _select_indicators_sql(columns: str) -> str:
    return f"SELECT symbol, ts, {columns} FROM ({indicators_sql(CLEAN_BARS)})"


SMA = _select_indicators_sql("sma_10, sma_50")
EMA = _select_indicators_sql("ema_10, ema_50")
RSI = _select_indicators_sql("rsi_14, rsi_28")
MACD = _select_indicators_sql("macd, macd_signal")
BOLLINGER = _select_indicators_sql("bollinger_upper, bollinger_lower")
STOCHASTIC = _select_indicators_sql("stoch")
ATR = _select_indicators_sql("true_range, atr_14")
CCI = _select_indicators_sql("cci_20")
WILLIAMS_R = _select_indicators_sql("williams_r")
OBV = _select_indicators_sql("obv")
MOMENTUM = _select_indicators_sql("momentum_10")

FEATURE_TABLE = features_sql(CLEAN_BARS)

LATEST_ROWS = f"""
SELECT * FROM (
    SELECT symbol, max(ts) AS as_of, arg_max(close, ts) AS current_price, count(*) AS n_bars
    FROM ({CLEAN_BARS}) GROUP BY symbol
) LEFT JOIN (
    SELECT symbol, ts AS feature_ts, {FEATURE_LIST} FROM ({FEATURE_TABLE})
    QUALIFY ts = max(ts) OVER (PARTITION BY symbol)
) USING (symbol)
"""

REFRESHED_FEATURES = f"""
SELECT f.*, coalesce(ts >= first_change, false) AS refreshed
FROM ({features_sql(MERGED_BARS)}) f LEFT JOIN (
    SELECT symbol, min(ts) AS first_change FROM ({MERGED_BARS})
    WHERE outcome <> 'unchanged' GROUP BY symbol) USING (symbol)
"""
