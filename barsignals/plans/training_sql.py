"""DuckDB SQL equivalents of the training data preparation queries."""

from barsignals.plans.bars_sql import CLEAN_BARS, TRAILING_SPAN
from barsignals.plans.indicators_sql import (
    FEATURE_LIST,
    FEATURE_NAMES,
    FEATURE_TABLE,
    features_sql,
)


def _labels_sql(bars_query: str, margin: float, horizon: int) -> str:
    return f"""
    SELECT symbol, ts, close,
        lead(close, {horizon}) OVER (PARTITION BY symbol ORDER BY ts) AS future_price,
        close * (1 + {margin}::DOUBLE) AS profit_threshold,
        (future_price > profit_threshold)::INTEGER AS label
    FROM ({bars_query}) QUALIFY future_price IS NOT NULL"""


def _labelled_features_sql(bars_query: str, margin: float, horizon: int) -> str:
    return f"""
    SELECT symbol, ts, f.close, [{FEATURE_LIST}] AS features, label
    FROM ({features_sql(bars_query)}) f JOIN ({_labels_sql(bars_query, margin, horizon)}) USING (symbol, ts)"""


def _z_scores_sql(training_query: str) -> str:
    return f"""
    SELECT *, count(*) OVER w AS n_rows, avg(value) OVER w AS mean,
        CASE WHEN stddev_pop(value) OVER w <= 1e-12 * abs(mean) THEN 1
             ELSE stddev_pop(value) OVER w END AS scale,
        (value - mean) / scale AS z
    FROM (SELECT symbol, ts, close, label, unnest(features) AS value,
              unnest({FEATURE_NAMES}) AS feature, unnest(range(1, 17))::INTEGER AS feature_no
          FROM ({training_query}))
    WINDOW w AS (PARTITION BY symbol, feature)"""


_LABELLED_FEATURES = _labelled_features_sql(CLEAN_BARS, 0.005, 12)

PROFIT_LABELS = _labels_sql(CLEAN_BARS, 0.005, 12)

TRAINING_ROWS = f"SELECT symbol, ts, features, label FROM ({_LABELLED_FEATURES})"

LABEL_DISTRIBUTION = f"""
SELECT symbol, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative, 100 * avg(label) AS percent_positive
FROM ({PROFIT_LABELS}) GROUP BY symbol
"""

NUMBERED_BARS = f"""
SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n
FROM ({CLEAN_BARS})
"""

GRID_LABELS = f"""
WITH bars AS ({NUMBERED_BARS}), per_horizon AS (
    SELECT bars.*, unnest(range(3, 40))::INTEGER AS horizon
    FROM bars SEMI JOIN ({FEATURE_TABLE}) USING (symbol, ts)
), per_cell AS (
    SELECT now.*, later.close AS future_price, unnest(range(20, 40))::INTEGER AS margin_milli
    FROM per_horizon now JOIN bars later ON later.symbol = now.symbol AND later.n = now.n + horizon
)
SELECT symbol, ts, margin_milli, horizon,
    (future_price > close * (1 + margin_milli / 1000))::INTEGER AS label
FROM per_cell
"""

GRID_LABEL_COUNTS = f"""
WITH cells AS (
    SELECT *, unnest(range(3, 40))::INTEGER AS horizon
    FROM (SELECT symbol, unnest(range(20, 40))::INTEGER AS margin_milli
          FROM (SELECT DISTINCT symbol FROM ({CLEAN_BARS})))
)
SELECT symbol, margin_milli, horizon, count(label) AS n_rows,
    count(*) FILTER (label = 1) AS n_positive, count(DISTINCT label)::INTEGER AS n_classes,
    n_rows >= 10 AS enough_rows, n_classes = 2 AS both_classes
FROM cells LEFT JOIN ({GRID_LABELS}) USING (symbol, margin_milli, horizon)
GROUP BY symbol, margin_milli, horizon
"""

SCALER_STATS = f"""
SELECT DISTINCT symbol, feature, feature_no, n_rows, mean, scale FROM ({_z_scores_sql(_LABELLED_FEATURES)})
"""

STANDARDIZED_ROWS = f"""
SELECT symbol, ts, list(z ORDER BY feature_no) AS z, label FROM ({_z_scores_sql(_LABELLED_FEATURES)})
GROUP BY symbol, ts, label
"""

CLASS_WEIGHTS = f"""
SELECT symbol, label, (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS n_rows,
    count(*) AS n_class, n_rows / (2 * n_class) AS weight
FROM ({TRAINING_ROWS}) GROUP BY symbol, label
"""

INDICATOR_OVERLAY = f"""
SELECT symbol, ts, feature, z, close, label
FROM ({_z_scores_sql(_labelled_features_sql(TRAILING_SPAN, 0.039, 39))})
"""

TIME_ORDERED_SPLIT = f"""
SELECT symbol, ts, label,
    CASE WHEN age <= n_test THEN 'test' WHEN age <= n_test + 12 THEN 'gap' ELSE 'train' END
        AS subset
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS age,
          ceil(count(*) OVER (PARTITION BY symbol) / 5) AS n_test
      FROM ({TRAINING_ROWS}))
"""
