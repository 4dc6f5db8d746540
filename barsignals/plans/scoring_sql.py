"""Scoring and evaluation queries for stored models in DuckDB SQL."""

from barsignals.plans.bars_sql import HOURLY_BARS
from barsignals.plans.indicators_sql import (
    FEATURE_NAMES,
    FEATURE_TABLE,
    LATEST_ROWS,
    features_sql,
)
from barsignals.plans.training_sql import GRID_LABELS, NUMBERED_BARS
from barsignals.settings import FEATURES

_Z_SCORES = [f"({name} - mean[{i}]) / scale[{i}]" for i, name in enumerate(FEATURES, 1)]
_LOG_ODDS = " + ".join(
    ["intercept", *(f"coef[{i}] * {z}" for i, z in enumerate(_Z_SCORES, 1))]
)
_PROBABILITY = f"1 / (1 + exp(-({_LOG_ODDS})))"
_CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND predicted = 1) AS tp,
    count(*) FILTER (label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (label = 1 AND predicted = 0) AS fn,
    count(*) FILTER (label = 0 AND predicted = 0) AS tn,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 1) AS f1"""


def to_cents_expr(price: str) -> str:
    """Build a SQL expression that rounds a price to the nearest cent using half-even rounding."""
    cents = f"(({price}) * 100)"
    is_half = f"{cents} - floor({cents}) = 0.5"
    return f"(CASE WHEN {is_half} THEN 2 * round({cents} / 2) ELSE round({cents}) END / 100)"


USABLE_MODELS = """
SELECT * FROM stored_models
WHERE len(mean) = 16 AND len(scale) = 16 AND len(coef) = 16
    AND len(list_filter(mean || scale || coef, lambda v: isfinite(v))) = 48
    AND list_min(scale) > 0 AND isfinite(intercept) AND horizon >= 1
"""

CURRENT_MODELS = f"""
SELECT symbol, model_id, trained_at, margin_milli, horizon, mean, scale, coef, intercept,
    n_versions, count(*) OVER (PARTITION BY symbol) AS n_usable
FROM ({USABLE_MODELS})
    JOIN (SELECT symbol, count(*) AS n_versions FROM stored_models GROUP BY symbol) USING (symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trained_at DESC, model_id DESC) = 1
"""


def _score_features_sql(features_query: str) -> str:
    return f"""
    SELECT symbol, ts, close, model_id, margin_milli, horizon, {_PROBABILITY} AS probability,
        (probability > 0.5)::INTEGER AS predicted
    FROM ({features_query}) JOIN ({CURRENT_MODELS}) USING (symbol)"""


SCORED_FEATURES = _score_features_sql(FEATURE_TABLE)

PREDICTIONS = (
    f"SELECT symbol, ts, model_id, probability, predicted FROM ({SCORED_FEATURES})"
)

PREDICTIONS_AS_OF = f"""
WITH versions AS (
    SELECT * FROM ({USABLE_MODELS})
    QUALIFY model_id = max(model_id) OVER (PARTITION BY symbol, trained_at)
)
SELECT f.symbol, ts, model_id, {_PROBABILITY} AS probability,
    (probability > 0.5)::INTEGER AS predicted
FROM ({FEATURE_TABLE}) f ASOF LEFT JOIN versions v ON f.symbol = v.symbol AND ts >= trained_at
"""

LATEST_PROBABILITY = f"""
SELECT symbol, as_of AS ts, current_price, feature_ts, model_id, {_PROBABILITY} AS probability,
    coalesce(probability >= 0.7, false) AS confident
FROM ({LATEST_ROWS}) LEFT JOIN ({CURRENT_MODELS}) USING (symbol)
"""

BUY_SIGNALS = f"""
SELECT symbol, ts, close, probability, probability > 0.5 AS buy_signal FROM ({SCORED_FEATURES})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)
    <= ceil(count(*) OVER (PARTITION BY symbol) / 5)
"""

_LABELLED_PREDICTIONS = f"""
WITH bars AS ({NUMBERED_BARS}), scored AS MATERIALIZED (
    SELECT s.*, n + horizon AS deciding FROM ({SCORED_FEATURES}) s JOIN bars USING (symbol, ts)
)
SELECT s.*, (later.close > s.close * (1 + margin_milli / 1000))::INTEGER AS label
FROM scored s LEFT JOIN bars later ON later.symbol = s.symbol AND later.n = deciding
"""

POSITIVE_POINTS = f"""
SELECT symbol, ts, close, label, predicted,
    CASE WHEN label = 1 AND predicted = 1 THEN 'hit' WHEN label = 1 THEN 'missed'
         WHEN label = 0 THEN 'false_alarm' ELSE 'pending' END AS kind
FROM ({_LABELLED_PREDICTIONS}) WHERE label = 1 OR predicted = 1
"""

MODEL_SCORES = f"""
SELECT symbol, model_id, count(*) AS n_rows, {_CONFUSION_COUNTS}, (tp + tn) / n_rows AS accuracy
FROM ({_LABELLED_PREDICTIONS}) WHERE label IS NOT NULL GROUP BY symbol, model_id
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT symbol, class, count(*) FILTER (label = class) AS support,
        count(*) FILTER (predicted = class) AS called,
        count(*) FILTER (label = class AND predicted = class) AS correct
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({_LABELLED_PREDICTIONS}) WHERE label IS NOT NULL)
    GROUP BY symbol, class HAVING support + called > 0
), classes AS (
    SELECT *, coalesce(correct / nullif(called, 0), 1) AS p,
        coalesce(correct / nullif(support, 0), 1) AS r, 2 * correct / (called + support) AS f
    FROM counts
)
SELECT symbol, class::VARCHAR AS line, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL SELECT symbol, 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY symbol
UNION ALL SELECT symbol, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
    FROM classes GROUP BY symbol
UNION ALL SELECT symbol, 'weighted avg', sum(p * support) / sum(support),
    sum(r * support) / sum(support), sum(f * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY symbol
"""

BEST_CELL = f"""
WITH cells AS (
    SELECT symbol, margin_milli, horizon, {_CONFUSION_COUNTS}
    FROM ({GRID_LABELS}) JOIN ({PREDICTIONS}) USING (symbol, ts)
    GROUP BY symbol, margin_milli, horizon HAVING count(*) >= 10
)
SELECT *, (count(*) OVER (PARTITION BY symbol, f1))::INTEGER AS n_tied FROM cells WHERE f1 > 0
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY f1 DESC, margin_milli, horizon) = 1
"""

TICK_SIGNALS = f"""
SELECT symbol, ts, close, probability, probability >= 0.7 AS confident,
    CASE WHEN confident THEN {to_cents_expr("close * (1 + margin_milli / 1000)")} END AS limit_price
FROM ({_score_features_sql(features_sql(HOURLY_BARS))})
"""

TOP_WEIGHTS = f"""
SELECT model_id,
    (row_number() OVER (PARTITION BY model_id ORDER BY abs(weight) DESC, i))::INTEGER AS place,
    symbol, feature, weight
FROM (SELECT model_id, symbol, unnest(coef) AS weight, unnest({FEATURE_NAMES}) AS feature,
          unnest(range(16)) AS i
      FROM ({USABLE_MODELS}))
QUALIFY place <= 2
"""

RESPONSE_TABLE = f"""
WITH strongest AS (
    SELECT symbol, list(feature ORDER BY place) AS names, list(weight ORDER BY place) AS w
    FROM ({TOP_WEIGHTS}) SEMI JOIN ({CURRENT_MODELS}) USING (model_id) GROUP BY symbol
)
SELECT symbol, x_no, y_no, names[1] AS feature_x, names[2] AS feature_y,
    -3 + 6 * x_no / 99 AS x, -3 + 6 * y_no / 99 AS y,
    1 / (1 + exp(-(w[1] * x + w[2] * y))) AS response
FROM (SELECT *, unnest(range(100))::INTEGER AS y_no
      FROM (SELECT *, unnest(range(100))::INTEGER AS x_no FROM strongest))
"""

FEATURE_DRIFT = f"""
SELECT symbol, week_start, feature, count(*) AS n_rows, avg(z) AS mean_z, stddev_pop(z) AS sd_z,
    count(*) FILTER (z < -3 OR z > 3) AS n_outside
FROM (SELECT symbol, date_trunc('week', timezone('UTC', ts))::DATE AS week_start,
          unnest({FEATURE_NAMES}) AS feature, unnest([{", ".join(_Z_SCORES)}]) AS z
      FROM ({FEATURE_TABLE}) JOIN ({CURRENT_MODELS}) USING (symbol))
GROUP BY symbol, week_start, feature
"""
