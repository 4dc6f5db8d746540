"""Version selection, scoring and weight inspection for stored models.

A model is a row with the arrays ``mean``, ``scale`` and ``coef``, and an ``intercept``.
"""

from pyspark.sql import DataFrame

from barsignals.functions import scoring, trading
from barsignals.functions.scoring import FEATURE_NAMES, MODEL_MARGIN
from barsignals.functions.sql import (
    aggregate,
    array,
    double,
    is_finite,
    struct,
    with_columns,
)
from barsignals.operators.bars import BAR_KEY
from barsignals.operators.features import (
    IS_COMPLETE,
    add_features,
    ensure_features,
    get_latest_features,
)
from barsignals.operators.joins import Lookup, asof_join, join_lookup, build_history
from barsignals.operators.labels import with_future_price
from barsignals.operators.splits import get_latest_holdout_rows
from barsignals.session import checkpoint, repartition_for_compute
from barsignals.settings import FEATURES, TradingRules

MODEL_COLUMNS = ["mean", "scale", "coef", "intercept"]

_VALIDATION_RULES = {
    **{
        f"{name} is not {len(FEATURES)} finite numbers": (
            f"size({name}) = {len(FEATURES)} AND forall({name}, v -> {is_finite('v')})"
        )
        for name in ("mean", "scale", "coef")
    },
    "scale is not positive": "coalesce(array_min(scale) > 0, true)",
    "intercept is not finite": is_finite("intercept"),
    "horizon is below 1": "horizon >= 1",
}
_USABLE_MODEL_CONDITION = f"({' AND '.join(_VALIDATION_RULES.values())}) IS TRUE"


def filter_usable_versions(versions: DataFrame) -> DataFrame:
    """Return the model versions that pass validation and can be used for scoring."""
    return versions.filter(_USABLE_MODEL_CONDITION)


def filter_unusable_versions(versions: DataFrame) -> DataFrame:
    """Return the model versions that fail validation, with the failure ``reasons``."""
    reasons = array(
        f"IF({check}, NULL, '{reason}')" for reason, check in _VALIDATION_RULES.items()
    )
    return with_columns(
        versions.filter(f"NOT ({_USABLE_MODEL_CONDITION})"),
        reasons=f"array_compact({reasons})",
    )


def get_current_models(versions: DataFrame) -> DataFrame:
    """Return each symbol's most recently trained usable version, breaking ties by highest ``model_id``."""
    model_struct = struct(
        ["model_id", "trained_at", "margin_milli", "horizon", *MODEL_COLUMNS]
    )
    latest_models = aggregate(
        with_columns(versions, usable=_USABLE_MODEL_CONDITION),
        ["symbol"],
        model=f"max_by({model_struct}, struct(trained_at, model_id)) FILTER (WHERE usable)",
        n_versions="count(*)",
        n_usable="count_if(usable)",
    )
    return latest_models.filter("n_usable > 0").select(
        "symbol", "model.*", "n_versions", "n_usable"
    )


def add_predictions(df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``predicted`` to rows that have feature and model columns.

    Both are null where the model or a feature is missing.
    """
    is_scorable = f"coef IS NOT NULL AND {IS_COMPLETE}"
    scored_df = with_columns(
        df, probability=f"IF({is_scorable}, {scoring.probability()}, NULL)"
    )
    return with_columns(scored_df, predicted=f"int({scoring.is_signal('probability')})")


def predict(features: DataFrame, models: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to its symbol's model and score it, keeping the model columns."""
    return add_predictions(
        Lookup.of(models, ["symbol"]).join(features, how, costly=True)
    )


def predict_asof(bars_or_features: DataFrame, versions: DataFrame) -> DataFrame:
    """Score each row with the latest usable model version as of the row's timestamp.

    The as-of join shuffles the rows, so the 16 features are added to raw bars only after the join.
    """
    usable_versions = checkpoint(filter_usable_versions(versions))
    version_history = build_history(
        usable_versions, "symbol", "trained_at", version="struct(trained_at, model_id)"
    )
    input_df = checkpoint(bars_or_features)
    joined_df = asof_join(input_df, version_history).select(
        *input_df.columns, "version.model_id"
    )
    if not set(FEATURES) <= set(input_df.columns):
        joined_df = checkpoint(add_features(joined_df, keep=["model_id"]))
    model_params = usable_versions.select("model_id", "margin_milli", *MODEL_COLUMNS)
    return add_predictions(join_lookup(joined_df, model_params, ["model_id"], "left"))


def get_latest_probability(
    bars: DataFrame, models: DataFrame, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Return each symbol's latest price and the probability for its latest complete feature row."""
    latest_features = get_latest_features(add_features(bars))
    return add_predictions(latest_features.join(models, "symbol", "left")).selectExpr(
        "symbol",
        "as_of AS ts",
        "current_price",
        "feature_ts",
        "model_id",
        "probability",
        f"{trading.is_confident('probability', rules)} AS confident",
    )


def buy_signals(bars_or_features: DataFrame, models: DataFrame) -> DataFrame:
    """Return the probability and buy signal for the latest 20% of each symbol's feature rows."""
    scored_df = predict(ensure_features(bars_or_features), models)
    return get_latest_holdout_rows(
        scored_df.selectExpr(
            *BAR_KEY, "close", "probability", "predicted = 1 AS buy_signal"
        )
    )


def generate_take_profit_signals(
    bars_or_features: DataFrame, models: DataFrame, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Score each feature row, adding a take-profit price where the probability is high enough to buy."""
    is_confident = trading.is_confident("probability", rules)
    target_price = trading.take_profit_price("close", MODEL_MARGIN, rules)
    return predict(ensure_features(bars_or_features), models).selectExpr(
        *BAR_KEY,
        "close",
        "probability",
        f"{is_confident} AS confident",
        f"IF({is_confident}, {target_price}, NULL) AS limit_price",
    )


def label_predictions(bars: DataFrame, models: DataFrame) -> DataFrame:
    """Return each prediction with its ``label``, if known, using the model's own margin and horizon."""
    scored_df = checkpoint(
        predict(add_features(bars), models).select(
            *BAR_KEY,
            "bar_no",
            "close",
            "model_id",
            "margin_milli",
            "horizon",
            "predicted",
        )
    )
    lookahead_df = with_future_price(
        scored_df.filter("predicted IS NOT NULL"), scored_df
    )
    return with_columns(
        lookahead_df, label=scoring.profit_label("future_price", "close", MODEL_MARGIN)
    )


def filter_actual_or_predicted_positives(predictions: DataFrame) -> DataFrame:
    """Return rows with a positive label or prediction, with the outcome category in ``kind``."""
    kind_expr = """CASE WHEN label IS NULL THEN 'pending' WHEN label = 0 THEN 'false_alarm'
                   WHEN predicted = 1 THEN 'hit' ELSE 'missed' END"""
    positives = predictions.filter("label = 1 OR predicted = 1")
    return positives.selectExpr(
        *BAR_KEY, "close", "label", "predicted", f"{kind_expr} AS kind"
    )


def explode_weights(df: DataFrame, weights_column: str = "coef") -> DataFrame:
    """Return one row per weight, with its ``feature`` name and 1-based ``feature_no``."""
    exploded_df = df.selectExpr("*", f"posexplode({weights_column}) AS (_i, weight)")
    return with_columns(
        exploded_df, feature=f"{FEATURE_NAMES}[_i]", feature_no="_i + 1"
    ).drop("_i")


def _top_weights_expr(top_n: int) -> str:
    """Select the ``top_n`` weights by absolute value, breaking ties by feature order."""
    weight_struct = (
        f"struct(-abs(w) AS weakness, i, {FEATURE_NAMES}[i] AS feature, w AS weight)"
    )
    return f"slice(sort_array(transform(coef, (w, i) -> {weight_struct})), 1, {top_n})"


def top_weights(models: DataFrame, top_n: int = 2) -> DataFrame:
    """Return each model's ``top_n`` features by absolute weight, with the 1-based rank in ``place``."""
    ranked_df = models.selectExpr(
        "*", f"posexplode({_top_weights_expr(top_n)}) AS (_i, _w)"
    )
    return ranked_df.selectExpr(
        "* EXCEPT (_i, _w)", "_i + 1 AS place", "_w.feature", "_w.weight"
    )


def build_response_surface(
    models: DataFrame, grid_size: int = 100, max_z: float = 3.0
) -> DataFrame:
    """Compute each model's response to its top two features, over z-scores in ``[-max_z, max_z]``."""
    index_expr = f"explode(sequence(0, {grid_size - 1}))"
    x_axis_df = models.selectExpr(
        "symbol", f"{_top_weights_expr(2)} AS top"
    ).selectExpr("*", f"{index_expr} x_no")

    def to_coordinate(index_column: str) -> str:
        return f"({double(-max_z)} + {double(2 * max_z)} * {index_column} / {grid_size - 1})"

    x = to_coordinate("x_no")
    y = to_coordinate("y_no")
    return with_columns(
        repartition_for_compute(x_axis_df, ["symbol", "x_no"]), y_no=index_expr
    ).selectExpr(
        "symbol",
        "x_no",
        "y_no",
        "top[0].feature AS feature_x",
        "top[1].feature AS feature_y",
        f"{x} AS x",
        f"{y} AS y",
        f"{scoring.sigmoid(f'top[0].weight * {x} + top[1].weight * {y}')} AS response",
    )
