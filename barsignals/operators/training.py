"""Per-symbol, pooled, holdout and walk-forward model training for a single label definition."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barsignals.functions.scoring import FEATURE_VECTOR
from barsignals.functions.sql import aggregate, with_columns
from barsignals.functions.times import DAY, period_index, period_start
from barsignals.operators import labels
from barsignals.operators.bars import BAR_KEY
from barsignals.operators.features import IS_COMPLETE
from barsignals.operators.fitting import (
    Workload,
    fit_models,
    fit_one_group,
    margins_to_sql,
)
from barsignals.operators.joins import join_lookup
from barsignals.operators.models import MODEL_COLUMNS, add_predictions
from barsignals.operators.newton import ONE_CLASS
from barsignals.operators.scaling import fit_scaler, standardize
from barsignals.operators.splits import holdout_size_expr, holdout_split
from barsignals.session import checkpoint, checkpoint_with_metrics
from barsignals.settings import HORIZON, MARGIN, LOOKBACK_DAYS, SPLIT_SEED

_HAS_BOTH_CLASSES = f"failure IS DISTINCT FROM '{ONE_CLASS}'"


def _prepare_fit_input(
    df: DataFrame, rank_col: str, features_expr: str = FEATURE_VECTOR
) -> DataFrame:
    """Add the columns required by :func:`fit_models` to labelled rows."""
    return with_columns(
        df, place=rank_col, features=features_expr, future_prices="array(future_price)"
    )


def fit_per_symbol(
    bars: DataFrame, margin: float = MARGIN, horizon: int = HORIZON
) -> DataFrame:
    """Fit a class-balanced and an unweighted model for each symbol that has both classes.

    Failed fits are reported in the ``failure`` column.
    """
    train_df = checkpoint(labels.build_training_rows(bars, margin, horizon))
    symbols = with_columns(
        train_df.select("symbol").distinct(), margins=margins_to_sql(margin)
    )
    fit_specs = symbols.selectExpr(
        "*", "posexplode(array(true, false)) AS (set_no, balanced)"
    )
    fit_results = fit_models(
        _prepare_fit_input(train_df, "bar_no"), fit_specs, Workload(sets=2)
    )
    return fit_results.filter(_HAS_BOTH_CLASSES).selectExpr(
        "symbol",
        "balanced",
        "n_train AS n_rows",
        "train_positives AS n_positive",
        "objective",
        *MODEL_COLUMNS,
        "failure",
    )


def fit_pooled(
    bars: DataFrame, margin: float = MARGIN, horizon: int = HORIZON
) -> DataFrame:
    """Fit one class-balanced model across all symbols, with features standardized per symbol."""
    train_df = checkpoint(labels.build_training_rows(bars, margin, horizon))
    scaler, metrics = checkpoint_with_metrics(fit_scaler(train_df), rows="sum(n_rows)")
    fit_specs = with_columns(
        aggregate(scaler, [], n_symbols="count(*)"),
        margins=margins_to_sql(margin),
        balanced="true",
        rescale="false",
    )
    pooled_df = _prepare_fit_input(standardize(train_df, scaler), "bar_no", "z")
    fit_results = fit_one_group(pooled_df, fit_specs, metrics["rows"] or 0)
    return fit_results.filter(_HAS_BOTH_CLASSES).selectExpr(
        "n_symbols",
        "n_train AS n_rows",
        "train_positives AS n_positive",
        "objective",
        "coef",
        "intercept",
        "failure",
    )


@dataclass(frozen=True)
class HoldoutResult:
    """Each trainable symbol's model or ``failure``, and every labelled row with its prediction."""

    models: DataFrame
    predictions: DataFrame


def train_holdout(
    bars: DataFrame,
    margin: float = MARGIN,
    horizon: int = HORIZON,
    seed: int = SPLIT_SEED,
) -> HoldoutResult:
    """For each symbol, fit a scaler on all rows, then a class-balanced model on a random 80%."""
    split_df = checkpoint(
        holdout_split(labels.build_training_rows(bars, margin, horizon), seed)
    )
    scaler = checkpoint(fit_scaler(split_df))
    fit_specs = scaler.selectExpr(
        "symbol",
        "struct(mean, scale) AS scaler",
        f"{margins_to_sql(margin)} AS margins",
        f"array({holdout_size_expr('n_rows')} + 1, n_rows) AS train_places",
        "true AS balanced",
        "false AS rescale",
    )
    fit_results = fit_models(
        _prepare_fit_input(standardize(split_df, scaler), "place", "z"), fit_specs
    )
    models = checkpoint(
        fit_results.filter(_HAS_BOTH_CLASSES).select(
            "symbol", "scaler.*", "coef", "intercept", "failure"
        )
    )
    scored_df = add_predictions(join_lookup(split_df, models, ["symbol"], "left"))
    return HoldoutResult(
        models,
        scored_df.select(*BAR_KEY, "label", "is_test", "probability", "predicted"),
    )


def walk_forward(
    bars: DataFrame,
    margin: float = MARGIN,
    horizon: int = HORIZON,
    span_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Score each day's feature rows with a model trained on the preceding ``span_days`` days.

    A row is used for training only if the bar that determines its label starts before the scored
    day. All days in a ``span_days`` period share one copy of the training rows, so each row is
    shuffled twice rather than once per day.
    """
    labelled_df = checkpoint(
        with_columns(
            labels.build_labelled_features(bars, margin, horizon),
            day=period_index("ts", DAY),
        )
    )
    day_starts = aggregate(
        labelled_df,
        ["symbol", "day"],
        first_no="min(bar_no)",
        first_after_midnight=f"min(bar_no) FILTER (WHERE ts > {period_start('ts', DAY)})",
    )
    trailing_window = "PARTITION BY symbol ORDER BY day RANGE BETWEEN {} PRECEDING AND CURRENT ROW".format
    train_start_expr = f"""least(min(first_after_midnight) OVER ({trailing_window(span_days)}),
                           min(first_no) OVER ({trailing_window(span_days - 1)}))"""
    period_expr = f"floor(day / {span_days})"
    fit_specs = day_starts.selectExpr(
        "symbol",
        "day",
        "day AS set_no",
        f"{period_expr} AS period",
        f"{margins_to_sql(margin)} AS margins",
        f"array({train_start_expr}, first_no - 1 - {horizon}) AS train_places",
    )
    features = labelled_df.filter(IS_COMPLETE)
    train_df = with_columns(
        features, period=f"explode(array({period_expr}, {period_expr} + 1))"
    )
    fit_results = fit_models(
        _prepare_fit_input(train_df, "bar_no"),
        fit_specs,
        Workload(span_days),
        ["symbol", "period"],
    )
    models = fit_results.selectExpr(
        "symbol", "day", "n_train", "train_positives AS n_positive", *MODEL_COLUMNS
    )
    scored_df = add_predictions(join_lookup(features, models, ["symbol", "day"]))
    return scored_df.select(*BAR_KEY, "n_train", "n_positive", "label", "probability")
