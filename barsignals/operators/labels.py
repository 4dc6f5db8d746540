"""Profit labels: whether the close rises by more than a margin after a fixed number of bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignals.functions.scoring import MODEL_MARGIN, profit_label, profit_threshold
from barsignals.functions.sql import aggregate, array, double, with_columns
from barsignals.operators.bars import BAR_KEY
from barsignals.operators.features import (
    FEATURE_COLUMNS,
    IS_COMPLETE,
    FuturePrices,
    add_features,
)
from barsignals.operators.windows import add_window_indicators, future_price
from barsignals.settings import HORIZON, MARGIN, LabelGrid


def with_label(df: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Add the profit ``label``, which is null where ``future_price`` is null."""
    return with_columns(df, label=profit_label("future_price", "close", double(margin)))


def compute_profit_labels(
    bars: DataFrame, margin: float = MARGIN, horizon: int = HORIZON
) -> DataFrame:
    """Label every bar that has at least ``horizon`` later bars."""
    lookahead_df = add_window_indicators(
        bars.select(*BAR_KEY, "close"), future_price(horizon)
    )
    return with_label(
        lookahead_df.filter("future_price IS NOT NULL"), margin
    ).selectExpr(
        *BAR_KEY,
        "close",
        "future_price",
        f"{profit_threshold('close', double(margin))} AS profit_threshold",
        "label",
    )


def build_labelled_features(
    bars: DataFrame, margin: float = MARGIN, horizon: int = HORIZON
) -> DataFrame:
    """Return every bar with its ``bar_no``, features, and nullable ``future_price`` and ``label``."""
    lookahead_df = add_features(bars, FuturePrices(horizon, nearest=horizon))
    features = lookahead_df.selectExpr(
        *FEATURE_COLUMNS, "bar_no", "get(future_prices, 0) AS future_price"
    )
    return with_label(features, margin)


def build_training_rows(
    bars: DataFrame, margin: float = MARGIN, horizon: int = HORIZON
) -> DataFrame:
    """Return bars with all features and a label. Incomplete bars still count towards the horizon."""
    return build_labelled_features(bars, margin, horizon).filter(
        f"{IS_COMPLETE} AND label IS NOT NULL"
    )


def with_future_price(df: DataFrame, numbered_bars: DataFrame) -> DataFrame:
    """Add ``future_price`` by joining each row to its symbol's bar at ``bar_no + horizon``."""
    future_prices = numbered_bars.selectExpr(
        "symbol", "bar_no AS _deciding_no", "close AS future_price"
    )
    keyed_df = with_columns(df, _deciding_no="bar_no + horizon")
    return keyed_df.join(future_prices, ["symbol", "_deciding_no"], "left").drop(
        "_deciding_no"
    )


def label_distribution(labelled_df: DataFrame) -> DataFrame:
    """Count the rows in each class per symbol."""
    return aggregate(
        labelled_df,
        ["symbol"],
        n_rows="count(*)",
        n_positive="sum(label)",
        n_negative="count(*) - sum(label)",
        percent_positive="100 * sum(label) / count(*)",
    )


def class_weights(labelled_df: DataFrame) -> DataFrame:
    """Compute balanced class weights per symbol, so that both classes contribute equally."""
    class_counts = label_distribution(labelled_df).selectExpr(
        "symbol",
        "n_rows",
        "posexplode(array(n_negative, n_positive)) AS (label, n_class)",
    )
    return class_counts.filter("n_class > 0").selectExpr(
        "symbol", "label", "n_rows", "n_class", "n_rows / (2 * n_class) AS weight"
    )


def build_grid_features(bars: DataFrame, grid: LabelGrid = LabelGrid()) -> DataFrame:
    """Return every bar with its features, a ``complete`` flag and its ``future_prices``."""
    return add_features(bars, FuturePrices(max(grid.horizons))).selectExpr(
        *FEATURE_COLUMNS, "bar_no", f"{IS_COMPLETE} AS complete", "future_prices"
    )


def _explode_horizons(df: DataFrame, grid: LabelGrid) -> DataFrame:
    exploded_df = with_columns(df, horizon=f"explode({array(grid.horizons)})")
    return with_columns(exploded_df, future_price="get(future_prices, horizon - 1)")


def build_grid_labels(df: DataFrame, grid: LabelGrid = LabelGrid()) -> DataFrame:
    """Compute labels from ``future_prices`` for every (margin, horizon) cell, in long format."""
    horizons_df = _explode_horizons(df, grid).filter("future_price IS NOT NULL")
    cells_df = with_columns(
        horizons_df, margin_milli=f"explode({array(grid.margins_milli)})"
    )
    label_expr = profit_label("future_price", "close", MODEL_MARGIN)
    return cells_df.selectExpr(
        *BAR_KEY, "margin_milli", "horizon", f"{label_expr} AS label"
    )


def count_labels_per_cell(
    df: DataFrame, grid: LabelGrid, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute ``n_rows`` and ``n_positive`` of :func:`build_grid_labels` per key and grid cell.

    All margins of a horizon are counted in one aggregation, so the long format is never built.
    """
    counts_expr = array(
        f"struct({margin_milli} AS margin_milli, count_if(future_price > "
        f"{profit_threshold('close', double(margin_milli / 1000))}) AS n_positive)"
        for margin_milli in grid.margins_milli
    )
    horizon_counts = aggregate(
        _explode_horizons(df, grid),
        [*keys, "horizon"],
        n_rows="count(future_price)",
        counts=counts_expr,
    )
    return horizon_counts.selectExpr(*keys, "horizon", "n_rows", "inline(counts)")


def grid_label_counts(
    bars: DataFrame, grid: LabelGrid = LabelGrid(), min_rows: int = 10
) -> DataFrame:
    """Count labels per symbol and grid cell, including empty cells, and flag the trainable ones."""
    # The first bar is never complete, but keeping it ensures every symbol appears in the output.
    features = build_grid_features(bars, grid).filter("complete OR bar_no = 1")
    features = with_columns(features, future_prices="IF(complete, future_prices, NULL)")
    n_classes = "int(n_positive > 0) + int(n_positive < n_rows)"
    return count_labels_per_cell(features, grid).selectExpr(
        "symbol",
        "margin_milli",
        "horizon",
        "n_rows",
        "n_positive",
        f"{n_classes} AS n_classes",
        f"n_rows >= {min_rows} AS enough_rows",
        f"{n_classes} = 2 AS both_classes",
    )
