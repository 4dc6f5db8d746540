"""Offline training jobs: holdout evaluation of one label definition, and full grid search."""

from pyspark.sql import DataFrame

from barsignals.functions.scoring import ACCURACY, MODEL_MARGIN, profit_label
from barsignals.functions.sql import with_columns
from barsignals.operators import labels, metrics, models, scaling, search
from barsignals.operators.bars import get_recent_bars
from barsignals.operators.joins import join_lookup
from barsignals.operators.models import MODEL_COLUMNS
from barsignals.operators.training import train_holdout
from barsignals.session import checkpoint
from barsignals.settings import HORIZON, MARGIN, LOOKBACK_DAYS, LabelGrid
from barsignals.sources.tables import write_table, write_tables


def run_holdout_job(
    raw_bars: DataFrame,
    output_dir: str,
    margin: float = MARGIN,
    horizon: int = HORIZON,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Train a class-balanced model per symbol on its lookback window, with a random 20% holdout.

    Writes ``label_distribution``, ``models``, ``test_scores`` and ``predictions``, and returns
    the predictions. A symbol whose training set lacks a class gets no model and null predictions.
    """
    result = train_holdout(get_recent_bars(raw_bars, lookback_days), margin, horizon)
    predictions = write_table(result.predictions, f"{output_dir}/predictions")
    write_tables(
        output_dir,
        label_distribution=labels.label_distribution(predictions),
        models=result.models,
        test_scores=metrics.confusion_scores(predictions.filter("is_test")),
    )
    return predictions


def run_research_job(
    raw_bars: DataFrame,
    output_dir: str,
    grid: LabelGrid = LabelGrid(),
    lookback_days: int = LOOKBACK_DAYS,
    protocol: search.Protocol = search.RESEARCH,
) -> DataFrame:
    """Find each symbol's best label definition and keep its evaluated model without refitting.

    Writes and returns ``winners``. Also writes ``cell_scores`` and ``score_matrix`` for all
    grid cells, and these reports for each best model: ``classification_report``,
    ``buy_signals``, ``weights``, ``response_surface`` and ``indicator_overlay``.
    """
    grid_search = search.GridSearch.of_bars(
        get_recent_bars(raw_bars, lookback_days), protocol, grid
    )
    cells = checkpoint(grid_search.cells())
    best_cells = (
        grid_search.symbols()
        .select("symbol", "n_bars")
        .join(search.winners(cells), "symbol")
    )
    winners = write_table(
        best_cells.selectExpr(
            f"* EXCEPT ({', '.join(MODEL_COLUMNS)})",
            f"{ACCURACY} AS accuracy",
            *MODEL_COLUMNS,
        ),
        f"{output_dir}/winners",
    )
    best_models = winners.filter("horizon IS NOT NULL")
    labelled = with_columns(
        join_lookup(grid_search.features, best_models.select(*search.CELL), ["symbol"]),
        label=profit_label("get(future_prices, horizon - 1)", "close", MODEL_MARGIN),
    )
    write_tables(
        output_dir,
        cell_scores=cells.drop(*MODEL_COLUMNS),
        score_matrix=search.score_matrix(cells, grid),
        classification_report=metrics.classification_report(best_models),
        buy_signals=models.buy_signals(
            grid_search.features, best_models.select("symbol", *MODEL_COLUMNS)
        ),
        weights=models.explode_weights(best_models).select(
            "symbol", "feature_no", "feature", "weight"
        ),
        response_surface=models.build_response_surface(best_models),
        indicator_overlay=scaling.indicator_overlay(
            labelled.filter("label IS NOT NULL").drop("future_prices")
        ),
    )
    return winners


def run_refit_job(
    raw_bars: DataFrame,
    output_dir: str,
    grid: LabelGrid = LabelGrid(),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Run the live grid search, refit each best model on all its rows, and write ``models``."""
    grid_search = search.GridSearch.of_bars(
        get_recent_bars(raw_bars, lookback_days), search.LIVE, grid
    )
    return write_table(grid_search.refit_best(), f"{output_dir}/models")
