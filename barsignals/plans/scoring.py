"""Queries that apply and evaluate the stored models."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.jobs import ingest
from barsignals.operators import bars, metrics, models, scaling, search
from barsignals.plans import inputs
from barsignals.session import checkpoint, new_work_path
from barsignals.sources.tables import read_table

_PREDICTION_COLUMNS = [*bars.BAR_KEY, "model_id", "probability", "predicted"]


def _load_bars_and_models(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.load_clean_bars(spark, folder), inputs.load_current_models(
        spark, folder
    )


def current_models(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest usable model version for each symbol."""
    versions_df = read_table(spark, folder, "stored_models")
    return ingest.publish_models(versions_df, new_work_path(spark, "models"))


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score each feature row with its symbol's current model."""
    scored_df = models.predict(
        inputs.features(spark, folder), inputs.load_current_models(spark, folder)
    )
    return scored_df.select(*_PREDICTION_COLUMNS)


def predict_asof_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each feature row with the model version current as of its timestamp."""
    versions_df = read_table(spark, folder, "stored_models")
    return models.predict_asof(inputs.features(spark, folder), versions_df).select(
        *_PREDICTION_COLUMNS
    )


def latest_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest price and buy probability for each symbol."""
    return models.get_latest_probability(*_load_bars_and_models(spark, folder))


def buy_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Generate buy signals for the most recent 20% of each symbol's history."""
    return models.buy_signals(*_load_bars_and_models(spark, folder))


def positive_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bars labelled or predicted as profitable."""
    return models.filter_actual_or_predicted_positives(
        models.label_predictions(*_load_bars_and_models(spark, folder))
    )


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrix counts, F1 and accuracy for each current model."""
    labelled_df = models.label_predictions(*_load_bars_and_models(spark, folder))
    return metrics.confusion_scores(labelled_df, ["symbol", "model_id"])


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 for each current model."""
    return metrics.classification_report(model_scores(spark, folder))


def best_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Find the margin and horizon that maximize F1 for each current model's signals."""
    return search.best_cell_for_signals(*_load_bars_and_models(spark, folder))


def ticks_to_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Resample ticks to hourly bars and compute buy probabilities and take-profit prices."""
    hourly_bars_df = checkpoint(bars.resample(read_table(spark, folder, "price_ticks")))
    return models.generate_take_profit_signals(
        hourly_bars_df, inputs.load_current_models(spark, folder)
    )


def top_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top two features by absolute weight for each usable model version."""
    versions_df = models.filter_usable_versions(
        read_table(spark, folder, "stored_models")
    )
    return models.top_weights(versions_df).select(
        "model_id", "place", "symbol", "feature", "weight"
    )


def response_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build each current model's response surface over its top two features, for plotting."""
    return models.build_response_surface(inputs.load_current_models(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly feature drift relative to each current model's scaler."""
    scalers_df = inputs.load_current_models(spark, folder)
    return scaling.compute_feature_drift(inputs.features(spark, folder), scalers_df)


def feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles for each feature."""
    return scaling.compute_feature_quantiles(inputs.features(spark, folder))
