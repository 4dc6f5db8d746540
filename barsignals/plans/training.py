"""Queries for training data preparation, model fitting and grid search over label definitions."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.functions.scoring import FEATURE_VECTOR
from barsignals.jobs import training as jobs
from barsignals.operators import labels, metrics, scaling, search, splits, training
from barsignals.operators.bars import BAR_KEY
from barsignals.plans import inputs
from barsignals.session import new_work_path
from barsignals.settings import LabelGrid
from barsignals.sources.tables import read_table

_RANDOM_SPLIT_CELL_COLUMNS = [
    *search.CELL,
    "n_rows",
    "n_positive",
    "n_test",
    "eligible",
    *search.SCORE,
]


def profit_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each bar by whether the close 12 bars later is more than 0.5% higher."""
    return labels.compute_profit_labels(inputs.load_clean_bars(spark, folder))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature vector and label for every bar that has both."""
    training_df = inputs.load_training_rows(spark, folder)
    return training_df.selectExpr(*BAR_KEY, f"{FEATURE_VECTOR} AS features", "label")


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class distribution for each symbol."""
    return labels.label_distribution(profit_labels(spark, folder))


def grid_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count labels for each of the 740 definitions and flag those with enough training data."""
    return labels.grid_label_counts(inputs.load_clean_bars(spark, folder))


def scaler_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and scale of each feature per symbol."""
    return scaling.explode_scaler(
        scaling.fit_scaler(inputs.load_training_rows(spark, folder))
    )


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the training features to z-scores."""
    return scaling.standardize(inputs.load_training_rows(spark, folder)).select(
        *BAR_KEY, "z", "label"
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute balanced class weights for each symbol."""
    return labels.class_weights(inputs.load_training_rows(spark, folder))


def indicator_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last month's z-scores with the close price and the last grid cell's label."""
    grid = LabelGrid()
    margin = grid.margins_milli[-1] / 1000
    horizon = grid.horizons[-1]
    training_df = labels.build_training_rows(
        inputs.load_recent_bars(spark, folder), margin, horizon
    )
    return scaling.indicator_overlay(training_df)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a reproducible random 20% of each symbol's training rows to the test set."""
    labels_df = inputs.load_training_rows(spark, folder).select(*BAR_KEY, "label")
    return splits.holdout_split(labels_df).select(
        *labels_df.columns, "n_rows", "n_test", "is_test"
    )


def time_ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split chronologically, with a gap so test data cannot leak into the training labels."""
    labels_df = inputs.load_training_rows(spark, folder).select(*BAR_KEY, "label")
    return splits.time_ordered_split(labels_df).select(*labels_df.columns, "subset")


def logreg_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit class-balanced and unweighted logistic regressions on each symbol's full history."""
    models = training.fit_per_symbol(inputs.load_clean_bars(spark, folder))
    return models.drop("mean", "scale", "failure")


def logreg_fit_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a single class-balanced logistic regression across all symbols."""
    return training.fit_pooled(inputs.load_clean_bars(spark, folder)).drop("failure")


def walk_forward_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score each day's bars with a model trained on the preceding month."""
    return training.walk_forward(inputs.load_clean_bars(spark, folder))


def _run_grid_search(
    spark: SparkSession, folder: str, protocol: search.Protocol
) -> DataFrame:
    return search.GridSearch.of_bars(
        inputs.load_recent_bars(spark, folder), protocol
    ).cells()


def grid_search_research(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test score of a class-balanced model per label definition, using the last month."""
    return _run_grid_search(spark, folder, search.RESEARCH).select(
        *_RANDOM_SPLIT_CELL_COLUMNS
    )


def grid_search_live(spark: SparkSession, folder: str) -> DataFrame:
    """Run the grid search with unweighted models, as in live trading."""
    return _run_grid_search(spark, folder, search.LIVE).select(
        *_RANDOM_SPLIT_CELL_COLUMNS
    )


def grid_search_time_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Run the grid search with a chronological split to prevent data leakage."""
    return _run_grid_search(spark, folder, search.TIME_ORDERED).select(
        *search.CELL, "n_train", "n_test", "test_positives", "eligible", *search.SCORE
    )


def score_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Arrange the research scores into a margin-by-horizon matrix for a heatmap."""
    return search.score_matrix(_run_grid_search(spark, folder, search.RESEARCH))


def refit_best(spark: SparkSession, folder: str) -> DataFrame:
    """Refit each symbol's best model on the full month and score its latest bar."""
    best_models = jobs.run_refit_job(
        read_table(spark, folder, "raw_bars"), new_work_path(spark, "refit")
    )
    return best_models.drop("as_of", "current_price", "n_bars", "failure")


def holdout_train_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate on one label definition per symbol and return all predictions."""
    raw_bars = read_table(spark, folder, "raw_bars")
    return jobs.run_holdout_job(raw_bars, new_work_path(spark, "holdout"))


def research_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the offline grid search, write its reports and return the best result per symbol."""
    raw_bars = read_table(spark, folder, "raw_bars")
    return jobs.run_research_job(raw_bars, new_work_path(spark, "research"))


def holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix, F1 and accuracy of each holdout model on its 20% test set."""
    predictions = training.train_holdout(
        inputs.load_recent_bars(spark, folder)
    ).predictions
    return metrics.confusion_scores(predictions.filter("is_test"))


def winner_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-class test precision, recall and F1 for each symbol's best research model."""
    best_results = search.winners(_run_grid_search(spark, folder, search.RESEARCH))
    return metrics.classification_report(best_results.filter("horizon IS NOT NULL"))
