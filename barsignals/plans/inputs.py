"""Loaders for the derived tables shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.operators import bars, labels, log_format, models
from barsignals.operators.features import build_feature_table
from barsignals.session import ensure_min_parallelism
from barsignals.sources.tables import read_table


def load_clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    return bars.clean_bars(read_table(spark, folder, "raw_bars"))


def load_recent_bars(spark: SparkSession, folder: str) -> DataFrame:
    return bars.get_recent_bars(read_table(spark, folder, "raw_bars"))


def features(spark: SparkSession, folder: str) -> DataFrame:
    return build_feature_table(load_clean_bars(spark, folder))


def load_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return labels.build_training_rows(load_clean_bars(spark, folder))


def load_current_models(spark: SparkSession, folder: str) -> DataFrame:
    return models.get_current_models(read_table(spark, folder, "stored_models"))


def load_decoded_log(spark: SparkSession, folder: str) -> DataFrame:
    return log_format.decode(
        ensure_min_parallelism(read_table(spark, folder, "decision_log"), "row_id")
    )
