"""Queries on the bots' decision logs."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.jobs import logs as jobs
from barsignals.operators import log_reports
from barsignals.operators import log_segments as segments
from barsignals.plans import inputs
from barsignals.session import new_work_path
from barsignals.settings import BOT_KEY
from barsignals.sources.log_folder import lay_out_log_files, read_log_folder
from barsignals.sources.tables import read_table, write_table


def _restore_log_folders(spark: SparkSession, folder: str) -> str:
    """Restore the bots' log folders from the ``log_files`` table and return the root path."""
    path = new_work_path(spark, "log-files")
    lay_out_log_files(read_table(spark, folder, "log_files"), path)
    return path


def log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV file in the log folders, matching columns by header name."""
    return read_log_folder(spark, _restore_log_folders(spark, folder))


def log_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build one segmented timeline per bot from the log folders, with buys flagged."""
    return jobs.analyse_logs(
        spark, _restore_log_folders(spark, folder), new_work_path(spark, "timeline")
    )


def log_union(spark: SparkSession, folder: str) -> DataFrame:
    """Append rows from the new log files to the archive and return the result."""
    return jobs.archive_logs(
        read_table(spark, folder, "decision_log"),
        read_table(spark, folder, "log_files"),
        new_work_path(spark, "archive"),
    )


def log_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the log archive into typed columns and write the result."""
    decoded_df = inputs.load_decoded_log(spark, folder).select(
        "row_id",
        *BOT_KEY,
        "run_id",
        "ts",
        "action",
        "margin",
        "horizon",
        "weights",
        "buy_price",
        "current_price",
        "profit_margin",
        "in_position",
        "buy_probability",
    )
    return write_table(decoded_df, new_work_path(spark, "typed-log"))


def log_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each bot's archived rows, adding sequence numbers, time gaps and segment IDs."""
    segmented_df = segments.with_gaps(
        segments.with_segment(inputs.load_decoded_log(spark, folder))
    )
    return segmented_df.select(
        "row_id",
        *BOT_KEY,
        "ts",
        "seq",
        "gap_seconds",
        "new_segment",
        "segment",
        "current_price",
        "buy_probability",
    )


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per bot and activity segment."""
    return segments.summarize_segments(inputs.load_decoded_log(spark, folder))


def log_position_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each segment's price series where the bot enters or exits a position."""
    return segments.with_position_runs(inputs.load_decoded_log(spark, folder)).select(
        "row_id", *BOT_KEY, "segment", "ts", "in_position", "stretch", "current_price"
    )


def log_buy_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived BUY actions for plotting on each segment's price series."""
    buys_df = log_reports.buy_actions(
        segments.with_segment(inputs.load_decoded_log(spark, folder))
    )
    return buys_df.select(
        "row_id", *BOT_KEY, "segment", "ts", "current_price", "buy_probability"
    )


def log_buy_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether each logged BUY reached its limit price or its stop-loss first."""
    return log_reports.buy_outcomes(inputs.load_decoded_log(spark, folder))


def log_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's length, cycle time, no-op retrainings and preceding downtime."""
    return log_reports.run_summary(inputs.load_decoded_log(spark, folder))


def log_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logged decisions that violate the trading rules."""
    return log_reports.rule_audit(inputs.load_decoded_log(spark, folder))


def log_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare logged buy probabilities with observed hit rates."""
    bars_df = inputs.load_clean_bars(spark, folder)
    return log_reports.calibration(inputs.load_decoded_log(spark, folder), bars_df)


def feature_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the magnitude and stability of each feature's logged weight."""
    return log_reports.weight_summary(inputs.load_decoded_log(spark, folder))


def cycle_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of decision cycle time per symbol."""
    return log_reports.cycle_time_quantiles(inputs.load_decoded_log(spark, folder))


def distinct_models_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct models logged per day."""
    return log_reports.distinct_models(read_table(spark, folder, "decision_log"))
