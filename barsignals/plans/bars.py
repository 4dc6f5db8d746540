"""Queries that load, store and inspect price bars."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.jobs import ingest
from barsignals.operators import bars
from barsignals.plans import inputs
from barsignals.session import new_work_path
from barsignals.sources.bar_csv import read_bars_csv, write_bars_csv
from barsignals.sources.bar_store import BarStore
from barsignals.sources.tables import read_table, write_table


def bars_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw records into a typed table, keeping the latest valid revision of each bar."""
    return ingest.ingest_bars(
        read_table(spark, folder, "raw_bars"), new_work_path(spark, "bars")
    )


def responses_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all valid bars from the broker's JSON responses."""
    responses = read_table(spark, folder, "fetch_responses")
    return ingest.load_responses(responses, new_work_path(spark, "responses"))


def bars_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the broker's responses and return each stored bar with its merge outcome."""
    output_path = new_work_path(spark, "upsert")
    store = BarStore(spark, f"{output_path}/bars")
    ingest.merge_records(
        store, read_table(spark, folder, "raw_bars"), f"{output_path}/records"
    )
    responses = read_table(spark, folder, "fetch_responses")
    return ingest.merge_responses(store, responses, f"{output_path}/responses")


def bars_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the bars to CSV per symbol and read them back."""
    path = new_work_path(spark, "csv")
    write_bars_csv(inputs.load_clean_bars(spark, folder), path)
    return read_bars_csv(spark, path)


def bars_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Report rejected records, their invalid columns, and whether a valid record covers the bar."""
    rejects = bars.summarize_rejects(read_table(spark, folder, "raw_bars"))
    stored_rejects = write_table(rejects, new_work_path(spark, "rejects"))
    return stored_rejects.select("record_id", "bad_columns", "copies", "covered")


def bars_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the length and completeness of each symbol's history."""
    return bars.summarize_coverage(inputs.load_clean_bars(spark, folder))


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bars whose close changed between fetches."""
    return bars.find_revised_bars(
        bars.parse_valid_records(read_table(spark, folder, "raw_bars"))
    )


def bars_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample trade ticks into hourly bars."""
    return bars.resample(read_table(spark, folder, "price_ticks"))


def bars_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the bar history by hour, day and week."""
    return bars.rollup(inputs.load_clean_bars(spark, folder))


def trailing_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's last 30 days of bars, used as the training window."""
    return inputs.load_recent_bars(spark, folder).select(
        *bars.BAR_KEY, "as_of", *bars.OHLCV
    )
