"""Input table schemas, batch and streaming readers, and Parquet writers."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "raw_bars": """
        record_id BIGINT, symbol STRING, begins_at STRING, open_price STRING,
        high_price STRING, low_price STRING, close_price STRING, volume STRING,
        fetched_at TIMESTAMP""",
    "price_ticks": """
        tick_id BIGINT, symbol STRING, ts TIMESTAMP, price DOUBLE, quantity DOUBLE,
        received_at TIMESTAMP""",
    "fetch_responses": "response_id BIGINT, symbol STRING, fetched_at TIMESTAMP, body STRING",
    "stored_models": """
        model_id BIGINT, symbol STRING, trained_at TIMESTAMP, margin_milli INT, horizon INT,
        mean ARRAY<DOUBLE>, scale ARRAY<DOUBLE>, coef ARRAY<DOUBLE>, intercept DOUBLE""",
    "position_snapshots": """
        snapshot_id BIGINT, account_id BIGINT, ts TIMESTAMP,
        positions ARRAY<STRUCT<
            currency: STRUCT<code: STRING>, quantity: STRING, quantity_available: STRING,
            entry_price: DOUBLE, cost_bases: ARRAY<STRUCT<direct_cost_basis: STRING>>>>""",
    "account_snapshots": """
        profile_id BIGINT, account_id BIGINT, ts TIMESTAMP, crypto_buying_power STRING""",
    "bot_polls": """
        poll_id BIGINT, account_id BIGINT, symbol STRING, run_started_at TIMESTAMP,
        ts TIMESTAMP""",
    "decision_log": """
        row_id BIGINT, account_id BIGINT, symbol STRING, file_name STRING, logged_at STRING,
        action STRING, parameters STRING, model_weights STRING, buy_price STRING,
        current_price STRING, profit_margin STRING, in_position STRING,
        buy_probability STRING""",
    "log_files": """
        file_id BIGINT, account_id BIGINT, symbol STRING, file_name STRING, content STRING""",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from the Parquet file or directory ``<folder>/<name>.parquet``."""
    return read_files(spark, f"{folder}/{name}.parquet", name)


def read_files(
    spark: SparkSession, path: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read input table ``name`` from Parquet, ORC, JSON Lines or CSV with a header."""
    return spark.read.load(path, file_format, SCHEMAS[name], header=True)


def stream_table(
    spark: SparkSession, folder: str, name: str, **options: str
) -> DataFrame:
    """Read input table ``name`` as a file stream, oldest files first.

    ``options`` are passed to Spark's file source. Unless ``maxFilesPerTrigger`` is set,
    ``maxBytesPerTrigger`` defaults to 64 GiB so a backlog is processed in bounded micro-batches.
    """
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(64 << 30))
    # Use a glob so the path can match either a single file or a directory receiving new files.
    path = f"{folder}/{{{name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(folder: str, /, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables to ``<folder>/<name>`` concurrently and read them back, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_actions)))


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently so small jobs do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
