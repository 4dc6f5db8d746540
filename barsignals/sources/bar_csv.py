"""Read and write bar history as CSV with headers in ``<folder>/bars_csv/symbol=<encoded name>``."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.functions.sql import with_columns
from barsignals.operators.bars import BAR_KEY, OHLCV
from barsignals.session import checkpoint
from barsignals.sources.names import for_path, remember_names, restore_names

_CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "timeZone": "UTC",
}
_SCHEMA = ", ".join(
    ["ts TIMESTAMP", *(f"{name} DOUBLE" for name in OHLCV), "symbol STRING"]
)


def write_bars_csv(bars: DataFrame, folder: str) -> None:
    """Overwrite the CSV export. Long series are range-partitioned into files of consecutive bars."""
    bars = checkpoint(bars.select(*BAR_KEY, *OHLCV))
    partitioned_df = with_columns(bars, symbol=for_path("symbol")).repartitionByRange(
        *BAR_KEY
    )
    writer = (
        partitioned_df.sortWithinPartitions(*BAR_KEY)
        .write.partitionBy("symbol")
        .mode("overwrite")
    )
    writer.options(partitionOverwriteMode="static", **_CSV_OPTIONS).csv(
        f"{folder}/bars_csv"
    )
    remember_names(bars.select("symbol").distinct(), f"{folder}/bars_csv", "symbol")


def read_bars_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported bars. All values round-trip exactly."""
    csv_df = (
        spark.read.schema(_SCHEMA).options(**_CSV_OPTIONS).csv(f"{folder}/bars_csv")
    )
    return restore_names(csv_df, f"{folder}/bars_csv", "symbol").select(
        *BAR_KEY, *OHLCV
    )
