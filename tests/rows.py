"""Helpers for building and collecting small test DataFrames."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def create_bars_df(
    spark: SparkSession, closes: Sequence[float], volume: float | Sequence[float] = 1.0
) -> DataFrame:
    """Create shuffled hourly bars for symbol ``A`` from 2024-01-01, with high/low = close +/- 1."""
    close = np.array(closes, dtype=float)
    ts = pd.date_range("2024-01-01", periods=len(close), freq="h", tz="UTC")
    ohlc = {"open": close, "high": close + 1, "low": close - 1, "close": close}
    bars_pdf = pd.DataFrame(
        {"symbol": "A", "ts": ts, **ohlc, "volume": np.float64(volume)}
    )
    return spark.createDataFrame(bars_pdf.sample(frac=1, random_state=0))


def values(spark: SparkSession, columns: str, *rows: str) -> DataFrame:
    """Create a DataFrame from rows of SQL literals using a ``VALUES`` clause."""
    return spark.sql(f"SELECT * FROM VALUES ({'), ('.join(rows)}) AS t({columns})")


def collect_tuples(df: DataFrame, order_by: str, *columns: str) -> list[tuple]:
    return [
        tuple(row)
        for row in df.orderBy(order_by.split()).selectExpr(*columns).collect()
    ]
