"""Check that approximate quantiles are within the stated rank error of the exact values."""

import math

import numpy as np
from barsignals.plans import indicators_sql, logs, logs_sql, scoring
from barsignals.settings import FEATURES
from tests.compare import run_duckdb_sql


def assert_within_rank_error(row, quantile_columns: list[str], values) -> None:
    sorted_values = np.sort(values)
    estimates = [row[name] for name in quantile_columns]
    assert estimates == sorted(estimates)
    for name, estimate in zip(quantile_columns, estimates):
        quantile = int(name[1:]) / 100
        n = len(sorted_values)
        lower_bound = sorted_values[max(math.floor((quantile - 0.002) * n) - 1, 0)]
        upper_bound = sorted_values[min(math.ceil((quantile + 0.002) * n), n - 1)]
        assert lower_bound - 1e-7 <= estimate <= upper_bound + 1e-7


def test_feature_quantiles(spark, sample_tables):
    features_by_symbol = (
        run_duckdb_sql(indicators_sql.FEATURE_TABLE, sample_tables)
        .to_pandas()
        .groupby("symbol")
    )
    rows = scoring.feature_quantiles(spark, sample_tables).collect()
    assert len(rows) == len(features_by_symbol) * len(FEATURES)
    for row in rows:
        feature_values = features_by_symbol.get_group(row.symbol)[row.feature]
        assert row.n_rows == len(feature_values)
        assert_within_rank_error(
            row, ["p01", "p25", "p50", "p75", "p99"], feature_values
        )


def test_cycle_time_quantiles(cramped, awkward_tables):
    sql = f"SELECT symbol, cycle FROM ({logs_sql.CYCLES}) WHERE cycle IS NOT NULL"
    cycles_by_symbol = (
        run_duckdb_sql(sql, awkward_tables).to_pandas().groupby("symbol").cycle
    )
    rows = logs.cycle_time_quantiles(cramped, awkward_tables).collect()
    assert len(rows) == len(cycles_by_symbol)
    for row in rows:
        cycles = cycles_by_symbol.get_group(row.symbol)
        assert (row.n_cycles, row.max_seconds) == (len(cycles), cycles.max())
        assert_within_rank_error(row, ["p50", "p90", "p99"], cycles)
