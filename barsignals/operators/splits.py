"""Exact, deterministic 80/20 train/test splits of each symbol's rows.

Both splits assign every row a rank (``place``) from 1 to the symbol's ``n_rows``; the first 20%
of the ranks, rounded up, form the test set.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame

from barsignals.functions.sql import with_columns
from barsignals.operators.bars import BAR_ORDER
from barsignals.operators.ordered import SkewAwareWindow, row_count, row_number
from barsignals.session import checkpoint
from barsignals.settings import HORIZON, SPLIT_SEED

# The top six bits of the hash split a symbol's rows into 64 evenly sized buckets.
_RANDOM_ORDER_WINDOW = SkewAwareWindow(
    ["symbol"], ["_draw", "ts"], "shiftright(_draw, 58)"
)


def holdout_size_expr(count_expr: str) -> str:
    """Return a SQL expression for 20% of the count, rounded up."""
    return f"(({count_expr} + 4) DIV 5)"


def split_hash_expr(seed: int = SPLIT_SEED, symbol_expr: str = "symbol") -> str:
    """Return SQL that hashes seed, symbol and time, independent of row order and partitioning."""
    return f"xxhash64({seed}, {symbol_expr}, ts)"


def rank_randomly(
    df: DataFrame, hash_expr: str = split_hash_expr(), max_rows: float = math.inf
) -> DataFrame:
    """Rank rows by a pseudo-random hash. ``max_rows`` is an optional bound on rows per symbol."""
    hashed_df = with_columns(df, _draw=hash_expr)
    window = replace(_RANDOM_ORDER_WINDOW, at_most=max_rows)
    return window.scan(hashed_df, place=row_number(), n_rows=row_count()).drop("_draw")


def rank_by_recency(df: DataFrame) -> DataFrame:
    """Rank each symbol's rows by descending timestamp."""
    numbered_df = BAR_ORDER.scan(df, place=row_number(), n_rows=row_count())
    return with_columns(numbered_df, place="n_rows - place + 1")


def holdout_split(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Flag a random 20% of each symbol's rows with ``is_test``.

    Adjacent bars have overlapping label horizons, so leakage makes scores on this split optimistic.
    """
    ranked_df = rank_randomly(checkpoint(df), split_hash_expr(seed))
    return with_columns(
        ranked_df,
        n_test=holdout_size_expr("n_rows"),
        is_test=f"place <= {holdout_size_expr('n_rows')}",
    )


def time_ordered_split(df: DataFrame, gap: int = HORIZON) -> DataFrame:
    """Assign each row a ``subset``: the latest 20% is the test set, after a gap of ``gap`` rows."""
    subset_expr = f"""CASE WHEN place <= {holdout_size_expr("n_rows")} THEN 'test'
                      WHEN place <= {holdout_size_expr("n_rows")} + {gap} THEN 'gap' ELSE 'train' END"""
    return with_columns(rank_by_recency(checkpoint(df)), subset=subset_expr)


def get_latest_holdout_rows(df: DataFrame) -> DataFrame:
    """Return the latest 20% of each symbol's rows."""
    ranked_df = rank_by_recency(checkpoint(df))
    return ranked_df.filter(f"place <= {holdout_size_expr('n_rows')}").drop(
        "place", "n_rows"
    )
