"""Lookup and as-of joins that handle skewed join keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.sql import aggregate, estimate_table_bytes, with_columns
from barsignals.functions.times import DAY, period_index
from barsignals.operators.ordered import SkewAwareWindow, running_max
from barsignals.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    checkpoint,
    checkpoint_with_metrics,
)

# A hot key must have more than 1 / _MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 10_000

# Salting by source partition preserves a hot key's input distribution. Unlike a row hash, it
# separates duplicate rows and needs no columns; unlike a random salt, it is stable on task retry.
_SOURCE_PARTITION_ID = "spark_partition_id()"


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with one row per key and its estimated ``size`` in bytes.

    ``load`` optionally names a column with the number of rows that will join to each key.
    """

    table: DataFrame
    keys: Sequence[str]
    size: int
    load: str | None = None

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], load: str | None = None
    ) -> "Lookup":
        table, metrics = checkpoint_with_metrics(
            table, size=estimate_table_bytes(table)
        )
        return cls(table, keys, metrics["size"], load)

    def join(
        self, rows: DataFrame, how: str = "inner", *, costly: bool = False
    ) -> DataFrame:
        """Broadcast the table if it is small. Otherwise use a shuffle join with salted hot keys.

        Without a ``load`` column, detecting hot keys takes an extra pass over ``rows``. In that
        case, ``costly`` checkpoints them first to avoid recomputation.
        """
        keys = list(self.keys)
        if self.size <= MAX_BROADCAST_BYTES.of(rows.sparkSession):
            parallelism = rows.sparkSession.sparkContext.defaultParallelism
            return rows.join(F.broadcast(self.table.coalesce(parallelism)), keys, how)

        if costly and not self.load:
            rows = checkpoint(rows)
        key_hash = f"xxhash64({', '.join(keys)})"
        weighted_df = with_columns(
            self.table if self.load else rows, _load=self.load or "1"
        )
        key_counts, metrics = checkpoint_with_metrics(
            aggregate(weighted_df, [f"{key_hash} AS _hot"], n="sum(_load)").filter(
                "n > 1"
            ),
            total="sum(n)",
        )
        rows_per_salt = max(
            MAX_GROUP_ROWS.of(rows.sparkSession),
            (metrics["total"] or 0) // _MAX_HOT_KEYS,
        )
        hot_keys = key_counts.filter(f"n > {rows_per_salt}").selectExpr(
            "_hot", f"ceil(n / {rows_per_salt}) AS _salts"
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = df.join(
                F.broadcast(hot_keys), F.expr(f"{key_hash} = _hot"), "left"
            )
            return with_columns(joined_df, _salt=salt_expr).drop("_hot", "_salts")

        salted_rows = add_salt(
            rows, f"pmod({_SOURCE_PARTITION_ID}, coalesce(_salts, 1))"
        )
        replicated_lookup = add_salt(
            self.table, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
        )
        return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    load: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a table with one row per key using a :class:`Lookup`."""
    return Lookup.of(lookup, keys, load).join(rows, how)


def build_history(
    versions: DataFrame, key: str, effective_from: str, /, **values: str
) -> DataFrame:
    """Build a history of ``values`` for as-of joins, with each version known at ``effective_from``.

    As-of joins ignore nulls and select the maximum value known at a given time, so a struct must
    list the fields that determine precedence first.
    """
    return versions.selectExpr(
        key, f"{effective_from} AS _at", *(f"{v} AS {k}" for k, v in values.items())
    )


def prune_history(
    versions: DataFrame, rows: DataFrame, time_col: str = "ts"
) -> tuple[DataFrame, int]:
    """Prune the output of :func:`build_history` to the keys and time ranges in ``rows``.

    Versions preceding a key's first row are collapsed into one before the shuffle. Return the
    pruned history and an upper bound on the combined number of rows and versions per key.
    """
    key, _, *value_cols = versions.columns
    time_ranges = aggregate(
        rows,
        [key],
        _first=f"min({time_col})",
        _last=f"max({time_col})",
        _rows="count(*)",
    )
    time_ranges, range_metrics = checkpoint_with_metrics(
        time_ranges, size=estimate_table_bytes(time_ranges), longest="max(_rows)"
    )
    relevant_versions = (
        Lookup(time_ranges, [key], range_metrics["size"])
        .join(versions)
        .filter("_at <= _last")
    )
    max_exprs = {name: f"max({name})" for name in value_cols}
    pruned_df, pruned_metrics = checkpoint_with_metrics(
        aggregate(
            relevant_versions, [key, "greatest(_at, _first) AS _at"], **max_exprs
        ),
        versions="count(*)",
    )
    return pruned_df, (range_metrics["longest"] or 0) + pruned_metrics["versions"]


def asof_lookup(
    rows: DataFrame, versions: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """Prune, then :func:`asof_join`. Use when the history spans far more time than ``rows``."""
    pruned_df, max_rows_per_key = prune_history(versions, rows, time_col)
    return asof_join(rows, pruned_df, time_col, max_rows_per_key)


def asof_join(
    rows: DataFrame,
    versions: DataFrame,
    time_col: str = "ts",
    max_rows_per_key: float = math.inf,
) -> DataFrame:
    """Add the values from :func:`build_history` that were in effect at each row's ``time_col``.

    Versions with an equal timestamp are included; a value is null before its first version. Rows
    and versions are unioned into one timeline, avoiding a range join. ``max_rows_per_key``
    optionally bounds the combined rows and versions per key, which avoids counting them.
    """
    key, _, *value_cols = versions.columns
    timeline = with_columns(
        rows, _at=time_col, _is_row="true", _origin=_SOURCE_PARTITION_ID
    ).unionByName(
        with_columns(versions, _is_row="false", _origin=_SOURCE_PARTITION_ID),
        allowMissingColumns=True,
    )
    order_cols = ["_at", "_is_row", "_origin"]
    window = SkewAwareWindow(
        [key], order_cols, period_index("_at", DAY), at_most=max_rows_per_key
    )
    filled_df = window.scan(
        timeline, **{name: running_max(name) for name in value_cols}
    )
    return filled_df.filter("_is_row").drop("_at", "_is_row", "_origin")
