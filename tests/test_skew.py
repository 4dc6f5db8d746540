"""Test that query plans stay balanced and efficient under data skew."""

import re

import numpy as np
import pytest

from barsignals.functions.sql import with_columns
from barsignals.operators import first_passage, joins, ordered
from barsignals.operators.blocks import BLOCK_KEY, Blocks
from barsignals.operators.ordered import SkewAwareWindow, RunningAggregate
from barsignals.plans import logs
from tests.compare import assert_same_table
from tests.rows import create_bars_df, collect_tuples, values

BY_TIME = SkewAwareWindow(["key"], ["t", "id"], "t DIV 50")


def get_physical_plan(df) -> str:
    """Return the physical plan as text, with one operator per line."""
    stack = [df._jdf.queryExecution().sparkPlan()]
    lines = []
    while stack:
        node = stack.pop()
        lines.append(node.simpleString(100))
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return "\n".join(lines)


@pytest.mark.parametrize(
    "time", ["id * 7 % 1500", "0L"], ids=["spread out", "one instant"]
)
def test_window_splits_hot_key_into_small_slices(cramped, time):
    df = cramped.range(1500).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id % 40) AS key",
        f"{time} AS t",
        "nullif(hash(id) % 9, 0) AS v",
    )
    actual = BY_TIME.scan(
        df,
        n=ordered.row_number(),
        total=ordered.row_count(),
        before=ordered.lag("v"),
        after=ordered.lead("v"),
        positives=ordered.running_count("v > 0"),
        peak=ordered.running_max("v", include_current=False),
        slice_rows=RunningAggregate(
            "count(*)", "{summary}", "row_number() OVER ({rows})"
        ),
    ).toArrow()
    window = "PARTITION BY key ORDER BY t, id"
    expected = with_columns(
        df.select("key", "id", "t", "v"),
        n=f"bigint(row_number() OVER ({window}))",
        total="count(*) OVER (PARTITION BY key)",
        before=f"lag(v) OVER ({window})",
        after=f"lead(v) OVER ({window})",
        positives=f"count_if(v > 0) OVER ({window})",
        peak=f"max(v) OVER ({window} {ordered.PRECEDING_FRAME})",
    )
    assert_same_table(actual.drop_columns("slice_rows"), expected)
    assert max(actual["slice_rows"].to_pylist()) <= 100


def test_long_series_has_bounded_blocks_and_one_owner_per_bar(cramped):
    rows = Blocks(
        create_bars_df(cramped, range(1000)), lookback=9, lookahead=70
    ).rows.toPandas()
    assert rows.groupby(BLOCK_KEY).size().max() == 9 + 60 + 70
    assert sorted(rows[rows.owned].close) == list(range(1000))


def test_lookup_join_broadcasts_small_tables_and_salts_large_ones(spark, cramped):
    def build_join(session):
        df = session.range(0, 3000, 1, 30).selectExpr(
            "id", "IF(id < 1500, 7, NULL) AS key"
        )
        lookup = session.range(20).selectExpr("int(id) AS key", "-id AS value")
        return joins.join_lookup(df, lookup, ["key"], "left")

    assert "BroadcastHashJoin" in get_physical_plan(build_join(spark))
    assert_same_table(build_join(cramped), build_join(spark))
    tasks = (
        build_join(cramped).selectExpr("key", "spark_partition_id() AS task").distinct()
    )
    assert collect_tuples(tasks.groupBy("key").count(), "key", "*") == [
        (None, 2),
        (7, 2),
    ]


def test_joins_spread_duplicate_rows_across_partitions(cramped):
    duplicates = cramped.range(0, 1200, 1, 24).selectExpr(
        "0L AS key", "timestamp_seconds(5) AS ts"
    )
    duplicates = duplicates.checkpoint()
    versions = values(cramped, "key, since, v", "0L, timestamp_seconds(5), 1")
    lookup_result = joins.join_lookup(duplicates, versions, ["key"])
    asof_result = joins.asof_join(
        duplicates, joins.build_history(versions, "key", "since", v="v")
    )
    for joined in (lookup_result, asof_result):
        actual = joined.selectExpr("v", "spark_partition_id() AS task").toPandas()
        assert actual.v.sum() == 1200 and actual.task.value_counts().max() < 1000


def test_prune_history_drops_rows_and_preserves_asof_results(spark):
    df = values(
        spark, "key, ts", "0L, timestamp_seconds(900)", "0L, timestamp_seconds(905)"
    )
    versions = spark.range(1000).selectExpr(
        "id", "id % 2 AS key", "timestamp_seconds(id) AS ts"
    )
    full_history = joins.build_history(versions, "key", "ts", newest="id")
    pruned_history, max_length = joins.prune_history(full_history, df)
    assert (pruned_history.count(), max_length) == (3, 5)
    for history in (full_history, pruned_history):
        assert collect_tuples(joins.asof_join(df, history), "ts", "newest") == [
            (900,),
            (904,),
        ]


def test_first_passage_with_deep_tree_matches_linear_search(spark, monkeypatch):
    monkeypatch.setattr(first_passage, "_CHILDREN", 4)
    prices = np.random.default_rng(3).normal(size=256).cumsum().tolist()
    events = spark.createDataFrame(
        list(enumerate(prices)), "id BIGINT, price DOUBLE"
    ).selectExpr(
        "0 AS key",
        "id AS t",
        "id",
        "struct(id, price) AS quote",
        "struct(id, price) AS watch",
    )
    actual = first_passage.find_first_passage(
        events,
        BY_TIME,
        lambda low, high: f"{low} < watch.price - 6 OR {high} > watch.price + 9",
    )
    expected = [
        (
            next(
                (
                    j
                    for j in range(i + 1, 256)
                    if not start - 6 <= prices[j] <= start + 9
                ),
                None,
            ),
        )
        for i, start in enumerate(prices)
    ]
    assert collect_tuples(actual, "watch.id", "quote.id") == expected
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(actual))


def test_first_passage_keeps_null_keys_and_deduplicates_watches(spark):
    rows = [
        *[(0, 1, 10.0, True)] * 2,
        (0, 2, None, False),
        (0, 3, 10.0, True),
        (None, 4, 10.0, True),
        (None, 5, 20.0, False),
        (1, 6, None, True),
    ]
    ticks = spark.createDataFrame(
        rows, "key INT, id BIGINT, price DOUBLE, watched BOOLEAN"
    )
    tick = "struct(id, price)"
    events = ticks.selectExpr(
        "*", "id AS t", f"{tick} quote", f"IF(watched, {tick}, NULL) watch"
    )
    for condition, expected in (
        ("true", [(1, 3), (3, None), (4, None), (6, None)]),
        ("id < 0", []),
    ):
        actual = first_passage.find_first_passage(
            events.where(condition), BY_TIME, lambda low, high: f"{high} >= watch.price"
        )
        assert collect_tuples(actual, "watch.id", "watch.id", "quote.id") == expected


def test_log_summary_prunes_unused_columns(spark, small_tables):
    plan = get_physical_plan(logs.segment_summary(spark, small_tables))
    (scan,) = re.findall(r"FileScan parquet \[.*?\]", plan)
    assert (
        "logged_at" in scan and "model_weights" not in scan and "parameters" not in scan
    )


def test_salted_join_prunes_unused_columns(cramped, awkward_tables):
    plan = get_physical_plan(logs.log_buy_actions(cramped, awkward_tables))
    assert "_salt" in plan and "model_weights" not in plan


def test_non_broadcast_lookup_join_computes_costly_input_once(cramped):
    rows_computed = cramped.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = cramped.range(0, 600, 1, 3).selectExpr("id", "IF(id < 400, 7L, id) AS key")
    lookup = joins.Lookup.of(
        cramped.range(500).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    joined = lookup.join(
        df.mapInArrow(count_rows, df.schema), "left", costly=True
    ).toArrow()
    assert rows_computed.value == 600
    assert_same_table(joined, df.join(lookup.table, "key", "left"))
