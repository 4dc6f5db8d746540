"""Helpers for collecting shuffle and scan metrics from Spark jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame


def iter_plan_nodes(plan) -> Iterator:
    """Yield every node of a non-adaptive physical plan."""
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from iter_plan_nodes(children.apply(i))


@contextmanager
def recorded_shuffles() -> Iterator[list[tuple[set[str], int]]]:
    """Record the column names and row count of every shuffle upstream of a checkpoint."""
    shuffles = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_and_record(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        for node in iter_plan_nodes(df._jdf.queryExecution().executedPlan()):
            if node.nodeName() == "Exchange":
                n_rows = node.metrics().apply("shuffleRecordsWritten").value()
                shuffles.append((set(node.schema().fieldNames()), n_rows))
        return checkpointed_df

    with patch.object(DataFrame, "checkpoint", checkpoint_and_record):
        yield shuffles


def count_scanned_rows(df: DataFrame) -> int:
    """Collect the DataFrame and return the number of rows read by its Parquet scans."""
    df.collect()
    nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    scans = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
