"""Spark session setup, checkpointing helpers and thresholds that limit task size."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from barsignals.functions.sql import to_aliased_columns, estimate_table_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BYTES_PER_TASK = 16 << 20


@dataclass(frozen=True)
class SizeThreshold:
    """A size above which an operator switches execution strategy. Rows are never dropped."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Ordered series above this row count are split into slices or blocks.
MAX_SERIES_ROWS = SizeThreshold("spark.barsignals.maxSeriesRows", 20_000)
# Slices or join keys above this row count are split further to limit skew.
MAX_GROUP_ROWS = SizeThreshold("spark.barsignals.maxGroupRows", 1_000_000)
# Lookup tables above this size are shuffled instead of broadcast.
MAX_BROADCAST_BYTES = SizeThreshold("spark.barsignals.maxBroadcastBytes", 32 << 20)
# Model fitting is distributed across tasks above this row count.
MAX_FIT_ROWS = SizeThreshold("spark.barsignals.maxFitRows", 100_000)
# Stored table directories above this row count are partitioned.
MAX_PARTITION_ROWS = SizeThreshold("spark.barsignals.maxPartitionRows", 500_000)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. The library does not require them."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("barsignals").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    If none is configured, only local sessions fall back to a temporary directory, deleted on exit.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_SETTING} to a folder on shared storage")
    temp_dir = tempfile.mkdtemp(prefix="barsignals-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so plans can reuse it without recomputation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Unlike :func:`checkpoint`, this allows column pruning.

    Iterative joins also need this. A checkpoint retains its plan's size estimate, which each join
    multiplies until big-integer arithmetic dominates planning. Files report their actual size.
    """
    path = new_work_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_with_metrics(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, *to_aliased_columns(metric_exprs))),
        observation.get,
    )


def checkpoint_and_coalesce(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Run :func:`checkpoint_with_metrics`, then coalesce based on the estimated size in bytes."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, bytes=estimate_table_bytes(df), **metric_exprs
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed_df.coalesce(
            max(cores, math.ceil(metrics["bytes"] / _BYTES_PER_TASK))
        ),
        metrics,
    )


def measure(df: DataFrame, **metric_exprs: str) -> dict:
    """Collect aggregate metrics for ``df`` without persisting it."""
    observation = Observation()
    df.observe(observation, *to_aliased_columns(metric_exprs)).write.format(
        "noop"
    ).mode("append").save()
    return observation.get


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action. Use when results are persisted.

    Otherwise, shuffle files remain on executor disks until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of four tasks per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)


def repartition_for_compute(
    df: DataFrame, keys: Sequence[str], max_partitions: float = math.inf
) -> DataFrame:
    """Repartition to an explicit count so AQE does not coalesce small, compute-heavy partitions."""
    num_partitions = max(
        int(min(max_partitions, get_target_parallelism(df.sparkSession))), 2
    )
    # toDF assigns new expression IDs, so DataFrames with shared lineage can be cogrouped.
    return df.toDF(*df.columns).repartition(num_partitions, *keys)


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input before parsing if its partitions would use at most half the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * df.rdd.getNumPartitions() <= cores else df
