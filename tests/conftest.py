import os
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from barsignals import session
from barsignals.sources.files import MetadataFolder
from tests import awkward, crash

_FAST_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
}
_STRESS_SETTINGS = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    session.MAX_SERIES_ROWS.setting: "60",
    session.MAX_GROUP_ROWS.setting: "100",
    session.MAX_BROADCAST_BYTES.setting: "0",
    session.MAX_FIT_ROWS.setting: "150",
}


@pytest.fixture(scope="session")
def standard() -> SparkSession:
    """Spark session with the same query planning and execution as a production job."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.log.level": "FATAL",
        # The suite runs thousands of tiny jobs, so startup time matters more than peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.maxPlanStringLength": "100",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = session.build_session("local[*]", settings)
    yield spark
    spark.stop()


def _with_settings(
    base_session: SparkSession, settings: dict[str, str]
) -> SparkSession:
    new_session = base_session.newSession()
    for name, value in settings.items():
        new_session.conf.set(name, value)
    return new_session


@pytest.fixture(scope="session")
def spark(standard) -> SparkSession:
    """Spark session with low planning overhead, for long chains of jobs on small inputs."""
    return _with_settings(standard, _FAST_SETTINGS)


@pytest.fixture(scope="session")
def cramped(standard) -> SparkSession:
    """Non-UTC Spark session with size limits low enough to trigger large-data code paths."""
    return _with_settings(standard, _FAST_SETTINGS | _STRESS_SETTINGS)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.tables().items():
        awkward.write_rows(rows, name, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in awkward.tables():
        awkward.write_rows([], name, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session", autouse=True)
def failing_commits():
    with patch.object(MetadataFolder, "publish", crash.publish_unless_doomed):
        yield
