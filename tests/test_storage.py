"""Test table and file storage: idempotent reruns, crash recovery and round trips."""

import csv
import json
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest

from barsignals import session
from barsignals.jobs import logs as log_jobs
from barsignals.operators import bars
from barsignals.plans import inputs, logs_sql
from barsignals.sources.bar_csv import read_bars_csv, write_bars_csv
from barsignals.sources.files import MetadataFolder, append_text_files
from barsignals.sources.tables import read_files, read_table
from tests.compare import assert_same_table, run_duckdb_sql
from tests.crash import crash_at_commit
from tests.rows import collect_tuples, values


def test_publish_rejects_second_writer(spark, tmp_path):
    MetadataFolder(spark, str(tmp_path)).publish("0.json", "first")
    with pytest.raises(FileExistsError):
        MetadataFolder(spark, str(tmp_path)).publish("0.json", "second")
    assert MetadataFolder(spark, str(tmp_path)).read("0.json") == "first"


def test_shared_folder_is_optional_only_in_local_mode():
    def make_mock_session(master: str, settings: dict) -> Mock:
        context = Mock(master=master, **{"getCheckpointDir.return_value": None})
        return Mock(conf=settings, sparkContext=context)

    yarn_session = make_mock_session(
        "yarn", {session.CHECKPOINT_SETTING: "hdfs:///work/"}
    )
    assert session.new_work_path(yarn_session, "x").startswith("hdfs:///work/x-")
    with pytest.raises(ValueError, match=session.CHECKPOINT_SETTING):
        session.get_shared_folder(make_mock_session("yarn", {}))
    local_session = make_mock_session("local[2]", {})
    session.get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()


@pytest.mark.parametrize("file_format", ["json", "csv", "orc"])
def test_raw_bars_load_from_other_formats(spark, small_tables, tmp_path, file_format):
    path = str(tmp_path / "landed")
    read_table(spark, small_tables, "raw_bars").write.save(
        path, file_format, header=True
    )
    loaded = bars.clean_bars(read_files(spark, path, "raw_bars", file_format))
    assert_same_table(loaded, inputs.load_clean_bars(spark, small_tables))


def test_csv_export_overwrites_with_headers_and_sorted_rows(
    spark, awkward_tables, tmp_path
):
    clean_df = inputs.load_clean_bars(spark, awkward_tables)
    path = tmp_path / "export"
    write_bars_csv(clean_df, str(path))
    write_bars_csv(clean_df.where("symbol = '007'"), str(path))
    assert (
        collect_tuples(read_bars_csv(spark, str(path)), "ts", "symbol")
        == [("007",)] * 50
    )
    parts = [pd.read_csv(file) for file in path.glob("bars_csv/symbol=007/*.csv")]
    assert sum(map(len, parts)) == 50
    for part in parts:
        assert list(part) == ["ts", *bars.OHLCV] and part.ts.is_monotonic_increasing


def test_append_recovers_from_truncated_multibyte_character(spark, tmp_path):
    chunks = values(spark, "path, start, text", "'log', 4L, 'bé'", "'log', 4L, 'aé'")
    (tmp_path / "log").write_bytes("old aébé".encode()[:-1])
    for _ in range(2):
        append_text_files(chunks, str(tmp_path), ["text"])
        assert (tmp_path / "log").read_bytes() == "old aébé".encode()


def test_log_archiving_is_idempotent(spark, awkward_tables, tmp_path):
    archived, files = (
        read_table(spark, awkward_tables, n) for n in ("decision_log", "log_files")
    )
    log_jobs.archive_logs(archived, files.where("file_id < 15"), str(tmp_path))
    with crash_at_commit(tmp_path / "archive"):
        log_jobs.archive_logs(archived, files, str(tmp_path))
    for _ in range(2):
        archive = log_jobs.archive_logs(archived, files, str(tmp_path))
    assert_same_table(
        archive, run_duckdb_sql(logs_sql.EXTENDED_ARCHIVE, awkward_tables)
    )
