import pandas as pd
import pytest

from barsignals.__main__ import main


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 90 and all(line.endswith(".") for line in lines)


def test_output_directory_is_named_after_query(spark, small_tables, tmp_path):
    main(["query", "top_weights", "--data", small_tables, "--output", str(tmp_path)])
    assert set(pd.read_parquet(tmp_path / "top_weights").place) == {1, 2}


def test_gap_seconds_option_is_passed_to_log_analysis(spark, tmp_path):
    lines = ["Timestamp,Action", "2024-01-01 00:00:00,BUY", "2024-01-01 00:01:00,HOLD"]
    (tmp_path / "run.csv").write_text(
        "\n".join([*lines, "2024-01-01 00:02:01,BUY", "?,BUY"])
    )
    main(
        [
            "logs",
            str(tmp_path),
            "--gap-seconds",
            "60",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert list(pd.read_parquet(tmp_path / "out/timeline").segment) == [0, 0, 1]
    assert len(pd.read_parquet(tmp_path / "out/buy_points")) == 2
    assert list(pd.read_parquet(tmp_path / "out/quarantine").logged_at) == ["?"]


def test_trader_stream_requires_bar_store():
    with pytest.raises(SystemExit):
        main(["stream", "trader", "--data", "tables", "--output", "out"])
