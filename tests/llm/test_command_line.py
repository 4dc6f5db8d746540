import pandas as pd

from barsignals.llm import queries
from barsignals.llm.__main__ import main


def test_urls_command_applies_blocklist_file(standard, small_tables, tmp_path):
    page = pd.read_parquet(f"{small_tables}/pages.parquet").iloc[0]
    (tmp_path / "list.txt").write_text(f"{page.url}\nhttp://elsewhere.test/\n")
    main(
        [
            "urls",
            f"{tmp_path}/list.txt",
            "--data",
            small_tables,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    result_df = pd.read_parquet(tmp_path / "out")
    assert result_df.page_id[result_df.verdict == "block"].tolist() == [page.page_id]


def test_batches_command_writes_all_planned_tokens(standard, small_tables, tmp_path):
    main(
        [
            "batches",
            "--pad-id=-1",
            "--data",
            small_tables,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    rows = pd.read_parquet(tmp_path / "out").input_ids.explode()
    plan_df = queries.length_batches(standard, small_tables).toPandas()
    assert sum((row != -1).sum() for row in rows) == plan_df.n_tokens.sum()
