from collections import Counter

import corpus_pipeline
from barsignals.llm.tables import DOCUMENTS_SCHEMA
from barsignals.sources.tables import write_table
from tests.llm.corpora import documents, create_df, make_edge_case_rows, generate_text


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 200), "en", "large" if n >= 4 else "few")
        for n in range(40)
    ]
    bad_rows = [
        (-1, "1 2 3 !", "en", "large"),
        (-2, clean_rows[5][1].upper(), "en", "large"),
        (-3, clean_rows[6][1] + " one more", "en", "large"),
    ]
    edge_case_rows = [
        (doc_id, text and text[:5000]) for doc_id, text in make_edge_case_rows()
    ]
    docs = documents(spark, [*clean_rows, *bad_rows, *edge_case_rows])
    input_rows = set(docs.collect())
    ids = {"input": Counter(row.doc_id for row in docs.collect())}
    for name, stage in corpus_pipeline.STAGES:
        assert set(docs.collect()) <= input_rows
        docs = write_table(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        ids[name] = Counter(row.doc_id for row in docs.collect())

    assert ids["input"] - ids["language_id"] == Counter([-1, 9000, 9001, 9002, None])
    assert ids["language_id"] - ids["exact_dedup"] == Counter([-2, 9004])
    assert ids["exact_dedup"] - ids["near_dedup"] == Counter([-3])
    assert [ids["source_mix"][n] for n in range(4)] == [3] * 4
    assert 0 < sum(ids["source_mix"][n] for n in range(4, 40)) < 36
    assert (
        Counter(row.doc_id for row in docs.filter("start = 0").collect())
        == ids["source_mix"]
    )


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
