import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from barsignals.llm import queries, queries_sql
from barsignals.llm.exact_dedup import find_exact_duplicates
from barsignals.llm.rows import filter_kept_documents
from tests.compare import assert_same_table
from tests.llm.corpora import documents, run_documents_sql, make_edge_case_rows


def expected_dedup_results(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    results = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            results[doc_id, ids[0], len(ids), rank == 0, sha256(text).hexdigest()] += 1
    return results


@pytest.fixture
def splintered(cramped):
    """Spark session in which identical blocks span many Arrow batches and shuffle partitions."""
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    original_settings = {name: cramped.conf.get(name) for name in settings}
    for setting in settings.items():
        cramped.conf.set(*setting)
    yield cramped
    for setting in original_settings.items():
        cramped.conf.set(*setting)


def test_handles_shared_blocks_and_skewed_group(splintered):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aaaAb", k=rng.randrange(14))) for _ in range(600)]
    rows = list(
        enumerate([*texts, *["aaaaaaaaaaaa"] * 400, "É", "é", "aé", "aÉ", "a ", "a\0"])
    )
    results = find_exact_duplicates(
        documents(splintered, rows), block_bytes=2
    ).collect()
    assert Counter(row[:5] for row in results) == expected_dedup_results(rows)


def test_edge_cases_deduplicate_to_one_unmodified_row_per_text(spark):
    long_text = make_edge_case_rows()[3][1]
    rows = [
        *make_edge_case_rows(),
        (1, long_text.upper()),
        (2, long_text + "."),
        (-5, make_edge_case_rows()[7][1]),
    ]
    docs = documents(spark, rows)
    result_df = find_exact_duplicates(docs, block_bytes=30_000)
    expected = expected_dedup_results(rows)
    assert Counter(row[:5] for row in result_df.collect()) == expected
    deduped_rows = filter_kept_documents(docs, result_df).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [
        -5,
        2,
        9001,
        9002,
        9003,
        9004,
        9004,
    ]
    assert len(set(deduped_rows)) == len(deduped_rows) and set(deduped_rows) <= set(
        docs.collect()
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert filter_kept_documents(docs, find_exact_duplicates(docs)).collect() == []


def test_sample_data_matches_reference_sql(standard, sample_tables):
    expected = run_documents_sql(queries_sql.EXACT_DUPLICATES, sample_tables)
    assert_same_table(queries.exact_duplicates(standard, sample_tables), expected)
