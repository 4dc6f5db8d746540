from collections import Counter

import pytest

from barsignals.llm import queries, queries_sql
from barsignals.llm.line_frequency import LineThresholds, remove_frequent_lines
from barsignals.llm.text_statistics import STATISTIC_COLUMNS, add_text_statistics
from tests.compare import assert_same_table
from tests.llm.corpora import (
    documents,
    run_documents_sql,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
)


def test_text_statistics_match_expected_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x A b c y a\tb\nc": (11, 11, 0, 0, 6),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "<é😀>\n\n<é😀>\n\n<é😀> \n$\u00a0": (4, 14, 7, 1, 0),
        "x y " * 50_000: (100_000, 100_000, 0, 0, 100_000),
    }
    stats_df = add_text_statistics(documents(spark, list(enumerate(expected))))
    assert {
        row[0]: row[1:] for row in stats_df.select("text", *STATISTIC_COLUMNS).collect()
    } == expected


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_removes_frequent_lines_and_rejects_docs_with_too_little_text_left(
    request, session
):
    body = {doc_id: generate_text(doc_id, 30) for doc_id in range(300)}
    rows = [(n, f"Page {n} of  the SITE\n\n{body[n]}", None, "hot") for n in range(200)]
    rows += [
        (n, f"{body[n]}\npage 1 of the site", None, "few") for n in range(200, 205)
    ]
    rows += [(n, f"{body[n]}\nfooter\nfooter", None, None) for n in range(205, 211)]
    rows += [(n, body[299], None, "hot") for n in range(211, 220)]
    rows += [(220, "page 7 of the site\ntoo little", None, "hot"), rows[0]]
    rows += [(221, "page 7 of the site\n" * 20 + body[221], None, "hot")]
    result = remove_frequent_lines(
        documents(request.getfixturevalue(session), rows)
    ).collect()
    assert Counter(
        (r.doc_id, r.clean_text, r.n_removed_words, r.kept) for r in result
    ) == Counter(
        [
            *((n, f"\n{body[n]}", 5, True) for n in [0, *range(200)]),
            *((n, f"{body[n]}\npage 1 of the site", 0, True) for n in range(200, 205)),
            *((n, body[n], 2, True) for n in range(205, 211)),
            *((n, body[299], 0, True) for n in range(211, 220)),
            (220, "too little", 5, False),
            (221, body[221], 100, False),
        ]
    )


def test_removes_frequent_lines_regardless_of_host_size(spark):
    # Synthetic documents. Digits normalize to 0, so encode IDs as letters to keep lines distinct.
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    repeated_lines = (
        [generate_text(1, 40)] * 24
        + [generate_text(2, 40)] * 6
        + [generate_text(3, 40)] * 5
    )
    rows = [
        (
            n,
            "\n".join(
                [str(n).translate(digits_to_letters), *repeated_lines[n : n + 1]]
            ),
            None,
            source,
        )
        for source, size in [("small", 50), ("large", 30_000)]
        for n in range(size)
    ]
    result = remove_frequent_lines(documents(spark, rows)).where(
        "n_removed_lines > 0 OR NOT kept"
    )
    assert Counter(
        (r.source, r.doc_id, r.n_removed_words, r.kept) for r in result.collect()
    ) == (
        Counter(
            (source, n, 40, False) for source in ["small", "large"] for n in range(30)
        )
    )


@pytest.mark.parametrize(
    "limits, first_hit",
    [
        (LineThresholds(max_host_share=0.2), 0),
        (LineThresholds(max_docs=50, max_host_share=0.2), 10),
        (LineThresholds(max_docs=50, max_host_share=0.001), 0),
    ],
)
def test_host_share_threshold_only_adds_removals(spark, limits, first_hit):
    rows = [
        (n, f"{generate_text(n, 30)}\n{'common' if n >= 10 else 'rare'}")
        for n in range(50)
    ]
    result = remove_frequent_lines(documents(spark, rows), limits=limits).collect()
    removed = {row.doc_id: row.n_removed_lines for row in result if row.n_removed_lines}
    assert removed == dict.fromkeys(range(first_hit, 50), 1)


def test_edge_case_rows_and_empty_table(spark):
    result = remove_frequent_lines(documents(spark, make_edge_case_rows())).collect()
    assert Counter(
        (row.doc_id, row.clean_text, row.kept, row.host) for row in result
    ) == Counter(
        (doc_id, text, bool(text and text.strip()), "extra")
        for doc_id, text in make_edge_case_rows()
    )
    assert (
        remove_frequent_lines(add_text_statistics(documents(spark, []))).collect() == []
    )


def test_sample_results_match_sql_and_use_no_python_udf(standard, sample_tables):
    result = queries.quality_verdicts(standard, sample_tables)
    assert not uses_python_udf(result)
    actual = result.toArrow()
    expected = run_documents_sql(queries_sql.TEXT_STATISTICS, sample_tables)
    assert_same_table(actual.select(expected.column_names), expected)
    rows = actual.to_pandas()
    assert not rows.kept[rows.base_failed].any()
    assert rows.kept[~rows.base_failed].mean() > 0.98 and rows.n_removed_lines.sum() > 0
