from collections import Counter

import pytest

from barsignals.llm import queries, queries_sql
from barsignals.llm.mixing import plan_mix, allocate_by_weight
from tests.compare import assert_same_table
from tests.llm.corpora import (
    documents,
    run_documents_sql,
    make_edge_case_rows,
    generate_text,
)


def test_allocation_redistributes_excess_from_capped_sources():
    weights = {"a": 5, "b": 2, "c": 1, "absent": 9}
    limits = {"a": 10, "b": 50, "c": 500, "unweighted": 70}
    assert allocate_by_weight(100, weights, limits) == {
        "a": 10,
        "b": 50,
        "c": 40,
        "unweighted": 0,
    }
    assert allocate_by_weight(999, weights, limits) == limits | {"unweighted": 0}


def test_thresholds_match_full_sort_and_samples_are_nested(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "IF(id % 10 = 0, NULL, IF(id % 10 = 1, 'b', 'a')) AS source",
        "'' AS text",
    )
    budgets = (0.1, 0.5, 1.0)
    mix = plan_mix(docs, queries.source_weights, budgets, size="1 + doc_id % 7")
    sorted_sizes = mix.sizes.toPandas().sort_values("draw").set_index("doc_id")
    previous_copies = 0
    for budget in budgets:
        assignments = (
            mix.assignments(budget)
            .toPandas()
            .set_index("doc_id")
            .loc[sorted_sizes.index]
        )
        for (_, rows), weight in zip(
            assignments.groupby("source", dropna=False), (5, 2, 1)
        ):
            target = budget * sorted_sizes["size"].sum() * weight / 8
            full_epochs, remainder = divmod(target, rows["size"].sum())
            in_partial_epoch = rows["size"].cumsum() - rows["size"] / 2 <= remainder
            assert rows["target"].iloc[0] == pytest.approx(target)
            assert rows["copies"].tolist() == (full_epochs + in_partial_epoch).tolist()
        assert (assignments["copies"] >= previous_copies).all()
        previous_copies = assignments["copies"]


def test_edge_case_rows_are_sampled_unchanged_with_assigned_counts(cramped):
    small_source_rows = [
        (doc_id, generate_text(doc_id, 30), None, "small") for doc_id in range(5)
    ]
    docs = documents(
        cramped,
        [*small_source_rows, (5, None, None, "wordless"), *make_edge_case_rows()],
    )
    mix = plan_mix(docs, queries.source_weights)
    assigned_copies = Counter()
    for row in mix.assignments().collect():
        assigned_copies[row.doc_id] += row.copies
    mixed_rows = mix.documents().collect()
    assert Counter(row.doc_id for row in mixed_rows) == assigned_copies
    assert [assigned_copies[doc_id] for doc_id in range(6)] == [3, 3, 3, 3, 3, 0]
    assert set(mixed_rows) <= set(docs.collect())


def test_empty_table_and_unplanned_budget(spark):
    mix = plan_mix(documents(spark, []), queries.source_weights)
    assert mix.documents().collect() == mix.assignments().collect() == []
    with pytest.raises(ValueError, match="planned"):
        mix.documents(0.5)


def test_sample_mix_is_deterministic_and_within_tolerance_of_targets(
    standard, cramped, sample_tables
):
    result = queries.source_mix(standard, sample_tables).toArrow()
    sizes = run_documents_sql(queries_sql.SOURCE_SIZES, sample_tables)
    assert_same_table(result.select(sizes.column_names), sizes)
    assert_same_table(queries.source_mix(cramped, sample_tables), result)
    for _, rows in result.to_pandas().groupby("source"):
        assert (
            abs(rows["taken"].sum() - rows["target"].iloc[0]) <= rows["size"].max() / 2
        )
        assert (rows["taken"] <= 3 * rows["size"]).all()
