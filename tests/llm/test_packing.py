from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsignals.llm import queries
from barsignals.llm.packing import (
    build_padded_batches,
    optimal_boundaries,
    plan_batches,
)
from barsignals.llm.tokenizer import SPLIT_PATTERN, Tokenizer, read_ranks
from tests.compare import assert_same_table
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

PAD_TOKEN_ID = -1


@pytest.fixture(scope="module")
def encode():
    ranks = read_ranks()
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 99), min_size=1, max_size=9),
    st.data(),
)
def test_bucket_boundaries_minimize_padding(histogram, data):
    n_buckets = data.draw(st.integers(1, 5))
    lengths, counts = map(np.array, zip(*sorted(histogram.items())))

    def get_padded_size(widths):
        return counts @ np.array(widths)[np.searchsorted(widths, lengths)]

    candidates = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    boundaries = optimal_boundaries(lengths, counts, n_buckets)
    assert len(boundaries) <= n_buckets
    assert get_padded_size(boundaries) == min(
        get_padded_size([*inner, lengths[-1]]) for inner in candidates
    )


def test_encoding_by_distinct_words_matches_full_text_encoding(spark, encode):
    rng = np.random.default_rng(0)
    alphabet = [
        " ",
        " ",
        " ",
        "\n",
        "\u00a0",
        "\u3000",
        "a",
        "é",
        "'s",
        "1",
        ".",
        "语",
        "😀",
        "\0",
    ]
    texts = [
        None,
        "<|endoftext|>",
        *("".join(rng.choice(alphabet, n % 30)) for n in range(600)),
    ]
    tokenizer = Tokenizer(spark)
    docs = documents(spark, list(enumerate(texts)))
    encoded_df = docs.select("text", tokenizer.ids("text"), tokenizer.count("text"))
    for text, ids, count in encoded_df.collect():
        assert (ids, count) == (encode(text), len(encode(text)))


def test_encodes_long_text_without_whitespace(spark):
    docs = documents(spark, [(1, "ab" * 600_000)])
    assert docs.select(Tokenizer(spark).count("text")).first()[0] > 100_000


def test_padded_batches_preserve_all_tokens_of_edge_case_rows(cramped, encode):
    rows = [
        (doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(60)
    ] + make_edge_case_rows()
    docs = documents(cramped, rows)
    tokenizer = Tokenizer(cramped)
    plan = plan_batches(
        docs, tokenizer.count("text"), max_length=128, buckets=4, batch_tokens=512
    )
    batches = build_padded_batches(
        plan, docs, tokenizer.ids("text"), PAD_TOKEN_ID
    ).collect()
    matrices = {batch.batch_id: np.array(batch.input_ids) for batch in batches}
    assert sorted(matrices) == list(range(len(matrices)))
    assert all(matrix.size <= 512 for matrix in matrices.values())

    tokens_by_doc = {}
    for row in plan.orderBy("start").collect():
        padded = matrices[row.batch_id][row.slot] if row.n_tokens else np.array([])
        tokens_by_doc.setdefault((row.row_key, row.copy), []).extend(
            padded[padded != PAD_TOKEN_ID]
        )
    assert Counter(
        (key.doc_id, *ids) for (key, _), ids in tokens_by_doc.items()
    ) == Counter((doc_id, *encode(text)) for doc_id, text in rows)


def test_empty_table_and_token_budget_below_max_length(spark):
    assert plan_batches(documents(spark, []), F.length("text")).collect() == []
    with pytest.raises(ValueError):
        plan_batches(
            documents(spark, []), F.length("text"), max_length=100, batch_tokens=99
        )


def test_sample_batches_are_full_regardless_of_partitioning(
    standard, cramped, sample_tables
):
    result = queries.length_batches(standard, sample_tables).toArrow()
    assert_same_table(queries.length_batches(cramped, sample_tables), result)
    plan = result.to_pandas()
    assert plan["n_tokens"].sum() > 0.9 * plan["padded_length"].sum()
    for width, bucket in plan.groupby("padded_length"):
        *full_batches, last_batch = bucket.groupby("batch_id")["slot"].agg(sorted)
        assert all(slots == list(range(65_536 // width)) for slots in full_batches)
        assert (
            last_batch == list(range(len(last_batch)))
            and len(last_batch) * width <= 65_536
        )
