import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barsignals.llm import queries
from barsignals.llm.arrays import distinct
from barsignals.llm.corpus import CHUNK_BYTES, Corpus
from barsignals.llm.katz import MIN_DISCOUNT, KatzModel, fit_katz, good_turing_discounts
from barsignals.llm.key_table import MAX_FAN_OUT
from barsignals.llm.packed import pack_sorted, unpack_sorted
from barsignals.llm.tables import read_documents
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def tokens(text):
    """Lowercase and split the text using ASCII rules, then append the end marker.

    Tokens are bytes, so they cannot collide with the marker, which is a str.
    """
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (event for text in texts for event in self.events(text)):
            for start in range(order):
                self.followers[context[start:]][word] += 1
        counts = [[] for _ in range(order)]
        for context, next_word_counts in self.followers.items():
            counts[len(context)] += next_word_counts.values()
        self.discounts = [
            good_turing_discounts(np.bincount(c, minlength=8)) for c in counts
        ]
        self.total = cache(lambda context: self.followers[context].total())
        self.weight = cache(self._weight)

    def events(self, text):
        padded = ["start"] * (self.order - 1) + tokens(text)
        ngrams = zip(*(padded[start:] for start in range(self.order)))
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def probability(self, context, word):
        if count := self.followers[context][word]:
            return (count - self.discounts[len(context)][min(count, 6)]) / self.total(
                context
            )
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def _weight(self, context):
        seen = list(self.followers[context])
        backoff_mass = 1 - math.fsum(self.probability(context, word) for word in seen)
        if not context:
            return backoff_mass
        return backoff_mass / (
            1 - math.fsum(self.probability(context[1:], word) for word in seen)
        )

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


@pytest.fixture(scope="module")
def chunked(spark):
    """Spark session in which a small corpus needs several chunks, shards and routing levels."""
    spark.conf.set(CHUNK_BYTES.setting, "80000")
    spark.conf.set(MAX_FAN_OUT.setting, "3")
    yield spark
    spark.conf.unset(CHUNK_BYTES.setting)
    spark.conf.unset(MAX_FAN_OUT.setting)


@given(st.lists(st.integers(0, 2**64 - 1), unique=True))
def test_pack_unpack_round_trip(numbers):
    keys = np.array(sorted(numbers), np.uint64)
    columns = [
        keys,
        keys.view(np.int64),
        keys % 2 == 0,
        keys.astype(np.float32),
        keys / 3,
    ]
    for actual, expected in zip(
        unpack_sorted(pack_sorted(*columns)), columns, strict=True
    ):
        assert actual.dtype == expected.dtype and actual.tolist() == expected.tolist()


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_distinct_preserves_keys_differing_only_in_low_bits(numbers):
    keys, inverse = distinct(np.array(numbers, np.uint64))
    assert keys.tolist() == sorted(set(numbers)) and keys[inverse].tolist() == numbers


def test_good_turing_discounts_match_formula_and_handle_sparse_counts():
    # Computed by hand: 6 * 2 / 120 = 0.1, so a count of 1 has discount (1 - 2 * 30 / 120) / 0.9.
    discounts = good_turing_discounts(np.array([0, 120, 30, 10, 5, 3, 2, 9]))
    assert discounts == pytest.approx([0, 0.5 / 0.9, *[1 / 0.9] * 4, MIN_DISCOUNT])
    assert good_turing_discounts(np.array([0, 7, 0, 0, 0, 0, 0, 0]))[1] == MIN_DISCOUNT


@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_scores_match_reference(chunked, order):
    rows = [(doc_id, generate_text(doc_id, 150, 400)) for doc_id in range(150)]
    rows += [
        (200, "a " * 9000),
        (201, "É é A\x0ba\u00a0a"),
        (202, "a a never seen"),
        *make_edge_case_rows(),
    ]
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 5 != 2], order
    )
    model = fit_katz(documents(chunked, rows), "doc_id % 5 != 2", order)
    assert len(model.counts[1].route.widths) == 3
    actual = sorted((str(row.doc_id), row.score) for row in model.score().collect())
    expected = sorted((str(doc_id), reference.score(text)) for doc_id, text in rows)
    assert actual == [
        (doc_id, pytest.approx(score, rel=1e-6)) for doc_id, score in expected
    ]


def test_saved_model_distributions_sum_to_one(chunked, tmp_path):
    texts = [generate_text(seed, 40, 30) for seed in range(40)]
    fit_katz(documents(chunked, list(enumerate(texts)))).save(str(tmp_path))
    model = KatzModel.load(chunked, str(tmp_path))
    words = sorted({word for text in texts for word in text.split()}) + ["unknown"]
    contexts = ["", "e", "e i", "il il", "unknown", "e unknown", "unknown e"]
    # The reference model is only used to divide out the prefix and end-marker probabilities.
    reference = ReferenceKatzModel(texts, 3)
    probes = [f"{context} {word}" for context in contexts for word in ["", *words]]
    scored_rows = (
        model.score(documents(chunked, list(enumerate(probes))))
        .orderBy("doc_id")
        .collect()
    )
    scores = dict(zip(probes, (row.score for row in scored_rows)))
    for context in contexts:
        prefix_prob = math.prod(
            reference.probability(*event) for event in reference.events(context)[:-1]
        )
        end_probs = {
            w: reference.probability(*reference.events(f"{context} {w}")[-1])
            for w in words
        }
        continuation_prob = sum(
            10 ** scores[f"{context} {word}"] / end_probs[word] for word in words
        )
        assert (
            continuation_prob + 10 ** scores[f"{context} "]
        ) / prefix_prob == pytest.approx(1, abs=1e-6)


def test_fit_and_score_with_empty_corpus(spark):
    model = fit_katz(documents(spark, []), order=2)
    assert model.score().collect() == []
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score, row.score) == (3, 0, 0, 0)


def test_sample_data_scores_match_reference(standard, small_tables):
    texts = dict(
        read_documents(standard, small_tables).select("doc_id", "text").collect()
    )
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(b"%d" % doc_id) % 7 != 2
    }
    reference = ReferenceKatzModel(train_texts.values(), 3)
    unigram_counts = reference.followers[()]
    denominator = unigram_counts.total() + len(unigram_counts) + 1
    rows = queries.trigram_scores(standard, small_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        counts = np.array(
            [unigram_counts[token] for token in tokens(texts[row.doc_id])]
        )
        assert row[1:5] == (
            row.doc_id not in train_texts,
            len(counts),
            sum(counts > 0),
            reference.total(()),
        )
        assert row.base_score == pytest.approx(
            np.log10((counts + 1) / denominator).sum(), rel=1e-9
        )
        assert row.score == pytest.approx(reference.score(texts[row.doc_id]), rel=1e-6)


def test_multi_file_corpus_has_more_buckets_than_shuffle_partitions(spark, tmp_path):
    docs = spark.range(0, 60, 1, 6).selectExpr(
        "id AS doc_id", "concat('word ', id) AS text"
    )
    docs.write.parquet(f"{tmp_path}/docs")
    corpus = Corpus.of(spark.read.parquet(f"{tmp_path}/docs"), "struct(doc_id)")
    assert (corpus.buckets, corpus.n_docs) == (6, 60)
