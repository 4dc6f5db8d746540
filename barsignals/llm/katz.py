"""An n-gram language model with Katz backoff (Katz 1987), for scoring whole documents.

Let ``c`` be the count of word ``w`` after context ``h``, and ``h'`` be that context without its
first word::

    P(w | h) = (c - discount(c)) / count(h)    if c > 0
    P(w | h) = weight(h) * P(w | h')           otherwise

The model uses Good-Turing discounting. ``weight(h)`` redistributes exactly the discounted mass to
unseen words, so that every distribution sums to one; an unseen context has weight 1. The mass
discounted from unigrams goes to the unknown token, which represents all out-of-vocabulary words.

Counts and weights stay in partitioned tables. Only each order's counts of counts are collected.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barsignals.llm.arrays import distinct, is_run_start
from barsignals.llm.corpus import Chunk, Corpus
from barsignals.llm.key_table import Answers, Columns, KeyTable
from barsignals.llm.packed import small_batches
from barsignals.session import materialize
from barsignals.sources.files import MetadataFolder

# Katz backoff treats larger counts as reliable and does not discount them.
MAX_DISCOUNTED_COUNT = 5
# This minimum still applies to every count. Otherwise a context with only frequent continuations
# would reserve no mass, and one unseen word after it would give the document zero probability.
MIN_DISCOUNT = 0.01

_STATISTICS_FILE = "statistics.json"
_SCORES_SCHEMA = """doc_id BIGINT, is_training BOOLEAN, n_tokens BIGINT, n_known BIGINT,
    unigram_score DOUBLE, score DOUBLE"""


@dataclass(frozen=True)
class KatzStatistics:
    """Model summary statistics. Large counts use the last entry of ``discounts[order]``."""

    n_tokens: int
    n_distinct: int
    unknown_probability: float
    discounts: dict[int, np.ndarray]

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[order].take(counts, mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: k-gram counts in ``counts[k]``, backoff weights by entry in ``weights[k]``.

    Fitting already looks up the counts for ``corpus``, so they are cached for scoring it.
    """

    statistics: KatzStatistics
    counts: dict[int, KeyTable]
    weights: dict[int, KeyTable]
    corpus: Corpus | None = None
    corpus_counts: dict[int, DataFrame] | None = None

    def save(self, folder: str) -> None:
        """Write the model to a new folder so that it can score other corpora later."""
        for kind, tables in {"counts": self.counts, "weights": self.weights}.items():
            for order, table in tables.items():
                table.save(f"{folder}/{kind}/order={order}")
        summary = json.dumps(vars(self.statistics), default=list)
        MetadataFolder(self.counts[1].cells.sparkSession, folder).publish(
            _STATISTICS_FILE, summary
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        summary = json.loads(MetadataFolder(spark, folder).read(_STATISTICS_FILE))
        discounts = {
            int(order): np.array(values)
            for order, values in summary.pop("discounts").items()
        }

        def load_tables(kind: str, max_order: int) -> dict[int, KeyTable]:
            paths = {
                order: f"{folder}/{kind}/order={order}"
                for order in range(1, max_order + 1)
            }
            return {order: KeyTable.load(spark, path) for order, path in paths.items()}

        counts = load_tables("counts", len(discounts))
        weights = load_tables("weights", len(discounts) - 1)
        return cls(KatzStatistics(**summary, discounts=discounts), counts, weights)

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Score each row of ``docs``, which defaults to all documents passed to :func:`fit_katz`.

        ``score`` is the log10 probability of the full text, including the end token, and
        ``unigram_score`` is the same under an add-one smoothed unigram model. ``n_known`` of the
        ``n_tokens`` were seen in training. Null text is treated as empty and has only the end token.
        A model with no training data has only the unknown token and scores every text 0. Other
        columns are ignored.
        """
        corpus, corpus_counts = self.corpus, self.corpus_counts
        if docs is not None:
            corpus = _build_corpus(docs, "false")
            corpus_counts = _look_up_counts(corpus, self.counts)
        elif corpus is None:
            raise ValueError("a loaded model has no documents of its own to score")
        weights = [
            table.look_up(
                corpus.beside(corpus_counts[k], corpus_counts[k + 1]),
                partial(_backoff_contexts, k),
                f"weights_{k}",
                is_bulky=False,
            )
            for k, table in self.weights.items()
        ]
        enriched_corpus = corpus.beside(*corpus_counts.values(), *weights)
        with small_batches(corpus.chunks.sparkSession):
            return materialize(
                enriched_corpus.map(
                    partial(_score_chunk, self.statistics), _SCORES_SCHEMA
                )
            )


def fit_katz(
    docs: DataFrame, training_filter: str = "true", order: int = 3
) -> KatzModel:
    """Fit a model on the rows of ``docs`` (``doc_id``, ``text``) that match ``training_filter``.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Every
    n-gram of every training row is counted, including duplicate rows, with no pruning. Null text
    is treated as empty, rows where the filter is null are not trained on, and ``docs`` may be empty.
    """
    corpus = _build_corpus(docs, training_filter)
    orders = range(1, order + 1)
    counts = {
        k: KeyTable.gather(corpus, partial(_count_ngrams, k)) for k in reversed(orders)
    }
    statistics = _compute_statistics(corpus, counts)
    corpus_counts = _look_up_counts(corpus, counts)
    weights = {
        k: KeyTable.gather(
            corpus.beside(*(corpus_counts[n] for n in (k - 1, k, k + 1) if n)),
            partial(_context_sums, statistics, k),
            _backoff_weights,
        )
        for k in orders[:-1]
    }
    return KatzModel(statistics, counts, weights, corpus, corpus_counts)


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Compute each count's discount from the number of n-grams with each count, starting at 0.

    Falls back to ``MIN_DISCOUNT`` where the counts of counts are too sparse or irregular for the
    formula to give a discount strictly between that minimum and the count itself.
    """
    max_count = MAX_DISCOUNTED_COUNT
    n = counts_of_counts.astype(float)
    count = np.arange(1, max_count + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        adjusted_count = (count + 1) * n[2 : max_count + 2] / n[1 : max_count + 1]
        discounts = (count - adjusted_count) / (
            1 - (max_count + 1) * n[max_count + 1] / n[1]
        )
    is_valid = (discounts > MIN_DISCOUNT) & (discounts < count)
    return np.concatenate(
        [[0], np.where(is_valid, discounts, MIN_DISCOUNT), [MIN_DISCOUNT]]
    )


def _build_corpus(docs: DataFrame, training_filter: str) -> Corpus:
    is_training = f"coalesce({training_filter}, false)"
    return Corpus.of(
        docs, f"named_struct('doc_id', bigint(doc_id), 'is_training', {is_training})"
    )


def _look_up_counts(
    corpus: Corpus, counts: dict[int, KeyTable]
) -> dict[int, DataFrame]:
    return {
        order: table.look_up(
            corpus,
            partial(_distinct_ngrams, order),
            f"counts_{order}",
            is_bulky=order > 1,
            with_entries=order < len(counts),
        )
        for order, table in counts.items()
    }


def _compute_statistics(corpus: Corpus, counts: dict[int, KeyTable]) -> KatzStatistics:
    docs = corpus.chunks.selectExpr("inline(arrays_zip(docs, n_words))").filter(
        "docs.is_training"
    )
    n_docs, n_tokens = docs.selectExpr(
        "count(*)", "coalesce(sum(n_words + 1), 0)"
    ).first()
    max_bin = MAX_DISCOUNTED_COUNT + 2
    # Exclude START: it is counted as a context at every order, but is never predicted.
    start_histogram = np.bincount([min(n_docs, max_bin)], minlength=max_bin + 1) * (
        n_docs > 0
    )
    histograms = {
        order: table.histogram(max_bin) - start_histogram
        for order, table in counts.items()
    }
    discounts = {
        order: good_turing_discounts(histogram)
        for order, histogram in histograms.items()
    }
    total_discount = histograms[1] @ discounts[1].take(
        np.arange(max_bin + 1), mode="clip"
    )
    unknown_probability = total_discount / n_tokens if n_tokens else 1.0
    return KatzStatistics(
        n_tokens, int(histograms[1].sum()), unknown_probability, discounts
    )


def _count_ngrams(order: int, chunk: Chunk) -> Columns:
    is_training = chunk.docs.field("is_training").to_numpy(zero_copy_only=False)
    return np.unique(
        chunk.ngrams(order)[chunk.per_token(is_training)], return_counts=True
    )


def _distinct_ngrams(order: int, chunk: Chunk) -> np.ndarray:
    keys = np.sort(chunk.vocabulary if order == 1 else chunk.ngrams(order))
    return keys[is_run_start(keys)]


def _get_ngram_counts(chunk: Chunk, order: int) -> tuple[Answers, np.ndarray]:
    """Return the distinct n-grams' counts and the index of the n-gram ending at each token."""
    ngrams = Answers.of(chunk, f"counts_{order}")
    if order == 1:
        return ngrams, distinct(chunk.vocabulary)[1].take(chunk.codes)
    return ngrams, distinct(chunk.ngrams(order))[1]


def _context_sums(statistics: KatzStatistics, order: int, chunk: Chunk) -> Columns:
    """Compute the chunk's four partial sums for each context of ``order`` tokens.

    These are the context's count, its continuations' discounts, those continuations' discounted
    counts under the lower-order context, and the lower-order context's count. Each context and
    each continuation is emitted by exactly one of the chunks that contain it.
    """
    positions, counts = _owned_ngrams(*_get_ngram_counts(chunk, order + 1))
    is_continuation = ~np.isin(positions, chunk.starts, kind="table")
    positions = positions[is_continuation]
    counts = counts[is_continuation]

    ngrams, ngram_idx = _get_ngram_counts(chunk, order)
    context_idx = ngram_idx[positions - 1]
    lower_order_counts = ngrams.value[ngram_idx[positions]]
    discounted_counts = lower_order_counts - statistics.discount(
        order, lower_order_counts
    )
    discount_sums = np.bincount(
        context_idx, statistics.discount(order + 1, counts), len(ngrams.value)
    )
    lower_order_sums = np.bincount(context_idx, discounted_counts, len(ngrams.value))

    lower_order_total = ngrams.is_first * statistics.n_tokens
    if order > 1:
        lower_order_ngrams, lower_order_idx = _get_ngram_counts(chunk, order - 1)
        positions, _ = _owned_ngrams(ngrams, ngram_idx)
        lower_order_total[ngrams.is_first] = lower_order_ngrams.value[
            lower_order_idx[positions]
        ]
    output_idx = np.flatnonzero(ngrams.is_first | (discount_sums > 0))
    total = ngrams.value[output_idx] * ngrams.is_first[output_idx]
    sums = (
        column[output_idx].astype(float) for column in (discount_sums, lower_order_sums)
    )
    return ngrams.entry[output_idx], total, *sums, lower_order_total[output_idx]


def _owned_ngrams(
    ngrams: Answers, ngram_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one end position and the count of each n-gram this chunk owns (``is_first``)."""
    positions = np.empty(len(ngrams.value), np.int32)
    positions[ngram_idx] = np.arange(len(ngram_idx), dtype=np.int32)
    return positions[ngrams.is_first], ngrams.value[ngrams.is_first]


def _backoff_weights(contexts, total, freed, covered, shorter_total) -> Columns:
    """Divide each context's leftover probability mass by its unseen words' lower-order mass."""
    unseen_mass = np.maximum(shorter_total - covered, MIN_DISCOUNT)
    return contexts, (freed / total * shorter_total / unseen_mass).astype(np.float32)


def _find_backoffs(
    counts: np.ndarray, contexts: Answers, context_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the tokens whose n-gram is unseen but whose context is known.

    Returns their positions, the distinct context entries and each token's index into those entries.
    """
    positions = np.flatnonzero(counts == 0)
    positions = positions[contexts.value[context_idx[positions - 1]] > 0]
    return positions, *distinct(contexts.entry[context_idx[positions - 1]])


def _backoff_contexts(order: int, chunk: Chunk) -> np.ndarray:
    ngrams, ngram_idx = _get_ngram_counts(chunk, order + 1)
    return _find_backoffs(ngrams.value[ngram_idx], *_get_ngram_counts(chunk, order))[1]


def _score_chunk(statistics: KatzStatistics, chunk: Chunk) -> Iterator[pa.RecordBatch]:
    unigrams, unigram_idx = _get_ngram_counts(chunk, 1)

    def compute_probabilities(order: int) -> tuple[np.ndarray, Answers, np.ndarray]:
        """Return each token's probability given ``order - 1`` tokens, and that order's counts."""
        if order == 1:
            discounted_counts = unigrams.value - statistics.discount(1, unigrams.value)
            seen_probs = discounted_counts / max(statistics.n_tokens, 1)
            word_probs = np.where(
                unigrams.value > 0, seen_probs, statistics.unknown_probability
            )
            return word_probs[unigram_idx], unigrams, unigram_idx

        probs, contexts, context_idx = compute_probabilities(order - 1)
        ngrams, ngram_idx = _get_ngram_counts(chunk, order)
        counts = ngrams.value[ngram_idx]
        backoff_positions, _, weight_idx = _find_backoffs(counts, contexts, context_idx)
        probs[backoff_positions] *= Answers.of(chunk, f"weights_{order - 1}").value[
            weight_idx
        ]
        context_counts = np.roll(contexts.value[context_idx], 1)
        discounted_counts = counts - statistics.discount(order, counts)
        np.divide(
            discounted_counts,
            context_counts,
            out=probs,
            where=(counts > 0) & (context_counts > 0),
        )
        return probs, ngrams, ngram_idx

    token_probs, *_ = compute_probabilities(max(statistics.discounts))
    token_probs[chunk.starts] = 1
    add_one_probs = (unigrams.value + 1) / (
        statistics.n_tokens + statistics.n_distinct + 1
    )
    yield pa.record_batch(
        {
            "doc_id": chunk.docs.field("doc_id"),
            "is_training": chunk.docs.field("is_training"),
            "n_tokens": chunk.n_words + 1,
            "n_known": chunk.per_doc(np.sign(unigrams.value)[unigram_idx]),
            "unigram_score": chunk.per_doc(np.log10(add_one_probs)[unigram_idx]),
            "score": chunk.per_doc(np.log10(token_probs)),
        }
    )
