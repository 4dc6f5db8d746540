"""Language identification that labels the spans of mixed-language text.

A word's script narrows its candidates to the languages that use that script. Naive Bayes over
hashed character n-grams scores each candidate, and Viterbi decoding with a switch penalty turns the
scores into spans. The model has a fixed size per language, so inference needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.functions.sql import aggregate
from barsignals.llm.arrays import to_list_array, rebatch_by_size
from barsignals.llm.rows import PassthroughColumns
from barsignals.llm.scripts import SCRIPT_COUNT, Words, character_tables
from barsignals.llm.text import sanitize_utf8
from barsignals.llm.viterbi import decode_spans

UNDETERMINED = "und"

_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
# Caps the model at 128 MiB, at four bytes per feature per language.
MAX_LANGUAGES = 256
_NGRAM_ORDERS = 3
_SMOOTHING = 0.1
# A language uses a script if more than this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.05
# Maximum penalty, in nats, that a single word such as a name can contribute against a language.
_MAX_WORD_EVIDENCE = 6.0
_BATCH_BYTES = 2 << 20
_PROFILE_WIDTHS = {"log_likelihood": _NUM_FEATURES, "uses_script": SCRIPT_COUNT}

_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start: INT, stop: INT, lang: STRING>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted model parameters. Each array has one row per entry in ``languages``."""

    languages: list[str]
    log_likelihood: np.ndarray  # one column per hashed character n-gram
    uses_script: np.ndarray  # one column per script

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per language to a new folder, for later use on unlabelled corpora."""
        columns = {"lang": pa.array(self.languages, pa.string())}
        for name in _PROFILE_WIDTHS:
            matrix = getattr(self, name)
            columns[name] = to_list_array(
                matrix.ravel(), np.full(len(matrix), matrix.shape[1])
            )
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageProfiles":
        table = spark.read.parquet(path).toArrow().sort_by("lang")
        arrays = {
            name: np.asarray(table[name].combine_chunks().flatten()).reshape(-1, width)
            for name, width in _PROFILE_WIDTHS.items()
        }
        return cls(table["lang"].to_pylist(), **arrays)


def fit_profiles(
    labelled: DataFrame, docs_per_language: int = 10_000
) -> LanguageProfiles:
    """Fit language profiles on the rows where both ``text`` and ``lang`` are non-null.

    A language with more than ``docs_per_language`` rows is downsampled by text hash to about that
    many full documents. Empty input produces profiles with no languages.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("lang", "text").dropna()
    doc_counts = (
        aggregate(labelled, ["lang"], docs="count(*)")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    doc_counts = doc_counts.sort_by("lang").append_column(
        "label", pa.array(np.arange(len(doc_counts)))
    )
    sample = (
        labelled.join(F.broadcast(spark.createDataFrame(doc_counts)), "lang")
        .filter(f"pmod(xxhash64(text), docs) < {docs_per_language}")
        .selectExpr("label", f"{sanitize_utf8('text')} AS text")
    )
    broadcast_tables = spark.sparkContext.broadcast(character_tables())
    shape = (len(doc_counts), _NUM_FEATURES + SCRIPT_COUNT)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            words = Words.of(batch["text"].to_pylist(), *broadcast_tables.value)
            row_offsets = np.repeat(
                batch["label"].to_numpy()[words.text] * shape[1], words.length
            )
            script_features = _NUM_FEATURES + np.repeat(
                words.script.astype(np.int64), words.length
            )
            for features in (*_extract_ngram_features(words), script_features):
                flat_idx, counts = np.unique(
                    (row_offsets + features).astype(np.int32), return_counts=True
                )
                yield pa.record_batch({"cell": flat_idx, "n": counts})

    partial_counts = sample.mapInArrow(count_features, "cell INT, n BIGINT")
    totals = aggregate(partial_counts, ["cell"], n="sum(n)").toArrow()
    counts = np.zeros(shape, np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    ngram_counts = counts[:, :_NUM_FEATURES]
    script_counts = counts[:, _NUM_FEATURES:]
    smoothed = ngram_counts + _SMOOTHING
    # Average over orders, since each letter yields one n-gram per order. N-grams unseen in every
    # language carry no evidence, so they are zeroed below.
    log_likelihood = (
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) / _NGRAM_ORDERS
    )
    return LanguageProfiles(
        doc_counts["lang"].to_pylist(),
        log_likelihood * ngram_counts.any(axis=0),
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns based on each row's full ``text``.

    ``spans`` are half-open code point ranges, each with its language. ``lang_pred`` is the language
    whose spans contain the most letters, with ties broken alphabetically. ``score`` is its fraction
    of the letters times its posterior on those spans, so it is low for mixed-language text and for
    scripts that no language uses. Null text and text without letters get ``und``, 0 and no spans,
    as does every text if ``profiles`` has no languages. Duplicate rows get identical predictions.
    Other columns are preserved, unless they share a name with one of the three output columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (character_tables(), vars(profiles))
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        char_tables, fields = broadcast_model.value
        model = LanguageProfiles(**fields)
        batches = rebatch_by_size([pa.record_batch({"text": texts})], _BATCH_BYTES)
        return pa.concat_arrays(
            [
                _predict_languages(
                    batch["text"].to_pylist(), char_tables, model, switch_penalty
                )
                for batch in batches
            ]
        )

    passthrough = PassthroughColumns(docs)
    texts = passthrough.board(
        text=rf"IF(text RLIKE r'\p{{L}}', {sanitize_utf8('text')}, '')"
    )
    # Marked nondeterministic only so that a downstream filter does not evaluate the UDF again.
    predictions = texts.select(
        *passthrough.seats, predict.asNondeterministic()("text").alias("label")
    )
    return passthrough.alight(
        predictions,
        lang_pred="label.lang_pred",
        score="label.score",
        spans="label.spans",
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose identified language scores at least ``min_score``."""
    passthrough = PassthroughColumns(docs)
    predictions = identify_languages(passthrough.board(text="text"), profiles)
    return passthrough.alight(
        predictions.filter(f"size(spans) > 0 AND score >= {min_score}")
    )


def _extract_ngram_features(words: Words) -> list[np.ndarray]:
    """Hash three features per letter: its unigram, forward bigram and centred trigram."""
    prev_chars = words.characters[:-2]
    chars = words.characters[1:-1]
    next_chars = words.characters[2:]
    in_word = chars != 0
    features, hashes = [], np.uint32(1)
    for code_points in (chars, next_chars, prev_chars):
        hashes = (hashes + code_points[in_word]) * np.uint32(0x9E3779B1)
        features.append((hashes >> np.uint32(32 - _FEATURE_BITS)).astype(np.intp))
    return features


def _score_words(
    words: Words, profiles: LanguageProfiles, excluded: float
) -> np.ndarray:
    """Return language-by-word scores: 0 for the best language, ``excluded`` on script mismatch."""
    candidates = profiles.uses_script[:, words.script]
    features = _extract_ngram_features(words)
    word_offsets = np.cumsum(words.length) - words.length
    scores = np.full(candidates.shape, -np.inf, np.float32)
    for lang_idx in np.flatnonzero(candidates.any(axis=1)):
        letter_scores = sum(map(profiles.log_likelihood[lang_idx].take, features))
        word_scores = np.add.reduceat(letter_scores, word_offsets)
        np.copyto(scores[lang_idx], word_scores, where=candidates[lang_idx])
    scores[:, ~candidates.any(axis=0)] = 0
    relative_scores = np.maximum(scores - scores.max(axis=0), -_MAX_WORD_EVIDENCE)
    return np.where(np.isfinite(scores), relative_scores, np.float32(excluded))


def _predict_languages(
    texts: list[str],
    char_tables: tuple,
    profiles: LanguageProfiles,
    switch_penalty: float,
) -> pa.StructArray:
    words = Words.of(texts, *char_tables)
    labels = pa.array([*profiles.languages, UNDETERMINED])
    best_lang = np.full(len(texts), len(labels) - 1)
    confidence = np.zeros(len(texts))
    first_word = last_word = span_lang = np.zeros(0, np.int64)
    if profiles.languages and len(words.text):
        # Switching language and back must cost less than one word with a script mismatch.
        scores = _score_words(
            words, profiles, excluded=-2 * (switch_penalty + _MAX_WORD_EVIDENCE)
        )
        nonempty_idx, word_counts = np.unique(words.text, return_counts=True)
        first_word, span_lang = decode_spans(scores, word_counts, switch_penalty)
        last_word = np.append(first_word[1:], len(words.text)) - 1

        text_idx = words.text[first_word]
        letter_counts, log_scores = np.zeros((2, len(texts), len(scores)))
        np.add.at(
            letter_counts,
            (text_idx, span_lang),
            np.add.reduceat(words.length, first_word),
        )
        best_lang[nonempty_idx] = letter_counts[nonempty_idx].argmax(axis=1)
        is_best_lang = span_lang == best_lang[text_idx]
        np.add.at(
            log_scores,
            text_idx[is_best_lang],
            np.add.reduceat(scores, first_word, axis=1).T[is_best_lang],
        )
        odds = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        letter_share = letter_counts[
            nonempty_idx, best_lang[nonempty_idx]
        ] / letter_counts[nonempty_idx].sum(axis=1)
        confidence[nonempty_idx] = (
            letter_share
            * odds[nonempty_idx, best_lang[nonempty_idx]]
            / odds[nonempty_idx].sum(axis=1)
        )

    start = words.start[first_word]
    stop = words.start[last_word] + words.length[last_word]
    spans = pa.StructArray.from_arrays(
        [start.astype(np.int32), stop.astype(np.int32), labels.take(span_lang)],
        ["start", "stop", "lang"],
    )
    spans_per_text = to_list_array(
        spans, np.bincount(words.text[first_word], minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [labels.take(best_lang), confidence, spans_per_text],
        ["lang_pred", "score", "spans"],
    )
