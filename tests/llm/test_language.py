from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barsignals.llm import queries
from barsignals.llm.language import (
    LanguageProfiles,
    fit_profiles,
    identify_languages,
    filter_by_language_score,
)
from barsignals.llm.tables import read_documents
from barsignals.llm.viterbi import decode_spans
from tests.llm.corpora import documents, make_edge_case_rows

# Synthetic test sentences.
SAMPLE_SENTENCES = {
    "en": "the weather was fine and they walked through the old town with their children",
    "de": "das wetter war schön und sie gingen mit ihren kindern durch die alte stadt",
    "ru": "погода была хорошая и они гуляли по старому городу со своими детьми",
    "hi": "मौसम अच्छा था और वे अपने बच्चों के साथ पुराने शहर में घूमे",
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(i, text, lang) for i, (lang, text) in enumerate(SAMPLE_SENTENCES.items())]
    return fit_profiles(
        documents(spark, [*rows, (7, "no label", None), (8, None, "fr")])
    )


def labels(spark, profiles, *texts):
    labelled_df = identify_languages(documents(spark, list(enumerate(texts))), profiles)
    return labelled_df.orderBy("doc_id").collect()


@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=4), st.integers(0, 6), st.randoms()
)
def test_viterbi_finds_optimal_path_for_each_sequence(lengths, penalty, rng):
    scores = np.array(
        [[-rng.randrange(7) for _ in range(sum(lengths))] for _ in range(3)], float
    )
    starts, span_labels = decode_spans(scores, np.array(lengths), penalty)
    decoded = np.repeat(span_labels, np.diff([*starts, sum(lengths)]))

    def score_path(path, idx):
        return scores[path, idx].sum() - penalty * np.count_nonzero(np.diff(path))

    for idx in np.split(np.arange(sum(lengths)), np.cumsum(lengths)[:-1]):
        paths = product(range(3), repeat=len(idx))
        assert score_path(decoded[idx], idx) == max(
            score_path(list(path), idx) for path in paths
        )


def test_fit_ignores_rows_with_null_text_or_label(profiles):
    assert profiles.languages == sorted(SAMPLE_SENTENCES)


def test_multilingual_text_is_segmented_into_spans(spark, profiles):
    text = f"😀 {SAMPLE_SENTENCES['en'].upper()}. {SAMPLE_SENTENCES['de']}! {SAMPLE_SENTENCES['hi']} {SAMPLE_SENTENCES['en']}"
    (row,) = labels(spark, profiles, text)
    spans = [(span.lang, text[span.start : span.stop].lower()) for span in row.spans]
    assert spans == [
        (lang, SAMPLE_SENTENCES[lang]) for lang in ("en", "de", "hi", "en")
    ]
    assert row.lang_pred == "en" and 0.5 < row.score < 0.6


def test_single_foreign_word_starts_new_span_only_if_script_differs(spark, profiles):
    template = f"{SAMPLE_SENTENCES['en']} %s {SAMPLE_SENTENCES['en']}"
    same_script, other_script = labels(
        spark, profiles, template % "schön", template % "погода"
    )
    assert [span.lang for span in same_script.spans] == ["en"]
    assert [span.lang for span in other_script.spans] == ["en", "ru", "en"]


def test_prediction_uses_full_text(spark, profiles):
    (row,) = labels(
        spark,
        profiles,
        f"{SAMPLE_SENTENCES['en']} " * 1000 + f"{SAMPLE_SENTENCES['de']} " * 2000,
    )
    assert row.lang_pred == "de"


def test_texts_without_letters_or_in_an_unknown_script(spark, profiles):
    *no_letter_rows, greek_row = labels(
        spark, profiles, None, "", "12 + 3 \u0301", "καλός καιρός"
    )
    assert [(row.lang_pred, row.score, row.spans) for row in no_letter_rows] == [
        ("und", 0, [])
    ] * 3
    assert (greek_row.lang_pred, greek_row.score) == ("de", 0.25)


def test_edge_case_rows_and_empty_tables(spark, profiles):
    docs = documents(spark, make_edge_case_rows())
    empty_docs = documents(spark, [])
    assert len(identify_languages(docs, profiles).collect()) == len(
        make_edge_case_rows()
    )
    assert identify_languages(empty_docs, profiles).collect() == []
    untrained_predictions = identify_languages(docs, fit_profiles(empty_docs))
    assert {row.lang_pred for row in untrained_predictions.collect()} == {"und"}


def test_filter_returns_high_confidence_rows_unchanged(spark, profiles):
    docs = documents(
        spark,
        [
            (1, SAMPLE_SENTENCES["de"]),
            (2, " ".join(SAMPLE_SENTENCES.values())),
            (3, "42"),
            (4, None),
        ],
    )
    assert (
        filter_by_language_score(docs, profiles).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_held_out_accuracy(standard, sample_tables):
    labels_df = read_documents(standard, sample_tables).select("doc_id", "lang")
    held_out = (
        queries.languages(standard, sample_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    rows = held_out.collect()
    assert len(rows) > 200 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98


def test_save_load_round_trip_preserves_predictions(spark, profiles, tmp_path):
    texts = [
        *SAMPLE_SENTENCES.values(),
        f"{SAMPLE_SENTENCES['de']} {SAMPLE_SENTENCES['ru']}",
        None,
    ]
    for name, fitted in {
        "four": profiles,
        "none": fit_profiles(documents(spark, [])),
    }.items():
        fitted.save(spark, f"{tmp_path}/{name}")
        loaded = LanguageProfiles.load(spark, f"{tmp_path}/{name}")
        assert labels(spark, loaded, *texts) == labels(spark, fitted, *texts)
