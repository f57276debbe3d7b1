"""Tests for the word-to-character-n-gram backoff model, using a reference implementation and synthetic languages."""

import math
import random
from collections import Counter
from statistics import mean

import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tieout.llm.language import (
    UNSEEN_FREQUENCY,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tieout.operators.frames import literal_table

TRAINING_ROWS = [
    (generate_text(random.Random(seed), 12, lang), lang)
    for seed in range(10)
    for lang in SYLLABLES
]


def make_labelled_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return literal_table(spark, rows_with_ids, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(
            make_labelled_df(spark, [*TRAINING_ROWS, ("stray", None), (None, "ee")])
        )
    )


def plain_scores(text):
    def extract_features(word, level):
        ngrams = [
            f" {word} "[start : start + level] for start in range(len(word) + 3 - level)
        ]
        return [ngram for ngram in ngrams if ngram != " "] if level else [word]

    words = {
        lang: [
            word
            for text, label in TRAINING_ROWS
            if label == lang
            for word in text.split()
        ]
        for lang in SYLLABLES
    }
    counts = {
        (lang, level): Counter(
            feature for word in words[lang] for feature in extract_features(word, level)
        )
        for lang in SYLLABLES
        for level in range(6)
    }
    log_scores = dict.fromkeys(SYLLABLES, 0.0)
    for word in text.split():
        for level in (0, 5, 4, 3, 2, 1):
            if known_features := [
                f
                for f in extract_features(word, level)
                if any(f in counts[lang, level] for lang in SYLLABLES)
            ]:
                for lang in SYLLABLES:
                    freqs = counts[lang, level]
                    log_scores[lang] += mean(
                        math.log(freqs[f] / freqs.total() or UNSEEN_FREQUENCY)
                        for f in known_features
                    )
                break
    scores = {
        lang: math.exp(log_score / math.sqrt(len(text.split())))
        for lang, log_score in log_scores.items()
    }
    return max(scores, key=scores.get), max(scores.values()) / sum(scores.values())


def test_scores_match_reference_backoff(model):
    texts = ["er", "an er", "ererananerer", "zzeranzz", "xex xax", "erschth anos", "n"]
    languages, scores, _ = model.predict([text.encode() for text in texts])
    expected = list(map(plain_scores, texts))
    assert list(languages) == [lang for lang, _ in expected]
    assert list(scores) == pytest.approx([score for _, score in expected])


def test_unseen_words_are_classified_by_case_insensitive_ngrams(model):
    texts = [
        generate_text(random.Random(99), 6, lang).replace(" ", "").upper().encode()
        for lang in SYLLABLES
    ]
    assert list(model.predict(texts)[0]) == list(SYLLABLES) == list(model.languages)


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark, model
):
    result_df = identify_languages(
        with_conflicting_columns(
            make_documents_df(spark, [None, "", "1 + 2 ½ \u0301", "漢字"])
        ),
        model,
    )
    assert_same_rows(
        result_df.select("lang_pred", "score"), [("und", 0.0)] * 3 + [("aa", 0.25)]
    )


def test_filters_by_language_and_min_score(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [TRAINING_ROWS[0][0], TRAINING_ROWS[1][0], "漢字", "?"]
        )
    )
    assert filter_by_language(docs, model).collect() == docs.collect()[:3]
    assert (
        filter_by_language(docs, model, languages=["aa"], min_score=0.5).collect()
        == docs.collect()[:1]
    )


def test_model_size_is_capped_and_sampling_retains_rare_language(spark):
    majority_rows = [
        (generate_text(random.Random(seed), 30), "aa") for seed in range(300)
    ]
    capped_model = fit_language_model(
        make_labelled_df(spark, [*majority_rows, TRAINING_ROWS[3]]),
        documents_per_language=20,
        max_entries=500,
    )
    assert len(capped_model.features) == 500
    assert list(
        capped_model.predict(
            [TRAINING_ROWS[0][0].encode(), TRAINING_ROWS[7][0].encode()]
        )[0]
    ) == ["aa", "dd"]


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    empty_model = fit_language_model(make_labelled_df(spark, [("words", None)]))
    docs = make_documents_df(spark, ["words", "1"])
    assert_same_rows(
        identify_languages(docs, empty_model).select("lang_pred"), [("und",)] * 2
    )
    assert_same_rows(filter_by_language(docs, empty_model), [(0, "words")])
