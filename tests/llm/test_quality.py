"""Test the CRF against exhaustive enumeration of labellings, and quality scores on deliberately corrupted texts."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    article,
    make_documents_df,
    junk,
    with_conflicting_columns,
)
from tieout.llm.crf import LinearChainCRF, fit_crf
from tieout.llm.line_features import line_features
from tieout.llm.quality import fit_quality_model, score_quality
from tieout.operators.frames import literal_table


def enumerate_labellings(crf, features):
    """Return all possible labellings of one sequence and their probabilities."""
    labellings = np.array(list(product((0, 1), repeat=len(features))))
    agreements = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
    potentials = np.exp(
        labellings @ (features @ crf.weights + crf.bias) + crf.bonus * agreements
    )
    return labellings, potentials / potentials.sum()


def test_marginals_match_exhaustive_enumeration():
    crf = LinearChainCRF(np.array([1.5, -0.7]), 0.3, 1.2)
    lengths = np.array([3, 1, 7, 2])
    features = np.random.default_rng(0).standard_normal((lengths.sum(), 2))
    distributions = [
        enumerate_labellings(crf, features[start:end])
        for start, end in pairwise([0, *np.cumsum(lengths)])
    ]
    expected = np.concatenate(
        [probs @ labellings for labellings, probs in distributions]
    )
    assert crf.marginals(features, lengths) == pytest.approx(expected)


def test_fit_crf_recovers_true_parameters():
    rng = np.random.default_rng(1)
    true_crf = LinearChainCRF(np.array([1.5, -0.2]), -1.0, 1.2)
    features = rng.normal(1, [1, 3], (3_000, 4, 2))
    labels = [
        rng.choice(labellings, p=probs)
        for labellings, probs in (
            enumerate_labellings(true_crf, sequence) for sequence in features
        )
    ]
    fitted_crf = fit_crf(
        features.reshape(-1, 2), np.concatenate(labels), np.full(3_000, 4)
    )
    assert [*fitted_crf.weights, fitted_crf.bias, fitted_crf.bonus] == pytest.approx(
        [1.5, -0.2, -1.0, 1.2], abs=0.12
    )


def test_line_features_do_not_depend_on_other_texts_in_batch():
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS * 2]
    batch_features, _, line_counts = line_features(texts)
    assert np.array_equal(
        batch_features, np.concatenate([line_features([text])[0] for text in texts])
    )
    assert np.isfinite(batch_features).all() and line_counts.sum() == len(
        batch_features
    )


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, "doc_id long, quality int")
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark):
    rng = random.Random(2)
    train_df = with_conflicting_columns(
        make_documents_df(
            spark, [(article if doc_id % 2 else junk)(rng) for doc_id in range(400)]
        )
    )
    model = fit_quality_model(
        train_df,
        make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(400)]),
        max_passages=300,
    )
    clean_text = "\n".join(article(rng) for _ in range(5))
    corrupted_text = article(rng).upper().replace(" ", "!! ")
    test_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [clean_text, corrupted_text, f"{clean_text}\n{corrupted_text}", "", None],
        )
    )
    scored = score_quality(test_df, model).collect()
    assert scored[0].score > 0.95 and scored[1].score < 0.05
    assert scored[2].score == pytest.approx(
        len(clean_text) / len(clean_text + corrupted_text), abs=0.05
    )
    expected_labels = ["!!" not in line for line in scored[2].text.split("\n")]
    assert [prob > 0.5 for prob in scored[2].line_scores] == expected_labels
    assert 0 <= scored[3].score == scored[4].score <= 1


def test_scores_default_to_half_without_consistent_labels(spark):
    docs = make_documents_df(spark, ["one\ntwo", None])
    model = fit_quality_model(
        docs, make_labels_df(spark, [(0, 0), (0, 1), (1, None), (None, 1), (5, 1)])
    )
    assert [row.score for row in score_quality(docs, model).collect()] == [0.5, 0.5]
