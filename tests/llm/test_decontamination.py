"""Tests for benchmark contamination detection on handcrafted texts."""

import random

import pytest

from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns
from tieout.llm.decontamination import drop_contaminated, find_contamination
from tieout.operators.frames import literal_table

QUESTION = " ".join(f"q{i}" for i in range(15))


def make_benchmark_df(spark, *items):
    return literal_table(spark, items, "item_id long, text string")


def test_span_offsets_refer_to_original_text(spark):
    schema = "item_id long, question string, answer string"
    benchmark_df = literal_table(
        spark, [(10, QUESTION, "Größe 42"), (9, None, "42")], schema
    )
    quote = QUESTION.upper().replace(" ", " -\n")
    text = f"Üb😀er: «x» {quote}; the GRößE...42! 142 q0 q1"
    result = find_contamination(
        make_documents_df(spark, [text]), benchmark_df, fields=["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        quote,
        "GRößE...42",
    ]
    assert [span[:2] for span in result.spans] == [(2, 17), (18, 20)]
    assert (result.n_words, result.n_hit, result.item_ids) == (23, 17, ["10", "9"])


def test_matches_only_full_ngrams_on_word_boundaries(spark):
    words = QUESTION.split()
    texts = [
        " ".join(words[:12]),
        " ".join(words[1:14]),
        "x" + " ".join(words[:13]),
        " ".join(words[:13] * 2),
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, (1, QUESTION))
    )
    assert_same_rows(result_df.select("doc_id", "n_hit"), enumerate([0, 13, 0, 26]))


@pytest.mark.parametrize("window", [1, 5, 7, 13])
def test_matches_brute_force_on_two_word_vocabulary_with_repeated_seeds(spark, window):
    rng = random.Random(window)

    def make_text(length):
        return " ".join(rng.choices(["ja", "nö"], k=length))

    items = [
        (item_id, make_text(length))
        for item_id, length in enumerate([9, 12, 13, 14, 21, 22, 23, 31, 40])
    ]
    longest_item = items[-1][1].split()
    texts = [make_text(length) for length in range(80)] + [
        " ".join(longest_item[start:][:window]) for start in range(40)
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, *items), window=window
    )
    expected = [
        (doc_id, *brute_force.find_benchmark_overlap(text, items, window))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(result_df.select("doc_id", "n_hit", "item_ids"), expected)


def test_large_benchmark_with_common_prefix_needs_no_shuffle(spark):
    rng = random.Random(0)
    items = [
        (item_id, f"which of the following is {generate_text(rng, 150)}")
        for item_id in range(2_000)
    ]
    docs = make_documents_df(spark, [items[1_234][1], "which of the following is " * 9])
    result_df = find_contamination(
        docs, spark.createDataFrame(items, "item_id long, text string")
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert_same_rows(
        result_df.select("doc_id", "n_hit", "item_ids"),
        [(0, 155, ["1234"]), (1, 0, [])],
    )


def test_drops_documents_at_five_percent_overlap(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["leak" + " word" * 19, "leak" + " word" * 20, None])
    )
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(make_benchmark_df(spark, (1, "Leak!")))
    )
    assert clean_df.orderBy("doc_id").collect() == docs.collect()[1:]


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        with_conflicting_columns(make_documents_df(spark, [QUESTION])),
        make_benchmark_df(spark),
    ).first()
    assert (
        result.n_words,
        result.n_hit,
        result.spans,
        result.contaminated,
        result.digest,
    ) == (15, 0, [], False, "mine")


def test_sharding_benchmark_across_automata_preserves_results(spark, corpus_dir):
    docs, benchmark_df = (
        spark.read.parquet(f"{corpus_dir('odd')}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    unsharded_df, sharded_df = (
        find_contamination(
            with_conflicting_columns(docs), benchmark_df, **options
        ).select("doc_id", "n_hit", "item_ids", "spans")
        for options in ({}, {"max_automaton_bytes": 8_000})
    )
    assert_same_rows(sharded_df, unsharded_df)
    assert unsharded_df.filter("size(item_ids) = 2").count() > 0
