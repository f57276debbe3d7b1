"""Test the five pipeline stages on synthetic documents, edge-case tables and empty tables."""

import random

from corpus_pipeline import STAGES, run
from tests.helpers import to_multiset
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    run_concurrently,
    with_conflicting_columns,
)
from tieout.llm.queries import read_table
from tieout.operators.frames import literal_table
from tieout.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    rng = random.Random(5)
    data_dir = corpus_dir("odd")
    footer = generate_text(rng, 8)
    original = generate_text(rng, 100)
    benchmark_text = (
        read_table(spark, data_dir, "benchmark").filter("item_id = 10").first().text
    )
    texts = {doc_id: generate_text(rng, 20) for doc_id in range(20)}
    texts |= {
        20: "1 2 3",
        21: original,
        22: apply_random_edits(rng, original, 2),
        23: f"{generate_text(rng, 50)} {benchmark_text}",
    }
    texts |= {
        24: f"{generate_text(rng, 400)} {benchmark_text}",
        **{doc_id: f"{texts[doc_id]}\n{footer}" for doc_id in (0, 1, 2)},
    }
    rows = [(doc_id, text, "aa", "only", len(text)) for doc_id, text in texts.items()]
    docs = input_df = with_conflicting_columns(
        literal_table(spark, rows, DOCUMENT_SCHEMA)
    )

    rows_by_stage = {}
    for name, stage in STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        rows_by_stage[name] = docs.collect()
    dropped_ids = [
        texts.keys() - {row.doc_id for row in rows} for rows in rows_by_stage.values()
    ]
    assert dropped_ids == [{20}, {20}, {20, 22}, {20, 22, 23}, {20, 22, 23}]
    assert [
        row.doc_id for row in rows_by_stage["line_dedup"] if footer in row.text
    ] == [2]
    assert all(
        row.n_chars == len(row.text) and row.score == "mine"
        for row in rows_by_stage["source_mix"]
    )
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows_by_stage[name])
        for name in ("decontamination", "source_mix")
    )
    assert abs(words_after - 1.5 * words_before) <= 10


def test_pipeline_handles_edge_case_and_empty_tables(spark, corpus_dir):
    edge_case_df, empty_df = run_concurrently(
        lambda: run(spark, corpus_dir("odd")), lambda: run(spark, corpus_dir("empty"))
    )
    assert (
        edge_case_df.columns
        == empty_df.columns
        == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    )
    assert set(to_multiset(edge_case_df.select("text", "copy")).values()) == {1}
    assert empty_df.isEmpty()
