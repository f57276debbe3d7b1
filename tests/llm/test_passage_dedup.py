"""Test passage deduplication within and across shards against brute-force window counts."""

import random

import pytest

from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    run_concurrently,
    with_conflicting_columns,
)
from tieout.llm.passage_dedup import find_repeated_passages, remove_repeated_passages
from tieout.session import temporary_settings


def test_removes_only_bytes_covered_by_repeated_windows(spark):
    expected_by_text = {
        "1abcd2": b"12",
        "3abcd4bcd": b"34bcd",
        "5wxyz6wxyz": b"56",
        "ooooo": b"",
        "pppp": b"pppp",
        "7mn": b"7mn",
        "qr8mnqr": b"qr8mnqr",
        "stuä": b"\xa4",
        "stuö": b"\xb6",
        "abcdwxyz9": b"9",
        "efwxyzgh efgh": b"efgh efgh",
    }
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, list(expected_by_text))),
        length=4,
    )
    rows = deduplicated_df.select("text", "kept", "spans", "offset").collect()
    assert {row.text: row.kept for row in rows} == expected_by_text
    assert [(row.spans, row.offset) for row in rows if row.text == "abcdwxyz9"] == [
        ([(0, 8)], "mine")
    ]


def test_results_do_not_depend_on_shards_batches_or_salts(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 12)
    short_passage = generate_text(rng, 40)[:29]
    long_text = generate_text(rng, 900)
    infixes = rng.choices([passage, short_passage, ""], k=300)
    texts = [
        generate_text(rng, rng.randint(0, 20)) + infix + generate_text(rng, 9)
        for infix in infixes
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        long_text[700:1_900],
        generate_text(rng, 300) * 2,
        "ab" * 20,
        "x" * 30,
        *texts[:5],
    ]
    texts += [
        "".join(rng.choices("\x00a", [9, 1], k=rng.randrange(200))) for _ in range(40)
    ]
    docs = make_documents_df(
        spark, [(i % 250 or None, text) for i, text in enumerate(texts)]
    ).repartition(5)

    def make_spans_job(**limits):
        return (
            lambda: find_repeated_passages(docs, 30, **limits)
            .select("text", "spans")
            .collect()
        )

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        results = run_concurrently(
            make_spans_job(),
            make_spans_job(shard_bytes=400),
            make_spans_job(shard_bytes=60, stretches_per_merge=3),
        )
    for rows in results:
        assert_same_rows(rows, zip(texts, brute_force.find_repeated_spans(texts, 30)))


def test_rejects_window_too_large_for_shard(spark):
    with pytest.raises(ValueError, match="shard"):
        find_repeated_passages(
            make_documents_df(spark, []), length=200, shard_bytes=300
        )
