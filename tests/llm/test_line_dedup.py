"""Tests for the perfect hash and for line deduplication with both index lookup strategies."""

import numpy as np
import pytest

from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import make_documents_df, with_conflicting_columns
from tieout.llm import line_dedup
from tieout.llm.line_dedup import build_line_index, drop_repeated_lines
from tieout.llm.perfect_hash import PerfectHash

FOOTER = "all rights are reserved"
LOOKUP_STRATEGY_OPTIONS = [{}, {"max_broadcast_bytes": -1}]


@pytest.mark.parametrize("size", [1, 2, 63, 64, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 5
    perfect_hash = PerfectHash(PerfectHash.over(keys).levels)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert perfect_hash.slots(keys + 1).max() < size
    assert 8 * sum(map(len, perfect_hash.levels)) < 4 * size + 500


@pytest.mark.parametrize("route", LOOKUP_STRATEGY_OPTIONS)
def test_line_in_three_or_more_documents_is_kept_only_in_last(spark, route):
    two_doc_line = "this line is in two documents"
    short_line = "é" * 19
    min_length_line = "é" * 20
    cases = [
        (None, f"{FOOTER}\n{min_length_line}", "", [0, 1]),
        (
            1,
            f"a\n {FOOTER.upper()}\r\n\n{FOOTER}\n{short_line}\n{two_doc_line}\n",
            f"a\n\n{short_line}\n{two_doc_line}\n",
            [1, 3],
        ),
        (
            2,
            f"{two_doc_line}\n{short_line}\n{min_length_line}\n{min_length_line.upper()}",
            f"{two_doc_line}\n{short_line}\n{min_length_line.upper()}",
            [2],
        ),
        (2, two_doc_line, two_doc_line, []),
        (
            3,
            f"{FOOTER}\n{FOOTER}\n{short_line}\n{min_length_line}",
            f"{FOOTER}\n{FOOTER}\n{short_line}\n{min_length_line}",
            [],
        ),
        (4, None, None, []),
    ]
    deduped_df = drop_repeated_lines(
        with_conflicting_columns(
            make_documents_df(spark, [case[:2] for case in cases])
        ),
        **route,
    )
    expected = [
        (doc_id, expected_text, dropped, len(dropped), "mine")
        for doc_id, _, expected_text, dropped in cases
    ]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "dropped_lines", "n_dropped", "holder"),
        expected,
    )


@pytest.mark.parametrize("route", LOOKUP_STRATEGY_OPTIONS)
def test_sharded_index_handles_line_present_in_every_document(
    spark, monkeypatch, route
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_GROUP", 100)
    unique_line = "a line of document {:05} alone"
    shared_line = "a line of the three around {:05}"
    docs = make_documents_df(
        spark,
        [
            f"{FOOTER}\n{unique_line.format(n)}\n{shared_line.format(n // 3)}"
            for n in range(900)
        ],
    )
    index = build_line_index(docs, lines_per_shard=20)
    assert (index.line_count, index.shard_count) == (301, 16)
    expected = [(n, [0] * (n < 899) + [2] * (n % 3 < 2)) for n in range(900)]
    assert_same_rows(
        drop_repeated_lines(docs, index=index, **route).select(
            "doc_id", "dropped_lines"
        ),
        expected,
    )
    higher_threshold_df = drop_repeated_lines(
        docs, min_documents=4, index=index, **route
    )
    assert_same_rows(
        higher_threshold_df.groupBy("n_dropped").count(), [(1, 899), (0, 1)]
    )


def test_broadcast_index_lookup_does_not_shuffle_documents(spark):
    plan = get_executed_plan(
        drop_repeated_lines(make_documents_df(spark, [FOOTER] * 3)).filter(
            "n_dropped > 0"
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_rejects_min_documents_of_one(spark):
    with pytest.raises(ValueError, match="min_documents"):
        drop_repeated_lines(make_documents_df(spark, []), min_documents=1)
