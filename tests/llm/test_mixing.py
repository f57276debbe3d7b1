"""Test budget fitting against exhaustive search, and source mixing on hand-built datasets."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, to_multiset
from tests.llm.corpora import run_concurrently, with_conflicting_columns
from tieout.llm.knapsack import fit_budget
from tieout.llm.mixing import mix_documents, plan_mix, assign_round_robin_weights
from tieout.operators.frames import literal_table


@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 6), min_size=1, max_size=4),
    st.floats(0, 1),
)
@settings(max_examples=300, deadline=None, database=None)
def test_fit_budget_is_optimal_for_small_budgets(histogram, fraction):
    lengths, counts = map(np.array, zip(*sorted(histogram.items())))
    budget = int(fraction * (lengths @ counts))
    quotas = fit_budget(lengths, counts, budget)
    assert ((quotas >= 0) & (quotas <= counts)).all()
    choices = product(*[range(count + 1) for count in counts])
    assert abs(lengths @ quotas - budget) == min(
        abs(lengths @ choice - budget) for choice in choices
    )


def test_large_budget_is_met_exactly_with_proportional_quotas():
    lengths = np.arange(1, 20_001)
    counts = 10**11 // lengths**2
    budget = int(lengths @ counts) // 3
    quotas = fit_budget(lengths, counts, budget)
    assert lengths @ quotas == budget
    assert quotas / counts == pytest.approx(1 / 3, abs=0.03)


def test_large_document_is_selected_when_others_cannot_fill_budget():
    lengths = np.array([10, 1_000_000])
    assert fit_budget(lengths, np.array([50_000, 1]), 1_050_000).tolist() == [5_000, 1]


def make_weights_df(spark, *rows):
    return literal_table(spark, rows, "source string, weight int")


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "src10", "src2", "\uffff", "😀", None]
    docs = with_conflicting_columns(
        literal_table(spark, [(source,) for source in sources * 2], "source string")
    )
    assert_same_rows(
        assign_round_robin_weights(docs, (5, 2, 1)), zip(sources, [5.0, 2.0, 1.0] * 3)
    )


def test_targets_are_capped_redistributed_and_met_deterministically(spark):
    rows = [(n, "small", 10) for n in range(10)] + [
        (n, "large", 1 + n % 2) for n in range(100, 700)
    ]
    rows += (
        [(None, None, 5)] * 100
        + [(7, None, 5)] * 80
        + [(8, "unweighted", 100), (9, "small", None)]
    )
    docs = with_conflicting_columns(
        literal_table(spark, rows, "doc_id long, source string, size int")
    )
    weights = make_weights_df(
        spark, ("small", 6), ("large", 2), ("large", 1), (None, 1), ("absent", 50)
    )

    def make_plan_job(df, seed):
        columns = ["doc_id", "source", "size", "target", "copies"]
        return lambda: plan_mix(df, weights, seed=seed).select(columns).collect()

    baseline, repartitioned, reseeded = run_concurrently(
        make_plan_job(docs, 0),
        make_plan_job(docs.repartition(7), 0),
        make_plan_job(docs, 1),
    )
    assert to_multiset(baseline) == to_multiset(repartitioned) != to_multiset(reseeded)
    assert_same_rows([row[:3] for row in baseline], rows)
    for source, target in {
        "small": 200,
        "large": 1_350,
        None: 450,
        "unweighted": 0,
    }.items():
        for plan in (baseline, reseeded):
            source_rows = [row for row in plan if row.source == source]
            assert {row.target for row in source_rows} == {target}
            assert sum((row.size or 0) * row.copies for row in source_rows) == target


def test_mix_emits_one_row_per_document_copy(spark):
    rows = [(1, "a", "two words"), (2, "a", None), (3, "b", "one two three four")]
    docs = with_conflicting_columns(
        literal_table(spark, rows, "doc_id long, source string, text string")
    )
    mixed_df = mix_documents(
        docs, make_weights_df(spark, ("a", 1), ("b", 1)), share=4 / 3
    )
    expected = [(*rows[0], 1, "mine"), (*rows[0], 2, "mine"), (*rows[2], 1, "mine")]
    assert_same_rows(
        mixed_df.select("doc_id", "source", "text", "copy", "copies"), expected
    )
