"""Test iterative operators against sequential reference implementations, and orphan matchers on synthetic data."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, to_multiset, feed, run_sql, trade
from tieout.operators import assignment, matching, one_to_one
from tieout.operators.assignment import greedy_matching, find_mutual_best_groups
from tieout.operators.frames import literal_table
from tieout.operators.graph import connected_components, resolve_link_chains
from tieout.operators.netting import netted_groups
from tieout.queries import matching_sql
from tieout.queries.matching import match_orphans_one_to_one
from tieout.queries.tables import SPEC


def greedy_match(ranked_candidates):
    matched_a, matched_b, matches = set(), set(), []
    for candidate in ranked_candidates:
        if candidate[0] not in matched_a and candidate[1] not in matched_b:
            matched_a.add(candidate[0])
            matched_b.add(candidate[1])
            matches.append(candidate)
    return matches


def test_resolve_link_chains_finds_terminal_nodes_and_detects_cycles(spark):
    rng = random.Random(1)
    links = {node: rng.randrange(230) for node in range(200)} | dict(
        pairwise(range(1_000, 1_700))
    )
    links |= {-1: -1, -2: -3, -3: -2} | dict(pairwise([*range(2_000, 2_090), 2_050]))

    def resolve_chain(node):
        for hops in range(len(links) + 1):
            if node not in links:
                return node, hops
            node = links[node]
        return None, None

    resolved_df = resolve_link_chains(
        literal_table(spark, links.items(), "node bigint, target bigint")
    )
    assert_same_rows(resolved_df, [(node, *resolve_chain(node)) for node in links])


def test_connected_components_of_paths_stars_and_isolated_edges(spark):
    path = list(range(300))
    star = list(range(1_000, 1_200))
    edges = [
        *pairwise(path),
        *[(leaf, star[0]) for leaf in star[1:]],
        (-1, -2),
        (-2, -1),
        (5_000, 5_000),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        literal_table(spark, edges, "u bigint, v bigint")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        path,
        star,
        [5_000],
    ]


@pytest.mark.parametrize(
    ("chain_length", "task_limit"), [(400, 10_000), (400, 398), (9, 3)]
)
def test_greedy_matching_resolves_chained_conflicts(spark, chain_length, task_limit):
    rng = random.Random(2)
    chain = [
        (f"a{(step + 1) // 2}", f"b{step // 2}", step) for step in range(chain_length)
    ]
    cost_by_pair = {
        (str(rng.randrange(5)), str(rng.randrange(5))): rng.randrange(2)
        for _ in range(chain_length // 2)
    }
    candidates = chain + [(*pair, cost) for pair, cost in cost_by_pair.items()]
    candidates_df = literal_table(
        spark, candidates, "id_a string, id_b string, cost int"
    )
    expected = greedy_match(
        sorted(candidates, key=lambda candidate: (candidate[2], candidate))
    )
    assert_same_rows(
        greedy_matching(candidates_df, ["cost", "id_a", "id_b"], task_limit), expected
    )


def test_greedy_matching_handles_component_exceeding_task_limit(spark):
    all_pairs_df = spark.range(100 * 100).selectExpr(
        "string(id DIV 100) AS id_a", "string(id % 100) AS id_b"
    )
    matches_df = greedy_matching(all_pairs_df, ["id_a", "id_b"], task_limit=4_000)
    assert_same_rows(matches_df, [(str(i), str(i)) for i in range(100)])


def test_independent_chains_are_matched_in_parallel(spark, monkeypatch):
    component_counts = []
    original_walk_groups = assignment._walk_groups

    def spy_walk_groups(grouped_df, rank):
        component_counts.append(grouped_df.select("component").distinct().count())
        return original_walk_groups(grouped_df, rank)

    monkeypatch.setattr(assignment, "_walk_groups", spy_walk_groups)
    steps_df = spark.range(1_000 * 18).selectExpr(
        "id DIV 18 AS chain", "id % 18 AS cost"
    )
    id_exprs = [
        "concat(chain, '/', (cost + 1) DIV 2) AS id_a",
        "concat(chain, '/', cost DIV 2) AS id_b",
    ]
    chains_df = steps_df.selectExpr(*id_exprs, "cost")
    assert_same_rows(
        greedy_matching(chains_df, ["cost", "id_a", "id_b"]),
        chains_df.filter("cost % 2 = 0"),
    )
    assert component_counts == [1_000]


def test_mutual_best_groups_require_complete_and_exclusive_best_matches(spark):
    biclique = [(a, b, 0) for a in "pq" for b in "pqr"] + [("p", "s", 1)]
    path = [("t", "t", 0), ("u", "t", 0), ("u", "u", 0)]
    non_mutual = [("v", "v", 1), ("w", "v", 1), ("w", "w", 0)]
    candidates_df = literal_table(
        spark, biclique + path + non_mutual, "id_a string, id_b string, cost int"
    )
    groups_df = find_mutual_best_groups(candidates_df, ["cost"])
    members_df = groups_df.groupBy("crowd").agg(
        F.expr("array_join(sort_array(collect_list(concat(side, id))), ' ')")
    )
    assert_same_rows(members_df.drop("crowd"), [("ap aq bp bq br",), ("aw bw",)])


def expected_greedy_result(candidates, orphans):
    matches = greedy_match(
        sorted(
            candidates, key=lambda row: (row[2] != "MATCHED", row[3], row[0], row[1])
        )
    )
    matched_keys = {("a", row[0]) for row in matches} | {
        ("b", row[1]) for row in matches
    }
    unmatched = [
        (
            (raw_id, None, "UNMATCHED", None)
            if side == "a"
            else (None, raw_id, "UNMATCHED", None)
        )
        for side, raw_id in set(orphans) - matched_keys
    ]
    return matches + unmatched


@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_one_to_one_matching_equals_sequential_greedy_matching(
    spark, data_dirs, tables
):
    _, candidates = run_sql(data_dirs[tables], matching_sql.ORPHAN_MATCH_CANDIDATES)
    _, orphans = run_sql(data_dirs[tables], matching_sql.VALID_ORPHANS)
    assert_same_rows(
        match_orphans_one_to_one(spark, data_dirs[tables]),
        expected_greedy_result(candidates, orphans),
    )


def make_trade_at_offset(raw_id, offset_seconds, amount, **overrides):
    """Build a trade timestamped `offset_seconds` after a time bucket boundary."""
    return trade(
        raw_id,
        date=str(datetime(2024, 7, 2) + timedelta(seconds=offset_seconds)),
        amount=amount,
        **overrides,
    )


def make_orphans_df(spark, rows_a, rows_b):
    return matching.find_valid_orphans(feed(spark, *rows_a), feed(spark, *rows_b), SPEC)


@pytest.mark.parametrize(
    ("times_a", "times_b", "amounts"),
    [
        (range(3_000_000), range(3_000_000), ["5.00"]),
        ([0], [0], ["5.00"]),
        ([0, 0, 90_000], [18_000], ["5.00"]),
        (range(0, 60, 10), range(0, 60, 10), ["5.00", "5.01"]),
    ],
)
def test_similar_trades_are_matched_without_generating_all_pairs(
    spark, monkeypatch, times_a, times_b, amounts
):
    rng, size = random.Random(3), 150
    ids_a = list(map(str, range(1, size + 1)))
    ids_b = list(map(str, range(size + 1, 2 * size + 2)))
    offsets = {
        key: rng.choice(times)
        for ids, times in ((ids_a, times_a), (ids_b, times_b))
        for key in ids
    }
    gaps = {(a, b): abs(offsets[a] - offsets[b]) for a in ids_a for b in ids_b}
    candidates = [
        (*ids, "DATE_BREAK" if gap > 60 else "MATCHED", gap)
        for ids, gap in gaps.items()
    ]
    candidate_counts = []

    def spy_greedy_matching(candidates_df, rank):
        candidate_counts.append(candidates_df.count())
        return greedy_matching(candidates_df, rank)

    monkeypatch.setattr(one_to_one, "greedy_matching", spy_greedy_matching)
    sides = [
        [make_trade_at_offset(key, offsets[key], rng.choice(amounts)) for key in ids]
        for ids in (ids_a, ids_b)
    ]
    orphans_df = make_orphans_df(spark, *sides)
    expected = expected_greedy_result(
        candidates, [("a", key) for key in ids_a] + [("b", key) for key in ids_b]
    )
    assert_same_rows(one_to_one.match_one_to_one(orphans_df, SPEC), expected)
    assert sum(candidate_counts) < len(candidates) / 10


def test_bucket_counting_limits_rows_per_partition(spark, monkeypatch):
    size, orphans_per_task = 400, 50
    sides = [
        [make_trade_at_offset(start_id + i, 0, f"{i}.00") for i in range(size)]
        for start_id in (1_000, 2_000)
    ]
    orphans_df = make_orphans_df(spark, *sides).coalesce(1)
    original_group_by = type(orphans_df).groupBy
    max_rows = {}

    def spy_group_by(df, *keys):
        for bucket_col in {"time_cell", "key_hash"} & set(df.columns):
            max_rows[bucket_col] = max(
                to_multiset(df.select(F.spark_partition_id())).values()
            )
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(orphans_df), "groupBy", spy_group_by)
    monkeypatch.setattr(one_to_one, "ORPHANS_PER_TASK", orphans_per_task)
    expected = [(str(1_000 + i), str(2_000 + i), "MATCHED", 0) for i in range(size)]
    assert_same_rows(one_to_one.match_one_to_one(orphans_df, SPEC), expected)
    assert (
        max_rows["time_cell"] <= 8 * orphans_per_task
        and max_rows["key_hash"] <= 20 * orphans_per_task
    )


def test_split_trade_includes_all_parts_within_15_minutes(spark):
    parents = [
        make_trade_at_offset(1, 0, "10.00"),
        make_trade_at_offset(2, 0, "10.00", card_id="21"),
    ]
    parts = [
        make_trade_at_offset(11, -900, "4.00"),
        make_trade_at_offset(102, 900, "6.01"),
        make_trade_at_offset(13, 901, "1.00"),
    ]
    parts_exceeding_total = [
        make_trade_at_offset(20 + i, 0, "5.00", card_id="21") for i in range(3)
    ]
    splits_df = matching.split_trades(
        make_orphans_df(spark, parents, parts + parts_exceeding_total), SPEC
    )
    assert_same_rows(
        splits_df, [("a", "1", Decimal("10.00"), 2, Decimal("10.01"), ["102", "11"])]
    )


def test_netting_requires_different_trades_with_equal_totals(spark):
    amounts = {
        "1": ("10", "10", "6", "14"),
        "2": ("10", "10", "10.01", "9.99"),
        "3": ("10", "10", "6", "15"),
    }
    rows = [
        make_trade_at_offset(f"{card}{i}", 60 * i - 90, amount, card_id=card)
        for card in amounts
        for i, amount in enumerate(amounts[card])
    ]
    netted_df = netted_groups(
        make_orphans_df(spark, rows[0::4] + rows[1::4], rows[2::4] + rows[3::4]), SPEC
    )
    assert_same_rows(
        netted_df.select("group_id", "raw_id", "total_b"),
        [(10, f"1{i}", Decimal(20)) for i in range(4)],
    )


def test_relaxed_netting_rules_allow_merchant_mismatch_or_clock_skew(spark):
    cases = {"1": (0, "30"), "2": (0, "31"), "3": (14_400, "30"), "4": (14_400, "31")}
    rows_a = [
        make_trade_at_offset(f"{card}{i}", i, "10", card_id=card)
        for card in cases
        for i in (0, 1)
    ]
    rows_b = [make_trade_at_offset(f"{card}2", 0, "6", card_id=card) for card in cases]
    rows_b += [
        make_trade_at_offset(
            f"{card}3", offset, "14", card_id=card, merchant_id=merchant
        )
        for card, (offset, merchant) in cases.items()
    ]
    counts_df = (
        netted_groups(make_orphans_df(spark, rows_a, rows_b), SPEC)
        .groupBy("group_id", "rule")
        .count()
    )
    assert_same_rows(
        counts_df, [(10, "SAME_VISIT", 4), (20, "SAME_CARD", 4), (30, "SAME_DAY", 4)]
    )


def test_each_id_typo_is_classified_once(spark):
    typo_by_id = {
        "112233": "INSERTED",
        "1123": "DROPPED",
        "11923": "REPLACED",
        "+012123": "SWAPPED",
        "31221": None,
        "12231": None,
    }
    matches_df = matching.mistyped_ids(
        make_orphans_df(spark, [trade("11223")], map(trade, typo_by_id)), SPEC
    )
    assert_same_rows(
        matches_df,
        [("11223", id_b, typo, "MATCHED") for id_b, typo in typo_by_id.items() if typo],
    )
