"""Test that a hot key with a third of all rows is distributed across tasks without changing results."""

from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    to_multiset,
    get_executed_plan,
)
from tieout import reconcile
from tieout.models.linkage import linkage_candidates
from tieout.operators import skew
from tieout.operators.break_analysis import client_break_worklist
from tieout.operators.feed_quality import find_duplicate_ids
from tieout.operators.frames import union_sides
from tieout.operators.matching import match_candidates, find_valid_orphans
from tieout.operators.ordered import exact_quantiles, with_running_aggregates
from tieout.operators.renumbering import reconcile_renumbered
from tieout.operators.validation import check_keys
from tieout.queries.tables import RUN, SPEC, read_table
from tieout.session import temporary_settings
from tieout.sources.scratch import materialize
from tieout.spec import INTEGER, FieldSpec

NUM_ROWS = 60_000
HOT_ID = 7_000_000


@pytest.fixture(autouse=True)
def spread_out(spark):
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        yield


def make_range_df(spark, *exprs):
    return spark.range(NUM_ROWS, numPartitions=32).toDF("n").selectExpr(*exprs)


def make_skewed_feed(spark, hot_id_expr):
    """Build valid trades with unique IDs, except that every third row takes its ID from `hot_id_expr`."""
    field_exprs = [
        "'2024-07-01 00:00:00' AS date",
        "'1' AS client_id",
        "'2' AS card_id",
        "'$3' AS amount",
        "'4' AS merchant_id",
    ]
    return make_range_df(
        spark,
        f"IF(n % 3 = 0, {hot_id_expr}, string(n)) AS id",
        *field_exprs,
        "timestamp(0) AS received_at",
    )


def largest_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("hot", "issue"),
    [(f"'{HOT_ID}'", "DUPLICATE_ID"), ("NULL", "NULL_VALUE"), ("'0'", "OUT_OF_DOMAIN")],
)
def test_reports_all_hot_key_rows_without_partition_skew(spark, hot, issue):
    feed_df = make_skewed_feed(spark, hot)
    assert largest_partition_share(check_keys(feed_df, SPEC)) < 0.25
    counts_df = reconcile(feed_df, feed_df, SPEC).groupBy("outcome").count()
    assert dict(counts_df.collect()) == {
        issue: 2 * NUM_ROWS // 3,
        "MATCHED": 2 * NUM_ROWS // 3,
    }


def test_finds_duplicates_when_hot_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    feed_df = make_skewed_feed(spark, f"string({HOT_ID} + n % 4)")
    duplicates_df = find_duplicate_ids(
        union_sides(feed_df, feed_df.filter("false")), SPEC
    ).select("id", "copies", "versions")
    assert_same_rows(
        duplicates_df, [(HOT_ID + offset, NUM_ROWS // 12, 1) for offset in range(4)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, how):
    left_df = make_range_df(
        spark,
        "CASE n % 6 WHEN 0 THEN 0 WHEN 1 THEN 0 WHEN 2 THEN 1 WHEN 3 THEN NULL ELSE n END AS k",
        "n",
    )
    right_df = make_range_df(spark, "n DIV 2 * 4 AS k", "n AS m")
    joined_df = skew.salted_join(left_df, right_df, ["k"], how)
    assert_same_rows(joined_df, left_df.join(right_df, "k", how))


@pytest.mark.parametrize("hot", ["0L", "bigint(NULL)"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot):
    skewed_df = make_range_df(spark, f"IF(n % 3 = 0, {hot}, n) AS k", "n")
    joined_df = skew.salted_join(
        skewed_df, make_range_df(spark, "n AS k", "-n AS m"), ["k"], "left"
    )
    assert largest_partition_share(joined_df) < 0.25


def test_tiled_join_matches_standard_join(spark):
    left_df = make_range_df(spark, "IF(n % 3 = 0, 0, n DIV 2) AS k", "n").filter(
        "n < 1500"
    )
    right_df = make_range_df(
        spark, "CASE n % 3 WHEN 0 THEN 0 WHEN 1 THEN n END AS k", "n AS m"
    ).filter("n < 700")
    assert_same_rows(
        skew.tiled_join(left_df, right_df, ["k"]), left_df.join(right_df, "k")
    )


def test_candidate_pairs_for_hot_card_are_distributed_across_tasks(spark):
    rows_per_side = 1_600
    single_card_df = make_skewed_feed(spark, "string(n)")
    feed_a, feed_b = (
        materialize(
            single_card_df.filter(f"id > {start} AND id <= {start + rows_per_side}"),
            "crowd",
        )
        for start in (0, rows_per_side)
    )
    coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": "16",
    }
    with temporary_settings(spark, coalesce_conf):
        content_candidates_df = match_candidates(
            find_valid_orphans(feed_a, feed_b, SPEC), SPEC
        )
        for pairs_df in (
            content_candidates_df,
            linkage_candidates(feed_a, feed_b, SPEC, RUN.started_at),
        ):
            partition_sizes = [
                count
                for _, count in pairs_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
            assert sum(partition_sizes) == rows_per_side**2 > 4 * max(partition_sizes)


def test_lookup_with_few_wide_rows_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    for text_length, expected_join in (
        (10, "BroadcastHashJoin"),
        (2_000, "SortMergeJoin"),
    ):
        lookup_df = spark.range(10).selectExpr(
            "id AS n",
            f"array(named_struct('text', repeat('x', {text_length}))) AS notes",
        )
        assert expected_join in get_executed_plan(
            skew.size_aware_join(make_range_df(spark, "n"), lookup_df, ["n"])
        )


def test_join_per_id_broadcasts_only_small_id_ranges(spark):
    df = make_range_df(spark, "n % 100 AS shop")
    lookup_df = make_range_df(spark, "n AS shop", "-n AS m").filter("shop < 100")
    bounded_field = FieldSpec("shop", INTEGER, 0, 99)
    unbounded_field = FieldSpec("shop", INTEGER, 0)
    assert "BroadcastHashJoin" in get_executed_plan(
        skew.join_per_id(df, lookup_df, bounded_field)
    )
    assert "SortMergeJoin" in get_executed_plan(
        skew.join_per_id(df, lookup_df, unbounded_field)
    )


def test_many_to_one_renumbering_matches_all_trades_without_skew(spark):
    feed_a = make_skewed_feed(spark, "string(n + 1000000)")
    feed_b = make_skewed_feed(spark, f"'{HOT_ID}'").distinct()
    id_mapping_df = make_range_df(
        spark,
        "n + 1000000 AS old_id",
        f"{HOT_ID}L AS final_id",
        "2L AS hops",
        "false AS looped",
    )
    outcomes_df = reconcile_renumbered(feed_a, feed_b, id_mapping_df, SPEC)
    assert to_multiset(outcomes_df.groupBy("outcome", "hops").count()) == {
        ("MATCHED", 2, NUM_ROWS // 3): 1,
        ("MATCHED", 0, 2 * NUM_ROWS // 3): 1,
    }
    assert largest_partition_share(outcomes_df) < 0.25


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_aggregates_match_window_functions_without_skew(spark, keys):
    df = make_range_df(
        spark,
        "IF(n % 3 = 0, 5, n % 11) AS k",
        "hash(n) % 50 AS t",
        "n",
        "n % 7 AS v",
        "IF(n % 9001 = 0, n, NULL) AS rare",
    )
    window = Window.partitionBy(*keys)
    expected_df = df.select(
        "*",
        F.sum("v").over(window.orderBy("t", "n")),
        F.sum("v").over(window),
        F.lag("rare").over(window.orderBy("t", "n")).alias("before"),
    ).withColumn(
        "before", F.last("before", ignorenulls=True).over(window.orderBy("t", "n"))
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        actual_df = with_running_aggregates(
            df, keys, ["t", "n"], sums=["v"], previous=["rare"]
        )
        assert_same_rows(actual_df, expected_df)
        assert largest_partition_share(actual_df.filter("running_v >= 0")) < 0.2


def test_exact_quantiles_use_nearest_rank_method(spark):
    df = spark.range(1, 8).selectExpr("1 AS k", "IF(id < 3, 0, id) AS v")
    quantiles = {"low": Fraction(2, 7), "next": Fraction(3, 10), "top": Fraction(1)}
    assert tuple(exact_quantiles(df, ["k"], "v", quantiles).first()) == (1, 7, 0, 3, 7)


def test_worklist_applies_window_group_limit_before_shuffle(spark, data_dirs):
    plan = get_executed_plan(
        client_break_worklist(
            read_table(spark, data_dirs["awkward"], "prior_reconciled")
        )
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
