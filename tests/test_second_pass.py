"""Test orphan matchers in sequence on synthetic records and individually on injected cases."""

from datetime import datetime

import pytest

from tests.helpers import assert_same_rows, to_multiset, feed, trade
from tieout.cli import main
from tieout.operators.frames import literal_table
from tieout.queries.matching import score_orphan_matchers
from tieout.queries.tables import SCHEMAS


def test_assigns_first_unambiguous_explanation_to_each_orphan(spark, tmp_path):
    # One case per card: (A's amounts by ID, B's amounts by ID, expected explanation, expected group).
    cases = [
        ({100: "5"}, {101: "5"}, "RENUMBERED", "a:100"),
        ({2345: "5"}, {2435: "5"}, "MISTYPED", "a:2345"),
        ({30001: "6", 30222: "4"}, {37777: "7", 38888: "3"}, "NETTED", "a:30001"),
        ({411111: "2", 422222: "3"}, {499999: "5"}, "SPLIT", "a:411111"),
        ({5111111: "5"}, {5999999: "8"}, "SIMILAR", "a:5111111"),
        ({}, {61111111: "5", 69999999: "-5"}, "REVERSED", "b:61111111"),
        ({711111111: "5", 722222222: "6"}, {}, "UNEXPLAINED", None),
        ({}, {799999999: "7"}, "UNEXPLAINED", None),
        ({8: "n/a"}, {}, "INVALID", None),
    ]
    rows_by_side = {"a": [trade(9)], "b": [trade(9)]}
    expected = []
    for card_id, (*sides, explanation, group) in enumerate(cases):
        for side, amounts_by_id in zip("ab", sides):
            party_ids = dict.fromkeys(
                ["client_id", "card_id", "merchant_id"], str(card_id)
            )
            rows_by_side[side] += [
                trade(trade_id, amount=amount, **party_ids)
                for trade_id, amount in amounts_by_id.items()
            ]
            expected += [
                (
                    side,
                    str(trade_id),
                    explanation,
                    group,
                    group and sum(map(len, sides)),
                )
                for trade_id in amounts_by_id
            ]
    id_changes = [
        ("100", "101"),
        ("711111111", "799999999"),
        ("722222222", "799999999"),
    ]
    notices = [(*ids, datetime(2024, 7, 1)) for ids in id_changes]
    literal_table(spark, notices, SCHEMAS["id_changes"]).write.parquet(
        f"{tmp_path}/notices"
    )
    for side in "ab":
        feed(spark, *rows_by_side[side]).write.parquet(f"{tmp_path}/{side}")

    command = "explain-orphans --feed-a {0}/a --feed-b {0}/b --notices {0}/notices --output {0}/out"
    assert main(command.format(tmp_path).split(), spark) == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/explanations"), expected)
    unresolved_df = spark.read.parquet(f"{tmp_path}/out/open").select("id", "amount")
    assert set(to_multiset(unresolved_df)) == {
        ("711111111", "5"),
        ("722222222", "6"),
        ("799999999", "7"),
        ("8", "n/a"),
    }


def test_matchers_have_high_recall_and_precision_except_for_content_match_false_positives(
    spark, data_dirs
):
    scores = {
        score.matcher: score
        for score in score_orphan_matchers(spark, data_dirs["typical"]).collect()
    }
    assert all(score.planted > 100 and score.recall > 0.9 for score in scores.values())
    assert all(
        scores[name].precision > 0.9
        for name in ("MISTYPED", "NETTED", "RENUMBERED", "SPLIT")
    )
    # In isolation, the content matcher reports false amount breaks: one per split trade and two per netted group.
    false_positives = scores["SIMILAR"].found - scores["SIMILAR"].correct
    assert false_positives == pytest.approx(
        scores["SPLIT"].planted + 2 * scores["NETTED"].planted, rel=0.1
    )
