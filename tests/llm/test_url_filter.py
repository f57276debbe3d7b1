"""Test URL filter rule matching and precedence. All URLs are fictitious."""

import re

import pytest

from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import with_conflicting_columns
from tieout.llm import url_filter
from tieout.llm.url_filter import classify_urls, parse_rules
from tieout.operators.frames import literal_table

RULES = [
    "block Shop.test",
    "allow shop.test/help",
    "block test/help/me/now",
    "block test/a/b/c/d",
    "allow www.test/a/b",
    "allow both.test/",
    "block both.test/",
]
EXPECTED_VERDICTS = {
    "https://SHOP.test": ("shop.test", "block"),
    "https://m.shop.test/helpful?x=1": ("shop.test/help", "allow"),
    "https://shop.test/Help": ("shop.test", "block"),
    "https://shop.test/help/me/now#top": ("test/help/me/now", "block"),
    "https://www.test/a/b/c/d": ("www.test/a/b", "allow"),
    "https://both.test/": ("both.test/", "block"),
    "https://workshop.test/": (None, "review"),
    "https://shop.test.example/?u=https://shop.test": (None, "review"),
    "shop.test": (None, "review"),
    None: (None, "review"),
}


@pytest.fixture
def pages(spark):
    return with_conflicting_columns(
        literal_table(spark, [(url,) for url in EXPECTED_VERDICTS], "url string")
    )


@pytest.mark.parametrize("prefix_digits", [8, 1])
def test_longest_matching_rule_applies_despite_hash_prefix_collisions(
    spark, pages, monkeypatch, prefix_digits
):
    monkeypatch.setattr(url_filter, "_PREFIX_DIGITS", prefix_digits)
    rules = parse_rules(spark, RULES + [f"block host{i}.test/" for i in range(100)])
    classified_df = classify_urls(pages, rules, default="review").select(
        "url", "rule", "verdict", "prefix"
    )
    assert_same_rows(
        classified_df,
        [(url, *expected, "mine") for url, expected in EXPECTED_VERDICTS.items()],
    )
    assert not re.search(
        "Python|NestedLoop|Cartesian", get_executed_plan(classified_df)
    )


def test_default_verdict_applies_without_valid_rules(spark, pages):
    incomplete_rules = [(None, "/", "block"), ("test", "/", None)]
    rules = literal_table(
        spark, incomplete_rules, "host string, path string, verdict string"
    )
    assert_same_rows(
        classify_urls(pages, rules).select("rule", "verdict"),
        [(None, "allow")] * len(EXPECTED_VERDICTS),
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="deny"):
        parse_rules(spark, ["deny shop.test/"])
