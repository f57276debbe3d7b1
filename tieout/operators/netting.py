"""Detect netting among orphans: several trades on one side booked as several others with the same total.

A subset-sum search would take exponential time and produce coincidental matches. Instead, orphans are
sessionized by shared columns and time, and each session must balance as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.measures import TOTAL_TYPE
from tieout.functions.utc import SECONDS_PER_DAY
from tieout.labels import SIDES
from tieout.operators.frames import union_all
from tieout.operators.matching import NEARBY_SECONDS, PARTY_COLUMNS
from tieout.operators.ordered import sessionize_buckets, time_cell
from tieout.operators.skew import lookup_join
from tieout.sources.scratch import materialize_with_count
from tieout.spec import ReconSpec


@dataclass(frozen=True)
class NettingRule:
    """Defines a session: orphans with equal ``shared`` columns and gaps of at most ``pause`` seconds."""

    name: str
    shared: tuple[str, ...]
    pause: int


# Strictest first: the later rules allow for an affiliated merchant and for hours of clock skew.
NETTING_RULES = (
    NettingRule("SAME_VISIT", PARTY_COLUMNS, NEARBY_SECONDS),
    NettingRule("SAME_CARD", ("client_id", "card_id"), NEARBY_SECONDS),
    NettingRule("SAME_DAY", PARTY_COLUMNS, SECONDS_PER_DAY),
)

_METRIC_COLUMNS = ("trades_a", "trades_b", "total_a", "total_b")


def netted_groups(
    orphans: DataFrame, spec: ReconSpec, rules: Sequence[NettingRule] = NETTING_RULES
) -> DataFrame:
    """Return the ``find_valid_orphans`` rows in balanced sessions, with each session's ``rule``, counts and totals.

    Each rule applies only to orphans that earlier rules left unmatched, so no orphan is used twice.
    ``group_id`` is the minimum id among the session's A trades.
    """
    matches, unmatched = [], orphans
    for rule in rules:
        buckets, bucket_count = materialize_with_count(
            _find_balanced_buckets(unmatched, rule, spec), "netted-cells"
        )
        bucketed = unmatched.withColumn("cell", time_cell("date", rule.pause))
        labelled = lookup_join(
            bucketed, buckets, [*rule.shared, "cell"], "left", size=bucket_count
        )
        matches.append(
            labelled.filter("group_id IS NOT NULL").withColumn("rule", F.lit(rule.name))
        )
        unmatched = labelled.filter("group_id IS NULL").select(orphans.columns)
    return union_all(matches).select(
        "group_id",
        "rule",
        "side",
        "raw_id",
        *PARTY_COLUMNS,
        "date",
        "amount",
        *_METRIC_COLUMNS,
    )


def _find_balanced_buckets(
    orphans: DataFrame, rule: NettingRule, spec: ReconSpec
) -> DataFrame:
    """Return the time buckets of sessions in which both sides booked multiple trades with the same total.

    Sessions whose sides have the same trade count, minimum amount and maximum amount are treated as
    the same trades under different ids, and are left to ``match_one_to_one``.
    """
    metrics = {"group_id": (F.min, "IF(side = 'a', id, NULL)")}
    for side in SIDES:
        amount = f"IF(side = '{side}', amount, NULL)"
        metrics[f"trades_{side}"] = (F.sum, f"int(side = '{side}')")
        metrics[f"total_{side}"] = (F.sum, amount)
        metrics[f"least_{side}"] = (F.min, amount)
        metrics[f"most_{side}"] = (F.max, amount)
    bucket_aggs = [
        agg_fn(F.expr(value)).alias(name) for name, (agg_fn, value) in metrics.items()
    ]
    session_window = Window.partitionBy(*rule.shared, "first_date")
    session_aggs = {
        name: agg_fn(name).over(session_window) for name, (agg_fn, _) in metrics.items()
    }
    tolerance = spec["amount"].tolerance
    return (
        sessionize_buckets(orphans, rule.shared, "date", rule.pause, bucket_aggs)
        .withColumns(session_aggs)
        .filter(
            f"trades_a > 1 AND trades_b > 1 AND abs(total_a - total_b) <= {tolerance}"
        )
        .filter(
            f"trades_a <> trades_b OR greatest(abs(least_a - least_b), abs(most_a - most_b)) > {tolerance}"
        )
        .withColumns(
            {f"total_{side}": F.col(f"total_{side}").cast(TOTAL_TYPE) for side in SIDES}
        )
        .select(*rule.shared, "cell", "group_id", *_METRIC_COLUMNS)
    )
