"""Predict which side A records are likely to break before their side B counterparts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.comparison import pair_status
from tieout.functions.measures import is_break
from tieout.functions.utc import to_utc_ntz, utc_day
from tieout.functions.values import all_in_domain, null_if_invalid
from tieout.labels import MATCHED
from tieout.models.scorecard import Scorecard
from tieout.operators.reconciliation import pair_feeds
from tieout.operators.validation import filter_pairable_rows, parse_values
from tieout.spec import ReconSpec


def break_scorecard(path: str, spec: ReconSpec) -> Scorecard:
    """Build the break risk scorecard from features of a single typed record. The card is a proxy for the client.

    Out-of-range ids share one level, so the valid ranges bound the model size.
    """
    factors = {
        "merchant": null_if_invalid(spec["merchant_id"]),
        "card": null_if_invalid(spec["card_id"]),
        "hour": F.hour(to_utc_ntz("date")),
        "weekday": F.weekday(utc_day("date")),
        "refund": F.col("amount") < 0,
        "magnitude": F.expr("floor(log2(1 + abs(amount)))"),
    }
    return Scorecard(path, factors)


def train_break_risk(reconciled: DataFrame, model: Scorecard, spec: ReconSpec) -> None:
    """Train the model on the reconciled pairs that have no null side A values."""
    records = reconciled.selectExpr(
        "status", *[f"{field.name}_a AS {field.name}" for field in spec.fields]
    )
    model.train(records.dropna(), is_break())


def score_break_risk(feed_a: DataFrame, model: Scorecard, spec: ReconSpec) -> DataFrame:
    """Parse the valid records that have a unique id and add a ``score`` to each."""
    return model.score(
        parse_values(filter_pairable_rows(feed_a, spec), spec.fields).filter(
            all_in_domain(spec.fields)
        )
    )


def with_actual_breaks(
    scored: DataFrame, feed_b: DataFrame, spec: ReconSpec
) -> DataFrame:
    """Return ``raw_id``, ``score`` and the actual outcome ``broke``, which is null if the record was never compared.

    The scored records are already partitioned by the join key, so only side B is shuffled.
    """
    pairs = parse_values(
        pair_feeds(scored, filter_pairable_rows(feed_b, spec), how="left"),
        spec.fields,
        ["_b"],
    )
    has_break = F.when(
        all_in_domain(spec.fields, ["_b"]), pair_status(spec.fields) != MATCHED
    )
    outcomes = pairs.groupBy("slot_a", "raw_id_a").agg(
        F.max("score_a").alias("score"), F.bool_or(has_break).alias("broke")
    )
    return outcomes.selectExpr("raw_id_a AS raw_id", "score", "broke")
