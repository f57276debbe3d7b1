"""Probabilistic record linkage: estimate from field values alone whether two records are the same trade.

Records matched by id provide the training labels. As in the Fellegi-Sunter model, each agreement pattern
contributes its log-likelihood ratio between matches and non-matches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.comparison import differs, field_diff
from tieout.functions.proximity import bucket_id, buckets_in_range
from tieout.functions.values import all_in_domain
from tieout.labels import SIDES
from tieout.models.scorecard import Scorecard
from tieout.operators.frames import union_sides, split_sides, suffixed
from tieout.operators.skew import tiled_join
from tieout.operators.validation import filter_pairable_rows, parse_values
from tieout.sources.scratch import materialize
from tieout.spec import ReconSpec

TRAIN, TEST, OPEN = "TRAIN", "TEST", "OPEN"


def linkage_scorecard(path: str, spec: ReconSpec) -> Scorecard:
    """Build the linkage scorecard from two factors: the log-scaled date gap and a bitmask of the other mismatches."""
    mismatch_flags = [
        *map(differs, spec.pick("client_id", "merchant_id", "amount")),
        field_diff(spec["amount"]) != 0,
    ]
    factors = {
        "date_gap": F.ceil(F.log2(1 + F.abs(field_diff(spec["date"])))),
        "differences": sum(
            flag.cast("int") * 2**bit for bit, flag in enumerate(mismatch_flags)
        ),
    }
    return Scorecard(path, factors)


def linkage_candidates(
    feed_a: DataFrame,
    feed_b: DataFrame,
    spec: ReconSpec,
    test_start: datetime,
    max_gap_seconds: int = 300,
) -> DataFrame:
    """Return pairs of valid, pairable A and B records with the same card, at most ``max_gap_seconds`` apart.

    ``usage`` is ``OPEN`` if neither record has a match by id. Otherwise ``same_trade`` is derived from the
    ids, and ``usage`` is ``TRAIN``, or ``TEST`` if A's date is on or after ``test_start``.
    """
    pairable = dict(
        zip(
            SIDES,
            (filter_pairable_rows(feed_a, spec), filter_pairable_rows(feed_b, spec)),
        )
    )

    def prepare_records(side: str, other_side: str) -> DataFrame:
        counterpart_keys = (
            pairable[other_side]
            .select("slot")
            .distinct()
            .withColumn("paired", F.lit(True))
        )
        flagged = pairable[side].hint("merge").join(counterpart_keys, "slot", "left")
        valid = parse_values(flagged, spec.fields).filter(all_in_domain(spec.fields))
        return valid.select(
            "raw_id", "paired", *spec.names, F.col("card_id").alias("card")
        )

    materialized = materialize(
        union_sides(prepare_records("a", "b"), prepare_records("b", "a")),
        "linkage-records",
    )
    records_a, records_b = (
        suffixed(df, side, ["card"])
        for df, side in zip(split_sides(materialized), SIDES)
    )
    records_a = records_a.withColumn(
        "bucket", F.explode(buckets_in_range(F.unix_seconds("date_a"), max_gap_seconds))
    )
    records_b = records_b.withColumn(
        "bucket", bucket_id(F.unix_seconds("date_b"), max_gap_seconds)
    )
    candidates = tiled_join(records_a, records_b, ["card", "bucket"]).filter(
        F.abs(field_diff(spec["date"])) <= max_gap_seconds
    )
    has_label = F.expr("coalesce(paired_a, paired_b, false)")
    labels = {
        "usage": F.when(~has_label, OPEN)
        .when(F.col("date_a") < test_start, TRAIN)
        .otherwise(TEST),
        "same_trade": F.when(has_label, F.col("id_a") == F.col("id_b")),
    }
    return candidates.withColumns(labels).drop("card", "bucket", "paired_a", "paired_b")


def link_records(candidates: DataFrame, model: Scorecard) -> DataFrame:
    """Train on the ``TRAIN`` rows from ``linkage_candidates``, then score all candidates with the saved model."""
    materialized = materialize(candidates, "linkage-candidates")
    model.train(materialized.filter(F.col("usage") == TRAIN), F.col("same_trade"))
    return model.score(materialized).selectExpr(
        "raw_id_a AS id_a", "raw_id_b AS id_b", "usage", "same_trade", "score"
    )
