"""Queries that find counterparts for orphans, the records left unmatched by the join on id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import matcher_trials, matching, netting, one_to_one, renumbering
from tieout.operators.reconciliation import outcome_ledger
from tieout.plans.second_pass import run_second_pass
from tieout.queries.tables import SPEC, read_feeds, read_table
from tieout.sources.scratch import materialize, new_scratch_path
from tieout.spec import ReconSpec


def orphan_match_candidates(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Return pairs of orphans from opposite sides that match on at least four of the five fields."""
    return matching.match_candidates(_read_valid_orphans(spark, data_dir, spec), spec)


def match_orphans_one_to_one(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Match orphans one-to-one, best candidates first, and include those that remain unmatched."""
    return one_to_one.match_one_to_one(_read_valid_orphans(spark, data_dir, spec), spec)


def match_mistyped_ids(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Match orphans of the same client whose ids differ by one typo (Damerau-Levenshtein distance 1)."""
    return matching.mistyped_ids(_read_valid_orphans(spark, data_dir, spec), spec)


def match_split_trades(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Find one-to-many matches, where a trade on one side is split into several records on the other."""
    return matching.split_trades(_read_valid_orphans(spark, data_dir, spec), spec)


def match_netted_groups(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Find many-to-many matches, where the sides booked different trades that net to the same total."""
    return netting.netted_groups(_read_valid_orphans(spark, data_dir, spec), spec)


def cancel_offsetting_orphans(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Pair same-side orphans that offset each other and therefore need no investigation."""
    return matching.match_offsetting_pairs(_read_valid_orphans(spark, data_dir, spec))


def resolve_id_chains(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Resolve each renumbered trade to its final id, following any number of id changes."""
    return renumbering.resolve_id_chains(
        read_table(spark, data_dir, "id_changes"), spec
    )


def reconcile_renumbered(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Reconcile after remapping feed A's ids with feed B's id changes, so renumbered trades are paired."""
    id_chains_df = resolve_id_chains(spark, data_dir, spec)
    outcomes_df = renumbering.reconcile_renumbered(
        *read_feeds(spark, data_dir), id_chains_df, spec
    )
    return outcome_ledger(outcomes_df, spec, keep=["hops"]).drop("target")


def explain_orphans(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Run all matchers in sequence, so each orphan gets one explanation and few need manual investigation."""
    id_changes_df = read_table(spark, data_dir, "id_changes")
    return run_second_pass(
        *read_feeds(spark, data_dir),
        id_changes_df,
        new_scratch_path(spark, "open-orphans"),
        spec,
    )


def score_orphan_matchers(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Compute each matcher's precision and recall on labelled cases injected into a copy of the book of record."""
    labelled_feeds_df = matcher_trials.inject_test_cases(
        read_table(spark, data_dir, "source_txns"), spec
    )
    return matcher_trials.score_matchers(
        materialize(labelled_feeds_df, "planted-feeds"), spec
    )


def _read_valid_orphans(
    spark: SparkSession, data_dir: str, spec: ReconSpec
) -> DataFrame:
    return matching.find_valid_orphans(*read_feeds(spark, data_dir), spec)
