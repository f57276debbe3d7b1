"""Join two feeds by key and assign an outcome to every pair or unpaired row.

Each feed is shuffled once, as raw text, by its typed key. The duplicate check and the join share
that shuffle and its sort, and the fields are parsed only afterwards.

An *outcome row* has ``raw_<name>_<side>`` and ``<name>_<side>`` for every column of the spec,
``in_a`` and ``in_b`` to flag which sides are present, and ``target``, ``outcome`` and ``reason_column``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.comparison import pair_status
from tieout.functions.values import all_in_domain, first_issue
from tieout.labels import MISSING_IN_A, MISSING_IN_B, QUARANTINE, RECONCILED, SIDES
from tieout.operators.frames import suffixed, union_all, with_computed
from tieout.operators.validation import check_keys, filter_pairable_rows, parse_values
from tieout.spec import ReconSpec, Run

SIDE_SUFFIXES = ("_a", "_b")
STAMP_COLUMNS = ("run_id", "loaded_at")


def reconcile(
    feed_a: DataFrame,
    feed_b: DataFrame,
    spec: ReconSpec,
    keep: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one outcome row per pair, per orphan and per row with an invalid or duplicate key.

    ``keep`` lists extra columns of both feeds to pass through, suffixed by side. ``within`` lists
    non-null columns that partition the feeds into independent runs, such as the arrival date.
    """
    return classify_outcomes(join_feeds(feed_a, feed_b, spec, keep, within), spec)


def join_feeds(
    feed_a: DataFrame,
    feed_b: DataFrame,
    spec: ReconSpec,
    keep: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return pairs, orphans and rows with a ``key_issue`` from one full outer join, with values unparsed.

    Rows with a key issue fail the join condition and pass through unmatched, so each feed is sorted only once.
    """
    a = check_keys(feed_a, spec, keep, within)
    b = check_keys(feed_b, spec, keep, within, apart=True)
    return pair_feeds(
        a, b, within=within, only_if="key_issue_a IS NULL AND key_issue_b IS NULL"
    )


def compare_pairs(feed_a: DataFrame, feed_b: DataFrame, spec: ReconSpec) -> DataFrame:
    """Return the non-quarantined outcome rows of ``reconcile``, without computing the others."""
    pairs = pair_feeds(
        filter_pairable_rows(feed_a, spec),
        filter_pairable_rows(feed_b, spec),
        how="inner",
    )
    valid = parse_values(pairs, spec.fields, SIDE_SUFFIXES).filter(
        all_in_domain(spec.fields, SIDE_SUFFIXES)
    )
    return with_computed(valid, {"outcome": pair_status(spec.fields)}).withColumn(
        "target", F.lit(RECONCILED)
    )


def find_orphans(feed_a: DataFrame, feed_b: DataFrame, spec: ReconSpec) -> DataFrame:
    """Return the pairable rows missing from the other feed, parsed and tagged with their ``side``."""
    pairs = pair_feeds(
        filter_pairable_rows(feed_a, spec), filter_pairable_rows(feed_b, spec)
    )
    return parse_values(select_unmatched_rows(pairs, spec), spec.fields)


def select_unmatched_rows(
    pairs: DataFrame, spec: ReconSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select joined rows present on only one ``side``, with its typed key, raw values and ``keep`` columns."""
    columns = [spec.key.name, *[f"raw_{name}" for name in spec.names], *keep]
    return pairs.filter("slot_a IS NULL OR slot_b IS NULL").selectExpr(
        "IF(slot_b IS NULL, 'a', 'b') AS side",
        *[f"coalesce({name}_a, {name}_b) AS {name}" for name in columns],
    )


def pair_feeds(
    checked_a: DataFrame,
    checked_b: DataFrame,
    how: str = "full",
    within: Sequence[str] = (),
    only_if: str = "true",
) -> DataFrame:
    """Join checked rows on their typed key. Both sides are already sorted by it, hence the sort-merge hint."""
    join_condition = F.expr(
        " AND ".join([*[f"{name}_a = {name}_b" for name in ("slot", *within)], only_if])
    )
    pairs = (
        suffixed(checked_a, "a")
        .hint("merge")
        .join(suffixed(checked_b, "b"), join_condition, how)
    )
    for name in within:
        pairs = pairs.withColumn(name, F.coalesce(f"{name}_a", f"{name}_b")).drop(
            f"{name}_a", f"{name}_b"
        )
    return pairs


def append_rejected(
    pairs: DataFrame,
    rejected_a: DataFrame,
    rejected_b: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Append the rejected rows unpaired, with nulls in the other side's columns."""
    return union_all(
        [pairs, suffixed(rejected_a, "a", within), suffixed(rejected_b, "b", within)]
    )


def classify_outcomes(joined: DataFrame, spec: ReconSpec) -> DataFrame:
    """Convert the output of ``join_feeds`` or ``append_rejected`` into outcome rows.

    Key issues take precedence, followed by a missing counterpart, then any other issue with the row.
    """
    key = spec.key.name
    pairing_issue = F.expr(f"""CASE
        WHEN key_issue_a IS NOT NULL THEN named_struct('reason', key_issue_a, 'column', '{key}_a')
        WHEN key_issue_b IS NOT NULL THEN named_struct('reason', key_issue_b, 'column', '{key}_b')
        WHEN NOT in_a THEN named_struct('reason', '{MISSING_IN_A}', 'column', NULL)
        WHEN NOT in_b THEN named_struct('reason', '{MISSING_IN_B}', 'column', NULL)
    END""")
    flagged = joined.selectExpr(
        "*", *[f"slot_{side} IS NOT NULL AS in_{side}" for side in SIDES]
    )
    classified = classify_pairs(
        parse_values(flagged, spec.fields, SIDE_SUFFIXES), spec, pairing_issue
    )
    return classified.drop("slot_a", "slot_b", "key_issue_a", "key_issue_b")


def classify_pairs(
    pairs: DataFrame, spec: ReconSpec, prior_issue: Column | None = None
) -> DataFrame:
    """Add ``target``, ``outcome`` and ``reason_column`` to parsed pairs.

    The quarantine reason is ``prior_issue``, A's first invalid field or B's, in that order of precedence.
    Only pairs with none of these are compared.
    """
    issue = first_issue(spec.fields, SIDE_SUFFIXES)
    if prior_issue is not None:
        issue = F.coalesce(prior_issue, issue)
    outcome_columns = {
        "target": F.expr(f"IF(issue IS NULL, '{RECONCILED}', '{QUARANTINE}')"),
        "outcome": F.coalesce("issue.reason", "compared"),
        "reason_column": F.col("issue.column"),
    }
    evaluated = with_computed(
        pairs, {"issue": issue, "compared": pair_status(spec.fields)}
    )
    return with_computed(evaluated, outcome_columns).drop("issue", "compared")


def stamp_run(df: DataFrame, run: Run) -> DataFrame:
    return df.withColumns(
        {"run_id": F.lit(run.run_id), "loaded_at": F.lit(run.started_at)}
    )


def side_columns(spec: ReconSpec) -> list[str]:
    """Return ``<field>_a`` and ``<field>_b`` for each compared field, in result table order."""
    return [field.name + suffix for field in spec.fields for suffix in SIDE_SUFFIXES]


def reconciled_rows(
    outcomes: DataFrame, spec: ReconSpec, keep: Sequence[str] = STAMP_COLUMNS
) -> DataFrame:
    """Build the ``reconciled`` table: the typed key, both sides' typed values and the status."""
    key = spec.key.name
    reconciled = outcomes.filter(f"target = '{RECONCILED}'")
    return reconciled.selectExpr(
        f"{key}_a AS {key}", *side_columns(spec), "outcome AS status", *keep
    )


def quarantined_rows(
    outcomes: DataFrame, spec: ReconSpec, keep: Sequence[str] = STAMP_COLUMNS
) -> DataFrame:
    """Build the ``quarantine`` table: the raw key (A's, else B's), both sides' raw values, reason and column."""
    key = spec.key.name
    return outcomes.filter(f"target = '{QUARANTINE}'").selectExpr(
        f"string(coalesce(raw_{key}_a, raw_{key}_b)) AS {key}",
        *[f"string(raw_{name}) AS {name}" for name in side_columns(spec)],
        "outcome AS reason",
        "reason_column",
        *keep,
    )


def outcome_ledger(
    outcomes: DataFrame, spec: ReconSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Summarize each outcome row as both raw keys, target, outcome and reason column."""
    key = spec.key.name
    raw_key_exprs = [f"string(raw_{key}_{side}) AS {key}_{side}" for side in SIDES]
    return outcomes.selectExpr(
        *raw_key_exprs, "target", "outcome", "reason_column", *keep
    )


def without_unstored_values(outcomes: DataFrame, spec: ReconSpec) -> DataFrame:
    """Null out the raw values of reconciled pairs, which no table stores, to halve the cache size."""
    raw_columns = [f"raw_{name}" for name in side_columns(spec)]
    return outcomes.withColumns(
        {
            column: F.expr(f"IF(target = '{QUARANTINE}', {column}, NULL)")
            for column in raw_columns
        }
    )
