"""Apply amendments and cancellations, which replace or delete one side's record of a trade.

A *feed state* has ``side``, the raw values of the spec's columns, the valid parsed id as ``trade``, and
the ``correction_id``, ``issued_at`` and ``change_type`` of the correction that produced the row.
Cancellations are kept as tombstones, so that a late-arriving older amendment cannot undo them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.comparison import pair_status
from tieout.functions.values import first_issue
from tieout.labels import DUPLICATE_ID, MISSING_IN_A, MISSING_IN_B, SIDES
from tieout.operators.frames import union_all, with_computed
from tieout.operators.ordered import with_running_aggregates
from tieout.operators.skew import lookup_join, semi_join
from tieout.operators.validation import TRADE, empty_as_null, parse_feed, with_trade
from tieout.spec import ReconSpec

AMEND = "AMEND"
CANCEL = "CANCEL"
ABSENT = "ABSENT"

RECORD_KEY = ["side", TRADE]
CORRECTION_COLUMNS = {
    "issued_at": "timestamp",
    "correction_id": "bigint",
    "change_type": "string",
}


def split_corrections(
    corrections: DataFrame, spec: ReconSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the valid corrections as feed state, and the rejected ones unchanged.

    A correction is valid if it has a known side, a known change type and a valid id.
    """
    keyed_df = with_trade(corrections, spec)
    is_valid = F.expr(
        f"(side IN {SIDES} AND change_type IN {(AMEND, CANCEL)} AND {TRADE} IS NOT NULL) IS TRUE"
    )
    state = keyed_df.filter(is_valid).select(
        "side", *spec.names, TRADE, *CORRECTION_COLUMNS
    )
    return empty_as_null(state), keyed_df.filter(~is_valid).drop(TRADE)


def build_initial_state(feeds: DataFrame, spec: ReconSpec) -> DataFrame:
    """Convert the output of ``union_sides`` to feed state."""
    keyed_df = with_trade(empty_as_null(feeds.select("side", *spec.names)), spec)
    return keyed_df.selectExpr(
        "*",
        *[
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in CORRECTION_COLUMNS.items()
        ],
    )


def apply_corrections(
    state: DataFrame, valid_corrections: DataFrame, max_corrections: int
) -> DataFrame:
    """Upsert a batch of at most ``max_corrections`` corrections into the feed state.

    The latest correction replaces all rows for its side and trade. Previously applied corrections are
    ranked together with the new ones, so the upsert is idempotent and independent of order and batching.
    """
    latest_df = get_latest_corrections(
        state.filter("correction_id IS NOT NULL").unionByName(valid_corrections)
    )
    corrected_keys = valid_corrections.select(RECORD_KEY).distinct()
    unchanged_df = lookup_join(
        state.filter("correction_id IS NULL"),
        corrected_keys,
        RECORD_KEY,
        "left_anti",
        size=max_corrections,
    )
    return unchanged_df.unionByName(latest_df).select(state.columns)


def get_latest_corrections(valid_corrections: DataFrame) -> DataFrame:
    """Return the latest correction per side and trade, breaking ties by the highest ``correction_id``."""
    value_columns = [
        name
        for name in valid_corrections.columns
        if name not in (*RECORD_KEY, *CORRECTION_COLUMNS)
    ]
    latest = F.max(F.struct(*CORRECTION_COLUMNS, *value_columns)).alias("latest")
    return (
        valid_corrections.groupBy(RECORD_KEY)
        .agg(latest)
        .select(*RECORD_KEY, "latest.*")
    )


def drop_tombstones(state: DataFrame) -> DataFrame:
    """Remove cancellation tombstones from the feed state."""
    return state.filter(f"change_type IS DISTINCT FROM '{CANCEL}'")


def outcome_history(
    feeds: DataFrame, corrections: DataFrame, spec: ReconSpec
) -> DataFrame:
    """Build an SCD Type 2 history of each corrected trade's outcomes, with validity intervals.

    Instead of rerunning the reconciliation, each side's record is forward-filled over ``issued_at``.
    A new version starts whenever the outcome of the two records differs from the previous one.
    """
    record_versions = _build_record_versions(feeds, corrections, spec)
    lagged_df = with_running_aggregates(
        record_versions, [TRADE], ["issued_at"], previous=SIDES
    )
    filled_df = lagged_df.withColumns(
        {side: F.coalesce(side, f"previous_{side}") for side in SIDES}
    )
    classified_df = with_computed(
        filled_df, {"outcome": _classify_outcome("a", "b", spec)}
    )
    compared_df = with_computed(
        classified_df,
        {"previous_outcome": _classify_outcome("previous_a", "previous_b", spec)},
    )
    changes = compared_df.filter("issued_at IS NULL OR outcome <> previous_outcome")
    reverse_keyed_df = changes.selectExpr(
        TRADE,
        "outcome",
        "issued_at",
        "issued_at IS NULL AS is_first",
        "-unix_micros(issued_at) AS ago",
        "1 AS versions",
    )
    return with_running_aggregates(
        reverse_keyed_df,
        [TRADE],
        ["is_first", "ago"],
        sums=["versions"],
        previous=["issued_at"],
    ).selectExpr(
        f"{TRADE} AS {spec.key.name}",
        "total_versions - running_versions + 1 AS version",
        "outcome",
        "issued_at AS valid_from",
        "previous_issued_at AS valid_to",
    )


def _build_record_versions(
    feeds: DataFrame, corrections: DataFrame, spec: ReconSpec
) -> DataFrame:
    """Return one row per corrected trade and ``issued_at``, with the new record of each side that changed.

    A record holds the side's row count as ``copies`` and the values of one row. The version with a null
    ``issued_at`` holds the uncorrected feeds, and exists even if neither feed has the trade.
    """
    valid_corrections, _ = split_corrections(corrections, spec)
    corrected_keys = valid_corrections.select(TRADE)
    initial_state = semi_join(build_initial_state(feeds, spec), corrected_keys)
    events = parse_feed(
        union_all([initial_state, valid_corrections, corrected_keys]),
        spec.fields,
        ["side", TRADE, *CORRECTION_COLUMNS],
    )
    record = F.struct(
        "correction_id",
        "change_type",
        first_issue(spec.fields)["reason"].alias("issue"),
        *[field.name for field in spec.fields],
    )

    def get_latest_record(side: str) -> Column:
        matches_side = F.col("side") == side
        latest = F.max(F.when(matches_side, record))
        row_count = F.coalesce(
            (latest["change_type"] == AMEND).cast("bigint"), F.count_if(matches_side)
        )
        return latest.withField("copies", row_count).alias(side)

    return events.groupBy(TRADE, "issued_at").agg(*map(get_latest_record, SIDES))


def _classify_outcome(column_a: str, column_b: str, spec: ReconSpec) -> Column:
    """Return a trade's outcome from the record structs in ``column_a`` and ``column_b``."""
    count_a, count_b = (
        f"coalesce({column}.copies, 0)" for column in (column_a, column_b)
    )
    quarantine_reason = F.expr(f"""CASE
        WHEN {count_a} > 1 OR {count_b} > 1 THEN '{DUPLICATE_ID}'
        WHEN {count_a} = 0 THEN IF({count_b} = 0, '{ABSENT}', '{MISSING_IN_A}')
        WHEN {count_b} = 0 THEN '{MISSING_IN_B}'
        ELSE coalesce({column_a}.issue, {column_b}.issue)
    END""")
    return F.coalesce(
        quarantine_reason,
        pair_status(spec.fields, (column_a + ".{}", column_b + ".{}")),
    )
