"""Compare every query expressible in SQL with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    run_sql,
    lower_size_thresholds,
)
from tieout.queries import (
    breaks,
    breaks_sql,
    dashboard,
    dashboard_sql,
    feeds,
    feeds_sql,
    findings,
    findings_sql,
    live,
    live_sql,
    matching,
    matching_sql,
    publishing,
    publishing_sql,
    reconciliation,
    reconciliation_sql,
    revisions,
    revisions_sql,
    sign_off,
    sign_off_sql,
)

SQL_BY_QUERY = {
    reconciliation.reconcile_feeds: reconciliation_sql.RECONCILE_FEEDS,
    reconciliation.reconciled_pairs: reconciliation_sql.RECONCILED_PAIRS,
    reconciliation.quarantined_rows: reconciliation_sql.QUARANTINED_ROWS,
    reconciliation.reconcile_with_spec: reconciliation_sql.RECONCILE_WITH_SPEC,
    findings.orphan_trades: findings_sql.ORPHAN_TRADES,
    findings.field_breaks: findings_sql.FIELD_BREAKS,
    findings.open_exception_ageing: findings_sql.OPEN_EXCEPTION_AGEING,
    findings.tolerance_sweep: findings_sql.TOLERANCE_SWEEP,
    findings.control_totals: findings_sql.CONTROL_TOTALS,
    findings.three_way_attribution: findings_sql.THREE_WAY_ATTRIBUTION,
    findings.break_rates_by_attribute: findings_sql.BREAK_RATES_BY_ATTRIBUTE,
    publishing.load_result_tables: publishing_sql.LOAD_RESULT_TABLES,
    publishing.resume_stopped_run: publishing_sql.RESUME_STOPPED_RUN,
    publishing.refresh_dashboard_from_feeds: publishing_sql.REFRESH_DASHBOARD_FROM_FEEDS,
    publishing.reconcile_against_published: publishing_sql.RECONCILE_AGAINST_PUBLISHED,
    publishing.audit_result_tables: publishing_sql.AUDIT_RESULT_TABLES,
    dashboard.pair_exposure: dashboard_sql.PAIR_EXPOSURE,
    dashboard.quarantine_exceptions: dashboard_sql.QUARANTINE_EXCEPTIONS,
    dashboard.counterparty_risk: dashboard_sql.COUNTERPARTY_RISK,
    dashboard.break_type_distribution: dashboard_sql.BREAK_TYPE_DISTRIBUTION,
    dashboard.dashboard_kpis: dashboard_sql.DASHBOARD_KPIS,
    dashboard.top_client_exposures: dashboard_sql.TOP_CLIENT_EXPOSURES,
    dashboard.quarantine_summary: dashboard_sql.QUARANTINE_SUMMARY,
    feeds.ingest_csv_deliveries: feeds_sql.INGEST_CSV_DELIVERIES,
    feeds.validate_feeds: feeds_sql.VALIDATE_FEEDS,
    feeds.field_issues: feeds_sql.FIELD_ISSUES,
    feeds.profile_feeds: feeds_sql.PROFILE_FEEDS,
    feeds.duplicate_ids: feeds_sql.DUPLICATE_IDS,
    feeds.double_bookings: feeds_sql.DOUBLE_BOOKINGS,
    feeds.delivery_lateness: feeds_sql.DELIVERY_LATENESS,
    feeds.delivery_outages: feeds_sql.DELIVERY_OUTAGES,
    feeds.card_owner_conflicts: feeds_sql.CARD_OWNER_CONFLICTS,
    feeds.amount_outliers: feeds_sql.AMOUNT_OUTLIERS,
    feeds.reconcile_without_ids: feeds_sql.RECONCILE_WITHOUT_IDS,
    feeds.client_position_gaps: feeds_sql.CLIENT_POSITION_GAPS,
    matching.orphan_match_candidates: matching_sql.ORPHAN_MATCH_CANDIDATES,
    matching.match_mistyped_ids: matching_sql.MATCH_MISTYPED_IDS,
    matching.match_split_trades: matching_sql.MATCH_SPLIT_TRADES,
    matching.match_netted_groups: matching_sql.MATCH_NETTED_GROUPS,
    matching.cancel_offsetting_orphans: matching_sql.CANCEL_OFFSETTING_ORPHANS,
    matching.resolve_id_chains: matching_sql.RESOLVE_ID_CHAINS,
    matching.reconcile_renumbered: matching_sql.RECONCILE_RENUMBERED,
    revisions.apply_feed_corrections: revisions_sql.APPLY_FEED_CORRECTIONS,
    revisions.reconcile_after_corrections: revisions_sql.RECONCILE_AFTER_CORRECTIONS,
    revisions.outcome_history: revisions_sql.OUTCOME_HISTORY,
    revisions.upsert_reconciled_run: revisions_sql.UPSERT_RECONCILED_RUN,
    revisions.clear_prior_orphans: revisions_sql.CLEAR_PRIOR_ORPHANS,
    revisions.repair_quarantine: revisions_sql.REPAIR_QUARANTINE,
    revisions.backfill_daily_runs: revisions_sql.BACKFILL_DAILY_RUNS,
    breaks.daily_break_trend: breaks_sql.DAILY_BREAK_TREND,
    breaks.break_patterns: breaks_sql.BREAK_PATTERNS,
    breaks.exposure_cube: breaks_sql.EXPOSURE_CUBE,
    breaks.exposure_concentration: breaks_sql.EXPOSURE_CONCENTRATION,
    breaks.client_break_worklist: breaks_sql.CLIENT_BREAK_WORKLIST,
    breaks.card_break_streaks: breaks_sql.CARD_BREAK_STREAKS,
    breaks.merchant_alias_groups: breaks_sql.MERCHANT_ALIAS_GROUPS,
    sign_off.prior_outcome_counts: sign_off_sql.PRIOR_OUTCOME_COUNTS,
    sign_off.outcome_drift: sign_off_sql.OUTCOME_DRIFT,
    sign_off.restated_trades: sign_off_sql.RESTATED_TRADES,
    sign_off.balance_bridge: sign_off_sql.BALANCE_BRIDGE,
    sign_off.exception_roll_forward: sign_off_sql.EXCEPTION_ROLL_FORWARD,
    sign_off.month_end_cutoff: sign_off_sql.MONTH_END_CUTOFF,
    sign_off.differing_id_ranges: sign_off_sql.DIFFERING_ID_RANGES,
    live.stream_validate_feed: live_sql.STREAM_VALIDATE_FEED,
    live.stream_drop_redeliveries: live_sql.STREAM_DROP_REDELIVERIES,
    live.stream_reconcile_feeds: reconciliation_sql.RECONCILE_FEEDS,
    live.stream_match_within_deadline: live_sql.STREAM_MATCH_WITHIN_DEADLINE,
    live.stream_feed_health: live_sql.STREAM_FEED_HEALTH,
    live.stream_counterparty_risk: live_sql.STREAM_COUNTERPARTY_RISK,
}


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def tables(request):
    """Yield the dataset name. "awkward" uses the large-table code paths: no broadcast and many hot keys."""
    with pytest.MonkeyPatch.context() as patcher:
        if request.param == "awkward":
            lower_size_thresholds(patcher)
        yield request.param


@pytest.fixture(scope="module")
def answers(request, spark, data_dirs, tables):
    """Yield a future per selected query. Queries run concurrently because Spark is mostly idle on small tables."""

    def run_query(query):
        session = spark.newSession()
        for key, value in FORCE_SHUFFLE_CONF.items() if tables == "awkward" else ():
            session.conf.set(key, value)
        result_df = query(session, data_dirs[tables])
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case["query"]: pool.submit(run_query, case["query"])
        for case in cases
        if case["tables"] == tables
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(answers, data_dirs, query, tables):
    expected_columns, expected_rows = run_sql(data_dirs[tables], SQL_BY_QUERY[query])
    columns, rows = answers[query].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or tables != "typical"
