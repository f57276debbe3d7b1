"""Test that jobs that update stored tables are idempotent and avoid unnecessary writes."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    to_multiset,
    list_data_files,
    feed,
    run_sql,
    trade,
    lower_size_thresholds,
    read_new_rows,
)
from tieout import outcome_ledger, reconcile, reconciled_rows, stamp_run
from tieout.cli import main
from tieout.labels import QUARANTINE, RECONCILED
from tieout.operators.frames import union_sides, literal_table
from tieout.plans import revisions
from tieout.plans.backfill import DailyRuns
from tieout.plans.carry_over import ReconciledHistory, clear_orphans, release_repaired
from tieout.plans.revisions import (
    CorrectedFeeds,
    RevisableResults,
    reconcile_corrected_trades,
)
from tieout.queries import revisions_sql
from tieout.queries.tables import RUN, SCHEMAS, SPEC, read_both_sides, read_table
from tieout.session import concurrently, temporary_settings
from tieout.sources.parquet import PartitionedTable
from tieout.sources.results import StoredResults
from tieout.sources.stripes import StripePartitioner

DAYS = [date(2024, 7, day) for day in (1, 2, 3)]


def get_rewritten_partitions(files_before, files_after):
    """Return the partitions in which files were added or removed."""
    return {
        path.rpartition("/")[0] for path in files_before ^ files_after if "=" in path
    }


def test_correction_merge_is_order_independent_and_idempotent(
    spark, data_dirs, tmp_path
):
    corrected_feeds = CorrectedFeeds(
        spark, str(tmp_path), stripes=StripePartitioner(count=3, width=10)
    )
    corrected_feeds.load(read_both_sides(spark, data_dirs["awkward"]))
    corrections_df = read_table(spark, data_dirs["awkward"], "feed_corrections")
    for batch_id, is_replay in ((2, False), (0, False), (1, False), (2, True)):
        batch_df = corrections_df.filter(F.pmod(F.hash("correction_id"), 3) == batch_id)
        files_before = list_data_files(tmp_path)
        corrected_feeds.merge(batch_df)
        assert len(read_new_rows(tmp_path, files_before)) <= (
            0 if is_replay else 2 * batch_df.count()
        )
    assert_same_rows(
        corrected_feeds.read(),
        run_sql(data_dirs["awkward"], revisions_sql.APPLY_FEED_CORRECTIONS)[1],
    )
    rejected_rows = to_multiset(spark.read.parquet(corrected_feeds.rejects_path))
    assert set(rejected_rows.values()) == {1}
    assert (
        set(to_multiset(corrections_df.filter("side = 'A' OR change_type IS NULL")))
        < set(rejected_rows)
        < set(to_multiset(corrections_df))
    )


def test_corrections_across_stripes_move_trades_between_tables_and_write_only_affected_rows(
    spark, tmp_path
):
    feed_dfs = feed(spark, trade(1), trade(2), trade(3), trade(11)), feed(
        spark, trade(1, amount=None), trade(2), trade(11), trade(None)
    )
    changes = [(1, "b", "AMEND"), (2, "b", "CANCEL"), (3, "a", "CANCEL")]
    corrections_df = feed(spark, *[trade(trade_id) for trade_id, _, _ in changes]).join(
        spark.createDataFrame(
            changes, "correction_id bigint, side string, change_type string"
        ),
        F.expr("id = correction_id"),
    )
    results = RevisableResults(
        spark, str(tmp_path), stripes=StripePartitioner(count=3, width=1)
    )
    results.load(union_sides(*feed_dfs), RUN)
    files_before = list_data_files(tmp_path)
    expected_df = reconcile(
        feed(spark, trade(1), trade(2), trade(11)),
        feed(spark, trade(1), trade(11), trade(None)),
        SPEC,
    )
    for _ in range(2):
        reconcile_corrected_trades(
            results,
            union_sides(*feed_dfs),
            corrections_df.withColumnRenamed("received_at", "issued_at"),
            RUN,
        )
        assert_same_rows(
            results.ledger().drop("revision"), outcome_ledger(expected_df, SPEC)
        )
    assert files_before <= list_data_files(tmp_path)
    assert {row["trade"] for row in read_new_rows(tmp_path, files_before)} == {1, 2, 3}


@pytest.mark.parametrize(("large", "passes"), [(False, 3), (True, 4)])
def test_invalid_and_duplicate_rows_are_loaded_and_corrected_with_expected_scan_count(
    spark, tmp_path, monkeypatch, large, passes
):
    if large:
        lower_size_thresholds(monkeypatch)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    bad_key_rows = [trade(None), trade(""), trade(0), trade(5), trade(5)]
    rows_a = [trade(1), trade(1), trade(2), *bad_key_rows]
    rows_b = [trade("01"), trade(2), trade(3, amount=None), *bad_key_rows]
    instrumented_dfs = [
        df.mapInArrow(count_rows, df.schema)
        for df in (feed(spark, *rows_a), feed(spark, *rows_b))
    ]
    changes = [
        (1, "a", "AMEND", *trade(1)),
        (2, "b", "CANCEL", *trade(2)),
        (3, "a", "AMEND", *trade(3)),
    ]
    invalid_changes = [(4, "a", "CANCEL", *trade(None)), (5, None, "CANCEL", *trade(5))]
    corrections_df = literal_table(
        spark, [*changes, *changes, *invalid_changes], SCHEMAS["feed_corrections"]
    )
    results = RevisableResults(spark, str(tmp_path))
    results.load(union_sides(*instrumented_dfs), RUN)
    reconcile_corrected_trades(
        results, union_sides(*instrumented_dfs), corrections_df, RUN
    )
    corrected_dfs = feed(spark, *map(trade, (1, 2, 3)), *bad_key_rows), feed(
        spark, trade("01"), trade(3, amount=None), *bad_key_rows
    )
    assert_same_rows(
        results.ledger().drop("revision"),
        outcome_ledger(reconcile(*corrected_dfs, SPEC), SPEC),
    )
    assert rows_read.value == passes * len(rows_a + rows_b)


def test_outcomes_are_computed_once_before_concurrent_table_writes(
    spark, tmp_path, monkeypatch
):
    rows_evaluated = spark.sparkContext.accumulator(0)
    counts_before_write = []

    def count_row(outcome):
        rows_evaluated.add(1)
        return outcome

    def concurrently_spy(*args):
        counts_before_write.append(rows_evaluated.value)
        return concurrently(*args)

    monkeypatch.setattr(revisions, "concurrently", concurrently_spy)
    feed_df = feed(spark, *map(trade, range(1, 41)))
    results = RevisableResults(spark, str(tmp_path))
    outcomes_df = reconcile(feed_df, feed_df, SPEC).withColumn(
        "outcome", F.udf(count_row)("outcome")
    )
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        results.replace(spark.range(3).toDF("trade"), outcomes_df, RUN, 1)
    assert counts_before_write == [rows_evaluated.value] == [40]


def pairs_in(spark, months_by_id):
    feed_df = feed(
        spark,
        *[
            trade(trade_id, date=f"2024-{month:02}-05 00:00:00")
            for trade_id, month in months_by_id.items()
        ],
    )
    return reconciled_rows(stamp_run(reconcile(feed_df, feed_df, SPEC), RUN), SPEC)


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_path):
    history = ReconciledHistory(spark, str(tmp_path))
    restated_df = pairs_in(spark, {2: 4, 3: 3, 4: 4})
    history.load(pairs_in(spark, {1: 1, 2: 2, 3: 3}))
    files_before = list_data_files(tmp_path)
    merged_by_id = {
        row.id: (row.date_a.month, row.origin)
        for row in history.merge(restated_df).collect()
    }
    assert merged_by_id == {
        1: (1, "KEPT"),
        2: (4, "REPLACED"),
        3: (3, "REPLACED"),
        4: (4, "INSERTED"),
    }
    assert history.read().count() == 4
    files_after = list_data_files(tmp_path)
    assert get_rewritten_partitions(files_before, files_after) == {
        "trade_month=2024-02-01",
        "trade_month=2024-04-01",
    }
    history.merge(restated_df)
    assert list_data_files(tmp_path) == files_after


def test_merge_retry_recovers_from_interrupted_partition_swap(
    spark, tmp_path, monkeypatch
):
    history = ReconciledHistory(spark, str(tmp_path))
    restated_df = pairs_in(spark, {2: 2, 4: 1})
    history.load(pairs_in(spark, {1: 1, 2: 1, 3: 3}))

    def fail_after_deleting_old_files(*_):
        for path in tmp_path.glob("trade_month=2024-01-01/part-*"):
            path.unlink()
        raise ConnectionError("power cut")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(PartitionedTable, "_swap", fail_after_deleting_old_files)
        history.merge(restated_df)
    history.merge(restated_df)
    assert_same_rows(
        history.read().select("id", F.month("date_a")), [(1, 1), (2, 2), (3, 3), (4, 1)]
    )


def test_unresolved_orphans_are_persisted_for_next_run(spark, data_dirs, tmp_path):
    quarantine_df = read_table(spark, data_dirs["awkward"], "prior_quarantine")
    feeds_df = read_both_sides(spark, data_dirs["awkward"])
    orphan_status_df = clear_orphans(quarantine_df, feeds_df, f"{tmp_path}/open", SPEC)
    unresolved_df = spark.read.parquet(f"{tmp_path}/open")
    assert unresolved_df.schema == quarantine_df.schema
    assert not to_multiset(unresolved_df) - to_multiset(quarantine_df)
    assert unresolved_df.count() == orphan_status_df.filter("arrivals = 0").count() > 0


def test_repair_moves_released_pairs_and_preserves_other_quarantined_rows(
    spark, data_dirs, tmp_path
):
    quarantine_df = read_table(spark, data_dirs["awkward"], "prior_quarantine")
    results = StoredResults(spark, str(tmp_path))
    released_df = release_repaired(quarantine_df, results, RUN).filter("released")
    assert to_multiset(results.read(QUARANTINE)) + to_multiset(
        released_df.select("stored.*")
    ) == to_multiset(quarantine_df)
    assert (
        results.read(RECONCILED).drop("id").dropna().count() == released_df.count() > 0
    )


def make_daily_feed(spark, *ids_by_day):
    return feed(
        spark,
        *[
            trade(n, received_at=datetime(2024, 7, day, 23, 59))
            for day, ids in enumerate(ids_by_day, 1)
            for n in ids
        ],
    )


def test_interrupted_backfill_resumes_with_missing_days(spark, tmp_path):
    runs = DailyRuns(spark, str(tmp_path))
    feed_df = make_daily_feed(spark, [1], [2], [3]).repartition(2).checkpoint()
    failing_feed_df = feed_df.withColumn(
        "amount", F.expr("IF(id = '3', raise_error('disk lost'), amount)")
    )
    with pytest.raises(Exception, match="disk lost"):
        runs.backfill(feed_df, failing_feed_df, DAYS[0], DAYS[-1], days_per_job=2)
    assert runs.finished_days() == set(DAYS[:2])
    files_before = list_data_files(tmp_path)
    assert runs.backfill(feed_df, feed_df, DAYS[0], DAYS[-1]) == DAYS[2:]
    assert get_rewritten_partitions(files_before, list_data_files(tmp_path)) == {
        "reconciled/run_day=2024-07-03"
    }
    assert runs.backfill(feed_df, feed_df, DAYS[0], DAYS[-1]) == []


def test_rerun_overwrites_only_requested_day(spark, tmp_path):
    runs = DailyRuns(spark, f"{tmp_path}/runs")
    feed_df = make_daily_feed(spark, [1], [2], [3])
    runs.backfill(feed_df, make_daily_feed(spark, [1], [], []), DAYS[0], DAYS[-1])
    feed_df.write.parquet(f"{tmp_path}/feed")
    feed_args = f"--feed-a {tmp_path}/feed --feed-b {tmp_path}/feed"
    command = (
        f"backfill {feed_args} --results {runs.root} --first {DAYS[1]} --last {DAYS[1]}"
    )
    assert main([*command.split(), "--again"], spark) == 0
    expected_outcomes = ["MATCHED", "MATCHED", "MISSING_IN_B"]
    assert_same_rows(
        runs.outcome_counts(),
        [
            (day, outcome, f"2024070{day.day + 1}T000000Z", 1)
            for day, outcome in zip(DAYS, expected_outcomes)
        ],
    )
