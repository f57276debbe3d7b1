"""Micro-batch tests for the streaming jobs: intermediate state, state eviction and crash recovery."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_same_rows,
    to_multiset,
    list_data_files,
    get_executed_plan,
    feed,
    trade,
    lower_size_thresholds,
    read_new_rows,
)
from tieout import outcome_ledger, reconcile
from tieout.operators import skew
from tieout.operators.frames import union_sides
from tieout.plans.revisions import RevisableResults
from tieout.queries.tables import RUN, SPEC
from tieout.sources import segments
from tieout.sources.files import AtomicValueStore
from tieout.sources.parquet import PartitionedTable
from tieout.streaming import deadlines, intake, monitoring, reconciliation
from tieout.streaming.runtime import Inbox, StreamJob, await_all
from tieout.streaming.watermarks import LATE, WatermarkedBatch

START = datetime(2024, 7, 1)
DAY = timedelta(hours=24)
TICK = timedelta(microseconds=1)
SENTINEL_TIMESTAMP = datetime(9999, 12, 31)


@pytest.fixture
def job(tmp_path):
    return StreamJob(str(tmp_path), state_partitions=2)


def make_inboxes(spark, job, **options):
    return [Inbox.of_feed(spark, job.path(f"inbox_{side}"), **options) for side in "ab"]


def deliver(inboxes, *batches):
    for inbox, rows in zip(inboxes, batches):
        inbox.deliver(feed(inbox.spark, *rows).coalesce(1))


def drain_queries(queries):
    await_all(*queries)


def crash_at_commit(monkeypatch, start_job, table_name, recorded):
    """Crash a job after it writes a batch's files: just after the table commits if ``recorded``, else just before."""
    original_set = AtomicValueStore.set

    def failing_set(store, value):
        if recorded or f"/{table_name}/" not in store.path:
            original_set(store, value)
        if f"/{table_name}/" in store.path:
            raise ConnectionError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(AtomicValueStore, "set", failing_set)
        drain_queries(start_job())


def crash_after_writing(monkeypatch, start_job, method_name, mid_swap):
    """Crash a job after it writes a batch but before the batch is checkpointed.

    With ``mid_swap``, simulate a crash during the partition swap: old files are deleted and new ones are missing.
    """
    original_write = getattr(PartitionedTable, method_name)

    def write_then_fail(table, *args):
        files_before = list_data_files(table.path)
        original_write(table, *args)
        for name in list_data_files(table.path) - files_before if mid_swap else ():
            if name.startswith(table.partition_column):
                Path(table.path, name).unlink()
        raise ConnectionError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(PartitionedTable, method_name, write_then_fail)
        drain_queries(start_job())


@pytest.mark.parametrize("recorded", [False, True])
def test_results_match_full_reconciliation_after_each_batch_and_crash_recovery(
    spark, job, monkeypatch, recorded
):
    inboxes = make_inboxes(spark, job)
    results = RevisableResults(spark, job.path("results"))
    batches = [
        ([trade(1), trade(2), trade(None)], [trade(2)]),
        ([trade(None)], [trade("01", amount="$5"), trade(3)]),
        ([trade(3), trade(2)], []),
    ]

    def start_job():
        return reconciliation.start_reconciliation(
            *[inbox.stream() for inbox in inboxes], results, job, RUN
        )

    for batch_no, batch in enumerate(batches, start=1):
        deliver(inboxes, *batch)
        if batch_no == 2:
            crash_at_commit(monkeypatch, start_job, "quarantine", recorded)
        drain_queries(start_job())
        full_feeds = [
            feed(spark, *[row for prior in batches[:batch_no] for row in prior[side]])
            for side in (0, 1)
        ]
        assert_same_rows(
            results.ledger().drop("revision"),
            outcome_ledger(reconcile(*full_feeds, SPEC), SPEC),
        )


@pytest.mark.parametrize("large", [False, True])
def test_batch_replaces_only_previously_stored_trades(spark, job, monkeypatch, large):
    if large:
        lower_size_thresholds(monkeypatch)
    inboxes = make_inboxes(spark, job)
    results = RevisableResults(spark, job.path("results"))
    results.load(union_sides(feed(spark, trade(7)), feed(spark)), RUN)

    def start_job():
        return reconciliation.start_reconciliation(
            *[inbox.stream() for inbox in inboxes], results, job, RUN
        )

    deliver(inboxes, [trade(1), trade(2)], [])
    drain_queries(start_job())
    files_before = list_data_files(results.root)
    matching_trades = [trade(trade_id) for trade_id in range(3, 50)]
    deliver(inboxes, matching_trades, [trade(1), *matching_trades])
    crash_at_commit(monkeypatch, start_job, "seen", recorded=True)
    drain_queries(start_job())
    assert {
        row["trade"]
        for row in read_new_rows(results.root, files_before)
        if row["_is_marker"]
    } == {1, 7}
    assert to_multiset(results.ledger().select("outcome")) == {
        ("MATCHED",): 48,
        ("MISSING_IN_B",): 1,
    }


@pytest.mark.parametrize("large", [False, True])
def test_history_lookup_scans_only_results_and_handles_irregular_and_duplicate_ids(
    spark, job, monkeypatch, large
):
    if large:
        lower_size_thresholds(monkeypatch)
    inboxes = make_inboxes(spark, job)
    results = RevisableResults(spark, job.path("results"))
    batches = [
        (
            [trade(1), trade(2), trade(2), trade(None), trade(4, amount=None)],
            [trade(""), trade(0), trade(3)],
        ),
        ([trade("+3"), trade(None)], [trade("01"), trade(2), trade(0)]),
        ([trade(1)], [trade(4), trade("03"), trade(5, received_at=None)]),
    ]
    scanned_tables = []

    def spy_lookup_join(df, *args, **kwargs):
        joined_df = skew.lookup_join(df, *args, **kwargs)
        if "side" not in df.columns:
            scanned_tables.append(
                {path.partition(job.root)[2].split("/")[1] for path in df.inputFiles()}
            )
            assert large or get_executed_plan(joined_df).count("BroadcastHashJoin") == 1
        return joined_df

    monkeypatch.setattr(reconciliation, "lookup_join", spy_lookup_join)
    for batch in batches:
        deliver(inboxes, *batch)
        drain_queries(
            reconciliation.start_reconciliation(
                *[inbox.stream() for inbox in inboxes], results, job, RUN
            )
        )
    full_feeds = [
        feed(spark, *[row for batch in batches for row in batch[side]])
        for side in (0, 1)
    ]
    assert_same_rows(
        results.ledger().drop("revision"),
        outcome_ledger(reconcile(*full_feeds, SPEC), SPEC),
    )
    assert scanned_tables == [{"results"}, {"results"}]


def test_segment_count_stays_bounded_without_rewriting_unchanged_trades(
    spark, job, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 2)
    inboxes = make_inboxes(spark, job)
    results = RevisableResults(spark, job.path("results"))
    first_batch = map(trade, range(1, 200)), map(trade, range(100, 200))
    for batch_no, batch in enumerate(
        [first_batch, *[([], [trade(trade_id)]) for trade_id in range(1, 6)]]
    ):
        deliver(inboxes, *batch)
        files_before = list_data_files(job.root)
        drain_queries(
            reconciliation.start_reconciliation(
                *[inbox.stream() for inbox in inboxes], results, job, RUN
            )
        )
        assert not batch_no or {
            row["trade"] for row in read_new_rows(job.root, files_before)
        } <= set(range(batch_no + 1))
    assert len(list(Path(job.path("seen")).glob("segment_*"))) <= 4
    assert to_multiset(results.ledger().select("outcome")) == {
        ("MATCHED",): 105,
        ("MISSING_IN_B",): 94,
    }


def test_rows_are_buffered_for_a_day_then_emitted_and_evicted(spark, job, monkeypatch):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 1)
    inboxes = make_inboxes(spark, job, heartbeats=True)

    def start_job():
        return deadlines.start_deadline_matching(
            *[inbox.stream() for inbox in inboxes], job, SPEC
        )

    def run_job():
        drain_queries(start_job())
        buffered_ids = sorted(
            row.id for row in deadlines.waiting_table(spark, job, SPEC).read().collect()
        )
        return buffered_ids, to_multiset(
            deadlines.read_matches(spark, job).select("id", "outcome")
        )

    deliver(inboxes, [trade(1), trade(2), trade(3), trade(4, amount=None)], [trade(1)])
    assert run_job() == ([1, 1, 2, 3], {(1, "MATCHED"): 1})
    deliver(
        inboxes,
        [],
        [trade(2, received_at=START + DAY), trade(3, received_at=START + DAY + TICK)],
    )
    for inbox in inboxes:
        inbox.send_heartbeat(START + 1.5 * DAY)
    crash_at_commit(monkeypatch, start_job, "waiting", recorded=False)
    expected_outcomes = {(1, "MATCHED"): 1, (2, "MATCHED"): 1, (3, "MISSING_IN_B"): 1}
    assert run_job() == ([1, 1, 2, 2, 3, 3], expected_outcomes)
    deliver(inboxes, *[[trade(5, received_at=START + 4 * DAY)]] * 2)
    crash_at_commit(monkeypatch, start_job, "waiting", recorded=True)
    assert run_job() == (
        [5, 5],
        {**expected_outcomes, (3, "MISSING_IN_A"): 1, (5, "MATCHED"): 1},
    )
    assert to_multiset(
        spark.read.parquet(job.path("quarantine")).select("id", "reason_column")
    ) == {("4", "amount_a"): 1}


@pytest.mark.parametrize(
    "first",
    [datetime(2024, 3, 9, 12), datetime(2024, 11, 2, 12), datetime(1969, 12, 31)],
)
def test_deadline_is_24_hours_across_dst_and_before_epoch(spark, job, first):
    inboxes = make_inboxes(spark, job, heartbeats=True)
    rows_a = [trade(1, received_at=first), trade(2, received_at=first)]
    deliver(
        inboxes,
        rows_a,
        [trade(1, received_at=first + DAY), trade(2, received_at=first + DAY + TICK)],
    )
    for inbox in inboxes:
        inbox.send_heartbeat()
    drain_queries(
        deadlines.start_deadline_matching(
            *[inbox.stream() for inbox in inboxes], job, SPEC
        )
    )
    expected = [
        (1, first, "MATCHED"),
        (2, first, "MISSING_IN_B"),
        (2, None, "MISSING_IN_A"),
    ]
    assert_same_rows(deadlines.read_matches(spark, job).drop("received_b"), expected)


def test_every_csv_inbox_row_is_emitted_or_stored_as_late(spark, job, caplog):
    inbox = make_inboxes(spark, job, file_format="csv", heartbeats=True)[0]
    first_batch = [trade(1), trade(2, received_at=SENTINEL_TIMESTAMP)]
    second_batch = [
        trade(3, received_at=START - 2 * DAY),
        trade(4, received_at=None),
        trade(5, received_at=START + DAY),
    ]
    for rows in (first_batch, second_batch, None):
        if rows:
            deliver([inbox], rows)
        else:
            inbox.send_heartbeat()
        drain_queries(intake.start_deduplication(inbox.stream(), job, SPEC))
    assert_same_rows(job.read_reported(spark, intake.DELIVERIES).select("id"), "125")
    assert_same_rows(job.read_reported(spark, LATE).drop("side"), second_batch[:2])
    assert "batch 1: 2 rows came after the watermark" in caplog.text


def test_final_heartbeat_flushes_sentinel_timestamp_rows_and_later_rows_are_late(
    spark, job
):
    inboxes = make_inboxes(spark, job, heartbeats=True)
    for batch in (
        ([trade(1, received_at=SENTINEL_TIMESTAMP)], [trade(2)]),
        ([trade(2)], []),
    ):
        deliver(inboxes, *batch)
        for inbox in inboxes:
            inbox.send_heartbeat()
        drain_queries(
            deadlines.start_deadline_matching(
                *[inbox.stream() for inbox in inboxes], job, SPEC
            )
        )
    outcomes_df = deadlines.read_matches(spark, job).select("id", "outcome")
    assert_same_rows(outcomes_df, [(1, "MISSING_IN_B"), (2, "MISSING_IN_A")])
    assert_same_rows(job.read_reported(spark, LATE).select("side", "id"), [("a", 2)])


def test_new_hot_key_is_spread_across_tasks_and_matched_correctly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "TILE_ROWS", 10)
    job = StreamJob(str(tmp_path), state_partitions=16)
    burst_times = [START + DAY / 2 + TICK * step for step in range(100)]
    times_a = [START, *burst_times, START + 9 * DAY, START + 9 * DAY, START + 20 * DAY]
    times_b = [
        START,
        *burst_times,
        *[START + DAY * step / 10 for step in range(40)],
        START + 20 * DAY,
    ]
    inboxes = make_inboxes(spark, job, heartbeats=True)
    for batch in (slice(1), slice(1, None)):
        deliver(
            inboxes,
            *[
                [trade(7, received_at=time) for time in times[batch]]
                for times in (times_a, times_b)
            ],
        )
        drain_queries(
            deadlines.start_deadline_matching(
                *[inbox.stream() for inbox in inboxes], job, SPEC
            )
        )
    pairs = [
        (7, a, b, "MATCHED") for a in times_a for b in times_b if abs(a - b) <= DAY
    ]
    only_a = [
        (7, a, None, "MISSING_IN_B")
        for a in times_a
        if a not in {pair[1] for pair in pairs}
    ]
    only_b = [
        (7, None, b, "MISSING_IN_A")
        for b in times_b
        if b not in {pair[2] for pair in pairs}
    ]
    assert_same_rows(deadlines.read_matches(spark, job), pairs + only_a + only_b)
    rows_per_task = [
        pq.read_metadata(path).num_rows
        for path in Path(job.path(deadlines.MATCHES)).rglob("*.parquet")
    ]
    assert 4 * max(rows_per_task) < len(pairs)


@pytest.mark.parametrize("dense", [False, True])
def test_irregular_and_duplicate_rows_are_emitted_once_using_one_join_unless_dense(
    spark, job, monkeypatch, dense
):
    if dense:
        lower_size_thresholds(monkeypatch)
        monkeypatch.setattr(skew, "TILE_ROWS", 3)
    inboxes = make_inboxes(spark, job, heartbeats=True)
    join_counts = []
    original_report = WatermarkedBatch.report

    def count_joins(batch, table_name, df):
        if table_name == deadlines.MATCHES and not dense:
            join_counts.append(get_executed_plan(df).count("Join "))
        original_report(batch, table_name, df)

    monkeypatch.setattr(WatermarkedBatch, "report", count_joins)
    deadline = START + DAY
    past_deadline = START + DAY + TICK
    invalid_rows = [
        trade(None),
        trade(""),
        trade(2, amount=None),
        trade(2, received_at=None),
    ]
    first_batch = [trade(1), trade(1), trade(2), trade(2), trade(3)], [
        trade("01"),
        trade(3),
        trade(4),
        *invalid_rows,
    ]
    second_batch = [trade(4, received_at=past_deadline)], [
        trade(key, amount="$1", received_at=deadline) for key in (1, 3)
    ]
    for batch in (first_batch, second_batch):
        deliver(inboxes, *batch)
        for inbox in inboxes:
            inbox.send_heartbeat(START if batch is first_batch else None)
        drain_queries(
            deadlines.start_deadline_matching(
                *[inbox.stream() for inbox in inboxes], job, SPEC
            )
        )
    pairs = [
        (key, START, *b)
        for key in (1, 1, 3)
        for b in ((START, "MATCHED"), (deadline, "AMOUNT_BREAK"))
    ]
    only_a = [
        (key, time, None, "MISSING_IN_B")
        for key, time in ((2, START), (2, START), (4, past_deadline))
    ]
    assert_same_rows(
        deadlines.read_matches(spark, job),
        [*pairs, *only_a, (4, None, START, "MISSING_IN_A")],
    )
    assert dense or join_counts == [1, 1]


def test_heartbeat_does_not_merge_two_deliveries_of_an_all_null_row(spark, job):
    inbox = make_inboxes(spark, job, heartbeats=True)[0]
    deliver(
        [inbox], [(*[None] * len(SPEC.names), time) for time in (START, START + DAY)]
    )
    inbox.send_heartbeat(START + DAY / 2)
    inbox.send_heartbeat()
    drain_queries(intake.start_deduplication(inbox.stream(), job, SPEC))
    deliveries_df = job.read_reported(spark, intake.DELIVERIES).select(
        "first_received", "copies"
    )
    assert_same_rows(deliveries_df, [(START, 1), (START + DAY, 1)])


def test_deduplication_session_extends_across_restarts_until_gap_elapses(spark, job):
    inbox = make_inboxes(spark, job, heartbeats=True)[0]
    state_row_counts = []
    for received_at in (START, START + DAY - TICK, START + 2 * DAY - TICK, None):
        if received_at:
            deliver([inbox], [trade(1, received_at=received_at)])
        else:
            inbox.send_heartbeat()
        drain_queries(intake.start_deduplication(inbox.stream(), job, SPEC))
        state_row_counts.append(intake.open_deliveries(spark, job, SPEC).read().count())
    deliveries_df = job.read_reported(spark, intake.DELIVERIES).select(
        "first_received", "copies"
    )
    assert_same_rows(deliveries_df, [(START, 2), (START + 2 * DAY - TICK, 1)])
    assert state_row_counts == [1, 1, 2, 0]


@pytest.mark.parametrize("mid_swap", [False, True])
def test_health_metrics_are_current_after_each_batch_and_crash_recovery(
    spark, job, monkeypatch, mid_swap
):
    inboxes = make_inboxes(spark, job)

    def start_job():
        return monitoring.start_feed_health(
            *[inbox.stream() for inbox in inboxes], job, SPEC
        )

    def run_and_read_metrics():
        drain_queries(start_job())
        return to_multiset(
            monitoring.get_health_table(spark, job)
            .read()
            .select("side", "row_count", "invalid_share")
        )

    deliver(inboxes, [trade(1)], [trade(0)])
    assert run_and_read_metrics() == {("a", 1, 0.0): 4, ("b", 1, 1.0): 4}
    deliver(inboxes, [], [trade(2, received_at=START + DAY / 4)])
    crash_after_writing(monkeypatch, start_job, "upsert", mid_swap)
    assert run_and_read_metrics() == {
        ("a", 1, 0.0): 4,
        ("b", 1, 1.0): 1,
        ("b", 2, 0.5): 3,
        ("b", 1, 0.0): 1,
    }
    deliver(inboxes, [], [trade(3, received_at=START + DAY / 4)] * 2)
    assert run_and_read_metrics() == {
        ("a", 1, 0.0): 4,
        ("b", 1, 1.0): 1,
        ("b", 4, 0.25): 3,
        ("b", 3, 0.0): 1,
    }


def test_running_validation_stream_picks_up_new_files(spark, tmp_path):
    job = StreamJob(str(tmp_path), interval="100 milliseconds")
    inbox = Inbox.of_feed(spark, job.path("inbox"), file_format="csv")
    deliver([inbox], [trade(1), trade(2, card_id="")])
    queries = intake.start_validation(inbox.stream(), "b", job, SPEC)
    deliver([inbox], [trade(3, received_at=START - 900 * DAY)])
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert to_multiset(spark.read.parquet(job.path(intake.ACCEPTED)).select("id")) == {
        (1,): 1,
        (3,): 1,
    }
    assert to_multiset(
        spark.read.parquet(job.path("quarantine")).select("id", "reason")
    ) == {("2", "NULL_VALUE"): 1}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
