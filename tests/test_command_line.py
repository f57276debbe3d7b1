"""Test every CLI command end to end, covering options, output files and exit codes."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.helpers import (
    assert_same_rows,
    to_multiset,
    list_data_files,
    feed,
    run_sql,
    trade,
)
from tieout.cli import COMMANDS, main
from tieout.plans.publish import published_rows
from tieout.plans.revisions import CorrectedFeeds, RevisableResults
from tieout.queries import feeds_sql, revisions_sql
from tieout.queries.tables import RUN, create_warehouse
from tieout.sources.feeds import FeedPaths, read_feed, write_feed
from tieout.sources.warehouse import Warehouse
from tieout.streaming.runtime import Inbox

ROWS_BY_SIDE = {
    "a": [trade(1), trade(2), trade(3)],
    "b": [trade(1), trade(2, amount="$1.00")],
}


@pytest.fixture
def feeds(spark, tmp_path):
    paths = FeedPaths.under(str(tmp_path))
    write_feed(feed(spark, *ROWS_BY_SIDE["a"]), paths.feed_a)
    write_feed(feed(spark, *ROWS_BY_SIDE["b"]), paths.feed_b)
    return paths


def command(spark, cmd):
    return main(cmd.split(), spark)


def test_reconcile_reports_failure_by_exit_status(spark, feeds, tmp_path, capsys):
    feed_args = f"--feed-a {feeds.feed_a} --feed-b {feeds.feed_b}"
    cmd = f"reconcile {feed_args} --results {tmp_path}/out --manifest {feeds.manifest}"
    assert command(spark, f"{cmd} --run-time 2025-01-01") == 0
    assert RUN.run_id in capsys.readouterr().out
    assert (
        command(spark, f"audit --results {tmp_path}/out --failures {tmp_path}/failures")
        == 0
    )
    assert (
        command(
            spark,
            f"audit --results {tmp_path}/out --failures {tmp_path}/failures --run-time 2012-01-01",
        )
        == 1
    )
    assert (
        command(spark, f"load --results {tmp_path}/out --namespace never_set_up") == 2
    )
    assert (
        command(
            spark,
            f"load --results {tmp_path}/out --namespace {create_warehouse(spark).namespace}",
        )
        == 0
    )
    Path(feeds.manifest).write_text(json.dumps({"expected": {"MATCHED": 3}}))
    assert command(spark, cmd) == 1
    assert "MATCHED found 1, expected 3" in capsys.readouterr().err
    assert command(spark, cmd.replace("feed_a", "nowhere")) == 2


def test_run_builds_reconciles_and_publishes(spark, tmp_path):
    write_feed(
        feed(spark, *[trade(trade_id) for trade_id in range(1, 200)]),
        f"{tmp_path}/source",
    )
    feed_args = f"--feed-a {tmp_path}/a --feed-b {tmp_path}/b"
    path_args = (
        f"{feed_args} --manifest {tmp_path}/manifest.json --source {tmp_path}/source"
    )
    sampling_args = '--seed 7 --weights {"id_shift":0.2}'
    assert (
        command(spark, f"setup --namespace from_cli --location {tmp_path}/tables") == 0
    )
    assert (
        command(
            spark,
            f"run --folder {tmp_path}/run --namespace from_cli {path_args} {sampling_args}",
        )
        == 0
    )
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert (manifest["seed"], manifest["weights"]["id_shift"]) == (7, 0.2)
    outcome_counts_df = (
        published_rows(Warehouse(spark, "from_cli")).groupBy("outcome").count()
    )
    assert dict(outcome_counts_df.collect()) == manifest["expected"]
    assert command(spark, f"build-feeds {path_args} {sampling_args}") == 0
    assert json.loads((tmp_path / "manifest.json").read_text()) == manifest


def test_suggested_spec_is_usable_without_edits(spark, tmp_path, capsys):
    csv_lines = [f"{i},{i % 3}.50,0{i}/07/2024 10:00,note" for i in range(1, 10)]
    (tmp_path / "book.csv").write_text(
        "\n".join(["ticket,price,booked,free text", *csv_lines])
    )
    feed_args = f"--feed-a {tmp_path}/book.csv --feed-b {tmp_path}/book.csv"
    assert command(spark, f"suggest-spec {feed_args}") == 0
    (tmp_path / "spec.json").write_text(capsys.readouterr().out)
    assert (
        command(
            spark,
            f"run {feed_args} --spec {tmp_path}/spec.json --folder {tmp_path}/run --namespace tickets --setup",
        )
        == 0
    )
    assert to_multiset(spark.table("tickets.reconciled").select("status")) == {
        ("MATCHED",): 9
    }


@pytest.mark.parametrize("name", [subcommand.name for subcommand in COMMANDS])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: tieout {name}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "build-feeds --source {0}/feed_a --feed-a {0}/feed_a/ --feed-b {0}/b --manifest {0}/manifest.json",
        "reconcile --feed-a {0}/feed_a --feed-b {0}/feed_b --results {0}/out --ledger {0}",
        "load --results {0} --namespace in_place --location file://{0} --setup",
        "repair --results {0} --output {0}/feed_a/..",
        "report --name dashboard_kpis --tables {0} --output {0}",
    ],
)
def test_no_command_overwrites_its_own_input(spark, feeds, tmp_path, capsys, line):
    files_before = list_data_files(tmp_path)
    assert command(spark, line.format(tmp_path)) == 2
    assert "is overwritten" in capsys.readouterr().err
    assert list_data_files(tmp_path) == files_before


def test_remix_randomizes_weights_and_is_reproducible_with_seed(spark, feeds, tmp_path):
    def build_manifest(options):
        output_args = (
            f"--feed-a {tmp_path}/a --feed-b {tmp_path}/b --manifest {feeds.manifest}"
        )
        assert (
            command(
                spark, f"build-feeds --source {feeds.feed_a} {output_args} {options}"
            )
            == 0
        )
        return json.loads(Path(feeds.manifest).read_text())

    first_manifest = build_manifest("--remix")
    assert build_manifest("--remix")["weights"] != first_manifest["weights"]
    assert build_manifest(f"--remix --seed {first_manifest['seed']}") == first_manifest


def test_report_writes_output_and_leaves_no_checkpoint_files(
    spark, data_dirs, tmp_path, capsys
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    report_cmd = f"report --tables {data_dirs['awkward']} --run-time 2025-01-01 --name"
    assert command(spark, f"{report_cmd} double_bookings --output {tmp_path}") == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        run_sql(data_dirs["awkward"], feeds_sql.DOUBLE_BOOKINGS)[1],
    )
    assert list_data_files(checkpoint_dir) == files_before
    assert [
        command(spark, cmd)
        for cmd in (
            f"{report_cmd} dashboard_kpis",
            "list-reports",
            f"{report_cmd} nothing",
        )
    ] == [0, 0, 2]
    stdout = capsys.readouterr().out
    assert "total_exposure_usd" in stdout and "double_bookings: One purchase" in stdout


def test_land_ingests_csv_deliveries(spark, data_dirs, tmp_path):
    lines_path = f"{data_dirs['awkward']}/feed_lines.parquet"
    assert (
        command(
            spark,
            f"land --lines {lines_path} --feed {tmp_path}/feed --rejects {tmp_path}/rejects",
        )
        == 0
    )
    _, expected_rows = run_sql(data_dirs["awkward"], feeds_sql.INGEST_CSV_DELIVERIES)
    assert_same_rows(
        read_feed(spark, f"{tmp_path}/feed"), [row[2:] for row in expected_rows]
    )


def test_corrections_are_merged_incrementally(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    feed_args = f"--feed-a {data_dir}/feed_a.parquet --feed-b {data_dir}/feed_b.parquet"
    for batch in (0, 1):
        corrections_df = spark.read.parquet(
            f"{data_dir}/feed_corrections.parquet"
        ).filter(f"correction_id % 2 = {batch}")
        corrections_df.write.parquet(f"{tmp_path}/batch{batch}")
        assert (
            command(
                spark,
                f"correct-feeds {feed_args} --corrections {tmp_path}/batch{batch} --folder {tmp_path}/f",
            )
            == 0
        )
    _, expected_feed_rows = run_sql(data_dir, revisions_sql.APPLY_FEED_CORRECTIONS)
    assert_same_rows(CorrectedFeeds(spark, f"{tmp_path}/f").read(), expected_feed_rows)
    assert (
        command(
            spark,
            f"export-feeds --folder {tmp_path}/f --feed-a {tmp_path}/a --feed-b {tmp_path}/b",
        )
        == 0
    )
    assert_same_rows(
        read_feed(spark, f"{tmp_path}/b"),
        [row[1:-1] for row in expected_feed_rows if row[0] == "b"],
    )
    cmd = f"correct-results {feed_args} --corrections {tmp_path}/batch* --folder {tmp_path}/r --run-time 2025-01-01"
    assert command(spark, cmd) == 0
    _, expected_ledger_rows = run_sql(
        data_dir, revisions_sql.RECONCILE_AFTER_CORRECTIONS
    )
    assert_same_rows(
        RevisableResults(spark, f"{tmp_path}/r").ledger().drop("revision"),
        [row[:-1] for row in expected_ledger_rows],
    )
    export_cmds = [
        f"export-results --folder {tmp_path}/{folder} --output {tmp_path}/plain"
        for folder in ("r", "nowhere")
    ]
    assert [command(spark, export_cmd) for export_cmd in export_cmds] == [0, 2]
    expected_statuses = [
        (row[3],) for row in expected_ledger_rows if row[2] == "reconciled"
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/plain/reconciled").select("status"),
        expected_statuses,
    )


def test_update_matches_late_rows_to_published_rows_and_is_idempotent(
    spark, feeds, data_dirs, tmp_path
):
    warehouse = create_warehouse(spark)
    initial_run_cmd = f"run --feed-a {feeds.feed_a} --feed-b {feeds.feed_b} --folder {tmp_path}/first --run-time 2024-07-01"
    assert command(spark, f"{initial_run_cmd} --namespace {warehouse.namespace}") == 0
    feed(spark).write.parquet(f"{tmp_path}/a")
    feed(spark, trade(2), trade("03"), trade(None)).write.parquet(f"{tmp_path}/b")
    input_args = f"--feed-a {tmp_path}/a --feed-b {tmp_path}/b --corrections {data_dirs['empty']}/feed_corrections.parquet"
    update_cmd = f"update {input_args} --folder {tmp_path}/second --namespace {warehouse.namespace} --run-time"
    assert [
        command(spark, f"{update_cmd} {run_date}")
        for run_date in ("2025-01-01", "2025-01-01", "2025-01-02")
    ] == [0, 0, 2]
    expected = [
        ("20240701T000000Z", "MATCHED"),
        (RUN.run_id, "NULL_VALUE"),
        *[(RUN.run_id, "MATCHED")] * 2,
    ]
    assert_same_rows(published_rows(warehouse).select("run_id", "outcome"), expected)


def test_run_results_are_repaired_carried_forward_and_merged(spark, tmp_path, capsys):
    write_feed(feed(spark, *map(trade, (1, 2, 3, 4))), f"{tmp_path}/a")
    write_feed(feed(spark, trade(1), trade(2, card_id="20.0")), f"{tmp_path}/b")
    feed(spark, trade(3)).write.parquet(f"{tmp_path}/late")
    cmds = [
        f"reconcile --feed-a {tmp_path}/a --feed-b {tmp_path}/b --results {tmp_path}/run",
        f"repair --results {tmp_path}/run --output {tmp_path}/repaired",
        *[
            f"merge-run --results {tmp_path}/{results_dir} --folder {tmp_path}/all"
            for results_dir in ("run", "repaired")
        ],
    ]
    assert [command(spark, cmd) for cmd in cmds] == [0] * len(cmds)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/all").select("id", "status"),
        [(1, "MATCHED"), (2, "MATCHED")],
    )
    late_feed_args = f"--feed-a {tmp_path}/late --feed-b {tmp_path}/late"
    assert (
        command(
            spark,
            f"clear-orphans --results {tmp_path}/repaired {late_feed_args} --output {tmp_path}/open",
        )
        == 0
    )
    assert "STILL_OPEN: 1 rows" in capsys.readouterr().out
    assert to_multiset(spark.read.parquet(f"{tmp_path}/open").select("id")) == {
        ("4",): 1
    }
    assert (
        command(
            spark,
            f"stream-risk --pairs {tmp_path}/run/reconciled --folder {tmp_path}/risk",
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/risk/monthly_risk").first().total_trades == 1


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        ("stream-validate --feed {}/a --side a", "accepted", 4),
        ("stream-resends --feed {}/b", "deliveries", 2),
        ("stream-resends --feed {}/b --close", "deliveries", 3),
        ("stream-reconcile --feed-a {0}/a --feed-b {0}/b", "plain/reconciled", 3),
        ("stream-match --feed-a {0}/a --feed-b {0}/b", "matches", 4),
        ("stream-health --feed-a {0}/a --feed-b {0}/b", "feed_health", 16),
    ],
)
def test_streaming_command_processes_available_csv_files(
    spark, tmp_path, line, table, rows
):
    for side, initial_rows in ROWS_BY_SIDE.items():
        inbox = Inbox.of_feed(spark, f"{tmp_path}/{side}", file_format="csv")
        inbox.deliver(
            feed(spark, *initial_rows, trade(9, received_at=datetime(2024, 8, 1)))
        )
    assert (
        command(spark, f"{line.format(tmp_path)} --format csv --folder {tmp_path}/job")
        == 0
    )
    if line.startswith("stream-reconcile"):
        assert (
            command(
                spark,
                f"export-results --folder {tmp_path}/job/results --output {tmp_path}/job/plain",
            )
            == 0
        )
    assert spark.read.parquet(f"{tmp_path}/job/{table}").count() == rows
