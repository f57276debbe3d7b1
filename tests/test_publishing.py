"""Test warehouse loading, the quality gate, and run restarts."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.helpers import to_multiset, list_data_files, get_executed_plan, feed, trade
from tieout import reconcile
from tieout.labels import QUARANTINE, RECONCILED
from tieout.operators.dashboard import VIEWS, register_temp_views
from tieout.plans.full_run import FullRun
from tieout.plans.publish import (
    create_views,
    load_results,
    published_rows,
    verify_and_publish,
)
from tieout.plans.reconcile import CountMismatchError, store_outcomes
from tieout.queries import dashboard
from tieout.queries.tables import RUN, SPEC, create_warehouse_with_prior_run
from tieout.session import temporary_settings
from tieout.sources.feeds import FeedPaths, write_feed
from tieout.sources.results import StoredResults
from tieout.sources.warehouse import MissingTableError, Warehouse
from tieout.spec import SpecError

ROWS_A = [trade(1), trade(2), trade(3)]
ROWS_B = [trade(1), trade(2, amount="$1.00")]
EXPECTED_COUNTS = {"MATCHED": 1, "AMOUNT_BREAK": 1, "MISSING_IN_B": 1}


def count_rows_by_table_and_run(warehouse):
    return to_multiset(published_rows(warehouse).select("table_name", "run_id"))


NEW_RUN_ONLY = {(RECONCILED, RUN.run_id): 2, (QUARANTINE, RUN.run_id): 1}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    stored_results = StoredResults(spark, str(tmp_path_factory.mktemp("results")))
    store_outcomes(
        reconcile(feed(spark, *ROWS_A), feed(spark, *ROWS_B), SPEC), stored_results, RUN
    )
    return stored_results


@pytest.fixture
def warehouse(spark, data_dirs):
    return create_warehouse_with_prior_run(spark, data_dirs["awkward"])


@pytest.fixture
def feeds(spark, tmp_path):
    paths = FeedPaths.under(str(tmp_path))
    write_feed(feed(spark, *ROWS_A), paths.feed_a)
    write_feed(feed(spark, *ROWS_B), paths.feed_b)
    return paths


def test_results_are_stored_with_microsecond_timestamps(results):
    for path in Path(results.root).rglob("*.parquet"):
        assert pq.read_schema(path).field("loaded_at").type.unit == "us"


def test_tables_are_partitioned_by_month_and_clustered_by_label(warehouse):
    for target, label_col in ((RECONCILED, "status"), (QUARANTINE, "reason")):
        assert all(field.nullable for field in warehouse.table(target).schema)
        for path in Path(warehouse.location, target).rglob("*.parquet"):
            labels = pq.ParquetFile(path).read()[label_col].to_pylist()
            assert labels == sorted(labels)
    july_df = warehouse.table(RECONCILED).filter("trade_month = DATE '2024-07-01'")
    assert {row.date_a.month for row in july_df.collect()} == {7}
    assert "PartitionFilters: [isnotnull(trade_month" in get_executed_plan(july_df)


def test_load_removes_stale_partitions_in_dynamic_overwrite_mode(
    spark, results, warehouse
):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for _ in range(2):
            assert load_results(results.paths, warehouse) == {
                RECONCILED: 2,
                QUARANTINE: 1,
            }
    assert count_rows_by_table_and_run(warehouse) == NEW_RUN_ONLY


def test_load_fails_when_table_is_missing(spark, results):
    with pytest.raises(MissingTableError):
        load_results(results.paths, Warehouse(spark, "never_set_up"))


def test_loading_corrupt_results_leaves_tables_unchanged(warehouse, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "part-0.parquet").write_text("cut short in transit")
    counts_before = count_rows_by_table_and_run(warehouse)
    with pytest.raises(Py4JJavaError, match="part-0.parquet"):
        load_results(dict.fromkeys([RECONCILED, QUARANTINE], str(tmp_path)), warehouse)
    assert count_rows_by_table_and_run(warehouse) == counts_before


@pytest.mark.parametrize("failing", [RECONCILED, QUARANTINE])
def test_partial_write_leaves_target_and_subsequent_tables_unchanged(
    results, warehouse, monkeypatch, failing
):
    original_lay_out = Warehouse.lay_out
    counts_before = count_rows_by_table_and_run(warehouse)

    def fail_on_second_row(self, target, df):
        if target != failing:
            return original_lay_out(self, target, df)
        first_row_or_error = (
            "monotonically_increasing_id() = 0 OR raise_error('disk lost')"
        )
        return original_lay_out(self, target, df.union(df)).filter(first_row_or_error)

    with monkeypatch.context() as patcher, pytest.raises(Exception, match="disk lost"):
        patcher.setattr(Warehouse, "lay_out", fail_on_second_row)
        load_results(results.paths, warehouse)
    loaded_tables = [RECONCILED] if failing == QUARANTINE else []
    expected = {
        key: count
        for key, count in counts_before.items()
        if key[0] not in loaded_tables
    }
    assert count_rows_by_table_and_run(warehouse) == expected | {
        key: count for key, count in NEW_RUN_ONLY.items() if key[0] in loaded_tables
    }
    load_results(results.paths, warehouse)
    assert count_rows_by_table_and_run(warehouse) == NEW_RUN_ONLY


def test_next_load_completes_swap_interrupted_before_view_update(
    results, warehouse, monkeypatch
):
    original_show = Warehouse._show
    counts_before = count_rows_by_table_and_run(warehouse)

    def fail_on_new_copy(self, target, copy):
        if copy == 0:
            raise ConnectionError("power cut")
        original_show(self, target, copy)

    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(Warehouse, "_show", fail_on_new_copy)
        warehouse.publish(QUARANTINE, results.read(QUARANTINE))
    assert count_rows_by_table_and_run(warehouse) == counts_before
    assert warehouse.stage(QUARANTINE, results.read(QUARANTINE).filter("false")) == (
        1,
        0,
    )
    assert warehouse.table(QUARANTINE).count() == 1


def test_create_tables_preserves_and_registers_existing_data(spark, warehouse):
    counts_before = count_rows_by_table_and_run(warehouse)
    new_warehouse = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
    for instance in (warehouse, new_warehouse):
        instance.create_tables()
        assert count_rows_by_table_and_run(instance) == counts_before


def test_views_reflect_subsequent_load(results, warehouse):
    create_views(warehouse)
    assert warehouse.table("fct_quarantine_exceptions").count() > 100
    load_results(results.paths, warehouse)
    assert [warehouse.table(view.name).count() for view in VIEWS] == [2, 1, 1, 6]
    assert (
        dict(warehouse.table("v_break_type_distribution").collect())["Amount Break"]
        == 1
    )


def test_dashboard_queries_register_temp_views(spark, data_dirs):
    distribution_df = dashboard.break_type_distribution(spark, data_dirs["awkward"])
    dashboard.quarantine_exceptions(spark, data_dirs["awkward"])
    assert all(spark.sql(f"SELECT * FROM {view.name}").count() for view in VIEWS)
    assert to_multiset(spark.table("v_break_type_distribution")) == to_multiset(
        distribution_df
    )


def test_all_temp_views_can_be_registered_from_stored_results(spark, results):
    register_temp_views(results.read(RECONCILED), results.read(QUARANTINE))
    assert [spark.table(view.name).count() for view in VIEWS] == [2, 1, 1, 6]


@pytest.mark.parametrize(
    "expected", [EXPECTED_COUNTS, {**EXPECTED_COUNTS, "DATE_BREAK": 0}, {}, None]
)
def test_quality_gate_publishes_when_expected_counts_match_or_are_absent(
    results, warehouse, tmp_path, expected
):
    manifest_path = tmp_path / "manifest.json"
    if expected is not None:
        manifest_path.write_text(json.dumps({"expected": expected}))
    verify_and_publish(results, str(manifest_path), warehouse)
    assert count_rows_by_table_and_run(warehouse) == NEW_RUN_ONLY


@pytest.mark.parametrize(
    ("expected", "label"),
    [
        ({**EXPECTED_COUNTS, "MATCHED": 2}, "MATCHED"),
        ({**EXPECTED_COUNTS, "UNKNOWN": 1}, "UNKNOWN"),
        (dict(list(EXPECTED_COUNTS.items())[:2]), "MISSING_IN_B"),
    ],
)
def test_quality_gate_reports_mismatch_and_leaves_warehouse_unchanged(
    results, warehouse, tmp_path, expected, label
):
    (tmp_path / "manifest.json").write_text(json.dumps({"expected": expected}))
    files_before = list_data_files(warehouse.location)
    with pytest.raises(CountMismatchError, match=label) as exc_info:
        verify_and_publish(results, str(tmp_path / "manifest.json"), warehouse)
    assert [mismatch[0] for mismatch in exc_info.value.check.mismatches] == [label]
    assert list_data_files(warehouse.location) == files_before


def test_restart_completes_run_without_rereading_feeds(warehouse, feeds, tmp_path):
    partial_result = FullRun(f"{tmp_path}/run", feeds, warehouse).execute(
        RUN, through="load_reconciled"
    )
    assert partial_result.loaded == {RECONCILED: 2}
    assert (QUARANTINE, RUN.run_id) not in count_rows_by_table_and_run(warehouse)
    reconciled_files = list_data_files(f"{warehouse.location}/{RECONCILED}")

    with pytest.raises(SpecError, match="folder of its own"):
        FullRun(
            f"{tmp_path}/run", FeedPaths(feeds.feed_a, f"{tmp_path}/other"), warehouse
        ).execute()
    for path in (feeds.feed_a, feeds.feed_b):
        write_feed(warehouse.spark.range(0).toDF("gone"), path)
    resumed_run = FullRun(f"{tmp_path}/run", feeds, warehouse)
    assert resumed_run.execute().run == RUN
    assert count_rows_by_table_and_run(warehouse) == NEW_RUN_ONLY
    assert list_data_files(f"{warehouse.location}/{RECONCILED}") == reconciled_files

    final_files = list_data_files(warehouse.location)
    assert resumed_run.execute().loaded == {RECONCILED: 2, QUARANTINE: 1}
    assert list_data_files(warehouse.location) == final_files


def test_step_with_truncated_checkpoint_is_rerun(warehouse, feeds, tmp_path):
    (tmp_path / "run/steps").mkdir(parents=True)
    (tmp_path / "run/steps/reconcile.json").write_text("")
    FullRun(f"{tmp_path}/run", feeds, warehouse).execute(RUN)
    assert count_rows_by_table_and_run(warehouse) == NEW_RUN_ONLY
