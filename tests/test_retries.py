"""Test that retrying partially completed tasks does not duplicate rows or inflate counts."""

import pytest
from pyspark import TaskContext

from tests.helpers import assert_same_rows, lower_size_thresholds
from tieout import TRADE_FAULTS
from tieout.operators.faults import detect_faults
from tieout.operators.ordered import with_running_aggregates
from tieout.queries.tables import SPEC, read_table
from tieout.session import temporary_settings
from tieout.sources.scratch import materialize_with_count


@pytest.fixture(autouse=True)
def large_routes(spark, monkeypatch):
    lower_size_thresholds(monkeypatch)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits half a batch."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(len(batch) // 2)
                raise ConnectionError("executor lost")
            yield batch

    return df.repartition(3, "id").mapInArrow(inject_failure, df.schema)


def test_retried_rows_are_materialized_and_counted_once(spark):
    materialized_df, row_count = materialize_with_count(
        fail_first_attempt(spark.range(1_000)), "numbers"
    )
    assert (
        row_count
        == materialized_df.count()
        == materialized_df.distinct().count()
        == 1_000
    )


def test_fault_injection_and_detection_are_unaffected_by_retries(spark, data_dirs):
    source_df = read_table(spark, data_dirs["awkward"], "source_txns")
    expected_df = detect_faults(source_df, TRADE_FAULTS, SPEC)
    assert_same_rows(
        detect_faults(fail_first_attempt(source_df), TRADE_FAULTS, SPEC), expected_df
    )


def test_running_totals_are_unaffected_by_retries(spark):
    totals_df = with_running_aggregates(
        fail_first_attempt(spark.range(200)), [], ["id"], sums=["id"]
    ).select("id", "running_id")
    assert_same_rows(totals_df, [(n, n * (n + 1) // 2) for n in range(200)])
