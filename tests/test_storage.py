"""Tests for CSV feeds, partitioned tables and scratch storage."""

import random
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from tests.awkward_tables import JUNK_VALUES
from tests.helpers import assert_same_rows, to_multiset, list_data_files
from tieout.operators.frames import literal_table
from tieout.plans.intake import land_deliveries
from tieout.queries.tables import SPEC, read_table
from tieout.session import concurrently, temporary_settings
from tieout.sources import feeds, files, segments
from tieout.sources.feeds import read_feed, write_feed
from tieout.sources.parquet import PartitionedTable, write_parquet
from tieout.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    scratch_scope,
)
from tieout.sources.segments import SegmentedTable
from tieout.sources.stripes import StripePartitioner
from tieout.spec import SpecError
from tieout.streaming.runtime import Inbox, StreamJob, await_all

SCHEMA = "name string, score int, day date"
MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)


@pytest.mark.parametrize("line_breaks", [False, True])
def test_feed_round_trip_preserves_edge_case_strings(spark, tmp_path, line_breaks):
    # Synthetic strings that CSV libraries often alter.
    edge_cases = [
        *JUNK_VALUES,
        '"',
        '""',
        "\r",
        "a\rb",
        "\r\n",
        "\x00",
        "\x00x",
        "\ufeffx",
        "x",
        "\\N",
        "y" * 50_000,
    ]
    texts = [
        text
        for text in edge_cases
        if text != "" and (line_breaks or not set(text or "") & set("\r\n"))
    ]
    df = literal_table(
        spark, [("x", "y"), *[(text, text) for text in texts]], "x string, y string"
    )
    write_feed(df.coalesce(1), str(tmp_path))
    assert (tmp_path / feeds.MULTI_LINE_MARKER).exists() == line_breaks
    assert_same_rows(read_feed(spark, str(tmp_path)), df)


@pytest.mark.parametrize("multi_line", [False, True])
def test_columns_are_resolved_by_header_name(spark, tmp_path, multi_line):
    (tmp_path / "extract.csv").write_bytes(b'note,AMOUNT,id\r\n"a, b",$1,7\r\n')
    assert to_multiset(
        read_feed(spark, str(tmp_path), ["id", "amount"], multi_line)
    ) == {("7", "$1"): 1}
    with pytest.raises(SpecError, match="date"):
        read_feed(spark, str(tmp_path), ["id", "date"], multi_line)


@pytest.mark.parametrize(
    ("note", "is_split"), [('say "no", twice', True), ("two\nlines", False)]
)
def test_csv_is_splittable_unless_it_has_multiline_values(
    spark, tmp_path, note, is_split
):
    rows = [(str(i), note if i == 400 else "plain") for i in range(500)]
    write_feed(
        literal_table(spark, rows, "id string, note string").coalesce(1), str(tmp_path)
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual_df = read_feed(spark, f"{tmp_path}/*.csv")
        assert_same_rows(actual_df, rows)
        assert (
            len(to_multiset(actual_df.selectExpr("spark_partition_id()"))) > 1
        ) == is_split


# Deliberately malformed line suffixes, keyed by line number.
CSV_CORRUPTIONS = {
    "unclosed quote": {10: '"open\n'},
    "two stray quotes": {10: 'x"x,"x\n'},
    "mixed line ends": dict.fromkeys(range(500), "plain\r\n"),
}


@pytest.mark.parametrize("damage", CSV_CORRUPTIONS)
def test_malformed_line_affects_only_its_own_row_in_batch_and_streaming(
    spark, tmp_path, damage
):
    lines = [f"{i}," + CSV_CORRUPTIONS[damage].get(i, "plain\n") for i in range(1_000)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/delivery.csv").write_bytes(
        "".join(["id,note\r\n", *lines]).encode()
    )
    job = StreamJob(str(tmp_path))
    await_all(
        job.append_to(
            "out",
            Inbox(spark, job.path("in"), "id string, note string", "csv").stream(),
        )
    )
    for rows in (
        read_feed(spark, job.path("in")).collect(),
        spark.read.parquet(job.path("out")).collect(),
    ):
        assert sorted(int(row.id) for row in rows) == list(range(1_000))
        assert {row.note for row in rows if row.id != "10"} == {"plain"}


def test_external_csv_needs_multi_line_option_for_multiline_values(spark, tmp_path):
    (tmp_path / "delivery.csv").write_text('id,note\n1,"two\nlines"\n')
    assert to_multiset(read_feed(spark, str(tmp_path), multi_line=True)) == {
        ("1", "two\nlines"): 1
    }
    assert len(read_feed(spark, str(tmp_path)).collect()) == 2


def test_read_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,amount\n1,$1\n")
    (tmp_path / "two.csv").write_text("amount,id\n$2,2\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_feed(spark, str(tmp_path)).collect()


def test_landed_feed_round_trips_and_rejected_files_are_listed(
    spark, data_dirs, tmp_path
):
    lines_df = read_table(spark, data_dirs["awkward"], "feed_lines")
    landed_df = land_deliveries(lines_df, f"{tmp_path}/feed", f"{tmp_path}/rejects")
    assert_same_rows(read_feed(spark, f"{tmp_path}/feed"), landed_df.select(SPEC.names))
    missing_columns = {f"file {i}": ["id"] for i in (3, 4, 8, 9)} | dict.fromkeys(
        ["blank header", "headless"], SPEC.names
    )
    assert dict(spark.read.parquet(f"{tmp_path}/rejects").collect()) == missing_columns


def test_badly_quoted_and_very_long_lines_are_ingested(spark, tmp_path):
    # Synthetic input: malformed quoting, and a field with many escaped quotes.
    raw_lines = [
        ",".join(SPEC.names),
        '1,"open,2',
        '2,a"b",3',
        '3,"x"y,4',
        '4,"' + 'ab""' * 50_000 + '",5',
    ]
    lines_df = literal_table(
        spark,
        [("f", *line) for line in enumerate(raw_lines, 1)],
        "file_name string, line_no bigint, line_text string",
    )
    rows_by_id = {
        row.id: row
        for row in land_deliveries(
            lines_df, f"{tmp_path}/feed", f"{tmp_path}/rejects"
        ).collect()
    }
    assert sorted(rows_by_id) == ["1", "2", "3", "4"]
    assert (rows_by_id["4"].date, rows_by_id["4"].client_id) == ('ab"' * 50_000, "5")


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(
        spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA), "day"
    )
    assert partitioned_table.read().isEmpty()
    partitioned_table.overwrite(
        literal_table(
            spark, [("x", 1, MONDAY), ("y", 2, TUESDAY), (None, 3, None)], SCHEMA
        )
    )
    return partitioned_table


def test_replace_partitions_with_empty_input_clears_only_target_partitions(
    spark, table
):
    files_before = list_data_files(f"{table.path}/day={TUESDAY}")
    table.replace_partitions(
        [MONDAY, None, date(2024, 7, 3)], literal_table(spark, [], SCHEMA)
    )
    assert to_multiset(table.read()) == {("y", 2, TUESDAY): 1}
    assert list_data_files(f"{table.path}/day={TUESDAY}") == files_before


def test_concurrent_writes_preserve_session_timestamp_config(spark, tmp_path):
    conf_key = "spark.sql.parquet.outputTimestampType"
    original_value = spark.conf.get(conf_key, None)
    timestamps_df = spark.range(1).selectExpr("timestamp(id) AS time")
    concurrently(
        spark,
        *[partial(write_parquet, timestamps_df, f"{tmp_path}/{i}") for i in range(4)],
    )
    assert {
        pq.read_schema(path).field("time").type.unit
        for path in tmp_path.rglob("*.parquet")
    } == {"us"}
    assert spark.conf.get(conf_key, None) == original_value


def test_compaction_bounds_segment_count_and_skips_base_segment_for_small_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 3)
    segmented_table = SegmentedTable(
        spark, str(tmp_path), StructType.fromDDL("name int, score int"), ["name"]
    )
    expected, rng = dict.fromkeys(range(60), 0), random.Random(0)
    segmented_table.overwrite(
        literal_table(spark, expected.items(), "name int, score int")
    )
    base_files = list_data_files(tmp_path)
    for change_no, size in enumerate([3, 3, 3, 3, 3, 40, 40], start=1):
        keys = rng.sample(range(-4, 2 * size), size)
        upserts = dict.fromkeys(keys[1:], change_no)
        expected = {
            key: score for key, score in expected.items() if key not in keys
        } | upserts
        keys_df = literal_table(spark, zip(keys), "name int")
        segmented_table.change(
            literal_table(spark, upserts.items(), "name int, score int"),
            keys_df,
            note=change_no,
        )
        assert_same_rows(segmented_table.read(), expected.items())
        assert len(list(tmp_path.glob("segment_*"))) <= 5 and (
            size > 3 or base_files <= list_data_files(tmp_path)
        )
    assert segmented_table.note() == 7
    assert not any(
        path.endswith(name)
        for path in segmented_table.read().inputFiles()
        for name in base_files
    )


def test_value_store_falls_back_to_previous_value_after_truncated_write(
    spark, tmp_path
):
    store = files.AtomicValueStore(spark, f"{tmp_path}/record")
    for value in ("first", "second", "third"):
        store.set(value)
    (tmp_path / "record-0.json").write_text('{"number": 2, "val')
    assert store.get() == "second"
    store.set("fourth")
    assert store.get() == "fourth"


def test_upsert_matches_null_keys_and_is_idempotent(spark, table):
    for change_no in (0, 0, 1):
        table.upsert(
            literal_table(spark, [(None, 30, None), ("z", 4, MONDAY)], SCHEMA),
            ["name", "day"],
            change_no,
        )
    assert_same_rows(
        table.read(),
        [("x", 1, MONDAY), ("z", 4, MONDAY), ("y", 2, TUESDAY), (None, 30, None)],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df, even_count = materialize_with_count(
        spark.range(10), "numbers", "id % 2 = 0"
    )
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert even_count == 5
    assert materialized_df.inputFiles() and all(
        path.startswith(checkpoint_uri) for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_paths_created_within_it(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with scratch_scope(spark):
        scratch_path = new_scratch_path(spark, "numbers")
        outer_df.write.parquet(scratch_path)
    assert not Path(scratch_path).exists()
    assert outer_df.count() == 3


def test_fitted_stripes_are_balanced_id_ranges_despite_outliers(spark):
    ids_df = spark.range(200_000).selectExpr(
        "IF(id % 1000 = 0, id * 987654321, 5000000 + 3 * id) AS trade"
    )
    partitioner = StripePartitioner.fitted(
        ids_df.selectExpr("string(trade) AS id"), SPEC
    )
    assert (
        max(dict(ids_df.groupBy(partitioner.of("trade")).count().collect()).values())
        < 2 * 200_000 / partitioner.count
    )
    assert (
        len(
            to_multiset(
                ids_df.filter("trade BETWEEN 5300000 AND 5310000").select(
                    partitioner.of("trade")
                )
            )
        )
        <= 2
    )


def test_table_retains_its_original_stripe_partitioning(spark, tmp_path):
    assert [
        StripePartitioner(count, 10).kept_at(spark, str(tmp_path)) for count in (3, 5)
    ] == [StripePartitioner(3, 10)] * 2


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_a_cluster(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
