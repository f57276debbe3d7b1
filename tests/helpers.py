from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tieout.operators import skew
from tieout.operators.frames import literal_table
from tieout.spec import TRADES

# Disable partition coalescing and automatic broadcast joins so small inputs span many tasks, like large tables.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_DEFAULT_TRADE = {
    "date": "2015-06-15 12:00:00",
    "client_id": "10",
    "card_id": "20",
    "amount": "$100.00",
    "merchant_id": "30",
    "received_at": datetime(2024, 7, 1),
}
FEED_SCHEMA = (
    ", ".join(f"{name} string" for name in TRADES.names) + ", received_at timestamp"
)


def lower_size_thresholds(monkeypatch):
    """Lower the thresholds so no lookup is broadcast and keys with only a few rows likely count as hot keys."""
    limits = dict.fromkeys(
        ["ONE_TASK_BYTES", "MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"], 0
    )
    for name, value in {
        **limits,
        "SAMPLE_SHARE": 0.5,
        "SAMPLED_ROWS_PER_SALT": 2,
    }.items():
        monkeypatch.setattr(skew, name, value)


def trade(id_text, **changes):
    """Build a feed row from valid defaults, overridden by ``changes``."""
    return tuple(
        {
            "id": None if id_text is None else str(id_text),
            **_DEFAULT_TRADE,
            **changes,
        }.values()
    )


def feed(spark, *rows):
    return literal_table(spark, rows, FEED_SCHEMA)


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to 11 significant digits for comparison across engines."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return tuple(value) if isinstance(value, list) else value

    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(normalize_value, row)) for row in rows)


def run_sql(data_dir, query):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} too many: {extra[:3]}; {len(missing)} too few: {missing[:3]}"


def list_data_files(directory):
    """Return the relative paths of the data files in a directory tree. Spark uses new names on every write."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


def read_new_rows(directory, previous_files):
    """Read the rows of the data files under ``directory`` that are not in ``previous_files``."""
    tables = [
        pq.ParquetFile(Path(directory, name)).read()
        for name in list_data_files(directory) - previous_files
    ]
    return [row for table in tables for row in table.to_pylist()]


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
