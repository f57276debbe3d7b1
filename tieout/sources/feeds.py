"""Read and write feeds as directories of CSV files with headers. All values are strings and round-trip unchanged.

Files are parsed line by line, so a malformed line affects only one row and files remain splittable.
Multi-line values must be enabled explicitly, by an argument or by the marker file that ``write_feed``
writes alongside such data. In that mode, an unbalanced quote can merge subsequent lines into one value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from tieout.sources import files
from tieout.spec import require_columns

# Quotes are escaped by doubling, as in RFC 4180, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Limit files to roughly one input split, since files with multi-line values are not splittable.
ROWS_PER_FILE = 2_000_000
MULTI_LINE_MARKER = "_MULTI_LINE"


@dataclass(frozen=True)
class FeedPaths:
    """Paths to the two CSV feeds and their optional manifest, and whether values may span multiple lines."""

    feed_a: str
    feed_b: str
    manifest: str | None = None
    multi_line: bool = False

    @classmethod
    def under(cls, root: str) -> FeedPaths:
        return cls(f"{root}/feed_a", f"{root}/feed_b", f"{root}/manifest.json")


def read_feed(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, selecting ``columns`` by header name, or all columns by default.

    A file whose header differs from the rest of the directory fails the read instead of shifting values
    into the wrong column; use ``operators.deliveries`` to ingest such files.
    """
    df = _create_csv_reader(spark, path, multi_line).csv(path)
    require_columns(df.columns, columns)
    return df.select(*columns) if columns else df


def write_feed(feed: DataFrame, path: str) -> None:
    """Overwrite a directory with a feed, adding the multi-line marker if any value contains a line break."""
    observation = Observation()
    row_text = F.concat_ws(
        "", *[feed[f"`{name}`"].cast("string") for name in feed.columns]
    )
    observed_df = feed.observe(
        observation,
        F.bool_or(row_text.contains("\n") | row_text.contains("\r")).alias(
            "spans_lines"
        ),
    )
    observed_df.write.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )
    if observation.get["spans_lines"]:
        files.write_bytes(feed.sparkSession, f"{path}/{MULTI_LINE_MARKER}", b"")


def write_and_read_feed(feed: DataFrame, path: str) -> DataFrame:
    """Write a feed of string columns with ``write_feed`` and read it back."""
    write_feed(feed, path)
    return _create_csv_reader(feed.sparkSession, path).schema(feed.schema).csv(path)


def _create_csv_reader(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrameReader:
    multi_line = multi_line or files.exists(
        spark, f"{files.resolve_folder(spark, path)}/{MULTI_LINE_MARKER}"
    )
    return spark.read.options(**CSV_DIALECT, enforceSchema=False, multiLine=multi_line)
