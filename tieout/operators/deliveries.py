"""Ingest CSV deliveries whose headers differ in column order, case, quoting and column count.

The input has one row per line: ``file_name``, ``line_no`` (1 is the header) and ``line_text``.
``headers`` is the output of ``parse_header_positions``.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.skew import size_aware_join

# After each comma, match a properly quoted cell, or else everything up to the next comma. Possessive
# quantifiers keep matching time linear and stack depth constant for cells of any length.
_CELL = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def parse_header_positions(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``at_<column>`` per file with a header: the column's first 1-based position, or 0 if missing."""
    lowercased = F.translate(
        "line_text", string.ascii_uppercase, string.ascii_lowercase
    )
    headers = lines.filter("line_no = 1").select(
        "file_name",
        F.transform(_split_csv_line(lowercased), _unquote_cell).alias("names"),
    )
    return headers.select(
        "file_name",
        *[
            F.array_position("names", name.lower()).alias(f"at_{name}")
            for name in columns
        ],
    )


def find_rejected_files(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the files that cannot be ingested, with their ``missing_columns`` (all, if there is no header)."""
    missing_columns = [F.expr(f"IF(at_{name} > 0, NULL, '{name}')") for name in columns]
    files = lines.select("file_name").distinct().join(headers, "file_name", "left")
    return files.select(
        "file_name", F.array_compact(F.array(*missing_columns)).alias("missing_columns")
    ).filter("size(missing_columns) > 0")


def parse_data_rows(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse data lines into ``file_name``, ``line_no`` and ``columns``, skipping files with missing columns."""
    valid_headers = headers.filter(" AND ".join(f"at_{name} > 0" for name in columns))
    data_lines = size_aware_join(
        lines.filter("line_no > 1 AND line_text <> ''"), valid_headers, ["file_name"]
    )
    cell_exprs = {
        name: F.expr(f"try_element_at(cells, int(at_{name}))") for name in columns
    }
    parsed_df = data_lines.withColumn(
        "cells", _split_csv_line(F.col("line_text"))
    ).withColumns(cell_exprs)
    return parsed_df.select(
        "file_name",
        "line_no",
        *[_unquote_cell(F.col(name)).alias(name) for name in columns],
    )


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into cells, preserving quotes. Most lines have no quotes and need only a plain split."""
    quoted_cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL))
    return F.when(line.contains('"'), quoted_cells).otherwise(F.split(line, ","))


def _unquote_cell(cell: Column) -> Column:
    """Unquote and unescape a CSV cell, returning null if it is empty."""
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.like('"%"'), unquoted)
        .otherwise(cell)
    )
