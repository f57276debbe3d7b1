"""DataFrame helpers that preserve the caller's columns and avoid name collisions with them."""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.skew import size_aware_join


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def text_digest() -> Column:
    """Return a content hash of ``text``. Results are joined back on this key, since ids may be null or duplicated."""
    return truncated_sha256(text_bytes())


def truncated_sha256(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_struct_fields(
    rows: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct whose fields are ``field_names`` into columns, replacing any with the same names.

    The struct passes through a generator so that a downstream filter cannot make Spark recompute it.
    """
    temp_name = f"record_{uuid.uuid4().hex}"
    return (
        rows.withColumn(temp_name, struct_col)
        .drop(*field_names)
        .select("*", F.inline(F.array(temp_name)))
        .drop(temp_name)
    )


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct and add helper ``columns`` alongside it, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()],
    )


def unpack_rows(rows: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Invert ``pack_rows``, keeping ``extra_cols``, which replace any original columns with the same names."""
    replaced = {name.lower() for name in extra_cols}
    original_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in original_cols], *extra_cols
    )


def left_join_results(rows: DataFrame, results: DataFrame, **keys: Column) -> DataFrame:
    """Left join the non-key columns of ``results``, which must have at most one row per key. Unmatched rows get nulls."""
    joined = size_aware_join(pack_rows(rows, **keys), results, list(keys), "left")
    return unpack_rows(joined, [name for name in results.columns if name not in keys])
