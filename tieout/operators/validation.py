"""Parse a feed into typed columns and determine which rows can be paired.

A parsed feed keeps each value twice: the original in ``raw_<name>`` and the typed value in ``<name>``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.values import (
    all_in_domain,
    first_issue,
    null_if_invalid,
    validation_issue,
    parse,
)
from tieout.labels import DUPLICATE_ID
from tieout.operators.frames import with_computed
from tieout.operators.skew import fits_one_task, find_hot_keys, deterministic_salt
from tieout.spec import FieldSpec, ReconSpec, require_columns

# The column that holds a row's typed id, or null if the id is invalid.
TRADE = "trade"

_VALUES_PER_STEP = 6


def select_raw_values(
    feed: DataFrame, fields: Sequence[FieldSpec], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and each field as ``raw_<name>``. Empty field values become null, as in CSV."""
    names = [field.name for field in fields]
    require_columns(feed.columns, names)
    return empty_as_null(
        feed.selectExpr(*keep, *[f"{name} AS raw_{name}" for name in names]), skip=keep
    )


def empty_as_null(df: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Replace empty strings with null in all string columns except those in ``skip``."""
    string_columns = {
        name for name, dtype in df.dtypes if dtype == "string" and name not in skip
    }
    return df.selectExpr(
        *[
            f"nullif({name}, '') AS {name}" if name in string_columns else name
            for name in df.columns
        ]
    )


def parse_values(
    df: DataFrame, fields: Sequence[FieldSpec], suffixes: Sequence[str] = ("",)
) -> DataFrame:
    """Add the typed column ``<name><suffix>`` for each ``raw_<name><suffix>``."""
    dtypes = dict(df.dtypes)
    fields_by_column = {
        field.name + suffix: field for suffix in suffixes for field in fields
    }
    typed_columns = {
        name: parse(field, f"raw_{name}", dtypes[f"raw_{name}"])
        for name, field in fields_by_column.items()
    }
    for batch in batched(typed_columns.items(), _VALUES_PER_STEP):
        df = with_computed(df, dict(batch))
    return df


def parse_feed(
    feed: DataFrame, fields: Sequence[FieldSpec], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the raw and typed values of the given fields for every row."""
    return parse_values(select_raw_values(feed, fields, keep), fields)


def filter_valid_rows(
    feed: DataFrame, fields: Sequence[FieldSpec], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the parsed rows in which all the given fields are valid."""
    return parse_feed(feed, fields, keep).filter(all_in_domain(fields))


def with_trade(df: DataFrame, spec: ReconSpec) -> DataFrame:
    """Add ``trade``, the typed id or null if it is invalid, leaving all other columns unchanged."""
    key = spec.key.name
    parsed = with_computed(
        df, {f"{key}_typed": parse(spec.key, key, dict(df.dtypes)[key])}
    )
    return parsed.select(*df.columns, null_if_invalid(spec.key, "_typed").alias(TRADE))


def check_keys(
    feed: DataFrame,
    spec: ReconSpec,
    keep: Sequence[str] = (),
    within: Sequence[str] = (),
    apart: bool = False,
) -> DataFrame:
    """Return every row with its raw values, typed key and ``key_issue``, which is null for pairable rows.

    ``key_issue`` is the key's validation issue, if any, or else ``DUPLICATE_ID`` for every occurrence of a
    key that repeats in a ``within`` group. The output is partitioned and sorted by ``slot`` (the typed key
    of a pairable row) and ``within``, so joining on those columns needs no second shuffle.

    Rows with an invalid or hot key are salted across all slots. Set ``apart`` on one side of such a join so
    that the two sides' duplicates of a key never share a slot: it uses a different salt seed and detects
    hot keys even in small feeds.
    """
    flagged = _flag_invalid_and_hot_keys(
        feed, spec, keep, within, find_hot=apart or not fits_one_task(feed)
    )
    return _flag_duplicates(flagged, spec, within, seed=int(apart))


def filter_pairable_rows(
    feed: DataFrame, spec: ReconSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the pairable rows of ``check_keys``, dropping invalid and hot keys before the shuffle."""
    candidates = _flag_invalid_and_hot_keys(
        feed, spec, keep, (), find_hot=not fits_one_task(feed)
    ).filter("key_issue IS NULL")
    return split_by_key(_flag_duplicates(candidates, spec, ()))[0]


def split_by_key(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``check_keys`` into pairable and unpairable rows."""
    return checked.filter("key_issue IS NULL").drop("key_issue"), checked.filter(
        "key_issue IS NOT NULL"
    )


def validate_feeds(feeds: DataFrame, spec: ReconSpec) -> DataFrame:
    """Return the typed values, first issue and ``pairable`` flag for each row of ``union_sides``."""
    key = spec.key.name
    parsed = parse_values(check_keys(feeds, spec, within=["side"]), spec.fields)
    return parsed.withColumn("issue", first_issue(spec.fields)).selectExpr(
        "side",
        f"raw_{key}",
        *spec.names,
        "coalesce(key_issue, issue.reason) AS reason",
        f"concat(IF(key_issue IS NULL, issue.column, '{key}'), '_', side) AS reason_column",
        "key_issue IS NULL AS pairable",
    )


def dedup_key_column(spec: ReconSpec) -> str:
    """Return the name of the column used to detect duplicate ids."""
    return f"raw_{spec.key.name}" if spec.duplicates_on == "text" else spec.key.name


def _flag_invalid_and_hot_keys(
    feed: DataFrame,
    spec: ReconSpec,
    keep: Sequence[str],
    within: Sequence[str],
    find_hot: bool,
) -> DataFrame:
    """Set ``key_issue`` for invalid and hot keys, which can be flagged without shuffling the feed.

    A hot key appeared several times in a sample, so it is guaranteed to be a duplicate.
    """
    parsed = parse_values(
        select_raw_values(feed, spec.columns, [*within, *keep]), [spec.key]
    )
    if not find_hot:
        return parsed.withColumn("key_issue", validation_issue(spec.key))
    dedup_keys = [*within, dedup_key_column(spec)]
    parsed = parsed.join(
        F.broadcast(find_hot_keys(parsed, dedup_keys)), dedup_keys, "left"
    )
    hot_key_issue = F.expr(f"IF(salts IS NOT NULL, '{DUPLICATE_ID}', NULL)")
    return parsed.withColumn(
        "key_issue", F.coalesce(validation_issue(spec.key), hot_key_issue)
    ).drop("salts")


def _flag_duplicates(
    df: DataFrame, spec: ReconSpec, within: Sequence[str], seed: int = 0
) -> DataFrame:
    """Repartition by key and flag duplicates. Rows that already have a ``key_issue`` are salted instead."""
    salt = deterministic_salt([f"raw_{name}" for name in spec.names], seed)
    slot = F.coalesce(F.expr(f"IF(key_issue IS NULL, {spec.key.name}, NULL)"), salt)
    key_count = F.count("*").over(
        Window.partitionBy("slot", *within, dedup_key_column(spec))
    )
    partitioned = df.withColumn("slot", slot).repartition("slot", *within)
    return partitioned.withColumn(
        "key_issue", F.coalesce("key_issue", F.when(key_count > 1, DUPLICATE_ID))
    )
