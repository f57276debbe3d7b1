"""Order-dependent aggregations that scale when group sizes are heavily skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.sources.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add window aggregates over ``keys`` sorted by ``order_by``, without sending a large group to one task.

    For each non-null column in ``sums``, adds ``running_<name>``, including the current row, and the
    group's ``total_<name>``. For each column in ``previous``, adds ``previous_<name>``, the last
    non-null value before the row. ``keys`` may be empty, but key values must not be null, and
    ``order_by`` must be unique within a group.

    Rows are range partitioned into even slices, which are materialized so that their boundaries stay
    fixed. Windows then run within each slice, and a group that spans several slices is adjusted by
    the carryover from its earlier ones.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "slice", F.spark_partition_id()
    )
    sliced = materialize(partitioned, "slices")
    carryover = _compute_slice_carryover(sliced, keys, order_by, sums, previous)
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {}
    for name in sums:
        new_columns[f"running_{name}"] = F.sum(name).over(running_window) + F.expr(
            f"coalesce(before_{name}, 0)"
        )
        new_columns[f"total_{name}"] = F.coalesce(
            f"overall_{name}", F.sum(name).over(full_window)
        )
    for name in previous:
        new_columns[f"previous_{name}"] = F.coalesce(
            F.last(name, ignorenulls=True).over(preceding_window), f"before_{name}"
        )
    joined = sliced.join(F.broadcast(carryover), [*keys, "slice"], "left")
    return joined.select(
        *df.columns, *[column.alias(name) for name, column in new_columns.items()]
    )


def _compute_slice_carryover(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str],
    previous: Sequence[str],
) -> DataFrame:
    """Compute the carryover from earlier slices for groups that span several: at most two rows per slice."""
    slice_aggs = [F.sum(name).alias(name) for name in sums]
    slice_aggs += [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order_by))).alias(name)
        for name in previous
    ]
    group_window = Window.partitionBy(*keys).orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carryover = (
        sliced.groupBy(*keys, "slice")
        .agg(*slice_aggs)
        .select(
            *keys,
            "slice",
            F.count("*").over(full_window).alias("slices"),
            *[
                F.sum(name).over(preceding_window).alias(f"before_{name}")
                for name in sums
            ],
            *[F.sum(name).over(full_window).alias(f"overall_{name}") for name in sums],
            *[
                F.last(name, ignorenulls=True)
                .over(preceding_window)
                .alias(f"before_{name}")
                for name in previous
            ],
        )
    )
    return carryover.filter("slices > 1")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return each group's ``row_count`` and, for each named quantile q, the value at rank ceil(q * n).

    Rows are first counted per distinct value, so the size of a group's sort is bounded by the value
    cardinality, such as the cents or seconds in a range, rather than by its row count. ``extra_aggs``
    holds additional aggregates over that histogram, whose count column is ``copies``.
    """
    value_window = Window.partitionBy(*keys).orderBy(value_column)
    cumulative_count = F.sum("copies").over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum("copies").over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    histogram = df.groupBy(*keys, value_column).agg(F.count("*").alias("copies"))
    quantile_aggs = [
        F.expr(
            f"min({value_column}) FILTER (WHERE reached * {q.denominator} >= size * {q.numerator}) AS {name}"
        )
        for name, q in quantiles.items()
    ]
    cumulative_histogram = histogram.withColumns(
        {"reached": cumulative_count, "size": total_count}
    )
    return cumulative_histogram.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"), *quantile_aggs, *extra_aggs
    )


def time_cell(time_column: str, width: int) -> Column:
    """Return the index of the ``width``-second bucket that contains the timestamp."""
    return F.floor(F.unix_seconds(time_column) / width)


def sessionize_buckets(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    pause: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate rows by ``time_bucket(time_column, pause)`` and label each bucket (``cell``) with its session.

    A session continues while consecutive rows of a group are at most ``pause`` seconds apart, and runs
    from ``first_date`` to ``last_date``. Rows in the same bucket always share a session, so the window
    processes at most one row per time bucket, regardless of group size.
    """
    buckets = df.groupBy(*keys, time_cell(time_column, pause).alias("cell")).agg(
        F.min(time_column).alias("opens"),
        F.max(time_column).alias("closes"),
        *aggregates,
    )
    group_window = Window.partitionBy(*keys).orderBy("cell")
    continues_session = (
        F.unix_seconds("opens") - F.unix_seconds(F.lag("closes").over(group_window))
        <= pause
    )
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        buckets.withColumn(
            "first_date", F.when(continues_session, None).otherwise(F.col("opens"))
        )
        .withColumn("first_date", F.max("first_date").over(running_window))
        .withColumn(
            "last_date", F.max("closes").over(Window.partitionBy(*keys, "first_date"))
        )
        .drop("opens", "closes")
    )


def time_slices(df: DataFrame, time_column: str, num_slices: int) -> list[Column]:
    """Return predicates that split rows into ``num_slices`` consecutive time ranges of similar row count.

    Every row satisfies exactly one predicate; rows with a null timestamp satisfy the first.
    """
    quantiles = [index / num_slices for index in range(1, num_slices)]
    boundary_seconds = df.select(
        F.percentile_approx(F.unix_seconds(time_column), quantiles, 100)
    ).first()[0] or [0] * len(quantiles)
    upper_bounds = [F.timestamp_seconds(F.lit(seconds)) for seconds in boundary_seconds]
    below_bounds = [
        F.col(time_column).isNull() | (F.col(time_column) < bound)
        for bound in upper_bounds
    ]
    return [
        ~below_start & below_end
        for below_start, below_end in zip(
            [F.lit(False), *below_bounds], [*below_bounds, F.lit(True)]
        )
    ]
