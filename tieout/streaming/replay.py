"""Replay stored tables through a streaming job to backfill history or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tieout.operators.frames import union_all
from tieout.operators.ordered import time_slices
from tieout.session import concurrently
from tieout.streaming.runtime import Inbox, await_all


def replay(
    tables_by_inbox: Mapping[Inbox, DataFrame],
    start_queries: Callable[..., Sequence[StreamingQuery]],
    time: str = "received_at",
    num_batches: int = 3,
    close: bool = False,
) -> None:
    """Write each table unchanged to its inbox, in roughly equal-sized batches ordered by the ``time`` column.

    ``start_queries`` is called for each batch with one stream per inbox. The queries stop once the batch
    is processed, so each subsequent batch restarts from the checkpoint. If ``close`` is true, an
    end-of-stream heartbeat is sent to each inbox with the last batch.
    """
    timestamps_df = union_all(df.select(time) for df in tables_by_inbox.values())
    for batch_number, slice_filter in enumerate(
        time_slices(timestamps_df, time, num_batches), start=1
    ):
        concurrently(
            timestamps_df.sparkSession,
            *[
                partial(inbox.deliver, df.filter(slice_filter))
                for inbox, df in tables_by_inbox.items()
            ],
        )
        if close and batch_number == num_batches:
            concurrently(
                timestamps_df.sparkSession,
                *[inbox.send_heartbeat for inbox in tables_by_inbox],
            )
        await_all(*start_queries(*[inbox.stream() for inbox in tables_by_inbox]))
