"""Custom per-key processing with processing-time timers, backed by Spark's state store."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tidewatch.functions.times import MILLISECOND, micros
from tidewatch.operators.callbacks import KeyContext
from tidewatch.plans.arrow import build_keyed_schema
from tidewatch.sinks.streams import empty_like, print_added_rows
from tidewatch.sinks.tables import BACKFILL_BATCH_ID, AppendTable
from tidewatch.storage import Folder, cached
from tidewatch.streaming.options import Mode, RunOptions

TRIGGERS_PER_HORIZON = 5


def wall_clock_process(
    stream: DataFrame,
    key_cols: Sequence[str],
    on_input: Callable[[KeyContext, Iterator[pd.DataFrame], int], None],
    on_timer: Callable[[KeyContext, int], None],
    schema: str,
) -> DataFrame:
    """Process a stream per key like ``keyed_process``, but with timers that fire even when no rows arrive.

    ``on_input(context, chunks, now)`` receives a key's unordered rows from one micro-batch and that batch's start
    time. ``on_timer(context, deadline)`` runs in the first micro-batch at or after the deadline, before
    ``on_input``. All rows for a key are shuffled to one task, so compact hot keys first.
    """
    output_schema = build_keyed_schema(stream, key_cols, schema)
    timestamp_cols = [
        field.name for field in output_schema if field.dataType == TimestampType()
    ]
    micros_schema = StructType(
        [
            (
                StructField(field.name, LongType())
                if field.name in timestamp_cols
                else field
            )
            for field in output_schema
        ]
    )
    micros_per_ms = micros(MILLISECOND)

    def process_group(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs() * micros_per_ms
        context = KeyContext(key, *(json.loads(state.get[0]) if state.exists else ()))
        context.fire(on_timer, now)
        if not state.hasTimedOut:
            on_input(context, chunks, now)
        state.update((json.dumps([context.state, context.timers]),))
        if context.timers:
            state.setTimeoutDuration(max((context.timers[0] - now) // micros_per_ms, 1))
        if context.results:
            yield pd.DataFrame(
                [(*key, *result) for result in context.results],
                columns=output_schema.names,
                dtype=object,
            )

    timeout = GroupStateTimeout.ProcessingTimeTimeout
    processed_df = stream.groupBy(*key_cols).applyInPandasWithState(
        process_group, micros_schema, "saved string", "append", timeout
    )
    return processed_df.withColumns(
        {name: F.timestamp_micros(name) for name in timestamp_cols}
    )


def run_with_timers(
    stream: DataFrame,
    horizon: timedelta,
    output: Folder,
    run: RunOptions = RunOptions(),
    name: str = "results",
) -> DataFrame:
    """Run a query with timers of at most ``horizon``, append its results to ``output / name`` and return that table.

    Spark never terminates such a query, so it is stopped once all timers have fired, except in ``Mode.FOLLOW``.
    """
    table = AppendTable(output / name)
    table.write(empty_like(stream), BACKFILL_BATCH_ID)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Most micro-batches only check for expired timers, so avoid creating folders for empty results.
        with cached(batch_df):
            if batch_df.count():
                table.write(batch_df, batch_id)
                print_added_rows([table], batch_id, run.show)

    timer_options = replace(
        run, trigger_interval=min(run.trigger_interval, horizon / TRIGGERS_PER_HORIZON)
    )
    idle_check = None if run.mode is Mode.FOLLOW else _make_idle_check(horizon)
    timer_options.execute(
        stream.writeStream.foreachBatch(write_batch), output, idle_check
    )
    return table.read()


def _make_idle_check(horizon: timedelta) -> Callable[[StreamingQuery], bool]:
    """Return a check for a micro-batch starting more than ``horizon`` after the last that could have set a timer."""
    last_timer_set_at = None

    def is_idle(query: StreamingQuery) -> bool:
        nonlocal last_timer_set_at
        for progress in query.recentProgress:
            started_at = pd.Timestamp(progress.timestamp)
            if progress.numInputRows or last_timer_set_at is None:
                # A micro-batch captures its processing time after it starts but before it processes any rows.
                max_processing_time = (
                    started_at
                    + (progress.batchDuration - progress.durationMs.get("addBatch", 0))
                    * MILLISECOND
                )
                last_timer_set_at = max(
                    last_timer_set_at or max_processing_time, max_processing_time
                )
            elif started_at - last_timer_set_at > horizon:
                return True
        return False

    return is_idle
