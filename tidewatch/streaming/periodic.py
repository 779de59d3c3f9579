"""Window aggregation using Spark's native watermark and state store, with end-of-input handling."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import (
    END_OF_TIME,
    instant,
    format_interval,
    shift_timestamp,
)
from tidewatch.operators.watermarks import EventTime
from tidewatch.sinks.streams import append_stream
from tidewatch.storage import Folder
from tidewatch.streaming.options import Mode, RunOptions
from tidewatch.streaming.steps import INPUT_AFTER_END_MESSAGE

# Spark's watermark starts at 1970 and treats older rows as late, so shift event times forward by at least this much.
EVENT_TIME_OFFSET = timedelta(days=2000 * 366)


def run_periodic_windows(
    stream_df: DataFrame,
    keys: Sequence[str],
    window_size: timedelta,
    aggregates: dict[str, Column],
    output: Folder,
    run: RunOptions = RunOptions(),
    event_time: EventTime = EventTime(),
    name: str = "results",
) -> DataFrame:
    """Append ``aggregates`` per key and ``window_end`` to ``output / name`` as windows close, and return that table.

    The watermark advances between micro-batches, so a late row still counts if it arrives before the next
    advance. An end-of-input marker advances it past all event times; any input after that fails the job.
    """
    time_col = event_time.time
    finished_marker = output / "checkpoint/finished"
    if finished_marker.exists():
        stream_df = stream_df.withColumn(
            time_col, F.raise_error(F.lit(INPUT_AFTER_END_MESSAGE)).cast("timestamp")
        )
    offset = (EVENT_TIME_OFFSET // window_size + 1) * window_size
    markers_df = stream_df.sparkSession.readStream.text(
        (output / "checkpoint/end-of-*").path
    )
    windowed_df = (
        stream_df.withColumn(time_col, shift_timestamp(time_col, offset))
        .unionByName(
            markers_df.select(instant(END_OF_TIME).alias(time_col)),
            allowMissingColumns=True,
        )
        .withWatermark(time_col, format_interval(event_time.delay))
        .groupBy(*keys, F.window(time_col, format_interval(window_size)))
        .agg(*(aggregate.alias(alias) for alias, aggregate in aggregates.items()))
    )
    results_df = windowed_df.select(
        *keys, shift_timestamp("window.end", -offset).alias("window_end"), *aggregates
    )

    end_marker = output / "checkpoint/end-of-input"
    if run.mode is Mode.FINISH and not end_marker.exists():
        if run.max_files_per_batch:
            # Drain pending files first so that the marker isn't processed ahead of them.
            append_stream(results_df, output, run, name)
        with end_marker.publish() as staging:
            staging.write_text("marker.txt", "end")
    output_df = append_stream(results_df, output, run, name)
    if end_marker.exists() and not finished_marker.exists():
        finished_marker.write_text("marker.txt", "finished")
    return output_df
