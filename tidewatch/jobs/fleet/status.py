"""Sensor liveness jobs: current status, inactivity alerts and activity sessions."""

import math
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.measures import row_count, total
from tidewatch.functions.numbers import celsius
from tidewatch.functions.times import micros
from tidewatch.operators.callbacks import KeyContext, keyed_process
from tidewatch.operators.runs import get_gap_boundary_rows, sessionize
from tidewatch.sinks.streams import upsert_stream
from tidewatch.sinks.tables import UpsertTable
from tidewatch.sources.feeds import ARRIVAL_ORDER, READINGS, SMOKE, Feed
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.carry import BatchState
from tidewatch.streaming.options import RunOptions
from tidewatch.streaming.steps import run_to_table
from tidewatch.streaming.wall_clock import run_with_timers, wall_clock_process

SILENCE_THRESHOLD = timedelta(seconds=10)


def sensor_status_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
) -> DataFrame:
    """Upsert each sensor's latest and hottest reading into a status table. Ties go to the later arrival."""
    summaries = (
        READINGS.stream(spark, data_dir, run, any_order=True)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("cnt"),
            F.max(F.struct("ts", "seq", "temperature")).alias("last"),
            F.max(F.struct("temperature", "seq", "ts")).alias("max"),
        )
    )
    status_cols = (
        F.col(prefix)[field].alias(f"{prefix}_{field}")
        for prefix in ("last", "max")
        for field in ("ts", "temperature")
    )
    status = summaries.select("sensor_id", "cnt", *status_cols)
    folder = resolve_output_folder(spark, output)
    return upsert_stream(
        status, UpsertTable(folder / "status", ["sensor_id"]), folder, run
    )


def silent_sensor_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    silence: timedelta = SILENCE_THRESHOLD,
) -> DataFrame:
    """Emit one alert each time a sensor sends no readings for ``silence`` while the feed stays active."""
    timeout_micros = micros(silence)

    def on_reading(ctx: KeyContext, reading: tuple) -> None:
        ctx.state = reading.seq
        ctx.cancel_timers()
        ctx.set_timer(reading.arrived_at + timeout_micros)

    def on_timer(ctx: KeyContext, deadline: int) -> None:
        ctx.emit(deadline, ctx.state)

    def process_batch(readings: DataFrame, state: BatchState) -> DataFrame:
        boundary_rows = get_gap_boundary_rows(
            readings, ["sensor_id"], silence, *ARRIVAL_ORDER
        )
        schema = "fired_at timestamp, last_seq bigint"
        return keyed_process(
            boundary_rows,
            ["sensor_id"],
            on_reading,
            on_timer,
            schema,
            condensed_from=readings,
            carry=state,
        )

    stream = READINGS.stream(spark, data_dir, run).select("sensor_id", *ARRIVAL_ORDER)
    return run_to_table(
        stream,
        process_batch,
        resolve_output_folder(spark, output),
        run,
        order=ARRIVAL_ORDER,
        name="alerts",
    )


def dead_feed_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(show=20),
    *,
    silence: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """Emit one alert each time the whole reading or smoke feed is idle for ``silence`` of wall-clock time.

    Any row, valid or not, resets the timeout. An alert reports the feed's progress and when it last delivered data.
    """
    timeout_micros = micros(silence)

    def stream_feed_stats(feed: Feed) -> DataFrame:
        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_stats := [
                (pc.max(batch["seq"]).as_py(), batch.num_rows)
                for batch in batches
                if batch.num_rows
            ]:
                seqs, counts = zip(*batch_stats)
                yield pa.record_batch(
                    {"last_seq": [max(seqs)], "row_cnt": [sum(counts)]}
                )

        seq_stream = feed.stream_raw(spark, data_dir, run).select("seq")
        return seq_stream.mapInArrow(
            summarize_partition, "last_seq long, row_cnt long"
        ).withColumn("feed", F.lit(feed.name))

    def on_data(ctx: KeyContext, chunks: Iterator[pd.DataFrame], now: int) -> None:
        for chunk in chunks:
            last_seq, row_cnt = ctx.state or (-math.inf, 0)
            ctx.state = max(last_seq, int(chunk["last_seq"].max())), row_cnt + int(
                chunk["row_cnt"].sum()
            )
        ctx.cancel_timers()
        ctx.set_timer(now + timeout_micros)

    def on_timer(ctx: KeyContext, deadline: int) -> None:
        ctx.emit(*ctx.state, deadline - timeout_micros, deadline)

    schema = "last_seq bigint, row_cnt bigint, heard_at timestamp, fired_at timestamp"
    alerts = wall_clock_process(
        stream_feed_stats(READINGS).union(stream_feed_stats(SMOKE)),
        ["feed"],
        on_data,
        on_timer,
        schema,
    )
    return run_with_timers(
        alerts, silence, resolve_output_folder(spark, output), run, "alerts"
    )


def sensor_sessions(
    spark: SparkSession, data_dir: str, *, silence: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Sessionize each sensor's stored readings, starting a new session after a gap of at least ``silence``."""
    measures = {"cnt": row_count(), "sum_celsius": total(celsius("temperature"))}
    sessions = sessionize(
        READINGS.read(spark, data_dir), ["sensor_id"], silence, measures
    )
    return sessions.withColumn("avg_celsius", F.col("sum_celsius") / F.col("cnt")).drop(
        "sum_celsius"
    )
